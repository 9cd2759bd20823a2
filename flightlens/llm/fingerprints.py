"""I-Match fingerprints: documents are alike if they use the same telling words.

Telling words are those within a band of document frequency: not so common that
all documents have them, not so rare that a small edit decides. A fingerprint
holds one hash for each of several random subsets of these words, taken over
the subset's words that the document has, in sorted order. The subsets come in
several densities, so that short and long documents both have some whose few
words survive an edit. As many hashes again are taken over subsets of all words, for
texts that have few telling words or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.common import stored, text_or_empty

#: Share of documents that a telling word occurs in, as an interval of inverse document frequency.
RAREST, COMMONEST = 0.005, 0.1
#: One word in so many belongs to a subset of each density.
DENSITIES = (8, 32, 128)
SUBSETS = 8


def terms(text: Column) -> Column:
    """Hashes of the distinct words of a text: its runs of letters and digits in lower case."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def telling_terms(texts: DataFrame, text_col: str, rarest: float = RAREST, commonest: float = COMMONEST) -> DataFrame:
    """``term`` hashes within the band, counted over the different ones of ``texts``.

    A word in at least ``rarest`` of the documents takes up that share of the
    corpus's words, so their number cannot exceed the mean number of distinct
    words of a document divided by ``rarest``, whatever the number of documents.
    """
    text = text_or_empty(text_col)
    count = texts.select(F.xxhash64(text)).distinct().count()
    different = texts.select(F.xxhash64(text).alias("_text"), terms(text).alias("_terms")).dropDuplicates(["_text"])
    return (different.select(F.explode("_terms").alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n").between(rarest * count, commonest * count)).select("term"))


def subset_hashes(found: Column) -> Column:
    """One hash for each subset, null where none of the sorted terms ``found`` is in it."""

    def of(subset: int, density: int, first_bit: int) -> Column:
        # Terms are hashes, so any few of their bits deal them out at random.
        inside = F.filter(found, lambda t: F.shiftright(t, first_bit).bitwiseAND(F.lit(density - 1)) == subset)
        return F.when(F.size(inside) > 0, F.xxhash64(inside))

    return F.array(*[of(s, density, 8 * k) for k, density in enumerate(DENSITIES) for s in range(SUBSETS)])


def fingerprints(texts: DataFrame, telling: DataFrame, of: dict[str, str]) -> DataFrame:
    """``texts`` with a fingerprint, an array of subset hashes, for each entry (new column: text column) of ``of``.

    ``telling`` comes from :func:`telling_terms`; it enters the plan as one
    array, computed once. The hashes over telling words come first, then those over
    all words; a text without words (null and empty included) has an array of nulls.
    """
    chosen = telling.agg(F.collect_list("term")).scalar()
    out = texts.withColumns({new: terms(text_or_empty(text)) for new, text in of.items()})
    out = out.withColumns({f"_told_{new}": F.array_intersect(new, chosen) for new in of})
    out = out.withColumns({c: F.array_sort(c) for new in of for c in (new, f"_told_{new}")})
    return out.withColumns({new: F.concat(subset_hashes(F.col(f"_told_{new}")), subset_hashes(F.col(new))) for new in of}).drop(*[f"_told_{new}" for new in of])


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: the share of equal hashes among the subsets of the density at which the two agree most.

    Subsets that neither text has words of say nothing; equal fingerprints give 1.
    """
    best = []
    for k in range(2 * len(DENSITIES)):  # over telling words, then over all
        pairs = F.slice(F.arrays_zip(a.alias("a"), b.alias("b")), k * SUBSETS + 1, SUBSETS)
        same = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
        told = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
        best.append(same / F.greatest(told, F.lit(SUBSETS // 2)))
    return F.when(a == b, 1.0).otherwise(F.greatest(*best)).cast("double")


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as one string: 16 hex digits a subset, ``-`` where it has no words."""
    return F.array_join(F.transform(fingerprint, lambda h: F.coalesce(F.lower(F.lpad(F.hex(h), 16, "0")), F.lit("-"))), "")


def with_next(ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``next_id``, the next larger id, and for the largest the smallest.

    Ids are sorted in ranges; only the first id of each range is compared across ranges.
    """
    ranged = stored(ids.repartitionByRange(id_col).withColumn("_range", F.spark_partition_id()), "id-ranges")
    firsts = ranged.groupBy("_range").agg(F.min(id_col).alias("_first"))  # one row per range
    in_order = Window.orderBy("_range")
    firsts = firsts.select("_range", F.coalesce(F.lead("_first").over(in_order), F.min("_first").over(Window.partitionBy()))
                           .alias("_beyond"))
    following = F.lead(id_col).over(Window.partitionBy("_range").orderBy(id_col))
    return (ranged.withColumn("_next", following).join(F.broadcast(firsts), "_range")
            .select(*ids.columns, F.coalesce("_next", "_beyond").alias("next_id")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How well the fingerprints of ``docs`` (``doc_id``, unique, and ``text``) tell edits from other texts.

    The edited text of a document has its last quarter replaced by as many
    characters from the start of the next document. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, the likeness to the edited text and to
    the next document. Null texts count as empty.
    """
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    order = stored(with_next(texts.select("doc_id", F.char_length("text").cast("bigint").alias("n_chars"))), "next-ids")
    wanted = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("_for"),
                          F.floor(F.col("n_chars") / 4).cast("int").alias("_cut"))
    starts = texts.join(wanted, "doc_id").select(F.col("_for").alias("doc_id"), "_cut", F.expr("left(text, _cut)").alias("_start"))
    kept = F.expr("left(text, char_length(text) - _cut)")
    edited = texts.join(starts, "doc_id").select("doc_id", "text", F.concat(kept, "_start").alias("edited"))
    telling = stored(telling_terms(texts, "text"), "telling-terms")
    prints = stored(fingerprints(edited, telling, {"own": "text", "changed": "edited"}).select(
        "doc_id", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "own", "changed"), "fingerprints")
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following"))
    return prints.join(order, "doc_id").join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"))
