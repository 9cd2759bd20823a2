"""Passages repeated across documents, found by winnowing over hashes of lines.

The lines are cut by content: one ends after each word whose last character is
of a fixed third of all characters. So a passage is cut alike wherever it stands
and however it is wrapped. A line's hash covers the two lines after it as well.
The least hash of each window of lines is a fingerprint, so two documents that
share a window also share its fingerprint.

Each fingerprint is joined with the place where it first occurred. Where
neighbouring fingerprints lead to different places, the pair of them is joined
with the first place that has both. From there the two texts are compared in
both directions, line by line and at the ends word by word, and what is equal
for long enough is deleted from the later document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.common import attach, stored, text_or_empty

#: Shorter repeats stay.
LEAST_WORDS = 25
#: Lines that a hash covers, and lines from which one hash is chosen.
HASHED_LINES = 3
WINDOW = 5
#: Lines compared beyond the outermost fingerprints of a match; a longer repeat has a further fingerprint.
REACH = 40
#: A line ends at a blank or line feed after one of these: characters whose code is divisible by three, and all beyond Latin-1.
LAST = "".join(f"\\x{c:02x}" for c in range(0x21, 0x100, 3))
LAST_OF_LINE = rf"[{LAST}\x{{100}}-\x{{10ffff}}]"
LINE_END = rf"(?=[ \n])(?<={LAST_OF_LINE})"
#: The blank after a line of unwrapped text. Patterns that begin with a character are found much faster.
LINE_BREAK = f" (?<={LAST_OF_LINE} )"
WORD_END = r"(?=[ \n])"
#: Takes the place of deleted words until their line is put together; not a character of any text.
GONE = "\uffff\ufffe"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def upto(n: Column) -> Column:
    """The numbers from 0 to ``n`` - 1."""
    return F.when(n > 0, F.sequence(F.lit(0), (n - 1).cast("int"))).otherwise(F.array().cast("array<int>"))


def lines(text: Column) -> Column:
    """The lines of a text, each with the blank or line feed before it; joined they give a blank and the text."""
    return F.split(F.concat(F.lit(" "), text), LINE_END)


def unwrapped(text: Column) -> Column:
    return F.replace(text, F.lit("\n"), F.lit(" "))


def unwrapped_lines(text: Column) -> Column:
    """The lines of a text with blanks in place of its line feeds."""
    return F.transform(F.split(unwrapped(text), LINE_BREAK), lambda line: F.concat(F.lit(" "), line))


def word_count(some: Column) -> Column:
    """Words in an array of unwrapped lines."""
    return F.size(F.filter(F.split(F.array_join(some, ""), " "), lambda word: word != ""))


def fingerprints(text: Column) -> Column:
    """The fingerprints of a text with their line's number, and ``back``, how many lines back the same one is, if it is."""

    def chosen(hashes: Column) -> Column:
        found = F.transform(upto(F.greatest(F.size(hashes) - HASHED_LINES + 1, F.lit(1))), lambda k: F.struct(
            F.xxhash64(F.slice(hashes, k + 1, F.lit(HASHED_LINES))).alias("print"), k.alias("place")))
        least = let(found, lambda x: F.transform(upto(F.greatest(F.size(x) - WINDOW + 1, F.lit(1))),
                                                 lambda k: F.array_min(F.slice(x, k + 1, F.lit(WINDOW)))))
        # Windows that choose the same line follow each other.
        return let(least, lambda m: F.sort_array(F.filter(m, lambda x, k: ~F.get(m, k - 1)["place"].eqNullSafe(x["place"]))))

    def with_back(found: Column) -> Column:
        def one(x: Column, k: Column) -> Column:
            before = F.get(found, k - 1)
            return F.struct(x["print"].alias("print"), x["place"].alias("place"),
                            F.when(before["print"] == x["print"], x["place"] - before["place"]).alias("back"))

        return F.transform(found, one)

    hashes = F.transform(unwrapped_lines(text), lambda line: F.xxhash64(line))
    return let(hashes, lambda h: let(chosen(h), with_back))


def first_places(found: DataFrame) -> DataFrame:
    """``found`` (``key``, ``print``, ``place``) where the fingerprint occurs twice, with ``first``, its first key and place."""
    firsts = stored(found.groupBy("print").agg(F.min(F.struct("key", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1"), "first-fingerprints")
    return attach(found, firsts, "print", "n", "key").drop("n")


def matches(docs: DataFrame) -> DataFrame:
    """What repeats earlier text in documents (``key``, ``text``): ``key``, ``other``, ``shift``, ``low``, ``high``.

    The lines ``low`` to ``high`` begin fingerprints which are ``shift`` lines further up in ``other``.
    """
    found = stored(docs.select("key", F.explode(fingerprints(F.col("text"))).alias("p")).select("key", "p.*"), "fingerprints")
    shift = (F.col("place") - F.col("first.place")).alias("shift")
    once = stored(first_places(found.where("back IS NULL").select("key", "print", "place")), "repeated-fingerprints")
    before = Window.partitionBy("key").orderBy("place", "print")
    pairs = (once.select("key", "place", "print", F.struct("first.key", shift).alias("to"))
             .withColumns({"last": F.lag(F.struct("to", "print", "place")).over(before)})
             .where(F.col("last.to") != F.col("to"))
             .select("key", F.xxhash64("last.print", "print", F.col("place") - F.col("last.place")).alias("print"), "place"))
    linked = once.unionByName(first_places(stored(pairs, "fingerprint-pairs"))).where(F.col("first.key") != F.col("key"))
    within = found.where("back IS NOT NULL").select("key", F.col("key").alias("other"), F.col("back").alias("shift"), "place")
    return (linked.select("key", F.col("first.key").alias("other"), shift, "place").unionByName(within)
            .groupBy("key", "other", "shift").agg(F.min("place").alias("low"), F.max("place").alias("high")))


def probable(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` with ``probable``, false only if ``wanted`` lacks their ``key``; so most other texts needn't be moved.

    The keys' hashes are broadcast as a bitmap of at most 8 MB, whatever their number.
    """
    place = F.pmod(F.xxhash64("key"), F.lit(1 << 26))
    bits = (wanted.select(F.shiftright(place, 15).alias("_part"), place.bitwiseAND(F.lit(32767)).alias("_bit"))
            .groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    bit = place.bitwiseAND(F.lit(32767))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_part", F.shiftright(place, 15)).join(F.broadcast(bits), "_part", "left")
    held = F.coalesce(F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))
    return found.withColumn("probable", held).drop("_part", "_bits")


def earlier_lines(docs: DataFrame, found: DataFrame) -> DataFrame:
    """For each document (``key``) its matches: ``start``, a line's number, and the earlier ``lines`` to compare from there on.

    Matches within a document have no lines but their ``shift`` and ``length``.
    """
    low, high = F.col("low") - F.col("shift"), F.col("high") - F.col("shift")
    begin = F.greatest(F.lit(0), low - REACH)
    placed = stored(found.select("key", "shift", F.struct("other", begin.alias("begin"), (high + HASHED_LINES + REACH).alias("end")).alias("at")),
                    "passage-matches")
    across = placed.where(F.col("at.other") != F.col("key"))
    # Many documents may repeat one passage; it is read once.
    wanted = across.groupBy("at").agg(F.count(F.lit(1)).alias("n")).withColumn("key", F.col("at.other"))
    start, length = F.col("at.begin") + F.col("shift"), F.col("at.end") - F.col("at.begin")
    passages = stored(probable(docs, wanted).where("probable").join(wanted, "key").select(
        "at", "n", F.slice(unwrapped_lines(F.col("text")), F.col("at.begin") + 1, length).alias("lines")), "first-passages")
    parts = attach(across, passages, "at", "n", "key").unionByName(
        placed.where(F.col("at.other") == F.col("key")), allowMissingColumns=True)
    return parts.groupBy("key").agg(F.collect_list(F.struct(start.alias("start"), "shift", length.alias("length"), "lines")).alias("matches"))


def equal_words(one: Column, other: Column, from_end: bool) -> Column:
    """How many words two unwrapped lines share at their start or end. A line that isn't there shares none."""

    def cut(line: Column) -> Column:
        words = F.split(F.coalesce(line, F.lit("")), WORD_END)
        return F.reverse(words) if from_end else words

    def compare(a: Column) -> Column:
        return let(cut(other), lambda b: F.coalesce(F.get(F.filter(upto(F.size(a)), lambda k: ~F.coalesce(
            F.get(a, k) == F.get(b, k), F.lit(False))), F.lit(0)), F.size(a)))

    return F.when(one.isNull() | other.isNull(), 0).otherwise(let(cut(one), compare))


def repeated_runs(own: Column, match: Column) -> Column:
    """Runs of a document's unwrapped lines (``own``) that repeat those of a match for long enough.

    Each is the first and last whole line, and how many words more are equal
    in the line before (``tail``) and after it (``head``).
    """
    start = match["start"]
    there = F.coalesce(match["lines"], F.slice(own, start - match["shift"] + 1, match["length"]))
    apart = match["lines"].isNotNull() | (word_count(F.slice(own, start - match["shift"] + 1, match["shift"])) >= LEAST_WORDS)

    def runs(other: Column) -> Column:
        unlike = F.filter(upto(F.size(other)), lambda k: ~F.coalesce(F.get(own, start + k) == F.get(other, k), F.lit(False)))
        ends = F.concat(F.array(F.lit(-1)), unlike, F.array(F.size(other)))

        def run(low: Column, high: Column) -> Column:
            return F.struct((start + low + 1).alias("first"), (start + high - 1).alias("last"),
                            equal_words(F.get(own, start + low), F.get(other, low), True).alias("tail"),
                            equal_words(F.get(own, start + high), F.get(other, high), False).alias("head"))

        found = let(ends, lambda e: F.transform(F.filter(upto(F.size(e) - 1), lambda k: F.get(e, k + 1) - F.get(e, k) > 1),
                                                lambda k: run(F.get(e, k), F.get(e, k + 1))))
        return F.filter(found, lambda r: r["tail"] + r["head"] + word_count(
            F.slice(own, r["first"] + 1, r["last"] - r["first"] + 1)) >= LEAST_WORDS)

    return F.when(apart, let(there, runs)).otherwise(F.array())


def without_runs(parts: Column, runs: Column) -> Column:
    """The text of some lines with ``GONE`` in place of the repeated words. Line feeds stay."""

    def gone(text: Column) -> Column:
        return F.when(F.contains(text, F.lit("\n")), F.regexp_replace(text, "[^\n]+", GONE)).otherwise(F.lit(GONE))

    def edge(k: Column) -> Column:
        """A line of which only the ends may be repeated."""

        def cut(words: Column, near: Column) -> Column:
            head = F.coalesce(F.array_max(F.transform(near, lambda r: F.when(r["last"] == k - 1, r["head"]))), F.lit(0))
            tail = F.coalesce(F.array_max(F.transform(near, lambda r: F.when(r["first"] == k + 1, r["tail"]))), F.lit(0))
            return F.array_join(F.transform(words, lambda w, j: F.when((j < head) | (j >= F.size(words) - tail), gone(w)).otherwise(w)), "")

        near = F.filter(runs, lambda r: (r["last"] == k - 1) | (r["first"] == k + 1))
        return let(near, lambda n: F.when(F.size(n) == 0, F.get(parts, k)).otherwise(let(F.split(F.get(parts, k), WORD_END), lambda w: cut(w, n))))

    def put_together(whole: Column) -> Column:
        kept = F.transform(F.array_except(upto(F.size(parts)), whole), lambda k: F.struct(k.alias("k"), edge(k).alias("text")))
        lost = F.transform(whole, lambda k: F.struct(k.alias("k"), gone(F.get(parts, k)).alias("text")))
        return F.array_join(F.transform(F.sort_array(F.concat(kept, lost)), lambda x: x["text"]), "")

    return let(F.array_distinct(F.flatten(F.transform(runs, lambda r: F.sequence(r["first"], r["last"])))), put_together)


def without_repeats(text: Column, found: Column) -> Column:
    """The text with ``GONE`` in place of its repeated words; null if nothing repeats for long enough."""

    def marked(parts: Column) -> Column:
        runs = let(F.transform(parts, unwrapped), lambda own: F.flatten(F.transform(found, lambda m: repeated_runs(own, m))))
        return let(runs, lambda r: F.when(F.size(r) > 0, without_runs(parts, r)))

    return let(lines(text), lambda parts: F.regexp_replace(marked(parts), "^ ", ""))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the later repeats of passages deleted, and ``removed_lines``, how many lines lost text.

    A passage that occurs earlier, in a smaller id or further up, is deleted if
    it has at least 25 words and seven whole lines (see above), as nearly all
    of 50 words and more do. Shorter repeats stay. Words are parted by blanks
    and line feeds; how a passage is wrapped does not matter.
    Text that repeats itself within 25 words, as a row of equal words does, is
    not a repeated passage.

    Lines that lose all their text go; blank lines stay. Texts without repeats
    and other columns are unchanged, but a column named ``removed_lines`` is
    replaced. A null text stays null. Ids may be null, which come first, and may
    repeat: their texts are told apart, and rows equal in both are kept alike.
    Texts of any length are compared whole.
    """
    repeated = not docs.groupBy(F.col(f"`{id_col}`").alias("id")).count().where("count > 1").isEmpty()
    own = F.xxhash64(text_or_empty(F.col(f"`{text_col}`"))) if repeated else F.lit(0).cast("bigint")
    key = F.struct(F.col(f"`{id_col}`").alias("id"), own.alias("text"))
    texts = docs.select(key.alias("key"), F.col(f"`{text_col}`").alias("text")).where("text <> ''")
    texts = texts.dropDuplicates(["key"]) if repeated else texts
    repeats = stored(earlier_lines(texts, matches(texts)), "earlier-lines")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "removed_lines"]
    rows = probable(docs.select(key.alias("key"), F.struct(*kept).alias("row")), repeats)
    rows = rows.where("probable").join(repeats, "key", "left").unionByName(rows.where("NOT probable"), allowMissingColumns=True)
    text = F.col("row").getField(text_col)
    rows = rows.withColumn("lines", F.split(F.when(F.col("matches").isNotNull(), without_repeats(text, F.col("matches"))), "\n"))

    def rest(line: Column) -> Column:
        """What stays of a line; null if nothing does."""
        left = F.btrim(F.replace(line, F.lit(GONE), F.lit("")))
        return F.when(~F.contains(line, F.lit(GONE)), line).when(left != "", left)

    clean = F.coalesce(F.array_join(F.transform("lines", rest), "\n"), text)
    removed = F.coalesce(F.size(F.filter("lines", lambda line: F.contains(line, F.lit(GONE)))), F.lit(0))
    return rows.select(*[clean.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != "removed_lines"],
                       F.when(F.col("lines").isNull(), 0).otherwise(removed).alias("removed_lines"))
