"""Near duplicates: groups of documents linked by a high overlap of word shingles.

Each distinct set of shingles gets a SuperMinHash signature: every shingle
brings a random order of the signature's places, tries them in that order with
rising ranks, and stops once it can no longer lower any value. Sets that agree
in all rows of a band share a bucket. Two passes confirm links on full sets:

1. Every member of a bucket is compared with the bucket's first member, in
   groups of bounded size that are also compared among themselves.
2. Where a first member has too many others for one comparison and they are
   still in different components, these are compared in pairs of blocks.

A comparison returns only the links that join two groups (a spanning forest),
never all pairs. Documents with equal sets count as one until the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import REMEMBERED_WORDS, UPPER, attach, forget_late_words, map_batches, stored, with_key

PLACES = 256
BANDS, ROWS = 42, 6
#: Sets compared with each other in one task at most; a block of a large bucket has half as many.
BLOCK = 256
SPACES = str.maketrans({"\t": " ", "\n": " ", "\x0b": " ", "\x0c": " ", "\r": " "})
LOWER = str.maketrans(UPPER, UPPER.lower())
MASK = np.uint64(0xFFFFFFFF)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-scattered 64-bit hash of each 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Hashes the distinct runs of ``words`` words of a text; remembers the hashes of ``memory`` words at most."""

    def __init__(self, words: int, memory: int = REMEMBERED_WORDS):
        self.words, self.memory = words, memory
        self.known: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted hashes. Fewer words than a shingle count as one shingle; no words give none."""
        words = [w for w in (text or "").translate(LOWER).translate(SPACES).split(" ") if w] if text else []
        if not words:
            return np.zeros(0, np.uint64)
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > self.memory:
            forget_late_words(self.known, self.memory)
            new = set(words).difference(self.known)
        for word in new:
            self.known[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        hashes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        size = min(self.words, len(words))
        total = np.full(len(words) - size + 1, np.uint64(size))
        for k in range(size):
            total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(hashes) - size + 1 + k])
        return np.unique(total)


def super_min_hash(sets: list[np.ndarray]) -> np.ndarray:
    """Signatures of non-empty sets, one row of PLACES values each."""
    signature = np.full((len(sets), PLACES), np.iinfo(np.uint64).max)
    flat = signature.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    start = mixed(items + np.uint64(1))
    stride = mixed(items + np.uint64(2)) | np.uint64(1)  # odd, so a shingle meets every place once
    for rank in range(PLACES):
        place = ((start + np.uint64(rank) * stride) & np.uint64(PLACES - 1)).astype(np.int64)
        value = np.uint64(rank) << np.uint64(32) | mixed(items + np.uint64(rank + 3)) & MASK
        np.minimum.at(flat, owner * PLACES + place, value)
        going = (signature.max(axis=1) >> np.uint64(32)) > rank  # later ranks can still lower a value
        if not going.any():
            break
        if not going.all():
            keep = going[owner]
            owner, items, start, stride = owner[keep], items[keep], start[keep], stride[keep]
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(signature), BANDS), np.uint64)
    for row in range(ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, row:BANDS * ROWS:ROWS])
    return mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def linked(sets: list[np.ndarray], percent: int, label: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join the sets into their groups: pairs with 100 * common >= percent * union.

    Sets of equal ``label`` count as joined already. The common shingles of all
    pairs come from products of the sets' membership matrix, a slice at a time.
    """
    size = np.array([len(s) for s in sets])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)
    shared = np.bincount(place, minlength=len(values))[place] > 1
    order = np.argsort(place[shared], kind="stable")
    owner, place = owner[shared][order], np.unique(place[shared][order], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        a, b = np.searchsorted(place, [low, low + 4096])
        member = np.zeros((len(sets), 4096), np.float32)
        member[owner[a:b], place[a:b] - low] = 1
        common += member @ member.T
    close = np.triu(100 * common >= percent * (size[:, None] + size[None, :] - common), 1)
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    if label is not None:
        first: dict[int, int] = {}
        for k, one in enumerate(label):
            root[k] = first.setdefault(one, k)
    found = []
    for a, b in np.argwhere(close):
        if (ra := find(a)) != (rb := find(b)):
            root[rb] = ra
            found.append((a, b))
    return found


def _signed(docs: DataFrame, words: int) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(words)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.iloc[low:low + 256]
                sets = [shingles(text) for text in part["text"]]
                full = [k for k, s in enumerate(sets) if len(s)]
                bands = [None] * len(sets)
                for k, keys in zip(full, band_keys(super_min_hash([sets[k] for k in full]))):
                    bands[k] = keys
                yield pd.DataFrame({"id": part["id"], "n_shingles": [len(s) for s in sets],
                                    "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                                    "bands": bands})

    return map_batches(docs, sign, "id bigint, n_shingles bigint, set_key binary, bands array<bigint>")


def _confirm(units: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` among the members of each unit (``unit``, ``id``, ``label``), checked on full sets."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, unit, members = Shingler(words), None, []

        def links() -> pd.DataFrame:
            ids, labels, sets = zip(*members)
            found = linked(list(sets), percent, np.array(labels))
            return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"]).astype("int64")

        for batch in batches:
            for of, doc_id, label, text in zip(batch["unit"], batch["id"], batch["label"], batch["text"]):
                if of != unit:
                    if len(members) > 1:
                        yield links()
                    unit, members = of, []
                members.append((doc_id, label, shingles(text)))
        if len(members) > 1:
            yield links()

    # Always a shuffled join: the units grow with the documents, whatever their first size.
    rows = (units.hint("merge").join(docs, "id").select("unit", "id", "label", "text").repartition("unit")
            .sortWithinPartitions("unit", "id"))
    return map_batches(rows, compare, "a bigint, b bigint")


def link_components(links: DataFrame) -> DataFrame:
    """``id`` and ``label``, the least id reachable, for every id that has a link (``a``, ``b``).

    Union-find in parallel rounds: every group takes the least label among its
    members' neighbours, then jumps to that label's own new label. Rounds end
    when nothing changes; their number grows with the logarithm of a chain.
    """
    both = stored(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "near-links")
    labels = stored(both.groupBy(F.col("a").alias("b")).agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("label", F.col("b")), "near-labels")
    while True:
        seen = attach(both, labels.select("b", "label", "n"), "b", "n", "a")
        offers = seen.groupBy(F.col("a").alias("b")).agg(F.min("label").alias("near"))
        offered = stored(labels.join(offers, "b"), "near-offers")
        groups = stored(offered.groupBy("label").agg(F.least(F.min("near"), F.col("label")).alias("least"),
                                                     F.count(F.lit(1)).alias("size")), "near-roots")
        if groups.where("least < label").isEmpty():
            return labels.select(F.col("b").alias("id"), "label")
        beyond = groups.select(F.col("label").alias("least"), F.col("least").alias("beyond"))
        jumped = stored(groups.join(beyond, "least", "left")
                        .select("label", F.coalesce("beyond", "least").alias("root"), "size"), "near-jumps")
        labels = stored(attach(offered.select("b", "n", "label"), jumped, "label", "size", "b")
                        .select("b", "n", F.col("root").alias("label")), "near-labels")


def _rest(members: DataFrame, heads: DataFrame, labels: DataFrame) -> DataFrame:
    """Units for the heads with too many members for one comparison, where these are in several groups.

    All members of a head's buckets are dealt into blocks, large groups into
    blocks of their own; every two blocks that do not belong to one group make a
    unit. So a large group meets the few strangers in its buckets once.
    """
    half = BLOCK // 2
    large = heads.where("groups > 1").select("head")
    known = (members.select("head", "id").distinct().join(large, "head").join(labels, "id", "left")
             .select("head", "id", F.coalesce("label", "id").alias("label")))
    known = stored(known, "near-open")
    several = (known.groupBy("head")
               .agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
               .where("low < high").select("head", "n"))
    rows = stored(attach(known, stored(several, "near-several"), "head", "n", "id"), "near-rows")
    held = rows.groupBy("head", "label").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") >= half)
    own = F.col("held").isNotNull()
    dealt = stored(rows.join(held, ["head", "label"], "left").select(
        "head", "id", "label", F.when(own, F.col("label")).alias("of"),
        F.pmod(F.xxhash64("id"), F.ceil(F.coalesce("held", "n") / half)).alias("block")), "near-blocks")
    blocks = dealt.select("head", F.struct("of", "block").alias("x")).distinct()
    pairs = (blocks.join(blocks.withColumnRenamed("x", "y"), "head")
             .where((F.col("x") <= F.col("y")) & ~F.coalesce(F.col("x.of") == F.col("y.of"), F.lit(False)))
             .withColumn("unit", F.xxhash64("head", "x", "y")))
    sides = pairs.select("head", "unit", F.explode(F.array_distinct(F.array("x", "y"))).alias("side"))
    return (dealt.withColumn("side", F.struct("of", "block")).join(sides, ["head", "side"])
            .select("unit", "id", "label"))


def near_duplicates(docs: DataFrame, words: int = 4, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_shingles``, ``component_id`` (least id reachable), ``kept``.

    Words are runs of anything but ASCII white space, A-Z in lower case. Links
    need ``percent`` of the union in common. A text with fewer than ``words``
    words is one shingle; a null, empty or blank text has none and stays alone.
    Rows repeated under one id share one result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(_signed(texts, words), "near-signatures")
    sets = stored(signed.where("n_shingles > 0").groupBy("set_key")
                  .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "near-sets")
    firsts = (signed.join(sets.select("set_key", F.col("first_id").alias("id")), ["set_key", "id"])
              .dropDuplicates(["id"]))
    slots = firsts.select("id", F.explode("bands").alias("bucket"))
    buckets = stored(slots.groupBy("bucket").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("n"))
                     .where("n > 1"), "near-buckets")
    members = stored(attach(slots, buckets, "bucket", "n", "id"), "near-members")

    stars = members.where("id > head").select("head", "id").distinct()
    heads = stored(stars.groupBy("head").agg(F.count(F.lit(1)).alias("n"))
                   .withColumn("groups", F.ceil(F.col("n") / (BLOCK // 2))), "near-heads")
    dealt = stored(attach(stars, heads, "head", "n", "id").select(
        F.xxhash64("head", F.pmod(F.xxhash64("id"), F.col("groups"))).alias("unit"), "head", "id"), "near-stars")
    units = dealt.select("unit", "id").union(dealt.select("unit", F.col("head").alias("id")).distinct())
    links = stored(_confirm(units.withColumn("label", F.col("id")), texts, words, percent), "near-confirmed")
    labels = link_components(links)

    rest = stored(_rest(members, heads, labels), "near-rest")
    if not rest.isEmpty():
        more = stored(_confirm(rest, texts, words, percent), "near-confirmed")
        if not more.isEmpty():
            labels = link_components(links.union(more))

    grouped = stored(sets.join(labels, F.col("first_id") == F.col("id"), "left")
                     .select("set_key", "copies", F.coalesce("label", "first_id").alias("component_id")), "near-groups")
    shingled = attach(signed.where("n_shingles > 0").select("id", "n_shingles", "set_key"),
                      grouped, "set_key", "copies", "id").select("id", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return shingled.union(alone).select(F.col("id").alias(id_col), "n_shingles", "component_id",
                                        (F.col("id") == F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group, the one with the least id; columns unchanged.

    A row with a null id takes part under a hash of its text.
    """
    keyed = with_key(docs, id_col, text_col)
    kept = near_duplicates(keyed, words, percent, "_key", text_col).where("kept").select("_key").distinct()
    return keyed.join(kept, "_key", "left_semi").select(*docs.columns)
