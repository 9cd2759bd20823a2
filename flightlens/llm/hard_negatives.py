"""Hard negatives: rows of another label that score just below an anchor's positives.

Vectors are halved, and each half has its own codebook; a pair of half codes is
a cell. Rows are dealt into shards of bounded size, each indexed by cell. For an
anchor, the best score that a cell can hold is the sum of what its halves can:
the half centre's inner product with the anchor, plus the anchor's length times
the greatest distance of a row from that centre. A heap over both sorted lists
of half bounds visits cells from the greatest sum down, and stops as soon as no
unvisited cell can change what was asked for. So the result is exact however
good or bad the codebooks are; these only decide how soon the search stops.

The search runs twice: first for each anchor's best rows of its own label, its
positives, then for the negatives in the score window below each of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.common import map_batches, stored

SHARD_ROWS = 8192
#: Codes of each half, and about how many rows they are learnt from.
CODES = 16
SAMPLE = 4096
#: A negative scores between these percentages of its positive's score.
LOWEST, HIGHEST = 30, 90


def half_codebooks(vectors: np.ndarray, codes: int = CODES, rounds: int = 10) -> list[np.ndarray]:
    """Centres of each half of ``vectors`` by k-means, started from evenly spaced rows."""
    books = []
    for half in np.array_split(vectors.astype(float), 2, axis=1):
        book = half[np.linspace(0, len(half) - 1, min(codes, len(half))).astype(int)]
        for _ in range(rounds):
            owner = nearest(half, book)
            for k in np.unique(owner):
                book[k] = half[owner == k].mean(axis=0)
        books.append(book)
    return books


def nearest(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    return ((book ** 2).sum(axis=1) - 2 * rows @ book.T).argmin(axis=1)


def pairs_by_sum(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of places in two lists, by descending sum of their values."""
    a, b = np.argsort(-first, kind="stable").tolist(), np.argsort(-second, kind="stable").tolist()
    x, y = first[a].tolist(), second[b].tolist()
    heap = [(-x[0] - y[0], 0, 0)]
    while heap:
        total, i, j = heappop(heap)
        yield -total, a[i], b[j]
        if j + 1 < len(y):
            heappush(heap, (-x[i] - y[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(x):
            heappush(heap, (-x[i + 1] - y[0], i + 1, 0))


class CellIndex:
    """Rows of one shard by cell, with the radius of each half code."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        self.books, self.radii, cell = books, [], np.zeros(len(ids), int)
        for half, book in zip(np.array_split(vectors.astype(float), 2, axis=1), books):
            code = nearest(half, book)
            radius = np.full(len(book), -np.inf)
            np.maximum.at(radius, code, np.sqrt(((half - book[code]) ** 2).sum(axis=1)))
            self.radii.append(radius)
            cell = cell * len(book) + code
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows, their scores and a bound on all scores still to come; each step doubles the rows seen."""
        bounds = []
        for half, book, radius in zip(np.array_split(anchor.astype(float), 2), self.books, self.radii):
            reach = np.where(radius >= 0, radius, 0) * np.sqrt(half @ half)
            bound = book @ half + reach
            # Rounding must not make a bound too low.
            bounds.append(np.where(radius >= 0, bound + 1e-9 * (np.abs(book) @ np.abs(half) + reach) + 1e-6, -np.inf))
        waiting, size, seen = [], 0, 0
        for bound, i, j in pairs_by_sum(*bounds):
            if bound == -np.inf:
                break
            if size and size >= max(64, seen):
                yield *self._scored(waiting, anchor), bound
                waiting, size, seen = [], 0, seen + size
            cell = i * len(self.books[1]) + j
            low, high = self.starts[cell:cell + 2]
            if high > low:
                waiting.append(np.arange(low, high))
                size += high - low
        if waiting:
            yield *self._scored(waiting, anchor), -np.inf

    def _scored(self, ranges: list[np.ndarray], anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.concatenate(ranges)
        return rows, (self.vectors[rows] @ anchor).astype(np.int64)


def best(score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, equal ones by ascending id."""
    return np.lexsort((ids, -score))[:most]


def find_positives(index: CellIndex, anchor: tuple, most: int) -> list[tuple[int, int]]:
    """The best other rows of the anchor's label in this shard, as (score, id)."""
    ids, score = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for rows, scores, rest in index.visit(anchor.vector):
        fit = (index.labels[rows] == anchor.label) & (index.ids[rows] != anchor.id)
        ids, score = np.append(ids, index.ids[rows[fit]]), np.append(score, scores[fit])
        top = best(score, ids, most)
        ids, score = ids[top], score[top]
        if len(score) == most and score[-1] > rest:
            break
    return list(zip(score.tolist(), ids.tolist()))


def find_negatives(index: CellIndex, anchor: tuple, most: int) -> list[tuple[int, int, int, int]]:
    """The best rows in each positive's window, as (positive score, positive id, score, id)."""
    windows = [(p["score"], p["id"]) for p in anchor.positives]
    top, low = max(windows)[0] * HIGHEST, min(windows)[0] * LOWEST
    ids, score = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for rows, scores, rest in index.visit(anchor.vector):
        fit = (index.labels[rows] != anchor.label) & (100 * scores <= top) & (100 * scores >= low)
        ids, score = np.append(ids, index.ids[rows[fit]]), np.append(score, scores[fit])
        # A window is certain once it is full of better scores than any to come, or all to come lie below it.
        if all(100 * rest < LOWEST * p or np.count_nonzero((100 * score <= HIGHEST * p) & (score > rest)) >= most
               for p, _ in windows):
            break
    found = []
    for p, positive in windows:
        inside = np.flatnonzero((100 * score <= HIGHEST * p) & (100 * score >= LOWEST * p))
        found += [(p, positive, int(score[k]), int(ids[k])) for k in inside[best(score[inside], ids[inside], most)]]
    return found


def search_shards(rows: DataFrame, anchors: DataFrame, shards: int, books: list[np.ndarray], find: Callable, most: int,
                  found: list[str]) -> DataFrame:
    """``find`` for every anchor in every shard: ``anchor_id`` and the whole numbers named in ``found``.

    A task holds one shard of rows at a time, and the anchors stream past it.
    """
    dealt = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    both = (rows.select(dealt.alias("shard"), F.lit(False).alias("asks"), "*")
            .unionByName(anchors.select(everywhere.alias("shard"), F.lit(True).alias("asks"), "*"), allowMissingColumns=True)
            .repartitionById(shards, "shard").sortWithinPartitions("shard", "asks"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held, index = None, [], None
        for batch in batches:
            for number, part in batch.groupby("shard", sort=False):
                if number != shard:
                    shard, held, index = number, [], None
                held.append(part[~part["asks"]])
                asked = part[part["asks"]]
                if asked.empty:
                    continue
                if index is None:
                    known = pd.concat(held)
                    if known.empty:
                        continue
                    index = CellIndex(known["id"].to_numpy(), known["label"].to_numpy(), np.stack(known["vector"]), books)
                    held = []
                answers = [(anchor.id, *one) for anchor in asked.itertuples() for one in find(index, anchor, most)]
                yield pd.DataFrame(answers, columns=["anchor_id", *found])

    return map_batches(both, search, ", ".join(f"{c} bigint" for c in ["anchor_id", *found]))


def whole_vectors(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null if the vector is null or empty, or a component is null or not finite."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN exceeds all
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def mine_hard_negatives(rows: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 10, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Negatives for each anchor and positive, by rank.

    ``anchors`` is a condition on the columns of ``rows`` that chooses the
    anchors; all rows are searched. Scores are inner products of
    :func:`whole_vectors`, exact up to 2 ** 63. An anchor's positives are the
    ``n_positives`` best other rows of its label. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score`` for the ``n_negatives`` best rows of other labels that
    score 30 to 90 % of the positive. Equal scores go by ascending id.

    Rows with a null id or label or an unusable vector take no part; shorter
    vectors count as ending in zeros. A positive that scores below 0 has no
    window. An id that is there twice is two rows, neither a positive of the other.
    """
    usable = rows.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{label_col}`").cast("bigint").alias("label"),
                         whole_vectors(F.col(f"`{vector_col}`")).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    usable = stored(usable.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"), "whole-vectors")
    count, shortest, longest, largest = usable.agg(
        F.count(F.lit(1)), F.min(F.size("vector")), F.max(F.size("vector")),
        F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()
    # Products are summed as doubles where these are exact, which is much faster.
    kind = "double" if longest and longest * largest ** 2 < 2 ** 53 else "bigint"
    vector = F.col("vector")
    if shortest != longest:
        vector = F.concat(vector, F.array_repeat(F.lit(0).cast("bigint"), F.lit(longest) - F.size(vector)))
    usable = usable.withColumn("vector", vector.cast(f"array<{kind}>"))
    chance = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(1 << 30)) < F.lit(int((1 << 30) * min(1, SAMPLE / max(count, 1))))
    sample = usable.where(chance).orderBy("id").select("vector").toPandas()["vector"]
    if sample.empty:
        sample = usable.limit(CODES).toPandas()["vector"]
    books = half_codebooks(np.stack(sample)) if len(sample) else []
    shards = max(1, -(-count // SHARD_ROWS))

    asked, known = usable.where("anchor").drop("anchor"), usable.drop("anchor")
    near = search_shards(known, asked, shards, books, find_positives, n_positives, ["score", "positive_id"])
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    positives = (near.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= n_positives)
                 .groupBy(F.col("anchor_id").alias("id"))
                 .agg(F.collect_list(F.struct("score", F.col("positive_id").alias("id"))).alias("positives")))
    positives = stored(asked.join(positives, "id"), "anchor-positives")
    below = search_shards(known, positives, shards, books, find_negatives, n_negatives,
                          ["positive_score", "positive_id", "negative_score", "negative_id"])
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (below.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= n_negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
