"""Packing documents into sequences of fixed length, as a cutting-stock problem.

Documents longer than a sequence are cut into full sequences, which are done
with that, and a rest. The histogram of the rests' lengths, a table of at most 128 classes, is all that
reaches the driver. There, column generation solves the linear program over
patterns (how many pieces of each class share a sequence): a knapsack prices
new patterns until none improves. Patterns are rounded down, what is left over
is packed first-fit, and the ranked pieces of each class then take their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.common import map_batches, stored
from flightlens.llm.tokens import token_batches

CLASSES = 128
#: Column generation ends when the plan is within this share of the optimum.
GAP = 0.001
#: Pieces are numbered in independent groups of about this many, so that no class gathers in one task.
GROUP_PIECES = 200_000


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes that fits: its value and the count of each class."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fit = np.searchsorted(sizes, room, side="right")
        if fit:
            worth = best[room - sizes[:fit]] + values[:fit]
            top = int(worth.argmax())
            if worth[top] > best[room] + 1e-12:
                best[room], last[room] = worth[top], top
    counts, room = np.zeros(len(sizes), int), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= sizes[last[room]]
    return best[capacity], counts


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that together they hold exactly ``demand``.

    ``sizes`` are ascending and at most ``capacity``.
    """
    n = len(sizes)
    if not n:
        return []
    patterns, cost = np.diag(capacity // sizes), np.ones(n)
    inverse = np.diag(1.0 / np.diag(patterns))
    used = inverse @ demand
    steady = sizes / capacity  # the prices that gave the best lower bound so far
    lower = steady @ demand
    while cost @ used > lower * (1 + GAP):
        prices = cost @ inverse
        worst = int(prices.argmin())
        if prices[worst] < -1e-9:  # room for this class is better left empty than filled
            entering, price = np.zeros(n, int), 0.0
            entering[worst] = -1
        else:
            price = 1.0
            for tried in ((prices + steady) / 2, prices):  # steadied prices converge much faster
                value, entering = best_pattern(tried, sizes, capacity)
                if tried @ demand / max(value, 1) > lower:
                    steady, lower = tried / max(value, 1), tried @ demand / max(value, 1)
                if prices @ entering > 1 + 1e-9:
                    break
            else:
                break  # no pattern improves the plan
        change = inverse @ entering
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        step = ratios[out]
        used = np.maximum(used - step * change, 0)
        used[out] = step
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        patterns[:, out], cost[out] = entering, price
    left, plan = demand.astype(np.int64).copy(), []
    for column in np.argsort(-used):
        pattern = patterns[:, column]
        held = pattern > 0
        if not held.any():
            continue
        times = int(min(np.floor(used[column] + 1e-6), (left[held] // pattern[held]).min()))
        if times > 0:
            plan.append((pattern.copy(), times))
            left -= times * pattern
    while left.any():  # first fit, longest first: at most a few pieces of each pattern
        pattern, room = np.zeros(n, np.int64), capacity
        for k in range(n - 1, -1, -1):
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        held = pattern > 0
        times = int((left[held] // pattern[held]).min())
        plan.append((pattern, times))
        left -= times * pattern
    return plan


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 1024) -> DataFrame:
    """Pieces of at most ``length`` ids: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``.

    ``docs`` has ``doc_id`` and ``text``; each text's ids end with ``end_id``, so
    a null or empty text is one piece. Documents are cut from their start, so
    only the last piece can be shorter.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in token_batches(batches, tokenizer_path, end_id):
            rows = [(doc_id, start, min(length, len(ids) // 4 - start), len(ids) // 4, ids[4 * start:4 * (start + length)])
                    for doc_id, ids in zip(batch["doc_id"], batch["ids"]) for start in range(0, len(ids) // 4, length)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])

    return map_batches(
        docs.select("doc_id", "text"), cut, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary")


def full_sequences(pieces: DataFrame, length: int) -> DataFrame:
    """The pieces that fill a sequence, each with an odd ``sequence_id`` and ``offset`` 0. They are not moved."""
    own = F.shiftleft(F.monotonically_increasing_id(), 1) + 1
    return pieces.where(F.col("length") == length).withColumns({"sequence_id": own, "offset": F.lit(0).cast("bigint")})


def pack_rests(pieces: DataFrame, length: int) -> DataFrame:
    """The shorter pieces, with an even ``sequence_id`` and ``offset``."""
    spark = pieces.sparkSession
    width = -(-length // CLASSES)
    capacity = length // width
    rests = pieces.where(F.col("length") < length)
    groups = max(16, rests.count() // GROUP_PIECES)
    # A length just above the last whole class takes a sequence of its own.
    classed = rests.select(F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("_row"), "doc_id", "start", "length",
                           F.least(F.ceil(F.col("length") / width), F.lit(capacity)).cast("int").alias("_class"),
                           F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).cast("int").alias("_group"))
    counts = stored(classed.groupBy("_class", "_group").agg(F.count(F.lit(1)).alias("_n")), "pack-counts")
    demand = {r["_class"]: r["n"] for r in counts.groupBy("_class").agg(F.sum("_n").alias("n")).collect()}

    sizes = np.array(sorted(demand), dtype=int)
    slots, taken, base = [], dict.fromkeys(demand, 0), 0
    for pattern, times in cutting_patterns(sizes, np.array([demand[s] for s in sizes]), capacity):
        for k in np.flatnonzero(pattern):
            size, each = int(sizes[k]), int(pattern[k])
            slots.append((size, taken[size], taken[size] + times * each, each, base))
            taken[size] += times * each
        base += times
    plan = spark.createDataFrame(slots, "_of int, _from bigint, _to bigint, _each bigint, _base bigint")

    earlier = Window.partitionBy("_class").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_class", "_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    in_group = Window.partitionBy("_class", "_group").orderBy("doc_id", "start")
    # The plan has a few rows for each class, whatever the number of pieces.
    placed = (classed.withColumn("_rank", F.row_number().over(in_group)).join(offsets, ["_class", "_group"])
              .withColumn("_rank", F.col("_earlier") + F.col("_rank") - 1)
              .join(F.broadcast(plan), (F.col("_class") == F.col("_of")) & (F.col("_rank") >= F.col("_from"))
                    & (F.col("_rank") < F.col("_to")))
              .withColumn("_sequence", F.col("_base") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each"))))
    before = (Window.partitionBy("_sequence").orderBy(F.desc("length"), "_class", "_rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    offset = F.coalesce(F.sum("length").over(before), F.lit(0))
    return placed.select("_row", F.shiftleft("_sequence", 1).alias("sequence_id"), offset.alias("offset")).select(
        "_row.*", "sequence_id", "offset")


def pack_pieces(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces (``doc_id``, ``start``, ``length``).

    Every piece lies whole in one sequence, and pieces follow each other without
    gaps. Other columns are carried along; one named ``sequence_id`` or
    ``offset`` is replaced. Equal rows are packed each.
    """
    own = pieces.drop("sequence_id", "offset")
    return full_sequences(own, length).unionByName(pack_rests(own, length))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its ids in order and the pieces it holds. Padding is left to the reader."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids")))
    return (packed.groupBy("sequence_id").agg(pieces.alias("_p"))
            .select("sequence_id", F.aggregate("_p.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"),
                    F.transform("_p", lambda p: F.struct(p["doc_id"], p["start"], p["length"], p["offset"])).alias("pieces"),
                    F.aggregate("_p.length", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n_tokens")))


def pack_corpus(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 1024) -> DataFrame:
    """The training sequences that hold all ``docs`` (``doc_id``, ``text``), as :func:`packed_sequences` returns them.

    A null text counts as empty and gives its end id; a row that is there twice is packed twice.
    """
    pieces = stored(cut_documents(docs, tokenizer_path, end_id, length), "pack-pieces")
    whole = F.array(F.struct("doc_id", "start", "length", "offset"))
    full = full_sequences(pieces, length).select("sequence_id", "ids", whole.alias("pieces"), F.col("length").alias("n_tokens"))
    return full.unionByName(packed_sequences(pack_rests(pieces, length)))
