"""Token files with random access: directly addressable codes in Parquet.

A segment holds the ids of consecutive documents. Its first level keeps the low
byte of every id and one bit saying whether more follows; the next level keeps
the next byte of those that have one, and so on. Counts of set bits before each
512-bit block lead from a position in one level to the next, so any single id
is read without decoding its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.llm.common import map_batches
from flightlens.llm.tokens import token_batches

BLOCK = 512
SEGMENT_IDS = 1 << 20
SEGMENT = ("part int, part_start bigint, n_ids bigint, doc_ids array<bigint>, doc_ends array<bigint>, "
           "levels array<struct<chunks binary, more binary, ranks binary>>")


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a segment. No ids give one empty level."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.uint32) if len(more) else np.zeros(0, np.uint32)
        ranks = np.concatenate([np.zeros(1, np.uint32), np.cumsum(ones, dtype=np.uint32)])
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": bits.tobytes(),
                       "ranks": ranks.astype("<u4").tobytes()})
        if not more.any():
            return levels
        rest = rest[more] >> 8


def decode_levels(levels: list) -> np.ndarray:
    """All ids of a segment, in order."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").astype(bool)
        chunks[more] |= ids << 8
        ids = chunks
    return ids


def id_at(levels: list, position: int) -> int:
    """One id of a segment, reading one byte and at most one block's bits in each level."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][position] << (8 * depth)
        if not level["more"][position >> 3] >> (position & 7) & 1:
            break
        block = position // BLOCK
        bits = int.from_bytes(level["more"][block * BLOCK // 8:position // 8 + 1], "little")
        before = bits & ((1 << position % BLOCK) - 1)
        position = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little") + before.bit_count()
    return value


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part, start = TaskContext.get().partitionId(), 0
    doc_ids, ends, ids, held = [], [], [], 0

    def segment() -> pd.DataFrame:
        values = np.frombuffer(b"".join(ids), "<u4")
        return pd.DataFrame({"part": [part], "part_start": [start], "n_ids": [held], "doc_ids": [doc_ids],
                             "doc_ends": [ends], "levels": [encode_levels(values)]})

    for batch in batches:
        for doc_id, one in zip(batch["doc_id"], batch["ids"]):
            doc_ids.append(doc_id)
            ids.append(one)
            held += len(one) // 4
            ends.append(held)
            if held >= SEGMENT_IDS:
                yield segment()
                start += held
                doc_ids, ends, ids, held = [], [], [], 0
    if doc_ids:
        yield segment()


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the ids of every ``doc_id``'s whole ``text`` and ``end_id`` in ascending doc_id order.

    A null text is written as the end id alone; rows repeated under one id are
    written each. No documents give files without segments.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, lambda batches: _segments(token_batches(batches, tokenizer_path, end_id)), SEGMENT).write.parquet(path)


def _segment_table(spark: SparkSession, path: str) -> DataFrame:
    """The segments with ``start``, the ids in all segments before."""
    segments = spark.read.schema(SEGMENT).parquet(path)
    totals = segments.groupBy("part").agg(F.sum("n_ids").alias("_n"))  # one row per written file
    before = F.sum("_n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("part", F.coalesce(before, F.lit(0)).alias("_offset"))
    return segments.join(F.broadcast(offsets), "part").withColumn("start", F.col("_offset") + F.col("part_start"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                raw = decode_levels(row.levels).astype("<u4").tobytes()
                ends = np.asarray(row.doc_ends, np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({"doc_id": row.doc_ids, "start": row.start + starts,
                                    "ids": [raw[4 * a:4 * b] for a, b in zip(starts, ends)]})

    columns = _segment_table(spark, path).select("start", "doc_ids", "doc_ends", "levels")
    return map_batches(columns, documents, "doc_id bigint, start bigint, ids binary")


def read_ids_at(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """``position`` and ``token_id`` for each row of ``positions`` that lies within the files."""

    @F.udf("bigint")
    def lookup(levels, position):
        return id_at(levels, position)

    segments = _segment_table(spark, path)
    inside = (F.col("position") >= F.col("start")) & (F.col("position") < F.col("start") + F.col("n_ids"))
    return (segments.join(F.broadcast(positions.select("position")), inside)
            .select("position", lookup("levels", F.col("position") - F.col("start")).alias("token_id")))
