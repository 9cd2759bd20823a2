"""Shards of nearly equal bytes whose documents have similar metadata.

A k-d tree over the metadata splits the corpus: each node is cut along the
dimension in which its documents are spread widest, at the point that parts its
bytes in the proportion of the shards on either side. The points are found from
histograms which Spark adds up and which narrow down round by round, so the
documents themselves are only moved once, into their shard.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from flightlens.llm.common import stored, text_or_empty

#: A position is a 62-bit number: the metadata value, then digits of the document's own that part equal values.
VALUE_BITS, OWN_BITS = 40, 22
BINS = 1024
#: A cut may miss its place by this share of one shard.
TOLERANCE = 0.0005
#: Documents of a shard are numbered in parts of about this many bytes, so that no shard gathers in one task.
PART_BYTES = 128 << 20
CUT = "shard int, axis int, cut bigint, step int"


def positions(docs: DataFrame, axes: Sequence[str], own: Column) -> Column:
    """Where each document lies along each axis, as an array.

    Numbers keep their order, and texts lie at a hash, so that equal ones are together. Nulls come first.
    """
    numbers = [c for c in axes if isinstance(docs.schema[c].dataType, NumericType)]
    ends = docs.agg(*[f(F.col(f"`{c}`").cast("double")) for c in numbers for f in (F.min, F.max)]).first() if numbers else []
    span = {c: (ends[2 * k], ends[2 * k + 1]) for k, c in enumerate(numbers)}
    found = []
    for c in axes:
        if c in span:
            low, high = span[c]
            share = (F.col(f"`{c}`").cast("double") - F.lit(low)) / F.lit(max((high or 0) - (low or 0), 1e-300))
            value = 1 + F.floor(share * ((1 << VALUE_BITS) - 2))
        else:
            value = F.when(F.col(f"`{c}`").isNotNull(), 1 + F.pmod(F.xxhash64(f"`{c}`"), F.lit((1 << VALUE_BITS) - 1)))
        found.append(F.shiftleft(F.coalesce(value, F.lit(0)).cast("bigint"), OWN_BITS) + own)
    return F.array(*found)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of a few rows known to the driver, written into the plan as one literal."""
    names = [column.split()[0] for column in schema.split(", ")]
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps([dict(zip(names, row)) for row in rows])), f"array<struct<{schema}>>")))


def descend(placed: DataFrame, cuts: list[tuple]) -> DataFrame:
    """Move the documents of each cut node to one of its two sides. ``cuts`` has at most a row for each shard."""
    table = F.broadcast(small_table(placed.sparkSession, cuts, CUT))
    beyond = F.get("_at", F.col("axis")) >= F.col("cut")
    return (placed.withColumnRenamed("_shard", "shard").join(table, "shard", "left")
            .withColumn("_shard", F.col("shard") + F.when(beyond, F.col("step")).otherwise(0)).drop("shard", "axis", "cut", "step"))


def find_cuts(placed: DataFrame, nodes: dict[int, int], slack: float) -> list[tuple]:
    """One cut (see ``CUT``) for each of ``nodes`` (first shard: number of shards) that has documents."""
    spark, dimensions = placed.sparkSession, F.size("_at")
    spread = (placed.select("_shard", "_size", F.posexplode("_at").alias("axis", "at"))
              .groupBy("_shard", "axis").agg(F.min("at").alias("low"), F.max("at").alias("high"), F.sum("_size").alias("bytes")))
    widest, open_, cuts = {}, {}, []
    for r in spread.collect():  # a row for each node and axis
        if r["_shard"] in nodes:
            widest[r["_shard"]] = max(widest.get(r["_shard"], (-1,)), (r["high"] - r["low"], -r["axis"], r["low"], r["high"], r["bytes"]))
    for node, (_, axis, low, high, size) in widest.items():
        step = nodes[node] // 2
        open_[node] = (-axis, low, high, size * step / nodes[node], step)
    while open_:
        table = small_table(spark, [(n, a, low, high, (high - low) // BINS + 1) for n, (a, low, high, _, _) in open_.items()],
                            "_shard int, axis int, low bigint, high bigint, width bigint")
        at = F.get("_at", F.col("axis"))
        bins = (placed.join(F.broadcast(table), "_shard").where(at.between(F.col("low"), F.col("high")))
                .groupBy("_shard", F.expr("(get(_at, axis) - low) div width").alias("bin"))
                .agg(F.min(at).alias("low"), F.max(at).alias("high"), F.sum("_size").alias("bytes")))
        counted: dict[int, list] = {}
        for r in bins.collect():  # at most BINS rows for each node
            counted.setdefault(r["_shard"], []).append((r["low"], r["high"], r["bytes"]))
        for node, found in counted.items():
            axis, _, _, wanted, step = open_.pop(node)
            for low, high, size in sorted(found):
                if wanted <= size:
                    break
                wanted -= size
            if size <= slack or low == high:
                cuts.append((node, axis, low if wanted < size / 2 else high + 1, step))
            else:
                open_[node] = (axis, low, high, wanted, step)
    return cuts


def assign_shards(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30, axes: Sequence[str] = ("lang", "source", "n_chars"),
                  id_col: str = "doc_id", text_col: str = "text", overhead: int = 16) -> DataFrame:
    """Add to ``docs`` a struct ``_place`` of ``size``, ``shard`` and ``slot``, the document's number in its shard.

    ``size`` is the UTF-8 bytes of the text (none for null) and ``overhead``.
    There are ``shards`` shards, or as many as make shards of ``target_bytes``;
    their sizes differ by little more than one document. ``axes`` are number
    or text columns. Slots run from 0 without gaps. Where all metadata is
    equal, a hash of the id parts the documents; rows alike in id, text and
    metadata stay in one shard.
    """
    size = (F.octet_length(text_or_empty(text_col)) + overhead).cast("bigint")
    own = F.pmod(F.xxhash64(f"`{id_col}`", F.crc32(text_or_empty(text_col).cast("binary"))), F.lit(1 << OWN_BITS))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), positions(docs, axes, own).alias("_at"),
                       size.alias("_size"), F.lit(0).alias("_shard"), F.xxhash64(f"`{id_col}`").alias("_hash"))
    placed = stored(rows.drop("_row"), "shard-positions")
    total = placed.agg(F.sum("_size")).first()[0] or 0
    shards = shards or max(1, round(total / target_bytes))
    nodes = {0: shards}
    while nodes := {node: n for node, n in nodes.items() if n > 1}:
        cuts = find_cuts(placed, nodes, TOLERANCE * total / shards)
        placed, rows = descend(placed, cuts), descend(rows, cuts)
        nodes = {side: n for node, _, _, step in cuts for side, n in ((node, step), (node + step, nodes[node] - step))}

    parts = max(1, round(total / shards / PART_BYTES))
    part = F.pmod("_hash", F.lit(parts)).cast("int")
    counts = placed.groupBy("_shard", part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_shard", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    in_part = F.row_number().over(Window.partitionBy("_shard", "_part").orderBy("_hash"))
    numbered = rows.withColumn("_part", part).withColumn("_number", in_part).join(offsets, ["_shard", "_part"])
    place = F.struct(F.col("_size").alias("size"), F.col("_shard").alias("shard"), (F.col("_offset") + F.col("_number") - 1).alias("slot"))
    return numbered.select("_row.*", place.alias("_place"))


def write_shards(docs: DataFrame, path: str, **how) -> None:
    """Write ``docs`` as Parquet with one folder for each shard, ``shard=0`` and so on, and the column ``slot`` added.

    ``how`` goes to :func:`assign_shards`. Columns of ``docs`` named ``shard``,
    ``slot`` or ``size`` are replaced by the document's place and size. No rows
    give an empty table.
    """
    placed = assign_shards(docs, **how)
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot", "size")]
    placed.select(*own, "_place.size", "_place.slot", "_place.shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The written documents; ``schema`` lists the columns wanted, ``shard int`` last."""
    return spark.read.schema(schema).parquet(path)
