"""Feeds written as headerless CSV and read back with their declared schemas.

This is how the batch run receives its inputs; the round trip checks that
the CSV dialect and the schemas carry every value through unchanged. Column
values are compared as multisets with an order-independent fingerprint (row
count, null count and two independent 64-bit hash sums), computed in one
aggregation pass per side, so the check never shuffles the values
themselves.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from flightlens.sources.csv_feed import read_feed, write_feed


def _normalised(df: DataFrame, schema: StructType) -> DataFrame:
    """Empty text counts as missing, as it does in a CSV field."""
    return df.select(*[
        (F.when(F.col(f"`{f.name}`") != "", F.col(f"`{f.name}`")) if isinstance(f.dataType, StringType)
         else F.col(f"`{f.name}`")).alias(f.name) for f in schema.fields])


def _fingerprint_aggs(schema: StructType) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(schema.fields):
        c = F.col(f"`{f.name}`")
        text = c.cast("string")
        aggs += [
            F.count_if(c.isNull()).alias(f"_n{i}"),
            F.sum(F.when(c.isNotNull(), F.xxhash64(F.lit("a"), text)).cast("decimal(38,0)")).alias(f"_h{i}"),
            F.sum(F.when(c.isNotNull(), F.xxhash64(F.lit("b"), text)).cast("decimal(38,0)")).alias(f"_k{i}"),
        ]
    return aggs


def column_fingerprints(df: DataFrame, schema: StructType) -> DataFrame:
    """One row per column: rows, nulls and the two hash sums of its values."""
    stats = _normalised(df, schema).agg(*_fingerprint_aggs(schema))
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                                 F.col(f"_h{i}").alias("h1"), F.col(f"_k{i}").alias("h2"))
                        for i, f in enumerate(schema.fields)])
    return stats.select(F.col("_rows").alias("rows"), F.inline(entries))


def round_trip_table(spark: SparkSession, name: str, table: DataFrame, schema: StructType,
                     path: str) -> DataFrame:
    """Write ``table`` as feed CSV at ``path``, read it back, compare per column."""
    write_feed(table.select(*[f"`{f.name}`" for f in schema.fields]), path)
    back = read_feed(spark, path, schema)
    before = column_fingerprints(table, schema).alias("b")
    after = column_fingerprints(back, schema).alias("a")
    joined = before.join(after, "column_name")
    same = ((F.col("b.rows") == F.col("a.rows")) & (F.col("b.null_count") == F.col("a.null_count"))
            & F.col("b.h1").eqNullSafe(F.col("a.h1")) & F.col("b.h2").eqNullSafe(F.col("a.h2")))
    return joined.select(F.lit(name).alias("table_name"), "column_name",
                         F.col("a.rows").alias("rows_read"), F.col("a.null_count").alias("null_count"),
                         same.alias("same_values"))


def feed_csv_round_trip(spark: SparkSession, tables: dict[str, DataFrame],
                        schemas: dict[str, StructType], out_dir: str) -> DataFrame:
    """Round trip of every feed through CSV files under ``out_dir``."""
    # The tables are written and read back by concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(schemas)) as pool:
        parts = list(pool.map(
            lambda name: round_trip_table(spark, name, tables[name], schemas[name], f"{out_dir}/{name}"),
            list(schemas)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
