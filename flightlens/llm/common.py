"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import islice
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.sources.sinks import fresh_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: A key is looked up from a broadcast table when it holds more than one in this many rows.
HEAVY_SHARE = 1000

#: Words of which a Python worker remembers what it worked out. Most words are rare, so remembering
#: more takes memory in every worker and hardly saves time.
REMEMBERED_WORDS = 100_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared working folder and return it read back.

    Cuts the lineage: later stages read the files, so a lost executor never
    causes the work before them to run again.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def forget_late_words(known: dict, most: int) -> None:
    """Keep the fifth of ``most`` words that ``known`` learnt first, which are mostly the commonest."""
    kept = list(islice(known.items(), 1 + most // 5))
    known.clear()
    known.update(kept)


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def with_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``_key``, by which stages find rows again: the id, or a hash of the text where the id is null."""
    of_text = F.xxhash64(text_or_empty(text_col)).cast(docs.schema[id_col].dataType)
    return docs.withColumn("_key", F.coalesce(F.col(id_col), of_text))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    pure_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(pure_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def attach(rows: DataFrame, groups: DataFrame, key: str, size: str, spread_by: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, a stored table with one row per ``key``.

    ``size`` is a column of ``groups`` counting the rows of each key. Keys
    holding more than a thousandth of all rows, of which there are fewer than a
    thousand, are looked up from a broadcast table; their rows then pass the
    shuffled join dealt out by ``spread_by``. So no key, however frequent,
    gathers in one task.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    values = [c for c in groups.columns if c != key]
    packed = groups.select(key, F.struct(*values).alias("_cold"))
    heavy = (groups.where(F.col(size) * HEAVY_SHARE > total)
             .select(key, F.struct(*values).alias("_heavy")))
    dealt = F.when(F.col("_heavy").isNull(), F.lit(0)).otherwise(
        1 + F.pmod(F.xxhash64(spread_by), F.lit(1 << 30)))
    looked_up = rows.join(F.broadcast(heavy), key, "left").withColumn("_dealt", dealt)
    joined = (looked_up.join(packed.withColumn("_dealt", F.lit(0).cast("bigint")), [key, "_dealt"], "left")
              .withColumn("_found", F.coalesce("_heavy", "_cold"))
              .where(F.col("_found").isNotNull()))
    return joined.select(*rows.columns, *[F.col(f"_found.{v}").alias(v) for v in values])


def map_batches(df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                schema: str) -> DataFrame:
    """``mapInPandas`` with this package on the Python path of the tasks' workers."""
    environment = df.sparkSession.sparkContext.environment
    home = str(Path(__file__).resolve().parents[2])
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p and p != home]
    environment["PYTHONPATH"] = os.pathsep.join([home, *paths])
    return df.mapInPandas(function, schema)
