"""Exact duplicates: group documents whose whole texts are equal.

Texts are compared after lower-casing A-Z. Copies combine in three steps, each
of which groups by the full text beside its digest: within a task, within a
salted digest group, then across salts. A text held by a third of all rows
therefore reaches the last step as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import ascii_lower, attach, stored, text_or_empty, with_key

SALTS = 16


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = SALTS) -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the largest id is kept. A null text counts as
    empty, so null and empty texts form one group. Rows repeated under one id
    count separately in ``group_size`` and share ``kept``. No rows give no rows.
    """
    text = ascii_lower(text_or_empty(text_col))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text")).select(
        "_id", "_text", F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256"))
    # A task has one salt, so all its copies of a text still leave it as one row.
    salted = (rows.withColumn("_salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
              .groupBy("text_sha256", "_salt", "_text")
              .agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    groups = stored(salted.groupBy("text_sha256", "_text")
                    .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
                    .drop("_text"), "exact-groups")
    if not groups.groupBy("text_sha256").count().where("count > 1").isEmpty():
        raise ValueError("two different texts share one SHA-256 digest")
    found = attach(rows.select("_id", "text_sha256"), groups, "text_sha256", "group_size", "_id")
    return found.select(F.col("_id").alias(id_col), "keep_id", "group_size",
                        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each different text; columns unchanged.

    Rows repeated under the same id are reduced to one as well; a null id is no
    id, so rows with it are told apart by their texts.
    """
    keyed = with_key(docs, id_col, text_col)
    kept = stored(exact_duplicates(keyed, "_key", text_col).where("kept").select("_key"), "exact-kept")
    survivors = keyed.join(kept, "_key", "left_semi")
    repeated = not kept.groupBy("_key").count().where("count > 1").isEmpty()
    return (survivors.dropDuplicates(["_key"]) if repeated else survivors).select(*docs.columns)
