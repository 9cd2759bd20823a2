"""The standing history of booking versions, to which each delivery is appended once.

A history belongs to one state of the booking table: it starts with all its
versions and grows by the accepted delivered ones. A delivered version is one
line of one file, so applying a delivery again, also after an interrupted run,
appends only what is missing. One run at a time may append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.plans import batch
from flightlens.plans import warehouse as wh
from flightlens.plans.deliveries import append_new_deliveries
from flightlens.sources.tables import table_path

COLUMNS = ["psj_id", "flight_leg_id", *wh.BOOKING_COLUMNS]


def open_history(facts: DataFrame, folder: str, version: str) -> str:
    """The path of the history in ``folder`` for a ``version`` of the booking table; created from ``facts`` if it is new."""
    spark = facts.sparkSession
    path = batch.completed_outputs(spark, folder).get(("booking_history", version))
    if path is None:
        run_id = batch.new_run_id()
        path = f"{folder}/booking_history/{version}-{run_id}"
        facts.select(*COLUMNS, F.lit("history").alias("source"), F.lit(None).cast("string").alias("file_name"),
                     F.lit(None).cast("bigint").alias("line_no")).write.parquet(path)
        batch.record_output(spark, folder, "booking_history", version, path, run_id)
    return path


def append_deliveries(spark: SparkSession, path: str, delivered: DataFrame) -> DataFrame:
    """Append the accepted ``delivered`` versions that the history lacks, and return it whole."""
    saved = spark.read.parquet(path)
    fresh = append_new_deliveries(saved.where("file_name IS NOT NULL"), delivered)
    fresh.select(*COLUMNS, F.lit("delivery").alias("source"), "file_name", "line_no").write.mode("append").parquet(path)
    return spark.read.schema(saved.schema).parquet(path)


def apply_deliveries(spark: SparkSession, data_dir: str, facts: DataFrame, delivered: DataFrame) -> DataFrame:
    """The data folder's standing history after ``delivered`` has been appended."""
    version = batch.files_fingerprint(spark, table_path(data_dir, "booking"))[:24]
    return append_deliveries(spark, open_history(facts, batch.standing_dir(spark, data_dir), version), delivered)
