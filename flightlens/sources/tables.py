"""Loading the stored feed tables from a data folder.

A data folder holds one Parquet table per feed, named ``<table>.parquet``
(a single file or a folder of part files). Reads are lazy, so Catalyst
prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the feed tables of one data folder.

    ``Tables(spark, path).booking`` is the booking table; each access builds a
    fresh lazy scan, so unused tables are never read.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)
