"""Streaming jobs: final results equal the batch computation, across restarts.

Each test splits a stored table into several Parquet files, streams the first
part, stops, adds the rest and streams again (a restart from the checkpoint);
the final result must equal the same computation over the whole table.
"""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flightlens.functions.columns import is_late
from tests.conftest import data_root


def split_table(spark, src: str, parts: int) -> tuple[str, list[str]]:
    """Write ``src`` as ``parts`` Parquet files into a new folder, held back
    in a staging folder so they can be released one at a time."""
    folder = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    staging = tempfile.mkdtemp(prefix="stream-stage-", dir="/tmp")
    df = spark.read.parquet(src).withColumn("_part", F.abs(F.xxhash64(*spark.read.parquet(src).columns)) % parts)
    df.write.partitionBy("_part").parquet(f"{staging}/all")
    files = []
    for i in range(parts):
        part_dir = f"{staging}/all/_part={i}"
        for name in sorted(os.listdir(part_dir)):
            if name.endswith(".parquet"):
                files.append(os.path.join(part_dir, name))
    return folder, files


def release(files: list[str], folder: str) -> None:
    for i, f in enumerate(files):
        os.link(f, os.path.join(folder, f"part-{len(os.listdir(folder)):05d}-{i}.parquet"))


@pytest.fixture()
def table_dir(spark):
    def make(name: str, parts: int = 3):
        return split_table(spark, os.path.join(data_root(), "sf0.01", f"{name}.parquet"), parts)
    return make


def test_late_rule_matches_batch(spark):
    legs = spark.createDataFrame([(None,), (0,), (5,)], "dprt_delay_minutes bigint")
    assert [r[0] for r in legs.select(is_late("dprt_delay_minutes")).collect()] == [False, False, True]


LINE = "ABC123,2014-08-01,000000000001,2014-08-01 10:00:00,,12,AA,2014-09-01,10:00,12:00,JFK,LAX,Y,Y,1,HK,1,0,0"


def line_files(spark, *files):
    """A folder with one Parquet file of invented delivered booking lines (line_id, line_no, line) for each argument."""
    folder = tempfile.mkdtemp(prefix="stream-lines-", dir="/tmp")
    for k, rows in enumerate(files):
        rows = [(i, "booking", "f1", n, line, pd.Timestamp("2014-08-02")) for i, n, line in rows]
        pd.DataFrame(rows, columns=["line_id", "feed", "file_name", "line_no", "line", "arrived_at"]).to_parquet(
            f"{folder}/part-{k}.parquet", coerce_timestamps="us")
    return folder
