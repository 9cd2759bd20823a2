"""Writing result tables and finding the shared working folder.

Results are written as Parquet by default (columnar, typed, splittable) or as
feed-style CSV. Jobs that must cut lineage or keep streaming state use the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from flightlens.sources.csv_feed import write_feed


def write_table(df: DataFrame, path: str, format: str = "parquet", mode: str = "error") -> None:
    """Persist ``df`` at ``path`` so it can be read back with its schema."""
    if format == "csv":
        write_feed(df, path, mode=mode)
    else:
        df.write.mode(mode).format(format).save(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: a machine-local folder would not
    survive the loss of an executor, so a missing setting raises. In local
    mode every executor is a thread of this one process, so when the setting
    is missing a new folder on this machine is created and recorded in the
    session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="flightlens-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared working folder for one run."""
    return f"{shared_dir(spark)}/flightlens/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared working folder."""
    spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/flightlens/checkpoints")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared working folder and return it read back.

    Later steps read the files, so the work before them never runs again, also
    not when an executor is lost.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
