"""The batch run writes the same tables the individual jobs return."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from flightlens import jobs
from flightlens.plans import batch
from flightlens.sources.sinks import fresh_dir

SAME_AS_JOB = {
    "customer_master": "customer_master",
    "customer_travel_features": "customer_travel_features",
    "customer_features_treated": "customer_features_treated",
    "station_features": "station_features",
    "customer_current": "customer_upsert",
    "booking_latest_versions": "merge_booking_versions",
}


def test_batch_outputs_match_jobs(spark, sf0001):
    manifest = {r.table_name: r for r in batch.run_batch(spark, sf0001, fresh_dir(spark, "batch-test")).collect()}
    assert set(manifest) == {s.name for s in batch.STEPS}
    for table, job in SAME_AS_JOB.items():
        written = spark.read.parquet(manifest[table].path)
        expected = getattr(jobs, job)(spark, sf0001)
        assert written.columns == expected.columns, table
        assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0, table
        assert manifest[table].rows == expected.count()


def test_manifest_names_the_failed_check_behind_empty_outputs(spark, sf0001, tmp_path):
    for table in batch.FEED_TABLES:
        if table != "traveler":
            os.symlink(os.path.join(sf0001, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    traveler = spark.read.parquet(os.path.join(sf0001, "traveler.parquet"))
    one = traveler.agg(F.min("cust_id")).first()[0]
    # Made up for the test: one customer born in month 13.
    month = F.when(F.col("cust_id") == one, 13).otherwise(F.col("birth_mm")).cast(traveler.schema["birth_mm"].dataType)
    traveler.withColumn("birth_mm", month).write.parquet(str(tmp_path / "traveler.parquet"))
    wanted = ["customer_quality_report", "dim_customer", "dim_member", "customer_master"]
    steps = [s for s in batch.STEPS if s.name in wanted]
    found = {r.table_name: r for r in batch.run_batch(spark, str(tmp_path), fresh_dir(spark, "batch-test"), steps=steps).collect()}
    broken = ["customer_quality_report.rule_birth_mm"]
    assert (found["dim_customer"].rows, found["dim_customer"].failed_checks) == (0, broken)
    assert found["customer_master"].failed_checks == broken
    assert found["dim_member"].rows > 0 and found["dim_member"].failed_checks == []
