"""Saved runs, the next-year model, refreshed features and quarantined lines on rows with known answers."""

from __future__ import annotations

import datetime
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from flightlens import jobs
from flightlens.operators.quality import table_diff
from flightlens.plans import history
from flightlens.plans.airline_tables import AirlineTables
from tests.conftest import data_root


def test_changes_within_tolerance_are_none(spark):
    schema = "id string, n double, amount double"
    old = spark.createDataFrame([("a", 1.0, 5.0), ("b", 1.0, 5.0), ("c", 1.0, None), ("d", 1.0, None)], schema)
    new = spark.createDataFrame([("a", 1.0, 5.0005), ("b", 2.0, 5.1), ("c", 1.0, 0.0), ("e", 1.0, 1.0)], schema)
    found = table_diff(old, new, ["id"], ["n", "amount"], tolerance={"amount": 0.001}).collect()
    assert sorted(map(tuple, found)) == [("b", "changed", "n,amount"), ("c", "changed", "amount"),
                                         ("d", "removed", ""), ("e", "added", "")]
    assert table_diff(new, new, ["id"], ["n", "amount"], tolerance={"amount": 0.001}).isEmpty()


def test_next_year_model_ranks_unseen_customers_as_well_as_their_flights(spark):
    flown = AirlineTables.from_folder(spark, os.path.join(data_root(), "sf0.1")).flown_segments
    scores, quality = history.next_year_flyer_model(flown)
    found = quality.first()
    flights = history.next_year_flyers(flown).where("held_out")
    by_flights = BinaryClassificationEvaluator(labelCol="flew_next_year", rawPredictionCol="cmcnt_seg_tvl_p1y")
    assert found.customers >= 1000
    assert found.roc_area >= by_flights.evaluate(flights) - 0.02
    assert abs(found.mean_score - found.share_flown) < 0.05
    assert scores.where("NOT score BETWEEN 0 AND 1").isEmpty()


def test_refresh_adds_delivered_customers_and_repeats_itself(spark, sf001):
    first = jobs.delivery_feature_refresh(spark, sf001)
    again = jobs.delivery_feature_refresh(spark, sf001)
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
    added = jobs.customer_delivery_diff(spark, sf001).where("change = 'added'").select("cust_id")
    assert added.count() > 0
    assert added.join(first, "cust_id", "left_anti").isEmpty()


# Made-up delivered lines: the comments tell what is wrong with each.
GOOD_CUSTOMER = "000000000001,2,3,1980,F,N"
BOOKING_TAIL = ",2013-01-28,000000000001,2013-01-28 10:00:00,,5,Z0,2013-03-05,2013-03-05 13:45:00,,AAA,BBB,Y,M,1,HK,2,0,0"
FIRST_FILE = [
    (1, "customer", "c.csv", 1, GOOD_CUSTOMER),
    (2, "customer", "c.csv", 2, "000000000002,13,3,1980,F,N"),  # month 13
    (3, "customer", "c.csv", 3, "000000000003,2"),  # fields missing
    (9, "customer", "c.csv", 4, "000000000004,2"),  # fields missing, but an earlier copy comes later
    (5, "booking", "b.csv", 1, BOOKING_TAIL),  # no locator
    (6, "booking", "b.csv", 2, "ABCDEF" + BOOKING_TAIL),
    (7, "baggage", "x.csv", 1, "?"),  # not one of the two feeds
]
SECOND_FILE = [
    (4, "customer", "c.csv", 4, GOOD_CUSTOMER),
    (10, "customer", "c.csv", 3, GOOD_CUSTOMER),  # a later copy does not mend the first
]
