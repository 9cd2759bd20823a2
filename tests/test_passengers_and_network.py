"""Double bookings, cabins at check-in, period counts, return rates, revenue by place, station weights, the booking history."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlens import jobs
from flightlens.operators.relational import as_of_join, overlapping_pairs
from flightlens.plans import booking_store, network, passengers
from tests.conftest import data_root
from tests.frames import assert_same_rows, duckdb_frame

STATED = {"impossible_itineraries": passengers.IMPOSSIBLE_ITINERARIES_SQL, "cabin_at_checkin": passengers.CABIN_AT_CHECKIN_SQL,
          "time_to_next_trip": passengers.TIME_TO_NEXT_TRIP_SQL, "revenue_by_geography": network.REVENUE_BY_GEOGRAPHY_SQL}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", STATED)
def test_job_equals_its_sql(spark, folder, name):
    data_dir = os.path.join(data_root(), folder)
    actual = getattr(jobs, name)(spark, data_dir).toPandas()
    expected = duckdb_frame(data_dir, STATED[name])
    assert folder == "odd" or len(expected)
    assert_same_rows(actual, expected)


def test_period_counts_are_close(spark, sf001):
    found = jobs.customers_in_period(spark, sf001).collect()
    exact = {(str(r[0])[:10], str(r[1])[:10], r[2]): r[3]
             for r in duckdb_frame(sf001, passengers.CUSTOMERS_IN_PERIOD_SQL).itertuples(index=False)}
    assert {(str(r[0]), str(r[1]), r[2]) for r in found} == set(exact)
    assert all(abs(r[3] - exact[str(r[0]), str(r[1]), r[2]]) <= max(1, 0.05 * exact[str(r[0]), str(r[1]), r[2]]) for r in found)


def test_station_weights_solve_their_equations(spark):
    links = [("A", "B", 3), ("B", "A", 1), ("B", "C", 1), ("A", "A", 2), ("D", "C", 5)]
    found = {r[0]: (r[1], r[2]) for r in network.station_importance(
        spark.createDataFrame(links, "orig_cd string, dest_cd string, n_journeys bigint")).collect()}
    a, b, c, d = (found[k][0] for k in "ABCD")
    base = 0.15 / 4 + 0.85 * c / 4  # nothing leaves C, so it passes on to all
    assert np.allclose([a, b, c, d], [base + 0.85 * (0.4 * a + b / 2), base + 0.85 * 0.6 * a, base + 0.85 * (b / 2 + d), base])
    assert abs(a + b + c + d - 1) < 1e-12 and found["C"][1] == 6 and found["D"][1] == 0
    assert network.station_importance(spark.createDataFrame([], "orig_cd string, dest_cd string, n_journeys bigint")).count() == 0


def test_overlaps_equal_comparing_all_spans(spark):
    random = np.random.default_rng(1)
    spans = [(int(random.integers(5)), k, int(a := random.integers(-500, 500)), int(a + random.integers(1, 200))) for k in range(200)]
    found = overlapping_pairs(spark.createDataFrame(spans, "who int, id int, a int, b int"), "who", "id", "a", "b", 60).collect()
    expected = {(x[1], y[1]) for x in spans for y in spans if x[0] == y[0] and (x[2], x[1]) < (y[2], y[1]) and y[2] < x[3]}
    assert len(found) == len(expected) and {(r["first"]["id"], r["second"]["id"]) for r in found} == expected


def test_state_at_the_moment_of_an_event(spark):
    states = spark.createDataFrame([("a", 5, 1, "x"), ("a", 5, 2, None), ("a", 9, 1, "z"), (None, 1, 1, "n"), ("a", None, 1, "n")],
                                   "k string, t int, o int, v string")
    events = spark.createDataFrame([("a", 4), ("a", 5), ("a", 8), ("a", 8), ("a", 9), ("a", None), (None, 9), ("b", 9)], "k string, at int")
    found = as_of_join(events, states, ["k"], "at", "t", [F.col("o")], ["o", "v"]).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        ("a", 4, None, None), ("a", 5, 2, None), ("a", 8, 2, None), ("a", 8, 2, None), ("a", 9, 1, "z"), ("a", None, None, None),
        (None, 9, None, None), ("b", 9, None, None)]))


def test_history_grows_only_by_new_lines(spark, sf001):
    folder = tempfile.mkdtemp(prefix="history-")
    facts = jobs.fact_booking(spark, sf001).limit(50)
    delivered = jobs.booking_feed_load(spark, sf001)
    first, later = delivered.where("line_no % 3 <> 0"), delivered

    def apply(rows):
        return booking_store.append_deliveries(spark, booking_store.open_history(facts, folder, "v1"), rows)

    assert apply(first).count() == apply(first).count() == 50 + first.count()
    assert apply(later).count() == apply(later).count() == 50 + later.count()
    lines = apply(first).where("source = 'delivery'").select("file_name", "line_no")
    assert lines.distinct().count() == lines.count() == later.count() > first.count()
    assert booking_store.open_history(facts, folder, "v2") != booking_store.open_history(facts, folder, "v1")


def test_a_key_keeps_one_whole_ticket(spark, sf001):
    reduced, tickets = jobs.ticket_row_per_key(spark, sf001), jobs.fact_ticket(spark, sf001)
    assert reduced.count() == tickets.select(*reduced.columns[:6]).distinct().count()
    assert {str(tuple(r)) for r in reduced.collect()} <= {str(tuple(r)) for r in tickets.select(*reduced.columns).collect()}
