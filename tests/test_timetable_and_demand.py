"""Earliest arrivals, demand behind full flights and delivery bursts, each against a plain search."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta

import numpy as np
import pytest

from flightlens import jobs
from flightlens.plans.demand import censored_normal_mean, unconstrained_demand
from flightlens.plans.timetable import departures, earliest_arrival
from tests.conftest import data_root
from tests.frames import duckdb_frame

DAY = datetime(2014, 7, 1)


def journeys_by_exhaustion(legs: list[tuple]) -> dict:
    """Least (arrival, legs) of all journeys, following every leg that can still be caught."""
    best: dict = {}

    def follow(origin, at, ready, taken):
        for start, end, leaves, lands in legs:
            if start == at and leaves >= ready:
                if end != origin:
                    best[origin, end] = min(best.get((origin, end), (lands, taken + 1)), (lands, taken + 1))
                follow(origin, end, lands + 45, taken + 1)

    for origin in {leg[0] for leg in legs}:
        follow(origin, origin, 0, 0)
    return best


@pytest.mark.parametrize("seed", [1, 2])
def test_arrivals_equal_following_every_journey(spark, seed):
    random = np.random.default_rng(seed)
    legs = []
    for _ in range(45):
        start, end = (str(x) for x in random.choice(list("ABCDEFG"), 2, replace=False))
        leaves = int(random.integers(0, 95)) * 15
        legs.append((start, end, leaves, leaves + int(random.integers(2, 14)) * 15))

    def clock(minutes):
        return str(DAY + timedelta(minutes=minutes))

    rows = [(k, "2014-07-01 00:00:00", str(k), "ZZ", "2014-07-01", a, b, clock(t), clock(u), 0) for k, (a, b, t, u) in enumerate(legs)]
    rows += [(900, "2014-07-01 00:00:00", "900", "ZZ", "2014-07-01", "A", "X", clock(0), clock(60), 0),  # cancelled later
             (901, "2014-07-01 09:00:00", "900", "ZZ", "2014-07-01", "A", "X", clock(0), clock(60), 1),
             (902, "2014-07-01 00:00:00", "902", "ZZ", "2014-07-01", "A", "Y", clock(60), clock(60), 0),  # takes no time
             (903, "2014-07-01 00:00:00", "903", "ZZ", "2014-07-01", "A", "Y", clock(60), None, 0),
             (904, "2014-07-01 00:00:00", "904", "ZZ", "2014-08-01", "A", "Y", clock(0), clock(60), 0)]
    snapshots = spark.createDataFrame(rows, (
        "snapshot_id bigint, snapshot_tm string, flt_num string, carrier_cd string, flt_leg_dprt_dt string, sch_leg_orig_cd string, "
        "sch_leg_dest_cd string, flt_leg_dprt_tm string, flt_leg_arrv_tm string, cnxl_ind bigint"))
    found = earliest_arrival(departures(snapshots, "2014-07-01", "2014-07-31")).collect()
    expected = journeys_by_exhaustion(legs)
    assert max(n for _, n in expected.values()) > 2 and len(found) == len(expected)
    assert {(r["orig_cd"], r["dest_cd"]): (r["arrival_tm"], r["n_legs"]) for r in found} == {
        pair: (DAY + timedelta(minutes=lands), n) for pair, (lands, n) in expected.items()}


def test_no_legs_no_arrivals(spark, sf0001):
    log = spark.read.parquet(os.path.join(sf0001, "leg_snapshot_log.parquet"))
    assert earliest_arrival(departures(log, "1999-01-01", "1999-01-31")).count() == 0


def log_likelihood(mean, spread, values, counts, full):
    total = 0.0
    for y, n, limit in zip(values, counts, full):
        z = (y - mean) / spread
        total += n * (math.log(0.5 * math.erfc(z / math.sqrt(2))) if limit else -z * z / 2 - math.log(spread))
    return total


@pytest.mark.parametrize("values, counts, full", [
    ([90, 100, 120, 130], [3, 2, 1, 4], [False, False, False, True]),
    ([80, 95, 110], [1, 1, 9], [False, False, True]),
    ([100, 101, 60], [5, 5, 3], [False, False, True]),
    ([10, 180, 150, 170], [1, 1, 2, 1], [False, False, True, True])])
def test_no_other_normal_is_likelier(values, counts, full):
    mean = censored_normal_mean(values, counts, full)
    spreads = np.exp(np.linspace(-2, 7, 4000))

    def best(m):
        return max(log_likelihood(m, s, values, counts, full) for s in spreads
                   if all(not f or (y - m) / s < 35 for y, f in zip(values, full)))

    assert all(best(mean) >= best(mean + shift) for shift in (-5, -0.5, 0.5, 5))


def test_demand_recovers_what_full_flights_hide(spark):
    random = np.random.default_rng(3)
    wanted = np.rint(random.normal(150, 25, 4000)).astype(int)
    row = ("2014-06-10", "A", "B", 0)
    legs = [(*row, int(min(x, 160)), 160) for x in wanted]
    legs += [("2014-05-10", "A", "B", 0, 50, 90), ("2014-05-11", "A", "B", None, 60, 90),  # never full
             ("2014-04-10", "A", "B", 0, 90, 90), ("2014-04-11", "A", "B", 0, 70, 90),  # one exact load only
             ("2014-04-11", "A", "B", 1, 10, 90), ("2014-09-11", "A", "B", 0, 10, 90), ("2014-04-11", "A", "B", 0, None, 90)]
    found = {r["month"]: r for r in unconstrained_demand(spark.createDataFrame(legs, (
        "flt_leg_dprt_dt string, sch_leg_orig_cd string, sch_leg_dest_cd string, cnxl_ind bigint, pax_cnt bigint, seat_cnt bigint"))).collect()}
    assert set(found) == {"2014-04", "2014-05", "2014-06"}
    assert abs(found["2014-06"]["mean_demand"] - 150) < 2 and found["2014-06"]["mean_pax"] < 146
    assert found["2014-05"]["mean_demand"] == found["2014-05"]["mean_pax"] == 55
    assert found["2014-04"]["mean_demand"] is None and (found["2014-04"]["n_legs"], found["2014-04"]["n_full"]) == (2, 1)


def bursts_in_order(rows) -> set:
    files: dict = {}
    for feed, name, at in rows:
        files.setdefault((feed, name), []).append(at)
    found = set()
    for key, times in files.items():
        times.sort()
        starts = [k for k, at in enumerate(times) if k == 0 or at - times[k - 1] >= timedelta(hours=1)]
        found |= {(*key, times[a], times[b - 1], b - a) for a, b in zip(starts, [*starts[1:], len(times)])}
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bursts_of_the_delivered_files(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    lines = duckdb_frame(data_dir, "SELECT feed, file_name, arrived_at FROM feed_lines")
    expected = bursts_in_order((r[0], r[1], r[2].to_pydatetime()) for r in lines.itertuples(index=False))
    found = jobs.delivery_bursts(spark, data_dir).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
