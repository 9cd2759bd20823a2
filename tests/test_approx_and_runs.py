"""Approximate reports within their error bounds, graph groups, round trip, reruns."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd

from flightlens import jobs
from flightlens.plans import batch
from tests.conftest import data_root


def booking(folder="sf0.01") -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_root(), folder, "booking.parquet"))


def test_approx_distinct_customers(spark, sf001):
    b = booking()
    exact = b.groupby("sch_leg_orig_cd", dropna=False).cust_id.nunique()
    got = {r.sch_leg_orig_cd: r.approx_customers
           for r in jobs.approx_distinct_customers_by_station(spark, sf001).collect()}
    assert len(got) == len(exact)
    for station, n in exact.items():
        key = None if isinstance(station, float) and math.isnan(station) else station
        assert abs(got[key] - n) <= 0.05 * n


def test_profile_columns_approx(spark, sf001):
    exact = {r.column_name: r for r in jobs.profile_columns(spark, sf001).collect()}
    approx = {r.column_name: r for r in jobs.profile_columns_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        assert (a.rows, a.non_null, a.min_value, a.max_value) == (e.rows, e.non_null, e.min_value, e.max_value)
        assert abs(a.approx_distinct - e.distinct_values) <= 0.05 * e.distinct_values


def test_station_delay_quantiles(spark, sf001):
    legs = pd.read_parquet(os.path.join(data_root(), "sf0.01", "flight_leg_snapshot.parquet"))
    legs = legs[legs.dprt_delay_minutes.notna()]
    got = {r.sch_leg_orig_cd: r for r in jobs.station_delay_quantiles(spark, sf001).collect()}
    for station, grp in legs.groupby("sch_leg_orig_cd"):
        values = np.sort(grp.dprt_delay_minutes.to_numpy())
        n = len(values)
        row = got[station]
        assert row.n_legs == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= 0.01 * n + 1e-9


def test_busiest_routes(spark, sf001):
    b = booking()
    counts = b.groupby(["sch_leg_orig_cd", "sch_leg_dest_cd"]).size().sort_values(ascending=False)
    got = jobs.busiest_routes_approx(spark, sf001).collect()
    assert len(got) == min(20, len(counts))
    n = len(b)
    for r in got:
        assert abs(r.approx_rows - counts[(r.sch_leg_orig_cd, r.sch_leg_dest_cd)]) <= 0.001 * n
    twentieth = counts.iloc[min(20, len(counts)) - 1]
    reported = {(r.sch_leg_orig_cd, r.sch_leg_dest_cd) for r in got}
    for route, c in counts.items():
        if c > twentieth + 0.002 * n:
            assert route in reported


def test_companion_groups_against_union_find(spark, sf001):
    b = booking()
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c in b.cust_id.dropna():
        parent.setdefault(c, c)
    first: dict[tuple, str] = {}
    for c, p, d in b[["cust_id", "pnr", "pnr_creation_dt"]].dropna().itertuples(index=False):
        if (p, d) in first:
            x, y = find(first[(p, d)]), find(c)
            if x != y:
                parent[max(x, y)] = min(x, y)
        else:
            first[(p, d)] = c
    exp = pd.DataFrame({"cust_id": list(parent)})
    exp["root"] = exp.cust_id.map(find)
    exp["group_id"] = exp.groupby("root").cust_id.transform("min")
    exp["group_size"] = exp.groupby("root").cust_id.transform("count")
    got = jobs.companion_groups(spark, sf001).toPandas()
    merged = got.merge(exp, on="cust_id", suffixes=("", "_e"))
    assert len(got) == len(exp) == len(merged)
    assert (merged.group_id == merged.group_id_e).all() and (merged.group_size == merged.group_size_e).all()


def test_feed_csv_round_trip(spark, sf0001):
    out = jobs.feed_csv_round_trip(spark, sf0001).collect()
    assert len(out) == 95
    assert all(r.same_values for r in out)
    for r in out:
        src = pd.read_parquet(os.path.join(sf0001, f"{r.table_name}.parquet"), columns=[r.column_name])
        col = src[r.column_name]
        nulls = col.isna() | (col.astype(str) == "") if col.dtype == object else col.isna()
        assert r.rows_read == len(src) and r.null_count == int(nulls.sum())


def test_rerun_reuses_saved_outputs(spark, sf0001):
    out_dir = batch.standing_dir(spark, sf0001 + "/")
    try:
        batch.run_batch(spark, sf0001, out_dir, stop_after=4)
        raise AssertionError("the run should have stopped")
    except batch.StopRun:
        pass
    resumed = {r.table_name: r.status for r in jobs.rerun_after_stop(spark, sf0001).collect()}
    assert list(resumed.values()).count("reused") == 4
    again = {r.table_name: r.status for r in jobs.rerun_after_stop(spark, sf0001).collect()}
    assert set(again.values()) == {"reused"}
    assert len(again) == len(batch.STEPS)


def test_booking_sample_is_stable(spark, sf001):
    a = jobs.booking_sample(spark, sf001)
    from flightlens.operators.relational import sample_rows
    from flightlens.plans import warehouse as wh
    moved = spark.read.parquet(os.path.join(sf001, "booking.parquet")).repartition(5)
    b = sample_rows(moved, 0.2, 99, keys=wh.segment_id()).select(*wh.BOOKING_COLUMNS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.count() / booking().shape[0]
    assert 0.15 < share < 0.25
