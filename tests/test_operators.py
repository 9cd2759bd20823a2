"""Generic operators on small hand-built tables (all rows made up for the tests)."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

from pyspark.sql import functions as F

from flightlens.functions.columns import lookback_flags, route_distance
from flightlens.operators import profiling as pf
from flightlens.operators import quality as qa
from flightlens.operators import relational as rel
from flightlens.plans import reports as rp


def test_rule_rates_and_table_diff(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (4,)], "v bigint")
    rep = qa.check_rule_rates(df, [qa.Rule("positive_small", F.col("v") < 3)], 0.5).first()
    assert (rep.violations, rep.rate, rep.failed) == (2, 0.5, True)
    old = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "k string, v bigint")
    new = spark.createDataFrame([("a", 1), ("b", 3), ("d", 4), ("c", None)], "k string, v bigint")
    out = {r.k: (r.change, r.changed_columns) for r in qa.table_diff(old, new, ["k"], ["v"]).collect()}
    assert out == {"b": ("changed", "v"), "d": ("added", "")}


def test_role_lookup_and_route_distance(spark):
    legs = spark.createDataFrame([("A", "B"), ("A", "Z")], "o string, d string")
    geo = spark.createDataFrame([("A", 0.0, 0.0, "Aville"), ("B", 0.0, 90.0, "Btown")],
                                "id string, lat double, lon double, city string")
    both = rel.role_lookup(legs, geo, "id", [("o", ""), ("d", "_dest")])
    assert both.columns == ["o", "d", "lat", "lon", "city", "lat_dest", "lon_dest", "city_dest"]
    out = {r.d: r for r in route_distance(both, ("lat", "lon"), ("lat_dest", "lon_dest")).collect()}
    assert math.isclose(out["B"].orig_dest_dist, 6220.3482, abs_tol=1e-3) and out["B"].haul_type == "L"
    assert out["Z"].orig_dest_dist is None and out["Z"].haul_type == "S"


def test_lookback_flags_month_ends(spark):
    days = ["2013-07-31", "2013-08-01", "2014-05-31", "2014-06-30", "2014-07-24", "2014-07-25"]
    df = spark.createDataFrame([(datetime.date.fromisoformat(d),) for d in days], "d date")
    out = lookback_flags(df, "d", {"p1y": ("months_before", 12), "p1m": ("months", 1),
                                   "p1w": ("days", 7)}).collect()
    got = {str(r.d): (r.p1y, r.p1m, r.p1w) for r in out}
    assert got["2013-07-31"][0] is False and got["2013-08-01"][0] is True
    assert got["2014-05-31"][1] is False and got["2014-06-30"][1] is False
    assert got["2014-07-24"][2] is False and got["2014-07-25"][2] is True


def test_grouped_helpers(spark):
    df = spark.createDataFrame(
        [("k", 1, "x", 10), ("k", 2, "y", 20), ("k", 3, "y", None), ("j", 1, None, 5)],
        "g string, t int, v string, n int")
    fl = {r.g: r for r in rel.first_last_by(df, ["g"], ["t"], {"first_v": ("v", "first"),
                                                              "last_n": ("n", "last")}).collect()}
    assert fl["k"].first_v == "x" and fl["k"].last_n is None
    mf = {r.g: r.v for r in rel.most_frequent(df, ["g"], "v").collect()}
    assert mf == {"k": "y", "j": None}
    roll = {r.t: r.n_sum2 for r in rel.rolling_sum(df.filter("g = 'k'"), ["g"], ["t"], "n", 2, "n_sum2").collect()}
    assert roll == {1: 10, 2: 30, 3: 20}
    stats = rel.attach_group_stats(df, ["g"], {"rows": F.count(F.lit(1))})
    assert sorted(r.rows for r in stats.collect()) == [1, 3, 3, 3]
    glob = rel.attach_global_stats(df, {"total": F.sum("n")})
    assert {r.total for r in glob.collect()} == {35}
    assert rel.dedup_by_key(df, ["g"]).count() == 2


def test_mean_of_rates(spark):
    df = spark.createDataFrame([("s", "d1", True), ("s", "d1", False), ("s", "d2", True)],
                               "s string, day string, ok boolean")
    out = rel.mean_of_rates(df, ["s"], "day", hit=F.col("ok"), counted=F.lit(True), name="r").first()
    assert math.isclose(out.r, 0.75)


def test_frequency_ranking_several_columns(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "y"), (None, "y")], "c1 string, c2 string")
    out = {(r.column_name, r.value): (r.n_rows, r.rank)
           for r in pf.frequency_ranking(df, ["c1", "c2"]).collect()}
    assert out[("c1", "a")] == (2, 1) and out[("c1", None)] == (1, 2) and out[("c1", "b")] == (1, 3)
    assert out[("c2", "y")] == (3, 1) and out[("c2", "x")] == (1, 2)
    top = pf.frequency_ranking(df, "c1", top=1, dropna=True).collect()
    assert [(r.c1, r.rank) for r in top] == [("a", 1)]


def test_locate_stations(spark):
    geo = spark.createDataFrame([("AGP", "Malaga", "Spain"), ("LHR", "London", "UK")],
                                "location_id string, city_desc string, country_desc string")
    assert [tuple(r) for r in rp.locate_stations(geo, ["AGP"]).collect()] == [("AGP", "Malaga", "Spain")]


def test_global_rank_across_partitions(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"), F.col("id")).repartition(7)
    ranked = rel.global_rank(df, [F.col("v").desc(), F.col("id")], "r").toPandas()
    expected = ranked.sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    assert ranked.r.sort_values().tolist() == list(range(1, 5001))
    assert expected.r.tolist() == list(range(1, 5001))


def test_global_rank_with_columns_outside_the_order(spark):
    rows = spark.range(0, 5000, 1, 7).select(F.xxhash64("id").alias("key"), F.rand(3).alias("noise"))
    ranked = rel.global_rank(rows.repartition(9), [F.col("key")])
    assert [r["rank"] for r in ranked.orderBy("key").select("rank").collect()] == list(range(1, 5001))
