"""Properties that must hold whatever the data: idempotence, totals, bounds, round trips."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightlens.operators import profiling as pf
from flightlens.plans import warehouse as wh
from flightlens.plans.airline_tables import AirlineTables


def test_latest_versions_idempotent(spark, sf001):
    facts = AirlineTables.from_folder(spark, sf001).fact_booking
    once = wh.latest_versions(facts)
    twice = wh.latest_versions(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_feature_bounds_and_row_counts(spark, sf001):
    t = AirlineTables.from_folder(spark, sf001)
    travel = t.customer_travel_features
    assert travel.filter(F.col("cmcnt_lh_seg_tvl_p1y") > F.col("cmcnt_seg_tvl_p1y")).count() == 0
    assert travel.filter((F.col("cmpct_lh_seg_tvl_p1y") < 0) | (F.col("cmpct_lh_seg_tvl_p1y") > 1)).count() == 0
    assert travel.select("cust_id").distinct().count() == travel.count()
    n_profile = t.customer_profile_features.count()
    assert t.customer_features_joined.count() == n_profile == t.customer_features_treated.count()


def test_histograms_add_up(spark, sf001):
    treated = AirlineTables.from_folder(spark, sf001).customer_features_treated
    n = treated.count()
    bins = pf.binned_histogram(treated, {"cmcnt_seg_tvl_p1y": 10, "cmsum_rev_tvl_p1y": 50})
    assert {r.column_name: r.total for r in bins.groupBy("column_name").agg(
        F.sum("n_rows").alias("total")).collect()} == {"cmcnt_seg_tvl_p1y": n, "cmsum_rev_tvl_p1y": n}
    shares = pf.value_histogram(treated, ["cmind_gender_f", "cmind_tier0_now"])
    for r in shares.groupBy("column_name").agg(F.sum("share").alias("s"), F.sum("n_rows").alias("c")).collect():
        assert abs(r.s - 1.0) < 1e-9 and r.c == n


# Made-up customer records: text drawn from letters, digits, spaces, commas and quotes.
text = st.text(alphabet=st.sampled_from(list("ab Z9,\"'é")), min_size=0, max_size=8)
number = st.one_of(st.none(), st.integers(min_value=-10**12, max_value=10**12))
record = st.tuples(text.filter(lambda s: s != ""), number, number, number, st.one_of(st.none(), text),
                   st.one_of(st.none(), text))


def _desc_key(values):
    # Greatest first with nulls lowest: sort ascending on (is-present, value) and reverse.
    return tuple((v is not None, v if v is not None else "") for v in values)


# Made-up keyed rows: small key space, nullable ordering columns.
keyed = st.lists(st.tuples(st.one_of(st.none(), st.sampled_from("abc")),
                           st.one_of(st.none(), st.sampled_from(["t1", "t2", "t3"])),
                           st.one_of(st.none(), st.integers(0, 3)),
                           st.one_of(st.none(), st.sampled_from(["x", "y"]))),
                 min_size=1, max_size=30)


@settings(max_examples=5, deadline=None)
@given(keyed)
def test_dedup_latest_matches_brute_force(spark, rows):
    from flightlens.operators.relational import dedup_latest

    df = spark.createDataFrame(rows, "k string, t string, n int, v string")
    got = {r.k: tuple(r) for r in dedup_latest(df, ["k"], ["t", "n"]).collect()}
    expected = {}
    for row in rows:
        best = expected.get(row[0])
        if best is None or _desc_key(row[1:]) > _desc_key(best[1:]):
            expected[row[0]] = row
    assert got == expected


@settings(max_examples=5, deadline=None)
@given(keyed)
def test_last_n_sum_matches_brute_force(spark, rows):
    from flightlens.operators.relational import last_n_sum

    df = spark.createDataFrame(rows, "k string, t string, n int, v string")
    order = [F.col("t").desc_nulls_last(), F.col("v").desc_nulls_last(), F.col("n").desc_nulls_last()]
    got = {r.k: r.s for r in last_n_sum(df, ["k"], order, "n", n=2, name="s").collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: _desc_key((r[1], r[3], r[2])), reverse=True)
        top = [r[2] for r in mine[:2] if r[2] is not None]
        expected[key] = sum(top) if top else None
    assert got == expected
