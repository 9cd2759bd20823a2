"""Physical plans keep the shapes the jobs are designed for.

Plans are read from ``DataFrame.explain``: no Python evaluation in batch
jobs, no cartesian or nested-loop joins, last-N per key limited before the
shuffle, and deduplication done by aggregation rather than a window.
"""

from __future__ import annotations

import contextlib
import io

import pytest

from flightlens import jobs

LAZY_JOBS = [
    "dim_customer", "fact_booking", "customer_master", "flight_master", "segment_master",
    "customer_profile_features", "trip_summary", "customer_travel_features", "pnr_features",
    "station_features", "customer_features_joined", "customer_features_treated", "feed_rule_report",
    "ticket_key_check", "duplicate_ticket_keys", "booking_sample", "missing_rates",
    "orphan_station_codes", "leg_snapshot_conflicts", "feed_reconciliation", "profile_columns",
    "profile_columns_approx", "value_histogram", "checkin_source_ranking", "binned_histogram",
    "recent_enrollments", "tier_summary", "earliest_members", "station_locations", "route_distances",
    "route_performance", "route_revenue_p1y", "top_customers_by_revenue", "no_show_rate_by_station",
    "checkin_channel_by_tier", "monthly_station_punctuality", "lead_time_histogram",
    "pnr_party_size_distribution", "lapsed_customers", "load_factor_by_route_month",
    "delay_by_departure_hour", "approx_distinct_customers_by_station", "station_delay_quantiles",
    "busiest_routes_approx", "booking_version_churn", "connection_share_by_station",
    "customer_revenue_share", "customer_feed_load", "booking_feed_load", "feed_file_audit",
    "customer_delivery_diff", "customer_upsert", "merge_booking_versions", "assign_segments",
    "segment_tier_crosstab", "cabin_mix_by_route", "enrollment_cohorts", "monthly_route_revenue",
    "booking_pace", "origin_destination_demand", "station_connection_times", "segment_migration",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_and_no_pairwise_joins(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    for node in ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_last_five_limited_before_shuffle(spark, sf0001):
    plan = plan_text(jobs.customer_travel_features(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_latest_version_without_window(spark, sf0001):
    plan = plan_text(jobs.segment_master(spark, sf0001))
    assert "Window " not in plan and "Window(" not in plan


def test_quality_gate_is_a_scalar_subquery(spark, sf0001):
    plan = plan_text(jobs.fact_booking(spark, sf0001))
    assert "Subquery" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(jobs.monthly_station_punctuality(spark, sf0001))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema and all("pax_cnt" not in line and "seat_cnt" not in line for line in schema)
