"""Hand-built rows for the rules that are easy to get wrong.

All rows below are made up for the tests; ids, codes and dates are invented.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from flightlens.operators import profiling as pf
from flightlens.operators.quality import check_key
from flightlens.plans import features as ft
from flightlens.plans import warehouse as wh
from flightlens.sources import schemas


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def booking_row(**kw):
    base = dict(pnr="PNR001", pnr_creation_dt="2014-01-01", cust_id="000000000001",
                bk_active_tm="2014-01-01 00:00:00", bk_inactive_tm=None, flt_num=12, carrier_cd="ZZ",
                flt_leg_dprt_dt="2014-06-01", flt_leg_dprt_tm="2014-06-01 10:00:00", flt_leg_arrv_tm=None,
                sch_leg_orig_cd="AAA", sch_leg_dest_cd="BBB", cabin="Y", **{"class": "Y"}, num_pax=1,
                action_cd="HK", seg_num=1, conn_next=0, conn_prev=0)
    base.update(kw)
    return tuple(base[f.name] for f in schemas.BOOKING.fields)


def leg_row(**kw):
    base = dict(flt_num="12", carrier_cd="ZZ", flt_leg_dprt_dt="2014-06-01", sch_leg_orig_cd="AAA",
                sch_leg_dest_cd="BBB", flt_leg_dprt_tm="2014-06-01 10:00:00", flt_leg_arrv_tm=None,
                cnxl_ind=0, sch_flt_minutes=60, act_dprt_tm=None, dprt_delay_ind=0, dprt_delay_minutes=0,
                act_arrv_tm=None, arrv_delay_minutes=None, seat_cnt=100, pax_cnt=50, child_cnt=0)
    base.update(kw)
    return tuple(base[f.name] for f in schemas.FLIGHT_LEG.fields)


def geo_rows(spark, points):
    rows = [(code, "D", "AIRPORT", "C", "CITY", "CC", "COUNTRY", lat, lon, "R", "G", "UTC", "SUB")
            for code, lat, lon in points]
    return frame(spark, schemas.GEO, rows)


def test_customer_rules_and_fix(spark):
    rows = [("1", 13, 5, 1970, "M", "N"), ("2", None, 32, 1970, "F", "N"), ("3", 5, 5, 1970, None, "N")]
    bad = frame(spark, schemas.CUSTOMER, rows)
    assert wh.dim_customer(bad).count() == 0
    good = frame(spark, schemas.CUSTOMER, rows[1:])
    dim = {r.cust_id: r for r in wh.dim_customer(good).collect()}
    assert dim["2"].birth_dd is None and dim["3"].gender == "NA"
    report = {r.check_name: r for r in wh.customer_quality_report(good).collect()}
    assert report["fix_birth_dd"].violations == 1 and not report["fix_birth_dd"].failed
    assert report["rule_birth_dd"].violations == 0 and not report["rule_birth_mm"].failed


def test_future_pnr_rate(spark):
    future = booking_row(pnr_creation_dt="2014-08-01")
    ok = booking_row()
    fails = frame(spark, schemas.BOOKING, [future] + [ok] * 999)
    passes = frame(spark, schemas.BOOKING, [future] + [ok] * 1999)
    assert wh.fact_booking(fails).count() == 0
    assert wh.fact_booking(passes).count() == 2000


def test_latest_version_and_null_segment(spark):
    rows = [booking_row(bk_inactive_tm="2014-07-01 00:00:00", cabin="F"),
            booking_row(bk_inactive_tm="2014-07-02 00:00:00", cabin="J"),
            booking_row(bk_inactive_tm=None, cabin="Y"),
            booking_row(cust_id=None, cabin="F"), booking_row(cust_id=None, cabin="J")]
    facts = wh.with_booking_keys(frame(spark, schemas.BOOKING, rows))
    latest = {r.psj_id: r for r in wh.latest_versions(facts).collect()}
    assert len(latest) == 2
    assert latest["000000000001PNR0012014-01-012014-06-01AAABBB"].cabin == "J"
    assert latest[None].cabin == "J"


def test_leg_id_keeps_text_flight_number(spark):
    legs = wh.dim_flight_leg(frame(spark, schemas.FLIGHT_LEG, [leg_row(flt_num="0012")]))
    facts = wh.with_booking_keys(frame(spark, schemas.BOOKING, [booking_row(flt_num=12)]))
    assert legs.first().flight_leg_id != facts.first().flight_leg_id


def test_distance_and_haul(spark):
    legs = wh.dim_flight_leg(frame(spark, schemas.FLIGHT_LEG, [
        leg_row(sch_leg_orig_cd="AAA", sch_leg_dest_cd="BBB"),
        leg_row(sch_leg_orig_cd="AAA", sch_leg_dest_cd="XXX")]))
    geo = geo_rows(spark, [("AAA", 0.0, 0.0), ("BBB", 0.0, 90.0)])
    out = {r.sch_leg_dest_cd: r for r in wh.flight_master(legs, geo).collect()}
    assert math.isclose(out["BBB"].orig_dest_dist, 6220.3482, abs_tol=1e-3)
    assert out["BBB"].haul_type == "L"
    assert out["XXX"].orig_dest_dist is None and out["XXX"].haul_type == "S"
    assert out["XXX"].location_id == "XXX" and out["XXX"].city_desc_dest is None


def travel_rows(spark, rows):
    schema = ("cust_id string, pnr string, pnr_creation_dt string, psj_id string, "
              "flt_leg_dprt_tm string, flt_leg_dprt_ts date, sch_leg_orig_cd string, "
              "sch_leg_dest_cd string, ind_flt_leg_dprt_p1y boolean, rev_amt float, haul_type string, "
              "dprt_delay_ind bigint")
    return spark.createDataFrame(rows, schema)


def _flown(cust, pnr, day, orig, dest, p1y=True, rev=10.0, haul="S", delay=0):
    import datetime
    d = datetime.date.fromisoformat(day)
    return (cust, pnr, "2014-01-01", f"{cust}{pnr}{day}{orig}{dest}", f"{day} 10:00:00", d, orig, dest,
            p1y, rev, haul, delay)


def test_last_five_delays(spark):
    days = ["2014-01-0%d" % i for i in range(1, 8)]
    flags = [1, 1, 0, 0, 1, 0, 1]
    rows = [_flown("c1", f"P{i}", d, "AAA", "BBB", delay=f) for i, (d, f) in enumerate(zip(days, flags))]
    out = ft.customer_travel_features(travel_rows(spark, rows)).first()
    assert out.cmcnt_seg_depdly_l5s == 2


def test_trip_destination_and_favourite(spark):
    rows = [
        _flown("c1", "T1", "2014-01-01", "A", "B"),
        _flown("c1", "T2", "2014-01-01", "A", "B"), _flown("c1", "T2", "2014-01-05", "B", "A"),
        _flown("c1", "T3", "2014-01-01", "A", "B"), _flown("c1", "T3", "2014-01-02", "B", "C"),
        _flown("c1", "T3", "2014-01-03", "C", "B"), _flown("c1", "T3", "2014-01-04", "B", "A"),
    ]
    trips = ft.trip_summary(travel_rows(spark, rows)).collect()
    assert {r.pnr: r.pnrstr_dst_cd for r in trips} == {"T1": "B", "T2": "B", "T3": "B"}
    tie = [_flown("c2", "T1", "2014-01-01", "X", "B"), _flown("c2", "T2", "2014-01-01", "X", "A")]
    assert ft.customer_travel_features(travel_rows(spark, tie)).first().cmstr_mf_dst_cd == "A"


def test_lapsed_and_missing_revenue(spark):
    old = [_flown("c1", "T1", "2012-05-01", "A", "B", p1y=False)]
    out = ft.customer_travel_features(travel_rows(spark, old)).first()
    assert out.cmcnt_seg_tvl_p1y == 0.0 and out.cmpct_lh_seg_tvl_p1y is None
    no_ticket = [_flown("c1", "T1", "2014-05-01", "A", "B", rev=None)]
    assert ft.customer_travel_features(travel_rows(spark, no_ticket)).first().cmsum_rev_tvl_p1y is None


def test_past_year_flag(spark):
    rows = [booking_row(flt_leg_dprt_dt=d, pnr=f"P{i}") for i, d in
            enumerate(["2013-07-31", "2013-08-01", "2014-09-01"])]
    facts = wh.with_booking_keys(frame(spark, schemas.BOOKING, rows))
    empty_t = frame(spark, schemas.TICKET, []).select(*wh.TICKET_COLUMNS)
    empty_c = frame(spark, schemas.CHECKIN, []).select(*wh.CHECKIN_COLUMNS)
    out = {r.flt_leg_dprt_dt: r.ind_flt_leg_dprt_p1y
           for r in wh.segment_master(facts, empty_t, empty_c).collect()}
    assert out == {"2013-07-31": False, "2013-08-01": True, "2014-09-01": True}


def test_station_punctuality_and_heavy_delay(spark):
    legs = wh.dim_flight_leg(frame(spark, schemas.FLIGHT_LEG, [
        leg_row(flt_num="1", flt_leg_dprt_dt="2014-07-30", dprt_delay_minutes=None),
        leg_row(flt_num="2", flt_leg_dprt_dt="2014-07-30", dprt_delay_minutes=0),
        leg_row(flt_num="3", flt_leg_dprt_dt="2014-07-30", dprt_delay_minutes=-5),
        leg_row(flt_num="4", flt_leg_dprt_dt="2014-07-30", dprt_delay_minutes=10),
        leg_row(flt_num="5", flt_leg_dprt_dt="2014-07-31", dprt_delay_minutes=180)]))
    geo = geo_rows(spark, [("AAA", 0.0, 0.0), ("BBB", 0.0, 1.0)])
    out = ft.station_features(wh.flight_master(legs, geo)).first()
    assert math.isclose(out.depstnavg_daily_punc, 0.375)
    assert out.depstncnt_dly_3hr_p1m is None


def test_profile_oddities(spark):
    cust = frame(spark, schemas.CUSTOMER, [("1", 1, 1, 1984, "F", "N"), ("2", 1, 1, 1973, "M", "N"),
                                          ("3", None, None, None, None, "N")])
    members = frame(spark, schemas.MEMBER, [("1", "5", "2015-04-05")])
    profile = ft.customer_profile_features(wh.customer_master(wh.dim_customer(cust), members))
    p = {r.cust_id: r for r in profile.collect()}
    assert p["1"].cmcnt_days_enroll_now == -248
    travel = spark.createDataFrame([], "cust_id string").select(
        "cust_id", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("cmcnt_seg_tvl_p1y", "double"), ("cmsum_rev_tvl_p1y", "double"),
            ("cmcnt_lh_seg_tvl_p1y", "double"), ("cmcnt_seg_depdly_p1y", "double"),
            ("cmcnt_seg_depdly_l5s", "bigint"), ("cmdat_seg_tvl_last", "date"),
            ("cmpct_lh_seg_tvl_p1y", "double"), ("cmcnt_days_last_flt", "int"),
            ("cmstr_mf_dst_cd", "string"), ("cmavg_lead_bkg_flt", "double")]])
    treated = {r.cust_id: r for r in ft.customer_features_treated(
        ft.customer_features_joined(profile, travel)).collect()}
    assert [treated["1"][f"cmind_tier{i}_now"] for i in range(4)] == [0, 0, 0, 0]
    assert [treated[c].cmint_age_now for c in "123"] == [30.0, 41.0, 35.5]
    assert treated["3"].cmcnt_seg_tvl_p1y == 0.0 and treated["3"].cmind_gender_f == 0


def test_flown_flag(spark):
    facts = wh.with_booking_keys(frame(spark, schemas.BOOKING, [booking_row(pnr="P1"), booking_row(pnr="P2")]))
    checkins = frame(spark, schemas.CHECKIN, [
        ("2014-06-01", 12, "ZZ", "AAA", None, 1, "1A", None, "Y", "WEB", "000000000001", "P1", "2014-01-01"),
        ("2014-06-01", 12, "ZZ", "AAA", None, 1, None, None, "Y", "WEB", "000000000001", "P2", "2014-01-01"),
    ]).select(*wh.CHECKIN_COLUMNS)
    tickets = frame(spark, schemas.TICKET, []).select(*wh.TICKET_COLUMNS)
    out = {r.pnr: r.travel_flag for r in wh.segment_master(facts, tickets, checkins).collect()}
    assert out == {"P1": True, "P2": False}


def test_ticket_fan_out_and_key_check(spark):
    t = ("1", "2014-01-01", "2014-06-01", "1", "AAA", "AAA", "XX", 10.0, "USD", "Y", "ZZ", "ZZ", 12,
         "AAA", "BBB", "Y", None, "AAABBB", "2014-06-01", 5.0, 1.0, "000000000001", "PNR001", "2014-01-01")
    tickets = frame(spark, schemas.TICKET, [t, t])
    facts = wh.with_booking_keys(frame(spark, schemas.BOOKING, [booking_row()]))
    checkins = frame(spark, schemas.CHECKIN, []).select(*wh.CHECKIN_COLUMNS)
    assert wh.segment_master(facts, wh.fact_ticket(tickets), checkins).count() == 2
    check = check_key(tickets, wh.SEGMENT_KEY).first()
    assert (check.rows, check.distinct_keys, check.repeated_keys, check.is_key) == (2, 1, 1, False)


def test_binned_histogram(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (9.0,), (10.0,), (None,)], "v double")
    out = {r.bin_lower: r.n_rows for r in pf.binned_histogram(df, {"v": 10}).collect()}
    assert out == {-10.0: 1, 0.0: 2, 10.0: 1, None: 1}


@pytest.mark.parametrize("parts", [1, 7])
def test_latest_version_independent_of_partitioning(spark, sf0001, parts):
    from flightlens.plans.airline_tables import AirlineTables

    t = AirlineTables.from_folder(spark, sf0001)
    base = wh.latest_versions(t.fact_booking)
    moved = wh.latest_versions(t.fact_booking.repartition(parts))
    assert base.exceptAll(moved).count() == 0 and moved.exceptAll(base).count() == 0
