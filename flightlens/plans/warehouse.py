"""Dimensions, facts and master tables of the airline warehouse.

Inputs are the feed tables as stored (see ``flightlens.sources.schemas``);
every function is a lazy transformation, so a caller composing several of
them gets one Catalyst plan with pruning and pushdown across the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.columns import (
    after_months_before_as_of,
    concat_key,
    departure_hour,
    great_circle_miles,
    haul_type,
    in_range,
    parse_date,
)
from flightlens.operators.quality import Fix, Rule, apply_fixes, gate, quality_report
from flightlens.operators.relational import dedup_latest, join_by_key, lookup
from flightlens.settings import DEFAULTS, Settings

# ---------------------------------------------------------------- quality rules


def customer_fixes() -> list[Fix]:
    """``fix_birth_dd``: a birth day outside 1 to 31 becomes null."""
    return [Fix("fix_birth_dd", "birth_dd", ~in_range("birth_dd", 1, 31),
                F.lit(None).cast("bigint"))]


def customer_rules() -> list[Rule]:
    """Birth month 1 to 12 and birth day 1 to 31, or null; any violation fails."""
    return [
        Rule("rule_birth_mm", in_range("birth_mm", 1, 12) | F.col("birth_mm").isNull()),
        Rule("rule_birth_dd", in_range("birth_dd", 1, 31) | F.col("birth_dd").isNull()),
    ]


def booking_rules(settings: Settings = DEFAULTS) -> list[Rule]:
    """A booking needs a locator (any miss fails) and a creation date on or
    before the as-of date, compared as text (fails at a violation rate)."""
    return [
        Rule("rule_pnr", F.col("pnr").isNotNull()),
        Rule("rule_pnr_dt", F.col("pnr_creation_dt") <= F.lit(settings.as_of),
             fail_rate=settings.future_pnr_rate_limit),
    ]


def customer_quality_report(traveler: DataFrame) -> DataFrame:
    """Fix count and rule violations of the customer feed."""
    return quality_report(traveler, customer_rules(), customer_fixes())


def booking_quality_report(booking: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rule violations of the booking feed."""
    return quality_report(booking, booking_rules(settings))


# ----------------------------------------------------------------- dimensions

def dim_customer(traveler: DataFrame) -> DataFrame:
    """Customer dimension: birth fields after the day fix, gender defaulted.

    Every feed row stays (repeats included); ``gender`` is ``gender_cd`` as
    stored or ``NA``. Returns no rows when a customer rule fails.
    """
    fixed = apply_fixes(traveler, customer_fixes())
    dim = fixed.select("cust_id", "birth_yyyy", "birth_mm", "birth_dd",
                       F.coalesce("gender_cd", F.lit("NA")).alias("gender"))
    return gate(dim, customer_quality_report(traveler))


def dim_member(member: DataFrame) -> DataFrame:
    """Member dimension: the three member columns as stored."""
    return member.select("cust_id", "curr_lvl", "enroll_dt")


GEO_COLUMNS = ["location_id", "location_desc", "location_type", "city_cd", "city_desc",
               "country_cd", "country_desc", "latitude", "longitude", "region_cd", "geog_cd",
               "time_zone_cd", "subregion_desc"]


def dim_geo(geo: DataFrame) -> DataFrame:
    """Geography dimension: the thirteen station columns as stored."""
    return geo.select(*GEO_COLUMNS)


LEG_COLUMNS = ["flt_num", "carrier_cd", "flt_leg_dprt_dt", "sch_leg_orig_cd", "sch_leg_dest_cd",
               "flt_leg_dprt_tm", "flt_leg_arrv_tm", "cnxl_ind", "sch_flt_minutes", "act_dprt_tm",
               "dprt_delay_ind", "dprt_delay_minutes", "act_arrv_tm", "arrv_delay_minutes",
               "seat_cnt", "pax_cnt", "child_cnt"]


def leg_id(flt_num="flt_num"):
    """Flight-leg identifier: carrier, flight number, date, origin and destination."""
    return concat_key("carrier_cd", flt_num, "flt_leg_dprt_dt", "sch_leg_orig_cd", "sch_leg_dest_cd")


def dim_flight_leg(legs: DataFrame) -> DataFrame:
    """Every leg snapshot row with its concatenated ``flight_leg_id``."""
    return legs.select(*LEG_COLUMNS, leg_id().alias("flight_leg_id"))


def flight_leg_latest(snapshots: DataFrame) -> DataFrame:
    """Each flight leg as its last snapshot shows it, with the number of different snapshot times."""
    columns = ["snapshot_tm", "flt_leg_dprt_tm", "flt_leg_arrv_tm", "cnxl_ind", "act_dprt_tm", "act_arrv_tm",
               "dprt_delay_minutes"]
    legs = snapshots.select(leg_id().alias("flight_leg_id"), "snapshot_id", *columns)
    last = dedup_latest(legs, ["flight_leg_id"], ["snapshot_tm", "snapshot_id"])
    times = legs.groupBy("flight_leg_id").agg(F.count_distinct("snapshot_tm").alias("n_snapshots"))
    return last.join(times, "flight_leg_id").select("flight_leg_id", *columns, "n_snapshots")


# ----------------------------------------------------------------------- facts

BOOKING_COLUMNS = ["pnr", "pnr_creation_dt", "cust_id", "bk_active_tm", "bk_inactive_tm", "flt_num",
                   "carrier_cd", "flt_leg_dprt_dt", "flt_leg_dprt_tm", "flt_leg_arrv_tm",
                   "sch_leg_orig_cd", "sch_leg_dest_cd", "cabin", "class", "num_pax", "action_cd",
                   "seg_num", "conn_next", "conn_prev"]

# The six columns that identify one customer on one leg of one reservation.
SEGMENT_KEY = ["cust_id", "pnr", "pnr_creation_dt", "flt_leg_dprt_dt", "sch_leg_orig_cd",
               "sch_leg_dest_cd"]

TRIP_COLUMNS = SEGMENT_KEY[:3]

# Check-ins identify the leg by flight number instead of destination.
CHECKIN_KEY = ["cust_id", "pnr", "pnr_creation_dt", "sch_leg_orig_cd", "flt_leg_dprt_dt", "flt_num"]


def segment_id():
    """``psj_id``: the concatenated segment key."""
    return concat_key(*SEGMENT_KEY)


def with_booking_keys(booking: DataFrame) -> DataFrame:
    """The 19 booking columns plus ``flight_leg_id`` and ``psj_id``."""
    return booking.select(*BOOKING_COLUMNS, leg_id().alias("flight_leg_id"),
                          segment_id().alias("psj_id"))


def fact_booking(booking: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Every booking version with its leg and segment identifiers.

    Returns no rows when a booking rule fails.
    """
    return gate(with_booking_keys(booking), booking_quality_report(booking, settings))


TICKET_COLUMNS = ["tkt_num", "issued_dt", "rev_update_dt", "coupon_num", "point_of_issue_cd",
                  "pos_country_cd", "rev_tkt_ind", "mktg_flt_num", "sch_leg_orig_cd",
                  "sch_leg_dest_cd", "flt_leg_dprt_dt", "rev_amt", "fuel_surcharge_amt", "cust_id",
                  "pnr", "pnr_creation_dt"]


def fact_ticket(ticket: DataFrame) -> DataFrame:
    """Every ticket coupon with the sixteen columns used downstream."""
    return ticket.select(*TICKET_COLUMNS)


CHECKIN_COLUMNS = ["flt_leg_dprt_dt", "flt_num", "sch_leg_orig_cd", "ckin_seq_num", "ckin_pax_num",
                   "seat", "ckin_tm", "ckin_source", "cust_id", "pnr", "pnr_creation_dt"]


def fact_checkin(checkin: DataFrame) -> DataFrame:
    """Every check-in without the carrier and class columns."""
    return checkin.select(*CHECKIN_COLUMNS)


# -------------------------------------------------------------------- masters

def customer_master(customers: DataFrame, members: DataFrame) -> DataFrame:
    """Each customer-dimension row with its tier and enrolment date.

    A left join on ``cust_id``: repeated rows on either side multiply and
    non-members get null tier and date.
    """
    return join_by_key(customers, members.select("cust_id", "curr_lvl", "enroll_dt"), ["cust_id"])


def flight_master(legs: DataFrame, geo: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Every leg with origin and destination geography, distance, haul and hour.

    ``legs`` is the flight-leg dimension and ``geo`` the geography dimension.
    Origin attributes keep their names; ``location_id`` is the destination
    code and destination attributes end in ``_dest``. The geography table is
    a bounded list of stations, so Spark broadcasts it by its size estimate;
    nothing here forces a broadcast.
    """
    attrs = [c for c in geo.columns if c != "location_id"]
    with_orig = lookup(legs, geo, "sch_leg_orig_cd", "location_id")
    with_orig = with_orig.withColumn("location_id", F.col("sch_leg_dest_cd"))
    with_dest = lookup(with_orig, geo, "location_id", "location_id",
                       rename={c: f"{c}_dest" for c in attrs})
    dist = great_circle_miles("latitude", "longitude", "latitude_dest", "longitude_dest",
                              settings.earth_radius_miles, settings.pi)
    return (with_dest
            .withColumn("orig_dest_dist", dist)
            .withColumns({"haul_type": haul_type("orig_dest_dist", settings.long_haul_miles),
                          "flt_leg_dprt_hr": departure_hour("flt_leg_dprt_tm")}))


def latest_versions(bookings: DataFrame) -> DataFrame:
    """The latest version of each booked segment (one row per ``psj_id``).

    Latest means greatest ``bk_inactive_tm`` (null lowest), then greatest
    ``bk_active_tm``, then the greatest remaining columns; a null ``psj_id``
    is one group. Computed as a partial-then-final struct aggregate.
    """
    return dedup_latest(bookings, ["psj_id"], ["bk_inactive_tm", "bk_active_tm"])


def segment_master(bookings: DataFrame, tickets: DataFrame, checkins: DataFrame,
                   settings: Settings = DEFAULTS) -> DataFrame:
    """Latest version of each booked segment with its ticket and check-in.

    ``bookings``, ``tickets`` and ``checkins`` are the fact tables. Tickets
    join on the segment key and check-ins on the check-in key; each match
    multiplies rows. Adds the parsed departure date, the flown flag (any of
    sequence number, check-in time or seat present) and the past-year flag.
    """
    latest = latest_versions(bookings)
    seg = join_by_key(latest, tickets, SEGMENT_KEY)
    ck = checkins.select(*CHECKIN_KEY, "ckin_seq_num", "ckin_pax_num", "seat", "ckin_tm",
                         "ckin_source")
    seg = join_by_key(seg, ck, CHECKIN_KEY)
    ts = parse_date("flt_leg_dprt_dt")
    out = seg.withColumn("flt_leg_dprt_ts", ts).withColumns({
        "travel_flag": F.col("ckin_seq_num").isNotNull() | F.col("ckin_tm").isNotNull()
        | F.col("seat").isNotNull(),
        "ind_flt_leg_dprt_p1y": after_months_before_as_of("flt_leg_dprt_ts", 12, settings.as_of),
    })
    return out.select(*SEGMENT_MASTER_COLUMNS)


SEGMENT_MASTER_COLUMNS = (
    BOOKING_COLUMNS + ["flight_leg_id", "psj_id", "tkt_num", "issued_dt", "rev_update_dt",
                       "coupon_num", "point_of_issue_cd", "pos_country_cd", "rev_tkt_ind",
                       "mktg_flt_num", "rev_amt", "fuel_surcharge_amt", "ckin_seq_num",
                       "ckin_pax_num", "seat", "ckin_tm", "ckin_source", "flt_leg_dprt_ts",
                       "travel_flag", "ind_flt_leg_dprt_p1y"])
