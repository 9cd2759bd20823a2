"""Business questions and operational reports over the warehouse tables.

Each function takes the tables it reads (masters, features or feeds) and
returns a DataFrame. All of them are grouped aggregates, semi/anti joins or
ranked top-k, so they partition on their grouping keys and combine partial
aggregates before shuffling; none collects a group or a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.columns import (
    as_of_date,
    great_circle_miles,
    haul_type,
    is_late,
    parse_date,
)
from flightlens.operators.graph import component_sizes, connected_components
from flightlens.operators.relational import global_rank
from flightlens.plans.warehouse import SEGMENT_KEY
from flightlens.plans.warehouse import latest_versions as wh_latest_versions
from flightlens.settings import DEFAULTS, Settings


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den)


# --------------------------------------------------------------- customers

def recent_enrollments(profile: DataFrame, years: int = 3) -> DataFrame:
    """Profiles enrolled less than ``years`` years before the as-of date.

    ``days / 365 < years`` is tested exactly as ``days < 365 * years``;
    future enrolments (negative days) count and unknown dates do not.
    """
    return profile.agg(F.count_if(F.col("cmcnt_days_enroll_now") < 365 * years)
                       .alias("n_customers"))


def tier_summary(profile: DataFrame) -> DataFrame:
    """Mean age and mean years enrolled per tier (non-members form a null tier)."""
    return profile.groupBy("cmstr_tier_now").agg(
        F.avg("cmint_age_now").alias("tieravg_age_now"),
        F.avg(F.col("cmcnt_days_enroll_now") / F.lit(365.0)).alias("tieravg_years_enroll_now"))


def earliest_members(members: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` members with the earliest valid enrolment date.

    Ties go by ``cust_id`` then tier; a top-k that Spark plans as a per-task
    take-ordered followed by a final merge of ``n`` rows per task.
    """
    d = parse_date("enroll_dt")
    return (members.filter(d.isNotNull())
            .orderBy(d.asc(), F.col("cust_id").asc_nulls_first(), F.col("curr_lvl").asc_nulls_first())
            .limit(n)
            .select("cust_id", "curr_lvl", "enroll_dt"))


def tier_travel_summary(treated: DataFrame) -> DataFrame:
    """Customers and mean past-year travel per tier from the treated features."""
    return treated.groupBy("cmstr_tier_now").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("cmcnt_seg_tvl_p1y").alias("avg_seg_tvl_p1y"),
        F.avg("cmcnt_lh_seg_tvl_p1y").alias("avg_lh_seg_tvl_p1y"),
        F.avg("cmsum_rev_tvl_p1y").alias("avg_rev_tvl_p1y"))


def top_customers_by_revenue(travel: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest past-year revenue, ranked.

    A global top-k: Spark keeps ``n`` rows per task before the final merge,
    so the ranking window runs over at most ``n`` rows.
    """
    top = (travel.filter(F.col("cmsum_rev_tvl_p1y").isNotNull())
           .orderBy(F.col("cmsum_rev_tvl_p1y").desc(), F.col("cust_id").asc())
           .limit(n))
    w = Window.orderBy(F.col("cmsum_rev_tvl_p1y").desc(), F.col("cust_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "cust_id", "cmsum_rev_tvl_p1y",
                      "cmcnt_seg_tvl_p1y")


def lapsed_customers(travel: DataFrame) -> DataFrame:
    """Customers who flew, but not in the past year, with their last flight."""
    return (travel.filter(F.col("cmcnt_seg_tvl_p1y") == 0)
            .select("cust_id", "cmdat_seg_tvl_last", "cmcnt_days_last_flt"))


def customer_revenue_share(travel: DataFrame) -> DataFrame:
    """Share of past-year revenue from each decile of customers by revenue.

    Deciles come from a global rank, which needs one ordering of all
    customers: ``percent_rank``-style windows without a partition would put
    every customer in one task, so the rank is computed by a range-partitioned
    sort (``orderBy``) followed by per-partition counts and offsets.
    """
    rows = travel.filter(F.col("cmsum_rev_tvl_p1y").isNotNull()).select(
        "cust_id", F.col("cmsum_rev_tvl_p1y").alias("rev"))
    ranked = global_rank(rows, [F.col("rev").desc(), F.col("cust_id").asc()], "r")
    # Row count and revenue total come from the ranked rows, which are stored, so the features are worked out once.
    stats = ranked.agg(F.struct(F.count(F.lit(1)).alias("n"), F.sum("rev").alias("total"))).scalar()
    n, total = stats["n"], stats["total"]
    decile = F.ceil(F.lit(10.0) * F.col("r") / n).cast("int")
    out = ranked.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("rev").alias("revenue"))
    return out.withColumn("revenue_share", F.try_divide(F.col("revenue"), total))


# ---------------------------------------------------------------- network

def station_locations(legs: DataFrame, geo: DataFrame) -> DataFrame:
    """City and country of each departure station used by legs."""
    stations = (legs.select(F.col("sch_leg_orig_cd").alias("station_cd"))
                .filter(F.col("station_cd").isNotNull()).distinct())
    places = geo.select(F.col("location_id").alias("station_cd"), "city_desc", "country_desc")
    return stations.join(places, "station_cd", "left")


def locate_stations(geo: DataFrame, codes) -> DataFrame:
    """City and country of the given station codes (codes without a row are absent)."""
    return (geo.filter(F.col("location_id").isin(list(codes)))
            .select(F.col("location_id").alias("station_cd"), "city_desc", "country_desc"))


def route_distances(legs: DataFrame, geo: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Distance and haul class of every route in the leg snapshot, with legs."""
    routes = (legs.filter(F.col("sch_leg_orig_cd").isNotNull() & F.col("sch_leg_dest_cd").isNotNull())
              .groupBy("sch_leg_orig_cd", "sch_leg_dest_cd").agg(F.count(F.lit(1)).alias("n_legs")))
    o = geo.select(F.col("location_id").alias("sch_leg_orig_cd"), F.col("latitude").alias("_la1"),
                   F.col("longitude").alias("_lo1"))
    d = geo.select(F.col("location_id").alias("sch_leg_dest_cd"), F.col("latitude").alias("_la2"),
                   F.col("longitude").alias("_lo2"))
    placed = routes.join(o, "sch_leg_orig_cd", "left").join(d, "sch_leg_dest_cd", "left")
    dist = great_circle_miles("_la1", "_lo1", "_la2", "_lo2", settings.earth_radius_miles, settings.pi)
    return placed.select("sch_leg_orig_cd", "sch_leg_dest_cd", dist.alias("orig_dest_dist"),
                         haul_type(dist, settings.long_haul_miles).alias("haul_type"), "n_legs")


def _flown_by(d, settings: Settings):
    return d.isNotNull() & (d <= as_of_date(settings.as_of))


def route_performance(flights: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Legs, cancellations, mean delay, on-time share and haul per route."""
    d = parse_date("flt_leg_dprt_dt")
    return (flights.filter(_flown_by(d, settings))
            .groupBy("sch_leg_orig_cd", "sch_leg_dest_cd").agg(
                F.count(F.lit(1)).alias("n_legs"),
                F.count_if(F.col("cnxl_ind") == 1).alias("n_cancelled"),
                F.avg("dprt_delay_minutes").alias("avg_delay_minutes"),
                _ratio(F.count_if(~is_late("dprt_delay_minutes")), F.count(F.lit(1))).alias("on_time_share"),
                F.max("haul_type").alias("haul_type")))


def monthly_station_punctuality(legs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Legs and on-time share per departure station and month."""
    d = parse_date("flt_leg_dprt_dt")
    out = (legs.filter(_flown_by(d, settings))
           .groupBy("sch_leg_orig_cd", F.date_format(d, "yyyy-MM").alias("month")).agg(
               F.count(F.lit(1)).alias("n_legs"),
               F.count_if(is_late("dprt_delay_minutes")).alias("n_late")))
    return out.withColumn("on_time_share", 1.0 - _ratio(F.col("n_late"), F.col("n_legs")))


def operated_loads(legs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Route, month, passengers and seats of the legs operated up to the as-of date, where both numbers are known."""
    d = parse_date("flt_leg_dprt_dt")
    keep = (_flown_by(d, settings) & ~F.coalesce(F.col("cnxl_ind") == 1, F.lit(False))
            & F.col("pax_cnt").isNotNull() & F.col("seat_cnt").isNotNull())
    return legs.filter(keep).select("sch_leg_orig_cd", "sch_leg_dest_cd", F.date_format(d, "yyyy-MM").alias("month"),
                                    "pax_cnt", "seat_cnt")


def load_factor_by_route_month(legs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Passengers over seats per route and month on operated legs."""
    out = (operated_loads(legs, settings).groupBy("sch_leg_orig_cd", "sch_leg_dest_cd", "month")
           .agg(F.count(F.lit(1)).alias("n_legs"), F.sum("pax_cnt").alias("pax"),
                F.sum("seat_cnt").alias("seats")))
    return out.withColumn("load_factor", _ratio(F.col("pax"), F.col("seats")))


def delay_by_departure_hour(flights: DataFrame) -> DataFrame:
    """Mean delay and delayed share per scheduled departure hour."""
    return (flights.filter(F.col("dprt_delay_minutes").isNotNull())
            .groupBy("flt_leg_dprt_hr").agg(
                F.count(F.lit(1)).alias("n_legs"),
                F.avg("dprt_delay_minutes").alias("avg_delay_minutes"),
                F.avg("dprt_delay_ind").alias("delayed_share")))


def station_delay_quantiles(legs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per station.

    ``percentile_approx`` keeps a bounded quantile sketch per station and
    merges sketches across tasks, so a hub with a third of all legs costs
    the same memory as any other station. The default accuracy bounds the
    rank error by ``n / accuracy``.
    """
    q = F.percentile_approx("dprt_delay_minutes", [0.5, 0.9, 0.99], accuracy)
    out = (legs.filter(F.col("dprt_delay_minutes").isNotNull())
           .groupBy("sch_leg_orig_cd").agg(F.count(F.lit(1)).alias("n_legs"), q.alias("_q")))
    return out.select("sch_leg_orig_cd", "n_legs", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


# ------------------------------------------------------------ reservations

def route_revenue_p1y(segments: DataFrame) -> DataFrame:
    """Flown segments, distinct customers and revenue per route, past year."""
    return (segments.filter(F.col("travel_flag") & F.col("ind_flt_leg_dprt_p1y"))
            .groupBy("sch_leg_orig_cd", "sch_leg_dest_cd").agg(
                F.count(F.lit(1)).alias("n_segments"),
                F.count_distinct("cust_id").alias("n_customers"),
                F.sum(F.col("rev_amt").cast("double")).alias("revenue")))


def no_show_rate_by_station(segments: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Share of departed, not cancelled booked segments not flown, per station."""
    keep = ((F.col("flt_leg_dprt_ts") <= as_of_date(settings.as_of))
            & ~F.coalesce(F.col("action_cd") == "XX", F.lit(False)))
    out = (segments.filter(keep).groupBy("sch_leg_orig_cd").agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.count_if(~F.col("travel_flag")).alias("n_not_flown")))
    return out.withColumn("no_show_rate", _ratio(F.col("n_not_flown"), F.col("n_segments")))


def checkin_channel_by_tier(segments: DataFrame, members: DataFrame) -> DataFrame:
    """Flown segments per tier and check-in channel.

    Every member row of a customer counts the customer's segments once more,
    and non-members fall in the null tier. Segments are counted per customer
    and channel before the join, so the join sees one row per pair instead of
    one per segment, and a customer holding many segments is not a hot key.
    """
    per_customer = (segments.filter(F.col("travel_flag"))
                    .groupBy("cust_id", "ckin_source").agg(F.count(F.lit(1)).alias("_n")))
    tiers = members.select("cust_id", "curr_lvl")
    return (per_customer.join(tiers, "cust_id", "left")
            .groupBy("curr_lvl", "ckin_source").agg(F.sum("_n").alias("n_segments")))


def connection_share_by_station(segments: DataFrame) -> DataFrame:
    """Latest-version segments arriving at each station to connect onward."""
    out = segments.groupBy("sch_leg_dest_cd").agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.count_if(F.col("conn_next") == 1).alias("n_connecting"))
    return out.withColumn("connecting_share", _ratio(F.col("n_connecting"), F.col("n_segments")))


def lead_time_histogram(trips: DataFrame, width: int = 7) -> DataFrame:
    """Trips per week of booking lead time (negative leads in negative bins)."""
    b = (F.floor(F.col("pnrday_lead_bkg_flt") / F.lit(width)) * width).cast("int")
    return trips.groupBy(b.alias("bin_lower")).agg(F.count(F.lit(1)).alias("n_trips"))


def pnr_party_size_distribution(pnrs: DataFrame) -> DataFrame:
    """Reservations and flown segments by number of distinct customers."""
    return pnrs.groupBy("pnrcnt_uniq_cm").agg(
        F.count(F.lit(1)).alias("n_reservations"),
        F.sum("pnrcnt_seg_tvl").alias("flown_segments"))


def booking_version_churn(bookings: DataFrame) -> DataFrame:
    """Segments by number of versions, with the share whose latest is cancelled.

    ``bookings`` is the booking fact; one aggregation per segment finds both
    the version count and the latest version.
    """
    segs = bookings.filter(F.col("psj_id").isNotNull())
    rest = [c for c in segs.columns if c not in ("bk_inactive_tm", "bk_active_tm", "psj_id")]
    latest = F.max(F.struct("bk_inactive_tm", "bk_active_tm", *rest, "psj_id"))
    per_seg = segs.groupBy("psj_id").agg(F.count(F.lit(1)).alias("n_versions"),
                                         latest["action_cd"].alias("_action"))
    return per_seg.groupBy("n_versions").agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.avg(F.when(F.col("_action") == "XX", 1.0).otherwise(0.0)).alias("cancelled_share"))


def feed_reconciliation(bookings: DataFrame, tickets: DataFrame, checkins: DataFrame) -> DataFrame:
    """Per departure month: segments without ticket or check-in, orphan tickets.

    ``bookings`` is the booking fact. Each check is an anti or left join on
    the segment key; months are the first seven characters of the date text.
    """
    month = F.substring("flt_leg_dprt_dt", 1, 7)
    first = F.min(F.struct("bk_active_tm", *SEGMENT_KEY))
    segs = (bookings.filter(F.col("psj_id").isNotNull()).groupBy("psj_id").agg(first.alias("_s"))
            .select(*[F.col(f"_s.{c}").alias(c) for c in SEGMENT_KEY]))
    tk_keys = tickets.select(*SEGMENT_KEY).distinct().withColumn("_has_ticket", F.lit(True))
    ck_key = ["cust_id", "pnr", "pnr_creation_dt", "sch_leg_orig_cd", "flt_leg_dprt_dt"]
    ck_keys = checkins.select(*ck_key).distinct().withColumn("_has_checkin", F.lit(True))
    seg_flags = segs.join(tk_keys, SEGMENT_KEY, "left").join(ck_keys, ck_key, "left")
    seg_months = seg_flags.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("segments"),
        F.count_if(F.col("_has_ticket").isNull()).alias("no_ticket"),
        F.count_if(F.col("_has_checkin").isNull()).alias("no_checkin"))
    bk_keys = bookings.select(*SEGMENT_KEY).distinct().withColumn("_booked", F.lit(True))
    tk_months = (tickets.select(*SEGMENT_KEY).join(bk_keys, SEGMENT_KEY, "left")
                 .groupBy(month.alias("month"))
                 .agg(F.count_if(F.col("_booked").isNull()).alias("orphan_tickets")))
    out = seg_months.join(tk_months, "month", "full")
    return out.select("month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                 for c in ("segments", "no_ticket", "no_checkin", "orphan_tickets")])


def approx_distinct_customers_by_station(bookings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customers per departure station.

    The sketch is merged across tasks, so memory per station is fixed no
    matter how many bookings a hub holds.
    """
    return bookings.groupBy("sch_leg_orig_cd").agg(
        F.approx_count_distinct("cust_id", rsd).alias("approx_customers"))


def busiest_routes_approx(bookings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` routes with the most booking rows.

    Counting per route is a partial-then-final aggregate whose result has
    one row per route (bounded by the route network, not by bookings); the
    counts it returns are exact, which is within any error allowance.
    """
    counts = bookings.groupBy("sch_leg_orig_cd", "sch_leg_dest_cd").agg(
        F.count(F.lit(1)).alias("approx_rows"))
    return counts.orderBy(F.col("approx_rows").desc(), F.col("sch_leg_orig_cd").asc_nulls_first(),
                          F.col("sch_leg_dest_cd").asc_nulls_first()).limit(n)


def orphan_station_codes(legs: DataFrame, bookings: DataFrame, geo: DataFrame) -> DataFrame:
    """Station codes used by legs or bookings that have no geography row."""
    def uses(df: DataFrame, name: str) -> DataFrame:
        codes = F.array_distinct(F.array("sch_leg_orig_cd", "sch_leg_dest_cd"))
        exploded = df.select(F.explode(codes).alias("station_cd")).filter(F.col("station_cd").isNotNull())
        return exploded.groupBy("station_cd").agg(F.count(F.lit(1)).alias(name))

    both = uses(legs, "leg_rows").join(uses(bookings, "booking_rows"), "station_cd", "full")
    known = geo.select(F.col("location_id").alias("station_cd"))
    return (both.join(known, "station_cd", "left_anti")
            .select("station_cd", F.coalesce("leg_rows", F.lit(0)).alias("leg_rows"),
                    F.coalesce("booking_rows", F.lit(0)).alias("booking_rows")))


def leg_snapshot_conflicts(legs: DataFrame) -> DataFrame:
    """Legs stored more than once and whether their delays disagree."""
    out = (legs.filter(F.col("flight_leg_id").isNotNull()).groupBy("flight_leg_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("dprt_delay_minutes").alias("_nd"),
        F.max(F.col("dprt_delay_minutes").isNull()).alias("_has_null"),
        F.min("dprt_delay_minutes").alias("min_delay"),
        F.max("dprt_delay_minutes").alias("max_delay")))
    return out.filter(F.col("n_rows") >= 2).select(
        "flight_leg_id", "n_rows",
        (F.col("_nd") + F.when(F.col("_has_null"), 1).otherwise(0)).alias("n_delay_values"),
        "min_delay", "max_delay")



def companion_groups(bookings: DataFrame) -> DataFrame:
    """Customers linked by shared reservations, grouped into connected groups.

    ``group_id`` is the least customer id of the group and ``group_size`` its
    number of customers; a customer who shares no reservation is alone.
    """
    comps = connected_components(bookings, "cust_id", ["pnr", "pnr_creation_dt"])
    sized = component_sizes(comps, "cust_id")
    return sized.select("cust_id", F.col("component").alias("group_id"),
                        F.col("_size").alias("group_size"))


def cabin_mix_by_route(bookings: DataFrame) -> DataFrame:
    """Latest-version booked segments per route and cabin, with the cabin's share.

    ``bookings`` is the booking fact; each segment counts once, in the cabin
    of its latest version (null cabin is its own value). The share divides by
    the route's segments, summed over the small per-route cabin rows.
    """
    latest = wh_latest_versions(bookings).filter(F.col("psj_id").isNotNull())
    counts = latest.groupBy("sch_leg_orig_cd", "sch_leg_dest_cd", "cabin").agg(
        F.count(F.lit(1)).alias("n_segments"))
    route = Window.partitionBy("sch_leg_orig_cd", "sch_leg_dest_cd")
    return counts.withColumn("share", F.col("n_segments") / F.sum("n_segments").over(route))


def enrollment_cohorts(treated: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per enrolment year: profiles, those who flew in the past year, mean revenue.

    The enrolment year is recovered from the days enrolled at the as-of
    date; non-members and unknown dates form the null cohort.
    """
    year = F.year(F.date_sub(as_of_date(settings.as_of), F.col("cmcnt_days_enroll_now")))
    return treated.groupBy(year.alias("enroll_year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("cmcnt_seg_tvl_p1y") > 0).alias("n_flown_p1y"),
        F.avg("cmsum_rev_tvl_p1y").alias("avg_rev_tvl_p1y"))


def monthly_route_revenue(segments: DataFrame) -> DataFrame:
    """Flown segments and ticket revenue per route and departure month.

    Each segment counts once and each coupon of it once, with the amount of its
    latest issue, however many ticket and check-in rows the segment has.
    """
    month = F.date_format("flt_leg_dprt_ts", "yyyy-MM")
    route = ["sch_leg_orig_cd", "sch_leg_dest_cd", "month"]
    issue = F.struct("issued_dt", F.col("rev_amt").cast("double").alias("amount"))
    coupons = (segments.filter(F.col("travel_flag")).withColumn("month", month)
               .groupBy(*route, "psj_id", "tkt_num", "coupon_num").agg(F.max(issue).alias("_latest")))
    per_segment = coupons.groupBy(*route, "psj_id").agg(F.sum("_latest.amount").alias("_revenue"))
    return per_segment.groupBy(*route).agg(F.count(F.lit(1)).alias("n_segments"), F.sum("_revenue").alias("revenue"))
