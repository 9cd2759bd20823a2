"""What passengers booked, boarded and do next: double bookings, cabins at check-in, counts for any period, return rates.

Each ``_SQL`` constant states the result of the function before it as a DuckDB
query over the feed tables, for comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.columns import as_of_date, clock_seconds, days_between, parse_date
from flightlens.operators.relational import as_of_join, overlapping_pairs
from flightlens.plans import warehouse as wh
from flightlens.plans.expected_sql import FACT_BOOKING_SQL, FLIGHT_LEG_LATEST_SQL, TRIP_SUMMARY_SQL
from flightlens.settings import DEFAULTS, Settings

#: Stands for all unidentified passengers, so its rows aren't one person's.
UNIDENTIFIED = "999999999999"
DAY_SECONDS = 86400


def impossible_itineraries(bookings: DataFrame, legs: DataFrame) -> DataFrame:
    """Pairs of booked segments that one customer can't both fly, because their times overlap.

    ``legs`` is ``flight_leg_latest``, which gives the arrival where the booking
    has none. Cancelled segments and segments without two valid times, or that
    arrive before they leave, are left out.
    """
    booked = (wh.latest_versions(bookings.where("psj_id IS NOT NULL"))
              .where(parse_date("flt_leg_dprt_dt").isNotNull() & ~F.col("action_cd").eqNullSafe("XX") & (F.col("cust_id") != UNIDENTIFIED)))
    arrivals = legs.select("flight_leg_id", F.col("flt_leg_arrv_tm").alias("_arrival"))
    timed = (booked.join(arrivals, "flight_leg_id", "left")
             .select("cust_id", "psj_id", clock_seconds(F.col("flt_leg_dprt_tm")).alias("start"),
                     clock_seconds(F.coalesce("flt_leg_arrv_tm", "_arrival")).alias("end")).where("start < end"))
    shared = F.least("first.end", "second.end") - F.col("second.start")
    return overlapping_pairs(timed, "cust_id", "psj_id", "start", "end", DAY_SECONDS).select(
        "cust_id", F.col("first.id").alias("psj_id_1"), F.col("second.id").alias("psj_id_2"),
        F.floor(shared / 60).alias("overlap_minutes"))


IMPOSSIBLE_ITINERARIES_SQL = f"""
WITH fb AS ({FACT_BOOKING_SQL}), leg AS ({FLIGHT_LEG_LATEST_SQL}),
latest AS (
  SELECT * FROM fb WHERE psj_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY psj_id ORDER BY bk_inactive_tm DESC NULLS LAST, bk_active_tm DESC,
    flt_num DESC, flt_leg_dprt_tm DESC, flt_leg_arrv_tm DESC NULLS LAST) = 1),
s AS (
  SELECT cust_id, psj_id, try_strptime(l.flt_leg_dprt_tm, '%Y-%m-%d %H:%M:%S') AS a,
         try_strptime(coalesce(l.flt_leg_arrv_tm, leg.flt_leg_arrv_tm), '%Y-%m-%d %H:%M:%S') AS b
  FROM latest l LEFT JOIN leg USING (flight_leg_id)
  WHERE try_strptime(flt_leg_dprt_dt, '%Y-%m-%d') IS NOT NULL AND action_cd <> 'XX' AND cust_id <> '{UNIDENTIFIED}')
SELECT x.cust_id, x.psj_id AS psj_id_1, y.psj_id AS psj_id_2,
       date_diff('second', y.a, least(x.b, y.b)) // 60 AS overlap_minutes
FROM s x JOIN s y ON x.cust_id = y.cust_id AND (x.a < y.a OR x.a = y.a AND x.psj_id < y.psj_id) AND y.a < x.b
WHERE x.a < x.b AND y.a < y.b"""


def cabin_at_checkin(checkins: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each check-in beside the booking version known at that moment, to find upgrades and check-ins on cancelled bookings."""
    columns = [*wh.TRIP_COLUMNS, "flt_leg_dprt_dt", "sch_leg_orig_cd", "flt_num"]
    versions = bookings.select(*columns, "bk_active_tm", "bk_inactive_tm", F.col("bk_active_tm").alias("booked_since"),
                               F.col("action_cd").alias("booked_action"), F.col("cabin").alias("booked_cabin"))
    order = [F.col("bk_inactive_tm").isNull(), F.col("bk_inactive_tm"), F.col("booked_action"), F.col("booked_cabin")]
    return as_of_join(checkins.select(*columns, "ckin_tm", "ckin_class"), versions, columns, "ckin_tm", "bk_active_tm", order,
                      ["booked_since", "booked_action", "booked_cabin"])


CABIN_AT_CHECKIN_SQL = f"""
WITH fb AS ({FACT_BOOKING_SQL}), c AS (SELECT *, row_number() OVER () AS n FROM checkin)
SELECT c.cust_id, c.pnr, c.pnr_creation_dt, c.flt_leg_dprt_dt, c.sch_leg_orig_cd, c.flt_num, c.ckin_tm, c.ckin_class,
       v.bk_active_tm AS booked_since, v.action_cd AS booked_action, v.cabin AS booked_cabin
FROM c LEFT JOIN fb v ON v.cust_id = c.cust_id AND v.pnr = c.pnr AND v.pnr_creation_dt = c.pnr_creation_dt
  AND v.flt_leg_dprt_dt = c.flt_leg_dprt_dt AND v.sch_leg_orig_cd = c.sch_leg_orig_cd AND v.flt_num = c.flt_num
  AND v.bk_active_tm <= c.ckin_tm
QUALIFY row_number() OVER (PARTITION BY c.n ORDER BY v.bk_active_tm DESC, v.bk_inactive_tm DESC NULLS FIRST,
  v.action_cd DESC, v.cabin DESC NULLS LAST) = 1"""


def daily_customer_sketches(bookings: DataFrame) -> DataFrame:
    """One small summary of the booked customers for each station and departure day.

    A summary has a fixed greatest size (16 KB), and summaries of several days
    merge into one that counts a customer once. Counts are within about 2 %.
    """
    day = parse_date("flt_leg_dprt_dt")
    return (bookings.where(day.isNotNull()).groupBy("sch_leg_orig_cd", day.alias("departure_day"))
            .agg(F.hll_sketch_agg("cust_id", F.lit(14)).alias("customers")))


def customers_in_ranges(sketches: DataFrame, ranges: Sequence[tuple[str, str]]) -> DataFrame:
    """Distinct customers per station for each range of days (first and last included), from saved summaries alone."""
    days = F.inline(F.array(*[F.struct(F.lit(a).cast("date").alias("first_day"), F.lit(b).cast("date").alias("last_day"))
                              for a, b in ranges]))
    return (sketches.select("*", days).where(F.col("departure_day").between(F.col("first_day"), F.col("last_day")))
            .groupBy("first_day", "last_day", "sch_leg_orig_cd")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers")))


CUSTOMERS_IN_PERIOD_SQL = """
WITH b AS (SELECT sch_leg_orig_cd, cust_id, try_strptime(flt_leg_dprt_dt, '%Y-%m-%d')::DATE AS d FROM booking),
r AS (
  SELECT m::DATE AS first_day, last_day(m::DATE) AS last_day
  FROM range(TIMESTAMP '2013-08-01', TIMESTAMP '2014-08-01', INTERVAL 1 MONTH) t(m)
  UNION ALL SELECT DATE '2013-08-01', DATE '2014-07-31')
SELECT first_day, last_day, sch_leg_orig_cd, count(DISTINCT cust_id) AS approx_customers
FROM b JOIN r ON d BETWEEN first_day AND last_day GROUP BY ALL"""


def time_to_next_trip(trips: DataFrame, members: DataFrame, days: Sequence[int] = (30, 60, 90, 180, 365),
                      settings: Settings = DEFAULTS) -> DataFrame:
    """The share of trips followed by another within so many days, per frequent-flyer tier.

    ``trips`` is ``trip_summary``. Trips whose customer hasn't returned by the
    as-of date count for as long as they were watched (the product-limit
    estimate), so recent trips don't lower the share.
    """
    now = as_of_date(settings.as_of)
    dates = trips.select("cust_id", F.col("pnrdat_1st_flt_dt").alias("day")).where((F.col("day") <= now) & (F.col("cust_id") != UNIDENTIFIED)).distinct()
    following = F.lead("day").over(Window.partitionBy("cust_id").orderBy("day"))
    tiers = members.groupBy("cust_id").agg(F.max("curr_lvl").alias("tier"))
    gaps = (dates.withColumn("next", following).join(tiers, "cust_id", "left")
            .groupBy("tier", days_between(F.coalesce("next", now), "day").alias("gap"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("next").alias("returned")))  # a row for each tier and day at most
    tier = Window.partitionBy("tier")
    watched = F.sum("n").over(tier.orderBy(F.desc("gap")))
    stay = gaps.withColumns({"stays": 1 - F.col("returned") / watched, "trips": F.sum("n").over(tier)})
    shares = stay.groupBy("tier", F.col("trips").alias("n_trips")).agg(*[
        F.coalesce(1 - F.product(F.when((F.col("gap") <= d) & (F.col("returned") > 0), F.col("stays"))), F.lit(0.0)).alias(f"_{d}") for d in days])
    table = F.array(*[F.struct(F.lit(d).alias("days"), F.col("n_trips"), F.col(f"_{d}").alias("share_returned")) for d in days])
    return shares.select("tier", F.inline(table))


TIME_TO_NEXT_TRIP_SQL = f"""
WITH trips AS ({TRIP_SUMMARY_SQL}),
d AS (SELECT DISTINCT cust_id, pnrdat_1st_flt_dt::DATE AS day FROM trips
      WHERE pnrdat_1st_flt_dt <= DATE '2014-07-31' AND cust_id <> '{UNIDENTIFIED}'),
g AS (
  SELECT tier, (coalesce(following, DATE '2014-07-31') - day)::INTEGER AS gap, following IS NOT NULL AS returned
  FROM (SELECT *, lead(day) OVER (PARTITION BY cust_id ORDER BY day) AS following FROM d)
  LEFT JOIN (SELECT cust_id, max(curr_lvl) AS tier FROM member_lvl GROUP BY 1) USING (cust_id)),
steps AS (
  SELECT x.tier, x.gap, 1 - x.n / (SELECT count(*) FROM g WHERE g.tier IS NOT DISTINCT FROM x.tier AND g.gap >= x.gap) AS stays
  FROM (SELECT tier, gap, count(*) AS n FROM g WHERE returned GROUP BY ALL) x)
SELECT t.tier, days::INTEGER AS days, n_trips,
       coalesce(1 - (SELECT product(stays) FROM steps s WHERE s.tier IS NOT DISTINCT FROM t.tier AND s.gap <= days), 0) AS share_returned
FROM (SELECT tier, count(*) AS n_trips FROM g GROUP BY 1) t, (SELECT unnest([30, 60, 90, 180, 365]) AS days)"""
