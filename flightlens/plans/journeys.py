"""Booked segments over time and joined into journeys: booking curves, connections, true demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.columns import as_of_date, clock_seconds, parse_date
from flightlens.plans import warehouse as wh
from flightlens.settings import DEFAULTS, Settings

TRIP_KEY = ["cust_id", "pnr", "pnr_creation_dt"]
ROUTE = ["sch_leg_orig_cd", "sch_leg_dest_cd"]


def booking_pace(bookings: DataFrame, days_before: Sequence[int] = (90, 60, 30, 14, 7, 0),
                 settings: Settings = DEFAULTS) -> DataFrame:
    """Segments on hand so many days before departure, per route and departure month.

    A segment is on hand when one of its versions was in force at the end of
    that day and not cancelled. Versions are first reduced to one row per
    segment, so each counts once.
    """
    departure = parse_date("flt_leg_dprt_dt")
    active, inactive = F.substring("bk_active_tm", 1, 10), F.substring("bk_inactive_tm", 1, 10)

    def on_hand(days: int) -> Column:
        day = F.date_format(F.date_sub(departure, days), "yyyy-MM-dd")
        return (active <= day) & (inactive.isNull() | (inactive > day))

    versions = bookings.where(F.col("psj_id").isNotNull() & (departure <= as_of_date(settings.as_of))
                              & ~F.col("action_cd").eqNullSafe("XX"))
    segments = versions.groupBy("psj_id", *ROUTE, F.date_format(departure, "yyyy-MM").alias("month")).agg(
        *[F.bool_or(on_hand(d)).alias(f"_{d}") for d in days_before])
    counts = segments.groupBy(*ROUTE, "month").agg(*[F.count_if(f"_{d}").alias(f"_{d}") for d in days_before])
    curve = F.array(*[F.struct(F.lit(d).alias("days_before"), F.col(f"_{d}").alias("n_segments"))
                      for d in days_before])
    return counts.select(*ROUTE, "month", F.inline(curve)).where("n_segments > 0")


def origin_destination_demand(bookings: DataFrame) -> DataFrame:
    """Journeys between their true end points, connecting segments joined into one.

    Takes the latest version of each segment unless it is cancelled. A segment
    continues the one before it in its reservation when both are marked as
    connected and it starts where the other ends.
    """
    segments = wh.latest_versions(bookings.where("psj_id IS NOT NULL")).where(~F.col("action_cd").eqNullSafe("XX"))
    trip = Window.partitionBy(*TRIP_KEY).orderBy("seg_num", "flt_leg_dprt_tm", "psj_id")
    continues = ((F.lag("conn_next").over(trip) == 1) & (F.col("conn_prev") == 1)
                 & (F.lag("sch_leg_dest_cd").over(trip) == F.col("sch_leg_orig_cd")))
    placed = (segments.withColumns({"_start": F.when(continues, 0).otherwise(1), "_place": F.row_number().over(trip)})
              .withColumn("_journey", F.sum("_start").over(trip)))
    journeys = placed.groupBy(*TRIP_KEY, "_journey").agg(
        F.min_by("sch_leg_orig_cd", "_place").alias("orig_cd"), F.max_by("sch_leg_dest_cd", "_place").alias("dest_cd"),
        F.count(F.lit(1)).alias("_n"))
    return journeys.groupBy("orig_cd", "dest_cd").agg(
        F.count(F.lit(1)).alias("n_journeys"), F.count_if(F.col("_n") > 1).alias("n_connecting"),
        F.sum("_n").alias("n_segments"))


def station_connection_times(bookings: DataFrame, checkins: DataFrame, legs: DataFrame) -> DataFrame:
    """Connections per station in half-hour bins of the time between the two legs.

    ``legs`` is ``flight_leg_latest``. Actual times count where known, scheduled
    ones otherwise; connections without both times have a null bin.
    """
    boarded = checkins.where("ckin_seq_num IS NOT NULL OR ckin_tm IS NOT NULL OR seat IS NOT NULL")
    flown = (wh.latest_versions(bookings.where("psj_id IS NOT NULL"))
             .join(boarded.select(*wh.CHECKIN_KEY), wh.CHECKIN_KEY, "left_semi"))
    first = flown.where("conn_next = 1").select(
        *TRIP_KEY, (F.col("seg_num") + 1).alias("seg_num"), F.col("sch_leg_dest_cd").alias("station_cd"),
        F.col("flight_leg_id").alias("_in"))
    second = flown.where("conn_prev = 1").select(
        *TRIP_KEY, "seg_num", F.col("sch_leg_orig_cd").alias("station_cd"), F.col("flight_leg_id").alias("_out"))
    pairs = (first.join(second, [*TRIP_KEY, "seg_num", "station_cd"])
             .groupBy("station_cd", "_in", "_out").agg(F.count(F.lit(1)).alias("_n")))
    landed = legs.select(F.col("flight_leg_id").alias("_in"),
                         clock_seconds(F.coalesce("act_arrv_tm", "flt_leg_arrv_tm")).alias("_landed"))
    left = legs.select(F.col("flight_leg_id").alias("_out"),
                       clock_seconds(F.coalesce("act_dprt_tm", "flt_leg_dprt_tm")).alias("_left"))
    timed = pairs.join(landed, "_in", "left").join(left, "_out", "left")
    bins = timed.groupBy("station_cd", (F.floor((F.col("_left") - F.col("_landed")) / 1800) * 30).cast("int")
                         .alias("bin_lower")).agg(F.sum("_n").alias("n_connections"))
    station = Window.partitionBy("station_cd")
    known = F.when(F.col("bin_lower").isNotNull(), F.col("n_connections"))
    share = F.sum(known).over(station.orderBy("bin_lower")) / F.sum(known).over(station)
    return bins.withColumn("share_up_to", F.when(F.col("bin_lower").isNotNull(), share))
