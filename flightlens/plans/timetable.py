"""Travel by the timetable: how soon each station can be reached from each other one."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.columns import clock_time, parse_date
from flightlens.operators.relational import dedup_latest
from flightlens.plans import warehouse as wh
from flightlens.sources.sinks import stored


def departures(snapshots: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Scheduled legs per travel day and pair of stations, from each leg's last snapshot.

    ``legs`` lists departure times (``leaves``), each once with its earliest
    arrival (``lands``), so its length is bounded by the minutes of a day.
    Cancelled legs and legs without two valid times in order are left out.
    """
    legs = snapshots.where(F.col("flt_leg_dprt_dt").between(first_day, last_day)).select(
        wh.leg_id().alias("flight_leg_id"), "snapshot_tm", "snapshot_id", "flt_leg_dprt_dt", "sch_leg_orig_cd",
        "sch_leg_dest_cd", "flt_leg_dprt_tm", "flt_leg_arrv_tm", "cnxl_ind")
    return (dedup_latest(legs, ["flight_leg_id"], ["snapshot_tm", "snapshot_id"]).where("NOT cnxl_ind <=> 1")
            .select(parse_date("flt_leg_dprt_dt").alias("travel_day"), F.col("sch_leg_orig_cd").alias("from_cd"),
                    F.col("sch_leg_dest_cd").alias("to_cd"), clock_time(F.col("flt_leg_dprt_tm")).alias("leaves"),
                    clock_time(F.col("flt_leg_arrv_tm")).alias("lands"))
            .where("travel_day IS NOT NULL AND leaves < lands AND from_cd <> to_cd")
            .groupBy("travel_day", "from_cd", "to_cd", "leaves").agg(F.min("lands").alias("lands"))
            .groupBy("travel_day", "from_cd", "to_cd").agg(F.collect_list(F.struct("leaves", "lands")).alias("legs")))


def earliest_arrival(timetable: DataFrame, connection_minutes: int = 45) -> DataFrame:
    """Earliest arrival per travel day and ordered pair of stations, and the fewest legs that achieve it.

    ``timetable`` is the result of ``departures``. Round k extends the journeys
    that round k - 1 found or improved by one leg. A later arrival at a stop
    never helps, so one row for each day and pair of stations is all that a
    round keeps. Rounds end once nothing improves; connection times bound
    their number within a day.
    """
    key = ["travel_day", "orig_cd", "dest_cd"]
    timetable = stored(timetable, "timetable")
    best = stored(timetable.select("travel_day", F.col("from_cd").alias("orig_cd"), F.col("to_cd").alias("dest_cd"),
                                   F.array_min("legs.lands").alias("arrival_tm"), F.lit(1).alias("n_legs")), "arrivals")
    for n_legs in count(2):
        ready = F.col("arrival_tm") + F.expr(f"INTERVAL {int(connection_minutes)} MINUTES")
        reached = best.where(F.col("n_legs") == n_legs - 1).select(
            "travel_day", "orig_cd", F.col("dest_cd").alias("from_cd"), ready.alias("ready"))
        if reached.isEmpty():
            return best
        caught = F.filter("legs", lambda leg: leg["leaves"] >= F.col("ready"))
        onward = (reached.join(timetable, ["travel_day", "from_cd"]).where("to_cd <> orig_cd")
                  .select("travel_day", "orig_cd", F.col("to_cd").alias("dest_cd"),
                          F.array_min(F.transform(caught, lambda leg: leg["lands"])).alias("arrival_tm"),
                          F.lit(n_legs).alias("n_legs")).where("arrival_tm IS NOT NULL"))
        best = stored(best.unionByName(onward).groupBy(*key).agg(F.min(F.struct("arrival_tm", "n_legs")).alias("_first"))
                      .select(*key, "_first.*"), "arrivals")
