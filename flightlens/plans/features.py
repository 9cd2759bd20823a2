"""Feature tables per customer, reservation and departure station.

Column names are the feature names used by the segmentation models and
the reports: ``cm`` customer, ``pnr`` reservation, ``depstn`` departure
station; ``p1w``, ``p1m``, ``p1y`` the past week, month and year before the
as-of date; ``l5s`` the last five flown segments.

Every per-customer feature is a grouped aggregate (combined on the map side
before the shuffle); the only window is the last-five sum, which Spark limits
to five rows per customer and map task before shuffling. A customer holding a
large share of all segments therefore never lands in one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.columns import (
    as_of_date,
    days_between,
    is_late,
    parse_date,
    within_days,
    within_months,
)
from flightlens.operators.relational import (
    attach_global_stats,
    avg_where,
    count_where,
    join_by_key,
    last_n_sum,
    mean_of_rates,
    sum_where,
)
from flightlens.settings import DEFAULTS, Settings

TRIP_KEY = ["cust_id", "pnr", "pnr_creation_dt"]


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where a null key matches a null key; keys appear once."""
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_k_{k}" for k in keys])


# ------------------------------------------------------------------- profile

def customer_profile_features(customers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Tier, days enrolled, age and gender of each customer-master row."""
    as_of_year = int(settings.as_of[:4])
    return customers.select(
        "cust_id",
        F.col("curr_lvl").alias("cmstr_tier_now"),
        days_between(as_of_date(settings.as_of), parse_date("enroll_dt")).alias("cmcnt_days_enroll_now"),
        (F.lit(as_of_year).cast("bigint") - F.col("birth_yyyy")).alias("cmint_age_now"),
        F.col("gender").alias("cmstr_gender_cd"),
    )


# -------------------------------------------------------------------- travel

def flown_segments(segments: DataFrame, flights: DataFrame) -> DataFrame:
    """Flown segment-master rows with their leg's haul class and delay flag.

    A left join on ``flight_leg_id``: repeated leg snapshots multiply rows and
    a segment without a leg gets null haul and delay.
    """
    legs = flights.select("flight_leg_id", "haul_type", "dprt_delay_ind")
    return segments.filter(F.col("travel_flag")).join(legs, on="flight_leg_id", how="left")


def trip_summary(flown: DataFrame, measures: dict[str, Column] | None = None) -> DataFrame:
    """Destination, first departure and booking lead time per trip.

    A trip is one customer's flown rows of one reservation. Its destination
    is the destination of a single row, or the origin of the last row (by
    departure time, then segment id) when there are several. ``measures`` are
    further aggregates of a trip's rows, by name.
    """
    measures = measures or {}
    order = [F.col("flt_leg_dprt_tm"), F.col("psj_id"), F.col("sch_leg_orig_cd"),
             F.col("sch_leg_dest_cd")]
    last = F.max(F.struct(*order))
    trips = flown.groupBy(*TRIP_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        last.alias("_last"),
        F.min("flt_leg_dprt_ts").alias("pnrdat_1st_flt_dt"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return trips.select(
        *TRIP_KEY,
        F.when(F.col("_rows") > 1, F.col("_last.sch_leg_orig_cd"))
        .otherwise(F.col("_last.sch_leg_dest_cd")).alias("pnrstr_dst_cd"),
        "pnrdat_1st_flt_dt",
        days_between("pnrdat_1st_flt_dt", parse_date("pnr_creation_dt")).alias("pnrday_lead_bkg_flt"),
        *measures,
    )


def customer_travel_features(flown: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Past-year and all-time travel features of each customer who flew.

    ``flown`` is ``flown_segments``. One pass sums it up by trip and the trips
    by customer; a second finds each customer's last five segments.
    """
    p1y = F.coalesce(F.col("ind_flt_leg_dprt_p1y"), F.lit(False))
    sums = {
        "cmcnt_seg_tvl_p1y": count_where(p1y),
        "cmsum_rev_tvl_p1y": sum_where(p1y, "rev_amt"),
        "cmcnt_lh_seg_tvl_p1y": count_where(p1y & (F.col("haul_type") == "L")),
        "cmcnt_seg_depdly_p1y": sum_where(p1y, "dprt_delay_ind"),
    }
    trips = trip_summary(flown, sums | {"cmdat_seg_tvl_last": F.max("flt_leg_dprt_ts")})
    travelled = trips.groupBy("cust_id").agg(
        *[F.sum(name).alias(name) for name in sums],
        F.max("cmdat_seg_tvl_last").alias("cmdat_seg_tvl_last"),
        F.mode("pnrstr_dst_cd", deterministic=True).alias("cmstr_mf_dst_cd"),
        F.avg("pnrday_lead_bkg_flt").alias("cmavg_lead_bkg_flt"),
    )
    last5 = last_n_sum(
        flown, ["cust_id"],
        [F.col("flt_leg_dprt_tm").desc_nulls_last(), F.col("psj_id").desc_nulls_last(),
         F.col("dprt_delay_ind").desc_nulls_last()],
        "dprt_delay_ind", n=settings.last_segments, name="cmcnt_seg_depdly_l5s")
    out = travelled.join(last5, "cust_id", "left")
    return out.select(
        "cust_id", "cmcnt_seg_tvl_p1y", "cmsum_rev_tvl_p1y", "cmcnt_lh_seg_tvl_p1y",
        "cmcnt_seg_depdly_p1y", "cmcnt_seg_depdly_l5s", "cmdat_seg_tvl_last",
        F.try_divide(F.col("cmcnt_lh_seg_tvl_p1y"), F.col("cmcnt_seg_tvl_p1y")).alias("cmpct_lh_seg_tvl_p1y"),
        days_between(as_of_date(settings.as_of), "cmdat_seg_tvl_last").alias("cmcnt_days_last_flt"),
        "cmstr_mf_dst_cd", "cmavg_lead_bkg_flt",
    )


# ---------------------------------------------------------------- reservation

def pnr_features(segments: DataFrame) -> DataFrame:
    """Flown segments and distinct customers per reservation."""
    return segments.groupBy("pnr", "pnr_creation_dt").agg(
        F.count_if(F.coalesce(F.col("travel_flag"), F.lit(False))).cast("double").alias("pnrcnt_seg_tvl"),
        F.count_distinct("cust_id").alias("pnrcnt_uniq_cm"),
    )


# -------------------------------------------------------------------- station

def station_features(flights: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Recent delays and punctuality per departure station.

    ``flights`` is the flight master. Means skip nulls and are null when no
    row qualifies; look-back windows have no upper bound.
    """
    d = parse_date("flt_leg_dprt_dt")
    p1w = F.coalesce(within_days(d, 7, settings.as_of), F.lit(False))
    p1m = F.coalesce(within_months(d, 1, settings.as_of), F.lit(False))
    delay = F.col("dprt_delay_minutes")
    main = flights.groupBy("sch_leg_orig_cd").agg(
        avg_where(p1w & (F.col("haul_type") == "L"), delay).alias("depstnavg_lh_dly_mins_p1w"),
        avg_where(p1w & (F.col("haul_type") == "S"), delay).alias("depstnavg_sh_dly_mins_p1w"),
        count_where(p1m & (delay > settings.heavy_delay_minutes), otherwise=None)
        .alias("depstncnt_dly_3hr_p1m"),
    )
    recent = flights.filter(within_months(d, 3, settings.as_of))
    punc = mean_of_rates(recent, ["sch_leg_orig_cd"], "flt_leg_dprt_dt",
                         hit=~is_late(delay), counted=F.col("flight_leg_id").isNotNull(),
                         name="depstnavg_daily_punc")
    return join_null_safe(main, punc, ["sch_leg_orig_cd"])


# ------------------------------------------------------------------ combined

TRAVEL_COLUMNS = ["cmcnt_seg_tvl_p1y", "cmsum_rev_tvl_p1y", "cmcnt_lh_seg_tvl_p1y",
                  "cmcnt_seg_depdly_p1y", "cmcnt_seg_depdly_l5s", "cmdat_seg_tvl_last",
                  "cmpct_lh_seg_tvl_p1y", "cmcnt_days_last_flt", "cmstr_mf_dst_cd",
                  "cmavg_lead_bkg_flt"]


def customer_features_joined(profile: DataFrame, travel: DataFrame) -> DataFrame:
    """Every profile row with its travel features (null if never flown)."""
    return join_by_key(profile, travel.select("cust_id", *TRAVEL_COLUMNS), ["cust_id"])


def encode_indicators(df: DataFrame, col: str, levels: dict[str, str]) -> DataFrame:
    """One 0/1 integer column per level; null and unlisted values give zeros.

    ``levels`` maps an output column name to the exact text it flags.
    """
    return df.withColumns({name: F.when(F.col(col) == F.lit(level), 1).otherwise(0)
                           for name, level in levels.items()})


def impute(df: DataFrame, means: dict[str, str] | None = None,
           constants: dict[str, float] | None = None) -> DataFrame:
    """Fill nulls with a column mean or a constant, as doubles.

    ``means`` maps a target column to the column holding its mean, which must
    already be on every row (see ``attach_global_stats``).
    """
    fills: dict[str, Column] = {}
    for target, mean_col in (means or {}).items():
        fills[target] = F.coalesce(F.col(target).cast("double"), F.col(mean_col))
    for target, value in (constants or {}).items():
        fills[target] = F.coalesce(F.col(target).cast("double"), F.lit(float(value)))
    return df.withColumns(fills)


GENDER_LEVELS = {"cmind_gender_f": "F", "cmind_gender_m": "M"}
TIER_LEVELS = {"cmind_tier0_now": "0", "cmind_tier1_now": "1", "cmind_tier2_now": "2",
               "cmind_tier3_now": "3"}

TREATED_COLUMNS = [
    "cust_id", "cmstr_tier_now", "cmcnt_days_enroll_now", "cmstr_gender_cd",
    "cmcnt_seg_depdly_p1y", "cmcnt_seg_depdly_l5s", "cmdat_seg_tvl_last", "cmpct_lh_seg_tvl_p1y",
    "cmcnt_days_last_flt", "cmstr_mf_dst_cd", "cmavg_lead_bkg_flt", "cmint_avg_age_now",
    *GENDER_LEVELS, *TIER_LEVELS, "cmint_age_now", "cmcnt_seg_tvl_p1y", "cmcnt_lh_seg_tvl_p1y",
    "cmsum_rev_tvl_p1y"]


def customer_features_treated(joined: DataFrame) -> DataFrame:
    """Model-ready features: indicators, mean-imputed age, zero-filled travel.

    The mean age is a whole-table statistic attached as a scalar subquery.
    """
    with_mean = attach_global_stats(joined, {"cmint_avg_age_now": F.avg("cmint_age_now")})
    coded = encode_indicators(with_mean, "cmstr_gender_cd", GENDER_LEVELS)
    coded = encode_indicators(coded, "cmstr_tier_now", TIER_LEVELS)
    filled = impute(coded, means={"cmint_age_now": "cmint_avg_age_now"},
                    constants={"cmcnt_seg_tvl_p1y": 0.0, "cmcnt_lh_seg_tvl_p1y": 0.0,
                               "cmsum_rev_tvl_p1y": 0.0})
    return filled.select(*TREATED_COLUMNS)


MODEL_FEATURES = ["cmcnt_seg_tvl_p1y", "cmcnt_lh_seg_tvl_p1y", "cmsum_rev_tvl_p1y", "cmint_age_now"]

