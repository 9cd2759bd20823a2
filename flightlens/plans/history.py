"""Customers' travel at past month ends, and what it tells about their next year.

Everything rests on one backfill: flown rows are summed per customer and day,
and each day then counts towards the month ends on or after it. The number of
month ends is fixed, so the second step grows with the days flown, not with the
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.columns import as_of_date, days_between
from flightlens.operators.quality import table_diff
from flightlens.operators.relational import keyed_sample_flag
from flightlens.operators.segmentation import nearest_centre
from flightlens.plans.segments import FIXED_CENTRES
from flightlens.settings import DEFAULTS, Settings
from flightlens.sources.sinks import fresh_dir, stored

TRAVEL = ["cmcnt_seg_tvl_p1y", "cmcnt_lh_seg_tvl_p1y", "cmsum_rev_tvl_p1y"]


def customer_feature_history(flown: DataFrame, months_back: Sequence[int] = range(13),
                             settings: Settings = DEFAULTS) -> DataFrame:
    """Past-year travel of each customer as known at earlier month ends.

    ``flown`` is ``flown_segments``; ``months_back`` counts months before the
    as-of date. A customer has a row from the first month end on or after the
    first flight.
    """
    day = F.col("flt_leg_dprt_ts")
    days = flown.groupBy("cust_id", "flt_leg_dprt_ts").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("haul_type") == "L").alias("_long"),
        F.sum(F.col("rev_amt").cast("double")).alias("_revenue"))
    ends = F.array(*[F.add_months(as_of_date(settings.as_of), -m) for m in months_back])
    known = days.withColumn("as_of_dt", F.explode(F.filter(ends, lambda end: end >= day)))
    past_year = day > F.add_months("as_of_dt", -12)
    return known.groupBy("as_of_dt", "cust_id").agg(
        *[F.sum(F.when(past_year, F.col(part)).otherwise(0)).cast("double").alias(name)
          for name, part in zip(TRAVEL, ["_n", "_long", "_revenue"])],
        F.max(day).alias("_last")).select(
        "as_of_dt", "cust_id", *TRAVEL, days_between("as_of_dt", "_last").alias("cmcnt_days_last_flt"))


def segment_migration(customers: DataFrame, flown: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Customers whose fixed-centre segment differs from that of a year before.

    Customers without travel count as zero segments and revenue. The centres
    share one age, so only travel decides.
    """
    centres = [centre[:3] for centre in FIXED_CENTRES]
    before = F.col("as_of_dt") < as_of_date(settings.as_of)
    sides = {"before": before, "after": ~before}
    states = customer_feature_history(flown, (12, 0), settings).groupBy("cust_id").agg(
        *[F.max(F.when(side, F.array(*[F.coalesce(c, F.lit(0.0)) for c in TRAVEL]))).alias(name)
          for name, side in sides.items()])
    none = F.array(*[F.lit(0.0)] * 3)
    both = (customers.select("cust_id").distinct().join(states, "cust_id", "left")
            .withColumns({name: F.coalesce(name, none) for name in sides}))
    return both.select(
        "cust_id", *[nearest_centre(F.col(name), centres)[0].alias(f"segment_{name}") for name in sides],
        *[F.col(name)[2].alias(f"revenue_{name}") for name in sides]).where("segment_before != segment_after")


def save_run(history: DataFrame, folder: str, version: str) -> DataFrame:
    """Save past-year flyers under a version of its own beside earlier ones, and read them back."""
    path = f"{folder}/version={version}"
    history.where("cmcnt_seg_tvl_p1y > 0").select("cust_id", *TRAVEL).write.mode("error").parquet(path)
    return history.sparkSession.read.parquet(path)


def saved_run_diff(flown: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Past-year flyers added, removed or changed between the last two month ends.

    Revenues up to 0.001 apart count as equal, because sums of the same amounts
    may differ in their last digits.
    """
    folder = fresh_dir(flown.sparkSession, "saved-runs")
    history = stored(customer_feature_history(flown, (1, 0), settings), "feature-history")
    now = as_of_date(settings.as_of)
    old = save_run(history.where(F.col("as_of_dt") < now), folder, "previous")
    new = save_run(history.where(F.col("as_of_dt") == now), folder, settings.as_of)
    return table_diff(old, new, ["cust_id"], TRAVEL, tolerance={"cmsum_rev_tvl_p1y": 0.001})


def next_year_flyers(flown: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each customer's travel a year before the as-of date, and whether they flew in that year."""
    start, end = F.add_months(as_of_date(settings.as_of), -12), as_of_date(settings.as_of)
    day = F.col("flt_leg_dprt_ts")
    later = flown.where((day > start) & (day <= end)).select("cust_id").distinct().withColumn("_flew", F.lit(1))
    known = customer_feature_history(flown, (12,), settings)
    return known.join(later, "cust_id", "left").select(
        "cust_id", *TRAVEL, "cmcnt_days_last_flt", F.coalesce("_flew", F.lit(0)).alias("flew_next_year"),
        keyed_sample_flag("cust_id", 0.3, 99).alias("held_out"))


def next_year_flyer_model(flown: DataFrame, settings: Settings = DEFAULTS) -> tuple[DataFrame, DataFrame]:
    """The estimated probability that each customer flies in the next year, and the model's quality.

    A logistic regression learns from the customers that are not held out; it
    is saved in the shared folder. The quality table has the held-out
    customers, their area under the ROC curve, mean score and share that flew.
    With nobody to learn from, every score is 0.5.
    """
    spark = flown.sparkSession
    inputs = [F.log1p(F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0)))
              for c in [*map(F.col, TRAVEL), F.col("cmcnt_days_last_flt").cast("double")]]
    flights = stored(flown.select("cust_id", "flt_leg_dprt_ts", "haul_type", "rev_amt"), "flyer-model-flights")
    rows = stored(next_year_flyers(flights, settings).withColumn("_inputs", F.array(*inputs)), "flyer-model-rows")
    rows = rows.withColumn("features", array_to_vector("_inputs"))
    learned = rows.where(~F.col("held_out"))
    if learned.isEmpty():
        scored = rows.withColumn("score", F.lit(0.5))
    else:
        model = LogisticRegression(labelCol="flew_next_year", regParam=1e-4).fit(learned)
        model.save(fresh_dir(spark, "flyer-model"))
        scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    held_out = scored.where("held_out")
    area = BinaryClassificationEvaluator(labelCol="flew_next_year", rawPredictionCol="score").evaluate(held_out) \
        if held_out.select("flew_next_year").distinct().count() == 2 else None
    quality = held_out.agg(F.count(F.lit(1)).alias("customers"), F.lit(area).cast("double").alias("roc_area"),
                           F.avg("score").alias("mean_score"), F.avg("flew_next_year").alias("share_flown"))
    return scored.select("cust_id", "flew_next_year", "held_out", "score"), stored(quality, "flyer-model-quality")
