"""Demand behind full flights: how many would have flown, had there been seats."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from flightlens.plans.reports import operated_loads
from flightlens.settings import DEFAULTS, Settings

LOG_ROOT_2PI = 0.5 * math.log(2 * math.pi)


def _log_normal_cdf(z: float) -> float:
    if z > -30:
        return math.log(0.5 * math.erfc(-z / math.sqrt(2)))
    return -z * z / 2 - math.log(-z) - LOG_ROOT_2PI + math.log1p(-1 / z**2 + 3 / z**4)


def censored_normal_mean(values: Sequence[float], counts: Sequence[int], at_least: Sequence[bool]) -> float | None:
    """Mean of the normal distribution under which the observations are most likely.

    An observation marked ``at_least`` is known only to reach its value.
    Returns None if the exact ones have fewer than two different values, since
    no spread is most likely then. Written in mean / spread and 1 / spread, the
    log likelihood is concave, so Newton steps, halved where they overshoot,
    reach its one maximum.
    """
    y, n, full = np.asarray(values, float), np.asarray(counts, float), np.asarray(at_least, bool)
    if len(np.unique(y[~full])) < 2:
        return None
    centre = np.average(y[~full], weights=n[~full])
    scale = math.sqrt(np.average((y[~full] - centre) ** 2, weights=n[~full]))
    y = (y - centre) / scale
    exact, n_exact, limits, n_limits = y[~full], n[~full], y[full], n[full]

    def likelihood(at: np.ndarray) -> float:
        if at[1] <= 0:
            return -math.inf
        reached = sum(k * _log_normal_cdf(at[0] - at[1] * c) for c, k in zip(limits, n_limits))
        return float(np.sum(n_exact * (math.log(at[1]) - (at[1] * exact - at[0]) ** 2 / 2)) + reached)

    at, now = np.array([0.0, 1.0]), likelihood(np.array([0.0, 1.0]))
    for _ in range(200):
        z = at[0] - at[1] * limits
        ratio = np.array([math.exp(-x * x / 2 - LOG_ROOT_2PI - _log_normal_cdf(x)) for x in z])
        bend = -ratio * (z + ratio) * n_limits
        rest = at[1] * exact - at[0]
        slope = np.array([np.sum(n_exact * rest) + np.sum(n_limits * ratio),
                          np.sum(n_exact * (1 / at[1] - exact * rest)) - np.sum(n_limits * limits * ratio)])
        cross = np.sum(n_exact * exact) - np.sum(limits * bend)
        curve = np.array([[-np.sum(n_exact) + np.sum(bend), cross],
                          [cross, -np.sum(n_exact * (1 / at[1] ** 2 + exact**2)) + np.sum(limits**2 * bend)]])
        step = np.linalg.solve(curve, -slope)
        while (then := likelihood(at + step)) < now and np.abs(step).max() > 1e-13:
            step = step / 2
        if then < now:
            break
        at, now = at + step, then
        if np.abs(step).max() < 1e-12 * (1 + np.abs(at).max()):
            break
    return float(centre + scale * at[0] / at[1])


@F.pandas_udf(DoubleType())
def _mean_demand(values: pd.Series, counts: pd.Series, at_least: pd.Series) -> pd.Series:
    return pd.Series([censored_normal_mean(*seen) if any(seen[2]) else None for seen in zip(values, counts, at_least)], dtype="float64")


def unconstrained_demand(legs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Passengers and estimated demand per operated leg, for each route and month.

    A leg with no free seat shows only that demand was its passengers or more.
    Equal loads are counted before anything is gathered, so a route's month
    brings at most one entry for each number of passengers. Demand is null
    where legs were full and the others show fewer than two different loads.
    """
    route = ["sch_leg_orig_cd", "sch_leg_dest_cd", "month"]
    loads = (operated_loads(legs, settings).groupBy(*route, "pax_cnt", (F.col("pax_cnt") >= F.col("seat_cnt")).alias("full"))
             .agg(F.count(F.lit(1)).alias("n")))
    months = loads.groupBy(*route).agg(
        F.sum("n").alias("n_legs"), F.sum(F.when(F.col("full"), F.col("n")).otherwise(0)).alias("n_full"),
        (F.sum(F.col("n") * F.col("pax_cnt")) / F.sum("n")).alias("mean_pax"),
        F.collect_list(F.struct("pax_cnt", "n", "full")).alias("seen"))
    estimate = _mean_demand("seen.pax_cnt", "seen.n", "seen.full")
    demand = F.when(F.col("n_full") == 0, F.col("mean_pax")).when(estimate.isNotNull(), F.greatest(estimate, "mean_pax"))
    return months.select(*route, "n_legs", "n_full", "mean_pax", demand.alias("mean_demand"))
