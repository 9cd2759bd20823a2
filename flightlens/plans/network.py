"""The station network: revenue by place with subtotals, and how much each station matters.

Each ``_SQL`` constant states the result of the function before it as a DuckDB
query over the feed tables, for comparison.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.columns import parse_date
from flightlens.operators.relational import dedup_latest, lookup
from flightlens.plans import warehouse as wh

PLACES = ["month", "country_cd", "city_cd", "station_cd"]


def revenue_by_geography(tickets: DataFrame, geo: DataFrame) -> DataFrame:
    """Tickets and revenue by departure month, country, city and station, with subtotals and a grand total.

    A re-issued or re-sent coupon counts once, as last issued. ``level`` names
    the last column that a row is grouped by; unknown months and places are
    groups of their own, apart from the subtotals.
    """
    once = dedup_latest(tickets.select(*wh.SEGMENT_KEY, "issued_dt", "rev_amt"), wh.SEGMENT_KEY, ["issued_dt", "rev_amt"])
    month = F.when(parse_date("flt_leg_dprt_dt").isNotNull(), F.substring("flt_leg_dprt_dt", 1, 7))
    placed = lookup(once.select(month.alias("month"), F.col("sch_leg_orig_cd").alias("station_cd"), "rev_amt"),
                    geo.select("location_id", "country_cd", "city_cd"), "station_cd", "location_id")
    level = F.element_at(F.create_map(*[F.lit(x) for x in (0, "station", 1, "city", 3, "country", 7, "month", 15, "total")]),
                         F.grouping_id().cast("int"))
    return placed.rollup(*PLACES).agg(level.alias("level"), F.count(F.lit(1)).alias("n_tickets"),
                                      F.sum(F.col("rev_amt").cast("double")).alias("revenue")).select("level", *PLACES, "n_tickets", "revenue")


REVENUE_BY_GEOGRAPHY_SQL = """
WITH t AS (
  SELECT CASE WHEN try_strptime(flt_leg_dprt_dt, '%Y-%m-%d') IS NOT NULL THEN left(flt_leg_dprt_dt, 7) END AS month,
         country_cd, city_cd, sch_leg_orig_cd AS station_cd, rev_amt::DOUBLE AS amount
  FROM (SELECT * FROM ticket QUALIFY row_number() OVER (
          PARTITION BY cust_id, pnr, pnr_creation_dt, flt_leg_dprt_dt, sch_leg_orig_cd, sch_leg_dest_cd
          ORDER BY issued_dt DESC, rev_amt DESC NULLS LAST) = 1)
  LEFT JOIN ref_geo ON location_id = sch_leg_orig_cd)
SELECT 'station' AS level, month, country_cd, city_cd, station_cd, count(*) AS n_tickets, sum(amount) AS revenue FROM t GROUP BY ALL
UNION ALL SELECT 'city', month, country_cd, city_cd, NULL, count(*), sum(amount) FROM t GROUP BY ALL
UNION ALL SELECT 'country', month, country_cd, NULL, NULL, count(*), sum(amount) FROM t GROUP BY ALL
UNION ALL SELECT 'month', month, NULL, NULL, NULL, count(*), sum(amount) FROM t GROUP BY ALL
UNION ALL SELECT 'total', NULL, NULL, NULL, NULL, count(*), sum(amount) FROM t"""


def station_importance(demand: DataFrame, damping: float = 0.85) -> DataFrame:
    """Each station's weight in the network of journeys; weights sum to 1.

    ``demand`` is ``origin_destination_demand``. A station passes its weight on
    to the stations that its journeys lead to, in proportion to their number,
    or to all alike if none leaves it. Spark reduces the bookings to at most one
    row for each pair of stations; the few hundred equations are solved at once.
    """
    links = demand.groupBy("orig_cd", "dest_cd").agg(F.sum("n_journeys").alias("n")).collect()
    stations = sorted({code for r in links for code in (r["orig_cd"], r["dest_cd"])})
    place, n = {code: k for k, code in enumerate(stations)}, len(stations)
    journeys = np.zeros((n, n))
    for r in links:
        journeys[place[r["dest_cd"]], place[r["orig_cd"]]] += r["n"]
    leaving = journeys.sum(axis=0)
    passed = np.where(leaving > 0, journeys / np.where(leaving > 0, leaving, 1), 1 / max(n, 1))
    importance = np.linalg.solve(np.eye(n) - damping * passed, np.full(n, (1 - damping) / max(n, 1)))
    return demand.sparkSession.createDataFrame(
        [(code, float(importance[k]), int(journeys[k].sum())) for code, k in place.items()],
        "station_cd string, importance double, n_arriving bigint")
