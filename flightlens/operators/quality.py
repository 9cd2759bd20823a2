"""Declared data-quality rules and fixes for feeds.

A ``Rule`` is a named predicate a good row satisfies (a null predicate is a
violation) with a failure policy: fail on any violation, or fail when the
violation rate reaches a threshold. A ``Fix`` replaces a column's value where
a condition holds. ``quality_report`` computes every fix count and rule
violation in one aggregation pass; ``gate`` returns the table only when no
rule failed, evaluated lazily as a scalar subquery so nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column
    # None: any violation fails. A number: fail when violations / rows >= it.
    fail_rate: float | None = None


@dataclass(frozen=True)
class Fix:
    name: str
    column: str
    condition: Column
    value: Column


# Columns of a quality report, in order.
REPORT_COLUMNS = ["check_name", "rows", "violations", "rate", "failed"]


def apply_fixes(df: DataFrame, fixes: Sequence[Fix]) -> DataFrame:
    """Replace each fix's column by its value where its condition holds."""
    out = df
    for fx in fixes:
        out = out.withColumn(fx.column, F.when(F.coalesce(fx.condition, F.lit(False)), fx.value)
                             .otherwise(F.col(fx.column)))
    return out


def _violated(rule: Rule) -> Column:
    return ~F.coalesce(rule.predicate, F.lit(False))


def quality_report(df: DataFrame, rules: Sequence[Rule], fixes: Sequence[Fix] = ()) -> DataFrame:
    """One row per fix and rule: rows, violations, rate and whether it fails.

    Fixes are counted on the raw rows (rows changed) and never fail; rules are
    checked after all fixes are applied. Rate is null for an empty table.
    Everything is one aggregation with a single-row result.
    """
    # Flag fix conditions on the raw values, then evaluate rules on the fixed
    # values, so one aggregation covers both.
    flagged = df.withColumns({f"_f{i}": F.coalesce(fx.condition, F.lit(False))
                              for i, fx in enumerate(fixes)}) if fixes else df
    fixed = apply_fixes(flagged, fixes)
    counts = fixed.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count_if(f"_f{i}").alias(f"_f{i}") for i in range(len(fixes))],
                       *[F.count_if(_violated(r)).alias(f"_r{i}") for i, r in enumerate(rules)])
    entries = []
    for i, fx in enumerate(fixes):
        entries.append(F.struct(F.lit(fx.name).alias("check_name"), F.col(f"_f{i}").alias("violations"),
                                F.lit(None).cast("double").alias("fail_rate"),
                                F.lit(False).alias("can_fail")))
    for i, r in enumerate(rules):
        entries.append(F.struct(F.lit(r.name).alias("check_name"), F.col(f"_r{i}").alias("violations"),
                                F.lit(r.fail_rate).cast("double").alias("fail_rate"),
                                F.lit(True).alias("can_fail")))
    rows = counts.select(F.col("_rows").alias("rows"), F.inline(F.array(*entries)))
    rate = F.try_divide(F.col("violations").cast("double"), F.col("rows"))
    failed = (F.when(~F.col("can_fail"), F.lit(False))
              .when(F.col("fail_rate").isNull(), F.col("violations") > 0)
              .otherwise(F.coalesce(rate >= F.col("fail_rate"), F.lit(False))))
    return rows.withColumns({"rate": rate, "failed": failed}).select(*REPORT_COLUMNS)


def passes(report: DataFrame) -> Column:
    """Scalar subquery: true when no check of ``report`` failed."""
    return report.agg(F.coalesce(~F.bool_or("failed"), F.lit(True)).alias("ok")).scalar()


def gate(df: DataFrame, report: DataFrame) -> DataFrame:
    """``df`` when every check of ``report`` passes, otherwise no rows.

    The verdict is a scalar subquery: Spark runs the single-row report once
    and filters with its value, so the gate adds no join and no shuffle.
    """
    return df.filter(passes(report))


def check_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whether ``keys`` identify rows uniquely; null equals null when grouping.

    One row: rows, distinct_keys, repeated_keys (key values held by more than
    one row) and is_key.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    out = per_key.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
                      F.count_if(F.col("_n") > 1).alias("repeated_keys"))
    return out.select(F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      F.col("distinct_keys").cast("bigint"),
                      F.col("repeated_keys").cast("bigint"),
                      (F.coalesce("rows", F.lit(0)) == F.col("distinct_keys")).alias("is_key"))


def table_diff(old: DataFrame, new: DataFrame, keys: Sequence[str],
               compare: Sequence[str], tolerance: dict[str, float] | None = None) -> DataFrame:
    """Rows added, removed and changed between two versions of a keyed table.

    Both sides must hold one row per key. Returns the keys, ``change``
    (``added``, ``removed`` or ``changed``) and ``changed_columns``, the
    comma-separated names of the columns that differ (null-safe), in
    ``compare`` order. Unchanged keys are left out. Numbers in a column of
    ``tolerance`` differ only when they are further apart than it says.
    """
    o = old.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in compare], F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in compare], F.lit(True).alias("_in_new"))
    both = o.join(n, on=list(keys), how="full")

    limits = tolerance or {}

    def differ(c: str) -> Column:
        a, b = F.col(f"_o_{c}"), F.col(f"_n_{c}")
        close = F.abs(a - b) <= limits[c] if c in limits else F.lit(False)
        return ~(a.eqNullSafe(b) | F.coalesce(close, F.lit(False)))

    differs = [F.when(differ(c), F.lit(c)) for c in compare]
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    cols = F.when(F.col("_in_old").isNull() | F.col("_in_new").isNull(), F.lit("")) \
        .otherwise(F.concat_ws(",", *differs))
    return (both.select(*keys, change.alias("change"), cols.alias("changed_columns"))
            .filter((F.col("change") != "changed") | (F.col("changed_columns") != "")))


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Violations per named rule; a rule without a rate threshold fails on any."""
    return quality_report(df, rules)


def check_rule_rates(df: DataFrame, rules: Sequence[Rule], fail_at: float) -> DataFrame:
    """Violation rates per rule; a rule fails when its rate reaches ``fail_at``."""
    return quality_report(df, [Rule(r.name, r.predicate, fail_at) for r in rules])
