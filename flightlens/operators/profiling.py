"""Table profiling: completeness, column summaries, histograms and rankings.

Every profile returns a DataFrame (nothing is collected). Wide summaries are
one aggregation pass with a single-row result that is then unpivoted; value
counts are grouped aggregates over an unpivoted (column, value) table, so
their cost follows the number of distinct values, not the number of rows per
value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from flightlens.operators.relational import global_rank


def _is_numeric(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, NumericType)


def _rows(df: DataFrame):
    """Row count of ``df`` as a scalar subquery."""
    return df.agg(F.count(F.lit(1))).scalar()


def missing_rate(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows, nulls and percentage of nulls per column (empty text is not null)."""
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"))
                        for i, c in enumerate(cols)])
    out = stats.select(F.col("_rows").alias("rows"), F.inline(entries))
    return out.select("column_name", "rows", "missing",
                      F.try_divide(100.0 * F.col("missing"), F.col("rows")).alias("missing_pct"))


def profile_columns(df: DataFrame, cols: Sequence[str] | None = None, exact: bool = True,
                    lg_k: int = 14) -> DataFrame:
    """Per column: rows, non-nulls, distinct values, min, max, mean and stddev.

    Minimum and maximum compare numbers as numbers and text by code point and
    are rendered as text; mean and sample standard deviation are given for
    numeric columns only. With ``exact`` the distinct count is exact (a
    grouped count over the unpivoted values); otherwise it is a HyperLogLog
    estimate from sketches of 2^``lg_k`` buckets (a relative standard deviation
    of about 0.8 / sqrt(2^lg_k)), taken in the same pass as everything else.
    """
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        col = F.col(f"`{c}`")
        aggs += [F.count(col).alias(f"_n{i}"), F.min(col).alias(f"_lo{i}"), F.max(col).alias(f"_hi{i}")]
        if _is_numeric(df, c):
            aggs += [F.avg(col).alias(f"_mean{i}"), F.stddev_samp(col).alias(f"_sd{i}")]
        if not exact:
            sketch = F.hll_sketch_agg(col.cast("string"), F.lit(lg_k))
            aggs.append(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias(f"_distinct{i}"))
    stats = df.agg(*aggs)
    entries = []
    for i, c in enumerate(cols):
        numeric = _is_numeric(df, c)
        entries.append(F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("non_null"),
            *([] if exact else [F.col(f"_distinct{i}").alias("approx_distinct")]),
            F.col(f"_lo{i}").cast("string").alias("min_value"),
            F.col(f"_hi{i}").cast("string").alias("max_value"),
            (F.col(f"_mean{i}") if numeric else F.lit(None).cast("double")).alias("mean"),
            (F.col(f"_sd{i}") if numeric else F.lit(None).cast("double")).alias("stddev"),
        ))
    summary = stats.select(F.col("_rows").alias("rows"), F.inline(F.array(*entries)))
    measures = ["min_value", "max_value", "mean", "stddev"]
    if not exact:
        return summary.select("column_name", "rows", "non_null", "approx_distinct", *measures)
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
        for c in cols])).alias("_kv")).select("_kv.*").filter(F.col("value").isNotNull())
    distinct = values.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return summary.join(distinct, "column_name", "left").select(
        "column_name", "rows", "non_null", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), *measures)


def value_histogram(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count and share of each value of each column, columns taken separately.

    Null is a value of its own; shares of one column sum to one.
    """
    long = df.unpivot([], list(cols), "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("share", F.try_divide(F.col("n_rows").cast("double"), _rows(df)))


def frequency_ranking(df: DataFrame, col: str | Sequence[str], top: int | None = None,
                      dropna: bool = False) -> DataFrame:
    """Values of one column, or of each of several, by falling count.

    For one column: the value, ``n_rows``, ``share`` of all rows and a
    gap-free ``rank`` (equal counts rank by value in code-point order, null
    first). For several columns the rows are stacked with ``column_name`` and
    the value as text. ``top`` keeps the first ranks; ``dropna`` leaves out
    the null value. Ranks come from a range-partitioned sort of the distinct
    values, never a single-partition window.
    """
    if not isinstance(col, str):
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
            for c in col])).alias("_kv")).select("_kv.*")
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
        if dropna:
            counts = counts.filter(F.col("value").isNotNull())
        ranked = global_rank(counts, [F.col("column_name"), F.col("n_rows").desc(),
                                      F.col("value").asc_nulls_first()], "_order")
        first = ranked.groupBy("column_name").agg(F.min("_order").alias("_first"))
        out = ranked.join(first, "column_name").select(
            "column_name", "value", "n_rows",
            F.try_divide(F.col("n_rows").cast("double"), _rows(df)).alias("share"),
            (F.col("_order") - F.col("_first") + 1).cast("int").alias("rank"))
        return out.filter(F.col("rank") <= top) if top else out
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    if dropna:
        counts = counts.filter(F.col(col).isNotNull())
    ranked = global_rank(counts, [F.col("n_rows").desc(), F.col(col).asc_nulls_first()], "rank")
    out = ranked.select(col, "n_rows",
                        F.try_divide(F.col("n_rows").cast("double"), _rows(df)).alias("share"),
                        F.col("rank").cast("int").alias("rank"))
    return out.filter(F.col("rank") <= top) if top else out


def binned_histogram(df: DataFrame, widths: dict[str, float]) -> DataFrame:
    """Row counts per fixed-width bin for each column.

    Bins are closed on the left and labelled by their lower bound
    ``floor(value / width) * width``; null is its own bin. Empty bins are not
    listed. Every column is binned in the same pass: each row becomes one
    (column, bin) pair per column, counted by a single aggregation.
    """
    pairs = F.array(*[
        F.struct(F.lit(col).alias("column_name"),
                 (F.floor(F.col(col) / F.lit(float(width))) * F.lit(float(width))).cast("double")
                 .alias("bin_lower"))
        for col, width in widths.items()])
    long = df.select(F.inline(pairs))
    return long.groupBy("column_name", "bin_lower").agg(F.count(F.lit(1)).alias("n_rows"))


def joint_histogram(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row counts per combination of values (null is a value)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], amount: str | None = None) -> DataFrame:
    """Key values held by more than one row, with whole-row and amount detail.

    Returns the keys, ``n_rows``, ``n_distinct_rows`` (different whole rows,
    null-safe) and, with ``amount``, ``total_<amount>`` (nulls skipped). Keys
    are counted first; only rows of repeated keys (a semi join against that
    small set) are grouped by the whole row.
    """
    repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).drop("_n"))
    null_safe = [F.col(f"_d.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    cond = null_safe[0]
    for c in null_safe[1:]:
        cond = cond & c
    dups = df.alias("_d").join(repeated.alias("_r"), cond, "left_semi")
    whole = dups.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")]
    if amount:
        aggs.append(F.sum(F.col(amount).cast("double") * F.col("_n")).alias(f"total_{amount}"))
    return whole.groupBy(*keys).agg(*aggs)
