"""Keyed joins, deduplication, grouped and windowed aggregation.

These are thin, reusable shapes over the DataFrame API, chosen so that the
plans they produce hold up when one key carries a large share of the rows:

* "latest row per key" is an aggregate of a ``struct`` (partial aggregation
  runs before the shuffle), not a window that would pull every row of a hot
  key into one task;
* "last N rows per key" is ``row_number() <= N``, which Spark plans as a
  partial ``WindowGroupLimit`` before the shuffle, so a hot key ships at most
  N rows per map task;
* whole-table statistics are scalar subqueries, not unpartitioned windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.sources.sinks import stored

ColumnOrName = Column | str


def join_by_key(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left",
                suffix: str = "_r") -> DataFrame:
    """Equi-join on same-named keys; the keys appear once.

    Null keys never match. A non-key column of ``right`` whose name is also
    in ``left`` gets ``suffix``, so the left column keeps its name.
    """
    clash = {c: c + suffix for c in right.columns if c in left.columns and c not in keys}
    if clash:
        right = right.withColumnsRenamed(clash)
    return left.join(right, on=list(keys), how=how)


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           rename: dict[str, str] | None = None, keep_key: bool = False,
           how: str = "left") -> DataFrame:
    """Attach the attributes of ``dim`` to ``fact`` where ``fact_key == dim_key``.

    ``rename`` maps dimension columns to the names they take in this role.
    The dimension key is dropped unless ``keep_key``. Use it once per role to
    join one dimension in several roles (origin, destination, ...).
    """
    rename = dict(rename or {})
    side = dim.alias("_dim")
    attrs = [F.col(f"_dim.`{c}`").alias(rename.get(c, c)) for c in dim.columns
             if c != dim_key or keep_key]
    joined = fact.alias("_fact").join(side, F.col(f"_fact.`{fact_key}`") == F.col(f"_dim.`{dim_key}`"), how)
    return joined.select(*[F.col(f"_fact.`{c}`") for c in fact.columns], *attrs)


def role_lookup(fact: DataFrame, dim: DataFrame, dim_key: str,
                roles: Sequence[tuple[str, str]]) -> DataFrame:
    """Join one dimension in several roles.

    ``roles`` lists ``(fact_key, suffix)`` pairs; each role attaches the
    dimension's attributes (all columns but ``dim_key``) with ``suffix``
    appended (use ``""`` for plain names).
    """
    out = fact
    for fact_key, suffix in roles:
        out = lookup(out, dim, fact_key, dim_key,
                     rename={c: f"{c}{suffix}" for c in dim.columns if c != dim_key})
    return out


def dedup_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 latest: bool = True) -> DataFrame:
    """One whole row per key: the greatest (or least) by ``order``.

    Rows compare on ``order`` first, then on every remaining column in table
    order, with nulls lowest, so the choice is deterministic. Runs as one
    aggregate of a struct, combined partially on each map task before the
    shuffle, which keeps hot keys cheap. A null key is one group.
    """
    rest = [c for c in df.columns if c not in order and c not in keys]
    packed = F.struct(*[F.col(f"`{c}`") for c in list(order) + rest])
    pick = F.max(packed) if latest else F.min(packed)
    out = df.groupBy(*keys).agg(pick.alias("_row"))
    return out.select(*[F.col(f"_row.`{c}`").alias(c) if c not in keys else F.col(f"`{c}`")
                        for c in df.columns])


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Any one row per key."""
    return df.dropDuplicates(list(keys))


def sum_where(cond: Column, value: ColumnOrName, otherwise: float | None = 0.0) -> Column:
    """Sum of ``value`` where ``cond`` holds, adding ``otherwise`` elsewhere.

    With ``otherwise=0.0`` the sum is null only when every added value is
    null; with ``None`` rows outside the condition are skipped entirely.
    """
    v = F.col(value) if isinstance(value, str) else value
    expr = F.when(cond, v.cast("double"))
    if otherwise is not None:
        expr = expr.otherwise(F.lit(float(otherwise)))
    return F.sum(expr)


def count_where(cond: Column, otherwise: float | None = 0.0) -> Column:
    """Count of rows where ``cond`` holds, as a double sum of ones."""
    return sum_where(cond, F.lit(1.0), otherwise)


def avg_where(cond: Column, value: ColumnOrName) -> Column:
    """Mean of non-null ``value`` over rows where ``cond`` holds."""
    v = F.col(value) if isinstance(value, str) else value
    return F.avg(F.when(cond, v))


def conditional_aggregates(df: DataFrame, keys: Sequence[str],
                           measures: dict[str, Column]) -> DataFrame:
    """Several filtered sums, counts and means per key in a single pass."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])


def first_last_by(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName],
                  cols: dict[str, tuple[str, str]]) -> DataFrame:
    """Values on each group's first or last row by ``order``.

    ``cols`` maps an output name to ``(column, "first" | "last")``. Each is an
    aggregate of a struct led by the ordering columns, so no global sort and
    no window is needed.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    aggs = []
    for name, (col, which) in cols.items():
        packed = F.struct(*order_cols, F.col(col).alias("_v"))
        pick = F.max(packed) if which == "last" else F.min(packed)
        aggs.append(pick["_v"].alias(name))
    return df.groupBy(*keys).agg(*aggs)


def most_frequent(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Most frequent non-null value per group; ties go to the smallest value."""
    return df.groupBy(*keys).agg(F.mode(col, deterministic=True).alias(name or col))


def mean_of_rates(df: DataFrame, keys: Sequence[str], period: ColumnOrName, hit: Column,
                  counted: Column, where: Column | None = None, name: str = "mean_rate") -> DataFrame:
    """Rate per key and period, then the unweighted mean of rates per key.

    The rate of a period is rows where ``hit`` over rows where ``counted``
    (null when nothing is counted); ``where`` chooses the periods averaged.
    Both steps are grouped aggregates, so no group is ever held whole.
    """
    p = F.col(period) if isinstance(period, str) else period
    per_period = (df.groupBy(*keys, p.alias("_period"))
                  .agg(F.try_divide(F.count_if(hit).cast("double"), F.count_if(counted)).alias("_rate"),
                       *([F.max(where).alias("_use")] if where is not None else [])))
    if where is not None:
        per_period = per_period.filter("_use")
    return per_period.groupBy(*keys).agg(F.avg("_rate").alias(name))


def rolling_sum(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], col: str,
                n: int = 5, name: str | None = None) -> DataFrame:
    """Sum of ``col`` over each row and the ``n - 1`` rows before it in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-(n - 1), 0)
    return df.withColumn(name or f"{col}_sum{n}", F.sum(col).over(w))


def last_n_sum(df: DataFrame, keys: Sequence[str], order_desc: Sequence[Column], col: str,
               n: int = 5, name: str | None = None) -> DataFrame:
    """Per key, the sum of ``col`` over the last ``n`` rows by an ordering.

    ``order_desc`` lists the ordering from last to first (descending sort
    expressions). ``row_number() <= n`` is planned as a partial window group
    limit before the shuffle, so a key with millions of rows ships only ``n``
    rows per map task. Null when every one of those values is null.
    """
    w = Window.partitionBy(*keys).orderBy(*order_desc)
    top = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    return top.groupBy(*keys).agg(F.sum(col).alias(name or f"{col}_last{n}"))


def attach_group_stats(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Put per-group aggregates on every row of the group.

    Aggregates first (partial aggregation before the shuffle), then joins the
    one-row-per-group result back on the keys; adaptive execution splits a
    skewed key on the large side of that join.
    """
    stats = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])
    return df.join(stats, on=list(keys), how="left")


def attach_global_stats(df: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    """Put whole-table aggregates on every row as scalar subqueries.

    Each statistic is computed once by its own aggregation and inlined as a
    literal, so there is no single-partition window and no join.
    """
    return df.withColumns({name: df.agg(expr.alias(name)).scalar() for name, expr in aggs.items()})


def keyed_sample_flag(key: ColumnOrName, fraction: float, seed: int) -> Column:
    """True when the row's key falls in a reproducible ``fraction`` sample.

    The first eight hex digits of the MD5 of ``"<seed>|<key>"``, read as an
    unsigned 32-bit number, are compared with ``fraction * 2^32``. The
    decision depends only on the key, never on partitioning, and all rows of
    one key are kept or dropped together. A null key is never sampled.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}|"), k.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.coalesce(bucket < F.lit(fraction * 2.0 ** 32), F.lit(False))


def sample_rows(df: DataFrame, fraction: float, seed: int, keys: ColumnOrName | None = None) -> DataFrame:
    """Seeded sample without replacement.

    Without ``keys`` this is Spark's Bernoulli sample, which can change with
    partitioning; with ``keys`` (a key column) it is the reproducible keyed
    sample of ``keyed_sample_flag``.
    """
    if keys is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.filter(keyed_sample_flag(keys, fraction, seed))


def global_rank(df: DataFrame, order, name: str = "rank") -> DataFrame:
    """Add a 1-based rank in ``order`` without moving all rows to one task.

    ``order`` must be a total order (end it with a unique column). Rows are
    range-partitioned and sorted by ``order``; in the same stage each row
    gets its position inside its partition from the partition-local id of
    ``monotonically_increasing_id``. The row counts per partition form a
    table with one row per partition, bounded by the partition count, which
    is broadcast to add each partition's offset. The sort is the only
    shuffle of the rows. The placed rows are written once and read for both
    the counts and the result, so the two always agree.
    """
    local_bits = 33
    ids = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    placed = stored(ids.withColumns({
        "_part": F.shiftright(F.col("_id"), local_bits),
        "_pos": F.col("_id").bitwiseAND(F.lit((1 << local_bits) - 1)) + 1,
    }).drop("_id"), "global-rank")
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_pos") + F.col("_offset")).cast("long"))
            .drop("_part", "_pos", "_offset"))


def as_of_join(events: DataFrame, states: DataFrame, keys: Sequence[str], event_time: str, state_time: str,
               order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """Put on each event the ``values`` of the state in force at that moment.

    That is the state of equal ``keys`` with the greatest ``state_time`` at or
    before ``event_time``; of several at one time the last by ``order`` counts.
    All values come from that one state, and are null if there is none. Null
    keys and times match nothing, and every event stays one row. Both tables
    are sorted together by key and time, so a key's events are never paired
    with its states.
    """
    known = states.where(F.col(state_time).isNotNull() & F.forall(F.array(*[F.col(k).isNotNull() for k in keys]), lambda x: x))
    both = (events.select(*keys, F.col(event_time).alias("_time"), F.lit(1).alias("_kind"), F.struct(*events.columns).alias("_event"))
            .unionByName(known.select(*keys, F.col(state_time).alias("_time"), F.lit(0).alias("_kind"), *[c.alias(f"_order{k}") for k, c in enumerate(order)],
                                      F.struct(*values).alias("_state")), allowMissingColumns=True))
    before = Window.partitionBy(*keys).orderBy("_time", "_kind", *[F.col(f"_order{k}") for k in range(len(order))])
    state = F.last("_state", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("_state", state).where("_kind = 1")
    return found.select("_event.*", *[F.col(f"_state.{v}").alias(v) for v in values])


def overlapping_pairs(spans: DataFrame, key: str, span_id: str, start: str, end: str, bucket: int) -> DataFrame:
    """Pairs of spans of one ``key`` where each starts before the other ends, each pair once.

    ``start`` and ``end`` are whole numbers, ``end`` the greater. Returns ``key``,
    ``first`` and ``second`` (structs of id, start and end); the first starts
    earlier, or has the smaller id. Spans are spread over buckets of time, and
    a pair is found in the one where its second span starts, so only spans that
    meet in one bucket are compared.
    """
    span = F.struct(F.col(span_id).alias("id"), F.col(start).alias("start"), F.col(end).alias("end"))
    place = F.floor(F.col(start) / bucket)
    lasting = spans.select(key, span.alias("first"), F.explode(F.sequence(place, F.floor((F.col(end) - 1) / bucket))).alias("_bucket"))
    starting = spans.select(key, span.alias("second"), place.alias("_bucket"))
    order = F.struct("first.start", "first.id") < F.struct("second.start", "second.id")
    return (lasting.join(starting, [key, "_bucket"]).where(order & (F.col("second.start") < F.col("first.end")))
            .select(key, "first", "second"))
