"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix is dealt out in blocks of equally many words. Blocks go one by one to
the source with the highest quotient target / (2 * blocks so far + 1), then in
the same way to the shards of each source, which gives every shard an integer
quota. A source of few blocks is dealt out in smaller ones of its own, so that
it too comes near its target. Within a shard the documents lie in a seeded
order; the quota takes every block as often as it fits and the rest by seeded
choice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.common import stored, text_or_empty, with_key

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: Blocks that a source is dealt out in at least, unless it has fewer words.
LEAST_BLOCKS = 200


def word_count(text: str | Column) -> Column:
    """Words of a text: runs of anything but ASCII white space. Null counts as empty."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take of each source: ``source``, ``source_size``, ``target``.

    Sources in code-point order, null last, take the weights in turn. Together
    they get ``share`` of all words; no target exceeds ``most`` times its
    source's size, and what is above is shared among the others by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))  # one row per source
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))))
    # Sources reach their ceiling in the order of ceiling / weight. A source is at its
    # ceiling if the level reached when all before it are, is above its own ratio.
    ceiling = most * F.col("source_size")
    ordered = Window.orderBy(ceiling / F.col("weight"), F.col("source").isNull(), "source")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    onward = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = (share * F.sum("source_size").over(everything)
            - F.coalesce(F.sum(ceiling).over(before), F.lit(0.0)))
    level = (sources.withColumn("level", left / F.sum("weight").over(onward))
             .withColumn("full", F.col("level") * F.col("weight") >= ceiling)
             .withColumn("shared_level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything)))
    return level.select("source", F.col("source_size").cast("bigint").alias("source_size"),
                        F.when(F.col("full"), ceiling).otherwise(F.col("shared_level") * F.col("weight"))
                        .cast("double").alias("target"))


def apportion(cells: DataFrame, weight: str, seats: Column, within: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``quota``: Sainte-Lague seats of each cell among those equal in ``within``.

    ``seats`` is the number to give out in each such group. A cell's quotients
    are listed up to its fair share plus a margin that holds all it can win.
    """
    group = Window.partitionBy(*within)
    fair = F.when(F.sum(weight).over(group) > 0,
                  seats * F.col(weight) / F.sum(weight).over(group)).otherwise(0.0)
    # Rounding shifts the seats of n cells by n / 2 in all, so no cell wins more than this.
    won = F.ceil(fair + fair * F.count(F.lit(1)).over(group) / F.greatest(seats, F.lit(1)) + 1)
    keys = [*dict.fromkeys([*within, *order])]
    listed = (cells.withColumn("_seats", seats).withColumn("_won", won)
              .where(F.col(weight) > 0)
              .select(*keys, weight, "_seats", F.explode(F.sequence(F.lit(0), F.col("_won").cast("int"))).alias("_k")))
    best = Window.partitionBy(*within).orderBy(
        (F.col(weight) / (2 * F.col("_k") + 1)).desc(), *[F.col(c).asc_nulls_last() for c in order], "_k")
    quotas = (listed.withColumn("_place", F.row_number().over(best))
              .where(F.col("_place") <= F.col("_seats"))
              .groupBy(*[F.col(c).alias(f"_of_{c}") for c in keys]).agg(F.count(F.lit(1)).alias("_quota")))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in keys])
    return (cells.join(quotas, same, "left")
            .select(*cells.columns, F.coalesce("_quota", F.lit(0)).alias("quota")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                blocks: int = 20_000, shards: int = 500, shard_words: int = 50_000_000, seed: int = 11, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per input row: id, ``source``, ``size``, ``source_size``, ``target``, ``taken``.

    ``taken`` is how many of the document's words the mix takes, repeats
    counted; it is at most ``most`` (a whole number) times its size.
    ``blocks`` is the number of equal blocks the whole mix is dealt out in, and
    ``shards`` about the number of shards of all sources together, so both
    measure precision, not volume; both grow so that no shard has many more than
    ``shard_words`` words. A null text has no words; a null source is a
    source of its own. Rows repeated under one id count separately.
    """
    sizes = stored(docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
                               word_count(text_col).alias("size")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, share, most), "mix-targets")
    total = targets.agg(F.sum("target"), F.sum("source_size")).first()
    growth = max(1.0, (total[1] or 0) / shards / shard_words)
    shards, blocks = round(shards * growth), round(blocks * growth)
    block = max(1, round((total[0] or 0) / blocks))
    pieces = F.greatest(F.lit(1), F.ceil(shards * F.col("source_size") / F.lit(max(1, total[1] or 0)))).cast("int")

    plan = targets.select(F.col("source").alias("_source"), "source_size", "target", pieces.alias("_pieces"))
    placed = (sizes.join(plan, F.col("source").eqNullSafe(F.col("_source")))
              .select("_id", "source", "size", "source_size", "target",
                      F.pmod(F.xxhash64("_id", F.lit(seed)), F.col("_pieces")).cast("int").alias("shard")))
    seats = apportion(targets.withColumn("_all", F.lit(0)), "target",
                      F.lit(round((total[0] or 0) / block)), ["_all"], ["source"])
    own = F.greatest(F.lit(1), F.least(F.lit(block), F.floor(F.col("target") / LEAST_BLOCKS))).cast("bigint")
    by_source = stored(seats.withColumn("_block", own).select(
        F.col("source").alias("_source"), "_block",
        F.when(F.col("_block") < block, F.round(F.col("target") / F.col("_block")).cast("bigint")).otherwise(F.col("quota")).alias("_blocks")),
        "mix-seats")
    cells = stored(placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
                   .join(by_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "mix-shards")
    quotas = stored(apportion(cells, "shard_size", F.col("_blocks"), ["source"], ["shard"])
                    .select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size", "quota", "_block"),
                    "mix-quotas")

    # Blocks of a shard: the first `whole` passes take all of it, one more pass takes a seeded
    # run of the remaining quota, which starts at a block and wraps round at the shard's end.
    words = F.least(F.col("quota") * F.col("_block"), most * F.col("shard_size")).cast("bigint")
    length = F.greatest(F.col("shard_size"), F.lit(1))
    joined = (placed.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
              .withColumn("_whole", F.floor(words / length)).withColumn("_rest", F.pmod(words, length))
              .withColumn("_start", F.col("_block") * F.pmod(F.xxhash64("source", "shard", F.lit(seed)),
                                                   F.ceil(length / F.col("_block")))))
    in_shard = (Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed), "_id"), "_id", "size")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.sum("size").over(in_shard)

    def overlap(low: Column, high: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("_end"), high) - F.greatest(F.col("_end") - F.col("size"), low))

    stop = F.col("_start") + F.col("_rest")
    return joined.withColumn("_end", end).select(
        F.col("_id").alias(id_col), "source", "size", "source_size", "target",
        (F.col("_whole") * F.col("size") + overlap(F.col("_start"), stop)
         + overlap(F.lit(0), stop - F.col("shard_size"))).cast("bigint").alias("taken"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its words are taken, to the nearest whole.

    A document taken twice is there twice; one of which less than half is taken
    is not. Documents without words stay once. A null id does not matter.
    """
    keyed = with_key(docs, id_col, text_col)
    taken = mix_sources(keyed, id_col="_key", text_col=text_col, **how).groupBy(F.col("_key").alias("_id")).agg(
        F.max(F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size")))).cast("int").alias("_n"))
    rows = keyed.select(F.col("_key").alias("_id"), F.struct(*docs.columns).alias("_row"))
    return (rows.join(taken.where("_n > 0"), "_id")
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("_n")))).select("_row.*"))
