"""Connected components of a bipartite graph, as iterated DataFrame joins.

The graph links members (for example customers) through shared groups (for
example reservations); it is kept bipartite, so a group with many members
costs one row per member instead of all member pairs. Labels propagate as
minimums: each group takes the least label of its members, each member the
least label of its groups, and every member then jumps to its label's label
(pointer jumping), which shortens long chains to logarithmic rounds. Every
step is a join or a partial-then-final aggregate; a member in many groups
(a hub) is handled by map-side aggregation and adaptive skew splitting, never
by a single task. Labels are checkpointed each round to cut lineage.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.sources.sinks import ensure_checkpoint_dir

log = logging.getLogger(__name__)


def connected_components(edges: DataFrame, member: str, group: Sequence[str]) -> DataFrame:
    """Component of every member: ``member``, ``component`` (least member id).

    ``edges`` holds one row per (member, group) link. Every non-null member is
    a node; links with a null group column join nothing, so a member without
    a shared group forms its own component.
    """
    group = list(group)
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    links = edges.select(F.col(member).alias("_m"),
                         *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)])
    links = links.filter(F.col("_m").isNotNull())
    gkeys = [f"_g{i}" for i in range(len(group))]
    has_group = F.lit(True)
    for g in gkeys:
        has_group = has_group & F.col(g).isNotNull()
    e = links.filter(has_group).distinct().checkpoint()
    # A group with one member links nobody, so only the others take part in the rounds.
    shared = e.groupBy(*gkeys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(*gkeys)
    e = e.join(shared, gkeys, "left_semi").checkpoint()

    labels = e.select("_m").distinct().withColumn("_label", F.col("_m")).checkpoint()
    for round_no in count(1):  # labels only ever fall, so the rounds come to an end
        group_label = e.join(labels, "_m").groupBy(*gkeys).agg(F.min("_label").alias("_glabel"))
        member_label = (e.join(group_label, gkeys).groupBy("_m")
                        .agg(F.min("_glabel").alias("_new")))
        hop = member_label.select(F.col("_m").alias("_via"), F.col("_new").alias("_hop"))
        jumped = (member_label.join(hop, member_label["_new"] == hop["_via"], "left")
                  .select("_m", F.least("_new", F.coalesce("_hop", "_new")).alias("_new")))
        step = (labels.join(jumped, "_m", "left")
                .select("_m", "_label", F.least("_label", F.coalesce("_new", "_label")).alias("_next")))
        step = step.checkpoint()
        changed = step.filter(F.col("_next") < F.col("_label")).limit(1).count()
        labels = step.select("_m", F.col("_next").alias("_label"))
        log.info("connected components: round %d, labels %s", round_no, "changed" if changed else "stable")
        if changed == 0:
            break
    found = links.select("_m").distinct().join(labels, "_m", "left").checkpoint()
    return found.select(F.col("_m").alias(member), F.coalesce("_label", "_m").alias("component"))


def component_sizes(components: DataFrame, member: str, component: str = "component") -> DataFrame:
    """Add ``<component>_size``: members in each member's component."""
    sizes = components.groupBy(component).agg(F.count(F.lit(1)).alias("_size"))
    return components.join(sizes, component).select(member, component, "_size")
