"""Tree walks over adjacency lists (``id``, ``parent``) as iterative, checkpointed joins.

Levels and ancestor pairs use pointer doubling, so the number of rounds grows with log2 of the
tree depth, not with the depth. Lineage is cut with ``checkpoint()`` into the cluster's shared
checkpoint folder after every round, so a lost executor recomputes at most one round. Nodes on or
under a cycle never reach a root, which is how they are told apart from rooted ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import shared_folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so later steps do not replay its plan."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def levels(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Rooted nodes with ``root_id`` and ``level`` (roots are level 1), by pointer doubling.

    Every node keeps a pointer to its farthest known ancestor and the distance to it; a round
    replaces the pointer by that ancestor's pointer, doubling the distance covered, so the walk
    takes about log2(depth) rounds. Pointers stop at a root. A round that settles no new node
    ends the walk: a node at depth D implies nodes at every smaller depth. Orphans (pointer stuck
    on a missing id) and nodes on or below a cycle (pointer circling) never settle.
    """
    base = nodes.select(F.col(node).alias("id"), F.col(parent).alias("parent"))
    is_root = F.col("parent").isNull()
    state = cut_lineage(base.select(
        "id", F.when(is_root, F.col("id")).otherwise(F.col("parent")).alias("anc"),
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).alias("dist"), is_root.alias("done")))
    settled = state.where("done").count()
    while True:
        look = state.select(F.col("id").alias("_id"), F.col("anc").alias("_anc"), F.col("dist").alias("_dist"),
                            F.col("done").alias("_done"))
        active = state.where(~F.col("done"))
        moved = active.join(look, active["anc"] == look["_id"], "left").select(
            "id", F.coalesce("_anc", "anc").alias("anc"),
            (F.col("dist") + F.coalesce("_dist", F.lit(0))).alias("dist"),
            F.coalesce("_done", F.lit(False)).alias("done"))
        nxt = cut_lineage(state.where("done").unionByName(moved))
        now = nxt.where("done").count()
        state = nxt
        if now == settled:
            break
        settled = now
    return state.where("done").select(F.col("id").alias(node), F.col("anc").alias("root_id"),
                                      (F.col("dist") + 1).cast("int").alias("level"))


def closure(nodes: DataFrame, node: str, parent: str, rooted: DataFrame | None = None) -> DataFrame:
    """Every (ancestor, descendant, distance) pair among rooted nodes; no self pairs.

    Built by doubling: ``pairs`` holds distances 1..2^k and ``jump`` each node's ancestor exactly
    2^k up; joining them adds distances 2^k + 1..2^(k+1). About log2(depth) rounds, and each pair
    is produced once. ``rooted`` may pass a ``levels`` result already computed.
    """
    lv = rooted if rooted is not None else levels(nodes, node, parent)
    edges = (nodes.select(F.col(node).alias("descendant_id"), F.col(parent).alias("ancestor_id"))
             .where(F.col("ancestor_id").isNotNull())
             .join(lv.select(F.col(node).alias("descendant_id")), "descendant_id", "left_semi"))
    deepest = lv.agg(F.max("level")).first()[0] or 1
    pairs = cut_lineage(edges.select("ancestor_id", "descendant_id", F.lit(1).alias("distance")))
    # Each round writes its new pairs only; those found before are read from where they are.
    jump = pairs.select(F.col("descendant_id").alias("_v"), F.col("ancestor_id").alias("_u"))
    span = 1
    while span < deepest - 1:
        longer = (jump.join(pairs, jump["_u"] == pairs["descendant_id"])
                  .select("ancestor_id", F.col("_v").alias("descendant_id"),
                          (F.col("distance") + F.lit(span)).alias("distance")))
        pairs = pairs.unionByName(cut_lineage(longer))
        hop = jump.select(F.col("_v").alias("_w"), F.col("_u").alias("_x"))
        jump = cut_lineage(jump.join(hop, jump["_u"] == hop["_w"]).select("_v", F.col("_x").alias("_u")))
        span *= 2
    return pairs.withColumn("distance", F.col("distance").cast("int"))


def subtree_totals(nodes: DataFrame, node: str, parent: str, measures: Sequence[str],
                   rooted: DataFrame | None = None) -> DataFrame:
    """Sums of ``measures`` over each rooted node and everything below it, one row per node.

    After k rounds a node holds the sums of its subtree's first 2^k levels and a pointer to its ancestor
    2^k levels up. A round adds each node's sums to that ancestor's and doubles the pointer, so about
    log2(depth) rounds of one row per node do, and no ancestor pairs are built.
    """
    rooted = rooted if rooted is not None else levels(nodes, node, parent)
    state = cut_lineage(nodes.select(F.col(node).alias("id"), F.col(parent).alias("up"), *measures).join(
        rooted.select(F.col(node).alias("id")), "id", "left_semi"))
    while not state.where(F.col("up").isNotNull()).isEmpty():
        handed = state.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("id")).agg(
            *[F.sum(m).alias(f"_{m}") for m in measures])
        above = state.select(F.col("id").alias("up"), F.col("up").alias("_up"))
        state = cut_lineage(state.join(handed, "id", "left").join(above, "up", "left").select(
            "id", F.col("_up").alias("up"),
            *[(F.col(m) + F.coalesce(f"_{m}", F.lit(0))).alias(m) for m in measures]))
    return state.select(F.col("id").alias(node), *measures)


def _chain_ends(nodes: DataFrame, node: str, parent: str, rooted: DataFrame | None) -> DataFrame:
    """Where the parent chains of nodes without a root end: ``id``, ``ptr`` and ``low``.

    Pointer doubling follows a chain 2^k steps at a time while keeping the smallest id passed. In the
    end ``ptr`` has either stopped at a parent id that is not a node, or it circles on a cycle.
    """
    rooted = (rooted if rooted is not None else levels(nodes, node, parent)).select(F.col(node).alias("id"))
    rest = cut_lineage(nodes.select(F.col(node).alias("id"), F.col(parent).alias("ptr")).join(rooted, "id", "left_anti"))
    state = rest.withColumn("low", F.least("id", "ptr"))
    for _ in range(math.ceil(math.log2(max(rest.count(), 1))) + 1):
        ahead = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("_ptr"), F.col("low").alias("_low"))
        state = cut_lineage(state.join(ahead, "ptr", "left").select(
            "id", F.coalesce("_ptr", "ptr").alias("ptr"), F.least("low", "_low").alias("low")))
    return state


def cycle_members(nodes: DataFrame, node: str, parent: str, rooted: DataFrame | None = None) -> DataFrame:
    """Nodes that lie on a cycle, with its smallest id as ``cycle_id``; nodes below a cycle are not on it.

    Following the parents goes round each cycle without leaving it, so exactly its nodes are ends of chains.
    """
    state = _chain_ends(nodes, node, parent, rooted)
    return state.join(state.select(F.col("ptr").alias("id")).distinct(), "id", "left_semi").select(
        F.col("id").alias(node), F.col("low").alias("cycle_id"))


def unplaced(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Nodes no root reaches, with the reason: ``orphan`` or ``cycle``, and the blocking node.

    An orphan is blocked by the parent id that is missing, other nodes by the smallest id of their cycle.
    """
    state = _chain_ends(nodes, node, parent, None)
    cycle = state.select(F.col("id").alias("ptr"), F.col("low").alias("_low"))
    return state.join(cycle, "ptr", "left").select(
        F.col("id").alias(node), F.coalesce("_low", "ptr").alias("blocking_id"),
        F.when(F.col("_low").isNull(), "orphan").otherwise("cycle").alias("problem"))


def path_sums(nodes: DataFrame, node: str, parent: str, value: str) -> DataFrame:
    """The sum of ``value`` over each rooted node and everything above it.

    After k rounds a node holds the sum of its 2^k nearest nodes up the path and a pointer beyond them, so
    about log2(depth) rounds of one row per node do. All ``nodes`` must be rooted.
    """
    state = cut_lineage(nodes.select(F.col(node).alias("id"), F.col(parent).alias("up"), F.col(value).alias("total")))
    while not state.where(F.col("up").isNotNull()).isEmpty():
        above = state.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("total").alias("_total"))
        state = cut_lineage(state.join(above, "up", "left").select(
            "id", F.col("_up").alias("up"), (F.col("total") + F.coalesce("_total", F.lit(0))).alias("total")))
    return state.select(F.col("id").alias(node), F.col("total").alias(value))
