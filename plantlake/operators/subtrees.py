"""Subtree aggregation for hierarchies of any depth that may contain cycles.

Uses binary lifting instead of materializing ancestor lists. Jump tables map each node to its
ancestor 1, 2, 4, ... levels up, and totals are rolled up with one join per table, so the cost is
O(nodes * log(depth)).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from plantlake.operators.components import connected_components
from plantlake.operators.joins import lookup_join
from plantlake.operators.sequences import with_running_totals
from plantlake.operators.trees import find_cycle_nodes
from plantlake.staging import stage

# Checkpoint longer join chains, or query planning would take longer than execution.
_JOINS_PER_PLAN = 6


def aggregate_subtrees(nodes: DataFrame, items: DataFrame) -> DataFrame:
    """Return each node's subtree ``size`` and the ``weight`` and ``peak`` of that subtree's items.

    ``nodes`` has a unique ``node`` and its ``parent``, which is null or an existing node. Each item
    has a ``weight`` to sum, a ``peak`` to take the maximum of, and ``members``, the distinct nodes
    it is linked to. An item counts once per subtree, however many of its members the subtree
    contains: its weight is added at each member and subtracted at the lowest common ancestor of
    each pair of consecutive members in depth-first order.
    """
    nodes = stage(nodes.select("node", "parent")).rows
    jump_tables, unrooted_count = _build_jump_tables(nodes)
    if unrooted_count:
        # Break each cycle at its minimum node, making it a root whose totals cover the whole cycle.
        cycles = _label_cycles(
            nodes.join(jump_tables[-1], "node", "left_semi"), unrooted_count
        )
        is_cycle_root = col("node").eqNullSafe(col("component"))
        labeled = nodes.join(cycles, "node", "left")
        totals = aggregate_subtrees(
            labeled.withColumn("parent", when(~is_cycle_root, col("parent"))), items
        )
        representatives = labeled.selectExpr(
            "node", "coalesce(component, node) AS source"
        )
        totals_by_source = totals.withColumnRenamed("node", "source")
        return lookup_join(representatives, totals_by_source, "source").drop("source")

    items = stage(items.withColumn("item", monotonically_increasing_id())).rows
    item_nodes = items.withColumn("node", explode("members"))
    shared_items = item_nodes.filter(size("members") > 1).select(
        "item", "weight", "node"
    )
    contributions = (
        nodes.selectExpr("node", "1L AS size", "0L AS weight")
        .unionByName(
            item_nodes.select("node", "weight", "peak"), allowMissingColumns=True
        )
        .unionByName(
            _compute_lca_corrections(shared_items, nodes, jump_tables),
            allowMissingColumns=True,
        )
    )
    totals = _roll_up(
        contributions,
        jump_tables,
        size=F.sum("size"),
        weight=F.sum("weight"),
        peak=F.max("peak"),
    )
    return totals.filter(col("size").isNotNull())


def _build_jump_tables(nodes: DataFrame) -> tuple[list[DataFrame], int]:
    """Return the jump tables (``node``, ancestor ``above``) and the count of nodes reaching a cycle.

    Each table has fewer rows than the previous one, until only nodes that reach a cycle remain.
    """
    jumps = nodes.selectExpr("node", "parent AS above").dropna()
    jump_tables = []
    prev_count = None
    while True:
        jumps, metrics = stage(jumps)
        if metrics["rows"] in (0, prev_count):
            return jump_tables, metrics["rows"]
        jump_tables.append(jumps)
        prev_count = metrics["rows"]
        next_jumps = jumps.toDF("above", "further")
        jumps = lookup_join(jumps, next_jumps, "above", "inner").selectExpr(
            "node", "further AS above"
        )


def _label_cycles(unrooted: DataFrame, node_count: int) -> DataFrame:
    """Label each ``node`` on a cycle with that cycle's minimum node as ``component``."""
    cycle_nodes = unrooted.join(
        find_cycle_nodes(unrooted, node_count), "node", "left_semi"
    )
    cycle_nodes = stage(cycle_nodes).rows
    labels = connected_components(cycle_nodes.toDF("one", "other"))
    return cycle_nodes.join(labels, "node", "left").selectExpr(
        "node", "nvl(component, node) AS component"
    )


def _checkpoint_periodically(df: DataFrame, join_count: int) -> DataFrame:
    return stage(df).rows if join_count and join_count % _JOINS_PER_PLAN == 0 else df


def _roll_up(
    df: DataFrame, jump_tables: list[DataFrame], **aggregations: Column
) -> DataFrame:
    """Aggregate over subtrees, doubling the depth covered with each jump table."""
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    totals = df.groupBy("node").agg(*agg_exprs)
    for join_count, jumps in enumerate(jump_tables):
        target_nodes = explode(array_compact(array("node", "above")))
        joined = _checkpoint_periodically(totals, join_count).join(
            jumps, "node", "left"
        )
        totals = joined.withColumn("node", target_nodes).groupBy("node").agg(*agg_exprs)
    return totals


def _depth_first_ranges(nodes: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Return each node's preorder index (``first``) and the highest in its subtree (``last``)."""
    sizes = _roll_up(
        nodes.selectExpr("node", "1L AS size"), jump_tables, size=F.sum("size")
    )
    siblings = stage(
        nodes.join(sizes, "node").withColumn("parent", struct("parent"))
    ).rows
    # In preorder, a node follows its parent and the subtrees of its preceding siblings.
    indexed = with_running_totals(siblings, ["parent"], ["node"], so_far="size")
    indexed = indexed.selectExpr("node", "size", "so_far - size + 1 AS first")
    for jumps in jump_tables:
        indexed = stage(indexed).rows
        offsets = indexed.selectExpr("node AS above", "first AS steps")
        ancestor_offsets = lookup_join(jumps, offsets, "above", "inner")
        indexed = indexed.join(ancestor_offsets, "node", "left")
        indexed = indexed.selectExpr("node", "size", "first + nvl(steps, 0) AS first")
    return stage(indexed.selectExpr("node", "first", "first + size - 1 AS last")).rows


def _compute_lca_corrections(
    shared_items: DataFrame, nodes: DataFrame, jump_tables: list[DataFrame]
) -> DataFrame:
    """Return a negated ``weight`` at the lowest common ancestor (LCA) of consecutive members."""
    ranges = _depth_first_ranges(nodes, jump_tables)
    member_pairs = (
        lookup_join(shared_items, ranges, "node", "inner")
        .groupBy("item", "weight")
        .agg(sort_array(collect_list(struct("first", "last", "node"))).alias("members"))
        .select("weight", "members", posexplode("members").alias("place", "member"))
        .selectExpr(
            "member.node",
            "member.last",
            "get(members, place + 1).first AS next",
            "weight",
        )
    )
    lca_queries = (
        member_pairs.dropna()
        .groupBy("node", "last", "next")
        .agg(F.sum("weight").alias("weight"))
    )
    # Jump to the highest ancestor whose subtree excludes the next member; its parent is the LCA.
    for join_count, jumps in enumerate(reversed(jump_tables)):
        ancestors = lookup_join(
            jumps, ranges.selectExpr("node AS above", "last AS reach"), "above"
        )
        candidates = lookup_join(
            _checkpoint_periodically(lca_queries, join_count), ancestors, "node"
        )
        lca_queries = candidates.selectExpr(
            "if(reach < next, above, node) AS node", "last", "next", "weight"
        )
    with_parent = lookup_join(stage(lca_queries).rows, nodes, "node")
    return with_parent.selectExpr(
        "if(next <= last, node, parent) AS node", "-weight AS weight"
    ).dropna()
