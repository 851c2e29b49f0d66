"""Ancestor traversal for hierarchies of any depth that may contain dangling parents or cycles.

The input DataFrame has a unique ``node`` and its ``parent``. Traversal uses pointer jumping: each
pass joins pending paths to the paths that start where they end. This takes O(log(depth)) passes,
and finished paths are not rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, lit, struct, when

from plantlake.operators.joins import lookup_join
from plantlake.staging import stage

ROOT = "root"
DANGLING = "dangling"
CYCLE = "cycle"
_GROWTH_PER_PASS = 4
# Above this many finished paths, it is cheaper to prefilter to those that pending paths join to.
_FEW_WALKS = 50_000
# Trail arrays compress too well to estimate from file size; never broadcast above this step total.
_MAX_BROADCAST_STEPS = 1_000_000


def traverse_ancestors(nodes: DataFrame, trail: Column | None = None) -> DataFrame:
    """Follow each node's parent pointers to a root, a dangling parent or a cycle.

    Returns ``node``, ``top`` (the last node reached), ``steps`` to it and ``ending``: ``root`` if
    ``top`` has no parent, ``dangling`` if its parent does not exist, or ``cycle`` if the path
    repeats, in which case it covers the cycle at least once. If given, ``trail`` is collected into
    an array from every node on the path, starting with the node itself.
    """
    pending = nodes.select(
        "node",
        col("node").alias("top"),
        lit(0).alias("steps"),
        when(col("parent").isNull(), ROOT).alias("ending"),
        col("parent").alias("ahead"),
        col("node").alias("least"),
        *([] if trail is None else [array(trail).alias("trail")]),
    )
    is_pending = col("ending").isNull()
    # Finished paths join on their own node and ignore the result, which avoids null-key skew.
    join_key = when(is_pending, col("ahead")).otherwise(col("node"))
    extended_cols = _extend_path(with_trail=trail is not None)

    known_paths = pending
    finished = None
    finished_count = 0
    total_steps = 0
    while True:
        path_lookup = known_paths.select(
            col("node").alias("via"), struct(*pending.columns[1:]).alias("onward")
        )
        if trail is not None and total_steps > _MAX_BROADCAST_STEPS:
            path_lookup = path_lookup.hint("merge")
        for _ in range(_GROWTH_PER_PASS - 1):
            pending = lookup_join(
                pending.withColumn("via", join_key), path_lookup, "via"
            )
            pending = pending.select(*extended_cols)
        paths, metrics = stage(
            pending, open_walks=count_if(is_pending), steps=F.sum("steps")
        )
        newly_finished = paths.filter(~is_pending)
        pending = paths.filter(is_pending)
        finished = (
            newly_finished if finished is None else finished.union(newly_finished)
        )
        if not metrics["open_walks"]:
            return finished.drop("ahead", "least")

        finished_count += metrics["rows"] - metrics["open_walks"]
        total_steps += metrics["steps"]
        required_paths = finished
        if finished_count > max(_FEW_WALKS, metrics["open_walks"]):
            next_nodes = pending.selectExpr("ahead AS node").distinct()
            required_paths = finished.join(next_nodes, "node", "left_semi")
        known_paths = pending.union(required_paths)


def _extend_path(with_trail: bool) -> list[Column]:
    """Return the column expressions that append the path in ``onward`` to the current path."""
    can_extend = "ending IS NULL AND onward IS NOT NULL"
    columns = [
        "node",
        f"IF({can_extend}, onward.top, top) AS top",
        f"IF({can_extend}, steps + 1 + onward.steps, steps) AS steps",
        # Consecutive segments with the same minimum node visit it twice, which indicates a cycle.
        f"""CASE WHEN ending IS NOT NULL THEN ending
                 WHEN onward IS NULL THEN '{DANGLING}'
                 WHEN onward.least = least THEN '{CYCLE}'
                 ELSE onward.ending END AS ending""",
        f"IF({can_extend}, onward.ahead, ahead) AS ahead",
        f"IF({can_extend}, least(least, onward.least), least) AS least",
    ]
    if with_trail:
        columns.append(f"IF({can_extend}, concat(trail, onward.trail), trail) AS trail")
    return [expr(column) for column in columns]


def find_cycle_nodes(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return each ``node`` that is on a cycle. All input nodes must reach a cycle.

    ``max_distance`` is an upper bound on the distance from any node to its cycle. Advancing every
    node by at least that many steps leaves exactly the cycle nodes.
    """
    jumps = nodes.select("node", "parent")
    distance = 1
    while distance < max_distance:
        jump_lookup = jumps.select(
            col("node").alias("parent"), col("parent").alias("further")
        )
        next_jumps = jumps.select(col("parent").alias("node"), "parent").distinct()
        for _ in range(_GROWTH_PER_PASS):
            next_jumps = lookup_join(next_jumps, jump_lookup, "parent")
            next_jumps = next_jumps.select("node", col("further").alias("parent"))
        jumps = stage(next_jumps).rows
        distance = distance * _GROWTH_PER_PASS
    return jumps.select(col("parent").alias("node")).distinct()


def find_hierarchy_errors(nodes: DataFrame) -> DataFrame:
    """Return the nodes with no path to a root, with ``problem``, ``parent`` and ``cause``.

    ``problem`` is ``self_parent``, ``dangling_parent``, ``cycle``, or ``stranded`` for a descendant
    of such a node, in which case ``cause`` is the nearest such ancestor.
    """
    unrooted, metrics = stage(
        nodes.join(traverse_ancestors(nodes).filter(col("ending") != ROOT), "node"),
        longest_loop=F.max(when(col("ending") == CYCLE, col("steps"))),
    )
    errors = unrooted.filter(col("ending") == DANGLING).select(
        "node", "parent", "ending", "top"
    )
    if metrics["longest_loop"]:
        cyclic_paths = unrooted.filter(col("ending") == CYCLE).select(
            "node", "parent", "ending"
        )
        cycle_nodes = find_cycle_nodes(
            cyclic_paths, metrics["longest_loop"]
        ).withColumn("on_ring", lit(True))
        forest = cyclic_paths.join(cycle_nodes, "node", "left").select(
            "node", when(col("on_ring").isNull(), col("parent")).alias("parent")
        )
        errors = errors.unionByName(
            cyclic_paths.join(traverse_ancestors(forest).select("node", "top"), "node")
        )

    has_inherited_error = col("top") != col("node")
    error_type = (
        when(has_inherited_error, "stranded")
        .when(col("ending") == DANGLING, "dangling_parent")
        .when(col("parent") == col("node"), "self_parent")
        .otherwise("cycle")
    )
    return errors.select(
        "node",
        error_type.alias("problem"),
        "parent",
        when(has_inherited_error, col("top")).alias("cause"),
    )
