"""Asset hierarchy queries: ingestion, validation, traversal and subtree rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    posexplode,
    reverse,
    sort_array,
    when,
)

from plantlake import mappings
from plantlake.functions.text import join_non_null, blank_to_null
from plantlake.jobs import hierarchy
from plantlake.lake import Lake
from plantlake.operators.assets import (
    to_tree_nodes,
    plan_stale_assets,
    get_stored_nodes,
    with_label_check,
)
from plantlake.operators.joins import lookup_join
from plantlake.operators.linking import explode_asset_ids, has_any_label
from plantlake.operators.merge import DELETE
from plantlake.operators.subtrees import aggregate_subtrees
from plantlake.operators.trees import ROOT, traverse_ancestors, find_hierarchy_errors
from plantlake.plans.flat import flat
from plantlake.staging import stage
from plantlake.tables import ASSETS, CLEAN_EVENTS, LABEL_DEFS, STORED_FILES


def asset_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map locations, equipment and work centers to asset records with parent references."""
    assets = hierarchy.map_assets(Lake(spark, data_dir).sandbox()).rows
    columns = (
        "external_id",
        "parent_external_id",
        "asset_name",
        "description",
        "source_system",
    )
    return flat(
        assets.withColumn("label", get("label_refs", 0)), *columns, "label", "metadata"
    )


def asset_hierarchy_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sync action for each incoming and stored asset."""
    sync_plan = hierarchy.sync_hierarchy(Lake(spark, data_dir).sandbox()).rows
    return sync_plan.select("external_id", "action", "parent_external_id", "asset_name")


def hierarchy_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs, self-references, missing parents, cycles and affected descendants."""
    nodes = stage(
        to_tree_nodes(hierarchy.read_asset_tree(Lake(spark, data_dir)), "records")
    ).rows
    duplicates = nodes.filter(col("records") > 1).withColumn(
        "problem", lit("duplicate_id")
    )
    return (
        find_hierarchy_errors(nodes.drop("records"))
        .unionByName(duplicates.drop("records"), allowMissingColumns=True)
        .toDF("external_id", "problem", "parent_external_id", "cause_external_id")
    )


def hierarchy_delete_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the assets the next sync would delete and count the links it would leave dangling."""
    lake = Lake(spark, data_dir)
    incoming = stage(hierarchy.read_asset_tree(lake)).rows
    to_delete = plan_stale_assets(lake.read(ASSETS), incoming).filter(
        col("action") == DELETE
    )
    impact = to_delete.select("asset_id", "external_id", "asset_name")
    for count_col, table in (
        ("linked_events", CLEAN_EVENTS),
        ("linked_files", STORED_FILES),
    ):
        link_counts = (
            lake.read(table).select(explode_asset_ids()).groupBy("asset_id").count()
        )
        impact = impact.join(
            link_counts.toDF("asset_id", count_col), "asset_id", "left"
        ).fillna({count_col: 0})
    return impact


def location_object_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each internal object ID to its functional location and flag non-unique IDs."""
    return hierarchy.build_location_lookup(Lake(spark, data_dir))


def asset_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stored asset's labels into defined labels and those that would be dropped."""
    lake = Lake(spark, data_dir)
    labels = (
        lake.read(ASSETS)
        .select("asset_id", explode("label_refs").alias("label"))
        .dropna()
    )
    label = col("label")
    is_known = col("label_known")
    return (
        with_label_check(labels, lake.read(LABEL_DEFS))
        .groupBy("asset_id")
        .agg(
            join_non_null(sort_array(collect_set(when(is_known, label)))).alias(
                "known_labels"
            ),
            join_non_null(sort_array(collect_set(when(~is_known, label)))).alias(
                "dropped_labels"
            ),
            bool_or(is_known & label.isin(*mappings.MAINTENANCE_LABELS)).alias(
                "is_link_target"
            ),
        )
    )


def hierarchy_roots_and_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored asset's root, depth and name path, or nulls if no root is reachable."""
    nodes = get_stored_nodes(Lake(spark, data_dir).read(ASSETS), "asset_name")
    has_root = col("ending") == ROOT
    return traverse_ancestors(nodes, trail=col("asset_name")).select(
        col("node").alias("external_id"),
        when(has_root, col("top")).alias("root_external_id"),
        when(has_root, col("steps")).alias("depth"),
        when(has_root, join_non_null(reverse("trail"), "/")).alias("name_path"),
    )


def asset_ancestor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (asset, ancestor) pairs, for filtering events and files by subtree."""
    paths = _build_ancestor_paths(Lake(spark, data_dir).read(ASSETS))
    pairs = paths.select(
        "asset_id", posexplode("line").alias("distance", "ancestor_id")
    )
    return pairs.filter(col("distance") > 0).select(
        "asset_id", "ancestor_id", "distance"
    )


def subtree_event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's subtree size and distinct event counts for the asset and its subtree.

    Events linked to the same set of assets are pre-aggregated, so the cost of the rollup does
    not depend on the number of events per asset.
    """
    lake = Lake(spark, data_dir)
    assets = stage(get_stored_nodes(lake.read(ASSETS), "asset_id")).rows
    parents = assets.selectExpr("node AS parent", "asset_id AS parent_id")
    nodes = lookup_join(assets, parents, "parent").selectExpr(
        "asset_id AS node", "parent_id AS parent"
    )
    link_sets = stage(
        lake.read(CLEAN_EVENTS)
        .groupBy(
            sort_array(array_distinct(array_compact("asset_ids"))).alias("members")
        )
        .agg(count(lit(1)).alias("weight"), F.max("start_time").alias("peak"))
    ).rows
    direct_links = link_sets.select(explode("members").alias("node"), "weight").groupBy(
        "node"
    )
    return (
        aggregate_subtrees(nodes, link_sets)
        .join(direct_links.agg(F.sum("weight").alias("own")), "node", "left")
        .selectExpr(
            "node AS asset_id",
            "size AS subtree_assets",
            "nvl(own, 0) AS own_events",
            "weight AS subtree_events",
            "peak AS latest_start",
        )
    )


def inherited_work_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each location or equipment work center, falling back to the nearest ancestor's."""
    nodes = stage(
        get_stored_nodes(
            Lake(spark, data_dir).read(ASSETS),
            blank_to_null(col("metadata")["MainWorkCenter"]).alias("work_center"),
            has_any_label(mappings.MAINTENANCE_LABELS).alias("wanted"),
        )
    ).rows
    has_work_center = col("work_center").isNotNull()
    # Null out the parent so traversal stops at the first asset with a work center.
    traversals = traverse_ancestors(
        nodes.withColumn("parent", when(~has_work_center, col("parent")))
    )
    work_centers = nodes.filter(has_work_center).selectExpr(
        "node AS top", "work_center"
    )
    inherited = lookup_join(
        traversals.join(nodes.filter("wanted"), "node", "left_semi"),
        work_centers,
        "top",
    )
    return inherited.select(
        col("node").alias("external_id"),
        "work_center",
        when(has_work_center, col("top")).alias("from_external_id"),
        when(has_work_center, col("steps")).alias("distance"),
    )


def _build_ancestor_paths(assets: DataFrame) -> DataFrame:
    """Build a ``line`` array per ``asset_id``: its own ID, then its ancestor IDs, deduplicated."""
    traversals = traverse_ancestors(
        get_stored_nodes(assets, "asset_id"), trail=col("asset_id")
    )
    return traversals.selectExpr(
        "trail[0] AS asset_id", "array_distinct(trail) AS line"
    )
