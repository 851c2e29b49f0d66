"""Asset linking queries: link quality reports and suggestions for unmatched references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from plantlake import mappings
from plantlake.functions.text import is_not_blank, blank_to_null
from plantlake.functions.times import utc_month
from plantlake.jobs.event_store import relink_events
from plantlake.lake import Lake
from plantlake.operators.columns import with_string_fields
from plantlake.operators.joins import lookup_join
from plantlake.operators.linking import (
    explode_asset_ids,
    has_any_label,
    link_normalized,
    build_name_lookup,
)
from plantlake.operators.spelling import find_one_edit_matches
from plantlake.plans.flat import flat
from plantlake.sources.raw import read_current, read_string_fields
from plantlake.staging import stage
from plantlake.tables import ASSETS, CLEAN_EVENTS, STORED_FILES


def asset_lookup_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each asset name to the most recently updated asset with that name."""
    return build_name_lookup(Lake(spark, data_dir).read(ASSETS)).drop("load_no")


def asset_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the assets in each name lookup whose duplicate names would fail a strict load."""
    assets = Lake(spark, data_dir).read(ASSETS)

    def find_conflicts(lookup_name: str, lookup_assets: DataFrame) -> DataFrame:
        duplicate_names = build_name_lookup(lookup_assets).filter(col("namesakes") > 1)
        latest = duplicate_names.selectExpr(
            "asset_name", "namesakes", "asset_id AS newest_id"
        )
        return lookup_join(lookup_assets, latest, "asset_name", "inner").select(
            lit(lookup_name).alias("lookup_name"),
            "asset_id",
            "asset_name",
            "external_id",
            "namesakes",
            (col("asset_id") == col("newest_id")).alias("is_newest"),
        )

    maintenance_assets = assets.filter(has_any_label(mappings.MAINTENANCE_LABELS))
    return find_conflicts("all", assets).union(
        find_conflicts("maintenance", maintenance_assets)
    )


def relink_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of relinking each stored event by the asset reference in its metadata."""
    events = relink_events(Lake(spark, data_dir).sandbox()).rows
    events = events.withColumn(
        "asset_ref", col("metadata")[mappings.LOG_ASSET_REF_FIELD]
    )
    return flat(
        events, "event_id", "asset_ref", "matched_asset_id", "outcome", "asset_ids"
    )


def dangling_asset_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event and file links to missing assets, with each record's count of valid links."""
    lake = Lake(spark, data_dir)
    link_dfs = (
        lake.read(table).select(
            lit(record_kind).alias("record_kind"),
            col(table.id_column).alias("record_id"),
            "external_id",
            explode_asset_ids(),
        )
        for record_kind, table in (("event", CLEAN_EVENTS), ("file", STORED_FILES))
    )
    assets = lake.read(ASSETS).selectExpr("asset_id", "true AS present")
    missing_ids = collect_list(when(col("present").isNull(), col("asset_id")))
    return (
        lookup_join(reduce(DataFrame.union, link_dfs), assets, "asset_id")
        .groupBy("record_kind", "record_id", "external_id")
        .agg(missing_ids.alias("missing"), count("present").alias("valid_links"))
        .withColumn("missing_asset_id", explode("missing"))
        .select(
            "record_kind", "record_id", "missing_asset_id", "external_id", "valid_links"
        )
    )


def link_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unmatched, unique and ambiguous asset references per raw table and month."""
    lake = Lake(spark, data_dir)
    eligible_count = col("eligible")
    return (
        _with_eligible_asset_counts(lake, _references(lake))
        .groupBy("raw_table", utc_month(col("last_updated_time")).alias("year_month"))
        .agg(
            count(lit(1)).alias("row_count"),
            count_if(col("asset_ref").isNull()).alias("no_reference"),
            count_if(col("asset_ref").isNotNull() & (eligible_count == 0)).alias(
                "unmatched"
            ),
            count_if(eligible_count == 1).alias("linked_unique"),
            count_if(eligible_count > 1).alias("linked_ambiguous"),
        )
        .withColumn(
            "linked_share", expr("(linked_unique + linked_ambiguous) / row_count")
        )
    )


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched asset references with their row counts and first and last seen times."""
    lake = Lake(spark, data_dir)
    ref_stats = (
        _references(lake)
        .dropna(subset="asset_ref")
        .groupBy("raw_table", "asset_ref")
        .agg(
            count(lit(1)).alias("row_count"),
            F.min("last_updated_time").alias("first_time"),
            F.max("last_updated_time").alias("last_time"),
            F.min("row_key").alias("example_row_key"),
        )
    )
    unmatched = _with_eligible_asset_counts(lake, ref_stats).filter(
        col("eligible") == 0
    )
    return unmatched.select(
        *ref_stats.columns, (col("named") > 0).alias("named_elsewhere")
    )


def link_normalized_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link notifications by exact asset name, else by name ignoring case, spaces and zeros."""
    lake = Lake(spark, data_dir)
    notifications = read_string_fields(
        lake, mappings.NOTIFICATIONS, asset_ref=mappings.MAINTENANCE_REFERENCE_FIELD
    )
    lookup = build_name_lookup(lake.read(ASSETS), mappings.MAINTENANCE_LABELS)
    linked = link_normalized(
        notifications.filter(is_not_blank("asset_ref")), lookup, col("asset_ref")
    )
    return linked.select("row_key", "asset_ref", "match_kind", "asset_id")


def link_suggestions_one_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unmatched log reference, suggest the latest asset with a name at edit distance 1."""
    lake = Lake(spark, data_dir)
    lookup = build_name_lookup(lake.read(ASSETS))
    unmatched = stage(
        read_string_fields(
            lake, mappings.LOG_ENTRIES, text=mappings.LOG_ASSET_REF_FIELD
        )
        .filter(is_not_blank("text"))
        .groupBy("text")
        .agg(count(lit(1)).alias("row_count"))
        .join(lookup.selectExpr("asset_name AS text"), "text", "left_anti")
    ).rows
    fuzzy_matches = find_one_edit_matches(unmatched.select("text"), lookup)
    return unmatched.join(fuzzy_matches, "text", "left").selectExpr(
        "text AS asset_ref",
        "row_count",
        "coalesce(candidates, 0) AS candidates",
        "asset_id AS suggested_asset_id",
        "asset_name AS suggested_name",
    )


def _references(lake: Lake) -> DataFrame:
    """Read the nullable ``asset_ref`` of each current log entry, notification and work order."""
    is_log_entry = mappings.LOG_ENTRIES.holds_row()
    df = with_string_fields(
        read_current(
            lake, mappings.LOG_ENTRIES, mappings.NOTIFICATIONS, mappings.WORKORDERS
        ),
        logged=mappings.LOG_ASSET_REF_FIELD,
        labelled=mappings.MAINTENANCE_REFERENCE_FIELD,
    )
    asset_ref = blank_to_null(
        when(is_log_entry, col("logged")).otherwise(col("labelled"))
    )
    return df.select(
        "raw_table", "row_key", "last_updated_time", asset_ref.alias("asset_ref")
    )


def _with_eligible_asset_counts(lake: Lake, references: DataFrame) -> DataFrame:
    """Add counts of name matches (``named``) and of those the load may link to (``eligible``)."""
    name_counts = (
        lake.read(ASSETS)
        .groupBy(col("asset_name").alias("asset_ref"))
        .agg(
            count(lit(1)).alias("named"),
            count_if(has_any_label(mappings.MAINTENANCE_LABELS)).alias("maintained"),
        )
    )
    is_log_entry = col("raw_table") == mappings.LOG_ENTRIES.table
    return (
        lookup_join(references, name_counts, "asset_ref")
        .fillna(0, ["named", "maintained"])
        .withColumn(
            "eligible", when(is_log_entry, col("named")).otherwise(col("maintained"))
        )
    )
