"""Link records to assets by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from plantlake.functions.text import normalize_name
from plantlake.operators.joins import lookup_join
from plantlake.operators.latest import get_latest_per_key


def has_any_label(labels: Sequence[str]) -> Column:
    """Return whether an asset has any of the given labels."""
    return arrays_overlap("label_refs", lit(list(labels))).eqNullSafe(True)


def explode_asset_ids() -> Column:
    """Explode ``asset_ids`` into one row per distinct non-null ``asset_id``."""
    return explode(array_distinct(array_compact("asset_ids"))).alias("asset_id")


def asset_sort_key() -> Column:
    """Return a sort key that orders assets by recency, and by external id within a load."""
    within_load = when(col("load_no").isNotNull(), col("external_id"))
    return struct(
        "load_no", within_load.alias("within_load"), "last_updated_time", "asset_id"
    )


def build_name_lookup(assets: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Return the latest asset per name, with the number of assets of that name in ``namesakes``.

    If ``labels`` is given, only assets with at least one of them are considered.
    """
    if labels:
        assets = assets.filter(has_any_label(labels))
    projected_df = assets.select(
        "asset_name", "asset_id", "external_id", "last_updated_time", "load_no"
    )
    return get_latest_per_key(
        projected_df, ["asset_name"], asset_sort_key(), namesakes=count(lit(1))
    )


def link_single_asset(
    df: DataFrame, lookup_df: DataFrame, reference: Column, *extra_cols: Column | str
) -> DataFrame:
    """Add the referenced asset's ``asset_id`` and ``extra_cols``, or nulls if there is no match."""
    assets = lookup_df.select(col("asset_name").alias("_name"), "asset_id", *extra_cols)
    return lookup_join(df.withColumn("_name", reference), assets, "_name").drop("_name")


def link_multiple_assets(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], references_col: str
) -> DataFrame:
    """Replace an array of names with the matching ``asset_ids``, keeping order and duplicates.

    The other columns are carried on the first exploded row only, so the input is read once.
    """
    other_cols = [name for name in df.columns if name not in (*key, references_col)]
    exploded_df = df.select(
        "*", posexplode_outer(references_col).alias("_position", "_reference")
    )
    is_first = coalesce("_position", lit(0)) == 0
    exploded_df = exploded_df.select(
        *key,
        "_position",
        "_reference",
        when(is_first, struct(*other_cols)).alias("_row"),
    )
    matched_asset = when(col("asset_id").isNotNull(), struct("_position", "asset_id"))
    return (
        link_single_asset(exploded_df, lookup_df, col("_reference"))
        .groupBy(*key)
        .agg(
            first("_row", ignorenulls=True).alias("_row"),
            sort_array(collect_list(matched_asset))["asset_id"].alias("asset_ids"),
        )
        .select(*key, "_row.*", "asset_ids")
    )


def link_from_metadata(
    events: DataFrame, lookup_df: DataFrame, metadata_key: str
) -> DataFrame:
    """Append the asset named under ``metadata_key`` to ``asset_ids``, unless already present.

    Adds ``matched_asset_id`` and ``outcome``: ``unmatched``, ``already_linked`` or ``added``.
    """
    matched_id = col("matched_asset_id")
    existing_ids = coalesce("asset_ids", array())
    outcome = (
        when(matched_id.isNull(), "unmatched")
        .when(array_contains(existing_ids, matched_id), "already_linked")
        .otherwise("added")
    )
    updated_ids = when(
        col("outcome") == "added", array_append(existing_ids, matched_id)
    )
    return (
        link_single_asset(events, lookup_df, col("metadata")[metadata_key])
        .withColumnRenamed("asset_id", "matched_asset_id")
        .withColumn("outcome", outcome)
        .withColumn("asset_ids", updated_ids.otherwise(col("asset_ids")))
    )


def link_normalized(
    df: DataFrame, lookup_df: DataFrame, reference: Column
) -> DataFrame:
    """Link by exact name, falling back to the normalized name.

    Adds ``asset_id`` and ``match_kind``: ``exact``, ``normalized`` or ``none``.
    """
    normalized_lookup_df = build_name_lookup(
        lookup_df.withColumn("asset_name", normalize_name(col("asset_name")))
    )
    exact_df = link_single_asset(df, lookup_df, reference).withColumnRenamed(
        "asset_id", "_exact"
    )
    match_kind = (
        when(col("_exact").isNotNull(), "exact")
        .when(col("asset_id").isNotNull(), "normalized")
        .otherwise("none")
    )
    return (
        link_single_asset(exact_df, normalized_lookup_df, normalize_name(reference))
        .withColumns(
            {"match_kind": match_kind, "asset_id": coalesce("_exact", "asset_id")}
        )
        .drop("_exact")
    )
