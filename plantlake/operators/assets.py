"""Map raw rows to assets, and plan the sync of incoming asset hierarchies to the asset store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, lit, when

from plantlake.functions import payload
from plantlake.functions.text import blank_to_null
from plantlake.operators.joins import lookup_join
from plantlake.operators.latest import get_latest_per_key
from plantlake.operators.linking import asset_sort_key
from plantlake.operators.merge import DELETE, plan_upsert
from plantlake.operators.records import RecordMapping
from plantlake.operators.trees import ROOT, traverse_ancestors
from plantlake.staging import stage, run_concurrently

REJECTED, KEEP = "rejected", "keep"
# Asset columns supplied by an incoming hierarchy, in addition to the external id.
ASSET_VALUE_COLUMNS = (
    "parent_external_id",
    "asset_name",
    "description",
    "source_system",
    "label_refs",
    "metadata",
)


@dataclass(frozen=True, kw_only=True)
class AssetMapping(RecordMapping):
    """Mapping from a raw row to an asset.

    The parent id is ``parent_prefix`` plus the string in ``parent_field``, falling back to
    ``default_parent`` if that field is blank or missing. An asset with neither is a root, or fails
    validation if ``needs_parent`` is set.
    """

    name_field: str
    description_field: str
    source_system: str
    label: str
    parent_field: str | None = None
    parent_prefix: str = ""
    default_parent: str | None = None
    needs_parent: bool = False

    def further_checks(self, fields: Column) -> dict[str, Column]:
        if self.default_parent or not self.needs_parent:
            return {}
        return {
            self.parent_field
            or "parent": when(self._parent(fields).isNull(), "no_parent")
        }

    def describe(self, fields: Column) -> dict[str, Column]:
        """Return the asset columns for a record, including its single ``label``."""
        return {
            "parent_external_id": self._parent(fields),
            "asset_name": payload.string(fields[self.name_field]),
            "description": payload.string(fields[self.description_field]),
            "source_system": lit(self.source_system),
            "label": lit(self.label),
        }

    def _parent(self, fields: Column) -> Column:
        default = lit(self.default_parent).cast("string")
        if self.parent_field is None:
            return default
        parent_ref = blank_to_null(payload.string(fields[self.parent_field]))
        return coalesce(concat(lit(self.parent_prefix), parent_ref), default)


def with_label_check(rows: DataFrame, label_defs: DataFrame) -> DataFrame:
    """Add ``label_known``: whether the row's ``label`` has an exact match in ``label_defs``."""
    known = label_defs.select(
        col("external_id").alias("label"), lit(True).alias("label_known")
    )
    return lookup_join(rows, known, "label").fillna({"label_known": False})


def to_tree_nodes(assets: DataFrame, *columns: Column | str) -> DataFrame:
    """Project assets to ``node`` and ``parent`` columns. External ids must be unique."""
    return assets.select(
        col("external_id").alias("node"),
        col("parent_external_id").alias("parent"),
        *columns,
    )


def get_stored_nodes(assets: DataFrame, *columns: Column | str) -> DataFrame:
    """Return stored assets as tree nodes, deduplicated to the latest row per external id."""
    nodes = to_tree_nodes(assets, *columns, asset_sort_key().alias("_age"))
    return get_latest_per_key(nodes, ["node"], col("_age")).drop("_age")


def plan_stale_assets(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ids, name, parent and sync ``action`` of stored assets missing from ``incoming``.

    The action is ``delete`` if the asset's stored root is also an incoming root. Otherwise it is
    ``keep``, so other hierarchies are unaffected.
    """
    columns = ("asset_id", "external_id", "parent_external_id", "asset_name")
    incoming_ids = incoming.selectExpr(
        "external_id", "parent_external_id IS NULL AS comes_as_root"
    )
    joined, metrics = stage(
        stored.select(*columns, "last_updated_time", "load_no").join(
            incoming_ids, "external_id", "left"
        ),
        arriving=count("comes_as_root"),
    )
    stale = joined.filter(col("comes_as_root").isNull()).select(*columns)
    if metrics["arriving"] == metrics["rows"]:
        return stale.withColumn("action", lit(KEEP))
    roots = joined.filter("comes_as_root").selectExpr("external_id AS top")
    managed = lookup_join(
        _resolve_roots(get_stored_nodes(joined)), roots, "top", "left_semi"
    )
    action = when(col("top").isNull(), KEEP).otherwise(DELETE)
    return stale.join(managed, "external_id", "left").select(
        *columns, action.alias("action")
    )


def plan_sync(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return every incoming or stored asset with the ``action`` needed to sync the store.

    Incoming assets that resolve to a root get ``insert``, ``update`` or ``unchanged``; the others
    are ``rejected``. Stored assets missing from ``incoming`` are handled by ``plan_stale_assets``.
    """
    rooted_assets, stale_assets = run_concurrently(
        stored.sparkSession,
        lambda: _resolve_roots(to_tree_nodes(incoming)),
        lambda: plan_stale_assets(stored, incoming),
    )
    upserts = (
        plan_upsert(
            stored,
            incoming.select("external_id", *ASSET_VALUE_COLUMNS),
            ["external_id"],
        )
        .join(rooted_assets, "external_id", "left")
        .withColumn(
            "action", when(col("top").isNull(), REJECTED).otherwise(col("action"))
        )
        .drop("top")
    )
    return upserts.unionByName(stale_assets, allowMissingColumns=True)


def _resolve_roots(nodes: DataFrame) -> DataFrame:
    """Return the ``external_id`` of each node that resolves to a root, and that root as ``top``."""
    return (
        traverse_ancestors(nodes)
        .filter(col("ending") == ROOT)
        .selectExpr("node AS external_id", "top")
    )
