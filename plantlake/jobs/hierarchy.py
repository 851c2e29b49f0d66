"""Jobs that build the asset hierarchy from the maintenance system's master data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    map_contains_key,
    max_by,
    when,
)

from plantlake import mappings
from plantlake.functions.metadata import coalesce_map
from plantlake.functions.text import or_empty
from plantlake.lake import Lake
from plantlake.operators.assets import REJECTED, plan_sync, with_label_check
from plantlake.operators.columns import string_field
from plantlake.operators.latest import row_sort_key
from plantlake.operators.records import is_accepted, map_records, deduplicate_records
from plantlake.sinks.quarantine import DuplicateKeyError, quarantine_records
from plantlake.sinks.runs import JobResult, JobRun
from plantlake.sinks.stores import apply_plan, replace_subset
from plantlake.sources.raw import read_current, read_parsed_fields
from plantlake.staging import create_literal_df, stage, run_concurrently
from plantlake.tables import ASSETS, HIERARCHY_PROBLEMS, LABEL_DEFS, RawTable

_ASSET_MAPPINGS = (
    mappings.LOCATION_MAPPING,
    mappings.EQUIPMENT_MAPPING,
    mappings.WORK_CENTER_MAPPING,
)


class InvalidHierarchyError(ValueError):
    """Raised when a strict sync finds duplicate IDs or assets with no path to a root."""


def read_asset_records(
    lake: Lake,
    locations: RawTable = mappings.LOCATIONS,
    equipment: RawTable = mappings.EQUIPMENT,
    work_centers: RawTable = mappings.WORK_CENTERS,
) -> DataFrame:
    """Return assets deduplicated by external ID, plus synthetic roots and rejected rows.

    Undefined labels are dropped because the asset store would reject them.
    """
    records = deduplicate_records(
        _map_asset_records(lake, locations, equipment, work_centers)
    )
    label_refs = when(col("label_known"), array("label")).otherwise(array())
    return (
        with_label_check(records, lake.read(LABEL_DEFS))
        .unionByName(_build_synthetic_roots(lake), allowMissingColumns=True)
        .withColumns(
            {"label_refs": label_refs, "metadata": coalesce_map(col("metadata"))}
        )
        .drop("label", "label_known", "rejected_at")
    )


def read_asset_tree(
    lake: Lake,
    locations: RawTable = mappings.LOCATIONS,
    equipment: RawTable = mappings.EQUIPMENT,
    work_centers: RawTable = mappings.WORK_CENTERS,
) -> DataFrame:
    """Return the ID, parent ID and source record count (``records``) of each incoming asset."""
    tree = (
        _map_asset_records(lake, locations, equipment, work_centers)
        .filter(is_accepted())
        .groupBy("external_id")
        .agg(
            max_by("parent_external_id", "source_version").alias("parent_external_id"),
            count(lit(1)).alias("records"),
        )
    )
    return tree.unionByName(
        _build_synthetic_roots(lake).select("external_id"), allowMissingColumns=True
    )


def map_assets(
    lake: Lake,
    locations: RawTable = mappings.LOCATIONS,
    equipment: RawTable = mappings.EQUIPMENT,
    work_centers: RawTable = mappings.WORK_CENTERS,
) -> JobResult:
    """Build and count incoming assets and quarantine invalid rows without updating the store."""
    with JobRun(lake, "asset-mapping") as run:
        records = read_asset_records(lake, locations, equipment, work_centers)
        assets = _quarantine_rejected(lake, run, records)
        total = run.metrics["output_assets_total"]
        return run.finish(assets, total, f"Mapped {total} assets.")


def sync_hierarchy(
    lake: Lake,
    locations: RawTable = mappings.LOCATIONS,
    equipment: RawTable = mappings.EQUIPMENT,
    work_centers: RawTable = mappings.WORK_CENTERS,
    strict: bool = False,
) -> JobResult:
    """Sync the asset store with the raw tables by applying inserts, updates and deletes.

    Assets under a missing parent or in a cycle are left unchanged, and duplicate IDs resolve to
    the latest write. Both cases are reported in ``hierarchy_problems``. If ``strict`` is set,
    either one fails the run before any asset is modified.

    Deletes depend only on the input and the current store. If a sync moves an unmanaged subtree
    under one of its roots, the next sync deletes that subtree's assets that are not in the input.
    """
    with JobRun(lake, "hierarchy-sync") as run:
        records = read_asset_records(lake, locations, equipment, work_centers)
        incoming = _quarantine_rejected(lake, run, records)
        asset_table = lake.table(ASSETS)
        plan, metrics = stage(
            plan_sync(asset_table.read(), incoming),
            unsound=count_if(col("action") == REJECTED),
        )
        rejected_count = metrics["unsound"]
        duplicate_count = run.metrics["repeated_ids"]
        run.count(assets_rejected=rejected_count)
        if strict and (rejected_count or duplicate_count):
            _write_hierarchy_errors(lake, incoming, plan)
            raise InvalidHierarchyError(
                f"{duplicate_count} ids repeat; {rejected_count} assets reach no root."
            )
        changes, _ = run_concurrently(
            lake.spark,
            lambda: apply_plan(asset_table, plan),
            lambda: _write_hierarchy_errors(lake, incoming, plan),
        )
        run.count(**changes)
        message = "Inserted {inserted}, updated {updated} and deleted {deleted} assets."
        return run.finish(plan, sum(changes.values()), message.format(**changes))


def build_location_lookup(
    lake: Lake, source: RawTable = mappings.LOCATIONS, strict: bool = False
) -> DataFrame:
    """Map each internal ``object_id`` to the functional location in its latest row.

    Non-string values are read as empty strings. If ``strict`` is set, duplicate IDs raise an error.
    """
    id_field = "Maintobjectinternalid"
    location_field = mappings.LOCATION_MAPPING.name_field
    lookup = (
        read_parsed_fields(lake, source)
        .filter(
            map_contains_key("fields", id_field)
            & map_contains_key("fields", location_field)
        )
        .groupBy(or_empty(string_field(id_field)).alias("object_id"))
        .agg(
            max_by(or_empty(string_field(location_field)), row_sort_key()).alias(
                "functional_location"
            ),
            count(lit(1)).alias("row_count"),
        )
        .withColumn("is_conflict", col("row_count") > 1)
    )
    if strict and (conflict := lookup.filter("is_conflict").first()):
        raise DuplicateKeyError(
            f"Several locations have the object id {conflict.object_id!r}."
        )
    return lookup


def _write_hierarchy_errors(lake: Lake, incoming: DataFrame, plan: DataFrame) -> None:
    duplicates = incoming.filter(col("records") > 1).withColumn(
        "problem", lit("duplicate_id")
    )
    rejected = plan.filter(col("action") == REJECTED).withColumn(
        "problem", lit("no_root")
    )
    columns = ("external_id", "problem", "parent_external_id")
    table = lake.table(HIERARCHY_PROBLEMS)
    replace_subset(
        table,
        table.read(),
        duplicates.select(*columns).union(rejected.select(*columns)),
    )


def _map_asset_records(lake: Lake, *sources: RawTable) -> DataFrame:
    tables = {
        mapping.kind: source
        for mapping, source in zip(_ASSET_MAPPINGS, sources, strict=True)
    }
    return map_records(read_current(lake, *sources), _ASSET_MAPPINGS, tables)


def _build_synthetic_roots(lake: Lake) -> DataFrame:
    return create_literal_df(
        lake.spark,
        [(*root, mappings.SYNTHETIC_SOURCE) for root in mappings.SYNTHETIC_ROOTS],
        "external_id string, asset_name string, description string, source_system string",
    )


def _quarantine_rejected(lake: Lake, run: JobRun, records: DataFrame) -> DataFrame:
    """Record asset counts, quarantine rejected records and return the accepted ones."""
    input_aggregates = {
        f"input_{mapping.kind}_total": F.sum(
            when(col("kind") == mapping.kind, col("records"))
        )
        for mapping in _ASSET_MAPPINGS
    }
    records, counts = stage(
        records,
        **input_aggregates,
        output_assets_total=count_if(is_accepted()),
        repeated_ids=count_if(col("records") > 1),
        errors=count_if(~is_accepted()),
    )
    del counts["rows"]
    run.count(**counts)
    if counts["errors"]:
        quarantine_records(lake, records)
    return records.filter(is_accepted())
