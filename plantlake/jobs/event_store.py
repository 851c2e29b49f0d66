"""Jobs that operate on stored events without reading raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from plantlake import mappings
from plantlake.lake import Lake
from plantlake.operators.linking import link_from_metadata, build_name_lookup
from plantlake.sinks.runs import JobResult, JobRun
from plantlake.sinks.stores import delete_rows, now_ms
from plantlake.staging import stage
from plantlake.tables import ASSETS, CLEAN_EVENTS


def filter_by_id_prefix(events_df: DataFrame, prefix: str) -> DataFrame:
    """Return events whose external id starts with a literal, case-sensitive prefix."""
    return events_df.filter(col("external_id").startswith(prefix))


def delete_events(lake: Lake, prefix: str) -> JobResult:
    """Delete events by id prefix, e.g. before a full reload, and return the remaining events."""
    if not prefix:
        raise ValueError("An empty prefix would delete every event.")
    with JobRun(lake, "event-delete") as run:
        table = lake.table(CLEAN_EVENTS)
        deleted_count = delete_rows(table, filter_by_id_prefix(table.read(), prefix))
        run.count(deleted=deleted_count)
        return run.finish(
            table.read(), deleted_count, f"Deleted {deleted_count} events."
        )


def relink_events(
    lake: Lake, reference_entry: str = mappings.LOG_ASSET_REF_FIELD
) -> JobResult:
    """Link stored events to the asset referenced by a metadata entry, preserving existing links."""
    with JobRun(lake, "event-relink") as run:
        table = lake.table(CLEAN_EVENTS)
        candidates_df = table.read().filter(
            col("metadata")[reference_entry].isNotNull()
        )
        events_df, counts = stage(
            link_from_metadata(
                candidates_df, build_name_lookup(lake.read(ASSETS)), reference_entry
            ),
            matched=count("matched_asset_id"),
        )
        updates_df = events_df.filter(col("outcome") == "added")
        added_count = table.merge(
            updates_df.withColumn("last_updated_time", lit(now_ms()))
        )["rows"]
        run.count(
            events_total=counts["rows"],
            events_matched=counts["matched"],
            links_added=added_count,
        )
        message = f"Matched {counts['matched']} events; {added_count} links are new."
        return run.finish(events_df, added_count, message)
