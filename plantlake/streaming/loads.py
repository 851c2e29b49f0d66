"""Streaming upserts into the raw store and the event store.

Each stored row tracks its source write and is overwritten only by a newer one. Late or replayed
micro-batches are therefore safe, and the queries can be stateless.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plantlake import mappings
from plantlake.jobs.extract import stage_extract, store_extract
from plantlake.jobs.loading import EventBatch
from plantlake.lake import Lake
from plantlake.operators.events import EventMapping, build_events
from plantlake.operators.linking import build_name_lookup
from plantlake.operators.merge import UpsertMode
from plantlake.sources import rest
from plantlake.sources.catalog import resolve_data_set
from plantlake.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_stream,
    start_foreach_batch,
)
from plantlake.tables import (
    ASSETS,
    CLEAN_EVENTS,
    RAW_ROWS,
    REST_RESPONSES,
    RawTable,
    TableSpec,
)


def start_rest_extract(
    lake: Lake,
    source: rest.RestSource = mappings.MAINTENANCE_SERVICE,
    target: TableSpec = RAW_ROWS,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert records from REST responses into the raw store as the responses land."""

    def process_batch(responses: DataFrame) -> None:
        staged_extract = stage_extract(rest.extract(responses, source))
        raw_tables = list(source.key_fields)
        store_extract(
            lake,
            staged_extract,
            source.raw_db,
            raw_tables,
            newer_only=True,
            store=target,
        )

    responses = read_stream(lake, REST_RESPONSES, pace)
    return start_foreach_batch(
        lake, f"{source.raw_db}-to-{target.name}", responses, process_batch, pace
    )


def start_log_load(
    lake: Lake,
    source: RawTable = mappings.LOG_ENTRIES,
    mapping: EventMapping = mappings.LOG_ENTRY,
    data_set: str | None = mappings.LOG_DATA_SET,
    target: TableSpec = CLEAN_EVENTS,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Parse incoming writes to a flat raw table into events, link them to assets and upsert."""
    return _start_load(
        lake, source, [mapping], (), resolve_data_set(lake, data_set), target, pace
    )


def start_workorder_load(
    lake: Lake,
    source: RawTable = mappings.WORKORDERS,
    run_time: datetime | None = None,
    target: TableSpec = CLEAN_EVENTS,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Explode each work order write into events. Children missing from a later write are kept."""
    run_time = run_time or datetime.now(UTC)
    event_mappings = [
        mappings.with_run_metadata(mapping, run_time)
        for mapping in mappings.WORKORDER_MAPPINGS
    ]
    return _start_load(
        lake, source, event_mappings, mappings.MAINTENANCE_LABELS, None, target, pace
    )


def _start_load(
    lake: Lake,
    source: RawTable,
    event_mappings: Sequence[EventMapping],
    labels: Sequence[str],
    data_set_id: int | None,
    target: TableSpec,
    pace: Pace,
) -> StreamingQuery:
    def process_batch(writes: DataFrame) -> None:
        events = build_events(
            writes,
            event_mappings,
            build_name_lookup(lake.read(ASSETS), labels),
            data_set_id,
        )
        EventBatch(events, event_mappings).store(
            lake, UpsertMode.REPLACE, newer_only=True, target=target
        )

    # The stream includes all writes, not just current rows, so order them by key_time, the same
    # way versions of a single key are ordered.
    writes = read_stream(lake, RAW_ROWS, pace).filter(source.holds_row())
    writes = writes.withColumn("table_time", writes["key_time"])
    return start_foreach_batch(
        lake,
        f"{source.db}-{source.table}-to-{target.name}",
        writes,
        process_batch,
        pace,
    )
