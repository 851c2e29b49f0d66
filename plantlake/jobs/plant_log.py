"""Jobs that load a flat raw table, by default the control room log, into the event store."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plantlake import mappings
from plantlake.functions.times import period_index
from plantlake.jobs.loading import (
    EventBatch,
    finish_load,
    build_linked_batch,
    upsert_events,
)
from plantlake.lake import Lake
from plantlake.operators.events import EventMapping, build_events
from plantlake.operators.linking import link_from_metadata, build_name_lookup
from plantlake.operators.merge import UpsertMode
from plantlake.operators.records import is_accepted
from plantlake.sinks.marks import advance_watermark
from plantlake.sinks.runs import JobResult, JobRun
from plantlake.sources.catalog import read_watermark, resolve_data_set
from plantlake.sources.raw import read_current
from plantlake.staging import stage
from plantlake.tables import ASSETS, CLEAN_EVENTS, RawTable


class BackfillProgress(NamedTuple):
    """Start time, event count, cumulative event count and new watermark of a written slice."""

    start: int | None
    events: int
    events_so_far: int
    high: int


class BadRowError(ValueError):
    """Raised when a fail-fast load finds a row with a missing or invalid required field."""

    def __init__(self, run: JobRun, row_key: str, field_name: str, reason: str) -> None:
        super().__init__(
            f"The field {field_name} of row {row_key!r} is unusable ({reason})."
        )
        self.run = run
        self.field_name = field_name


def load_events(
    lake: Lake,
    source: RawTable = mappings.LOG_ENTRIES,
    mapping: EventMapping = mappings.LOG_ENTRY,
    data_set: str | None = mappings.LOG_DATA_SET,
    mode: UpsertMode = UpsertMode.UPDATE,
    strict_names: bool = False,
) -> JobResult:
    """Map the current rows of a raw table to events, link them by asset name and upsert them."""
    with JobRun(lake, f"log-load:{source}") as run:
        data_set_id = resolve_data_set(lake, data_set)
        raw_rows = read_current(lake, source)
        batch = build_linked_batch(
            lake, raw_rows, [mapping], (), data_set_id, strict_names
        )
        run.count(**batch.store(lake, mode))
        return finish_load(run, batch.events)


def load_events_in_stages(
    lake: Lake,
    source: RawTable = mappings.LOG_ENTRIES,
    link: bool = True,
    mapping: EventMapping = mappings.UNLINKED_LOG_ENTRY,
    reference_entry: str = mappings.LOG_ASSET_REF_FIELD,
    data_set: str | None = None,
) -> JobResult:
    """Parse events, link them to assets via a metadata entry if ``link`` is set, and upsert them.

    Metadata values are strings, so numeric asset references are also linked.
    """
    with JobRun(lake, f"staged-log-load:{source}") as run:
        data_set_id = resolve_data_set(lake, data_set)
        events = build_events(
            read_current(lake, source), [mapping], data_set_id=data_set_id
        )
        if link:
            events = link_from_metadata(
                events, build_name_lookup(lake.read(ASSETS)), reference_entry
            )
        batch = EventBatch(events, [mapping])
        run.count(**batch.store(lake, UpsertMode.UPDATE))
        return finish_load(run, batch.events)


def load_events_or_fail(
    lake: Lake,
    source: RawTable = mappings.LOG_ENTRIES,
    mapping: EventMapping = mappings.LOG_ENTRY,
    data_set: str | None = None,
) -> JobResult:
    """Load all rows, or fail before writing any events if a row is invalid."""
    with JobRun(lake, f"fail-fast-log-load:{source}") as run:
        raw_rows = read_current(lake, source)
        data_set_id = resolve_data_set(lake, data_set)
        events = build_events(
            raw_rows, [mapping], build_name_lookup(lake.read(ASSETS)), data_set_id
        )
        batch = EventBatch(events, [mapping])
        if batch.counts["errors"]:
            rejected = batch.records.filter(~is_accepted()).select(
                "row_key", "problems"
            )
            row_key, errors = rejected.orderBy("row_key").first()
            raise BadRowError(run, row_key, *errors[0])
        run.count(**batch.store(lake, UpsertMode.UPDATE))
        return finish_load(run, batch.events)


def load_new_events(
    lake: Lake,
    source: RawTable = mappings.LOG_ENTRIES,
    mapping: EventMapping = mappings.LOG_ENTRY,
    data_set: str | None = mappings.LOG_DATA_SET,
    state_key: str = mappings.LOG_WATERMARK_KEY,
    slice_ms: int | None = None,
    after_write: Callable[[BackfillProgress], None] | None = None,
) -> JobResult:
    """Incrementally load rows newer than the watermark, advancing it after each write.

    A large backlog can be split into slices of ``slice_ms`` by source update time, so an
    interrupted run reprocesses at most one slice. Events are deduplicated across the whole backlog
    first, so the result does not depend on the slice size. ``after_write`` is called after each
    slice is written.
    """
    with JobRun(lake, f"incremental-log-load:{source}") as run:
        data_set_id = resolve_data_set(lake, data_set)
        raw_rows = read_current(
            lake, source, newer_than=read_watermark(lake, state_key)
        )
        events = build_events(
            raw_rows, [mapping], build_name_lookup(lake.read(ASSETS)), data_set_id
        )
        backlog = EventBatch(events, [mapping])
        backlog.quarantine(lake)
        run.count(**backlog.counts, events_inserted=0, events_updated=0)
        for progress, events in _iter_time_slices(backlog, slice_ms):
            run.count(
                **upsert_events(lake.table(CLEAN_EVENTS), events, UpsertMode.UPDATE)
            )
            advance_watermark(lake, state_key, source, progress.high)
            run.count(batches=1, events_stored=progress.events)
            if after_write:
                after_write(progress)
        return finish_load(run, backlog.events)


def slice_start(slice_ms: int) -> Column:
    """Return the start of the time slice containing an event's source update time."""
    return period_index(col("source_version.last_updated_time"), slice_ms) * slice_ms


def _iter_time_slices(
    backlog: EventBatch, slice_ms: int | None
) -> Iterator[tuple[BackfillProgress, DataFrame]]:
    """Yield the progress and events of each non-empty time slice, oldest first."""
    total = backlog.counts["events_total"]
    if total and not slice_ms:
        yield BackfillProgress(None, total, total, backlog.high), backlog.events
    elif total:
        # Sort by slice start before staging so that reading one slice can skip the others.
        events = stage(
            backlog.events.withColumn("start", slice_start(slice_ms)).orderBy("start")
        ).rows
        slice_stats = events.groupBy("start").agg(
            F.count("*"), F.max("source_version.last_updated_time")
        )
        running_total = 0
        for start, count, watermark in sorted(slice_stats.collect()):
            running_total += count
            yield BackfillProgress(
                start, count, running_total, watermark
            ), events.filter(col("start") == start)
