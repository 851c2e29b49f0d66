"""Staging and write steps shared by all event load jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, size, when

from plantlake.lake import Lake, Table
from plantlake.operators.events import EVENT_VALUE_COLUMNS, EventMapping, build_events
from plantlake.operators.linking import build_name_lookup
from plantlake.operators.merge import UpsertMode
from plantlake.operators.records import is_accepted, record_count_aggregates
from plantlake.sinks.quarantine import quarantine_records, report_duplicate_keys
from plantlake.sinks.runs import JobResult, JobRun
from plantlake.sinks.stores import upsert
from plantlake.staging import stage, run_concurrently
from plantlake.tables import ASSETS, CLEAN_EVENTS, TableSpec


class EventBatch:
    """The materialized output of ``build_events``, ready to be written.

    ``counts`` holds the job metrics. ``high`` is the high watermark: the latest source update
    time among the accepted events.
    """

    def __init__(self, records: DataFrame, mappings: Sequence[EventMapping]) -> None:
        accepted = is_accepted()
        self.records, self.counts = stage(
            records.drop("rejected_at"),
            **record_count_aggregates(mappings, col("records")),
            events_total=count_if(accepted),
            events_linked=count_if(accepted & (size("asset_ids") > 0)),
            high=F.max(when(accepted, col("source_version.last_updated_time"))),
            first_id=F.min("external_id"),
            last_id=F.max("external_id"),
        )
        self._id_range = self.counts.pop("first_id"), self.counts.pop("last_id")
        self.high: int | None = self.counts.pop("high")
        del self.counts["rows"]

    @property
    def events(self) -> DataFrame:
        """The accepted records."""
        return self.records.filter(is_accepted())

    def store(
        self,
        lake: Lake,
        mode: UpsertMode,
        newer_only: bool = False,
        target: TableSpec = CLEAN_EVENTS,
    ) -> dict[str, int]:
        """Upsert the events, quarantine the rejected records, and return all counts.

        If ``newer_only`` is set, stored events with a newer source version are never overwritten.
        """
        in_range = col("external_id").between(*self._id_range)
        upsert_counts, _ = run_concurrently(
            lake.spark,
            lambda: upsert_events(
                lake.table(target), self.events, mode, newer_only, in_range
            ),
            lambda: self.quarantine(lake),
        )
        return {**self.counts, **upsert_counts}

    def quarantine(self, lake: Lake) -> None:
        """Write rejected records to the dead-letter table."""
        if self.counts["errors"]:
            quarantine_records(lake, self.records)


def upsert_events(
    table: Table,
    events: DataFrame,
    mode: UpsertMode,
    newer_only: bool = False,
    target_filter: Column | None = None,
) -> dict[str, int]:
    """Upsert accepted records and return the insert and update counts as job metrics."""
    incoming = events.select("external_id", *EVENT_VALUE_COLUMNS)
    changes = upsert(
        table,
        incoming,
        mode,
        "source_version" if newer_only else None,
        within=target_filter,
    )
    return {
        "events_inserted": changes["inserted"],
        "events_updated": changes["updated"],
    }


def build_linked_batch(
    lake: Lake,
    raw_rows: DataFrame,
    mappings: Sequence[EventMapping],
    labels: Sequence[str] = (),
    data_set_id: int | None = None,
    strict_names: bool = False,
) -> EventBatch:
    """Build an event batch linked to stored assets, optionally only those with any of ``labels``.

    Duplicate asset names resolve to the newest asset and are reported. If ``strict_names`` is set,
    they fail the load before any event is written.
    """
    lookup, metrics = stage(
        build_name_lookup(lake.read(ASSETS), labels),
        repeated=count_if(col("namesakes") > 1),
    )

    def report_duplicate_names() -> None:
        if metrics["repeated"]:
            lookup_name = " ".join(["asset names", *labels])
            report_duplicate_keys(
                lake, lookup_name, lookup, "asset_name", "namesakes", strict_names
            )

    batch, _ = run_concurrently(
        lake.spark,
        lambda: EventBatch(
            build_events(raw_rows, mappings, lookup, data_set_id), mappings
        ),
        report_duplicate_names,
    )
    batch.counts["repeated_asset_names"] = metrics["repeated"]
    return batch


def finish_load(run: JobRun, events: DataFrame) -> JobResult:
    """Finish a load run. Its metrics must already include the counts of the written batches."""
    total = run.metrics["events_total"]
    linked = run.metrics["events_linked"]
    return run.finish(
        events, total, f"Upserted {total} events, {linked} of them linked to assets."
    )
