"""Jobs that load notifications and work orders into the event store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    map_contains_key,
    split_part,
    when,
)

from plantlake import mappings
from plantlake.functions.text import or_empty
from plantlake.jobs.loading import finish_load, build_linked_batch
from plantlake.lake import Lake
from plantlake.operators.joins import lookup_join
from plantlake.operators.merge import UpsertMode
from plantlake.operators.records import read_records, record_count_aggregates
from plantlake.sinks.runs import JobResult, JobRun
from plantlake.sinks.stores import delete_rows, upsert
from plantlake.sources.raw import read_current
from plantlake.staging import create_literal_df, stage
from plantlake.tables import CLEAN_EVENTS, RawTable


class EventSample(NamedTuple):
    """Events to sample for monitoring. ``entries`` maps display labels to metadata keys."""

    id_prefix: str
    entries: Mapping[str, str]
    size: int = 5


# ID prefix, constant fields and default samples for the work order monitoring event.
RESULT_ID_PREFIX = "pipeline.result:"
RESULT_VALUES = {
    "description": "Work order pipeline results.",
    "event_type": "pipeline-monitoring",
    "event_subtype": "workorder-pipeline-results",
    "source_system": "workorder-pipeline",
}
RESULT_SAMPLES = (
    EventSample(
        "sap.wo.object:4000220:1901", {"processingIndicator": "ProcessingIndicator"}
    ),
    EventSample(
        "sap.wo.operation:4000021:",
        {
            "ForecastedWorkQty": "ForecastedWorkQty",
            "ConfirmationTotalQuantity": "ConfirmationTotalQuantity",
        },
    ),
)
_CHILD_PREFIXES = {
    "operation": mappings.OPERATION_MAPPING.id_prefix,
    "confirmation": mappings.CONFIRMATION_MAPPING.id_prefix,
    "object": mappings.ORDER_OBJECT_MAPPING.id_prefix,
}


def load_notifications(
    lake: Lake,
    source: RawTable = mappings.NOTIFICATIONS,
    mode: UpsertMode = UpsertMode.UPDATE,
    strict_names: bool = False,
) -> JobResult:
    """Upsert an event for each notification, linked to its location or equipment."""
    with JobRun(lake, "notification-load") as run:
        batch = build_linked_batch(
            lake,
            read_current(lake, source),
            [mappings.NOTIFICATION_MAPPING],
            mappings.MAINTENANCE_LABELS,
            strict_names=strict_names,
        )
        run.count(**batch.store(lake, mode))
        return finish_load(run, batch.events)


def load_workorders(
    lake: Lake,
    source: RawTable = mappings.WORKORDERS,
    run_time: datetime | None = None,
    strict_names: bool = False,
    samples: Sequence[EventSample] = RESULT_SAMPLES,
) -> JobResult:
    """Replace the events for each work order and its operations, confirmations and objects.

    Each event is stamped with ``run_time``, which defaults to the current time. After the load, a
    monitoring event with the ``samples`` is written; pass an empty sequence to skip it.
    """
    run_time = run_time or datetime.now(UTC)
    with JobRun(lake, "workorder-load") as run:
        batch = build_linked_batch(
            lake,
            read_current(lake, source),
            [
                mappings.with_run_metadata(mapping, run_time)
                for mapping in mappings.WORKORDER_MAPPINGS
            ],
            mappings.MAINTENANCE_LABELS,
            strict_names=strict_names,
        )
        run.count(**batch.store(lake, UpsertMode.REPLACE))
        if samples:
            _write_result_event(
                lake, batch.events, samples, run_time, run.elapsed_seconds
            )
        return finish_load(run, batch.events)


def count_workorders(lake: Lake, source: RawTable = mappings.WORKORDERS) -> JobResult:
    """Count work order input records by kind and report the counts as job metrics."""
    with JobRun(lake, "workorder-count") as run:
        records = read_records(read_current(lake, source), mappings.WORKORDER_MAPPINGS)
        aggregates = record_count_aggregates(mappings.WORKORDER_MAPPINGS, lit(1))
        counts = records.select(
            *(expr.alias(name) for name, expr in aggregates.items())
        ).first()
        run.count(**counts.asDict())
        metrics = create_literal_df(
            lake.spark,
            list(counts.asDict().items()),
            "metric string, metric_value bigint",
        )
        row_count = counts.input_rows_total
        return run.finish(
            metrics, row_count, f"Counted the records of {row_count} work orders."
        )


def find_stale_children(
    lake: Lake, events: DataFrame, source: RawTable = mappings.WORKORDERS
) -> DataFrame:
    """Return child events whose work order is in the raw table but no longer contains them."""
    records = read_records(read_current(lake, source), mappings.WORKORDER_MAPPINGS)
    source_ids = stage(records.select("external_id").dropna().distinct()).rows
    external_id = col("external_id")
    kind_exprs = (
        when(external_id.startswith(prefix), kind)
        for kind, prefix in _CHILD_PREFIXES.items()
    )
    children = events.select(
        "external_id",
        "event_id",
        coalesce(*kind_exprs).alias("child_kind"),
        split_part(external_id, lit(":"), lit(2)).alias("order_number"),
    )
    unmatched = (
        children.filter(col("child_kind").isNotNull())
        .join(source_ids, "external_id", "left_anti")
        .withColumn(
            "order_id",
            concat(lit(mappings.ORDER_HEADER_MAPPING.id_prefix), "order_number"),
        )
    )
    orders = source_ids.filter(
        external_id.startswith(mappings.ORDER_HEADER_MAPPING.id_prefix)
    ).toDF("order_id")
    return lookup_join(unmatched, orders, "order_id", "left_semi").select(
        *children.columns
    )


def delete_stale_children(
    lake: Lake, source: RawTable = mappings.WORKORDERS
) -> JobResult:
    """Delete events for operations, confirmations and objects removed from their work order."""
    with JobRun(lake, "stale-child-delete") as run:
        event_table = lake.table(CLEAN_EVENTS)
        stale = stage(find_stale_children(lake, event_table.read(), source)).rows
        deleted_count = delete_rows(event_table, stale)
        run.count(deleted=deleted_count)
        return run.finish(stale, deleted_count, f"Deleted {deleted_count} events.")


def result_event_id(run_time: datetime) -> str:
    """Return the external ID of the monitoring event for a work order run."""
    return RESULT_ID_PREFIX + mappings.format_iso_timestamp(run_time)


def _format_sample(sample: EventSample) -> Column:
    fields = {"externalId": col("external_id"), "description": or_empty("description")}
    for label, key in sample.entries.items():
        has_key = map_contains_key("metadata", key)
        value = when(has_key, or_empty(col("metadata")[key]))
        fields[label] = value.otherwise("missing metadata")
    parts = [
        concat(lit(f"{label} ["), value, lit("]")) for label, value in fields.items()
    ]
    return concat_ws(", ", *parts)


def _write_result_event(
    lake: Lake,
    events: DataFrame,
    samples: Sequence[EventSample],
    run_time: datetime,
    elapsed_seconds: float,
) -> None:
    """Upsert the monitoring event. Only the sampled events are collected to the driver."""
    event_table = lake.table(CLEAN_EVENTS)
    external_id = col("external_id")
    details = {}
    for sample in samples:
        matching = events.filter(external_id.startswith(sample.id_prefix))
        formatted = matching.select(external_id, _format_sample(sample))
        details.update(formatted.orderBy(external_id).head(sample.size))
    sampled = event_table.read().filter(external_id.isin(list(details)))
    ids = sampled.groupBy(external_id).agg(F.min("event_id")).head(len(details))
    entries = {
        key: f"Upserted event with id [{event_id}], {details[key]}"
        for key, event_id in ids
    }

    result_id = result_event_id(run_time)
    start_time = round(run_time.timestamp() * 1000)
    result = create_literal_df(
        lake.spark,
        [
            (
                result_id,
                start_time,
                start_time + round(elapsed_seconds * 1000),
                dict(sorted(entries.items())),
            )
        ],
        "external_id string, start_time bigint, end_time bigint, metadata map<string, string>",
    ).withColumns({name: lit(value) for name, value in RESULT_VALUES.items()})
    # Duration varies between reruns, so a change to end_time alone should not trigger an update.
    upsert(
        event_table, result, not_compared=["end_time"], within=external_id == result_id
    )
