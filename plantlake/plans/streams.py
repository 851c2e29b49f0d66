"""Queries that run each stream from scratch over all available data and return its output table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from plantlake.lake import Lake
from plantlake.operators.latest import get_current_rows
from plantlake.plans.flat import EVENT_BASE_COLUMNS, flat
from plantlake.plans.maintenance import RUN_TIME
from plantlake.streaming import feed, loads, monitors
from plantlake.tables import CLEAN_EVENTS, RAW_ROWS, TableSpec

_STREAMED_EVENTS = CLEAN_EVENTS.named("streamed_events")
_STREAMED_RAW_ROWS = RAW_ROWS.named("streamed_raw_rows")


def stream_raw_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event per log entry, built from its latest valid write."""
    events = _run_event_stream(spark, data_dir, loads.start_log_load)
    return flat(events, *EVENT_BASE_COLUMNS, "asset_id", "source_time")


def stream_workorder_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every work order event ever produced, built from the latest write containing it."""
    start_stream = partial(loads.start_workorder_load, run_time=RUN_TIME)
    columns = (
        "event_subtype",
        "description",
        "start_time",
        "end_time",
        "asset_ids",
        "source_time",
    )
    return flat(
        _run_event_stream(spark, data_dir, start_stream), "external_id", *columns
    )


def stream_rest_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw row per maintenance record, from the latest REST response containing it."""
    start_stream = partial(loads.start_rest_extract, target=_STREAMED_RAW_ROWS)
    raw_rows = _run_stream_to_completion(
        spark, data_dir, start_stream, _STREAMED_RAW_ROWS
    )
    return raw_rows.withColumnRenamed("write_id", "response_id").select(
        "raw_table",
        "row_key",
        "payload",
        "response_id",
        "element_pos",
        "last_updated_time",
    )


def stream_new_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download queue, with alerts deduplicated across overlapping feed polls."""
    return _run_stream_to_completion(
        spark, data_dir, feed.start_download_queue, feed.DOWNLOAD_QUEUE
    )


def stream_feed_fetch_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downloads fetched within an hour of their link appearing in the feed."""
    return _run_stream_to_completion(
        spark, data_dir, feed.start_fetch_matching, feed.TIMELY_FETCHES
    )


def stream_raw_write_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count writes, keys and bytes per raw table and hour."""
    return _run_stream_to_completion(
        spark, data_dir, monitors.start_write_counts, monitors.WRITE_COUNTS
    )


def stream_notification_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the writes that changed a notification's system status."""
    return _run_stream_to_completion(
        spark, data_dir, monitors.start_status_changes, monitors.STATUS_CHANGES
    )


def stream_asset_log_bursts(
    spark: SparkSession, data_dir: str, min_writes: int = 3
) -> DataFrame:
    """Return per-asset bursts of ``min_writes`` or more log writes (30-minute session gap)."""
    bursts = _run_stream_to_completion(
        spark, data_dir, monitors.start_bursts, monitors.ASSET_BURSTS
    )
    return bursts.filter(col("writes") >= min_writes)


def stream_job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's last seen time, last status, last success and failures since then."""
    return _run_stream_to_completion(
        spark, data_dir, monitors.start_job_health, monitors.JOB_HEALTH
    ).selectExpr(
        "job_name",
        "last_seen_time",
        "last_outcome.run_status AS last_status",
        "last_success.created_time AS last_success_time",
        "failures_since_success",
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_stream: Callable[[Lake], StreamingQuery],
    result_table: TableSpec,
) -> DataFrame:
    lake = Lake(spark, data_dir).sandbox()
    start_stream(lake).awaitTermination()
    return _read_result_table(lake, result_table)


def _read_result_table(lake: Lake, spec: TableSpec) -> DataFrame:
    """Read a table and drop ``load_no``. For the raw write log, keep only the current rows."""
    df = lake.read(spec)
    return (get_current_rows(df) if spec is _STREAMED_RAW_ROWS else df).drop("load_no")


def _run_event_stream(
    spark: SparkSession, data_dir: str, start_stream: Callable[..., StreamingQuery]
) -> DataFrame:
    events = _run_stream_to_completion(
        spark,
        data_dir,
        partial(start_stream, target=_STREAMED_EVENTS),
        _STREAMED_EVENTS,
    )
    return events.withColumn("source_time", col("source_version.last_updated_time"))
