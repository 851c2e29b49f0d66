"""Queries that load control room log entries as events and reconcile the results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substr, when

from plantlake import mappings
from plantlake.functions.times import HOUR_MS
from plantlake.jobs import plant_log
from plantlake.lake import Lake
from plantlake.operators.joins import lookup_join
from plantlake.operators.latest import get_current_rows
from plantlake.operators.records import ORIGIN_PREFIX
from plantlake.plans.flat import (
    EVENT_BASE_COLUMNS,
    EVENT_COLUMNS,
    flat,
    with_upsert_action,
)
from plantlake.sources.raw import read_writes
from plantlake.staging import create_literal_df, run_concurrently
from plantlake.tables import CLEAN_EVENTS, RawTable


def raw_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert log entries to typed events with metadata and lineage, linked to assets by name."""
    events = plant_log.load_events(Lake(spark, data_dir).sandbox()).rows
    return flat(events, *EVENT_COLUMNS, "data_set_id", "asset_id", "metadata")


def raw_to_events_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert log entries to events, then link them to assets by metadata in a second stage."""
    events = plant_log.load_events_in_stages(Lake(spark, data_dir).sandbox()).rows
    return flat(events, *EVENT_COLUMNS, "metadata", "asset_id")


def raw_to_events_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events upserted by an incremental load, with the new high-water mark."""
    lake = Lake(spark, data_dir)
    events = plant_log.load_new_events(lake.sandbox()).rows
    source_time = col("source_version.last_updated_time")
    upserted = with_upsert_action(events, lake.read(CLEAN_EVENTS)).withColumns(
        {
            "source_time": source_time,
            "new_high": events.select(F.max(source_time)).scalar(),
        }
    )
    return flat(
        upserted, *EVENT_BASE_COLUMNS, "asset_id", "source_time", "action", "new_high"
    )


def batched_event_load(
    spark: SparkSession, data_dir: str, batch_ms: int = 7 * 24 * HOUR_MS
) -> DataFrame:
    """Load a backlog in batches (weekly by default) and return events with per-batch progress."""
    lake = Lake(spark, data_dir).sandbox()
    batch_reports = []
    loaded = plant_log.load_new_events(
        lake, slice_ms=batch_ms, after_write=batch_reports.append
    ).rows
    progress = create_literal_df(
        spark,
        batch_reports,
        "batch_start bigint, events bigint, events_so_far bigint, mark_after bigint",
    )
    batches = loaded.select(
        "external_id",
        col("source_version.last_updated_time").alias("source_time"),
        plant_log.slice_start(batch_ms).alias("batch_start"),
    )
    stored_events = lookup_join(batches, progress, "batch_start").join(
        lake.read(CLEAN_EVENTS), "external_id"
    )
    value_columns = (*EVENT_BASE_COLUMNS[1:], "data_set_id", "asset_ids", "metadata")
    return flat(
        stored_events, *batches.columns, *value_columns, "events_so_far", "mark_after"
    )


def raw_to_events_strict_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a fail-fast load on the log and on its archive, and return each run's outcome."""
    lake = Lake(spark, data_dir)

    def run_strict_load(source: RawTable) -> tuple:
        try:
            run, failed_field = (
                plant_log.load_events_or_fail(lake.sandbox(), source).run,
                None,
            )
        except plant_log.BadRowError as error:
            run, failed_field = error.run, error.field_name
        counts = (
            run.metrics.get(name, 0)
            for name in ("errors", "events_total", "events_linked")
        )
        return source.db, run.status, *counts, failed_field, run.message

    sources = (mappings.LOG_ENTRIES, mappings.ARCHIVED_LOG_ENTRIES)
    return create_literal_df(
        spark,
        run_concurrently(
            spark, *(partial(run_strict_load, source) for source in sources)
        ),
        "raw_db string, run_status string, errors bigint, events_written bigint, "
        "events_linked bigint, failed_field string, message string",
    )


def raw_clean_reconciliation(
    spark: SparkSession, data_dir: str, source: RawTable = mappings.LOG_ENTRIES
) -> DataFrame:
    """Classify the events of each raw key as missing, outdated, current or orphaned."""
    lake = Lake(spark, data_dir)
    prefix = f"{ORIGIN_PREFIX}{source.db}.{source.table}."
    origin = col("metadata")[mappings.ORIGIN_KEY]
    time_text = col("metadata")[mappings.SOURCE_TIME_KEY]
    lineage_time = when(
        time_text.rlike(r"\A\d{1,18}\z"), time_text.try_cast("bigint")
    ).otherwise(0)
    clean = (
        lake.read(CLEAN_EVENTS)
        .filter(origin.startswith(prefix))
        .groupBy(substr(origin, lit(len(prefix) + 1)).alias("row_key"))
        .agg(
            count(lit(1)).alias("event_count"), F.max(lineage_time).alias("clean_time")
        )
    )
    raw = get_current_rows(read_writes(lake, source).drop("payload"))
    sync_state = (
        when(col("clean_time").isNull(), "missing")
        .when(col("raw_time").isNull(), "orphan")
        .when(col("clean_time") < col("raw_time"), "outdated")
        .otherwise("current")
    )
    return (
        raw.selectExpr("row_key", "last_updated_time AS raw_time")
        .join(clean, "row_key", "full")
        .fillna({"event_count": 0})
        .withColumn("sync_state", sync_state)
    )
