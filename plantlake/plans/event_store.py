"""Previews of event store upserts and deletes, and reports on stored events."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from plantlake import mappings
from plantlake.functions.text import or_empty
from plantlake.jobs.event_store import delete_events
from plantlake.jobs.maintenance import load_notifications, load_workorders
from plantlake.lake import Lake
from plantlake.operators.joins import lookup_join
from plantlake.operators.linking import explode_asset_ids
from plantlake.operators.sequences import with_previous, with_running_totals
from plantlake.plans.flat import flat, with_exists_flag
from plantlake.plans.maintenance import RUN_TIME
from plantlake.sinks.runs import JobResult
from plantlake.staging import stage
from plantlake.tables import ASSETS, CLEAN_EVENTS, DATA_SETS, STORED_FILES

# This sketch size keeps the quantile rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096


def events_upsert_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the event store after upserting work order events with full-record replacement."""
    load_job = partial(load_workorders, run_time=RUN_TIME, samples=())
    return _preview_upsert(Lake(spark, data_dir), load_job, "replaced")


def events_upsert_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the event store after upserting notification events with field-level updates."""
    return _preview_upsert(Lake(spark, data_dir), load_notifications, "updated")


def delete_events_by_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "sap.wo"
) -> DataFrame:
    """Preview the events that remain after deleting those with the given id prefix."""
    remaining = delete_events(Lake(spark, data_dir).sandbox(), prefix).rows
    return remaining.select(
        "event_id", "external_id", "event_type", "event_subtype", "last_updated_time"
    )


def data_set_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assets, events and files per data set, including unknown and unassigned data sets."""
    lake = Lake(spark, data_dir)
    tables = {
        "asset_count": ASSETS,
        "event_count": CLEAN_EVENTS,
        "file_count": STORED_FILES,
    }
    data_set_refs = (
        lake.read(table).select("data_set_id", lit(name).alias("store"))
        for name, table in tables.items()
    )
    counts = (
        reduce(DataFrame.union, data_set_refs)
        .groupBy("data_set_id")
        .agg(*(count_if(col("store") == name).alias(name) for name in tables))
    )
    resolution = (
        when(col("external_id").isNotNull(), "known")
        .when(col("data_set_id").isNull(), "unassigned")
        .otherwise("unknown")
    )
    return (
        counts.join(lake.read(DATA_SETS), "data_set_id", "full")
        .fillna(0, list(tables))
        .select("data_set_id", resolution.alias("resolution"), "external_id", *tables)
    )


def asset_fault_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's notification count and statistics on the time between notifications.

    The median comes from a cumulative count over the asset's distinct gaps, which is distributed
    across tasks.
    """
    lake = Lake(spark, data_dir)
    start_counts = (
        _read_asset_events(lake, mappings.NOTIFICATION_MAPPING.event_subtype)
        .dropna(subset="start_time")
        .groupBy("asset_id", "start_time")
        .agg(count(lit(1)).alias("events"))
    )
    # When events share a timestamp, the first gets the gap to the previous one and the rest get 0.
    gaps = with_previous(
        start_counts, ["asset_id"], ["start_time"], ["start_time"]
    ).selectExpr(
        "asset_id",
        "start_time",
        """inline(array(
            named_struct('gap', start_time::decimal(20) - previous.start_time, 'times', 1L),
            named_struct('gap', 0, 'times', events - 1)))""",
    )
    histogram = (
        gaps.filter("times > 0")
        .groupBy("asset_id", "gap")
        .agg(
            F.sum("times").alias("times"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
    )
    # An asset's first event has a null gap, which sorts first and gets rank 0.
    histogram = stage(histogram).rows
    totals = histogram.groupBy("asset_id").agg((F.sum("times") - 1).alias("gaps"))
    cumulative = with_running_totals(histogram, ["asset_id"], ["gap"], so_far="times")
    ranked = lookup_join(cumulative, totals, "asset_id").withColumn(
        "last_rank", col("so_far") - 1
    )
    lower_median = F.min(when(2 * col("last_rank") >= col("gaps"), col("gap")))
    upper_median = F.min(when(2 * col("last_rank") > col("gaps"), col("gap")))
    summary = ranked.groupBy("asset_id").agg(
        F.sum("times").alias("notifications"),
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.min("gap").try_cast("bigint").alias("shortest_gap_ms"),
        ((lower_median + upper_median).cast("double") / 2).alias("median_gap_ms"),
    )
    return lake.read(ASSETS).select("asset_id", "asset_name").join(summary, "asset_id")


def concurrent_workorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each work order and linked asset, count the other overlapping orders on that asset.

    To avoid a pairwise self-join, count the orders started by its end time, then subtract those
    that ended before its start time and the order itself.
    """
    orders = _read_asset_events(
        Lake(spark, data_dir), mappings.ORDER_HEADER_MAPPING.event_subtype
    )
    orders = orders.filter("start_time <= end_time")
    unpivot_expr = "stack(2, start_time, 1, 0, end_time, 0, 1) AS (time, starts, ends)"
    endpoints = (
        orders.selectExpr("asset_id", unpivot_expr)
        .groupBy("asset_id", "time")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    )
    totals = with_running_totals(
        endpoints, ["asset_id"], ["time"], begun="starts", ended="ends"
    )
    totals = stage(totals.withColumn("ended_before", col("ended") - col("ends"))).rows
    started_by_end = totals.selectExpr("asset_id", "time AS end_time", "begun")
    ended_before_start = totals.selectExpr(
        "asset_id", "time AS start_time", "ended_before"
    )
    joined = lookup_join(orders, started_by_end, ["asset_id", "end_time"])
    return lookup_join(
        joined, ended_before_start, ["asset_id", "start_time"]
    ).selectExpr(
        "event_id", "asset_id", "external_id", "begun - ended_before - 1 AS concurrent"
    )


def approx_event_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50/p90/p99 durations per event type; misparsed timestamps show up in the tail."""
    sketch = kll_sketch_agg_bigint(expr("end_time - start_time"), _QUANTILE_SKETCH_SIZE)
    quantiles = (
        kll_sketch_get_quantile_bigint("sketch", lit(percent / 100)).alias(
            f"p{percent}_ms"
        )
        for percent in (50, 90, 99)
    )
    return (
        Lake(spark, data_dir)
        .read(CLEAN_EVENTS)
        .filter("start_time >= 0 AND start_time <= end_time")
        .groupBy(
            *(or_empty(name).alias(name) for name in ("event_type", "event_subtype"))
        )
        .agg(count(lit(1)).alias("event_count"), sketch.alias("sketch"))
        .select("event_type", "event_subtype", "event_count", *quantiles)
    )


def _read_asset_events(lake: Lake, subtype: str) -> DataFrame:
    """Read stored events of a subtype, with one row per event and distinct linked asset."""
    events = lake.read(CLEAN_EVENTS).filter(col("event_subtype") == subtype)
    return events.select(
        "event_id", "external_id", "start_time", "end_time", explode_asset_ids()
    )


def _preview_upsert(
    lake: Lake, load_job: Callable[[Lake], JobResult], match_action: str
) -> DataFrame:
    sandbox = lake.sandbox()
    was_stored = col("was_stored")
    incoming = load_job(sandbox).rows
    upserted = with_exists_flag(
        sandbox.read(CLEAN_EVENTS), lake.read(CLEAN_EVENTS), "was_stored"
    )
    action = (
        when(~was_stored, "inserted")
        .when(col("came_in"), match_action)
        .otherwise("kept")
    )
    preview = with_exists_flag(upserted, incoming, "came_in").withColumns(
        {"action": action, "event_id": when(was_stored, col("event_id"))}
    )
    value_cols = (
        "description",
        "start_time",
        "end_time",
        "event_subtype",
        "data_set_id",
    )
    return flat(
        preview,
        "external_id",
        "action",
        "event_id",
        *value_cols,
        "asset_ids",
        "metadata",
    )
