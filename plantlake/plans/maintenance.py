"""Maintenance queries: notification and work order events, and related reports."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    lit,
    regexp_replace,
    sort_array,
    try_divide,
    when,
)

from plantlake import mappings
from plantlake.functions.metadata import overlay
from plantlake.functions.text import parse_decimal, join_non_null, or_empty
from plantlake.functions.times import parse_odata_date, utc_month
from plantlake.jobs import chains, maintenance
from plantlake.lake import Lake
from plantlake.operators.columns import string_field, with_parsed_fields
from plantlake.operators.events import EventMapping, build_events
from plantlake.operators.joins import lookup_join
from plantlake.operators.latest import (
    get_current_rows,
    get_latest_per_key,
    row_sort_key,
)
from plantlake.operators.linking import build_name_lookup
from plantlake.operators.records import is_accepted, deduplicate_records, read_records
from plantlake.plans.flat import EVENT_COLUMNS, flat
from plantlake.sources.operations import read_operations
from plantlake.sources.raw import read_current, read_string_fields
from plantlake.tables import ASSETS, CLEAN_EVENTS, RAW_ROWS, RawTable

# Work order events record the run timestamp, so a fixed value keeps results deterministic.
RUN_TIME = datetime(2024, 7, 1, tzinfo=UTC)


def notification_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert notifications to events with status codes, linked to a location or equipment."""
    events = maintenance.load_notifications(Lake(spark, data_dir).sandbox()).rows
    return flat(events, *EVENT_COLUMNS, "asset_id", "metadata")


def workorder_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header, operation, confirmation and object events written by a work order load."""
    events = maintenance.load_workorders(
        Lake(spark, data_dir).sandbox(), run_time=RUN_TIME
    ).rows
    return flat(events, *EVENT_COLUMNS, "asset_ids", "metadata")


def workorder_header_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one event per work order, linked to all assets it or its children reference."""
    return _build_workorder_part_events(
        Lake(spark, data_dir), mappings.ORDER_HEADER_MAPPING
    )


def workorder_operation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one event per work order operation."""
    return _build_workorder_part_events(
        Lake(spark, data_dir), mappings.OPERATION_MAPPING
    )


def workorder_confirmation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one event per work order time confirmation."""
    return _build_workorder_part_events(
        Lake(spark, data_dir), mappings.CONFIRMATION_MAPPING
    )


def workorder_object_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one event per work order object list item, linked to its location and equipment."""
    return _build_workorder_part_events(
        Lake(spark, data_dir), mappings.ORDER_OBJECT_MAPPING
    )


def workorder_result_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples in the monitoring event written at the end of a work order load."""
    lake = Lake(spark, data_dir).sandbox()
    maintenance.load_workorders(lake, run_time=RUN_TIME)
    return (
        lake.read(CLEAN_EVENTS)
        .filter(col("external_id") == maintenance.result_event_id(RUN_TIME))
        .select("external_id", explode("metadata").alias("meta_key", "meta_value"))
        .select(
            col("external_id").alias("result_external_id"),
            "meta_key",
            regexp_replace("meta_value", r"\A[^\]]*\], ", "").alias("detail"),
            "meta_value",
        )
    )


def workorder_job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, records of each kind and errors in the raw work orders."""
    return maintenance.count_workorders(Lake(spark, data_dir).sandbox()).rows


def maintenance_metadata_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each current maintenance row's metadata into key-value rows with formatted dates."""
    writes = (
        Lake(spark, data_dir)
        .read(RAW_ROWS)
        .filter(col("raw_db") == mappings.MAINTENANCE_DB)
    )
    rule = mappings.MAINTENANCE_METADATA_RULE
    entries = explode(overlay(rule.copied(), rule.added()))
    return with_parsed_fields(get_current_rows(writes)).select(
        "raw_table", "row_key", entries.alias("meta_key", "meta_value")
    )


def maintenance_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full maintenance pipeline and return its events with their assets' external IDs."""
    lake = Lake(spark, data_dir).sandbox()
    results = chains.run_maintenance(lake, RUN_TIME)
    columns = ["external_id", "event_subtype", "description", "start_time", "end_time"]
    events = results.notifications.rows.unionByName(results.workorders.rows)
    links = events.select(*columns, explode_outer("asset_ids").alias("asset_id"))
    assets = lake.read(ASSETS).selectExpr("asset_id", "external_id AS asset")
    return (
        lookup_join(links, assets, "asset_id")
        .groupBy(*columns)
        .agg(
            join_non_null(sort_array(collect_set("asset"))).alias("asset_external_ids")
        )
    )


def stale_workorder_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored child events no longer in their work order; upserts never delete these."""
    lake = Lake(spark, data_dir)
    return maintenance.find_stale_children(lake, lake.read(CLEAN_EVENTS))


def stale_children_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event store after deleting stale work order child events."""
    lake = Lake(spark, data_dir).sandbox()
    maintenance.delete_stale_children(lake)
    detail_columns = ("metadata", "asset_ids", "data_set_id", "last_updated_time")
    return flat(lake.read(CLEAN_EVENTS), "event_id", *EVENT_COLUMNS, *detail_columns)


def notification_to_order_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each notification's work order count and lead time to the earliest planned start."""
    lake = Lake(spark, data_dir)

    def read_latest_by_number(
        source: RawTable, number_field: str, date_field: str
    ) -> DataFrame:
        fields = {
            "number": number_field,
            "notification_number": "MaintenanceNotification",
        }
        df = read_string_fields(lake, source, date=date_field, **fields).select(
            *fields,
            parse_odata_date(col("date")).alias("time"),
            row_sort_key().alias("written"),
        )
        return get_latest_per_key(
            df.dropna(subset="number"), ["number"], col("written")
        )

    notifications = read_latest_by_number(
        mappings.NOTIFICATIONS, "MaintenanceNotification", "CreationDate"
    )
    orders = (
        read_latest_by_number(
            mappings.WORKORDERS,
            "MaintenanceOrder",
            mappings.ORDER_HEADER_MAPPING.start_field,
        )
        .groupBy(col("notification_number").alias("number"))
        .agg(
            count(lit(1)).alias("order_count"), F.min("time").alias("first_order_start")
        )
    )
    return notifications.join(orders, "number", "left").selectExpr(
        "notification_number",
        "time AS created_time",
        "coalesce(order_count, 0) AS order_count",
        "first_order_start",
        "first_order_start - time AS lead_ms",
    )


def work_center_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate planned and confirmed hours by work center and scheduled start month."""
    planned = col("planned_hours")
    confirmed = col("confirmed_hours")
    return (
        read_operations(Lake(spark, data_dir))
        .groupBy(
            or_empty("work_center").alias("work_center"),
            coalesce(utc_month(col("start_time")), lit("unknown")).alias("year_month"),
        )
        .agg(
            count(lit(1)).alias("operations"),
            count_distinct("order_number").alias("order_count"),
            F.sum(coalesce(planned, lit(0.0))).alias("planned_hours"),
            F.sum(coalesce(confirmed, lit(0.0))).alias("confirmed_hours"),
            count_if(planned.isNull() | confirmed.isNull()).alias("bad_quantities"),
        )
    )


def workorder_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned operation hours with booked confirmation hours for each order number.

    Child events are deduplicated first. A ``booked_share`` above 1 indicates an overrun.
    """
    child_mappings = [mappings.OPERATION_MAPPING, mappings.CONFIRMATION_MAPPING]
    records = read_records(
        read_current(Lake(spark, data_dir), mappings.WORKORDERS), child_mappings
    )
    is_operation = col("kind") == mappings.OPERATION_MAPPING.kind
    hours = col("hours")
    planned = string_field("ForecastedWorkQty")
    booked = string_field("ActualWorkQuantity")
    work_records = records.filter(is_accepted()).withColumns(
        {
            "order_number": string_field("MaintenanceOrder"),
            "hours": parse_decimal(
                when(is_operation, planned).otherwise(booked), signed=False
            ),
            "end_time": parse_odata_date(
                string_field(mappings.CONFIRMATION_MAPPING.end_field)
            ),
        }
    )
    return (
        deduplicate_records(work_records.drop("fields", "lists"))
        .groupBy("order_number")
        .agg(
            count_if(is_operation).alias("operations"),
            coalesce(F.sum(when(is_operation, hours)), lit(0.0)).alias("planned_hours"),
            count_if(~is_operation).alias("confirmations"),
            coalesce(F.sum(when(~is_operation, hours)), lit(0.0)).alias("booked_hours"),
            F.max(when(~is_operation, col("end_time"))).alias("last_confirmed_time"),
        )
        .withColumn("booked_share", try_divide("booked_hours", "planned_hours"))
    )


def _build_workorder_part_events(lake: Lake, event_mapping: EventMapping) -> DataFrame:
    events = build_events(
        read_current(lake, mappings.WORKORDERS),
        [mappings.with_run_metadata(event_mapping, RUN_TIME)],
        build_name_lookup(lake.read(ASSETS), mappings.MAINTENANCE_LABELS),
    )
    return flat(events.filter(is_accepted()), *EVENT_COLUMNS, "asset_ids", "metadata")
