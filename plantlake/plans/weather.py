"""Query plans for weather alert events, affected places and alert update chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    transform,
    when,
)

from plantlake import mappings
from plantlake.functions import payload
from plantlake.functions.geometry import parse_ring
from plantlake.functions.text import parse_decimal
from plantlake.functions.xml_tree import repeated, get_element_text
from plantlake.jobs import chains, weather
from plantlake.lake import Lake
from plantlake.operators.columns import field_value, with_pushdown_barrier
from plantlake.operators.components import connected_components
from plantlake.operators.joins import lookup_join
from plantlake.operators.linking import has_any_label
from plantlake.operators.sequences import with_running_totals
from plantlake.operators.spatial import points_in_polygons
from plantlake.plans.flat import (
    EVENT_BASE_COLUMNS,
    EVENT_COLUMNS,
    flat,
    with_upsert_action,
)
from plantlake.sources import cap
from plantlake.sources.raw import read_string_fields
from plantlake.staging import stage
from plantlake.tables import ASSETS, CAP_FETCHES


def alert_raw_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw alerts to events with their validity period, metadata and lineage."""
    events = weather.load_alerts(Lake(spark, data_dir).sandbox()).rows
    return flat(events, *EVENT_COLUMNS, "data_set_id", "metadata")


def weather_alerts_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weather pipeline and return alert events; ``origin`` marks those it extracted."""
    lake = Lake(spark, data_dir).sandbox()
    pipeline_result = chains.run_weather(lake)
    links = read_string_fields(lake, mappings.ALERTS, source_uri=cap.SOURCE_URI)
    extracted = pipeline_result.raw_alerts.rows.selectExpr(
        "row_key", "'extracted' AS origin"
    )
    return (
        pipeline_result.events.rows.join(
            links.select("row_key", "source_uri"), "row_key"
        )
        .join(extracted, "row_key", "left")
        .fillna({"origin": "stored"})
        .select(*EVENT_BASE_COLUMNS, "event_subtype", "source_uri", "origin")
    )


def places_to_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert named places to assets with their coordinates and upsert action."""
    lake = Lake(spark, data_dir)
    places = with_upsert_action(
        weather.load_places(lake.sandbox()).rows, lake.read(ASSETS)
    )
    coordinates = (
        col("metadata")[axis].try_cast("double").alias(axis)
        for axis in ("longitude", "latitude")
    )
    return places.select(
        "external_id",
        "asset_name",
        "description",
        *coordinates,
        "data_set_id",
        "action",
    )


def alerts_link_by_area_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each alert to the place matching its area name, keeping unmatched alerts."""
    links = weather.link_alerts_by_area(Lake(spark, data_dir).sandbox()).rows
    return links.select("external_id", "area_desc", "asset_id", "asset_external_id")


def alerts_link_by_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each alert to every place inside its area polygon."""
    alert_places = _join_alerts_to_places(
        Lake(spark, data_dir), "external_id", "severity"
    )
    return alert_places.select("external_id", "asset_id", "asset_name", "severity")


def place_alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert count, period count and total time under alert for each affected place.

    Overlapping or adjacent alerts are merged into one period. A period starts when the running
    count of active alerts rises above zero and ends when it returns to zero, avoiding a self-join.
    """
    alert_places = _join_alerts_to_places(
        Lake(spark, data_dir), "start_time", "end_time"
    )
    unpivot_expr = "stack(2, start_time, 1, end_time, -1) AS (time, step)"
    boundaries = (
        alert_places.filter("start_time < end_time")
        .selectExpr("asset_id", "asset_name", unpivot_expr)
        .groupBy("asset_id", "asset_name", "time")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("starts"))
    )
    is_period_start = (col("change") > 0) & (col("in_force") == col("change"))
    is_period_end = col("in_force") == 0
    signed_time = when(is_period_end, col("time")).when(is_period_start, -col("time"))
    return (
        with_running_totals(boundaries, ["asset_id"], ["time"], in_force="change")
        .groupBy("asset_id", "asset_name")
        .agg(
            F.sum("starts").alias("alerts"),
            count_if(is_period_start).alias("periods"),
            F.sum(signed_time.cast("decimal(20)")).cast("bigint").alias("covered_ms"),
        )
    )


def cap_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the parameters of each downloaded alert in all languages, with document positions."""
    parameters = transform(repeated(col("info.parameter")), payload.members)
    return (
        cap.get_latest_alerts(
            Lake(spark, data_dir).read(CAP_FETCHES), cap.infos().alias("infos")
        )
        .select("identifier", posexplode("infos").alias("info_pos", "info"))
        .select("*", posexplode(parameters).alias("parameter_pos", "parameter"))
        .select(
            "identifier",
            "info_pos",
            "parameter_pos",
            get_element_text(col("info.language")).alias("info_language"),
            get_element_text(col("parameter.valueName")).alias("value_name"),
            get_element_text(col("parameter.value")).alias("value_text"),
        )
    )


def weather_geo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build map features: a point per place and a polygon with its validity period per alert."""
    return weather.publish_features(Lake(spark, data_dir).sandbox()).rows


def alert_update_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts with the updates and cancellations that reference them."""
    referenced_ids = cap.referenced_identifiers(
        get_element_text(field_value("references"))
    ).alias("earlier")
    msg_type = get_element_text(field_value("msgType")).alias("msg_type")
    fetches = Lake(spark, data_dir).read(CAP_FETCHES)
    alerts = stage(cap.get_latest_alerts(fetches, msg_type, referenced_ids)).rows
    edges = alerts.selectExpr("identifier AS one", "explode(earlier) AS other")
    superseded = edges.filter("one != other").selectExpr(
        "other AS identifier", "true AS superseded"
    )
    components = connected_components(edges).toDF("identifier", "chain_id")
    chain_members = (
        alerts.join(components, "identifier", "left")
        .withColumn("chain_id", coalesce("chain_id", "identifier"))
        .join(superseded.distinct(), "identifier", "left")
        .fillna({"superseded": False})
    )
    chain_sizes = chain_members.groupBy("chain_id").agg(
        count(lit(1)).alias("chain_alerts")
    )
    return lookup_join(chain_members, chain_sizes, "chain_id").select(
        "identifier", "msg_type", "chain_id", "chain_alerts", "superseded"
    )


def _join_alerts_to_places(lake: Lake, *alert_columns: str) -> DataFrame:
    """Spatially join alerts to the places inside their polygons, returning one row per pair."""
    alerts = with_pushdown_barrier(
        weather.read_alert_areas(lake), "ring", parse_ring(col("polygon"))
    )
    areas = stage(alerts.dropna(subset="ring").select(*alert_columns, "ring")).rows
    coordinates = (
        parse_decimal(col("metadata")[axis]).alias(axis)
        for axis in ("latitude", "longitude")
    )
    places = lake.read(ASSETS).filter(has_any_label([mappings.PLACE_LABEL]))
    return points_in_polygons(
        places.select("asset_id", "asset_name", *coordinates).dropna(), areas
    )
