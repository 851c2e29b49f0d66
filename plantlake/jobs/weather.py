"""Jobs that load weather alerts and the places they affect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    lit,
    size,
    struct,
    transform,
    when,
)

from plantlake import mappings
from plantlake.functions import metadata, payload
from plantlake.functions.geometry import (
    describe_geometry,
    has_valid_coordinates,
    parse_ring,
)
from plantlake.functions.text import without_exponent
from plantlake.functions.times import parse_offset_datetime
from plantlake.jobs.loading import EventBatch, finish_load
from plantlake.lake import Lake
from plantlake.operators.columns import field_value, string_field, with_pushdown_barrier
from plantlake.operators.events import build_events
from plantlake.operators.linking import link_single_asset, build_name_lookup
from plantlake.operators.merge import UpsertMode
from plantlake.operators.records import (
    is_accepted,
    read_records,
    record_count_aggregates,
)
from plantlake.sinks.marks import advance_watermark
from plantlake.sinks.quarantine import quarantine_records
from plantlake.sinks.runs import JobResult, JobRun
from plantlake.sinks.stores import append_new, replace_subset, upsert
from plantlake.sources.catalog import resolve_data_set
from plantlake.sources.raw import read_current, read_parsed_fields
from plantlake.staging import stage, run_concurrently
from plantlake.tables import ASSETS, DEAD_LETTERS, GEO_FEATURES, RAW_KEY, RawTable

_COORDINATES_PATH = ("geometry", "coordinates")
_POLYGON_PATH = ("area", "polygon")


def load_alerts(
    lake: Lake,
    source: RawTable = mappings.ALERTS,
    data_set: str | None = mappings.WEATHER_DATA_SET,
    state_key: str = mappings.ALERT_WATERMARK_KEY,
) -> JobResult:
    """Upsert an event for each raw alert, then advance the watermark.

    Alerts with a start or end time that is present but cannot be parsed are quarantined.
    """
    with JobRun(lake, "alert-load") as run:
        data_set_id = resolve_data_set(lake, data_set)
        events = build_events(
            read_current(lake, source), [mappings.ALERT_MAPPING], None, data_set_id
        )
        batch = EventBatch(events, [mappings.ALERT_MAPPING])
        run.count(**batch.store(lake, UpsertMode.UPDATE))
        advance_watermark(lake, state_key, source, batch.high)
        return finish_load(run, batch.events)


def load_places(
    lake: Lake,
    source: RawTable = mappings.PLACES,
    data_set: str | None = mappings.WEATHER_DATA_SET,
) -> JobResult:
    """Upsert a labelled asset for each named place, with its coordinates as metadata."""
    with JobRun(lake, "place-load") as run:
        data_set_id = lit(resolve_data_set(lake, data_set)).cast("bigint")
        parsed = read_records(read_current(lake, source), [mappings.PLACE_RECORD_TYPE])
        columns = _build_place_columns(col("fields")) | {"data_set_id": data_set_id}
        records, counts = stage(
            parsed.withColumns(columns).drop("fields", "lists"),
            **record_count_aggregates([mappings.PLACE_RECORD_TYPE], lit(1)),
        )
        places = records.filter(is_accepted())
        incoming = places.select(
            "external_id",
            "asset_name",
            "description",
            "label_refs",
            "metadata",
            "data_set_id",
        )
        changes, _ = run_concurrently(
            lake.spark,
            lambda: upsert(lake.table(ASSETS), incoming, UpsertMode.UPDATE),
            lambda: counts["errors"] and quarantine_records(lake, records),
        )
        total = counts.pop("rows") - counts["errors"]
        run.count(**counts, **changes)
        return run.finish(places, total, f"Upserted {total} places.")


def link_alerts_by_area(lake: Lake, source: RawTable = mappings.ALERTS) -> JobResult:
    """Match each alert to a place by area name and count the matches."""
    with JobRun(lake, "alert-area-linking") as run:
        alerts = read_alert_areas(lake, source).select("external_id", "area_desc")
        places = build_name_lookup(lake.read(ASSETS), [mappings.PLACE_LABEL])
        place_id = col("external_id").alias("asset_external_id")
        links, counts = stage(
            link_single_asset(alerts, places, col("area_desc"), place_id),
            linked=count("asset_id"),
        )
        run.count(alerts_total=counts["rows"], alerts_linked=counts["linked"])
        message = f"Linked {counts['linked']} of {counts['rows']} alerts."
        return run.finish(links, counts["rows"], message)


def read_alert_areas(lake: Lake, source: RawTable = mappings.ALERTS) -> DataFrame:
    """Return each alert's external ID, time range, ``severity``, ``area_desc`` and ``polygon``."""
    alerts = read_parsed_fields(lake, source).withColumn(
        "area", payload.members(field_value("area"))
    )
    return alerts.select(
        concat(lit(mappings.ALERT_MAPPING.id_prefix), "row_key").alias("external_id"),
        parse_offset_datetime(string_field(mappings.ALERT_MAPPING.start_field)).alias(
            "start_time"
        ),
        parse_offset_datetime(string_field(mappings.ALERT_MAPPING.end_field)).alias(
            "end_time"
        ),
        string_field("severity").alias("severity"),
        payload.string(col("area.areaDesc")).alias("area_desc"),
        payload.string(col("area.polygon")).alias("polygon"),
    )


def publish_features(
    lake: Lake, places: RawTable = mappings.PLACES, alerts: RawTable = mappings.ALERTS
) -> JobResult:
    """Replace ``geo_features`` with a point for each place and a polygon for each alert.

    Malformed geometries and those with out-of-range coordinates are quarantined. Records with no
    geometry are skipped and do not count as errors.
    """
    with JobRun(lake, "feature-publish") as run:
        raw_rows = read_current(lake, places, alerts)
        tables = {
            mappings.PLACE_RECORD_TYPE.kind: places,
            mappings.ALERT_MAPPING.kind: alerts,
        }
        records = read_records(
            raw_rows, [mappings.PLACE_RECORD_TYPE, mappings.ALERT_MAPPING], tables
        )
        candidates, counts = stage(
            _build_geo_features(records.filter(is_accepted())), errors=count("reason")
        )

        table = lake.table(GEO_FEATURES)
        existing = table.read()
        features = candidates.filter(col("reason").isNull()).select(
            *existing.drop("load_no").columns
        )
        run.count(errors=counts["errors"], **replace_subset(table, existing, features))
        if counts["errors"]:
            rejected = candidates.select(
                *RAW_KEY, "record_path", "field_name", "reason"
            ).dropna()
            append_new(
                lake.table(DEAD_LETTERS),
                stage(raw_rows.join(rejected, list(RAW_KEY))).rows,
            )
        total = counts["rows"] - counts["errors"]
        return run.finish(features, total, f"Published {total} features.")


def _build_geo_features(records: DataFrame) -> DataFrame:
    """Build features for places and alerts with a geometry, setting ``reason`` if it is invalid."""
    fields = col("fields")
    positions = col("positions")
    polygon = payload.get_value_at_path(fields, _POLYGON_PATH)
    event_columns = mappings.ALERT_MAPPING.describe(fields)

    def select_by_kind(
        place_value: Column | str | None, alert_value: Column | str
    ) -> Column:
        return when(
            col("kind") == mappings.PLACE_RECORD_TYPE.kind, place_value
        ).otherwise(alert_value)

    def to_point(pair: Column) -> Column:
        longitude, latitude = (pair[axis].try_cast("double") for axis in range(2))
        position = struct(latitude.alias("latitude"), longitude.alias("longitude"))
        return when(pair.isNotNull(), array(position))

    raw_geometry = select_by_kind(
        payload.get_value_at_path(fields, _COORDINATES_PATH), polygon
    )
    point = payload.evaluate_once(_extract_coordinates(fields), to_point)
    ring = parse_ring(payload.string(polygon))
    is_malformed = positions.isNull()
    is_out_of_range = ~has_valid_coordinates(positions)
    columns = describe_geometry(positions) | {
        "title": select_by_kind(string_field("name"), event_columns["description"]),
        "start_time": select_by_kind(None, event_columns["start_time"]),
        "end_time": select_by_kind(None, event_columns["end_time"]),
        "field_name": select_by_kind(
            ".".join(_COORDINATES_PATH), ".".join(_POLYGON_PATH)
        ),
        "reason": when(is_malformed, "bad_geometry").when(is_out_of_range, "off_globe"),
    }
    geometries = with_pushdown_barrier(
        records.filter(raw_geometry.isNotNull()),
        "positions",
        select_by_kind(point, ring),
    )
    return geometries.withColumns(columns).drop("fields", "lists", "payload")


def _extract_coordinates(fields: Column) -> Column:
    """Return a place's raw longitude and latitude, or null unless there are exactly two numbers."""

    def validate_pair(numbers: Column) -> Column:
        return when((size(numbers) == 2) & (size(array_compact(numbers)) == 2), numbers)

    raw_coordinates = payload.elements(
        payload.get_value_at_path(fields, _COORDINATES_PATH)
    )
    return payload.evaluate_once(
        transform(raw_coordinates, payload.number), validate_pair
    )


def _build_place_columns(fields: Column) -> dict[str, Column]:
    def to_metadata(pair: Column) -> Column:
        # If coordinates are missing, both entries are null, which clears any stored values.
        return metadata.of({"longitude": pair[0], "latitude": pair[1]})

    return {
        "asset_name": payload.string(fields["name"]),
        "description": payload.string(fields["feature"]),
        "label_refs": lit([mappings.PLACE_LABEL]),
        "metadata": payload.evaluate_once(
            transform(_extract_coordinates(fields), without_exponent), to_metadata
        ),
    }
