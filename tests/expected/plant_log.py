"""Expected results for the control room log jobs."""

from decimal import Decimal
from unittest.mock import ANY

from tests.expected.common import (
    ARCHIVE,
    LOG,
    LOG_REFERENCE_FIELD,
    JsonNumber,
    as_text,
    max_by_key,
    index_assets_by_name,
    current,
    data_set_id,
    get_metadata_value,
    first,
    group_by_key,
    hits,
    join_non_null,
    get_high_watermark,
    extract_number,
    raw_key,
    format_metadata,
    string,
)
from tests.expected.raw_store import REQUIRED_FIELDS, failures

CONSTANT_VALUES = ("event-type", "event-subtype", "data-source-name")
EXCLUDED_COLUMNS = ("exclude-column-a", "exclude-column-b", "exclude-column-c")


def get_latest_valid_rows(rows):
    valid_rows = (
        row for row in rows if not list(failures(row.fields, REQUIRED_FIELDS[LOG]))
    )
    return list(
        max_by_key(valid_rows, lambda row: row.fields["RawExtIdColumn"]).values()
    )


def parse_epoch_millis(value):
    if not isinstance(value, JsonNumber):
        return None
    return int(max(min(Decimal(value.written), 2**63 - 1), -(2**63)))


def get_core_event_fields(row):
    return (
        "source-name:" + row.fields["RawExtIdColumn"],
        row.fields["RawDescriptionColumn"],
        parse_epoch_millis(row.fields.get("RawStartDateTimeColumn")),
        parse_epoch_millis(row.fields.get("RawEndDateTimeColumn")),
    )


def lookup_asset_id(lookup, row):
    return first(hits(lookup, string(row.fields, LOG_REFERENCE_FIELD)))


def build_metadata(row):
    included_fields = (
        name
        for name in row.fields
        if name not in EXCLUDED_COLUMNS and name[:9] != "exclude__"
    )
    return {name: as_text(row.fields[name]) for name in included_fields}


def origin(row):
    return "Raw: " + ".".join(raw_key(row))


def build_lineage_metadata(row):
    updated_time = str(row.last_updated_time)
    return {
        "source:upstreamDataSource": origin(row),
        "source:lastUpdatedTime": updated_time,
    }


def raw_to_events(tables):
    lookup = index_assets_by_name(tables.assets)
    data_set = data_set_id(tables, "dataset:plant-log")
    for row in get_latest_valid_rows(current(tables, LOG)):
        metadata = format_metadata(build_metadata(row) | build_lineage_metadata(row))
        yield *get_core_event_fields(row), *CONSTANT_VALUES, data_set, lookup_asset_id(
            lookup, row
        ), metadata


def raw_to_events_staged(tables):
    lookup = index_assets_by_name(tables.assets)
    for row in get_latest_valid_rows(current(tables, LOG)):
        metadata = build_metadata(row) | {"dataSource": origin(row)}
        asset_id = first(hits(lookup, metadata.get(LOG_REFERENCE_FIELD)))
        yield *get_core_event_fields(row), *CONSTANT_VALUES, format_metadata(
            metadata
        ), asset_id


def raw_to_events_delta(tables):
    watermark = get_high_watermark(tables, "statestore:my-raw-to-clean-pipeline")
    rows = get_latest_valid_rows(
        row for row in current(tables, LOG) if row.last_updated_time > watermark
    )
    new_watermark = max((row.last_updated_time for row in rows), default=None)
    lookup = index_assets_by_name(tables.assets)
    existing_ids = {event.external_id for event in tables.clean_events}
    for row in rows:
        action = "update" if get_core_event_fields(row)[0] in existing_ids else "insert"
        yield *get_core_event_fields(row), lookup_asset_id(
            lookup, row
        ), row.last_updated_time, action, new_watermark


def batched_event_load(tables):
    watermark, week_ms = (
        get_high_watermark(tables, "statestore:my-raw-to-clean-pipeline"),
        604_800_000,
    )
    rows = get_latest_valid_rows(
        row for row in current(tables, LOG) if row.last_updated_time > watermark
    )
    lookup = index_assets_by_name(tables.assets)
    existing_events = {event.external_id: event for event in tables.clean_events}
    running_count = 0
    for week_index, batch in sorted(
        group_by_key(rows, lambda row: row.last_updated_time // week_ms).items()
    ):
        running_count, watermark = running_count + len(batch), max(
            row.last_updated_time for row in batch
        )
        for row in batch:
            external_id, description, start, end = get_core_event_fields(row)
            asset_ids = hits(lookup, string(row.fields, LOG_REFERENCE_FIELD))
            metadata = build_metadata(row) | build_lineage_metadata(row)
            if existing := existing_events.get(external_id):
                start = existing.start_time if start is None else start
                end = existing.end_time if end is None else end
                asset_ids = asset_ids or existing.asset_ids
                metadata = (existing.metadata or {}) | metadata
            values = (
                description,
                start,
                end,
                data_set_id(tables, "dataset:plant-log"),
                join_non_null(asset_ids),
            )
            yield external_id, row.last_updated_time, week_index * week_ms, *values, format_metadata(
                metadata
            ), running_count, watermark


def raw_to_events_strict_run(tables):
    lookup = index_assets_by_name(tables.assets)
    for raw_table in (LOG, ARCHIVE):
        rows = sorted(current(tables, raw_table), key=lambda row: row.row_key)
        invalid_fields = [
            name
            for row in rows
            for name, _ in failures(row.fields, REQUIRED_FIELDS[LOG])
        ]
        if invalid_fields:
            yield raw_table[0], "FAILURE", 1, 0, 0, invalid_fields[0], ANY
        else:
            linked_flags = [
                lookup_asset_id(lookup, row) is not None
                for row in get_latest_valid_rows(rows)
            ]
            yield raw_table[0], "SUCCESS", 0, len(linked_flags), sum(
                linked_flags
            ), None, ANY


def raw_clean_reconciliation(tables):
    prefix = "Raw: plant-extract.log-entry."
    by_source = group_by_key(
        tables.clean_events,
        lambda e: get_metadata_value(e, "source:upstreamDataSource") or "",
    )
    events = {
        key[len(prefix) :]: rows
        for key, rows in by_source.items()
        if key.startswith(prefix)
    }
    raw_times = {row.row_key: row.last_updated_time for row in current(tables, LOG)}
    for key in raw_times | events:
        lineage_times = [
            get_metadata_value(event, "source:lastUpdatedTime")
            for event in events.get(key, ())
        ]
        latest_time = max(
            (extract_number(r"(\d{1,18})", text) or 0 for text in lineage_times),
            default=None,
        )
        if not lineage_times or key not in raw_times:
            status = "orphan" if lineage_times else "missing"
        else:
            status = "outdated" if latest_time < raw_times[key] else "current"
        yield key, raw_times.get(key), len(lineage_times), latest_time, status
