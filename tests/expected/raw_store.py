"""Expected results for the raw store jobs."""

from collections import Counter
from itertools import pairwise

from tests.expected.common import (
    ARCHIVE,
    LOG,
    NOTIFICATIONS,
    WORKORDERS,
    as_text,
    current,
    distinct,
    group_by_key,
    get_json_type,
    list_objects,
    get_high_watermark,
    parse_object,
    raw_key,
    writes,
)

REQUIRED_FIELDS = {
    LOG: ("RawExtIdColumn", "RawDescriptionColumn"),
    ("sap-extract", "functional-location"): ("Functionallocation",),
    ("sap-extract", "equipment"): ("Equipment",),
    ("sap-extract", "workcenter"): (
        "WorkCenterInternalID",
        "WorkCenter",
        "WorkCenterDesc",
    ),
    NOTIFICATIONS: ("MaintenanceNotification",),
    WORKORDERS: ("MaintenanceOrder",),
}
CHILD_ID_FIELDS = {
    "to_MaintOrderOperation": ("MaintenanceOrder", "MaintenanceOrderOperation"),
    "to_WorkOrderConfirmations": (
        "MaintenanceOrder",
        "MaintOrderConf",
        "MaintOrderConfCntrValue",
    ),
    "to_WorkOrderObjects": ("WorkOrder", "ObjectNumber", "ObjectItem"),
}


def failures(fields, required_fields):
    for name in required_fields:
        if fields is None:
            yield name, "malformed"
        elif name not in fields:
            yield name, "absent"
        elif name != "ObjectItem" and not isinstance(fields[name], str):
            yield name, "null" if fields[name] is None else "not_string"


def histories(rows):
    groups = group_by_key(distinct(rows, "write_id"), raw_key)
    return [sorted(group, key=lambda write: write.age) for group in groups.values()]


def copy_raw_table(tables):
    rows = {row.row_key: (row.payload, False) for row in current(tables, ARCHIVE)}
    rows |= {row.row_key: (row.payload, True) for row in current(tables, LOG)}
    return [(*ARCHIVE, key, *values) for key, values in rows.items()]


def raw_current_rows(tables):
    for history in histories(tables.raw_rows):
        latest = history[-1]
        latest_values = latest.write_id, latest.last_updated_time, latest.payload
        yield *raw_key(latest), *latest_values, len(history), history[
            0
        ].last_updated_time


def raw_delta_scan(tables):
    for state in tables.state_marks:
        raw_table = state.raw_db, state.raw_table
        for row in current(tables, raw_table):
            if row.last_updated_time > get_high_watermark(tables, state.state_key):
                yield state.state_key, row.row_key, *raw_table, row.payload, row.last_updated_time


def high_marks_advance(tables):
    for state in tables.state_marks:
        watermark = get_high_watermark(tables, state.state_key)
        rows = [
            w
            for w in writes(tables, (state.raw_db, state.raw_table))
            if w.last_updated_time > watermark
        ]
        counts = len(distinct(rows, "row_key")), len(distinct(rows, "write_id"))
        yield state.state_key, watermark, *counts, max(
            (w.last_updated_time for w in rows), default=watermark
        )


def raw_dead_letters(tables):
    for raw_table, required_fields in REQUIRED_FIELDS.items():
        for row in current(tables, raw_table):
            for failure in failures(parse_object(row.payload), required_fields):
                yield *raw_key(row), "", *failure
    for row in current(tables, WORKORDERS):
        for list_name, required_fields in CHILD_ID_FIELDS.items():
            for position, child in list_objects(row.fields, list_name):
                for failure in failures(child, required_fields):
                    yield *raw_key(row), f"{list_name}:{position}", *failure


def raw_schema_profile(tables):
    rows = current(tables)
    row_counts = Counter(raw_key(row)[:2] for row in rows)
    field_occurrences = [
        ((row.raw_db, row.raw_table, name, get_json_type(value)), row.last_updated_time)
        for row in rows
        for name, value in row.fields.items()
    ]
    for key, group in group_by_key(field_occurrences, lambda pair: pair[0]).items():
        times = [time for _, time in group]
        yield *key, len(times), len(times) / row_counts[key[:2]], min(times), max(times)


def raw_field_changes(tables):
    for old, new in (
        pair for history in histories(tables.raw_rows) for pair in pairwise(history)
    ):
        for name in old.fields | new.fields:
            values = old.fields.get(name), new.fields.get(name)
            if any(isinstance(value, dict | list) for value in values):
                continue
            before, after = map(as_text, values)
            change_type = "changed" if before != after else None
            change_type = "added" if name not in old.fields else change_type
            change_type = "removed" if name not in new.fields else change_type
            if change_type:
                yield new.write_id, name, *raw_key(
                    new
                ), old.write_id, change_type, before, after
