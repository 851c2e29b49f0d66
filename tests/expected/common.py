"""In-memory tables and shared helpers for computing expected query results."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace as Row
from typing import NamedTuple

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MAINTENANCE_LABELS = {"label:functional-location", "label:equipment"}
LOG = ("plant-extract", "log-entry")
ARCHIVE = ("plant-archive", "log-entry")
NOTIFICATIONS = ("sap-extract", "notification")
WORKORDERS = ("sap-extract", "workorder")
FEED_ITEMS = ("met", "met-alerts-rss-items")
ALERTS = ("met", "met-alerts-cap-items")
LOG_REFERENCE_FIELD = "RawAssetNameReferenceColumn"


def load_tables(folder):
    tables = {}
    for name in (
        "raw_rows rest_responses feed_polls cap_fetches assets clean_events stored_files "
        "diagram_results job_runs data_sets label_defs state_marks"
    ).split():
        rows = pq.read_table(Path(folder, f"{name}.parquet")).to_pylist(
            maps_as_pydicts="strict"
        )
        tables[name] = [Row(**row) for row in rows]
    for write in tables["raw_rows"]:
        write.age = (0, write.last_updated_time, write.write_id, 0)
        write.fields = parse_object(write.payload) or {}
    for asset in tables["assets"]:
        asset.age = (0, asset.last_updated_time, asset.asset_id)
    return Row(**tables)


def changed(row, **overrides):
    return Row(**{**vars(row), **overrides})


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def max_by_key(rows, key, order_by=lambda row: row.age):
    return {k: max(group, key=order_by) for k, group in group_by_key(rows, key).items()}


def distinct(rows, column):
    return list({getattr(row, column): row for row in rows}.values())


class JsonNumber(NamedTuple):
    written: str


class JsonText:
    """Matcher that compares equal to any JSON string with the same parsed value."""

    def __init__(self, text):
        self.value = parse_json(text)

    def __eq__(self, other):
        return self.value == parse_json(other)

    def __repr__(self):
        return compact(self.value)


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_json(text):
    return json.loads(
        text,
        parse_int=JsonNumber,
        parse_float=JsonNumber,
        parse_constant=_reject_json_constant,
    )


def parse_object(text):
    try:
        value = parse_json(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def compact(value):
    if isinstance(value, JsonNumber):
        return value.written
    if isinstance(value, dict):
        return (
            "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value.items()) + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def as_text(value):
    return value if value is None or isinstance(value, str) else compact(value)


def get_json_type(value):
    json_types = {
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    return json_types.get(type(value), "null")


def member(value, name):
    return value.get(name) if isinstance(value, dict) else None


def string(fields, name):
    value = member(fields, name)
    return value if isinstance(value, str) else None


def blank_to_none(text):
    return text if text and text.strip() else None


def list_objects(fields, name):
    entries = member(fields.get(name), "results")
    entries = entries if isinstance(entries, list) else []
    return [
        (index, entry) for index, entry in enumerate(entries) if isinstance(entry, dict)
    ]


def list_strings(fields, list_name, field_name):
    values = (string(entry, field_name) for _, entry in list_objects(fields, list_name))
    return [value for value in values if value is not None]


def raw_key(write):
    return write.raw_db, write.raw_table, write.row_key


def writes(tables, table):
    return [
        write for write in tables.raw_rows if (write.raw_db, write.raw_table) == table
    ]


def current(tables, table=None):
    return list(
        max_by_key(
            writes(tables, table) if table else tables.raw_rows, raw_key
        ).values()
    )


def get_high_watermark(tables, state_key):
    watermarks = (
        row.high_mark for row in tables.state_marks if row.state_key == state_key
    )
    return next((watermark for watermark in watermarks if watermark is not None), 1)


def data_set_id(tables, external_id):
    return next(
        row.data_set_id for row in tables.data_sets if row.external_id == external_id
    )


def labelled(assets, labels):
    return [asset for asset in assets if labels & set(asset.label_refs or ())]


def index_assets_by_name(assets):
    return max_by_key(assets, lambda asset: asset.asset_name)


def hits(lookup, *names):
    return [lookup[name].asset_id for name in names if name in lookup]


def get_metadata_value(record, key):
    return (record.metadata or {}).get(key)


def links(record):
    return set(record.asset_ids or ()) - {None}


def first(values):
    return values[0] if values else None


def join_non_null(values):
    return ",".join(str(value) for value in values or () if value is not None)


def format_metadata(metadata):
    return "|".join(f"{key}={metadata[key] or ''}" for key in sorted(metadata or ()))


def millis_to_datetime(epoch_ms):
    return EPOCH + timedelta(milliseconds=epoch_ms)


def extract_number(pattern, text, convert=int):
    match = re.fullmatch(pattern, text or "", re.ASCII)
    return convert(match[1]) if match else None


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = {}
    for start in sorted({*nodes, *neighbours}):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in components:
                components[node] = start
                stack += neighbours[node]
    return components


def get_ancestor_chain(parents, node):
    """Return the node and its ancestors, stopping at a root, a missing parent or a cycle."""
    visited = {}
    while node in parents and node not in visited:
        visited[node] = None
        node = parents[node]
    return list(visited)
