"""Builders for small test data lakes. All data is synthetic, and much is deliberately malformed."""

import json
from itertools import count
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
ENTRIES, IDS = pa.map_(TEXT, TEXT), pa.list_(LONG)
RESPONSE_FIELDS = {"url": TEXT, "fetched_time": LONG, "http_status": INT, "body": TEXT}
PAGE_TYPE = pa.struct({"page": INT, "svg": pa.binary(), "png": pa.binary()})


def _columns(names, **type_overrides):
    """Build a schema, defaulting to bigint for internal IDs and times, and string otherwise."""

    def get_default_type(name):
        is_numeric = name.endswith(("_id", "_time")) and not name.endswith(
            "external_id"
        )
        return LONG if is_numeric else TEXT

    return pa.schema(
        {
            name: type_overrides.get(name, get_default_type(name))
            for name in names.split()
        }
    )


SCHEMAS = {
    "raw_rows": _columns("write_id raw_db raw_table row_key payload last_updated_time"),
    "rest_responses": pa.schema(
        {"response_id": LONG, "raw_table": TEXT, **RESPONSE_FIELDS}
    ),
    "feed_polls": pa.schema({"poll_id": LONG, **RESPONSE_FIELDS}),
    "cap_fetches": pa.schema({"fetch_id": LONG, **RESPONSE_FIELDS}),
    "assets": _columns(
        "asset_id external_id parent_external_id asset_name description source_system label_refs "
        "metadata data_set_id last_updated_time",
        label_refs=pa.list_(TEXT),
        metadata=ENTRIES,
    ),
    "clean_events": _columns(
        "event_id external_id description start_time end_time event_type event_subtype "
        "source_system metadata asset_ids data_set_id last_updated_time",
        metadata=ENTRIES,
        asset_ids=IDS,
    ),
    "stored_files": _columns(
        "file_id external_id file_name mime_type folder source_system uploaded_time asset_ids "
        "metadata data_set_id page_count page_texts file_bytes",
        asset_ids=IDS,
        metadata=ENTRIES,
        page_count=INT,
        page_texts=pa.list_(TEXT),
        file_bytes=pa.binary(),
    ),
    "diagram_results": _columns(
        "result_id file_id created_time convert_results",
        convert_results=pa.list_(PAGE_TYPE),
    ),
    "job_runs": _columns(
        "run_id job_name created_time run_status message duration_seconds elements_processed",
        duration_seconds=pa.float64(),
        elements_processed=LONG,
    ),
    "data_sets": _columns("data_set_id external_id title"),
    "label_defs": _columns("external_id title"),
    "state_marks": _columns("state_key raw_db raw_table high_mark", high_mark=LONG),
}
DATA_SETS = {
    "dataset:plant-log": 1,
    "ds:src002:met": 2,
    "dataset:d2-lci-files": 3,
    "dataset:aveva-net-assets": 4,
    "dataset:d2-interactive-pnids": 5,
}
LABELS = ("label:functional-location", "label:equipment", "label:location")
_file_counter = count()


def append_rows(lake_dir, name, rows):
    """Append rows, given as dicts, to a table as a new Parquet file."""
    table_dir = Path(lake_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), SCHEMAS[name])
    pq.write_table(arrow_table, table_dir / f"{next(_file_counter):06}.parquet")


def build_lake(lake_dir, **tables):
    """Write every table. Omitted tables are empty, except for the default data sets and labels."""
    defaults = {
        "data_sets": [
            {"data_set_id": key, "external_id": name} for name, key in DATA_SETS.items()
        ],
        "label_defs": [{"external_id": label} for label in LABELS],
    }
    for name in SCHEMAS:
        append_rows(lake_dir, name, tables.get(name, defaults.get(name, [])))
    return str(lake_dir)


def make_raw_row(write_id, raw_table, row_key, payload, time=100):
    payload_text = payload if isinstance(payload, str) else json.dumps(payload)
    values = write_id, *raw_table, row_key, payload_text, time
    return dict(zip(SCHEMAS["raw_rows"].names, values, strict=True))


def asset(asset_id, name, time=1, **overrides):
    core_fields = {"asset_id": asset_id, "asset_name": name, "last_updated_time": time}
    return {"external_id": f"asset:{asset_id}", **core_fields, **overrides}


def event(event_id, external_id, **overrides):
    return {
        "event_id": event_id,
        "external_id": external_id,
        "last_updated_time": 1,
        **overrides,
    }


def response(
    number, body, time=100, url="https://source.example/", status=200, **overrides
):
    """Build a row for any of the three HTTP response landing tables."""
    ids = dict.fromkeys(("response_id", "poll_id", "fetch_id"), number)
    return {
        **ids,
        "url": url,
        "fetched_time": time,
        "http_status": status,
        "body": body,
        **overrides,
    }


def element(name, *content, **children):
    """Build an XML string from serialized ``content`` and plain-text ``children``."""
    child_texts = {tag: text for tag, text in children.items() if text is not None}
    leaf_elements = (
        f"<{tag}>{escape(text)}</{tag}>" for tag, text in child_texts.items()
    )
    return f"<{name}>{''.join(leaf_elements)}{''.join(content)}</{name.split()[0]}>"


def feed(*items):
    return '<?xml version="1.0"?>\n' + element("rss", element("channel", *items))


def alert(identifier, *infos, **children):
    root = 'alert xmlns="urn:oasis:names:tc:emergency:cap:1.2"'
    return element(root, *infos, identifier=identifier, **children)


def results(*records):
    return json.dumps({"d": {"results": list(records)}})
