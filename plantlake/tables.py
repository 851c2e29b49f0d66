"""Table definitions for the lake. Every ``*_time`` column holds epoch milliseconds."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and key of a table.

    A ``mutable`` table supports upserts and deletes by ``key``. Other tables are append-only and
    use ``key`` for deduplication. Clean-layer tables assign new rows a surrogate key in
    ``id_column`` and record each row's last write time in ``time_column``. ``job_columns`` are
    additional columns populated only by jobs, so they are not read from landed files.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    mutable: bool = False
    id_column: str | None = None
    time_column: str | None = None
    partition_by: tuple[str, ...] = ()
    job_columns: str = ""

    def named(self, name: str) -> TableSpec:
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)


class RawTable(NamedTuple):
    """Identifier of a schemaless table within ``raw_rows``."""

    db: str
    table: str

    def __str__(self) -> str:
        return f"{self.db}/{self.table}"

    def holds_row(self) -> Column:
        """Return a predicate matching the raw rows that belong to this table."""
        return (col("raw_db") == self.db) & (col("raw_table") == self.table)


RAW_KEY = ("raw_db", "raw_table", "row_key")
_RESPONSE_SCHEMA = "url string, fetched_time bigint, http_status int, body string"

# Landing tables, written by upstream systems.

REST_RESPONSES = TableSpec(
    "rest_responses",
    f"response_id bigint, raw_table string, {_RESPONSE_SCHEMA}",
    ("response_id",),
)
FEED_POLLS = TableSpec(
    "feed_polls", f"poll_id bigint, {_RESPONSE_SCHEMA}", ("poll_id",)
)
CAP_FETCHES = TableSpec(
    "cap_fetches", f"fetch_id bigint, {_RESPONSE_SCHEMA}", ("fetch_id",)
)
DIAGRAM_RESULTS = TableSpec(
    "diagram_results",
    "result_id bigint, file_id bigint, created_time bigint, "
    "convert_results array<struct<page: int, svg: binary, png: binary>>",
    ("result_id",),
)

# Raw layer: a log of every write. For extracted rows, write_id is the source response ID and
# element_pos is the position within that response. An upserted row records the high-water marks
# of its key and table, and takes precedence over writes up to those timestamps.

RAW_ROWS = TableSpec(
    "raw_rows",
    "write_id bigint, raw_db string, raw_table string, row_key string, payload string, "
    "last_updated_time bigint",
    RAW_KEY,
    mutable=True,
    partition_by=("raw_db", "raw_table"),
    job_columns="element_pos int, key_time bigint, table_time bigint",
)
RAW_SNAPSHOT = TableSpec(
    "raw_snapshot",
    "raw_db string, raw_table string, row_key string, write_id bigint, last_updated_time bigint, "
    "payload string, writes bigint, first_time bigint",
    RAW_KEY,
    partition_by=("raw_db", "raw_table"),
)

# Clean layer.

ASSETS = TableSpec(
    "assets",
    "asset_id bigint, external_id string, parent_external_id string, asset_name string, "
    "description string, source_system string, label_refs array<string>, "
    "metadata map<string, string>, data_set_id bigint, last_updated_time bigint",
    ("external_id",),
    mutable=True,
    id_column="asset_id",
    time_column="last_updated_time",
)
CLEAN_EVENTS = TableSpec(
    "clean_events",
    "event_id bigint, external_id string, description string, start_time bigint, end_time bigint, "
    "event_type string, event_subtype string, source_system string, metadata map<string, string>, "
    "asset_ids array<bigint>, data_set_id bigint, last_updated_time bigint",
    ("external_id",),
    mutable=True,
    id_column="event_id",
    time_column="last_updated_time",
    job_columns="source_version struct<rank_time: bigint, load_no: bigint, "
    "last_updated_time: bigint, write_id: bigint, element_pos: int>",
)
STORED_FILES = TableSpec(
    "stored_files",
    "file_id bigint, external_id string, file_name string, mime_type string, folder string, "
    "source_system string, uploaded_time bigint, asset_ids array<bigint>, "
    "metadata map<string, string>, data_set_id bigint, page_count int, page_texts array<string>, "
    "file_bytes binary",
    ("file_id",),
    mutable=True,
    id_column="file_id",
    time_column="uploaded_time",
)
DATA_SETS = TableSpec(
    "data_sets",
    "data_set_id bigint, external_id string, title string",
    ("data_set_id",),
)
LABEL_DEFS = TableSpec(
    "label_defs", "external_id string, title string", ("external_id",)
)
DROPPED_DIAGRAMS = TableSpec(
    "dropped_diagrams",
    "file_id bigint, external_id string, byte_count bigint, page_count int, verdict string",
    ("file_id",),
    mutable=True,
)
DIAGRAM_ANNOTATIONS = TableSpec(
    "diagram_annotations",
    "file_id bigint, page int, asset_id bigint, matched_text string, hits bigint",
    ("file_id", "page", "asset_id"),
    mutable=True,
)
GEO_FEATURES = TableSpec(
    "geo_features",
    "external_id string, geometry_type string, title string, start_time bigint, end_time bigint, "
    "geometry string, position_count int, min_longitude double, max_longitude double, "
    "min_latitude double, max_latitude double",
    ("external_id",),
    mutable=True,
)

# Operational tables: job state, run history, metrics and rejected input.

STATE_MARKS = TableSpec(
    "state_marks",
    "state_key string, raw_db string, raw_table string, high_mark bigint",
    ("state_key",),
    mutable=True,
)
JOB_RUNS = TableSpec(
    "job_runs",
    "run_id bigint, job_name string, created_time bigint, run_status string, message string, "
    "duration_seconds double, elements_processed bigint",
    ("run_id",),
)
JOB_METRICS = TableSpec(
    "job_metrics",
    "run_id bigint, job_name string, metric string, metric_value double",
    ("run_id", "metric"),
)
DEAD_LETTERS = TableSpec(
    "dead_letters",
    "raw_db string, raw_table string, row_key string, write_id bigint, last_updated_time bigint, "
    "record_path string, field_name string, reason string, payload string",
    (*RAW_KEY, "write_id", "record_path", "field_name"),
)
QUARANTINED_RESPONSES = TableSpec(
    "quarantined_responses",
    f"origin string, landed_id bigint, element_pos int, reason string, {_RESPONSE_SCHEMA}",
    ("origin", "landed_id", "element_pos", "url"),
)
LOOKUP_CONFLICTS = TableSpec(
    "lookup_conflicts",
    "lookup_name string, lookup_key string, holders bigint",
    ("lookup_name", "lookup_key", "holders"),
)
HIERARCHY_PROBLEMS = TableSpec(
    "hierarchy_problems",
    "external_id string, problem string, parent_external_id string",
    ("external_id", "problem"),
    mutable=True,
)
