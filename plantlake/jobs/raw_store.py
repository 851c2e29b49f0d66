"""Maintenance jobs for the raw store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from plantlake import mappings
from plantlake.lake import Lake
from plantlake.operators.joins import lookup_join
from plantlake.operators.latest import (
    get_current_rows,
    get_latest_per_key,
    rank_time,
    write_sort_key,
)
from plantlake.operators.records import (
    RecordType,
    dead_letters,
    is_accepted,
    read_records,
)
from plantlake.sinks.quarantine import quarantine_records
from plantlake.sinks.raw import upsert_raw
from plantlake.sinks.runs import JobResult, JobRun
from plantlake.sinks.stores import upsert
from plantlake.sources.catalog import INITIAL_WATERMARK
from plantlake.sources.raw import read_current
from plantlake.staging import stage
from plantlake.tables import RAW_KEY, RAW_ROWS, RAW_SNAPSHOT, STATE_MARKS, RawTable

# Record types that the load jobs expect in each raw table.
EXPECTED_RECORDS = {
    mappings.LOG_ENTRIES: [mappings.LOG_ENTRY],
    mappings.LOCATIONS: [mappings.LOCATION_MAPPING],
    mappings.EQUIPMENT: [mappings.EQUIPMENT_MAPPING],
    mappings.WORK_CENTERS: [mappings.WORK_CENTER_MAPPING],
    mappings.NOTIFICATIONS: [mappings.NOTIFICATION_MAPPING],
    mappings.WORKORDERS: mappings.WORKORDER_MAPPINGS,
}


def copy_table(
    lake: Lake,
    source_db: str,
    source_table: str,
    target_db: str,
    target_table: str,
    create: bool = True,
) -> JobResult:
    """Upsert the current rows of one raw table into another, overwriting even newer rows."""
    source = RawTable(source_db, source_table)
    target = RawTable(target_db, target_table)
    if not all(name and name.strip() for name in (*source, *target)):
        raise ValueError(
            "A copy needs the database and the table of both source and target."
        )
    with JobRun(lake, "raw-copy") as run:
        target_columns = {"raw_db": lit(target_db), "raw_table": lit(target_table)}
        raw_rows, metrics = stage(
            read_current(lake, source).withColumns(target_columns)
        )
        changed_count = upsert_raw(
            lake, raw_rows, target_db, [target_table], create=create
        )
        run.count(rows_copied=metrics["rows"], rows_changed=changed_count)
        message = f"Copied {metrics['rows']} rows in {run.elapsed_seconds:.1f} s."
        return run.finish(raw_rows, metrics["rows"], message)


def write_snapshot(lake: Lake) -> JobResult:
    """Write the current row for each key to ``raw_snapshot``, partitioned by raw table."""
    with JobRun(lake, "raw-snapshot") as run:
        writes = lake.read(RAW_ROWS)
        # Aggregate the history separately to avoid shuffling superseded payloads.
        history = writes.groupBy(*RAW_KEY).agg(
            count_distinct(struct("load_no", "write_id")).alias("writes"),
            F.min("last_updated_time").alias("first_time"),
        )
        snapshot = lake.table(RAW_SNAPSHOT)
        row_count = snapshot.replace(
            get_current_rows(writes).join(history, list(RAW_KEY))
        )
        return run.finish(
            snapshot.read(), row_count, f"The snapshot has {row_count} rows."
        )


def collect_dead_letters(
    lake: Lake, expected: Mapping[RawTable, Sequence[RecordType]] = EXPECTED_RECORDS
) -> JobResult:
    """Validate required fields in all current raw records and quarantine failures for replay."""
    with JobRun(lake, "dead-letter-scan") as run:
        record_types = [
            record_type for types in expected.values() for record_type in types
        ]
        tables = {
            record_type.kind: table
            for table, types in expected.items()
            for record_type in types
        }
        if len(tables) < len(record_types):
            raise ValueError("The records of each raw table need a kind of their own.")
        records = read_records(read_current(lake, *expected), record_types, tables)
        rejected, metrics = stage(
            records.filter(~is_accepted()).drop("fields", "lists")
        )
        run.count(
            errors=metrics["rows"], new_dead_letters=quarantine_records(lake, rejected)
        )
        message = f"{metrics['rows']} records lack a mandatory field."
        return run.finish(dead_letters(rejected), metrics["rows"], message)


def pending_writes(writes: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return writes whose ``rank_time`` exceeds a watermark on their table, per ``state_key``."""
    watermark = coalesce("high_mark", lit(INITIAL_WATERMARK))
    # No job needs rows older than the minimum watermark, and this filter is pushed down to Parquet.
    min_watermark = lit(watermarks.select(F.min(watermark)).first()[0])
    recent = writes.filter(
        (col("last_updated_time") > min_watermark) | (col("key_time") > min_watermark)
    )
    table_watermarks = watermarks.select(
        "state_key", "raw_db", "raw_table", watermark.alias("old_high")
    )
    joined = lookup_join(recent, table_watermarks, ["raw_db", "raw_table"], "inner")
    return joined.filter(rank_time() > col("old_high"))


def read_pending_rows(lake: Lake) -> DataFrame:
    """Return the current rows that are newer than each incremental job's watermark."""
    pending = pending_writes(lake.read(RAW_ROWS), lake.read(STATE_MARKS))
    current = get_latest_per_key(pending, ["state_key", "row_key"], write_sort_key())
    return current.filter("last_updated_time > old_high")


def advance_marks(lake: Lake) -> JobResult:
    """Count each job's backlog and advance all watermarks past it in a single write."""
    with JobRun(lake, "mark-advance") as run:
        table = lake.table(STATE_MARKS)
        watermarks = table.read()
        key_stats = (
            pending_writes(lake.read(RAW_ROWS), watermarks)
            .filter("last_updated_time > old_high")
            .groupBy("state_key", "row_key")
            .agg(
                count_distinct(struct("load_no", "write_id")).alias("writes"),
                F.max("last_updated_time").alias("high"),
            )
        )
        backlog = key_stats.groupBy("state_key").agg(
            count(lit(1)).alias("keys"),
            F.sum("writes").alias("writes"),
            F.max("high").alias("high"),
        )
        old_watermark = coalesce("high_mark", lit(INITIAL_WATERMARK))
        updates, metrics = stage(
            watermarks.join(backlog, "state_key", "left").select(
                "state_key",
                old_watermark.alias("old_high"),
                coalesce("keys", lit(0)).alias("pending_keys"),
                coalesce("writes", lit(0)).alias("pending_writes"),
                coalesce("high", old_watermark).alias("new_high"),
            )
        )
        updated_count = upsert(
            table, updates.selectExpr("state_key", "new_high AS high_mark")
        )["updated"]
        run.count(marks_moved=updated_count)
        return run.finish(
            updates, updated_count, f"Moved {updated_count} of {metrics['rows']} marks."
        )
