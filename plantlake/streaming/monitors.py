"""Streams that maintain correct summary tables regardless of how late their input arrives.

A watermark would drop late rows, and state without one grows unbounded. Instead, each stream
records its input in a narrow ledger table, and each micro-batch recomputes only the affected part
of the summary. Those scans are filtered by the batch's key and time bounds to enable file
skipping. Every step is idempotent, so an interrupted batch can simply be retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    octet_length,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from plantlake import mappings
from plantlake.functions import payload
from plantlake.functions.text import is_not_blank
from plantlake.functions.times import HOUR_MS, MINUTE_MS, period_index
from plantlake.lake import Lake, Table
from plantlake.operators.columns import (
    field_value,
    with_parsed_fields,
    with_pushdown_barrier,
    with_string_fields,
)
from plantlake.operators.joins import lookup_join
from plantlake.operators.latest import get_latest_per_key
from plantlake.operators.sequences import merge_intervals, with_previous
from plantlake.sinks.runs import FAILURE, SUCCESS
from plantlake.sinks.stores import append_new, replace_subset, upsert
from plantlake.staging import stage
from plantlake.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_stream,
    start_foreach_batch,
)
from plantlake.tables import JOB_RUNS, RAW_KEY, RAW_ROWS, RawTable, TableSpec

WRITE_LEDGER = TableSpec(
    "raw_write_ledger",
    "raw_db string, raw_table string, row_key string, write_id bigint, hour_start bigint, "
    "payload_bytes bigint",
    (*RAW_KEY, "write_id"),
)
WRITE_COUNTS = TableSpec(
    "raw_write_counts",
    "raw_db string, raw_table string, hour_start bigint, writes bigint, row_keys bigint, "
    "payload_bytes bigint",
    ("raw_db", "raw_table", "hour_start"),
    mutable=True,
)
STATUS_LEDGER = TableSpec(
    "notification_status_ledger",
    "row_key string, write_id bigint, changed_time bigint, new_status string",
    ("row_key", "write_id"),
)
STATUS_CHANGES = TableSpec(
    "notification_status_changes",
    "write_id bigint, row_key string, changed_time bigint, old_status string, new_status string",
    ("row_key", "write_id"),
    mutable=True,
)
ACTIVITY_LEDGER = TableSpec(
    "asset_activity_ledger",
    "row_key string, write_id bigint, asset_ref string, write_time bigint, after_load bigint",
    ("row_key", "write_id"),
)
ASSET_BURSTS = TableSpec(
    "asset_bursts",
    "asset_ref string, start_time bigint, end_time bigint, writes bigint",
    ("asset_ref", "start_time"),
    mutable=True,
)
FAILURE_LEDGER = TableSpec(
    "job_failure_ledger",
    "run_id bigint, job_name string, created_time bigint",
    ("run_id",),
)
_RUN_STRUCT_TYPE = "struct<created_time: bigint, run_id: bigint, run_status: string>"
JOB_HEALTH = TableSpec(
    "job_health",
    f"job_name string, last_seen_time bigint, last_outcome {_RUN_STRUCT_TYPE}, last_success {_RUN_STRUCT_TYPE}, "
    "failures_since_success bigint",
    ("job_name",),
    mutable=True,
)


def start_write_counts(lake: Lake, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Count distinct writes, keys and payload bytes per raw table and hour of the write time."""
    key_cols = list(WRITE_COUNTS.key)

    def process_batch(batch_df: DataFrame) -> None:
        ledger = lake.table(WRITE_LEDGER)
        batch_df, bounds = _append_to_ledger(ledger, batch_df, "hour_start")
        batch_keys_df = batch_df.select(*key_cols).distinct()
        affected_df = lookup_join(
            ledger.read().filter(bounds.holds("hour_start")),
            batch_keys_df,
            key_cols,
            "left_semi",
        )
        counts_df = affected_df.groupBy(*key_cols).agg(
            count(lit(1)).alias("writes"),
            count_distinct("row_key").alias("row_keys"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
        upsert(
            lake.table(WRITE_COUNTS),
            stage(counts_df).rows,
            within=bounds.holds("hour_start"),
        )

    writes_df = read_stream(lake, RAW_ROWS, pace).select(
        *RAW_KEY,
        "write_id",
        (period_index(col("last_updated_time"), HOUR_MS) * HOUR_MS).alias("hour_start"),
        octet_length("payload").alias("payload_bytes"),
    )
    return start_foreach_batch(lake, WRITE_COUNTS.name, writes_df, process_batch, pace)


def start_status_changes(
    lake: Lake, source: RawTable = mappings.NOTIFICATIONS, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the history of each notification's system status.

    A late write can add or remove changes, so each key is recomputed from its earliest new write.
    """
    order_cols = ["changed_time", "write_id"]
    needs_recompute = col("changed_time") >= col("since")

    def process_batch(batch_df: DataFrame) -> None:
        ledger = lake.table(STATUS_LEDGER)
        history_table = lake.table(STATUS_CHANGES)
        batch_df, bounds = _append_to_ledger(
            ledger, batch_df, "changed_time", "row_key"
        )
        cutoffs_df = batch_df.groupBy("row_key").agg(
            F.min("changed_time").alias("since")
        )
        writes_df = lookup_join(
            ledger.read().filter(bounds.holds("row_key")),
            cutoffs_df,
            "row_key",
            "inner",
        )
        prior_status_df = get_latest_per_key(
            writes_df.filter(~needs_recompute), ["row_key"], struct(*order_cols)
        )
        relevant_writes_df = writes_df.filter(needs_recompute).unionByName(
            prior_status_df
        )
        changes_df = (
            with_previous(relevant_writes_df, ["row_key"], order_cols, ["new_status"])
            .withColumn("old_status", col("previous.new_status"))
            .filter(needs_recompute & ~col("new_status").eqNullSafe(col("old_status")))
            .drop("previous", "since")
        )
        candidates_df = history_table.read().filter(
            bounds.holds("row_key") & bounds.reaches("changed_time")
        )
        stale_df = lookup_join(candidates_df, cutoffs_df, "row_key", "inner").filter(
            needs_recompute
        )
        replace_subset(history_table, stale_df.drop("since"), stage(changes_df).rows)

    list_name, field_name = mappings.STATUS_NAMES_FIELD
    parsed_df = with_parsed_fields(
        read_stream(lake, RAW_ROWS, pace).filter(source.holds_row())
    )
    status_names = transform(
        "statuses", lambda status: payload.string(status[field_name])
    )
    statuses_df = (
        with_pushdown_barrier(
            parsed_df, "statuses", payload.results(field_value(list_name))
        )
        .filter(col("statuses").isNotNull())
        .select(
            "row_key",
            "write_id",
            col("last_updated_time").alias("changed_time"),
            concat_ws(";", status_names).alias("new_status"),
        )
    )
    return start_foreach_batch(
        lake, STATUS_CHANGES.name, statuses_df, process_batch, pace
    )


def start_bursts(
    lake: Lake,
    source: RawTable = mappings.LOG_ENTRIES,
    reference_field: str = mappings.LOG_ASSET_REF_FIELD,
    max_gap_ms: int = 30 * MINUTE_MS,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Sessionize each asset's writes into bursts with gaps of at most ``max_gap_ms``.

    Bursts of any size are stored, since a short one may still grow. New writes are merged with the
    stored intervals rather than their individual writes, so cost is independent of burst length.
    Each ledger row records the bursts table's load number at insertion, and is treated as unmerged
    until that table's next load.
    """

    def process_batch(batch_df: DataFrame) -> None:
        ledger = lake.table(ACTIVITY_LEDGER)
        bursts_table = lake.table(ASSET_BURSTS)
        _, bounds = _append_to_ledger(
            ledger,
            batch_df.withColumn("after_load", lit(bursts_table.load_no)),
            "write_time",
        )
        is_unmerged = bounds.holds("write_time") & (
            col("after_load") == bursts_table.load_no
        )
        unmerged_df = ledger.read().filter(is_unmerged)
        new_intervals_df = unmerged_df.selectExpr(
            "asset_ref",
            "write_time AS start_time",
            "write_time AS end_time",
            "1L AS writes",
        )
        cutoffs_df = new_intervals_df.groupBy("asset_ref").agg(
            (F.min("start_time") - max_gap_ms).alias("reach")
        )
        min_time, max_time = (lit(time).cast("bigint") for time in bounds["write_time"])
        overlaps = col("end_time") >= min_time - max_gap_ms
        overlaps &= col("start_time") <= max_time + max_gap_ms
        candidates_df = lookup_join(
            bursts_table.read().filter(overlaps), cutoffs_df, "asset_ref", "inner"
        )
        candidates_df = candidates_df.filter(col("end_time") >= col("reach")).select(
            *new_intervals_df.columns
        )
        merged_df = merge_intervals(
            candidates_df.union(new_intervals_df), ["asset_ref"], "writes", max_gap_ms
        )
        replace_subset(bursts_table, candidates_df, stage(merged_df).rows)

    writes_df = read_stream(lake, RAW_ROWS, pace).filter(source.holds_row())
    activity_df = (
        with_string_fields(writes_df, asset_ref=reference_field)
        .filter(is_not_blank("asset_ref"))
        .selectExpr(
            "row_key", "write_id", "asset_ref", "last_updated_time AS write_time"
        )
    )
    return start_foreach_batch(
        lake, ASSET_BURSTS.name, activity_df, process_batch, pace
    )


def start_job_health(lake: Lake, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Maintain one row per job: last seen time, last outcome, last success and failures since."""
    status = col("run_status")
    run_struct = struct("created_time", "run_id", "run_status")

    def process_batch(batch_df: DataFrame) -> None:
        ledger = lake.table(FAILURE_LEDGER)
        health_table = lake.table(JOB_HEALTH)
        batch_df, _ = _append_to_ledger(
            ledger, batch_df, "created_time", only=status == FAILURE
        )
        updates_df = batch_df.select(
            "job_name",
            col("created_time").alias("last_seen_time"),
            when(status.isin(SUCCESS, FAILURE), run_struct).alias("last_outcome"),
            when(status == SUCCESS, run_struct).alias("last_success"),
        )
        existing_df = health_table.read().join(
            batch_df.select("job_name").distinct(), "job_name", "left_semi"
        )
        jobs_df, metrics = stage(
            updates_df.union(existing_df.select(*updates_df.columns))
            .groupBy("job_name")
            .agg(*(F.max(name).alias(name) for name in updates_df.columns[1:])),
            since=F.min(coalesce("last_success.created_time", lit(-(2**63)))),
        )
        recent_failures_df = ledger.read().filter(
            col("created_time") >= lit(metrics["since"])
        )
        # If the job has never succeeded, these fields are null and sort before every run.
        last_success = struct("last_success.created_time", "last_success.run_id")
        failure_counts_df = (
            lookup_join(recent_failures_df, jobs_df, "job_name", "inner")
            .filter(struct("created_time", "run_id") > last_success)
            .groupBy("job_name")
            .agg(count(lit(1)).alias("failures_since_success"))
        )
        health_df = jobs_df.join(failure_counts_df, "job_name", "left").fillna(
            {"failures_since_success": 0}
        )
        upsert(health_table, stage(health_df).rows)

    runs_df = read_stream(lake, JOB_RUNS, pace)
    run_statuses_df = runs_df.select("run_id", "job_name", "created_time", "run_status")
    return start_foreach_batch(
        lake, JOB_HEALTH.name, run_statuses_df, process_batch, pace
    )


class _Span(dict):
    """Mapping of column name to its (min, max) values in a batch."""

    def holds(self, column: str) -> Column:
        return col(column).between(*map(lit, self[column]))

    def reaches(self, column: str) -> Column:
        return col(column) >= lit(self[column][0])


def _append_to_ledger(
    ledger: Table,
    batch_df: DataFrame,
    time: str,
    *extra_cols: str,
    only: Column | None = None,
) -> tuple[DataFrame, _Span]:
    """Append a batch's new rows to a ledger; return the batch and its bounds in the given columns.

    A duplicate has the same timestamp as its original, so deduplication scans the ledger only
    within the batch's time range.
    """
    columns = time, *extra_cols
    agg_exprs = {
        f"{agg_fn.__name__}_{name}": agg_fn(name)
        for name in columns
        for agg_fn in (F.min, F.max)
    }
    batch_df, metrics = stage(batch_df, **agg_exprs)
    bounds = _Span(
        {name: (metrics[f"min_{name}"], metrics[f"max_{name}"]) for name in columns}
    )
    append_new(
        ledger,
        batch_df if only is None else batch_df.filter(only),
        within=bounds.holds(time),
    )
    return batch_df, bounds
