"""Reports on the job run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    try_subtract,
    when,
)

from plantlake.functions.times import utc_day
from plantlake.lake import Lake
from plantlake.operators.sequences import with_running_totals
from plantlake.sinks.runs import FAILURE, SUCCESS
from plantlake.tables import JOB_RUNS

_RUN_SORT_COLUMNS = ("created_time", "run_id")


def job_run_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs, failures, records written and durations by job and day."""
    is_success = col("run_status") == SUCCESS
    duration_seconds = when(is_success, col("duration_seconds"))
    records_written = F.sum(when(is_success, col("elements_processed")))
    return (
        _read_finished_runs(
            Lake(spark, data_dir), "duration_seconds", "elements_processed"
        )
        .groupBy("job_name", utc_day(col("created_time")).alias("run_day"))
        .agg(
            count(lit(1)).alias("runs"),
            count_if(~is_success).alias("failures"),
            coalesce(records_written, lit(0)).alias("elements_written"),
            avg(duration_seconds).alias("mean_seconds"),
            F.max(duration_seconds).alias("max_seconds"),
            max_by("run_status", struct(*_RUN_SORT_COLUMNS)).alias("last_status"),
        )
    )


def job_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's streaks of consecutive failures and their time to recovery.

    Runs are grouped by their count of prior successes (gaps and islands), which puts each streak
    in the same group as the successful run that ends it.
    """
    is_success = col("run_status") == SUCCESS
    runs = _read_finished_runs(Lake(spark, data_dir)).withColumn(
        "success", is_success.cast("int")
    )
    return (
        with_running_totals(runs, ["job_name"], _RUN_SORT_COLUMNS, successes="success")
        .withColumn("streak", col("successes") - col("success"))
        .groupBy("job_name", "streak")
        .agg(
            min_by("run_id", struct(*_RUN_SORT_COLUMNS)).alias("first_run_id"),
            F.min("created_time").alias("start_time"),
            count_if(~is_success).alias("failures"),
            F.max(when(is_success, col("created_time"))).alias("recovered_time"),
        )
        .filter(col("failures") > 0)
        .withColumn("outage_ms", try_subtract("recovered_time", "start_time"))
        .drop("streak")
    )


def _read_finished_runs(lake: Lake, *metric_columns: str) -> DataFrame:
    runs = lake.read(JOB_RUNS).filter(col("run_status").isin(SUCCESS, FAILURE))
    return runs.select(
        "job_name", *_RUN_SORT_COLUMNS, "run_status", *metric_columns
    ).distinct()
