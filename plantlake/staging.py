"""Helpers for staging intermediate results on shared storage and running Spark actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantlake.folders import FileSystems

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scope_cleanup: ContextVar[ExitStack | None] = ContextVar("scope_cleanup", default=None)


class StagedResult(NamedTuple):
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    measures: dict[str, Any]


def create_staging_dir(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``, kept until its scope or the application ends.

    Only a session on a single machine may do without that setting.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = Path(tempfile.gettempdir()).as_uri()
    fs = FileSystems(spark)
    staging_dir = fs.make_temporary(root, "plantlake-")
    if cleanup := _scope_cleanup.get():
        cleanup.callback(fs.discard, staging_dir)
    return staging_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the staging directories created in the block. Streams need this per batch."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope_cleanup.reset, _scope_cleanup.set(cleanup))
        yield


def write_with_metrics(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **metric_exprs: Column
) -> dict[str, Any]:
    """Append rows to ``path`` as Parquet; return the row count (``rows``) and the given metrics.

    Metrics are collected in the write tasks, which Spark counts once even if they are retried.
    """
    observation = Observation()
    aliased_exprs = [expr.alias(name) for name, expr in metric_exprs.items()]
    writer = rows.observe(
        observation, count(lit(1)).alias("rows"), *aliased_exprs
    ).write
    writer.parquet(path, mode="append", partitionBy=list(partition_by) or None)
    return observation.get


def stage(rows: DataFrame, **metric_exprs: Column) -> StagedResult:
    """Materialize a DataFrame to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics for choosing between a broadcast join and a shuffle join.
    """
    spark = rows.sparkSession
    staging_dir = create_staging_dir(spark)
    metrics = write_with_metrics(rows, staging_dir, **metric_exprs)
    return StagedResult(spark.read.schema(rows.schema).parquet(staging_dir), metrics)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of a multi-step computation and clean up its intermediate files.

    Shuffle files are deleted as soon as each step finishes, rather than at the next JVM garbage
    collection. The intermediate staging directories are deleted at the end.
    """
    staging_dir = create_staging_dir(spark)
    with scratch_scope(), ExitStack() as conf_stack:
        conf_stack.callback(
            spark.conf.set, _SHUFFLE_CLEANUP_CONF, spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        result_df = compute()
        write_with_metrics(result_df, staging_dir)
    return spark.read.schema(result_df.schema).parquet(staging_dir)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        inherit_job_group = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of literal rows as a local relation, avoiding Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
