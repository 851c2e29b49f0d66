"""Helpers for starting streaming queries that checkpoint to the lake."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plantlake.lake import Lake
from plantlake.staging import scratch_scope
from plantlake.tables import TableSpec

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limit for a streaming query.

    Without an ``interval`` such as ``"2 minutes"``, the query processes available data and stops.
    """

    interval: str | None = None
    max_files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def read_stream(lake: Lake, spec: TableSpec, trigger: Pace) -> DataFrame:
    """Read a table as a streaming DataFrame with its declared schema."""
    return lake.table(spec).read_stream(trigger.max_files_per_batch)


def start_foreach_batch(
    lake: Lake,
    name: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    trigger: Pace,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch``, which must be idempotent.

    Spark commits a batch only after ``process_batch`` returns, so a batch may be replayed.
    """

    def process_in_scratch_scope(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df)

    return _start(
        lake, name, df.writeStream.foreachBatch(process_in_scratch_scope), trigger
    )


def start_append_stream(
    lake: Lake, df: DataFrame, target: TableSpec, trigger: Pace
) -> StreamingQuery:
    """Append to a table with exactly-once semantics, using Spark's transactional file sink.

    State is kept in RocksDB instead of on the heap, unless the session sets a state store provider.
    """
    if lake.spark.conf.get(_STATE_STORE_CONF, None) is None:
        lake.spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
    path = lake.location(f"{target.name}.parquet")
    return _start(
        lake,
        target.name,
        df.writeStream.format("parquet").option("path", path),
        trigger,
    )


def _start(
    lake: Lake, name: str, writer: DataStreamWriter, trigger: Pace
) -> StreamingQuery:
    trigger_kwargs = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    checkpoint_path = lake.location(f"checkpoints/{name}")
    return (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(**trigger_kwargs)
        .start()
    )
