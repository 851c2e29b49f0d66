"""Skew-resistant window functions that spread each key's rows across multiple tasks.

Rows are range-partitioned by key and sort order into partitions (``_slice``) of roughly equal size,
regardless of skew in either. Windows are evaluated within each partition, and only one row per key
and partition goes through the window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lit,
    spark_partition_id,
    struct,
    try_subtract,
    when,
)

from plantlake.functions.times import period_index
from plantlake.staging import stage


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the partition ids to keep them stable.
    partitioned = df.repartitionByRange(*keys, *order_by)
    return stage(partitioned.withColumn("_slice", spark_partition_id())).rows


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null.

    ``order_by`` must uniquely identify each row within a key.
    """
    value = struct(*columns)
    window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = col("previous").isNull()
    lagged = (
        _range_partition(df, keys, order_by)
        .withColumns(
            {
                "previous": lag(value).over(window),
                "_last": last(value).over(full_window),
            }
        )
        .withColumn("_last", when(is_first, col("_last")))
    )
    # The first rows of a key's partitions share a window; other rows stay grouped by partition.
    boundary_window = Window.partitionBy(*keys, when(~is_first, col("_slice"))).orderBy(
        "_slice"
    )
    previous = coalesce("previous", lag("_last").over(boundary_window))
    return lagged.withColumn("previous", previous).drop("_slice", "_last")


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **totals: str
) -> DataFrame:
    """For each ``name=column``, add a running sum per key that includes the current row.

    ``order_by`` must uniquely identify each row within a key.
    """
    partitioned = _range_partition(df, keys, order_by)
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned.groupBy(*keys, "_slice").agg(
        *(
            coalesce(F.sum(F.sum(column)).over(preceding), lit(0)).alias(name)
            for name, column in totals.items()
        )
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    running_sums = {
        name: col(name) + F.sum(column).over(window) for name, column in totals.items()
    }
    return (
        partitioned.join(offsets, [*keys, "_slice"])
        .withColumns(running_sums)
        .drop("_slice")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], weight_col: str, max_gap_ms: int
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap_ms`` apart.

    Input and output have ``start_time``, ``end_time`` and ``weight_col``, which is summed.
    Intervals that start in the same ``max_gap_ms``-wide time bucket always merge, so they are
    pre-aggregated and the window processes at most one row per bucket.
    """
    aggregations = (
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum(weight_col).alias(weight_col),
    )
    time_bucket = period_index(col("start_time"), max(max_gap_ms, 1)).alias("_period")
    window = Window.partitionBy(*keys).orderBy("start_time")
    prev_max_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = try_subtract("start_time", prev_max_end) <= max_gap_ms
    return (
        intervals.groupBy(*keys, time_bucket)
        .agg(*aggregations)
        .withColumn("_opens", when(is_within_gap, 0).otherwise(1))
        .withColumn("_interval", F.sum("_opens").over(window))
        .groupBy(*keys, "_interval")
        .agg(*aggregations)
        .drop("_interval")
    )
