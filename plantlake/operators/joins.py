"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

_TILE_ROWS = 256


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to a lookup table on shared column names, letting Spark split hot keys in ``df``.

    No broadcast is forced: Spark broadcasts a side that is below its size threshold, and otherwise
    shuffles both sides and splits skewed partitions across tasks. Skew handling only applies if
    the join has its own shuffle on both sides, which is not the case next to an aggregation on
    the same key. Adding the key's hash to the join key introduces those shuffles, and lets Spark
    sort by a number instead of by strings with a common prefix.
    """
    key_cols = [join_key] if isinstance(join_key, str) else list(join_key)
    types = dict(df.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    if any(types[name] != lookup_types[name] for name in key_cols):
        raise TypeError(
            f"{key_cols} must have the same types on both sides to hash alike."
        )
    key_hash = xxhash64(*key_cols)
    left_df = df.withColumn("_key_hash", key_hash)
    right_df = lookup_df.withColumn("_key_hash", key_hash)
    return left_df.join(right_df, ["_key_hash", *key_cols], how).drop("_key_hash")


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Run a salted inner join for many-to-many keys, where small inputs can yield many rows.

    Spark sizes tasks by their input, which is a poor estimate of the work here. Each key's right
    rows are therefore hashed into salt buckets (tiles) of a few hundred, and each left row is
    replicated once per bucket of its key. Both sides are repartitioned evenly, since Spark may
    broadcast either one.
    """
    bucket_counts_df = right_df.groupBy(*join_key).agg(
        ceil(count(lit(1)) / _TILE_ROWS).alias("_tiles")
    )
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_df = lookup_join(df, bucket_counts_df, join_key, "inner").withColumn(
            "_tile", salt
        )
        return with_salt_df.drop("_tiles").repartition(num_partitions)

    replicated_df = salt_and_repartition(
        left_df, explode(sequence(lit(0), col("_tiles") - 1))
    )
    salted_df = salt_and_repartition(
        right_df, pmod(xxhash64(*right_df.columns), "_tiles")
    )
    return lookup_join(replicated_df, salted_df, [*join_key, "_tile"], "inner").drop(
        "_tile"
    )


def fan_out_join(
    left_df: DataFrame, right_df: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Inner join to a right side with mostly unique keys, salting if it has any hot keys."""
    hot_keys_df = (
        right_df.groupBy(*join_key).count().filter(col("count") > _TILE_ROWS).dropna()
    )
    if hot_keys_df.isEmpty():
        return lookup_join(left_df, right_df, join_key, "inner")
    return tiled_join(left_df, right_df, join_key)
