"""Change detection and planning for upserts."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructField

from plantlake.functions import metadata

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"
DELETE = "delete"
# Array columns treated as sets: order and duplicates are ignored.
_SET_COLUMNS = ("label_refs",)
_ID_BUCKETS = 65_536


class UpsertMode(Enum):
    """Strategy for merging a source record into the target record with the same key.

    ``REPLACE`` takes every source value, including nulls. ``UPDATE`` keeps the target value where
    the source value is null or an empty array, and merges maps and label sets.
    """

    REPLACE = "replace"
    UPDATE = "update"


def values_equal(field: StructField, left: Column, right: Column) -> Column:
    """Return whether two values are equal, treating null arrays, maps and entries as empty."""

    def normalize(value: Column) -> Column:
        if isinstance(field.dataType, MapType):
            return metadata.sorted_entries(value)
        if field.name in _SET_COLUMNS:
            value = sort_array(array_distinct(array_compact(value)))
        return (
            coalesce(value, array()) if isinstance(field.dataType, ArrayType) else value
        )

    return normalize(left).eqNullSafe(normalize(right))


def _merge_value(field: StructField, target: Column, source: Column) -> Column:
    if isinstance(field.dataType, MapType):
        return when(target.isNull(), source).otherwise(metadata.overlay(target, source))
    if field.name in _SET_COLUMNS:
        return coalesce(array_union(target, source), source, target)
    if isinstance(field.dataType, ArrayType):
        return coalesce(when(size(source) > 0, source), target, source)
    return coalesce(source, target)


def plan_upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    mode: UpsertMode = UpsertMode.REPLACE,
    version_col: str | None = None,
    not_compared: Collection[str] = (),
) -> DataFrame:
    """Return each source record as it will be stored, with ``action`` insert, update or unchanged.

    ``source_df`` must have one row per key. Target-only columns keep their values. With
    ``version_col``, a record is updated if and only if its version is greater than the target's.
    """
    value_fields = [field for field in source_df.schema if field.name not in key]
    target_only_cols = [
        name for name in target_df.columns if name not in source_df.columns
    ]
    if version_col and mode is UpsertMode.REPLACE:
        target_df = target_df.select(*key, version_col, *target_only_cols)
    # For a small source, its keys are broadcast and the target table is never shuffled.
    matched_df = target_df.join(source_df.select(*key), list(key), "left_semi")
    joined_df = source_df.join(
        matched_df.select(*key, struct("*").alias("_stored")), list(key), "left"
    )

    target_row = col("_stored")
    if mode is UpsertMode.UPDATE:
        joined_df = joined_df.withColumns(
            {
                field.name: _merge_value(field, target_row[field.name], col(field.name))
                for field in value_fields
            }
        )
    action = when(target_row.isNull(), INSERT)
    if version_col:
        action = action.when(
            target_row[version_col] >= col(version_col), UNCHANGED
        ).otherwise(UPDATE)
    else:
        for field in value_fields:
            if field.name not in not_compared:
                is_equal = values_equal(field, target_row[field.name], col(field.name))
                action = action.when(~is_equal, UPDATE)
        action = action.otherwise(UNCHANGED)
    return joined_df.select(
        *source_df.columns,
        *(f"_stored.{name}" for name in target_only_cols),
        action.alias("action"),
    )


def assign_surrogate_ids(
    df: DataFrame, existing_df: DataFrame, id_col: str, name_col: str
) -> DataFrame:
    """Fill null ids with unique values greater than every id in ``existing_df``.

    Rows are numbered within hash buckets of their name, and the buckets are interleaved. This
    avoids a global sort, leaves few gaps and is deterministic across task retries.
    """
    max_id = existing_df.select(greatest(F.max(id_col), lit(0))).scalar()
    bucket = pmod(xxhash64(name_col), lit(_ID_BUCKETS))
    bucket_window = Window.partitionBy(bucket).orderBy(
        col(id_col).isNotNull(), name_col
    )
    id_offset = row_number().over(bucket_window).cast("bigint") * _ID_BUCKETS + bucket
    numbered_df = df.withColumn("_number", id_offset)
    new_id = coalesce(id_col, max_id + col("_number"))
    return numbered_df.withColumn(id_col, new_id).drop("_number")
