"""Raw store queries: snapshots, incremental backlogs and payload profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_filter,
    map_zip_with,
    spark_partition_id,
    struct,
    transform_values,
    when,
    xxhash64,
)

from plantlake import mappings
from plantlake.functions import payload
from plantlake.functions.metadata import coalesce_map
from plantlake.functions.text import is_not_blank
from plantlake.jobs import raw_store
from plantlake.lake import Lake
from plantlake.operators.columns import with_parsed_fields, with_string_fields
from plantlake.operators.joins import lookup_join
from plantlake.operators.latest import get_current_rows, write_sort_key
from plantlake.operators.sequences import with_previous
from plantlake.sources.raw import read_current, read_writes
from plantlake.tables import RAW_KEY, RAW_ROWS, RawTable

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_CARDINALITY_PRECISION = 14
# A top-k sketch of this size keeps the count error below 0.03% of its input rows.
_MAX_TRACKED_REFERENCES = 10_000
_SKETCH_MERGE_BUCKETS = 256


def copy_raw_table(
    spark: SparkSession,
    data_dir: str,
    source: RawTable = mappings.LOG_ENTRIES,
    target: RawTable = mappings.ARCHIVED_LOG_ENTRIES,
) -> DataFrame:
    """Return the target table after a copy, with rows from the source flagged as ``copied``."""
    lake = Lake(spark, data_dir).sandbox()
    copied = raw_store.copy_table(lake, *source, *target).rows
    return (
        read_current(lake, target)
        .join(copied.selectExpr("row_key", "true AS copied"), "row_key", "left")
        .fillna({"copied": False})
        .select(*RAW_KEY, "payload", "copied")
    )


def raw_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the raw store with the latest write and the write count per key."""
    return raw_store.write_snapshot(Lake(spark, data_dir).sandbox()).rows


def raw_delta_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unprocessed rows for each incremental job."""
    return raw_store.read_pending_rows(Lake(spark, data_dir)).select(
        "state_key", "row_key", "raw_db", "raw_table", "payload", "last_updated_time"
    )


def high_marks_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incremental job's backlog and next high-water mark."""
    return raw_store.advance_marks(Lake(spark, data_dir).sandbox()).rows


def raw_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current raw records missing a required field, with the field name and reason."""
    dead_letters = raw_store.collect_dead_letters(Lake(spark, data_dir).sandbox()).rows
    return dead_letters.select(*RAW_KEY, "record_path", "field_name", "reason")


def raw_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw table's current rows: fields, value types and first and last seen times."""
    writes = Lake(spark, data_dir).read(RAW_ROWS)
    table_keys = ["raw_db", "raw_table"]
    totals = writes.groupBy(*table_keys).agg(
        count_distinct("row_key").alias("table_rows")
    )
    field_stats = (
        _explode_fields(get_current_rows(writes))
        .groupBy(
            *table_keys, "field_name", payload.kind(col("value")).alias("value_kind")
        )
        .agg(
            count(lit(1)).alias("row_count"),
            F.min("last_updated_time").alias("first_time"),
            F.max("last_updated_time").alias("last_time"),
        )
    )
    row_share = (col("row_count") / col("table_rows")).alias("row_share")
    return lookup_join(field_stats, totals, table_keys, "inner").select(
        *table_keys,
        "field_name",
        "value_kind",
        "row_count",
        row_share,
        "first_time",
        "last_time",
    )


def raw_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scalar fields added, removed or changed between consecutive writes of each key."""
    writes = (
        Lake(spark, data_dir).read(RAW_ROWS).withColumn("version", write_sort_key())
    )
    # Sort without payloads, since only writes with a previous version need them.
    versions = writes.select(*RAW_KEY, "version").distinct()
    version_pairs = with_previous(versions, RAW_KEY, ["version"], ["version"])
    payloads = writes.select(*RAW_KEY, "version", "write_id", "payload")
    payloads = payloads.dropDuplicates([*RAW_KEY, "version"])
    previous_payloads = payloads.toDF(
        *RAW_KEY, "previous_version", "previous_write_id", "previous_payload"
    )
    before = col("previous_payload")
    after = col("payload")
    return (
        version_pairs.select(
            *RAW_KEY, "version", col("previous.version").alias("previous_version")
        )
        .join(payloads, [*RAW_KEY, "version"])
        .join(previous_payloads, [*RAW_KEY, "previous_version"])
        .filter(before != after)
        .select("*", explode(_diff_fields(before, after)).alias("field_name", "change"))
        .select("write_id", "field_name", *RAW_KEY, "previous_write_id", "change.*")
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct scalar values per raw field across all writes."""
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("text"), _CARDINALITY_PRECISION)
    return (
        _explode_fields(Lake(spark, data_dir).read(RAW_ROWS))
        .withColumn("text", payload.scalar_text(col("value")))
        .filter(col("text").isNotNull())
        .groupBy("raw_db", "raw_table", "field_name")
        .agg(hll_sketch_estimate(sketch).alias("distinct_values"))
    )


def approx_hot_references(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find asset references estimated to occur in at least ``min_share`` of all raw log writes.

    Only fixed-size top-k sketches are shuffled, and they are merged in two stages.
    """
    writes = read_writes(Lake(spark, data_dir), mappings.LOG_ENTRIES)
    sketch_size = _MAX_TRACKED_REFERENCES
    return (
        with_string_fields(writes, asset_ref=mappings.LOG_ASSET_REF_FIELD)
        .filter(is_not_blank("asset_ref"))
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_BUCKETS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(asset_ref, {sketch_size}) AS sketch"),
            count(lit(1)).alias("counted"),
        )
        # Combining zero sketches raises an error, so group to make empty input return no rows.
        .groupBy(col("counted") > 0)
        .agg(
            expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
            F.sum("counted").alias("total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {sketch_size})) AS (asset_ref, estimated_rows)",
            "total_rows",
        )
        .filter(col("estimated_rows") >= min_share * col("total_rows"))
    )


def _explode_fields(df: DataFrame) -> DataFrame:
    return with_parsed_fields(df).select(
        "raw_db",
        "raw_table",
        "last_updated_time",
        explode("fields").alias("field_name", "value"),
    )


def _diff_fields(before: Column, after: Column) -> Column:
    """Map each changed scalar field to its ``change_kind``, ``old_value`` and ``new_value``."""

    def parse_and_wrap_fields(payload_json: Column) -> Column:
        # Wrap each value in an array to distinguish null fields from missing ones.
        fields = coalesce_map(payload.parse_fields(payload_json))
        return transform_values(fields, lambda _, value: array(value))

    def compare_values(_: Column, old: Column, new: Column) -> Column:
        old_text = payload.scalar_text(old[0])
        new_text = payload.scalar_text(new[0])
        change_kind = (
            when(payload.is_container(old[0]) | payload.is_container(new[0]), None)
            .when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .when(~old_text.eqNullSafe(new_text), "changed")
        )
        values = old_text.alias("old_value"), new_text.alias("new_value")
        return when(
            ~old.eqNullSafe(new), struct(change_kind.alias("change_kind"), *values)
        )

    diffs = map_zip_with(
        parse_and_wrap_fields(before), parse_and_wrap_fields(after), compare_values
    )
    return map_filter(diffs, lambda _, change: change["change_kind"].isNotNull())
