"""Schema-agnostic extraction of landed XML documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from plantlake.functions.xml_tree import xml_to_json
from plantlake.operators.columns import with_pushdown_barrier, with_string_fields
from plantlake.sources.responses import (
    RESPONSE_COLUMNS,
    as_landed,
    rejected_body,
    successful_body,
    verdict,
)
from plantlake.tables import RawTable, TableSpec


def with_payload(responses: DataFrame, spec: TableSpec) -> DataFrame:
    """Add each response's XML body as a JSON ``payload``; null for failed or invalid responses."""
    return with_pushdown_barrier(
        as_landed(responses, spec), "payload", xml_to_json(successful_body())
    )


def extract(
    responses: DataFrame, spec: TableSpec, key_field: str, target: RawTable
) -> DataFrame:
    """Return a raw row per document, or a rejection if ``key_field`` is not a non-empty string."""
    keyed_df = with_string_fields(with_payload(responses, spec), row_key=key_field)
    reason = verdict(col("row_key") != "", col("payload").isNotNull())
    return to_extract_rows(
        keyed_df.withColumn("reason", reason), target, "row_key", "payload"
    )


def to_extract_rows(
    validated_df: DataFrame, target: RawTable, *columns: Column | str
) -> DataFrame:
    """Project validated responses to the extract schema, one ``target`` raw row per response."""
    return validated_df.select(
        *RESPONSE_COLUMNS,
        "reason",
        rejected_body(),
        lit(None).cast("int").alias("element_pos"),
        lit(target.db).alias("raw_db"),
        lit(target.table).alias("raw_table"),
        *columns,
    )
