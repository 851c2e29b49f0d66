"""Validation and extraction of landed JSON responses from a REST service."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    create_map,
    element_at,
    forall,
    lit,
    map_contains_key,
    transform,
    when,
)

from plantlake.functions import payload
from plantlake.functions.text import or_empty
from plantlake.operators.columns import with_pushdown_barrier
from plantlake.sources.responses import (
    as_landed,
    spread_elements,
    successful_body,
    verdict,
)
from plantlake.tables import REST_RESPONSES

# Placeholder used in the row key when a key field is JSON null.
NULL_KEY_PART = "extractorDefaultKey"


@dataclass(frozen=True)
class RestSource:
    """REST source configuration: the path to the records and the fields that form the row key.

    ``key_fields`` has an entry for each raw table to load. Key parts are joined with
    ``key_separator``; without a separator, the parts ``1, 23`` and ``12, 3`` produce the same key.
    """

    raw_db: str
    payload_path: str
    key_fields: Mapping[str, tuple[str, ...]]
    key_separator: str = ""


def validate_responses(responses: DataFrame, source: RestSource) -> DataFrame:
    """Add ``records`` and a rejection ``reason`` to each response.

    The value at the payload path must be a JSON object or an array containing only objects.
    """

    def to_array(value: Column) -> Column:
        return when(payload.is_object(value), array(value)).otherwise(
            payload.elements(value)
        )

    body = payload.parse_fields(successful_body())
    records = payload.evaluate_once(
        payload.get_value_at_path(body, source.payload_path.split(".")), to_array
    )
    has_only_objects = forall(
        "records", lambda record: payload.is_object(record).eqNullSafe(True)
    )
    is_valid = has_only_objects & col("raw_table").isin(*source.key_fields)
    landed_df = with_pushdown_barrier(
        as_landed(responses, REST_RESPONSES), "records", records
    )
    return with_pushdown_barrier(
        landed_df, "reason", verdict(is_valid, payload.is_valid_json(col("body")))
    )


def extract(responses: DataFrame, source: RestSource) -> DataFrame:
    """Return one raw row per record, along with the rejected responses.

    ``key_parts`` has one entry per key field: the text of a scalar, ``NULL_KEY_PART`` for JSON
    null, or an empty string otherwise. ``has_id`` is true if the last key field is a scalar.
    """
    fields = col("fields")

    def build_key_part(name: Column) -> Column:
        is_null = map_contains_key(fields, name) & fields[name].isNull()
        return when(is_null, NULL_KEY_PART).otherwise(
            or_empty(payload.scalar_text(fields[name]))
        )

    map_args = [
        lit(arg)
        for table, field_names in source.key_fields.items()
        for arg in (table, list(field_names))
    ]
    key_fields = create_map(*map_args)[col("raw_table")]
    records = spread_elements(
        validate_responses(responses, source), col("records"), "raw_table"
    )
    return (
        with_pushdown_barrier(records, "fields", payload.members(col("element")))
        .withColumn("key_parts", transform(key_fields, build_key_part))
        .withColumns(
            {
                "has_id": payload.scalar_text(
                    fields[element_at(key_fields, -1)]
                ).isNotNull(),
                "raw_db": lit(source.raw_db),
                "row_key": array_join("key_parts", source.key_separator),
                "payload": payload.compact_json(col("element")),
            }
        )
        .drop("element", "fields")
    )
