"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode_outer,
    inline,
    lit,
    map_entries,
    replace,
    struct,
    transform,
)

from plantlake.functions import payload
from plantlake.staging import stage

_LEVELS_PER_PASS = 6


def with_pushdown_barrier(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression into the
    predicate. It cannot do so through a generator.
    """
    return rows.withColumn(name, explode_outer(array(value)))


def with_parsed_fields(rows: DataFrame) -> DataFrame:
    """Parse the raw payload into a ``fields`` column, which is null if the payload is malformed."""
    return with_pushdown_barrier(rows, "fields", payload.parse_fields(col("payload")))


def with_string_fields(rows: DataFrame, **fields: str) -> DataFrame:
    """Extract a payload field for each ``column=field`` pair; non-string values become null."""
    strings = payload.parse_strings(col("payload"), list(fields.values()))
    columns = {name: col("_strings")[index] for index, name in enumerate(fields)}
    return (
        with_pushdown_barrier(rows, "_strings", strings)
        .withColumns(columns)
        .drop("_strings")
    )


def flatten_payload(rows: DataFrame) -> DataFrame:
    """Flatten ``payload`` to one row per scalar, at any depth, with its text and JSON Pointer."""
    value, path = col("_value"), col("field_path")

    def build_child(name: Column, child: Column) -> Column:
        escaped = replace(replace(name, lit("~"), lit("~0")), lit("/"), lit("~1"))
        return struct(
            concat(path, lit("/"), escaped).alias("field_path"), child.alias("_value")
        )

    def expand_object(fields: Column) -> Column:
        return transform(
            map_entries(fields), lambda entry: build_child(entry["key"], entry["value"])
        )

    children = coalesce(
        expand_object(payload.members(value)),
        transform(
            payload.elements(value),
            lambda child, i: build_child(i.cast("string"), child),
        ),
        array(struct(path, value)),
    )
    other_columns = rows.drop("payload").columns
    flattened = rows.withColumn("field_path", lit(""))
    flattened = flattened.select(
        *other_columns, inline(expand_object(payload.parse_fields(col("payload"))))
    )
    while True:
        for _ in range(_LEVELS_PER_PASS):
            flattened = flattened.select(*other_columns, inline(children))
        flattened, metrics = stage(
            flattened, unopened=count_if(payload.is_container(value))
        )
        if not metrics["unopened"]:
            return flattened.select(
                *other_columns, path, payload.scalar_text(value).alias("field_value")
            )


def field_value(name: str) -> Column:
    """Look up a value by name in the ``fields`` column."""
    return col("fields")[name]


def string_field(name: str) -> Column:
    """Look up a string in the ``fields`` column; null if it is missing or not a string."""
    return payload.string(field_value(name))
