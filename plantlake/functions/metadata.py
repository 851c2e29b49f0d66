"""Helpers for the string-to-string maps that hold attributes outside a clean record's schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    create_map,
    expr,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    sort_array,
    transform,
    transform_values,
)

from plantlake.functions import payload, times
from plantlake.functions.text import or_empty

_EMPTY_MAP_SQL = "cast(map() as map<string, string>)"


def coalesce_map(metadata: Column) -> Column:
    """Replace a null map with an empty map."""
    return coalesce(metadata, expr(_EMPTY_MAP_SQL))


def drop_keys(
    metadata: Column, keys: Sequence[str] = (), prefixes: Sequence[str] = ()
) -> Column:
    """Drop entries that match the given keys or key prefixes."""
    if not keys and not prefixes:
        return metadata

    def should_keep(key: Column, _: Column) -> Column:
        is_excluded = key.isin(*keys) if keys else lit(False)
        for prefix in prefixes:
            is_excluded |= key.startswith(prefix)
        return ~is_excluded

    return map_filter(metadata, should_keep)


def fields_to_metadata(fields: Column) -> Column:
    """Convert parsed JSON fields to a metadata map."""
    return transform_values(fields, lambda _, value: payload.text(value))


def format_date_values(metadata: Column) -> Column:
    """Convert OData date values in the map to ISO instants."""
    return transform_values(metadata, lambda _, value: times.odata_date_to_iso(value))


def of(entries: Mapping[str, Column]) -> Column:
    """Build a map column from the given entries."""
    map_args = [arg for key, value in entries.items() for arg in (lit(key), value)]
    return create_map(*map_args) if map_args else expr(_EMPTY_MAP_SQL)


def drop_null_values(metadata: Column) -> Column:
    """Drop entries with null values."""
    return map_filter(metadata, lambda _, value: value.isNotNull())


def overlay(stored: Column, incoming: Column) -> Column:
    """Merge two maps. Incoming values overwrite stored values, even when null."""
    incoming = coalesce_map(incoming)
    stored_only = map_filter(
        coalesce_map(stored), lambda key, _: ~map_contains_key(incoming, key)
    )
    return map_concat(stored_only, incoming)


def sorted_entries(metadata: Column) -> Column:
    """Return entries sorted by key, with null values replaced by empty strings.

    Unlike a map, the resulting array supports comparison.
    """
    filled = transform_values(coalesce_map(metadata), lambda _, value: or_empty(value))
    return sort_array(map_entries(filled))


def format_metadata(metadata: Column) -> Column:
    """Format the map as ``key=value|key=value``, sorted by key."""
    formatted_entries = transform(
        sort_array(map_entries(metadata)),
        lambda entry: concat(entry["key"], lit("="), or_empty(entry["value"])),
    )
    return concat_ws("|", formatted_entries)
