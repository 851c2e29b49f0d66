"""Deduplicate to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, max_by, struct

from plantlake.tables import RAW_KEY


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Column, **aggregates: Column
) -> DataFrame:
    """Return each key's row with the greatest ``order_by``, plus aggregates over all its rows.

    Partial aggregation runs before the shuffle, so even a heavily skewed key shuffles only one
    row per task.
    """
    values = struct(*(name for name in rows.columns if name not in key))
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped_df = rows.groupBy(*key).agg(
        max_by(values, order_by).alias("_newest"), *agg_exprs
    )
    return grouped_df.select(*key, "_newest.*", *aggregates)


def rank_time(superseded_time_col: str = "key_time") -> Column:
    """Return the later of a raw write's own timestamp and that of the writes it superseded."""
    return greatest("last_updated_time", superseded_time_col)


def write_sort_key(superseded_time_col: str = "key_time") -> Column:
    """Return the sort key for a key's writes. Upserts supersede existing writes, not later ones."""
    effective_time = rank_time(superseded_time_col).alias("rank_time")
    return struct(
        effective_time, "load_no", "last_updated_time", "write_id", "element_pos"
    )


def row_sort_key() -> Column:
    """Return the equivalent of ``write_sort_key`` for ordering current rows across keys."""
    return write_sort_key("table_time")


def get_current_rows(writes: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest write for each raw key."""
    return get_latest_per_key(writes, RAW_KEY, write_sort_key(), **aggregates)
