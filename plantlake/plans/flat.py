"""Helpers that flatten results to scalar columns for CSV export and comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, when

from plantlake.functions.metadata import format_metadata
from plantlake.functions.text import join_non_null

EVENT_BASE_COLUMNS = ("external_id", "description", "start_time", "end_time")
EVENT_COLUMNS = (*EVENT_BASE_COLUMNS, "event_type", "event_subtype", "source_system")


def flat(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns, serializing ``metadata`` and ``asset_ids`` to strings.

    ``asset_id`` selects the first element of ``asset_ids``.
    """
    converters = {
        "metadata": lambda: format_metadata(col("metadata")),
        "asset_ids": lambda: join_non_null("asset_ids"),
        "asset_id": lambda: get("asset_ids", 0),
    }
    return df.select(
        *(
            converters[name]().alias(name) if name in converters else name
            for name in columns
        )
    )


def with_exists_flag(df: DataFrame, other_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether the row's ``external_id`` exists in ``other_df``."""
    ids = other_df.select("external_id").distinct().withColumn(flag_col, lit(True))
    return df.join(ids, "external_id", "left").fillna({flag_col: False})


def with_upsert_action(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Add ``action``: ``update`` if the ``external_id`` is in ``existing``, otherwise ``insert``."""
    action = when(col("was_stored"), "update").otherwise("insert")
    return with_exists_flag(incoming, existing, "was_stored").withColumn(
        "action", action
    )
