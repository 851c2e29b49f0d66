"""Quarantine writers for rejected input. Reporting the same input again adds no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from plantlake.lake import Lake
from plantlake.operators.records import dead_letters
from plantlake.sinks.stores import append_new
from plantlake.sources.responses import is_rejection
from plantlake.tables import DEAD_LETTERS, LOOKUP_CONFLICTS, QUARANTINED_RESPONSES


class DuplicateKeyError(ValueError):
    """Raised when a lookup that requires unique keys contains duplicates."""


def quarantine_records(lake: Lake, records: DataFrame) -> int:
    """Append rejected raw records to the dead-letter table."""
    return append_new(lake.table(DEAD_LETTERS), dead_letters(records))


def quarantine_responses(lake: Lake, validated_df: DataFrame) -> int:
    """Append rejected responses, including their bodies, to the quarantine table."""
    return append_new(
        lake.table(QUARANTINED_RESPONSES), validated_df.filter(is_rejection())
    )


def report_duplicate_keys(
    lake: Lake,
    lookup_name: str,
    lookup: DataFrame,
    key_column: str,
    count_column: str,
    strict: bool = False,
) -> None:
    """Record duplicate lookup keys in the conflicts table; if ``strict``, raise if any exist."""
    duplicates = lookup.filter(col(count_column) > 1).select(
        lit(lookup_name).alias("lookup_name"),
        col(key_column).alias("lookup_key"),
        col(count_column).alias("holders"),
    )
    append_new(lake.table(LOOKUP_CONFLICTS), duplicates)
    if strict and (example := duplicates.orderBy("lookup_key").first()):
        raise DuplicateKeyError(
            f"Keys of {lookup_name} repeat, such as {example.lookup_key!r}."
        )
