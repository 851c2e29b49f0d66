"""Readers for the raw store, a log of schemaless writes addressed by database, table and key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from plantlake.lake import Lake
from plantlake.operators.columns import with_parsed_fields, with_string_fields
from plantlake.operators.latest import get_current_rows
from plantlake.tables import RAW_ROWS, RawTable


def read_writes(lake: Lake, *sources: RawTable) -> DataFrame:
    """Read all writes to the given raw tables, including duplicates and older versions."""
    return lake.read(RAW_ROWS).filter(_source_filter(sources))


def read_current(
    lake: Lake, *sources: RawTable, newer_than: int | None = None
) -> DataFrame:
    """Read the current row per key, optionally only those updated after a watermark.

    The time filter is pushed down to the scan. It also retains older rows that overwrote a row
    newer than the watermark, so that the overwritten row is not returned as current.
    """
    writes = read_writes(lake, *sources)
    if newer_than is None:
        return get_current_rows(writes)
    is_new = col("last_updated_time") > newer_than
    return get_current_rows(
        writes.filter(is_new | (col("key_time") > newer_than))
    ).filter(is_new)


def read_parsed_fields(lake: Lake, source: RawTable) -> DataFrame:
    """Read the current rows and parse each full payload into ``fields``."""
    return with_parsed_fields(read_current(lake, source))


def read_string_fields(lake: Lake, source: RawTable, **fields: str) -> DataFrame:
    """Read the current rows and extract string fields into columns, given as ``column=field``."""
    return with_string_fields(read_current(lake, source), **fields)


def _source_filter(sources: Sequence[RawTable]) -> Column:
    return reduce(or_, (source.holds_row() for source in sources))
