"""Watermark updates for incremental jobs."""

from __future__ import annotations

from plantlake.lake import Lake
from plantlake.sources.catalog import find_watermark
from plantlake.staging import create_literal_df
from plantlake.tables import STATE_MARKS, RawTable


def advance_watermark(
    lake: Lake, state_key: str, source: RawTable, watermark: int | None
) -> None:
    """Store ``watermark`` only if it is newer. Call after all rows up to it have been written."""
    state_table = lake.table(STATE_MARKS)

    def write() -> None:
        if watermark is not None and watermark > find_watermark(
            state_table.read(), state_key
        ):
            state_table.merge(
                create_literal_df(
                    lake.spark, [(state_key, *source, watermark)], STATE_MARKS.columns
                )
            )

    state_table.retrying(write)
