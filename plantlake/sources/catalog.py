"""Data set ID and watermark lookups that jobs run at startup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plantlake.lake import Lake
from plantlake.tables import DATA_SETS, STATE_MARKS, TableSpec

# Default watermark for a job that has never run.
INITIAL_WATERMARK = 1


class DataSetError(LookupError):
    """Raised when a configured data set is missing or ambiguous."""


def _find_data_set_ids(lake: Lake, external_id: str) -> list[int]:
    """Return a list containing the data set's ID, or an empty list if it does not exist."""
    matches = lake.read(DATA_SETS).filter(col("external_id") == external_id).head(2)
    if len(matches) > 1:
        raise DataSetError(f"Several data sets are called {external_id}.")
    return [row.data_set_id for row in matches]


def resolve_data_set(lake: Lake, external_id: str | None) -> int | None:
    """Return the ID of a job's target data set, or None if none is configured."""
    if external_id is None:
        return None
    ids = _find_data_set_ids(lake, external_id)
    if not ids:
        raise DataSetError(f"The data set {external_id} does not exist.")
    return ids[0]


def read_data_set(lake: Lake, spec: TableSpec, external_id: str) -> DataFrame:
    """Read a data set's records from a clean store, pushing the filter down to the scan."""
    return lake.read(spec).filter(
        col("data_set_id").isin(_find_data_set_ids(lake, external_id))
    )


def read_watermark(lake: Lake, state_key: str) -> int:
    """Return the timestamp up to which an incremental job has processed its source."""
    return find_watermark(lake.read(STATE_MARKS), state_key)


def find_watermark(watermarks: DataFrame, state_key: str) -> int:
    """Return the watermark for ``state_key``, or ``INITIAL_WATERMARK`` if none is stored."""
    matches = (
        watermarks.filter(col("state_key") == state_key)
        .select("high_mark")
        .dropna()
        .head(1)
    )
    return matches[0].high_mark if matches else INITIAL_WATERMARK
