"""Transform raw rows into asset-linked events using declarative mappings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    sort_array,
    when,
)

from plantlake.functions import payload, times
from plantlake.functions.text import or_empty
from plantlake.operators.linking import link_multiple_assets, link_single_asset
from plantlake.operators.records import (
    RECORD_KEY,
    ListField,
    RecordMapping,
    map_records,
    deduplicate_records,
)

# Event columns that a load supplies in addition to the external id.
EVENT_VALUE_COLUMNS = (
    "description",
    "start_time",
    "end_time",
    "event_type",
    "event_subtype",
    "source_system",
    "metadata",
    "asset_ids",
    "data_set_id",
    "source_version",
)


class TimeFormat(Enum):
    """Timestamp format used by a source system."""

    EPOCH_NUMBER = auto()
    DIGIT_RUN = auto()
    OFFSET_DATE_TIME = auto()

    def read(self, value: Column) -> Column:
        """Parse a field value to epoch milliseconds, or null if it is not in this format."""
        if self is TimeFormat.EPOCH_NUMBER:
            return times.truncate_to_bigint(payload.number(value))
        if self is TimeFormat.DIGIT_RUN:
            return times.extract_epoch_digits(payload.string(value))
        return times.parse_offset_datetime(payload.string(value))


@dataclass(frozen=True, kw_only=True)
class EventMapping(RecordMapping):
    """Mapping from one record type to an event.

    Multiple ``description_fields`` are joined with `` - ``, treating missing ones as empty. With
    ``strict_times``, an unparseable timestamp string rejects the record. Assets named in
    ``reference_fields`` are linked in that order. If ``nested_references`` is also set, the asset
    references are deduplicated and the ids are sorted.
    """

    event_type: str
    source_system: str
    event_subtype: str | None = None
    subtype_field: str | None = None
    description_fields: tuple[str, ...]
    start_field: str | None = None
    end_field: str | None = None
    time_format: TimeFormat = TimeFormat.EPOCH_NUMBER
    strict_times: bool = False
    reference_fields: tuple[str, ...] = ()
    nested_references: tuple[ListField, ...] = ()

    def lists_used(self) -> set[str]:
        return super().lists_used() | {
            field.list_name for field in self.nested_references
        }

    def further_checks(self, fields: Column) -> dict[str, Column]:
        time_fields = (
            filter(None, (self.start_field, self.end_field))
            if self.strict_times
            else ()
        )
        return {
            name: when(
                payload.is_string(fields[name]) & self._time(fields, name).isNull(),
                "bad_time",
            )
            for name in time_fields
        }

    def describe(self, fields: Column) -> dict[str, Column]:
        """Return a record's event columns, with the asset names to link in ``asset_refs``."""
        parts = [payload.string(fields[name]) for name in self.description_fields]
        description = (
            parts[0] if len(parts) == 1 else concat_ws(" - ", *map(or_empty, parts))
        )
        subtype = lit(self.event_subtype).cast("string")
        if self.subtype_field:
            subtype = coalesce(payload.string(fields[self.subtype_field]), subtype)
        return {
            "description": description,
            "start_time": self._time(fields, self.start_field),
            "end_time": self._time(fields, self.end_field),
            "event_type": lit(self.event_type),
            "event_subtype": subtype,
            "source_system": lit(self.source_system),
            "asset_refs": self._references(fields),
        }

    def _time(self, fields: Column, name: str | None) -> Column:
        return self.time_format.read(fields[name]) if name else lit(None).cast("bigint")

    def _references(self, fields: Column) -> Column:
        direct_refs = [payload.string(fields[name]) for name in self.reference_fields]
        asset_names = array(*direct_refs).cast("array<string>")
        if not self.nested_references:
            return asset_names
        nested_refs = [
            coalesce(field.strings(), array()) for field in self.nested_references
        ]
        return array_distinct(concat(asset_names, *nested_refs))


def build_events(
    raw_df: DataFrame,
    mappings: Sequence[EventMapping],
    lookup_df: DataFrame | None = None,
    data_set_id: int | None = None,
) -> DataFrame:
    """Return one event per external id in the raw rows, along with the rejected records.

    ``lookup_df`` is the output of ``build_name_lookup``. If omitted, no assets are linked.
    """
    events = deduplicate_records(map_records(raw_df, mappings))
    events = events.withColumn("data_set_id", lit(data_set_id).cast("bigint"))
    if lookup_df is None:
        return events.withColumn("asset_ids", array().cast("array<bigint>")).drop(
            "asset_refs"
        )

    kinds_with_nested_refs = [
        mapping.kind for mapping in mappings if mapping.nested_references
    ]
    if kinds_with_nested_refs or any(
        len(mapping.reference_fields) > 1 for mapping in mappings
    ):
        ids = col("asset_ids")
        ordered_ids = when(
            col("kind").isin(kinds_with_nested_refs), sort_array(ids)
        ).otherwise(ids)
        return link_multiple_assets(
            events, lookup_df, RECORD_KEY, "asset_refs"
        ).withColumn("asset_ids", ordered_ids)
    return (
        link_single_asset(events, lookup_df, get("asset_refs", 0))
        .withColumn("asset_ids", array_compact(array("asset_id")))
        .drop("asset_refs", "asset_id")
    )
