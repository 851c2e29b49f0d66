"""Extract records from raw rows, validate them and assign external ids.

A *record* is either a raw row or an object in one of its nested lists. Invalid records stay in
the result with ``problems`` set and a null ``external_id``, so a single pass over the raw data
feeds both the clean store and the dead-letter output.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    inline,
    lit,
    map_contains_key,
    map_filter,
    struct,
    transform,
    transform_values,
    when,
)

from plantlake.functions import metadata, payload
from plantlake.functions.text import or_empty, string_array_literal
from plantlake.operators.columns import field_value, with_parsed_fields
from plantlake.operators.latest import get_latest_per_key, row_sort_key
from plantlake.tables import RAW_KEY, RawTable

ORIGIN_PREFIX = "Raw: "
# Deduplication key: accepted records set the first column, rejected records the second.
RECORD_KEY = ("external_id", "rejected_at")
# Sentinel position for the top-level record, i.e. the raw row itself.
_TOP_LEVEL_POSITION = -1


class ListField(NamedTuple):
    """A field of the objects in one of a row's nested lists."""

    list_name: str
    field_name: str

    def strings(self) -> Column:
        """Extract the field from each entry of its list in ``lists``, with null for non-strings."""
        entries = col("lists")[self.list_name]
        return transform(entries, lambda entry: payload.string(entry[self.field_name]))


@dataclass(frozen=True, kw_only=True)
class MetadataRule:
    """Configuration for building metadata from a record's fields.

    The ``*_key`` settings name the lineage entries: the raw row's fully qualified key, its
    timestamp and its table. ``list_entries`` joins the values of a nested field with ``;``.
    """

    skip_names: tuple[str, ...] = ()
    skip_prefixes: tuple[str, ...] = ()
    readable_dates: bool = False
    origin_key: str | None = None
    source_time_key: str | None = None
    table_key: str | None = None
    constants: Mapping[str, str] = field(default_factory=dict)
    list_entries: Mapping[str, ListField] = field(default_factory=dict)

    @property
    def copy_settings(self) -> Hashable:
        """The settings that fully determine the result of ``copied``."""
        return self.skip_names, self.skip_prefixes, self.readable_dates

    def copied(self) -> Column:
        """Return the metadata entries copied from a record's ``fields``."""
        included_fields = metadata.drop_keys(
            col("fields"), self.skip_names, self.skip_prefixes
        )
        entries = metadata.fields_to_metadata(included_fields)
        return metadata.format_date_values(entries) if self.readable_dates else entries

    def added(self) -> Column:
        """Return the additional metadata entries, which override fields of the same name."""
        scalar_entries = {name: lit(value) for name, value in self.constants.items()}
        if self.origin_key:
            scalar_entries[self.origin_key] = concat(
                lit(ORIGIN_PREFIX), concat_ws(".", *RAW_KEY)
            )
        if self.source_time_key:
            scalar_entries[self.source_time_key] = col(
                "source_version.last_updated_time"
            ).cast("string")
        if self.table_key:
            scalar_entries[self.table_key] = col("raw_table")
        list_entries = {
            name: when(
                payload.is_object(field_value(list_field.list_name)),
                concat_ws(";", list_field.strings()),
            )
            for name, list_field in self.list_entries.items()
        }
        entries = metadata.of(scalar_entries | list_entries)
        return metadata.drop_null_values(entries) if list_entries else entries


@dataclass(frozen=True, kw_only=True)
class RecordType:
    """Location and required fields of one kind of record.

    The external id is ``id_prefix`` followed by the ``id_fields`` joined with ``:``, or by the row
    key if there are none. Those fields and ``other_mandatory`` must be strings, except that fields
    in ``any_kind`` need only be present. If ``list_name`` is set, each of its objects is a record.
    """

    kind: str
    id_prefix: str
    id_fields: tuple[str, ...] = ()
    other_mandatory: tuple[str, ...] = ()
    any_kind: tuple[str, ...] = ()
    list_name: str | None = None

    @property
    def mandatory(self) -> tuple[str, ...]:
        """The required fields, in validation order."""
        return *self.id_fields, *self.other_mandatory

    def lists_used(self) -> set[str]:
        """Return the names of the nested lists that must be parsed for this record type."""
        return {self.list_name} if self.list_name else set()

    def further_checks(self, fields: Column) -> dict[str, Column]:
        """Map each field with a custom validation rule to its rejection reason (null if valid)."""
        return {}

    def external_id(self, fields: Column) -> Column:
        """Build a record's external id from its fields, or null if it fails validation."""
        is_valid = lit(True)
        for name in self.mandatory:
            if name in self.any_kind:
                is_valid &= map_contains_key(fields, name)
            else:
                is_valid &= payload.is_string(fields[name])
        for reason in self.further_checks(fields).values():
            is_valid &= reason.isNull()
        parts = [
            (
                or_empty(payload.text(fields[name]))
                if name in self.any_kind
                else payload.string(fields[name])
            )
            for name in self.id_fields
        ]
        natural_key = concat_ws(":", *parts or ["row_key"])
        return when(is_valid, concat(lit(self.id_prefix), natural_key))


@dataclass(frozen=True, kw_only=True)
class RecordMapping(RecordType, ABC):
    """A record type and its mapping to the clean schema."""

    metadata: MetadataRule

    def lists_used(self) -> set[str]:
        metadata_lists = {
            list_field.list_name for list_field in self.metadata.list_entries.values()
        }
        return super().lists_used() | metadata_lists

    @abstractmethod
    def describe(self, fields: Column) -> dict[str, Column]:
        """Return the columns of the clean record, excluding its id and metadata."""


T = TypeVar("T", bound=RecordType)


def is_accepted() -> Column:
    """Return whether a record passed validation."""
    return col("external_id").isNotNull()


def read_records(
    raw_df: DataFrame,
    record_types: Sequence[RecordType],
    tables: Mapping[str, RawTable] | None = None,
) -> DataFrame:
    """Extract one row per record, with its ``kind``, ``fields`` and ``external_id``.

    Each payload is parsed once, regardless of the number of record types. If the input spans
    several raw tables, ``tables`` maps each kind to its table. ``record_path`` is empty for
    top-level records and ``<list>:<position>`` for nested ones. Only top-level records keep the
    parsed ``lists``, and only rejected records keep their row's ``payload``.
    """
    parsed_df = with_parsed_fields(raw_df).select(
        *RAW_KEY,
        row_sort_key().alias("source_version"),
        "payload",
        "fields",
        _parse_nested_lists(record_types),
    )
    if len(record_types) == 1 and record_types[0].list_name is None:
        record_cols = _build_record_columns(
            record_types[0], col("fields"), lit(_TOP_LEVEL_POSITION)
        )
    else:
        record_arrays = [
            _build_record_array(rt, tables[rt.kind] if tables else None)
            for rt in record_types
        ]
        record_cols = [
            inline(array_compact(flatten(array_compact(array(*record_arrays)))))
        ]

    list_name = _dispatch_by_kind(
        record_types, lambda rt: lit(rt.list_name), attrgetter("list_name")
    )
    path = or_empty(concat(list_name, lit(":"), col("position").cast("string")))
    return parsed_df.select(*RAW_KEY, "source_version", *record_cols).withColumns(
        {
            "record_path": path,
            "problems": when(~is_accepted(), _validation_errors(record_types)),
        }
    )


def map_records(
    raw_df: DataFrame,
    mappings: Sequence[RecordMapping],
    tables: Mapping[str, RawTable] | None = None,
) -> DataFrame:
    """Run ``read_records`` and replace the fields with the clean columns and ``metadata``."""

    def build_clean_struct(mapping: RecordMapping) -> Column:
        columns = mapping.describe(col("fields")) | {
            "metadata": mapping.metadata.added()
        }
        return struct(*(value.alias(name) for name, value in columns.items()))

    copied_metadata = _dispatch_by_kind(
        mappings,
        lambda mapping: mapping.metadata.copied(),
        attrgetter("metadata.copy_settings"),
    )
    return (
        read_records(raw_df, mappings, tables)
        .withColumn("_clean", _dispatch_by_kind(mappings, build_clean_struct))
        .select("*", "_clean.*")
        .withColumn("metadata", metadata.overlay(copied_metadata, col("metadata")))
        .drop("fields", "lists", "_clean")
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep one row per external id and per rejected record.

    The latest write wins, with ties broken by the highest list position. The added ``records``
    column holds each key's row count before deduplication.
    """
    source_location = struct(*RAW_KEY, "source_version", "record_path")
    keyed_df = records.withColumn("rejected_at", when(~is_accepted(), source_location))
    order_by = struct("source_version", "position")
    return get_latest_per_key(keyed_df, RECORD_KEY, order_by, records=count(lit(1)))


def record_count_aggregates(
    record_types: Sequence[RecordType], weight: Column
) -> dict[str, Column]:
    """Return aggregates that count raw rows, accepted records per kind, and rejected records."""
    accepted, kind = is_accepted(), col("kind")

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, weight)), lit(0))

    output_counts = {
        f"output_{rt.kind}_total": count_where(accepted & (kind == rt.kind))
        for rt in record_types
    }
    input_count = count_where(col("position") == _TOP_LEVEL_POSITION)
    return {
        "input_rows_total": input_count,
        **output_counts,
        "errors": count_where(~accepted),
    }


def dead_letters(records: DataFrame) -> DataFrame:
    """Return one row per rejected record and failing field, with the payload for replay."""
    # Select nested fields first: Spark 4.1 may prune the wrong column alongside a generator.
    version_cols = "source_version.write_id", "source_version.last_updated_time"
    rejected_df = records.filter(~is_accepted())
    projected_df = rejected_df.select(
        *RAW_KEY, *version_cols, "record_path", "payload", "problems"
    )
    return projected_df.select("*", inline("problems")).drop("problems")


def _dispatch_by_kind(
    record_types: Sequence[T],
    build_expr: Callable[[T], Column],
    settings: Callable[[T], Hashable] = attrgetter("kind"),
) -> Column:
    """Apply ``build_expr`` by record kind. Types with equal ``settings`` share a CASE branch."""
    groups: dict[Hashable, list[T]] = {}
    for rt in record_types:
        groups.setdefault(settings(rt), []).append(rt)
    default_group, *other_groups = groups.values()
    column = build_expr(default_group[0])
    for group in other_groups:
        in_group = col("kind").isin([rt.kind for rt in group])
        column = when(in_group, build_expr(group[0])).otherwise(column)
    return column


def _parse_nested_lists(record_types: Sequence[RecordType]) -> Column:
    """Parse the nested lists in use into a map from list name to the fields of its entries."""
    list_names = sorted(set().union(*(rt.lists_used() for rt in record_types)))
    if not list_names:
        return lit(None).alias("lists")
    raw_lists = map_filter("fields", lambda name, _: name.isin(list_names))
    return transform_values(raw_lists, lambda _, value: payload.results(value)).alias(
        "lists"
    )


def _build_record_columns(
    record_type: RecordType, fields: Column, position: Column
) -> list[Column]:
    # Avoid copying a row's large columns (payload, lists) to each of its hundreds of child records.
    external_id = record_type.external_id(fields)
    return [
        lit(record_type.kind).alias("kind"),
        position.alias("position"),
        fields.alias("fields"),
        external_id.alias("external_id"),
        when(external_id.isNull(), col("payload")).alias("payload"),
        (lit(None) if record_type.list_name else col("lists")).alias("lists"),
    ]


def _build_record_array(record_type: RecordType, table: RawTable | None) -> Column:
    """Build an array of a row's records of one type, with null for non-object list entries."""

    def build_child_record(fields: Column, position: Column) -> Column:
        return when(
            fields.isNotNull(),
            struct(*_build_record_columns(record_type, fields, position)),
        )

    if record_type.list_name:
        records = transform(col("lists")[record_type.list_name], build_child_record)
    else:
        records = array(
            struct(
                *_build_record_columns(
                    record_type, col("fields"), lit(_TOP_LEVEL_POSITION)
                )
            )
        )
    return when(table.holds_row(), records) if table else records


def _validation_errors(record_types: Sequence[RecordType]) -> Column:
    """Return the ``field_name`` and ``reason`` of every check that a record fails."""
    fields = col("fields")
    any_type_fields = _dispatch_by_kind(
        record_types,
        lambda rt: string_array_literal(rt.any_kind),
        attrgetter("any_kind"),
    )

    def build_error(name: Column, reason: Column) -> Column:
        return struct(name.alias("field_name"), reason.alias("reason"))

    def validate_field(name: Column) -> Column:
        reason = (
            when(fields.isNull(), "malformed")
            .when(~map_contains_key(fields, name), "absent")
            .when(
                payload.is_string(fields[name]) | array_contains(any_type_fields, name),
                None,
            )
            .when(fields[name].isNull(), "null")
        )
        return build_error(name, reason.otherwise("not_string"))

    checks = transform(
        _dispatch_by_kind(record_types, lambda rt: string_array_literal(rt.mandatory)),
        validate_field,
    )
    custom_checks = [
        build_error(lit(name), when(col("kind") == rt.kind, reason))
        for rt in record_types
        for name, reason in rt.further_checks(fields).items()
    ]
    if custom_checks:
        checks = concat(checks, array(*custom_checks))
    return F.filter(checks, lambda check: check["reason"].isNotNull())
