"""Parse schemaless JSON into columns, preserving each value's JSON type and exact text.

Mappings must distinguish ``5`` from ``"5"`` and copy ``1.50`` verbatim. Spark's ``from_json`` loses
the type, ``VARIANT`` reorders keys, and both reformat numbers. To avoid this, a regex marks the
scalars before ``from_json`` parses the text. A *value* in this module is a type-tagged string:

=========  ===================================================
string     ``|`` followed by its content
number     the original number literal, followed by ``|``
boolean    ``true`` or ``false``
container  compact JSON, with nested scalars still marked
null       SQL null
=========  ===================================================

*Fields* are the members of an object, represented as a map from key to value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    get_json_object,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

_SCALAR_MARKER = "|"
_STRING_CONTENT_PATTERN = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_NUMBER_PATTERN = r"(?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
# Each match skips punctuation and object keys up to the next scalar.
_NEXT_SCALAR_PATTERN = rf'\G((?:[^"\d-]+|(?<!:)"{_STRING_CONTENT_PATTERN}"\s*:)*+)(?:"({_STRING_CONTENT_PATTERN})"|({_NUMBER_PATTERN})(?!\s*:))'
_NEXT_MARKED_PATTERN = rf'\G((?:[^"]+|(?<!:)"{_STRING_CONTENT_PATTERN}":)*+)(?:(")\|({_STRING_CONTENT_PATTERN}")|"([^"|]+)\|")'
_ESCAPE_OR_LITERAL_PATTERN = r"\\uD[89AB]..\\uD[C-F]..|\\.|[^\\]+"
_FIELDS_TYPE = "map<string, string>"
_END_SENTINEL = "_end_of_text"
_SENTINEL_OBJECT = f'{{"{_END_SENTINEL}":"{_END_SENTINEL}"}}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _parse_json_strict(json_text: Column, data_type: str, sentinel: str) -> Column:
    # from_json ignores trailing content, so parse the input as the first of two array elements.
    # The second is a sentinel containing an unmarked string, which the input cannot forge.
    marked = regexp_replace(
        json_text, _NEXT_SCALAR_PATTERN, f'$1"$3{_SCALAR_MARKER}$2"'
    )
    wrapped = concat(lit("["), marked, lit(f",{sentinel}]"))
    return from_json(wrapped, f"array<{data_type}>", _STRICT_JSON_OPTIONS)


def _deduplicate_keys(fields: Column) -> Column:
    keys = map_keys(fields)
    key_count = size(fields)
    last_entry_per_key = F.filter(
        map_entries(fields),
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, key_count), entry["key"]
        ),
    )
    return when(size(array_distinct(keys)) == key_count, fields).otherwise(
        map_from_entries(last_entry_per_key)
    )


def is_valid_json(json_text: Column) -> Column:
    """Return whether the input is exactly one JSON value of any type."""
    trailing_elements = F.slice(
        _parse_json_strict(json_text, "string", f'"{_END_SENTINEL}"'), 2, 2
    )
    return trailing_elements.eqNullSafe(lit([_END_SENTINEL]))


def parse_fields(json_text: Column) -> Column:
    """Parse JSON into a map of fields; return null unless it is a well-formed object."""

    def extract_fields(pair: Column) -> Column:
        is_well_formed = (size(pair) == 2) & (
            get(pair, 1)[_END_SENTINEL] == _END_SENTINEL
        )
        return when(is_well_formed, _deduplicate_keys(pair[0]))

    return evaluate_once(
        _parse_json_strict(json_text, _FIELDS_TYPE, _SENTINEL_OBJECT), extract_fields
    )


def parse_strings(json_text: Column, field_names: Sequence[str]) -> Column:
    """Extract the named string fields as an array, with null for missing or non-string fields.

    Several times faster than ``parse_fields`` because other fields are skipped and strings need no
    markers. Falls back to ``parse_fields`` if the fast path fails, so both accept the same inputs.
    """
    fields_schema = StructType(
        [
            StructField(name, VariantType())
            for name in dict.fromkeys([*field_names, _END_SENTINEL])
        ]
    )
    schema = (
        StructType()
        .add(_END_SENTINEL, ArrayType(fields_schema))
        .add("_corrupt", "string")
    )
    wrapped = concat(
        lit(f'{{"{_END_SENTINEL}":['), json_text, lit(f",{_SENTINEL_OBJECT}]}}")
    )

    def variant_to_string(value: Column) -> Column:
        return when(schema_of_variant(value) == "STRING", value.cast("string"))

    def extract_from_variants(parsed: Column) -> Column:
        pair = parsed[_END_SENTINEL]
        is_well_formed = (
            parsed["_corrupt"].isNull()
            & (size(pair) == 2)
            & get(pair, 1)[_END_SENTINEL].isNotNull()
        )
        return when(
            is_well_formed,
            array(*(variant_to_string(pair[0][name]) for name in field_names)),
        )

    def extract_from_fields(fields: Column) -> Column:
        return when(
            fields.isNotNull(), array(*(string(fields[name]) for name in field_names))
        )

    fast_path = when(
        ~json_text.contains(_END_SENTINEL),
        evaluate_once(
            from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_from_variants
        ),
    )
    return coalesce(
        fast_path, evaluate_once(parse_fields(json_text), extract_from_fields)
    )


def is_string(value: Column) -> Column:
    """Return whether the value is a string, or null for null input."""
    return value.startswith(_SCALAR_MARKER)


def is_object(value: Column) -> Column:
    """Return whether the value is an object, or null for null input."""
    return value.startswith("{")


def is_container(value: Column) -> Column:
    """Return whether the value is an object or array, or null for null input."""
    return is_object(value) | value.startswith("[")


def kind(value: Column) -> Column:
    """Return the type: ``null``, ``string``, ``number``, ``object``, ``array`` or ``boolean``."""
    return (
        when(value.isNull(), "null")
        .when(is_string(value), "string")
        .when(value.endswith(_SCALAR_MARKER), "number")
        .when(is_object(value), "object")
        .when(value.startswith("["), "array")
        .otherwise("boolean")
    )


def string(value: Column) -> Column:
    """Return the content of a JSON string, or null for other types."""
    return when(is_string(value), substr(value, lit(2)))


def number(value: Column) -> Column:
    """Return the original text of a JSON number, or null for other types."""
    return when(
        ~is_string(value) & value.endswith(_SCALAR_MARKER),
        substring_index(value, _SCALAR_MARKER, 1),
    )


def members(value: Column) -> Column:
    """Return the fields of a JSON object, or null for other types."""
    return when(
        is_object(value),
        evaluate_once(from_json(value, _FIELDS_TYPE), _deduplicate_keys),
    )


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for other types."""
    return when(value.startswith("["), from_json(value, "array<string>"))


def get_value_at_path(fields: Column, path: Sequence[str]) -> Column:
    """Return the value at a nested key path, or null if the path does not exist."""
    for key in path[:-1]:
        fields = members(fields[key])
    return fields[path[-1]]


def results(value: Column) -> Column:
    """Return the fields of each entry in ``{"results": [...]}``, with null for non-objects."""
    parsed_results = from_json(
        value, f"results array<{_FIELDS_TYPE}>, _corrupt string", _STRICT_JSON_OPTIONS
    )

    def extract_entries(parsed: Column) -> Column:
        per_entry_fallback = transform(
            from_json(value, "results array<string>")["results"],
            lambda entry: when(is_object(entry), from_json(entry, _FIELDS_TYPE)),
        )
        return when(parsed["_corrupt"].isNull(), parsed["results"]).otherwise(
            per_entry_fallback
        )

    return when(
        is_object(value),
        transform(evaluate_once(parsed_results, extract_entries), _deduplicate_keys),
    )


def scalar_text(value: Column) -> Column:
    """Return a string's content or a number or boolean literal, or null for other types."""
    return string(value).when(
        ~is_container(value), substring_index(value, _SCALAR_MARKER, 1)
    )


def compact_json(container: Column) -> Column:
    """Serialise an object or array as compact JSON in its original order, with minimal escaping."""
    unmarked = regexp_replace(container, _NEXT_MARKED_PATTERN, "$1$2$3$4")

    def decode_surrogate_pair(segment: Column) -> Column:
        character = get_json_object(concat(lit('"'), segment, lit('"')), "$")
        return when(segment.startswith("\\uD"), character).otherwise(segment)

    # from_json escapes characters outside the Basic Multilingual Plane as surrogate pairs.
    segments = regexp_extract_all(unmarked, lit(_ESCAPE_OR_LITERAL_PATTERN), 0)
    unescaped = array_join(transform(segments, decode_surrogate_pair), "")
    return when(container.contains("\\uD"), unescaped).otherwise(unmarked)


def text(value: Column) -> Column:
    """Convert any value to text, returning null only for null input."""
    return scalar_text(value).otherwise(compact_json(value))


def build_json_object(fields: Column, extra_struct: Column) -> Column:
    """Serialise ``fields``, followed by the fields of ``extra_struct``, as one JSON object."""

    def quote_string(content: Column) -> Column:
        return regexp_replace(to_json(array(content)), r"\A\[|\]\z", "")

    def format_member(entry: Column) -> Column:
        value = entry["value"]
        value_json = when(is_string(value), quote_string(string(value))).otherwise(
            text(value)
        )
        return concat(
            quote_string(entry["key"]), lit(":"), coalesce(value_json, lit("null"))
        )

    extra_json = substr(to_json(extra_struct), lit(2))
    return concat(
        lit("{"),
        concat_ws(",", transform(map_entries(fields), format_member), extra_json),
    )
