"""JSON Schema validation as Spark SQL expressions over variant columns.

Supports ``type``, ``enum``, ``const``, ``minimum``, ``maximum``, ``minLength``, ``maxLength``,
``minItems``, ``maxItems``, ``required``, ``properties``, ``additionalProperties`` and ``items``, at
any depth. Other keywords are ignored, as the specification prescribes for unknown keywords.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_size,
    char_length,
    coalesce,
    concat,
    flatten,
    format_string,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    when,
)

from plantlake.functions.payload import evaluate_once

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_NODES_TYPE = (
    f"array<struct<path: string, value: variant, kind: string, rules: {_OBJECT}>>"
)


def find_violations(value: Column, schema: Column) -> Column:
    """Validate a variant against a JSON Schema string; return sorted ``keyword:path`` violations.

    Traversal is breadth-first. The number of opening braces in the schema bounds its depth.
    """

    def validate_level(state: Column, _: Column) -> Column:
        violations = concat(
            state["found"], flatten(transform(state["nodes"], _validate_node))
        )
        children = flatten(transform(state["nodes"], _get_child_nodes))
        return when(
            size(state["nodes"]) > 0, _build_state(children, violations)
        ).otherwise(state)

    root = array(_build_node(lit("$"), value, try_parse_json(schema)))
    levels = sequence(lit(0), regexp_count(schema, lit(r"\{")))
    return aggregate(
        levels,
        _build_state(root, array()),
        validate_level,
        lambda state: sort_array(state["found"]),
    )


def _build_state(nodes: Column, violations: Column) -> Column:
    return struct(
        nodes.cast(_NODES_TYPE).alias("nodes"),
        violations.cast("array<string>").alias("found"),
    )


def _build_node(path: Column, value: Column, schema: Column) -> Column:
    def infer_json_type(first_char: Column) -> Column:
        return (
            when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char == '"', "string")
            .when(first_char.isin("t", "f"), "boolean")
            .when(first_char != "n", "number")
            .otherwise("null")
        )

    return struct(
        path.alias("path"),
        value.alias("value"),
        evaluate_once(substring(to_json(value), 1, 1), infer_json_type).alias("kind"),
        schema.try_cast(_OBJECT).alias("rules"),
    )


def _coalesce_array(items: Column) -> Column:
    return coalesce(items, array())


def _validate_node(node: Column) -> Column:
    path, value, json_type, rules = (
        node[field] for field in ("path", "value", "kind", "rules")
    )
    number = when(json_type == "number", value.try_cast("double"))
    length = when(json_type == "string", char_length(value.try_cast("string")))
    num_items = array_size(value.try_cast(_ARRAY))
    keys = map_keys(value.try_cast(_OBJECT))

    def get_limit(keyword: str) -> Column:
        return rules[keyword].try_cast("double")

    allowed_types = coalesce(
        rules["type"].try_cast("array<string>"), array(rules["type"].try_cast("string"))
    )
    is_integer = (number == rint(number)).eqNullSafe(True) & array_contains(
        allowed_types, "integer"
    )
    choices = transform(rules["enum"].try_cast(_ARRAY), lambda choice: to_json(choice))
    checks = {
        "type": ~array_contains(allowed_types, json_type) & ~is_integer,
        "enum": ~array_contains(choices, to_json(value)),
        "const": to_json(rules["const"]) != to_json(value),
        "minimum": number < get_limit("minimum"),
        "maximum": number > get_limit("maximum"),
        "minLength": length < get_limit("minLength"),
        "maxLength": length > get_limit("maxLength"),
        "minItems": num_items < get_limit("minItems"),
        "maxItems": num_items > get_limit("maxItems"),
    }
    declared_keys = _coalesce_array(map_keys(rules["properties"].try_cast(_OBJECT)))
    forbids_additional = to_json(rules["additionalProperties"]) == "false"
    invalid_keys = {
        "required": array_except(rules["required"].try_cast("array<string>"), keys),
        "additionalProperties": when(
            forbids_additional, array_except(keys, declared_keys)
        ),
    }

    def format_key_violations(keyword: str, key_names: Column) -> Column:
        prefix = concat(lit(f"{keyword}:"), path, lit("."))
        return transform(_coalesce_array(key_names), lambda name: concat(prefix, name))

    value_violations = [
        when(failed, concat(lit(f"{keyword}:"), path))
        for keyword, failed in checks.items()
    ]
    violations = concat(
        array(*value_violations),
        *(format_key_violations(*entry) for entry in invalid_keys.items()),
    )
    return array_compact(violations)


def _get_child_nodes(node: Column) -> Column:
    """Return a node for each object property or array element that has a subschema."""
    path = node["path"]
    value = node["value"]
    rules = node["rules"]

    def build_property_nodes(properties: Column) -> Column:
        return transform(
            map_entries(value.try_cast(_OBJECT)),
            lambda entry: _build_node(
                concat(path, lit("."), entry["key"]),
                entry["value"],
                coalesce(properties[entry["key"]], rules["additionalProperties"]),
            ),
        )

    item_nodes = transform(
        value.try_cast(_ARRAY),
        lambda item, index: _build_node(
            format_string("%s[%d]", path, index), item, rules["items"]
        ),
    )
    children = coalesce(
        evaluate_once(rules["properties"].try_cast(_OBJECT), build_property_nodes),
        item_nodes,
        array(),
    )
    return F.filter(children, lambda child: child["rules"].isNotNull())
