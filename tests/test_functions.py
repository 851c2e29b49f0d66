"""Tests for column functions. The malformed JSON and XML inputs are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, map_values, struct, transform, transform_values

from plantlake.functions import payload, text
from plantlake.staging import create_literal_df
from tests.awkward import serialize_json
from tests.expected.common import (
    JsonNumber,
    as_text,
    get_json_type,
    parse_json,
    parse_object,
    string,
)


@pytest.fixture(scope="module")
def evaluate(spark):
    def apply_and_collect(column_fn, texts):
        df = create_literal_df(spark, [(value,) for value in texts], "text string")
        return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]

    return apply_and_collect


STRINGS = st.text('ab1|"\\:,{}[] \n\t/uD-å🔧', max_size=6)
NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,22})(\.[0-9]{1,4})?([eE][+-]?[0-9]{1,3})?", fullmatch=True
)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS.map(JsonNumber) | STRINGS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(STRINGS, children, max_size=3),
    max_leaves=6,
)


@st.composite
def documents(draw):
    """Generate a JSON object string, replacing, adding or removing one character half the time."""
    fields = draw(st.dictionaries(st.just("a") | STRINGS, JSON_VALUES, max_size=3))
    document = serialize_json(fields, draw(st.sampled_from(["", " \n"]))).replace(
        "\\ud83d\\udd27", "🔧"
    )
    if draw(st.booleans()):
        return document
    start = draw(st.integers(0, len(document)))
    replacement = draw(st.sampled_from(["", *"\"'\\:,{}[]1-.e x"]))
    return document[:start] + replacement + document[start + draw(st.integers(0, 1)) :]


def is_parseable(document):
    try:
        parse_json(document)
    except ValueError:
        return False
    return True


@settings(max_examples=30, deadline=None, derandomize=True, database=None)
@given(st.lists(documents(), min_size=25, max_size=25))
def test_json_parsing_matches_standard_library(evaluate, texts):
    def parse_and_validate(document):
        fields = transform_values(
            payload.parse_fields(document),
            lambda _, v: array(payload.kind(v), payload.text(v)),
        )
        string_field = payload.parse_strings(document, ["a"])[0]
        return struct(fields, string_field, payload.is_valid_json(document))

    for document, actual in zip(
        texts, evaluate(parse_and_validate, texts), strict=True
    ):
        fields = parse_object(document)
        expected_fields = fields and {
            name: [get_json_type(v), as_text(v)] for name, v in fields.items()
        }
        assert tuple(actual) == (
            expected_fields,
            string(fields, "a"),
            is_parseable(document),
        ), document


def test_both_json_parsers_accept_the_same_inputs(evaluate):
    cases = {
        '{"a":"x"},{"a":"y"}]': None,
        '{"a":"x"},null]}': None,
        '{"a":"x"},{"_end_of_text":"_end_of_text"}]}': None,
        '{"a":"x","b":{"k":1,"k":2}}': "x",
        '{"a":"x","_end_of_text":1}': "x",
    }

    def apply_both_parsers(document):
        slow_path_value = payload.string(payload.parse_fields(document)["a"])
        return struct(
            slow_path_value,
            payload.parse_strings(document, ["a", "b"])[0],
            payload.is_valid_json(document),
        )

    assert evaluate(apply_both_parsers, cases) == [
        (value, value, value is not None) for value in cases.values()
    ]


def test_long_payloads_are_not_truncated(evaluate):
    content = 'quote " slash \\ 12.5, ' * 50_000
    document = serialize_json({"nested": [content], "last": JsonNumber("1.0")}, "")
    (actual,) = evaluate(
        lambda col: transform(map_values(payload.parse_fields(col)), payload.text),
        [document],
    )
    assert actual == [serialize_json([content], ""), "1.0"]


def extract_entry_ids(document):
    entries = payload.results(payload.parse_fields(document)["list"])
    return transform(entries, lambda entry: payload.text(entry["id"]))
