import json

from pyspark.sql.functions import col, parse_json

from plantlake.llm.json_schema import find_violations
from plantlake.llm.tool_calls import link_tool_calls
from tests.llm.corpus import table, add_conflicting_columns

# All conversations and tools in this module are synthetic.
MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "unit": {"enum": ["c", "f", 1]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {"required": ["at"], "additionalProperties": {"type": "number"}},
        },
    },
}
TOOLS = [
    ("weather", json.dumps(WEATHER_TOOL_SCHEMA)),
    ("free", None),
    ("free", None),
    (None, "{}"),
]


def make_user_message(turn, text, conv_id=1):
    return conv_id, turn, "user", text, None, None


def calls(turn, *tool_calls, conv_id=1):
    return conv_id, turn, "assistant", None, list(tool_calls), None


def answers(turn, call_id, conv_id=1):
    return conv_id, turn, "tool", f"at {turn}", None, call_id


def make_dependent_call(call_id, *dependency_ids):
    return (
        call_id,
        "free",
        json.dumps({"from": ["${" + dep_id + "}" for dep_id in dependency_ids]}),
    )


def linked(spark, messages):
    messages_df = add_conflicting_columns(
        table(spark, messages, MESSAGES_SCHEMA), "kind", "place", "json", "calls"
    )
    linked_df = link_tool_calls(
        messages_df, table(spark, TOOLS, "name string, parameters string")
    )
    return linked_df.orderBy("conv_id", "position").collect()


def test_schema_violations_include_keyword_and_path(spark):
    cases = {
        '{"city": "Oslo", "days": 2.0, "unit": 1, "stops": [{"at": 1.5}]}': [],
        '{"city": "Oslo", "days": null}': [],
        '{"days": 0, "more": 1}': [
            "additionalProperties:$.more",
            "minimum:$.days",
            "required:$.city",
        ],
        '{"city": 5, "days": "5", "unit": "1"}': [
            "enum:$.unit",
            "type:$.city",
            "type:$.days",
        ],
        '{"city": "O", "days": 9.5}': [
            "maximum:$.days",
            "minLength:$.city",
            "type:$.days",
        ],
        '{"city": null, "stops": {}}': ["type:$.city", "type:$.stops"],
        '{"city": "Oslo", "stops": [{}, {"at": true}, 3]}': [
            "maxItems:$.stops",
            "required:$.stops[0].at",
            "type:$.stops[1].at",
        ],
        "[]": ["type:$"],
    }
    cases_df = table(
        spark,
        [(text, json.dumps(WEATHER_TOOL_SCHEMA)) for text in cases],
        "text string, schema string",
    )
    violations_df = cases_df.select(
        "text", find_violations(parse_json("text"), col("schema"))
    )
    assert dict(violations_df.collect()) == cases


def test_calls_are_in_dependency_order_and_followed_by_their_results(spark):
    tool_calls = (
        make_dependent_call("d", "b", "c"),
        make_dependent_call("c", "a"),
        make_dependent_call("b", "a"),
        make_dependent_call("a"),
    )
    results = [answers(2 + index, call_id) for index, call_id in enumerate("cdab")]
    rows = linked(
        spark,
        [
            make_user_message(0, "go"),
            calls(1, *tool_calls),
            *results,
            calls(7, make_dependent_call("e", "d")),
            answers(8, "e"),
        ]
        + [calls(0, make_dependent_call("a"), conv_id=2), answers(1, "a", conv_id=2)],
    )
    first_conv_rows = [row for row in rows if row.conv_id == 1]
    assert "".join(row.call_id or "-" for row in first_conv_rows) == "--aaccbbdd-ee"
    assert [row.kind for row in first_conv_rows[2:10]] == ["call", "result"] * 4
    assert [row.position for row in rows] == [*range(13), *range(3)]
    assert not any(row.problems for row in rows)


def test_equivalent_calls_serialize_to_same_canonical_json(spark):
    json_variants = (
        '{"b": [1.50, {"y": 1, "x": "\\u00e9"}], "a": null}',
        '{"a":null,"b":[1.5,{"x":"é","y":1}]}',
    )
    messages = [
        calls(0, ("k", "free", text), conv_id=n) for n, text in enumerate(json_variants)
    ]
    rows = linked(spark, [*messages, make_user_message(1, 'a "b"\n'), answers(2, "k")])
    expected_call = (
        '{"arguments":'
        + json_variants[1]
        + ',"id":"k","name":"free","role":"assistant","type":"call"}'
    )
    assert [row.json for row in rows] == [
        *['{"role":"assistant","type":"message"}', expected_call] * 2,
        '{"content":"at 2","id":"k","name":"free","role":"tool","type":"result"}',
        '{"content":"a \\"b\\"\\n","role":"user","type":"message"}',
    ]


def test_reports_all_problems_without_dropping_rows(spark):
    problems_by_call = {
        ("bad", "weather", "{}"): ["required:$.city"],
        ("cut", "free", '{"a": '): ["malformed_arguments"],
        ("tail", "free", "{} {}"): ["malformed_arguments"],
        ("list", "free", "[]"): ["malformed_arguments"],
        ("none", None, None): ["unknown_tool", "malformed_arguments"],
        make_dependent_call("lost", "nobody"): ["unresolved_reference"],
        make_dependent_call("early", "late"): ["unresolved_reference"],
        make_dependent_call("x", "y"): ["circular_reference"],
        make_dependent_call("y", "x"): ["circular_reference"],
    }
    messages = [
        calls(1, *problems_by_call),
        *(answers(2, call[0]) for call in problems_by_call),
        answers(0, "late"),
    ]
    messages += [
        calls(
            3,
            make_dependent_call("late"),
            make_dependent_call("bad"),
            make_dependent_call(None),
            make_dependent_call("open"),
        )
    ]
    messages += [answers(4, "bad"), answers(5, "nobody"), answers(6, None)]
    actual = {(row.turn, row.call_id): row.problems for row in linked(spark, messages)}
    assert {key: problems for key, problems in actual.items() if problems} == {
        **{(1, call[0]): problems for call, problems in problems_by_call.items()},
        (0, "late"): ["result_before_call"],
        (3, "bad"): ["duplicate_id"],
        (3, None): ["missing_id"],
        (3, "open"): ["no_result"],
        (4, "bad"): ["duplicate_result"],
        (5, "nobody"): ["orphan_result"],
        (6, None): ["orphan_result"],
    }


def test_handles_edge_case_rows_and_long_conversations(spark):
    long_conversation = [
        make_user_message(turn, str(turn), conv_id=2) for turn in range(3000)
    ]
    edge_cases = [
        make_user_message(None, "last"),
        make_user_message(1, "x" * 10**6),
        make_user_message(0, "tie"),
        make_user_message(0, "tie"),
        make_user_message(0, ""),
    ]
    null_id_messages = [
        (None,) * 6,
        calls(0, make_dependent_call("a"), conv_id=None),
        answers(1, "a", conv_id=None),
    ]
    rows = linked(spark, long_conversation + edge_cases + null_id_messages)
    assert [row[:3] for row in rows] == [
        *[(None, 0, 0), (None, 1, 0), (None, 2, 1), (None, 3, None)],
        *[(1, 0, 0), (1, 1, 0), (1, 2, 1), (1, 3, None)],
        *((2, turn, turn) for turn in range(3000)),
    ]
    assert not any(row.problems for row in rows)
    assert linked(spark, []) == []
