"""Link tool calls to their results, validate them, and serialize conversations as canonical JSONL.

Only DataFrame operations are used. A conversation is never collected into one row or task: calls
and results are hash joined on the call id, and positions are running counts over slices. These
steps use only identifiers, so text and arguments are shuffled just once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_repeat,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
    zip_with,
)

from plantlake.functions.payload import is_valid_json, evaluate_once
from plantlake.llm.json_schema import find_violations
from plantlake.operators.joins import lookup_join
from plantlake.operators.sequences import with_running_totals
from plantlake.staging import stage

# Arguments reference the result of another call as ${call_id}.
_REFERENCE_PATTERN = r"\$\{([^{}]+)\}"
_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string>>"
_MESSAGE = "message"
_CALL = "call"
_RESULT = "result"
_EVENT_KEY = ["conversation", "place"]
_CONTENT = ["turn", "role", "text", "arguments"]
_MAX_TURN = 2**63 - 1


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per message, call and result, numbered in dependency order.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (an array of ``id``,
    ``name`` and ``arguments`` as a JSON string) and ``tool_call_id``. A message is a result if it
    has a ``tool_call_id`` or the role ``tool``. ``tools`` has each tool's ``name`` and its
    ``parameters`` as a JSON Schema.

    Returns ``conv_id``, ``position`` (zero-based), ``turn``, ``kind``, ``call_id``, ``tool``,
    ``problems`` and ``json``, which is compact, has sorted keys and omits nulls. Messages are
    ordered by turn. Each message is followed by its calls in topological order, and each call by
    its result. Invalid rows are retained and flagged in ``problems``:

    * calls: ``missing_id``, ``duplicate_id`` (the first call in the conversation keeps the id),
      ``no_result``, ``unknown_tool``, ``malformed_arguments``, ``unresolved_reference`` (to a call
      that is missing or in a later turn), ``circular_reference`` and any schema violations;
    * results: ``orphan_result`` and ``duplicate_result``, which stay at their own turn, and
      ``result_before_call``.

    Input rows are deduplicated. Null turns sort last, and messages within a turn are ordered by
    content hash. Rows with a null ``conv_id`` form one conversation. If a tool has several schemas,
    the lexicographically greatest is used. A null schema accepts any object.
    """
    events = stage(_explode_events(messages)).rows
    event_metadata = stage(events.drop(*_CONTENT).dropDuplicates(_EVENT_KEY)).rows
    is_call = col("kind") == _CALL
    is_result = col("kind") == _RESULT
    links = (
        event_metadata.filter(col("call_id").isNotNull())
        .groupBy("conversation", "call_id")
        .agg(
            F.min(when(is_call, struct("place", "tool"))).alias("call"),
            F.min(when(is_result, col("place"))).alias("result_place"),
        )
    )
    links = stage(links).rows.hint("shuffle_hash")
    linked_events = (
        _with_order_and_problems(
            event_metadata.filter(col("kind") == _MESSAGE), col("place")
        )
        .union(_link_calls(event_metadata.filter(is_call), links))
        .union(_link_results(event_metadata.filter(is_result), links))
    )
    staged = stage(linked_events.withColumn("one", lit(1))).rows
    numbered = with_running_totals(
        staged, ["conversation"], ["order", "kind"], count="one"
    )
    content = events.select(*_EVENT_KEY, *_CONTENT).dropDuplicates(_EVENT_KEY)
    return _serialize_events(numbered.join(content, _EVENT_KEY), tools)


def _explode_events(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per message and call, with ``place`` as the sort key."""
    calls = transform(
        "tool_calls", lambda call: struct(call["id"], call["name"], call["arguments"])
    )
    normalized = messages.select(
        struct("conv_id").alias("conversation"),
        *("turn", "role", "text", "tool_call_id"),
        coalesce(calls.cast(_CALLS_TYPE), array()).alias("calls"),
    )

    def extract_references(call: Column) -> Column:
        return regexp_extract_all(
            coalesce(call["arguments"], lit("")), lit(_REFERENCE_PATTERN)
        )

    def build_step(call: Column, index: Column) -> Column:
        level = col("levels")[index]
        refs = col("references")[index]
        return struct(
            call.alias("call"), level.alias("level"), refs.alias("references")
        )

    content = to_json(struct("turn", "role", "text", "tool_call_id", "calls"))
    with_levels = normalized.withColumns(
        {
            "digest": xxhash64(content),
            "references": transform("calls", extract_references),
        }
    ).withColumn("levels", explode(array(_levels(col("calls.id"), col("references")))))
    message_then_calls = concat(array(lit(None)), transform("calls", build_step))
    steps = with_levels.select(
        "*", posexplode(message_then_calls).alias("index", "step")
    )
    is_call = col("index") > 0
    is_result = col("tool_call_id").isNotNull() | (col("role") == "tool")
    level = when(is_call, coalesce("step.level", size("calls"))).otherwise(-1)
    sort_key = struct(
        coalesce("turn", lit(_MAX_TURN)).alias("turn"),
        "digest",
        level.alias("level"),
        "index",
    )
    return steps.select(
        *("conversation", "turn", "role", "step.call.arguments", "step.references"),
        sort_key.alias("place"),
        when(is_call, _CALL).when(is_result, _RESULT).otherwise(_MESSAGE).alias("kind"),
        when(is_call, col("step.call.id"))
        .otherwise(col("tool_call_id"))
        .alias("call_id"),
        col("step.call.name").alias("tool"),
        when(~is_call, col("text")).alias("text"),
        col("step.level").isNull().alias("is_circular"),
    )


def _levels(call_ids: Column, references: Column) -> Column:
    """Compute the topological level of each call in a message using Kahn's algorithm.

    The level is null for calls that are part of a cycle or depend on one.
    """

    def assign_next_level(levels: Column, level: Column) -> Column:
        def assign_ready_calls(pending_ids: Column) -> Column:
            is_ready = transform(
                references, lambda refs: ~arrays_overlap(refs, pending_ids)
            )
            return zip_with(
                levels,
                is_ready,
                lambda assigned, ready: coalesce(assigned, when(ready, level)),
            )

        pending_ids = F.filter(
            call_ids, lambda call_id, i: levels[i].isNull() & call_id.isNotNull()
        )
        should_continue = (level == 0) | array_contains(levels, level - 1)
        return when(
            should_continue, evaluate_once(pending_ids, assign_ready_calls)
        ).otherwise(levels)

    initial_levels = array_repeat(lit(None).cast("int"), size(call_ids))
    return aggregate(
        transform(call_ids, lambda _, i: i), initial_levels, assign_next_level
    )


def _join_links(events: DataFrame, links: DataFrame) -> DataFrame:
    return lookup_join(events, links, ["conversation", "call_id"])


def _link_calls(calls: DataFrame, links: DataFrame) -> DataFrame:
    references = calls.select(*_EVENT_KEY, explode("references").alias("call_id"))
    unresolved = (
        _join_links(references, links)
        .filter(col("call").isNull() | (col("call.place.turn") > col("place.turn")))
        .select(*_EVENT_KEY, lit(True).alias("is_unresolved"))
        .distinct()
    )
    is_first_call = col("call.place") == col("place")
    return _with_order_and_problems(
        _join_links(calls, links).join(unresolved, _EVENT_KEY, "left"),
        col("place"),
        missing_id=col("call_id").isNull(),
        duplicate_id=~is_first_call,
        no_result=is_first_call & col("result_place").isNull(),
        unresolved_reference=col("is_unresolved"),
        circular_reference=col("is_circular"),
    )


def _link_results(results: DataFrame, links: DataFrame) -> DataFrame:
    is_matched = col("call").isNotNull() & (col("place") == col("result_place"))
    return _with_order_and_problems(
        _join_links(results, links).withColumn("tool", col("call.tool")),
        when(is_matched, col("call.place")).otherwise(col("place")),
        orphan_result=col("call").isNull(),
        duplicate_result=col("place") != col("result_place"),
        result_before_call=col("place.turn") < col("call.place.turn"),
    )


def _build_problem_array(**problems: Column) -> Column:
    problem_names = array(
        *(when(condition, name) for name, condition in problems.items())
    )
    return array_compact(problem_names.cast("array<string>"))


def _with_order_and_problems(
    events: DataFrame, order: Column, **problems: Column
) -> DataFrame:
    problems_col = _build_problem_array(**problems).alias("problems")
    return events.select(
        *_EVENT_KEY, "kind", "call_id", "tool", order.alias("order"), problems_col
    )


def _serialize_events(events: DataFrame, tools: DataFrame) -> DataFrame:
    """Serialize events to JSON and append argument validation errors to ``problems``."""
    schemas = tools.groupBy(col("name").alias("tool")).agg(
        coalesce(F.max("parameters"), lit("{}")).alias("schema")
    )
    raw_args = col("arguments")
    parsed = col("parsed")
    is_call = col("kind") == _CALL
    as_object = when(
        raw_args.rlike(r"^\s*\{") & is_valid_json(raw_args), try_parse_json(raw_args)
    )
    enriched = lookup_join(events, stage(schemas).rows, "tool").withColumn(
        "parsed", as_object
    )

    call_problems = _build_problem_array(
        unknown_tool=is_call & col("schema").isNull(),
        malformed_arguments=is_call & parsed.isNull(),
    )
    violations = when(parsed.isNotNull(), find_violations(parsed, col("schema")))
    json_fields = {
        "arguments": coalesce(parsed, raw_args.cast("variant")),
        "content": col("text"),
        "id": col("call_id"),
        "name": col("tool"),
        "role": col("role"),
        "type": col("kind"),
    }
    record = struct(*(value.alias(name) for name, value in json_fields.items()))
    return enriched.select(
        "conversation.conv_id",
        (col("count") - 1).alias("position"),
        *("turn", "kind", "call_id", "tool"),
        concat("problems", call_problems, coalesce(violations, array())).alias(
            "problems"
        ),
        to_json(record, {"ignoreNullFields": "true"}).alias("json"),
    )
