"""Convert chat turns with tool use into ordered, validated steps in canonical JSON.

An assistant turn may contain ``<tool_call>{"id", "name", "arguments", "depends_on"}</tool_call>`` blocks, and a
tool turn ``<tool_response>{"id", "content"}</tool_response>`` blocks. ``depends_on`` lists the calls whose
results a call needs. Calls from earlier turns already precede it, so calls only need sorting within a turn.

Only DataFrame functions are used. Rows are joined per call id and never grouped by conversation alone, so a
conversation may be of any length.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    btrim,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from spokewise.llm.columns import bind_once, text_or_empty
from spokewise.llm.json_schema import canonicalise_json, find_violations
from spokewise.operators.joins import broadcast_if_small
from spokewise.operators.layout import cut_lineage

_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_RESPONSE_PATTERN = r"(?s)<tool_response>(.*?)(?:</tool_response>|\z)"
OUTPUT_COLUMNS = (
    "conv_id",
    "turn",
    "step",
    "kind",
    "call_id",
    "tool",
    "result_turn",
    "problems",
    "json",
)


def link_tool_calls(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Convert turns ``(conv_id, turn, role, text)`` into steps, to be read in ``conv_id, turn, step, json`` order.

    ``tools`` maps each tool name to the JSON Schema of its arguments. A step's ``kind`` is one of:

    - ``message``: the text of a turn outside its blocks, as step 0;
    - ``call``: a call with its first result, ordered after its dependencies and otherwise as written;
    - ``result``: a result that is not matched to a call.

    ``json`` has sorted keys and no spaces. ``problems`` lists validation errors: ``malformed`` (not a JSON object
    with an id), ``unknown_tool``, any schema violations, ``duplicate_id``, ``no_result``, ``early_result``
    (not after its call), ``cycle`` (in or downstream of a dependency cycle; such calls come last) and
    ``unmet_dependency`` (no such call in this or an earlier turn). An unmatched result is ``malformed``,
    ``no_call`` or ``duplicate_result``.

    Identical rows are deduplicated, while distinct rows with the same turn number are all kept. A null
    conversation id is treated as a regular id, a null turn is neither before nor after another, and a null role
    or text is written as JSON null. Empty input produces empty output, and extra columns are ignored.
    """
    parsed = cut_lineage(
        _parse_turns(turns.select("conv_id", "turn", "role", "text").distinct())
    )
    calls, results = (_explode_blocks(parsed, name) for name in ("calls", "results"))
    call_index = cut_lineage(_build_call_index(calls, results))
    steps = _build_message_steps(parsed)
    for block_steps in (
        _build_call_steps(calls, call_index, tools),
        _build_unmatched_result_steps(results, call_index),
    ):
        steps = steps.unionByName(block_steps, allowMissingColumns=True)
    return steps.select(*OUTPUT_COLUMNS)


def _parse_turns(turns: DataFrame) -> DataFrame:
    def get_field(block: Column, name: str, target_type: str = "string") -> Column:
        return try_variant_get(block, f"$.{name}", target_type)

    def parse_call(block: Column) -> Column:
        raw_args = to_json(get_field(block, "arguments", "variant"))
        # Some models emit the arguments as a JSON-encoded string.
        arguments = coalesce(
            when(
                raw_args.startswith('"'),
                canonicalise_json(get_field(block, "arguments")),
            ),
            raw_args,
            lit("{}"),
        )
        deps = array_distinct(
            array_compact(
                coalesce(get_field(block, "depends_on", "array<string>"), array())
            )
        )
        id_and_tool = get_field(block, "id").alias("id"), get_field(
            block, "name"
        ).alias("tool")
        return struct(
            *id_and_tool,
            arguments.alias("arguments"),
            sort_array(deps).alias("depends_on"),
        )

    def parse_result(block: Column) -> Column:
        return struct(
            get_field(block, "id").alias("id"),
            to_json(get_field(block, "content", "variant")).alias("content"),
        )

    def parse_with_raw(parser, body: Column, block: Column) -> Column:
        return parser(block).withField(
            "raw", when(get_field(block, "id").isNull(), body)
        )

    def extract_blocks(role: str, pattern: str, parser) -> Column:
        bodies = regexp_extract_all(
            when(col("role") == role, text_or_empty()).otherwise(""), lit(pattern), 1
        )
        return transform(
            bodies,
            lambda body: bind_once(
                try_parse_json(body), partial(parse_with_raw, parser, body)
            ),
        )

    message_text = (
        when(col("role") == "assistant", regexp_replace("text", _CALL_PATTERN, ""))
        .when(col("role") == "tool", regexp_replace("text", _RESPONSE_PATTERN, ""))
        .otherwise(col("text"))
    )
    return turns.select(
        "conv_id",
        "turn",
        "role",
        xxhash64("role", "text").alias("variant"),
        btrim(message_text, lit(" \t\r\n")).alias("content"),
        bind_once(
            extract_blocks("assistant", _CALL_PATTERN, parse_call), _sort_topologically
        ).alias("calls"),
        extract_blocks("tool", _RESPONSE_PATTERN, parse_result).alias("results"),
    )


def _sort_topologically(calls: Column) -> Column:
    """Sort a turn's calls with Kahn's algorithm, adding ``cyclic`` and ``elsewhere`` (dependencies outside the turn)."""

    def make_entry(index: Column, deps: Column) -> Column:
        return struct(index.alias("no"), deps.alias("needs"))

    def make_state(order: Column, waiting: Column) -> Column:
        return struct(order.alias("order"), waiting.alias("waiting"))

    def schedule_ready_calls(acc: Column, _: Column) -> Column:
        def advance_state(ready: Column, resolved_ids: Column) -> Column:
            blocked = F.filter(acc["waiting"], lambda entry: size(entry["needs"]) > 0)
            waiting = transform(
                blocked,
                lambda entry: make_entry(
                    entry["no"], array_except(entry["needs"], resolved_ids)
                ),
            )
            return make_state(concat(acc["order"], ready), waiting)

        ready = F.filter(acc["waiting"], lambda entry: size(entry["needs"]) == 0)["no"]
        return bind_once(
            transform(ready, lambda index: calls[index]["id"]),
            lambda ids: advance_state(ready, ids),
        )

    def select_calls(indices: Column, cyclic: bool) -> Column:
        def annotate(call: Column) -> Column:
            return call.withField("cyclic", lit(cyclic)).withField(
                "elsewhere", array_except(call["depends_on"], calls["id"])
            )

        return transform(indices, lambda index: annotate(calls[index]))

    waiting = transform(
        calls,
        lambda call, index: make_entry(
            index, array_intersect(call["depends_on"], calls["id"])
        ),
    )
    initial_state = make_state(array(), waiting).cast(
        "struct<order: array<int>, waiting: array<struct<no: int, needs: array<string>>>>"
    )
    return aggregate(
        calls,
        initial_state,
        schedule_ready_calls,
        lambda acc: concat(
            select_calls(acc["order"], False), select_calls(acc["waiting"]["no"], True)
        ),
    )


def _call_join_key(id_col: str, null_id_salt: Column | None = None) -> Column:
    """Build the join key for a call id. Null ids are salted so that they do not all end up in one task."""
    salt = (
        lit(None).cast("long")
        if null_id_salt is None
        else when(col(id_col).isNull(), null_id_salt)
    )
    return struct("conv_id", col(id_col).alias("id"), salt.alias("apart")).alias("link")


def _explode_blocks(parsed: DataFrame, column: str) -> DataFrame:
    exploded = parsed.select(
        "conv_id", "turn", "variant", posexplode(column).alias("no", "block")
    )
    blocks = exploded.select(
        "conv_id", "turn", (col("no") + 1).alias("step"), "variant", "block.*"
    )
    position = struct("conv_id", "turn", "variant", "step").alias("place")
    return blocks.select(
        "*", position, _call_join_key("id", xxhash64("turn", "variant", "step"))
    )


def _build_call_index(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate calls and results to one row per call id, so that reused ids cannot cause join fan-out."""
    call_rows = calls.select(
        "link", lit(1).alias("call"), col("turn").alias("call_turn")
    )
    result_rows = results.select("link", struct("place", "content").alias("result"))
    return (
        call_rows.unionByName(result_rows, allowMissingColumns=True)
        .groupBy("link")
        .agg(
            count("call").alias("n_calls"),
            count("result").alias("n_results"),
            F.min("call_turn").alias("call_turn"),
            F.min("result").alias("result"),
        )
    )


def _collect_problems(**conditions: Column) -> Column:
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def _to_json(**fields: Column) -> Column:
    sorted_struct = struct(*[fields[name].alias(name) for name in sorted(fields)])
    return to_json(sorted_struct, {"ignoreNullFields": "false"})


def _build_message_steps(parsed: DataFrame) -> DataFrame:
    messages = parsed.filter(
        (size("calls") + size("results") == 0) | (col("content") != "")
    )
    return messages.select(
        "conv_id",
        "turn",
        lit(0).alias("step"),
        lit("message").alias("kind"),
        array().cast("array<string>").alias("problems"),
        _to_json(role=col("role"), content=col("content")).alias("json"),
    )


def _build_call_steps(
    calls: DataFrame, call_index: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    deps = calls.select("place", "conv_id", "turn", explode("elsewhere").alias("need"))
    joined_deps = deps.select("place", "turn", _call_join_key("need")).join(
        call_index.hint("shuffle_hash"), "link", "left"
    )
    is_met = coalesce(col("call_turn") < col("turn"), lit(False))
    unmet = cut_lineage(
        joined_deps.filter(~is_met).select("place", lit(True).alias("unmet")).distinct()
    )
    joined_calls = calls.join(call_index.hint("shuffle_hash"), "link").join(
        broadcast_if_small(unmet), "place", "left"
    )

    def validate_arguments(arguments: Column) -> Column:
        violations_by_tool = [
            when(col("tool") == name, find_violations(arguments, schema))
            for name, schema in tools.items()
        ]
        return coalesce(*violations_by_tool, array(lit("unknown_tool")))

    arguments = try_parse_json("arguments")
    result_turn = col("result.place.turn")
    link_problems = _collect_problems(
        duplicate_id=col("n_calls") > 1,
        no_result=col("result").isNull(),
        early_result=result_turn <= col("turn"),
        cycle=col("cyclic"),
        unmet_dependency=col("unmet"),
    )
    step_json = _to_json(
        id=col("id"),
        name=col("tool"),
        arguments=arguments,
        depends_on=col("depends_on"),
        result=try_parse_json("result.content"),
    )
    return joined_calls.select(
        *_build_step_columns(
            "call",
            concat(bind_once(arguments, validate_arguments), link_problems),
            step_json,
        ),
        "tool",
        result_turn.alias("result_turn"),
    )


def _build_unmatched_result_steps(
    results: DataFrame, call_index: DataFrame
) -> DataFrame:
    has_no_call = col("n_calls") == 0
    is_duplicate = col("place") != col("result.place")
    invalid_ids = broadcast_if_small(
        cut_lineage(call_index.filter(has_no_call | (col("n_results") > 1)))
    )
    unmatched = results.join(invalid_ids, "link").filter(has_no_call | is_duplicate)
    step_json = _to_json(id=col("id"), result=try_parse_json("content"))
    return unmatched.select(
        *_build_step_columns(
            "result",
            _collect_problems(no_call=has_no_call, duplicate_result=is_duplicate),
            step_json,
        )
    )


def _build_step_columns(kind: str, problems: Column, step_json: Column) -> list[Column]:
    """Build the step columns for a block. Malformed blocks keep their raw text to avoid data loss."""
    is_malformed = col("id").isNull()
    return [
        *map(col, ("conv_id", "turn", "step")),
        lit(kind).alias("kind"),
        col("id").alias("call_id"),
        when(is_malformed, array(lit("malformed")))
        .otherwise(problems)
        .alias("problems"),
        when(is_malformed, _to_json(raw=col("raw"))).otherwise(step_json).alias("json"),
    ]
