"""Tests for linking tool calls to their results. All chat turns are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import parse_json

from spokewise.llm.json_schema import find_violations
from spokewise.llm.tool_calls import link_tool_calls
from tests.llm.corpus import assert_runs_in_the_jvm, with_conflicting_columns

ROUTE_SCHEMA = {
    "type": "object",
    "description": "Plan a ride.",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "riders": {"type": ["integer", "null"], "minimum": 1, "maximum": 4},
        "mode": {"enum": ["bike", 7]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "object", "required": ["at.km"]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}


def call(call_id, *deps, name="any", arguments=None):
    payload = {
        "id": call_id,
        "name": name,
        "arguments": arguments or {},
        "depends_on": deps,
    }
    return f"<tool_call>{json.dumps(payload)}</tool_call>"


def response(call_id, content="ok"):
    return f"<tool_response>\n{json.dumps({'id': call_id, 'content': content})}\n</tool_response>"


def collect_steps(spark, rows):
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )
    steps_df = link_tool_calls(turns_df, {"route": ROUTE_SCHEMA, "any": {}})
    assert_runs_in_the_jvm(steps_df)
    return steps_df.orderBy("conv_id", "turn", "step", "json").collect()


def test_links_calls_to_results_as_canonical_json(spark):
    arguments = {"stops": [{"z": 1.50, "at.km": None}], "city": "Åre"}
    rows = [
        (1, 0, "user", f"Go! {call('typed by the user')}"),
        (
            1,
            1,
            "assistant",
            f"Sure.\n{call('b', 'a', name='route', arguments=arguments)}{call('a', arguments='{ "q": 1 }')}",
        ),
        (1, 2, "tool", response("b", {"y": [1, 2], "x": True}) + response("a")),
    ]
    user_step, *assistant_steps = collect_steps(spark, rows)
    assert json.loads(user_step.json) == {"content": rows[0][3], "role": "user"}
    assert [
        (step.step, step.result_turn, step.problems) for step in assistant_steps
    ] == [(0, None, []), (1, 2, []), (2, 2, ["$.city: pattern"])]
    assert [step.json for step in assistant_steps] == [
        '{"content":"Sure.","role":"assistant"}',
        '{"arguments":{"q":1},"depends_on":[],"id":"a","name":"any","result":"ok"}',
        '{"arguments":{"city":"Åre","stops":[{"at.km":null,"z":1.5}]},"depends_on":["a"],"id":"b","name":"route",'
        '"result":{"x":true,"y":[1,2]}}',
    ]


def test_calls_are_topologically_sorted(spark):
    rng, rows, graphs = random.Random(1), [], []
    for conv_id, size in enumerate([*range(1, 25), 300]):
        graphs.append(
            {
                f"c{i}": [
                    f"c{dep}" for dep in rng.sample(range(i), min(i, rng.randrange(3)))
                ]
                for i in range(size)
            }
        )
        shuffled_calls = [
            call(call_id, *deps)
            for call_id, deps in rng.sample(list(graphs[-1].items()), size)
        ]
        rows.append((conv_id, 0, "assistant", "".join(shuffled_calls)))
    positions = {
        (step.conv_id, step.call_id): step.step for step in collect_steps(spark, rows)
    }
    for conv_id, graph in enumerate(graphs):
        assert sorted(positions[conv_id, call_id] for call_id in graph) == list(
            range(1, len(graph) + 1)
        )
        assert all(
            positions[conv_id, dep] < positions[conv_id, call_id]
            for call_id, deps in graph.items()
            for dep in deps
        )


def test_reports_linking_errors(spark):
    rows = [
        (1, 0, "tool", response("early")),
        (
            1,
            1,
            "assistant",
            call("x", "y")
            + call("y", "x")
            + call("early")
            + call("twice")
            + call("ahead", "last"),
        ),
        (
            1,
            2,
            "tool",
            "".join(map(response, ["x", "y", "twice", "ahead", "x", "stray"]))
            + "<tool_response>[]",
        ),
        (
            1,
            3,
            "assistant",
            call("twice", "early")
            + call("last", name="other")
            + '<tool_call>{"id": "cut',
        ),
        (2, 4, "tool", response("last")),
    ]
    assert [(step.call_id, step.problems) for step in collect_steps(spark, rows)] == [
        ("early", ["early_result"]),
        ("twice", ["duplicate_id"]),
        ("ahead", ["unmet_dependency"]),
        ("x", ["cycle"]),
        ("y", ["cycle"]),
        ("x", ["duplicate_result"]),
        ("stray", ["no_call"]),
        (None, ["malformed"]),
        ("twice", ["duplicate_id", "early_result"]),
        ("last", ["unknown_tool", "no_result"]),
        (None, ["malformed"]),
        ("last", ["no_call"]),
    ]


def test_validates_arguments_against_schema(spark):
    expected = {
        '{"city": "Oslo", "riders": 2.0, "mode": 7, "stops": []}': [],
        '{"city": "Oslo", "riders": null, "mode": "bike"}': [],
        '{"riders": "2", "extra": 1}': [
            "$.riders: type",
            "$.city: required",
            "$: additionalProperties",
        ],
        '{"city": "O", "riders": 4.5, "mode": "7"}': [
            "$.city: minLength",
            "$.riders: type",
            "$.riders: maximum",
            "$.mode: enum",
        ],
        '{"city": null, "stops": [{}, null, {}]}': [
            "$.city: type",
            "$.stops: maxItems",
            "$.stops[].at.km: required",
            "$.stops[]: type",
        ],
        "[]": ["$: type"],
    }
    arguments_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(
            arguments_df.select(
                "text", find_violations(parse_json("text"), ROUTE_SCHEMA)
            ).collect()
        )
        == expected
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(parse_json("text"), {"oneOf": []})


def test_handles_nulls_ties_duplicate_rows_and_long_texts(spark):
    long_text = "word " * 200_000
    rows = [
        (None, 0, "assistant", call("a")),
        (None, None, "tool", response("a", long_text)),
    ] * 2
    rows += [(1, 0, None, "x"), (1, 0, "assistant", None), (1, 1, "tool", "")]
    linked_call, *messages = collect_steps(spark, rows)
    assert (linked_call.problems, json.loads(linked_call.json)["result"]) == (
        [],
        long_text,
    )
    assert [tuple(json.loads(step.json).values()) for step in messages] == [
        ("x", None),
        (None, "assistant"),
        ("", "tool"),
    ]


def test_empty_input_returns_no_steps(spark):
    assert collect_steps(spark, []) == []
