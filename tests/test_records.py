"""Tests for parsing and encoding JSON payloads. The corrupted payloads are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import get

from spokewise.functions.scalars import cast_int
from spokewise.operators.records import (
    decode_records,
    encode_json,
    extract_json_paths,
    parse_json,
)
from tests.builders import at, make_df, collect_rows

NESTED_SCHEMA = "a string, s struct<a: string>, l array<struct<a: string>>"


def parse_payloads(spark, payloads: list, schema: str) -> list:
    df = make_df(spark, list(enumerate(payloads)), "place int, value binary")
    return [
        payload
        for _, payload in sorted(
            collect_rows(parse_json(df, "value", schema), "place", "payload")
        )
    ]


@pytest.mark.parametrize("schema", ["a string", NESTED_SCHEMA])
def test_malformed_or_non_object_payloads_parse_to_null(spark, schema):
    invalid = [
        None,
        "",
        " ",
        "ping",
        "null",
        "7",
        '"a"',
        '[{"a": "x"}]',
        '{"a": "x"',
        '{"a": "x",}',
        "{'a': 'x'}",
    ]
    invalid += [
        '{"a": "x"} tail',
        '{"a": "x"}{"a": "y"}',
        '{"a": "x"},{"a": "y"}',
        '{"a": "x"}}',
        '{"a": "x"},null]}',
    ]
    invalid += ['{"a": "x", "b": NaN}', '{"a": 007}', '{"a": "\t"}']
    invalid += ['{"a": "x", "s": {"a": 1,}}', '{"a": "x", "l": [tru]}']
    invalid += [
        '{"a":"x"},null],"closed":true} junk',
        '{"a": 01.5}',
        '{"a": 1.}',
        '{"a": 1.5, 2.5: 1}',
    ]
    assert parse_payloads(spark, invalid, schema) == [None] * len(invalid)


def generate_malformed_payloads(count: int) -> list[str]:
    rng = Random(9)
    valid_json = r'{"a": "x\"y", "s": {"a": -1.5e3, "b": [true]}, "l": [{"a": null}, {"a": "\u00e9"}], "z": {}}'
    payloads = []
    for _ in range(count):
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *'{}[]",:\\ 0'])
                + text[position + rng.choice([0, 1, 1, 9]) :]
            )
        payloads.append(text)
    return payloads


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


@pytest.mark.parametrize("schema", ["a string", NESTED_SCHEMA])
def test_fuzzed_payload_validation_matches_python_json(spark, schema):
    payloads = generate_malformed_payloads(20_000)
    accepted = {
        text
        for text, fields in zip(payloads, parse_payloads(spark, payloads, schema))
        if fields is not None
    }
    assert accepted == set(filter(is_json_object, payloads))


def test_type_mismatch_does_not_affect_other_fields(spark):
    payload = {
        "a": {"z": 1, "b": [True]},
        "s": '{"a": "text"}',
        "l": [{"a": 1}, 5, '{"a": "text"}', None, {"A": 1}],
    }
    assert parse_payloads(
        spark, ["\n " + json.dumps(payload, indent=1)], NESTED_SCHEMA
    ) == [
        {
            "a": '{"z":1,"b":[true]}',
            "s": None,
            "l": [{"a": "1"}, None, None, None, {"a": None}],
        }
    ]


@pytest.mark.parametrize(
    "number", ["-0.0005", "0.10", "1e400", "3.141592653589793238462643383279", "-12E+2"]
)
def test_numbers_parsed_as_strings_keep_original_format(spark, number):
    nested = f'[{number},"x\\":{number},",{{"n":{number}}},7]'
    payloads = [
        f'{{"a": {number}, "s": {{"a": {nested}}}}}',
        f'{{"s": {number}, "l": [{number}, {{"a": {number} }}]}}',
    ]
    assert parse_payloads(spark, payloads, NESTED_SCHEMA) == [
        {"a": number, "s": {"a": nested}, "l": None},
        {"a": None, "s": None, "l": [None, {"a": number}]},
    ]
    assert parse_payloads(spark, payloads[:1], "a double") == [{"a": float(number)}]


def test_numeric_fields_are_parsed_strictly(spark):
    payloads = [
        f'{{"n": {number}, "l": [1, {number}]}}'
        for number in ["30", '"30"', "30.0", "3e1", "2147483648"]
    ]
    expected = [{"n": 30, "l": [1, 30]}] + [{"n": None, "l": [1, None]}] * 4
    assert parse_payloads(spark, payloads, "n int, l array<int>") == expected


def test_duplicate_key_keeps_one_value(spark):
    assert parse_payloads(spark, ['{"a": "x", "a": "y"}'], "a string")[0]["a"] in (
        "x",
        "y",
    )


def json_objects(values):
    return strategies.dictionaries(strategies.sampled_from("aslA"), values)


TEXTS = strategies.text('as{}[]",:\\ \né\U0001f6b2')
SCALARS = strategies.none() | strategies.booleans() | strategies.integers() | TEXTS
VALUES = strategies.recursive(
    SCALARS,
    lambda children: strategies.lists(children, max_size=3) | json_objects(children),
    max_leaves=6,
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(strategies.lists(json_objects(VALUES), min_size=20, max_size=40))
def test_parsing_matches_python_json(spark, payloads):
    def to_string(value):
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, separators=",:", ensure_ascii=False).replace(
            "\U0001f6b2", r"\uD83D\uDEB2"
        )

    def to_struct(value):
        return {"a": to_string(value.get("a"))} if isinstance(value, dict) else None

    def build_expected(payload):
        elements = (
            [to_struct(value) for value in payload["l"]]
            if isinstance(payload.get("l"), list)
            else None
        )
        return {
            "a": to_string(payload.get("a")),
            "s": to_struct(payload.get("s")),
            "l": elements,
        }

    assert parse_payloads(
        spark, [json.dumps(payload) for payload in payloads], NESTED_SCHEMA
    ) == [build_expected(item) for item in payloads]


def test_extract_json_paths_reads_multiple_payload_columns(spark):
    df = make_df(
        spark,
        [('{"id": 1}', '{"at": {"city": "X"}, "n": "5"}')],
        "key string, value string",
    )
    extracted_df = extract_json_paths(
        df, {"id": "key.id", "city": "value.at.city", "n": "value.n"}, {"n": cast_int}
    )
    assert extracted_df.columns == ["key", "value", "id", "city", "n"]
    assert collect_rows(extracted_df, "id", "city", "n") == [("1", "X", 5)]
    with pytest.raises(ValueError, match="both as text and as an object"):
        extract_json_paths(df, {"at": "value.at", "city": "value.at.city"})


def test_invalid_utf8_decoding_matches_python(spark):
    payloads = [b"", b"a\xe2\x82", b"\xed\xa0\x80", b"\xf0\x9f\x9ax\xc0\xaf"]
    records_df = make_df(
        spark,
        [(None, payload) for payload in payloads],
        "msg_key binary, msg_value binary",
    )
    decoded_df = decode_records(records_df)
    assert collect_rows(decoded_df) == [
        (None, payload.decode(errors="replace")) for payload in payloads
    ]


def test_encode_json_keeps_nulls_and_escapes_only_required_characters(spark):
    df = make_df(
        spark,
        [(None, 'é"\\/\n\x1f', at(1, seconds=0.123999))],
        "id int, text string, time timestamp",
    )
    assert collect_rows(encode_json(df, ["id"], ["text", "time"])) == [
        (
            '{"id":null}',
            '{"text":"é\\"\\\\/\\n\\u001F","time":"2025-03-01T10:01:00.123Z"}',
        )
    ]


def test_simple_payloads_bypass_full_parser(spark, monkeypatch):
    monkeypatch.setattr(
        "spokewise.operators.records.open_envelope",
        lambda parsed: get(parsed["items"], 9),
    )
    payloads = [
        b'{"b": 7, "c": "\\u00e9\\"", "a": "x y"}',
        b'{"a":"1","a":2}',
        b'{"a":"\\n"}',
    ]
    expected = [{"a": "x y", "b": "7"}, {"a": "2", "b": None}, None]
    df = make_df(spark, [(payload,) for payload in payloads], "value binary")
    assert (
        parse_json(df, "value", "a string, b string").toArrow()["payload"].to_pylist()
        == expected
    )


def test_fast_path_matches_full_parser_on_simple_and_corrupted_payloads(spark):
    rng = Random(11)
    values = [
        '"x"',
        '"é $1"',
        '"a:1.5"',
        '"\\"b\\":1"',
        '"\\u00e9"',
        '""',
        "7",
        "-12",
        "0",
        "-0",
        "07",
        "1.50",
        "null",
    ]
    values += ["true", "[1]", '{"a":3}', "9" * 25, '"🚲"', '"}"', '"1,"']
    payloads = []
    for _ in range(20_000):
        members = [
            f'"{rng.choice("abc")}":{rng.choice(["", " "])}{rng.choice(values)}'
            for _ in range(3)
        ]
        payload = bytearray(
            (
                "{" + rng.choice([",", ", "]).join(members[: rng.randrange(4)]) + "}"
            ).encode()
        )
        for _ in range(rng.choice([0, 0, 1, 2])):
            position = rng.randrange(len(payload) + 1)
            noise = rng.choices(b'{}",: \n\t\\a1\xff\x00', k=rng.randrange(2))
            payload[position : position + rng.randrange(2)] = noise
        payloads.append((bytes(payload),))
    df = make_df(spark, payloads, "value binary")
    comparison_df = extract_json_paths(df, {"a": "value.a", "b": "value.b"})
    comparison_df = extract_json_paths(
        comparison_df,
        {"parsed_a": "value.a", "parsed_b": "value.b", "nested": "value.never.there"},
    )
    assert (
        collect_rows(comparison_df.filter("NOT (a <=> parsed_a AND b <=> parsed_b)"))
        == []
    )
