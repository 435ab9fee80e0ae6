"""Checking JSON values against a JSON Schema with column expressions alone."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_keys,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from spokewise.llm.columns import bind_once

# How the canonical text of each JSON type begins.
_TYPES = {
    "string": '"',
    "object": r"\{",
    "array": r"\[",
    "boolean": "[tf]",
    "null": "n",
    "number": r"-?\d",
    "integer": r"-?\d+(?:\.0)?$",
}
_ANNOTATIONS = {"title", "description", "default", "examples", "format", "$schema"}


def canonicalise_json(text: Column) -> Column:
    """JSON text without spaces and with sorted keys; null if it is malformed or gives a key twice."""
    return to_json(try_parse_json(text))


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """The rules that a variant value breaks, as ``"<path>: <keyword>"``. An absent value breaks none.

    Known keywords are ``type``, ``enum``, ``minimum``, ``maximum``, ``minLength``, ``maxLength``, ``pattern``,
    ``items``, ``minItems``, ``maxItems``, ``properties``, ``required`` and a boolean ``additionalProperties``.
    Any other rule is refused, since ignoring it would pass bad values.
    """
    text = to_json(value)

    def as_type(name: str, target: str) -> Column:
        return when(text.rlike(f"^{_TYPES[name]}"), try_variant_get(value, "$", target))

    number = as_type("number", "double")
    string = as_type("string", "string")
    items = as_type("array", "array<variant>")
    fields = as_type("object", "map<string, variant>")
    nothing = array().cast("array<string>")

    def check(keyword: str, rule) -> list[Column]:
        def broken_if(condition: Column, where: str = path) -> Column:
            return when(condition, array(lit(f"{where}: {keyword}"))).otherwise(nothing)

        match keyword:
            case "type":
                names = [rule] if isinstance(rule, str) else rule
                return [
                    broken_if(
                        ~text.rlike("|".join(f"^{_TYPES[name]}" for name in names))
                    )
                ]
            case "enum":
                return [
                    broken_if(
                        ~text.isin(
                            *[
                                canonicalise_json(lit(json.dumps(choice)))
                                for choice in rule
                            ]
                        )
                    )
                ]
            case (
                "minimum"
                | "minLength"
                | "minItems"
                | "maximum"
                | "maxLength"
                | "maxItems"
            ):
                size = {
                    "imum": number,
                    "Length": length(string),
                    "Items": array_size(items),
                }[keyword[3:]]
                return [
                    broken_if(size < rule if keyword.startswith("min") else size > rule)
                ]
            case "pattern":
                return [broken_if(~string.rlike(rule))]
            case "required":
                return [
                    broken_if(~map_contains_key(fields, name), f"{path}.{name}")
                    for name in rule
                ]
            case "additionalProperties" if isinstance(rule, bool):
                known = lit(list(schema.get("properties", ()))).cast("array<string>")
                return (
                    []
                    if rule
                    else [
                        broken_if(array_size(array_except(map_keys(fields), known)) > 0)
                    ]
                )
            case "properties":
                return [
                    _find_nested_violations(fields[name], own, f"{path}.{name}")
                    for name, own in rule.items()
                ]
            case "items":
                each = transform(
                    items, lambda item: find_violations(item, rule, f"{path}[]")
                )
                return [coalesce(array_distinct(flatten(each)), nothing)]
        raise ValueError(f"the rule {keyword!r} at {path} is not supported")

    return concat(
        nothing,
        *[
            found
            for key, rule in schema.items()
            if key not in _ANNOTATIONS
            for found in check(key, rule)
        ],
    )


def _find_nested_violations(value: Column, schema: Mapping, path: str) -> Column:
    return bind_once(value, lambda own: find_violations(own, schema, path))
