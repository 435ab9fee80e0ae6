"""Reading and writing JSON payloads with built-in functions.

``from_json`` alone is too forgiving in one way and too harsh in another: it accepts text after
the closing brace, and one wrongly typed list element nulls the whole list. The functions here
give a malformed payload no fields at all, and let a bad field or element spoil nothing else.
:func:`spokewise.operators.records.parse_json` puts them together.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    from_json,
    get,
    lit,
    make_valid_utf8,
    regexp_replace,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
}
_STRING_TYPE = StringType()

# Text that no input contains, because it is drawn anew by every process. No result depends on its value.
FRACTION_MARKER = uuid.uuid4().hex

# The next number with a fraction or an exponent, in group 2, after all that leads up to it from the last one.
_NEXT_FRACTION = (
    r"""\G((?:"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE])|[^"\d-]++)*+)"""
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,\]}])"
)

# Control characters are listed singly, which makes the class one table lookup instead of a chain of range tests.
_UNESCAPED = r'[^"\\' + "".join(rf"\x{code:02x}" for code in range(32)) + "]"
_INTEGER = r"(?:0|-?[1-9]\d{0,17})"
_SCALAR = rf'(?:"{_UNESCAPED}*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED}*)*+"|{_INTEGER}|null|true|false)'

# An integer, or a non-empty string without escapes, with its text in one group.
_FAST_PATH_VALUE = rf'"?+((?<="){_UNESCAPED}+(?=")|(?<!"){_INTEGER}(?!"))"?+'

# With more fields than this, cutting them out costs as much as the parser that it saves.
_MAX_FAST_PATH_FIELDS = 3


def decode_utf8(payload: Column | str) -> Column:
    """Bytes as text, with U+FFFD for every invalid sequence."""
    column = col(payload) if isinstance(payload, str) else payload
    return make_valid_utf8(column.cast("string"))


def to_json_object(columns: Sequence[str]) -> Column:
    """Compact JSON of the columns, in order. Nulls are written out and times are in UTC."""
    return to_json(struct(*columns), {"ignoreNullFields": "false", "timeZone": "UTC"})


def parse_enveloped(text: Column, dtype: DataType) -> Column:
    """Parse a payload inside an envelope whose end is only reached if nothing trails the payload.

    Pass the result to :func:`open_envelope`.
    """
    envelope = (
        StructType()
        .add("items", ArrayType(dtype))
        .add("closed", _STRING_TYPE)
        .add("error", _STRING_TYPE)
    )
    wrapped = concat(
        lit('{"items":['), text, lit(f',null],"closed":"{FRACTION_MARKER}"}}')
    )
    return from_json(
        wrapped,
        envelope,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )


def open_envelope(envelope: Column) -> Column:
    """The enveloped value if it was exactly one JSON value of the declared type, otherwise null."""
    sound = (
        envelope["error"].isNull()
        & (envelope["closed"] == FRACTION_MARKER)
        & (size(envelope["items"]) == 2)
    )
    return when(sound, get(envelope["items"], 0))


def supports_fast_path(schema: StructType) -> bool:
    """Whether :func:`plain_fields` suits a schema: its few fields are texts with simple, different names."""
    simple = all(
        field.dataType == _STRING_TYPE and re.fullmatch(r"\w+", field.name, re.ASCII)
        for field in schema
    )
    return simple and 0 < len(schema) == len(set(schema.names)) <= _MAX_FAST_PATH_FIELDS


def extract_fast_path_fields(text: Column, names: Sequence[str]) -> Column:
    """Cut a flat object into an empty text and the texts of the named fields, empty where a field is absent.

    That spares the payload a JSON parser, which costs more to set up than a short payload does to read. Fields
    may come in any order and among others. Unless the object is well-formed and the named fields hold plain
    values, nothing is cut off its start; see :func:`is_plain`.
    """
    named = "|".join(f'{name}": *{_FAST_PATH_VALUE}' for name in names)
    other = rf'(?!(?:{"|".join(names)})")\w{{1,255}}": *{_SCALAR}'
    flat_object = rf'\A\{{(?:"(?:{named}|{other})(?:, *(?=")|(?=\}})))++\}}\z'
    lines = "".join(f"\n${group}" for group in range(1, len(names) + 1))
    return split(regexp_replace(text, flat_object, lines), "\n")


def matches_fast_path(text: Column, fields: Column) -> Column:
    """Whether :func:`plain_fields` could read the payload."""
    return text.startswith("{") & (get(fields, 0) == "")


def may_have_fractions(text: Column) -> Column:
    """A quick test that is true of every payload with an unquoted number that has a fraction or an exponent."""
    return text.rlike(r"[:,\[]\s*+-?\d++[.eE]")


def quote_fractions(text: Column) -> Column:
    """Turn such numbers into marked strings. Read as text, they would otherwise pass through a double."""
    return regexp_replace(text, _NEXT_FRACTION, f'$1"{FRACTION_MARKER}$2"')


def unquote_fractions(value: Column, dtype: DataType) -> Column:
    """Undo :func:`quote_fractions` in all the texts of a parsed value."""
    if isinstance(dtype, ArrayType):
        return transform(
            value, lambda element: unquote_fractions(element, dtype.elementType)
        )
    if isinstance(dtype, StructType):
        fields = [
            unquote_fractions(value[field.name], field.dataType).alias(field.name)
            for field in dtype
        ]
        return when(value.isNotNull(), struct(*fields))
    return (
        regexp_replace(value, f'"?{FRACTION_MARKER}([^"]*)"?', "$1")
        if dtype == _STRING_TYPE
        else value
    )


def parse_lenient(text: Column, schema: StructType) -> Column:
    """Read whatever fits ``schema`` from a well-formed object in which something is wrongly typed.

    This parses every level separately, so it is meant for the few payloads that need it.
    """
    as_texts = StructType([StructField(field.name, _STRING_TYPE) for field in schema])
    well_formed = open_envelope(parse_enveloped(text, as_texts)).isNotNull()
    return when(
        well_formed,
        _parse_value_lenient(text, tag_strings(btrim(text, lit(" \t\r\n"))), schema),
    )


def _parse_value_lenient(text: Column, tagged: Column, dtype: DataType) -> Column:
    if isinstance(dtype, ArrayType):
        elements = [
            from_json(source, ArrayType(_STRING_TYPE)) for source in (text, tagged)
        ]
        salvaged = zip_with(
            *elements,
            lambda element, tag: _parse_value_lenient(element, tag, dtype.elementType),
        )
        return when(tagged.startswith("["), salvaged)
    if isinstance(dtype, StructType):
        fields = [
            _parse_field_lenient(text, tagged, field).alias(field.name)
            for field in dtype
        ]
        return when(tagged.startswith("{"), struct(*fields))
    if dtype == _STRING_TYPE:
        return text
    quoted = to_json(struct(text.alias("element")))
    bare = concat(lit('{"element":'), text, lit("}"))
    return _extract_json_field(
        when(tagged.startswith("s"), quoted).otherwise(bare), "element", dtype
    )


def _parse_field_lenient(text: Column, tagged: Column, field: StructField) -> Column:
    if not isinstance(field.dataType, (ArrayType, StructType)):
        return _extract_json_field(text, field.name, field.dataType)
    return _parse_value_lenient(
        _extract_json_field(text, field.name),
        _extract_json_field(tagged, f"s{field.name}"),
        field.dataType,
    )


def _extract_json_field(
    text: Column, name: str, dtype: DataType = _STRING_TYPE
) -> Column:
    return from_json(text, StructType().add(name, dtype), _STRICT_JSON_OPTIONS)[name]


def tag_strings(text: Column) -> Column:
    """Put an ``s`` in front of the content of every JSON string, field names included.

    Read as text, ``"42"`` and ``42`` look the same. After tagging, a value's first character tells its type.
    """
    return regexp_replace(text, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')


def infer_json_type(tagged: Column) -> Column:
    """The JSON type of a value that was read as text from a payload with tagged strings."""
    return (
        when(tagged.isNull(), "null")
        .when(tagged.startswith("s"), "string")
        .when(tagged.startswith("{"), "object")
        .when(tagged.startswith("["), "array")
        .when(tagged.isin("true", "false"), "boolean")
        .otherwise("number")
    )
