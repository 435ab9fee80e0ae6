"""Deserialise topic records into columns, and serialise rows into topic messages."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline_outer,
    lit,
    nullif,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    StringType,
    StructField,
    StructType,
)

from spokewise.functions.payloads import (
    supports_fast_path,
    matches_fast_path,
    to_json_object,
    may_have_fractions,
    open_envelope,
    parse_enveloped,
    extract_fast_path_fields,
    quote_fractions,
    parse_lenient,
    unquote_fractions,
    decode_utf8,
)

ARRIVAL_ORDER = ("msg_ts", "partition_no", "msg_offset")


def arrival() -> Column:
    """Return a struct that sorts records in arrival order."""
    return struct(*ARRIVAL_ORDER)


def decode_records(records: DataFrame) -> DataFrame:
    """Replace the binary payloads with the decoded string columns ``key`` and ``value``."""
    decoded = records.withColumns(
        {"key": decode_utf8("msg_key"), "value": decode_utf8("msg_value")}
    )
    return decoded.drop("msg_key", "msg_value")


def encode_json(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Serialise each row as a message with the JSON objects ``msg_key`` and ``msg_value``, keeping null fields."""
    return df.select(
        to_json_object(key_cols).alias("msg_key"),
        to_json_object(value_cols).alias("msg_value"),
    )


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent expensive expressions from being re-evaluated.

    Spark pushes a filter below a projection by inlining the projected expression once per reference.
    It does not do this for generator output, so the columns are produced by a single-row generator.
    """
    passthrough_cols = [
        name
        for name in df.columns
        if name.lower() not in {new_name.lower() for new_name in columns}
    ]
    computed = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(*passthrough_cols, inline_outer(array(computed)))


def parse_json(
    df: DataFrame,
    payload_col: str,
    schema: str | StructType,
    output_col: str = "payload",
) -> DataFrame:
    """Parse a binary or string JSON column into the struct ``output_col`` using the given schema.

    The struct is null unless the payload is exactly one well-formed JSON object. Field names are
    case-sensitive. A field or array element of the wrong type becomes null without affecting the others;
    one declared as a string accepts any value, as compact JSON with characters beyond U+FFFF escaped.
    Numbers in such strings keep their original formatting, unless the schema also declares a fractional type.
    Valid payloads are parsed only once.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return evaluate_once(
        _parse_payload(df, payload_col, struct_type, output_col),
        {output_col: col(output_col)},
    )


def extract_json_paths(
    df: DataFrame,
    paths: Mapping[str, str],
    converters: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Add one column per dotted path into a payload column, such as ``{"city": "msg_value.address.city"}``.

    Each payload is parsed once, following the rules of :func:`parse_json`. Values are strings unless
    ``converters`` has a function for their column.
    """
    path_parts = {name: path.split(".") for name, path in paths.items()}
    schema = _build_string_schema(list(path_parts.values()))
    for field in schema:
        df = _parse_payload(df, field.name, field.dataType, f"_{field.name}")
    string_cols = {
        name: reduce(getitem, path[1:], col(f"_{path[0]}"))
        for name, path in path_parts.items()
    }
    typed_cols = {
        name: convert(string_cols[name])
        for name, convert in (converters or {}).items()
        if name in string_cols
    }
    return evaluate_once(df, string_cols | typed_cols).drop(
        *[f"_{name}" for name in schema.names]
    )


def _parse_payload(
    df: DataFrame, payload_col: str, schema: StructType, output_col: str
) -> DataFrame:
    if not supports_fast_path(schema):
        return _parse_with_json_parser(df, decode_utf8(payload_col), schema, output_col)
    text = col("_payload_text")
    fields = col("_plain_fields")
    extracted = df.withColumn("_payload_text", decode_utf8(payload_col))
    extracted = extracted.withColumn(
        "_plain_fields", extract_fast_path_fields(text, schema.names)
    )
    is_fast_path = matches_fast_path(text, fields)
    routed = extracted.withColumns(
        {
            "_plain_fields": when(is_fast_path, fields),
            "_payload_text": when(~is_fast_path, text),
        }
    )
    values = [
        nullif(get(fields, index), lit("")).alias(name)
        for index, name in enumerate(schema.names, 1)
    ]
    parsed = when(fields.isNotNull(), struct(*values)).otherwise(col(output_col))
    return (
        _parse_with_json_parser(routed, text, schema, output_col)
        .withColumn(output_col, parsed)
        .drop("_payload_text", "_plain_fields")
    )


def _parse_with_json_parser(
    df: DataFrame, text: Column, schema: StructType, output_col: str
) -> DataFrame:
    parsed = open_envelope(col(output_col))
    is_quoted = col("_is_quoted")
    flagged = df.withColumn(
        "_is_quoted",
        lit(False) if _is_fractional_type(schema) else may_have_fractions(text),
    )
    text = when(is_quoted, quote_fractions(text)).otherwise(text)
    if any(field.dataType != StringType() for field in schema):
        parsed = coalesce(
            parsed,
            transform(
                array(text), lambda bound_text: parse_lenient(bound_text, schema)
            )[0],
        )
    unquoted = when(is_quoted, unquote_fractions(col(output_col), schema)).otherwise(
        col(output_col)
    )
    enveloped = flagged.withColumn(output_col, parse_enveloped(text, schema))
    return (
        enveloped.withColumn(output_col, parsed)
        .withColumn(output_col, unquoted)
        .drop("_is_quoted")
    )


def _is_fractional_type(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return any(_is_fractional_type(field.dataType) for field in dtype)
    return (
        _is_fractional_type(dtype.elementType)
        if isinstance(dtype, ArrayType)
        else isinstance(dtype, FractionalType)
    )


def _build_string_schema(paths: list[list[str]]) -> DataType:
    if not any(paths):
        return StringType()
    if not all(paths):
        raise ValueError("a field cannot be read both as text and as an object")
    field_names = dict.fromkeys(path[0] for path in paths)
    return StructType(
        [
            StructField(
                name, _build_string_schema([p[1:] for p in paths if p[0] == name])
            )
            for name in field_names
        ]
    )


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Recursively flatten a struct column, replacing it with one column named after each leaf field."""

    def collect_leaves(value: Column, dtype: DataType, name: str) -> list[Column]:
        if not isinstance(dtype, StructType):
            return [value.alias(name)]
        return [
            leaf
            for field in dtype
            for leaf in collect_leaves(value[field.name], field.dataType, field.name)
        ]

    passthrough_cols = [name for name in df.columns if name != column]
    return df.select(
        *passthrough_cols,
        *collect_leaves(col(column), df.schema[column].dataType, column),
    )
