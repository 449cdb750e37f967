"""Strict parsing of a column of JSON objects.

By default, ``from_json`` ignores trailing content, coerces any value to a string, and can discard a whole array because
of one invalid element. Parsing every field as a variant avoids these problems but is several times slower and fails on
duplicate keys. Each input is therefore parsed with its declared types first. The few failed or ambiguous results fall
back to variant parsing and, if that also fails, to parsing each field separately.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from reelworks.functions.values import (
    JsonType,
    struct_type_ddl,
    cast_variant_struct_sql,
    cast_variant_sql,
)

_JSON_OPTIONS_SQL = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"
# Matches a number, boolean, array or object that was coerced to a string.
_NON_STRING_PATTERN = r"\A(?:[\[{]|(?:true|false|-?[0-9.]+(?:[eE][-+]?[0-9]+)?)\z)"
# Key of the wrapper around each input. It is random so that no input can close the wrapper early and appear valid.
_SENTINEL_KEY = f"s{secrets.token_hex(8)}"


def parse_json_object_sql(json_col: str, fields: Mapping[str, JsonType]) -> str:
    """Build SQL that parses the JSON object in ``json_col`` into a struct of ``fields``.

    The struct is null unless the input is exactly one complete JSON object, regardless of the requested fields. A field
    that is missing or has the wrong JSON type is null and does not affect the other fields.
    """
    per_field_args = ", ".join(
        f"'{name}', {_parse_single_field_sql(json_col, name, field_type)}"
        for name, field_type in fields.items()
    )
    variant_result = f"if({_is_complete_object_sql('careful')}, {cast_variant_struct_sql(_get_item_sql('careful'), fields)}, named_struct({per_field_args}))"
    fallback = _bind_once_sql(
        _parsed(json_col, dict.fromkeys(fields, "variant")), "careful", variant_result
    )
    is_object = _bind_once_sql(
        _parsed(json_col, {}), "bare", _is_complete_object_sql("bare")
    )
    needs_fallback = " OR ".join(
        [
            f"NOT ({_is_complete_object_sql('quick')})",
            *_ambiguous_type_checks(_get_item_sql("quick"), fields),
        ]
    )
    typed_args = ", ".join(
        f"'{name}', {_get_item_sql('quick')}.`{name}`" for name in fields
    )
    result = f"if({needs_fallback}, if({is_object}, {fallback}, NULL), named_struct({typed_args}))"
    return _bind_once_sql(_parsed(json_col, fields), "quick", result)


def with_json_object(
    df: DataFrame, json_col: str, fields: Mapping[str, JsonType], output_col: str
) -> DataFrame:
    """Add the parsed object as ``output_col``. The generator blocks pushdown, so it is evaluated once per row."""
    return df.selectExpr(
        "*",
        f"explode(array({parse_json_object_sql(json_col, fields)})) AS {output_col}",
    )


def _parsed(json_col: str, fields: Mapping[str, JsonType]) -> str:
    """Build SQL that parses the input in a wrapper array. The sentinel comes second only if the input is one value."""
    schema = f"{_SENTINEL_KEY} array<{struct_type_ddl({**fields, _SENTINEL_KEY: 'int'})}>, error string"
    return f"""from_json('{{"{_SENTINEL_KEY}":[' || {json_col} || ',{{"{_SENTINEL_KEY}":1}}]}}', '{schema}', {_JSON_OPTIONS_SQL})"""


def _get_item_sql(parsed: str, index: int = 0) -> str:
    return f"get({parsed}.{_SENTINEL_KEY}, {index})"


def _is_complete_object_sql(parsed: str) -> str:
    return f"{parsed}.error IS NULL AND {_get_item_sql(parsed)} IS NOT NULL AND {_get_item_sql(parsed, 1)}.{_SENTINEL_KEY} IS NOT NULL"


def _bind_once_sql(value: str, name: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_single_field_sql(json_col: str, name: str, field_type: JsonType) -> str:
    if isinstance(field_type, Mapping):
        entry = f"from_json(written, '{struct_type_ddl(dict.fromkeys(field_type, 'variant'))}')"
        entries = _bind_once_sql(
            _parsed(json_col, {name: "array<string>"}),
            "alone",
            f"{_get_item_sql('alone')}.`{name}`",
        )
        return f"transform({entries}, written -> {_bind_once_sql(entry, 'entry', cast_variant_struct_sql('entry', field_type))})"
    return _bind_once_sql(
        _parsed(json_col, {name: "variant"}),
        "alone",
        cast_variant_sql(f"{_get_item_sql('alone')}.`{name}`", field_type),
    )


def _ambiguous_type_checks(
    struct: str, fields: Mapping[str, JsonType]
) -> Iterator[str]:
    """Yield a SQL predicate per string field that checks whether it may have been coerced from another JSON type."""
    for name, field_type in fields.items():
        if field_type == "string":
            yield f"{struct}.`{name}` RLIKE r'{_NON_STRING_PATTERN}'"
        elif isinstance(field_type, Mapping):
            yield from (
                f"exists({struct}.`{name}`, entry -> {predicate})"
                for predicate in _ambiguous_type_checks("entry", field_type)
            )
