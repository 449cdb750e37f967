"""Strict casts for JSON and string values.

Spark's built-in casts are lenient: they accept "60000" as a number, "1d" as a double and "2020" as a date. These casts
yield null for any value that does not strictly match the target type, and never fail. Each helper returns a SQL
expression, so that a whole record can be cast in a single projection.
"""

from __future__ import annotations

from collections.abc import Mapping

# A SQL type name or, for a JSON array of objects, a mapping from field name to SQL type.
JsonType = str | Mapping[str, str]

_INTEGER_PATTERN = r"\A([+-]?[0-9]+)(\.0)?\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# The variant type a JSON value must have to be cast to each SQL type. Dates are encoded as strings.
_VARIANT_TYPES = {
    "string": "STRING",
    "date": "STRING",
    "int": "BIGINT",
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
}


def cast_string_sql(expr: str, sql_type: str) -> str:
    """Cast a string expression to ``sql_type``. Integers may end in ".0"; dates must be valid yyyy-MM-dd dates."""
    match sql_type:
        case "string":
            return expr
        case "int" | "bigint":
            return f"try_cast(regexp_extract({expr}, r'{_INTEGER_PATTERN}', 1) AS {sql_type})"
        case "double":
            return f"CASE WHEN {expr} RLIKE r'{_NUMBER_PATTERN}' THEN {finite_or_null_sql(f'try_cast({expr} AS double)')} END"
        case "date":
            return f"CASE WHEN {expr} RLIKE r'{_DATE_PATTERN}' THEN try_cast({expr} AS date) END"
    raise ValueError(f"no reader for type {sql_type!r}")


def cast_variant_sql(expr: str, data_type: JsonType) -> str:
    """Cast a variant expression to ``data_type``. Values of any other JSON type become null."""
    if isinstance(data_type, Mapping):
        array_sql = f"try_cast({expr} AS array<{struct_type_ddl(dict.fromkeys(data_type, 'variant'))}>)"
        return f"transform({array_sql}, entry -> {cast_variant_struct_sql('entry', data_type)})"
    if data_type == "variant":
        return expr
    if data_type == "double":
        number_sql = finite_or_null_sql(f"try_cast({expr} AS double)")
        return f"CASE WHEN schema_of_variant({expr}) NOT IN ('STRING', 'BOOLEAN') THEN {number_sql} END"
    cast_sql = (
        cast_string_sql(f"string({expr})", data_type)
        if data_type == "date"
        else f"try_cast({expr} AS {data_type})"
    )
    return f"CASE WHEN schema_of_variant({expr}) = '{_VARIANT_TYPES[data_type]}' THEN {cast_sql} END"


def cast_variant_struct_sql(expr: str, fields: Mapping[str, JsonType]) -> str:
    """Cast each field in a struct of variants to its type in ``fields``."""
    field_exprs = (
        f"'{name}', {cast_variant_sql(f'{expr}.`{name}`', data_type)}"
        for name, data_type in fields.items()
    )
    return f"named_struct({', '.join(field_exprs)})"


def struct_type_ddl(fields: Mapping[str, JsonType]) -> str:
    field_ddls = (
        f"`{name}`: {f'array<{struct_type_ddl(data_type)}>' if isinstance(data_type, Mapping) else data_type}"
        for name, data_type in fields.items()
    )
    return f"struct<{', '.join(field_ddls)}>"


def finite_or_null_sql(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < double('Infinity') THEN {expr} END"
