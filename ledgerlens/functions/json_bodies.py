"""Strict parsing of JSON response bodies."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import with_pushdown_barrier

# Placeholder schemas for values whose contents are unused. The parser skips an object's fields without storing them.
ANY_VALUE = "string"
ANY_OBJECT = "struct<>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
# Randomly generated so that a response body cannot spoof the sentinels around it.
_SENTINEL = uuid.uuid4().hex


class _SentinelSpec(NamedTuple):
    """A payload schema extended to hold the sentinel, the sentinel's JSON value, and a SQL template to extract it."""

    kind: str
    value: str
    mark_in: str


def _build_sentinel_spec(schema: str) -> _SentinelSpec:
    if schema.startswith("struct<"):
        fields = ", ".join(filter(None, ["_mark:string", schema[len("struct<") : -1]]))
        return _SentinelSpec(
            f"struct<{fields}>", f'{{"_mark":"{_SENTINEL}"}}', "{}._mark"
        )
    return (
        _SentinelSpec(schema, f'"{_SENTINEL}"', "{}")
        if schema == ANY_VALUE
        else _SentinelSpec(schema, f'["{_SENTINEL}"]', "get({}, 0)")
    )


def parse_body(
    df: DataFrame, schemas: Mapping[str, str], selector_sql: str, is_valid_col: str
) -> DataFrame:
    """Add a payload column per entry in ``schemas``, and parse ``body`` into the one named by ``selector_sql``.

    Each schema is a struct, a string array or `ANY_VALUE`. ``is_valid_col`` flags whether the body was a single JSON
    value of that type; if not, the payload must not be used. If ``schemas`` is empty, any JSON is accepted. Rows with
    a null selector are not parsed.

    `from_json` alone ignores trailing content and cannot distinguish ``null`` from a parse failure. The body is
    therefore wrapped in an array between two sentinels, which are verified after parsing.
    """
    sentinels = {
        name: _build_sentinel_spec(schema)
        for name, schema in (schemas or {"_any": ANY_VALUE}).items()
    }
    payload_name_sql = (
        selector_sql if schemas else f"if({selector_sql} IS NULL, NULL, '_any')"
    )
    cases = " ".join(
        f"""WHEN '{name}' THEN concat('{{"{name}":[{spec.value},', body, ',{spec.value}]}}')"""
        for name, spec in sentinels.items()
    )
    wrapper_schema = ", ".join(
        [
            *(f"{name} array<{spec.kind}>" for name, spec in sentinels.items()),
            "_corrupt string",
        ]
    )
    # Filters are not pushed through a generator, so each body is parsed once however many predicates reference it.
    parsed_df = df.select(
        "*",
        F.inline(
            F.array(
                F.from_json(
                    F.expr(f"CASE {payload_name_sql} {cases} END"),
                    wrapper_schema,
                    _STRICT_JSON_OPTIONS,
                )
            )
        ),
    )

    def is_sentinel(name: str, index: int) -> str:
        return (
            sentinels[name].mark_in.format(f"get({name}, {index})")
            + f" <=> '{_SENTINEL}'"
        )

    has_sentinels = " OR ".join(
        f"(array_size({name}) <=> 3 AND {is_sentinel(name, 0)} AND {is_sentinel(name, 2)})"
        for name in sentinels
    )
    validated_df = with_pushdown_barrier(
        parsed_df, **{is_valid_col: f"_corrupt IS NULL AND ({has_sentinels})"}
    )
    return validated_df.selectExpr(
        f"* EXCEPT (_corrupt, {', '.join(sentinels)})",
        *(f"get({name}, 1) AS {name}" for name in schemas),
    )


def has_fields(struct: str, fields: Iterable[str]) -> str:
    """Return a null-safe SQL predicate: the struct and all the given fields are present and non-null."""
    return "({})".format(
        " AND ".join(f"{struct}.`{name}` IS NOT NULL" for name in fields)
    )
