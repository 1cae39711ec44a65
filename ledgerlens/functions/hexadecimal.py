"""SQL expressions to validate and decode Ethereum hex quantities ('0x' followed by one or more hex digits)."""

from __future__ import annotations

from collections.abc import Sequence

_BIGINT_HEX_PATTERN = "0x(?!;)0*+[0-7]?[0-9a-fA-F]{0,15}"
_HEX_PATTERN = "0x[0-9a-fA-F]++"

# Bundled with Spark. Its createBigInteger parses hex numbers of any width, which avoids a Python UDF.
_NUMBER_PARSER = "org.apache.commons.lang3.math.NumberUtils"


def are_quantities(
    bigint_exprs: Sequence[str], unbounded_exprs: Sequence[str] = ()
) -> str:
    """Return a null-safe SQL predicate: all inputs are hex quantities, and ``bigint_exprs`` are below 2^63."""
    concat_args = ", ".join(
        f"{expr}, ';'" for expr in (*bigint_exprs, *unbounded_exprs)
    )
    # Each field is an atomic group, so an invalid field never causes backtracking into earlier ones.
    pattern = f"(?>{_BIGINT_HEX_PATTERN};)" * len(
        bigint_exprs
    ) + f"(?>{_HEX_PATTERN};)" * len(unbounded_exprs)
    return f"nvl(concat({concat_args}) RLIKE '^{pattern}$', false)"


def to_bigint(hex_expr: str) -> str:
    """Return SQL to decode a hex quantity below 2^63. Invalid input gives an undefined result but never raises."""
    return f"try_cast(conv(substr(substr({hex_expr}, 3), -16), 16, 10) AS bigint)"


def to_decimal_text(hex_expr: str) -> str:
    """Return SQL to convert a hex quantity of any width to an exact decimal string."""
    big_integer_sql = f"reflect('{_NUMBER_PARSER}', 'createBigInteger', {hex_expr})"
    return f"if(octet_length({hex_expr}) > 18, {big_integer_sql}, conv(substr({hex_expr}, 3), 16, 10))"
