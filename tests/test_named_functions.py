"""Test the functions registered for ad-hoc SQL against hand-computed values in a non-UTC session."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest

from ledgerlens.functions import display
from ledgerlens.functions.named import register_functions
from tests.comparing import get_query_plan
from tests.rows import make_local_df, values
from tests.sessions import STRESS_SETTINGS, create_session_with_settings


@pytest.fixture(scope="module")
def session(spark):
    session = create_session_with_settings(spark, STRESS_SETTINGS)
    register_functions(session)
    return session


def assert_function_results(session, sql_expr, input_type, expected):
    df = (
        make_local_df(session, f"x {input_type}", [(value,) for value in expected])
        .repartition(1)
        .selectExpr("x", sql_expr)
    )
    assert dict(df.collect()) == expected
    assert "Python" not in get_query_plan(df)


def test_readable_size_selects_unit_before_rounding(session):
    expected = {
        None: None,
        0: "0.00 B",
        1023: "1023.00 B",
        1152: "1.13 KiB",
        -1152: "-1.13 KiB",
    }
    expected |= {
        2**20 - 1: "1024.00 KiB",
        2**30: "1.00 GiB",
        2**63 - 1: "8388608.00 TiB",
    }
    assert_function_results(session, "readable_size(x)", "bigint", expected)


def test_readable_count_uses_exact_half_up_rounding(session):
    expected = {
        None: "0",
        -5000: "-5000",
        999: "999",
        1005: "1.01K",
        999_999: "1000.00K",
        2_675_000: "2.68M",
    }
    assert_function_results(
        session, "readable_count(x)", "bigint", expected | {2**63 - 1: "9223372036.85B"}
    )


def test_readable_size_and_count_match_report_formatting(session):
    rng = random.Random(0)
    df = make_local_df(
        session,
        "x bigint",
        [(rng.getrandbits(bits),) for bits in range(1, 63) for _ in range(9)],
    )
    expected_df = df.select(display.format_binary_size("x"), display.format_count("x"))
    assert (
        df.selectExpr("readable_size(x)", "readable_count(x)").collect()
        == expected_df.collect()
    )


def test_short_id_truncates_by_character_count(session):
    expected = {
        None: "",
        "𝄞" * 20: "𝄞" * 20,
        "abcdefghijklmnopqrstu": "abcdefghijkl...nopqrstu",
    }
    assert_function_results(session, "short_id(x)", "string", expected)


def test_hex_decoding_returns_exact_value_or_null(session):
    invalid = dict.fromkeys([None, "", "0x", "0X1f", "-1", "0x1g", " 1f", "1f\n", "１"])
    fits_bigint = {
        "0x0": 0,
        "010": 16,
        "0xfF": 255,
        f"{'0' * 70}1": 1,
        hex(2**63 - 1): 2**63 - 1,
    }
    overflows_bigint = {hex(2**63): 2**63, hex(2**64): 2**64, "f" * 64: 2**256 - 1}
    decimal_strings = {
        text: str(number) for text, number in (fits_bigint | overflows_bigint).items()
    }
    assert_function_results(
        session, "hex_to_decimal(x)", "string", invalid | decimal_strings
    )
    assert_function_results(
        session,
        "hex_to_bigint(x)",
        "string",
        invalid | fits_bigint | dict.fromkeys(overflows_bigint),
    )


def test_period_functions_use_utc(session):
    df = make_local_df(
        session, "x timestamp", [(datetime(2023, 12, 31, 23, 59, 59, 999_999),)]
    )
    start_exprs = (
        f"start_of('{unit}', x)" for unit in ("minute", "HOUR", "day", "week")
    )
    assert values(df, *start_exprs, "utc_date(x)", "utc_month(x)") == [
        (
            *(
                datetime(2023, 12, *rest)
                for rest in [(31, 23, 59), (31, 23), (31,), (25,)]
            ),
            date(2023, 12, 31),
            202312,
        )
    ]
    with pytest.raises(Exception, match="not fortnight"):
        values(df, "start_of('fortnight', x)")


def test_boundaries_between_counts_crossings_not_elapsed_periods(session):
    expected = {
        datetime(1969, 12, 31, 23, 59, 59): 1,
        datetime(1970, 1, 1, 0, 0, 59): 0,
        datetime(1970, 1, 1, 1): -60,
    }
    assert_function_results(
        session,
        "boundaries_between('minute', x, timestamp(0))",
        "timestamp",
        expected | {None: None},
    )


def test_functions_work_in_filters_and_aggregations_and_appear_in_catalog(session):
    query = """
        SELECT utc_month(timestamp(id * 86400)) AS month, readable_count(sum(id)) AS total
        FROM range(59) WHERE hex_to_bigint(hex(id)) > 0 GROUP BY month ORDER BY month"""
    assert session.sql(query).collect() == [(197001, "465"), (197002, "1.25K")]
    assert {"readable_size", "short_id", "start_of"} <= set(
        values(session.sql("SHOW USER FUNCTIONS"), "function")
    )
