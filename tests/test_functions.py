from __future__ import annotations

import json
import time
from datetime import UTC, date, datetime, timedelta, timezone
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import display, hexadecimal, times
from ledgerlens.functions.json_bodies import parse_body
from ledgerlens.functions.numbers import decimal_ratio, rounded_mean, rounded_ratio
from tests.rows import make_local_df


def applied(spark: SparkSession, dtype: str, inputs: list, expression: Column) -> list:
    """Evaluate the expression with the inputs as column ``x`` and return the results."""
    return [
        row[0]
        for row in make_local_df(spark, f"x {dtype}", zip(inputs))
        .select(expression)
        .collect()
    ]


def assert_expression_results(
    spark: SparkSession, dtype: str, expression: Column, expected: dict
) -> None:
    assert (
        dict(
            zip(
                expected, applied(spark, dtype, list(expected), expression), strict=True
            )
        )
        == expected
    )


def test_ratio_rounds_half_away_from_zero_without_floating_point_error(spark):
    assert_expression_results(
        spark,
        "bigint",
        rounded_ratio("x", F.lit(200)),
        {201: 1.01, -201: -1.01, 535: 2.68, 0: 0, None: None},
    )


def test_ratio_is_null_for_zero_or_null_divisor(spark):
    assert_expression_results(
        spark, "bigint", rounded_ratio(F.lit(5), "x"), {0: None, None: None, -8: -0.63}
    )


@pytest.mark.parametrize("digits", [2, 6])
def test_ratios_of_64_bit_integers_are_rounded_exactly(spark, digits):
    rng = Random(digits)
    pairs = [
        (rng.getrandbits(rng.randint(1, 63)), 1 + rng.getrandbits(bits % 62))
        for bits in range(400)
    ]
    df = make_local_df(spark, "a bigint, b bigint", pairs).select(
        "a", "b", decimal_ratio("a", "b", digits, times=100)
    )
    for a, b, ratio in df.collect():
        assert Fraction(ratio) * 10**digits == int(
            Fraction(100 * a, b) * 10**digits + Fraction(1, 2)
        )


def test_mean_does_not_overflow_when_sum_exceeds_bigint(spark):
    assert applied(
        spark, "bigint", [2**62, 2**62, 2**62, None], rounded_mean("x")
    ) == [float(2**62)]


def test_format_count_selects_unit_before_rounding(spark):
    expected = {
        None: "0",
        999: "999",
        1000: "1.00K",
        15_432: "15.43K",
        999_999: "1000.00K",
        2 * 10**12: "2000.00B",
    }
    assert_expression_results(spark, "bigint", display.format_count("x"), expected)


def test_sizes_are_in_powers_of_1024(spark):
    assert_expression_results(
        spark,
        "bigint",
        display.data_size_text("x"),
        {None: "0 B", 1023: "1023 B", 2**31: "2.00 GB"},
    )
    expected = {
        0: "0.00 B",
        350 * 1024: "350.00 KiB",
        -1152: "-1.13 KiB",
        2**51: "2048.00 TiB",
    }
    assert_expression_results(
        spark, "bigint", display.format_binary_size("x"), expected
    )


def test_short_id_truncates_only_ids_over_twenty_characters(spark):
    expected = {
        None: "",
        "𝄞" * 20: "𝄞" * 20,
        "abcdefghijklmnopqrstu": "abcdefghijkl...nopqrstu",
    }
    assert_expression_results(spark, "string", display.short_id("x"), expected)


def test_date_functions_ignore_session_time_zone(strained):
    date_fields = F.struct(
        times.utc_date("x"),
        times.month_number("x"),
        times.period_start("x", times.WEEK),
        times.format_iso_timestamp("x"),
    )
    expected = {
        datetime(2023, 12, 31, 23, 59): (
            date(2023, 12, 31),
            202312,
            datetime(2023, 12, 25),
            "2023-12-31T23:59:00Z",
        ),
        datetime(2024, 1, 1): (
            date(2024, 1, 1),
            202401,
            datetime(2024, 1, 1),
            "2024-01-01T00:00:00Z",
        ),
        datetime(1969, 12, 31, 23, 0, 1): (
            date(1969, 12, 31),
            196912,
            datetime(1969, 12, 29),
            "1969-12-31T23:00:01Z",
        ),
        None: (None, None, None, None),
    }
    assert_expression_results(strained, "timestamp", date_fields, expected)


def test_boundaries_between_counts_crossings_not_elapsed_minutes(spark):
    start = times.as_timestamp_column(datetime(2024, 1, 1, 0, 0, 59))
    expected = {
        datetime(2024, 1, 1, 0, 1): 1,
        datetime(2024, 1, 1): 0,
        datetime(2023, 12, 31, 23, 59, 59): -1,
    }
    assert_expression_results(
        spark, "timestamp", times.boundaries_between(start, "x", times.MINUTE), expected
    )


def test_naive_datetime_is_treated_as_utc():
    noon = datetime(2024, 1, 1, 12, tzinfo=UTC)
    assert times.as_utc(datetime(2024, 1, 1, 12)) == noon
    assert (
        times.as_utc(datetime(2024, 1, 1, 14, tzinfo=timezone(timedelta(hours=2)))).hour
        == 12
    )


def test_hex_quantities_are_validated_strictly(spark):
    checks = F.array(
        *map(
            F.expr,
            [hexadecimal.are_quantities(["x"]), hexadecimal.are_quantities([], ["x"])],
        )
    )
    expected = dict.fromkeys(
        ["0x0", "0xaF", hex(2**63 - 1), "0x" + "0" * 70 + "1"], [True, True]
    )
    expected |= dict.fromkeys([hex(2**63), hex(2**300)], [False, True])
    expected |= dict.fromkeys(
        [None, "", "0x", "0X1", "1", "0x1g", " 0x1", "0x1\n", "0x-1", "0x1;0x1"],
        [False, False],
    )
    assert_expression_results(spark, "string", checks, expected)


def test_invalid_hex_after_zero_padded_values_is_rejected_without_backtracking(spark):
    padded_df = make_local_df(spark, "x string", [("0x" + "0" * 63 + "1",)] * 200)
    start_time = time.monotonic()
    assert (
        padded_df.filter(hexadecimal.are_quantities(["x"] * 6 + ["'0xg'"])).count() == 0
    )
    assert time.monotonic() - start_time < 20


def test_hex_decoding_matches_python(spark):
    numbers = [
        0,
        *(2**bits - 1 for bits in range(1, 300, 3)),
        *(2**bits for bits in (62, 63, 64, 255)),
    ]
    cases = {
        f"0x{padding}{number:X}": number
        for number in numbers
        for padding in ("", "0" * 20)
    }
    assert_expression_results(
        spark,
        "string",
        F.expr(hexadecimal.to_decimal_text("x")),
        {t: str(n) for t, n in cases.items()},
    )
    assert_expression_results(
        spark,
        "string",
        F.expr(hexadecimal.to_bigint("x")),
        {t: n for t, n in cases.items() if n < 2**63},
    )


def is_json(text: str) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def test_body_is_valid_iff_it_is_a_single_json_value(spark):
    # A synthetic document, truncated at every position.
    document = '{"a": [1, -2.5e3, {"b": "x\\"}\\u00e9"}, null],\n"c": {"d": [true]}}'
    bodies = [document[:length] for length in range(len(document) + 1)]
    bodies += [
        f"{document}}}",
        f"{document},",
        f"{document} {document}",
        f" {document}\n",
    ]
    bodies += ["null", "7", "1,2", "NaN", "{'a': 1}", "01"]
    # Injection attempts that try to extend or close the JSON wrapper around the body.
    bodies += [
        f'{document},"a":1',
        f'{document},"_ended":true}}<html>',
        f'{document},null],"doc":[null,{document}',
    ]
    bodies += [f'{document},{{"_mark":""}}]}}<html>', '1,2],"_any":[3,4']
    df = make_local_df(spark, "body string", zip(bodies))
    untyped_df = parse_body(df, {}, "'any'", "valid")
    assert {row.body: row.valid for row in untyped_df.collect()} == {
        body: is_json(body) for body in bodies
    }
    typed_df = parse_body(
        df,
        {"doc": "struct<a:array<string>, c:struct<d:array<boolean>>>"},
        "'doc'",
        "fits",
    )
    assert {row.body for row in typed_df.filter("fits").collect()} == {
        document,
        f" {document}\n",
        "null",
    }
