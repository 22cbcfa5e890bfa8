"""Test column expressions on hand-picked and generated values. Malformed inputs are intentional."""

import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col, lit

from salescube.functions.dates import format_mdy, parse_mdy
from salescube.functions.measures import (
    line_amount,
    nan_to_null,
    cast_measures,
    to_cents,
)
from salescube.functions.text import normalise_name, phone_number, whole_digits
from salescube.runtime.actions import create_literal_df


def evaluate(session, column_fn, values, data_type: str = "string") -> dict:
    df = create_literal_df(
        session, [(value,) for value in values], f"value {data_type}"
    )
    return dict(
        zip(values, df.select(column_fn(col("value"))).toArrow()[0].to_pylist())
    )


def test_dates_are_parsed_month_first_in_any_time_zone(either):
    expected = {
        "01/04/2026": datetime(2026, 1, 4),
        "1/6/2000 23:59:59": datetime(2000, 1, 6, 23, 59, 59),
        "3/8/2026 02:30:00": datetime(2026, 3, 8, 2, 30),
        "2/29/2024": datetime(2024, 2, 29),
        "10/10/1582": datetime(1582, 10, 10),
        "1/1/0001": datetime(1, 1, 1),
    }
    invalid = [
        "2/29/2025",
        "25/12/2025",
        "0/1/2026",
        "1/1/0000",
        "1/4/26",
        "1/4/2026 24:00:00",
        "1/4/2026 1:00:00",
    ]
    invalid += [
        "1/4/2026 10:00:60",
        "1/4/2026 10:00:00.5",
        "1/4/2026\n",
        "2026-01-04",
        "١/٤/٢٠٢٦",
        "a/b/c",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(either, parse_mdy, list(expected)) == expected


def test_timestamps_round_trip_through_format_and_parse(large):
    timestamps = [
        datetime.min,
        datetime.max,
        datetime(2026, 3, 8, 2, 30),
        datetime(2025, 10, 20, 0, 0, 0, 120),
        None,
    ]
    round_trips = evaluate(
        large,
        lambda value: parse_mdy(format_mdy(value), fractions=True),
        timestamps,
        "timestamp_ntz",
    )
    assert list(round_trips.values()) == timestamps
    assert list(
        evaluate(large, format_mdy, timestamps[2:3], "timestamp_ntz").values()
    ) == ["3/8/2026 02:30:00"]


def test_to_cents_rounds_half_away_from_zero(spark):
    expected = {
        Decimal("1.005"): Decimal("1.01"),
        Decimal("-1.005"): Decimal("-1.01"),
        Decimal("1.0049"): 1,
    }
    assert evaluate(spark, to_cents, list(expected), "decimal(12,4)") == expected


def test_max_line_amount_is_exact(spark):
    price = Decimal("99999999.9999")
    assert evaluate(
        spark, lambda p: line_amount(lit(9999999999), p), [price], "decimal(12,4)"
    ) == {price: price * 9999999999}


def test_floats_are_rounded_from_shortest_repr(spark):
    rng = random.Random(8)
    values = [
        1.005,
        -2.5,
        0.49999999999999994,
        9999999999999998.0,
        1e16,
        -math.inf,
        math.nan,
        None,
    ]
    values += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 15), 3) for _ in range(2000)
    ]

    def get_expected_row(value: float | None) -> tuple:
        if value is None or math.isnan(value) or abs(value) >= 1e16:
            return None, None, value is not None and not math.isnan(value)
        decimal_value = Decimal(repr(value))
        return (
            decimal_value.quantize(1, ROUND_HALF_UP),
            decimal_value.quantize(Decimal("0.01"), ROUND_HALF_UP),
            False,
        )

    df = create_literal_df(
        spark, [(value, value) for value in values], "quantity double, amount double"
    )
    assert [tuple(row) for row in cast_measures(df).collect()] == [
        get_expected_row(value) for value in values
    ]


def test_nan_to_null_only_affects_floating_point_columns(spark):
    df = create_literal_df(
        spark,
        [(math.nan, math.nan, 1.5, "NaN")],
        "a float, b double, c double, d string",
    )
    assert tuple(nan_to_null(df).first()) == (None, None, 1.5, "NaN")


def test_whole_digits(spark):
    expected = {
        "-0012.999": 2,
        " 0.5 ": 1,
        "000": 1,
        "9" * 50: 50,
        "1e3": None,
        "1.": None,
        "1\n": None,
        None: None,
    }
    assert evaluate(spark, whole_digits, list(expected)) == expected


def test_phone_numbers(spark):
    # These phone numbers are synthetic.
    expected = {
        "(44) 5555-0100": "4455550100",
        "555-0100": None,
        "1111-1111": None,
        "１２３４５６７８": None,
        None: None,
    }
    assert evaluate(spark, phone_number, list(expected)) == expected


def test_normalise_name_lowercases_strips_accents_and_collapses_whitespace(spark):
    expected = {
        " JOÃO\t\n Lúcia ": "joao lucia",
        "Øre ß": "øre ß",
        "́": "",
        None: None,
    }
    assert evaluate(spark, normalise_name, list(expected)) == expected
