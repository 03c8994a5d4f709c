from datetime import date, datetime

from skyledger.functions import casts, times
from tests.support.rows import table


def apply_to_values(spark, column_fn, input_type: str, inputs) -> dict:
    df = table(spark, f"value {input_type}", [(value,) for value in inputs])
    return dict(df.select("value", column_fn("value")).collect())


def test_wall_clock_parses_iso_strings_and_ignores_time_zone(spark):
    expected = {
        "2024-02-28 11:55": datetime(2024, 2, 28, 11, 55),
        "2024-02-28T11:55:07.25Z": datetime(2024, 2, 28, 11, 55, 7, 250_000),
        "  2024-02-28 11:55:07-05:00 ": datetime(2024, 2, 28, 11, 55, 7),
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
    }
    assert apply_to_values(spark, casts.wall_clock, "string", expected) == expected


def test_wall_clock_returns_null_for_partial_or_invalid_timestamps(spark):
    invalid_inputs = [
        "2024",
        "2024-2-8",
        "11:55",
        "now",
        "TBD",
        "None",
        "",
        "2023-02-29",
        "2024-02-28 25:61",
        None,
    ]
    assert set(
        apply_to_values(spark, casts.wall_clock, "string", invalid_inputs).values()
    ) == {None}


def test_nearest_int_rounds_half_to_even_and_returns_null_on_overflow(spark):
    expected = {
        12.5: 12,
        13.5: 14,
        -0.5: 0,
        -12.7: -13,
        2147483647.4: 2**31 - 1,
        2147483647.5: None,
        -1e300: None,
    }
    assert apply_to_values(spark, casts.nearest_int, "double", expected) == expected


def test_decimal_number_parses_only_finite_decimals(spark):
    expected = {"12": 12.0, " -1.5 ": -1.5, ".5": 0.5, "1e2": 100.0}
    expected |= dict.fromkeys(
        ["12d", "0x1p3", "nan", "Infinity", "1e999", "n/a", "", "1 2"]
    )
    assert apply_to_values(spark, casts.decimal_number, "string", expected) == expected


def test_integer_number_parses_only_whole_numbers(spark):
    expected = {"12": 12, "-12.00": -12, "12.5": None, "true": None, "9" * 20: None}
    assert apply_to_values(spark, casts.integer_number, "string", expected) == expected


def test_epoch_conversions_use_utc_across_dst_transition(spark):
    epoch = 1_710_037_800
    ts = datetime(2024, 3, 10, 2, 30)
    assert apply_to_values(spark, times.from_epoch, "bigint", [epoch, None]) == {
        epoch: ts,
        None: None,
    }
    assert apply_to_values(spark, times.to_epoch, "timestamp_ntz", [ts]) == {ts: epoch}
    assert apply_to_values(spark, times.hour_start, "timestamp_ntz", [ts]) == {
        ts: datetime(2024, 3, 10, 2)
    }
    assert apply_to_values(spark, times.epoch_date, "bigint", [epoch]) == {
        epoch: date(2024, 3, 10)
    }


def test_period_number_floors_positive_and_negative_values(spark):
    expected = {-61: -2, -60: -1, -1: -1, 0: 0, 59: 0, 60: 1}
    assert (
        apply_to_values(
            spark, lambda column: times.period_number(column, 60), "bigint", expected
        )
        == expected
    )
