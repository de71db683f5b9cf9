import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, ceil, col, lit, unix_millis, unix_seconds

from tallyloom.functions.arrays import skip_first, interleave, literal_array
from tallyloom.functions.numeric import is_finite, number, ratio, decimal_fraction_of
from tallyloom.functions.parsing import (
    MAX_EPOCH_MILLIS,
    epoch_millis,
    epoch_to_timestamp,
    flag,
    timestamp_literal,
    utc_date,
    parse_long,
)
from tallyloom.functions.statistics import two_sided_p_value, wilson_interval


@pytest.fixture
def evaluate(frame):
    return lambda column, dtype, values: [
        row[0] for row in frame(f"x {dtype}", values).select(column).collect()
    ]


def test_flag_parses_only_true_and_false(evaluate):
    assert evaluate(flag("x"), "string", ["TRUE", "false", "1", " true", None]) == [
        1,
        0,
        None,
        None,
        None,
    ]


def test_parse_long_accepts_padding_sign_and_zero_fraction(evaluate):
    valid_cases = {"108": 108, " -7 ": -7, "+5": 5, "108.0": 108, "3.": 3}
    invalid_inputs = ["122.5", "", "1e3", "12\n", "١٢", "9" * 19, "unsorted", None]
    assert evaluate(parse_long("x"), "string", list(valid_cases)) == list(
        valid_cases.values()
    )
    assert evaluate(parse_long("x"), "string", invalid_inputs) == [None] * len(
        invalid_inputs
    )


def test_out_of_range_epoch_times_are_null(evaluate):
    values = [-1, MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS + 1, -(2**63), None]
    assert evaluate(unix_millis(epoch_to_timestamp("x")), "long", values) == [
        -1,
        MAX_EPOCH_MILLIS,
        None,
        None,
        None,
    ]
    assert evaluate(unix_millis(epoch_to_timestamp("x", "s")), "long", [2]) == [2000]


def test_dates_and_timestamps_are_utc_in_any_session_time_zone(evaluate):
    assert evaluate(utc_date(epoch_to_timestamp("x")), "long", [-1, 86_399_999]) == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]
    assert evaluate(
        unix_seconds(timestamp_literal(datetime(1970, 1, 2))), "int", [0]
    ) == [86_400]
    assert epoch_millis(datetime(1970, 1, 1, microsecond=1_001, tzinfo=UTC)) == 2


def test_numeric_functions_handle_null_nan_infinity_and_division_by_zero(evaluate):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(is_finite("x"), "double", values) == [
        True,
        False,
        False,
        False,
        None,
    ]
    assert evaluate(number("x"), "double", values) == [
        1.5,
        None,
        math.inf,
        -math.inf,
        None,
    ]
    assert evaluate(ratio(lit(1), "x"), "int", [4, 0]) == [0.25, None]


def test_decimal_fraction_of_avoids_floating_point_error(evaluate):
    assert math.ceil(100 * 0.07) == 8
    assert evaluate(ceil(decimal_fraction_of("x", 0.07)), "long", [100]) == [7]
    with pytest.raises(ValueError):
        decimal_fraction_of("x", 1.5)


def test_p_values_are_accurate_from_zero_to_extreme_z_scores(evaluate):
    z_scores = [0.0, 1e-9, -0.5, 1.96, 2.828, 2.829, -6.0, 20.0, 37.0]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    assert evaluate(two_sided_p_value(col("x")), "double", z_scores) == pytest.approx(
        expected, rel=1e-11, abs=0
    )
    assert evaluate(two_sided_p_value(col("x")), "double", [37.5, 500.0, None]) == [
        0.0,
        0.0,
        None,
    ]


def test_wilson_interval(evaluate):
    bounds = array(*wilson_interval(col("x") * 0.3, col("x"), 1.959963984540054))
    assert evaluate(bounds, "int", [100, 0]) == [
        pytest.approx([0.218949, 0.395849], abs=1e-6),
        [None, None],
    ]


def test_array_functions(evaluate):
    other = literal_array([7, 2**62], "long")
    assert evaluate(interleave("x", other), "array<long>", [[1, 2, 3], []]) == [
        [1, 7, 2, 2**62, 3],
        [7, 2**62],
    ]
    assert evaluate(skip_first("x", 2), "array<long>", [[1, 2, 3], [1]]) == [[3], []]
