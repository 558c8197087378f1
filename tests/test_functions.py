"""Edge-case tests for column expressions."""

import math
from datetime import datetime
from fractions import Fraction
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from orderlens.functions import exact, geo, measures, rules, times
from tests.awkward import INVALID_TIMESTAMPS
from tests.support import create_df


def evaluate(spark, expression, columns, rows):
    return [
        row[0] for row in create_df(spark, columns, rows).select(expression).collect()
    ]


def evaluate_each(spark, expression, column, values):
    return evaluate(spark, expression, column, [(value,) for value in values])


def test_parse_timestamp_accepts_only_valid_timestamps_in_export_format(spark):
    parsed = evaluate_each(
        spark,
        times.parse_timestamp("t"),
        "t string",
        ["2016-02-29 23:59:59", None, *INVALID_TIMESTAMPS],
    )
    assert parsed == [datetime(2016, 2, 29, 23, 59, 59)] + [None] * (
        len(INVALID_TIMESTAMPS) + 1
    )


def test_parse_timestamp_matches_strict_python_parser_on_mutated_input(spark):
    def parse_strict(text):
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            return None
        return timestamp if len(text) == 19 and str(timestamp) == text else None

    # Synthetic test data: a valid timestamp with up to two characters replaced, covering every position.
    valid = "2016-02-29 13:59:59"
    replacements = ["", *"03 -+:.TZ\t\N{ARABIC-INDIC DIGIT ONE}"]
    texts = sorted(
        {
            valid[:i] + first + valid[i + 1 : j] + second + valid[j + 1 :]
            for i, j in combinations(range(len(valid) + 1), 2)
            for first, second in product(replacements, repeat=2)
        }
    )
    assert evaluate_each(spark, times.parse_timestamp("t"), "t string", texts) == list(
        map(parse_strict, texts)
    )


def test_elapsed_days_are_floored_and_ignore_daylight_saving(spark):
    cases = {
        ("2018-01-01 23:00:00", "2018-01-02 01:00:00"): 0,
        ("2018-01-01 10:00:00", "2018-01-01 09:00:00"): -1,
        ("2018-01-01 10:00:00", "2018-01-03 09:59:59"): 1,
        ("2018-01-02 10:00:00", "2018-01-01 10:00:00"): -1,
        ("2017-10-14 12:00:00", "2017-10-15 12:00:00"): 1,
        ("2017-10-14 00:45:00", "2017-10-15 00:30:00"): 0,
        ("2018-01-01 10:00:00", None): None,
    }
    days_col = times.elapsed_days(
        times.parse_timestamp("a"), times.parse_timestamp("b")
    )
    assert evaluate(spark, days_col, "a string, b string", cases) == list(
        cases.values()
    )


def test_calendar_names_and_labels_are_null_for_null_timestamp(spark):
    df = create_df(spark, "t string", [("0987-12-31 00:00:00",), (None,)]).repartition(
        1
    )
    ts_col = times.parse_timestamp("t")
    labels_df = df.select(
        times.month_name(ts_col),
        times.day_name(ts_col),
        times.month_label(times.to_month_index(ts_col)),
    )
    assert {tuple(row) for row in labels_df.collect()} == {
        ("December", "Monday", "0987-12"),
        (None, None, None),
    }


def test_is_late_uses_strict_comparison_at_second_precision(spark):
    deadline = datetime(2018, 3, 1)
    deliveries = [
        (datetime(2018, 3, 1, 0, 0, 1), deadline),
        (deadline, deadline),
        (None, deadline),
        (deadline, None),
    ]
    flags = evaluate(
        spark, rules.is_late("d", "p"), "d timestamp_ntz, p timestamp_ntz", deliveries
    )
    assert flags == [1, 0, None, None]


def test_speed_bucket_upper_bounds_are_inclusive(spark):
    buckets = evaluate_each(
        spark, rules.speed_bucket("d"), "d bigint", [-1, 7, 8, 14, 15, 21, 22, None]
    )
    assert buckets == [
        "Fast",
        "Fast",
        "Normal",
        "Normal",
        "Slow",
        "Slow",
        "Very Slow",
        None,
    ]


def test_satisfaction_label_handles_out_of_range_scores(spark):
    labels = evaluate_each(
        spark, rules.satisfaction_label("s"), "s int", [0, 2, 3, 4, 6, None]
    )
    assert labels == ["Negative", "Negative", "Neutral", "Positive", "Positive", None]


def test_status_filter_requires_exact_match(spark):
    statuses = ["canceled", "unavailable", "Canceled", "canceled ", None]
    assert evaluate_each(
        spark, rules.is_canceled_or_unavailable("s"), "s string", statuses
    ) == [True, True, False, False, False]


@settings(max_examples=15, deadline=None, database=None)
@given(
    pairs=st.lists(
        st.tuples(
            st.integers(-(10**10), 10**10),
            st.sampled_from([2, 8, 40, 200, 20_000]) | st.integers(1, 10**12),
        ),
        min_size=30,
    ),
    digits=st.sampled_from([0, 1, 2, 4]),
)
def test_ratio_rounding_matches_exact_fractions(spark, pairs, digits):
    rounded = evaluate(
        spark, exact.ratio("a", "b", digits), "a bigint, b bigint", pairs
    )
    assert rounded == [float(round(Fraction(a, b), digits)) for a, b in pairs]


def test_ratio_avoids_negative_zero_and_returns_null_on_division_by_zero(spark):
    near_zero, undefined = evaluate(
        spark, exact.ratio("a", "b", 2), "a int, b int", [(-1, 1000), (1, 0)]
    )
    assert (str(near_zero), undefined) == ("0.0", None)


def test_to_cents_avoids_floating_point_error(spark):
    amounts = [0.29, 1.15, -4.35, 1234567890123.45]
    assert evaluate_each(spark, exact.to_cents("x"), "x double", amounts) == [
        29,
        115,
        -435,
        123456789012345,
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 1), (5, 0), (4, 0), (None, 1), (2, None)], -0.9707),
        ([(1, 0), (5, 0)], None),
        ([(3, 1)], None),
        ([], None),
    ],
)
def test_correlation_uses_complete_rows_and_is_null_when_undefined(
    spark, pairs, expected
):
    assert evaluate(
        spark, measures.pearson_corr("x", "y", digits=4), "x int, y int", pairs
    ) == [expected]


def test_percent_where_excludes_rows_with_null_condition(spark):
    assert evaluate_each(
        spark, measures.percent_where(col("x") == 1), "x int", [1, 0, 0, 0, None]
    ) == [25.0]


def test_great_circle_distances(spark):
    points = [
        (0.0, 0.0, 0.0, 90.0),
        (10.0, 20.0, -10.0, -160.0),
        (-23.5, -46.6, -23.5, -46.6),
        (None, 0.0, 0.0, 0.0),
    ]
    distances = evaluate(
        spark,
        geo.haversine_km(*"abcd"),
        "a double, b double, c double, d double",
        points,
    )
    half_circumference_km = math.pi * geo.EARTH_RADIUS_KM
    assert distances == [
        pytest.approx(half_circumference_km / 2),
        pytest.approx(half_circumference_km),
        0.0,
        None,
    ]
