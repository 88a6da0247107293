"""Boundary-value tests for the column expressions."""

import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from marketloom.functions import formatting, geo, numeric, rules, temporal, text
from tests.support.compare import create_df
from tests.support.marketplace import at


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression against ``(*inputs, expected)`` test cases."""

    def assert_results(expression, schema, cases):
        results = (
            create_df(spark, [case[:-1] for case in cases], schema)
            .select(expression)
            .collect()
        )
        assert [row[0] for row in results] == [case[-1] for case in cases]

    return assert_results


@pytest.fixture
def check_times(check):
    def assert_results(function, cases):
        parsed_cases = [
            (at(start), at(end), expected) for start, end, expected in cases
        ]
        check(
            function("start", "end"),
            "start timestamp_ntz, end timestamp_ntz",
            parsed_cases,
        )

    return assert_results


def test_days_between_counts_date_boundaries(check_times):
    cases = [
        ("2018-01-01 23:59", "2018-01-02 00:01", 1),
        ("2018-01-01 00:00", "2018-01-01 23:59", 0),
        ("2018-03-01 00:00", "2018-02-28 23:59", -1),
        ("2018-01-01 00:00", None, None),
    ]
    check_times(temporal.days_between, cases)


def test_hours_between_counts_hour_boundaries_ignoring_dst(check_times):
    cases = [
        ("2018-01-01 00:59", "2018-01-01 01:01", 1),
        ("2018-01-01 01:00", "2018-01-01 01:59", 0),
        ("2018-01-02 00:00", "2018-01-01 23:59", -1),
        ("2017-10-14 23:30", "2017-10-15 00:30", 1),
    ]
    check_times(temporal.hours_between, cases)


def test_months_between_counts_month_boundaries(check_times):
    check_times(
        temporal.months_between,
        [("2018-01-31", "2018-02-01", 1), ("2017-12-01", "2019-01-31", 13)],
    )


def test_elapsed_seconds_truncates_toward_zero(check_times):
    cases = [
        ("2018-01-01 00:00:00.9", "2018-01-01 00:00:02", 1),
        ("2018-01-01 00:00:02", "2018-01-01 00:00:00.1", -1),
    ]
    check_times(temporal.elapsed_seconds, cases)


def test_currency_rounds_half_up(check):
    cases = [
        ("1234.5", "$1,234.50"),
        ("2.125", "$2.13"),
        ("-5.5", "-$5.50"),
        ("-0.001", "$0.00"),
        (None, None),
    ]
    check(
        formatting.format_currency(col("amount").cast("decimal(20,3)")),
        "amount string",
        cases,
    )


def test_percent_rounds_half_up(check):
    cases = [
        (1 / 32, "3.13%"),
        (23 / 160, "14.38%"),
        (1.0, "100.00%"),
        (0.0, "0.00%"),
        (None, None),
    ]
    check(formatting.format_percent("share"), "share double", cases)


def test_integer_mean_truncates_toward_zero(check):
    mean = numeric.integer_mean(col("total"), col("count"))
    check(mean, "total long, count long", [(49, 10, 4), (-49, 10, -4), (0, 0, None)])


def test_truncated_divide_does_not_round(check):
    cases = [
        (505, Decimal("21.041666")),
        (-505, Decimal("-21.041666")),
        (9, Decimal("0.375")),
        (None, None),
    ]
    check(numeric.truncated_divide(col("hours"), 24, decimals=6), "hours int", cases)


def test_safe_divide_returns_null_for_zero_divisor(check):
    check(
        numeric.safe_divide("a", "b"),
        "a int, b int",
        [(1, 4, 0.25), (1, 0, None), (1, None, None)],
    )


def test_nps_bucket_treats_null_score_as_passive(check):
    cases = [
        (0, "Detractor"),
        (2, "Detractor"),
        (3, "Passive"),
        (4, "Promoter"),
        (None, "Passive"),
    ]
    check(rules.nps_bucket("score"), "score int", cases)


def test_speed_band_upper_bounds_are_inclusive(check):
    fast, normal, slow, critical = rules.SPEED_BANDS
    cases = [
        (0, fast),
        (5, fast),
        (6, normal),
        (10, normal),
        (11, slow),
        (20, slow),
        (21, critical),
        (None, None),
    ]
    check(rules.speed_band("days"), "days int", cases)


def test_speed_bands_are_configurable(check):
    check(
        rules.speed_band("days", {"express": 0, "standard": 3}),
        "days int",
        [(2, "express"), (3, "standard")],
    )


def test_seller_segment_thresholds_are_exclusive(check):
    cases = [
        (51, 2.99, "RISK"),
        (51, 4.51, "STAR"),
        (51, 3.0, "Normal"),
        (51, 4.5, "Normal"),
        (50, 1.0, "Normal"),
        (51, None, "Normal"),
    ]
    check(
        rules.SellerSegments().label("orders", "rating"),
        "orders int, rating double",
        cases,
    )


def test_normalize_name_removes_accents_but_keeps_other_letters(check):
    cases = [
        (" SÃO TOMÉ ", "sao tome"),
        ("São", "sao"),
        ("Søo", "søo"),
        ("Rio  Alto ", "rio  alto"),
        (None, None),
    ]
    check(text.normalize_name("city"), "city string", cases)


def test_distance_km_handles_date_line_and_antipodes(check):
    km_per_degree = math.radians(1) * geo.EARTH_RADIUS_KM
    cases = [
        (-23.5, -46.6, -23.5, -46.6, 0.0),
        (0.0, 179.5, 0.0, -179.5, pytest.approx(km_per_degree)),
        (10.0, 20.0, -10.0, -160.0, pytest.approx(180 * km_per_degree)),
        (None, 0.0, 0.0, 0.0, None),
    ]
    check(
        geo.distance_km("a", "b", "c", "d"),
        "a double, b double, c double, d double",
        cases,
    )
