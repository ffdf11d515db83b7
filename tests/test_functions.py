"""Tests for column expressions against known expected values."""

import math
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import array, col

from shelfcast.functions import calendar, items, numbers, rules, text
from tests.support import make_dataframe


def apply_column_function(spark, function, data_type, values):
    df = make_dataframe(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(function(col("value"))).collect()]


def test_calendar_features_at_year_boundary(spark):
    def build_feature_array(day):
        return array(*calendar.calendar_features(day).values())

    days = [date(2011, 1, 2), date(2024, 12, 30)]
    assert apply_column_function(spark, build_feature_array, "date", days) == [
        [1, 2, 6, 52, 1, 1],
        [12, 30, 0, 1, 4, 0],
    ]
    assert apply_column_function(spark, calendar.month_name, "date", [*days, None]) == [
        "Enero",
        "Diciembre",
        None,
    ]


def test_timestamps_ignore_session_time_zone(spark):
    new_york_session = spark.newSession()
    new_york_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    dst_gap_timestamps = ["2024-03-10T02:30:59.25Z"]

    def format_minute(value):
        return calendar.format_to_minute(calendar.parse_utc_time(value), "dd/MM/yyyy")

    def round_trip(value):
        return calendar.format_utc_time(calendar.parse_utc_time(value))

    assert apply_column_function(
        new_york_session, format_minute, "string", dst_gap_timestamps
    ) == ["10/03/2024 02:30"]
    assert apply_column_function(
        new_york_session, round_trip, "string", dst_gap_timestamps
    ) == ["2024-03-10T02:30:59.25+00:00"]


def test_parse_date_requires_valid_date_in_exact_format(spark):
    values = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-29",
        "2024-02-29T00:00",
        "2024",
        None,
    ]
    assert apply_column_function(spark, calendar.parse_date, "string", values) == [
        date(2024, 2, 29),
        *[None] * 6,
    ]


def test_integers_are_parsed_without_precision_loss(spark):
    values = ["120", "120.0", "-9007199254740993.00", "120.5", ".0", "x", None]
    assert apply_column_function(spark, numbers.whole_number, "string", values) == [
        120,
        120,
        -9007199254740993,
        *[None] * 4,
    ]


def test_nearest_cent_matches_python_round(spark):
    values = [thousandths / 1000 for thousandths in range(-3005, 3005, 10)] + [
        Random(seed).random() for seed in range(99)
    ]
    assert apply_column_function(spark, numbers.nearest_cent, "double", values) == [
        round(value, 2) for value in values
    ]


def test_trim_handles_unicode_whitespace(spark):
    values = ["\t\u00a0a b\u3000\n", "\u00a0", "", None]
    assert apply_column_function(spark, text.trimmed_or_null, "string", values) == [
        "a b",
        None,
        None,
        None,
    ]


def test_trim_preserves_long_internal_whitespace(spark):
    padded = "a" + " " * 200_000 + "b"
    assert apply_column_function(spark, text.trimmed, "string", [f" {padded} "]) == [
        padded
    ]


def test_keyword_precedence_follows_list_order(spark):
    def categorize(name):
        return text.first_keyword(name, ["bowl", "bird"], "other")

    assert apply_column_function(
        spark, categorize, "string", ["BIRD Bowl", "Songbird", "Cup", None]
    ) == [
        "bowl",
        "bird",
        "other",
        "other",
    ]


def test_null_condition_counts_as_rule_failure(spark):
    def get_failed_rules(value):
        return rules.all_failures({"small": value > 1, "odd": value % 2 == 0})

    assert apply_column_function(spark, get_failed_rules, "int", [2, 3, None]) == [
        [],
        ["odd"],
        ["small", "odd"],
    ]


def test_malformed_field_does_not_drop_other_items(spark):
    # Synthetic item list with a non-numeric quantity.
    items_json = '[{"name": "A\\u00f1il", "quantity": 2.0, "price": 1e2, "extra": []}, {"name": "B", "quantity": "many"}]'
    assert apply_column_function(spark, items.parse_items, "string", [items_json]) == [
        [("Añil", 2, 100.0), ("B", None, None)]
    ]
