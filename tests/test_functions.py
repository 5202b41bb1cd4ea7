"""Cleaning of single values. The damaged texts are made up for the tests."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from tests.compare import collect_rows
from tests.shops import parse_utc
from tillhouse.functions import numbers, text, times
from tillhouse.models import rules
from tillhouse.operators.frames import literal_frame


def assert_maps_values(spark, column_fn, cases, data_type="string"):
    input_df = literal_frame(spark, [[value] for value in cases], f"given {data_type}")
    rows = collect_rows(input_df.withColumn("result", column_fn(col("given"))))
    assert {row["given"]: row["result"] for row in rows} == cases


def test_normal_form_collapses_only_ascii_whitespace(spark):
    cases = {
        " Home \t and\nKITCHEN ": "home and kitchen",
        "\tPune": "pune",
        "a\xa0": "a\xa0",
    }
    assert_maps_values(spark, text.normal_form, {**cases, None: None})


def test_is_blank_matches_null_empty_or_spaces(spark):
    assert_maps_values(
        spark,
        text.is_blank,
        {None: True, "": True, "  ": True, "\t": False, " s": False},
    )


def test_unrecognized_values_map_to_null(spark):
    cases = {
        "PLACED ": "Placed",
        "canceled": "Cancelled",
        "lost": None,
        "": None,
        None: None,
    }
    assert_maps_values(spark, rules.STATUSES.conform, cases)
    assert_maps_values(
        spark, rules.CITIES.conform, {" Bangalore": "Bengaluru", "Bombay": None}
    )
    assert_maps_values(
        spark, rules.channel_of, {"Google_Ads": "Google Ads", "direct": None}
    )


def test_amount_parsing_extracts_first_number(spark):
    cases = {
        "Rs. 1202.45": Decimal("1202.45"),
        "INR 1,845.105/-": Decimal("1845.11"),
        "-0.005": Decimal("-0.01"),
        "12.5 (incl. 18% tax)": Decimal("12.50"),
        "9999999999.994": Decimal("9999999999.99"),
    }
    invalid_cases = dict.fromkeys(["9999999999.995", "1" * 60, "on request", "", None])
    assert_maps_values(spark, numbers.amount_in, cases | invalid_cases)


def test_count_parsing_truncates_decimals(spark):
    cases = {"1,204": 1204, "87 clicks": 87, "87.9": 87, "9" * 20: None, "n/a": None}
    assert_maps_values(spark, numbers.count_in, cases)


def test_date_parsing_requires_exact_format_match(spark):
    valid_cases = dict.fromkeys(
        ["2026-03-09", "09/03/2026", "09-mAR-2026"], date(2026, 3, 9)
    )
    invalid_inputs = [
        "2026-02-30",
        "2026/03/09",
        " 2026-03-09",
        "2026-03-09\n",
        "09-Mrz-2026",
        None,
    ]
    assert_maps_values(
        spark, times.read_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_timestamp_parsing_accepts_epoch_millis_or_iso_with_compact_offset(spark):
    cases = {
        "1735689600123": parse_utc("2025-01-01T00:00:00.123"),
        "1735689600": parse_utc("1970-01-21T02:08:09.600"),
        "253402300799999": parse_utc("9999-12-31T23:59:59.999"),
        "2026-01-01T00:00:00.123Z": parse_utc("2026-01-01T00:00:00.123"),
        "2026-01-01T05:30:00.000+0530": parse_utc("2026-01-01T00:00:00"),
        "2026-01-01T00:00:00.000-05": parse_utc("2026-01-01T05:00:00"),
    }
    invalid_inputs = [
        "253402300800000",
        "9" * 25,
        "-5",
        "2026-01-01T00:00:00Z",
        "",
        None,
    ]
    invalid_inputs += ["2026-01-01T00:00:00.000+05:30", "2026-01-01T24:00:00.000Z"]
    assert_maps_values(spark, times.read_instant, cases | dict.fromkeys(invalid_inputs))


def test_truncation_and_rounding_use_utc_and_handle_pre_epoch_timestamps(spark):
    date_cases = {
        parse_utc("2026-03-04T00:10"): date(2026, 3, 4),
        parse_utc("1969-12-31T23:59"): date(1969, 12, 31),
    }
    assert_maps_values(spark, times.utc_date, date_cases, "timestamp")
    rounding_cases = {
        parse_utc("1969-12-31T23:59:58.5"): parse_utc("1969-12-31T23:59:59"),
        parse_utc("2026-01-01T00:00:00.499999"): parse_utc("2026-01-01T00:00:00"),
    }
    assert_maps_values(spark, times.nearest_second, rounding_cases, "timestamp")
    assert_maps_values(
        spark,
        times.utc_midnight,
        {date(2026, 3, 8): parse_utc("2026-03-08T00:00")},
        "date",
    )
