"""Tests for periods, timestamp functions, calendar features and strict JSON validation."""

import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.awkward_tables import BAD_DOCUMENTS, BAD_TIMES, DOCUMENTS
from tests.support import at, to_sorted_tuples
from zonewatt.functions import time
from zonewatt.functions.calendar import encode_calendar_features, encode_cyclical
from zonewatt.functions.documents import is_json
from zonewatt.periods import Splits, TimeWindow, Years


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    )
    return [
        result
        for _, result in to_sorted_tuples(
            df.select("position", function(F.col("value")).alias("result"))
        )
    ]


def test_years_accepts_single_year_or_inclusive_range():
    assert list(Years.of(2024)) == list(Years.of([2024])) == [2024]
    assert list(Years.of([2020, 2022])) == [2020, 2021, 2022]
    for invalid_years in ([], [2020, 2021, 2022], [2022, 2020]):
        with pytest.raises(ValueError):
            Years.of(invalid_years)


def test_overlapping_splits_are_rejected():
    with pytest.raises(ValueError, match=r"train and test years overlap in \[2023\]"):
        Splits(train=(2020, 2023), test=(2023, 2024))


def test_time_window_from_local_dates_respects_dst():
    window = TimeWindow.of("2024-01-01", "2024-07-01", "CET")
    assert (window.start, window.end) == (
        at("2023-12-31T23:00"),
        at("2024-06-30T22:00"),
    )
    assert window.years == Years(2023, 2024)
    assert Years.of(2024).window().years == Years(2024, 2024)


def test_hours_and_dates_round_down_before_and_after_unix_epoch(spark):
    timestamps = [at("2024-03-31T01:59:59.999999"), at("1969-12-31T23:59:59.5")]
    assert apply_column_function(spark, time.hour_start, timestamps, "timestamp") == [
        at("2024-03-31T01:00"),
        at("1969-12-31T23:00"),
    ]
    assert apply_column_function(spark, time.utc_date, timestamps, "timestamp") == [
        date(2024, 3, 31),
        date(1969, 12, 31),
    ]
    assert apply_column_function(spark, time.utc_hour, timestamps, "timestamp") == [
        1,
        23,
    ]


def test_utc_offset_disambiguates_repeated_dst_hour(spark):
    texts = ["2024-10-27 02:00:00+02:00", "2024-10-27 02:00:00+01:00"]
    assert apply_column_function(spark, time.parse_offset_time, texts) == [
        at("2024-10-27T00:00"),
        at("2024-10-27T01:00"),
    ]


def test_invalid_timestamps_parse_to_null(spark):
    assert set(apply_column_function(spark, time.parse_offset_time, BAD_TIMES)) == {
        None
    }


def test_cyclical_encoding_maps_values_to_unit_circle(spark):
    encoded_df = spark.range(0, 37, 6).withColumns(
        encode_cyclical("hour", F.col("id"), 24)
    )
    assert [row[1:] for row in to_sorted_tuples(encoded_df)] == [
        (0, 1),
        (1, 0),
        (0, -1),
        (-1, 0),
        (0, 1),
        (1, 0),
        (0, -1),
    ]


@pytest.mark.parametrize("year", [2023, 2024, 2100])
def test_last_day_of_year_encodes_as_full_period(spark, year):
    features = (
        spark.range(1)
        .withColumns(encode_calendar_features(F.lit(at(f"{year}-12-31T00:00"))))
        .first()
    )
    assert (features.day_of_year_sin, features.day_of_year_cos) == approx((0, 1))
    assert (
        features.months_sin,
        features.months_cos,
        features.hour_sin,
        features.hour_cos,
    ) == approx((0, 1, 0, 1))


def test_is_json_matches_strict_parser_on_fuzzed_documents(spark):
    def is_strict_json(text):
        try:
            json.loads(text, parse_constant=int)
        except (TypeError, ValueError):
            return False
        return True

    # Fuzz the synthetic documents with single-character edits.
    rng = random.Random(3)
    texts = [*DOCUMENTS, *BAD_DOCUMENTS]
    for text in rng.choices(DOCUMENTS[1:], k=4000):
        position = rng.randrange(len(text) + 1)
        texts.append(
            text[:position]
            + rng.choice(["", *"{}[],:\"'\\ \n\t0-+.eE/x"])
            + text[position + rng.randrange(2) :]
        )
    results = apply_column_function(spark, is_json, texts)
    assert [
        text
        for text, is_valid in zip(texts, results)
        if is_valid != is_strict_json(text)
    ] == []
    assert 500 < sum(results) < 3500
