"""Tests that distributed least-squares fits match NumPy on reference examples computed with DuckDB."""

import numpy as np
import pytest
from pytest import approx

from tests.support import connect_duckdb, to_sorted_tuples
from zonewatt.columns import FEATURES, TARGETS, WEATHER_MEANS, ZONE_HOUR
from zonewatt.models.linear import factorize, solve
from zonewatt.queries import forecasts
from zonewatt.queries.shared_sql import CALENDAR, WITH_SERIES


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_reference_rows(tables, statement):
    pdf = (
        connect_duckdb(tables)
        .sql(f"{WITH_SERIES} {statement}")
        .to_arrow_table()
        .to_pandas()
    )
    return pdf.sort_values(ZONE_HOUR).assign(year=lambda pdf: pdf.hourly.dt.year)


@pytest.fixture
def examples(tables):
    return query_reference_rows(tables, "SELECT * FROM examples")


def build_design_matrix(pdf):
    return np.column_stack([np.ones(len(pdf)), pdf[FEATURES]])


def fit(pdf):
    return np.linalg.lstsq(build_design_matrix(pdf), pdf[TARGETS], rcond=1e-12)[0]


def rmse(train, test):
    return np.sqrt(
        ((test[TARGETS] - build_design_matrix(test) @ fit(train)) ** 2).mean()
    )


def test_solver_handles_constant_and_collinear_features(spark):
    rows = [("line", [x, 2 * x, 7.0], [1 + 4 * x]) for x in map(float, range(9))] + [
        ("lone", [1.0, 2.0, 3.0], [5.0])
    ]
    samples_df = spark.createDataFrame(
        rows, "group string, inputs array<double>, targets array<double>"
    ).repartition(4)
    assert to_sorted_tuples(solve(factorize(samples_df), 3)) == [
        ("line", 9, [approx([1, 2, 1, 0])], approx([0], abs=1e-12)),
        ("lone", 1, [approx([5, 0, 0, 0])], [0]),
    ]


def test_coefficients_match_numpy(spark, tables, examples):
    train = examples[examples.year < 2024]
    result = forecasts.linear_coefficients(spark, tables).toArrow().to_pandas()
    coefficients = result.pivot(
        index="term", columns="target", values="coefficient"
    ).loc[["intercept", *FEATURES], TARGETS]
    assert coefficients.to_numpy() == approx(fit(train), rel=1e-6, abs=1e-10)
    assert set(result.train_rows) == {len(train)}


def test_coefficients_are_zero_for_empty_training_set(spark, empty_tables):
    assert (
        to_sorted_tuples(
            forecasts.linear_coefficients(spark, empty_tables),
            "coefficient",
            "train_rows",
        )
        == [(0, 0)] * 52
    )


def test_standardizing_and_reloading_preserve_predictions(spark, tables, examples):
    test = examples[examples.year == 2024]
    result = (
        forecasts.forecast_linear(spark, tables)
        .toArrow()
        .to_pandas()
        .pivot(index=ZONE_HOUR, columns="target")
    )
    assert result.actual[TARGETS].to_numpy() == approx(test[TARGETS].to_numpy())
    assert result.prediction[TARGETS].to_numpy() == approx(
        build_design_matrix(test) @ fit(examples[examples.year < 2024]), abs=1e-7
    )


def test_saved_model_scores_every_hour_with_weather(spark, tables, examples):
    weather_hours = query_reference_rows(
        tables, f"SELECT *, {CALENDAR} FROM weather_hours"
    ).dropna(subset=WEATHER_MEANS)
    result = (
        forecasts.batch_score(spark, tables)
        .toArrow()
        .to_pandas()
        .sort_values(ZONE_HOUR)
    )
    assert len(weather_hours) > len(examples)
    assert result[TARGETS].to_numpy() == approx(
        build_design_matrix(weather_hours) @ fit(examples[examples.year < 2024]),
        abs=1e-7,
    )


def test_each_zone_is_fitted_independently(spark, tables, examples):
    result = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(forecasts.forecast_linear_per_zone(spark, tables))
    }
    expected = {}
    for zone, zone_pdf in examples.groupby("country_code"):
        train = zone_pdf[zone_pdf.year < 2024]
        test = zone_pdf[zone_pdf.year == 2024]
        is_testable = len(test) and train.hourly.dt.month.nunique() >= 4
        for target in TARGETS if len(train) >= 50 else []:
            test_rmse = rmse(train, test)[target] if is_testable else None
            expected[zone, target] = approx(
                (len(train), rmse(train, train)[target], len(test), test_rmse)
            )
    assert result == expected and expected


def test_walk_forward_evaluates_each_year_with_model_fitted_on_prior_years(
    spark, sample_tables
):
    examples = query_reference_rows(sample_tables, "SELECT * FROM examples")
    result = to_sorted_tuples(forecasts.walk_forward_scores(spark, sample_tables))
    assert [row[:2] for row in result] == [
        (year, target) for year in range(2021, 2025) for target in sorted(TARGETS)
    ]
    for year, target, *metrics in result:
        train = examples[examples.year < year]
        test = examples[examples.year == year]
        errors = (test[TARGETS] - build_design_matrix(test) @ fit(train))[target]
        r2 = 1 - (errors**2).mean() / test[target].var(ddof=0)
        assert metrics == approx(
            [len(train), len(test), rmse(train, test)[target], errors.abs().mean(), r2]
        )
