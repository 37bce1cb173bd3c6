"""Tests for conformal prediction intervals on saved forecasts and for the net load prediction interval."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    append_input_file,
    read_input,
    to_sorted_tuples,
)
from zonewatt.columns import WEATHER_MEANS
from zonewatt.models.net_load import NetLoadModel
from zonewatt.operators import conformal
from zonewatt.operators.ordered import kth_smallest
from zonewatt.plans.net_load_forecast import run_net_load_forecast
from zonewatt.queries.shared_sql import WITH_SERIES
from zonewatt.sources.inputs import Inputs

YEARS = {"train_years": (2020, 2023), "test_years": 2024}
HOURLY_NET_LOAD_SQL = f"""{WITH_SERIES}
SELECT country_code, hourly, net_load_mw AS actual_mw, year(hourly) = 2024 AS is_test,
       net_load_mw + {" + ".join(WEATHER_MEANS)} IS NOT NULL AS complete
FROM net_hours JOIN weather_hours USING (country_code, hourly) WHERE year(hourly) BETWEEN 2020 AND 2024"""


def test_kth_smallest_is_exact_for_ties_zeros_and_adjacent_floats(spark):
    rng = np.random.default_rng(1)
    series = {
        "spread": rng.lognormal(0, 20, 500),
        "tied": rng.integers(0, 3, 60).astype(float),
        "zeros": np.zeros(40),
        "adjacent": 1 + rng.permutation(300) * np.finfo(float).eps,
        "infinite": np.array([1.0] * 29 + [np.inf]),
    }
    data = [(key, float(value)) for key, values in series.items() for value in values]
    data = spark.createDataFrame(
        [*data, ("short", 1.0), ("tied", None)], "key string, value double"
    )
    result_df = kth_smallest(data, ["key"], "value", lambda count: F.lit(30))
    assert dict(to_sorted_tuples(result_df)) == {
        key: np.sort(values)[29] for key, values in series.items()
    }


def test_margin_requires_enough_residuals_and_integer_rank_is_not_rounded_up(spark):
    rows = [
        (f"n{count}", "solar", float(error), 0.0)
        for count in (1, 2, 99)
        for error in range(1, count + 1)
    ]
    pairs_df = spark.createDataFrame(
        rows, "model string, target string, actual double, prediction double"
    )
    assert 0.55 * 100 > 55
    assert to_sorted_tuples(
        conformal.compute_margins(pairs_df, 0.55), "model", "margin"
    ) == [("n2", 2), ("n99", 55)]
    with pytest.raises(ValueError, match="between 0 and 1"):
        conformal.compute_margins(pairs_df, 80)


def test_net_load_interval_beats_per_zone_quantile_baseline(
    spark, sample_tables, tmp_path
):
    predictions_df, report = run_net_load_forecast(
        Inputs(spark, sample_tables), str(tmp_path), **YEARS
    )
    hourly_pdf = connect_duckdb(sample_tables).sql(HOURLY_NET_LOAD_SQL).df()
    train_pdf, test_pdf = (
        hourly_pdf[hourly_pdf.complete & (hourly_pdf.is_test == is_test)]
        for is_test in (False, True)
    )
    expected_pdf = test_pdf[test_pdf.country_code.isin(train_pdf.country_code)][
        ["country_code", "hourly", "actual_mw"]
    ]
    medians_df = predictions_df.where("alpha = 0.5").select(*expected_pdf.columns)
    assert_same_rows(
        medians_df, pa.Table.from_pandas(expected_pdf, preserve_index=False)
    )

    predictions_pdf = (
        predictions_df.toArrow()
        .to_pandas()
        .sort_values(["country_code", "hourly", "alpha"])
    )
    levels = np.array([0.1, 0.5, 0.9])
    actual = predictions_pdf.actual_mw.to_numpy().reshape(-1, 3)
    predicted = predictions_pdf.prediction_mw.to_numpy().reshape(-1, 3)
    baseline = (
        train_pdf.groupby("country_code")
        .actual_mw.quantile(levels)
        .unstack()
        .loc[predictions_pdf.country_code[::3]]
        .to_numpy()
    )
    model_loss, baseline_loss = (
        ((levels - (actual < forecast)) * (actual - forecast)).sum()
        for forecast in (predicted, baseline)
    )
    assert (np.diff(predicted) >= 0).all() and model_loss < 0.6 * baseline_loss
    assert report.coverage == pytest.approx(
        np.mean((predicted[:, 0] <= actual[:, 0]) & (actual[:, 0] <= predicted[:, 2]))
    )
    assert 0.6 < report.coverage < 0.95 and report.nominal_coverage == 0.8
    assert (report.train_rows, report.incomplete_rows) == (
        len(train_pdf),
        (~hourly_pdf.complete).sum(),
    )


def test_net_load_fit_has_no_test_year_leakage_and_reports_unseen_zones(
    spark, tiny_tables, tmp_path
):
    for name in ("weather", "load", "generation"):
        table = read_input(tiny_tables, name)
        is_test = pc.equal(pc.year(table["time_stamp"]), 2024)
        zones = pc.if_else(is_test, "NEW", table["country_code"])
        append_input_file(
            tmp_path / "moved",
            name,
            table.set_column(
                table.column_names.index("country_code"), "country_code", zones
            ),
        )
    run_net_load_forecast(Inputs(spark, tiny_tables), f"{tmp_path}/a", **YEARS)
    predictions_df, report = run_net_load_forecast(
        Inputs(spark, tmp_path / "moved"), f"{tmp_path}/b", **YEARS
    )
    model_a, model_b = (
        NetLoadModel.load(spark, f"{tmp_path}/{run}/model") for run in "ab"
    )
    assert all(
        np.allclose(values, model_b.parameters[name])
        for name, values in model_a.parameters.items()
    )
    assert model_a.errors == pytest.approx(
        model_b.errors
    ) and model_a.growth.rates == pytest.approx(model_b.growth.rates)
    assert_same_rows(model_a.sizes, model_b.sizes)
    assert (
        predictions_df.isEmpty()
        and report.untrained_zones == 1
        and report.untrained_rows
        and report.coverage is None
    )


def test_empty_input_produces_no_net_load_predictions(spark, empty_tables, tmp_path):
    predictions_df, report = run_net_load_forecast(
        Inputs(spark, empty_tables), str(tmp_path), **YEARS
    )
    assert predictions_df.isEmpty() and report.train_rows == 0
