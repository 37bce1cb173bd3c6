"""Tests for full-size models on realistic tables: held-out accuracy, persistence, resuming and argument validation."""

from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pytest
from pytest import approx

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    append_input_file,
    read_input,
    to_sorted_tuples,
    stop_before_publishing,
)
from zonewatt.columns import COMBINED_FACTOR, TARGETS, ZONE_HOUR
from zonewatt.models.forecaster import Forecaster, ModelSpec
from zonewatt.periods import TRAIN_TEST
from zonewatt.plans.experiment import Experiment, run_forecast
from zonewatt.queries import forecasts
from zonewatt.queries.shared_sql import WITH_SERIES
from zonewatt.sources.inputs import Inputs


@pytest.fixture(scope="module")
def examples(sample_tables):
    return (
        connect_duckdb(sample_tables)
        .sql(f"{WITH_SERIES} SELECT * FROM examples")
        .to_arrow_table()
        .to_pandas()
    )


@pytest.fixture(scope="module")
def compared(spark, sample_tables, tmp_path_factory):
    """Train all five model families and return the experiment directory and the comparison table."""
    experiment_dir = str(tmp_path_factory.mktemp("comparison"))
    return (
        experiment_dir,
        forecasts.model_family_comparison(
            spark, sample_tables, experiment_dir
        ).toArrow(),
    )


def test_every_model_family_explains_most_test_year_variance(compared, examples):
    scores_pdf = compared[1].to_pandas()
    rows_per_zone = examples[examples.split == "test"].groupby("country_code").size()
    assert (
        len(scores_pdf) == 20
        and scores_pdf.r2.min() > 0.6
        and (scores_pdf.mae <= scores_pdf.rmse).all()
    )
    assert set(scores_pdf[scores_pdf.model != "attention"].test_rows) == {
        rows_per_zone.sum()
    }
    assert set(scores_pdf[scores_pdf.model == "attention"].test_rows) == {
        (rows_per_zone - 24).clip(0).sum()
    }
    assert (scores_pdf.groupby("target").rmse.rank() == scores_pdf.rmse_rank).all()


def test_restarted_comparison_does_not_retrain(spark, sample_tables, compared):
    with stop_before_publishing():
        assert_same_rows(
            forecasts.model_family_comparison(spark, sample_tables, compared[0]),
            compared[1],
        )


@pytest.mark.parametrize("name", ["forest", "boosting", "mlp", "attention"])
def test_forecast_beats_mean_baseline_and_saved_model_reproduces_it(
    spark, sample_tables, compared, examples, name
):
    experiment = Experiment(spark, compared[0])
    query = getattr(forecasts, f"forecast_{name}")
    result_pdf = (
        query(spark, sample_tables, compared[0], forecasts.TRAIN_VALID_TEST)
        .toArrow()
        .to_pandas()
    )
    for target, target_pdf in result_pdf.groupby("target"):
        baseline_errors = (
            target_pdf.actual - examples[examples.split == "train"][target].mean()
        )
        assert np.linalg.norm(
            target_pdf.actual - target_pdf.prediction
        ) < 0.6 * np.linalg.norm(baseline_errors)
    reproduced_df = Forecaster.load(spark, experiment.model_path(name)).predict(
        experiment.examples("test").drop(*TARGETS)
    )
    assert_same_rows(
        reproduced_df,
        experiment.predictions.read([name]).select(reproduced_df.columns),
        tolerance=1e-6,
    )


@pytest.mark.parametrize(
    "name, settings, splits",
    [
        ("forest", {}, ["train", "valid"]),
        ("boosting", {}, ["train", "valid"]),
        ("mlp", {"replicas": 8}, ["train"]),
    ],
)
def test_fresh_fit_on_default_years_beats_mean_baseline(
    spark, sample_tables, examples, tmp_path, name, settings, splits
):
    query = getattr(forecasts, f"forecast_{name}")
    result_pdf = (
        query(spark, sample_tables, str(tmp_path), **settings).toArrow().to_pandas()
    )
    train_pdf = examples[examples.split.isin(splits)]
    assert Experiment(spark, tmp_path).example_rows["train"] == len(train_pdf)
    for target, target_pdf in result_pdf.groupby("target"):
        baseline_errors = target_pdf.actual - train_pdf[target].mean()
        assert np.linalg.norm(
            target_pdf.actual - target_pdf.prediction
        ) < 0.6 * np.linalg.norm(baseline_errors)


def test_training_history_follows_early_stopping_rule(
    spark, sample_tables, compared, examples
):
    history = to_sorted_tuples(
        forecasts.training_history(
            spark, sample_tables, compared[0], forecasts.TRAIN_VALID_TEST
        )
    )
    best_loss, best_epoch = np.inf, 0
    for expected_epoch, (
        epoch,
        train_rows,
        valid_rows,
        _,
        valid_loss,
        improved,
        _,
    ) in enumerate(history, start=1):
        assert (epoch, improved) == (expected_epoch, valid_loss < best_loss - 0.0001)
        assert [train_rows, valid_rows] == list(
            examples.split.value_counts()[["train", "valid"]]
        )
        best_loss, best_epoch = (
            (valid_loss, epoch) if improved else (best_loss, best_epoch)
        )
    assert len(history) == min(best_epoch + 10, 100) and best_loss < 0.4
    assert [row[0] for row in history if row[-1]] == [best_epoch]


@pytest.mark.parametrize(
    "query", [forecasts.forecast_quantile_boosting, forecasts.forecast_quantile_mlp]
)
def test_quantiles_are_monotonic_sharp_and_approximately_calibrated(
    spark, sample_tables, examples, query
):
    result_pdf = (
        query(spark, sample_tables)
        .toArrow()
        .to_pandas()
        .sort_values([*ZONE_HOUR, "target", "alpha"])
    )
    assert len(result_pdf) == 12 * (examples.split == "test").sum()
    actual, levels, predicted = (
        result_pdf[["actual", "alpha", "prediction"]].to_numpy().T.reshape(3, -1, 4, 3)
    )
    assert (np.diff(predicted) >= 0).all()
    if "raw_prediction" in result_pdf:
        assert (
            np.sort(result_pdf.raw_prediction.to_numpy().reshape(-1, 4, 3)) == predicted
        ).all()

    def compute_pinball_loss(prediction):
        return np.maximum(
            levels * (actual - prediction), (levels - 1) * (actual - prediction)
        ).sum()

    baseline = (
        examples[examples.split == "train"][sorted(TARGETS)]
        .quantile([0.1, 0.5, 0.9])
        .to_numpy()
        .T
    )
    assert compute_pinball_loss(predicted) < 0.6 * compute_pinball_loss(baseline)
    assert (
        0.7
        < (
            (predicted[..., 0] <= actual[..., 0])
            & (actual[..., 0] <= predicted[..., 2])
        ).mean()
        < 0.95
    )


def test_parameter_search_saves_best_candidate_and_excludes_test_year(
    spark, sample_tables, examples, tmp_path
):
    trials_pdf = (
        forecasts.boosting_parameter_search(spark, sample_tables, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    validation_targets = examples[examples.split == "valid"].sort_values(ZONE_HOUR)[
        COMBINED_FACTOR
    ]
    assert (
        len(trials_pdf) == 4
        and trials_pdf.valid_rmse.max() < 0.6 * validation_targets.std()
    )
    assert list(trials_pdf[trials_pdf.selected].valid_rmse) == [
        trials_pdf.valid_rmse.min()
    ]
    experiment = Experiment(spark, tmp_path)
    assert set(experiment.example_rows) == {"train", "valid"}
    predictions_df = Forecaster.load(
        spark, experiment.model_path("selected_boosting")
    ).predict(experiment.examples("valid"))
    errors = validation_targets - [row[-1] for row in to_sorted_tuples(predictions_df)]
    assert np.sqrt((errors**2).mean()) == approx(trials_pdf.valid_rmse.min())


def test_model_fit_has_no_test_year_leakage(spark, tiny_tables, tmp_path):
    altered_dir = tmp_path / "altered"
    for name in ("weather", "capacity"):
        append_input_file(altered_dir, name, read_input(tiny_tables, name))
    generation = read_input(tiny_tables, "generation")
    solar = pc.if_else(
        pc.equal(pc.year(generation["time_stamp"]), 2024),
        1e9,
        generation["solar_generation"],
    )
    append_input_file(
        altered_dir, "generation", generation.set_column(3, "solar_generation", solar)
    )
    models = []
    for input_dir in (tiny_tables, altered_dir):
        experiment_dir = tmp_path / f"of {Path(input_dir).name}"
        experiment, _ = run_forecast(
            Inputs(spark, input_dir),
            experiment_dir,
            "linear",
            train_years=(2020, 2023),
            test_years=2024,
        )
        models.append(Forecaster.load(spark, experiment.model_path("linear")))
    assert models[0].scaler.means == approx(models[1].scaler.means)
    assert models[0].parameters["coefficients"] == approx(
        models[1].parameters["coefficients"]
    )


def test_report_counts_incomplete_rows_and_quantile_crossings(
    spark, awkward_tables, tmp_path
):
    years = {"train_years": (2020, 2022), "valid_years": 2023, "test_years": 2024}
    inputs = Inputs(spark, awkward_tables)
    experiment, report = run_forecast(
        inputs, tmp_path, "mlp", levels=[0.6, 0.4], max_epochs=1, **years
    )
    skipped_counts_sql = f"{WITH_SERIES} SELECT split, count(*) FROM (FROM frame EXCEPT FROM examples) GROUP BY ALL"
    assert report.skipped_rows == dict(
        connect_duckdb(awkward_tables).sql(skipped_counts_sql).fetchall()
    )
    quantile_rows = to_sorted_tuples(
        experiment.test_pairs(raw=True), *ZONE_HOUR, "target", "alpha", "prediction"
    )
    raw_predictions = np.array([row[-1] for row in quantile_rows])
    assert (
        report.crossed_forecasts
        == (raw_predictions[::2] > raw_predictions[1::2]).sum()
        > 0
    )


@pytest.mark.parametrize(
    "model_type, arguments, message",
    [
        ("kriging", {}, "model type must be one of"),
        ("linear", {"levels": [0.5]}, "cannot predict quantiles"),
        ("forest", {"levels": [0.5]}, "cannot predict quantiles"),
        ("boosting", {"levels": [0.5, 1]}, "between 0 and 1"),
        ("boosting", {"depth": 3}, "no settings"),
        ("forest", {"max_bins": 1000}, "max_bins"),
        ("attention", {"heads": 5}, "multiple of the number of heads"),
        ("linear", {"test_years": 2023}, "overlap"),
        ("linear", {"train_years": 1999}, "nothing to train"),
        ("mlp", {}, "needs validation"),
    ],
)
def test_rejects_invalid_arguments(
    spark, tiny_tables, tmp_path, model_type, arguments, message
):
    arguments = {"train_years": (2020, 2023), "test_years": 2024} | arguments
    with pytest.raises(ValueError, match=message):
        run_forecast(Inputs(spark, tiny_tables), tmp_path, model_type, **arguments)


def test_rejects_reusing_directory_or_model_name_with_different_settings(
    spark, sample_tables, compared
):
    with pytest.raises(ValueError, match="use a new folder"):
        Experiment.prepare(Inputs(spark, sample_tables), compared[0], TRAIN_TEST)
    with pytest.raises(ValueError, match="use a new name"):
        Experiment(spark, compared[0]).train("forest", ModelSpec.of("forest", trees=5))
