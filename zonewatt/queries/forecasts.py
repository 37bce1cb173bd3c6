"""Train capacity factor and net load forecasts on historical years and evaluate them on the latest year.

Tabular models use weather features from the predicted hour, so their metrics assume that weather is known.
Keyword ``settings`` override the model family's hyperparameters; the defaults train the full-size models.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt.columns import QUANTILE_LEVELS, TARGETS, ZONE_HOUR
from zonewatt.models.epochs import get_best_epoch
from zonewatt.models.forecaster import ModelSpec
from zonewatt.operators.features import is_complete_example
from zonewatt.periods import (
    HISTORY_YEARS,
    TEST_YEAR,
    TRAIN_ONLY,
    TRAIN_TEST,
    TRAIN_VALID,
    TRAIN_VALID_TEST,
    Splits,
    YearsLike,
)
from zonewatt.plans import linear_studies, relations, selection
from zonewatt.plans.end_to_end import ForecastRun
from zonewatt.plans.experiment import Experiment
from zonewatt.plans.net_load_forecast import run_net_load_forecast
from zonewatt.plans.scoring import score_weather
from zonewatt.session import materialize, new_scratch_path
from zonewatt.sources.inputs import Inputs

LEDGER_LEVELS = tuple(QUANTILE_LEVELS.values())


def _experiment(
    spark: SparkSession, folder: str, output: str | None, splits: Splits
) -> Experiment:
    return Experiment.prepare(
        Inputs(spark, folder), output or new_scratch_path(spark, "experiment"), splits
    )


def _read_examples(spark: SparkSession, folder: str, splits: Splits) -> DataFrame:
    return relations.build_training_frame(Inputs(spark, folder), splits).filter(
        is_complete_example()
    )


def _train_and_predict(experiment: Experiment, name: str, spec: ModelSpec) -> DataFrame:
    experiment.train(name, spec)
    level_columns = ["alpha"] if spec.levels else []
    return experiment.test_pairs([name]).select(
        *ZONE_HOUR, "target", *level_columns, "actual", "prediction"
    )


def forecast_linear(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    splits: Splits = TRAIN_TEST,
) -> DataFrame:
    """Train an ordinary least squares model and return test-year predictions with actuals."""
    return _train_and_predict(
        _experiment(spark, folder, output, splits), "linear", ModelSpec.of("linear")
    )


def forecast_forest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    splits: Splits = TRAIN_TEST,
    **settings: Any,
) -> DataFrame:
    """Train a random forest and return test-year predictions with actuals."""
    spec = ModelSpec.of("forest", **settings)
    return _train_and_predict(
        _experiment(spark, folder, output, splits), "forest", spec
    )


def forecast_boosting(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    splits: Splits = TRAIN_TEST,
    **settings: Any,
) -> DataFrame:
    """Train gradient-boosted trees and return test-year predictions with actuals."""
    spec = ModelSpec.of("boosting", **settings)
    return _train_and_predict(
        _experiment(spark, folder, output, splits), "boosting", spec
    )


def forecast_quantile_boosting(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    splits: Splits = TRAIN_TEST,
    levels: Sequence[float] = LEDGER_LEVELS,
    **settings: Any,
) -> DataFrame:
    """Train a booster per level and target, and return test-year quantiles before and after crossing correction."""
    name = "quantile_boosting"
    spec = ModelSpec.of("boosting", levels, **settings)
    experiment = _experiment(spark, folder, output, splits)
    join_keys = [*ZONE_HOUR, "target", "alpha"]
    corrected_df = _train_and_predict(experiment, name, spec)
    raw_df = experiment.test_pairs([name], raw=True).select(
        *join_keys, F.col("prediction").alias("raw_prediction")
    )
    return corrected_df.join(raw_df, join_keys).select(
        *join_keys, "actual", "raw_prediction", "prediction"
    )


def forecast_mlp(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    splits: Splits = TRAIN_VALID_TEST,
    **settings: Any,
) -> DataFrame:
    """Train an MLP with early stopping and return test-year predictions with actuals."""
    spec = ModelSpec.of("mlp", **settings)
    return _train_and_predict(_experiment(spark, folder, output, splits), "mlp", spec)


def forecast_quantile_mlp(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    splits: Splits = TRAIN_VALID_TEST,
    levels: Sequence[float] = LEDGER_LEVELS,
    **settings: Any,
) -> DataFrame:
    """Train an MLP with one head per quantile level and return non-crossing test-year quantiles with actuals."""
    spec = ModelSpec.of("mlp", levels, **settings)
    return _train_and_predict(
        _experiment(spark, folder, output, splits), "quantile_mlp", spec
    )


def forecast_attention(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    splits: Splits = TRAIN_VALID_TEST,
    **settings: Any,
) -> DataFrame:
    """Return test-year predictions from a self-attention network using only the previous 24 examples' features."""
    spec = ModelSpec.of("attention", **settings)
    return _train_and_predict(
        _experiment(spark, folder, output, splits), "attention", spec
    )


def forecast_net_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    train_years: YearsLike = (2020, 2023),
    test_years: YearsLike = TEST_YEAR,
    levels: Sequence[float] = LEDGER_LEVELS,
) -> DataFrame:
    """Return test-year quantile forecasts of net load (demand minus solar and wind) in MW, with actuals."""
    inputs = Inputs(spark, folder)
    output = output or new_scratch_path(spark, "net-load-forecast")
    return run_net_load_forecast(
        inputs, output, train_years=train_years, test_years=test_years, levels=levels
    )[0]


def training_history(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    splits: Splits = TRAIN_VALID,
    **settings: Any,
) -> DataFrame:
    """Fit an MLP and return its training and validation loss per epoch, flagging the best epoch."""
    spec = ModelSpec.of("mlp", **settings)
    experiment = _experiment(spark, folder, output, splits)
    experiment.fit("mlp", spec)
    history = experiment.history("mlp")
    row_counts = [experiment.example_rows[split] for split in ("train", "valid")]
    best_epoch = get_best_epoch(history)
    return spark.createDataFrame(
        [
            (
                e.epoch,
                *row_counts,
                e.train_loss,
                e.valid_loss,
                e.improved,
                e is best_epoch,
            )
            for e in history
        ],
        "epoch int, train_rows long, valid_rows long, train_loss double, valid_loss double, "
        "improved boolean, is_best boolean",
    )


def model_family_comparison(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    splits: Splits = TRAIN_VALID_TEST,
) -> DataFrame:
    """Train all five model families on the same dataset and rank them by test-year accuracy per target."""
    return selection.compare_models(_experiment(spark, folder, output, splits))


def boosting_parameter_search(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    max_depths: Sequence[int] = (3, 5),
    learning_rates: Sequence[float] = (0.05, 0.1),
) -> DataFrame:
    """Tune depth and learning rate for the combined capacity factor on the validation year. No test data is read."""
    experiment = _experiment(spark, folder, output, TRAIN_VALID)
    return selection.search_boosting(
        experiment, "selected_boosting", max_depths, learning_rates
    )


def save_linear_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> Experiment:
    """Fit the pooled linear model on the training years and save it as ``linear`` in an experiment."""
    experiment = _experiment(spark, folder, output, TRAIN_ONLY)
    experiment.fit("linear", ModelSpec.of("linear"))
    return experiment


def batch_score(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the linear model, then load it to score every zone-hour that has weather data."""
    experiment = save_linear_model(spark, folder, output)
    score_weather(
        Inputs(spark, folder),
        experiment.model_path("linear"),
        experiment.predictions,
        "linear",
    )
    return experiment.predictions.read(["linear"]).select(*ZONE_HOUR, *TARGETS)


def linear_coefficients(
    spark: SparkSession, folder: str, train_years: YearsLike = (2020, 2023)
) -> DataFrame:
    """Return the linear model's coefficients for each feature and capacity factor."""
    return linear_studies.coefficients(
        _read_examples(spark, folder, Splits(train_years))
    )


def forecast_linear_per_zone(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    splits: Splits = TRAIN_TEST,
) -> DataFrame:
    """Fit, save and score a separate linear model for every zone."""
    examples_df = materialize(_read_examples(spark, folder, splits))
    split_col = F.col("split")
    models_table = linear_studies.zone_models_table(
        spark, output or new_scratch_path(spark, "zone-models")
    )
    models_table.replace(
        linear_studies.fit_per_zone(examples_df.filter(split_col == "train"))
    )
    return linear_studies.score_per_zone(
        models_table.read(), examples_df.filter(split_col == "test")
    )


def walk_forward_scores(
    spark: SparkSession, folder: str, years: YearsLike = HISTORY_YEARS
) -> DataFrame:
    """Run walk-forward validation of the linear model, training only on the years before each test year."""
    return linear_studies.evaluate_walk_forward(
        materialize(_read_examples(spark, folder, Splits(years))), years
    )


def landed_to_scorecard(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest, build features, train, publish and score in one run, resuming from the first incomplete stage."""
    return ForecastRun(
        Inputs(spark, folder), output or new_scratch_path(spark, "run")
    ).run()
