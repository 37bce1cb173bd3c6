"""Linear regression analyses: feature coefficients, per-zone models and yearly walk-forward evaluation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from zonewatt import schemas
from zonewatt.columns import FEATURES, HOUR, TARGETS, ZONE, ZONE_HOUR
from zonewatt.functions.time import utc_date, utc_year
from zonewatt.functions.values import stack_rows
from zonewatt.models.linear import factorize, linear_prediction_column, solve
from zonewatt.operators import evaluation
from zonewatt.periods import Years, YearsLike
from zonewatt.schemas import DOUBLE, LONG, STRING, required
from zonewatt.sources.table import Table

TERMS = ["intercept", *FEATURES]


def _build_samples(examples: DataFrame, group_key: Column) -> DataFrame:
    arrays = [F.array(*FEATURES).alias("inputs"), F.array(*TARGETS).alias("targets")]
    return examples.select(*ZONE_HOUR, group_key.alias("group"), *arrays)


def _build_prediction_pairs(
    samples_with_fits: DataFrame, id_columns: list[str]
) -> DataFrame:
    def build_pair(target_index: int) -> dict[str, Column]:
        coefficient_exprs = [
            f"coefficients[{target_index}][{term_index}]"
            for term_index in range(len(TERMS))
        ]
        return {
            "actual": F.col("targets")[target_index],
            "prediction": linear_prediction_column(coefficient_exprs),
        }

    pairs = {name: build_pair(i) for i, name in enumerate(TARGETS)}
    return samples_with_fits.select(*id_columns, stack_rows("target", pairs))


def _explode_targets(column: str) -> Column:
    return stack_rows(
        "target", {name: {column: F.col(column)[i]} for i, name in enumerate(TARGETS)}
    )


def coefficients(examples: DataFrame) -> DataFrame:
    """Return the pooled least-squares coefficients in the original feature units, one row per target and term."""
    fit = solve(factorize(_build_samples(examples, F.lit(0))), len(FEATURES))
    # Empty input produces no fit, but the global aggregation still returns one row, with all coefficients zero.
    fit = fit.agg(
        F.zeroifnull(F.first("train_rows")).alias("train_rows"),
        F.first("coefficients").alias("fit"),
    )
    terms = {
        term: {"coefficient": F.zeroifnull(F.col("fit")[i])}
        for i, term in enumerate(TERMS)
    }
    return fit.select("train_rows", _explode_targets("fit")).select(
        "target", stack_rows("term", terms), "train_rows"
    )


def zone_models_table(spark: SparkSession, path: str) -> Table:
    """Return the table of per-zone linear models. ``coefficients`` holds one array per target, in ``TERMS`` order."""
    schema = schemas.schema(
        required(STRING, ZONE),
        required(LONG, "train_rows", "train_months"),
        required(ArrayType(ArrayType(DOUBLE)), "coefficients"),
        required(ArrayType(DOUBLE), "train_rmse"),
    )
    return Table(spark, path, schema)


def fit_per_zone(examples: DataFrame, min_rows: int = 50) -> DataFrame:
    """Fit a model for each zone with at least ``min_rows`` examples, returning rows for ``zone_models_table``."""
    # Repartitioning by zone and year yields few factors per zone and limits each task to 8,784 rows per key.
    repartitioned = examples.repartition(ZONE, utc_year(HOUR)).sortWithinPartitions(
        ZONE
    )
    fits = solve(
        factorize(_build_samples(repartitioned, F.col(ZONE))), len(FEATURES)
    ).withColumnRenamed("group", ZONE)
    month_counts = examples.groupBy(ZONE).agg(
        F.count_distinct(F.month(utc_date(HOUR))).alias("train_months")
    )
    return fits.filter(F.col("train_rows") >= min_rows).join(month_counts, ZONE)


def score_per_zone(
    models: DataFrame, test_examples: DataFrame, min_months: int = 4
) -> DataFrame:
    """Return the training and test RMSE of each zone's model per target.

    For a model trained on fewer than ``min_months`` distinct calendar months, the calendar features are collinear.
    Its predictions for other months are arbitrary, so its ``test_rmse`` is null.
    """
    samples = _build_samples(test_examples, F.col(ZONE)).join(
        models.select(ZONE, "coefficients"), ZONE
    )
    test_scores = evaluation.scores(
        _build_prediction_pairs(samples, [ZONE]), [ZONE, "target"], "test_rows"
    )
    train_scores = models.select(
        ZONE, "train_rows", "train_months", _explode_targets("train_rmse")
    )
    return train_scores.join(test_scores, [ZONE, "target"], "left").select(
        ZONE,
        "target",
        "train_rows",
        "train_rmse",
        F.zeroifnull("test_rows").alias("test_rows"),
        F.when(F.col("train_months") >= min_months, F.col("rmse")).alias("test_rmse"),
    )


def evaluate_walk_forward(examples: DataFrame, test_years: YearsLike) -> DataFrame:
    """Score each test year with a pooled model fitted on all earlier examples.

    Each year is factorized once, and its factors are reused for every later test year. ``examples`` is read twice.
    """
    samples = _build_samples(examples, utc_year(HOUR))
    later_years = F.filter(
        F.lit(list(Years.of(test_years))), lambda year: year > F.col("group")
    )
    fits = solve(
        factorize(samples).withColumn("group", F.explode(later_years)), len(FEATURES)
    )
    # Safe to broadcast: one row per test year.
    pairs = _build_prediction_pairs(
        samples.join(F.broadcast(fits), "group"), ["group", "train_rows"]
    )
    scores = evaluation.scores(pairs, ["group", "target", "train_rows"], "test_rows")
    return scores.withColumnRenamed("group", "test_year")
