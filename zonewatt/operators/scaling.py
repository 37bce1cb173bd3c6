"""Standardize columns using the mean and population standard deviation of the training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.columns import FEATURES, TARGETS
from zonewatt.functions.values import quote_identifier

# Relative tolerance for treating a column as constant. Smaller variation is only floating-point error.
_CONSTANT_TOLERANCE = 1e-14


def compute_column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``value_count``, ``mean`` and ``scale`` in a single pass, returning one row per ``column_name``.

    The scale is the population standard deviation, or 1 for a constant column. Nulls are ignored.
    """
    # An all-null row keeps every column in the result when the input is empty, without affecting any statistic.
    padded_df = df.select(*columns).unionByName(
        df.sparkSession.range(1).select(), allowMissingColumns=True
    )
    is_constant = F.max("value") - F.min("value") <= _CONSTANT_TOLERANCE * F.abs(
        F.max("value")
    )
    return (
        padded_df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name")
        .agg(
            F.count("value").alias("value_count"),
            F.avg("value").alias("mean"),
            F.when(is_constant, 1.0).otherwise(F.stddev_pop("value")).alias("scale"),
        )
    )


def _to_sql_literal(value: float | None) -> str:
    return "NULL" if value is None else f"double('{value!r}')"


@dataclass(frozen=True)
class Scaler:
    """Standard scaler that applies each column's mean and scale as literals to avoid a join."""

    means: dict[str, float | None]
    scales: dict[str, float | None]

    @classmethod
    def from_statistics(cls, statistics: DataFrame) -> Scaler:
        """Build a scaler from ``compute_column_statistics`` output, freshly computed or read from a table."""
        rows = statistics.collect()
        return cls(
            {row.column_name: row.mean for row in rows},
            {row.column_name: row.scale for row in rows},
        )

    @classmethod
    def fit(
        cls, training_df: DataFrame, columns: Sequence[str] = (*FEATURES, *TARGETS)
    ) -> Scaler:
        return cls.from_statistics(compute_column_statistics(training_df, columns))

    def standardized(self, name: str) -> Column:
        return F.expr(
            f"({quote_identifier(name)} - {_to_sql_literal(self.means[name])}) / {_to_sql_literal(self.scales[name])}"
        )

    def standardize(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return df.withColumns({name: self.standardized(name) for name in columns})

    def restore(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Invert ``standardize``, for example to convert model outputs back to capacity factors."""
        return df.withColumns(
            {
                name: F.col(name) * self.scales[name] + self.means[name]
                for name in columns
            }
        )


def standardize_splits(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Standardize all features and targets, except test-split targets, which stay unscaled for evaluation."""
    is_test = F.col("split") == "test"
    targets = {
        name: F.when(is_test, F.col(name)).otherwise(scaler.standardized(name))
        for name in TARGETS
    }
    return scaler.standardize(df, FEATURES).withColumns(targets)
