"""Single-pass least squares for many groups and targets, using tall-and-skinny QR (Demmel et al., 2012).

Each batch of rows is reduced to the R factor of [1, inputs, targets], and factors are merged by stacking and
refactorizing them. Regardless of group size, a task holds only one batch of rows or a few small factors. Unlike the
normal equations, this stays accurate for nearly collinear features, such as calendar encodings over a few days.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt.models.family import ModelFamily, TrainingSet
from zonewatt.models.shards import Arrays, as_matrix

# A group's factors are merged in two stages: first in up to this many tasks, then in one.
_MERGE_TASKS = 512
# A feature is treated as constant if its standard deviation is below this fraction of its magnitude.
_CONSTANT_TOLERANCE = 1e-11
# Relative singular values of the normalized features below this cutoff are treated as exact collinearity.
_COLLINEARITY_TOLERANCE = 1e-8


def _compute_r_factor(matrix: np.ndarray) -> np.ndarray:
    r_factor = np.linalg.qr(matrix, mode="r")
    return np.pad(r_factor, [(0, matrix.shape[1] - len(r_factor)), (0, 0)])


def _factor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = np.hstack(
            [
                np.ones((batch.num_rows, 1)),
                as_matrix(batch["inputs"]),
                as_matrix(batch["targets"]),
            ]
        )
        groups = batch["group"].dictionary_encode()
        group_ids = groups.indices.to_numpy()
        row_counts = np.bincount(group_ids)
        group_matrices = np.split(
            matrix[np.argsort(group_ids, kind="stable")], row_counts.cumsum()[:-1]
        )
        factors = [
            _compute_r_factor(group_matrix).ravel() for group_matrix in group_matrices
        ]
        yield pa.record_batch(
            {"group": groups.dictionary, "rows": row_counts, "factor": factors}
        )


def _combine_factors(factors: pa.Table) -> tuple[int, np.ndarray]:
    flattened = as_matrix(factors["factor"])
    return int(factors["rows"].to_numpy().sum()), _compute_r_factor(
        flattened.reshape(-1, isqrt(flattened.shape[1]))
    )


def _merge_group_factors(factors: pa.Table) -> pa.Table:
    row_count, factor = _combine_factors(factors)
    return pa.table(
        {"group": factors["group"][:1], "rows": [row_count], "factor": [factor.ravel()]}
    )


def _solve_group(input_count: int, factors: pa.Table) -> pa.Table:
    row_count, factor = _combine_factors(factors)
    # The first row encodes the means; the remaining rows are the R factor of the centered columns.
    input_means, target_means = np.split(factor[0, 1:] / factor[0, 0], [input_count])
    inputs, targets = np.hsplit(factor[1:, 1:], [input_count])
    norms = np.linalg.norm(inputs, axis=0)
    is_varying = norms > _CONSTANT_TOLERANCE * row_count**0.5 * np.maximum(
        np.abs(input_means), 1
    )
    slopes = np.zeros((input_count, len(target_means)))
    scaled_slopes = np.linalg.lstsq(
        inputs[:, is_varying] / norms[is_varying],
        targets,
        rcond=_COLLINEARITY_TOLERANCE,
    )[0]
    slopes[is_varying] = scaled_slopes / norms[is_varying, None]
    return pa.table(
        {
            "group": factors["group"][:1],
            "train_rows": [row_count],
            "coefficients": [
                np.vstack([target_means - input_means @ slopes, slopes]).T.tolist()
            ],
            "train_rmse": [
                np.linalg.norm(targets - inputs @ slopes, axis=0) / row_count**0.5
            ],
        }
    )


def _group_type(df: DataFrame) -> str:
    return df.schema["group"].dataType.simpleString()


def factorize(samples_df: DataFrame) -> DataFrame:
    """Reduce rows of ``group``, ``inputs`` and ``targets`` to partial R factors (``group``, ``rows``, ``factor``).

    Factors can be regrouped before solving, for example to pool several years.
    """
    schema = f"group {_group_type(samples_df)}, rows long, factor array<double>"
    return samples_df.select("group", "inputs", "targets").mapInArrow(
        _factor_batches, schema
    )


def solve(factors_df: DataFrame, input_count: int) -> DataFrame:
    """Fit each ``group``, returning ``train_rows`` and per-target ``coefficients`` and ``train_rmse``.

    The intercept comes first. A constant input gets a coefficient of 0, and collinear inputs share their weight.
    """
    fit_schema = (
        "train_rows long, coefficients array<array<double>>, train_rmse array<double>"
    )
    return (
        factors_df.withColumn("task", F.pmod(F.xxhash64("factor"), F.lit(_MERGE_TASKS)))
        .groupBy("group", "task")
        .applyInArrow(
            _merge_group_factors, factors_df.select("group", "rows", "factor").schema
        )
        .groupBy("group")
        .applyInArrow(
            lambda merged: _solve_group(input_count, merged),
            f"group {_group_type(factors_df)}, {fit_schema}",
        )
    )


def linear_prediction_column(coefficients: Sequence[str]) -> Column:
    """Build an arithmetic prediction expression over ``inputs``. Coefficients are SQL expressions, intercept first."""
    intercept, *slopes = coefficients
    return F.expr(
        " + ".join(
            [intercept, *(f"{slope} * inputs[{i}]" for i, slope in enumerate(slopes))]
        )
    )


@dataclass(frozen=True)
class Linear(ModelFamily):
    """Ordinary least squares with an intercept and no regularization."""

    def fit(self, data: TrainingSet) -> Arrays:
        solution = solve(
            factorize(data.train.withColumn("group", F.lit(0))), data.input_count
        ).first()
        return {"coefficients": np.array(solution.coefficients)}

    def outputs(self, spark: SparkSession, parameters: Arrays) -> Column:
        coefficients = parameters["coefficients"].tolist()
        return F.array(
            *(
                linear_prediction_column([f"double('{value!r}')" for value in row])
                for row in coefficients
            )
        )
