"""Validation rules for rows and batches submitted to the forecast ledger.

Submissions are unvalidated input and may be heavily skewed by key or batch. Per-key statistics are therefore
aggregated first and joined back with a salted join, never computed with a window partitioned by key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.columns import FORECASTS, LEDGER_KEY, QUANTILES, TIME
from zonewatt.functions.documents import is_json
from zonewatt.functions.time import is_hour_aligned
from zonewatt.functions.values import (
    all_matching_labels,
    any_null,
    first_matching_label,
)
from zonewatt.operators.keyed import salted_left_join

ACCEPTED = "accepted"


def row_violation_conditions() -> dict[str, Column]:
    """Map each row-level rule to a condition that is true when the rule is violated.

    A comparison with a null quantile passes, as it does in a SQL CHECK constraint.
    """
    low, median, high = map(F.col, QUANTILES)
    situation = F.col("situation")
    return {
        "required": any_null([*LEDGER_KEY, *FORECASTS]),
        "hour_aligned": ~is_hour_aligned(TIME),
        "quantile_order": (low > median) | (median > high),
        "json": situation.isNotNull() & ~is_json(situation),
    }


def compute_key_stats(
    submissions: DataFrame, ledger: DataFrame, order: str
) -> DataFrame:
    """Compute ``offer_count``, ``first_offer`` (the minimum ``order``) and the ``stored`` flag per submitted key."""
    keys = submissions.dropna(subset=LEDGER_KEY).groupBy(*LEDGER_KEY)
    key_stats = keys.agg(
        F.count("*").alias("offer_count"), F.min(order).alias("first_offer")
    )
    return key_stats.join(
        ledger.select(*LEDGER_KEY, F.lit(True).alias("stored")), LEDGER_KEY, "left"
    )


def _with_key_stats(
    submissions: DataFrame, ledger: DataFrame, order: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Add the ``compute_key_stats`` columns for duplicate or already stored keys. They are null for other keys."""
    conflicting_keys = compute_key_stats(submissions, ledger, order).filter(
        (F.col("offer_count") > 1) | F.col("stored")
    )
    return salted_left_join(submissions, conflicting_keys, LEDGER_KEY, salt_cols)


def key_violation_conditions() -> dict[str, Column]:
    """Map each key-level rule to its violation condition on the ``compute_key_stats`` columns."""
    return {"repeated_key": F.col("offer_count") > 1, "already_stored": F.col("stored")}


def find_violations(submissions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per submission and violated ``rule``. All submissions sharing a duplicate key are reported."""
    checked_df = submissions.select(
        "submission_id",
        "batch_id",
        *LEDGER_KEY,
        all_matching_labels(row_violation_conditions()).alias("faults")
    )
    violated_rule = F.explode(
        F.concat("faults", all_matching_labels(key_violation_conditions()))
    ).alias("rule")
    checked_df = _with_key_stats(checked_df, ledger, "submission_id", ["submission_id"])
    return checked_df.select("submission_id", violated_rule, "batch_id")


def validate_rows(submissions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Validate submissions individually and add a rejection ``reason``, which is null for accepted rows.

    The first valid submission for a key that is not yet stored is accepted. Invalid rows do not block later ones.
    """
    checked_df = submissions.withColumn(
        "fault", first_matching_label(row_violation_conditions())
    )
    checked_df = checked_df.withColumn(
        "turn", F.when(F.col("fault").isNull(), F.col("submission_id"))
    )
    key_conflicts = {
        "already_stored": F.col("stored"),
        "repeated_key": F.col("turn") > F.col("first_offer"),
    }
    checked_df = _with_key_stats(checked_df, ledger, "turn", ["submission_id"])
    return checked_df.select(
        *submissions.columns,
        F.coalesce("fault", first_matching_label(key_conflicts)).alias("reason")
    )


def summarize_batch_keys(submissions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute ``row_count`` and the ``bad`` and ``stored`` flags per batch and key, for ``validate_batches``."""
    keys = submissions.groupBy("batch_id", *LEDGER_KEY).agg(
        F.count("*").alias("row_count"),
        F.bool_or(first_matching_label(row_violation_conditions()).isNotNull()).alias(
            "bad"
        ),
    )
    return salted_left_join(
        keys,
        ledger.select(*LEDGER_KEY, F.lit(True).alias("stored")),
        LEDGER_KEY,
        ["batch_id"],
    )


def validate_batches(keys: DataFrame) -> DataFrame:
    """Return the all-or-nothing ``status`` of each batch, with its ``row_count`` and ``appended_rows``.

    The status is the first match among ``invalid``, ``repeated_key``, ``already_stored``, ``resent`` (shares a key
    with an earlier batch that passed those three checks) and ``accepted``. ``keys`` is the output of
    ``summarize_batch_keys`` and is read several times, so callers should materialize it.
    """
    batch_violations = {
        "invalid": F.bool_or("bad"),
        "repeated_key": F.max("row_count") > 1,
        "already_stored": F.bool_or("stored"),
    }
    batches = keys.groupBy("batch_id").agg(
        first_matching_label(batch_violations).alias("fault"),
        F.sum("row_count").alias("row_count"),
    )
    rejected_batches = batches.filter(F.col("fault").isNotNull()).select(
        "batch_id", "fault"
    )
    valid_batch_keys = salted_left_join(
        keys, rejected_batches, ["batch_id"], LEDGER_KEY
    ).filter(F.col("fault").isNull())
    # Keys are unique in a valid batch, so it is resent unless its count of first-seen keys equals its row count.
    first_seen_counts = (
        valid_batch_keys.groupBy(*LEDGER_KEY)
        .agg(F.min("batch_id").alias("batch_id"))
        .groupBy("batch_id")
        .count()
    )
    status = F.coalesce(
        "fault",
        F.when(F.col("count") == F.col("row_count"), ACCEPTED).otherwise("resent"),
    )
    appended_rows = F.when(status == ACCEPTED, F.col("row_count")).otherwise(0)
    return batches.join(first_seen_counts, "batch_id", "left").select(
        "batch_id",
        status.alias("status"),
        "row_count",
        appended_rows.alias("appended_rows"),
    )
