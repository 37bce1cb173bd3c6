"""Publish forecasts to the ledger and evaluate them against actuals."""

from pyspark.sql import DataFrame, SparkSession

from zonewatt.operators import grid, ledger, ledger_rules
from zonewatt.plans import publishing, relations
from zonewatt.sources.inputs import Inputs
from zonewatt.sources.store import Store, open_store


def store_with_ledger(inputs: Inputs, output: str | None) -> Store:
    """Open a store and ensure its ledger contains the rows of the input ledger."""
    store = open_store(inputs.spark, output)
    store.fill(inputs, ["ledger"])
    return store


def _read_ledger_and_generation(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    read = Inputs(spark, folder).read
    return read("ledger"), grid.hourly_generation(read("generation"))


def ledger_publish(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Convert the saved predictions to MW, append them to the ledger, and return the new rows."""
    inputs = Inputs(spark, folder)
    store = store_with_ledger(inputs, output)
    return publishing.publish_predictions(
        inputs.read("predictions"), inputs.read("capacity"), store
    )


def ledger_append_batches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append each submitted batch to the ledger atomically and return the status of each batch."""
    inputs = Inputs(spark, folder)
    return publishing.append_batches(
        inputs.read("inbox"), store_with_ledger(inputs, output)
    )


def ledger_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all ledger rule violations for each submitted row."""
    read = Inputs(spark, folder).read
    return ledger_rules.find_violations(read("inbox"), read("ledger"))


def ledger_situation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store each forecast's full ``situation`` JSON and extract typed fields from the stored copy."""
    return ledger.situation_fields(
        store_with_ledger(Inputs(spark, folder), output).read("ledger")
    )


def ledger_with_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Join published forecasts with actual generation and grid balance, and compute errors in MW."""
    inputs = Inputs(spark, folder)
    return ledger.with_actuals(
        inputs.read("ledger"),
        relations.get_hourly_relation(inputs, "forecast_features"),
    )


def ledger_monthly_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each published model's monthly error in total renewable MW and its prediction interval coverage."""
    return ledger.monthly_accuracy(*_read_ledger_and_generation(spark, folder))


def ledger_accuracy_by_situation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each published model's MW error, grouped by weather regime and curtailment flag."""
    return ledger.accuracy_by_situation(*_read_ledger_and_generation(spark, folder))


def ledger_largest_errors(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return the ``count`` largest errors per zone and model, flagging those that may be caused by curtailment."""
    return ledger.largest_errors(*_read_ledger_and_generation(spark, folder), count)


def ledger_error_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return MW error percentiles per published model and technology, across all zones."""
    return ledger.error_percentiles(*_read_ledger_and_generation(spark, folder))
