"""Streaming jobs that process all files currently available in the input folder.

Rerunning a job with the same ``output`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from zonewatt.queries.forecasts import save_linear_model
from zonewatt.queries.ledger import store_with_ledger
from zonewatt.session import new_scratch_path
from zonewatt.sources.inputs import Inputs
from zonewatt.streaming.closed_hours import ClosedHourStream
from zonewatt.streaming.grid import (
    GridBalanceStream,
    HourlyWeatherStream,
    NetLoadStream,
)
from zonewatt.streaming.ingest import MarketIngestStream, WeatherIngestStream
from zonewatt.streaming.ledger import LedgerIngestStream, LedgerErrorStream
from zonewatt.streaming.scoring import ForecastStream


def _resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "stream")


def stream_weather_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest weather responses incrementally, keeping the latest record per site and hour."""
    inputs = Inputs(spark, folder)
    return WeatherIngestStream(
        spark, _resolve_output_folder(spark, output), inputs.read("sites")
    ).catch_up(inputs.stream)


def stream_market_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Route incoming market records to four tables, keeping the latest value per series and timestamp."""
    inputs = Inputs(spark, folder)
    return MarketIngestStream(
        spark, _resolve_output_folder(spark, output), inputs.read("neighbors")
    ).catch_up(inputs.stream)


def stream_hourly_weather(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update each zone's hourly weather means as site readings arrive."""
    return HourlyWeatherStream(spark, _resolve_output_folder(spark, output)).catch_up(
        Inputs(spark, folder).stream
    )


def stream_net_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update hourly net load from the load and generation streams, handling late and revised readings."""
    return NetLoadStream(spark, _resolve_output_folder(spark, output)).catch_up(
        Inputs(spark, folder).stream
    )


def stream_grid_balance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the hourly grid balance from the load, generation and flow streams."""
    return GridBalanceStream(spark, _resolve_output_folder(spark, output)).catch_up(
        Inputs(spark, folder).stream
    )


def stream_closed_hours(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Emit each zone's final hourly load once, after a two-hour watermark; route late readings to a side output."""
    return ClosedHourStream(spark, _resolve_output_folder(spark, output)).catch_up(
        Inputs(spark, folder).stream
    )


def stream_ledger_admit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate each submitted forecast individually and append the first valid record per key to the ledger."""
    inputs = Inputs(spark, folder)
    store = store_with_ledger(inputs, output)
    return LedgerIngestStream(store, f"{store.folder}/admission").catch_up(
        inputs.stream
    )


def stream_ledger_errors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the errors of published forecasts as actual generation arrives or is revised."""
    return LedgerErrorStream(spark, _resolve_output_folder(spark, output)).catch_up(
        Inputs(spark, folder).stream
    )


def stream_forecast_scoring(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the linear model, then score incoming weather data, updating hourly forecasts as more sites report."""
    output_folder = _resolve_output_folder(spark, output)
    model_path = save_linear_model(
        spark, folder, f"{output_folder}/experiment"
    ).model_path("linear")
    return (
        ForecastStream(spark, output_folder, model_path)
        .catch_up(Inputs(spark, folder).stream)
        .drop("alpha")
    )
