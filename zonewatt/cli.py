"""The command line: run a ready-made query, or train, apply and score a model on a source of your own."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from zonewatt.models.forecaster import FAMILIES
from zonewatt.operators.evaluation import scores
from zonewatt.plans import reports
from zonewatt.plans.experiment import run_forecast
from zonewatt.plans.publishing import publish_predictions
from zonewatt.plans.scoring import score_weather
from zonewatt.queries import (
    audits,
    evaluation,
    features,
    forecasts,
    grid,
    ingest,
    ledger,
    storage,
    streams,
)
from zonewatt.session import create_session
from zonewatt.sources.database import Database
from zonewatt.sources.inputs import Inputs, Source, replace_nan_with_null
from zonewatt.sources.prediction_sets import PredictionSets
from zonewatt.sources.store import Store


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of ``zonewatt.queries`` that return a DataFrame, by name."""
    return {
        name: function
        for module in (
            grid,
            ingest,
            storage,
            audits,
            features,
            forecasts,
            evaluation,
            ledger,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }


def _setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _create_source(arguments: argparse.Namespace) -> Source:
    spark = create_session()
    if arguments.database:
        return Database(spark, arguments.database)
    return (
        Store(spark, arguments.store)
        if arguments.store
        else Inputs(spark, arguments.inputs)
    )


def _list(arguments: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in get_builtin_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _query(arguments: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of input tables."""
    return get_builtin_queries()[arguments.name](
        create_session(), arguments.inputs, **dict(arguments.set)
    )


def _train(arguments: argparse.Namespace) -> DataFrame:
    """Train a model, save it with its predictions, and score it on the test years."""
    name = arguments.name or arguments.model_type
    options = ("train_years", "valid_years", "test_years", "levels", "relation")
    chosen = {option: getattr(arguments, option) for option in options}
    experiment, _ = run_forecast(
        _create_source(arguments),
        arguments.folder,
        arguments.model_type,
        name=name,
        **chosen,
        **dict(arguments.set),
    )
    return scores(experiment.test_pairs([name]), ["model", "target", "alpha"])


def _predict(arguments: argparse.Namespace) -> DataFrame:
    """Forecast from the weather with a saved model, and save the predictions as a set."""
    source = _create_source(arguments)
    sets = PredictionSets(source.spark, arguments.predictions)
    score_weather(source, arguments.model, sets, arguments.name, arguments.years)
    return sets.read([arguments.name])


def _scorecard(arguments: argparse.Namespace) -> DataFrame:
    """Score the prediction sets in a folder against the measured capacity factors."""
    source = _create_source(arguments)
    saved = PredictionSets(source.spark, arguments.predictions).read(arguments.models)
    return reports.scorecard(saved, source, arguments.years)


def _publish(arguments: argparse.Namespace) -> DataFrame:
    """Convert prediction sets to MW and append them to a store's ledger."""
    store = Store(create_session(), arguments.store)
    saved = replace_nan_with_null(
        PredictionSets(store.spark, arguments.predictions).read(arguments.models)
    )
    return publish_predictions(saved, store.read("capacity"), store)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="zonewatt", description=__doc__)
    commands = parser.add_subparsers(required=True)
    years = {
        "type": int,
        "nargs": "+",
        "metavar": "YEAR",
        "help": "one year, or a first and a last",
    }
    settings = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def command(run: Callable, takes_source: bool = False) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        added.add_argument(
            "--to",
            metavar="FOLDER",
            help="write the result there as Parquet, instead of showing it",
        )
        if takes_source:
            source = added.add_mutually_exclusive_group(required=True)
            source.add_argument(
                "--inputs", metavar="FOLDER", help="read a folder of input tables"
            )
            source.add_argument("--store", metavar="FOLDER", help="read a store")
            source.add_argument(
                "--database",
                metavar="JDBC_URL",
                help="read the tables of a SQL database",
            )
        return added

    command(_list)

    query = command(_query)
    query.add_argument("name", choices=get_builtin_queries(), metavar="NAME")
    query.add_argument("inputs", help="the folder of input tables")
    query.add_argument(
        "--set", **settings, help="an argument of the query, as JSON or plain text"
    )

    train = command(_train, takes_source=True)
    train.add_argument("model_type", choices=FAMILIES)
    train.add_argument("folder", help="the experiment folder")
    train.add_argument("--train-years", required=True, **years)
    train.add_argument("--valid-years", **years)
    train.add_argument("--test-years", required=True, **years)
    train.add_argument(
        "--levels", type=float, nargs="+", default=(), help="quantile levels to predict"
    )
    train.add_argument(
        "--relation",
        default="weather_generation",
        help="or forecast_features, or any table or view",
    )
    train.add_argument(
        "--name", help="the name to save the model under; by default its type"
    )
    train.add_argument("--set", **settings, help="a setting of the model family")

    predict = command(_predict, takes_source=True)
    predict.add_argument("model", help="the folder of a saved model")
    predict.add_argument("predictions", help="the folder of prediction sets")
    predict.add_argument("name", help="the name of the new set")
    predict.add_argument("--years", **years)

    scorecard = command(_scorecard, takes_source=True)
    scorecard.add_argument("--years", required=True, **years)
    publish = command(_publish)
    publish.add_argument("--store", required=True, metavar="FOLDER")
    for reader in (scorecard, publish):
        reader.add_argument("predictions", help="the folder of prediction sets")
        reader.add_argument("--models", nargs="+", help="by default all that are saved")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("zonewatt").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    result = arguments.run(arguments)
    if result is None:
        return
    if arguments.to:
        result.write.parquet(arguments.to)
    else:
        result.show(truncate=40)
