"""End-to-end pipeline from raw responses to a published and scored forecast."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt import schemas
from zonewatt.columns import ZONE
from zonewatt.functions.time import MARKET_TIME_ZONE
from zonewatt.models.forecaster import ModelSpec
from zonewatt.periods import TRAIN_TEST, Splits
from zonewatt.plans import ingest, reports
from zonewatt.plans.experiment import Experiment
from zonewatt.plans.publishing import publish_predictions
from zonewatt.plans.views import publish_views
from zonewatt.schemas import DOUBLE, LONG, STRING, optional, required
from zonewatt.session import run_in_parallel
from zonewatt.sources.files import Folder
from zonewatt.sources.inputs import Inputs
from zonewatt.sources.store import Store
from zonewatt.sources.table import Table

logger = logging.getLogger(__name__)

_SCORECARD_SCHEMA = schemas.schema(
    required(STRING, ZONE, "model", "target"),
    required(LONG, "pair_count"),
    optional(DOUBLE, "rmse", "mae", "r2"),
    required(LONG, "published_hours"),
)
_BATCH_LABEL = "landed"


class ForecastRun:
    """A resumable pipeline run that writes its store, experiment and scorecard under ``folder``.

    A marker file records each completed stage. Stages are also idempotent, so an interruption before the marker is
    written is safe. The market timestamps annual capacity at local midnight on January 1, which is still the
    previous year in UTC, so snapshot years are derived in ``snapshot_time_zone``.
    """

    def __init__(
        self,
        inputs: Inputs,
        folder: str,
        name: str = "linear",
        spec: ModelSpec | None = None,
        splits: Splits = TRAIN_TEST,
        snapshot_time_zone: str = MARKET_TIME_ZONE,
    ):
        if "test" not in splits.years:
            raise ValueError("a run needs test years to publish and score")
        self.inputs = inputs
        self.name = name
        self.spec = spec or ModelSpec.of("linear")
        self.splits = splits
        self._snapshot_time_zone = snapshot_time_zone
        self.store = Store(inputs.spark, f"{folder}/store")
        self._experiment_folder = f"{folder}/experiment"
        self._scorecard = Table(inputs.spark, f"{folder}/scorecard", _SCORECARD_SCHEMA)
        self._markers = Folder(inputs.spark, f"{folder}/stages")

    def finished_stages(self) -> list[str]:
        return [
            stage for stage in self._stages() if self._markers.exists(f"{stage}.done")
        ]

    def run(self) -> DataFrame:
        """Run the pending stages and publish the SQL views.

        Returns the scorecard per zone and target, with the number of hours in the ledger for each zone and model.
        """
        finished = self.finished_stages()
        for stage, run_stage in self._stages().items():
            if stage not in finished:
                logger.info("starting stage %s", stage)
                run_stage()
                self._markers.write(f"{stage}.done", b"")
        publish_views(self.store)
        return self._scorecard.read()

    def _stages(self) -> dict[str, Callable[[], object]]:
        return {
            "initialize": lambda: self.store.fill(self.inputs),
            "ingest": self._ingest,
            "features": self._experiment,
            "train": lambda: self._experiment().train(self.name, self.spec),
            "publish": self._publish,
            "score": self._score,
        }

    def _ingest(self) -> None:
        read = self.inputs.read
        store = self.store
        years = self.splits.span
        dates = (f"{years.first}-01-01", f"{years.last + 1}-01-01")
        tasks = [
            lambda: ingest.ingest_weather(
                read("payloads"), read("sites"), store, label=_BATCH_LABEL
            ),
            lambda: ingest.ingest_market(
                read("feed"),
                store,
                *dates,
                neighbors=read("neighbors"),
                label=_BATCH_LABEL,
            ),
        ]
        run_in_parallel(store.spark, tasks)

    def _experiment(self) -> Experiment:
        folder = self._experiment_folder
        time_zone = self._snapshot_time_zone
        return Experiment.prepare(
            self.store, folder, self.splits, snapshot_time_zone=time_zone
        )

    def _predictions(self) -> DataFrame:
        return self._experiment().predictions.read([self.name])

    def _publish(self) -> None:
        publish_predictions(
            self._predictions(),
            self.store.read("capacity"),
            self.store,
            self._snapshot_time_zone,
        )

    def _score(self) -> None:
        test_years = self.splits.years["test"]
        published_counts = (
            self.store.read("ledger", test_years).groupBy(ZONE, "model").count()
        )
        scorecard = reports.scorecard(
            self._predictions(), self.store, test_years, None, self._snapshot_time_zone
        )
        scorecard = scorecard.join(published_counts, [ZONE, "model"], "left")
        self._scorecard.replace(
            scorecard.withColumn("published_hours", F.zeroifnull("count"))
        )
