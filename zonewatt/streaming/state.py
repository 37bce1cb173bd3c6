"""State tables for the streaming jobs: running means, the latest revision per key, and derived rows."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonewatt import schemas
from zonewatt.columns import HOUR, ZONE_HOUR
from zonewatt.operators.grid import with_hour
from zonewatt.operators.keyed import latest
from zonewatt.schemas import DOUBLE, LONG, optional, required
from zonewatt.session import cached
from zonewatt.sources.change_log import KeySet
from zonewatt.streaming.job import StreamJob


class HourlyMeanState:
    """Running means per zone and hour, stored as sums and counts. ``means`` maps each measure to its output column."""

    def __init__(self, job: StreamJob, name: str, means: Mapping[str, str]):
        self._means = means
        sum_cols = [f"{measure}_sum" for measure in means]
        count_cols = ["row_count", *(f"{measure}_count" for measure in means)]

        def merge_partial_aggregates(df: DataFrame) -> DataFrame:
            return df.groupBy(*ZONE_HOUR).agg(
                *(F.sum(column).alias(column) for column in sum_cols + count_cols)
            )

        self._log = job.log(
            name,
            schemas.schema(
                schemas.hourly_schema(*sum_cols), required(LONG, *count_cols)
            ),
            merge_partial_aggregates,
        )

    def add(self, readings: DataFrame, label: str) -> None:
        partial_aggregates = {"row_count": F.lit(1)}
        for measure in self._means:
            partial_aggregates |= {
                f"{measure}_sum": F.col(measure),
                f"{measure}_count": F.isnotnull(measure).cast("int"),
            }
        self._log.add(with_hour(readings).withColumns(partial_aggregates), label)

    def read(self, keys: KeySet | None = None) -> DataFrame:
        """Return the means and ``row_count`` per zone and hour. The count includes rows with null measures."""
        mean_cols = (
            F.try_divide(f"{measure}_sum", f"{measure}_count").alias(alias)
            for measure, alias in self._means.items()
        )
        return self._log.read(keys).select(*ZONE_HOUR, *mean_cols, "row_count")


class LatestValueState:
    """Latest ``values`` per key, from the row with the highest ``order``. The last key field is the time column."""

    def __init__(
        self,
        job: StreamJob,
        name: str,
        keys: StructType,
        values: Sequence[str],
        order: str = "data_id",
    ):
        schema = schemas.schema(keys, required(LONG, order), optional(DOUBLE, *values))
        change_log = job.log(
            name,
            schema,
            partial(latest, keys=keys.names, values=values, order=order),
            keys.names[-1],
        )
        self.add = change_log.add
        self.read = change_log.read


class DerivedTable:
    """One row of ``values`` per key, derived from upstream tables and recomputed when they change."""

    def __init__(self, job: StreamJob, name: str, keys: StructType, values: StructType):
        schema = schemas.schema(keys, values, required(LONG, "revision"))
        deduplicate = partial(
            latest, keys=keys.names, values=values.names, order="revision"
        )
        self._job = job
        self._log = job.log(
            name, schema, deduplicate, HOUR if HOUR in keys.names else None
        )

    def revise(
        self,
        changed_keys: DataFrame,
        compute_rows: Callable[[KeySet | None], DataFrame],
        label: str,
    ) -> None:
        """Upsert ``compute_rows(keys)`` for the keys in ``changed_keys``.

        On the first run every key is new, so ``compute_rows`` receives None (no key filter).
        """
        revision = self._log.next_run()

        def write_revision(keys: KeySet | None) -> None:
            self._log.add(
                compute_rows(keys).withColumn("revision", F.lit(revision)), label
            )

        if revision == 1:
            write_revision(None)
            return
        with cached(changed_keys.distinct()) as keys:
            write_revision(
                KeySet(
                    keys,
                    (
                        self._job.layout(HOUR).partitions_of(keys)
                        if HOUR in keys.columns
                        else None
                    ),
                )
            )

    def read(self, keys: KeySet | None = None) -> DataFrame:
        return self._log.read(keys).drop("revision")
