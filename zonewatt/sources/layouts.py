"""Partitioning strategies for stored tables."""

from dataclasses import dataclass
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.columns import HOUR
from zonewatt.functions.time import hour_start, utc_date

PARTITION_COLUMN = "part"


class PartitionLayout:
    """Stores all rows in a single partition directory, in evenly sized files."""

    def partition(self) -> Column:
        return F.lit("all")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that ``df`` would be written to."""
        return [
            str(row[PARTITION_COLUMN])
            for row in df.select(self.partition().alias(PARTITION_COLUMN))
            .dropna()
            .distinct()
            .collect()
        ]

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance the rows across write tasks."""
        return df.hint("rebalance").withColumn(PARTITION_COLUMN, self.partition())

    def restore(self, stored_df: DataFrame) -> DataFrame:
        """Restore any column that is stored only in the partition path."""
        return stored_df


@dataclass(frozen=True)
class TimePartitionLayout(PartitionLayout):
    """Partitions by UTC year (2024), month (202403) or day (20240331), with each file sorted by time.

    Yearly partitions suit append-only tables. A merge rewrites every affected partition, so prefer a finer grain
    for tables that receive merges.
    """

    column: str
    grain: str = "year"

    def __post_init__(self) -> None:
        if self.grain not in _GRAINS:
            raise ValueError(
                f"the grain must be one of {list(_GRAINS)}, not {self.grain!r}"
            )

    def partition(self) -> Column:
        date = utc_date(self.column)
        partition_value = F.year(date)
        for date_part in _GRAINS[self.grain]:
            partition_value = partition_value * 100 + date_part(date)
        return partition_value

    def year_of(self, partition: str) -> int:
        return int(partition) // 100 ** len(_GRAINS[self.grain])

    def arrange(self, df: DataFrame) -> DataFrame:
        df = df.withColumn(PARTITION_COLUMN, self.partition())
        # Yearly partitions are few enough to write without a shuffle; finer grains need one to avoid small files.
        if self.grain != "year":
            df = df.hint("rebalance", PARTITION_COLUMN)
        return df.sortWithinPartitions(PARTITION_COLUMN, self.column)


_GRAINS = {"year": [], "month": [F.month], "day": [F.month, F.dayofmonth]}


class HourColumnLayout(TimePartitionLayout):
    """Also stores each row's hour, so SQL filters on ``hourly`` push down through hourly aggregates to the scan."""

    def arrange(self, df: DataFrame) -> DataFrame:
        return super().arrange(df.withColumn(HOUR, hour_start(self.column)))


@dataclass(frozen=True)
class ValuePartitionLayout(PartitionLayout):
    """Partitions by a string column, which is stored in the partition path rather than in the data files.

    Values are URL-encoded and suffixed so that any string round-trips exactly, including the empty string.
    """

    column: str

    def partition(self) -> Column:
        return F.concat(F.url_encode(self.column), F.lit(_PARTITION_VALUE_SUFFIX))

    def name_of(self, partition: str) -> str | None:
        """Decode a partition name to its column value, or return None if the name doesn't match this layout."""
        return (
            unquote_plus(partition.removesuffix(_PARTITION_VALUE_SUFFIX))
            if partition.endswith(_PARTITION_VALUE_SUFFIX)
            else None
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PARTITION_COLUMN, self.partition()).drop(self.column)

    def restore(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.withColumn(
            self.column,
            F.url_decode(
                F.left(
                    PARTITION_COLUMN,
                    F.length(PARTITION_COLUMN) - len(_PARTITION_VALUE_SUFFIX),
                )
            ),
        )


_PARTITION_VALUE_SUFFIX = ".set"
