"""Time periods: half-open windows, year ranges and train/validation/test splits by year."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import combinations
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TimeWindow:
    """A half-open time interval from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("the bounds of a time window need a time zone")
        if self.end < self.start:
            raise ValueError(
                f"the window ends at {self.end}, before it starts at {self.start}"
            )

    @classmethod
    def of(cls, start: str, end: str, time_zone: str = "UTC") -> TimeWindow:
        """Build a window from ISO dates or timestamps, interpreting those without an offset in ``time_zone``."""
        bounds = [datetime.fromisoformat(text) for text in (start, end)]
        return cls(
            *(
                b.replace(tzinfo=b.tzinfo or ZoneInfo(time_zone)).astimezone(UTC)
                for b in bounds
            )
        )

    @property
    def years(self) -> Years:
        """The UTC years that the window overlaps."""
        last = max(self.start, self.end - datetime.resolution)
        return Years(self.start.astimezone(UTC).year, last.astimezone(UTC).year)

    def contains(self, column: str) -> Column:
        """Return a simple range predicate on ``column`` that Spark can push down to the scan."""
        return (F.col(column) >= F.lit(self.start)) & (F.col(column) < F.lit(self.end))


@dataclass(frozen=True)
class Years:
    """An inclusive range of calendar years from ``first`` to ``last``."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the years end in {self.last}, before they start in {self.first}"
            )

    @classmethod
    def of(cls, years: YearsLike) -> Years:
        """Build a range from a single year or a ``(first, last)`` pair."""
        if isinstance(years, Years):
            return years
        bounds = [years] if isinstance(years, int) else list(years)
        if len(bounds) not in (1, 2):
            raise ValueError(f"give one year, or a first and a last year, not {bounds}")
        return cls(bounds[0], bounds[-1])

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))

    def window(self, time_zone: str = "UTC") -> TimeWindow:
        return TimeWindow.of(
            f"{self.first:04d}-01-01", f"{self.last + 1:04d}-01-01", time_zone
        )


YearsLike = Years | int | Sequence[int]
Period = TimeWindow | YearsLike


def as_window(period: Period) -> TimeWindow:
    """Convert a period to a ``TimeWindow``, interpreting years in UTC."""
    return period if isinstance(period, TimeWindow) else Years.of(period).window()


class Splits:
    """The UTC years of the training, validation and test splits. Splits must not overlap."""

    def __init__(
        self,
        train: YearsLike,
        valid: YearsLike | None = None,
        test: YearsLike | None = None,
    ):
        years_by_split = {"train": train, "valid": valid, "test": test}
        self.years = {
            name: Years.of(years)
            for name, years in years_by_split.items()
            if years is not None
        }
        for (name, years), (other_name, other_years) in combinations(
            self.years.items(), 2
        ):
            if overlap := sorted(set(years) & set(other_years)):
                raise ValueError(
                    f"the {name} and {other_name} years overlap in {overlap}"
                )

    @property
    def span(self) -> Years:
        """The smallest year range that covers all splits."""
        ranges = self.years.values()
        return Years(
            min(years.first for years in ranges), max(years.last for years in ranges)
        )

    def label(self, column: str) -> Column:
        """Return the name of the split containing each timestamp, or null if there is none."""
        return F.coalesce(
            *(
                F.when(y.window().contains(column), name)
                for name, y in self.years.items()
            )
        )

    def to_dict(self) -> dict[str, list[int]]:
        return {name: [years.first, years.last] for name, years in self.years.items()}


HISTORY_YEARS = Years(2020, 2024)
TEST_YEAR = 2024
TRAIN_ONLY = Splits(train=(2020, 2023))
TRAIN_TEST = Splits(train=(2020, 2023), test=TEST_YEAR)
TRAIN_VALID = Splits(train=(2020, 2022), valid=2023)
TRAIN_VALID_TEST = Splits(train=(2020, 2022), valid=2023, test=TEST_YEAR)
