"""Net load quantile model (in MW), built from curves shared by all zones and four scale factors per zone.

One pooled linear regression models load, solar, offshore and onshore output from weather and calendar features. Each
zone adds only a scale factor per component, so a few days of history are enough. The factors are stored in a table
(``sizes``) that grows with the number of zones. Installed capacity keeps increasing, so each component also has an
annual growth rate, which is extrapolated to later years.

Quantiles are estimated from the residuals, normalized by load plus renewable output. Residuals are autocorrelated, so
in-sample scale factors would give intervals that are too narrow. Each month is therefore evaluated with factors fitted
on the other months (leave-one-month-out).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonewatt.columns import FEATURES, GENERATION, HOUR, ZONE, ZONE_HOUR
from zonewatt.functions.calendar import encode_cyclical
from zonewatt.functions.time import utc_date, utc_hour, utc_year
from zonewatt.functions.values import total
from zonewatt.models.family import TrainingSet
from zonewatt.models.linear import Linear
from zonewatt.models.shards import Arrays
from zonewatt.operators.keyed import join_dimension
from zonewatt.operators.ordered import time_block
from zonewatt.session import materialize
from zonewatt.sources.files import Snapshots

_COMPONENT_COLUMNS = ["avg_load_mw", *GENERATION]
# Piecewise-linear knots: heating and cooling thresholds in Celsius, and points on a turbine's power curve in km/h.
_KNOTS = {
    "avg_temperature_2m": (15, 22),
    "avg_wind_speed_10m": (10, 20, 30),
    "avg_wind_speed_10m_off": (15, 30, 45),
}
# If a zone has no signal for a component (e.g. only night hours for solar), its scale factor defaults to its mean load.
_PRIOR_WEIGHT = 0.05
_SKETCH_ACCURACY = 10_000


def _build_basis_columns() -> list[Column | str]:
    hinges = (
        F.greatest(F.col(name) - knot, F.lit(0.0))
        for name, knots in _KNOTS.items()
        for knot in knots
    )
    is_weekend = (F.weekday(utc_date(HOUR)) >= 5).cast("double")
    return [
        *FEATURES,
        *hinges,
        *encode_cyclical("half_day", utc_hour(HOUR), 12).values(),
        is_weekend,
    ]


def _with_curves(df: DataFrame, parameters: Arrays) -> DataFrame:
    """Add ``year`` and each component's pooled curve, expressed as a fraction of the zone's mean load."""
    outputs = Linear().outputs(df.sparkSession, parameters)
    curves = {
        f"{name}_curve": F.greatest(outputs[i], F.lit(0.0))
        for i, name in enumerate(_COMPONENT_COLUMNS)
    }
    return (
        df.withColumns(
            {"inputs": F.array(*_build_basis_columns()), "year": utc_year(HOUR)}
        )
        .withColumns(curves)
        .drop("inputs")
    )


def _sums() -> list[Column]:
    return [
        F.sum(name).alias(name)
        for component in _COMPONENT_COLUMNS
        for name in (component, f"{component}_curve")
    ]


def _sizes(sum_fn: Callable[[str], Column]) -> list[Column]:
    """Return each component's scale factor: its observed sum divided by its curve's sum, smoothed by the prior."""
    prior = _PRIOR_WEIGHT * F.col("scale_mw")
    return [
        ((sum_fn(c) + prior) / (sum_fn(f"{c}_curve") + _PRIOR_WEIGHT)).alias(
            f"{c}_size"
        )
        for c in _COMPONENT_COLUMNS
    ]


def _location_and_scale() -> tuple[Column, Column]:
    load, *renewables = (
        F.col(f"{name}_curve") * F.col(f"{name}_size") for name in _COMPONENT_COLUMNS
    )
    return load - total(renewables), F.col("scale_mw") + F.abs(total(renewables))


@dataclass(frozen=True)
class GrowthRates:
    """Annual log growth rate of each component, relative to ``base_year``, the last year in the training data."""

    base_year: int
    rates: dict[str, float]

    @classmethod
    def fit(cls, totals_df: DataFrame) -> GrowthRates:
        """Regress log(observed / curve) on the year within zones, weighted by the curve."""
        yearly_df = totals_df.groupBy(ZONE, "year").agg(*_sums())
        zone_window = Window.partitionBy(ZONE)
        slopes = []
        for name in _COMPONENT_COLUMNS:
            log_ratio = F.log(F.try_divide(name, f"{name}_curve"))
            weight = F.when(log_ratio.isNotNull(), F.col(f"{name}_curve"))
            mean_year = F.try_divide(
                F.sum(weight * F.col("year")).over(zone_window),
                F.sum(weight).over(zone_window),
            )
            yearly_df = yearly_df.withColumn(f"{name}_age", F.col("year") - mean_year)
            offset = F.col(f"{name}_age")
            # The prior keeps the rate at zero if no zone has data from two different years.
            slopes.append(
                F.zeroifnull(
                    F.sum(weight * offset * log_ratio)
                    / (F.sum(weight * offset * offset) + _PRIOR_WEIGHT)
                )
            )
        base_year, *rates = yearly_df.agg(F.max("year"), *slopes).first()
        return cls(base_year, dict(zip(_COMPONENT_COLUMNS, rates)))

    def apply(self, df: DataFrame) -> DataFrame:
        """Scale the curve columns by the growth between ``base_year`` and each row's ``year``."""
        elapsed_years = F.col("year") - self.base_year
        factors = {
            f"{name}_curve": F.exp(rate * elapsed_years)
            for name, rate in self.rates.items()
        }
        return df.withColumns(
            {curve: F.col(curve) * factor for curve, factor in factors.items()}
        )


@dataclass(frozen=True, eq=False)
class NetLoadModel:
    """Fitted curve ``parameters``, per-zone scale factors (``sizes``) and normalized residuals at each of ``levels``."""

    parameters: Arrays
    growth: GrowthRates
    sizes: DataFrame
    levels: Sequence[float]
    errors: Sequence[float]

    @classmethod
    def fit(cls, train_df: DataFrame, levels: Sequence[float]) -> NetLoadModel:
        """Fit on rows with non-null features, load, generation and net load. The input is scanned more than once."""
        mean_load = F.avg(F.abs("avg_load_mw"))
        scales_df = train_df.groupBy(ZONE).agg(
            F.when(mean_load > 0, mean_load).otherwise(1.0).alias("scale_mw")
        )
        scaled_df = join_dimension(
            train_df, materialize(scales_df), [ZONE], spread_by=[HOUR]
        )
        targets = F.array(
            *(F.col(name) / F.col("scale_mw") for name in _COMPONENT_COLUMNS)
        )
        samples_df = scaled_df.select(
            *ZONE_HOUR,
            F.array(*_build_basis_columns()).alias("inputs"),
            targets.alias("targets"),
        )
        data = TrainingSet(
            samples_df,
            train_df.count(),
            samples_df.limit(0),
            0,
            len(_build_basis_columns()),
            len(_COMPONENT_COLUMNS),
        )
        parameters = Linear().fit(data)

        hourly_df = _with_curves(scaled_df, parameters).withColumn(
            "month", time_block(HOUR, 30)
        )
        month_keys = [ZONE, "month"]
        monthly_df = materialize(
            hourly_df.groupBy(*month_keys, "year", "scale_mw").agg(*_sums())
        )
        growth = GrowthRates.fit(monthly_df)
        hourly_df = growth.apply(hourly_df)
        monthly_df = (
            growth.apply(monthly_df).groupBy(*month_keys, "scale_mw").agg(*_sums())
        )
        out_of_fold_df = monthly_df.select(
            *month_keys,
            *_sizes(lambda c: F.sum(c).over(Window.partitionBy(ZONE)) - F.col(c)),
        )
        location, scale = _location_and_scale()
        quantiles = F.percentile_approx(
            (F.col("net_load_mw") - location) / scale, list(levels), _SKETCH_ACCURACY
        )
        errors = (
            hourly_df.join(out_of_fold_df.hint("merge"), month_keys)
            .agg(quantiles)
            .first()[0]
        )
        return cls(
            parameters,
            growth,
            monthly_df.groupBy(ZONE, "scale_mw").agg(*_sizes(F.sum)),
            levels,
            errors,
        )

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Return one row per input row and quantile level ``alpha``, with ``prediction_mw`` non-decreasing in ``alpha``.

        Rows from zones not seen during training are dropped.
        """
        joined_df = join_dimension(
            features_df, self.sizes, [ZONE], spread_by=[HOUR]
        ).dropna(subset="scale_mw")
        curves_df = self.growth.apply(_with_curves(joined_df, self.parameters))
        forecast_df = curves_df.withColumns(
            dict(zip(["centre", "spread"], _location_and_scale()))
        )
        quantiles = F.arrays_zip(
            F.lit(list(self.levels)).alias("alpha"),
            F.lit(list(self.errors)).alias("error"),
        )
        prediction_mw = (F.col("centre") + F.col("error") * F.col("spread")).alias(
            "prediction_mw"
        )
        return forecast_df.select("*", F.inline(quantiles)).select(
            *features_df.columns, "alpha", prediction_mw
        )

    def save(self, path: str) -> None:
        """Save the model to the directory ``path`` as a new snapshot that supersedes any existing one."""
        metadata = {
            "levels": self.levels,
            "errors": self.errors,
            "sizes": f"sizes-{uuid.uuid4().hex}",
        }
        self.sizes.write.parquet(f"{path}/{metadata['sizes']}")
        Snapshots(self.sizes.sparkSession, path).save(
            {**metadata, "growth": asdict(self.growth)}, self.parameters
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NetLoadModel:
        metadata, parameters = Snapshots(spark, path).load()
        sizes_df = spark.read.parquet(f"{path}/{metadata['sizes']}")
        return cls(
            parameters,
            GrowthRates(**metadata["growth"]),
            sizes_df,
            metadata["levels"],
            metadata["errors"],
        )
