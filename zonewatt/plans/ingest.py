"""Ingest raw weather responses and market records into the store."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt import schemas
from zonewatt.columns import TIME, ZONE
from zonewatt.functions.time import MARKET_TIME_ZONE, local_date
from zonewatt.operators import market, weather
from zonewatt.operators.keyed import union_by_name
from zonewatt.periods import TimeWindow, Years, YearsLike
from zonewatt.session import cached, run_in_parallel
from zonewatt.sources.inputs import Inputs
from zonewatt.sources.store import Store
from zonewatt.sources.table import Table

# Weather is requested by UTC date, and market data by Central European date.
_REQUEST_TIME_ZONES = {
    **dict.fromkeys(schemas.SERIES_TABLES, MARKET_TIME_ZONE),
    "weather": "UTC",
}


def rejected_payloads_table(store: Store) -> Table:
    """Return the quarantine table for invalid weather responses to be refetched, including their bodies."""
    return store.quarantine("weather_payloads", schemas.WEATHER_PAYLOADS)


def rejected_records_table(store: Store) -> Table:
    """Return the quarantine table for market records that lack a zone or a parseable timestamp."""
    return store.quarantine("market_records", schemas.MARKET_FEED)


def ingest_weather(
    payloads: DataFrame,
    sites: DataFrame,
    store: Store,
    window: TimeWindow | None = None,
    label: str = "",
) -> None:
    """Append the site-hours of valid payloads, optionally filtered to ``window``, and quarantine invalid payloads.

    Existing rows are not modified. Pass a batch ``label`` to make the job idempotent.
    """
    with cached(weather.parse_payloads(payloads, sites)) as parsed:
        site_hours = weather.explode_site_hours(parsed)
        _quarantine_payloads(parsed, store)
        store.append(
            "weather",
            site_hours if window is None else site_hours.filter(window.contains(TIME)),
            label,
        )


def ingest_market(
    feed: DataFrame,
    store: Store,
    start_date: str,
    end_date: str,
    zones: Sequence[str] | None = None,
    neighbors: DataFrame | None = None,
    label: str = "",
) -> None:
    """Append the feed's load, generation, capacity and flows, and quarantine invalid records.

    Dates are interpreted as midnight Central European time, and ``end_date`` is exclusive. ``zones`` filters by
    zone, and ``neighbors`` restricts flows to the listed borders. Pass a batch ``label`` to make the job idempotent.
    """
    window = TimeWindow.of(start_date, end_date, MARKET_TIME_ZONE)
    if zones is not None:
        feed = feed.filter(F.col(ZONE).isin(list(zones)) | F.col(ZONE).isNull())
    with cached(market.compact_feed(feed)) as parsed:
        series = market.market_series(
            market.filter_valid_records(parsed).filter(window.contains(TIME)), neighbors
        )
        append_tasks = [
            partial(store.append, name, df, label) for name, df in series.items()
        ]
        # Materialize the cache first so that the concurrent writers do not each parse the feed.
        parsed.count()
        run_in_parallel(
            store.spark, [*append_tasks, partial(_quarantine_records, parsed, store)]
        )


def _quarantine_payloads(parsed: DataFrame, store: Store) -> None:
    rejected_payloads_table(store).append_absent(
        weather.get_rejected_payloads(parsed), ["payload_id", "reason"]
    )


def _quarantine_records(feed: DataFrame, store: Store) -> None:
    rejected_records_table(store).append_absent(
        market.get_rejected_records(feed), ["record_id", "reason"]
    )


def _year_label(year: int) -> str:
    return f"backfill-{year}"


def get_backfill_progress(store: Store, years: YearsLike) -> dict[str, list[int]]:
    """Return the subset of ``years`` already backfilled for each series table."""
    labels = {name: store.table(name).labels() for name in schemas.SERIES_TABLES}
    return {
        name: [year for year in Years.of(years) if _year_label(year) in labels[name]]
        for name in labels
    }


def backfill(inputs: Inputs, store: Store, years: YearsLike) -> None:
    """Load the raw history into the five series tables, one year at a time.

    Each year of each table is written as one labelled batch, so its completion marker is committed atomically with
    its rows. A restart skips completed batches.
    """
    years = Years.of(years)

    def backfill_table(name: str, df: DataFrame) -> None:
        with cached(df):
            for year in years:
                window = Years.of(year).window(_REQUEST_TIME_ZONES[name])
                store.append(name, df.filter(window.contains(TIME)), _year_label(year))

    with (
        cached(
            weather.parse_payloads(inputs.read("payloads"), inputs.read("sites"))
        ) as parsed,
        cached(market.compact_feed(inputs.read("feed"))) as feed,
    ):
        series = market.market_series(
            market.filter_valid_records(feed), inputs.read("neighbors")
        )
        series["weather"] = weather.explode_site_hours(parsed)
        quarantine_tasks = [
            partial(_quarantine_payloads, parsed, store),
            partial(_quarantine_records, feed, store),
        ]
        run_in_parallel(
            store.spark,
            [
                *(partial(backfill_table, name, df) for name, df in series.items()),
                *quarantine_tasks,
            ],
        )


def count_rows_per_request_year(store: Store) -> DataFrame:
    """Count rows per series table and year, using the time zone in which each table's data is requested."""
    df = union_by_name(
        store.read(name).select(
            F.year(local_date(TIME, time_zone)).alias("data_year"),
            F.lit(name).alias("table_name"),
        )
        for name, time_zone in _REQUEST_TIME_ZONES.items()
    )
    return df.groupBy("data_year", "table_name").agg(F.count("*").alias("row_count"))
