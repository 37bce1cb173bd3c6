"""Small input tables that cover many edge cases.

All data is synthetic, including the deliberately malformed timestamps and JSON documents.
"""

import json
import random
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.support import NAN, to_arrow_table, at, append_input_file
from zonewatt.columns import (
    CAPACITIES,
    FORECASTS,
    GENERATION,
    INLAND_MEASURES,
    QUANTILES,
    TARGETS,
    WEATHER_MEASURES,
)
from zonewatt.sources.inputs import INPUT_TABLES

ZONES = ["AA", "aa", "AA ", "Zoné/1", ""]
MODELS = [
    "alder",
    "birch",
    "cedar",
    "Cedar",
    "Elm v2.1",
    "a/b=c%20+*",
    "007",
    "",
    "__HIVE_DEFAULT_PARTITION__",
    "é.",
]
SITES = {
    f"{zone}-{kind}": (zone, kind == "sea")
    for zone in ZONES
    for kind in ("town", "hïll", "sea")
}
# Hourly ranges covering year boundaries, both DST transitions, a leap day, and years outside every dataset split.
RUN_STARTS = [
    "2019-12-31T12:00",
    "2021-03-27T20:00",
    "2022-10-29T18:00",
    "2022-12-31T10:00",
    "2023-07-01T00:00",
    "2023-12-31T08:00",
    "2024-02-28T20:00",
    "2024-06-15T20:00",
    "2024-12-29T18:00",
    "2024-12-31T12:00",
]
HOURS = [
    at(start) + timedelta(hours=hour) for start in RUN_STARTS for hour in range(32)
]

BAD_TIMES = [
    None,
    "",
    "2024-01-01 00:00:00",
    "2024-01-01T00:00:00+01:00",
    "2023-02-29 10:00:00+01:00",
    "2024-01-01 24:00:00+01:00",
    "2024-01-01 10:00:60+01:00",
    "2024-01-01 10:00:00+01:00\n",
    " 2024-01-01 10:00:00+01:00",
    "2024-1-1 10:00:00+01:00",
]
DOCUMENTS = [
    None,
    "null",
    "17",
    '"{text"',
    "[1, {}]",
    " \n{}",
    r'{"regime": "a\"bé", "curtailment": true, "weather": {"wind_kmh": 1e2}, "tags": [null, [], 1]}',
    '{"tags": [], "weather": {"wind_kmh": -3}, "curtailment": false, "regime": ""}',
    '{"regime": 3, "curtailment": "true", "weather": {"wind_kmh": "12"}, "tags": "[1]"}',
    '{"Regime": "x", "regime": null, "curtailment": 1, "weather": [{"wind_kmh": 2}], "tags": {"a": 1}}',
    '{"weather": {"wind_kmh": 17.25}, "weather.wind_kmh": 1, "note": 1, "note": 2}',
    '[{"curtailment": true}]',
]
BAD_DOCUMENTS = [
    "",
    " ",
    "{'a': 1}",
    '{"a": 1} x',
    "{}{}",
    "1, 2",
    "1]",
    "[1,]",
    "NaN",
    '{"a": 01}',
    '{"a": "b',
    "tru",
]


class _EdgeCaseGenerator(random.Random):
    def value(self, scale: float = 1000) -> float | None:
        return self.choices(
            [self.randrange(-20, 400) * scale / 400, 0.0, None, NAN], [92, 4, 2, 2]
        )[0]

    def values(self, columns: list[str], scale: float = 1000) -> dict:
        return {column: self.value(scale) for column in columns}

    def stamps(self) -> Iterator[datetime]:
        """Yield mostly hourly timestamps, with some gaps, duplicates and sub-hour offsets."""
        offset_patterns = [[], [0], [0, 0], [0, 900, 1800], [1e-6], [0, 3599.999999]]
        for hour in HOURS:
            for seconds in self.choices(offset_patterns, [5, 70, 8, 10, 3, 4])[0]:
                yield hour + timedelta(seconds=seconds)

    def readings(self, series_keys: list[dict], measures: list[str]) -> list[dict]:
        return [
            {**key, "time_stamp": timestamp, **self.values(measures)}
            for key in series_keys
            for timestamp in self.stamps()
        ]

    def capacity(self) -> Iterator[dict]:
        for zone in ZONES[:-1]:
            for year in range(2020, 2025):
                for offset_hours in self.choices(
                    [[0], [0, 4000], [-1], []], [6, 2, 1, 1]
                )[0]:
                    timestamp = at(f"{year}-01-01") + timedelta(hours=offset_hours)
                    capacities = {
                        column: self.choices([self.value(), 0.0, None], [10, 1, 1])[0]
                        for column in CAPACITIES
                    }
                    yield {"country_code": zone, "time_stamp": timestamp, **capacities}

    def payloads(self) -> Iterator[dict]:
        for loc in [*SITES, *SITES, *SITES, "aa-TOWN", "AA-town "]:
            start = self.randrange(0, 130, 10)
            timestamps = [
                f"{hour:%Y-%m-%dT%H:%M}"
                for hour in [*HOURS[start : start + 16], HOURS[start]]
            ]
            measures = self.sample([*INLAND_MEASURES, "humidity", "Cloud_Cover"], 6)
            hourly = {
                measure: [
                    self.choice([None, 3, self.random() * 30, -0.5]) for _ in timestamps
                ]
                for measure in measures
            }
            yield {
                "loc": loc,
                "response_json": json.dumps(
                    {"hourly": {"time": timestamps, **hourly}}, indent=1
                ),
            }
        valid_template = (
            '{"hourly": {"time": ["2024-02-29T23:30"], "cloud_cover": [1]%s}}'
        )
        bodies = [
            *DOCUMENTS,
            *(
                valid_template % extra_field
                for extra_field in (
                    "",
                    ', "note": "x"',
                    ', "humidity": []',
                    ', "wind_speed_10m": null',
                )
            ),
            *(valid_template % "" + suffix for suffix in ("\n", "}", " x", ", 1")),
            (valid_template % "")[:-1],
            f"[{valid_template % ''}]",
            *(
                f'{{"hourly": {hourly}}}'
                for hourly in ("null", "[]", "{}", '{"time": "x"}', '{"time": []}')
            ),
            *(
                json.dumps({"hourly": {"time": [timestamp], "cloud_cover": []}})
                for timestamp in (
                    None,
                    5,
                    "2023-02-29T00:00",
                    "2024-01-01T24:00",
                    "2024-01-01T10:00:00",
                    "2024-01-01",
                )
            ),
        ]
        yield from ({"loc": "AA-town", "response_json": body} for body in bodies)

    def feed(self) -> Iterator[dict]:
        date_ranges = [
            ("2021-03-28", "2021-03-29"),
            ("2022-10-30", "2022-10-31"),
            ("2023-02-30", "2024-1-1"),
        ]
        hours = [
            *HOURS[10:13],
            *HOURS[34:38],
            *HOURS[69:73],
            *HOURS[-22:-19],
            at("2021-08-01"),
        ]
        for _ in range(4000):
            timestamp = self.choice(hours) + timedelta(minutes=self.choice([0, 0, 15]))
            utc_offset = timezone(timedelta(minutes=self.choice([0, 60, 120, -210])))
            yield {
                "dataset": self.choices(
                    ["load", "generation", "capacity", "flow", "Load"], [3, 10, 3, 4, 1]
                )[0],
                **dict(zip(["start_date", "end_date"], self.choice(date_ranges))),
                "country_code": self.choice([*ZONES, None]),
                "to_zone": self.choice([*ZONES[:3], None]),
                "time_text": self.choices(
                    [str(timestamp.astimezone(utc_offset)), self.choice(BAD_TIMES)],
                    [9, 1],
                )[0],
                "technology": self.choice(
                    ["Solar", "Wind Offshore", "Wind Onshore", "solar", "Solar ", None]
                ),
                "measure_type": self.choices(
                    ["Actual Aggregated", "Actual Consumption", None], [6, 1, 1]
                )[0],
                "mw": self.choices([self.value(), None, NAN], [8, 1, 1])[0],
            }

    def predictions(self) -> Iterator[dict]:
        alphas_by_model = {
            "cedar": [None, 0.1, 0.5, 0.9],
            "Cedar": [0.1, 0.25, 0.9],
            "007": [None, 0.5],
            "birch": [None, NAN],
        }
        for model in MODELS:
            for zone in self.sample(ZONES, 4 if model == "cedar" else 2):
                for alpha in alphas_by_model.get(model, [None]):
                    key = {"model": model, "country_code": zone, "alpha": alpha}
                    yield from (
                        {**key, "hourly": timestamp, **self.values(TARGETS, 1)}
                        for timestamp in self.stamps()
                    )

    def forecast(self, zone: str, model: str, timestamp: datetime) -> dict:
        quantile_samples = self.choices(
            [
                sorted(self.sample(range(3000), 3)),
                [9, None, 1],
                [NAN, 5, 5],
                [None] * 3,
            ],
            [7, 1, 1, 1],
        )
        return {
            "country_code": zone,
            "model": model,
            "time_stamp": timestamp,
            **{column: self.randrange(-1, 8) * 125.0 for column in FORECASTS},
            **dict(zip(QUANTILES, quantile_samples[0])),
            "situation": self.choice(DOCUMENTS),
        }

    def ledger(self) -> list[dict]:
        keys = [
            (zone, model, hour)
            for zone in ZONES
            for model in MODELS[1:4]
            for hour in HOURS
        ]
        return [self.forecast(*key) for key in self.sample(keys, len(keys) // 4)]

    def inbox(self) -> Iterator[dict]:
        invalid_overrides = [
            *(
                {column: None}
                for column in (
                    "time_stamp",
                    "country_code",
                    "model",
                    "wind_generation_on_pred",
                )
            ),
            *({"situation": text} for text in BAD_DOCUMENTS),
            {"solar_generation_pred": NAN},
            {"time_stamp": HOURS[0] + timedelta(microseconds=1)},
            {"quantile_10": 2, "quantile_50": 1, "quantile_90": None},
            {"quantile_50": 2, "quantile_90": 1, "model": None},
        ]
        for batch_id in self.sample(range(-20, 380), 400):
            zone = self.choice(ZONES)
            model = self.choice(MODELS[2:5])
            for _ in range(self.randint(1, 3)):
                override = (
                    self.choice(invalid_overrides) if self.random() < 0.12 else {}
                )
                yield {
                    "batch_id": batch_id,
                    **self.forecast(zone, model, self.choice(HOURS[5:25])),
                    **override,
                }


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all twelve input tables, each as three files with rows in random order."""
    generator = _EdgeCaseGenerator(7)
    zones = [{"country_code": zone} for zone in ZONES]
    sites = [
        {"loc": loc, "country_code": zone, "offshore": is_offshore}
        for loc, (zone, is_offshore) in SITES.items()
    ]
    borders = [
        {"from_zone": from_zone, "to_zone": to_zone}
        for from_zone in ZONES[:4]
        for to_zone in (ZONES[1], ZONES[2], None)
    ]
    tables = {
        "weather": generator.readings(sites[:-2], WEATHER_MEASURES),
        "load": generator.readings(zones, ["total_load"]),
        "generation": generator.readings(zones, GENERATION),
        "capacity": generator.capacity(),
        "flows": generator.readings(borders, ["flow_mw"]),
        "ledger": generator.ledger(),
        "payloads": generator.payloads(),
        "feed": generator.feed(),
        "sites": [{**site, "latitude": 50.0, "longitude": 8.0} for site in sites],
        "neighbors": [borders[0], borders[0], borders[1], borders[4], borders[9]],
        "predictions": generator.predictions(),
        "inbox": generator.inbox(),
    }
    for table_name, generated_rows in tables.items():
        # Ids follow generation order, except for a few late-arriving rows. Some ids are negative.
        rows_by_arrival = sorted(
            enumerate(generated_rows),
            key=lambda item: item[0] + generator.choices([0, 2.5, 40.5], [92, 4, 4])[0],
        )
        id_column = INPUT_TABLES[table_name][1].names[0]
        rows = [
            {id_column: 3 * n - 50, "fetched_at": at("2025-01-09"), **row}
            for n, (_, row) in enumerate(rows_by_arrival)
        ]
        generator.shuffle(rows)
        for file_index in range(3):
            append_input_file(
                output_dir, table_name, to_arrow_table(table_name, rows[file_index::3])
            )
