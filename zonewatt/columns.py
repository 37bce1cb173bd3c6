"""Column names shared across the library."""

ZONE = "country_code"
TIME = "time_stamp"
HOUR = "hourly"
ZONE_HOUR = [ZONE, HOUR]

# Weather site measurements. Offshore wind has a separate column so that it is never mixed with inland wind.
INLAND_MEASURES = [
    "temperature_2m",
    "shortwave_radiation",
    "direct_radiation",
    "diffuse_radiation",
    "wind_speed_10m",
    "cloud_cover",
]
OFFSHORE_WIND = "wind_speed_10m_off"
WEATHER_MEASURES = [*INLAND_MEASURES, OFFSHORE_WIND]
AVERAGED_MEASURES = [
    measure for measure in WEATHER_MEASURES if measure != "direct_radiation"
]
WEATHER_MEANS = [f"avg_{measure}" for measure in AVERAGED_MEASURES]

# Renewable output, installed capacity and published forecasts, all in MW.
GENERATION = ["solar_generation", "wind_generation_off", "wind_generation_on"]
CAPACITIES = [f"{name}_capacity" for name in GENERATION]
FORECASTS = [f"{name}_pred" for name in GENERATION]
QUANTILE_LEVELS = {"quantile_10": 0.1, "quantile_50": 0.5, "quantile_90": 0.9}
QUANTILES = list(QUANTILE_LEVELS)
LEDGER_KEY = [TIME, ZONE, "model"]

# Model inputs, in feature vector order.
CALENDAR_FEATURES = [
    f"{unit}_{component}"
    for unit in ("months", "day_of_year", "hour")
    for component in ("sin", "cos")
]
FEATURES = [
    *CALENDAR_FEATURES,
    "avg_shortwave_radiation",
    "avg_wind_speed_10m",
    "avg_cloud_cover",
    "avg_temperature_2m",
    "avg_diffuse_radiation",
    "avg_wind_speed_10m_off",
]

# Model outputs. All four are capacity factors, although three share their names with the MW columns.
COMBINED_FACTOR = "renewable_total_capacity_factor"
TECHNOLOGY_FACTORS = ["solar_generation", "wind_generation_on", "wind_generation_off"]
TARGETS = [*TECHNOLOGY_FACTORS, COMBINED_FACTOR]
PREDICTION_KEY = ["model", ZONE, HOUR, "alpha"]
