"""Default parameters of the yield and climate jobs.

Every operator takes these as keyword arguments; the values here are only the defaults.
"""

# Long metric names of the raw climate feed and the silver column each one becomes.
METRIC_COLUMNS = {
    "near_surface_air_temperature": "temp_mean",
    "daily_maximum_near_surface_air_temperature": "temp_max",
    "precipitation": "precip",
}
TEMP_MEAN_METRIC = "near_surface_air_temperature"
TEMP_MAX_METRIC = "daily_maximum_near_surface_air_temperature"
PRECIP_METRIC = "precipitation"

HISTORICAL = "historical"
FUTURE_SCENARIOS = ("ssp1_2_6", "ssp2_4_5", "ssp5_8_5")
GAP_SCENARIO = "ssp2_4_5"

# Daily thresholds: precipitation in mm/day, temperatures in kelvin.
DRY_DAY_BELOW = 0.1
MIN_DRY_SPELL_DAYS = 7
FREEZE_BELOW_K = 273.15
HEAT_ABOVE_K = 303.15
HEAVY_RAIN_ABOVE = 20.0
KELVIN_OFFSET = 273.15

GROWING_MONTHS = (3, 4, 5, 6, 7)
WINTER_PREV_MONTHS = (9, 10, 11, 12)
WINTER_CURR_MONTHS = (1, 2)

LAST_TRAINING_YEAR = 2011
SEED = 42
AREA_BASELINE_YEAR = 2014

PRICE_PER_TONNE = 120.0
TOP_K_DEPARTMENTS = 70
BASELINE_WINDOW = (2010, 2014)
BASELINE_YEARS = (1982, 2014)  # the whole historical climate
FUTURE_WINDOW = (2040, 2050)
IMPACT_SCENARIO = "ssp5_8_5"
CO2_PER_HA = 100.0
N_DROPPED = 20

# The 16 yearly gold features, in table order.
COUNT_FEATURES = (
    "dry_periods_count",
    "max_dry_spell_days",
    "freeze_days_count",
    "heat_days_count",
    "heavy_rain_days_count",
)
SEASONAL_FEATURES = (
    "temp_max_growing",
    "temp_max_non_growing",
    "temp_mean_growing",
    "temp_mean_non_growing",
    "temp_min_growing",
    "temp_min_non_growing",
    "temp_std_growing",
    "temp_std_non_growing",
    "total_precip_growing",
    "total_precip_non_growing",
)
GOLD_FEATURES = COUNT_FEATURES + SEASONAL_FEATURES + ("winter_precip_total",)

YIELD_COLUMNS = ("department", "year", "yield", "area", "production")
CLIMATE_COLUMNS = ("scenario", "nom_dep", "code_dep", "time", "year", "metric", "value")
FORECAST_COLUMNS = ("scenario", "nom_dep", "year", "predicted_yield")

# Pooled notebook features of the modelling table.
POOLED_FEATURES = (
    "temp_mean",
    "temp_std",
    "temp_max",
    "temp_growing_mean",
    "temp_growing_max",
    "precip_total",
    "precip_growing_total",
)
