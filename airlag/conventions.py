"""Constants shared by all reports and models: thresholds, labels and column groups."""

SEED = 42
TEST_FRACTION = 0.25
# A flight is delayed when it arrives more than this many minutes behind schedule.
DELAY_THRESHOLD = 15
# Minimum sample size for a carrier, airport or route to be ranked.
MIN_FLIGHTS = 1000
# A route is busy when its flight count is at or above this quantile across all routes.
BUSY_ROUTE_QUANTILE = 0.75

ROW_ID = "row_id"
LABEL = "is_delayed"

# Category labels as they appear in the output tables, in Portuguese.
SMALL_HOURS, MORNING, AFTERNOON, NIGHT = DAY_PERIODS = (
    "madrugada",
    "manha",
    "tarde",
    "noite",
)
UNKNOWN_PERIOD = "desconhecido"
SHORT_HAUL = "curta"
MEDIUM_HAUL = "media"
LONG_HAUL = "longa"
YES, NO = "sim", "nao"

# Features available before departure, in feature vector order.
NUMERIC_FEATURES = (
    "month",
    "day",
    "day_of_week",
    "scheduled_departure_minutes",
    "scheduled_arrival_minutes",
    "scheduled_time",
    "distance",
)
CATEGORICAL_FEATURES = (
    "airline",
    "origin_airport",
    "destination_airport",
    "departure_period",
    "distance_category",
    "is_busy_route",
)
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Columns that break down the arrival delay by cause, in minutes.
DELAY_CAUSES = (
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
)

# Columns available only after departure. Using any of them as a feature would cause target leakage.
POST_DEPARTURE_COLUMNS = (
    "departure_time",
    "departure_delay",
    "taxi_out",
    "wheels_off",
    "elapsed_time",
    "air_time",
    "wheels_on",
    "taxi_in",
    "arrival_time",
    "arrival_delay",
    "diverted",
    "cancelled",
    "cancellation_reason",
    *DELAY_CAUSES,
    LABEL,
)
