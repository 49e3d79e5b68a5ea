"""Schemas of the raw event register, the star mart and the mining table.

Types are chosen for scale: surrogate keys are 64-bit, money is an exact
decimal(18,2) and magnitude a decimal(5,2), so nothing is rounded on load.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MAGNITUDE = T.DecimalType(5, 2)

TAXONOMY_COLUMNS = ["event_category", "event_group", "event_subgroup", "event_type"]
MEASURE_COLUMNS = ["fatalities", "injured", "evacuated"]
AMOUNT_COLUMNS = [
    "estimated_total_cost",
    "normalized_total_cost",
    "federal_payments",
    "provincial_dfaa_payments",
    "provincial_department_payments",
    "insurance_payments",
]

# The 19 data columns of a register line, in register order.
REGISTER_DATA_COLUMNS = [
    "event_category",
    "event_group",
    "event_subgroup",
    "event_type",
    "place",
    "start_date",
    "end_date",
    "comments",
    "fatalities",
    "injured",
    "evacuated",
    "magnitude",
    "utility_people_affected",
    *AMOUNT_COLUMNS,
]

# The register exactly as the intake feed delivers it: text dates.
RAW_REGISTER = T.StructType(
    [T.StructField("source_row_id", T.LongType(), False)]
    + [T.StructField(c, T.StringType()) for c in REGISTER_DATA_COLUMNS[:8]]
    + [
        T.StructField("fatalities", T.IntegerType()),
        T.StructField("injured", T.IntegerType()),
        T.StructField("evacuated", T.IntegerType()),
        T.StructField("magnitude", MAGNITUDE),
        T.StructField("utility_people_affected", T.IntegerType()),
    ]
    + [T.StructField(c, MONEY) for c in AMOUNT_COLUMNS]
    + [T.StructField("received_at", T.TimestampNTZType(), False)]
)

PROVINCE_ALIAS = T.StructType(
    [
        T.StructField("rule_order", T.IntegerType(), False),
        T.StructField("alias", T.StringType(), False),
        T.StructField("province", T.StringType(), False),
    ]
)

DATE_ATTRIBUTES = ["day", "week", "month", "year", "weekend", "season_canada", "season_international"]

DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.LongType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekend", T.BooleanType()),
        T.StructField("season_canada", T.StringType()),
        T.StructField("season_international", T.StringType()),
    ]
)

DIM_LOCATION = T.StructType(
    [
        T.StructField("location_key", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("canada", T.BooleanType()),
    ]
)

DIM_DISASTER = T.StructType(
    [
        T.StructField("disaster_key", T.LongType()),
        T.StructField("disaster_type", T.StringType()),
        T.StructField("disaster_subgroup", T.StringType()),
        T.StructField("disaster_group", T.StringType()),
        T.StructField("disaster_category", T.StringType()),
        T.StructField("magnitude", MAGNITUDE),
        T.StructField("utility_people_affected", T.IntegerType()),
    ]
)

DIM_SUMMARY = T.StructType(
    [
        T.StructField("summary_key", T.LongType()),
        T.StructField("summary", T.StringType()),
        T.StructField("keyword1", T.StringType()),
        T.StructField("keyword2", T.StringType()),
        T.StructField("keyword3", T.StringType()),
    ]
)

COST_COLUMNS = [
    "estimated_total_cost",
    "normalized_total_cost",
    "federal_payments",
    "provincial_payments",
    "insurance_payments",
]

DIM_COSTS = T.StructType(
    [T.StructField("costs_key", T.LongType())] + [T.StructField(c, MONEY) for c in COST_COLUMNS]
)

DIM_POPULATION = T.StructType(
    [T.StructField("pop_stats_key", T.LongType()), T.StructField("description", T.StringType())]
)
DIM_WEATHER = T.StructType(
    [T.StructField("weather_key", T.LongType()), T.StructField("description", T.StringType())]
)

FACT_KEY_COLUMNS = [
    "start_date_key",
    "end_date_key",
    "location_key",
    "disaster_key",
    "summary_key",
    "cost_key",
    "pop_stats_key",
    "weather_key",
]

FACT = T.StructType(
    [T.StructField("event_key", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in FACT_KEY_COLUMNS]
    + [T.StructField(c, T.IntegerType()) for c in MEASURE_COLUMNS]
)

# Mining attributes: 18 numeric and 12 nominal, in the order the clustering
# report lists them after the measures.
NUMERIC_FEATURES = [
    "fatalities",
    "injured",
    "evacuated",
    *COST_COLUMNS,
    "start_day",
    "start_week",
    "start_month",
    "start_year",
    "end_day",
    "end_week",
    "end_month",
    "end_year",
    "magnitude",
    "utility_people_affected",
]
NOMINAL_FEATURES = [
    "start_weekend",
    "start_season_canada",
    "end_weekend",
    "end_season_canada",
    "disaster_type",
    "disaster_subgroup",
    "disaster_group",
    "disaster_category",
    "city",
    "province",
    "country",
    "canada",
]
