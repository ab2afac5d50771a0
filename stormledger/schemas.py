"""Table names, column names and schemas for the stored and derived tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DECLARATIONS = "declarations"
PROJECTS = "public_assistance"
SUMMARIES = "disaster_summaries"
REFRESHES = "summary_refreshes"
FEED_RESPONSES = "feed_responses"
CSV_FILES = "csv_files"

SOURCE_NAMES = (DECLARATIONS, PROJECTS, SUMMARIES)

DISASTER = "disaster_number"

IHP = "total_amount_ihp_approved"
HA = "total_amount_ha_approved"
ONA = "total_amount_ona_approved"
PA = "total_obligated_amount_pa"
HMGP = "total_obligated_amount_hmgp"
SUMMARY_AMOUNTS = (IHP, HA, ONA, PA, HMGP)

ID_COLUMNS = (DISASTER, "pw_number")
DATE_COLUMNS = ("declaration_date", "incident_begin_date", "incident_end_date")
AMOUNT_COLUMNS = ("total_obligated", *SUMMARY_AMOUNTS)

PA_COST = "target_pa_cost"
COST = "target_total_recovery_cost"
LOG_PA_COST = "log_target_pa_cost"
LOG_COST = "log_target_total_cost"
TARGETS = (PA_COST, COST, LOG_PA_COST, LOG_COST)

CATEGORY_FEATURES = ("state", "incident_type", "declaration_type")
NUMERIC_FEATURES = (
    "declaration_year",
    "declaration_month",
    "declaration_quarter",
    "declaration_lag_days",
    "incident_open_flag",
    "state_disaster_frequency",
)
FEATURES = (*CATEGORY_FEATURES, *NUMERIC_FEATURES)

PROJECT_AMOUNT_FEATURES = (
    "pa_project_count",
    "pa_total_obligated_sum",
    "pa_total_obligated_mean",
    "pa_total_obligated_median",
    "pa_total_obligated_max",
)
PROJECT_SIZE_FEATURES = ("large", "small", "large_project_ratio")
PROJECT_FEATURES = (*PROJECT_AMOUNT_FEATURES, *PROJECT_SIZE_FEATURES)

MISSING_FLAGS = tuple(f"{amount}_missing" for amount in SUMMARY_AMOUNTS)

# Target leakage: disaster identifiers, cost components and values only known after the incident.
LEAKAGE_COLUMNS = (
    DISASTER,
    *DATE_COLUMNS,
    *SUMMARY_AMOUNTS,
    *MISSING_FLAGS,
    *PROJECT_FEATURES,
    "incident_duration_days",
)

# Columns not listed here are strings, including dates and amounts, which are stored unparsed.
_STORED_TYPES: dict[str, DataType] = {
    DISASTER: LongType(),
    "pw_number": LongType(),
    "refresh_id": LongType(),
    "refreshed_at": TimestampNTZType(),
    "response_id": LongType(),
    "pull_id": LongType(),
    "page_skip": LongType(),
    "status_code": IntegerType(),
    "fetched_at": TimestampNTZType(),
    "file_id": LongType(),
}


def _build_stored_schema(*names: str) -> StructType:
    return StructType(
        [StructField(name, _STORED_TYPES.get(name, StringType())) for name in names]
    )


TABLE_SCHEMAS = {
    DECLARATIONS: _build_stored_schema(
        DISASTER, "state", "incident_type", *DATE_COLUMNS, "declaration_type"
    ),
    PROJECTS: _build_stored_schema(
        "pw_number",
        DISASTER,
        "state_number_code",
        "incident_type",
        "total_obligated",
        "project_size",
    ),
    SUMMARIES: _build_stored_schema(DISASTER, *SUMMARY_AMOUNTS),
    REFRESHES: _build_stored_schema(
        "refresh_id", DISASTER, "refreshed_at", *SUMMARY_AMOUNTS
    ),
    FEED_RESPONSES: _build_stored_schema(
        "response_id",
        "source_name",
        "pull_id",
        "page_skip",
        "status_code",
        "fetched_at",
        "body_text",
    ),
    CSV_FILES: _build_stored_schema("file_id", "source_name", "file_text"),
}


def _build_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


FACT_SCHEMA = StructType(
    [
        *_build_fields(LongType(), DISASTER),
        *_build_fields(StringType(), "state", "incident_type"),
        *_build_fields(TimestampNTZType(), *DATE_COLUMNS),
        *_build_fields(StringType(), "declaration_type"),
        *_build_fields(
            IntegerType(),
            "declaration_year",
            "declaration_month",
            "declaration_quarter",
        ),
        *_build_fields(LongType(), "incident_duration_days", "declaration_lag_days"),
        *_build_fields(IntegerType(), "incident_open_flag"),
        *_build_fields(LongType(), "state_disaster_frequency"),
        *_build_fields(DoubleType(), *SUMMARY_AMOUNTS, *TARGETS),
        *_build_fields(LongType(), "pa_project_count"),
        *_build_fields(DoubleType(), *PROJECT_AMOUNT_FEATURES[1:]),
        *_build_fields(LongType(), "large", "small"),
        *_build_fields(DoubleType(), "large_project_ratio"),
        *_build_fields(IntegerType(), *MISSING_FLAGS),
    ]
)
MODEL_SCHEMA = StructType(
    [field for field in FACT_SCHEMA if field.name not in LEAKAGE_COLUMNS]
)


def field_name(column: str) -> str:
    """Convert a column name to the camelCase form used in the feed and source CSV headers."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)
