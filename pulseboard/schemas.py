"""Declared schemas and the column groups the cleaning and rollup rules use."""

from __future__ import annotations

from pyspark.sql import types as T

# Declared layout of one usage export line, in landing order.
USAGE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("record_id", T.LongType()),
    ("export_id", T.LongType()),
    ("exported_at", T.TimestampType()),
    ("user_id", T.LongType()),
    ("activity_date", T.DateType()),
    ("country", T.StringType()),
    ("age", T.IntegerType()),
    ("gender", T.StringType()),
    ("income_level", T.StringType()),
    ("education_level", T.StringType()),
    ("employment_status", T.StringType()),
    ("relationship_status", T.StringType()),
    ("urban_rural", T.StringType()),
    ("has_children", T.StringType()),
    ("smoking", T.StringType()),
    ("uses_premium_features", T.StringType()),
    ("two_factor_auth_enabled", T.StringType()),
    ("biometric_login_used", T.StringType()),
    ("body_mass_index", T.DoubleType()),
    ("sleep_hours_per_night", T.DoubleType()),
    ("exercise_hours_per_week", T.DoubleType()),
    ("daily_active_minutes", T.LongType()),
    ("sessions_per_day", T.LongType()),
    ("time_on_reels_per_day", T.LongType()),
    ("time_on_feed_per_day", T.LongType()),
    ("average_session_length_minutes", T.DoubleType()),
    ("user_engagement_score", T.DoubleType()),
    ("app_version", T.StringType()),
    ("device_info", T.StringType()),
]
USAGE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in USAGE_COLUMNS])

EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType(), True),
        T.StructField("file_path", T.StringType(), True),
        T.StructField("source_system", T.StringType(), True),
        T.StructField("schema_version", T.IntegerType(), True),
        T.StructField("cut_at", T.TimestampType(), True),
        T.StructField("delivered_at", T.TimestampType(), True),
        T.StructField("file_bytes", T.LongType(), True),
    ]
)

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("device_id", T.StringType(), True),
        T.StructField("surface", T.StringType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("ended_at", T.TimestampType(), True),
        T.StructField("foreground_seconds", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("app_version", T.StringType(), True),
    ]
)

# Yes/no answers that become nullable booleans.
FLAG_COLUMNS = [
    "has_children",
    "smoking",
    "uses_premium_features",
    "two_factor_auth_enabled",
    "biometric_login_used",
]

# Self-reported categories that are trimmed and title-cased.
CATEGORY_COLUMNS = [
    "gender",
    "income_level",
    "education_level",
    "employment_status",
    "relationship_status",
    "urban_rural",
]

# Inclusive valid ranges; values outside become NULL and the line is kept.
VALID_RANGES: dict[str, tuple[float, float]] = {
    "age": (13, 90),
    "body_mass_index": (10, 60),
    "sleep_hours_per_night": (0, 16),
    "exercise_hours_per_week": (0, 40),
}

# Daily minutes above a full day are impossible; there is no lower bound.
MINUTES_COLUMN = "daily_active_minutes"
MINUTES_CAP = 1440

# Per-user rollup keys and the per-line measures averaged into the gold table.
USER_KEYS = ["user_id", "country", "age", "gender"]
USER_MEASURES: list[tuple[str, str]] = [
    ("daily_active_minutes", "avg_daily_minutes"),
    ("sessions_per_day", "avg_sessions_per_day"),
    ("time_on_reels_per_day", "avg_reels_time"),
    ("time_on_feed_per_day", "avg_feed_time"),
    ("average_session_length_minutes", "avg_session_length"),
    ("user_engagement_score", "engagement_score"),
]
USER_TABLE_COLUMNS = USER_KEYS + [out for _, out in USER_MEASURES]

SCORE_COLUMN = "engagement_score"
TIER_COLUMN = "addiction_risk_level"


def type_name(dt: T.DataType) -> str:
    """Spark SQL name of a type, as DESCRIBE prints it (bigint, int, ...)."""
    return dt.simpleString()
