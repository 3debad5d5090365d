"""Stored tables: their current schemas, defaults, and reading older layouts.

A table written before a column existed is read into the current schema by
adding the missing columns with their defaults (`load_table`). Every stored
table is plain Parquet; `read_table` reads one by name from a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

S, L, I, D, B, T = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType(), TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


JOBS = _schema(
    ("job_id", S), ("source", S), ("external_id", S), ("title", S), ("company", S), ("sector", S),
    ("level", S), ("location_name", S), ("lat", D), ("lng", D), ("state", S), ("is_remote", B),
    ("salary_min", D), ("salary_max", D), ("salary_currency", S), ("description", S), ("url", S),
    ("posted_at", T), ("fetched_at", T), ("raw_payload", S),
)
SEARCHES = _schema(
    ("search_id", L), ("user_id", L), ("name", S), ("company", S), ("sector", S), ("level", S),
    ("location_name", S), ("lat", D), ("lng", D), ("radius_value", S), ("where_mode", S),
    ("state_code", S), ("alert_level", S), ("is_archived", B), ("in_my_searches", B), ("created_at", T),
)
MATCHES = _schema(
    ("match_id", S), ("job_id", S), ("search_id", L), ("distance_mi", D), ("matched_at", T), ("alerted_at", T),
)
NOTIFICATIONS = _schema(
    ("notification_id", L), ("user_id", L), ("watchlist_id", L), ("message", S), ("source_type", S),
    ("source_ref_id", S), ("created_at", T),
)
USERS = _schema(("user_id", L), ("email", S), ("created_at", T))
SIGNUPS = _schema(("user_id", L), ("first_seen_at", T))
EMPLOYERS = _schema(
    ("ordinal", I), ("layer", S), ("key", S), ("name", S), ("url", S), ("domain", S),
    ("keywords", ArrayType(S)), ("sectors", ArrayType(S)),
)
FEED_RESPONSES = _schema(
    ("source", S), ("pull_id", L), ("scope", S), ("scope_rank", I), ("page", I), ("company", S),
    ("fetched_at", T), ("body", S),
)
GEOCODE_RESPONSES = _schema(("query", S), ("fetched_at", T), ("body", S))
SEARCH_REQUESTS = _schema(
    ("request_id", L), ("user_id", L), ("created_at", T), ("name", S), ("company", S), ("sector", S),
    ("level", S), ("location_name", S), ("lat", D), ("lng", D), ("radius_value", S), ("where_mode", S),
    ("state_code", S), ("alert_level", S),
)
SEARCH_PATCHES = _schema(
    ("search_id", L), ("user_id", L), ("seq", L), ("name", S), ("company", S), ("sector", S), ("level", S),
    ("location_name", S), ("lat", D), ("lng", D), ("radius_value", S), ("where_mode", S), ("state_code", S),
    ("alert_level", S), ("is_archived", B), ("in_my_searches", B),
)
AUTH_EVENTS = _schema(("event_id", L), ("user_id", L), ("app", S), ("kind", S), ("at", T))
GAZETTEER = _schema(("place_key", S), ("lat", D), ("lng", D))

SCHEMAS: dict[str, StructType] = {
    "jobs": JOBS, "searches": SEARCHES, "matches": MATCHES, "notifications": NOTIFICATIONS,
    "users": USERS, "signups": SIGNUPS, "employers": EMPLOYERS, "feed_responses": FEED_RESPONSES,
    "geocode_responses": GEOCODE_RESPONSES, "search_requests": SEARCH_REQUESTS,
    "search_patches": SEARCH_PATCHES, "auth_events": AUTH_EVENTS, "gazetteer": GAZETTEER,
}

# Values given to a column that a stored table lacks; absent columns not listed are NULL.
DEFAULTS: dict[str, dict[str, object]] = {
    "jobs": {"is_remote": False},
    "searches": {
        "radius_value": "25", "where_mode": "address", "alert_level": "realtime",
        "is_archived": False, "in_my_searches": False,
    },
}


def load_table(df: DataFrame, name: str) -> DataFrame:
    """Project a stored table onto the current schema of `name`.

    Present columns are cast to their current type and copied unchanged, NULLs
    included; absent columns get their default, or NULL.
    """
    schema = SCHEMAS[name]
    defaults = DEFAULTS.get(name, {})
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if present.get(field.name) == field.dataType:
            # Plain references keep the read's plan identical wherever the table is used,
            # so Spark can reuse one scan and shuffle of it.
            cols.append(F.col(field.name))
        elif field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table from a folder of Parquet tables, in its current schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return load_table(df, name) if name in SCHEMAS else df
