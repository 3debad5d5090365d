"""Stored geocoder responses -> place candidates and the gazetteer.

`geocode_responses` holds one stored lookup per row (query text, time, JSON
body). The gazetteer is the lookup table built from them: one coordinate pair,
or a remembered miss, per normalized place name, so a place is looked up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_object_sql, py_strip, sql, vtext_sql, whole_json_sql
from ..session import accept_repeated_keys

GEO_LAT = "$.geometry.location.lat"
GEO_LNG = "$.geometry.location.lng"


def geocode_candidates(responses: DataFrame, max_results: int = 5) -> DataFrame:
    """Ranked candidates per lookup, or one error row per failed lookup.

    The first `max_results` results are taken and only then those without
    coordinates are dropped; ZERO_RESULTS gives no row.
    """
    accept_repeated_keys(responses.sparkSession)
    df = responses.select("query", "fetched_at", py_strip(F.col("query")).alias("_q"),
                          sql(whole_json_sql("body")).alias("_v"))
    status = vtext_sql("_v", "$.status")
    df = df.withColumn("_status", sql(status))
    df = df.withColumn("error", sql(
        "CASE WHEN coalesce(length(_q), 0) < 2 THEN 'query_too_short' "
        f"WHEN _v IS NULL OR NOT {is_object_sql('_v')} THEN 'lookup_failed' "
        "WHEN coalesce(_status, '') IN ('OK', 'ZERO_RESULTS') THEN NULL ELSE 'lookup_failed' END"))
    errors = df.filter(F.col("error").isNotNull()).select(
        "query", "fetched_at", F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("formatted_address"), F.lit(None).cast("string").alias("place_id"),
        F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lng"), "error",
    )
    lat = f"try_variant_get(r, '{GEO_LAT}', 'double')"
    lng = f"try_variant_get(r, '{GEO_LNG}', 'double')"
    with_point = sql(
        f"filter(slice(coalesce(try_variant_get(_v, '$.results', 'array<variant>'), array()), 1, {int(max_results)}), "
        f"r -> {lat} IS NOT NULL AND {lng} IS NOT NULL)")
    ok = df.filter(F.col("error").isNull() & (F.col("_status") == "OK"))
    cands = ok.select("query", "fetched_at", F.posexplode(with_point).alias("_i", "r"))
    cands = cands.select(
        "query", "fetched_at", (F.col("_i") + 1).cast("int").alias("rank"),
        sql("coalesce(try_variant_get(r, '$.formatted_address', 'string'), '')").alias("formatted_address"),
        sql("coalesce(try_variant_get(r, '$.place_id', 'string'), '')").alias("place_id"),
        sql(lat).alias("lat"), sql(lng).alias("lng"), F.lit(None).cast("string").alias("error"),
    )
    return cands.unionByName(errors)


def _latest(responses: DataFrame) -> DataFrame:
    """The latest response for each place key, parsed as _v."""
    accept_repeated_keys(responses.sparkSession)
    df = responses.select(F.lower(py_strip(F.col("query"))).alias("place_key"), "fetched_at", "body").filter(
        F.col("place_key").isNotNull() & (F.col("place_key") != ""))
    # Ties go to a present body, then the larger body text.
    order = F.struct(F.col("fetched_at"), F.col("body").isNotNull(), F.col("body"))
    return df.groupBy("place_key").agg(F.max_by(F.col("body"), order).alias("body")).withColumn("_v", sql(whole_json_sql("body")))


def build_gazetteer(responses: DataFrame) -> DataFrame:
    """One row per place key (query stripped and lowered): coordinates of the first
    result of the latest response, or NULLs for a remembered miss."""
    lat = "try_variant_get(_v, '$.results[0].geometry.location.lat', 'double')"
    lng = "try_variant_get(_v, '$.results[0].geometry.location.lng', 'double')"
    hit = f"({vtext_sql('_v', '$.status')} = 'OK' AND {lat} IS NOT NULL AND {lng} IS NOT NULL)"
    return _latest(responses).select("place_key", sql(f"CASE WHEN {hit} THEN {lat} END").alias("lat"),
                                     sql(f"CASE WHEN {hit} THEN {lng} END").alias("lng"))


def failed_lookups(responses: DataFrame) -> DataFrame:
    """Places whose latest lookup failed, to look up again. A place the geocoder answered
    for, with or without results, is not asked for again."""
    status = f"coalesce({vtext_sql('_v', '$.status')}, '')"
    return _latest(responses).where(sql(f"{status} NOT IN ('OK', 'ZERO_RESULTS')")).select("place_key")
