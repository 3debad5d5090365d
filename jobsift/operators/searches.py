"""Saved searches: validation, creation, partial updates, migration and demand.

A saved search is a predicate stored as a row. New searches are canonicalized
and validated in one projection (`validate_searches`), the first failing rule
filling `error`. Partial updates (`apply_search_patches`) are owner-scoped and
applied in arrival order: whether a patch is valid depends only on the patch,
so the final value of each column is the one assigned by the last valid patch
that assigns it, found with `max_by` over (search, column) groups, which Spark
combines map-side. No patch is replayed one at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.columns import py_strip, space_trim
from ..functions.text import slug_candidates as slug_candidates_expr
from . import sequence

SEARCH_COLUMNS = [
    "search_id", "user_id", "name", "company", "sector", "level", "location_name", "lat", "lng", "radius_value",
    "where_mode", "state_code", "alert_level", "is_archived", "in_my_searches", "created_at",
]


def _in(c: Column, values: list[str]) -> Column:
    return F.coalesce(c.isin(*values), F.lit(False))


def validate_searches(requests: DataFrame) -> DataFrame:
    """Canonicalize submitted searches and report the first failing rule
    (bad_mode, bad_radius, missing_point, bad_lat, bad_lng, bad_state, bad_level)."""
    mode0 = F.lower(py_strip(F.coalesce(F.col("where_mode"), F.lit(""))))
    state0 = F.upper(py_strip(F.coalesce(F.col("state_code"), F.lit(""))))
    state0 = F.when(state0 == "", F.lit(None)).otherwise(state0)
    radius0 = F.coalesce(F.col("radius_value"), F.lit("25"))
    derive_anywhere = (mode0 == "") & (radius0 == "remote")
    mode = F.when(derive_anywhere, F.lit("anywhere")).when(mode0 == "", F.lit("address")).otherwise(mode0)
    radius1 = F.when(derive_anywhere, F.lit("25")).otherwise(radius0)
    df = requests.select(
        "*", mode.alias("_mode"), radius1.alias("_radius"), state0.alias("_state"),
        F.when(derive_anywhere, F.lit(None)).otherwise(F.col("lat")).alias("_lat"),
        F.when(derive_anywhere, F.lit(None)).otherwise(F.col("lng")).alias("_lng"),
        F.when(derive_anywhere, F.lit(None)).otherwise(F.col("location_name")).alias("_loc"),
    )
    m, r = F.col("_mode"), F.col("_radius")
    radius_ok = _in(r, rules.RADII)
    address, state, anywhere = m == "address", m == "state", m == "anywhere"
    lat, lng = F.col("_lat"), F.col("_lng")
    level = F.col("level")
    error = (
        F.when(~_in(m, rules.WHERE_MODES), F.lit("bad_mode"))
        .when(address & ~radius_ok, F.lit("bad_radius"))
        .when(address & (lat.isNull() | lng.isNull()), F.lit("missing_point"))
        .when(address & ((lat < -90) | (lat > 90)), F.lit("bad_lat"))
        .when(address & ((lng < -180) | (lng > 180)), F.lit("bad_lng"))
        .when(state & ~_in(F.col("_state"), rules.STATE_CODES), F.lit("bad_state"))
        .when(level.isNotNull() & (level != "") & ~_in(level, rules.LEVELS), F.lit("bad_level"))
    )
    alert = F.col("alert_level")
    alert = F.when(_in(alert, rules.ALERT_LEVELS), alert).otherwise(F.lit("realtime"))
    # Each known mode clears what it does not use; an unknown mode clears nothing.
    no_point = state | anywhere
    return df.select(
        "*",
        error.alias("error"),
        m.alias("c_where_mode"),
        F.when(~address & ~radius_ok, F.lit("25")).otherwise(r).alias("c_radius_value"),
        F.when(no_point, F.lit(None)).otherwise(lat).alias("c_lat"),
        F.when(no_point, F.lit(None)).otherwise(lng).alias("c_lng"),
        F.when(no_point, F.lit(None)).otherwise(F.col("_loc")).alias("c_location_name"),
        F.when(address | anywhere, F.lit(None)).otherwise(F.col("_state")).alias("c_state_code"),
        alert.alias("c_alert_level"),
    )


def validation_report(validated: DataFrame) -> DataFrame:
    return validated.select(
        "request_id", "error", F.col("c_where_mode").alias("where_mode"), F.col("c_radius_value").alias("radius_value"),
        F.col("c_lat").alias("lat"), F.col("c_lng").alias("lng"), F.col("c_location_name").alias("location_name"),
        F.col("c_state_code").alias("state_code"), "level", F.col("c_alert_level").alias("alert_level"),
    )


def create_searches(requests: DataFrame, searches: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate requests and append the valid ones as new searches.

    Returns (outcomes, next_searches, created): outcomes has one row per request
    (request_id, search_id or NULL, error); valid requests get search ids after
    the largest existing one, in ascending request_id.
    """
    validated = validate_searches(requests)
    valid = validated.filter(F.col("error").isNull())
    top = searches.agg(F.max("search_id")).first()[0] or 0
    numbered = sequence.ordinal(valid, ["request_id"], "search_id", start=int(top) + 1)
    created = numbered.select(
        "search_id", "user_id", "name", "company", "sector", "level",
        F.col("c_location_name").alias("location_name"), F.col("c_lat").alias("lat"), F.col("c_lng").alias("lng"),
        F.col("c_radius_value").alias("radius_value"), F.col("c_where_mode").alias("where_mode"),
        F.col("c_state_code").alias("state_code"), F.col("c_alert_level").alias("alert_level"),
        F.lit(False).alias("is_archived"), F.lit(False).alias("in_my_searches"), "created_at", "request_id",
    )
    outcomes = validated.select("request_id", "error").join(
        created.select("request_id", "search_id"), "request_id", "left"
    ).select("request_id", "search_id", "error")
    next_searches = searches.select(*SEARCH_COLUMNS).unionByName(created.select(*SEARCH_COLUMNS))
    return outcomes, next_searches, created.drop("request_id")


# --- partial updates ------------------------------------------------------------------

_PATCHABLE = ["name", "company", "sector", "level", "location_name", "lat", "lng", "radius_value", "where_mode",
              "state_code", "alert_level", "is_archived", "in_my_searches"]


def _assign(column: str, value: Column, when: Column) -> Column:
    v = F.struct(value.cast("string").alias("s"), value.cast("double").alias("d"), value.cast("boolean").alias("b")) \
        if column in ("lat", "lng", "is_archived", "in_my_searches") else F.struct(
            value.cast("string").alias("s"), F.lit(None).cast("double").alias("d"), F.lit(None).cast("boolean").alias("b"))
    return F.when(when, F.struct(F.lit(column).alias("col"), v.alias("v")))


def patch_assignments(patches: DataFrame) -> DataFrame:
    """Each patch with its error (NULL when valid) and its list of assignments."""
    p = patches
    nn = {c: F.col(c).isNotNull() for c in _PATCHABLE}
    radius, mode_in = F.col("radius_value"), F.col("where_mode")
    wm = F.lower(py_strip(mode_in))
    sc = F.upper(py_strip(F.col("state_code")))
    sc = F.when(sc == "", F.lit(None)).otherwise(sc)
    remote = nn["radius_value"] & (radius == "remote")
    numeric = nn["radius_value"] & _in(radius, rules.RADII)
    null_s = F.lit(None).cast("string")
    null_d = F.lit(None).cast("double")
    assigns = [
        _assign("name", F.col("name"), nn["name"]),
        _assign("company", F.col("company"), nn["company"]),
        _assign("sector", F.col("sector"), nn["sector"]),
        _assign("level", F.col("level"), nn["level"]),
        _assign("location_name", F.col("location_name"), nn["location_name"]),
        _assign("lat", F.col("lat"), nn["lat"]),
        _assign("lng", F.col("lng"), nn["lng"]),
        # radius 'remote': nationwide, and the point, place and state cleared
        _assign("where_mode", F.lit("anywhere"), remote),
        _assign("radius_value", F.lit("25"), remote),
        _assign("lat", null_d, remote),
        _assign("lng", null_d, remote),
        _assign("location_name", null_s, remote),
        _assign("state_code", null_s, remote),
        # a numeric radius, and address mode when the patch names no mode
        _assign("radius_value", radius, numeric),
        _assign("where_mode", F.lit("address"), numeric & mode_in.isNull()),
        _assign("state_code", null_s, numeric & mode_in.isNull()),
        # a mode, clearing what it does not use
        _assign("where_mode", wm, nn["where_mode"]),
        _assign("lat", null_d, nn["where_mode"] & (wm != "address")),
        _assign("lng", null_d, nn["where_mode"] & (wm != "address")),
        _assign("location_name", null_s, nn["where_mode"] & (wm != "address")),
        _assign("state_code", null_s, nn["where_mode"] & (wm != "state")),
        _assign("state_code", sc, nn["state_code"]),
        _assign("alert_level", F.col("alert_level"), nn["alert_level"]),
        _assign("is_archived", F.col("is_archived"), nn["is_archived"]),
        _assign("in_my_searches", F.col("in_my_searches"), nn["in_my_searches"]),
    ]
    lst = F.filter(F.array(*assigns), lambda a: a.isNotNull())
    cols = F.transform(lst, lambda a: a["col"])
    conflict = F.array_size(cols) != F.array_size(F.array_distinct(cols))
    level = F.col("level")
    error = (
        F.when(nn["level"] & (level != "") & ~_in(level, rules.LEVELS), F.lit("bad_level"))
        .when(nn["radius_value"] & ~remote & ~numeric, F.lit("bad_radius"))
        .when(nn["where_mode"] & ~_in(wm, rules.WHERE_MODES), F.lit("bad_mode"))
        .when(nn["state_code"] & sc.isNotNull() & ~_in(sc, rules.STATE_CODES), F.lit("bad_state"))
        .when(nn["alert_level"] & ~_in(F.col("alert_level"), rules.ALERT_LEVELS), F.lit("bad_alert_level"))
        .when(conflict, F.lit("conflicting_fields"))
    )
    return p.select("search_id", "user_id", "seq", error.alias("error"), lst.alias("assigns"))


def apply_search_patches(searches: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply owner-scoped partial updates in ascending seq.

    Returns (next_searches, refused) where refused lists each patch that changed
    nothing, with its reason ('not_found' for an unknown (search, owner)).
    """
    checked = patch_assignments(patches.dropDuplicates())
    owners = searches.select("search_id", "user_id", F.lit(True).alias("_owned"))
    checked = checked.join(owners, ["search_id", "user_id"], "left")
    checked = checked.withColumn(
        "error", F.when(F.col("_owned").isNull(), F.lit("not_found")).otherwise(F.col("error")))
    refused = checked.filter(F.col("error").isNotNull()).select("search_id", "user_id", "seq", "error")
    valid = checked.filter(F.col("error").isNull())
    cells = valid.select("search_id", "seq", F.explode("assigns").alias("a"))
    last = cells.groupBy("search_id", F.col("a.col").alias("col")).agg(
        F.max_by(F.col("a.v"), F.col("seq")).alias("v"))
    wide = last.groupBy("search_id").pivot("col", _PATCHABLE).agg(F.first("v"))
    out = searches.join(wide.select("search_id", *[F.col(c).alias(f"_new_{c}") for c in _PATCHABLE]), "search_id", "left")
    typed = {"lat": "d", "lng": "d", "is_archived": "b", "in_my_searches": "b"}
    cols = []
    for c in SEARCH_COLUMNS:
        if c in _PATCHABLE:
            new = F.col(f"_new_{c}")
            value = new[typed.get(c, "s")]
            cols.append(F.when(new.isNotNull(), value).otherwise(F.col(c)).cast(searches.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols), refused


def migrate_legacy_searches(searches: DataFrame) -> DataFrame:
    """Address searches whose radius is 'remote' become nationwide; nothing else changes."""
    legacy = (F.col("radius_value") == "remote") & (F.col("where_mode") == "address")
    return searches.withColumn(
        "where_mode", F.when(F.coalesce(legacy, F.lit(False)), F.lit("anywhere")).otherwise(F.col("where_mode")))


# --- demand: what to fetch next --------------------------------------------------------


def _alerting(searches: DataFrame) -> DataFrame:
    return searches.filter(F.col("alert_level") != "off")


def watched_companies(searches: DataFrame) -> DataFrame:
    """Distinct company filters of alerting searches, trimmed of spaces."""
    co = space_trim(F.col("company"))
    return (
        _alerting(searches).filter(F.col("company").isNotNull())
        .select(co.alias("company")).filter(F.col("company") != "").distinct()
    )


def slug_candidates(companies: DataFrame) -> DataFrame:
    """Each company's ordered board keys, pos from 1."""
    return companies.select("company", F.posexplode(slug_candidates_expr(F.col("company"))).alias("_i", "slug")).select(
        "company", (F.col("_i") + 1).cast("int").alias("pos"), "slug")


def clean_place(name: Column) -> Column:
    """A place name without a final ', USA' / ', United States [of America]', stripped."""
    return py_strip(F.regexp_replace(name, rules.COUNTRY_SUFFIX_PATTERN, ""))


def _state_titles() -> Column:
    # Title-cased state names, as Python's str.title() writes them.
    return F.create_map(*[x for name, code in rules.STATE_NAME_TO_CODE for x in (F.lit(code), F.lit(name.title()))])


def target_locations(searches: DataFrame, n: int = 3) -> DataFrame:
    """The places most watched by alerting searches: address places first (by count,
    then raw name), then states (by count, then code); case-insensitive repeats skipped."""
    s = _alerting(searches)
    addr = (
        s.filter((F.col("where_mode") == "address") & F.col("location_name").isNotNull()
                 & (space_trim(F.col("location_name")) != ""))
        .groupBy("location_name").agg(F.count(F.lit(1)).alias("searches"))
        .select(F.lit(0).alias("_tier"), F.col("location_name").alias("_raw"), "searches",
                clean_place(F.col("location_name")).alias("place"), F.lit("address").alias("tier"))
    )
    states = (
        s.filter((F.col("where_mode") == "state") & F.col("state_code").isNotNull())
        .groupBy("state_code").agg(F.count(F.lit(1)).alias("searches"))
        .select(F.lit(1).alias("_tier"), F.col("state_code").alias("_raw"), "searches",
                F.try_element_at(_state_titles(), F.col("state_code")).alias("place"), F.lit("state").alias("tier"))
    )
    cands = addr.unionByName(states).filter(F.col("place").isNotNull() & (F.col("place") != ""))
    order = F.struct(F.col("_tier"), (-F.col("searches")).alias("_neg"), F.col("_raw"))
    first = cands.groupBy(F.lower("place").alias("_k")).agg(
        F.min_by(F.struct("place", "tier", "searches", "_tier", "_raw"), order).alias("f"))
    first = first.select("f.*")
    top = first.orderBy(F.col("_tier"), F.col("searches").desc(), F.col("_raw")).limit(n)
    # At most n rows remain, so numbering them in one task is free.
    w = Window.orderBy(F.col("_tier"), F.col("searches").desc(), F.col("_raw"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "place", "tier", "searches")


def plan_fetch_targets(searches: DataFrame, n: int = 3) -> DataFrame:
    """What to fetch next: the top places, and the board slugs of every watched company."""
    places = target_locations(searches, n).select(
        F.lit("place").alias("kind"), F.lit(None).cast("string").alias("company"), "rank", F.col("place").alias("value"))
    slugs = slug_candidates(watched_companies(searches)).select(
        F.lit("slug").alias("kind"), "company", F.col("pos").alias("rank"), F.col("slug").alias("value"))
    return places.unionByName(slugs)


# Reference SQL for checking search jobs in another engine over the same tables.
MIGRATE_LEGACY_SEARCHES_SQL = """
SELECT search_id, radius_value,
       CASE WHEN radius_value = 'remote' AND where_mode = 'address' THEN 'anywhere' ELSE where_mode END AS where_mode
FROM searches
"""

WATCHED_COMPANIES_SQL = """
SELECT DISTINCT trim(company, ' ') AS company FROM searches
WHERE alert_level <> 'off' AND company IS NOT NULL AND trim(company, ' ') <> ''
"""

LOAD_TABLE_SQL = """
SELECT search_id, 'address' AS where_mode, CAST(NULL AS VARCHAR) AS state_code, radius_value FROM searches
"""

VALIDATE_SEARCHES_SQL = """
WITH s0 AS (
  SELECT request_id, level, alert_level, lat, lng, location_name,
         lower(regexp_replace(COALESCE(where_mode, ''), '^\\s+|\\s+$', '', 'g')) AS mode0,
         NULLIF(upper(regexp_replace(COALESCE(state_code, ''), '^\\s+|\\s+$', '', 'g')), '') AS st,
         COALESCE(radius_value, '25') AS r0
  FROM search_requests
), s1 AS (
  SELECT *, (mode0 = '' AND r0 = 'remote') AS derived,
         CASE WHEN mode0 = '' AND r0 = 'remote' THEN 'anywhere' WHEN mode0 = '' THEN 'address' ELSE mode0 END AS m,
         CASE WHEN mode0 = '' AND r0 = 'remote' THEN '25' ELSE r0 END AS r
  FROM s0
), s2 AS (
  SELECT *, CASE WHEN derived THEN NULL ELSE lat END AS la, CASE WHEN derived THEN NULL ELSE lng END AS ln,
         CASE WHEN derived THEN NULL ELSE location_name END AS loc, r IN ('1', '5', '10', '25') AS r_ok
  FROM s1
)
SELECT request_id,
       CASE WHEN m NOT IN ('address', 'state', 'anywhere') THEN 'bad_mode'
            WHEN m = 'address' AND NOT r_ok THEN 'bad_radius'
            WHEN m = 'address' AND (la IS NULL OR ln IS NULL) THEN 'missing_point'
            WHEN m = 'address' AND (la < -90 OR la > 90) THEN 'bad_lat'
            WHEN m = 'address' AND (ln < -180 OR ln > 180) THEN 'bad_lng'
            WHEN m = 'state' AND COALESCE(st NOT IN ({codes}), true) THEN 'bad_state'
            WHEN level IS NOT NULL AND level <> '' AND level NOT IN ('entry', 'mid', 'senior', 'executive')
                 THEN 'bad_level' END AS error,
       m AS where_mode, CASE WHEN m <> 'address' AND NOT r_ok THEN '25' ELSE r END AS radius_value,
       CASE WHEN m IN ('state', 'anywhere') THEN NULL ELSE la END AS lat,
       CASE WHEN m IN ('state', 'anywhere') THEN NULL ELSE ln END AS lng,
       CASE WHEN m IN ('state', 'anywhere') THEN NULL ELSE loc END AS location_name,
       CASE WHEN m IN ('address', 'anywhere') THEN NULL ELSE st END AS state_code,
       level,
       CASE WHEN alert_level IN ('off', 'digest', 'realtime') THEN alert_level ELSE 'realtime' END AS alert_level
FROM s2
""".replace("{codes}", ", ".join(f"'{c}'" for c in rules.STATE_CODES))

TARGET_LOCATIONS_SQL = """
WITH a AS (
  SELECT location_name AS raw, count(*) AS n FROM searches
  WHERE alert_level <> 'off' AND where_mode = 'address' AND location_name IS NOT NULL
    AND trim(location_name, ' ') <> '' GROUP BY 1
), c AS (
  SELECT 0 AS tier_rank, raw, n, 'address' AS tier,
         regexp_replace(regexp_replace(raw, '(?i),\\s*(USA|United States|United States of America)\\s*$', ''),
                        '^\\s+|\\s+$', '', 'g') AS place
  FROM a
  UNION ALL
  SELECT 1, s.state_code, count(*), 'state', t.title FROM searches s JOIN (VALUES {titles}) AS t(code, title)
    ON t.code = s.state_code
  WHERE s.alert_level <> 'off' AND s.where_mode = 'state' GROUP BY s.state_code, t.title
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY lower(place) ORDER BY tier_rank, n DESC, raw) AS k
  FROM c WHERE place <> ''
)
SELECT row_number() OVER (ORDER BY tier_rank, n DESC, raw) AS rank, place, tier, n AS searches
FROM firsts WHERE k = 1 ORDER BY tier_rank, n DESC, raw LIMIT 3
""".replace("{titles}", ", ".join(f"('{c}', '{n.title()}')" for n, c in rules.STATE_NAME_TO_CODE))

CREATE_SEARCHES_SQL = """
WITH v AS (""" + VALIDATE_SEARCHES_SQL + """)
SELECT request_id,
       CASE WHEN error IS NULL THEN (SELECT max(search_id) FROM searches)
            + row_number() OVER (PARTITION BY error IS NULL ORDER BY request_id) END AS search_id,
       error
FROM v
"""
