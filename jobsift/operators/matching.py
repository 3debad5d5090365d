"""Matching postings against saved searches.

A saved search is a predicate stored as a row: optional company, sector and
level filters (NULL means any) and a location rule (`address` within a radius
of a point, `state`, or `anywhere`; remote postings pass every location rule).

Evaluating `s.x IS NULL OR j.x = s.x` as a join condition gives Spark no equi-join
key, so it would plan a nested loop over postings x searches. Instead both
sides are expanded into blocking keys `(company_key, sector_key, level_key, geo_key)`:

=================  ===============================  ====================================
row                company, sector and level keys   geo keys
=================  ===============================  ====================================
search anywhere    its value, or ANY when NULL      ALL
search state       same                             REMOTE, its state
search address     same                             REMOTE, every cell its circle touches
posting remote     its value (if any) and ANY       ALL, REMOTE
posting otherwise  same                             ALL, its state, its cell
=================  ===============================  ====================================

The company keys of a posting are the company filters that its employer's name passes, and ANY.
A posting becomes at most 12 rows for each of them and a (posting, search) pair meets on
exactly one key, so no deduplication is needed. Only the distance is left to test
on the candidate pairs.

The search side is broadcast only after its size is measured; otherwise both
sides are shuffled on the keys. A key that holds many postings, be it ALL, REMOTE,
a large state or a city's cell, is split so that they spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import q, ts_lit

from ..functions import geo

ANY = "*"
GEO_ALL = "ALL"
GEO_REMOTE = "REMOTE"

# Search-side key tables larger than this are shuffled instead of broadcast.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# When the join is shuffled, a key with more postings than this is split into parts of about this size.
DEFAULT_PART_ROWS = 250_000


# --- single-predicate filters ---------------------------------------------------

# A backslash in a company filter escapes %, _ or another backslash; before any
# other character it just means that character. A trailing lone backslash is a
# literal backslash. This rewrites the filter into a pattern Spark's LIKE accepts.
_ESCAPES = r"(?s)(\\[%_\\])|\\(.)"
_TRAILING = r"(?<!\\)((?:\\\\)*)\\$"


def like_pattern_sql(company: str) -> str:
    escaped = f"regexp_replace(regexp_replace({company}, {q(_ESCAPES)}, '$1$2'), {q(_TRAILING)}, {q('$1' + chr(92) * 4)})"
    return f"concat('%', {escaped}, '%')"


def company_matches_sql(job_company: str, pattern: str) -> str:
    """Case-insensitive substring pattern test; '%' and '_' in the filter are wildcards."""
    return f"({job_company} IS NOT NULL AND lower({job_company}) LIKE lower({like_pattern_sql(pattern)}))"


def filter_jobs(jobs: DataFrame, company: str | None = None, sector: str | None = None,
                level: str | None = None) -> DataFrame:
    """Postings passing optional company, sector and level filters; None means any."""
    out = jobs
    if company is not None:
        out = out.filter(F.expr(company_matches_sql("company", q(company))))
    if sector is not None:
        out = out.filter(F.col("sector") == F.lit(sector))
    if level is not None:
        out = out.filter(F.col("level") == F.lit(level))
    return out


def filter_location(jobs: DataFrame, mode: str, lat: float | None = None, lng: float | None = None,
                    radius: str | None = "25", state: str | None = None) -> DataFrame:
    """Postings passing one location rule. Remote postings pass every known mode."""
    remote = F.col("is_remote") == F.lit(True)
    if mode == "anywhere":
        return jobs
    if mode == "state":
        return jobs.filter(remote | (F.col("state") == F.lit(state)))
    if mode == "address":
        if lat is None or lng is None:
            return jobs.filter(remote)
        radius_m = f"{geo.radius_miles_sql(q(radius) if radius is not None else 'NULL')} * {geo.METRES_PER_MILE}"
        d = geo.geodesic_m_sql("lat", "lng", repr(float(lat)), repr(float(lng)))
        return jobs.filter(remote | F.expr(f"coalesce({d} <= {radius_m}, false)"))
    return jobs.limit(0)


def fresh_jobs(jobs: DataFrame, as_of, days: int = 3) -> DataFrame:
    """Postings fetched strictly after as_of minus `days`; NULL fetched_at is not fresh."""
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return jobs.filter(F.col("fetched_at") > cutoff)


# --- blocking keys --------------------------------------------------------------


def _posting_attr_keys_sql(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL THEN array('{ANY}') ELSE array('{ANY}', concat('=', {c})) END)"


def _search_attr_key_sql(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL THEN '{ANY}' ELSE concat('=', {c}) END)"


def _posting_geo_keys_sql(cell_m: float) -> str:
    local = (f"filter(array('{GEO_ALL}', concat('s:', state), {geo.cell_key_sql('lat', 'lng', cell_m)}), "
             f"k -> k IS NOT NULL)")
    return f"(CASE WHEN is_remote = true THEN array('{GEO_ALL}', '{GEO_REMOTE}') ELSE {local} END)"


def _search_geo_keys_sql(cell_m: float) -> str:
    radius_m = f"({geo.radius_miles_sql('radius_value')} * {geo.METRES_PER_MILE})"
    state = f"filter(array('{GEO_REMOTE}', concat('s:', state_code)), k -> k IS NOT NULL)"
    address = f"concat(array('{GEO_REMOTE}'), {geo.covering_cells_sql('lat', 'lng', radius_m, cell_m)})"
    return (f"(CASE WHEN where_mode = 'anywhere' THEN array('{GEO_ALL}') WHEN where_mode = 'state' THEN {state} "
            f"WHEN where_mode = 'address' THEN {address} ELSE CAST(array() AS ARRAY<STRING>) END)")


def with_key_lists(postings: DataFrame, cell_m: float = geo.DEFAULT_CELL_M) -> DataFrame:
    """Postings with lists of their sector, level and geo keys (`_sks`, `_lks`, `_gks`), for `posting_keys` to expand."""
    return postings.withColumns({"_sks": F.expr(_posting_attr_keys_sql("sector")), "_lks": F.expr(_posting_attr_keys_sql("level")),
                                 "_gks": F.expr(_posting_geo_keys_sql(cell_m))})


def posting_keys(listed: DataFrame) -> DataFrame:
    """Expand postings with key lists into their blocking-key rows (`_sk`, `_lk`, `_gk`)."""
    for key in ("_gk", "_lk", "_sk"):
        listed = listed.withColumn(key, F.explode(key + "s")).drop(key + "s")
    return listed


def search_keys(searches: DataFrame, cell_m: float = geo.DEFAULT_CELL_M) -> DataFrame:
    """Expand searches into their blocking-key rows (`_sk`, `_lk`, `_gk`)."""
    return searches.select(
        "*",
        F.expr(_search_attr_key_sql("sector")).alias("_sk"),
        F.expr(_search_attr_key_sql("level")).alias("_lk"),
        F.explode(F.expr(_search_geo_keys_sql(cell_m))).alias("_gk"),
    )


def fits_broadcast(df: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Measure a key table: rows times a fixed width plus its variable-length text."""
    text_cols = [c for c, t in df.dtypes if t == "string"]
    width = " + ".join(f"coalesce(octet_length({c}), 0)" for c in text_cols) or "0"
    row = df.agg(F.count(F.lit(1)).alias("n"), F.expr(f"sum({width})").alias("text")).collect()[0]
    est = (row["n"] or 0) * (16 * len(df.columns) + 32) + (row["text"] or 0)
    return est <= limit_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """`df`, marked to be broadcast if it is measured to be small enough."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_in_parts(left: DataFrame, right: DataFrame, on: list[str], row_id: str, part_rows: int) -> DataFrame:
    """Inner equi-join that splits the crowded keys of `left`.

    The left rows of a key with over `part_rows` of them are dealt into parts by a hash of `row_id`, and the right
    rows of that key are repeated for each part. The table of crowded keys is broadcast: it has at most one row
    for every `part_rows` rows of `left`.
    """
    crowded = F.broadcast(left.groupBy(*on).agg(F.ceil(F.count("*") / part_rows).alias("_parts")).where("_parts > 1"))
    dealt = left.join(crowded, on, "left").withColumn("_part", F.expr(f"pmod(xxhash64({row_id}), coalesce(_parts, 1))"))
    repeated = right.join(crowded, on, "left").withColumn("_part", F.explode(F.expr("sequence(0L, coalesce(_parts, 1) - 1)")))
    return dealt.drop("_parts").join(repeated.drop("_parts"), [*on, "_part"]).drop("_part")


def _named_pairs(postings: DataFrame, companies: DataFrame, small: bool) -> DataFrame:
    """Postings with each company filter that they pass, as the key `_ck`; every posting passes the missing filter.

    A name and a filter meet on three letters that the name must contain: the first of the filter's longest part without
    wildcards. So each filter is tested against names once, not with every posting of that name or every pair of a posting
    and a search.
    """
    pattern = companies.distinct().withColumn("_like", F.expr(f"lower({like_pattern_sql('s_company')})"))
    parts = r"transform(split(_like, '[%_\\\\]'), p -> named_struct('n', length(p), 'p', p))"
    letters = f"substring(array_max({parts}).p, 1, 3)"
    pattern = pattern.select("s_company", "_like", F.expr(
        f"CASE WHEN s_company IS NULL THEN '{ANY}' WHEN length({letters}) < 3 THEN '' ELSE concat('=', {letters}) END").alias("_letters"))
    grams = "transform(sequence(1, greatest(length(_name) - 2, 1)), i -> concat('=', substring(_name, i, 3)))"
    keys = f"CASE WHEN _name IS NULL THEN array('{ANY}') ELSE array_distinct(concat(array('{ANY}', ''), {grams})) END"
    postings = postings.withColumn("_named", F.expr("coalesce(concat('=', lower(company)), '')"))
    names = postings.select("_named").distinct().withColumn("_name", F.expr("CASE WHEN _named <> '' THEN substring(_named, 2) END"))
    named = names.withColumn("_letters", F.explode(F.expr(keys)))
    met = named.join(F.broadcast(pattern) if small else pattern, "_letters").where("s_company IS NULL OR _name LIKE _like")
    return postings.join(met.select("_named", F.expr(_search_attr_key_sql("s_company")).alias("_ck")), "_named").drop("_named")


def _spread(postings: DataFrame) -> DataFrame:
    """Postings dealt out evenly: one can match very many searches, so few bytes may be much work. What is computed for a posting
    before this is computed once, not again for each of its pairs."""
    return postings.repartition(int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions")), "job_id")


def keyed_join(postings: DataFrame, asked: DataFrame, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
               part_rows: int = DEFAULT_PART_ROWS, cell_m: float = geo.DEFAULT_CELL_M,
               condense: Callable[[DataFrame, list[str]], DataFrame] | None = None) -> DataFrame:
    """Postings joined with the rows of `asked` that they pass.

    Each row of `asked` holds s_company, the keys `_sk`, `_lk` and `_gk`, and the circle `_near` (see `circle`), which is NULL
    unless `_gk` is a cell. Its other columns are carried through.

    Postings with equal keys, and in a cell also the same point, are passed by all rows of `asked` or by none of them alike.
    `condense(rows, by)` may replace the rows of each such group, whose columns are `by`, by fewer ones before the join.
    """
    asked = asked.withColumn("_ck", F.expr(_search_attr_key_sql("s_company")))
    small = fits_broadcast(asked, broadcast_bytes)
    named = _named_pairs(postings.withColumns(geo.ecef_columns("lat", "lng", "_p")), asked.select("s_company"), small)
    keys, on = posting_keys(with_key_lists(_spread(named), cell_m)), ["_ck", "_sk", "_lk", "_gk"]
    asked, row_id = asked.drop("s_company"), "job_id"
    if condense or not small:
        # Most keys of a posting are asked for by nobody: those rows stay out of the shuffle.
        wanted = asked.select(F.xxhash64(*on).alias("_wanted")).distinct()
        keys = keys.withColumn("_wanted", F.xxhash64(*on)).join(wanted, "_wanted", "left_semi").drop("_wanted")
    if condense:
        point = ["lat", "lng", "_px", "_py", "_pz"]
        at = F.when(F.col("_gk").startswith("c:"), F.struct(*point))
        keys = condense(keys.withColumn("_at", at).drop(*point), [*on, "_at"]).select("*", "_at.*")
        row_id = "_at"
    pairs = keys.join(F.broadcast(asked), on) if small else join_in_parts(keys, asked, on, row_id, part_rows)
    pairs = pairs.where(f"_near IS NULL OR {_inside_sql('lat', 'lng')}").drop(*on, "_near", "_px", "_py", "_pz")
    return pairs.drop("_at", "lat", "lng") if condense else pairs


def circle(lat: str, lng: str, radius_m: str) -> Column:
    """A search's point, radius in metres and what `_inside_sql` compares, in one column."""
    parts = geo.ecef_columns(lat, lng, "") | geo.chord_limits(radius_m)
    return F.struct(F.col(lat).alias("lat"), F.col(lng).alias("lng"), F.expr(radius_m).cast("double").alias("radius_m"),
                    *(value.alias(name) for name, value in parts.items()))


def _inside_sql(lat: str, lng: str) -> str:
    """Whether a point (`_px`, `_py`, `_pz`) lies in the circle `_near`: nearly always settled by the straight distance."""
    chord = " + ".join(f"(_p{axis} - _near.{axis}) * (_p{axis} - _near.{axis})" for axis in "xyz")
    exact = f"{geo.geodesic_m_sql(lat, lng, '_near.lat', '_near.lng')} <= _near.radius_m"
    return f"({chord} <= _near.beyond AND ({chord} <= _near.within OR {exact}))"


def asked_keys(searches: DataFrame, cell_m: float = geo.DEFAULT_CELL_M) -> DataFrame:
    """Searches as the rows that `keyed_join` takes, one for each geo key, with search_id, s_lat and s_lng."""
    near = circle("lat", "lng", f"({geo.radius_miles_sql('radius_value')} * {geo.METRES_PER_MILE})")
    return search_keys(searches, cell_m).select(
        "search_id", F.col("company").alias("s_company"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"),
        F.when(F.col("_gk").startswith("c:"), near).alias("_near"), "_sk", "_lk", "_gk")


def match_pairs(postings: DataFrame, searches: DataFrame, cell_m: float = geo.DEFAULT_CELL_M,
                broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, part_rows: int = DEFAULT_PART_ROWS) -> DataFrame:
    """Every (posting, search) pair where the posting passes the search's filters.

    `postings` needs job_id, company, sector, level, lat, lng, state, is_remote;
    `searches` needs search_id, company, sector, level, where_mode, lat, lng,
    radius_value, state_code. Other posting columns are carried through; the
    result adds search_id and distance_mi (unrounded, NULL unless both sides
    have coordinates).
    """
    asked = asked_keys(searches, cell_m).withColumn("_to", geo.on_sphere("s_lat", "s_lng")).drop("s_lat", "s_lng")
    found = keyed_join(postings.withColumn("_from", geo.on_sphere("lat", "lng")), asked, broadcast_bytes, part_rows, cell_m)
    return geo.with_geodesic_m(found, "_m", "_from", "_to").withColumn("distance_mi", F.col("_m") / geo.METRES_PER_MILE).drop("_m", "_from", "_to")


def radius_join(points: DataFrame, fences: DataFrame, cell_m: float = geo.DEFAULT_CELL_M,
                broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, part_rows: int = DEFAULT_PART_ROWS) -> DataFrame:
    """Spatial range join: each point (job_id, lat, lng) against each fence
    (search_id, lat, lng, radius_value) whose geodesic distance is at most the
    fence's radius in miles, boundary included. Rows without coordinates never join.

    Both sides meet on ECEF cells: a point has one cell, a fence every cell its
    radius box touches. Fences too many to broadcast are shuffled, and the
    cells of dense cities split.
    """
    p = points.select("job_id", F.col("lat").alias("p_lat"), F.col("lng").alias("p_lng"))
    p = p.withColumns({**geo.ecef_columns("p_lat", "p_lng", "_p"), "_from": geo.on_sphere("p_lat", "p_lng"),
                       "_gk": F.expr(geo.cell_key_sql("p_lat", "p_lng", cell_m))})
    p = _spread(p.filter(F.col("_gk").isNotNull()))
    radius_m = f"({geo.radius_miles_sql('radius_value')} * {geo.METRES_PER_MILE})"
    f = fences.select("search_id", circle("lat", "lng", radius_m).alias("_near"), geo.on_sphere("lat", "lng").alias("_to"),
                      F.explode(F.expr(geo.covering_cells_sql("lat", "lng", radius_m, cell_m))).alias("_gk"))
    near = p.join(F.broadcast(f), "_gk") if fits_broadcast(f, broadcast_bytes) else join_in_parts(p, f, ["_gk"], "job_id", part_rows)
    pairs = near.where(_inside_sql("p_lat", "p_lng"))
    return geo.with_geodesic_m(pairs, "_d", "_from", "_to").select(
        "job_id", "search_id", (F.col("_d") / geo.METRES_PER_MILE).alias("distance_mi"))


def pair_distances(matches: DataFrame, jobs: DataFrame, searches: DataFrame) -> DataFrame:
    """Geodesic miles between each match's posting and search point; NULL unless all
    four coordinates are known (a missing posting or search gives NULL)."""
    j = jobs.select("job_id", F.col("lat").alias("j_lat"), F.col("lng").alias("j_lng"))
    s = searches.select("search_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    out = matches.select("match_id", "job_id", "search_id").join(j, "job_id", "left").join(s, "search_id", "left")
    return out.select("match_id", geo.geodesic_mi("j_lat", "j_lng", "s_lat", "s_lng").alias("distance_mi"))


# Reference SQL for checking the filters and distances in another engine
# (as_of 2025-07-01 00:00:00).
FRESH_JOBS_SQL = """
SELECT job_id, fetched_at FROM jobs WHERE fetched_at > TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 3 DAY
"""

FILTER_JOBS_SQL = """
SELECT 'a' AS case_id, job_id FROM jobs
WHERE company IS NOT NULL AND lower(company) LIKE '%health%' ESCAPE '\\' AND level = 'senior'
UNION ALL
SELECT 'b', job_id FROM jobs WHERE sector = 'it'
UNION ALL
SELECT 'c', job_id FROM jobs WHERE company IS NOT NULL
"""


def pair_distances_sql() -> str:
    d = geo.geodesic_m_plain_sql("j.lat", "j.lng", "s.lat", "s.lng")
    return f"""
SELECT m.match_id,
       CASE WHEN j.lat IS NOT NULL AND j.lng IS NOT NULL AND s.lat IS NOT NULL AND s.lng IS NOT NULL
            THEN {d} / 1609.344 END AS distance_mi
FROM matches m LEFT JOIN jobs j ON j.job_id = m.job_id LEFT JOIN searches s ON s.search_id = m.search_id
"""


def radius_join_sql() -> str:
    d = geo.geodesic_m_plain_sql("j.lat", "j.lng", "s.lat", "s.lng")
    return f"""
SELECT job_id, search_id, d / 1609.344 AS distance_mi FROM (
  SELECT j.job_id, s.search_id, {d} AS d,
         TRY_CAST(trim(COALESCE(NULLIF(s.radius_value, 'remote'), '25')) AS INTEGER) * 1609.344 AS r
  FROM jobs j, searches s
  WHERE s.where_mode = 'address' AND s.lat IS NOT NULL AND s.lng IS NOT NULL
    AND j.lat IS NOT NULL AND j.lng IS NOT NULL)
WHERE d <= r
"""


def filter_location_sql() -> str:
    """The location rules of the default cases: two circles of 25 miles, a state, and an address without a point."""
    near = lambda lat, lng: f"is_remote OR lat IS NOT NULL AND lng IS NOT NULL AND {geo.geodesic_m_plain_sql('lat', 'lng', lat, lng)} <= 25 * 1609.344"
    cases = {"a": near("36.8", "-119.4"), "b": near("40.7", "-74.0"), "c": "is_remote OR state = 'TX'", "d": "is_remote"}
    return " UNION ALL ".join(f"SELECT '{case}' AS case_id, job_id FROM jobs WHERE {test}" for case, test in cases.items())
