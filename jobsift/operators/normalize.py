"""Feed items -> the common posting schema.

Each feed has its own field mapping (`federal_fields`, `aggregator_fields`,
`board_fields`); all three produce the same columns, so they union into one
table of postings. Field access follows loose-JSON rules: "a, else b" skips
missing, NULL, false, 0, '' and empty lists or objects.

An item that cannot become a posting is not dropped silently: it gets a
`reject_reason` ('bad_record' when not a JSON object, 'missing_id' without an
external id, 'bad_date' with an unparsable date) and is returned by
`rejected_items`, while the rest of the batch continues.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import classify, location, rules, text
from ..functions.columns import (
    STRIP_RE, first_truthy_sql, is_array_sql, is_object_sql, py_strip_sql, q, sql, text_or_empty_sql, truthy_sql,
    vfield_sql, vtext_sql,
)
from ..session import checkpointed
from ..sources import feeds
from . import joins, sequence

POSTING_COLUMNS = [
    "source", "external_id", "title", "company", "sector", "level", "location_name", "lat", "lng", "state",
    "is_remote", "salary_min", "salary_max", "salary_currency", "description", "url", "posted_at", "raw_payload",
]

ITEM = "item_v"


def _reject_reason_sql(external_id: str, date_text: str) -> str:
    return (f"(CASE WHEN NOT {is_object_sql(ITEM)} THEN 'bad_record' "
            f"WHEN {external_id} IS NULL THEN 'missing_id' "
            f"WHEN NOT {text.posted_at_valid_sql(date_text)} THEN 'bad_date' END)")


def _finish(df: DataFrame) -> DataFrame:
    """Columns shared by every feed, computed from the per-feed fields."""
    return df.select(
        "*", sql(text.parse_posted_at_sql("date_text")).alias("posted_at"), F.lit("USD").alias("salary_currency"),
        sql("concat(source, ':', external_id)").alias("job_id"),
    )


def _select(df: DataFrame, exprs: dict[str, str], keep: bool = True) -> DataFrame:
    cols = [sql(e).alias(name) for name, e in exprs.items()]
    return df.select("*", *cols) if keep else df.select(*cols)


_FALSY_JSON = ["null", "false", "0", "0.0", '""', "[]", "{}"]


def _leaves(df: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Extract each JSON leaf once into its own column. Rules then read the
    column; Spark does not share work between CASE branches, so reading the
    path inside each branch would extract it again."""
    return _select(df, {name: vfield_sql(ITEM, path) for name, path in paths.items()})


def federal_fields(items: DataFrame) -> DataFrame:
    """Federal items (`item_v`) -> posting fields, using only the first location,
    pay range and job category."""
    items = items.withColumnRenamed("company", "company_queried")
    d = "$.MatchedObjectDescriptor"
    loc = d + ".PositionLocation[0]"
    details = d + ".UserArea.Details"
    rem = d + ".PositionRemuneration[0]"
    out = _leaves(items, {
        "_v_mid": "$.MatchedObjectId", "_v_pid": d + ".PositionID", "_v_title": d + ".PositionTitle",
        "_v_org": d + ".OrganizationName", "_v_dept": d + ".DepartmentName", "_v_loc": loc + ".LocationName",
        "_v_disp": d + ".PositionLocationDisplay", "_lat_v": loc + ".Latitude", "_lng_v": loc + ".Longitude",
        "_v_code": d + ".JobCategory[0].Code", "_v_remote": details + ".RemoteIndicator",
        "_min_v": rem + ".MinimumRange", "_max_v": rem + ".MaximumRange", "_interval_v": rem + ".RateIntervalCode",
        "_v_rems": d + ".PositionRemuneration", "_v_rem": rem, "_v_summary": details + ".JobSummary",
        "_v_uri": d + ".PositionURI", "_v_desc": d,
    })
    desc_json = "to_json(_v_desc)"
    out = _select(out, {
        "external_id": vtext_sql(first_truthy_sql("_v_mid", "_v_pid")),
        "title": text_or_empty_sql("_v_title"),
        "company": text_or_empty_sql("_v_org", "_v_dept"),
        "location_name": text_or_empty_sql("_v_loc", "_v_disp"),
        "state_hint": vtext_sql(ITEM, loc + ".CountrySubDivisionCode"),
        "series_code": f"CASE WHEN {truthy_sql('_v_code')} THEN {vtext_sql('_v_code')} END",
        "is_remote": truthy_sql("_v_remote"),
        "_has_rem": f"({truthy_sql('_v_rems')} AND {is_object_sql('_v_rem')})",
        "_description": text_or_empty_sql("_v_summary"),
        "url": text_or_empty_sql("_v_uri"),
        "date_text": vtext_sql(ITEM, d + ".PublicationStartDate"),
        "raw_payload": f"CASE WHEN {desc_json} IS NULL OR {desc_json} IN ({', '.join(q(x) for x in _FALSY_JSON)}) "
                       f"THEN '{{}}' ELSE {desc_json} END",
    })
    lat, lng = location.clean_coordinates_sql("_lat_v", "_lng_v")
    smin, smax = text.federal_salary_sql("_min_v", "_max_v", "_interval_v", "_has_rem")
    out = _select(out, {
        "lat": lat, "lng": lng, "salary_min": smin, "salary_max": smax,
        "state": location.resolve_state_sql("location_name", "state_hint"),
        "sector": classify.sector_by_series_sql("series_code"),
        "level": classify.level_by_grade_sql("title"),
        "description": text.cut_description_sql("_description"),
        "reject_reason": _reject_reason_sql("external_id", "date_text"),
    })
    return _finish(out.drop(*[c for c in out.columns if c.startswith("_") and c.endswith("_v")
                                               or c.startswith("_v_") or c in ("_has_rem", "_description")]))


def aggregator_fields(items: DataFrame) -> DataFrame:
    """Aggregator items -> posting fields; an 'unknown' company becomes blank."""
    items = items.withColumnRenamed("company", "company_queried")
    out = _leaves(items, {
        "_v_id": "$.id", "_v_title": "$.title", "_v_co": "$.company", "_v_coname": "$.company.display_name",
        "_v_loc": "$.location", "_v_locname": "$.location.display_name", "_lat_v": "$.latitude",
        "_lng_v": "$.longitude", "_min_v": "$.salary_min", "_max_v": "$.salary_max", "_v_cat": "$.category",
        "_v_tag": "$.category.tag", "_v_desc": "$.description", "_v_url": "$.redirect_url",
    })
    area = f"try_variant_get({ITEM}, '$.location.area', 'array<variant>')"
    out = _select(out, {
        "external_id": vtext_sql(first_truthy_sql("_v_id")),
        "title": py_strip_sql(text_or_empty_sql("_v_title")),
        "_company": f"CASE WHEN {is_object_sql('_v_co')} THEN {py_strip_sql(text_or_empty_sql('_v_coname'))} ELSE '' END",
        "location_name": f"CASE WHEN {is_object_sql('_v_loc')} THEN {py_strip_sql(text_or_empty_sql('_v_locname'))} "
                         f"ELSE '' END",
        "state_hint": f"CASE WHEN {is_object_sql('_v_loc')} AND size({area}) >= 2 "
                      f"THEN {vtext_sql(ITEM, '$.location.area[1]')} END",
        "tag": f"CASE WHEN {is_object_sql('_v_cat')} AND {truthy_sql('_v_tag')} THEN {vtext_sql('_v_tag')} END",
        "_description": text_or_empty_sql("_v_desc"),
        "url": text_or_empty_sql("_v_url"),
        "date_text": vtext_sql(ITEM, "$.created"),
        "raw_payload": f"to_json({ITEM})",
    })
    lat, lng = location.clean_coordinates_sql("_lat_v", "_lng_v")
    smin, smax = text.aggregator_salary_sql("_min_v", "_max_v")
    out = _select(out, {
        "company": "CASE WHEN lower(_company) = 'unknown' THEN '' ELSE _company END",
        "lat": lat, "lng": lng, "salary_min": smin, "salary_max": smax,
        "state": location.resolve_state_sql("location_name", "state_hint"),
        "is_remote": location.remote_by_phrases_sql("title", "location_name", rules.AGGREGATOR),
        "sector": classify.sector_by_tag_sql("tag"),
        "level": classify.level_by_keywords_sql("title"),
        "description": text.cut_description_sql("_description"),
        "reject_reason": _reject_reason_sql("external_id", "date_text"),
    })
    return _finish(out.drop(*[c for c in out.columns if c.startswith("_v_") or c.endswith("_v")
                                               or c in ("_company", "_description")]))


def _office_names_sql() -> str:
    offices = f"try_variant_get({ITEM}, '$.offices', 'array<variant>')"
    name = ("coalesce(nullif(try_variant_get(o, '$.name', 'string'), ''), "
            "nullif(try_variant_get(o, '$.location', 'string'), ''))")
    picked = f"slice(filter(transform({offices}, o -> {name}), n -> n IS NOT NULL), 1, 3)"
    return f"coalesce(array_join(transform({picked}, n -> {py_strip_sql('n')}), ', '), '')"


def place_key(location_name: Column) -> Column:
    """Gazetteer key of a place name: stripped and lowered."""
    return F.lower(F.regexp_replace(location_name, STRIP_RE, ""))


def place_key_sql(location_name: str) -> str:
    return f"lower({py_strip_sql(location_name)})"


def board_fields(items: DataFrame, gazetteer: DataFrame | None = None) -> DataFrame:
    """Board postings -> posting fields. The location falls back to the first three
    offices; coordinates come from the gazetteer; there is no salary."""

    out = _leaves(items, {
        "_v_id": "$.id", "_v_iid": "$.internal_job_id", "_v_title": "$.title", "_v_coname": "$.company_name",
        "_v_loc": "$.location", "_v_locname": "$.location.name", "_v_depts": "$.departments",
        "_v_dname": "$.departments[0].name", "_v_content": "$.content", "_v_url": "$.absolute_url",
        "_v_upd": "$.updated_at", "_v_pub": "$.first_published",
    })
    out = _select(out, {
        "external_id": vtext_sql(first_truthy_sql("_v_id", "_v_iid")),
        "title": py_strip_sql(text_or_empty_sql("_v_title")),
        "_company": py_strip_sql("coalesce(" + vtext_sql(first_truthy_sql("_v_coname")) +
                                 ", CASE WHEN company != '' THEN company END, '')"),
        "_loc": f"CASE WHEN {is_object_sql('_v_loc')} THEN {py_strip_sql(text_or_empty_sql('_v_locname'))} ELSE '' END",
        "department": f"CASE WHEN {truthy_sql('_v_depts')} AND {is_array_sql('_v_depts')} THEN coalesce(CASE WHEN "
                      f"{truthy_sql('_v_dname')} THEN {vtext_sql('_v_dname')} END, '') END",
        "_content": text_or_empty_sql("_v_content"),
        "url": text_or_empty_sql("_v_url"),
        "date_text": vtext_sql(first_truthy_sql("_v_upd", "_v_pub")),
        "raw_payload": f"to_json({ITEM})",
    })
    out = out.drop(*[c for c in out.columns if c.startswith("_v_")])
    out = _select(out, {"location_name": f"CASE WHEN _loc != '' THEN _loc ELSE {_office_names_sql()} END"})
    out = _select(out, {
        "is_remote": location.remote_by_phrases_sql("title", "location_name", rules.BOARD),
        "state": location.state_from_text_sql("location_name"),
        "sector": f"CASE WHEN department IS NULL THEN {q(rules.DEPARTMENT_DEFAULT)} "
                  f"ELSE {classify.sector_by_department_sql('department')} END",
        "level": classify.level_by_keywords_sql("title"),
        "salary_min": "CAST(NULL AS DOUBLE)", "salary_max": "CAST(NULL AS DOUBLE)",
        "reject_reason": _reject_reason_sql("external_id", "date_text"),
        "state_hint": "CAST(NULL AS STRING)",
    })
    out = out.withColumn("description", text.clean_description(F.col("_content"), markup=True))
    out = _select(out, {"place_key": f"CASE WHEN location_name != '' AND NOT is_remote "
                                     f"THEN {place_key_sql('location_name')} END"})
    out = out.withColumnRenamed("company", "company_queried").withColumnRenamed("_company", "company")
    if gazetteer is None:
        out = _select(out, {"lat": "CAST(NULL AS DOUBLE)", "lng": "CAST(NULL AS DOUBLE)"})
    else:
        g = gazetteer.select(F.col("place_key").alias("_g_key"), F.col("lat").alias("lat"), F.col("lng").alias("lng"))
        out = joins.left_join_spread_nulls(out, g, "place_key", "_g_key")
    return _finish(out.drop("_loc", "_content"))


def _common(df: DataFrame) -> DataFrame:
    """Add the feed-specific diagnostic columns a feed lacks, as NULL."""
    extra = [c for c in ("company_queried", "place_key", "series_code", "tag", "department", "state_hint")
             if c not in df.columns]
    for c in extra:
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df


def feed_fields(feed_responses: DataFrame, gazetteer: DataFrame | None = None) -> DataFrame:
    """Every scanned item of all three feeds with its posting fields and reject reason."""
    fed = _common(federal_fields(feeds.federal_items(feed_responses)))
    agg = _common(aggregator_fields(feeds.aggregator_items(feed_responses)))
    brd = _common(board_fields(feeds.board_items(feed_responses), gazetteer))
    return fed.unionByName(agg, allowMissingColumns=True).unionByName(brd, allowMissingColumns=True)


def rejected_items(fields: DataFrame) -> DataFrame:
    """Items that cannot become postings, with the first failing reason."""
    item = F.col("item") if "item" in fields.columns else F.to_json("item_v")
    return fields.filter(F.col("reject_reason").isNotNull()).select(
        "source", "pull_id", "scope_rank", "page", "pos", F.col("reject_reason").alias("reason"), item.alias("item"),
    )


def for_storage(fields: DataFrame) -> DataFrame:
    """Fields without the VARIANT item; rejected items keep their JSON text."""
    item = F.when(F.col("reject_reason").isNotNull(), F.to_json("item_v")).alias("item")
    return fields.select(*[c for c in fields.columns if c != "item_v"], item)


def accepted(fields: DataFrame) -> DataFrame:
    return fields.filter(F.col("reject_reason").isNull())


PAGE_KEY = ["pull_id", "scope_rank", "page"]


def arrival_key() -> Column:
    """Arrival order of an item as one comparable value, the same order as `seq`; enough wherever only the
    order matters (the last repeat of a key wins), without numbering every row."""
    return F.struct("pull_id", "scope_rank", "page", "pos", "source", F.coalesce("company_queried", F.lit("")).alias("company_queried"))


def with_arrival_order(postings: DataFrame) -> DataFrame:
    """Add seq, the 1-based arrival ordinal by (pull_id, scope_rank, page, pos).

    Feeds and companies can share a pull id; their postings at the same position
    follow in the order of source and company asked for. seq = (postings on all
    earlier pages) + (rank within the page), so only the table of pages, one row
    each, is ordered as a whole. A page holds a few hundred postings at most.
    """
    asker = [F.coalesce("company_queried", F.lit(""))] if "company_queried" in postings.columns else []
    page = Window.partitionBy(*PAGE_KEY)
    ranked = postings.withColumn("_rank", F.row_number().over(page.orderBy("pos", "source", *asker)))
    pages = postings.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sequence.prefix_offsets(pages, PAGE_KEY, "_n", "_before").select(*PAGE_KEY, "_before")
    return ranked.join(offsets, PAGE_KEY).withColumn("seq", (F.col("_before") + F.col("_rank")).cast("long")) \
        .drop("_before", "_rank")


def union_feeds(*normalized: DataFrame) -> DataFrame:
    """Bag union of normalized postings from any feeds, every repeat kept, with seq."""
    out = normalized[0]
    for df in normalized[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return with_arrival_order(out)


def normalize_feed_pages(feed_responses: DataFrame, gazetteer: DataFrame | None = None) -> DataFrame:
    """All landed responses -> one table of accepted postings in arrival order.

    The accepted postings are checkpointed once, so the page offsets and the final
    rows read the same materialized items instead of normalizing twice.
    """
    fields = accepted(feed_fields(feed_responses, gazetteer)).drop("item_v").transform(checkpointed)
    return with_arrival_order(fields)
