"""Text fields of postings: dates, pay, descriptions, employer names.

All but one are built-in expressions. Decoding HTML character references needs
the full HTML5 entity table, which Spark lacks; it runs as an Arrow-batched
pandas UDF around the standard library's decoder, only on board descriptions
that contain an '&'.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from . import rules
from .columns import _WS, bind_sql, collapse_ws, is_number_sql, is_string_sql, py_strip, py_strip_sql, q, sql, vtext_sql

# 'YYYY-MM-DD', optionally followed by 'T' or a space, HH:MM, optional :SS with up to six
# fraction digits, and an optional 'Z' or UTC offset, which is dropped.
DATE_TIME_RE = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(?:Z|[+-]\d{2}(?::\d{2})?)?)?$"
)
DECIMAL_RE = rf"(?U)^{_WS}*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?{_WS}*$"


def parse_posted_at_sql(value: str) -> str:
    """Feed date text -> zoneless timestamp, the UTC offset dropped rather than
    applied. NULL for '' and for text that is not a valid date or date-time."""
    def body(x: str) -> str:
        p = q(DATE_TIME_RE)
        day, hm, sec = (f"regexp_extract({x}, {p}, {i})" for i in (1, 2, 3))
        wall = (f"concat({day}, ' ', CASE WHEN {hm} = '' THEN '00:00' ELSE {hm} END, "
                f"CASE WHEN {sec} = '' THEN ':00' ELSE {sec} END)")
        return f"(CASE WHEN {x} RLIKE {p} THEN try_cast({wall} AS TIMESTAMP_NTZ) END)"

    return bind_sql(value, body, "_d")


def posted_at_valid_sql(value: str) -> str:
    """NULL is a valid (absent) date; anything else must parse."""
    return f"({value} IS NULL OR {parse_posted_at_sql(value)} IS NOT NULL)"


def parse_posted_at(col: str) -> Column:
    return sql(parse_posted_at_sql(col))


def posted_at_valid(col: str) -> Column:
    return sql(posted_at_valid_sql(col))


def bound_sql(v: str) -> tuple[str, str]:
    """(value, is_bad) of a JSON pay bound: NULL, missing or '' is absent; a number
    or decimal text parses; anything else is bad."""
    def body(x: str) -> str:
        txt = vtext_sql(x)
        absent = f"({x} IS NULL OR schema_of_variant({x}) = 'VOID' OR ({is_string_sql(x)} AND {txt} = ''))"
        num = (f"(CASE WHEN {is_number_sql(x)} THEN try_variant_get({x}, '$', 'double') "
               f"WHEN {is_string_sql(x)} AND {txt} RLIKE {q(DECIMAL_RE)} "
               f"THEN try_cast({py_strip_sql(txt)} AS DOUBLE) END)")
        return (f"named_struct('v', CASE WHEN {absent} THEN CAST(NULL AS DOUBLE) ELSE {num} END, "
                f"'bad', NOT {absent} AND {num} IS NULL)")

    pair = bind_sql(v, body, "_p")
    return f"{pair}.v", f"{pair}.bad"


def federal_salary_sql(min_v: str, max_v: str, interval_v: str, has_range: str) -> tuple[str, str]:
    """Federal pay range -> annual (min, max). Hourly ('PH') pay is multiplied by
    2080; one bad bound nulls both; no range gives NULLs."""
    lo, lo_bad = bound_sql(min_v)
    hi, hi_bad = bound_sql(max_v)
    interval = py_strip_sql(f"coalesce({vtext_sql(interval_v)}, '')")
    mult = f"(CASE WHEN {interval} = 'PH' THEN {rules.HOURS_PER_YEAR} ELSE 1.0 END)"
    ok = f"({has_range} AND NOT {lo_bad} AND NOT {hi_bad})"
    return f"(CASE WHEN {ok} THEN {lo} * {mult} END)", f"(CASE WHEN {ok} THEN {hi} * {mult} END)"


def aggregator_salary_sql(min_v: str, max_v: str) -> tuple[str, str]:
    """Aggregator pay bounds -> (min, max), each parsed on its own; no multiplier."""
    return bound_sql(min_v)[0], bound_sql(max_v)[0]


def cut_description_sql(text: str) -> str:
    """Text over the limit (in characters) becomes its first part plus an ellipsis."""
    n = rules.DESCRIPTION_LIMIT
    return f"(CASE WHEN length({text}) > {n} THEN concat(substring({text}, 1, {n}), {q(rules.ELLIPSIS)}) ELSE {text} END)"


def cut_description(col: str) -> Column:
    return sql(cut_description_sql(col))


@pandas_udf(StringType())
def _unescape(s: pd.Series) -> pd.Series:
    return s.map(lambda x: html.unescape(x) if isinstance(x, str) else x)


def strip_markup(text: Column) -> Column:
    """Tags become spaces, then character references are decoded, then white space
    is collapsed and the ends stripped (so escaped markup comes out as text)."""
    no_tags = F.regexp_replace(text, r"<[^>]+>", " ")
    decoded = F.when(F.instr(no_tags, "&") > 0, _unescape(no_tags)).otherwise(no_tags)
    return collapse_ws(decoded)


def clean_description(text: Column, markup: bool) -> Column:
    t = F.coalesce(text, F.lit(""))
    t = strip_markup(t) if markup else t
    n = rules.DESCRIPTION_LIMIT
    return F.when(F.length(t) > n, F.concat(F.substring(t, 1, n), F.lit(rules.ELLIPSIS))).otherwise(t)


def strip_legal_suffix(name: Column) -> Column:
    """Lower and strip, then remove one final legal-form word (Inc., LLC, Group, ...)."""
    s = F.lower(py_strip(name))
    return F.regexp_replace(s, "(?U)" + rules.LEGAL_SUFFIX_PATTERN, "")


def slug_candidates(company: Column) -> Column:
    """Up to three ordered board keys for a company: words joined by '-', words run
    together, and the first word, without repeats. Empty when nothing is left."""
    s = py_strip(F.regexp_replace(strip_legal_suffix(company), r"(?U)[^\p{L}\p{N}_\s\-]", ""))
    hyphen = F.regexp_replace(s, r"(?U)\s+", "-")
    concat = F.regexp_replace(s, r"(?U)\s+", "")
    first = F.element_at(F.split(s, r"(?U)\s+"), 1)
    cands = F.array_distinct(F.filter(F.array(hyphen, concat, first), lambda x: x.isNotNull() & (x != "")))
    return F.when(s == "", F.array().cast("array<string>")).otherwise(cands)
