"""Location fields of postings: state, remote flag and coordinates.

`_sql` functions take and return SQL expressions; the plain functions return a
Column for column names.
"""

from __future__ import annotations

import re

from pyspark.sql import Column

from . import rules
from .columns import bind_sql, contains_sql, is_number_sql, is_string_sql, py_strip_sql, q, sql, vtext_sql
from .text import DECIMAL_RE

# One alternation of all state names, longest first, so that at any position the
# longest name wins; among all names found the longest (then the earliest in table
# order) is taken, as a longest-first scan of the table would.
_NAMES_BY_LENGTH = sorted(rules.STATE_NAME_TO_CODE, key=lambda nc: len(nc[0]), reverse=True)
_NAME_PATTERN = r"(?U)\b(" + "|".join(re.escape(n) for n, _ in _NAMES_BY_LENGTH) + r")\b"


def _name_to_code() -> str:
    return "map(" + ", ".join(f"{q(n)}, {q(c)}" for n, c in rules.STATE_NAME_TO_CODE) + ")"


def _name_rank() -> str:
    return "map(" + ", ".join(f"{q(n)}, {i}" for i, (n, _) in enumerate(_NAMES_BY_LENGTH)) + ")"


def state_from_hint_sql(hint: str) -> str:
    """A structured hint counts only as a full state name (stripped, any case)."""
    return f"try_element_at({_name_to_code()}, lower({py_strip_sql(hint)}))"


def state_from_text_sql(text: str) -> str:
    """State code in free place text: the first ', XX' (if XX is a known code),
    else the longest state name found as whole words, else NULL."""
    def body(s: str) -> str:
        code = f"regexp_extract({s}, {q(r'(?U),\s*([A-Z]{2})\b')}, 1)"
        codes = ", ".join(q(c) for c in rules.STATE_CODES)
        by_code = f"(CASE WHEN {code} IN ({codes}) THEN {code} END)"
        found = f"regexp_extract_all(lower({s}), {q(_NAME_PATTERN)}, 1)"
        best = f"array_min(transform({found}, n -> named_struct('r', try_element_at({_name_rank()}, n), 'n', n))).n"
        by_name = f"try_element_at({_name_to_code()}, {best})"
        return f"(CASE WHEN {s} IS NULL OR {s} = '' THEN CAST(NULL AS STRING) ELSE coalesce({by_code}, {by_name}) END)"

    return bind_sql(py_strip_sql(text), body, "_s")


def resolve_state_sql(text: str, hint: str | None = None) -> str:
    """State from a full-name hint, else from the place text."""
    from_text = state_from_text_sql(text)
    return from_text if hint is None else f"coalesce({state_from_hint_sql(hint)}, {from_text})"


def remote_by_phrases_sql(title: str, place: str, source: str) -> str:
    """Board and aggregator postings are remote when lower(title + ' ' + place)
    holds one of the feed's phrases."""
    c = f"lower(concat(coalesce({title}, ''), ' ', coalesce({place}, '')))"
    phrases = rules.BOARD_REMOTE_PHRASES if source == rules.BOARD else rules.AGGREGATOR_REMOTE_PHRASES
    return bind_sql(c, lambda x: "coalesce(" + " OR ".join(contains_sql(x, p) for p in phrases) + ", false)")


def clean_axis_sql(v: str) -> tuple[str, str]:
    """(value, is_bad) of one JSON coordinate: missing, NULL, '', the string '0' and
    numeric zero give NULL; numbers are kept; decimal text is parsed; anything
    else is bad."""
    def body(x: str) -> str:
        t = f"schema_of_variant({x})"
        txt = vtext_sql(x)
        num = f"try_variant_get({x}, '$', 'double')"
        absent = (f"({x} IS NULL OR {t} = 'VOID' OR ({is_string_sql(x)} AND ({txt} = '' OR {txt} = '0')) "
                  f"OR ({is_number_sql(x)} AND {num} = 0) OR ({t} = 'BOOLEAN' AND {txt} = 'false'))")
        value = (f"(CASE WHEN {is_number_sql(x)} THEN {num} "
                 f"WHEN {is_string_sql(x)} AND {txt} RLIKE {q(DECIMAL_RE)} THEN try_cast({py_strip_sql(txt)} AS DOUBLE) END)")
        return (f"named_struct('v', CASE WHEN {absent} THEN CAST(NULL AS DOUBLE) ELSE {value} END, "
                f"'bad', NOT {absent} AND {value} IS NULL)")

    pair = bind_sql(v, body, "_c")
    return f"{pair}.v", f"{pair}.bad"


def clean_coordinates_sql(lat_v: str, lng_v: str) -> tuple[str, str]:
    """Per-axis cleaning; if either axis is bad, both become NULL."""
    lat, lat_bad = clean_axis_sql(lat_v)
    lng, lng_bad = clean_axis_sql(lng_v)
    bad = f"(coalesce({lat_bad}, false) OR coalesce({lng_bad}, false))"
    return f"(CASE WHEN NOT {bad} THEN {lat} END)", f"(CASE WHEN NOT {bad} THEN {lng} END)"


def has_geometry_sql(lat: str, lng: str) -> str:
    """Both coordinates known, finite and in range."""
    return (f"coalesce({lat} IS NOT NULL AND {lng} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lng}) "
            f"AND {lat} BETWEEN -90 AND 90 AND {lng} BETWEEN -180 AND 180, false)")


def state_from_text(col: str) -> Column:
    return sql(state_from_text_sql(col))


def resolve_state(text: str, hint: str | None = None) -> Column:
    return sql(resolve_state_sql(text, hint))


def remote_by_phrases(title: str, place: str, source: str) -> Column:
    return sql(remote_by_phrases_sql(title, place, source))


def has_geometry(lat: str, lng: str) -> Column:
    return sql(has_geometry_sql(lat, lng))
