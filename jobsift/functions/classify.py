"""Classifiers: sector and seniority of a posting.

Each `_sql` function takes a SQL expression for the text and returns a SQL
expression; the plain functions return a Column for a column name. The rule
tables live in `rules`; every test is a built-in string function.
"""

from __future__ import annotations

from pyspark.sql import Column

from . import rules
from .columns import bind_sql, contains_sql, first_hit_sql, py_strip_sql, q, sql


def sector_by_series_sql(code: str) -> str:
    """Federal occupational series code -> sector. NULL or '' is the default;
    codes shorter than 4 characters are left-padded with zeros, longer ones kept."""
    c = f"(CASE WHEN length({code}) < 4 THEN lpad({code}, 4, '0') ELSE {code} END)"

    def test(value: str, rule: str) -> str:
        return f"startswith({value}, {q(rule[:-1])})" if rule.endswith("*") else f"{value} = {q(rule)}"

    chain = bind_sql(c, lambda x: first_hit_sql(x, rules.SERIES_RULES, test, rules.SERIES_DEFAULT))
    return f"(CASE WHEN {code} IS NULL OR {code} = '' THEN {q(rules.SERIES_DEFAULT)} ELSE {chain} END)"


def sector_by_tag_sql(tag: str) -> str:
    """Aggregator category tag -> sector by exact lookup after lowering and stripping."""
    pairs = ", ".join(f"{q(k)}, {q(v)}" for k, v in rules.TAG_TO_SECTOR)
    return f"coalesce(try_element_at(map({pairs}), lower({py_strip_sql(tag)})), {q(rules.TAG_DEFAULT)})"


def sector_by_department_sql(dept: str) -> str:
    """Board department text -> sector by ordered substring rules on the lowered text."""
    chain = bind_sql(f"lower({dept})",
                     lambda d: first_hit_sql(d, rules.DEPARTMENT_RULES, contains_sql, rules.DEPARTMENT_DEFAULT))
    return f"(CASE WHEN {dept} IS NULL OR {dept} = '' THEN {q(rules.DEPARTMENT_DEFAULT)} ELSE {chain} END)"


def level_by_grade_sql(title: str) -> str:
    """Federal title -> level: executive-service markers, then the GS pay grade,
    then title keywords; 'mid' by default."""
    def body(t: str) -> str:
        markers = " OR ".join(contains_sql(t, m) for m in rules.GRADE_EXEC_MARKERS)
        markers += f" OR endswith({t}, {q(rules.GRADE_EXEC_SUFFIX)})"
        g_txt = f"regexp_extract({t}, {q(r'(?U)GS[\s\-]?(\d{1,2})')}, 1)"
        grade = f"(CASE WHEN {g_txt} != '' THEN try_cast({g_txt} AS INT) END)"
        by_grade = " ".join(f"WHEN {grade} <= {bound} THEN {q(label)}" for bound, label in rules.GRADE_BOUNDS)
        keywords = first_hit_sql(t, rules.GRADE_KEYWORD_RULES, contains_sql, rules.LEVEL_DEFAULT)
        return (f"(CASE WHEN {markers} THEN 'executive' "
                f"WHEN {grade} IS NOT NULL THEN (CASE {by_grade} ELSE 'executive' END) ELSE {keywords} END)")

    return (f"(CASE WHEN {title} IS NULL OR {title} = '' THEN {q(rules.LEVEL_DEFAULT)} "
            f"ELSE {bind_sql(f'upper({title})', body)} END)")


def level_by_keywords_sql(title: str) -> str:
    """Aggregator or board title -> level by ordered substring rules; 'mid' by default."""
    chain = bind_sql(f"upper({title})",
                     lambda t: first_hit_sql(t, rules.KEYWORD_LEVEL_RULES, contains_sql, rules.LEVEL_DEFAULT))
    return f"(CASE WHEN {title} IS NULL OR {title} = '' THEN {q(rules.LEVEL_DEFAULT)} ELSE {chain} END)"


def sector_by_series(col: str) -> Column:
    return sql(sector_by_series_sql(col))


def sector_by_tag(col: str) -> Column:
    return sql(sector_by_tag_sql(col))


def sector_by_department(col: str) -> Column:
    return sql(sector_by_department_sql(col))


def level_by_grade(col: str) -> Column:
    return sql(level_by_grade_sql(col))


def level_by_keywords(col: str) -> Column:
    return sql(level_by_keywords_sql(col))
