"""Expression helpers shared by the classifiers and normalizers.

Rules are assembled as Spark SQL expression text and turned into a Column with
one `F.expr` call. Each built-in function call through PySpark is a round trip
to the JVM; a rule with hundreds of nodes built that way costs seconds before
any data moves, while the same rule as SQL text is parsed once on the JVM
side. The expressions are ordinary built-in functions either way, evaluated
inside whole-stage code generation.

Functions ending in `_sql` take SQL expressions (column names, or the output
of other `_sql` functions) and return SQL text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the ASCII
# information separators.
_WS = r"[\s\x1c-\x1f]"
STRIP_RE = rf"(?U)^{_WS}+|{_WS}+$"
WS_RUN_RE = rf"(?U){_WS}+"


def q(text: str) -> str:
    """A Spark SQL string literal holding `text` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql(text: str) -> Column:
    return F.expr(text)


# --- text ------------------------------------------------------------------------------


def py_strip_sql(x: str) -> str:
    """Remove leading and trailing Unicode white space, like Python's str.strip()."""
    return f"regexp_replace({x}, {q(STRIP_RE)}, '')"


def collapse_ws_sql(x: str) -> str:
    """Collapse runs of Unicode white space into one space and strip the ends."""
    return py_strip_sql(f"regexp_replace({x}, {q(WS_RUN_RE)}, ' ')")


def py_strip(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), STRIP_RE, "")


def collapse_ws(c: Column | str) -> Column:
    return py_strip(F.regexp_replace(col_of(c), WS_RUN_RE, " "))


def space_trim(c: Column | str) -> Column:
    """Trim U+0020 only; tabs and other white space stay (Spark's trim does exactly this)."""
    return F.trim(col_of(c))


def bind_sql(value: str, body: Callable[[str], str], name: str = "_b") -> str:
    """Evaluate `value` once and `body` over it. Long rule chains are written
    this way so their input is computed once and they are evaluated by the
    interpreter instead of being compiled into the stage's generated code."""
    return f"element_at(transform(array({value}), {name} -> {body(name)}), 1)"


def in_list_sql(x: str, values: Iterable[str]) -> str:
    return f"coalesce({x} IN ({', '.join(q(v) for v in values)}), false)"


def first_hit_sql(value: str, rules: Sequence[tuple[str, Iterable[str]]], test: Callable[[str, str], str],
                  default: str) -> str:
    """Ordered (label, needles) rules as one CASE expression; the first hit wins."""
    whens = []
    for label, needles in rules:
        cond = " OR ".join(test(value, n) for n in needles)
        whens.append(f"WHEN {cond} THEN {q(label)}")
    return f"CASE {' '.join(whens)} ELSE {q(default)} END"


def contains_sql(value: str, needle: str) -> str:
    return f"instr({value}, {q(needle)}) > 0"


# --- loose JSON --------------------------------------------------------------------------
#
# Feed items are parsed once into VARIANT values and fields are read with
# try_variant_get, so a wrong type gives NULL instead of failing the batch.


def vfield_sql(v: str, path: str) -> str:
    """The VARIANT at a JSON path such as '$.a.b[0]', NULL when missing."""
    return f"try_variant_get({v}, {q(path)}, 'variant')"


def vtext_sql(v: str, path: str = "$") -> str:
    """The value at a path as text: strings unquoted, numbers and booleans as written."""
    return f"try_variant_get({v}, {q(path)}, 'string')"


def as_object_sql(v: str) -> str:
    """The JSON object at v as a map of its top-level fields; NULL for anything else.
    Only the top level is touched, so this is cheap even for large objects."""
    return f"try_variant_get({v}, '$', 'map<string,variant>')"


def as_array_sql(v: str) -> str:
    return f"try_variant_get({v}, '$', 'array<variant>')"


def is_object_sql(v: str) -> str:
    return f"({as_object_sql(v)} IS NOT NULL)"


def is_array_sql(v: str) -> str:
    return f"({as_array_sql(v)} IS NOT NULL)"


def is_number_sql(v: str) -> str:
    t = f"schema_of_variant({v})"
    return (f"coalesce({t} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') "
            f"OR startswith({t}, 'DECIMAL'), false)")


def is_string_sql(v: str) -> str:
    return f"coalesce(schema_of_variant({v}) = 'STRING', false)"


def truthy_sql(v: str) -> str:
    """Python truthiness of a JSON value: NULL, missing, false, 0, '' and empty
    lists or objects are false. Objects and arrays are tested by size; only
    scalars have their type looked up."""
    return bind_sql(v, _truthy_body, "_j")


def _truthy_body(v: str) -> str:
    t = f"schema_of_variant({v})"
    return (
        f"(CASE WHEN {v} IS NULL THEN false "
        f"WHEN {as_object_sql(v)} IS NOT NULL THEN size(map_keys({as_object_sql(v)})) > 0 "
        f"WHEN {as_array_sql(v)} IS NOT NULL THEN size({as_array_sql(v)}) > 0 "
        f"WHEN {t} IS NULL OR {t} = 'VOID' THEN false "
        f"WHEN {t} = 'BOOLEAN' THEN coalesce(try_variant_get({v}, '$', 'boolean'), false) "
        f"WHEN {t} = 'STRING' THEN coalesce({vtext_sql(v)} != '', false) "
        f"ELSE coalesce(try_variant_get({v}, '$', 'double') != 0, false) END)"
    )


def first_truthy_sql(*values: str) -> str:
    """The first truthy JSON value ('a or b or ...'), NULL if none is."""
    return "coalesce(" + ", ".join(f"CASE WHEN {truthy_sql(v)} THEN {v} END" for v in values) + ")"


def text_or_empty_sql(*values: str) -> str:
    """Text of the first truthy value, else ''."""
    return f"coalesce({vtext_sql(first_truthy_sql(*values))}, '')"


def vfield(v: str, path: str) -> Column:
    return sql(vfield_sql(v, path))


def vtext(v: str, path: str = "$") -> Column:
    return sql(vtext_sql(v, path))


def is_object(v: str) -> Column:
    return sql(is_object_sql(v))


# --- time --------------------------------------------------------------------------------


def ts_lit(value) -> Column:
    """A zoneless timestamp literal from text ('2025-07-01 00:00:00') or a naive datetime.

    Going through text keeps the wall-clock value whatever the session time zone is.
    """
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp (no time zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


# --- whole JSON documents ----------------------------------------------------------------


def whole_json_sql(body: str) -> str:
    """The VARIANT value of a text that is exactly one JSON value, else NULL.

    Spark's parser stops after the first value and ignores what follows. So the text is parsed as the only element of a
    list that is followed by a hash of the text: whatever comes after the first value then breaks the list, or adds to it.
    """
    parsed = f"try_parse_json(concat('[[', {body}, '],', xxhash64({body}), ']'))"
    alone = f"try_variant_get(l, '$[1]', 'bigint') = xxhash64({body}) AND size(try_variant_get(l, '$[0]', 'array<variant>')) = 1"
    return f"element_at(transform(array({parsed}), l -> CASE WHEN {alone} THEN try_variant_get(l, '$[0]', 'array<variant>')[0] END), 1)"


def large_json_sql(body: str, schema: str) -> str:
    """The fields of `schema` from a text that is exactly one JSON object, however large, else NULL. Each VARIANT in the schema is
    built on its own, so only a single such value must fit one."""
    parsed = (f"from_json(concat('{{\"page\":[', {body}, '],\"end\":', xxhash64({body}), '}}'), 'struct<page:array<{schema}>,end:bigint>', "
              "map('maxStringLen', '2147483647'))")
    return f"element_at(transform(array({parsed}), l -> CASE WHEN l.end = xxhash64({body}) AND size(l.page) = 1 THEN l.page[0] END), 1)"
