"""Employer directory and entity resolution of employer names.

The directory is an ordered, curated dimension (`employers`: ordinal, key,
name, url, domain, keywords, sectors). A name resolves to an entry by its exact
key after removing a legal suffix, else to the first entry (in directory order)
having a keyword inside the name.

Keyword containment is evaluated as an equi-join, not a nested loop: every
substring of a name whose length equals some keyword's length is a candidate
join key, so a keyword occurs in a name exactly when it equals one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.columns import py_strip
from ..functions.text import strip_legal_suffix
from . import joins, sequence


def logo_url(domain: Column) -> Column:
    return F.concat(F.lit(rules.LOGO_URL_PREFIX), domain, F.lit(rules.LOGO_URL_SUFFIX))


def merge_directory(employers: DataFrame) -> DataFrame:
    """Merge directory layers by key: the last values win, the first position stays;
    NULL sectors become empty; logo links added."""
    last = F.max_by(F.struct("name", "url", "domain", "keywords", "sectors"), F.col("ordinal"))
    merged = employers.groupBy("key").agg(F.min("ordinal").alias("position"), last.alias("v")).select(
        "key", F.col("position").cast("int").alias("position"), "v.*")
    merged = merged.withColumn("sectors", F.coalesce(F.col("sectors"), F.array().cast("array<string>")))
    return merged.withColumn("logo_url", logo_url(F.col("domain")))


def employer_directory(employers: DataFrame) -> DataFrame:
    """The merged directory with sort_rank, its position when sorted by lower-cased
    name (ties by position)."""
    ranked = sequence.ordinal(merge_directory(employers), [F.lower(F.col("name")), F.col("position")], "sort_rank")
    return ranked.withColumn("sort_rank", F.col("sort_rank").cast("int"))


def name_key(name: Column) -> tuple[Column, Column]:
    """(s, key): the lowered name without a legal suffix, and s reduced to a-z0-9."""
    s = py_strip(strip_legal_suffix(name))
    return s, F.regexp_replace(s, "[^a-z0-9]", "")


def resolve_employers(names: DataFrame, directory: DataFrame) -> DataFrame:
    """Directory key per distinct name (NULL when unresolved).

    `names` has a `name` column; `directory` has key, position, keywords.
    """
    s, key = name_key(F.col("name"))
    n = names.select("name").distinct().select("name", s.alias("_s"), key.alias("_key"))
    n = n.withColumn("_s", F.when(F.col("name").isNull() | (F.col("_s") == ""), F.lit(None)).otherwise(F.col("_s")))
    keys = directory.select(F.col("key").alias("_key"), F.col("key").alias("exact_key"))
    exact = n.join(keys, "_key", "left")
    kw = directory.select("key", "position", F.explode("keywords").alias("kw")).filter(
        F.col("kw").isNotNull() & (F.col("kw") != ""))
    lengths = [r[0] for r in kw.select(F.length("kw").alias("l")).distinct().collect()]
    if lengths:
        def subs(L: int) -> Column:
            count = F.greatest(F.length("_s") - L + 1, F.lit(0))
            return F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda i: F.substring("_s", i, L))
        grams = F.array_distinct(F.filter(F.flatten(F.array(*[subs(L) for L in sorted(lengths)])),
                                          lambda g: F.length(g) > 0))
        cand = n.filter(F.col("_s").isNotNull()).select("name", F.explode(grams).alias("kw"))
        by_kw = cand.join(kw, "kw", "inner")
        first = by_kw.groupBy("name").agg(F.min_by("key", "position").alias("kw_key"))
        exact = exact.join(first, "name", "left")
    else:
        exact = exact.withColumn("kw_key", F.lit(None).cast("string"))
    resolved = F.when(F.col("_s").isNull(), F.lit(None)).otherwise(F.coalesce(F.col("exact_key"), F.col("kw_key")))
    return exact.select("name", resolved.alias("key"))


def employer_demand(employers: DataFrame, searches: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per directory entry, how many alerting searches watch it and how many stored postings it has, zeros included.

    Rows are counted per spelling of a name before names are resolved, so a large employer is one row there.
    """
    named = searches.where("alert_level <> 'off'").select(F.col("company").alias("name"), F.lit(1).alias("s"), F.lit(0).alias("p")) \
        .unionByName(jobs.select(F.col("company").alias("name"), F.lit(0).alias("s"), F.lit(1).alias("p"))).where("name IS NOT NULL")
    counts = named.groupBy("name").agg(F.sum("s").alias("s"), F.sum("p").alias("p"))
    directory = merge_directory(employers)
    resolved = resolve_employers(counts, directory).where("key IS NOT NULL")
    per_key = counts.join(resolved, "name").groupBy("key").agg(F.sum("s").alias("s"), F.sum("p").alias("p"))
    return directory.select("key", "name").join(per_key, "key", "left").select(
        "key", "name", F.coalesce("s", F.lit(0)).alias("searches"), F.coalesce("p", F.lit(0)).alias("postings"))


def title_case(s: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest."""
    tokens = F.regexp_extract_all(s, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    fixed = F.transform(tokens, lambda t: F.when(
        t.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))).otherwise(t))
    return F.array_join(fixed, "")


def percent_encode(s: Column) -> Column:
    """UTF-8 percent-encoding keeping letters, digits, '_', '.', '-', '~' and '/'."""
    enc = F.url_encode(s)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return F.replace(enc, F.lit("%2F"), F.lit("/"))


def careers_links(names: DataFrame, directory: DataFrame) -> DataFrame:
    """Careers link per stored name: the directory entry on a hit, else a
    title-cased name and a web-search link."""
    base = names.select("name").distinct().select("name", py_strip(F.col("name")).alias("_clean"))
    base = base.filter(F.col("_clean") != "")
    resolved = resolve_employers(base.select(F.col("_clean").alias("name")), directory).withColumnRenamed("name", "_clean")
    entries = directory.select(F.col("key").alias("_d_key"), F.col("name").alias("d_name"), F.col("url").alias("d_url"),
                               F.col("domain").alias("d_domain"))
    # Most names may resolve to no entry; their NULL keys are spread, not piled up.
    out = joins.left_join_spread_nulls(base.join(resolved, "_clean", "left"), entries, "key", "_d_key")
    hit = F.col("key").isNotNull()
    search_url = F.concat(F.lit(rules.SEARCH_URL_PREFIX), percent_encode(F.concat(F.col("_clean"), F.lit(" careers"))))
    return out.select(
        "name", hit.alias("found"),
        F.when(hit, F.col("d_name")).otherwise(title_case(F.col("_clean"))).alias("display_name"),
        F.when(hit, F.col("d_url")).otherwise(search_url).alias("url"),
        F.when(hit, F.col("d_domain")).alias("domain"),
        F.when(hit, logo_url(F.col("d_domain"))).alias("logo_url"),
        F.when(hit, F.lit("directory")).otherwise(F.lit("google_fallback")).alias("source"),
    )


# Reference SQL for checking the merged directory in another engine.
EMPLOYER_DIRECTORY_SQL = """
WITH firsts AS (SELECT key, min(ordinal) AS position FROM employers GROUP BY key),
     lasts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY ordinal DESC) AS r FROM employers)
               WHERE r = 1)
SELECT l.key, f.position, l.name, l.url, l.domain, l.keywords, COALESCE(l.sectors, []) AS sectors,
       'https://www.google.com/s2/favicons?domain=' || l.domain || '&sz=128' AS logo_url,
       row_number() OVER (ORDER BY lower(l.name), f.position) AS sort_rank
FROM lasts l JOIN firsts f USING (key)
"""
