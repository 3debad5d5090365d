"""Report figures kept as counts that a batch of changes can be added to.

Diagnostics and headline figures are sums over postings, matches and accounts. Stored as counts,
they follow an ingest cycle by adding what the new rows count for and subtracting what the
replaced rows counted for, without another pass over the stored tables. Freshness depends on
the time of asking, so postings are counted by the time at which they were fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .reports import FRESHNESS_SPANS, NULL_LABEL, _ago

FIGURE = ["section", "label_a", "label_b"]
TOTALS = ["users", "active_searches", "jobs_total", "alerts_fired"]
# The columns of a posting that its figures depend on.
COUNTED = ["source", "sector", "state", "lat", "lng", "fetched_at"]


def _count(section: str, label_a: Column | None = None, label_b: Column | None = None, at: Column | None = None) -> Column:
    text = lambda c: (F.lit(None) if c is None else c).cast("string")
    return F.struct(F.lit(section).alias("section"), text(label_a).alias("label_a"), text(label_b).alias("label_b"),
                    (F.lit(None) if at is None else at).cast("timestamp_ntz").alias("at"))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*FIGURE, "at").agg(F.sum("n").alias("n")).where("n <> 0")


def posting_counts(postings: DataFrame, n: int = 1) -> DataFrame:
    """What postings add to the counts, or with n = -1 take from them."""
    label = lambda column: F.coalesce(F.col(column), F.lit(NULL_LABEL))
    located = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    adds = F.array(_count("source_sector", F.col("source"), label("sector")), _count("state", label("state")), _count("total", F.lit("jobs_total")),
                   _count("fetched", at=F.col("fetched_at")), F.when(located, _count("geo", F.col("source"))))
    return _summed(postings.select(F.explode(F.array_compact(adds)).alias("c"), F.lit(n).cast("long").alias("n")).select("c.*", "n"))


def _total(name: str, rows: DataFrame) -> DataFrame:
    return rows.agg(F.count("*").alias("n")).select(_count("total", F.lit(name)).alias("c"), "n").select("c.*", "n")


def stored_counts(jobs: DataFrame, matches: DataFrame) -> DataFrame:
    """The counts of all stored postings and alerted matches."""
    return posting_counts(jobs).unionByName(_total("alerts_fired", matches.where("alerted_at IS NOT NULL")))


def account_counts(users: DataFrame, searches: DataFrame) -> DataFrame:
    """Accounts and searches, which change outside ingest cycles and are counted each time."""
    return _total("users", users).unionByName(_total("active_searches", searches.where("is_archived = false")))


def counts_after(counts: DataFrame, changed: DataFrame, recorded: DataFrame) -> DataFrame:
    """The counts after a cycle, from its changed postings (with `was`, the values they replace) and its recorded alerts."""
    gone = changed.where("NOT is_new").select("was.*")
    return _summed(counts.unionByName(posting_counts(changed)).unionByName(posting_counts(gone, -1)).unionByName(_total("alerts_fired", recorded)))


def figures(counts: DataFrame, as_of) -> DataFrame:
    """Counts as report figures (section, label_a, label_b, n). Freshness and totals are there even when 0."""
    fresh = counts.where("section = 'fetched'").agg(*(F.sum(F.when(F.col("at") > _ago(as_of, span), F.col("n"))).alias(name) for name, span in FRESHNESS_SPANS))
    rows = [F.struct(_count("freshness", F.lit(name)).alias("c"), F.coalesce(name, F.lit(0)).alias("n")) for name, _ in FRESHNESS_SPANS]
    rows += [F.struct(_count("total", F.lit(name)).alias("c"), F.lit(0).cast("long").alias("n")) for name in TOTALS]
    always = fresh.select(F.explode(F.array(*rows)).alias("r")).select("r.c.*", "r.n")
    return counts.where("section <> 'fetched'").unionByName(always).groupBy(*FIGURE).agg(F.sum("n").alias("n"))


def compared(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each figure of either side with its value on both, 0 where it is absent."""
    zero = F.lit(0).cast("long")
    sides = before.select(*FIGURE, F.col("n").alias("n_before"), zero.alias("n_after")) \
        .unionByName(after.select(*FIGURE, zero.alias("n_before"), F.col("n").alias("n_after")))
    return sides.groupBy(*FIGURE).agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
