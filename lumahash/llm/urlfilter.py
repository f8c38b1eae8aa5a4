"""Judging page captures by the block-list entries that were active at fetch time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumahash.runtime import materialize


def host_of(url: str | Column) -> Column:
    """Lower-case host name of a URL, without user, port or a final dot."""
    host = F.regexp_extract(url if isinstance(url, Column) else F.col(url), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.lower(F.regexp_replace(host, r"\.$", ""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain, since, until`` from dated entries ``domain, listed, dated``.

    An entry holds from its date until the next entry for the domain.  Of
    entries of the same moment, listing wins.  Entries without a domain, date
    or decision are left out; ``until`` is null for entries still active.
    """
    clean = entries.select(F.lower(F.trim("domain")).alias("domain"), "listed", F.col("dated").cast("timestamp").alias("since"))
    # One row per domain and moment before the ordering, however often an entry is repeated.
    moments = clean.dropna().groupBy("domain", "since").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("domain").orderBy("since")
    changes = (moments.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed != before")
               .withColumn("until", F.lead("since").over(order)))
    return changes.where("listed").select("domain", "since", "until")


def filter_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Add to every capture whether a list entry blocked it when it was fetched.

    An entry for a domain covers its subdomains.  New columns: ``blocked``,
    ``rule`` (the most specific domain that was listed) and ``listed_since``;
    existing columns of these names are replaced.  Captures without a URL, host
    or time are not blocked.  All rows and other columns are returned.

    The as-of join runs on domain and month, so that one busy host is spread
    over the months of its captures and meets only that month's entries.
    """
    captures = captures.drop("blocked", "rule", "listed_since")
    month = lambda moment: F.date_trunc("month", moment)
    intervals = validity_intervals(entries)
    latest = captures.agg(F.max(F.col(time_col).cast("timestamp"))).first()[0]     # how far open intervals are needed
    end = F.greatest(F.coalesce("until", F.lit(latest).cast("timestamp")), F.col("since"))
    months = F.explode(F.sequence(month(F.col("since")), month(end), F.expr("interval 1 month")))
    active = materialize(intervals.select("domain", "since", "until", months.alias("month")), "active-entries")

    asked = (captures.select(host_of(url_col).alias("host"), F.col(time_col).cast("timestamp").alias("at"))
             .where("host != '' and at is not null").distinct())
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    found = (asked.select("host", "at", month(F.col("at")).alias("month"), F.explode(domains).alias("domain"))
             .join(active, ["domain", "month"])
             .where("since <= at and (until is null or at < until)")
             .groupBy("host", "at").agg(F.max(F.struct(F.length("domain").alias("size"), "domain", "since")).alias("hit")))
    found = materialize(found.select(F.col("host").alias("_host"), F.col("at").alias("_at"), "hit"), "blocked-captures")
    matched = (host_of(captures[url_col]) == found["_host"]) & (captures[time_col].cast("timestamp") == found["_at"])
    return captures.join(found, matched, "left").select(
        *[captures[f"`{c}`"] for c in captures.columns], F.col("hit").isNotNull().alias("blocked"),
        F.col("hit.domain").alias("rule"), F.col("hit.since").alias("listed_since"))
