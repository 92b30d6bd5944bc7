"""Judge captured URLs against dated allow and block lists.

A list entry is a host (``example.com`` also covers its subdomains) or a host
with a path (``example.com/ads`` covers everything below it).  Dated changes of
the list become validity intervals, and each capture is judged by the entries
in force at the moment it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host of a URL, without user, port or final dot; null if it has none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def entry_keys(url: Column) -> Column:
    """Every list entry that could cover a URL: its host and parent domains, each folder and the page."""
    host = host_of(url)
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    labels = F.split(host, r"\.")
    steps = F.filter(F.split(path, "/"), lambda s: s != "")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    folders = F.when(
        F.size(steps) > 0,
        F.transform(
            F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), i), "/"))
        ),
    ).otherwise(F.array().cast("array<string>"))
    return F.when(host.isNotNull(), F.array_distinct(F.concat(domains, folders)))


def validity(changes: DataFrame) -> DataFrame:
    """(entry, since, until): one row for each interval [since, until) in which an entry was listed.

    ``changes`` has ``entry``, ``listed`` (false when it was taken off) and
    ``changed_on``.  Of changes at the same moment, taken off comes before listed;
    a null ``until`` is still in force.  Rows with a null are ignored.
    """
    moments = (
        changes.select(F.lower("entry").alias("entry"), F.col("changed_on").cast("timestamp").alias("since"), "listed")
        .dropna()
        .groupBy("entry", "since")
        .agg(F.max("listed").alias("listed"))
    )
    until = F.lead("since").over(Window.partitionBy("entry").orderBy("since"))
    return moments.withColumn("until", until).where("listed").select("entry", "since", "until")


def judge(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """(page_id, fetched_at, url, host, blocked, entry) for each distinct capture.

    ``entry`` is the longest entry in force when the page was fetched, or null.  A
    capture without a host or fetch time matches nothing and is not blocked.
    """
    lists = validity(changes)
    keys = captures.select("page_id", "fetched_at", "url", F.explode_outer(entry_keys(F.col("url"))).alias("key"))
    fetched = keys["fetched_at"].cast("timestamp")
    active = (lists["since"] <= fetched) & (lists["until"].isNull() | (fetched < lists["until"]))
    matched = keys.join(lists, (F.lower(keys["key"]) == lists["entry"]) & active, "left").withColumn(
        "hit", F.when(F.col("entry").isNotNull(), F.struct(F.length("entry").alias("length"), F.col("entry")))
    )
    return (
        matched.groupBy("page_id", "fetched_at", "url")
        .agg(F.max("hit")["entry"].alias("entry"))
        .select("page_id", "fetched_at", "url", host_of(F.col("url")).alias("host"), F.col("entry").isNotNull().alias("blocked"), "entry")
    )
