"""URL filtering with lists as they stood when a page was fetched.

Block lists change: a site is listed, cleaned and taken off again.  Dated list
entries become validity intervals, and an as-of join evaluates every capture
against the entries that were active at its fetch time.  An entry is a domain,
which covers its subdomains, or a host with the beginning of a path.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which the captures of one host are dealt, so that a very common host does not fill one task.
PARTS = 16


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries into intervals.

    ``entries`` has ``list``, ``entry``, ``changed_at`` and ``active`` (false
    takes the entry off the list).  A change holds until the next one of the same
    entry; of changes at the same time the one that lists it wins.  Rows with a
    null are ignored.  Returns ``list``, ``entry``, ``valid_from`` and
    ``valid_to``, null while it still holds.
    """
    dated = entries.select("list", F.lower(F.trim("entry")).alias("entry"), "changed_at", "active").na.drop()
    dated = dated.groupBy("list", "entry", "changed_at").agg(F.max("active").alias("active"))
    following = F.lead("changed_at").over(Window.partitionBy("list", "entry").orderBy("changed_at"))
    return dated.withColumn("valid_to", following).where("active").select(
        "list", "entry", F.col("changed_at").alias("valid_from"), "valid_to"
    )


def url_keys(url: Column) -> Column:
    """All entries that would cover a URL: its host, parent domains, and the host with each path prefix."""
    parts = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)(?::\d*)?([^?#]*)"
    lowered = F.lower(F.trim(url))
    host = F.split(F.regexp_extract(lowered, parts, 1), r"\.")
    steps = F.filter(F.split(F.regexp_extract(lowered, parts, 2), "/"), lambda x: x != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(host)), lambda i: F.array_join(F.slice(host, i, F.size(host)), "."))
    paths = F.transform(
        F.sequence(F.lit(0), F.size(steps)),
        lambda i: F.concat_ws("/", F.array_join(host, "."), F.array_join(F.slice(steps, 1, i), "/")),
    )
    return F.array_distinct(F.concat(domains, F.slice(paths, 2, F.size(steps) + 1)))


def listed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The lists that named each capture's URL when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``.  Returns one row per
    distinct capture with ``lists``, in order, empty if no entry was active.
    Captures with a null or malformed URL or without a fetch time are on no list.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    part = F.pmod(F.xxhash64("page_id", "fetched_at"), F.lit(PARTS))
    asked = captures.select("page_id", "url", "fetched_at", part.alias("part"), F.explode(url_keys(F.col("url"))).alias("entry"))
    intervals = validity_intervals(entries).withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(PARTS - 1).cast("bigint"))))
    active = F.expr("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
    found = asked.join(intervals, ["entry", "part"]).where(active).select("page_id", "url", "fetched_at", "list")
    both = captures.withColumn("list", F.lit(None).cast("string")).unionByName(found)
    return both.groupBy("page_id", "url", "fetched_at").agg(F.array_sort(F.collect_set("list")).alias("lists"))
