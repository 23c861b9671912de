"""Which captures of web pages were allowed at the moment they were fetched.

URL lists change: entries are added and removed on certain days.  The dated
changes of each entry become intervals in which it held, and every capture is
matched with the entries that cover its URL and held at its fetch time, so a
crawl of past years is judged by the lists of its own days.

An entry is a host, which covers its subdomains (``example.org``), or a host
and a path, which covers what lies below (``example.org/forum``).  Scheme,
port, user, query, fragment and a leading ``www.`` do not count, nor does the
case of the host.  Of several entries that hold, the longest decides; between
equally long ones, an allowing entry wins.

Captures and intervals meet on entry and month.  That keeps the join an
equi-join and spreads busy hosts over the months; within a month adaptive
execution splits what is left of a busy host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECONDS_PER_BIN = 30 * 24 * 3600


def site_of(url: Column) -> Column:
    """Host and path of a URL in the form of list entries, or null where there
    is no host."""
    rest = F.regexp_replace(F.trim(url.cast("string")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//", "")
    rest = F.regexp_replace(rest, r"[?#][\s\S]*$", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(rest, r"^[^/]*", 0), r"^.*@|\.?(?::\d*)?$", ""))
    host = F.regexp_replace(host, r"^www\.(?=.*\.)", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/]*([\s\S]*)$", 1), r"/+$", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path, r"/{2,}", "/")))


def covering_entries(site: Column) -> Column:
    """Every entry that would cover a site: its host and parent domains, and
    its host with each leading part of the path."""
    host, steps = F.substring_index(site, "/", 1), F.split(site, "/")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, F.lit(1), i), "/"))
    return F.array_union(domains, paths)


def entry_intervals(changes: DataFrame) -> DataFrame:
    """Intervals [since, until) in which list entries held; ``until`` is null
    while one still holds.

    ``changes`` has list, entry (as a URL), allows (boolean: an exception and
    not a block), added (boolean, false for a removal) and changed_at.  Repeated
    additions or removals change nothing; of changes at the same moment a
    removal comes last.  Rows with a null in entry, added or changed_at are
    skipped; a null ``allows`` is a block, and a null list is a list of its own.
    """
    own = Window.partitionBy("list", "entry", "allows").orderBy("changed_at")
    return (changes.select("list", site_of(F.col("entry")).alias("entry"),
                           F.coalesce("allows", F.lit(False)).alias("allows"), "added",
                           F.col("changed_at").cast("timestamp").alias("changed_at"))
            .where("entry is not null and added is not null and changed_at is not null")
            .groupBy("list", "entry", "allows", "changed_at").agg(F.min("added").alias("added"))
            .withColumn("before", F.coalesce(F.lag("added").over(own), F.lit(False)))
            .where("added != before")
            .withColumn("until", F.lead("changed_at").over(own))
            .where("added").select("list", "entry", "allows", F.col("changed_at").alias("since"), "until"))


def _bin(moment: Column) -> Column:
    return F.floor(F.unix_seconds(moment) / SECONDS_PER_BIN)


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """page_id, url, fetched_at, blocked, and the deciding entry, its list and
    since when it held, for every row of ``captures``.

    Captures that no entry covers, or that lack a host or a fetch time, are not
    blocked and have nulls for the entry.  Repeated rows are judged alike;
    other columns are not read.
    """
    rows = captures.select("page_id", "url", F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    visits = rows.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    # An entry that still holds reaches up to the last capture.
    last = rows.agg(F.max("fetched_at")).first()[0]
    end = F.least(F.coalesce("until", F.lit(last)), F.lit(last))
    held = (entry_intervals(changes).where(F.col("since") <= F.lit(last))
            .withColumn("bin", F.explode(F.sequence(_bin(F.col("since")), _bin(end)))))
    found = (visits.withColumn("entry", F.explode(covering_entries(site_of(F.col("url")))))
             .withColumn("bin", _bin(F.col("fetched_at"))).join(held, ["entry", "bin"])
             .where("since <= fetched_at and (until is null or fetched_at < until)")
             .groupBy("url", "fetched_at")
             .agg(F.max(F.struct(F.length("entry").alias("size"), "allows", "since", "list", "entry")).alias("by")))
    return rows.join(found, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.coalesce(~F.col("by.allows"), F.lit(False)).alias("blocked"),
        F.col("by.entry").alias("entry"), F.col("by.list").alias("list"), F.col("by.since").alias("listed_since"))
