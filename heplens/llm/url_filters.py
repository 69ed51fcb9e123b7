"""Judging web captures by the URL lists in force when they were fetched, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Intervals and captures meet by list entry and calendar month, so a much
# visited host or an entry with a long history is spread over months.
PERIOD = "month"


def url_host(url: Column) -> Column:
    """The lower-case host of an absolute URL without user, port and final dot; empty if there is none."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)),
                            r"\.$", "")


def url_entries(url: Column) -> Column:
    """The list entries that would cover a URL, the narrowest first.

    These are the page (host and path), the host and each of its parent domains.
    """
    host = url_host(url)
    path = F.regexp_extract(url, r"^[^:]+://[^/?#]+(/[^?#]*)", 1)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.when(host != "", F.array_distinct(F.concat(F.array(F.concat(host, path)), domains)))


def normal_entry(entry: Column) -> Column:
    """A list entry with its host in lower case; the path of a page keeps its case."""
    return F.concat(F.lower(F.substring_index(entry, "/", 1)), F.regexp_replace(entry, "^[^/]+", ""))


def validity_intervals(events: DataFrame) -> DataFrame:
    """Turn dated list changes into intervals: (entry, category, valid_from, valid_to).

    ``events`` has entry, category, action (``add`` or ``remove``) and
    dated_at.  An entry holds from an addition up to its next removal from the
    same category, or without end.  Of changes at one time a removal counts
    last.  Changes without entry or date are left out; repeated ones and
    additions to a running interval change nothing.
    """
    changes = events.where("entry is not null and dated_at is not null and action in ('add', 'remove')").select(
        normal_entry(F.col("entry")).alias("entry"), F.coalesce("category", F.lit("")).alias("category"), "action",
        "dated_at").distinct()
    later = Window.partitionBy("entry", "category").orderBy("dated_at", "action")
    switches = changes.withColumn("_before", F.lag("action").over(later)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("action")))
    return (switches.withColumn("valid_to", F.lead("dated_at").over(later))
            .where((F.col("action") == "add") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("dated_at"))))
            .select("entry", "category", F.col("dated_at").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, events: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """Judge every capture by the entries that were active when it was fetched.

    Returns page_id, url, fetched_at, blocked, and of the narrowest active
    entry its ``entry``, ``category`` (the first in order) and ``listed_at``.
    List changes after a fetch never matter to it.

    A capture without a URL, host or time is never blocked.  Repeated rows each
    get a row; an empty list blocks nothing.
    """
    rows = captures.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                           F.col(time_col).alias("fetched_at"))
    rows = rows.withColumn("_capture", F.xxhash64("page_id", "url", "fetched_at"))
    last = rows.agg(F.max("fetched_at").alias("_last"))  # one row
    intervals = validity_intervals(events).join(F.broadcast(last)).where("valid_from <= _last")
    end = F.least(F.coalesce("valid_to", "_last"), "_last")
    months = F.sequence(F.date_trunc(PERIOD, "valid_from"), F.date_trunc(PERIOD, end), F.expr(f"interval 1 {PERIOD}"))
    intervals = intervals.select("entry", "category", "valid_from", "valid_to", F.explode(months).alias("period"))

    keys = rows.where("fetched_at is not null").select(
        "_capture", "fetched_at", F.date_trunc(PERIOD, "fetched_at").alias("period"),
        F.posexplode(url_entries(F.col("url"))).alias("width", "entry"))
    active = keys.join(intervals, ["entry", "period"]).where(
        (F.col("fetched_at") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    found = active.groupBy("_capture").agg(
        F.min(F.struct("width", "category", "valid_from", "entry")).alias("_found"))
    return rows.join(found, "_capture", "left").select(
        "page_id", "url", "fetched_at", F.col("_found").isNotNull().alias("blocked"),
        F.col("_found.entry").alias("entry"), F.col("_found.category").alias("category"),
        F.col("_found.valid_from").alias("listed_at"))
