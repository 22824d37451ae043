"""Judge captured URLs by block and allow lists as they stood when each was fetched.

Lists change: entries are added, removed and added again. Their dated events
become validity intervals, and an as-of join gives each capture the entries
that were active at its fetch time. Everything is built-in DataFrame
expressions.

An entry is a domain (``example.com``, which covers its subdomains) or a domain
with a path (``example.com/ads``, which covers what lies below it). The longest
active entry decides; of equally long ones, ``block`` does. An event counts from
its own instant on. Captures without a URL or fetch time match nothing, and
repeated captures stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_URL = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^?#]*)"


def normalised(entry: Column) -> Column:
    """A domain or domain and path as entries are compared: lower-case domain, no slash at the end."""
    bare = F.regexp_replace(F.trim(entry), r"^[A-Za-z][A-Za-z0-9+.-]*://|/+$", "")
    domain = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/]*", 0)), r"^\.+|\.+$", "")
    return F.concat(domain, F.regexp_extract(bare, r"^[^/]*(/.*)?$", 1))


def active_intervals(events: DataFrame) -> DataFrame:
    """Validity intervals of list entries.

    ``events``: ``list_name``, ``verdict`` (``block`` or ``allow``), ``entry``,
    ``action`` (``add`` or ``remove``) and ``dated_at``. A removal wins over an
    addition at the same instant. Rows with a null in any of these, or an empty
    entry, are ignored. ``valid_to`` is null while an entry stays.
    """
    dated = events.select("list_name", "verdict", normalised(F.col("entry")).alias("entry"), F.col("dated_at").cast("timestamp").alias("dated_at"), (F.col("action") == "add").alias("on"))
    dated = dated.na.drop().where("entry != ''").groupBy("list_name", "verdict", "entry", "dated_at").agg(F.min("on").alias("on"))
    history = Window.partitionBy("list_name", "verdict", "entry").orderBy("dated_at")
    changes = dated.withColumn("was", F.coalesce(F.lag("on").over(history), F.lit(False))).where("on != was")
    return changes.withColumn("valid_to", F.lead("dated_at").over(history)).where("on").select("list_name", "verdict", "entry", F.col("dated_at").alias("valid_from"), "valid_to")


def covering_entries(url: Column, labels: int, steps: int) -> Column:
    """Every entry of at most so many domain labels and path steps that would cover a URL.

    These are its domain and the domains above it, each with the paths above the
    page. The bounds keep very long URLs from costing more than others.
    """
    domain = F.regexp_replace(F.lower(F.regexp_extract(url, _URL, 1)), r"\.+$", "")
    last = F.slice(F.reverse(F.split(domain, r"\.")), 1, labels)
    domains = F.transform(F.sequence(F.lit(1), F.size(last)), lambda i: F.array_join(F.reverse(F.slice(last, F.lit(1), i)), "."))
    first = F.slice(F.filter(F.split(F.regexp_extract(url, _URL, 2), "/"), lambda x: x != ""), 1, steps)
    paths = F.transform(F.sequence(F.lit(0), F.size(first)), lambda i: F.concat_ws("/", F.lit(""), F.slice(first, F.lit(1), i)))
    entries = F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.concat(d, p))))
    return F.when(domain != "", F.array_distinct(entries))


def judge_captures(captures: DataFrame, events: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked``, and ``list_name`` and ``entry`` of what decided (null if nothing did).

    Each distinct URL and fetch time is judged once, so a page captured very
    often costs no more than another.
    """
    seen = captures.select(F.col(url).alias("u"), F.col(fetched_at).cast("timestamp").alias("t")).na.drop().distinct()
    valid = active_intervals(events)
    entry = normalised(F.col("entry"))
    most = lambda text, mark: F.coalesce(F.max(F.size(F.split(text, mark))), F.lit(1))
    labels, path = events.agg(most(F.regexp_extract(entry, "^[^/]*", 0), r"\."), most(entry, "/")).first()
    asked = seen.select("u", "t", F.explode(covering_entries(F.col("u"), labels, path - 1)).alias("entry"))
    active = asked.join(valid, (asked["entry"] == valid["entry"]) & (asked["t"] >= valid["valid_from"]) & (valid["valid_to"].isNull() | (asked["t"] < valid["valid_to"])))
    first = F.max(F.struct(F.length(valid["entry"]).alias("size"), valid["verdict"].alias("verdict"), valid["list_name"].alias("list_name"), valid["entry"].alias("entry")))
    judged = active.groupBy("u", "t").agg(first.alias("by")).select("u", "t", "by.verdict", F.col("by.list_name").alias("by_list"), F.col("by.entry").alias("by_entry"))
    kept = captures.drop("blocked", "list_name", "entry")
    joined = kept.join(judged, (kept[url] == judged["u"]) & (kept[fetched_at].cast("timestamp") == judged["t"]), "left")
    return joined.select(*[kept[c] for c in kept.columns], F.coalesce(judged["verdict"] == "block", F.lit(False)).alias("blocked"), judged["by_list"].alias("list_name"), judged["by_entry"].alias("entry"))
