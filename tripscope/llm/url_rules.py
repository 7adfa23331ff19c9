"""Judge URLs by nested host and path rules with one sorted sweep.

A host's canonical key is its labels in reverse order (``www.example.org``
becomes ``org.example.www.``), so a rule's host and all its subdomains form one
interval of keys. Intervals of two rules are nested or apart. Rules and URLs are
sorted together by key: each rule puts its interval's stack of active rules at
its start, and the enclosing stack at its end, and every URL takes the last
stack before it. Path prefixes are then compared within that stack.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Fewest URLs in a sweep. Every sweep of a top-level domain repeats its rules.
SWEEP_ROWS = 256


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Where the stack of active rules changes, and to what: ``(key, stack)``."""
    text = F.concat("host", "path")
    rule = F.struct(F.length(text).alias("length"), text.alias("rule"), "verdict", "path")
    hosts = rules.groupBy(host_key(F.col("host")).alias("key")).agg(F.collect_set(rule).alias("own"))
    depth = F.size(F.split("key", r"\."))
    above = hosts.select(
        "key",
        F.explode(F.sequence(F.lit(1), depth - 1)).alias("labels"),
    ).select("key", F.expr("substring_index(key, '.', labels) || '.'").alias("over"))
    found = above.join(hosts.withColumnRenamed("key", "over"), "over")
    stacks = found.groupBy("key").agg(
        F.flatten(F.collect_list("own")).alias("open"),
        F.flatten(F.collect_list(F.when(F.col("over") != F.col("key"), F.col("own")))).alias("close"),
    )
    # "/" follows "." in byte order, so it ends the keys that begin with the host.
    end = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))
    return stacks.select(
        F.explode(F.array(F.struct("key", F.col("open").alias("stack")), F.struct(end.alias("key"), F.col("close").alias("stack"))))
    ).select("col.*")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Find the longest rule that fits each URL.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the URL's path starts with the rule's; of two equally
    long ones, the later in code-point order wins. Returns ``page_id``,
    ``host``, ``path``, ``rule`` (host and path, or null) and ``verdict``
    (``default`` without a rule) for every row. A null URL, or one without
    ``://``, has an empty host and path. Rules with a null part fit nothing.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null")
    # However many URLs share a host, a sweep takes a fixed number of rows beside its rules.
    sweeps = max(1, math.ceil(pages.count() / max(SWEEP_ROWS, 8 * rules.count())))
    # Numbered in two steps, so that no row holds the numbers of all sweeps.
    step = math.isqrt(sweeps - 1) + 1
    firsts = F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1), F.lit(step))).alias("first")
    numbers = F.sequence("first", F.least(F.col("first") + step, F.lit(sweeps)) - 1)
    stacks = _rule_stacks(rules).select("key", "stack", firsts).select(
        "key", "stack", F.explode(numbers).alias("sweep"), F.lit(False).alias("is_url")
    )
    host = url_host(F.col("url"))
    urls = pages.select(
        "page_id",
        host.alias("host"),
        url_path(F.col("url")).alias("path"),
        host_key(host).alias("key"),
        F.pmod(F.xxhash64("page_id", "url"), F.lit(sweeps)).cast("int").alias("sweep"),
        F.lit(True).alias("is_url"),
    )
    domain = F.substring_index("key", ".", 1)
    # A rule's end ("org/") must meet the same sweep as its start ("org.").
    domain = F.substring_index(domain, "/", 1)
    sweep = Window.partitionBy("domain", "sweep").orderBy("key", "is_url")
    stack = F.last("stack", ignorenulls=True).over(sweep.rowsBetween(Window.unboundedPreceding, 0))
    swept = urls.unionByName(stacks, allowMissingColumns=True).withColumn("domain", domain).withColumn("stack", stack)
    best = F.array_max(F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"])))
    return swept.where("is_url").select(
        "page_id",
        "host",
        "path",
        best["rule"].alias("rule"),
        F.coalesce(best["verdict"], F.lit(default)).alias("verdict"),
    )
