"""Judge urls by host and path rules with a sort-merge range join.

A host written backwards (``net.example.www.``) turns "this host and all its
subdomains" into a range of sorted keys, and so does a path prefix below a host.
Rules and urls are sorted together; while the sweep moves over them it knows the
last rule passed and the stack of rules that enclose it, which holds every rule
that can fit the url.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_address(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null url or one without ``://``."""
    rest = F.coalesce(F.get(F.split(F.col(url), "://", 2), F.lit(1)), F.lit(""))
    return pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1),
        }
    )


def host_key(host: Column) -> Column:
    """``www.example.net`` as ``net.example.www.``, a prefix of the keys of all its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), "."), F.lit("."))


def enclosing(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Add to ``points`` the array ``rules``: every key of ``rules`` that begins the point's ``key``, shortest first.

    The points are dealt over as many lanes as there are shuffle partitions, each
    with a copy of the sorted rules, so a popular host is never in one task.
    """
    spark = points.sparkSession
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = rules.select("key").distinct()
    starts = keys.select("key", F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda i: F.col("key").substr(F.lit(1), i))).alias("outer"))
    stacks = (
        starts.join(keys.withColumnRenamed("key", "outer"), "outer")
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("outer")).alias("stack"))
    )
    events = stacks.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))).withColumn("is_point", F.lit(False))
    dealt = points.withColumn("lane", F.pmod(F.xxhash64(*points.columns), F.lit(lanes)).cast("int")).withColumn("is_point", F.lit(True))
    sweep = Window.partitionBy("lane").orderBy("key", "is_point").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        dealt.unionByName(events, allowMissingColumns=True)
        .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
        .where("is_point")
        .withColumn("rules", F.filter(F.coalesce("stack", F.array().cast("array<string>")), lambda r: F.startswith(F.col("key"), r)))
        .drop("lane", "is_point", "stack")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its
    host and all subdomains when the url's path starts with the rule's path. The
    longest host wins, then the longest path; of two verdicts for one host and path,
    block wins. A url that no rule fits has a null ``rule`` and the ``default``
    verdict; so has one with an empty host. Columns of ``pages`` named like the added
    ones are replaced. No pages give no rows, no rules the default for all.
    """
    judged = with_address(pages.drop("host", "path", "rule", "verdict"), url)
    lowered = rules.where("host is not null and path is not null and verdict is not null").select(
        F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict"
    )
    book = (
        lowered.groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(host_key(F.col("host")).alias("outer"), F.concat("host", "path").alias("rule"), "path", "verdict")
        .withColumn("key", F.concat("outer", "path"))
    )
    addresses = judged.select("host", "path").distinct().withColumn("key", host_key(F.col("host")))
    under = enclosing(addresses, book.select(F.col("outer").alias("key")))
    under = under.select("host", "path", F.posexplode("rules").alias("depth", "outer")).withColumn("key", F.concat("outer", "path"))
    fits = enclosing(under, book).withColumn("own", F.filter("rules", lambda r: F.length(r) >= F.length("outer"))).where("size(own) > 0")
    best = fits.groupBy("host", "path").agg(F.max(F.struct("depth", F.element_at("own", -1).alias("key"))).alias("best"))
    verdicts = best.select("host", "path", F.col("best.key").alias("key")).join(book.select("key", "rule", "verdict"), "key").drop("key")
    return judged.join(verdicts, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
