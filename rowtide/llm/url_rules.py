"""Allow and block rules for URLs, matched by a sorted sweep.

A rule has a host and the beginning of a path, and fits that host and its subdomains.  With the
host's labels reversed in front of the path (``org.example/es/``), all URLs that a rule fits on one
host lie in one interval of the sorted keys.  Intervals are nested or apart.  The sweep passes the
keys in order; where an interval begins or ends, the stack of rules that hold from there on changes, and a URL takes
the stack last seen.  A URL on ``a.b.org`` has one key for each of ``org``, ``b.org`` and
``a.b.org``, so a rule for a domain also meets its subdomains.

A null URL, or one without ``://``, has an empty host and path and gets the default verdict.  Of
two rules with the same host and path but different verdicts, ``block`` holds.  Rules with a null are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A host's URLs are swept in parts, each of which gets the host's rules: at least so many, and one for so many pages.
PARTS, PART_PAGES = 64, 100_000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters small) and path of a URL."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3))
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"\A[^?#]*", 0)
    return F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit("")), F.coalesce(path, F.lit(""))


def _key(host: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), path).cast("binary")


def _changes(rules: DataFrame) -> DataFrame:
    """The stack of rules that holds from each key on where it changes, by host."""
    rules = (rules.select(F.translate("host", CAPITALS, SMALL).alias("host"), "path", "verdict")
             .dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    around = rules.select("host", "path", F.explode(F.transform(
        F.sequence(F.lit(0), F.length("path")), lambda n: F.substr("path", F.lit(1), n))).alias("outer"))
    rule = F.struct(F.length("outer").alias("depth"), F.concat("host", "outer").alias("rule"), "verdict")
    stacks = (around.join(rules.withColumnRenamed("path", "outer"), ["host", "outer"])
              .groupBy("host", "path").agg(F.sort_array(F.collect_list(rule)).alias("stack")))
    begins = _key(F.col("host"), F.col("path"))
    return stacks.select("host", F.explode(F.array(
        F.struct(begins.alias("key"), F.col("stack")),
        # No text in UTF-8 has the byte FF, so this key follows all that begin with the rule's.
        F.struct(F.concat(begins, F.lit(b"\xff")).alias("key"),
                 F.slice("stack", 1, F.size("stack") - 1).alias("stack")))).alias("e")) \
        .select("host", "e.key", "e.stack")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (host and path of the longest rule that fits, or
    null) and ``verdict`` (the rule's, else ``default``).

    ``rules`` has the columns host, path and verdict.  Columns of these names that ``pages``
    already has are replaced."""
    host, path = url_parts(F.col(url))
    parsed = pages.withColumns({"_host": host, "_path": path}).drop("host", "path", "rule", "verdict") \
        .withColumnsRenamed({"_host": "host", "_path": "path"})
    places = parsed.select("host", "path").distinct()
    parts = max(PARTS, pages.count() // PART_PAGES)  # one domain may hold most pages
    labels = F.split("host", r"\.")
    keys = (places.withColumn("domain", F.explode(F.transform(
                F.sequence(F.lit(1), F.size(labels)),
                lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))))
            .join(rules.select(F.translate("host", CAPITALS, SMALL).alias("domain")).distinct(),
                  "domain", "left_semi")
            .select("domain", F.pmod(F.xxhash64("host", "path"), F.lit(parts)).alias("part"),
                    _key(F.col("domain"), F.col("path")).alias("key"), F.lit(1).alias("kind"),
                    F.struct("host", "path").alias("place")))
    changes = _changes(rules).select(
        F.col("host").alias("domain"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1))).alias("part"),
        "key", F.lit(0).alias("kind"), "stack")
    sweep = Window.partitionBy("domain", "part").orderBy("key", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = (keys.unionByName(changes, allowMissingColumns=True)
             .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
             .where((F.col("kind") == 1) & (F.size("stack") > 0))
             .select("place", F.element_at("stack", -1).alias("top"))
             .groupBy("place").agg(F.max_by("top", F.struct(F.length("top.rule"), "top.rule")).alias("top"))
             .select("place.*", "top.rule", F.col("top.verdict").alias("_verdict")))
    return (parsed.join(found, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("_verdict", F.lit(default))).drop("_verdict"))
