"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and the start of a path and holds for the host and all of
its subdomains.  Hosts are written with their labels reversed (``net,example``),
so the beginnings of a host name all rules for it, and each beginning that has
rules is swept on its own.  There, all paths below a rule lie in one interval of
the sorted keys, and the intervals of two rules are nested or apart.  One sorted
sweep therefore answers every URL: it carries the stack of rules that are open
at the last rule passed and closes those that have ended before the URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.common import free_name, lower_ascii

ALLOW, BLOCK = "allow", "block"


def url_host(url: F.Column) -> F.Column:
    """Lower-cased host: from the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: F.Column) -> F.Column:
    """Path after the host, up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_rules(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """A rule table (``rule``, ``verdict``) from pairs such as ``("example.net/en/", "allow")``."""
    return spark.createDataFrame(rules, "rule string, verdict string")


def judge_urls(pages: DataFrame, url_col: str, rules: DataFrame, default: str = ALLOW,
               rows_per_sweep: int = 1_000_000) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for every URL.

    ``rules`` has ``rule`` (host, then path from its first ``/``) and
    ``verdict``.  The longest fitting rule wins, at equal length the one with
    the longer host; without one ``rule`` is null and ``verdict`` is
    ``default``.  A null URL or one without ``://`` has an empty host and path
    and fits no rule.  Of rules given twice the alphabetically first verdict
    counts; null rules are ignored.  Repeated rows are kept, an empty table
    gives an empty result, and columns of ``pages`` that have the name of a
    result column are replaced.

    Different URLs are swept once each.  A host whose URLs would fill more
    than ``rows_per_sweep`` rows is swept in several parts, each with all rules
    of that host.
    """
    known = _stacked(rules)
    host, path, own_host, own_path, hit = (
        free_name(pages, name) for name in ("_host", "_path", "_own_host", "_own_path", "_hit"))
    marked = pages.withColumns({host: url_host(F.col(url_col)), path: url_path(F.col(url_col))})
    urls = marked.select(F.col(host).alias("host"), F.col(path).alias("path")).distinct()
    deepest = known.agg(F.max("labels")).first()[0] or 0

    # One key for each end of the host that a rule could name: for a.b.net net, b.net and a.b.net.
    names = F.reverse(F.split("host", r"\."))
    probes = urls.where("host <> ''").select(
        "host", "path", F.explode(F.transform(
            F.sequence(F.lit(1), F.least(F.size(names), F.lit(max(deepest, 1)))),
            lambda n: F.array_join(F.slice(names, 1, n), ","))).alias("site"))
    sites = known.select("site").distinct()
    probes = probes.join(sites, "site", "left_semi")
    parts = (probes.groupBy("site").count()
             .select("site", F.ceil(F.col("count") / rows_per_sweep).cast("int").alias("parts")))
    opened = known.join(parts, "site").select(
        "site", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.col("path").alias("key"), F.lit(0).alias("order"), F.col("open"),
        F.lit(None).cast("string").alias("host"))
    asked = probes.join(parts, "site").select(
        "site", F.pmod(F.xxhash64("host", "path"), F.col("parts")).cast("int").alias("part"),
        F.col("path").alias("key"), F.lit(1).alias("order"),
        F.lit(None).cast(known.schema["open"].dataType).alias("open"), "host")
    sweep = Window.partitionBy("site", "part").orderBy("key", "order")
    # Dealt by both: rows that a join has dealt by site alone would bring a popular site into one task.
    swept = opened.union(asked).repartition("site", "part")
    passed = swept.withColumn("open", F.last("open", ignorenulls=True).over(sweep))
    innermost = F.try_element_at(F.filter("open", lambda r: F.startswith(F.col("key"), r["path"])), F.lit(-1))
    best = (passed.where(F.col("host").isNotNull() & F.col("open").isNotNull())
            .select("host", F.col("key").alias("path"), innermost.alias("hit")).where("hit is not null")
            .groupBy("host", "path").agg(F.max_by("hit", F.struct(
                F.length("hit.rule"), F.length("hit.rule") - F.length("hit.path"))).alias("hit"))
            .select(F.col("host").alias(own_host), F.col("path").alias(own_path), F.col("hit").alias(hit)))
    judged = marked.join(best, (F.col(host) == F.col(own_host)) & (F.col(path) == F.col(own_path)), "left")
    result = {"host": F.col(host), "path": F.col(path), "rule": F.col(f"{hit}.rule"),
              "verdict": F.coalesce(f"{hit}.verdict", F.lit(default))}
    kept = [c for c in pages.columns if c.lower() not in result]
    return judged.select(*kept, *[c.alias(name) for name, c in result.items()])


def _stacked(rules: DataFrame) -> DataFrame:
    """Each rule with the stack of rules open at it: those whose path starts its own, shortest first."""
    rule = F.col("rule")
    cut = F.locate("/", rule)
    host = lower_ascii(F.when(cut > 0, F.substring(rule, F.lit(1), cut - 1)).otherwise(rule))
    path = F.when(cut > 0, F.substring(rule, cut, F.length(rule))).otherwise("")
    names = F.reverse(F.split(host, r"\."))
    known = (rules.where(rule.isNotNull()).groupBy("rule").agg(F.min("verdict").alias("verdict"))
             .select("rule", "verdict", F.array_join(names, ",").alias("site"),
                     F.size(names).alias("labels"), path.alias("path")))
    starts = known.select("site", "labels", "path", F.explode(F.transform(
        F.sequence(F.lit(0), F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))).alias("start"))
    outer = known.select("site", F.col("path").alias("start"),
                         F.struct(F.length("path").alias("length"), "path", "rule", "verdict").alias("outer"))
    return (starts.join(outer, ["site", "start"]).groupBy("site", "labels", "path")
            .agg(F.array_sort(F.collect_list("outer")).alias("open")))
