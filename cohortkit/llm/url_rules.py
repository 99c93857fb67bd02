"""URL filters: allow and block rules for hosts and paths, found by equi-joins on short hashes.

A URL is expanded into expressions of one host suffix and one path prefix, as
the rules are written. Expressions meet rules on the first 32 bits of their
digest; the full digest then confirms the hit, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import join_groups
from cohortkit.sources.tables import read_table

EDITION_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty where it is missing or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    before_query = F.regexp_extract(rest, r"^([^?#]*)", 1)
    host = F.regexp_extract(before_query, r"^([^/]*)", 1)
    path = F.substring(before_query, F.length(host) + 1, F.length(before_query))
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER), F.coalesce(path, F.lit(""))


def host_suffixes(host: Column) -> Column:
    """The host and its parent domains."""
    labels = F.split(host, r"\.", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def path_prefixes(path: Column, depth: Column) -> Column:
    """What ends at each of the first ``depth`` slashes of the path."""
    parts = F.split(path, "/", -1)
    slashes = F.least(F.size(parts) - 1, depth)
    return F.when(
        slashes > 0,
        F.transform(
            F.sequence(F.lit(1), F.greatest(slashes, F.lit(1))),
            lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
        ),
    ).otherwise(F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", default: str = "allow") -> DataFrame:
    """Every page's host, path, deciding rule and verdict.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule's path starts and
    ends with a slash; it fits URLs on its host and all subdomains whose path
    starts with it. The longest rule wins; of equal rules with different
    verdicts, ``block`` does. Where no rule fits, the verdict is ``default``.

    Missing and malformed URLs have an empty host and path, which no rule fits.
    Repeated pages are judged each; a missing key stays missing.
    """
    rules = rules.select(
        F.concat(F.lower("host"), "path").alias("rule"), F.col("verdict").alias("rule_verdict")
    ).groupBy("rule").agg(F.max("rule_verdict").alias("rule_verdict"))
    rules = rules.withColumn("digest", F.sha2("rule", 256)).withColumn("short", F.substring("digest", 1, 8))
    slashes = F.length("rule") - F.length(F.replace("rule", F.lit("/")))
    depth = F.lit(rules.agg(F.max(slashes)).first()[0] or 0)
    host, path = host_and_path(F.col("url"))
    # Pages with the same host and directory share their expressions, so common ones are looked up once.
    urls = pages.select(F.col(key).alias("page"), host.alias("host"), path.alias("path")).withColumn(
        "directory", F.concat_ws("", F.slice(path_prefixes(F.col("path"), depth), -1, 1))
    )
    places = urls.groupBy("host", "directory").agg(F.count(F.lit(1)).alias("copies"))
    expressions = places.select(
        "host", "directory", "copies", F.explode_outer(host_suffixes(F.col("host"))).alias("suffix")
    ).select("host", "directory", "copies", "suffix", F.explode_outer(path_prefixes(F.col("directory"), depth)).alias("prefix"))
    expressions = expressions.withColumn("full", F.sha2(F.concat("suffix", "prefix"), 256)).withColumn(
        "short", F.substring("full", 1, 8)
    )
    # Places that no rule fits stay, so that pages of a common one are recognised as a large group too.
    hit = F.when(F.col("full") == F.col("digest"), F.struct(F.length("rule").alias("length"), "rule", "rule_verdict"))
    decided = expressions.join(rules, "short", "left").groupBy("host", "directory", "copies").agg(F.max(hit).alias("best"))
    return join_groups(urls, decided, ["host", "directory"]).select(
        F.col("page").alias(key),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, source: str | None) -> DataFrame:
    """Judges every URL of ``pages`` by the language-edition rules."""
    rules = spark.createDataFrame(EDITION_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, source, "pages"), rules)
