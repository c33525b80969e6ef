"""Allow and block rules for URLs, matched by hashes of host suffixes and path prefixes.

A rule names a host and the start of a path. It fits a URL if the URL's host is
the rule's or a subdomain of it and the URL's path starts with the rule's. Each
URL is expanded into the expressions "host suffix + path prefix" whose shape
(number of labels, length of path) occurs among the rules, so that a long URL
has no more expressions than a short one. Short hash prefixes are joined first
and full digests confirm the match; of several rules that fit, the longest wins.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Hexadecimal digits of the hash prefixes.
SHORT = 8
RULES = StructType([StructField(n, StringType(), False) for n in ("host", "path", "verdict")])
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row.

    ``rules`` has the columns host, path and verdict, with lower-case hosts. A
    URL that no rule fits gets the ``default`` verdict and a null rule; so do
    null URLs and texts without ``://``. Of rules of equal length the one with
    the longer host wins, then the smaller verdict. Columns of the added names
    are replaced; repeated rows are all judged.
    """
    expression = F.concat(F.col("host"), F.lit("\n"), F.col("path"))
    rules = rules.select(
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.sha2(expression, 256).alias("digest"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("reach"),
        F.length("host").alias("host_length"),
    )
    shapes = rules.select("labels", "reach").distinct().agg(F.collect_set(F.struct("labels", "reach")))

    urls = pages.select(F.col(url).alias("url")).where("url is not null").distinct().select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("shapes", shapes.scalar())
    fits = F.filter("shapes", lambda s: (s["labels"] <= F.size(F.split("host", r"\."))) & (s["reach"] <= F.length("path")))
    expressions = urls.select("url", "host", "path", F.explode(fits).alias("shape")).select(
        "url",
        F.expr("sha2(concat(substring_index(host, '.', -shape.labels), '\\n', left(path, shape.reach)), 256)").alias("full"),
    )
    near = expressions.withColumn("short", F.left("full", F.lit(SHORT))).join(rules.withColumn("short", F.left("digest", F.lit(SHORT))), "short")
    best = (
        near.where("full = digest")
        .groupBy("url")
        .agg(F.min(F.struct((-F.length("rule")).alias("a"), (-F.col("host_length")).alias("b"), "verdict", "rule")).alias("best"))
        .select(F.col("url").alias("_url"), F.col("best.rule").alias("_rule"), F.col("best.verdict").alias("_verdict"))
    )
    judged = pages.withColumn("_key", F.col(url)).join(best, F.col("_key") == F.col("_url"), "left")
    added = {"host": url_host(F.col("_key")), "path": url_path(F.col("_key")), "rule": F.col("_rule"), "verdict": F.coalesce("_verdict", F.lit(default))}
    return judged.select(*[F.col(c) for c in pages.columns if c not in added], *[c.alias(n) for n, c in added.items()])


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A rule table from (verdict, host, path)."""
    return spark.createDataFrame([(host, path, verdict) for verdict, host, path in rules], RULES)
