"""Allow and block rules for URLs by host and path, looked up through short hash prefixes.

A URL is expanded into its host suffixes joined with its path prefixes, of lengths that some rule has.
Expressions meet the rules in an equi-join on four bytes of their digests, whole digests confirm the
match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.common import stored, with_row_id


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty if there is nothing."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _hashed(expression: Column) -> dict[str, Column]:
    digest = F.sha2(expression, 256)
    return {"digest": digest, "prefix": F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")}


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path prefix, verdict)."""
    return spark.createDataFrame(rules, "rule_host string, rule_path string, rule_verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to rows with a `url`.

    A rule fits its host and all subdomains if the path begins with the rule's. Of several, the longest
    decides (then the longer host, then block over allow). URLs that no rule fits, null and malformed ones
    included, get a null rule and the verdict `otherwise`. Repeated rows are judged each by itself.
    """
    # Written first: Spark then knows how small the rules are, and few enough go to the pages instead of all meeting by hash.
    rules = stored(rules.withColumns(_hashed(F.concat_ws("\n", "rule_host", "rule_path"))).withColumnRenamed("digest", "rule_digest"), "url-rules")
    distinct = lambda size: F.array(*[F.lit(r[0]) for r in rules.select(size).distinct().orderBy(size).collect()]).cast("array<int>")
    lengths, depths = distinct(F.length("rule_path")), distinct(F.size(F.split("rule_host", r"\.")))
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    labels = F.split("host", r"\.")
    hosts = F.transform(F.filter(depths, lambda n: n <= F.size(labels)), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    fitting = F.filter(lengths, lambda n: n <= F.length("path"))
    expressions = F.flatten(F.transform(hosts, lambda h: F.transform(
        fitting, lambda n: F.concat_ws("\n", h, F.col("path").substr(F.lit(1), n)))))
    rule = F.concat("rule_host", "rule_path")
    confirmed = F.when(F.col("digest") == F.col("rule_digest"), F.struct(
        F.length(rule).alias("length"), F.length("rule_host").alias("host_length"), (F.col("rule_verdict") == "block").alias("blocks"),
        rule.alias("rule"), F.col("rule_verdict").alias("verdict")))
    return (with_row_id(pages.select(F.struct(*kept).alias("page"), url_host(F.col("url")).alias("host"),
                                     url_path(F.col("url")).alias("path")), "row")
            .select("row", "page", "host", "path", F.explode_outer(expressions).alias("expression"))
            .withColumns(_hashed(F.col("expression"))).join(rules, "prefix", "left")
            .groupBy("row").agg(F.first("page").alias("page"), F.first("host").alias("host"), F.first("path").alias("path"),
                                F.max(confirmed).alias("best"))
            .select("page.*", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
