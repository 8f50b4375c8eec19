"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and a path prefix; it covers the host's subdomains too. A canonical key is
the host's labels in reverse, a ``?`` (which neither hosts nor paths can hold) and the path, so
everything that a rule covers on one host is one interval of keys. A URL is looked up under its
host and every parent domain. Keys and rules are sorted together over all partitions, and each
partition is swept once with a stack of the rules whose interval is still open.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import ensure_checkpoint_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the path, query or fragment, with A-Z as a-z; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("?"), path)


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path prefix)."""
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Match the lookups of one sorted partition; `open_rules` holds what earlier partitions left open."""
    stack: list[tuple[str, str, str]] | None = None
    for frame in frames:
        rows = []
        for key, is_rule, rule, verdict, host, path, opened in zip(
                frame.key, frame.is_rule, frame.rule, frame.verdict, frame.host, frame.path, frame.open_rules, strict=True):
            if stack is None:
                stack = [(r["key"], r["rule"], r["verdict"]) for r in (opened if opened is not None else ())]
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if is_rule:
                stack.append((key, rule, verdict))
            elif stack:
                rows.append((host, path, stack[-1][1], stack[-1][2]))
        yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    `rules` has verdict, host and path; a rule without host or verdict is ignored, a null path
    means any, and of rules that repeat a host and path the smallest verdict holds. Returns the
    rows and columns of `pages` with `host`, `path`, `rule` (host and path prefix, or null) and
    `verdict` (`default` where no rule fits); columns of those names are replaced. A null URL or one
    without ``://`` has an empty host and path, which no rule fits.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    url = F.col(url_col).cast("string")
    parsed = pages.select(*own, url_host(url).alias("host"), url_path(url).alias("path"))
    empty = F.lit(None).cast("string")

    known = (rules.filter("host != '' and verdict is not null")
             .select(F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
             .groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
             .select(_key(F.split("host", r"\."), F.col("path")).alias("key"), F.lit(True).alias("is_rule"),
                     F.concat("host", "path").alias("rule"), "verdict", empty.alias("host"), empty.alias("path")))
    labels = F.split("host", r"\.")
    lookups = (parsed.filter("host != ''").select("host", "path").distinct()
               .withColumn("depth", F.explode(F.sequence(F.lit(1), F.size(labels))))
               .select(_key(F.slice(labels, -F.col("depth"), F.col("depth")), F.col("path")).alias("key"),
                       F.lit(False).alias("is_rule"), empty.alias("rule"), empty.alias("verdict"), "host", "path"))
    # rules sort before lookups of the same key; host spreads one common key over partitions
    order = [F.col("key"), F.col("is_rule").desc(), F.col("host"), F.col("path")]
    ranged = (known.union(lookups).repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("part", F.spark_partition_id()).checkpoint())

    # what is open where a partition starts: the rules before it whose key its first key begins with
    longest = ranged.filter("is_rule").agg(F.max(F.length("key"))).first()[0] or 0
    firsts = ranged.groupBy("part").agg(F.substring(F.min("key"), 1, longest).alias("first"))
    prefixes = firsts.select("part", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("first")), lambda n: F.substring("first", F.lit(1), n))).alias("key"))
    carried = (ranged.filter("is_rule").select("key", "rule", "verdict", F.col("part").alias("at"))
               .join(F.broadcast(prefixes), "key").filter("at < part")  # at most the longest rule's length times the partitions
               .groupBy("part").agg(F.array_sort(F.collect_list(F.struct("key", "rule", "verdict"))).alias("open_rules")))
    found = (ranged.join(F.broadcast(carried), "part", "left").drop("part")
             .mapInPandas(_sweep, "host string, path string, rule string, verdict string"))
    best = found.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    return parsed.join(best, ["host", "path"], "left").select(
        *own, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
