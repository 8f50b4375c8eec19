"""Jobs over full-history dumps, whose page records hold every revision of a page."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.links import is_edge, link_target, raw_links
from linkrank.operators import graph as G
from linkrank.operators.rank import ITERATIONS, rank_iterations
from linkrank.operators.report import FACTOR
from linkrank.plans.catalog import HISTORY_CHUNKS, read_table
from linkrank.session import scratch_path
from linkrank.sources.records import TagPair, frame_chunks
from linkrank.sources.revisions import parse_histories, parse_revisions

REVISION_TAGS = TagPair("<revision>", "</revision>")


def _usable(parsed: DataFrame, out: str) -> DataFrame:
    """Write parsed rows under ``usable=true`` and ``usable=false``; return the usable ones."""
    marked = parsed.withColumn("usable", F.col("reason").isNull())
    marked.write.partitionBy("usable").parquet(out)
    return (parsed.sparkSession.read.schema(marked.schema).parquet(out)
            .where(F.col("usable")).drop("usable", "reason"))


def revision_extraction(spark: SparkSession, folder: str, out_dir: str | None = None,
                        tags: TagPair = REVISION_TAGS) -> DataFrame:
    """(dump_name, start, rev_id, ts, user_name, text) of each revision, whatever page it lies in.

    Unusable revisions stay in the output folder, under ``usable=false``, with their reason.
    """
    records = frame_chunks(read_table(spark, folder, HISTORY_CHUNKS), tags)
    parsed = parse_revisions(records)
    # The raw record is kept only where it could not be used.
    parsed = parsed.withColumn("xml", F.when(F.col("reason").isNotNull(), F.col("xml")))
    return _usable(parsed, out_dir or scratch_path(spark, "revisions")).select(
        "dump_name", "start", "rev_id", "ts", "user_name", "text")


def page_histories(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(title, ts, rev_id, text, targets, place, next_ts): each title's revisions in order.

    ``targets`` are the distinct link targets of the text, ``place`` counts from 1 and ``next_ts``
    is the time of the title's next revision. Exact repeats count once.
    """
    records = frame_chunks(read_table(spark, folder, HISTORY_CHUNKS))
    revisions = _usable(parse_histories(records), out_dir or scratch_path(spark, "histories"))
    targets = F.array_distinct(F.filter(F.transform(raw_links(F.col("text")), link_target),
                                        lambda target: is_edge(F.col("title"), target)))
    in_order = Window.partitionBy("title").orderBy("ts", "rev_id", "text")
    return (revisions.select("title", "ts", "rev_id", "text").distinct()
            .select("*", F.row_number().over(in_order).alias("place"), F.lead("ts").over(in_order).alias("next_ts"))
            .withColumn("targets", targets))


def link_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(src, dst, added, removed, revisions): each span of revisions that hold a link.

    ``removed`` is null while the title's last revision has the link.
    """
    links = page_histories(spark, folder, out_dir).select(
        F.col("title").alias("src"), F.explode("targets").alias("dst"), "place", "ts", "next_ts")
    # Within a span, places and the link's own row numbers grow together.
    row = F.row_number().over(Window.partitionBy("src", "dst").orderBy("place"))
    return (links.withColumn("span", F.col("place") - row).groupBy("src", "dst", "span")
            .agg(F.min_by("ts", "place").alias("added"), F.max_by("next_ts", "place").alias("removed"),
                 F.count(F.lit(1)).alias("revisions"))
            .drop("span"))


def monthly_ranks(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(month, title, rank, in_report): the link graph as it stood at each month's end, ranked.

    A title's text in a month is its last one before the month ends. All months are ranked in one
    keyed run.
    """
    month = F.trunc("ts", "month")
    histories = page_histories(spark, folder, out_dir).select(
        "title", "targets", month.alias("first"), F.trunc("next_ts", "month").alias("next"))
    # Only the last revision of a month stands at its end, until the month of the next revision.
    standing = (histories.where(F.col("next").isNull() | (F.col("next") > F.col("first")))
                .persist(StorageLevel.MEMORY_AND_DISK))
    last = standing.agg(F.max("first").alias("last")).first()["last"]
    until = F.coalesce(F.add_months("next", -1), F.lit(last).cast("date"))
    links = (standing.withColumn("dst", F.explode("targets"))
             .select(F.explode(F.sequence("first", until, F.expr("interval 1 month"))).alias("month"),
                     F.col("title").alias("src"), "dst"))
    keys = ["month"]
    edges = G.distinct_edges(links, keys).persist(StorageLevel.MEMORY_AND_DISK)
    counts = G.page_count(edges, keys).checkpoint()
    ranks = rank_iterations(edges, counts, keys)[ITERATIONS]
    edges.unpersist()
    standing.unpersist()
    return (ranks.join(counts, keys)
            .select("month", "title", "rank", (F.col("rank") >= F.lit(FACTOR) / F.col("n")).alias("in_report")))
