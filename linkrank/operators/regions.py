"""What can be reached from where in a graph of numbered links (src, dst).

Every step is a join and an aggregation by id, so no group is gathered, however large it is. There
are as many steps as the paths that matter have links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import ensure_checkpoint_dir

#: Steps after which what was found so far is written as one table, to keep plans short.
COMPACT_EVERY = 20


def turned(links: DataFrame) -> DataFrame:
    """The same links in the other direction."""
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def reached(links: DataFrame, start: DataFrame) -> DataFrame:
    """(id) of ``start`` and all that paths from it lead to. Only the ids found last are followed."""
    ensure_checkpoint_dir(links.sparkSession)
    found = latest = start.select("id").distinct().checkpoint()
    steps = 0
    while not latest.isEmpty():
        onward = links.join(latest.select(F.col("id").alias("src")), "src", "left_semi")
        latest = onward.select(F.col("dst").alias("id")).distinct().join(found, "id", "left_anti").checkpoint()
        found = found.union(latest)
        steps += 1
        if steps % COMPACT_EVERY == 0:
            found = found.checkpoint()
    return found


def _on_circles(links: DataFrame) -> DataFrame:
    """Links without those that lead from or to a dead end, again and again until none is left."""
    before, now = None, -1
    while now != before:
        sources = links.select(F.col("src").alias("dst")).distinct()
        targets = links.select(F.col("dst").alias("src")).distinct()
        links = links.join(targets, "src", "left_semi").join(sources, "dst", "left_semi").select("src", "dst").checkpoint()
        before, now = now, links.count()
    return links


def _best_owners(links: DataFrame) -> DataFrame:
    """(id, label): the best label of all ids that lead to this one, its own included.

    A label is its owner's id behind a weight. Ids with many links in and out come first, as they
    are likely to lie in the largest group, which is then found at once.
    """
    ends = links.select(F.col("src").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        links.select("dst", F.lit(0), F.lit(1)))
    weight = -F.least(F.sum("out"), F.sum("into"))
    labels = (ends.groupBy("id").agg(weight.alias("weight"))
              .select("id", F.struct("weight", F.col("id").alias("owner")).alias("label"), F.lit(True).alias("moved"))
              .checkpoint())
    while not (moved := labels.where("moved")).isEmpty():
        offers = (links.join(moved.select(F.col("id").alias("src"), F.col("label").alias("offer")), "src")
                  .groupBy(F.col("dst").alias("id")).agg(F.min("offer").alias("offer")))
        better = F.coalesce(F.col("offer") < F.col("label"), F.lit(False))
        labels = (labels.join(offers, "id", "left")
                  .select("id", F.when(better, F.col("offer")).otherwise(F.col("label")).alias("label"), better.alias("moved"))
                  .checkpoint())
    return labels.select("id", "label")


def mutual_groups(links: DataFrame) -> DataFrame:
    """(id, group_id) of ids that lie on a circle of links; ``group_id`` is the smallest id of the group.

    Two ids share a group when paths lead from each to the other. Every id takes the best label that
    leads to it. A label's owner and those of its label that lead back to it are a group; links
    between labels can't lie within one and go. What is left is searched again.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    groups = spark.createDataFrame([], "id bigint, group_id bigint")
    left = _on_circles(links.select("src", "dst").where("src != dst"))
    while not left.isEmpty():
        labels = _best_owners(left)
        inner = (left.join(labels.select(F.col("id").alias("src"), F.col("label").alias("a")), "src")
                 .join(labels.select(F.col("id").alias("dst"), F.col("label").alias("b")), "dst")
                 .where("a = b").select("src", "dst").checkpoint())
        members = reached(turned(inner), labels.where("label.owner = id")).checkpoint()
        owned = labels.join(members, "id", "left_semi").select("id", F.col("label.owner").alias("owner")).checkpoint()
        first = owned.groupBy("owner").agg(F.min("id").alias("group_id")).checkpoint()
        groups = groups.union(owned.join(first, "owner").select("id", "group_id"))
        left = _on_circles(inner.join(members.select(F.col("id").alias("src")), "src", "left_anti")
                           .join(members.select(F.col("id").alias("dst")), "dst", "left_anti").select("src", "dst"))
    return groups
