"""Refresh ranks after a change set instead of rerunning every iteration.

The iteration is linear, and every term scales with 1/N::

    r_k = b + M r_{k-1},   b(v) = (1 - d)/N on V,   M[v, u] = d / deg(u),   r_0 = 1/N on S

so the old graph's ranks under a new N' are ``r_k * N / N'``. Call those ``o_k``;
the new ranks are ``o_k + e_k`` with::

    e_0   = (1/N') ([u in S'] - [u in S])                     non-zero only on changed sources
    e_k   = (b' - b) + M' e_{k-1} + (M' - M) o_{k-1}

``b' - b`` is non-zero only where V membership changed, and ``(M' - M)`` only in the
columns of sources whose links changed. So ``e_k`` lives on the k-hop neighbourhood
of the change, and each step joins that frontier - not the whole rank vector -
with the new edge table. Only the final merge touches every title, in one narrow
pass plus one join with the (small) correction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import DAMPING, ITERATIONS
from linkrank.session import ensure_checkpoint_dir


def _with_degrees(edges: DataFrame) -> DataFrame:
    """Edges with ``deg``, the out-degree of their source, which is counted unless they bring it."""
    if "deg" in edges.columns:
        return edges
    return edges.join(edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg")), "src")


def refresh_ranks(old_ranks: dict[int, DataFrame], old_n: int, new_n: int,
                  old_edges: DataFrame, new_edges: DataFrame, changed: DataFrame,
                  iterations: int = ITERATIONS, damping: float = DAMPING) -> DataFrame:
    """(title, rank, updated): r_iterations of the new graph from the old one's ranks.

    ``old_ranks`` holds (title, rank) of the old graph for k = 1..iterations;
    ``old_edges`` and ``new_edges`` are distinct (src, dst), with each source's out-degree
    as ``deg`` if it is known; ``changed`` lists
    (title) of every source whose links may differ (a superset is fine).
    """
    return refresh_iterations(old_ranks, old_n, new_n, old_edges, new_edges, changed,
                              iterations, damping)[iterations]


def refresh_iterations(old_ranks: dict[int, DataFrame], old_n: int, new_n: int,
                       old_edges: DataFrame, new_edges: DataFrame, changed: DataFrame,
                       iterations: int = ITERATIONS, damping: float = DAMPING) -> dict[int, DataFrame]:
    """{k: (title, rank, updated)} for k = 1..iterations of the new graph; see ``refresh_ranks``."""
    spark = new_edges.sparkSession
    ensure_checkpoint_dir(spark)
    if new_n == 0:
        empty = spark.createDataFrame([], "title string, rank double, updated boolean")
        return {k: empty for k in range(1, iterations + 1)}
    scale = (old_n / new_n) if old_n else 0.0
    inv = 1.0 / new_n
    c = changed.select(F.col("title").alias("src")).distinct()
    old_c = old_edges.join(c, "src", "left_semi")
    new_c = new_edges.join(c, "src", "left_semi")
    old_cw = _with_degrees(old_c).persist(StorageLevel.MEMORY_AND_DISK)
    new_cw = _with_degrees(new_c).persist(StorageLevel.MEMORY_AND_DISK)
    new_w = _with_degrees(new_edges).persist(StorageLevel.MEMORY_AND_DISK)  # read by every step

    # V membership can only change for changed sources and their old or new targets.
    candidates = (c.select(F.col("src").alias("title"))
                  .unionByName(old_cw.select(F.col("dst").alias("title")))
                  .unionByName(new_cw.select(F.col("dst").alias("title"))).distinct())

    def member(edges: DataFrame) -> DataFrame:
        ends = (edges.select(F.col("src").alias("title")).unionByName(edges.select(F.col("dst").alias("title")))
                .join(candidates, "title", "left_semi").distinct())
        return ends.withColumn("in", F.lit(1.0))

    was, now = member(old_edges).withColumnRenamed("in", "was"), member(new_edges).withColumnRenamed("in", "now")
    flags = (candidates.join(was, "title", "left").join(now, "title", "left")
             .select("title", F.coalesce("was", F.lit(0.0)).alias("was"), F.coalesce("now", F.lit(0.0)).alias("now"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    base = flags.select("title", (F.lit((1.0 - damping) * inv) * (F.col("now") - F.col("was"))).alias("e"))
    old_src = old_cw.select("src").distinct().withColumn("was", F.lit(1.0))
    new_src = new_cw.select("src").distinct().withColumn("now", F.lit(1.0))
    e = (c.join(old_src, "src", "left").join(new_src, "src", "left")
         .select(F.col("src").alias("title"),
                 (F.lit(inv) * (F.coalesce("now", F.lit(0.0)) - F.coalesce("was", F.lit(0.0)))).alias("e")))

    def old_on_changed(k: int) -> DataFrame:
        """o_k(u) for changed sources u."""
        if k == 0:
            return old_src.select(F.col("src").alias("title"), F.lit(inv).alias("o"))
        return (old_ranks[k].join(c.withColumnRenamed("src", "title"), "title", "left_semi")
                .select("title", (F.col("rank") * F.lit(scale)).alias("o")))

    d = F.lit(damping)
    corrections = {}
    for k in range(1, iterations + 1):
        o_prev = old_on_changed(k - 1)
        spread = (new_w.join(e.withColumnRenamed("title", "src"), "src")
                  .select(F.col("dst").alias("title"), (d * F.col("e") / F.col("deg")).alias("e")))
        gained = (new_cw.join(o_prev.withColumnRenamed("title", "src"), "src")
                  .select(F.col("dst").alias("title"), (d * F.col("o") / F.col("deg")).alias("e")))
        lost = (old_cw.join(o_prev.withColumnRenamed("title", "src"), "src")
                .select(F.col("dst").alias("title"), (-d * F.col("o") / F.col("deg")).alias("e")))
        e = (spread.unionByName(gained).unionByName(lost).unionByName(base)
             .groupBy("title").agg(F.sum("e").alias("e"))
             .checkpoint(eager=True))
        corrections[k] = e

    # V' membership: as flagged for the candidates, unchanged (old V) elsewhere.
    now = flags.select("title", "now")

    def merged(k: int) -> DataFrame:
        scaled = old_ranks[k].select("title", (F.col("rank") * F.lit(scale)).alias("o"))
        both = scaled.join(corrections[k], "title", "full_outer").join(now, "title", "left")
        keep = F.when(F.col("now").isNotNull(), F.col("now") > 0).otherwise(F.col("o").isNotNull())
        return (both.where(keep)
                .select("title", (F.coalesce("o", F.lit(0.0)) + F.coalesce("e", F.lit(0.0))).alias("rank"),
                        (F.col("e").isNotNull() | F.lit(scale != 1.0)).alias("updated")))

    return {k: merged(k) for k in range(1, iterations + 1)}


def changed_sources(old_adjacency: DataFrame, new_adjacency: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(title) of sources whose sorted link lists differ between two adjacency tables."""
    old = old_adjacency.select(*keys, "title", F.col("links").alias("old"))
    new = new_adjacency.select(*keys, "title", F.col("links").alias("new"))
    return (old.join(new, [*keys, "title"], "full_outer")
            .where(~F.col("old").eqNullSafe(F.col("new"))).select(*keys, "title"))
