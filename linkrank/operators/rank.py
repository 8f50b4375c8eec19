"""The damped rank iteration over a link graph.

For sources S (|S| = N), edges E and V = S plus every target::

    r_0(u) = 1/N                          for u in S
    r_k(v) = (1 - d)/N + d * sum(r_{k-1}(u) / deg(u) for (u, v) in E)   for v in V

A title without outlinks passes nothing on, so rank is lost at dead ends and the
ranks need not sum to one; targets without a page are ranked too.

Physical plan, per iteration:

* The edge table is split once by source degree and persisted (``PreparedGraph``):
  ordinary sources' edges are hash-partitioned on (keys, src), so the join with
  the ranks - which come out of the previous aggregation partitioned on the same
  key - moves only the rank vector; the few sources with a very large share of
  all edges are spread evenly and get their ranks by a size-bounded broadcast.
* Contributions are summed with partial (map-side) aggregation, so a hub that
  receives a large share of all links is combined before the shuffle.
* Every source adds a zero contribution, so a source nobody links to keeps a row.
* Lineage is cut with a reliable ``checkpoint()`` into the shared checkpoint
  folder, so a lost executor never replays earlier iterations and the plan does
  not grow with the iteration count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import StorageLevel

from linkrank.session import ensure_checkpoint_dir

DAMPING = 0.85
ITERATIONS = 8


def _with_counts(df: DataFrame, counts: DataFrame | int, keys: Sequence[str]) -> DataFrame:
    if isinstance(counts, int):
        return df.withColumn("n", F.lit(counts).cast("bigint"))
    if not keys:
        raise ValueError("a count table needs key columns; pass an int for one graph")
    return df.join(counts.select(*keys, "n"), list(keys), "inner")


HOT_SHARE = 4  # a hot source holds more than 1/(HOT_SHARE * partitions) of all edges
HOT_FLOOR = 10_000  # never call a source with fewer edges than this hot


class PreparedGraph:
    """Edges with source degrees and N, split by source degree, plus the sources.

    ``normal`` holds the edges of ordinary sources, hash-partitioned on
    (keys, src): each iteration joins ranks to it without reshuffling it.
    ``hot`` holds the edges of sources with more than T edges, spread evenly over
    all partitions; their ranks reach it by broadcast. At most |E| / T sources
    can be hot, and T is set from the partition count, so that broadcast has a
    proven size bound while no task receives a hot source's whole edge list.
    """

    def __init__(self, normal: DataFrame, hot: DataFrame, hot_sources: DataFrame, sources: DataFrame,
                 degrees: DataFrame, has_hot: bool):
        self.normal = normal
        self.hot = hot
        self.hot_sources = hot_sources
        self.sources = sources
        self.has_hot = has_hot
        self._degrees = degrees

    def unpersist(self) -> None:
        for frame in (self.normal, self.hot, self.hot_sources, self.sources, self._degrees):
            frame.unpersist()


def prepare_graph(edges: DataFrame, counts: DataFrame | int, keys: Sequence[str] = (),
                  sources: DataFrame | None = None) -> PreparedGraph:
    """Split and persist the graph for iterating; graphs with N = 0 are dropped."""
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = [*keys, "src"]
    edges = edges.select(*keys, "src", "dst")
    # Degrees with map-side partial counts, so a hot source costs one row per task. N joins them
    # here, so that edges only ever join by source: a graph's key alone could hold most of them.
    degrees = (_with_counts(edges.groupBy(*keyed).agg(F.count(F.lit(1)).alias("deg")), counts, keys)
               .where(F.col("n") > 0).persist(StorageLevel.MEMORY_AND_DISK))
    stats = degrees.agg(F.sum("deg").alias("e"), F.max("deg").alias("top")).first()
    total, top = stats["e"] or 0, stats["top"] or 0
    threshold = max(HOT_FLOOR, total // (HOT_SHARE * parts))
    hot_sources = degrees.where(F.col("deg") > threshold).persist(StorageLevel.MEMORY_AND_DISK)
    normal = (edges.join(F.broadcast(hot_sources.select(*keyed)), keyed, "left_anti")
              .join(degrees.where(F.col("deg") <= threshold), keyed, "inner"))
    hot = edges.join(F.broadcast(hot_sources), keyed, "inner").repartition(parts)
    # An explicit hash partitioning on the join key, fixed before caching, so every
    # iteration's join finds the edges already in place.
    normal = normal.repartition(parts, *keyed).persist(StorageLevel.MEMORY_AND_DISK)
    hot = hot.persist(StorageLevel.MEMORY_AND_DISK)
    if sources is None:
        sources_n = degrees.select(*keys, F.col("src").alias("title"), "n")
    else:
        sources_n = _with_counts(sources.select(*keys, "title"), counts, keys).where(F.col("n") > 0)
    sources_n = sources_n.persist(StorageLevel.MEMORY_AND_DISK)
    return PreparedGraph(normal, hot, hot_sources.select(*keyed), sources_n, degrees, top > threshold)


def damp(total, n, damping: float):
    """(1 - d)/N + d * total, in that shape so every engine rounds the same way."""
    return F.lit(1.0 - damping) / n + F.lit(damping) * total


def initial_ranks(graph: PreparedGraph, keys: Sequence[str] = ()) -> DataFrame:
    """r_0(u) = 1/N for every source."""
    return graph.sources.select(*keys, "title", (F.lit(1.0) / F.col("n")).alias("rank"))


def contributions(graph: PreparedGraph, ranks: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, title, total, n): the rank every title of V receives, r/deg along each edge.

    Every source also adds a zero share, so a source nobody links to keeps a row
    with total 0. ``ranks`` is (keys, title, rank) over at least every source.
    """
    keyed = [*keys, "src"]
    src_ranks = ranks.select(*keys, F.col("title").alias("src"), "rank")

    def scatter(edges: DataFrame, by_source: DataFrame) -> DataFrame:
        return (edges.join(by_source, keyed, "inner")
                .select(*keys, F.col("dst").alias("title"),
                        (F.col("rank") / F.col("deg")).alias("share"), "n"))

    keep = graph.sources.select(*keys, "title", F.lit(0.0).alias("share"), "n")
    # A partitioned hash join: the edge table stays where it is and each task
    # builds a hash table from its slice of the rank vector, at any size.
    shares = scatter(graph.normal, src_ranks.hint("shuffle_hash"))
    if graph.has_hot:
        hot_ranks = F.broadcast(src_ranks.join(F.broadcast(graph.hot_sources), keyed, "left_semi"))
        shares = shares.unionByName(scatter(graph.hot, hot_ranks))
    return (shares.unionByName(keep)
            .groupBy(*keys, "title")
            .agg(F.sum("share").alias("total"), F.max("n").alias("n")))


def rank_step(graph: PreparedGraph, ranks: DataFrame, keys: Sequence[str], damping: float) -> DataFrame:
    """One iteration: the contributions, damped: (1 - d)/N + d * total."""
    totals = contributions(graph, ranks, keys)
    return totals.select(*keys, "title", damp(F.col("total"), F.col("n"), damping).alias("rank"))


def rank_iterations(edges: DataFrame, counts: DataFrame | int, keys: Sequence[str] = (),
                    iterations: int = ITERATIONS, damping: float = DAMPING,
                    sources: DataFrame | None = None, initial: DataFrame | None = None,
                    start: int = 0, checkpoint_every: int = 1) -> dict[int, DataFrame]:
    """Run iterations ``start + 1 .. iterations``; return {k: (keys, title, rank)}.

    ``edges`` must be distinct (keys, src, dst). ``sources`` defaults to the
    sources of ``edges``; pass it when S holds titles without links. ``initial``
    gives r_start for the sources (default 1/N, for start = 0). Graphs whose N
    is 0 produce no rows.
    """
    spark = edges.sparkSession
    if checkpoint_every:
        ensure_checkpoint_dir(spark)
    graph = prepare_graph(edges, counts, keys, sources)

    if initial is None:
        ranks = initial_ranks(graph, keys)
    else:
        ranks = initial.select(*keys, "title", "rank")

    out: dict[int, DataFrame] = {}
    for k in range(start + 1, iterations + 1):
        ranks = rank_step(graph, ranks, keys, damping)
        if checkpoint_every and (k - start) % checkpoint_every == 0:
            ranks = ranks.checkpoint(eager=True)
        out[k] = ranks
    if checkpoint_every == 1:
        # Every result now reads from its checkpoint, so the graph's cache can go.
        graph.unpersist()
    return out


def ranks_by_iteration(ranks: dict[int, DataFrame], iterations: Sequence[int] | None = None) -> DataFrame:
    """Stack {k: ranks} into one (iteration, keys..., title, rank) table."""
    chosen = sorted(ranks) if iterations is None else list(iterations)
    frames = [ranks[k].withColumn("iteration", F.lit(k).cast("int")) for k in chosen]
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame)
    first = ["iteration"]
    return stacked.select(*first, *[c for c in stacked.columns if c not in first])


STRIDE = 4  # iterations between two looks at how far the ranks have moved


def converged_ranks(edges: DataFrame, n: int, tolerance: float = 1e-6, damping: float = DAMPING) -> DataFrame:
    """(title, rank) once ranks have settled, every rank within ``tolerance`` of its exact share.

    Ranks sum to 1, as if dead ends linked to every title: sharing their rank out evenly adds the
    same to each title's base, so it scales all ranks alike, and dividing by their sum does the same.

    The stopping rule is a bound, not a guess: after a change of at most c times each rank, what all
    later iterations add is at most c * steps times it, where ``steps`` is the number of links after
    which damping has left less of all rank than a single title's base.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    graph = prepare_graph(edges, n)
    ranks = initial_ranks(graph)
    change = math.inf
    while change > tolerance / 4:
        moved = ranks
        for _ in range(STRIDE):
            moved = rank_step(graph, moved, (), damping)
        moved = moved.checkpoint()
        before = ranks.select("title", F.col("rank").alias("before"))
        most = F.max(F.abs(F.col("rank") - F.coalesce("before", F.lit(0.0))) / F.col("rank"))
        found = moved.join(before, "title", "left").agg(most.alias("most"), F.count(F.lit(1)).alias("titles")).first()
        if not found["titles"]:
            break
        steps = math.log((1 - damping) / found["titles"]) / math.log(damping) + 1 / (1 - damping)
        change = found["most"] * steps
        ranks = moved
    graph.unpersist()
    total = ranks.agg(F.sum("rank").alias("total")).first()["total"]
    return ranks.select("title", (F.col("rank") / F.lit(total)).alias("rank"))
