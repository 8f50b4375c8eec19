"""Exact top-k search by inner product, with a KD-tree per shard.

Rows are dealt over shards of bounded size and queries over blocks, and every block meets every
shard. A shard's rows are split at medians of their widest dimension; each leaf keeps the tight
bounding box of its rows. A box bounds the score that a query can reach inside it, so a query
visits leaves from the best bound down and stops when no bound reaches its k-th score. The first
shard is searched before the others and hands them each query's k-th score so far.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.session import ensure_checkpoint_dir

SHARD_ROWS = 16384
QUERY_BLOCK = 2048
LEAF_ROWS = 128


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row positions of the leaves: halves at the median of the widest dimension, until small enough."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF_ROWS:
            leaves.append(rows)
            continue
        own = points[rows]
        widest = np.argmax(own.max(axis=0) - own.min(axis=0))
        half = len(rows) // 2
        order = np.argpartition(own[:, widest], half)
        todo += [rows[order[:half]], rows[order[half:]]]
    return leaves


def _scores(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Integer inner products; float products are exact, and much faster, while sums stay below 2^53."""
    if np.abs(points).max(initial=0) * float(np.abs(queries).max(initial=0)) * points.shape[1] < 2.0**53:
        return (queries.astype(np.float64) @ points.astype(np.float64).T).astype(np.int64)
    return queries @ points.T


def best_in_shard(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  least: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's k best rows among those that score `least` or more; equal scores go by id."""
    leaves = _leaves(points)
    low = np.stack([points[rows].min(axis=0) for rows in leaves]).astype(np.float64)
    high = np.stack([points[rows].max(axis=0) for rows in leaves]).astype(np.float64)
    asked = queries.astype(np.float64)
    bounds = np.maximum(asked, 0) @ high.T + np.minimum(asked, 0) @ low.T
    bounds += np.abs(bounds) * 1e-12  # never below the true bound when sums are rounded
    order = np.argsort(-bounds, axis=1)
    kth = least.astype(np.float64)
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in query_ids]
    active = np.arange(len(query_ids))
    for turn in range(len(leaves)):
        active = active[bounds[active, order[active, turn]] >= kth[active]]
        if not len(active):
            break
        at = order[active, turn]
        for leaf in np.unique(at):
            here, rows = active[at == leaf], leaves[leaf]
            scores = _scores(points[rows], queries[here])
            good = (scores >= kth[here, None]) & (ids[rows][None, :] != query_ids[here, None])
            for i in np.flatnonzero(good.any(axis=1)):
                q, new = here[i], good[i]
                found = np.concatenate([best[q][0], scores[i, new]])
                of = np.concatenate([best[q][1], ids[rows[new]]])
                top = np.lexsort((of, -found))[:k]
                best[q] = found[top], of[top]
                if len(top) == k:
                    kth[q] = max(kth[q], found[top[-1]])
    sizes = [len(found) for found, _ in best]
    return pd.DataFrame({"query_id": np.repeat(query_ids, sizes), "id": np.concatenate([of for _, of in best]),
                         "score": np.concatenate([found for found, _ in best])})


def _search(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    if not len(rows) or not len(queries):
        return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
    return best_in_shard(rows.id.to_numpy(), np.stack(rows["values"]), queries.query_id.to_numpy(),
                         np.stack(queries["values"]), queries.least.to_numpy(), k)


def top_inner_products(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's k highest inner products over all rows but its own.

    `rows` has id and values (an array of integers), `queries` has query_id and values; a row whose
    id equals the query's is its own. Returns query_id, rank (from 1), id and score; equal scores
    go by id, and a query with fewer than k other rows gets all of them. Rows and queries with a null id, a
    null or empty array or a null in it take no part, and arrays of different length don't meet. Of
    queries that repeat an id, the one with the smallest values counts. Scores must fit 64 bits.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    whole = "size(values) > 0 and forall(values, x -> x is not null)"
    rows = rows.select(F.col("id").cast("long"), F.col("values").cast("array<long>")).filter(f"id is not null and {whole}")
    queries = (queries.select(F.col("query_id").cast("long"), F.col("values").cast("array<long>"))
               .filter(f"query_id is not null and {whole}").groupBy("query_id").agg(F.min("values").alias("values")))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    dealt = rows.withColumn("dims", F.size("values")).withColumn("shard", F.pmod(F.xxhash64("id", "values"), F.lit(shards)))
    asked = queries.withColumn("dims", F.size("values")).withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    keys = ["dims", "shard", "block"]

    def search(some: DataFrame, ask: DataFrame, first: int, last: int) -> DataFrame:
        left = some.filter(F.col("shard").between(first, last)).withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        right = ask.withColumn("shard", F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))))
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
            lambda a, b: _search(a, b, k), "query_id long, id long, score long")

    found = search(dealt, asked.withColumn("least", F.lit(-(2**62)).cast("long")), 0, 0).checkpoint()
    if shards > 1:
        reached = (found.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
                   .filter(F.col("n") >= k).select("query_id", "kth"))
        bounded = asked.join(reached, "query_id", "left").withColumn(
            "least", F.coalesce("kth", F.lit(-(2**62)).cast("long"))).drop("kth")
        found = found.union(search(dealt, bounded, 1, shards - 1))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
