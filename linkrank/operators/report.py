"""Reports over ranks: the threshold cut, ordered positions and top-k.

A report keeps titles with ``rank >= factor / N`` (inclusive), highest first.
Ranks are compared after rounding to 12 significant digits, so float noise from
summation order cannot reorder near-equal ranks; equal ones go in title byte
order. The cut runs before the sort, so only surviving rows are ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.positions import round_significant, with_positions

FACTOR = 5.0
REPORT_ITERATIONS = (1, 8)


def rank_order(rank_col: str = "rank", title_col: str = "title"):
    """Sort order of a report: rounded rank descending, then title ascending."""
    return [round_significant(F.col(rank_col)).desc(), F.col(title_col).asc()]


def threshold(ranks: DataFrame, counts: DataFrame | int, keys: Sequence[str] = (),
              factor: float = FACTOR) -> DataFrame:
    """Rows with rank >= factor / N; graphs with N = 0 give none."""
    if isinstance(counts, int):
        if counts <= 0:
            return ranks.where(F.lit(False))
        return ranks.where(F.col("rank") >= F.lit(factor) / F.lit(counts))
    joined = ranks.join(counts.select(*keys, "n"), list(keys), "inner")
    return (joined.where((F.col("n") > 0) & (F.col("rank") >= F.lit(factor) / F.col("n")))
            .drop("n"))


def report(ranks: dict[int, DataFrame], counts: DataFrame | int, keys: Sequence[str] = (),
           at: Sequence[int] = REPORT_ITERATIONS, factor: float = FACTOR) -> DataFrame:
    """(keys, iteration, position, title, rank) for the chosen iterations."""
    frames = [threshold(ranks[k], counts, keys, factor).withColumn("iteration", F.lit(k).cast("int"))
              for k in at]
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame)
    positioned = with_positions(stacked, [*keys, "iteration"], rank_order())
    return positioned.select(*keys, "iteration", "position", "title", "rank")


def top_k(ranks: DataFrame, k: int = 100) -> DataFrame:
    """(position, title, rank) of the k highest ranks.

    The limit is the feature here; Spark runs it as a distributed top-k (each
    task keeps its own best k), so at most k rows per task move.
    """
    best = ranks.orderBy(*rank_order()).limit(k)
    numbered = best.withColumn("position", F.row_number().over(Window.orderBy(*rank_order())))
    return numbered.select(F.col("position").cast("int"), "title", "rank")
