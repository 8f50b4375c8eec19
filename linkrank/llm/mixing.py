"""Mixing sources to target weights by Poisson replication.

Each source has a rate: how often its documents should appear on average for the mix to have the
wanted weights. A document's number of copies is drawn from the Poisson distribution with that
mean, by inverting it at a number hashed from the document and a seed. Documents are drawn
independently, so no counts need to be agreed between tasks, and every run draws the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to so many sources are sent to every task; more are joined.
BROADCAST_SOURCES = 100_000


def poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson distribution at 0, 1, 2, ... until nothing is left that a double can show."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate / k)
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda s: s["steps"])).otherwise(
        F.array(F.lit(2.0)))


def source_rates(docs: DataFrame, weights: DataFrame | None = None, source_col: str = "source",
                 size: Column | None = None, epochs: float = 1.0, flatten: float = 0.5) -> DataFrame:
    """How often each source's documents should appear: source, size and rate.

    The mix holds `epochs` times the size of all documents. `weights` has source and weight and need
    not sum to 1; sources that it lacks, or gives a null or negative weight, get none. Without it a
    source's weight is its share of the size to the power `flatten`. Null is a source like others.
    """
    size = F.lit(1) if size is None else size
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).cast("double").alias("size")).filter("size > 0")
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        wanted = weights.groupBy(F.col("source").alias("__wanted")).agg(F.sum("weight").alias("weight"))
        weighed = sizes.join(wanted, F.col("source").eqNullSafe(F.col("__wanted")), "left").select(
            "source", "size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).cast("double").alias("weight"))
    whole = weighed.agg(F.sum("size").alias("all"), F.sum("weight").alias("weights"))
    return weighed.join(F.broadcast(whole)).select(  # one row
        "source", "size", F.when(F.col("weights") > 0, F.col("weight") / F.col("weights") * F.col("all") * epochs / F.col("size"))
        .otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, source_col: str = "source", key_cols: tuple[str, ...] = ("doc_id", "text"),
                size: Column | None = None, epochs: float = 1.0, flatten: float = 0.5, seed: int = 0) -> DataFrame:
    """Repeat and leave out documents so that sources have the wanted weights, and shuffle the result.

    See `source_rates` for the weights. Returns the columns of `docs` and `copy` (from 1), replacing a
    column of that name. `key_cols` name a document: rows equal in them get the same number of copies.
    Documents of a source without size or weight do not appear. Nulls need no special care.
    """
    steps = source_rates(docs, weights, source_col, size, epochs, flatten).select(
        F.col("source").alias("__source"), poisson_steps(F.col("rate")).alias("__steps"))
    if steps.count() <= BROADCAST_SOURCES:
        steps = F.broadcast(steps)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / F.lit(float(2**53))
    copies = F.size(F.filter("__steps", lambda step: step <= F.col("__draw")))
    columns = [c for c in docs.columns if c != "copy"]
    drawn = (docs.join(steps, F.col(source_col).eqNullSafe(F.col("__source")))
             .withColumn("__draw", draw).withColumn("__copies", copies).filter("__copies > 0")
             .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))))
    place = F.xxhash64(F.lit(seed + 1), *key_cols, "copy")
    return (drawn.withColumn("__place", place).repartition("__place").sortWithinPartitions("__place")
            .select(*columns, "copy"))
