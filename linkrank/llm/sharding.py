"""A reproducible global shuffle into shards whose sizes differ by one row at most.

Rows get gapless global numbers in the order of a hash of their values, and a keyed permutation
of 0..N-1 turns a number into a place. Shard and slot follow from the place alone, so anyone who
knows a row's number, N and the seed can compute where it lies, without a table of places.

The permutation is a Feistel network over pairs of digits in base ceil(sqrt(N)). Its domain is a
little larger than N; a place outside 0..N-1 is permuted again until it falls inside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROUNDS = 4
#: Numbering is done in so many hash ranges; only their row counts pass through one task.
RANGES = 4096
#: The domain exceeds N by 2 * sqrt(N) + 1 at most, so a longer walk can't occur below a thousand
#: rows, and has odds under (2 / sqrt(N)) ** WALK above.
WALK = 64


def _permute(number: Column, base: Column, seed: int) -> Column:
    left, right = F.floor(number / base).cast("long"), F.pmod(number, base)
    for i in range(ROUNDS):
        left, right = right, F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(i)), base), base)
    return left * base + right


def place(number: Column, n_rows: Column, seed: int = 0) -> Column:
    """The place of a row number in a pseudorandom permutation of 0..n_rows-1."""
    base = F.ceil(F.sqrt(n_rows.cast("double"))).cast("long")
    return F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), _permute(number, base, seed),
                       lambda at, _: F.when(at < n_rows, at).otherwise(_permute(at, base, seed)))


def numbered(rows: DataFrame) -> DataFrame:
    """Add `row_number`, gapless from 0 and the same in every run, and `n_rows`.

    Rows that are equal in every column are counted before anything is sorted and written out
    again at the end, so a row repeated without bound never gathers in one task.
    """
    own = rows.columns
    value = F.xxhash64(*own) if own else F.lit(0)
    distinct = (rows.groupBy(*own).agg(F.count("*").alias("__copies")).withColumn("__hash", value)
                .withColumn("__range", F.pmod("__hash", F.lit(RANGES))))
    before = Window.partitionBy("__range").orderBy("__hash", *own).rowsBetween(Window.unboundedPreceding, -1)
    inside = distinct.withColumn("__before", F.coalesce(F.sum("__copies").over(before), F.lit(0)))
    sizes = distinct.groupBy("__range").agg(F.sum("__copies").alias("__size"))  # RANGES rows at most
    starts = sizes.select(
        "__range", F.sum("__size").over(Window.partitionBy(F.lit(0))).alias("n_rows"),
        (F.sum("__size").over(Window.partitionBy(F.lit(0)).orderBy("__range")) - F.col("__size")).alias("__start"))
    return (inside.join(F.broadcast(starts), "__range")
            .withColumn("__copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__copies") - 1)))
            .select(*own, (F.col("__start") + F.col("__before") + F.col("__copy")).alias("row_number"), "n_rows"))


def assign_shards(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add `shard` (0 to n_shards - 1) and `slot` (gapless from 0 in each shard) to every row.

    Shards hold equally many rows, or one more. All columns take part in the numbering, so pass
    keys rather than texts. Nulls and repeated rows are rows like others; no rows give no rows.
    """
    at = numbered(rows).withColumn("__place", place(F.col("row_number"), F.col("n_rows"), seed))
    return at.select(*rows.columns, F.pmod("__place", F.lit(n_shards)).cast("int").alias("shard"),
                     F.floor(F.col("__place") / n_shards).cast("long").alias("slot"))
