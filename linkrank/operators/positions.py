"""Global 1-based positions in a sort order, without pulling rows into one task.

A window ``row_number()`` over a whole report would send every row of a group to
a single task. Instead the rows are range-partitioned on the sort key, each
partition numbers its own rows, and a small table of per-partition counts
(one row per partition and group) turns local numbers into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import ensure_checkpoint_dir


def round_significant(col: Column, digits: int = 12) -> Column:
    """A double rounded to ``digits`` significant digits (half up), as a double."""
    return F.format_string(f"%.{digits - 1}e", col).cast("double")


def with_positions(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                   name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within its group.

    ``order`` must be a total order (end it with a unique column) for positions
    to be deterministic.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_order = [F.col(c).asc() for c in group_cols]
    ensure_checkpoint_dir(spark)
    # Range boundaries are sampled anew whenever the rows are computed again; both branches
    # below must see the same ones, so each row's partition is written down once.
    ranged = (df.repartitionByRange(parts, *group_order, *order)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *group_cols).orderBy(*order)))
    counts = ranged.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *group_cols,
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, ["_part", *group_cols], "inner")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))
