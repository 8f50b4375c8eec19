"""Follow redirects to the pages they finally lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import ensure_checkpoint_dir


def final_targets(redirects: DataFrame) -> DataFrame:
    """(title, final) for each title whose redirects end at another title.

    ``redirects`` is distinct (title, redirect_to). A title with several targets points nowhere, and
    a chain that never ends resolves nothing. Each round doubles the number of steps taken, so a
    chain of n redirects takes log2(n) rounds.
    """
    ensure_checkpoint_dir(redirects.sparkSession)
    steps = (redirects.groupBy("title").agg(F.count(F.lit(1)).alias("n"), F.first("redirect_to").alias("final"))
             .where(F.col("n") == 1).select("title", "final", F.lit(True).alias("open")).checkpoint())
    before, still = None, steps.count()
    # Unless a round brings some chain to its end, only circles are left.
    while still and still != before:
        onward = steps.select(F.col("title").alias("final"), F.col("final").alias("further"))
        steps = (steps.drop("open").join(onward, "final", "left")
                 .select("title", F.coalesce("further", "final").alias("final"),
                         F.col("further").isNotNull().alias("open")).checkpoint())
        before, still = still, steps.where("open").count()
    return steps.where("not open").select("title", "final")
