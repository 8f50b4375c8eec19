"""Keeping the disk use of jobs with many steps low."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_removed_early(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove a query's shuffle files once it has ended, not when the JVM next collects garbage.

    For steps that end in a checkpoint, which nothing computes again.
    """
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEAN_UP, before)
