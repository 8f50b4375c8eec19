"""Named input tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAGE_RECORDS = "page_records"
PAGE_EDITS = "page_edits"
LINK_EDGES = "link_edges"
DUMP_CHUNKS = "dump_chunks"
HISTORY_CHUNKS = "history_chunks"
ADJACENCY_LINES = "adjacency_lines"
RANK_LINES = "rank_lines"
COUNT_LINES = "count_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named parquet table; Catalyst prunes its columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))
