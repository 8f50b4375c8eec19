"""Read the text files a ranking run leaves behind: adjacency, rank and count files.

Each format is a line grammar expressed with built-in column functions, so the
same parser serves a table of stored lines and ``spark.read.text`` over files,
and blank, valid and unreadable lines separate in one pass.

* Adjacency line: fields split at each run of four spaces, each field trimmed of
  U+0000..U+0020, empty fields dropped; valid when a title and a numeric rank
  remain; the rest are links. The first file's rank is the seed ``1.0``.
* Rank line: title, tab, rank; further tab-separated pieces are ignored.
* Count line: ``N=``, tab, a non-negative integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.files import path_exists
from linkrank.functions.text import (ADJACENCY_SEPARATOR, COUNT_PATTERN, RANK_SEPARATOR, REST,
                                     is_blank, is_number, trim_blank)


def _adjacency_fields(line: Column) -> Column:
    pieces = F.transform(F.split(line, ADJACENCY_SEPARATOR), lambda piece: trim_blank(piece))
    return F.filter(pieces, lambda piece: piece != F.lit(""))


def parse_adjacency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``blank``, ``valid``, ``title``, ``rank`` and ``links`` to every line."""
    fields = F.col("_fields")
    valid = (F.size(fields) >= 2) & is_number(F.try_element_at(fields, F.lit(2)))
    return (lines.withColumn("_fields", _adjacency_fields(F.col(line_col)))
            .withColumn("blank", is_blank(line_col))
            .withColumn("valid", ~F.col("blank") & F.coalesce(valid, F.lit(False)))
            .withColumn("title", F.when(F.col("valid"), F.try_element_at(fields, F.lit(1))))
            .withColumn("rank", F.when(F.col("valid"),
                                       F.try_element_at(fields, F.lit(2)).cast("double")))
            .withColumn("links", F.when(F.col("valid"),
                                        F.slice(fields, 3, F.greatest(F.size(fields) - 2, F.lit(0)))))
            .drop("_fields"))


def adjacency_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid adjacency lines as (other columns..., title, rank, links)."""
    keep = [c for c in lines.columns if c != line_col]
    return (parse_adjacency(lines, line_col).where(F.col("valid"))
            .select(*keep, "title", "rank", "links"))


def adjacency_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that are neither blank nor valid, unchanged."""
    return (parse_adjacency(lines, line_col)
            .where(~F.col("blank") & ~F.col("valid")).select(*lines.columns))


def parse_ranks(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``blank``, ``valid``, ``title`` and ``rank`` to every rank line."""
    parts = F.split(F.col(line_col), RANK_SEPARATOR)
    title = trim_blank(F.try_element_at(parts, F.lit(1)))
    rank_text = trim_blank(F.try_element_at(parts, F.lit(2)))
    valid = (title != F.lit("")) & is_number(rank_text)
    return (lines.withColumn("_title", title).withColumn("_rank", rank_text)
            .withColumn("blank", is_blank(line_col))
            .withColumn("valid", ~F.col("blank") & F.coalesce(valid, F.lit(False)))
            .withColumn("title", F.when(F.col("valid"), F.col("_title")))
            .withColumn("rank", F.when(F.col("valid"), F.col("_rank").cast("double")))
            .drop("_title", "_rank"))


def rank_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid rank lines as (other columns..., title, rank)."""
    keep = [c for c in lines.columns if c != line_col]
    return parse_ranks(lines, line_col).where(F.col("valid")).select(*keep, "title", "rank")


def rank_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Rank lines that are neither blank nor valid, unchanged."""
    return (parse_ranks(lines, line_col)
            .where(~F.col("blank") & ~F.col("valid")).select(*lines.columns))


def count_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid count lines as (other columns..., n)."""
    trimmed = trim_blank(line_col)
    value = F.substr(trimmed, F.lit(4)).try_cast("bigint")
    keep = [c for c in lines.columns if c != line_col]
    return (lines.withColumn("n", F.when(trimmed.rlike(COUNT_PATTERN), value))
            .where(F.col("n").isNotNull()).select(*keep, "n"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files (plain or compressed) as one ``line`` column, read in parallel splits."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def _with_rest(rows: DataFrame, path: str) -> DataFrame:
    """Rows read from text files, and those beside them that fit no line."""
    rest = f"{path.rstrip('/')}/{REST}"
    if not path_exists(rows.sparkSession, rest):
        return rows
    return rows.unionByName(rows.sparkSession.read.parquet(rest).select(rows.columns))


def read_adjacency_files(spark: SparkSession, path: str) -> DataFrame:
    """(title, rank, links) of every valid line in the adjacency files under ``path``."""
    return _with_rest(adjacency_rows(read_lines(spark, path)), path)


def read_ranked_adjacencies(spark: SparkSession, path: str) -> DataFrame:
    """(iteration, title, rank, links) of the adjacency files of all iterations under ``path``."""
    lines = spark.read.schema("line string, iteration int").text(path)
    return _with_rest(adjacency_rows(lines).select("iteration", "title", "rank", "links"), path)


def read_rank_files(spark: SparkSession, path: str) -> DataFrame:
    """(title, rank) of every valid line in the rank files under ``path``."""
    return _with_rest(rank_rows(read_lines(spark, path)), path)


def read_count_file(spark: SparkSession, path: str) -> DataFrame:
    """(n) of every valid line in the count file(s) under ``path``."""
    return count_rows(read_lines(spark, path))
