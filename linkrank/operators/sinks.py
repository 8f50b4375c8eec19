"""Write the run's text files: adjacency, count, rank and report files.

Lines are composed with ``concat``/``array_join`` (no CSV writer, which would
quote titles holding '"'), and written as directories of part files. A sorted
file is a global sort: Spark range-partitions on the title and the part files,
taken in name order, are in title byte order. A write never removes existing
output.

A line can't hold every title: an empty one, or one with a line feed, a tab or
blanks, would be lost or altered on reading it back. Such rows, if there are any,
go to a parquet table in the same folder instead, which readers of text files skip
(its name starts with an underscore) and ``sources.stored`` reads too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import ADJACENCY_SEPARATOR, COUNT_PREFIX, RANK_SEPARATOR, REST, double_text


def seed_adjacency_line(title: Column, links: Column) -> Column:
    """First adjacency layout: title, 4 spaces, 1.0, 4 spaces, tab, each link + 4 spaces."""
    tail = F.array_join(F.transform(links, lambda link: F.concat(link, F.lit(ADJACENCY_SEPARATOR))), "")
    return F.concat(title, F.lit(f"{ADJACENCY_SEPARATOR}1.0{ADJACENCY_SEPARATOR}\t"), tail)


def ranked_adjacency_line(title: Column, rank: Column, links: Column) -> Column:
    """Later adjacency layout: title, rank and links separated by four spaces."""
    return F.concat(title, F.lit(ADJACENCY_SEPARATOR), double_text(rank),
                    F.lit(ADJACENCY_SEPARATOR), F.array_join(links, ADJACENCY_SEPARATOR))


def rank_line(title: Column, rank: Column) -> Column:
    """Rank and report layout: title, tab, rank."""
    return F.concat(title, F.lit(RANK_SEPARATOR), double_text(rank))


def count_line(n: Column) -> Column:
    """Count layout: 'N=', tab, n."""
    return F.concat(F.lit(COUNT_PREFIX), n.cast("string"))


def fits_a_line(title: Column, links: Column | None = None) -> Column:
    """Whether a line gives the title and links back as they are."""
    text = title if links is None else F.concat(title, F.array_join(links, ""))
    return (title != "") & ~text.rlike(r"[\x00-\x20]")


def write_rest(rows: DataFrame, path: str) -> None:
    """Keep rows that fit no line beside the text files in ``path``."""
    if not rows.isEmpty():
        rows.write.parquet(f"{path.rstrip('/')}/{REST}")


def write_lines(df: DataFrame, line: Column, path: str, sort_by: str | None = None,
                single_file: bool = False) -> None:
    """Write one text line per row to ``path``; fails if ``path`` exists."""
    out = df
    if sort_by:
        out = out.orderBy(F.col(sort_by).asc())
    out = out.select(line.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.text(path)


def write_seed_adjacency(adjacency: DataFrame, path: str) -> None:
    """The first adjacency file, one line per source in title byte order."""
    write_lines(adjacency, seed_adjacency_line(F.col("title"), F.col("links")), path, sort_by="title")


def write_ranked_adjacency(ranked: DataFrame, path: str) -> None:
    """An adjacency file after an iteration, one line per source in title byte order."""
    fits = fits_a_line(F.col("title"), F.col("links"))
    write_lines(ranked.where(fits), ranked_adjacency_line(F.col("title"), F.col("rank"), F.col("links")),
                path, sort_by="title")
    write_rest(ranked.where(~fits).select("title", "rank", "links"), path)


def write_ranked_adjacencies(adjacency: DataFrame, ranks: DataFrame, path: str) -> None:
    """An adjacency file for every iteration in ``ranks`` (iteration, title, rank), in ``path/iteration=k``.

    The links are sorted by title once; each row then becomes a line per iteration where it lies.
    """
    per_title = ranks.groupBy("title").agg(F.collect_list(F.struct("iteration", "rank")).alias("ranks"))
    fits = fits_a_line(F.col("title"), F.col("links"))
    (adjacency.where(fits).join(per_title, "title").repartitionByRange("title")
     .select("title", "links", F.inline("ranks")).sortWithinPartitions("iteration", "title")
     .select("iteration", ranked_adjacency_line(F.col("title"), F.col("rank"), F.col("links")).alias("value"))
     .write.partitionBy("iteration").text(path))
    write_rest(adjacency.where(~fits).join(ranks, "title").select("iteration", "title", "rank", "links"), path)


def write_ranks(ranks: DataFrame, path: str) -> None:
    """A rank file: title tab rank per row."""
    fits = fits_a_line(F.col("title"))
    write_lines(ranks.where(fits), rank_line(F.col("title"), F.col("rank")), path)
    write_rest(ranks.where(~fits).select("title", "rank"), path)


def write_count(counts: DataFrame, path: str) -> None:
    """A count file: one 'N=' tab n line per row (one row for one graph)."""
    write_lines(counts, count_line(F.col("n")), path, single_file=True)
