"""Lines that many documents share, found by range-partitioned line hashes.

Texts are cut into lines, and only hashes travel: they are range-partitioned by hash, document and
position and sorted so within each partition. Equal lines lie side by side there, and the first of
each document is told while passing over them. A very common line fills many partitions. It is
counted where it lies, and known from then on by its hash and partition number together, so its
copies never meet in one task. What comes back per document is a compressed bitmap of the lines to
drop (64 lines a word, only words with a dropped line), from which the text is rebuilt where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.session import ensure_checkpoint_dir

_BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column) -> Column:
    """What lines are compared by: stripped of ASCII white space, with A-Z as a-z."""
    ascii_only = F.octet_length(text) == F.length(text)  # lower() is much faster, but changes other letters too
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.transform(lines_of(folded), lambda line: F.btrim(line, F.lit(_BLANKS)))


def repeated_line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Which lines of which documents are found in at least `min_docs` documents.

    Returns `id`, `text_hash` (together they name a document; a row delivered twice is one
    document) and `dropped`, a map from word number to 64 bits, bit i of word w standing for line
    64 * w + i. Documents without such lines have no row. Keys shorter than `min_chars` code
    points never count. With `keep_first`, the first document that holds a line (the smallest id,
    null before all others) isn't listed for it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keys = F.transform(line_keys(text), lambda key: F.when(F.length(key) >= min_chars, F.xxhash64(key)))
    lines = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(keys).alias("at", "line"))
             .filter("line is not null")
             .checkpoint())  # range partitioning reads its input twice, and texts should be cut up once
    holder = ["line", "id", "text_hash"]
    first = F.row_number().over(Window.partitionBy(*holder).orderBy("at")) == 1
    occurrences = (lines.repartitionByRange(*holder).withColumn("first", first)
                   .withColumn("part", F.spark_partition_id())
                   .checkpoint())  # partition numbers must not change between the count and the join
    found = [F.count("*").alias("n_docs"), F.min("part").alias("low"), F.max("part").alias("high")]
    if keep_first:
        found.append(F.min(F.struct("id", "text_hash")).alias("owner"))
    frequent = (occurrences.filter("first").groupBy("line").agg(*found).filter(F.col("n_docs") >= min_docs)
                .withColumn("part", F.explode(F.sequence("low", "high"))).drop("n_docs", "low", "high"))
    repeated = occurrences.join(frequent, ["line", "part"])
    if keep_first:
        repeated = repeated.filter(F.struct("id", "text_hash") != F.col("owner"))
    return (repeated
            .groupBy("id", "text_hash", F.expr("int(at div 64)").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(at % 64))")).alias("bits"))
            .groupBy("id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10,
                        min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Take lines found in at least `min_docs` documents out of every text.

    Returns the rows and columns of `docs` with the remaining lines as text, and `n_lines` (before)
    and `n_dropped`; columns of those names are replaced. Lines are compared without surrounding
    ASCII white space and with A-Z as a-z. Null and empty texts are one empty line, which stays;
    their text comes back empty. With `keep_first`, every shared line stays in the first document
    that holds it.
    """
    dropped = repeated_line_bitmaps(docs, id_col, text_col, min_docs, min_chars, keep_first).select(
        F.col("id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("dropped").alias("__dropped"))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def stays(_: Column, at: Column) -> Column:
        word = F.coalesce(F.try_element_at("__dropped", F.floor(at / 64).cast("int")), F.lit(0).cast("long"))
        return F.getbit(word, F.pmod(at, F.lit(64))) == 0

    joined = (docs.withColumn("__text_hash", F.xxhash64(text))
              .join(dropped, F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash")), "left")
              .withColumn("__rest", F.when(F.col("__dropped").isNotNull(), F.filter(lines_of(text), stays))))
    whole = F.col("__rest").isNull()
    n_lines = F.size(lines_of(text)).cast("long")
    out = joined.withColumns({
        "n_lines": n_lines,
        "n_dropped": F.when(whole, 0).otherwise(n_lines - F.size("__rest")).cast("long"),
        text_col: F.when(whole, text).otherwise(F.array_join("__rest", "\n"))})
    return out.drop("__id", "__hash", "__dropped", "__text_hash", "__rest")
