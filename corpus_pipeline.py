"""From raw documents to token ids: five stages, each written and read again before the next.

Low-quality documents go, then lines that many documents share, then all but one of each group of
near copies; what is left is mixed to flatter source weights and encoded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.line_repeats import drop_repeated_lines
from linkrank.llm.mixing import mix_sources
from linkrank.llm.near_copies import near_copy_groups
from linkrank.llm.pieces import encode_texts, piece_model
from linkrank.llm.quality import quality_scores
from linkrank.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learnt from all labels, does not reject.

    Documents with a null id have no score of their own and stay.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    rejected = quality_scores(docs.select("doc_id", "text"), labels).filter("score < 0.5").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more share, but for the first document with each.

    So the first of a group of copies stays whole, and no shared passage is lost or kept twice.
    Documents that are left with nothing but blank lines go, as others hold all they said. Texts
    that were null or blank before stay; null ones become empty.
    """
    kept = drop_repeated_lines(docs.drop("n_lines", "n_dropped"), keep_first=True)
    changed = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return (kept.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles; null ids stay.

    Of rows that repeat an id, the smallest one stays.
    """
    groups = near_copy_groups(docs).select("doc_id", "kept").checkpoint()
    copies = groups.filter("not kept").select("doc_id")
    repeated = groups.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti")
    once = (kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
            .agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out by their source's weight, in random order."""
    return mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their SentencePiece ids."""
    return encode_texts(docs, piece_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("shared lines", drop_shared_lines),
    ("near copies", keep_one_of_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
