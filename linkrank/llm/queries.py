"""The operators of this package, applied to whole tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.inner_products import top_inner_products
from linkrank.llm.line_repeats import drop_repeated_lines
from linkrank.llm.mixing import mix_sources
from linkrank.llm.near_copies import near_copy_groups
from linkrank.llm.phrases import top_phrases
from linkrank.llm.pieces import decode_ids, encode_texts, piece_model
from linkrank.llm.quality import quality_scores
from linkrank.llm.ranked_search import rank_documents
from linkrank.llm.repeated_spans import remove_repeated_spans
from linkrank.llm.sharding import assign_shards
from linkrank.llm.url_rules import judge_urls, rule_table
from linkrank.llm.vector_copies import near_vectors


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85% of their three-word shingles, grouped; one of each group is kept."""
    return near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=85)


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    kept = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the allow and block rules."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, URL_RULES)).drop("url")


def vector_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.95 or more, grouped; one of each group is kept."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others, in steps of 1/64."""
    scaled = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = (spark.read.parquet(f"{folder}/embeddings.parquet").filter(finite)
               .select(F.col("vec_id").alias("id"), scaled.alias("values")))
    queries = vectors.filter("id % 20 = 0").withColumnRenamed("id", "query_id")
    return top_inner_products(vectors, queries, 20).withColumnRenamed("id", "vec_id")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learnt from two thirds of the labelled ones."""
    third = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3))
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(third != 1).select("doc_id", F.col("quality").alias("label"))
    scores = quality_scores(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), labels)
    return scores.select("doc_id", (third == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding them gives the text back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = piece_model()
    decoded = decode_ids(encode_texts(docs, model), model, text_col="decoded")
    return decoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
                          F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated or left out so that large sources weigh less, in random order."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes that a repeated string of 400 bytes covers."""
    kept = remove_repeated_spans(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", F.col("n_removed").cast("long").alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match every benchmark item best."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return rank_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return top_phrases(spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text"))
