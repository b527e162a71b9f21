"""Named corpus queries: each applies one operator to a whole table below a folder.

The functions take the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.line_dedup import repeated_lines
from cadenza.llm.main_text import extract_main_text
from cadenza.llm.mixing import mix_sources
from cadenza.llm.near_duplicates import duplicate_groups
from cadenza.llm.packing import pack_documents
from cadenza.llm.quality import judge_quality, quality_model
from cadenza.llm.sharding import shard_documents
from cadenza.llm.simhash import fingerprint_groups
from cadenza.llm.tokens import count_tokens, tokenizer_path
from cadenza.llm.toxicity import toxicity_model, toxicity_score
from cadenza.llm.vector_search import top_k_inner_products
from cadenza.llm.whitening import whiten
from cadenza.session import work_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes; equal texts share a shard."""
    return shard_documents(table(spark, folder, "documents"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a 1,024-token window.

    Starts with an empty digest cache, so the work and the result do not depend on earlier runs.
    """
    counts = count_tokens(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"),
                          work_root(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4,096 tokens, each document closed by token 2."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when sources are mixed 5 : 2 : 1, none over three times."""
    mix = mix_sources(table(spark, folder, "documents"), weights=(5, 2, 1), max_epochs=3)
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "copies")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products for every hundredth vector id, against all vectors."""
    return top_k_inner_products(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    docs = table(spark, folder, "documents")
    return judge_quality(docs, quality_model(docs, table(spark, folder, "labels")))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all ids, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model that has not seen the held-out labels."""
    docs = table(spark, folder, "documents")
    model = toxicity_model(docs, table(spark, folder, "labels").where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's article without menus, adverts, notices, comments and markup."""
    pages = table(spark, folder, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its group of exact and near copies."""
    return duplicate_groups(table(spark, folder, "documents")).select("doc_id", "group_id")


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, and the lines that repeat another one in the corpus."""
    docs = table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.size(F.split(text, "\n")).alias("n_lines"))
    removed = repeated_lines(docs).withColumnRenamed("doc_id", "id").withColumnRenamed("text_hash", "hash")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    return (rows.join(removed, same, "left")
            .select("doc_id", "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines")))


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash, and the smallest id that links of at most two bits lead to."""
    return fingerprint_groups(table(spark, folder, "documents"), radius=2, words=3)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every vector; equal vectors enter the fit once."""
    return whiten(table(spark, folder, "embeddings"), components=16, scale=64)
