"""The operations over whole tables of a folder, with production settings. Each job takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.llm.importance import draw_like
from wharfline.llm.language_id import fit_language, with_language
from wharfline.llm.mixing import mix
from wharfline.llm.ngram_join import ngram_groups
from wharfline.llm.packing import pack_documents
from wharfline.llm.personal_data import KINDS, corpus_tagger, personal_data
from wharfline.llm.quality import fit_quality, with_quality
from wharfline.llm.sharding import shard_documents
from wharfline.llm.token_counts import section_tokens
from wharfline.llm.tokenizer import Tokenizer
from wharfline.llm.vector_dedup import vector_groups
from wharfline.llm.vector_search import nearest_vectors


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer() -> Tokenizer:
    """The byte-level BPE with 50,000 merges from the folder that TOKENIZER_DIR names."""
    return Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _fold(folds: int) -> Column:
    """Which of several folds a document falls into, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more; the one with the least id is kept."""
    return vector_groups(_read(spark, folder, "embeddings")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document when sources weigh 5, 2, 1 in turn and repeat at most three times."""
    return mix(_read(spark, folder, "documents")).selectExpr("row.doc_id", "size", "source_size", "target", "taken")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a Jaccard index of 0.85 or more."""
    return ngram_groups(_read(spark, folder, "documents"), 4, 85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 1024 tokens."""
    return pack_documents(_read(spark, folder, "documents"), tokenizer(), digest=True)


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return shard_documents(_read(spark, folder, "documents"), 24).selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' as law", "shard", "slot", "cast(null as int) as grown_shard"
    )


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(_read(spark, folder, "documents"), tokenizer())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four folds in five."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    model = fit_quality(docs, labels.where(_fold(5) != 0), label_column="quality")
    return with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two folds in three."""
    docs = _read(spark, folder, "documents")
    model = fit_language(docs.where(_fold(3) != 1))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    table = _read(spark, folder, "embeddings")
    return nearest_vectors(table, table.where("vec_id % 50 = 0")).select("query_id", "rank", "vec_id", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much of each kind is in its usual notation, and where all of it stands."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = personal_data(docs, corpus_tagger(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, s -> s.usual and s.kind = '{kind}')) as long) as n_{kind}") for kind in KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["usual"])), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def benchmark_like_draw(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents with at least 20 words whose words are most like the benchmark's, drawn with noise."""
    return draw_like(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
