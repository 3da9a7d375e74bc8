"""From raw documents to training sequences: filter by quality and language, remove near duplicates, mix sources, pack.

Each stage takes (spark, docs, folder) and gets what the stage before it kept,
read from Parquet.  All but the last return the columns of ``docs``.  Empty
tables pass through; what a stage does with null ids and texts, repeated rows
and very long texts is said at its function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.llm.jobs import tokenizer
from wharfline.llm.language_id import fit_language, with_language
from wharfline.llm.mixing import mixed_documents
from wharfline.llm.ngram_join import ngram_groups
from wharfline.llm.packing import pack_documents
from wharfline.llm.quality import fit_quality, with_quality
from wharfline.operators.ordinal import scratch_path

LEAST_QUALITY = 0.3


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which at least three in ten like them are labelled good. Null and empty texts are scored as such."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_quality(docs, labels, label_column="quality")
    return with_quality(docs, model, score_column="quality_score").where(F.col("quality_score") >= LEAST_QUALITY).select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the model knows. A missing language is filled in; texts without letters go."""
    clash = {"lang_pred", "score", "rejected"} & set(docs.columns)
    found = with_language(docs.withColumnsRenamed({c: f"own {c}" for c in clash}), fit_language(docs)).where("not rejected")
    found = found.withColumn("lang", F.coalesce("lang", "lang_pred"))
    return found.select(*[F.col(f"`own {c}`").alias(c) if c in clash else F.col(f"`{c}`") for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of each group of near duplicates.

    Five-word shingles, a Jaccard index of 0.8 or more.  Rows that share an id
    stay or go together; rows without an id stay.
    """
    groups = ngram_groups(docs, 5, 80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As many words as before, shared by the sources' weights: documents repeat or are left out, and one a source is cut."""
    mixed = mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else mixed


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All tokens in sequences of 1024."""
    return pack_documents(docs, tokenizer())


STAGES = [
    ("quality classifier", good_quality),
    ("language identification", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("mixing sources to target weights", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents. Each stage's table is written to the shared scratch folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
