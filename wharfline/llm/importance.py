"""Drawing documents whose words are distributed like those of a target corpus.

A document's features are its word n-grams, hashed into a fixed number of
buckets.  How much more common a bucket is in the target than in the corpus is
its gain; a document's weight is the mean gain of its features.  Weights plus
noise from the document's id alone give scores whose highest are the draw, so
documents come with a chance that grows with their weight, and reruns agree.

Words come from a table of 256 bytes: it lower-cases A-Z and turns every other
ASCII character but digits and letters into a blank, which leaves UTF-8
sequences whole, and splitting at blanks gives the words.  The checksum of an
n-gram goes on from that of its first n-1 words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfline.llm.batches import slices
from wharfline.operators.ordinal import checkpoint_dir, with_ordinal

_FOLDED = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLDED).split()


def feature_hashes(words: list[bytes], longest: int) -> Iterator[list[int]]:
    """Checksums of all runs of 1 to ``longest`` words joined by one blank, one list for each length."""
    hashes = list(map(crc32, words))
    yield hashes
    follow = [b" " + word for word in words] if longest > 1 else []
    for n in range(1, longest):
        hashes = list(map(crc32, follow[n:], hashes))
        yield hashes


def count_features(texts: Iterable[str | None], longest: int, buckets: int) -> Counter[int]:
    """Features of all texts in each bucket, repeats counted."""
    features: Counter[int] = Counter()
    for text in texts:
        for hashes in feature_hashes(words_of(text), longest):
            features.update(hashes)
    folded: Counter[int] = Counter()
    for feature, n in features.items():
        folded[feature % buckets] += n
    return folded


def bucket_counts(table: DataFrame, longest: int, buckets: int, text_column: str = "text") -> np.ndarray:
    """Features of the whole table in each bucket. Only one number a bucket reaches the driver."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for part in slices(batches):
            total.update(count_features(part.column("text").to_pylist(), longest, buckets))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())], ["bucket", "n"])

    counted = table.select(F.col(text_column).cast("string").alias("text")).mapInArrow(task, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more common each bucket is in the target, one added to every count."""
    buckets, own, wanted = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = ((int(t) + 1) * (own + buckets) / ((int(s) + 1) * (wanted + buckets)) for s, t in zip(corpus, target, strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, longest: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id_column, n_words, n_features, weight) of every document; the weight is 0 without features."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for text in part.column("text").to_pylist():
                words = words_of(text)
                hashes = np.concatenate([np.array(h, np.int64) for h in feature_hashes(words, longest)])
                rows.append((len(words), len(hashes), int(gains[hashes % len(gains)].sum()) // max(1, len(hashes))))
            values = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, values)], ["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(task, f"id {kind}, n_words long, n_features long, weight long").withColumnRenamed("id", id_column)


def noise(id_column: str, seed: int) -> Column:
    """Gumbel noise in thousandths from the document's id and ``seed`` alone; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def draw_like(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024,
    id_column: str = "doc_id", text_column: str = "text", target_column: str = "text",
) -> DataFrame:
    """(id_column, n_features, weight, score, rank) of every document; ``rank`` counts the drawn ones from 1.

    Drawn are the highest scores, ``percent`` of the documents with at least
    ``least_words`` words.  Null and empty texts have no features, weigh 0 and
    are never drawn.  Every row is a document: rows that share an id share the
    noise, and ties go to the smaller id, a null one first.  Without a target
    all documents are weighed against evenly filled buckets.  Other columns
    are not read.
    """
    checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest, buckets, text_column), bucket_counts(target, longest, buckets, target_column))
    scored = document_weights(docs, gains, longest, id_column, text_column).withColumn("score", F.col("weight") + noise(id_column, seed)).checkpoint()
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = with_ordinal(scored.where(long_enough), [F.desc("score"), F.col(id_column), F.desc("n_features")], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    others = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", rank).unionByName(others).select(id_column, "n_features", "weight", "score", "rank")


def drawn_documents(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", **settings) -> DataFrame:
    """The drawn rows of ``docs``. Rows that share an id come together, and rows without one are left out."""
    drawn = draw_like(docs, target, id_column=id_column, **settings).where("rank is not null").select(id_column)
    return docs.join(drawn, id_column, "left_semi").select(*docs.columns)
