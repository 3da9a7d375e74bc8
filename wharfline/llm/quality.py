"""A quality classifier on document statistics: random Fourier features, ridge regression, isotonic calibration.

Random Fourier features turn a Gaussian kernel over the statistics into a
linear model.  Its normal equations are sums over rows, so tasks add up their
own rows and only the sums meet.  Rows that took no part in the regression then
turn its values into probabilities by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wharfline.llm.batches import slices, text_bytes
from wharfline.llm.shingles import mix, word_hashes
from wharfline.operators.ordinal import checkpoint_dir

#: Labelled rows that a model is fitted on at most, drawn by their id's hash.
FIT_ROWS = 400_000
#: Tasks that sum normal equations; each sends one matrix of features by features.
FIT_TASKS = 16
FEATURES, WIDTH, RIDGE = 256, 3.0, 1e-3

#: Kinds of bytes: lower case, capitals, digits, white space, line feeds, sentence marks, other marks, beyond ASCII.
_KIND = np.full(256, 7, np.uint8)
_KIND[:128] = 6
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b"\n", b".,;:?'-")):
    _KIND[list(_bytes)] = _kind


def statistics(column: pa.Array) -> np.ndarray:
    """A row of statistics for each text: shares of the kinds of bytes, length, word length, distinct and repeated words."""
    body, starts = text_bytes(column)
    rows = len(column)
    size = np.diff(starts)
    of = np.repeat(np.arange(rows, dtype=np.int64) * 8, size)
    kinds = np.bincount(of + _KIND[body], minlength=8 * rows).reshape(rows, 8) / np.maximum(size, 1)[:, None]
    words, first = word_hashes(column)
    count = np.diff(first)
    doc = np.repeat(np.arange(rows), count)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])
    _, at = np.unique(mix(words + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    full = np.maximum(count, 1)
    return np.column_stack([
        kinds, np.log1p(size), np.minimum(size / full, 50) / 10,
        np.bincount(doc[at], minlength=rows) / full, np.bincount(doc, again, rows) / full,
    ])


def _isotonic(x: np.ndarray, good: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Non-decreasing shares of good rows for groups in the order of ``x``."""
    blocks: list[list[float]] = []
    for g, n in zip(good[np.argsort(x)], count[np.argsort(x)], strict=True):
        blocks.append([g, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g, n, k = blocks.pop()
            blocks[-1] = [blocks[-1][0] + g, blocks[-1][1] + n, blocks[-1][2] + k]
    return np.concatenate([np.full(int(k), g / n) for g, n, k in blocks])


@dataclass
class QualityModel:
    """Scores texts: the share of good ones among those with such statistics."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    def features(self, values: np.ndarray) -> np.ndarray:
        z = np.cos((values - self.mean) / self.scale @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([z, np.ones(len(z))])

    def score(self, column: pa.Array) -> np.ndarray:
        return np.clip(np.interp(self.features(statistics(column)) @ self.weights, self.steps, self.shares), 0, 1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        values = statistics(part.column("text"))
        flat = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))
        yield pa.RecordBatch.from_arrays([part.column("id"), flat], ["id", "values"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("values").flatten().to_numpy().reshape(batch.num_rows, -1)


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "label") -> QualityModel:
    """A model learnt from the documents that ``labels`` (id_column, label_column: 0 or 1) name.

    Rows without an id or a label are left out.  With no labelled document at
    all, every text scores 0.5.
    """
    checkpoint_dir(docs.sparkSession)
    known = labels.select(F.col(id_column).cast("string").alias("id"), F.col(label_column).cast("double").alias("label")).dropna()
    texts = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).cast("string").alias("text"))
    described = texts.mapInArrow(_describe, "id string, values array<double>")
    rows = described.join(known, "id").withColumn("draw", F.expr("pmod(xxhash64(id, 'fit'), 1000000)")).checkpoint()
    share = min(1.0, FIT_ROWS / max(1, rows.count()))
    rows = rows.where(F.col("draw") < share * 1_000_000).withColumn("calibrates", F.col("draw") % 4 == 0)
    width = statistics(pa.array([""])).shape[1]
    stats = rows.agg(*[f(F.col("values")[k]) for f in (F.avg, F.stddev_pop) for k in range(width)]).first()
    mean, scale = np.array([x or 0.0 for x in stats], np.float64).reshape(2, width)
    random = np.random.default_rng(6)
    model = QualityModel(
        mean, np.where(scale > 1e-9, scale, 1.0), random.normal(0, 1 / WIDTH, (width, FEATURES)), random.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]),
    )

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                x = model.features(_matrix(batch))
                total += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    parts = rows.where("not calibrates").repartition(FIT_TASKS).mapInArrow(sums, "total binary").collect()
    total = sum((np.frombuffer(r.total).reshape(FEATURES + 1, FEATURES + 2) for r in parts), np.zeros((FEATURES + 1, FEATURES + 2)))
    if not total.any():
        return model
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * total[-1, -2] / FEATURES * np.eye(FEATURES + 1), total[:, -1])

    def outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                step = np.clip(np.round(model.features(_matrix(batch)) @ model.weights * 500), -500, 1000) / 500
                yield pa.RecordBatch.from_arrays([pa.array(step), batch.column("label")], ["step", "label"])

    # At most 1501 steps, however many rows.
    seen = rows.where("calibrates").mapInArrow(outcomes, "step double, label double").groupBy("step").agg(F.sum("label"), F.count(F.lit(1))).collect()
    if seen:
        steps, good, count = np.array(sorted(map(tuple, seen))).T
        model.steps, model.shares = steps, _isotonic(steps, good, count)
    return model


def with_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with each whole text's score from 0 to 1; null and empty texts are scored too. A column of that name is replaced."""
    kept = docs.drop(score_column)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(part.column(text_column)))], [*part.schema.names, score_column])

    return kept.mapInArrow(task, StructType([*kept.schema.fields, StructField(score_column, DoubleType())]))
