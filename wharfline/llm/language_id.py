"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

Subwords are runs of three and four bytes of the lower-cased text in which
everything but letters is a blank, so they include word edges.  A text's
vector is the mean embedding of all its subwords.  Embeddings and softmax are
trained together by stochastic gradient descent.  Texts kept out of training
calibrate the confidence and the limit below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from wharfline.llm.batches import slices, text_bytes
from wharfline.operators.ordinal import checkpoint_dir

#: Texts that a model is fitted on at most, drawn by their id's hash.
FIT_ROWS = 5000
BUCKETS, DIMENSIONS = 4096, 16
EPOCHS, BATCH, RATE = 30, 64, 0.5
#: Share of rightly identified texts that may be rejected.
LOST = 0.001
UNDETERMINED = "und"

_FOLD = np.full(256, 32, np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


def subwords(column: pa.Array) -> np.ndarray:
    """Shares of the hashed subwords in each text."""
    body, starts = text_bytes(column)
    folded = _FOLD[np.append(body, [32, 32, 32])].astype(np.uint32)
    n = len(body)
    three = folded[:n] * np.uint32(65_599) + folded[1 : n + 1] * np.uint32(2_654_435_761) + folded[2 : n + 2] * np.uint32(40_503_001)
    four = three * np.uint32(16_777_619) + folded[3 : n + 3] * np.uint32(374_761_393)
    hashes = [(h ^ (h >> np.uint32(15))) * np.uint32(2_246_822_519) >> np.uint32(20) for h in (three, four)]
    out = np.zeros((len(column), BUCKETS), np.float32)
    for row, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
        for length, h in zip((3, 4), hashes, strict=True):
            out[row] += np.bincount(h[a : max(a, b - length + 1)], minlength=BUCKETS)
    return out / np.maximum(out.sum(1, keepdims=True), 1)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class LanguageModel:
    """languages: those learnt, in the order of the softmax's outputs."""

    languages: list[str]
    embeddings: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least: float = 0.0

    def chances(self, shares: np.ndarray) -> np.ndarray:
        z = (shares @ self.embeddings @ self.softmax + self.bias) * self.sharpness
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def identify(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and confidence of each text; UNDETERMINED with confidence 0 if it has no letter."""
        names, scores = [], []
        for at in range(0, len(column), 512):
            part = column.slice(at, 512)
            lettered = np.array([has_letter(t) for t in part.to_pylist()])
            if not self.languages:
                lettered[:] = False
                chances = np.ones((len(part), 1))
            else:
                chances = self.chances(subwords(part))
            names += [self.languages[k] if ok else UNDETERMINED for k, ok in zip(chances.argmax(1), lettered, strict=True)]
            scores.append(np.where(lettered, chances.max(1), 0.0))
        return names, np.concatenate(scores) if scores else np.zeros(0)


def train(shares: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit on five sixths of the rows, calibrate on the rest."""
    names = sorted(set(languages))
    y = np.searchsorted(names, languages)
    random = np.random.default_rng(7)
    model = LanguageModel(
        names, random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32) * 10, random.normal(0, 0.3, (DIMENSIONS, len(names))).astype(np.float32), np.zeros(len(names), np.float32)
    )
    apart = np.arange(len(y)) % 6 == 5
    for epoch in range(EPOCHS):
        rate = np.float32(RATE * (1 - epoch / EPOCHS))
        order = random.permutation(np.flatnonzero(~apart))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            batch = shares[rows].astype(np.float32)
            hidden = batch @ model.embeddings
            error = model.chances(batch)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            into = error @ model.softmax.T
            model.softmax -= rate * hidden.T @ error
            model.bias -= rate * error.sum(0)
            model.embeddings -= rate * 100 * (batch.T @ into)
    if apart.any():
        kept = shares[apart].astype(np.float32)

        def loss(sharpness: float) -> float:
            model.sharpness = sharpness
            return -np.log(model.chances(kept)[np.arange(apart.sum()), y[apart]] + 1e-12).mean()

        model.sharpness = min((0.25, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0), key=loss)
        chances = model.chances(kept)
        right = chances.max(1)[chances.argmax(1) == y[apart]]
        model.least = float(np.quantile(right, LOST)) * 0.75 if len(right) else 0.0
    return model


def fit_language(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """A model learnt from the texts and languages of ``docs``; rows without a language or a letter are left out."""
    checkpoint_dir(docs.sparkSession)
    known = docs.where(F.col(lang_column).isNotNull() & F.col(text_column).rlike(r"\p{L}"))
    draw = F.expr(f"pmod(xxhash64(`{id_column}`, 'fit'), 1000000)")
    share = min(1.0, FIT_ROWS / max(1, docs.where(F.col(lang_column).isNotNull()).count()))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for at in range(0, part.num_rows, 512):
                piece = part.slice(at, 512)
                yield pa.RecordBatch.from_arrays([piece.column("draw"), piece.column("lang"), pa.array([x.tobytes() for x in subwords(piece.column("text")).astype(np.float16)], pa.binary())], ["draw", "lang", "shares"])

    drawn = known.where(draw < share * 1_000_000).select(draw.alias("draw"), F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
    rows = drawn.mapInArrow(task, "draw long, lang string, shares binary").toArrow().sort_by([("draw", "ascending"), ("lang", "ascending"), ("shares", "ascending")])
    if not rows.num_rows:
        return LanguageModel([], *[np.zeros((0, 0))] * 3)
    shares = np.frombuffer(rows["shares"].combine_chunks().buffers()[2], np.float16, rows.num_rows * BUCKETS)
    return train(shares.reshape(-1, BUCKETS), rows["lang"].to_pylist())


def with_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its ``score`` from 0 to 1, and ``rejected``; columns of these names are replaced.

    A null text or one without a letter is undetermined, scores 0 and is rejected.
    """
    kept = docs.drop("lang_pred", "score", "rejected")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            names, scores = model.identify(part.column(text_column))
            rejected = (scores < model.least) | (np.array(names) == UNDETERMINED)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names), pa.array(scores, pa.float64()), pa.array(rejected)], [*part.schema.names, "lang_pred", "score", "rejected"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())]
    return kept.mapInArrow(task, StructType([*kept.schema.fields, *added]))
