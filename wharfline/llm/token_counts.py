"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections one by one gives other tokens at their edges and does the
work twice.  Here each document is encoded once; the byte span of every token
is joined to the spans of the sections, which are sorted as well, so one pass
of binary searches attributes all tokens.

The rule for a token that crosses a boundary: it counts for the section that
holds most of its bytes, and for the earliest of them in a tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.llm.batches import slices
from wharfline.llm.tokenizer import Tokenizer


def line_starts(text: bytes) -> np.ndarray:
    """Where the lines of a text begin; a line keeps its line feed. An empty text has one line."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate([[0], breaks[breaks < len(text)]])


def attribute(token_lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Tokens of each section. Tokens and sections follow one another without gaps, both from byte 0."""
    ends = np.cumsum(token_lengths)
    begins = ends - token_lengths
    first = np.searchsorted(starts, begins, "right") - 1
    last = np.searchsorted(starts, ends, "left") - 1
    counts = np.bincount(first[first >= last], minlength=len(starts))
    for token in np.flatnonzero(first < last):
        inside = np.arange(first[token], last[token] + 1)
        upto = np.minimum(np.append(starts[1:], ends[-1])[inside], ends[token])
        counts[inside[np.argmax(upto - np.maximum(starts[inside], begins[token]))]] += 1
    return counts


def _task(tokenizer: Tokenizer):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = tokenizer.lengths
        for part in slices(batches):
            ids, sections, starts, sizes, tokens, totals = [], [], [], [], [], []
            for doc, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist(), strict=True):
                body = (text or "").encode()
                encoded = tokenizer.encode(text)
                begin = line_starts(body)
                ids += [doc] * len(begin)
                sections.append(np.arange(len(begin)))
                starts.append(begin)
                sizes.append(np.diff(np.append(begin, len(body))))
                tokens.append(attribute(lengths[encoded], begin))
                totals.append(np.full(len(begin), len(encoded)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(np.concatenate(x).astype(np.int64)) for x in (sections, starts, sizes, tokens, totals))],
                ["id", "section", "start_byte", "n_bytes", "n_tokens", "doc_tokens"],
            )

    return task


def section_tokens(docs: DataFrame, tokenizer: Tokenizer, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each line of each document: its number from 0, byte span and tokens, and the document's tokens.

    A document's sections add up to its own tokens.  A null or empty text has
    one empty section.  Ids may be null or repeat; other columns are not read.
    """
    return (
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
        .mapInArrow(_task(tokenizer), "id long, section long, start_byte long, n_bytes long, n_tokens long, doc_tokens long")
        .withColumnRenamed("id", id_column)
    )
