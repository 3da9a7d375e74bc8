"""Stretches of text that repeat with a period, and texts with each of them collapsed to its first period.

A run is a stretch of words in which words one period apart are equal and that
no neighbouring word extends.  At a run's end lie two equal neighbouring
stretches of one period's length, a square, after which the words differ.  In
the suffix array these two suffixes share exactly that length, so they lie on
both sides of one entry of the LCP array within its interval.  For every entry
the suffixes of the smaller side are looked up one period ahead and behind;
each suffix is on the smaller side a logarithmic number of times.  Squares are
then rotated to the left as far as the words allow, which gives the runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.llm.batches import slices
from wharfline.llm.shingles import mix, word_hashes

#: Lookups that are made at once.
LOOKUPS = 1 << 20

Run = tuple[int, int, int]


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of an array of small integers in order, and each one's place in that order."""
    n, width = len(words), 1
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (n + 1)
        key[: n - width] += rank[width:] + 1
        order = np.argsort(key)
        ordered = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[order[-1]] == n - 1:
            return order, rank
        width *= 2


def shared_lengths(words: np.ndarray, order: np.ndarray, rank: np.ndarray) -> list[int]:
    """How many words each suffix shares with the one before it in order; -1 at both ends."""
    n, shared = len(words), 0
    text, before = words.tolist(), np.append(order[-1:], order[:-1])[rank].tolist()
    out = np.full(n + 1, -1)
    places = rank.tolist()
    for i, j in enumerate(before):
        if places[i] == 0:
            shared = 0
            continue
        most = n - max(i, j)
        while shared < most and text[i + shared] == text[j + shared]:
            shared += 1
        out[places[i]] = shared
        shared -= shared > 0
    return out.tolist()


def intervals(shared: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where the LCP interval around each entry begins and ends; of equal entries the last one's reaches over the others."""
    first, end = np.zeros(len(shared), np.int64), np.zeros(len(shared), np.int64)
    open_ = [0]
    for k in range(1, len(shared)):
        while len(open_) > 1 and shared[open_[-1]] >= shared[k]:
            end[open_.pop()] = k
        first[k] = open_[-1]
        open_.append(k)
    return first, end


def last_squares(words: np.ndarray, longest: int) -> list[tuple[int, int]]:
    """(period, start) of all squares with periods up to ``longest`` that can't be moved to the right, sorted."""
    order, rank = suffix_order(words)
    shared = shared_lengths(words, order, rank)
    first, end = intervals(shared)
    depth = np.array(shared)
    entries = np.flatnonzero((depth >= 1) & (depth <= longest))
    left = entries - first[entries] <= end[entries] - entries
    begin, upto = np.where(left, first[entries], entries), np.where(left, entries, end[entries])
    other_begin, other_end = np.where(left, entries, first[entries]), np.where(left, end[entries], entries)
    block = np.cumsum(upto - begin) // LOOKUPS
    found = []
    for at in np.split(np.arange(len(entries)), np.flatnonzero(np.diff(block)) + 1):
        sizes = (upto - begin)[at]
        entry = np.repeat(at, sizes)
        suffix = order[np.arange(len(entry)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin[entry]]
        period = depth[entries[entry]]
        for start, partner in ((suffix, suffix + period), (suffix - period, suffix - period)):
            inside = (partner >= 0) & (partner < len(words))
            place = rank[np.where(inside, partner, 0)]
            hit = inside & (place >= other_begin[entry]) & (place < other_end[entry])
            found += zip(period[hit].tolist(), start[hit].tolist(), strict=True)
    return sorted(found)


def find_runs(words: list, least_length: int, least_periods: int) -> list[Run]:
    """(start, length, period) of the runs that are long enough and hold enough periods, in order."""
    n = len(words)
    if n < max(least_length, least_periods):
        return []
    known: dict = {}
    ids = [known.setdefault(word, len(known)) for word in words]
    ending: dict[int, list[tuple[int, int]]] = {}
    for period, square in last_squares(np.array(ids), n // least_periods):
        end = square + 2 * period
        # Squares of several periods lie in the run of the single one, which came first.
        if any(start <= square and period % shorter == 0 for start, shorter in ending.get(end, ())):
            continue
        start = square
        while start and ids[start - 1] == ids[start - 1 + period]:
            start -= 1
        ending.setdefault(end, []).append((start, period))
    runs = [(start, end - start, period) for end, found in ending.items() for start, period in found]
    return sorted(run for run in runs if run[1] >= max(least_length, least_periods * run[2]))


def without_repeats(words: list, runs: list[Run]) -> list:
    """The words without those that lie in a run after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def repeating(column: pa.Array, stretch: int) -> set[int]:
    """Which texts hold some stretch of so many words twice; others can't hold a run that is longer than its period by that."""
    words, first = word_hashes(column)
    doc = np.repeat(np.arange(len(column)), np.diff(first))
    width = 1
    while 2 * width <= stretch:
        words[:-width] = mix(words[:-width] * np.uint64(3) + words[width:])
        width *= 2
    whole = np.arange(len(words)) + width <= first[doc + 1]
    doc = doc[whole]
    keys = mix(words[whole] ^ mix(doc.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    return set(doc[order[1:][keys[order[1:]] == keys[order[:-1]]]].tolist())


def periodic_runs(
    docs: DataFrame, least_length: int = 24, least_periods: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id_column, runs, collapsed) of every document.

    ``runs`` lists start, length and period in words, which are runs of
    anything but ASCII white space, compared exactly.  ``collapsed`` is the
    text's words joined by blanks, each run cut to its first period.  A null,
    empty or blank text has no runs and collapses to an empty one.  Every row
    is looked at by itself, so ids may be null or repeat; other columns are
    not read.
    """
    stretch = least_length - least_length // least_periods

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            suspects = repeating(part.column("text"), stretch)
            runs, texts = [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                words = (text or "").encode().split()
                found = find_runs(words, least_length, least_periods) if row in suspects else []
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
                texts.append(b" ".join(without_repeats(words, found)).decode())
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(runs, kind), pa.array(texts, pa.string())], ["id", "runs", "collapsed"])

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    found = texts.mapInArrow(task, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_column)
