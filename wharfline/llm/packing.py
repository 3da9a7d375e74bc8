"""Packing documents into training sequences of one length by multiway differencing.

A task gathers documents until they fill a few thousand sequences' worth and
solves each gathering by itself, so nothing is shuffled and memory is bounded.

* Documents that fit are kept whole.  Largest differencing (Karmarkar-Karp)
  deals them into windows: the two partial partitions with the largest spread
  merge, the fullest windows of one on the emptiest of the other, until one
  partition with nearly equal windows is left.  While its fullest window
  exceeds the capacity, the number of windows rises.
* The longest documents, which have to be cut anyway, fill the room left in
  the windows and go on in sequences of their own.  Where they are too few to
  fill that room, as when no two documents fit together, more of the longest are
  cut.  So one sequence of each gathering may be short, and all others are full.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.llm.batches import slices
from wharfline.llm.tokenizer import Tokenizer

#: Documents and tokens that one gathering holds at most, but for its last document.
GATHERED_DOCUMENTS, GATHERED_TOKENS = 2048, 4_000_000
#: Share of the tokens that may be cut to fill windows, at least.
CUT_SHARE = 1 / 6
PIECES = "start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"


def differencing(sizes: np.ndarray, count: int) -> list[list[int]]:
    """Items dealt into ``count`` windows with nearly equal sums."""
    after = np.full(len(sizes), -1)
    # A partial partition: sums of its filled windows, largest first, with the first and the last item of each.
    heap = [(-int(s), i, np.array([s]), np.array([i]), np.array([i])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        (_, _, a, a_first, a_last), (_, _, b, b_first, b_last) = heapq.heappop(heap), heapq.heappop(heap)
        shared = max(0, len(a) + len(b) - count)
        alone = len(a) - shared
        after[a_last[alone:]] = b_first[:shared][::-1]
        sums = np.concatenate([a[:alone], a[alone:] + b[:shared][::-1], b[shared:]])
        first = np.concatenate([a_first, b_first[shared:]])
        last = np.concatenate([a_last[:alone], b_last[:shared][::-1], b_last[shared:]])
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        spread = int(sums[0] - (sums[-1] if len(sums) == count else 0))
        heapq.heappush(heap, (-spread, made, sums, first[order], last[order]))
        made += 1
    windows = []
    for item in heap[0][3] if heap else []:
        windows.append([])
        while item >= 0:
            windows[-1].append(int(item))
            item = after[item]
    return windows


def pack(lengths: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) pieces that hold every token once, none longer than ``capacity``."""
    lengths = np.asarray(lengths, np.int64)
    order = np.argsort(-lengths, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    total = int(lengths.sum())
    share = CUT_SHARE * total
    while True:
        cut = (lengths[order] > capacity) | (before < share)
        whole, rest = order[~cut & (lengths[order] > 0)], [(int(i), int(lengths[i])) for i in order[cut] if lengths[i]]
        held = int(lengths[whole].sum())
        # Documents longer than half a window need one each.
        count = max(1, -(-held // capacity), int((2 * lengths[whole] > capacity).sum()))
        windows = differencing(lengths[whole], count)
        while windows and max(int(lengths[whole[w]].sum()) for w in windows) > capacity:
            count += max(1, count // 64)
            windows = differencing(lengths[whole], count)
        surplus = len(windows) - max(1, total // capacity)
        if surplus <= 0:
            break
        share = total - held + surplus * held / len(windows)
    sequences = [[(int(whole[i]), 0, int(lengths[whole[i]])) for i in w] for w in windows]
    rest.reverse()
    start = 0
    opened = iter(sequences)
    while rest:
        sequence = next(opened, None)
        if sequence is None:
            sequences.append(sequence := [])
        room = capacity - sum(length for _, _, length in sequence)
        while room and rest:
            doc, length = rest[-1]
            taken = min(room, length - start)
            sequence.append((doc, start, taken))
            room, start = room - taken, start + taken
            if start == length:
                rest.pop()
                start = 0
    return sequences


def _task(encode: Callable[[str | None], np.ndarray], end: int, capacity: int, digest: bool):
    def sequences(rows: list[tuple[int | None, np.ndarray]], first: int) -> Iterator[tuple]:
        for k, pieces in enumerate(pack(np.array([len(ids) for _, ids in rows]), capacity)):
            offset = 0
            for doc, start, length in pieces:
                ids = rows[doc][1][start : start + length]
                yield rows[doc][0], start, length, zlib.crc32(ids.astype("<u4").tobytes()) if digest else ids, len(rows[doc][1]), first + k, offset
                offset += length

    def batch(pieces: list[tuple]) -> pa.RecordBatch:
        ids, start, length, tokens, whole, sequence, offset = zip(*pieces, strict=True)
        if digest:
            values = pa.array(tokens, pa.int64())
        else:
            flat = pa.array(np.concatenate(tokens).view(np.int32))
            values = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()), flat)
        longs = [pa.array(x, pa.int64()) for x in (start, length, whole, sequence, offset)]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), *longs[:2], values, *longs[2:]],
            ["id", "start", "length", "ids_crc32" if digest else "ids", "doc_tokens", "sequence_id", "offset"],
        )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        rows, held = [], 0
        for part in slices(batches):
            for doc, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist(), strict=True):
                rows.append((doc, np.append(encode(text), np.uint32(end))))
                held += len(rows[-1][1])
                if len(rows) >= GATHERED_DOCUMENTS or held >= GATHERED_TOKENS:
                    pieces = list(sequences(rows, first))
                    yield batch(pieces)
                    first, rows, held = pieces[-1][5] + 1, [], 0
        if rows:
            yield batch(list(sequences(rows, first)))

    return task


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = 1024, end: int = 0, digest: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per piece of a document: its tokens from ``start`` on lie in ``sequence_id`` at ``offset``.

    A document is its text's token ids and the id ``end``; a null or empty text
    is just that.  Each token lies in exactly one piece.  The pieces of a
    sequence have offsets without gaps from 0.  digest: return the CRC-32 of
    the ids as 32-bit little-endian numbers, ``ids_crc32``, in place of ``ids``.
    Ids may be null or repeat; other columns are not read.
    """
    schema = PIECES.replace("ids array<int>", "ids_crc32 long") if digest else PIECES
    return (
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
        .mapInArrow(_task(tokenizer.encode, end, capacity, digest), f"id long, {schema}")
        .withColumnRenamed("id", id_column)
    )
