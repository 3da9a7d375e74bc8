"""Exact similarity join of texts on the Jaccard index of their word n-gram sets.

1. Texts with equal sets are copies: the least id stands for all of them.
2. Every set gets a few dozen keys, each a hash of a small part of it.  Two
   sets as similar as asked share a key (see ``set_keys``); sets that share
   one are candidates, and chains of candidates form clusters.  A page template
   chains pages that share a key or two but don't link, so clusters too large
   for one tile are taken apart: sets that share a key are compared by their
   bitmaps alone, and only pairs that may link go on holding a cluster together.
3. Each cluster's sets are compared in size-banded tiles.  Hashed bitmaps of
   the sets bound the overlap of a pair from above by counting bits; pairs that
   may reach the threshold are decided by intersecting the sorted sets.
4. Links found in all tiles are chained into groups.

Pairs are never listed: a tile returns at most one link for each of its
members, enough to keep linked texts together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.llm.batches import runs, slices
from wharfline.llm.shingles import mix, shingle_sets
from wharfline.llm.tiles import TILE, tiled
from wharfline.operators.components import link_components
from wharfline.operators.ordinal import checkpoint_dir

#: Bits of certainty that a link shares a key: 2 ** -33 is the most that a pair at the threshold may be missed with.
CERTAINTY = 33
#: Shingles in one task's tile.
TILE_SHINGLES = 2_000_000
#: The same for tiles of bitmaps, in which each set counts as SCREEN_SET shingles more: comparing grows with the square of the sets.
SCREEN_SHINGLES, SCREEN_SET = 4_000_000, 400


def _least_overlap(a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Fewest common elements with which sets of these sizes link."""
    return -(-percent * (a + b) // (100 + percent))


class Bands:
    """Bands of set sizes such that linked sets lie in the same band or in neighbouring ones."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        edges = [1]
        while edges[-1] < 2**40:
            edges.append(edges[-1] * 100 // percent + 1)
        self.edges = np.array(edges)
        same = (percent / 100) ** 3
        self.most_parts = math.ceil(CERTAINTY * math.log(2) / -math.log(1 - same))

    def of(self, n: int) -> int:
        return int(np.searchsorted(self.edges, n, "right")) - 1

    def parts(self, band: int) -> tuple[int, int]:
        """Parts that sets of this band or the one before are cut into, and how many times anew."""
        least, most = int(self.edges[max(band - 1, 0)]), int(self.edges[band + 1]) - 1
        differing = 2 * most * (100 - self.percent) // (100 + self.percent)
        if not differing:
            return 0, 0
        parts = min(self.most_parts, max(4, 2 * differing))
        if parts == self.most_parts:
            return parts, 1
        shared = max(1, math.ceil(least * self.percent / 100))
        return parts, math.ceil(CERTAINTY / (shared * math.log2(parts / differing)))


def set_keys(values: np.ndarray, bands: Bands) -> np.ndarray:
    """Keys of a sorted set of hashes: at least one is common to any two sets that link.

    The hash range is cut into equal parts, and a part's key is made of its
    three least hashes.  Sets that differ in few elements have parts without a
    difference; the number of parts, and for small sets of independent cuts,
    keeps the chance of missing a pair at the threshold below 2 ** -33.
    """
    out = []
    band = bands.of(len(values))
    done = set()
    for scale in (band, band + 1):
        parts, times = bands.parts(scale)
        if (parts, times) in done or not parts:
            continue
        done.add((parts, times))
        for time in range(times):
            v = np.sort(mix(values + np.uint64(time))) if time else values
            part = (v >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            at = np.searchsorted(part, np.arange(parts, dtype=np.uint64))
            end = np.append(at[1:], len(v))
            full = np.flatnonzero(end > at)
            key = np.full(len(full), parts * 1000 + time, np.uint64) + (full.astype(np.uint64) << np.uint64(32))
            for k in range(3):
                there = at[full] + k < end[full]
                key = mix(key + np.where(there, v[np.minimum(at[full] + k, len(v) - 1)], np.uint64(k)))
            out.append(key)
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _describe(size: int, percent: int):
    bands = Bands(percent)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), size)
            keys = [set_keys(s, bands) for s in sets]
            flat = np.concatenate(keys).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            prints = np.array([[mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(size)).sum(dtype=np.uint64)] for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                ["id", "n", "print1", "print2", "keys"],
            )

    return task


def bitmap(values: np.ndarray, width: int | None = None) -> np.ndarray:
    """Hashed bitmap of a set, in bytes. width: bits, a power of two; by default two to four for each element."""
    width = width or 1 << max(6, int(2 * len(values) - 1).bit_length())
    row = np.zeros(width, np.uint8)
    row[values & np.uint64(width - 1)] = 1
    return np.packbits(row)


def linked_in_tile(sets: list[np.ndarray], chunks: np.ndarray, whole: bool, percent: int) -> list[tuple[int, int]]:
    """Links that keep together the members of a tile that link directly or through others of the tile.

    whole: compare members of one chunk too.
    """
    bands = Bands(percent)
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sets, sizes, chunks = [sets[i] for i in order], sizes[order], chunks[order]
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(distinct), bool)
    group = np.arange(len(sets))
    links = []
    band = np.searchsorted(bands.edges, sizes, "right") - 1
    for b in np.unique(band[sizes > 0]):
        first, after, last = np.searchsorted(band, [b, b + 1, b + 2])
        if last - first < 2:
            continue
        width = 1 << max(6, int(2 * sizes[last - 1] - 1).bit_length())
        bits = np.zeros((last - first, width // 64), np.uint64)
        for i in range(first, last):
            bits[i - first] = bitmap(sets[i], width).view(np.uint64)
        ones = np.bitwise_count(bits).sum(1, dtype=np.int64)
        for i in range(first, after):
            need = _least_overlap(sizes[i], sizes[i + 1 : last], percent)
            open_ = (need <= sizes[i]) & (group[i + 1 : last] != group[i])
            if not whole:
                open_ &= chunks[i + 1 : last] != chunks[i]
            rest = np.flatnonzero(open_) + i + 1
            if not len(rest):
                continue
            common = np.bitwise_count(bits[rest - first] & bits[i - first]).sum(1, dtype=np.int64)
            most = np.minimum(sizes[i] - ones[i - first], sizes[rest] - ones[rest - first]) + common
            rest = rest[most >= need[rest - i - 1]]
            if not len(rest):
                continue
            marked[flat[starts[i] : starts[i + 1]]] = True
            lengths = sizes[rest]
            begin = np.cumsum(lengths) - lengths
            at = np.arange(lengths.sum()) - np.repeat(begin - starts[rest], lengths)
            overlap = np.add.reduceat(marked[flat[at]].astype(np.int64), begin)
            marked[flat[starts[i] : starts[i + 1]]] = False
            for j in rest[overlap >= need[rest - i - 1]]:
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    links.append((int(order[i]), int(order[j])))
    return links


def _compare(size: int, percent: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, TILE):
            ids = tile.column("id").to_numpy()
            sets = [s for part in slices(iter(tile.select(["text"]).to_batches())) for s in shingle_sets(part.column("text"), size)]
            links = linked_in_tile(sets, tile.column("chunk").to_numpy(), tile["low"][0] == tile["high"][0], percent)
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return task


def maybe_linked(sizes: np.ndarray, bitmaps: list[bytes], chunks: np.ndarray, whole: bool, percent: int) -> list[tuple[int, int]]:
    """Links that keep together the members of a tile whose bitmaps don't rule out that they link.

    whole: compare members of one chunk too.
    """
    bands = Bands(percent)
    order = np.argsort(sizes, kind="stable")
    sizes, chunks = sizes[order], chunks[order]
    group = np.arange(len(sizes))
    links = []
    band = np.searchsorted(bands.edges, sizes, "right") - 1
    for b in np.unique(band[sizes > 0]):
        first, after, last = np.searchsorted(band, [b, b + 1, b + 2])
        if last - first < 2:
            continue
        rows = [np.frombuffer(bitmaps[k], np.uint64) for k in order[first:last]]
        width = min(map(len, rows))
        # A wider bitmap folds into the one that the narrower width would have given.
        bits = np.stack([np.bitwise_or.reduce(row.reshape(-1, width)) for row in rows])
        spare = sizes[first:last] - np.bitwise_count(bits).sum(1, dtype=np.int64)
        for i in range(first, after):
            need = _least_overlap(sizes[i], sizes[i + 1 : last], percent)
            open_ = (need <= sizes[i]) & (group[i + 1 : last] != group[i])
            if not whole:
                open_ &= chunks[i + 1 : last] != chunks[i]
            rest = np.flatnonzero(open_) + i + 1
            common = np.bitwise_count(bits[rest - first] & bits[i - first]).sum(1, dtype=np.int64)
            rest = rest[np.minimum(spare[i - first], spare[rest - first]) + common >= need[rest - i - 1]]
            if len(rest):
                joined, at = np.unique(group[rest], return_index=True)
                group[np.isin(group, joined)] = group[i]
                links += [(int(order[i]), int(order[j])) for j in rest[at]]
    return links


def _bitmaps(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([bitmap(s).tobytes() for s in sets], pa.binary())],
                ["id", "n", "bitmap"],
            )

    return task


def _screen(percent: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, TILE):
            ids = tile.column("id").to_numpy()
            links = maybe_linked(
                tile.column("n").to_numpy(), tile.column("bitmap").to_pylist(), tile.column("chunk").to_numpy(), tile["low"][0] == tile["high"][0], percent
            )
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return task


def candidate_clusters(sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, component): sets that may link, in clusters that hold all links.

    sets: (id, n, keys); texts: (id, text).  Clusters of more than TILE_SHINGLES
    are only held together by pairs whose bitmaps allow a link.
    """
    keys = sets.where("id is not null").select("id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    clusters = link_components(keys.join(shared, "key").where("id != first").select("id", "first"), "id", "first")
    crowded = (
        clusters.join(sets.select(F.col("id").alias("node"), "n"), "node")
        .groupBy("component").agg(F.sum("n").alias("weight")).where(F.col("weight") > TILE_SHINGLES).select("component").checkpoint()
    )
    if crowded.isEmpty():
        return clusters
    screened = clusters.join(crowded, "component").select(F.col("node").alias("id"))
    bitmaps = screened.join(texts, "id").mapInArrow(_bitmaps(size), "id long, n long, bitmap binary").checkpoint()
    sharing = keys.join(shared.select("key"), "key").join(bitmaps, "id").withColumn("weight", F.col("n") + SCREEN_SET)
    links = (
        tiled(sharing, "key", "id", "weight", SCREEN_SHINGLES, few=True).select(*TILE, "chunk", "id", "n", "bitmap")
        .repartition(*TILE).sortWithinPartitions(*TILE).mapInArrow(_screen(percent), "a long, b long")
    )
    return clusters.join(crowded, "component", "left_anti").unionByName(link_components(links))


def ngram_groups(docs: DataFrame, size: int, percent: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id_column, n_shingles, component_id) of every row: groups of texts linked directly or through others.

    Two texts link when their sets of ``size``-word shingles satisfy
    100 * common >= ``percent`` * all.  A text with fewer words has its whole
    word sequence as its one shingle.  component_id is the least id in reach,
    the row's own included.

    Null or blank texts have no shingles and stand alone.  Repeated rows are
    copies of one another; rows that share an id but not a text count as one
    document, which joins their groups.  A row without an id never names a
    group: it gets the id of its copies or groups, and null if there is none.
    Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    described = texts.mapInArrow(_describe(size, percent), "id long, n long, print1 long, print2 long, keys array<long>").checkpoint()
    copies = ["n", "print1", "print2"]
    sets = described.where("n > 0").groupBy(*copies).agg(F.min("id").alias("id"), F.first("keys").alias("keys")).checkpoint()

    members = tiled(
        candidate_clusters(sets, texts, size, percent).join(sets.select(F.col("id").alias("node"), "n"), "node"), "component", "node", "n", TILE_SHINGLES
    ).select(*TILE, "chunk", F.col("node").alias("id"))
    links = (
        members.join(texts, "id").repartition(*TILE).sortWithinPartitions(*TILE)
        .mapInArrow(_compare(size, percent), "a long, b long")
    )
    groups = link_components(links).select(F.col("node").alias("first_id"), "component")
    return (
        described.select("id", *copies)
        .join(sets.select(*copies, F.col("id").alias("first_id")), copies, "left")
        .join(groups, "first_id", "left")
        .select(
            F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
            F.coalesce("component", "first_id", "id").alias("component_id"),
        )
    )
