"""Near-duplicate vectors by sorted projection passes.

In each pass every vector gets a string of random hash bits, each the side of a
random hyperplane on which it lies, and the vectors are put in the order of
these strings.  Each one is compared with its neighbours in that order: with a
few on either side, and as far as the strings agree in their first bits.  Long
windows are compared in tiles of bounded size.  Verified pairs of all passes
are united into groups.

How often a pair agrees in its first bits depends on its own angle alone, so a
pair in a crowded region is found as surely as one that lies apart.  The spread
of the vectors decides only what is cheapest: a few passes with long windows,
or more passes with short ones.

Within the groups all links are counted exactly, in tiles as well.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.llm.batches import runs
from wharfline.llm.tiles import TILE, tiled
from wharfline.llm.vectors import has_direction, units
from wharfline.operators.components import link_components
from wharfline.operators.ordinal import checkpoint_dir

#: Chance that all passes miss a pair which is just similar enough.
MISSED = 1e-3
#: Vectors that one task sorts, and that one tile compares.
RUN_VECTORS, TILE_VECTORS = 50_000, 4096
#: Vectors whose angles tell how full buckets get, and comparisons that take as long as bringing a vector to its bucket.
SAMPLE_VECTORS, MOVE = 2000, 512
#: Vectors that a bucket would hold at most if all directions were equally common, and most bits of a bucket.
EVEN_BUCKET, MOST_BITS = 512, 40
#: Further bits that order the vectors of a bucket, and neighbours that are compared across its edges.
ORDER_BITS, NEIGHBOURS = 8, 16


def bits_and_passes(sample: np.ndarray, vectors: int, least: float) -> tuple[int, int]:
    """The cheapest bits of a bucket and passes that miss a pair with cosine ``least`` with a chance of MISSED at most.

    The unit vectors in ``sample`` stand for all ``vectors``.  Tables of up to EVEN_BUCKET vectors
    are one bucket; larger ones are always split, so that no task gets all rows.
    """
    near = 1 - math.acos(min(least, 1.0)) / math.pi
    agree = 1 - np.arccos(np.clip(sample @ sample.T, -1, 1)) / math.pi
    fewest = min(MOST_BITS, math.ceil(math.log2(max(1.0, vectors / EVEN_BUCKET))))
    together = (1 - np.eye(len(sample))) * agree**fewest
    best = (math.inf, 0, 1)
    for bits in range(fewest, MOST_BITS + 1):
        apart = 1 - near**bits
        passes = 1 if apart <= MISSED else math.ceil(math.log(MISSED) / math.log(apart))
        if passes * MOVE > best[0]:
            break
        met = vectors * together.sum() / max(1, len(sample) * (len(sample) - 1))
        best = min(best, (passes * (MOVE + met / 2), bits, passes))
        together *= agree
    return best[1:]


def _hashed(bits: int, passes: int):
    width = bits + ORDER_BITS

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                x = units(part.column("vector"))
                codes = np.empty((len(x), passes), np.int64)
                for k in range(passes):
                    planes = np.random.default_rng(k).normal(size=(x.shape[1], width))
                    codes[:, k] = (k << width) + (x @ planes > 0) @ (1 << np.arange(width, dtype=np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * passes, pa.int32()), pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([lists, *part.columns], ["codes", "node", "vector"])

    return task


def _united(low: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``low``, the least item in reach of each, after the items a were linked with the items b."""
    while True:
        new = low.copy()
        np.minimum.at(new, low[a], low[b])
        np.minimum.at(new, low[b], low[a])
        new = new[new[new]]
        if (new == low).all():
            return low
        low = new


def _links(least: float):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_ids, last = np.zeros(0, np.int64), None
        for tile in runs(batches, TILE):
            chunks = tile["chunk"].to_numpy()
            order = np.argsort(chunks, kind="stable")
            ids, x = tile["node"].to_numpy()[order], units(tile["vector"])[order]
            if last is not None:
                a, b = np.nonzero(last @ x[:NEIGHBOURS].T >= least)
                yield pa.RecordBatch.from_arrays([pa.array(last_ids[a]), pa.array(ids[b])], ["a", "b"])
            last_ids, last = ids[-NEIGHBOURS:], x[-NEIGHBOURS:]
            whole = tile["low"][0] == tile["high"][0]
            end = len(x) if whole else int((chunks == tile["low"][0].as_py()).sum())
            low = np.arange(len(x))
            for at in range(0, end, 256):
                row, start = np.arange(at, min(at + 256, end)), at if whole else end
                linked = x[row] @ x[start:].T >= least
                if not linked.any():
                    continue
                # One link of each row unites most of a crowd, so few pairs are left to list.
                some = linked.any(1)
                low = _united(low, row[some], start + linked[some].argmax(1))
                a, b = np.nonzero(linked & (low[row, None] != low[start:]))
                low = _united(low, row[a], start + b)
            item = np.flatnonzero(low != np.arange(len(x)))
            if len(item):
                yield pa.RecordBatch.from_arrays([pa.array(ids[item]), pa.array(ids[low[item]])], ["a", "b"])

    return task


def _counts(least: float):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, TILE):
            x, copies, chunks = units(tile["vector"]), tile["copies"].to_numpy(), tile["chunk"].to_numpy()
            whole = tile["low"][0] == tile["high"][0]
            found = []
            for at in range(0, len(x), 512):
                linked = x[at : at + 512] @ x.T >= least
                if whole:
                    linked[np.arange(len(linked)), np.arange(at, at + len(linked))] = False
                else:
                    linked &= chunks[at : at + 512, None] != chunks
                found.append(linked @ copies)
            yield pa.RecordBatch.from_arrays([tile["node"].combine_chunks(), pa.array(np.concatenate(found))], ["node", "links"])

    return task


def _pass_links(distinct: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between nodes whose vectors, all of one length, reach the cosine: enough of them to tell the groups."""
    count = distinct.count()
    draw = F.expr("pmod(xxhash64(vector, 'angles'), 1000000)")
    sample = distinct.where(draw < min(1.0, SAMPLE_VECTORS / max(count, 1)) * 1_000_000).select("vector").toArrow()
    bits, passes = bits_and_passes(units(sample["vector"]) if sample.num_rows else np.zeros((0, 1)), count, least)
    kind = distinct.schema["vector"].dataType.simpleString()
    hashed = distinct.select("node", "vector").mapInArrow(_hashed(bits, passes), f"codes array<long>, node long, vector {kind}")
    dealt = hashed.select(F.explode("codes").alias("code"), "node", "vector", F.lit(1).alias("one")).withColumn("bucket", F.shiftright("code", ORDER_BITS))
    return (
        tiled(dealt, "bucket", "node", "one", TILE_VECTORS, few=True)
        .repartitionByRange(math.ceil((count * passes + 1) / RUN_VECTORS), *TILE).sortWithinPartitions(*TILE, "code")
        .mapInArrow(_links(least), "a long, b long")
    )


def vector_groups(table: DataFrame, least: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id_column, n_links, component_id) of every row: vectors linked by a cosine of at least ``least``, directly or through others.

    Equal vectors link with one another and are compared once.  Only vectors of
    the same length can link; those without a direction (see ``directed``) link
    with nothing.  Every row counts, also where ids repeat or are null: the
    component's id is the smallest one in reach, null if there is none.  An
    empty table gives an empty result; other columns are not read.
    """
    checkpoint_dir(table.sparkSession)
    same = ["print1", "print2"]
    vector = F.when(has_direction(F.col(vector_column)), F.col(vector_column))
    rows = table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).select(
        "id", "vector", *[F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(k), "vector")).alias(name) for k, name in enumerate(same)]
    )
    distinct = rows.where("vector is not null").groupBy(*same).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")).checkpoint()
    distinct = distinct.withColumn("node", F.monotonically_increasing_id())
    # One pass over the table for each length, of which there is one as a rule.
    lengths = [row.length for row in distinct.select(F.size("vector").alias("length")).distinct().collect()]
    links = [_pass_links(distinct.where(F.size("vector") == length), least) for length in lengths]
    if not links:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    groups = link_components(functools.reduce(DataFrame.unionByName, links)).checkpoint()
    members = groups.join(distinct.select("node", "vector", "copies"), "node").withColumn("one", F.lit(1))
    linked = (
        tiled(members, "component", "node", "one", TILE_VECTORS).repartition(*TILE).sortWithinPartitions(*TILE)
        .mapInArrow(_counts(least), "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
    )
    named = distinct.select("node", "first", "copies", *same).join(linked, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least_ids = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found = named.join(least_ids, "component").select(*same, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    alone = F.col("vector").isNull()
    return rows.join(found, same, "left").select(
        F.col("id").alias(id_column), F.when(alone, 0).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )
