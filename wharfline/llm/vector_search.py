"""Approximate nearest neighbours with a hierarchical k-means tree, searched best bin first.

The tree is fitted on a bounded sample; every vector is then put into a leaf by
descending to the nearest centre at each level.  A query walks the tree with a
priority queue of nodes by similarity, and visits the leaves in the order in
which they come out.  How many it visits is calibrated: on sample queries with
known neighbours, visits widen until the wanted share of them is reached.  A
query whose leaves hold fewer vectors than it asks for goes on to further ones.

Leaves are dealt to tasks in chunks of bounded size, and the queries that visit
a leaf stream past each of its chunks, so neither a crowded leaf nor a popular
one has to fit into a task.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharfline.llm.batches import pieces
from wharfline.llm.vectors import directed, units
from wharfline.operators.ordinal import checkpoint_dir

#: Vectors that the tree is fitted on, drawn by their id's hash: the first number, or as many more as the leaves of a larger table
#: need, up to the second, which 400 million vectors reach. Queries that calibrate the tree.
FIT_VECTORS, MOST_FITTED, FIT_QUERIES = 20_000, 200_000, 400
#: Most children of a node, and fewest sample vectors that a leaf is fitted on.
BRANCHES, LEAST_FITTED = 8, 20
#: Share of true neighbours that calibration asks for.
RECALL = 0.97
CHUNK_VECTORS = 4096


@dataclass
class Tree:
    """Nodes with their centres; children of a node lie behind one another. leaf: number of a leaf, -1 for inner nodes."""

    centres: np.ndarray
    first: np.ndarray
    count: np.ndarray
    leaf: np.ndarray
    visits: int = 1

    def place(self, x: np.ndarray) -> np.ndarray:
        """Leaf of each vector."""
        node = np.zeros(len(x), np.int64)
        while (inner := np.flatnonzero(self.leaf[node] < 0)).size:
            for parent in np.unique(node[inner]):
                rows = inner[node[inner] == parent]
                children = slice(self.first[parent], self.first[parent] + self.count[parent])
                node[rows] = self.first[parent] + (x[rows] @ self.centres[children].T).argmax(1)
        return self.leaf[node]

    def leaves(self, query: np.ndarray, visits: int, held: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first leaves that a best-bin-first walk reaches: ``visits``, or more until they hold ``least`` vectors.

        held: vectors in each leaf.
        """
        near = self.centres @ query
        queue, out, reached = [(0.0, 0)], [], 0
        while queue and (len(out) < visits or reached < least):
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                out.append(int(self.leaf[node]))
                reached += 0 if held is None else int(held[out[-1]])
            for child in range(self.first[node], self.first[node] + self.count[node]):
                heapq.heappush(queue, (-near[child], child))
        return out


def _split(x: np.ndarray, branches: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """k-means on the sphere: centres, and each vector's."""
    centres = x[random.choice(len(x), min(branches, len(x)), replace=False)]
    for _ in range(12):
        nearest = (x @ centres.T).argmax(1)
        sums = np.stack([x[nearest == k].sum(0) for k in range(len(centres))])
        norms = np.sqrt((sums * sums).sum(1, keepdims=True))
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return centres, (x @ centres.T).argmax(1)


def fit_tree(x: np.ndarray, leaf_size: int, neighbours: int) -> Tree:
    """A tree over unit vectors, with its calibrated number of visits."""
    random = np.random.default_rng(9)
    centres, first, count, rows = [np.zeros(x.shape[1])], [0], [0], [np.arange(len(x))]
    node = 0
    while node < len(rows):
        if len(rows[node]) > leaf_size:
            around, nearest = _split(x[rows[node]], min(BRANCHES, max(2, round(len(rows[node]) / leaf_size))), random)
            full = [k for k in range(len(around)) if (nearest == k).any()]
            if len(full) > 1:
                first[node], count[node] = len(rows), len(full)
                for k in full:
                    centres.append(around[k])
                    rows.append(rows[node][nearest == k])
                    first.append(0)
                    count.append(0)
        node += 1
    ends = np.array(count) == 0
    tree = Tree(np.array(centres), np.array(first), np.array(count), np.where(ends, np.cumsum(ends) - 1, -1))
    leaf = tree.place(x)
    waits = []
    for query in range(0, len(x), max(1, len(x) // FIT_QUERIES)):
        near = x @ x[query]
        near[query] = -2
        rank = {leaf: k for k, leaf in enumerate(tree.leaves(x[query], ends.sum()))}
        waits += [rank[leaf[k]] + 1 for k in np.argsort(-near, kind="stable")[: min(neighbours, len(x) - 1)]]
    tree.visits = int(np.quantile(waits, RECALL, method="higher")) if waits else 1
    return tree


def _place(tree: Tree):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(tree.place(units(batch.column("vector")))), *batch.columns], ["leaf", *batch.schema.names])

    return task


def _visit(tree: Tree, held: np.ndarray, least: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = [tree.leaves(q, tree.visits, held, least) for q in units(batch.column("vector"))]
                yield pa.RecordBatch.from_arrays([pa.array(leaves, pa.list_(pa.int64())), *batch.columns], ["leaves", *batch.schema.names])

    return task


def _nearest(neighbours: int):
    def search(queries: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        for at in range(0, len(q), 512):
            near = q[at : at + 512] @ x.T
            near[queries[at : at + 512, None] == ids] = -2
            k = min(neighbours, len(ids))
            # Products of a matrix may differ in the last bits between equal vectors, so near ties are all worked out row by row.
            limit = np.partition(near, len(ids) - k, 1)[:, len(ids) - k] - 1e-12
            row, column = np.nonzero((near >= limit[:, None]) & (near > -2))
            score = (q[at + row] * x[column]).sum(1)
            order = np.lexsort((ids[column], -score, row))
            row, column, score = row[order], column[order], score[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            yield queries[at + row[best]], ids[column[best]], score[best]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, ids, x = None, [], []
        for (leaf, part, asks), piece in pieces(batches, ["leaf", "chunk", "asks"]):
            if (leaf, part) != chunk:
                chunk, ids, x = (leaf, part), [], []
            if not asks:
                ids.append(piece.column("id").to_numpy())
                x.append(units(piece.column("vector")))
            elif ids:
                ids, x = [np.concatenate(ids)], [np.concatenate(x)]
                for found in search(piece.column("id").to_numpy(), units(piece.column("vector")), ids[0], x[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "id", "score"])

    return task


def nearest_vectors(table: DataFrame, queries: DataFrame, neighbours: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id_column, score): the nearest rows of ``table`` found for each row of ``queries``, by cosine.

    A query's own id is no neighbour of it.  Ties go to the smaller id.  Only
    vectors of the same length are compared; rows without an id or a direction
    (see ``directed``) take no part.  Of rows that share an id one with the
    greatest vector counts, in ``table`` as in ``queries``.  With fewer rows
    than ``neighbours`` all are returned; other columns are not read.
    """
    checkpoint_dir(table.sparkSession)
    rows, asked = (directed(t, id_column, vector_column).groupBy("id").agg(F.max("vector").alias("vector")) for t in (table, queries))
    rows = rows.checkpoint()
    lengths = [row.length for row in asked.select(F.size("vector").alias("length")).distinct().collect()]
    found = [_nearest_of_length(*(t.where(F.size("vector") == length) for t in (rows, asked)), neighbours) for length in lengths]
    if not any(found):
        return table.sparkSession.createDataFrame([], f"query_id long, rank int, {id_column} long, score double")
    return functools.reduce(DataFrame.unionByName, filter(None, found)).withColumnRenamed("id", id_column)


def vectors_to_fit(count: int) -> int:
    """Sample size for a table of ``count`` vectors: enough to fit leaves that hold about twice the root of ``count``."""
    return max(FIT_VECTORS, min(MOST_FITTED, math.ceil(LEAST_FITTED / 2 * math.sqrt(count))))


def _nearest_of_length(rows: DataFrame, queries: DataFrame, neighbours: int) -> DataFrame | None:
    """(query_id, rank, id, score) for (id, vector) tables with vectors of one length; None without rows."""
    count = rows.count()
    draw = F.expr("pmod(xxhash64(id, 'tree'), 1000000)")
    sample = rows.where(draw < min(1.0, vectors_to_fit(count) / max(count, 1)) * 1_000_000).orderBy("id").toArrow()
    vector = rows.schema["vector"].dataType.simpleString()
    if not sample.num_rows:
        sample = rows.limit(1).toArrow()
    if not sample.num_rows:
        return None
    # Leaves hold about twice the root of all vectors, so their number and their size grow alike.
    leaf_size = max(LEAST_FITTED, math.ceil(2 * math.sqrt(count) * sample.num_rows / count))
    tree = fit_tree(units(sample["vector"]), leaf_size, neighbours)

    placed = rows.mapInArrow(_place(tree), f"leaf long, id long, vector {vector}").checkpoint()
    # One row per leaf, of which there are no more than vectors in the sample.
    sizes = placed.groupBy("leaf").count().toArrow()
    held = np.zeros(tree.leaf.max() + 1, np.int64)
    held[sizes["leaf"].to_numpy()] = sizes["count"].to_numpy()
    chunks = F.broadcast(placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / CHUNK_VECTORS).cast("int").alias("chunks")))
    kept = placed.join(chunks, "leaf").select("leaf", F.expr("cast(pmod(xxhash64(id), chunks) as int)").alias("chunk"), F.lit(0).alias("asks"), "id", "vector")
    asked = queries.mapInArrow(_visit(tree, held, neighbours + 1), f"leaves array<long>, id long, vector {vector}")
    asked = asked.select(F.explode("leaves").alias("leaf"), "id", "vector").join(chunks, "leaf").select(
        "leaf", F.explode(F.expr("sequence(0, chunks - 1)")).alias("chunk"), F.lit(1).alias("asks"), "id", "vector"
    )
    found = (
        kept.unionAll(asked).repartition("leaf", "chunk").sortWithinPartitions("leaf", "chunk", "asks")
        .mapInArrow(_nearest(neighbours), "query_id long, id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "id", "score")
