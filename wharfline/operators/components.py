"""Connected components of linked records, in a number of rounds that grows with the logarithm of the chain length.

Two steps alternate until the edges stop changing.  The first hands every
larger neighbour of a node to the node's smallest neighbour, the second does
the same for the smaller neighbours.  Both keep the components as they are
and halve the longest chains, so a chain of a thousand records needs about as
many rounds as a dozen do.  At the end every record points at the least id of
its component.

Each step is one grouped minimum (folded before the shuffle) and one join, so
a record with very many neighbours is never gathered in one place, and
adaptive execution can split it in the join.  Steps are many and mostly small,
and every task of a shuffle leaves files, so a step has as many tasks as its
links need, however many partitions they came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.operators.ordinal import checkpoint_dir, shuffles_dropped


#: Links for one task, and the tasks that any step may have.
TASK_LINKS, LEAST_TASKS = 100_000, 8


def _attach(pairs: DataFrame) -> DataFrame:
    """(node, near) pairs with ``low``, the least of the node and its neighbours."""
    lows = pairs.groupBy("node").agg(F.min("near").alias("low"))
    return pairs.join(lows, "node").withColumn("low", F.least("low", "node"))


def _larger_to_least(edges: DataFrame, tasks: int) -> DataFrame:
    both = edges.select("node", "near").unionAll(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    moved = _attach(both).where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near"))
    return moved.coalesce(tasks).distinct().coalesce(tasks)


def _smaller_to_least(edges: DataFrame, tasks: int) -> DataFrame:
    linked = _attach(edges)
    return (
        linked.where("near != low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        .unionAll(linked.select("node", F.col("low").alias("near")))
        .coalesce(tasks).distinct().coalesce(tasks)
    )


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, near))")).first())


def link_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node with a link to another one; component is the least node id in reach.

    Repeated links, links given in both directions and self-links are allowed.
    Links with a NULL end are ignored.
    """
    checkpoint_dir(links.sparkSession)
    a, b = F.col(left), F.col(right)
    with shuffles_dropped(links.sparkSession):
        edges = (
            links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
            .checkpoint(eager=True)
        )
        state = _state(edges)
        while state[0]:
            tasks = max(LEAST_TASKS, state[0] // TASK_LINKS)
            edges = _smaller_to_least(_larger_to_least(edges.coalesce(tasks), tasks), tasks).checkpoint(eager=True)
            before, state = state, _state(edges)
            if state == before:
                break
    labels = edges.select("node", F.col("near").alias("component"))
    return labels.unionAll(labels.select(F.col("component").alias("node"), "component").distinct())


def connected_components(edges: DataFrame, node: str = "node", token: str = "token") -> DataFrame:
    """Component label (least node id in its component) of every node that has a token.

    ``edges`` holds one row per (node, token) pair, and nodes that share a
    token belong together.  Each node is linked to the least node of each of
    its tokens, so a token shared by very many records costs one link per
    record.  Returns (node, component).
    """
    checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(node).alias("node"), F.col(token).alias("token")).distinct().checkpoint(eager=True)
    first = e.groupBy("token").agg(F.min("node").alias("first"))
    linked = link_components(e.join(first, "token").select("node", "first"), "node", "first")
    return (
        e.select("node").distinct().join(linked, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
