"""Operators against brute-force versions on rows built here."""

import random

from wharfline.operators.changes import net_changes
from wharfline.operators.components import LEAST_TASKS, connected_components, link_components
from wharfline.operators.latest import latest_per_key
from wharfline.operators.ordinal import with_ordinal


def test_ordinal_is_dense_and_ordered_for_any_partitioning(spark):
    rows = [(i, random.Random(i).randint(0, 20)) for i in range(500)]
    for parts in (1, 3, 17):
        df = spark.createDataFrame(rows, "id long, k long").repartition(parts)
        got = with_ordinal(df, ["k", "id"], "n", start=10).collect()
        expected = {id_: 10 + i for i, (id_, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
        assert {r.id: r.n for r in got} == expected


def test_latest_per_key_with_hot_key_and_nulls(spark):
    rows = [(1 if i % 3 else None, i // 7, f"f{i % 4}", i, f"v{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "k long, load_ts long, load_file_name string, load_row_number long, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"]).collect()}
    want = {}
    for k, ts, f, n, v in rows:
        if k not in want or (ts, f, n) > want[k][0]:
            want[k] = ((ts, f, n), v)
    assert got == {k: v for k, (_, v) in want.items()}


def test_net_changes_pairs_updates(spark):
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, v string")
    after = spark.createDataFrame([(1, "a"), (2, "B"), (3, None), (4, "d")], "id long, v string")
    got = sorted((r.action, r.is_update, r.id, r.v) for r in net_changes(before, after, "id").collect())
    assert got == [("DELETE", True, 2, "b"), ("INSERT", False, 4, "d"), ("INSERT", True, 2, "B")]


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    edges = [(n, f"t{rnd.randint(0, 60)}") for n in range(200) for _ in range(rnd.randint(0, 2))]
    edges += [(n, f"chain{n // 2}") for n in range(300, 340)] + [(n, f"chain{(n + 1) // 2}") for n in range(300, 340)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_token = {}
    for n, t in edges:
        find(n)
        if t in by_token:
            a, b = find(n), find(by_token[t])
            parent[max(a, b)] = min(a, b)
        else:
            by_token[t] = n
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    want = {n: min(group) for group in members.values() for n in group}
    df = spark.createDataFrame(edges, "node long, token string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


def test_a_chain_of_a_thousand_is_one_component(spark):
    order = random.Random(3).sample(range(1000), 1000)
    links = spark.createDataFrame(list(zip(order, order[1:], strict=False)) + [(5, 5), (2000, 2001), (2001, 2000)], "a long, b long")
    got = {r.node: r.component for r in link_components(links).collect()}
    assert got == {n: 0 for n in range(1000)} | {2000: 2000, 2001: 2000}


def test_few_links_stay_in_few_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        found = link_components(spark.createDataFrame([(k, k + 1) for k in range(60)], "a long, b long").repartition(50))
        # The members' labels, and with a shuffle of their own those of the first of each group.
        assert found.rdd.getNumPartitions() == LEAST_TASKS + 50
        assert {tuple(r) for r in found.collect()} == {(k, 0) for k in range(61)}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
