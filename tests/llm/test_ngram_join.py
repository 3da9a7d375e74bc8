"""Links and groups against all pairs of explicit shingle sets. All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from wharfline.llm import ngram_join
from wharfline.llm.ngram_join import Bands, ngram_groups, set_keys


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = [i for i in sorted(sets) if sets[i]]
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def edited(rnd, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rnd.randrange(len(words))] = f"neu{rnd.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    rows = []
    for length in (3, 5, 9, 12, 16, 20, 30, 60, 200, 900):
        for _ in range(4):
            base = [f"w{rnd.randrange(3000)}" for _ in range(length)]
            rows += [base] + [edited(rnd, base, rnd.randrange(0, 2 + length // 40)) for _ in range(5)]
            rows += [[*base, "ende"], base[1:]]
    out = [(i, " ".join(w)) for i, w in enumerate(rows)]
    passage = " ".join(f"teil{k}" for k in range(60))
    out += [(10_000 + i, passage + " " + " ".join(f"x{rnd.randrange(10**6)}" for _ in range(300))) for i in range(40)]
    out += [(20_000, None), (20_001, ""), (20_002, " \t\n"), (20_003, "A b C"), (20_004, "a\tB C".replace("B", "b"))]
    out += [(20_005, "Ä x y z ä"), (20_006, "ä x y z ä"), (20_007, "lang " * 50_000), (20_008, "lang " * 9)]
    return out


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, texts, size, percent):
    df = spark.createDataFrame([(i, t, "de") for i, t in texts], "doc_id long, text string, component string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_groups(df, size, percent).collect()}
    assert got == expected(texts, size, percent)


def test_many_small_tiles_give_the_same_groups(spark, texts, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_SHINGLES", 500)
    df = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_groups(df, 4, 85).collect()}
    assert got == expected(texts, 4, 85)


def test_pages_of_one_template_form_no_cluster(spark, monkeypatch):
    rnd = random.Random(8)
    template = [f"rahmen{k}" for k in range(240)]
    pages = [(i, template + [f"y{rnd.randrange(10**8)}" for _ in range(180)]) for i in range(2000)]
    twin = (5000, edited(rnd, pages[7][1], 2))
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in [*pages, twin]], "doc_id long, text string")
    seen = []
    whole = ngram_join.candidate_clusters
    monkeypatch.setattr(ngram_join, "candidate_clusters", lambda *a: seen.append(whole(*a)) or seen[0])
    monkeypatch.setattr(ngram_join, "TILE_SHINGLES", 100_000)
    got = {r.doc_id: r.component_id for r in ngram_groups(df, 4, 85).collect()}
    assert got == {i: i for i, _ in pages} | {5000: 7}
    assert sorted(r.node for r in seen[0].collect()) == [7, 5000]


def test_bitmaps_never_rule_out_a_link():
    rnd = np.random.default_rng(3)
    for n in (1, 7, 31, 33, 64, 65, 500, 3000):
        base = rnd.integers(1, 2**63, n + 10, np.uint64)
        sets = [np.unique(np.concatenate([base[: n - n // 20], rnd.integers(1, 2**63, k, np.uint64)])) for k in (0, n // 20, n // 12)]
        sizes = np.array([len(s) for s in sets])
        for a in range(3):
            for b in range(a):
                common = len(np.intersect1d(sets[a], sets[b]))
                if 100 * common >= 85 * (sizes[a] + sizes[b] - common):
                    pair = [a, b]
                    bitmaps = [ngram_join.bitmap(sets[k]).tobytes() for k in pair]
                    assert ngram_join.maybe_linked(sizes[pair], bitmaps, np.zeros(2, int), True, 85), (n, a, b)


def test_pairs_at_the_threshold_share_a_key():
    rnd = np.random.default_rng(11)
    for percent in (80, 85):
        bands = Bands(percent)
        for n in [*range(5, 130), 400, 3000]:
            union = rnd.integers(1, 2**63, n, np.uint64)
            cut = n * (100 - percent) // 100
            mine = rnd.integers(0, cut + 1)
            a, b = np.sort(union[mine:]), np.sort(np.concatenate([union[:mine], union[cut:]]))
            if len(a) != len(b) or (a != b).any():
                assert np.intersect1d(set_keys(a, bands), set_keys(b, bands)).size, (n, percent)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert ngram_groups(spark.createDataFrame([], schema), 4, 85).count() == 0
    rows = [(7, "a b c d e"), (7, "a b c d e"), (3, "A B C D E"), (None, "a b c d e"), (None, "q r s t"), (None, None)]
    got = ngram_groups(spark.createDataFrame(rows, schema), 4, 85).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in got) == [
        (-1, 0, -1), (-1, 1, -1), (-1, 2, 3), (3, 2, 3), (7, 2, 3), (7, 2, 3)
    ]
