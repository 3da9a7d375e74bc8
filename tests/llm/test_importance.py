"""The draw towards a target's words against plain Python, on texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from wharfline.llm.importance import draw_like, drawn_documents


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, percent, least_words, longest, buckets):
    def counted(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t, longest)[1])

    own, wanted = counted(t for _, t in rows), counted(target)
    total, target_total = sum(own.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (total + buckets) / ((own[b] + 1) * (target_total + buckets)))) for b in range(buckets)]
    out = []
    for doc, text in rows:
        words, found = features(text, longest)
        weight = math.floor(sum(gain[zlib.crc32(f.encode()) % buckets] for f in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        out.append((doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words) >= least_words))
    drawn = sorted((r for r in out if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    ranks = {r: k for k, r in enumerate(drawn[: len(drawn) * percent // 100], 1)}
    return sorted((*r[:4], ranks.get(r)) for r in out if r[0] is not None)


def test_draw_equals_plain_python(spark):
    rnd = random.Random(12)
    vocabulary = ["Haus", "haus", "cat", "dog-fish", "naïve", "ÄRA", "42nd", "don't", "_x_", "tree", "日本 語", "cat\x00cat"]
    rows = [(i, " ".join(rnd.choices(vocabulary, k=rnd.choice((0, 5, 19, 20, 60))))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, " .,;\n"), (903, "cat " * 50_000), (904, rows[0][1]), (905, rows[0][1])]
    target = ["cat tree", "tree 42nd cat", None, "TREE"]
    docs = spark.createDataFrame([(*row, "own", 1) for row in [*rows, (None, "cat tree")]], "doc_id long, text string, score string, rank int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for settings in ((10, 20, 1, 10_000), (50, 5, 3, 97)):
        percent, least_words, longest, buckets = settings
        got = draw_like(docs.repartition(5), wanted, percent, least_words, longest, buckets).where("doc_id is not null").collect()
        assert sorted(map(tuple, got), key=lambda r: r[0]) == expected([*rows, (None, "cat tree")], target, *settings)
    kept = drawn_documents(docs, wanted)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r[0] for r in expected([*rows, (None, "cat tree")], target, 10, 20, 1, 10_000) if r[4]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c " * 9)], "doc_id long, text string")
    assert draw_like(docs.limit(0), docs).count() == 0
    assert [r["rank"] for r in draw_like(docs, docs.limit(0), percent=100).collect()] == [1]
