"""Mixing, packing, sharding, token counts and classifiers on texts made up for the tests, odd ones included."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from wharfline.llm.language_id import fit_language, with_language
from wharfline.llm.mixing import mix, mixed_documents
from wharfline.llm.packing import pack, pack_documents
from wharfline.llm.quality import fit_quality, with_quality
from wharfline.llm.sharding import shard_documents
from wharfline.llm.token_counts import attribute, line_starts, section_tokens
from wharfline.llm.tokenizer import Tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, score string"
VOWELS = {"xa": "aeiou", "xb": "äöüyø"}


def words(rnd, lang, n):
    return " ".join("".join(rnd.choice("bdgklmnrst") + rnd.choice(VOWELS[lang]) for _ in range(rnd.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(1)
    out = []
    for i in range(600):
        lang = rnd.choice(("xa", "xb"))
        out.append((i, words(rnd, lang, rnd.choice((3, 40, 200))), lang, rnd.choice(("a", "a", "a", "b", "Z", None)), "own"))
    long = words(rnd, "xa", 30_000)
    return [*out, (900, None, None, "a", None), (901, "", "xa", None, None), (902, " \n\t ", "xa", "b", None), (903, "12 !? 7", None, "c", None), (904, long, "xa", "d", None), (None, "ba be", "xa", "a", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_mix_reaches_every_target_exactly(docs, rows, empty):
    got = mix(docs).selectExpr("row.doc_id", "row.source", "size", "source_size", "target", "taken").collect()
    sizes = defaultdict(int)
    for _, text, _, source, _ in rows:
        sizes[source] += size(text)
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, left, open_ = {}, float(sum(sizes.values())), set(names)
    while True:
        level = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * level > 3 * sizes[s]]
        for s in full:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
            open_.remove(s)
        if not full:
            break
    target |= {s: weight[s] * level for s in open_}
    taken = defaultdict(int)
    for r in got:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == sizes[r.source]
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) <= 0.5 for s in names)
    assert {(r.doc_id, r.taken) for r in mix(docs.repartition(7)).selectExpr("row.doc_id", "taken").collect()} == {(r.doc_id, r.taken) for r in got}
    assert mix(empty).count() == 0


def test_mix_of_rows_without_or_with_shared_ids(spark):
    rnd = random.Random(9)
    rows = [(None, words(rnd, "xa", rnd.randint(1, 60)), None, "a", "") for _ in range(500)] + [(7, words(rnd, "xa", 30), None, "b", "") for _ in range(200)]
    rows += [(None, "same text again", None, "c", "")] * 300 + [(8, "ba", None, "a", "")] * 2
    got = mix(spark.createDataFrame(rows, SCHEMA)).selectExpr("row.source", "size", "target", "taken").collect()
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(got) == len(rows) and abs(taken["a"] - target["a"]) <= 2 and abs(taken["b"] - target["b"]) <= 1 and abs(taken["c"] - target["c"]) <= 300


def test_mixed_documents_hold_the_words_taken(docs):
    taken = {r.doc_id: r.taken for r in mix(docs).selectExpr("row.doc_id", "taken").collect() if r.taken}
    held = Counter()
    mixed = mixed_documents(docs)
    originals = {r.doc_id: r.text for r in docs.collect()}
    for r in mixed.collect():
        assert originals[r.doc_id].startswith(r.text)
        held[r.doc_id] += size(r.text)
    assert held == taken and mixed.columns == docs.columns


def test_packed_sequences_round_trip(docs, rows, tokenizer, empty):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, tokenizer).collect():
        assert r.length == len(r.ids)
        pieces[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text, *_ in rows:
        ids = [i for _, piece, _ in sorted(pieces[doc]) for i in piece]
        assert ids == [*tokenizer.encode(text), 0] and {n for *_, n in pieces[doc]} == {len(ids)}
    for parts in sequences.values():
        assert [offset for offset, _ in sorted(parts)] == list(np.cumsum([0, *(n for _, n in sorted(parts))])[:-1])
    filled = sum(n for parts in sequences.values() for _, n in parts)
    assert max(sum(n for _, n in parts) for parts in sequences.values()) <= 1024 and filled > 0.97 * 1024 * len(sequences)
    assert pack_documents(empty, tokenizer, digest=True).count() == 0


def test_pack_handles_any_lengths():
    rnd = np.random.default_rng(2)
    for lengths in ([], [0, 0], [5], [1024] * 4, [600] * 50, [400] * 50, [3000, 1, 1], rnd.integers(1, 1500, 700)):
        sequences = pack(np.array(lengths, int), 1024)
        held = sorted(piece for s in sequences for piece in s)
        assert all(sum(n for *_, n in s) <= 1024 for s in sequences)
        assert sum(sum(n for *_, n in s) < 1024 for s in sequences) <= 1
        for doc, n in enumerate(lengths):
            mine = [(start, k) for d, start, k in held if d == doc]
            assert sum(k for _, k in mine) == n and [s for s, _ in mine] == list(np.cumsum([0, *(k for _, k in mine)])[:-1])


def test_shards_are_balanced_and_numbered(spark, empty):
    rnd = random.Random(4)
    rows = [(i, "gleich" if i % 3 else "ü" * rnd.randint(0, 400)) for i in range(6000)] + [(None, None), (None, "a"), (7, "gleich")]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    loads, slots = Counter(), defaultdict(list)
    for r in got:
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sum(loads.values()) == sum(len((t or "").encode()) + 8 for _, t in rows)
    assert max(loads.values()) < 1.01 * min(loads.values()) and set(loads) == set(range(5))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(empty, 5).count() == 0


def test_section_tokens_add_up_and_follow_the_rule(docs, rows, tokenizer):
    totals = defaultdict(int)
    for r in section_tokens(docs, tokenizer).collect():
        totals[r.doc_id] += r.n_tokens
    assert totals == {doc: len(tokenizer.encode(text)) for doc, text, *_ in rows}
    assert list(line_starts(b"a\n\nb\n")) == [0, 2, 3] and list(line_starts(b"")) == [0]
    # Tokens of 2, 4, 2 and 1 bytes over sections from 0, 3 and 7: the second has three of four bytes, the third ties.
    assert list(attribute(np.array([2, 4, 2, 1]), np.array([0, 3, 7]))) == [1, 2, 1]


def test_quality_on_rows_kept_out(spark, docs, empty):
    rnd = random.Random(8)
    made = [(i, words(rnd, "xa", 50) if i % 4 else words(rnd, "xa", 50).upper().replace(" ", "!! ")) for i in range(1200)]
    table = spark.createDataFrame(made, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, label int")
    model = fit_quality(table, labels)
    got = with_quality(table, model).where("doc_id >= 600").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 > 0) for r in got]) > 0.98
    scored = with_quality(docs, model)
    assert scored.columns == docs.columns and scored.where("score between 0 and 1").count() == docs.count()
    assert with_quality(docs, fit_quality(empty, labels)).where("score = 0.5").count() == docs.count()


def test_language_on_rows_kept_out(docs, empty):
    got = with_language(docs, fit_language(docs.where("doc_id % 2 = 0"))).collect()
    assert len(got) == docs.count() and "score" in got[0]
    known = [r for r in got if r.lang and r.doc_id and r.doc_id % 2 and r.doc_id < 900]
    assert np.mean([r.lang == r.lang_pred for r in known]) > 0.98
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {900, 901, 902, 903}
    assert with_language(docs, fit_language(empty)).where("rejected").count() == docs.count()
