"""The pipeline's stages and the jobs over a whole folder, on texts made up for the tests, odd rows included."""

import os
import random
import tempfile
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from wharfline.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred string"
VOWELS = {"xa": "aeiou", "xb": "äöüyø"}


def sentence(rnd, lang, n):
    return " ".join("".join(rnd.choice("bdgklmnrst") + rnd.choice(VOWELS[lang]) for _ in range(rnd.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(21)
    rows = []
    for i in range(500):
        lang = rnd.choice(("xa", "xb"))
        text = sentence(rnd, lang, rnd.randint(30, 90))
        rows.append((i, text if i % 5 else text.upper().replace(" ", "!! "), lang, rnd.choice("abc")))
    copies = [(500 + i, rows[1][1] + " ba", "xa", "a") for i in range(6)]
    odd = [(600, None, "xa", "a"), (601, "", None, None), (602, " \n", "xb", "b"), (603, rows[2][1], None, None), (603, rows[2][1], None, None), (None, rows[3][1], "xa", None), (None, None, None, None)]
    odd += [(604, sentence(rnd, "xa", 20_000), None, "c"), (605, "<|endoftext|> ba bé", "xa", "a")]
    return [(*row, len(row[1] or ""), "own", "own") for row in [*rows, *copies, *odd]]


@pytest.fixture(scope="module")
def folder(spark, rows):
    path = tempfile.mkdtemp(prefix="wharfline-corpus-")
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(500)] + [(1, 1), (None, 1), (2, None)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    rnd = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rnd.normal(size=(120, 8)))]
    spark.createDataFrame([*vectors, (120, vectors[0][1]), (121, None)], "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    spark.createDataFrame([(1, "ba be bi"), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_pass_on_what_they_keep(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality classifier", "language identification", "n-gram Jaccard join", "mixing sources to target weights", "packing"
    ]
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0
        kept[name] = found.collect()
    good = {r.doc_id for r in kept["quality classifier"]}
    assert np.mean([(i in good) == (i % 5 > 0) for i in range(500)]) > 0.97
    known = {r.doc_id for r in kept["language identification"]}
    assert not known & {600, 601, 602} and len(known & set(range(500))) > 490
    # Copies of document 1, and the repeated and the nameless copy of others, leave one row each.
    single = [r.doc_id for r in kept["n-gram Jaccard join"]]
    assert 1 in single and not set(range(500, 506)) & set(single) and 2 in single and 603 not in single
    assert set(range(500)) <= set(single)
    assert sum(len((r.text or "").split()) for r in kept["mixing sources to target weights"]) == pytest.approx(sum(len((r[1] or "").split()) for r in rows), abs=4)


def test_the_whole_pipeline_packs_all_that_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    filled = {}
    for r in pieces:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 1024 and sum(n < 1024 for n in filled.values()) <= 1
    assert not {r.doc_id for r in pieces} & {500, 501, 502, 600, 601, 602}


def test_jobs_return_the_agreed_columns_and_folds(spark, folder, rows):
    quality = jobs.quality_scores(spark, folder).collect()
    assert len(quality) == len(rows) and list(quality[0].asDict()) == ["doc_id", "held_out", "score", "predicted"]
    known = [r for r in quality if r.doc_id is not None]
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for r in known)
    assert np.mean([r.predicted == (r.doc_id % 5 > 0) for r in known if r.held_out and r.doc_id < 500]) > 0.95
    languages = [r for r in jobs.document_languages(spark, folder).collect() if r.doc_id is not None]
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1) for r in languages)
    assert {r.doc_id for r in languages if r.lang_pred == "und"} == {600, 601, 602}
    groups = {r.vec_id: (r.component_id, r.kept) for r in jobs.near_duplicate_vectors(spark, folder).collect()}
    assert groups[0] == (0, True) and groups[120] == (0, False) and groups[121] == (121, True)
    near = jobs.nearest_embeddings(spark, folder).collect()
    assert {r.query_id for r in near} == {0, 50, 100} and [r.vec_id for r in near if (r.query_id, r["rank"]) == (0, 1)] == [120]
    shards = jobs.byte_balanced_shards(spark, folder).collect()
    assert len(shards) == len(rows) and {r.shard for r in shards} == set(range(24)) and {(r.law, r.grown_shard) for r in shards} == {("bytes", None)}
    sizes = sorted((r.doc_id or -1, r["size"], r.text_crc32) for r in shards)
    assert sizes == sorted((i or -1, len((t or "").encode()) + 8, None if t is None else crc32(t.encode())) for i, t, *_ in rows)
    mixed = jobs.source_mix(spark, folder)
    assert mixed.columns == ["doc_id", "size", "source_size", "target", "taken"] and mixed.count() == len(rows)
    drawn = jobs.benchmark_like_draw(spark, folder)
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"] and drawn.count() == len(rows)


def test_packed_pieces_hold_the_ids_of_another_encoder(spark, folder, rows):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode_special_tokens = True
    pieces = [r for r in jobs.packed_sequences(spark, folder).collect() if r.doc_id is not None]
    for doc, text, *_ in rows:
        if doc is None or doc == 603:
            continue
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = sorted((r.start, r.length, r.ids_crc32, r.doc_tokens) for r in pieces if r.doc_id == doc)
        assert sum(n for _, n, *_ in mine) == len(ids)
        assert all(crc32(ids[a : a + n].tobytes()) == check and total == len(ids) for a, n, check, total in mine)


def test_personal_data_is_counted_by_the_patterns_alone(spark, folder, monkeypatch):
    # Made-up spans: a pattern found the first, only the tagger the others.
    found = [("email", 0, 9, True), ("email", 20, 35, False), ("phone", 40, 52, False)]
    spans = spark.createDataFrame([(1, found)], "doc_id long, spans array<struct<kind: string, start: long, end: long, usual: boolean>>")
    monkeypatch.setattr(jobs, "corpus_tagger", lambda docs: None)
    monkeypatch.setattr(jobs, "personal_data", lambda docs, tagger: spans)
    row = jobs.personal_data_spans(spark, folder).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 0, 0, 0)
    assert row.spans == "email:0:9,email:20:35,phone:40:52"
