"""Personal data in texts. All addresses and numbers are made up for the tests."""

import random
import re

import numpy as np
import pytest

from wharfline.llm.char_tagger import Tagger
from wharfline.llm.personal_data import corpus_tagger, fit_tagger, is_disguised, labelled_texts, masked_documents, passes_luhn, pattern_spans, personal_data, tagger_spans

WORDS = "The harbour office opens at nine, and closes when the last ship has left. Wer zuerst kommt, mahlt zuerst; das gilt auch hier. Les années passent: 12 or 1999?".split()
PIECES = [" ".join(random.Random(k).choices(WORDS, k=12)) for k in range(400)]


@pytest.fixture(scope="module")
def tagger():
    return fit_tagger(labelled_texts(PIECES[:300], 1800))


def plain_patterns(text):
    def digits(match):
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text) if valid(m.group())]


def test_patterns_equal_plain_ones():
    rnd = random.Random(5)
    for _ in range(20_000):
        text = "".join(rnd.choice("ab@@..1122334500- ()++_é") for _ in range(rnd.randint(0, 60)))
        assert pattern_spans(text) == plain_patterns(text)
    assert passes_luhn("4242424242424242") and not passes_luhn("4242424242424241")
    for long in ("1" * 300_000, "a" * 300_000, "1." * 100_000, "+1" * 100_000, "@a" * 100_000):
        pattern_spans(long)


def test_gradient_is_that_of_the_loss():
    rnd = np.random.default_rng(1)
    model = Tagger.fresh(6, 3)
    model.weights = {name: w.astype(np.float64) for name, w in model.weights.items()}
    codes, tags = rnd.integers(0, 6, (4, 7)), rnd.integers(0, 3, (4, 7))
    _, gradient = model.gradient(codes, tags)
    for name, w in model.weights.items():
        at = np.unravel_index(np.abs(gradient[name]).argmax(), w.shape)
        losses = []
        for step in (1e-5, -2e-5):
            w[at] += step
            losses.append(model.gradient(codes, tags)[0])
        w[at] += 1e-5
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(gradient[name][at], rel=1e-4)


def test_other_notations_in_texts_kept_out(tagger):
    held_out = list(labelled_texts(PIECES[300:], 1500, seed=99))
    texts = [text for text, _ in held_out]
    usual = list(map(pattern_spans, texts))
    added = tagger_spans(tagger, texts, usual)
    wanted = [{s for s in spans if s not in known} for (_, spans), known in zip(held_out, usual, strict=True)]
    right = sum(len(w & set(found)) for w, found in zip(wanted, added, strict=True))
    assert right > 0.75 * sum(map(len, wanted))
    assert right > 0.95 * sum(map(len, added))


def test_disguised_values_must_be_valid():
    assert is_disguised("email", "ann.lee (at) mail.example.org") and not is_disguised("email", "see you @ noon")
    assert is_disguised("ip", "10[.]0[.]0[.]7") and not is_disguised("ip", "10[.]0[.]0[.]700")
    assert is_disguised("card", "4242/4242/4242/4242") and not is_disguised("card", "4242/4242/4242/4241")
    assert is_disguised("phone", "(212) 555-0143") and not is_disguised("phone", "12-34-56")


def test_whole_documents(spark, tagger):
    call = "Call +1 (212) 555-0143 4242424242424242 now, or write to ann@mail.example.org."
    texts = [(1, call), (1, call), (2, None), (3, ""), (4, "no data here, only 1999 words"), (None, "at 10.0.0.7"), (5, "ü " * 200_000 + call)]
    docs = spark.createDataFrame([(*row, "own") for row in texts], "doc_id long, text string, spans string")
    got = personal_data(docs, tagger).collect()
    assert len(got) == len(texts)
    for row in got:
        text = next(t for i, t in texts if i == row.doc_id) or ""
        usual = [(s.kind, s.start, s.end) for s in row.spans if s.usual]
        assert usual == plain_patterns(text)
        found = {text[s.start : s.end] for s in row.spans}
        if call in text:
            # The two numbers run into one another, which only the tagger can tell apart.
            assert found >= {"+1 (212) 555-0143", "ann@mail.example.org"}
    masked = masked_documents(docs, tagger)
    assert masked.columns == docs.columns
    rows = {r.doc_id: r.text for r in masked.collect()}
    assert rows[2] is None and rows[3] == "" and rows[4] == texts[4][1] and rows[None] == "at <ip>" and "<email>" in rows[1] and "555" not in rows[5]
    assert personal_data(docs.limit(0), tagger).count() == 0


def test_a_corpus_without_texts_has_a_tagger_too(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert personal_data(docs, corpus_tagger(docs)).first().spans == []
