"""Periodic runs against a search of every period, on words made up for the tests."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from wharfline.llm.periodic_runs import find_runs, periodic_runs, repeating, without_repeats


def every_period(words, least_length, least_periods):
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least_length, least_periods * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 12), st.integers(2, 4), st.integers(1, 9))
def test_runs_equal_those_of_every_period(words, least_length, least_periods, period):
    for text in (words, words[:5] + words[5 : 5 + period] * 7 + words[:9]):
        assert find_runs(text, least_length, least_periods) == every_period(text, least_length, least_periods)


def test_whole_documents(spark):
    rnd = random.Random(3)
    plain = [rnd.choice("abcdefghij") * rnd.randint(1, 3) for _ in range(300)]
    texts = {
        1: " ".join(plain), 2: "x y " + " ".join(plain[:9]) * 1 + "\n" + "\t".join(plain[:9] * 8) + " z", 3: None, 4: "", 5: " \n ", 6: "é " * 30 + "É", 7: "a " * 23,
        8: " ".join(["a"] * 24 + ["b", "c"] * 12), 9: "lorem ipsum dolor " * 30_000,
    }
    rows = [(i, t, "own", "own") for i, t in texts.items()] + [(None, texts[6], "own", None), (2, texts[2], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string")
    got = periodic_runs(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (texts[row.doc_id or 6] or "").split()
        runs = every_period(words, 24, 3) if row.doc_id != 9 else [(0, 90_000, 3)]
        assert [tuple(run) for run in row.runs] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed.split(" ") == ([w for i, w in enumerate(words) if i not in repeated] or [""])
    assert periodic_runs(docs.limit(0)).count() == 0


def test_texts_with_runs_are_never_passed_over():
    import pyarrow as pa

    texts = ["q " + "a b c d e f g h " * 3, "q " + "a b c d e f g h " * 2, "A a " * 12, "x", None]
    assert {0, 2} <= repeating(pa.array(texts), 16)
    assert without_repeats(list("xababab"), [(1, 6, 2)]) == list("xab")
