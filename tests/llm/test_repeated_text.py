"""Removal of repeated passages against a count of all substrings. All texts are made up."""

import random
from collections import Counter
from itertools import groupby

import pytest

from quarry.llm import repeated_text

RNG = random.Random(4)


def plain_removal(docs, length):
    texts = [(t or "").encode() for _, t in docs]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    rows = []
    for (doc_id, _), text in zip(docs, texts):
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(c for c, g in zip(text, gone) if not g)
        rows.append((doc_id, len(text), sum(gone), sum(g for g, _ in groupby(gone)), kept))
    return sorted(rows, key=str)


def test_merged_transforms_find_all_repeats():
    for _ in range(300):
        length = RNG.choice([2, 3, 6, 8])
        texts = ["".join(RNG.choice("ab") for _ in range(RNG.randrange(length, 40))) for _ in range(RNG.randrange(1, 9))]
        texts = [t.encode() for t in texts]
        seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
        expected = [i + length <= len(t) and seen[t[i : i + length]] > 1 for t in texts for i in range(len(t))]
        assert repeated_text.repeated_windows(texts, length).tolist() == expected


def prose(n):
    return "".join(RNG.choice("abcdefgh üñ€") for _ in range(n))


@pytest.mark.parametrize("merged_pieces", [1000, 3])
def test_removal_matches_plain_count(spark, merged_pieces):
    quoted, long = prose(90), prose(5000)
    texts = [None, "", "short", "a" * 300, "ab" * 100, long, long[:2000] + "x" + long[2000:], long[300:340], long]
    texts += [prose(RNG.randrange(0, 60)) + quoted + prose(RNG.randrange(0, 60)) for _ in range(40)]
    texts += [quoted[RNG.randrange(60) :] + quoted[: RNG.randrange(60)] for _ in range(40)]
    docs = [*enumerate(texts), (None, quoted), (None, quoted), (None, None), (3, "a" * 300), (3, prose(50))]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, start int, anchor string").repartition(5)
    found = repeated_text.without_repeats(table, 24, merged_pieces)
    assert sorted((tuple(r)[:4] + (bytes(r.kept),) for r in found.collect()), key=str) == plain_removal(docs, 24)


def test_long_texts_are_cut_without_a_seam(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "STRETCH", 100)
    text = prose(1000)
    docs = [(1, text + prose(77)), (2, prose(133) + text[150:]), (3, text[:500] * 2)]
    cut = repeated_text.pieces(spark.createDataFrame([(i, 0, t) for i, t in docs], "doc_id long, digest long, text string").repartition(3), 24)
    starts = Counter((r.doc_id, at) for r in cut.collect() for at in range(r.start, r.start + r.size - 23))
    assert starts == Counter((i, at) for i, t in docs for at in range(len(t.encode()) - 23))


def test_no_documents(spark):
    assert repeated_text.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
