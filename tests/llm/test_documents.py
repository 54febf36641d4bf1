"""Operations on documents over small tables with odd rows. All texts are made up."""

import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import decontamination, near_duplicates, quality, secrets, toxicity
from quarry.llm.components import connected_components
from quarry.llm.named_rows import named_rows

RNG = random.Random(3)
WORDS = ["".join(RNG.choice(string.ascii_lowercase) for _ in range(RNG.randrange(2, 9))) for _ in range(3000)]
SCHEMA = "doc_id long, text string, a string, id long, similarity int"


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "x", 1, 2) for i, text in enumerate(texts)], SCHEMA)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    base = prose(80).split()
    texts = [None, "", " \n", "one", "ONE", prose(20000), prose(80)]
    for edits in (0, 0, 1, 1, 2, 2, 3, 3, 4, 5, 6) * 4:
        copy = list(base)
        for at in RNG.sample(range(80), edits):
            copy[at] = RNG.choice(WORDS)
        texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= 75 * len(x | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicate_components(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(x), group[i], group[i] == i) for i, x in enumerate(sets)
    }


def test_rows_without_own_id_are_checked(spark):
    copy, other, item = prose(60), prose(60), prose(40)
    rows = [(None, copy), (None, copy), (9, copy), (5, other), (5, other), (5, prose(60)), (None, item), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.without_near_duplicates(docs)
    found = sorted(map(tuple, kept.collect()), key=str)
    assert kept.columns == docs.columns and found == sorted([rows[2], rows[3], *rows[5:]], key=str)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = decontamination.without_benchmark(docs, benchmark).collect()
    assert sorted(map(tuple, left), key=str) == sorted(rows[:6] + rows[7:], key=str)


def test_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(70)] + [(100, 200), (5, 5)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(71)} | {100: 100, 200: 100}


def test_benchmark_items_found(spark):
    items = [prose(40), prose(15), "too short", None]
    changed = items[0].split()
    changed[20] = "other"
    texts = [None, "", prose(500), prose(30) + " " + items[0].upper() + "\n" + prose(9), " ".join(changed), items[1], "too short", "a too short text"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id, r.first_word) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert found == {(3, 0, 30), (4, 0, 0), (5, 1, 0), (6, 2, 0)}
    kept = decontamination.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2, 7}


def test_benchmark_matches_equal_all_windows(spark):
    items = [prose(n) for n in (5, 9, 20, 40)] + ["la " * 12 + prose(8)]
    texts = []
    for item in items * 6:
        copy = item.split()
        for at in RNG.sample(range(len(copy)), RNG.randrange(0, 3)):
            copy[at] = RNG.choice(WORDS)
        texts.append(" ".join([prose(RNG.randrange(0, 30)), *copy, prose(RNG.randrange(0, 30))]).strip())

    def weights(words):
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))

    expected = set()
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            words, b = text.split(), weights(item.split())
            size = len(item.split())
            windows = [weights(words[k : k + size]) for k in range(max(1, len(words) - size + 1))]
            if max((a & b).total() / (a | b).total() for a in windows) >= 0.75:
                expected.add((i, j))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.benchmark_matches(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(expected) > 10


def test_named_rows(spark):
    rows = spark.range(50_000).select((F.col("id") * 7).alias("k"), F.lit("x").alias("_bitmap_text"))
    for n in (0, 5, 40_000):
        assert sorted(r.k for r in named_rows(rows, "k", spark.range(n)).collect()) == list(range(0, n, 7))


def test_known_forms_in_long_texts_match_regular_expressions(spark):
    # Made-up fragments of credentials, so that forms meet the ends of pieces in every way.
    parts = ["password", "Token", "api_key", "API-key", " ", " ", "  ", ":", "=", '"', "'", "abcdefgh", "é", "\n", ",", "AKIA", "Z9" * 7, "0af3" * 8, ".", "x"]
    texts = ["".join(RNG.choice(parts) for _ in range(n)) for n in [5] * 50 + [4000] * 12]
    forms = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 0, 16),
        "hex": (r"[0-9a-f]+", 0, 0, 32),
    }
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in secrets.find_secrets(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = [
            (m.start(), order, m.end(), kind)
            for order, (kind, (pattern, flags, group, least)) in enumerate(forms.items())
            for m in re.finditer(pattern, text, flags)
            if len(m[group]) >= least
        ]
        assert found[i] == [(kind, start, end) for start, _, end, kind in sorted(spans)]


def test_many_secrets_in_one_text(spark):
    # Made-up passwords.
    text = " ".join(f"password: abcdefgh{i}" for i in range(30_000))
    docs = documents(spark, [text, "clean, " * 9000])
    assert len(secrets.find_secrets(docs).where("doc_id = 0").first().base) == 30_000
    masked = {r.doc_id: r.text for r in secrets.without_secrets(docs).collect()}
    assert masked == {0: " ".join(["[SECRET]"] * 30_000), 1: "clean, " * 9000}


def test_secrets(spark):
    letters = string.ascii_letters + string.digits
    random_strings = ["".join(RNG.choice(letters) for _ in range(40)) for _ in range(40)]
    texts = [None, "", "é Token: 'abcdefgh' and secret=short", "AKIA" + "Q7" * 8] + [f"see {x} now" for x in random_strings]
    texts += ["see " + "".join(RNG.choice(["the", "tion", "er", "keit", "ung", "hei"]) for _ in range(12)) + " now" for _ in range(40)]
    docs = documents(spark, texts)
    found = {r.doc_id: secrets_of(r) for r in secrets.find_secrets(docs).collect()}
    assert found[0] == found[1] == []
    assert found[2] == [("assign", 2, 18)] and found[3] == [("access", 0, 20)]
    hits = [bool(found[i]) for i in range(4, 84)]
    assert sum(hits[:40]) >= 30 and sum(hits[40:]) == 0
    masked = {r.doc_id: r.text for r in secrets.without_secrets(docs).collect()}
    assert masked[2] == "é [SECRET]' and secret=short" and masked[0] is None and len(masked) == len(texts)


def test_thresholds_count_different_strings(spark):
    def thresholds(tests):
        schema = "marks struct<tested:array<struct<test:struct<kind:string,chance:double,string:long>>>>"
        return secrets.accepted_thresholds(spark.createDataFrame([(([(test,) for test in tests],),)], schema))

    spread = [("long", (i + 0.5) / 1000, i) for i in range(1000)]
    assert thresholds(spread + [("long", 0.42, -1)] * 2000) == {"long": 0.002}
    words = [("words", 0.0 if i % 50 else 0.6, i) for i in range(2000)]
    assert thresholds(words[:500] + [words[50]] * 2000) == {}
    assert thresholds([("lone", 0.3, 1)]) == {"lone": 0.002}
    few = [(f"few{i % 20}", (i + 0.5) / 100, i) for i in range(100)] + [("few0", 0.0, -i) for i in range(1, 100)]
    assert thresholds(few) == {f"few{i}": 0.002 for i in range(20)}


def secrets_of(row):
    return [(s.kind, s.start, s.end) for s in row.spans]


def labelled(spark):
    texts = [None, ""] + [prose(60) + ("." if i % 2 else " zorg vile zorgish " + prose(5) + " vile") for i in range(300)]
    texts = [t if i % 3 else (t or "").upper() + "!!!! " * 9 for i, t in enumerate(texts)]
    labels = [(i, int(i % 3 > 0), int("zorg" in (t or "").lower())) for i, t in enumerate(texts)]
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_keeps_good_documents(spark):
    docs, labels = labelled(spark)
    kept = {r.doc_id for r in quality.good_documents(docs, labels).collect()}
    assert len(kept ^ {i for i in range(302) if i % 3}) <= 6
    assert quality.good_documents(docs, labels.limit(0)).count() == 302


def test_toxic_segments(spark):
    docs, labels = labelled(spark)
    model = toxicity.learn_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity_score(model, docs.text).alias("score")).collect()}
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    assert {i for i, score in scores.items() if score >= 0.5} == toxic
    assert {r.doc_id for r in toxicity.toxic_segments(model, docs).collect()} == toxic


def test_nothing_is_toxic_without_labels(spark):
    docs, labels = labelled(spark)
    model = toxicity.learn_toxicity(docs, labels.limit(0))
    assert docs.where(toxicity.toxicity_score(model, docs.text) >= toxicity.THRESHOLD).count() == 0


def test_all_maximal_segments():
    def best_first(scores, offset=0):
        """The segment with the highest sum, then the same on both sides of it."""
        sums = [(sum(scores[i:j]), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        total, i, j = max(sums, default=(0, 0, 0))
        if total <= 0:
            return []
        return best_first(scores[:i], offset) + [(i + offset, j - 1 + offset)] + best_first(scores[j:], j + offset)

    for _ in range(200):
        scores = np.array([RNG.choice([-0.7, RNG.uniform(0.1, 2)]) for _ in range(14)])
        at = np.flatnonzero(scores > 0)
        assert [s[:2] for s in toxicity.maximal_segments(at, scores[at], 0.7)] == best_first(scores.tolist())


@pytest.mark.parametrize("penalty", [0.0, 0.4, 2.0])
def test_maximal_segment_is_the_best(penalty):
    for _ in range(200):
        scores = [RNG.choice([-penalty, 1.0, 2.5]) for _ in range(12)]
        at = np.flatnonzero(np.array(scores) > 0)
        best = max([0] + [sum(scores[i:j]) for i in range(12) for j in range(i + 1, 13)])
        found = toxicity.maximal_segments(at, np.array(scores)[at], penalty)
        assert max([0] + [s for *_, s in found]) == pytest.approx(best)


def test_empty_tables(spark):
    docs, labels = documents(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_components(docs).count() == 0
    assert decontamination.benchmark_matches(docs, benchmark).count() == 0
    assert secrets.without_secrets(docs).count() == quality.good_documents(docs, labels).count() == 0
    assert toxicity.learn_toxicity(docs, labels).tokens.size == 0
