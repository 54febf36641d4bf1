"""Importance resampling against a plain model. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from quarry.llm import importance

RNG = random.Random(5)


def made_up(n, words):
    return RNG.choice([" ", ", ", "\n-- "]).join(RNG.choice(words) for _ in range(n))


def plain_draw(docs, target, percent, least_words, run_words, buckets, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, run_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    corpus, wanted = (Counter(b for text in texts for b in features(text)[1]) for texts in ([t for _, t in docs], target))
    s_all, t_all = corpus.total(), wanted.total()
    rows = []
    for doc_id, text in docs:
        n, found = features(text)
        weight = sum(
            math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets)))) for b in found
        )
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((n >= least_words, -score, doc_id, len(found), weight))
    drawn = sorted(r for r in rows if r[0])
    drawn = {r[2]: i + 1 for i, r in enumerate(drawn[: len(drawn) * percent // 100])}
    return sorted((doc_id, n, weight, -score, drawn.get(doc_id)) for _, score, doc_id, n, weight in rows)


def test_draw_matches_plain_model(spark):
    words = ["Éa", "one", "ONE", "x9", "ünd", "the", "a" * 70, "b" * 64, "it's", "日本", "tail_end", *map(str, range(30))]
    texts = [None, "", " ...", "one", made_up(30_000, words), *(made_up(RNG.randrange(1, 60), words) for _ in range(400))]
    texts += texts[50:90]
    docs, target = list(enumerate(texts)), [made_up(50, words[:6]), None, ""]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, rank int, segment string").repartition(7)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for run_words, percent, buckets in ((1, 10, 10_000), (3, 45, 97), (2, 100, 1000)):
        options = dict(percent=percent, least_words=20, run_words=run_words, buckets=buckets, seed=11)
        found = importance.resampled_documents(table, wanted, **options)
        assert sorted(map(tuple, found.collect())) == plain_draw(docs, target, **options)


def test_equal_scores_and_repeated_rows_get_ranks_of_their_own(spark):
    rows = [(5, 9)] * 300 + [(i, 9) for i in range(300)] + [(None, 9)] * 5 + [(1, 10)]
    scored = spark.createDataFrame([(i, s, 0, 0) for i, s in rows], "doc_id long, score long, weight long, n_features long").repartition(6)
    ranked = importance.with_ranks(scored.checkpoint(), 60).where("rank is not null").orderBy("rank").collect()
    order = sorted(rows, key=lambda r: (-r[1], -1 if r[0] is None else r[0]))
    assert [(r.rank, r.doc_id, r.score) for r in ranked] == [(n + 1, *order[n]) for n in range(len(rows) * 60 // 100)]


def test_tables_without_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resampled_documents(empty, empty).collect() == []
    one = spark.createDataFrame([(3, "few words")], "doc_id long, text string")
    assert [(r.doc_id, r.n_features, r.rank) for r in importance.resampled_documents(one, empty).collect()] == [(3, 2, None)]
