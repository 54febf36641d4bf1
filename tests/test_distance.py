"""Edit distance and fuzzy all-words search against brute-force models."""

from __future__ import annotations

import functools

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from quarry.functions.distance import osa
from quarry.operators.fuzzy import fuzzy_all_words


def osa_distance(a: str, b: str) -> int:
    """Optimal string alignment by the usual two-row dynamic programme."""
    la, lb = len(a), len(b)
    prev2, prev = [], list(range(lb + 1))
    for i in range(1, la + 1):
        cur = [i] + [0] * lb
        for j in range(1, lb + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            v = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                v = min(v, prev2[j - 2] + 1)
            cur[j] = v
        prev2, prev = prev, cur
    return prev[lb]


def brute_osa(a: str, b: str) -> int:
    """Optimal string alignment by plain recursion over prefixes."""

    @functools.lru_cache(maxsize=None)
    def d(i: int, j: int) -> int:
        if i == 0:
            return j
        if j == 0:
            return i
        best = min(d(i - 1, j) + 1, d(i, j - 1) + 1, d(i - 1, j - 1) + (a[i - 1] != b[j - 1]))
        if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
            best = min(best, d(i - 2, j - 2) + 1)
        return best

    return d(len(a), len(b))


def _spark_osa(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    return [r.d for r in df.select(osa(F.col("a"), F.col("b")).alias("d")).collect()]


def test_known_distances(spark):
    pairs = [("ab", "ba"), ("ca", "abc"), ("é", "e"), ("widgte", "widget"), ("", "abc"), ("abc", ""), ("", "")]
    assert _spark_osa(spark, pairs) == [1, 3, 1, 1, 3, 3, 0]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcé😀", max_size=6), st.text(alphabet="abcé😀", max_size=6))
def test_model_matches_brute_force(a, b):
    assert osa_distance(a, b) == brute_osa(a, b)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="abcé😀", max_size=7), st.text(alphabet="abcé😀", max_size=7)), min_size=1, max_size=60))
def test_column_matches_model(spark, pairs):
    assert _spark_osa(spark, pairs) == [osa_distance(a, b) for a, b in pairs]


def test_fuzzy_all_words_matches_brute_force(spark):
    import regex

    from quarry.functions.text import WORD_PATTERN

    # Made-up titles for the test, with near misses and a null.
    titles = [
        (1, "Red Widget Harbor (1994)"),
        (2, "Widgte Harbr"),
        (3, "Harbour Widgets"),
        (4, "Widget"),
        (5, "Wdgt Hrbr"),
        (6, None),
        (7, "harbor widge"),
        (8, "Iwdgte Harbro"),
    ]
    df = spark.createDataFrame(titles, "id int, title string")
    query = ["widgte", "harbr"]
    got = {r.id: r.edits for r in fuzzy_all_words(df, "title", " ".join(query)).collect()}

    vocab = sorted({w for _, t in titles if t for w in regex.findall(WORD_PATTERN, t.lower())})
    allowed = {}
    for q in query:
        near = sorted((osa_distance(q, v), v) for v in vocab if osa_distance(q, v) <= 2)[:50]
        allowed[q] = {v: e for e, v in near}
    expected = {}
    for i, t in titles:
        ws = regex.findall(WORD_PATTERN, t.lower()) if t else []
        best = [min((allowed[q][w] for w in ws if w in allowed[q]), default=None) for q in query]
        if all(b is not None for b in best):
            expected[i] = sum(best)
    assert got == expected


def test_fuzzy_keeps_only_closest_expansions(spark):
    # Three vocabulary words within reach of "abcd"; with one expansion only
    # the closest (then alphabetical) counts.
    df = spark.createDataFrame([(1, "abcd"), (2, "abce"), (3, "abdc")], "id int, t string")
    got = {r.id for r in fuzzy_all_words(df, "t", "abcx", limit=1).collect()}
    assert got == {1}


def _fuzzy_model(rows, query, limit=50, k=2):
    """Brute force: ids -> summed least edits, as the fuzzy search defines it."""
    from quarry.functions.text import _query_words_plain

    words = {i: _query_words_plain((t or "").lower()) for i, t in rows}
    vocab = sorted({w for ws in words.values() for w in ws})
    terms = _query_words_plain(query.lower())
    allowed = []
    for q in terms:
        near = sorted((d, v) for v in vocab if (d := osa_distance(q, v)) <= k)[:limit]
        allowed.append({v: d for d, v in near})
    out = {}
    for i, ws in words.items():
        best = [min((a[w] for w in ws if w in a), default=None) for a in allowed]
        if all(b is not None for b in best):
            out[i] = sum(best)
    return out


def test_fuzzy_jobs_match_brute_force_on_real_tables(spark, data_root):
    import os

    from quarry.plans import catalogue, movies

    path = os.path.join(data_root, "sf0.01")
    titles = spark.read.parquet(os.path.join(path, "movie_titles.parquet")).select("movie_id", "title").collect()
    got = {r.movie_id: r.edits for r in movies.movies_fuzzy_title(spark, path).collect()}
    assert got == _fuzzy_model([(r.movie_id, r.title) for r in titles], "widgte harbr") and 57 in got
    shows = spark.read.parquet(os.path.join(path, "show_catalogue.parquet")).select("show_id", "cast_members").collect()
    got = {r.show_id for r in catalogue.cast_fuzzy_match(spark, path).collect()}
    assert got == set(_fuzzy_model([(r.show_id, r.cast_members) for r in shows], "Galowey Ashgrov"))
