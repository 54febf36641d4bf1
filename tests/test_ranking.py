"""BM25 ranking, top hits and title lookups against plain Python models."""

from __future__ import annotations

import math
import os

import pytest
import regex
from pyspark.sql import functions as F

from quarry.functions.text import WORD_PATTERN
from quarry.operators import lookup, ranking
from quarry.plans import movies

# Made-up one-line descriptions for the test, with a repeated word and an
# empty text.
DOCS = [
    ("d1", "winter journey home"),
    ("d2", "a long winter, a longer winter"),
    ("d3", "journey"),
    ("d4", ""),
    ("d5", "nothing to see here at all today"),
    ("d6", None),
]


def model_scores(query_terms):
    toks = {i: regex.findall(WORD_PATTERN, (t or "").lower()) for i, t in DOCS}
    with_words = [w for w in toks.values() if w]
    n, avg = len(with_words), sum(map(len, with_words)) / len(with_words)
    out = {}
    for i, w in toks.items():
        if not set(query_terms) & set(w):
            continue
        s = 0.0
        for q in query_terms:
            tf = w.count(q)
            if tf:
                df = sum(q in x for x in with_words)
                idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
                s += idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len(w) / avg))
        out[i] = s
    return out


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "id string, text string")


def test_match_any_scores_like_model(docs):
    got = {r.id: r._score for r in ranking.match_any(docs, "text", "Winter journey winter").collect()}
    want = model_scores(["winter", "journey", "winter"])
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)


def test_match_all_is_subset_and_empty_query_matches_nothing(docs):
    assert {r.id for r in ranking.match_all(docs, "text", "winter journey").collect()} == {"d1"}
    assert ranking.match_all(docs, "text", "!!!").count() == 0
    assert ranking.match_any(docs, "text", "!!!").count() == 0


def test_top_hits_ranks_ties_by_id_and_counts_all(docs):
    found = ranking.search_any(docs, "text", "journey")
    top = ranking.top_hits(found.hits, 1, tie="id", total=found.total).collect()
    assert [(r.rank, r.total) for r in top] == [(1, 2)]
    assert ranking.top_hits(found.hits, 0, tie="id").count() == 0


def test_lookup_status(spark):
    # Made-up titles for the test.
    titles = spark.createDataFrame(
        [(1, "Red Widget Harbor (1994)"), (2, "Blue Widget"), (3, "Blue Widget")], "movie_id long, title string"
    )
    status = {}
    for q in ["red widget", "green", "blue widget"]:
        status[q] = lookup.resolve_by_words(titles, "title", q).summary().first().status
    assert status == {"red widget": "found", "green": "not_found", "blue widget": "ambiguous"}


def test_nested_top_tags_equal_flat_for_unique_title(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    flat = [(r.rank, r.tag, r.doc_count) for r in movies.top_tags_of_title(spark, path, "red widget harbor 1994").collect()]
    nested = [
        (r.rank, r.tag, r.tag_count)
        for r in movies.top_tags_per_title(spark, path, "red widget harbor 1994").collect()
    ]
    assert flat and sorted(flat) == sorted(nested)


def test_nested_and_flat_user_ratings_agree(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    flat = movies.user_high_ratings(spark, path, 7, 5, 9.99).select("movie_id").distinct()
    titles = spark.read.parquet(os.path.join(path, "movie_titles.parquet")).select("movie_id")
    expected = {r.movie_id for r in flat.join(titles, "movie_id", "left_semi").collect()}
    got = {int(r.movie_id) for r in movies.user_high_rated_movies(spark, path).collect()}
    assert got == expected


def test_postings_ranking_equals_scan_ranking(spark, data_root, scratch):
    from quarry.functions.text import query_words
    from quarry.operators.postings import bm25_from_postings, read_term_statistics, term_statistics_tables

    path = os.path.join(data_root, "sf0.01")
    shows = spark.read.parquet(os.path.join(path, "show_catalogue.parquet")).select("show_id", "description")
    term_statistics_tables(shows, "show_id", "description").write(f"{scratch}/terms")
    stats = read_term_statistics(spark, f"{scratch}/terms")
    for query, match in [("Winter journey winter", "any"), ("garden houtita", "all")]:
        fn = ranking.match_any if match == "any" else ranking.match_all
        scan = {r.show_id: r._score for r in fn(shows, "description", query).collect()}
        stored = {r.show_id: r._score for r in bm25_from_postings(stats, "show_id", query_words(query), match=match).collect()}
        assert scan.keys() == stored.keys() and scan
        for k in scan:
            assert stored[k] == pytest.approx(scan[k], rel=1e-9)


def test_lookup_job_status_rows(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    for query, status in [("zzqx nothing like this", "not_found"), ("harbor", "ambiguous")]:
        rows = movies.ratings_of_title(spark, path, query).collect()
        assert [(r.status, r.movie_id, r.user_id, r.rating, r.rated_at) for r in rows] == [(status, None, None, None, None)]
        assert movies.top_tags_of_title(spark, path, query).count() == 0
        report = movies.title_lookup_status(spark, path, query).collect()
        assert {r.status for r in report} == {status}
        if status == "not_found":
            assert [(r.movie_id, r.title) for r in report] == [(None, None)]
        else:
            assert len(report) >= 2


def test_stored_postings_are_laid_out_by_term(spark, scratch):
    from quarry.operators.postings import read_term_statistics, term_statistics_tables

    texts = [(i, f"common {chr(97 + i % 26)}word {chr(97 + i % 7)}other common") for i in range(300)] + [(300, None), (301, "")]
    folder = f"{scratch}/term_layout"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        term_statistics_tables(spark.createDataFrame(texts, "id long, text string"), "id", "text").write(folder)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stats = read_term_statistics(spark, folder)
    ranges = stats.postings.selectExpr("_metadata.file_name f", "term", "id").groupBy("f").agg(
        F.min(F.struct("term", "id")).alias("first"), F.max(F.struct("term", "id")).alias("last")
    )
    rows = sorted((tuple(r["first"]), tuple(r["last"])) for r in ranges.collect())
    assert len(rows) > 1
    assert all(last < first for (_, last), (first, _) in zip(rows, rows[1:]))
    assert {r.term: r.df for r in stats.doc_freq.collect()}["common"] == 300
