"""Refreshing stored collections from export files. All documents are made up."""

from __future__ import annotations

import datetime
import json
import random
from collections import Counter

import pytest

from quarry.plans import catalogue, refresh
from quarry.sources.segments import Segments

RNG = random.Random(2)
SCHEMA = "file_path string, modified_at timestamp, size_bytes long, content string"
WORDS = ["red", "Harbor", "d'or", "night", "The"]


def made_up_movie(movie):
    doc = {"movieId": str(movie), "title": " ".join(RNG.choices(WORDS, k=RNG.randrange(4))), "genres": RNG.choice(["Drama|War", None, "IMAX"])}
    if RNG.random() < 0.8:
        doc["tags"] = RNG.choice([None, [{"userId": "1", "tag": RNG.choice(["war", "", "War film", None]), "timestamp": "5"} for _ in range(3)]])
    return doc


def made_up_files(n):
    files = []
    for at in range(n):
        docs = [made_up_movie(RNG.randrange(12)) for _ in range(6)]
        text = "﻿" * (at % 2) + ("\r\n" if at % 3 else "\n").join(map(json.dumps, docs)) + "\n\n" * (at % 2)
        files.append(((datetime.datetime(2024, 1, 1 + RNG.randrange(4)), f"exports/{at:03}.json"), text, docs))
    return files


def table(spark, files):
    return spark.createDataFrame([(path, when, len(text), text) for (when, path), text, _ in files], SCHEMA)


def newest(files):
    return {doc["movieId"]: doc for _, _, docs in sorted(files, key=lambda f: f[0]) for doc in docs}


def plain_terms(files):
    postings, lengths = {}, {}
    for movie, doc in newest(files).items():
        tags = [tag["tag"] for tag in doc.get("tags") or [] if tag["tag"] is not None]
        for field, terms in {"title": doc["title"].lower().split(), "genres": (doc["genres"] or "").lower().replace("|", " ").split(), "tag": tags}.items():
            if terms:
                lengths.setdefault(field, []).append(len(terms))
            for term, tf in Counter(terms).items():
                postings[field, term, movie] = (tf, len(terms))
    df = Counter((field, term) for field, term, _ in postings)
    return {
        (*key, *own, df[key[:2]], len(lengths[key[0]]), round(sum(lengths[key[0]]) / len(lengths[key[0]]), 9)) for key, own in postings.items()
    }


def test_files_in_several_runs_and_any_order(spark, scratch):
    files = made_up_files(9)
    store = Segments(spark, f"{scratch}/movies", last="files")
    for loaded in (files[5:], files[5:], files[2:], files):
        refresh.refresh(store, table(spark, loaded), terms=True)
        expected = newest(loaded)
        found = {r.movie_id: r for r in refresh.nested_movies(store).collect()}
        assert {m: (r.title, r.genres) for m, r in found.items()} == {m: (d["title"], d["genres"]) for m, d in expected.items()}
        assert all([t.tag for t in found[m].tags or []] == [t["tag"] for t in d.get("tags") or []] for m, d in expected.items())
        terms = refresh.movie_terms(store).collect()
        assert {(*r[:-1], round(r.avg_length, 9)) for r in terms} == plain_terms(loaded) and len(terms) == len(plain_terms(loaded))
    # The second run brought no new file and stored nothing.
    assert len(store.folders()) == 3


def test_term_tables_are_built_once_for_each_version_of_the_shows(spark, scratch, monkeypatch):
    shows = spark.createDataFrame([("s1", "A winter journey"), ("s2", "Home")], "show_id string, description string")
    shows.write.parquet(f"{scratch}/show_catalogue.parquet")
    first = catalogue.description_ranked_from_term_tables(spark, scratch).collect()
    assert [r.show_id for r in first] == ["s1", "s2"]
    with monkeypatch.context() as patch:
        patch.setattr(catalogue, "term_statistics_tables", None)
        assert catalogue.description_ranked_from_term_tables(spark, scratch).collect() == first
    shows.where("show_id = 's2'").write.mode("append").parquet(f"{scratch}/show_catalogue.parquet")
    assert len(catalogue.description_ranked_from_term_tables(spark, scratch).collect()) > 1
