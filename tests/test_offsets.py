"""Fair ratings equal a direct solution of the same least squares. All ratings are made up."""

from __future__ import annotations

import numpy as np
from exchanged import exchanged_mb
from pyspark.sql import functions as F

from quarry.operators.offsets import PENALTY, item_offsets


def test_offsets_equal_the_direct_solution(spark):
    rng = np.random.default_rng(3)
    users, items = 40, 25
    # One item and one user have a large part of all ratings; some ratings are repeated.
    rows = [(int(u), int(i)) for u, i in zip(rng.integers(0, users, 500), rng.integers(0, items, 500))]
    rows += [(u, 0) for u in range(users)] * 3 + [(0, i) for i in range(items)] * 4 + [(users, items)]
    stars = rng.integers(1, 11, len(rows)) / 2
    ratings = spark.createDataFrame([(u, i, float(s)) for (u, i), s in zip(rows, stars)], "u long, i long, stars double")
    found = {r.i: r for r in item_offsets(ratings, "u", "i", "stars").collect()}

    design = np.zeros((len(rows), users + items + 2))
    for row, (u, i) in enumerate(rows):
        design[row, u] = design[row, users + 1 + i] = 1
    solved = np.linalg.solve(design.T @ design + PENALTY * np.eye(design.shape[1]), design.T @ (stars - stars.mean()))
    assert len(found) == len({i for _, i in rows})
    for i, row in found.items():
        own = stars[[j == i for _, j in rows]]
        assert row.ratings == len(own) and abs(row["mean"] - own.mean()) < 1e-12
        assert abs(row.fair - stars.mean() - solved[users + 1 + i]) < 1e-8


def test_equal_ratings_and_no_ratings(spark):
    same = spark.createDataFrame([(1, 1, 3.0), (2, 1, 3.0), (1, 2, 3.0)], "u long, i long, stars double")
    assert {(r.i, r.fair) for r in item_offsets(same, "u", "i", "stars").collect()} == {(1, 3.0), (2, 3.0)}
    assert item_offsets(same.limit(0), "u", "i", "stars").collect() == []


def test_steps_do_not_exchange_the_ratings_again(spark):
    """Some 190,000 ratings by 500 users; exchanging them row by row in every step takes many times as much."""
    pairs = spark.range(200_000).select((F.rand(1) * 500).cast("long").alias("u"), (F.rand(2) * 4_000).cast("long").alias("i"), (F.rand(3) * 5).alias("stars"))
    assert exchanged_mb(spark, lambda: item_offsets(pairs, "u", "i", "stars").collect()) < 20
