"""Rows that break a rule are copied whole, with every rule they break. All rows are made up."""

from __future__ import annotations

from quarry.plans.checks import check_movie_data


def test_offending_rows_are_copied_with_all_rules(spark, scratch):
    tables = {
        "movie_titles": ([(1, "A (1999) "), (2, "B"), (3, None)], "movie_id long, title string"),
        "movie_ratings": (
            [(7, 1, 4.5, 10), (7, 9, 0.7, None), (7, 9, 0.7, None), (8, None, None, 5)],
            "user_id long, movie_id long, rating double, rated_at long",
        ),
        "movie_tags": ([(7, 2, "fun", 1), (7, 2, " \t", 1)], "user_id long, movie_id long, tag string, tagged_at long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    report = {(r.collection, r.rule): r.rows for r in check_movie_data(spark, scratch, f"{scratch}/broken").collect()}
    assert report == {
        ("movies", "no_year"): 2,
        ("movies", "unused"): 1,
        ("ratings", "off_scale"): 3,
        ("ratings", "unknown_movie"): 3,
        ("ratings", "no_time"): 2,
        ("tags", "no_tag"): 1,
        ("tags", "unknown_movie"): 0,
        ("tags", "no_time"): 0,
    }
    copies = spark.read.parquet(f"{scratch}/broken/ratings")
    assert copies.columns == ["user_id", "movie_id", "rating", "rated_at", "broken_rules"]
    twice = (7, 9, 0.7, None, ["off_scale", "unknown_movie", "no_time"])
    assert sorted(map(tuple, copies.collect())) == [twice, twice, (8, None, None, 5, ["off_scale", "unknown_movie"])]
