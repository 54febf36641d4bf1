"""Properties the jobs promise, checked on sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import catalogue, flights, movies, shop, weblogs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def path(request, data_root):
    p = os.path.join(data_root, request.param)
    if not os.path.isdir(p):
        pytest.skip(f"no tables at {p}")
    return p


def _table(spark, path, name):
    return spark.read.parquet(os.path.join(path, f"{name}.parquet"))


def test_match_all_keeps_every_row(spark, path):
    assert catalogue.match_all_shows(spark, path).count() == _table(spark, path, "show_catalogue").count()


def test_cancelled_true_false_null_cover_the_table(spark, path):
    legs = _table(spark, path, "flight_legs")
    true = flights.cancelled_legs(spark, path).count()
    assert true + legs.where(~F.col("cancelled")).count() + legs.where(F.col("cancelled").isNull()).count() == legs.count()


def test_memory_present_and_absent_cover_the_table(spark, path):
    logs = _table(spark, path, "access_logs")
    present = weblogs.requests_with_memory(spark, path).count()
    assert present + logs.where(F.col("memory").isNull()).count() == logs.count()


def test_object_path_matches_contain_nested_matches(spark, path):
    nested = shop.orders_with_category_and_maker_on_one_line(spark, path).select("order_id")
    anywhere = shop.orders_with_category_and_maker_anywhere(spark, path).select("order_id")
    assert nested.exceptAll(anywhere).count() == 0


def test_all_words_matches_are_any_word_matches(spark, path):
    both = catalogue.description_match_all(spark, path, "garden houtita").select("show_id")
    anyw = catalogue.description_match_any(spark, path, "garden houtita").select("show_id")
    assert both.exceptAll(anyw).count() == 0


def test_avg_rating_all_contains_most_rated_cut(spark, path):
    cut = movies.avg_rating_among_most_rated(spark, path).select(F.col("movie_id").cast("long").alias("m"))
    full = movies.avg_rating_all(spark, path).select(F.col("movie_id").alias("m"))
    assert cut.exceptAll(full).count() == 0


def test_exact_title_groups_sum_to_matches(spark, path):
    groups = movies.titles_grouped_by_exact_value(spark, path)
    total = groups.agg(F.sum("movies")).first()[0] or 0
    titles = _table(spark, path, "movie_titles")
    from quarry.functions.text import text_has_all_words

    assert total == titles.where(text_has_all_words("title", ["harbor"])).count()


def test_lookup_found_returns_all_rating_rows(spark, path):
    rows = movies.ratings_of_title(spark, path)
    statuses = {r.status for r in rows.select("status").distinct().collect()}
    if statuses == {"found"}:
        movie = rows.select("movie_id").first().movie_id
        assert rows.count() == _table(spark, path, "movie_ratings").where(F.col("movie_id") == movie).count()
    else:
        assert rows.count() == 1 and statuses <= {"not_found", "ambiguous"}


def test_most_rated_starts_with_the_hot_movie(spark, path):
    first = movies.most_rated(spark, path).where("rank = 1").first()
    assert first.movie_id == 57


def test_line_counts_at_least_orders(spark, path):
    assert all(r.line_count >= r.orders for r in shop.top_line_categories(spark, path).collect())


def test_compare_fields_is_symmetric(spark, path):
    from quarry.operators.filters import compare_fields

    legs = _table(spark, path, "flight_legs")
    a = legs.where(compare_fields("origin_weather", "dest_weather")).count()
    b = legs.where(compare_fields("dest_weather", "origin_weather")).count()
    assert a == b == flights.weather_changes(spark, path).count()


def test_ip_range_compares_numbers_not_text(spark, path):
    got = weblogs.requests_from_ip_range(spark, path)
    assert got.where(F.col("ip") == "20.1.1.1").count() == 0
    assert got.where(~F.col("ip").rlike(r"^(19[2-9]|2[01][0-9]|22[0-3])\.")).count() == 0


def test_term_statistics_scores_equal_match_any(spark, path, scratch):
    import math

    post = catalogue.description_term_statistics(spark, path, f"{scratch}/terms")
    words = ["winter", "journey"]
    rows = post.where(F.col("term").isin(words)).collect()
    scores = {}
    for r in rows:
        idf = math.log(1 + (r.n_docs - r.df + 0.5) / (r.df + 0.5))
        s = idf * 2.2 * r.tf / (r.tf + 1.2 * (0.25 + 0.75 * r.doc_length / r.avg_length))
        scores[r.show_id] = scores.get(r.show_id, 0.0) + s
    direct = {r.show_id: r._score for r in catalogue.description_match_any(spark, path, "Winter journey").collect()}
    assert scores.keys() == direct.keys()
    for k in scores:
        assert scores[k] == pytest.approx(direct[k], rel=1e-9)
