"""Physical plan checks: the jobs stay in the JVM, push filters and prune columns."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from quarry.plans import audience, catalogue, flights, movies, shop, weblogs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def path(data_root):
    return os.path.join(data_root, "sf0.01")


BATCH_JOBS = [
    catalogue.titles_by_words,
    catalogue.titles_by_regexp,
    catalogue.titles_by_prefix,
    catalogue.titles_by_any_field,
    catalogue.titles_combined,
    catalogue.description_match_any,
    catalogue.cast_fuzzy_match,
    movies.movies_fuzzy_title,
    catalogue.description_hits_with_facets,
    catalogue.countries_per_rating,
    movies.ratings_of_title,
    movies.top_tags,
    movies.avg_rating_among_most_rated,
    movies.top_tags_per_title,
    movies.user_high_rated_movies,
    shop.top_line_categories,
    shop.orders_with_category_and_maker_on_one_line,
    flights.carrier_metrics,
    flights.carrier_reliability,
    shop.customer_profiles,
    shop.customer_retention,
    audience.search_spelling,
    weblogs.windows_tagged,
    weblogs.ip_range_and_size,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_batch_jobs(spark, path, job):
    text = plan_text(job(spark, path))
    assert not any(node in text for node in PYTHON_NODES)


def test_scalar_predicates_reach_the_scan(spark, path):
    text = plan_text(flights.cancelled_legs(spark, path))
    assert "PushedFilters: [IsNotNull(cancelled), EqualTo(cancelled,true)]" in text
    text = plan_text(weblogs.requests_by_size(spark, path))
    assert "GreaterThanOrEqual(bytes,1000)" in text and "LessThanOrEqual(bytes,10000)" in text


def test_scans_read_only_needed_columns(spark, path):
    text = plan_text(flights.short_flights(spark, path))
    assert "ReadSchema: struct<flight_num:string,distance_km:double>" in text
    text = plan_text(shop.orders_one_manufacturer(spark, path))
    assert "ReadSchema: struct<order_id:bigint,manufacturer:array<string>>" in text


def test_ranking_uses_scalar_statistics_not_joins(spark, path):
    text = plan_text(catalogue.titles_by_words(spark, path))
    assert "Join" not in text and "Subquery" in text
    assert "TakeOrderedAndProject" in text


def test_unranked_filters_have_no_statistics(spark, path):
    text = plan_text(catalogue.titles_by_country(spark, path))
    assert "Subquery" not in text and "Join" not in text and "Exchange" not in text
