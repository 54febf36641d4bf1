"""Buckets and top values on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import facets


def test_top_terms_ties_by_key_text(spark):
    df = spark.createDataFrame([("9",), ("10",), ("9",), ("10",), (None,), (None,), (None,)], "k string")
    rows = facets.top_terms(df, "k", 10).collect()
    assert [(r.rank, r.k, r.doc_count) for r in rows] == [(1, "10", 2), (2, "9", 2)]


def test_nested_terms_count_children_not_parents(spark):
    child = "array<struct<category:string>>"
    df = spark.createDataFrame([(1, [("a",), ("a",)]), (2, [("a",), (None,)]), (3, None), (4, [])], f"id int, p {child}")
    rows = facets.nested_terms(df, "p", "category", 10, parent_key="id").collect()
    assert [(r.category, r.line_count, r.orders) for r in rows] == [("a", 3, 2)]


def test_value_count_is_not_distinct(spark):
    df = spark.createDataFrame([(["A", "A"],), ([None, "B"],), (None,)], "m array<string>")
    assert df.agg(facets.value_count_array("m").alias("n")).first().n == 3
    empty = df.where(F.lit(False))
    row = empty.agg(facets.value_count_array("m").alias("n"), facets.value_count("m").alias("c")).first()
    assert (row.n, row.c) == (0, 0)


def test_bucket_metrics_candidates_cut_before_filter(spark):
    rows = [("a", 1.0)] * 5 + [("b", 5.0)] * 4 + [("c", 5.0)] * 1
    df = spark.createDataFrame(rows, "k string, v double")
    buckets = facets.bucket_metrics(df, "k", [F.avg("v").alias("m")], candidates=2)
    kept = facets.bucket_filter(buckets, "m", 4, 5)
    assert [r.k for r in kept.collect()] == ["b"]


def test_top_terms_per_group_keeps_empty_outer(spark):
    df = spark.createDataFrame(
        [("R", "x"), ("R", "x"), ("R", "y"), ("R", "z"), ("R", "w"), ("PG", None)], "o string, i string"
    )
    rows = facets.top_terms_per_group(df, "o", "i", 3, outer_count="n_o", inner_count="n_i").collect()
    got = sorted((r.o, r.n_o, r.rank, r.i, r.n_i) for r in rows)
    assert got == [("PG", 1, 1, None, 0), ("R", 5, 1, "x", 2), ("R", 5, 2, "w", 1), ("R", 5, 3, "y", 1)]
