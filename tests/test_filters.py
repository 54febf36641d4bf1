"""Filter predicates on small rows built here, including odd values."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import filters


def _ids(df, cond):
    return sorted(r.id for r in df.where(cond).collect())


def test_keyword_term_is_whole_value(spark):
    df = spark.createDataFrame([(1, "France"), (2, "France, Spain"), (3, "france"), (4, None)], "id int, c string")
    assert _ids(df, filters.term("c", "France")) == [1]


def test_keyword_range_is_text_order(spark):
    df = spark.createDataFrame([(1, "4.5"), (2, "5.0"), (3, "10.0"), (4, None)], "id int, r string")
    assert _ids(df, filters.keyword_range("r", "5", "999999999")) == [2]


def test_ipv4_range_compares_numbers_and_rejects_malformed(spark):
    # Made-up addresses for the test, including malformed ones.
    rows = [
        (1, "179.3.0.1"),
        (2, "179.255.255.255"),
        (3, "176.0.0.256"),
        (4, "x"),
        (5, " 177.1.2.3"),
        (6, "178.001.2.3"),
        (7, "10.1.2"),
        (8, "20.1.1.1"),
        (9, None),
        (10, "176.0.0.0"),
        (11, "::1"),
    ]
    df = spark.createDataFrame(rows, "id int, ip string")
    assert _ids(df, filters.ip_range("ip", "176.0.0.0", "179.255.255.254")) == [1, 10]
    assert filters.ipv4_literal("1.2.3.4") == 16909060


def test_exists_counts_empty_string_only(spark):
    df = spark.createDataFrame([(1, ""), (2, None)], "id int, v string")
    assert _ids(df, filters.exists("v")) == [1]
    arrays = spark.createDataFrame([(1, []), (2, [None]), (3, ["a"]), (4, None)], "id int, a array<string>")
    assert _ids(arrays, filters.exists_in_array("a")) == [3]


def test_nested_requires_one_child_object_path_does_not(spark):
    child = "array<struct<user:string,rating:double>>"
    df = spark.createDataFrame([(1, [("1", 3.0), ("2", 5.0)]), (2, [("1", 5.0)]), (3, None), (4, [])], f"id int, c {child}")

    def both(x):
        return (x["user"] == F.lit("1")) & (x["rating"] == F.lit(5.0))

    assert _ids(df, filters.nested("c", both)) == [2]
    across = filters.object_path("c", "user", lambda v: v == F.lit("1")) & filters.object_path(
        "c", "rating", lambda v: v == F.lit(5.0)
    )
    assert _ids(df, across) == [1, 2]


def test_single_valued(spark):
    df = spark.createDataFrame(
        [(1, None), (2, []), (3, ["a"]), (4, ["a", "a"]), (5, ["a", "b"]), (6, ["a", None]), (7, ["login", "Login"])],
        "id int, a array<string>",
    )
    assert _ids(df, filters.single_valued("a")) == [1, 2, 3, 4, 6]


def test_compare_fields_drops_nulls(spark):
    df = spark.createDataFrame([(1, "a", "b"), (2, "a", "a"), (3, None, "a"), (4, "A", "a")], "id int, x string, y string")
    assert _ids(df, filters.compare_fields("x", "y")) == [1, 4]


def test_value_range_bounds(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 0.5), (3, 1000.0), (4, None), (5, 999.9)], "id int, d double")
    assert _ids(df, filters.value_range("d", gt=0, lt=1000)) == [2, 5]
    assert _ids(df, filters.value_range("d", gte=1000)) == [3]


def test_terms_on_single_and_multi_valued_fields(spark):
    df = spark.createDataFrame(
        [(1, "Rain", ["login", "x"]), (2, "Heavy Fog", ["Login"]), (3, None, None), (4, "Fog", [])],
        "id int, w string, tags array<string>",
    )
    assert _ids(df, filters.terms("w", ["Rain", "Heavy Fog"])) == [1, 2]
    assert _ids(df, filters.terms_any("tags", ["login", "success"])) == [1]


def _ipv4_model(text):
    """Number of a strict dotted IPv4 address, else None."""
    if text is None:
        return None
    parts = text.split(".")
    if len(parts) != 4:
        return None
    out = 0
    for p in parts:
        if not p.isascii() or not p.isdigit() or (len(p) > 1 and p[0] == "0") or int(p) > 255:
            return None
        out = out * 256 + int(p)
    return out


octet = st.one_of(st.integers(0, 300).map(str), st.sampled_from(["00", "01", "-1", "", " 1", "a", "٣"]))
address = st.one_of(
    st.lists(octet, min_size=4, max_size=4).map(".".join),
    st.lists(octet, min_size=1, max_size=6).map(".".join),
    st.text(max_size=8),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(address, min_size=1, max_size=40))
def test_ipv4_number_matches_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, ip string")
    got = [r.n for r in df.select("i", filters.ipv4_number("ip").alias("n")).orderBy("i").collect()]
    assert got == [_ipv4_model(v) for v in values]
