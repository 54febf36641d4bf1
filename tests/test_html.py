"""HTML cleaning and one-pass substring mapping."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions import html


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def one_pass_model(text: str, mapping: dict[str, str]) -> str:
    """Left-to-right scan taking the longest key at each position."""
    keys = sorted(mapping, key=len, reverse=True)
    out, i = [], 0
    while i < len(text):
        for k in keys:
            if text.startswith(k, i):
                out.append(mapping[k])
                i += len(k)
                break
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def test_strip_html_order_and_entities(spark):
    # Made-up markup for the test.
    got = _apply(spark, html.clean_text, ['<script>x="</p>"</script><b>a</b>&amp;lt;', None])
    assert got == ["a&lt;", None]


def test_strip_html_blocks_become_breaks(spark):
    doc = (
        "﻿<!DOCTYPE html><html><head><style>p { x: 1 } /* </p> */</style></head>"
        "<body><!-- note <p>hidden</p> --><h1>Title</h1><p class='c'>Caf&eacute; <em>au</em> lait</p></body></html>"
    )
    (got,) = _apply(spark, html.clean_text, [doc])
    assert " ".join(got.split()) == "Title Café au lait"


def test_quoted_attribute_values_may_hold_brackets(spark):
    # Made-up markup for the test.
    doc = """<p class="a>b"><a href='x>y' title="t">link</a> text</p>"""
    (got,) = _apply(spark, html.clean_text, [doc])
    assert " ".join(got.split()) == "link text"


def test_roman_numerals_one_pass(spark):
    got = _apply(spark, lambda c: html.map_substrings(c, html.ROMAN_NUMERALS), ["Henry VIII India XIV XI", "VIV", "", None])
    assert got == ["Henry 8 1ndia 104 101", "65", "", None]


def test_whole_words_option(spark):
    got = _apply(spark, lambda c: html.map_substrings(c, html.ROMAN_NUMERALS, whole_words=True), ["Henry VIII India"])
    assert got == ["Henry 8 India"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="IVXa .", max_size=12), min_size=1, max_size=8))
def test_mapping_matches_model(spark, texts):
    got = _apply(spark, lambda c: html.map_substrings(c, html.ROMAN_NUMERALS), texts)
    assert got == [one_pass_model(t, html.ROMAN_NUMERALS) for t in texts]


def test_trim_space_unicode(spark):
    assert _apply(spark, html.trim_space, ["\n  a b \t\n"]) == ["a b"]
    assert re.sub(r"\s+", " ", "a \n b") == "a b"


def python_clean(doc: str | None) -> str | None:
    """Plain-Python model of the cleaning steps, for comparison."""
    import html as stdlib_html

    if doc is None:
        return None
    t = doc[1:] if doc.startswith("﻿") else doc
    attrs = r"""[^>"']*(?:(?:"[^"]*"|'[^']*')[^>"']*)*"""
    t = re.sub(r"(?is)<(script|style)\b" + attrs + r">.*?</\1\s*>", "", t)
    t = re.sub(r"(?s)<!--.*?-->", "", t)
    t = re.sub(r"(?i)<!doctype[^>]*>", "", t)
    inline = "|".join(html.INLINE_TAGS)
    t = re.sub(rf"(?i)</?(?:{inline})\b" + attrs + ">", "", t)
    t = re.sub(r"</?[A-Za-z]" + attrs + ">", "\n", t)
    t = stdlib_html.unescape(t)
    return one_pass_model(t, html.ROMAN_NUMERALS).strip()


def test_landed_html_files_match_python_model(spark, data_root):
    import os

    from quarry.plans.cleaning import clean_html_files

    path = os.path.join(data_root, "sf0.01")
    files = spark.read.parquet(os.path.join(path, "landed_files.parquet"))
    source = {r.file_path: r.content for r in files.where(files.file_name.endswith(".html")).collect()}
    got = {r.file_path: r.text for r in clean_html_files(spark, path).collect()}
    assert got.keys() == source.keys() and got
    for k, doc in source.items():
        assert " ".join(got[k].split()) == " ".join(python_clean(doc).split()), k


def test_pages_match_python_model(spark, data_root):
    import os

    from quarry.plans.corpus import pages_plain_text

    path = os.path.join(data_root, "sf0.01")
    source = {r.page_id: r.html for r in spark.read.parquet(os.path.join(path, "pages.parquet")).collect()}
    got = {r.page_id: r.text for r in pages_plain_text(spark, path).collect()}
    assert got.keys() == source.keys() and got
    for k, doc in source.items():
        want = python_clean(doc)
        assert (got[k] is None and want is None) or " ".join(got[k].split()) == " ".join(want.split()), k
