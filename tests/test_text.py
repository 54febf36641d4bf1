"""Words, word predicates and pattern searches on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions import text as T


def _words(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", T.words("t").alias("w")).orderBy("i").collect()
    return [r.w for r in rows]


def test_words_keep_joined_runs_and_split_hyphens(spark):
    got = _words(spark, ["Children's U.S.A 6.0a1 sci-fi Café 1,000 a:b", "", None, "!!!", "x.", "1;2 a;b"])
    assert got[0] == ["children's", "u.s.a", "6.0a1", "sci", "fi", "café", "1,000", "a:b"]
    assert got[1] == [] and got[2] == [] and got[3] == []
    assert got[4] == ["x"]
    assert got[5] == ["1;2", "a", "b"]


def test_query_words_agree_with_column_words(spark):
    samples = ["Red Widget Harbor (1994)", "Storm, The  ", "O'Brien's 3.5 d'été", "FireFox/115.0 win_xp"]
    assert [T.query_words(s) for s in samples] == _words(spark, samples)


def test_plain_tokenizer_agrees_with_regex_module():
    for s in ["Children's u.s.a 6.0a1 sci-fi Café 1,000", "a'b'c 1.2.3 x:y: ,1,2,", "Ó Briain Müller-Stein"]:
        assert T._query_words_plain(s.lower()) == T.query_words(s)


def test_word_predicates(spark):
    df = spark.createDataFrame(
        [(1, "darwin win 7"), (2, "Winphone"), (3, "WIN xp"), (4, None)], "id int, t string"
    )
    tok = T.words("t")

    def ids(cond):
        return sorted(r.id for r in df.where(cond).collect())

    assert ids(T.has_word(tok, "win")) == [1, 3]
    assert ids(T.has_word(tok, "Win")) == []  # literals are not lower-cased
    assert ids(T.has_any_word(tok, ["xp", "darwin"])) == [1, 3]
    assert ids(T.has_all_words(tok, ["win", "7"])) == [1]
    assert ids(T.has_all_words(tok, [])) == []
    assert ids(T.word_matches_regex(tok, "win.*")) == [1, 2, 3]
    assert ids(T.word_matches_regex(tok, "in")) == []  # anchored: no match inside a word
    assert ids(T.word_matches_wildcard(tok, "w?n*")) == [1, 2, 3]
    assert ids(T.word_matches_wildcard(tok, "W?n*")) == []


def test_wildcard_escapes_like_metacharacters(spark):
    df = spark.createDataFrame([(1, "a_b"), (2, "axb"), (3, "100%")], "id int, t string")
    like = T.wildcard_to_like("a_b")
    assert sorted(r.id for r in df.where(F.col("t").like(like)).collect()) == [1]
    assert T.wildcard_to_like("g?ld*") == "g_ld%"


def test_words_match_character_scanner_on_real_text(spark, data_root):
    import os

    path = os.path.join(data_root, "sf0.01")
    sources = [
        ("documents", "doc_id", "text"),
        ("show_catalogue", "show_id", "description"),
        ("show_catalogue", "show_id", "cast_members"),
        ("movie_titles", "movie_id", "title"),
        ("access_logs", "request", "agent"),
    ]
    for table, key, col in sources:
        df = spark.read.parquet(os.path.join(path, f"{table}.parquet")).select(key, col)
        for r in df.select(col, T.words(col).alias("w")).collect():
            expected = T._query_words_plain((r[col] or "").lower())
            assert list(r.w) == expected, (table, col, r[col][:80] if r[col] else r[col])
