"""Relevance scoring (BM25) and top-k hits.

Scores follow BM25 with k1 = 1.2 and b = 0.75::

    idf   = ln(1 + (N - df + 0.5) / (df + 0.5))
    score = sum over query words of idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / avglen))

``N``, ``df`` and ``avglen`` belong to one field and are taken over every row
of the input that has at least one word in that field, before any filter. A
repeated query word counts each time.

How it runs: the corpus statistics of a field are one global aggregate (partial
aggregation on every partition, then a single tiny merge). They reach the
scoring projection as a scalar subquery, which Spark evaluates once and
substitutes as a value, so scoring needs neither a join nor a shuffle of the
corpus. The number of matches is counted in the same aggregate (Spark merges
scalar subqueries over one input into one pass). Matching rows are found with
a substring pre-filter on the lower-cased text before words are extracted,
and term frequencies come from higher-order array functions on each row's
word array, so nothing is exploded. Top-k uses ``orderBy(...).limit(k)``,
which Spark plans as a per-partition top-k followed by a merge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import text as T

K1 = 1.2
B = 0.75


@dataclass(frozen=True)
class FieldStats:
    """Column expressions for one field's corpus statistics."""

    n_docs: Column
    avg_length: Column
    doc_freq: dict[str, Column]


def field_stats(df: DataFrame, tokens: Column, terms: list[str]) -> FieldStats:
    """Corpus statistics of one field for the given query words.

    ``tokens`` is the field's word array expression over ``df``. The result
    holds scalar-subquery columns usable in any projection over ``df``.
    """
    has_words = F.size(tokens) > 0
    uniq = list(dict.fromkeys(terms))
    aggs = [
        F.count(F.when(has_words, F.lit(1))).alias("n_docs"),
        F.avg(F.when(has_words, F.size(tokens))).alias("avg_length"),
    ]
    for i, t in enumerate(uniq):
        aggs.append(F.count(F.when(F.array_contains(tokens, F.lit(t)), F.lit(1))).alias(f"df{i}"))
    stats = df.agg(*aggs)
    return FieldStats(
        n_docs=stats.select("n_docs").scalar(),
        avg_length=stats.select("avg_length").scalar(),
        doc_freq={t: stats.select(f"df{i}").scalar() for i, t in enumerate(uniq)},
    )


def idf(n_docs: Column, doc_freq: Column) -> Column:
    """BM25 inverse document frequency."""
    return F.log(F.lit(1.0) + (n_docs - doc_freq + F.lit(0.5)) / (doc_freq + F.lit(0.5)))


def bm25_score(tokens: Column, terms: list[str], stats: FieldStats) -> Column:
    """BM25 score of one field; 0.0 when no query word occurs."""
    if not terms:
        return F.lit(0.0)
    length = F.size(tokens)
    norm = F.lit(K1) * (F.lit(1.0 - B) + F.lit(B) * length / stats.avg_length)
    total = None
    for t in terms:
        tf = T.term_frequency(tokens, t)
        part = F.when(
            tf > 0,
            idf(stats.n_docs, stats.doc_freq[t]) * F.lit(K1 + 1.0) * tf / (tf + norm),
        ).otherwise(F.lit(0.0))
        total = part if total is None else total + part
    return total


def keyword_idf(df: DataFrame, column: Column, value) -> Column:
    """Score of an exact term on a single-valued keyword field: its idf.

    ``M`` is the number of rows with a non-null value and ``k`` the number
    equal to ``value``; both come from one scalar subquery.
    """
    stats = df.agg(
        F.count(column).alias("m"),
        F.count(F.when(column == F.lit(value), F.lit(1))).alias("k"),
    )
    return idf(stats.select("m").scalar(), stats.select("k").scalar())


def count_where(df: DataFrame, cond: Column) -> Column:
    """Scalar subquery: how many rows of ``df`` satisfy ``cond``.

    It aggregates the unfiltered input, so Spark merges it with the corpus
    statistics of the same input into one pass.
    """
    return df.agg(F.count(F.when(cond, F.lit(1))).alias("n")).select("n").scalar()


@dataclass(frozen=True)
class Matches:
    """Matching rows with their ``_score``, and the number of matches."""

    hits: DataFrame
    total: Column


def match_any(
    df: DataFrame, text: str, query: str, *, score: str = "_score"
) -> DataFrame:
    """Rows whose ``text`` has at least one query word, with their BM25 score."""
    return search_any(df, text, query, score=score).hits


def search_any(df: DataFrame, text: str, query: str, *, score: str = "_score") -> Matches:
    """:func:`match_any` with the match count."""
    terms = T.query_words(query)
    tokens = T.words(text)
    stats = field_stats(df, tokens, terms)
    cond = T.text_has_any_word(text, terms)
    hits = df.where(cond).withColumn(score, bm25_score(tokens, terms, stats))
    return Matches(hits, count_where(df, cond))


def match_all(
    df: DataFrame, text: str, query: str, *, score: str = "_score"
) -> DataFrame:
    """Rows whose ``text`` holds every query word, in any order, scored by BM25.

    A query without words matches nothing.
    """
    return search_all(df, text, query, score=score).hits


def search_all(df: DataFrame, text: str, query: str, *, score: str = "_score") -> Matches:
    """:func:`match_all` with the match count."""
    terms = T.query_words(query)
    tokens = T.words(text)
    stats = field_stats(df, tokens, terms)
    cond = T.text_has_all_words(text, terms)
    hits = df.where(cond).withColumn(score, bm25_score(tokens, terms, stats))
    return Matches(hits, count_where(df, cond))


def multi_field_match(
    df: DataFrame, fields: list[str], query: str, *, score: str = "_score"
) -> DataFrame:
    """Rows where any query word occurs in any of ``fields``.

    The score is the best per-field BM25 score; each field has its own
    statistics.
    """
    return search_fields(df, fields, query, score=score).hits


def search_fields(df: DataFrame, fields: list[str], query: str, *, score: str = "_score") -> Matches:
    """:func:`multi_field_match` with the match count."""
    terms = T.query_words(query)
    cond = None
    scores = []
    for f in fields:
        tokens = T.words(f)
        c = T.text_has_any_word(f, terms)
        cond = c if cond is None else cond | c
        scores.append(bm25_score(tokens, terms, field_stats(df, tokens, terms)))
    cond = cond if cond is not None else F.lit(False)
    best = scores[0] if len(scores) == 1 else F.greatest(*scores)
    return Matches(df.where(cond).withColumn(score, best), count_where(df, cond))


def top_hits(
    df: DataFrame,
    size: int,
    *,
    score: str = "_score",
    tie: str,
    rank: str = "rank",
    total: Column | None = None,
) -> DataFrame:
    """The ``size`` best rows by ``score``, ties by ``tie`` ascending.

    Adds a 1-based ``rank``, and ``total`` when a match count is given.
    ``size`` 0 gives no rows.
    """
    if size <= 0:
        top = df.limit(0)
    else:
        top = df.orderBy(F.col(score).desc(), F.col(tie).asc()).limit(size)
    # Rank inside the already-cut top-k: at most ``size`` rows in one task.
    ranked = top.withColumn(
        rank,
        F.row_number().over(Window.orderBy(F.col(score).desc(), F.col(tie).asc())).cast("int"),
    )
    if total is not None:
        ranked = ranked.withColumn("total", total)
    return ranked


def bm25_sql(words: str, terms: list[str], stats: str, prefix: str = "") -> str:
    """DuckDB SQL for the BM25 score of a word-list expression.

    ``stats`` names a relation with columns ``{prefix}n``, ``{prefix}avglen``
    and ``{prefix}df{i}`` for each distinct term (see :func:`bm25_stats_sql`).
    """
    uniq = list(dict.fromkeys(terms))
    parts = []
    for t in terms:
        i = uniq.index(t)
        tf = f"len(list_filter({words}, lambda x: x = {T.sql_string(t)}))"
        n, df, avg = f"{stats}.{prefix}n", f"{stats}.{prefix}df{i}", f"{stats}.{prefix}avglen"
        idf_sql = f"ln(1.0 + ({n} - {df} + 0.5) / ({df} + 0.5))"
        parts.append(
            f"(CASE WHEN {tf} > 0 THEN {idf_sql} * 2.2 * {tf} / ({tf} + 1.2 * (0.25 + 0.75 * len({words}) / {avg})) ELSE 0.0 END)"
        )
    return " + ".join(parts) if parts else "0.0"


def bm25_stats_sql(words: str, terms: list[str], prefix: str = "") -> str:
    """DuckDB SQL select-list of a field's corpus statistics for ``terms``."""
    uniq = list(dict.fromkeys(terms))
    cols = [
        f"count(*) FILTER (WHERE len({words}) > 0) AS {prefix}n",
        f"avg(len({words})) FILTER (WHERE len({words}) > 0) AS {prefix}avglen",
    ]
    cols += [
        f"count(*) FILTER (WHERE list_contains({words}, {T.sql_string(t)})) AS {prefix}df{i}"
        for i, t in enumerate(uniq)
    ]
    return ", ".join(cols)
