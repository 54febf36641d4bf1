"""Fuzzy all-words search: every query word within a few edits of a word.

Plan:

1. The distinct vocabulary of the field (explode, then ``distinct`` with
   map-side dedup) is the only data the distance work sees.
2. Each vocabulary word is paired with each query word (a handful) above the
   distinct, kept when the built-in Levenshtein pre-filter allows it, and only
   then measured with the exact distance, so the costlier distance sees
   distinct candidate pairs only.
3. Each query word keeps its ``expansions`` closest words (fewest edits, then
   code-point order) through ``row_number`` over a window partitioned by the
   query word, which Spark limits per partition before the shuffle.
4. The expansions become one map term -> edits per query word, at most
   ``expansions`` entries each, from a single global aggregate delivered to
   the scan as scalar subqueries. Each row then finds, per query word, the
   least edits over its own words with array functions, so the large table is
   never exploded, joined or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import distance as D
from quarry.functions import text as T


def vocabulary(df: DataFrame, text: str) -> DataFrame:
    """Distinct words of ``text`` over ``df`` as one ``term`` column."""
    return df.select(F.explode(F.array_distinct(T.words(text))).alias("term")).distinct()


def expansions(vocab: DataFrame, words: list[str], *, max_edits: int, limit: int) -> DataFrame:
    """Vocabulary words within ``max_edits`` of each query word.

    Columns ``q`` (index into ``words``), ``term`` and ``edits``; at most
    ``limit`` rows per query word, the closest first, ties by term.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("q"), F.lit(w).alias("word")) for i, w in enumerate(words)])
    cands = vocab.select("term", F.explode(pairs).alias("p")).select("term", "p.q", "p.word")
    near = cands.where(
        (F.abs(F.length("term") - F.length("word")) <= max_edits)
        & D.levenshtein_within(F.col("term"), F.col("word"), 2 * max_edits)
    )
    scored = near.withColumn("edits", D.osa(F.col("term"), F.col("word"))).where(F.col("edits") <= max_edits)
    w = Window.partitionBy("q").orderBy("edits", "term")
    return scored.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= limit).select("q", "term", "edits")


def expansion_maps(expanded: DataFrame, n_words: int) -> Column:
    """A struct of maps ``m0``, ``m1``, ...: term -> edits per query word.

    One global aggregate over at most ``limit`` rows per query word, delivered
    as one scalar subquery.
    """
    entry = F.struct("term", F.col("edits").cast("int").alias("edits"))
    maps = expanded.agg(
        F.struct(
            *[
                F.map_from_entries(F.collect_list(F.when(F.col("q") == i, entry))).alias(f"m{i}")
                for i in range(n_words)
            ]
        ).alias("maps")
    )
    return maps.select("maps").scalar()


def least_edits(tokens: Column, emap: Column) -> Column:
    """Least edits of any word of ``tokens`` found in ``emap``; null if none."""
    return F.aggregate(
        tokens,
        F.lit(None).cast("int"),
        lambda acc, t: F.least(acc, F.try_element_at(emap, t)),
    )


def fuzzy_all_words(
    df: DataFrame,
    text: str,
    query: str,
    *,
    max_edits: int = 2,
    limit: int = 50,
    edits: str = "edits",
) -> DataFrame:
    """Rows of ``df`` whose ``text`` matches every query word within ``max_edits``.

    Each query word counts only its ``limit`` closest vocabulary words. Adds
    ``edits``: over query words, the sum of the least distance to a word of
    the row. A query without words matches nothing.
    """
    terms = T.query_words(query)
    if not terms:
        return df.limit(0).withColumn(edits, F.lit(None).cast("int"))
    expanded = expansions(vocabulary(df, text), terms, max_edits=max_edits, limit=limit)
    tokens = T.words(text)
    # The maps enter as a projected column first: Spark does not allow a
    # subquery directly inside the higher-order function that reads it.
    staged = df.select("*", expansion_maps(expanded, len(terms)).alias("_expansions"))
    names = [f"_expansions.m{i}" for i in range(len(terms))]
    per_word = [least_edits(tokens, F.col(n)) for n in names]
    cond = None
    for c in per_word:
        cond = c.isNotNull() if cond is None else cond & c.isNotNull()
    total = per_word[0]
    for c in per_word[1:]:
        total = total + c
    return staged.where(cond).withColumn(edits, total.cast("int")).drop("_expansions")
