"""Term statistics of a text field as plain tables.

Three tables describe a field for relevance scoring:

- postings: one row per (term, document) with the term frequency ``tf`` and
  the document's word count ``doc_length``;
- document frequencies: one row per term with ``df``;
- corpus totals: one row with ``n_docs`` (documents with at least one word)
  and ``avg_length`` (their mean word count).

Plan: words are exploded row by row and counted per (term, document). The
partial aggregate runs before the shuffle, and every word of a document sits
in one input row, so the shuffle carries finished postings. Document
frequencies count each document's distinct words per term (partially first,
so a word in every document costs one row per partition). Postings then join their
term's ``df`` on the term key; a very common term is a skewed key there, which
adaptive execution splits (skew join), and the df side has one row per term.
The corpus totals are one global aggregate delivered as scalar subqueries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import text as T


@dataclass(frozen=True)
class TermStatistics:
    postings: DataFrame
    doc_freq: DataFrame
    totals: DataFrame

    def totals_scalar(self):
        """The corpus totals as one struct-valued scalar subquery."""
        return self.totals.select(F.struct("n_docs", "avg_length").alias("t")).select("t").scalar()

    def postings_with_stats(self) -> DataFrame:
        """Postings with each term's ``df`` and the corpus totals on every row."""
        t = self.totals_scalar()
        n_docs, avg_length = t.getField("n_docs"), t.getField("avg_length")
        return self.postings.join(self.doc_freq, "term").select(
            "term",
            self.postings.columns[1],
            "tf",
            "doc_length",
            "df",
            n_docs.alias("n_docs"),
            avg_length.alias("avg_length"),
        )

    def write(self, folder: str) -> None:
        """Write the three tables as Parquet under ``folder``, which must not hold them yet.

        Postings are range-partitioned and sorted by term and document, so the
        postings of a term lie in one file, or in neighbouring files for a very
        common term. A search for a few terms skips all other files and row groups
        by their min/max statistics. Document frequencies are counted from the
        stored postings, so the text is not split into words again for them.
        """
        order = self.postings.columns[:2]
        self.postings.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{folder}/postings")
        stored = self.postings.sparkSession.read.parquet(f"{folder}/postings")
        stored.groupBy("term").agg(F.count(F.lit(1)).alias("df")).write.parquet(f"{folder}/doc_freq")
        self.totals.write.parquet(f"{folder}/totals")


def read_term_statistics(spark, folder: str) -> TermStatistics:
    """Term statistics tables written by :meth:`TermStatistics.write`."""
    return TermStatistics(
        postings=spark.read.parquet(f"{folder}/postings"),
        doc_freq=spark.read.parquet(f"{folder}/doc_freq"),
        totals=spark.read.parquet(f"{folder}/totals"),
    )


def bm25_from_postings(stats: TermStatistics, id_col: str, terms: list[str], *, match: str = "any") -> DataFrame:
    """BM25 scores of documents from stored term statistics, without the text.

    Only postings of the query terms are read (a pushed-down ``IN`` filter on
    the sorted term column). The query terms' document frequencies are at most
    one row per query term, so they are broadcast; corpus totals arrive as
    scalar subqueries. Scores are summed per document with partial
    aggregation. ``match`` is ``any`` (some query word) or ``all`` (every one).
    Returns ``id_col`` and ``_score``; scores equal the scan-based ones.
    """
    uniq = list(dict.fromkeys(terms))
    if not uniq:
        return stats.postings.select(id_col).limit(0).withColumn("_score", F.lit(0.0))
    weights = F.create_map(*[x for t in uniq for x in (F.lit(t), F.lit(float(terms.count(t))))])
    totals = stats.totals_scalar()
    n_docs, avg_length = totals.getField("n_docs"), totals.getField("avg_length")
    dfs = F.broadcast(stats.doc_freq.where(F.col("term").isin(uniq)))
    hits = stats.postings.where(F.col("term").isin(uniq)).join(dfs, "term")
    idf = F.log(F.lit(1.0) + (n_docs - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5)))
    norm = F.lit(1.2) * (F.lit(0.25) + F.lit(0.75) * F.col("doc_length") / avg_length)
    part = F.element_at(weights, F.col("term")) * idf * F.lit(2.2) * F.col("tf") / (F.col("tf") + norm)
    scored = hits.groupBy(id_col).agg(F.sum(part).alias("_score"), F.count(F.lit(1)).alias("_terms"))
    if match == "all":
        scored = scored.where(F.col("_terms") == len(uniq))
    return scored.select(id_col, "_score")


def best_of_queries(queries: DataFrame, query: str, words: str, stats: TermStatistics, id_col: str) -> DataFrame:
    """For many queries at once, how many documents match any word, and the best one.

    ``queries`` has one row per query and its array of ``words``. Queries meet postings in a
    join on the word, so thousands of queries read the postings once. Columns: ``query``,
    ``matches``, ``best_id`` and ``best_score`` (BM25; ties to the smallest id). Queries
    without a match have no row.
    """
    asked = queries.select(query, F.explode(words).alias("term")).groupBy(query, "term").agg(F.count("*").alias("_times"))
    totals = stats.totals_scalar()
    n_docs, avg_length = totals.getField("n_docs"), totals.getField("avg_length")
    idf = F.log(F.lit(1.0) + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.lit(1.2) * (F.lit(0.25) + F.lit(0.75) * F.col("doc_length") / avg_length)
    weighted = asked.join(stats.doc_freq, "term").select(query, "term", (F.col("_times") * idf * 2.2).alias("_weight"))
    hits = weighted.join(stats.postings, "term").groupBy(query, id_col).agg(F.sum(F.col("_weight") * F.col("tf") / (F.col("tf") + norm)).alias("_score"))
    # Scores of equal documents may differ in their last digits, depending on the order of adding up.
    best = F.min(F.struct((-F.round("_score", 12)).alias("s"), F.col(id_col).alias("id"), F.col("_score").alias("score")))
    found = hits.groupBy(query).agg(F.count("*").alias("matches"), best.alias("_best"))
    return found.select(query, "matches", F.col("_best.id").alias("best_id"), F.col("_best.score").alias("best_score"))


def term_statistics_tables(df: DataFrame, id_col: str, text: str) -> TermStatistics:
    """Build the term statistics of ``text``, documents keyed by ``id_col``.

    Document frequencies come from each document's distinct words rather than
    from the postings: the partial aggregate then leaves one row per term and
    partition, so computing them shuffles little even when postings are huge.
    """
    docs = df.select(F.col(id_col), T.words(text).alias("_words"))
    occurrences = docs.select(
        F.col(id_col),
        F.size("_words").cast("int").alias("doc_length"),
        F.explode("_words").alias("term"),
    )
    postings = occurrences.groupBy("term", id_col, "doc_length").agg(
        F.count(F.lit(1)).cast("int").alias("tf")
    ).select("term", id_col, "tf", "doc_length")
    distinct_terms = docs.select(F.explode(F.array_distinct("_words")).alias("term"))
    doc_freq = distinct_terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    # Conditional aggregates rather than a filter, so no predicate is pushed
    # below a repartition that spreads the text.
    n = F.size("_words")
    totals = docs.agg(
        F.count(F.when(n > 0, F.lit(1))).alias("n_docs"),
        F.avg(F.when(n > 0, n)).cast("double").alias("avg_length"),
    )
    return TermStatistics(postings=postings, doc_freq=doc_freq, totals=totals)
