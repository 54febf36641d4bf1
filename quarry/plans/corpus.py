"""Search and cleaning over the general document corpus and raw web pages.

``documents`` holds long prose (up to tens of thousands of words per row), so
these jobs exercise ranking and term statistics where rows are large;
``pages`` holds raw HTML pages to be turned into plain text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions import text as T
from quarry.operators import ranking
from quarry.operators.postings import term_statistics_tables
from quarry.plans.cleaning import clean_html_column
from quarry.sources.tables import read_table


def documents_ranked(spark: SparkSession, tables_dir: str, query: str = "thing attion", size: int = 10) -> DataFrame:
    """The best documents for a free-text query by BM25, with the match count."""
    df = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = ranking.search_any(df, "text", query)
    top = ranking.top_hits(found.hits, size, tie="doc_id", total=found.total)
    return top.select("rank", "doc_id", "_score", "total")


def documents_term_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-term document frequency over the corpus, with corpus totals."""
    df = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    stats = term_statistics_tables(df, "doc_id", "text")
    totals = stats.totals_scalar()
    return stats.doc_freq.select(
        "term", "df", totals.getField("n_docs").alias("n_docs"), totals.getField("avg_length").alias("avg_length")
    )


def pages_plain_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw web page as clean plain text: ``page_id``, ``url``, ``text``."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return clean_html_column(pages, "html").select("page_id", "url", "text")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names) for the
# jobs above with their default parameters; the tests compare the two.


def _documents_ranked_sql(query: str, size: int) -> str:
    terms = T.query_words(query)
    words = ", ".join(T.sql_string(t) for t in terms)
    return f"""
WITH docs AS (SELECT doc_id, {T.duckdb_words('text')} AS w FROM documents),
stats AS (SELECT {ranking.bm25_stats_sql('w', terms)} FROM docs),
hits AS (SELECT doc_id, {ranking.bm25_sql('w', terms, 'stats')} AS _score FROM docs, stats
         WHERE list_has_any(w, [{words}]))
SELECT CAST(row_number() OVER (ORDER BY _score DESC, doc_id) AS INTEGER) AS rank, doc_id, _score,
       (SELECT count(*) FROM hits) AS total
FROM hits ORDER BY _score DESC, doc_id LIMIT {size}
"""


DOCUMENTS_RANKED_SQL = _documents_ranked_sql("thing attion", 10)

DOCUMENTS_TERM_STATISTICS_SQL = f"""
WITH docs AS (SELECT doc_id, {T.duckdb_words('text')} AS w FROM documents),
dfs AS (SELECT term, count(*) AS df FROM (SELECT DISTINCT doc_id, unnest(w) AS term FROM docs) GROUP BY term),
totals AS (SELECT count(*) AS n_docs, avg(len(w)) AS avg_length FROM docs WHERE len(w) > 0)
SELECT term, df, n_docs, avg_length FROM dfs, totals
"""
