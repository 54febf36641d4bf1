"""What visitors of the site do: their visits and their searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.operators.postings import best_of_queries, term_statistics_tables
from quarry.operators.sessions import sessions
from quarry.operators.spelling import closest_terms
from quarry.sources.tables import read_table

PAUSE_SECONDS = 1800


def visitor_sessions(spark: SparkSession, tables_dir: str, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Each client's visits: requests without a pause of more than ``pause_seconds``.

    Per visit its first and last time, requests, bytes sent and requests that failed
    (response 400 or more).
    """
    logs = read_table(spark, tables_dir, "access_logs").select("ip", "logged_at", "bytes", "response")
    errors = F.when(F.col("response") >= 400, 1).otherwise(0)
    return sessions(logs, "ip", "logged_at", pause_seconds, requests=F.lit(1), bytes=F.col("bytes"), errors=errors)


def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``words`` and number of ``searches`` of every search with words.

    The text after ``/search?q=`` is decoded and cut into words, so case and punctuation
    don't matter. Text that is no valid URL encoding is taken as it stands.
    """
    requests = read_table(spark, tables_dir, "access_logs").where(F.col("request").startswith("/search?q=")).select("request")
    raw = F.regexp_extract("request", r"(?s)^/search\?q=([^&]*)", 1)
    asked = requests.groupBy(raw.alias("raw")).agg(F.count("*").alias("n"))
    words = T.words(F.coalesce(F.try_url_decode("raw"), F.translate("raw", "+", " ")))
    return asked.select("n", words.alias("words")).where(F.size("words") > 0).groupBy("words").agg(F.sum("n").alias("searches"))


def search_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search that visitors made, how often, how many shows it finds, and the best one.

    A show is found if its description has any of the words. Searches that find nothing
    show what the catalogue lacks.
    """
    searches = _searches(spark, tables_dir).withColumn("query", F.array_join("words", " "))
    shows = read_table(spark, tables_dir, "show_catalogue").select("show_id", "description")
    found = best_of_queries(searches, "query", "words", term_statistics_tables(shows, "show_id", "description"), "show_id")
    return searches.join(found, "query", "left").select(
        "query",
        "searches",
        F.coalesce("matches", F.lit(0)).alias("matches"),
        F.col("best_id").alias("best_show_id"),
        "best_score",
    )


def search_spelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every searched word that no show title has, the closest word that titles do have.

    ``searches`` is how often visitors searched for the word, ``shows`` how many titles have
    the suggestion. Words with no title word within two edits have no suggestion.
    """
    asked = _searches(spark, tables_dir).select(F.explode(F.array_distinct("words")).alias("word"), "searches")
    asked = asked.groupBy("word").agg(F.sum("searches").alias("searches"))
    titles = read_table(spark, tables_dir, "show_catalogue").select(F.explode(F.array_distinct(T.words("title"))).alias("term"))
    known = titles.groupBy("term").agg(F.count("*").alias("shows"))
    unknown = asked.join(known, F.col("word") == F.col("term"), "left_anti")
    closest = closest_terms(unknown.select("word"), known.withColumnRenamed("shows", "weight"))
    return unknown.join(closest, "word", "left").select(
        "word", "searches", F.col("term").alias("suggestion"), "edits", F.col("weight").alias("shows")
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names).

VISITOR_SESSIONS_SQL = """
WITH timed AS (
  SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY ip ORDER BY logged_at) AS gap FROM access_logs
), numbered AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > INTERVAL 30 MINUTE)
            OVER (PARTITION BY ip ORDER BY logged_at ROWS UNBOUNDED PRECEDING) AS visit
  FROM timed
)
SELECT ip, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS requests, sum(bytes)::BIGINT AS bytes,
       count(*) FILTER (WHERE response >= 400) AS errors
FROM numbered GROUP BY ip, visit
"""

SEARCH_DEMAND_SQL = f"""
WITH asked AS (
  SELECT {T.duckdb_words("url_decode(replace(regexp_extract(request, '^/search[?]q=([^&]*)', 1), '+', ' '))")} AS words
  FROM access_logs WHERE starts_with(request, '/search?q=')
), searches AS (
  SELECT array_to_string(words, ' ') AS query, any_value(words) AS words, count(*) AS searches
  FROM asked WHERE len(words) > 0 GROUP BY 1
), docs AS (SELECT show_id, {T.duckdb_words("description")} AS w FROM show_catalogue
), totals AS (SELECT count(*) AS n, avg(len(w)) AS avglen FROM docs WHERE len(w) > 0
), tf AS (SELECT show_id, len(w) AS len, term, count(*) AS tf FROM (SELECT *, unnest(w) AS term FROM docs) GROUP BY ALL
), df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1
), hits AS (
  SELECT query, show_id,
         sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / avglen))) AS score
  FROM (SELECT query, unnest(words) AS term FROM searches) JOIN df USING (term) JOIN tf USING (term), totals GROUP BY ALL
), best AS (
  SELECT query, count(*) AS matches, min((-round(score, 12), show_id, score)) AS b FROM hits GROUP BY 1
)
SELECT s.query, s.searches, coalesce(matches, 0) AS matches, b[2] AS best_show_id, b[3] AS best_score
FROM searches s LEFT JOIN best USING (query)
"""
