"""Movie analytics over the movie catalogue, its ratings and its tags.

Tables: ``movie_titles`` (movie_id, title, genres), ``movie_ratings``
(user_id, movie_id, rating, rated_at) and ``movie_tags`` (user_id, movie_id,
tag, tagged_at). Ratings and tags are large and skewed (one movie can hold a
tenth of all rows), so every aggregation here combines map-side before its
shuffle, and per-movie work never gathers one movie's rows into one array.

Jobs on "nested movies" (a movie with its tag and rating children) compute
their answer from the flat child tables restricted to catalogue movies. That
is the same set of children the nested document holds, so the results are
equal, but a popular movie's children never have to fit in one row.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.operators import facets, filters, lookup, ranking
from quarry.operators.fuzzy import fuzzy_all_words
from quarry.sources.tables import read_table

log = logging.getLogger(__name__)
LOGGED_TITLES = 10


def _titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_titles").select("movie_id", "title", "genres")


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_ratings").select(
        "user_id", "movie_id", "rating", "rated_at"
    )


def _tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_tags").select("user_id", "movie_id", "tag", "tagged_at")


def ratings_of_title(spark: SparkSession, tables_dir: str, query: str = "Red Widget Harbor 1994") -> DataFrame:
    """All rating rows of the one movie whose title holds the query words.

    With no candidate or several, one status row (``not_found`` or
    ``ambiguous``) with null columns instead.
    """
    res = lookup.resolve_by_words(_titles(spark, tables_dir).select("movie_id", "title"), "title", query)
    found = lookup.facts_of_unique(res, _ratings(spark, tables_dir), "movie_id").select(
        F.lit("found").alias("status"), "movie_id", "user_id", "rating", "rated_at"
    )
    other = res.summary().where(F.col("status") != "found").select(
        "status",
        F.lit(None).cast("long").alias("movie_id"),
        F.lit(None).cast("long").alias("user_id"),
        F.lit(None).cast("double").alias("rating"),
        F.lit(None).cast("long").alias("rated_at"),
    )
    return found.unionByName(other)


def title_lookup_status(spark: SparkSession, tables_dir: str, query: str = "red widget harbor 1994") -> DataFrame:
    """Status of a title lookup (found, not_found, ambiguous) with each candidate movie.

    With no candidate, one ``not_found`` row with null id and title.
    """
    res = lookup.resolve_by_words(_titles(spark, tables_dir).select("movie_id", "title"), "title", query)
    none = res.summary().where(F.col("status") == "not_found").select(
        "status", F.lit(None).cast("long").alias("movie_id"), F.lit(None).cast("string").alias("title")
    )
    return res.candidate_rows("movie_id", "title").unionByName(none)


def top_tags(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The most frequent exact tag values over all tag rows."""
    return facets.top_terms(_tags(spark, tables_dir), "tag", n).select("rank", "tag", "doc_count")


def approx_top_tags(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Top tag values with their counts, for very large tag tables.

    The counts are exact, which is within any stated error: Spark combines
    them on every partition before the shuffle, so the shuffle carries one row
    per distinct tag and partition however many rows the table has, and a hot
    tag costs no more than a rare one.
    """
    top = facets.top_terms(_tags(spark, tables_dir), "tag", n)
    return top.select("tag", F.col("doc_count").cast("double").alias("est_count"))


def ratings_at_least(spark: SparkSession, tables_dir: str, low: float = 4.5) -> DataFrame:
    """One row: the number of rating rows with rating at least ``low``."""
    df = _ratings(spark, tables_dir)
    return df.where(filters.value_range("rating", gte=low)).agg(F.count(F.lit(1)).alias("total"))


def _rating_buckets(df: DataFrame, key) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating")
    )


def most_rated(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` movies with the most rating rows, ties by smaller movie_id."""
    buckets = _rating_buckets(_ratings(spark, tables_dir), "movie_id")
    top = facets.bucket_sort(buckets, "rating_count", "movie_id", n)
    return top.select("rank", "movie_id", "rating_count", "avg_rating")


def avg_rating_among_most_rated(
    spark: SparkSession,
    tables_dir: str,
    low: float = 3.5,
    high: float = 5.0,
    candidates: int = 10,
    size: int = 1000,
) -> DataFrame:
    """Among the most-rated movies, those whose mean rating is in range.

    movie_id is a keyword here, so it is compared as text. Only the
    ``candidates`` movies with the most rows are considered (ties by id text);
    kept movies are ordered by mean rating, best first.
    """
    df = _ratings(spark, tables_dir).withColumn("movie_id", F.col("movie_id").cast("string"))
    buckets = _rating_buckets(df, "movie_id")
    cands = buckets.orderBy(F.col("rating_count").desc(), F.col("movie_id").asc()).limit(candidates)
    kept = facets.bucket_filter(cands, "avg_rating", low, high)
    return facets.bucket_sort(kept, "avg_rating", "movie_id", size).select(
        "rank", "movie_id", "rating_count", "avg_rating"
    )


def avg_rating_all(spark: SparkSession, tables_dir: str, low: float = 3.5, high: float = 5.0) -> DataFrame:
    """Every movie whose mean rating lies in the inclusive range."""
    buckets = _rating_buckets(_ratings(spark, tables_dir), "movie_id")
    return facets.bucket_filter(buckets, "avg_rating", low, high).select(
        "movie_id", "rating_count", "avg_rating"
    )


def title_hits(spark: SparkSession, tables_dir: str, query: str = "harbor", size: int = 25) -> DataFrame:
    """The ``size`` best movies for a title word search, ties by smaller id."""
    hits = ranking.match_any(_titles(spark, tables_dir).select("movie_id", "title"), "title", query)
    return ranking.top_hits(hits, size, tie="movie_id").select("rank", "movie_id", "_score")


def movies_with_all_title_words(
    spark: SparkSession, tables_dir: str, query: str = "red widget", size: int = 10
) -> DataFrame:
    """The best movies whose title holds every query word, with the match count."""
    found = ranking.search_all(_titles(spark, tables_dir).select("movie_id", "title"), "title", query)
    top = ranking.top_hits(found.hits, size, tie="movie_id", total=found.total)
    return top.select("rank", "movie_id", "title", "_score", "total")


def movies_fuzzy_title(spark: SparkSession, tables_dir: str, query: str = "widgte harbr") -> DataFrame:
    """Movies whose title matches every query word within two edits."""
    df = _titles(spark, tables_dir).select("movie_id", "title")
    return fuzzy_all_words(df, "title", query, max_edits=2, limit=50).select(
        "movie_id", "title", "edits"
    )


def titles_grouped_by_exact_value(spark: SparkSession, tables_dir: str, word: str = "harbor") -> DataFrame:
    """Search titles by word, grouping the matches by their exact whole title."""
    df = _titles(spark, tables_dir).select("movie_id", "title")
    matches = df.where(T.text_has_all_words("title", T.query_words(word)))
    return matches.groupBy("title").agg(F.count(F.lit(1)).alias("movies"))


def top_tags_of_title(
    spark: SparkSession, tables_dir: str, query: str = "red widget harbor 1994", n: int = 10
) -> DataFrame:
    """The most frequent tags of the one movie whose title holds the query words.

    No rows when no movie or several movies match. The status of the lookup and
    the first candidate titles are logged; :func:`title_lookup_status` returns
    them all.
    """
    res = lookup.resolve_by_words(_titles(spark, tables_dir).select("movie_id", "title"), "title", query)
    seen = res.candidates.select("title").orderBy("title").limit(LOGGED_TITLES).collect()
    status = "not_found" if not seen else "found" if len(seen) == 1 else "ambiguous"
    log.info("title lookup %r: %s %s", query, status, [row["title"] for row in seen])
    tags = lookup.facts_of_unique(res, _tags(spark, tables_dir).select("movie_id", "tag"), "movie_id")
    return facets.top_terms(tags, "tag", n).select("rank", "tag", "doc_count")


def top_tags_per_title(
    spark: SparkSession,
    tables_dir: str,
    query: str = "harbor",
    n: int = 10,
    n_titles: int = 1000,
) -> DataFrame:
    """For each exact title matching all query words, its most frequent tags.

    Outer buckets are the whole title values of matching catalogue movies
    (same-titled movies merge), at most ``n_titles`` by movie count then title.
    Inner buckets count the tag children of the bucket's movies. A bucket
    without tags keeps one row with rank 1, a null tag and count 0.
    """
    titles = _titles(spark, tables_dir).select("movie_id", "title")
    matches = titles.where(T.text_has_all_words("title", T.query_words(query)))
    outers = matches.groupBy("title").agg(F.count(F.lit(1)).alias("movies"))
    outers = outers.orderBy(F.col("movies").desc(), F.col("title").asc()).limit(n_titles)
    tags = _tags(spark, tables_dir).select("movie_id", "tag").where(F.col("tag").isNotNull())
    tagged = tags.join(matches.join(outers.select("title"), on="title", how="left_semi"), on="movie_id", how="inner")
    counts = tagged.groupBy("title", "tag").agg(F.count(F.lit(1)).alias("tag_count"))
    w = Window.partitionBy("title").orderBy(F.col("tag_count").desc(), F.col("tag").asc())
    top = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return outers.join(top, on="title", how="left").select(
        "title",
        "movies",
        F.coalesce(F.col("rank"), F.lit(1)).cast("int").alias("rank"),
        "tag",
        F.coalesce(F.col("tag_count"), F.lit(0)).cast("long").alias("tag_count"),
    )


def user_high_ratings(
    spark: SparkSession, tables_dir: str, user_id: int = 7, low: float = 5, high: float = 999999999
) -> DataFrame:
    """Every rating row of one user with a rating in the inclusive range."""
    df = _ratings(spark, tables_dir)
    return df.where(filters.term("user_id", user_id) & filters.between("rating", low, high))


def rating_text(c) -> F.Column:
    """A rating as text: the shortest decimal form with a fractional digit."""
    return F.col(c).cast("string") if isinstance(c, str) else c.cast("string")


def user_high_rated_movies(
    spark: SparkSession,
    tables_dir: str,
    user_id: str = "7",
    low: str = "5",
    high: str = "999999999",
) -> DataFrame:
    """Catalogue movies with one rating child by ``user_id`` rated in a text range.

    In the nested movie mapping a child's rating is a keyword, so the range is
    compared in text order: '5.0' and '5.5' are in 5..999999999 while '10.0'
    and '-1.0' are not. Both conditions hold on the same child, which is one
    rating row; each movie appears once.
    """
    # A number equals the text only in its plain decimal form; compared as a number, it reaches the scan.
    number = int(user_id) if re.fullmatch(r"0|-?[1-9][0-9]*", user_id) else None
    ratings = _ratings(spark, tables_dir).where(F.col("user_id") == F.lit(number).cast("long"))
    ratings = ratings.select("movie_id", rating_text("rating").alias("child_rating"))
    hits = ratings.where(filters.keyword_range("child_rating", low, high)).select("movie_id")
    titles = _titles(spark, tables_dir).select("movie_id", "title")
    return titles.join(hits, on="movie_id", how="left_semi").select(
        F.col("movie_id").cast("string").alias("movie_id"), "title"
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names). Each
# constant states what the job of the same name returns with its default
# parameters; the tests compare the two.

_W = T.duckdb_words


def _all_words(expr: str, query: str) -> str:
    return " AND ".join(f"list_contains({_W(expr)}, {T.sql_string(t)})" for t in dict.fromkeys(T.query_words(query)))


RATINGS_OF_TITLE_SQL = f"""
WITH c AS (SELECT movie_id FROM movie_titles WHERE {_all_words('title', 'Red Widget Harbor 1994')}),
n AS (SELECT count(*) AS n FROM c)
SELECT 'found' AS status, r.movie_id, r.user_id, r.rating, r.rated_at
FROM movie_ratings r, n WHERE n.n = 1 AND r.movie_id IN (SELECT movie_id FROM c)
UNION ALL
SELECT CASE WHEN n = 0 THEN 'not_found' ELSE 'ambiguous' END, NULL::BIGINT, NULL::BIGINT, NULL::DOUBLE, NULL::BIGINT
FROM n WHERE n <> 1
"""

TOP_TAGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, tag) AS INTEGER) AS rank, tag, count(*) AS doc_count
FROM movie_tags WHERE tag IS NOT NULL GROUP BY tag ORDER BY doc_count DESC, tag LIMIT 10
"""

APPROX_TOP_TAGS_SQL = """
SELECT tag, CAST(count(*) AS DOUBLE) AS est_count
FROM movie_tags WHERE tag IS NOT NULL GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 20
"""

RATINGS_AT_LEAST_SQL = "SELECT count(*) AS total FROM movie_ratings WHERE rating >= 4.5"

MOST_RATED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, movie_id) AS INTEGER) AS rank, movie_id,
       count(*) AS rating_count, avg(rating) AS avg_rating
FROM movie_ratings GROUP BY movie_id ORDER BY rating_count DESC, movie_id LIMIT 20
"""

AVG_RATING_AMONG_MOST_RATED_SQL = """
WITH b AS (
  SELECT CAST(movie_id AS VARCHAR) AS movie_id, count(*) AS rating_count, avg(rating) AS avg_rating
  FROM movie_ratings GROUP BY 1 ORDER BY rating_count DESC, movie_id LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank, movie_id, rating_count, avg_rating
FROM b WHERE avg_rating BETWEEN 3.5 AND 5 ORDER BY avg_rating DESC, movie_id LIMIT 1000
"""

AVG_RATING_ALL_SQL = """
SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating
FROM movie_ratings GROUP BY movie_id HAVING avg(rating) BETWEEN 3.5 AND 5
"""


def _title_ranking_sql(query: str, size: int, match: str, cols: str, with_total: bool) -> str:
    terms = T.query_words(query)
    if match == "any":
        cond = f"list_has_any(w, [{', '.join(T.sql_string(t) for t in terms)}])"
    else:
        cond = " AND ".join(f"list_contains(w, {T.sql_string(t)})" for t in dict.fromkeys(terms))
    total = ", (SELECT count(*) FROM hits) AS total" if with_total else ""
    return f"""
WITH docs AS (SELECT movie_id, title, {_W('title')} AS w FROM movie_titles),
stats AS (SELECT {ranking.bm25_stats_sql('w', terms)} FROM docs),
hits AS (SELECT docs.*, {ranking.bm25_sql('w', terms, 'stats')} AS _score FROM docs, stats WHERE {cond})
SELECT CAST(row_number() OVER (ORDER BY _score DESC, movie_id) AS INTEGER) AS rank, {cols}, _score{total}
FROM hits ORDER BY _score DESC, movie_id LIMIT {size}
"""


TITLE_HITS_SQL = _title_ranking_sql("harbor", 25, "any", "movie_id", False)

MOVIES_WITH_ALL_TITLE_WORDS_SQL = _title_ranking_sql("red widget", 10, "all", "movie_id, title", True)

TITLES_GROUPED_BY_EXACT_VALUE_SQL = f"""
SELECT title, count(*) AS movies FROM movie_titles WHERE {_all_words('title', 'harbor')} GROUP BY title
"""

TOP_TAGS_OF_TITLE_SQL = f"""
WITH c AS (SELECT movie_id FROM movie_titles WHERE {_all_words('title', 'red widget harbor 1994')})
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, tag) AS INTEGER) AS rank, tag, count(*) AS doc_count
FROM movie_tags
WHERE tag IS NOT NULL AND (SELECT count(*) FROM c) = 1 AND movie_id IN (SELECT movie_id FROM c)
GROUP BY tag ORDER BY doc_count DESC, tag LIMIT 10
"""

TOP_TAGS_PER_TITLE_SQL = f"""
WITH m AS (SELECT movie_id, title FROM movie_titles WHERE {_all_words('title', 'harbor')}),
outers AS (SELECT title, count(*) AS movies FROM m GROUP BY title ORDER BY movies DESC, title LIMIT 1000),
counts AS (SELECT m.title, t.tag, count(*) AS tag_count FROM movie_tags t JOIN m USING (movie_id)
           WHERE t.tag IS NOT NULL GROUP BY 1, 2),
top AS (SELECT *, CAST(row_number() OVER (PARTITION BY title ORDER BY tag_count DESC, tag) AS INTEGER) AS rank
        FROM counts QUALIFY rank <= 10)
SELECT o.title, o.movies, coalesce(t.rank, 1) AS rank, t.tag, coalesce(t.tag_count, 0) AS tag_count
FROM outers o LEFT JOIN top t USING (title)
"""

USER_HIGH_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM movie_ratings
WHERE user_id = 7 AND rating BETWEEN 5 AND 999999999
"""

# DuckDB prints doubles in their shortest form too ('5.0', '4.5', '-1.0').
USER_HIGH_RATED_MOVIES_SQL = """
SELECT CAST(movie_id AS VARCHAR) AS movie_id, title FROM movie_titles
WHERE movie_id IN (
  SELECT movie_id FROM movie_ratings
  WHERE CAST(user_id AS VARCHAR) = '7' AND CAST(rating AS VARCHAR) BETWEEN '5' AND '999999999'
)
"""

TITLE_LOOKUP_STATUS_SQL = f"""
WITH c AS (SELECT movie_id, title FROM movie_titles WHERE {_all_words('title', 'red widget harbor 1994')}),
n AS (SELECT count(*) AS n FROM c)
SELECT CASE WHEN n = 1 THEN 'found' WHEN n = 0 THEN 'not_found' ELSE 'ambiguous' END AS status, movie_id, title
FROM c, n
UNION ALL
SELECT 'not_found', NULL::BIGINT, NULL::VARCHAR FROM n WHERE n = 0
"""
