"""Linking the show catalogue to the movie catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.sources.tables import read_table

#: A movie title: its name, then the year in brackets. A final article belongs in front of the name.
TITLE = r"(?s)^(.*)\((\d{4})\)\s*$"
ARTICLE_LAST = r"(?s)^\s*(.*), (The|A|An)\s*$"


def movies_of_shows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every film of the show catalogue, the movie with its title and year, and that movie's ratings.

    Titles agree if they have the same words in the same order. ``status`` is ``found``,
    ``not_found``, or ``ambiguous`` if several movies agree. Titles without words and rows
    without a year never match.
    """
    films = read_table(spark, tables_dir, "show_catalogue").where("show_type = 'Movie'")
    films = films.select("show_id", T.words("title").alias("name"), F.col("release_year").cast("int").alias("year"))
    name = F.regexp_replace(F.regexp_extract("title", TITLE, 1), ARTICLE_LAST, "$2 $1")
    movies = read_table(spark, tables_dir, "movie_titles").select(
        "movie_id", T.words(name).alias("name"), F.regexp_extract("title", TITLE, 2).try_cast("int").alias("year")
    )
    named = movies.where((F.size("name") > 0) & F.col("year").isNotNull()).groupBy("name", "year")
    named = named.agg(F.count("*").alias("candidates"), F.min("movie_id").alias("movie_id"))
    linked = films.join(named, ["name", "year"], "left").select(
        "show_id",
        F.when(F.col("candidates") == 1, "found").when(F.col("candidates") > 1, "ambiguous").otherwise("not_found").alias("status"),
        F.when(F.col("candidates") == 1, F.col("movie_id")).alias("movie_id"),
    )
    ratings = read_table(spark, tables_dir, "movie_ratings").where("rating is not null").groupBy("movie_id")
    rated = ratings.agg(F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating"))
    count = F.when(F.col("status") == "found", F.coalesce("ratings", F.lit(0)))
    return linked.join(rated, "movie_id", "left").select("show_id", "status", "movie_id", count.alias("ratings"), "mean_rating")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names).

MOVIES_OF_SHOWS_SQL = rf"""
WITH parts AS (
  SELECT movie_id, regexp_extract(title, '^(.*)\((\d{{4}})\)\s*$', ['name', 'year'], 's') AS p FROM movie_titles
), named AS (
  SELECT {T.duckdb_words(r"regexp_replace(p.name, '^\s*(.*), (The|A|An)\s*$', '\2 \1', 's')")} AS name,
         TRY_CAST(p.year AS INT) AS year, movie_id
  FROM parts
), films AS (
  SELECT show_id, release_year, {T.duckdb_words("title")} AS name FROM show_catalogue WHERE show_type = 'Movie'
), linked AS (
  SELECT show_id, count(movie_id) AS n, min(movie_id) AS m
  FROM films f LEFT JOIN named n ON n.name = f.name AND n.year = f.release_year AND len(f.name) > 0 GROUP BY ALL
), rated AS (SELECT movie_id, count(rating) AS n, avg(rating) AS mean FROM movie_ratings GROUP BY 1)
SELECT show_id, CASE l.n WHEN 0 THEN 'not_found' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status,
       CASE WHEN l.n = 1 THEN m END AS movie_id,
       CASE WHEN l.n = 1 THEN coalesce(r.n, 0) END AS ratings, CASE WHEN l.n = 1 THEN mean END AS mean_rating
FROM linked l LEFT JOIN rated r ON l.n = 1 AND r.movie_id = m
"""
