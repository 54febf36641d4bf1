"""Rows of the movie tables that break the rules of the data set."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table, run_dir

log = logging.getLogger(__name__)


def _with_broken_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``df`` with ``broken_rules``, the names of the rules whose condition holds."""
    names = F.array(*(F.when(broken, F.lit(name)) for name, broken in rules.items()))
    return df.withColumn("broken_rules", F.array_compact(names))


def _marked(df: DataFrame, ids: DataFrame) -> DataFrame:
    """``df`` with ``_known``, true where ``ids`` has the ``movie_id`` and null elsewhere."""
    return df.join(ids.select("movie_id").distinct().withColumn("_known", F.lit(True)), "movie_id", "left").select(*df.columns, "_known")


def check_movie_data(spark: SparkSession, tables_dir: str, offenders_dir: str | None = None) -> DataFrame:
    """How many rows of the movies, ratings and tags break each rule, 0 if none does.

    Movies need a year in brackets at the end of the title and at least one rating or tag.
    Ratings are half steps from 0.5 to 5. Ratings and tags need a known movie and a time, and
    tags a text. Copies of all offending rows, with the rules that each breaks, are written to
    a folder per table under ``offenders_dir``, which must not hold them yet, or else under a
    new folder that the log names. The tables stay as they are.
    """
    titles, ratings, tags = (read_table(spark, tables_dir, name) for name in ("movie_titles", "movie_ratings", "movie_tags"))
    unknown = F.col("_known").isNull()
    in_use = ratings.select("movie_id").union(tags.select("movie_id"))
    has_year = F.coalesce(F.col("title").rlike(r"(?U)\([0-9]{4}\)\s*\z"), F.lit(False))
    on_scale = F.coalesce((F.col("rating").cast("double") * 2).isin(*map(float, range(1, 11))), F.lit(False))
    has_tag = F.coalesce(F.col("tag").rlike(r"(?U)\S"), F.lit(False))
    collections = {
        "movies": (_marked(titles, in_use), {"no_year": ~has_year, "unused": unknown}),
        "ratings": (_marked(ratings, titles), {"off_scale": ~on_scale, "unknown_movie": unknown, "no_time": F.col("rated_at").isNull()}),
        "tags": (_marked(tags, titles), {"no_tag": ~has_tag, "unknown_movie": unknown, "no_time": F.col("tagged_at").isNull()}),
    }
    folder = offenders_dir or run_dir(spark, "movie_data_check")
    report = None
    for name, (rows, rules) in collections.items():
        path = f"{folder}/{name}"
        _with_broken_rules(rows, rules).drop("_known").where(F.size("broken_rules") > 0).write.parquet(path)
        broken = [F.struct(F.lit(r).alias("rule"), F.count_if(F.array_contains("broken_rules", r)).alias("rows")) for r in rules]
        counts = spark.read.parquet(path).agg(F.array(*broken).alias("counts")).select(F.lit(name).alias("collection"), F.inline("counts"))
        report = counts if report is None else report.union(counts)
    log.info("rows that break a rule are in %s", folder)
    return report


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names).

CHECK_MOVIE_DATA_SQL = r"""
WITH known AS (SELECT DISTINCT movie_id FROM movie_titles
), used AS (SELECT movie_id FROM movie_ratings UNION SELECT movie_id FROM movie_tags
), broken AS (
  SELECT 'movies' AS collection, 'no_year' AS rule, NOT coalesce(regexp_matches(title, '\([0-9]{4}\)[\s\pZ]*$'), false) AS b FROM movie_titles
  UNION ALL SELECT 'movies', 'unused', u.movie_id IS NULL FROM movie_titles t LEFT JOIN used u USING (movie_id)
  UNION ALL SELECT 'ratings', 'off_scale', rating IS NULL OR rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) FROM movie_ratings
  UNION ALL SELECT 'ratings', 'unknown_movie', k.movie_id IS NULL FROM movie_ratings r LEFT JOIN known k USING (movie_id)
  UNION ALL SELECT 'ratings', 'no_time', rated_at IS NULL FROM movie_ratings
  UNION ALL SELECT 'tags', 'no_tag', NOT coalesce(regexp_matches(tag, '[^\s\pZ]'), false) FROM movie_tags
  UNION ALL SELECT 'tags', 'unknown_movie', k.movie_id IS NULL FROM movie_tags g LEFT JOIN known k USING (movie_id)
  UNION ALL SELECT 'tags', 'no_time', tagged_at IS NULL FROM movie_tags
)
SELECT collection, rule, count(*) FILTER (WHERE b) AS rows FROM broken GROUP BY 1, 2
"""
