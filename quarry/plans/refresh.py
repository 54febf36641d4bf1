"""Keeping the nested movie collection and its search terms up to date from export files.

An export file holds one movie document per line. The same movie may come again in a later file,
which then replaces the older version whole. A refresh reads only files that were not loaded
before and stores what they change as one more segment:

- ``movies``: the new versions;
- ``postings``: the terms of new versions with ``n`` = 1, those of replaced versions with -1;
- ``doc_freq`` and ``totals``: what these rows change in the number of movies per term, and in
  the number of movies and terms per field;
- ``files``: the files loaded.

Adding up all segments gives the current state, so nothing is indexed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.plans.loads import NESTED_MOVIE_KINDS, NESTED_MOVIE_SCHEMA, InvalidJsonLine, json_lines, parse_nested_movies
from quarry.sources.collections import with_kinds
from quarry.sources.segments import Segments
from quarry.sources.tables import read_table, run_dir

VERSION = "version struct<modified_at:timestamp,file_path:string,line_no:int>"
MOVIES = f"{NESTED_MOVIE_SCHEMA}, {VERSION}"
FILES = "file_path string, modified_at timestamp, size_bytes long"
POSTINGS = "field string, term string, movie_id string, tf int, field_length int, n int"
DOC_FREQ = "field string, term string, n long"
TOTALS = "field string, n long, length long"


def _newest(movies: DataFrame) -> DataFrame:
    """The newest version of each movie."""
    rest = [name for name in movies.columns if name not in ("movie_id", "version")]
    best = movies.groupBy("movie_id").agg(F.max_by(F.struct(*rest), "version").alias("doc"), F.max("version").alias("version"))
    return best.select("movie_id", "doc.*", "version")


def exported_movies(files: DataFrame) -> DataFrame:
    """The newest version of each movie in ``files``; fails if any line is not a movie document.

    Later files come after earlier ones (``modified_at``, then path), later lines after earlier
    ones. The error names the first bad file and line.
    """
    # Both fields go through the parser as one, which also is their order.
    named = files.select(F.struct("modified_at", "file_path").alias("file_path"), "content")
    docs = parse_nested_movies(json_lines(named))
    valid = F.col("_valid") & F.col("movie_id").isNotNull()
    bad = docs.where(~valid).agg(F.min(F.struct("file_path.file_path", "line_no")).alias("first"), F.count("*").alias("n")).first()
    if bad.n:
        raise InvalidJsonLine(f"{bad.n} line(s) without a movie document; first at {bad.first.file_path} line {bad.first.line_no}")
    version = F.struct("file_path.modified_at", "file_path.file_path", "line_no").alias("version")
    return _newest(docs.select("movie_id", "title", "genres", "tags", "ratings", version))


def _terms(movies: DataFrame) -> DataFrame:
    """One row per movie and field with its array of ``terms``."""
    tags = F.filter(F.transform("tags", lambda tag: tag["tag"]), lambda tag: tag.isNotNull())
    fields = {"title": T.words("title"), "genres": T.words("genres"), "tag": F.coalesce(tags, F.array().cast("array<string>"))}
    return movies.select("movie_id", F.inline(F.array(*(F.struct(F.lit(f).alias("field"), t.alias("terms")) for f, t in fields.items()))))


def _current_postings(store: Segments) -> DataFrame:
    postings = store.read("postings", POSTINGS)
    if len(store.folders()) < 2:
        return postings.drop("n")
    return postings.groupBy("field", "term", "movie_id", "tf", "field_length").agg(F.sum("n").alias("n")).where("n > 0").drop("n")


def _write_terms(store: Segments, folder: str) -> None:
    """Write what the movies in ``folder`` change in the term tables."""
    spark = store.spark
    movies = spark.read.schema(MOVIES).parquet(f"{folder}/movies")
    own = _terms(movies).withColumn("field_length", F.size("terms"))
    key = ["field", "term", "movie_id", "tf", "field_length"]
    new = own.select("field", F.explode("terms").alias("term"), "movie_id", "field_length")
    new = new.groupBy("field", "term", "movie_id", "field_length").agg(F.count("*").cast("int").alias("tf")).select(*key, F.lit(1).alias("n"))
    old = _current_postings(store).join(movies.select("movie_id"), "movie_id", "left_semi").select(*key, F.lit(-1).alias("n"))
    changed = new.union(old).groupBy(key).agg(F.sum("n").cast("int").alias("n")).where("n <> 0")
    changed.repartitionByRange("field", "term").sortWithinPartitions("field", "term").write.parquet(f"{folder}/postings")
    stored = spark.read.schema(POSTINGS).parquet(f"{folder}/postings")
    stored.groupBy("field", "term").agg(F.sum("n").alias("n")).where("n <> 0").write.parquet(f"{folder}/doc_freq")
    lengths = own.where("field_length > 0").select("field", "field_length", F.lit(1).alias("n"))
    gone = old.select("field", "movie_id", "field_length").distinct().select("field", "field_length", F.lit(-1).alias("n"))
    totals = lengths.union(gone).groupBy("field").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("field_length")).alias("length"))
    totals.write.parquet(f"{folder}/totals")


def refresh(store: Segments, files: DataFrame, *, terms: bool) -> None:
    """Bring ``store`` up to date with ``files``; stores nothing if no file is new or a line is invalid.

    ``terms`` says whether the store also holds term tables; it must not change from one
    refresh to the next.
    """
    new = files.join(store.read("files", FILES), ["file_path", "modified_at", "size_bytes"], "left_anti")
    if new.isEmpty():
        return
    known = store.read("movies", MOVIES).groupBy("movie_id").agg(F.max("version").alias("known"))
    found = exported_movies(new).join(known, "movie_id", "left").where("known is null or version > known").drop("known")
    folder = store.new_folder()
    with_kinds(found, NESTED_MOVIE_KINDS).write.parquet(f"{folder}/movies")
    if terms:
        _write_terms(store, folder)
    new.select("file_path", "modified_at", "size_bytes").write.parquet(f"{folder}/files")


def nested_movies(store: Segments) -> DataFrame:
    """The current version of every movie in ``store``."""
    return _newest(store.read("movies", MOVIES)).drop("version")


def movie_terms(store: Segments) -> DataFrame:
    """Current postings with the number of movies per term and the totals of each field."""
    doc_freq = store.read("doc_freq", DOC_FREQ).groupBy("field", "term").agg(F.sum("n").alias("df"))
    totals = store.read("totals", TOTALS).groupBy("field").agg(F.sum("n").alias("n_docs"), F.sum("length").alias("length"))
    joined = _current_postings(store).join(doc_freq, ["field", "term"]).join(F.broadcast(totals), "field")
    average = (F.col("length") / F.col("n_docs")).alias("avg_length")
    return joined.select("field", "term", "movie_id", "tf", "field_length", "df", "n_docs", average)


def _refreshed(spark: SparkSession, tables_dir: str, folder: str | None, terms: bool) -> Segments:
    store = Segments(spark, folder or run_dir(spark, "nested_movies"), last="files")
    refresh(store, read_table(spark, tables_dir, "movie_exports").select("file_path", "modified_at", "size_bytes", "content"), terms=terms)
    return store


def refresh_nested_movies(spark: SparkSession, tables_dir: str, collection_dir: str | None = None) -> DataFrame:
    """Load new export files into the nested movie collection and return all its movies.

    Give the same ``collection_dir`` to later runs to update that collection; without it, a
    new one is made.
    """
    return nested_movies(_refreshed(spark, tables_dir, collection_dir, terms=False))


def refresh_movie_terms(spark: SparkSession, tables_dir: str, collection_dir: str | None = None) -> DataFrame:
    """Load new export files into the term tables of titles, genres and tags, and return all postings.

    Works on a ``collection_dir`` like :func:`refresh_nested_movies`, but not on the same one.
    """
    return movie_terms(_refreshed(spark, tables_dir, collection_dir, terms=True))
