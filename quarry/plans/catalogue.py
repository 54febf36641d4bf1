"""Catalogue search over the show catalogue.

Each job takes the Spark session and the folder holding the tables, reads
``show_catalogue`` and returns a lazy DataFrame. Text fields (title,
description, cast names, categories) are searched by words; ``show_type``,
``country`` and ``content_rating`` are keywords matched whole.

Scans select only the columns a job needs, so Parquet reads those alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.operators import facets, filters, ranking
from quarry.operators.fuzzy import fuzzy_all_words
from quarry.operators.postings import bm25_from_postings, read_term_statistics, term_statistics_tables
from quarry.sources.segments import Segments, table_version
from quarry.sources.tables import read_table, run_dir, work_dir


def _shows(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    df = read_table(spark, tables_dir, "show_catalogue")
    return df.select(*cols) if cols else df


def titles_by_words(spark: SparkSession, tables_dir: str, query: str = "silent harbor", size: int = 10) -> DataFrame:
    """The best shows whose title has any query word, with the match count."""
    df = _shows(spark, tables_dir, "show_id", "title")
    found = ranking.search_any(df, "title", query)
    top = ranking.top_hits(found.hits, size, tie="show_id", total=found.total)
    return top.select("rank", "show_id", "title", "_score", "total")


def titles_by_regexp(spark: SparkSession, tables_dir: str, pattern: str = "s[aeiou]l.*") -> DataFrame:
    """Shows whose title has a word matching ``pattern`` as a whole."""
    df = _shows(spark, tables_dir, "show_id", "title")
    return df.where(T.word_matches_regex(T.words("title"), pattern))


def titles_by_prefix(spark: SparkSession, tables_dir: str, prefix: str = "g?ld") -> DataFrame:
    """Shows whose title has a word matching the wildcard ``prefix*``."""
    df = _shows(spark, tables_dir, "show_id", "title")
    return df.where(T.word_matches_wildcard(T.words("title"), T.prefix_wildcard(prefix)))


def titles_by_country(spark: SparkSession, tables_dir: str, country: str = "France") -> DataFrame:
    """Shows whose whole country value equals the input exactly."""
    df = _shows(spark, tables_dir, "show_id", "title", "country")
    return df.where(filters.term("country", country))


def titles_by_year_range(spark: SparkSession, tables_dir: str, low: int = 2000, high: int = 2005) -> DataFrame:
    """Shows whose release year lies in the inclusive range."""
    df = _shows(spark, tables_dir, "show_id", "title", "release_year")
    return df.where(filters.between("release_year", low, high))


def titles_by_any_field(
    spark: SparkSession,
    tables_dir: str,
    query: str = "red widget",
    fields: tuple[str, ...] = ("title", "description"),
    size: int = 10,
) -> DataFrame:
    """Best shows where a query word occurs in any chosen field, best field scoring."""
    df = _shows(spark, tables_dir, "show_id", *fields)
    found = ranking.search_fields(df, list(fields), query)
    top = ranking.top_hits(found.hits, size, tie="show_id", total=found.total)
    return top.select("rank", "show_id", "_score", "total")


def titles_combined(
    spark: SparkSession,
    tables_dir: str,
    query: str = "silent harbor night river",
    country: str = "United States",
    year: int = 2024,
    size: int = 10,
) -> DataFrame:
    """Title words, exact country and exact year together, clause scores added.

    Score = title BM25 + the country term's idf + 1 for the year term.
    """
    df = _shows(spark, tables_dir, "show_id", "title", "country", "release_year")
    terms = T.query_words(query)
    tokens = T.words("title")
    title_score = ranking.bm25_score(tokens, terms, ranking.field_stats(df, tokens, terms))
    country_score = ranking.keyword_idf(df, F.col("country"), country)
    cond = filters.term("country", country) & filters.term("release_year", year) & T.text_has_any_word("title", terms)
    hits = df.where(cond).withColumn("_score", title_score + country_score + F.lit(1.0))
    top = ranking.top_hits(hits, size, tie="show_id", total=ranking.count_where(df, cond))
    return top.select("rank", "show_id", "title", "_score", "total")


def match_all_shows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every show with the constant score 1.0."""
    return _shows(spark, tables_dir, "show_id").withColumn("_score", F.lit(1.0))


def tokenize_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each show's description as its list of words and their count."""
    df = _shows(spark, tables_dir, "show_id", "description")
    return df.select(
        "show_id",
        T.words("description").alias("words"),
        F.size(T.words("description")).cast("int").alias("word_count"),
    )


def title_token_filter(spark: SparkSession, tables_dir: str, word: str = "harbor") -> DataFrame:
    """Shows whose title has a word equal to ``word``, compared unchanged."""
    df = _shows(spark, tables_dir, "show_id", "title")
    return df.where(T.text_has_any_word("title", [word]))


def description_match_any(spark: SparkSession, tables_dir: str, query: str = "Winter journey") -> DataFrame:
    """Shows whose description has a query word, with their BM25 score."""
    df = _shows(spark, tables_dir, "show_id", "description")
    return ranking.match_any(df, "description", query).select("show_id", "_score")


def description_match_all(spark: SparkSession, tables_dir: str, query: str = "garden houtita") -> DataFrame:
    """Shows whose description holds every query word, with their BM25 score."""
    df = _shows(spark, tables_dir, "show_id", "description")
    return ranking.match_all(df, "description", query).select("show_id", "_score")


def cast_fuzzy_match(spark: SparkSession, tables_dir: str, query: str = "Galowey Ashgrov") -> DataFrame:
    """Shows whose cast names hold every query word within two edits."""
    df = _shows(spark, tables_dir, "show_id", "cast_members")
    matches = fuzzy_all_words(df, "cast_members", query, max_edits=2, limit=50)
    return matches.select("show_id", "cast_members")


def description_regexp(spark: SparkSession, tables_dir: str, pattern: str = "[bcd]ou[a-z]{2,}") -> DataFrame:
    """Shows whose description has a word matching ``pattern`` as a whole."""
    df = _shows(spark, tables_dir, "show_id", "description")
    tokens = T.words("description")
    return df.where(T.word_matches_regex(tokens, pattern)).select(
        "show_id", T.words_matching_regex(tokens, pattern).alias("matched_words")
    )


def cast_wildcard(spark: SparkSession, tables_dir: str, prefix: str = "ro?a") -> DataFrame:
    """Shows whose cast names have a word matching the wildcard ``prefix*``."""
    df = _shows(spark, tables_dir, "show_id", "cast_members")
    return df.where(T.word_matches_wildcard(T.words("cast_members"), T.prefix_wildcard(prefix)))


def multi_field_search(
    spark: SparkSession,
    tables_dir: str,
    query: str = "crime dramas",
    fields: tuple[str, ...] = ("title", "listed_in"),
) -> DataFrame:
    """Shows where a query word occurs in any field, scored by the best field."""
    df = _shows(spark, tables_dir, "show_id", *fields)
    return ranking.multi_field_match(df, list(fields), query).select("show_id", "_score")


def shows_by_word_type_and_years(
    spark: SparkSession,
    tables_dir: str,
    word: str = "storm",
    show_type: str = "TV Show",
    low: int = 2010,
    high: int = 2020,
) -> DataFrame:
    """A description word, a show type and a year range, scores added.

    Score = description BM25 + the show-type term's idf + 1 for the range.
    """
    df = _shows(spark, tables_dir, "show_id", "description", "show_type", "release_year")
    terms = T.query_words(word)
    tokens = T.words("description")
    text_score = ranking.bm25_score(tokens, terms, ranking.field_stats(df, tokens, terms))
    type_score = ranking.keyword_idf(df, F.col("show_type"), show_type)
    return df.where(
        filters.term("show_type", show_type)
        & filters.between("release_year", low, high)
        & T.text_has_all_words("description", terms)
    ).select("show_id", (text_score + type_score + F.lit(1.0)).alias("_score"))


def description_ranked(
    spark: SparkSession, tables_dir: str, query: str = "winter journey home", size: int = 10
) -> DataFrame:
    """The best shows for a free-text description query, with the match count."""
    df = _shows(spark, tables_dir, "show_id", "description")
    found = ranking.search_any(df, "description", query)
    top = ranking.top_hits(found.hits, size, tie="show_id", total=found.total)
    return top.select("rank", "show_id", "_score", "total")


def description_hits_with_facets(
    spark: SparkSession,
    tables_dir: str,
    query: str = "garden",
    size: int = 10,
    facet_size: int = 10,
) -> DataFrame:
    """One search giving its best hits and the content-rating buckets of all matches.

    Both parts come from the same filtered DataFrame; the facet counts see
    every match, not only the hits.
    """
    df = _shows(spark, tables_dir, "show_id", "description", "content_rating")
    found = ranking.search_all(df, "description", query)
    matches, total = found.hits, found.total
    hits = ranking.top_hits(matches, size, tie="show_id").select(
        F.lit("hit").alias("kind"),
        "rank",
        "show_id",
        "_score",
        F.lit(None).cast("string").alias("facet_value"),
        F.lit(None).cast("long").alias("facet_count"),
    )
    buckets = facets.top_terms(matches, "content_rating", facet_size, count="facet_count").select(
        F.lit("facet").alias("kind"),
        "rank",
        F.lit(None).cast("string").alias("show_id"),
        F.lit(None).cast("double").alias("_score"),
        F.col("content_rating").alias("facet_value"),
        "facet_count",
    )
    return hits.unionByName(buckets).withColumn("total", total)


def content_rating_range(spark: SparkSession, tables_dir: str, low: str = "PG", high: str = "TV-14") -> DataFrame:
    """Shows whose content rating lies in the inclusive range in text order."""
    df = _shows(spark, tables_dir, "show_id", "content_rating")
    return df.where(filters.keyword_range("content_rating", low, high))


def countries_per_rating(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """For each content rating, its most common whole country values."""
    df = _shows(spark, tables_dir, "show_id", "content_rating", "country")
    return facets.top_terms_per_group(
        df,
        "content_rating",
        "country",
        n,
        outer_count="rating_shows",
        inner_count="country_shows",
    ).select("content_rating", "rating_shows", "rank", "country", "country_shows")


def description_term_statistics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the term statistics tables of show descriptions and return the postings.

    Postings, document frequencies and corpus totals are written as Parquet
    under ``out_dir`` (by default a new folder in the shared work folder); the
    result is the stored postings with each term's ``df`` and the totals.
    """
    folder = out_dir or run_dir(spark, "term_statistics")
    df = _shows(spark, tables_dir, "show_id", "description")
    term_statistics_tables(df, "show_id", "description").write(folder)
    return read_term_statistics(spark, folder).postings_with_stats()


def description_ranked_from_term_tables(
    spark: SparkSession,
    tables_dir: str,
    query: str = "winter journey home",
    size: int = 10,
    term_dir: str | None = None,
) -> DataFrame:
    """The best shows for a description query, served from stored term tables.

    Ranks from postings of the query words only, without rescanning the text; the
    result equals :func:`description_ranked`. The term tables are those in
    ``term_dir``, or else the ones that an earlier call stored for the same version of
    the show catalogue. Only the first call for a version builds them.
    """
    if term_dir is None:
        version = table_version(spark, tables_dir, "show_catalogue")
        stored = Segments(spark, f"{work_dir(spark)}/quarry/description_terms/{version}", last="totals")
        if not stored.folders():
            shows = _shows(spark, tables_dir, "show_id", "description")
            term_statistics_tables(shows, "show_id", "description").write(stored.new_folder())
        term_dir = stored.folders()[0]
    hits = bm25_from_postings(read_term_statistics(spark, term_dir), "show_id", T.query_words(query))
    total = hits.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    top = ranking.top_hits(hits, size, tie="show_id", total=total)
    return top.select("rank", "show_id", "_score", "total")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names). Each
# constant states what the job of the same name returns with its default
# parameters; the tests compare the two.

_W = T.duckdb_words
_S = T.sql_string


def _ranked_sql(text: str, query: str, cols: str, size: int = 10, match: str = "any") -> str:
    terms = T.query_words(query)
    w = _W(text)
    cond = (
        f"list_has_any(w, [{', '.join(_S(t) for t in terms)}])"
        if match == "any"
        else " AND ".join(f"list_contains(w, {_S(t)})" for t in dict.fromkeys(terms))
    )
    return f"""
WITH docs AS (SELECT *, {w} AS w FROM show_catalogue),
stats AS (SELECT {ranking.bm25_stats_sql('w', terms)} FROM docs),
hits AS (SELECT docs.*, {ranking.bm25_sql('w', terms, 'stats')} AS _score FROM docs, stats WHERE {cond})
SELECT CAST(row_number() OVER (ORDER BY _score DESC, show_id) AS INTEGER) AS rank, {cols}, _score,
       (SELECT count(*) FROM hits) AS total
FROM hits ORDER BY _score DESC, show_id LIMIT {size}
"""


TITLES_BY_WORDS_SQL = _ranked_sql("title", "silent harbor", "show_id, title")

TITLES_BY_REGEXP_SQL = f"""
SELECT show_id, title FROM show_catalogue
WHERE len(list_filter({_W('title')}, lambda x: regexp_full_match(x, 's[aeiou]l.*'))) > 0
"""

TITLES_BY_PREFIX_SQL = f"""
SELECT show_id, title FROM show_catalogue
WHERE len(list_filter({_W('title')}, lambda x: x LIKE 'g_ld%')) > 0
"""

TITLES_BY_COUNTRY_SQL = "SELECT show_id, title, country FROM show_catalogue WHERE country = 'France'"

TITLES_BY_YEAR_RANGE_SQL = (
    "SELECT show_id, title, release_year FROM show_catalogue WHERE release_year BETWEEN 2000 AND 2005"
)


def _best_field_sql(query: str, fields: tuple[str, str], size: int | None) -> str:
    terms = T.query_words(query)
    a, b = fields
    words = ", ".join(_S(t) for t in terms)
    body = f"""
WITH docs AS (SELECT show_id, {_W(a)} AS wa, {_W(b)} AS wb FROM show_catalogue),
sa AS (SELECT {ranking.bm25_stats_sql('wa', terms)} FROM docs),
sb AS (SELECT {ranking.bm25_stats_sql('wb', terms)} FROM docs),
hits AS (
  SELECT show_id, greatest({ranking.bm25_sql('wa', terms, 'sa')}, {ranking.bm25_sql('wb', terms, 'sb')}) AS _score
  FROM docs, sa, sb WHERE list_has_any(wa, [{words}]) OR list_has_any(wb, [{words}])
)"""
    if size is None:
        return body + "\nSELECT show_id, _score FROM hits"
    return body + f"""
SELECT CAST(row_number() OVER (ORDER BY _score DESC, show_id) AS INTEGER) AS rank, show_id, _score,
       (SELECT count(*) FROM hits) AS total
FROM hits ORDER BY _score DESC, show_id LIMIT {size}
"""


TITLES_BY_ANY_FIELD_SQL = _best_field_sql("red widget", ("title", "description"), 10)

MULTI_FIELD_SEARCH_SQL = _best_field_sql("crime dramas", ("title", "listed_in"), None)


def _combined_sql() -> str:
    terms = T.query_words("silent harbor night river")
    words = ", ".join(_S(t) for t in terms)
    return f"""
WITH docs AS (SELECT *, {_W('title')} AS w FROM show_catalogue),
stats AS (SELECT {ranking.bm25_stats_sql('w', terms)} FROM docs),
kw AS (SELECT count(country) AS m, count(*) FILTER (WHERE country = 'United States') AS k FROM show_catalogue),
hits AS (
  SELECT docs.show_id, docs.title,
         {ranking.bm25_sql('w', terms, 'stats')} + ln(1.0 + (kw.m - kw.k + 0.5) / (kw.k + 0.5)) + 1.0 AS _score
  FROM docs, stats, kw
  WHERE country = 'United States' AND release_year = 2024 AND list_has_any(w, [{words}])
)
SELECT CAST(row_number() OVER (ORDER BY _score DESC, show_id) AS INTEGER) AS rank, show_id, title, _score,
       (SELECT count(*) FROM hits) AS total
FROM hits ORDER BY _score DESC, show_id LIMIT 10
"""


TITLES_COMBINED_SQL = _combined_sql()

MATCH_ALL_SHOWS_SQL = "SELECT show_id, 1.0::DOUBLE AS _score FROM show_catalogue"

TOKENIZE_DESCRIPTIONS_SQL = f"""
SELECT show_id, {_W('description')} AS words, CAST(len({_W('description')}) AS INTEGER) AS word_count
FROM show_catalogue
"""

TITLE_TOKEN_FILTER_SQL = f"SELECT show_id, title FROM show_catalogue WHERE list_contains({_W('title')}, 'harbor')"


def _scored_sql(query: str, match: str) -> str:
    terms = T.query_words(query)
    if match == "any":
        cond = f"list_has_any(w, [{', '.join(_S(t) for t in terms)}])"
    else:
        cond = " AND ".join(f"list_contains(w, {_S(t)})" for t in dict.fromkeys(terms))
    return f"""
WITH docs AS (SELECT show_id, {_W('description')} AS w FROM show_catalogue),
stats AS (SELECT {ranking.bm25_stats_sql('w', terms)} FROM docs)
SELECT show_id, {ranking.bm25_sql('w', terms, 'stats')} AS _score FROM docs, stats WHERE {cond}
"""


DESCRIPTION_MATCH_ANY_SQL = _scored_sql("Winter journey", "any")

DESCRIPTION_MATCH_ALL_SQL = _scored_sql("garden houtita", "all")

DESCRIPTION_REGEXP_SQL = f"""
SELECT show_id, list_sort(list_distinct(list_filter(w, lambda x: regexp_full_match(x, '[bcd]ou[a-z]{{2,}}')))) AS matched_words
FROM (SELECT show_id, {_W('description')} AS w FROM show_catalogue)
WHERE len(list_filter(w, lambda x: regexp_full_match(x, '[bcd]ou[a-z]{{2,}}'))) > 0
"""

CAST_WILDCARD_SQL = f"""
SELECT show_id, cast_members FROM show_catalogue
WHERE len(list_filter({_W('cast_members')}, lambda x: x LIKE 'ro_a%')) > 0
"""


def _word_type_and_years_sql() -> str:
    terms = ["storm"]
    return f"""
WITH docs AS (SELECT *, {_W('description')} AS w FROM show_catalogue),
stats AS (SELECT {ranking.bm25_stats_sql('w', terms)} FROM docs),
kw AS (SELECT count(show_type) AS m, count(*) FILTER (WHERE show_type = 'TV Show') AS k FROM show_catalogue)
SELECT show_id, {ranking.bm25_sql('w', terms, 'stats')} + ln(1.0 + (kw.m - kw.k + 0.5) / (kw.k + 0.5)) + 1.0 AS _score
FROM docs, stats, kw
WHERE list_contains(w, 'storm') AND show_type = 'TV Show' AND release_year BETWEEN 2010 AND 2020
"""


SHOWS_BY_WORD_TYPE_AND_YEARS_SQL = _word_type_and_years_sql()

DESCRIPTION_RANKED_SQL = _ranked_sql("description", "winter journey home", "show_id")


def _hits_with_facets_sql() -> str:
    terms = ["garden"]
    return f"""
WITH docs AS (SELECT *, {_W('description')} AS w FROM show_catalogue),
stats AS (SELECT {ranking.bm25_stats_sql('w', terms)} FROM docs),
hits AS (SELECT docs.show_id, docs.content_rating, {ranking.bm25_sql('w', terms, 'stats')} AS _score
         FROM docs, stats WHERE list_contains(w, 'garden')),
total AS (SELECT count(*) AS total FROM hits),
top AS (SELECT 'hit' AS kind, CAST(row_number() OVER (ORDER BY _score DESC, show_id) AS INTEGER) AS rank, show_id, _score,
               NULL::VARCHAR AS facet_value, NULL::BIGINT AS facet_count
        FROM hits ORDER BY _score DESC, show_id LIMIT 10),
buckets AS (SELECT content_rating, count(*) AS c FROM hits WHERE content_rating IS NOT NULL GROUP BY 1),
facets AS (SELECT 'facet' AS kind, CAST(row_number() OVER (ORDER BY c DESC, content_rating) AS INTEGER) AS rank,
                  NULL::VARCHAR AS show_id, NULL::DOUBLE AS _score, content_rating AS facet_value, c AS facet_count
           FROM buckets ORDER BY c DESC, content_rating LIMIT 10)
SELECT u.*, total.total FROM (SELECT * FROM top UNION ALL SELECT * FROM facets) u, total
"""


DESCRIPTION_HITS_WITH_FACETS_SQL = _hits_with_facets_sql()

CONTENT_RATING_RANGE_SQL = (
    "SELECT show_id, content_rating FROM show_catalogue WHERE content_rating BETWEEN 'PG' AND 'TV-14'"
)

COUNTRIES_PER_RATING_SQL = """
WITH outers AS (
  SELECT content_rating, count(*) AS rating_shows FROM show_catalogue WHERE content_rating IS NOT NULL
  GROUP BY 1 ORDER BY rating_shows DESC, content_rating LIMIT 1000
), pairs AS (
  SELECT content_rating, country, count(*) AS country_shows FROM show_catalogue
  WHERE content_rating IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2
), top AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY content_rating ORDER BY country_shows DESC, country) AS INTEGER) AS rank
  FROM pairs QUALIFY rank <= 3
)
SELECT o.content_rating, o.rating_shows, coalesce(t.rank, 1) AS rank, t.country, coalesce(t.country_shows, 0) AS country_shows
FROM outers o LEFT JOIN top t USING (content_rating)
"""

DESCRIPTION_TERM_STATISTICS_SQL = f"""
WITH docs AS (SELECT show_id, {_W('description')} AS w FROM show_catalogue),
occ AS (SELECT show_id, CAST(len(w) AS INTEGER) AS doc_length, unnest(w) AS term FROM docs),
postings AS (SELECT term, show_id, CAST(count(*) AS INTEGER) AS tf, doc_length FROM occ GROUP BY term, show_id, doc_length),
dfs AS (SELECT term, count(*) AS df FROM postings GROUP BY term),
totals AS (SELECT count(*) AS n_docs, avg(len(w)) AS avg_length FROM docs WHERE len(w) > 0)
SELECT p.term, p.show_id, p.tf, p.doc_length, d.df, t.n_docs, t.avg_length
FROM postings p JOIN dfs d USING (term), totals t
"""
