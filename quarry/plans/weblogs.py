"""Web access-log jobs: IPv4 ranges, byte ranges, word tests and saved counts.

``ip`` is of kind "ip": it is ordered as a 32-bit number, and a value that is
not a well-formed dotted IPv4 address never matches. ``tags``, ``machine.os``
and ``agent`` are text, searched by words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.operators import facets, filters
from quarry.sources.tables import read_table


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_logs")


def requests_by_size(spark: SparkSession, tables_dir: str, low: int = 1000, high: int = 10000) -> DataFrame:
    """Requests whose response size lies in the inclusive byte range."""
    df = _logs(spark, tables_dir).select("logged_at", "ip", "request", "bytes")
    return df.where(filters.between("bytes", low, high))


def requests_from_ip_range(
    spark: SparkSession, tables_dir: str, low: str = "192.0.0.0", high: str = "223.255.255.255"
) -> DataFrame:
    """Requests whose client address lies in the inclusive IPv4 range."""
    df = _logs(spark, tables_dir).select("logged_at", "ip")
    return df.where(filters.ip_range("ip", low, high))


def requests_with_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that carry a value in the optional memory field."""
    df = _logs(spark, tables_dir).select("logged_at", "ip", "memory")
    return df.where(filters.exists("memory"))


def requests_with_one_tag_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose tags hold at most one distinct value."""
    df = _logs(spark, tables_dir).select("logged_at", "ip", "tags")
    return df.where(filters.single_valued("tags"))


def windows_tagged(
    spark: SparkSession,
    tables_dir: str,
    tags: tuple[str, ...] = ("login", "success"),
    os_word: str = "win",
) -> DataFrame:
    """One row: requests with a tag word in ``tags`` from an OS with the word ``os_word``."""
    df = _logs(spark, tables_dir).select("ip", "tags", "machine")
    hits = df.where(
        T.has_any_word(T.words_of_array("tags"), list(tags))
        & T.has_word(T.words(F.col("machine.os")), os_word)
    )
    return hits.agg(facets.value_count("ip").alias("request_count"))


def ip_range_and_size(
    spark: SparkSession,
    tables_dir: str,
    low_ip: str = "176.0.0.0",
    high_ip: str = "179.255.255.254",
    low_bytes: int = 1000,
    high_bytes: int = 10000,
) -> DataFrame:
    """One row: requests from the IPv4 range whose size lies in the byte range."""
    df = _logs(spark, tables_dir).select("ip", "bytes")
    hits = df.where(filters.between("bytes", low_bytes, high_bytes) & filters.ip_range("ip", low_ip, high_ip))
    return hits.agg(F.count(F.lit(1)).alias("request_count"))


def firefox_with_memory(spark: SparkSession, tables_dir: str, agent_word: str = "firefox") -> DataFrame:
    """One row: requests whose agent has the word ``agent_word`` and that carry memory."""
    df = _logs(spark, tables_dir).select("ip", "agent", "memory")
    hits = df.where(filters.exists("memory") & T.text_has_any_word("agent", [agent_word]))
    return hits.agg(facets.value_count("ip").alias("request_count"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names) for the
# jobs above with their default parameters; the tests compare the two.

_IPV4 = "^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}$"


def _ip_number_sql(col: str) -> str:
    parts = [f"CAST(split_part({col}, '.', {i}) AS BIGINT)" for i in range(1, 5)]
    number = f"({parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]})"
    return f"(CASE WHEN regexp_full_match({col}, '{_IPV4}') THEN {number} END)"


REQUESTS_BY_SIZE_SQL = "SELECT logged_at, ip, request, bytes FROM access_logs WHERE bytes BETWEEN 1000 AND 10000"

REQUESTS_FROM_IP_RANGE_SQL = f"""
SELECT logged_at, ip FROM access_logs
WHERE {_ip_number_sql('ip')} BETWEEN {filters.ipv4_literal('192.0.0.0')} AND {filters.ipv4_literal('223.255.255.255')}
"""

REQUESTS_WITH_MEMORY_SQL = "SELECT logged_at, ip, memory FROM access_logs WHERE memory IS NOT NULL"

REQUESTS_WITH_ONE_TAG_VALUE_SQL = """
SELECT logged_at, ip, tags FROM access_logs
WHERE len(list_distinct(list_filter(coalesce(tags, []), lambda t: t IS NOT NULL))) <= 1
"""

WINDOWS_TAGGED_SQL = f"""
SELECT count(ip) AS request_count FROM access_logs
WHERE list_has_any(flatten(list_transform(coalesce(tags, []), lambda t: {T.duckdb_words('t')})), ['login', 'success'])
  AND list_contains({T.duckdb_words('machine.os')}, 'win')
"""

IP_RANGE_AND_SIZE_SQL = f"""
SELECT count(*) AS request_count FROM access_logs
WHERE bytes BETWEEN 1000 AND 10000
  AND {_ip_number_sql('ip')} BETWEEN {filters.ipv4_literal('176.0.0.0')} AND {filters.ipv4_literal('179.255.255.254')}
"""

FIREFOX_WITH_MEMORY_SQL = f"""
SELECT count(ip) AS request_count FROM access_logs
WHERE memory IS NOT NULL AND list_contains({T.duckdb_words('agent')}, 'firefox')
"""
