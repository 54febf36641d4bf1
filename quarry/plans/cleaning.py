"""Corpus cleaning: landed HTML files to plain text.

Each file is one row, so the work is a narrow projection of JVM string
functions: it runs where the data lies, with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import html
from quarry.sources.files import read_text_files
from quarry.sources.tables import read_table


def clean_html_column(df: DataFrame, text: str, out: str = "text", mapping: dict[str, str] | None = None) -> DataFrame:
    """Add ``out``: ``text`` with markup removed, entities decoded, substrings mapped, trimmed."""
    return df.withColumn(out, html.clean_text(F.col(text), mapping))


def clean_html_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed ``.html`` file as clean plain text: ``file_path``, ``text``."""
    files = read_table(spark, tables_dir, "landed_files").select("file_path", "file_name", "content")
    files = files.where(F.col("file_name").endswith(".html"))
    return clean_html_column(files, "content").select("file_path", "text")


def clean_html_paths(spark: SparkSession, path: str) -> DataFrame:
    """:func:`clean_html_files` for HTML files on disk (a folder, glob or file)."""
    files = read_text_files(spark, path, keep_trailing_space=True)
    return clean_html_column(files, "content").select("file_path", "text")
