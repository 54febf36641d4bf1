"""Stored tables that grow by whole segments.

A segment is a folder with one or more Parquet tables. It counts from the moment its last table
is complete, so a job that fails half-way leaves the collection as it was, and readers
never see part of an update. Nothing that was stored is ever changed.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import table_path


def _found(spark: SparkSession, pattern: str) -> list:
    """Status of all files that match ``pattern``, from the file system that holds them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return list(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or [])


def table_version(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A short text that changes when the files of a table are replaced or added to."""
    path = table_path(tables_dir, name)
    files = [*_found(spark, path), *_found(spark, f"{path}/*")]
    known = sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in files)
    return hashlib.sha256("\n".join(known).encode()).hexdigest()[:16]


class Segments:
    """The segments in the folder ``path``, each complete once its table ``last`` is written."""

    def __init__(self, spark: SparkSession, path: str, last: str):
        self.spark, self.path, self.last = spark, path, last

    def folders(self) -> list[str]:
        """The complete segments, oldest first."""
        marks = _found(self.spark, f"{self.path}/*/{self.last}/_SUCCESS")
        return sorted(os.path.dirname(os.path.dirname(mark.getPath().toString())) for mark in marks)

    def new_folder(self) -> str:
        """The folder for one more segment; two jobs at the same time get different ones."""
        return f"{self.path}/{len(self.folders()):06d}-{uuid.uuid4().hex[:8]}"

    def read(self, table: str, schema: str) -> DataFrame:
        """The rows of ``table`` in all complete segments."""
        folders = [f"{folder}/{table}" for folder in self.folders()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
