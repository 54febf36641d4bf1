"""Reading files into DataFrames: headed CSV, JSON lines and whole text files,
and typed loads of such files into collections under declared field kinds.

All readers are Spark's own distributed readers. CSV values are read as text
(no schema inference); typed loads then convert each field by its declared
kind with ``try_cast``, and a non-empty value that does not convert stops the
job with an error naming the field, instead of silently becoming null.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import collections as C

BOM = "﻿"

# Spark type of each scalar field kind.
KIND_TYPES = {
    "text": "string",
    "keyword": "string",
    "short": "smallint",
    "integer": "int",
    "long": "bigint",
    "double": "double",
    "boolean": "boolean",
}


def read_csv_files(spark: SparkSession, path: str, *, multi_line: bool = True) -> DataFrame:
    """Headed CSV files as text columns; empty cells read as ''.

    ``multi_line`` honours quoted line breaks but keeps each file in one
    task; turn it off for very large files without them.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    renamed = df.select(*[F.col(f"`{c}`").alias(c.lstrip(BOM)) for c in df.columns])
    return renamed.fillna("")


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON-lines files under ``schema``; a malformed line fails the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_text_files(spark: SparkSession, path: str, *, keep_trailing_space: bool = False) -> DataFrame:
    """Each file under ``path`` as one row: ``file_path`` and ``content``.

    A leading byte-order mark is removed, and trailing white space unless
    ``keep_trailing_space``.
    """
    df = spark.read.text(path, wholetext=True)
    content = F.regexp_replace("value", "^" + BOM, "")
    if not keep_trailing_space:
        content = F.regexp_replace(content, r"\s+$", "")
    return df.select(F.col("_metadata.file_path").alias("file_path"), content.alias("content"))


@dataclass(frozen=True)
class Source:
    """One collection to load: its name, files, format and declared field kinds.

    ``kinds`` maps a field to a kind from :data:`KIND_TYPES`, or to ``date``
    (epoch seconds), or to a dict of child kinds for a nested field.
    """

    name: str
    path: str
    format: str
    kinds: dict = field(default_factory=dict)


def _convert(col: Column, kind, name: str) -> Column:
    if isinstance(kind, dict):
        return F.transform(
            col,
            lambda x: F.struct(*[_convert(x[k], v, f"{name}.{k}").alias(k) for k, v in kind.items()]),
        )
    target = "timestamp" if kind == "date" else KIND_TYPES[kind]
    if target == "string":
        return col.cast("string")
    converted = C.epoch_seconds_to_timestamp(col) if kind == "date" else col.try_cast(target)
    bad = col.isNotNull() & (F.trim(col.cast("string")) != "") & converted.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"field {name}: not a {kind}: "), col.cast("string")))).otherwise(
        converted
    )


def typed(df: DataFrame, kinds: dict) -> DataFrame:
    """Convert every declared field of ``df`` by its kind; others stay as read."""
    cols = []
    for c in df.columns:
        if c in kinds:
            cols.append(_convert(F.col(f"`{c}`"), kinds[c], c).alias(c))
        else:
            cols.append(F.col(f"`{c}`"))
    return df.select(*cols)


def check_convertible(collections: Iterable[DataFrame]) -> None:
    """Compute every row of ``collections`` and keep nothing.

    A value that does not convert stops the job here, before any earlier copy is
    replaced.
    """
    for docs in collections:
        docs.write.format("noop").mode("overwrite").save()


def _string_schema(kinds: dict) -> str:
    def leaf(k):
        if isinstance(k, dict):
            return "array<struct<" + ",".join(f"{n}:{leaf(v)}" for n, v in k.items()) + ">>"
        return "string"

    return ", ".join(f"`{n}` {leaf(k)}" for n, k in kinds.items())


def load_sources(spark: SparkSession, sources: list[Source], collections_dir: str) -> DataFrame:
    """Replace one collection per source and report rows loaded per collection.

    CSV and JSON lines are supported; any other format raises ``ValueError``
    before anything is written. Every row gets a new id.
    """
    for s in sources:
        if s.format.upper() not in ("CSV", "JSON"):
            raise ValueError(f"unsupported file format {s.format!r} for {s.name}; use CSV or JSON")
    collections = {}
    for s in sources:
        if s.format.upper() == "CSV":
            raw = read_csv_files(spark, s.path)
        else:
            raw = read_json_lines(spark, s.path, _string_schema(s.kinds))
        flat = {k: ("nested" if isinstance(v, dict) else v) for k, v in s.kinds.items()}
        collections[s.name] = C.with_kinds(typed(raw, s.kinds), flat)
    check_convertible(collections.values())
    written, observed = {}, {}
    for s in sources:
        docs = collections[s.name].withColumn("_id", C.new_id())
        path = f"{collections_dir}/{s.name}"
        observed[s.name] = C.write_collection(docs, path, mode="overwrite")
        written[s.name] = (C.read_collection(spark, path), None)
    if all(v is not None for v in observed.values()):
        return C.observed_rows_report(spark, observed)
    return C.loaded_rows_report(written)
