"""From raw documents to token ids: the stages of corpus preparation, in order.

Each stage takes the documents that the one before it kept. All but the last return
the same columns as they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.byte_pairs import decode_documents, encode_documents, ranks_path
from quarry.llm.decontamination import without_benchmark
from quarry.llm.near_duplicates import without_near_duplicates
from quarry.llm.quality import good_documents
from quarry.llm.secrets import without_secrets
from quarry.sources.tables import read_table, run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return without_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document and the text that they decode to."""
    return decode_documents(encode_documents(docs, ranks_path()), ranks_path())


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing the result of each as Parquet."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
