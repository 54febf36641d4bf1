"""Storing a step and removing what it was computed from."""

from pyspark.sql import functions as F

from quarry.llm import lineage


def test_saved_rows_outlive_their_shuffle_files(spark):
    before = spark.conf.get(lineage._CLEANUP, None)
    counts = lineage.saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    again = lineage.saved(counts.join(counts.withColumnRenamed("count", "n"), "k").groupBy("k").agg(F.sum("n").alias("n")))
    assert sum(row["count"] for row in counts.collect()) == 1000
    assert sum(row["n"] for row in again.collect()) == 1000
    assert spark.conf.get(lineage._CLEANUP, None) == before
