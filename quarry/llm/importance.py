"""Drawing the documents that look most like a target text, by importance resampling.

Every run of words falls into one of a fixed number of buckets. How much more often the
target texts use a bucket than the corpus does is its gain, and the gains of a
document's runs add up to its weight. A Gumbel number that depends only on the document
id and a seed is added, so taking the highest scores draws documents at random, without
replacement, in proportion to their weights.

The highest scores get exact ranks by parallel sorting with regular sampling. Every
partition of the scored documents is sorted by itself and gives up rows at regular
distances. These set the borders of segments of similar size, each segment is sorted by
itself, and the counts of the segments before it turn places into ranks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.lineage import saved
from quarry.llm.words import text_slices
from quarry.sources.tables import read_table

BUCKETS = 10_000
RUN_WORDS = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Rows that the sorted partitions give up for each segment, on average.
SAMPLES_PER_SEGMENT = 32

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, (_CRC >> 1) ^ np.uint32(0xEDB88320), _CRC >> 1)
#: Words above this many bytes are summed one by one.
_LONG = 64


def _extended(sums: np.ndarray, letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The crc32 ``sums`` continued over a stretch of ``letters`` each."""
    state = ~sums
    left = np.flatnonzero((sizes > 0) & (sizes <= _LONG))
    for k in range(_LONG):
        if not len(left):
            break
        state[left] = _CRC[(state[left] ^ letters[starts[left] + k]) & 255] ^ (state[left] >> 8)
        left = left[sizes[left] > k + 1]
    result = ~state
    for i in np.flatnonzero(sizes > _LONG):
        result[i] = zlib.crc32(letters[starts[i] : starts[i] + sizes[i]].tobytes(), int(sums[i]))
    return result


def run_buckets(texts: pa.Array, run_words: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of rows: the first row, the bucket of every run, the row of every run, and the words of every row."""
    for first, data, rows in text_slices(texts):
        letters = _LOWER[data]
        inside = _IN_WORD[letters]
        border = np.zeros(len(letters) + 1, dtype=bool)
        border[rows] = True
        starts = np.flatnonzero(inside & (border[:-1] | ~np.concatenate(([False], inside[:-1]))[: len(inside)]))
        ends = np.flatnonzero(inside & (border[1:] | ~np.concatenate((inside[1:], [False]))[: len(inside)])) + 1
        owner = np.searchsorted(rows, starts, "right") - 1
        sums = _extended(np.zeros(len(starts), dtype=np.uint32), letters, starts, ends - starts)
        found, owners = [sums % buckets], [owner]
        for size in range(2, run_words + 1):
            if len(sums) < 2:
                break
            spaced = ~(_CRC[(~sums[:-1] ^ 32) & 255] ^ (~sums[:-1] >> 8))
            sums = _extended(spaced, letters, starts[size - 1 :], (ends - starts)[size - 1 :])
            whole = owner[: len(sums)] == owner[size - 1 :]
            found.append(sums[whole] % buckets)
            owners.append(owner[: len(sums)][whole])
        yield first, np.concatenate(found).astype(np.int64), np.concatenate(owners), np.bincount(owner, minlength=len(rows) - 1)


def bucket_counts(texts: DataFrame, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of up to ``run_words`` words of the column ``text`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, found, _, _ in run_buckets(batch.column(0), run_words, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down."""
    size = len(corpus)
    ratio = ((target + 1.0) * (corpus.sum() + size)) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000.0 * np.log(ratio)).astype(np.int64)


def weighted_documents(docs: DataFrame, gains: np.ndarray, run_words: int = RUN_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of each row of ``docs``."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = (np.zeros(batch.num_rows, dtype=np.int64) for _ in range(3))
            for first, found, owner, own_words in run_buckets(batch.column(1), run_words, len(gains)):
                here = slice(first, first + len(own_words))
                words[here] = own_words
                features[here] = np.bincount(owner, minlength=len(own_words))
                np.add.at(weights[here], owner, gains[found])
            columns = [pc.cast(batch.column(0), pa.int64()), *map(pa.array, (words, features, weights))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def with_scores(weighted: DataFrame, seed: int = SEED) -> DataFrame:
    """``weighted`` with ``score``: the weight plus the document's Gumbel number, in thousandths.

    A missing id counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighted.withColumn("score", F.col("weight") + F.floor(-1000.0 * F.log(-F.log(chance))).cast("long"))


def _sampled(rows: DataFrame, distance: int) -> DataFrame:
    """Every ``distance``-th row of each partition, in order."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            places = np.arange(-seen % distance, batch.num_rows, distance)
            yield batch.take(pa.array(places))
            seen += batch.num_rows

    return rows.mapInArrow(pick, rows.schema)


def _segment(scores: np.ndarray, ids: np.ndarray, borders: list[tuple[int, int]]) -> np.ndarray:
    """How many borders come at or before each row: higher scores first, then smaller ids."""
    low, high = np.zeros(len(scores), dtype=np.int64), np.full(len(scores), len(borders))
    border_scores, border_ids = np.array(borders, dtype=np.int64).reshape(-1, 2).T
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(borders) - 1)
        before = (border_scores[middle] > scores) | ((border_scores[middle] == scores) & (border_ids[middle] <= ids))
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low


def with_ranks(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` with ``rank``, from 1, of the ``percent`` of its rows with the highest scores; null for the rest.

    Ties go to the smaller ``doc_id``, a missing one first. ``scored`` must be stored, so
    that its partitions stay as they are. Only the sampled rows (about 32 for each
    partition) and a count for each segment reach the driver.
    """
    sizes = [row["count"] for row in scored.groupBy(F.spark_partition_id()).count().collect()]
    runs, wanted = max(1, len(sizes)), sum(sizes) * percent // 100
    doc_id = F.coalesce("doc_id", F.lit(-(1 << 63)))
    keys = scored.select("score", doc_id.alias("doc_id")).sortWithinPartitions(F.desc("score"), "doc_id")
    samples = _sampled(keys, max(1, sum(sizes) // (runs * SAMPLES_PER_SEGMENT))).collect()
    samples = sorted((-row.score, row.doc_id) for row in samples)
    step = max(1, len(samples) // runs)
    borders = [(-score, doc_id) for score, doc_id in samples[step::step]]

    @F.arrow_udf("long")
    def segment(scores: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(_segment(scores.to_numpy(zero_copy_only=False), ids.to_numpy(zero_copy_only=False), borders))

    placed = scored.withColumn("segment", segment(F.col("score"), doc_id))
    before, starts = 0, []
    for row in placed.groupBy("segment").count().orderBy("segment").collect():
        if before < wanted:
            starts.append((row.segment, before))
        before += row["count"]
    starts = scored.sparkSession.createDataFrame(starts, "segment long, before long")
    placed = placed.join(F.broadcast(starts), "segment", "left")
    order = Window.partitionBy("segment").orderBy(F.desc("score"), "doc_id", "weight", "n_features")
    rank = F.row_number().over(order) + F.col("before")
    high = placed.where("before is not null").withColumn("rank", rank)
    high = high.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    low = placed.where("before is null").withColumn("rank", F.lit(None).cast("long"))
    return high.union(low).drop("segment", "before")


def resampled_documents(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    run_words: int = RUN_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of each row of ``docs``.

    ``rank`` is null unless the row is drawn. ``percent`` of the documents with at least
    ``least_words`` words are drawn, rounded down. Words are runs of digits, letters a-z
    and characters beyond ASCII, with A-Z lower-cased; the runs of one to ``run_words``
    words count, repeats included. A null text has no words and weight 0. Repeated rows
    take part each by themselves. Only ``doc_id`` and ``text`` are read.
    """
    gains = bucket_gains(bucket_counts(docs, run_words, buckets), bucket_counts(target, run_words, buckets))
    scored = saved(with_scores(weighted_documents(docs, gains, run_words), seed))
    enough = F.col("n_words") >= least_words
    short = scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    ranked = with_ranks(scored.where(enough), percent).union(short)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def document_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the ``documents`` table by its likeness to the ``benchmark`` texts."""
    return resampled_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
