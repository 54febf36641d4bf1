"""Text quality by a regularised quadratic discriminant.

Statistics of a text (its length, letter case, symbols, repetition, line shape)
are transformed to be roughly normal. Each class has its own mean and covariance,
the latter shrunk towards a multiple of the identity so that it can always be
inverted. The score is the probability that follows from the two log densities,
whose Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from quarry.llm.labels import held_out
from quarry.llm.lineage import saved, written
from quarry.llm.named_rows import likely_rows
from quarry.llm.words import text_slices, word_hashes, word_spans
from quarry.sources.tables import read_table

THRESHOLD = 0.7
SHRINKAGE = 0.1

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, [ord(c) for c in ".,;:?"])
_SYMBOL = (_BYTES > 32) & ~_LETTER & ~_DIGIT & ~_STOP


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
    return total[at[1:]] - total[at[:-1]]


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; nulls count as empty."""
    found = [np.zeros((0, 10))]
    for _, data, rows in text_slices(texts):
        starts, ends, firsts = word_spans(data, rows)
        hashes, _ = word_hashes(data, rows)
        lengths = ends - starts
        words = np.diff(firsts)
        n = np.maximum(words, 1)
        chars = np.maximum(np.diff(rows), 1)
        letters = np.maximum(_sums(_LETTER[data], rows), 1)
        again = np.zeros(len(hashes), dtype=bool)
        again[1:] = hashes[1:] == hashes[:-1]
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(firsts[:-1], firsts[1:])])
        mean = _sums(lengths, firsts) / n
        spread = np.maximum(_sums(lengths.astype(np.float64) ** 2, firsts) / n - mean**2, 0)
        found.append(
            np.column_stack(
                [
                    np.log1p(words),
                    np.log1p(mean),
                    np.sqrt(np.sqrt(spread)),
                    np.sqrt(_sums(_UPPER[data], rows) / letters),
                    np.sqrt(_sums(_SYMBOL[data], rows) / chars),
                    np.sqrt(_sums(_DIGIT[data], rows) / chars),
                    np.sqrt(_sums(_STOP[data], rows) / n),
                    np.sqrt(_sums(again, firsts) / n),
                    np.log((distinct + 1) / (words + 1)) / np.log(words + 2),
                    np.sqrt(_sums(data == 10, rows) / n),
                ]
            )
        )
    return np.concatenate(found)


def _rows(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    return _rows(statistics(texts))


@dataclass(frozen=True)
class Discriminant:
    """Two normal densities over the same statistics, and the log of their prior odds."""

    means: np.ndarray
    factors: np.ndarray
    log_odds: float

    def probability(self, values: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``values``."""
        density = []
        for mean, factor in zip(self.means, self.factors):
            away = np.linalg.solve(factor, (values - mean).T)
            density.append(-0.5 * (away**2).sum(axis=0) - np.log(np.diag(factor)).sum())
        return 1.0 / (1.0 + np.exp(-np.clip(density[1] - density[0] + self.log_odds, -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """The discriminant of rows with ``label`` 0 or 1 and an array ``stats``.

    Counts, sums and products are added up by Spark over all rows; only these sums
    reach the driver. None unless both classes have rows.
    """
    products = F.flatten(F.transform("stats", lambda x: F.transform("stats", lambda y: x * y)))
    terms = F.concat(F.array(F.lit(1.0)), F.col("stats"), products)
    sums = labelled.select("label", F.posexplode(terms)).groupBy("label", "pos").agg(F.sum("col").alias("total"))
    rows = sums.where("label in (0, 1)").orderBy("label", "pos").collect()
    totals = [np.array([r.total for r in rows if r.label == label]) for label in (0, 1)]
    if not all(len(t) for t in totals):
        return None
    size = int((np.sqrt(4 * len(totals[0]) - 3) - 1) / 2)
    means = np.array([t[1 : size + 1] / t[0] for t in totals])
    spreads = np.array([t[size + 1 :].reshape(size, size) / t[0] for t in totals]) - means[:, :, None] * means[:, None, :]
    pooled = np.diag(spreads.mean(axis=0)) + 1e-6
    shrunk = [(1 - shrinkage) * s + shrinkage * np.diag(pooled) for s in spreads]
    return Discriminant(means, np.linalg.cholesky(np.array(shrunk)), float(np.log(totals[1][0] / totals[0][0])))


def quality_score(model: Discriminant | None, stats: Column) -> Column:
    """The probability of good quality; 1 for every text if there was nothing to learn from."""
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array(model.probability(values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)))

    return score(stats)


def known_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``label`` of the documents that are not held out."""
    return labels.select("doc_id", F.col("quality").alias("label")).where(~held_out(4, 2))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read_table(spark, tables_dir, "documents")
    stats = saved(docs.select("doc_id", text_statistics(F.col("text").cast("string")).alias("stats")))
    model = fit(stats.join(known_labels(read_table(spark, tables_dir, "labels")), "doc_id"))
    scored = stats.select("doc_id", held_out(4, 2).alias("held_out"), quality_score(model, F.col("stats")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that reach the quality threshold, unchanged.

    Null and empty texts are scored like any other text.
    """
    known = written(known_labels(labels))
    texts = likely_rows(docs.select("doc_id", F.col("text").cast("string").alias("text")), "doc_id", known.select("doc_id"))
    model = fit(texts.select("doc_id", text_statistics("text").alias("stats")).join(known, "doc_id"))
    return docs.where(quality_score(model, text_statistics(F.col("text").cast("string"))) >= THRESHOLD)
