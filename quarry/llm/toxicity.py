"""Toxic passages as maximum-scoring segments of token log-odds.

Labelled documents give every token (a word, or the first letters of a longer
word) its log-odds of occurring in toxic rather than clean text, with a Dirichlet
prior from all labelled text. Tokens that are clearly over-represented in toxic
text score their log-odds; every other word has a small common penalty, so a text
on average scores below zero. One pass over a text then finds all maximal-scoring
segments. By extreme-value theory a clean text of n words has a segment of score s
or more with a rate of K * n * exp(-s); segments that beat this rate add up to the
evidence of a text, which a logistic curve turns into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.labels import held_out
from quarry.llm.words import mix, text_slices, word_hashes, word_spans
from quarry.sources.tables import read_table

THRESHOLD = 0.5
#: The most labelled documents to learn from, which also bounds the tokens that have a score.
LABELLED_ROWS = 50_000
#: Prior count of every token, the further prior weight of all labelled text, and how many standard errors above even odds count.
PRIOR_COUNT, PRIOR_TOKENS, LEAST_Z = 0.5, 1000.0, 3.0
#: The least log-odds of a scored token.
LEAST_SCORE = 1.0
STEM_BYTES = 4
#: Segment score from which clean text's rate is measured.
TAIL_SCORE = 3.0


def text_tokens(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash for each word, one for the stem of each (0 if too short), and each row's first word."""
    words, firsts = word_hashes(data, rows)
    starts, ends, _ = word_spans(data, rows)
    long = ends - starts >= STEM_BYTES + 2
    key = np.zeros(len(starts), dtype=np.uint64)
    for k in range(STEM_BYTES):
        byte = data[np.minimum(starts + k, max(len(data) - 1, 0))] if len(starts) else key
        key = key * np.uint64(256) + byte.astype(np.uint64) + np.uint64(32) * ((byte >= 65) & (byte <= 90))
    return words, np.where(long, mix(key + np.uint64(1)), np.uint64(0)), firsts


def maximal_segments(at: np.ndarray, scores: np.ndarray, penalty: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, last word, score), in linear time.

    ``at`` and ``scores`` give the words with positive scores in order; each word
    in between scores ``-penalty``. No segment can be extended or shortened to
    score more, and segments do not overlap.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in zip(at.tolist(), scores.tolist()):
        before = total - penalty * (place - last - 1)
        start, total, last = place, before + score, place
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                found.append((start, place, before, total, k))
                break
            start, before = found[k][0], found[k][2]
            del found[k:]
    return [(first, end, high - low) for first, end, low, high, _ in found]


@dataclass(frozen=True)
class SegmentModel:
    """Scores of toxic tokens, the penalty of other words, and the calibration."""

    tokens: np.ndarray
    scores: np.ndarray
    penalty: float
    log_rate: float = 0.0
    #: Below zero, so that a text without evidence is not toxic.
    bias: float = -1.0
    slope: float = 1.0

    def word_scores(self, words: np.ndarray, stems: np.ndarray) -> np.ndarray:
        """A word's own score, else that of its stem, else 0."""
        scores = np.zeros(len(words))
        if len(self.tokens):
            for keys in (stems, words):
                place = np.minimum(np.searchsorted(self.tokens, keys), len(self.tokens) - 1)
                scores = np.where(self.tokens[place] == keys, self.scores[place], scores)
        return scores

    def segments(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """The number of words of each text and its maximal segments.

        A word repeated right after itself scores once.
        """
        for _, data, rows in text_slices(texts):
            words, stems, firsts = text_tokens(data, rows)
            scores = self.word_scores(words, stems)
            scores[1:][words[1:] == words[:-1]] = 0
            toxic = np.flatnonzero(scores)
            cuts = np.searchsorted(toxic, firsts)
            for i in range(len(rows) - 1):
                own = toxic[cuts[i] : cuts[i + 1]]
                yield int(firsts[i + 1] - firsts[i]), maximal_segments(own - firsts[i], scores[own], self.penalty)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """For each text, by how much its segments beat what clean text of its length has."""
        return np.array(
            [sum(max(0.0, s - self.log_rate - np.log(n)) for _, _, s in found) for n, found in self.segments(texts)],
            dtype=np.float64,
        )

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.bias + self.slope * evidence, -500, 500)))


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per token, the number of toxic and of clean texts that have it."""
    for batch in batches:
        labels = batch.column(1).to_numpy()
        found = {0: [np.zeros(0, np.uint64)], 1: [np.zeros(0, np.uint64)]}
        for first, data, rows in text_slices(batch.column(0)):
            words, stems, firsts = text_tokens(data, rows)
            for i in range(len(rows) - 1):
                own = slice(firsts[i], firsts[i + 1])
                found[int(labels[first + i])].append(np.unique(np.concatenate([words[own], stems[own][stems[own] > 0]])))
        for label, tokens in found.items():
            token, count = np.unique(np.concatenate(tokens), return_counts=True)
            columns = [pa.array(token.view(np.int64)), pa.array(count * label), pa.array(count * (1 - label))]
            yield pa.RecordBatch.from_arrays(columns, ["token", "toxic", "clean"])


def learn_tokens(labelled: DataFrame) -> SegmentModel:
    """Token scores from rows with ``text`` and ``label`` (1: toxic), not yet calibrated."""
    counts = labelled.select("text", "label").mapInArrow(_token_counts, "token long, toxic long, clean long")
    counts = counts.groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    both = counts.agg(F.sum("toxic").alias("all_toxic"), F.sum("clean").alias("all_clean"))
    prior = PRIOR_COUNT + PRIOR_TOKENS * (F.col("toxic") + F.col("clean")) / (F.col("all_toxic") + F.col("all_clean"))
    toxic, clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(toxic / (F.col("all_toxic") + PRIOR_TOKENS)) - F.log(clean / (F.col("all_clean") + PRIOR_TOKENS))
    scored = counts.join(F.broadcast(both)).select(
        "token",
        odds.alias("score"),
        (odds / F.sqrt(1 / toxic + 1 / clean)).alias("z"),
        (toxic / (F.col("all_toxic") + PRIOR_TOKENS)).alias("in_toxic"),
        (clean / (F.col("all_clean") + PRIOR_TOKENS)).alias("in_clean"),
    )
    kept = scored.where((F.col("z") >= LEAST_Z) & (F.col("score") >= LEAST_SCORE)).select("token", "score", "in_toxic", "in_clean").toPandas()
    tokens = kept["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    share = np.minimum([kept["in_toxic"].sum(), kept["in_clean"].sum()], 0.5)
    penalty = max(float(np.log1p(-share[1]) - np.log1p(-share[0])), 1e-3)
    return SegmentModel(tokens[order], kept["score"].to_numpy(np.float64)[order], penalty)


def _fit_curve(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Bias and slope of a logistic curve, by Newton steps with a weak prior."""
    x = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - 0.01 * weights
        weights = weights + np.clip(np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + 0.01 * np.eye(2), slope), -2, 2)
    return float(weights[0]), max(float(weights[1]), 1e-3)


def learn_toxicity(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> SegmentModel:
    """The model of at most ``labelled_rows`` labelled documents that are not held out.

    They are picked by a hash of their id. Without labelled rows every text has the
    same score, below one half.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(5, 0)).select("doc_id", F.col("toxic").cast("int").alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(labelled_rows)
    labelled = docs.join(F.broadcast(picked), "doc_id").select(F.col("text").cast("string").alias("text"), "label")
    model = learn_tokens(labelled)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(model.segments(batch.column(0)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([n for n, _ in found], pa.int64()), pa.array([[s for *_, s in x] for _, x in found], pa.list_(pa.float64()))],
                ["label", "n", "scores"],
            )

    rows = labelled.mapInArrow(measure, "label int, n long, scores array<double>").toPandas()
    if rows.empty:
        return model
    clean = rows[rows["label"] == 0]
    tail = sum(s >= TAIL_SCORE for scores in clean["scores"] for s in scores)
    log_rate = float(np.log((tail + 1) / (clean["n"].sum() + 1)) + TAIL_SCORE)
    evidence = np.array([sum(max(0.0, s - log_rate - np.log(n)) for s in x) for n, x in zip(rows["n"], rows["scores"])])
    bias, slope = _fit_curve(evidence, rows["label"].to_numpy(np.float64))
    return SegmentModel(model.tokens, model.scores, model.penalty, log_rate, bias, slope)


def toxicity_score(model: SegmentModel, text: Column) -> Column:
    """The probability that a text is toxic; null and empty texts have no evidence."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(model.evidence(texts)))

    return score(text.cast("string"))


def toxic_segments(model: SegmentModel, docs: DataFrame) -> DataFrame:
    """One row per significant segment: ``doc_id``, its first and last word (from 0) and its score."""
    kind = dict(docs.dtypes)["doc_id"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (i, first, last, score)
                for i, (n, segments) in enumerate(model.segments(batch.column(1)))
                for first, last, score in segments
                if score > model.log_rate + np.log(n)
            ]
            rows, first, last, score = zip(*found) if found else ([], [], [], [])
            ids = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(first, pa.int64()), pa.array(last, pa.int64()), pa.array(score, pa.float64())],
                ["doc_id", "first_word", "last_word", "score"],
            )

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        find, f"doc_id {kind}, first_word long, last_word long, score double"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
