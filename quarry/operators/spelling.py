"""The closest known term for each of many words.

Two words within two edits have a common rest once at most two characters are deleted
from each. That holds for their first ``PREFIX`` characters too, so each word is
looked up under its prefix and what is left of it after one or two deletions: 37 keys
at most, however long the word is. Words and terms that share a key are joined, and
their true distance decides. No word is compared with the whole vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import distance as D

MAX_EDITS = 2
PREFIX = 8


def _one_deleted(text: Column) -> Column:
    """``text`` without its first character, without its second, and so on."""
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(PREFIX))),
    )


def deletion_keys(word: str) -> Column:
    """What is left of the word's prefix after deleting up to two characters."""
    prefix = F.substring(word, 1, PREFIX)
    once = _one_deleted(prefix)
    return F.array_distinct(F.concat(F.array(prefix), once, F.flatten(F.transform(once, _one_deleted))))


def closest_terms(words: DataFrame, terms: DataFrame) -> DataFrame:
    """``word``, ``term``, ``edits`` and ``weight`` of the closest term for each word.

    ``words`` has distinct values of ``word``; ``terms`` has distinct values of ``term`` with a
    ``weight``. At a tie the heavier term wins, then the first in code-point order. Words
    with no term within two edits (as :func:`quarry.functions.distance.osa` counts them)
    have no row.
    """
    keyed = words.select("word", F.explode(deletion_keys("word")).alias("key"))
    pairs = keyed.join(terms.select("term", "weight", F.explode(deletion_keys("term")).alias("key")), "key")
    # A swap of neighbours is one edit here and two in the built-in distance, which is quick.
    near = pairs.where(D.levenshtein_within(F.col("word"), F.col("term"), 2 * MAX_EDITS)).select("word", "term", "weight").distinct()
    scored = near.withColumn("edits", D.osa(F.col("word"), F.col("term")).cast("int")).where(F.col("edits") <= MAX_EDITS)
    best = F.min(F.struct("edits", (-F.col("weight")).alias("minus_weight"), "term")).alias("best")
    return scored.groupBy("word").agg(best).select("word", "best.term", "best.edits", (-F.col("best.minus_weight")).alias("weight"))
