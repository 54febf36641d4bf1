"""Resolve one entity by title words, then use it to filter another table.

The lookup stays inside one Spark plan: candidates are counted by a global
aggregate that also gives the id of a single match, and that id filters the fact
scan as a scalar subquery. Nothing is joined or passes through the driver
program, and without exactly one candidate the id is null, so no fact row
survives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import text as T


@dataclass(frozen=True)
class Resolution:
    """Outcome of a title lookup."""

    candidates: DataFrame  # the matching entities
    n_candidates: Column  # scalar subquery: how many matched

    @property
    def status(self) -> Column:
        """``found`` for exactly one candidate, else ``not_found`` or ``ambiguous``."""
        n = self.n_candidates
        return (
            F.when(n == 1, F.lit("found"))
            .when(n == 0, F.lit("not_found"))
            .otherwise(F.lit("ambiguous"))
        )

    def summary(self) -> DataFrame:
        """One row: the lookup ``status`` and the number of ``candidates``."""
        return self.candidates.agg(F.count(F.lit(1)).alias("candidates")).select(
            self.status.alias("status"), "candidates"
        )

    def candidate_rows(self, *cols: str) -> DataFrame:
        """The candidates themselves (for example their titles), with the status."""
        return self.candidates.select(self.status.alias("status"), *cols)


def resolve_by_words(entities: DataFrame, title: str, query: str) -> Resolution:
    """Entities whose ``title`` holds every word of ``query``, in any order."""
    terms = T.query_words(query)
    cands = entities.where(T.text_has_all_words(title, terms))
    n = cands.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    return Resolution(candidates=cands, n_candidates=n)


def facts_of_unique(resolution: Resolution, facts: DataFrame, key: str) -> DataFrame:
    """Facts of the one resolved entity; none when zero or several matched.

    The entity's key reaches the facts as a single value, so the facts are
    filtered where they are read and never joined.
    """
    only = F.when(F.count(F.lit(1)) == 1, F.max(key)).alias(key)
    return facts.where(F.col(key) == resolution.candidates.agg(only).scalar())
