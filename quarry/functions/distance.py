"""Edit distance for fuzzy matching, as a column expression.

The distance is optimal string alignment (restricted Damerau-Levenshtein) over
Unicode code points: inserting, deleting or substituting one character, or
swapping two neighbours, costs one edit, and no stretch is edited twice. So
``ab``/``ba`` is 1, ``ca``/``abc`` is 3 and ``é``/``e`` is 1.

Spark has Levenshtein built in but not this distance, so it is written with
Spark's higher-order array functions: the dynamic-programming table is filled
row by row with ``aggregate``, each row cell by cell, keeping the previous two
rows. It runs in the JVM; it is meant for short words (its cost grows with the
product of the two lengths), and callers pre-filter pairs with the built-in
Levenshtein first (OSA <= k implies Levenshtein <= 2k).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _code_points(s: Column) -> Column:
    # Java's "." matches one code point, so astral characters stay whole.
    return F.regexp_extract_all(s, F.lit("(?s)."), 0)


def osa(a: Column, b: Column) -> Column:
    """Optimal string alignment distance between two string columns."""
    ca, cb = _code_points(a), _code_points(b)
    la, lb = F.size(ca), F.size(cb)
    first_row = F.sequence(F.lit(0), lb)

    def next_row(acc, i):
        prev, prev2 = acc["prev"], acc["prev2"]
        ai = F.element_at(ca, i)

        def next_cell(row, j):
            bj = F.element_at(cb, j)
            cost = F.when(ai == bj, F.lit(0)).otherwise(F.lit(1))
            best = F.least(
                F.element_at(prev, j + 1) + 1,  # deletion
                F.element_at(row, j) + 1,  # insertion
                F.element_at(prev, j) + cost,  # substitution or match
            )
            swap = F.when(
                (i > 1) & (j > 1) & (ai == F.element_at(cb, j - 1)) & (F.element_at(ca, i - 1) == bj),
                F.element_at(prev2, j - 1) + 1,
            )
            return F.concat(row, F.array(F.least(best, swap)))

        row = F.aggregate(F.sequence(F.lit(1), lb), F.array(i), next_cell)
        return F.struct(prev.alias("prev2"), row.alias("prev"))

    table = F.aggregate(
        F.sequence(F.lit(1), la), F.struct(first_row.alias("prev2"), first_row.alias("prev")), next_row
    )
    return F.when(la == 0, lb).when(lb == 0, la).otherwise(F.element_at(table["prev"], lb + 1))


def levenshtein_within(a: Column, b: Column, limit: int) -> Column:
    """True when the Levenshtein distance is at most ``limit`` (JVM built-in)."""
    return F.levenshtein(a, b, limit) >= 0
