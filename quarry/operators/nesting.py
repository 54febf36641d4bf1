"""Nested documents: fold child rows into arrays of structs on their parent.

``collect_children`` groups child rows by the parent key into one array per
parent. Spark aggregates the lists partially on every partition before the
shuffle, but the final array of a parent is one row: a parent's children must
fit in one row. Jobs that only need counts or filters over children therefore
use the flat child tables (see ``quarry.plans.movies``), which scale with any
skew; folding is for producing the nested collection itself.

Children are aggregated before the join (never joined first), so two child
tables of one parent do not multiply into a cross product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_children(children: DataFrame, key: str, fields: list[Column], name: str) -> DataFrame:
    """One row per ``key`` with its children as an array of structs ``name``.

    Repeated child rows stay repeated; element order is not defined.
    """
    return children.groupBy(key).agg(F.collect_list(F.struct(*fields)).alias(name))


def fill_empty_children(c: str, element_type: str) -> Column:
    """Replace a null child array with a typed empty array."""
    return F.coalesce(F.col(c), F.array().cast(f"array<{element_type}>")).alias(c)


def denormalize(
    parents: DataFrame, key: str, folded: dict[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Left-join each folded child table to the parents on ``key``.

    ``folded`` maps an array column name to (folded DataFrame, element DDL
    type). Parents without children get an empty array; children whose key is
    not a parent are dropped by the left join.
    """
    out = parents
    for name, (df, _) in folded.items():
        out = out.join(df, on=key, how="left")
    cols = [F.col(c) for c in parents.columns]
    cols += [fill_empty_children(name, etype) for name, (_, etype) in folded.items()]
    return out.select(*cols)
