"""Buckets, metrics and top values (terms and metric aggregations).

All aggregations see every matching row, not a first page. They are plain
``groupBy`` aggregations, so Spark aggregates partially on every partition
before the shuffle (map-side combine) and the shuffle carries one row per key
and partition. Top-n cuts use ``orderBy(...).limit(n)`` (a per-partition
top-n then a merge); ranks are numbered on the already-cut rows.

Skew: a hot key (one tag or one movie holding a large share of rows) costs
nothing extra here, because the partial aggregate collapses it to one row per
partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ranked(df: DataFrame, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order``, numbered from 1.

    ``order`` must end in a unique key so the cut is deterministic.
    """
    top = df.orderBy(*order).limit(n)
    # The window only sees the n rows left after the cut.
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_terms(
    df: DataFrame, key: str, n: int, *, count: str = "doc_count", rank: str = "rank"
) -> DataFrame:
    """Most frequent values of ``key``, by row count then value; nulls skipped."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count))
    return ranked(counts, [F.col(count).desc(), F.col(key).asc()], n, rank)


def nested_terms(
    df: DataFrame,
    children: str,
    field: str,
    n: int,
    *,
    parent_key: str,
    count: str = "line_count",
    parents: str = "orders",
    rank: str = "rank",
) -> DataFrame:
    """Top values of a child field, counted over children, not parents.

    Each child adds one; ``parents`` counts parents with at least one such
    child. Children are exploded (a narrow, per-row operation) and then
    aggregated with map-side combine. ``parents`` is exact: it is counted after
    a first aggregation on (value, parent), which the shuffle spreads by both
    keys so one hot value does not land on one task.
    """
    lines = df.select(
        F.col(parent_key).alias("_parent"),
        F.explode(F.coalesce(F.col(children), F.array())).alias("_child"),
    ).select("_parent", F.col("_child").getField(field).alias(field))
    lines = lines.where(F.col(field).isNotNull())
    per_parent = lines.groupBy(field, "_parent").agg(F.count(F.lit(1)).alias("_n"))
    counts = per_parent.groupBy(field).agg(
        F.sum("_n").alias(count), F.count(F.lit(1)).alias(parents)
    )
    return ranked(counts, [F.col(count).desc(), F.col(field).asc()], n, rank)


def bucket_metrics(
    df: DataFrame, key: str, metrics: list[Column], *, candidates: int | None = None
) -> DataFrame:
    """One row per bucket of ``key`` with the given metric columns.

    With ``candidates`` only the buckets with the most rows (ties by key) are
    formed, as a search engine's terms aggregation without a size does; their
    metrics are still exact.
    """
    base = df.where(F.col(key).isNotNull())
    out = base.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), *metrics)
    if candidates is not None:
        out = out.orderBy(F.col("_rows").desc(), F.col(key).asc()).limit(candidates)
    return out.drop("_rows")


def bucket_filter(buckets: DataFrame, metric: str, low, high) -> DataFrame:
    """Keep buckets whose metric lies in the inclusive range (HAVING)."""
    return buckets.where(F.col(metric).between(F.lit(low), F.lit(high)))


def bucket_sort(
    buckets: DataFrame,
    metric: str,
    key: str,
    n: int,
    *,
    descending: bool = True,
    rank: str = "rank",
) -> DataFrame:
    """Order buckets by a metric (ties by key) and keep the first ``n``."""
    m = F.col(metric).desc() if descending else F.col(metric).asc()
    return ranked(buckets, [m, F.col(key).asc()], n, rank)


def top_terms_per_group(
    df: DataFrame,
    outer: str,
    inner: str,
    n_inner: int,
    *,
    n_outer: int = 1000,
    outer_count: str,
    inner_count: str,
    rank: str = "rank",
) -> DataFrame:
    """Top inner values inside each of the top outer buckets.

    Outer buckets are non-null ``outer`` values, at most ``n_outer`` by row
    count then value. Inner values are counted per (outer, inner) with map-side
    combine, and the per-group cut uses ``row_number`` over a window
    partitioned by the outer key, which Spark turns into a group limit before
    the sort. An outer bucket with no inner values keeps one row with rank 1,
    a null inner value and count 0.
    """
    base = df.where(F.col(outer).isNotNull())
    outers = base.groupBy(outer).agg(F.count(F.lit(1)).alias(outer_count))
    outers = outers.orderBy(F.col(outer_count).desc(), F.col(outer).asc()).limit(n_outer)
    pairs = (
        base.where(F.col(inner).isNotNull())
        .groupBy(outer, inner)
        .agg(F.count(F.lit(1)).alias(inner_count))
    )
    w = Window.partitionBy(outer).orderBy(F.col(inner_count).desc(), F.col(inner).asc())
    top = pairs.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= n_inner)
    joined = outers.join(top, on=outer, how="left")
    return joined.select(
        outer,
        outer_count,
        F.coalesce(F.col(rank), F.lit(1)).cast("int").alias(rank),
        F.col(inner),
        F.coalesce(F.col(inner_count), F.lit(0)).cast("long").alias(inner_count),
    )


def value_count(c: Column | str) -> Column:
    """Number of non-null values of a single-valued field (not distinct)."""
    return F.count(_col(c))


def value_count_array(arr: Column | str) -> Column:
    """Number of non-null elements over all rows of a multi-valued field."""
    a = F.coalesce(_col(arr), F.array())
    return F.coalesce(F.sum(F.size(F.array_compact(a))), F.lit(0)).cast("long")
