"""Approximate nearest neighbours by inner product with an inverted multi-index.

Each vector is cut into two halves, and each half is quantised by its own small set
of centroids; a pair of centroids is a cell. A query walks through the cells in order
of summed distance, with a heap, until they hold enough vectors, and all vectors of
these cells are ranked by their exact inner product.

How many vectors are enough is measured on the sample that also gives the centroids:
so many that the wanted share of true neighbours lies in the visited cells. An extra
coordinate that gives all vectors the same length makes the largest inner product the
smallest distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.lineage import saved
from quarry.sources.tables import read_table

NEIGHBOURS = 20
#: Vectors that centroids and the number of candidates are learned from, and test queries among them.
SAMPLE_ROWS, SAMPLE_QUERIES = 20_000, 200
RECALL = 0.97
#: Vectors per cell on average, most centroids per half, and most rows of either side in one group.
CELL_ROWS, MOST_CENTROIDS, BLOCK_ROWS = 2_000, 1_000, 4_096


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(axis=1)[:, None] - 2 * x @ centroids.T + (centroids**2).sum(axis=1), 0)


def _centroids(x: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm from evenly picked distinct rows."""
    distinct = np.unique(x, axis=0)
    centroids = distinct[np.random.default_rng(0).permutation(len(distinct))[:count]]
    for _ in range(rounds):
        own = _distances(x, centroids).argmin(axis=1)
        sizes = np.bincount(own, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, x)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """All pairs of centroids by the sum of their distances, the nearest pair first."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap = [(first[a[0]] + second[b[0]], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves, the common length, and the share of vectors to visit."""

    first: np.ndarray
    second: np.ndarray
    length: float
    share: float = 1.0

    def halves(self, x: np.ndarray, query: bool = False) -> tuple[np.ndarray, np.ndarray]:
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.length**2 - (x**2).sum(axis=1), 0))
        half = x.shape[1] // 2
        return x[:, :half], np.column_stack([x[:, half:], rest])

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        a, b = self.halves(x)
        return _distances(a, self.first).argmin(axis=1) * len(self.second) + _distances(b, self.second).argmin(axis=1)

    def visits(self, x: np.ndarray, sizes: np.ndarray, enough: float) -> Iterator[list[int]]:
        """For each query, the nearest cells that together hold ``enough`` vectors."""
        a, b = self.halves(x, query=True)
        for first, second in zip(_distances(a, self.first), _distances(b, self.second)):
            found, held = [], 0
            for i, j in cells_by_distance(first, second):
                cell = i * len(self.second) + j
                if sizes[cell]:
                    found.append(cell)
                    held += sizes[cell]
                    if held >= enough:
                        break
            yield found


def build_index(sample: np.ndarray, rows: int, length: float, recall: float = RECALL) -> MultiIndex:
    """The index of ``rows`` vectors from a sample of them."""
    count = int(np.clip(np.sqrt(rows / CELL_ROWS), 1, MOST_CENTROIDS))
    whole = MultiIndex(np.zeros((1, 1)), np.zeros((1, 1)), length)
    a, b = whole.halves(sample)
    index = MultiIndex(_centroids(a, count), _centroids(b, count), length)
    own = index.cells(sample)
    sizes = np.bincount(own, minlength=len(index.first) * len(index.second))
    needed = []
    for query, cells in zip(sample[:SAMPLE_QUERIES], index.visits(sample[:SAMPLE_QUERIES], sizes, np.inf)):
        held = np.zeros(len(sizes))
        held[cells] = np.cumsum(sizes[cells])
        best = np.argsort(-(sample @ query))[: NEIGHBOURS + 1]
        needed.append(held[own[best]] / len(sample))
    return MultiIndex(index.first, index.second, length, float(np.quantile(np.concatenate(needed), recall)))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as rows of double precision."""
    chunk = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return chunk.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(chunk), -1)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of the ``k`` best vectors for each query, ties to smaller ids.

    A matrix product finds the vectors near the k-th score; their scores are then
    summed in one fixed order, so equal vectors score exactly the same.
    """
    for at in range(0, len(queries), 256):
        rough = queries[at : at + 256] @ vectors.T
        rough[query_ids[at : at + 256, None] == ids] = -np.inf
        kth = np.partition(rough, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(rough), -np.inf)
        for query, row, least in zip(queries[at : at + 256], rough, kth):
            near = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) & (row > -np.inf)) if np.isfinite(least) else np.flatnonzero(row > -np.inf)
            scores = (vectors[near] * query).sum(axis=1)
            order = np.lexsort((ids[near], -scores))[:k]
            yield ids[near][order], scores[order]


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors of each row that ``is_query`` picks.

    ``vectors`` has ``vec_id`` and ``embedding``. Columns of the result: ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double precision.
    A row is never its own neighbour, and repeated rows count once. Vectors that are null, empty, zero, not finite,
    or of another size than most take no part, nor do rows without an id.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    spark = vectors.sparkSession
    clean = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("x"), is_query.alias("is_query")
    ).where(F.col("vec_id").isNotNull() & usable(F.col("x")))
    clean = saved(clean.groupBy("vec_id", "x").agg(F.max("is_query").alias("is_query")))
    size = clean.agg(F.mode(F.size("x"))).first()[0]
    if size is None:
        return spark.createDataFrame([], schema)
    clean = clean.where(F.size("x") == size)
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v))
    rows, length = clean.agg(F.count("*"), F.max(norm)).first()
    sample = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("x").toPandas()
    index = build_index(np.stack(sample["x"]), rows, length, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(matrix(batch.column("x"))) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], [*batch.schema.names, "cell"])

    placed = saved(clean.mapInArrow(place, "vec_id long, x array<double>, is_query boolean, cell int"))
    sizes = np.zeros(len(index.first) * len(index.second), dtype=np.int64)
    for row in placed.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    enough = max(index.share * rows, 10 * k)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = list(index.visits(matrix(batch.column("x")), sizes, enough))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], ["query_id", "q", "cells"])

    visits = placed.where("is_query").select("vec_id", "x").mapInArrow(visit, "query_id long, q array<double>, cells array<int>")
    visits = saved(visits).select("query_id", "q", F.explode("cells").alias("cell"))
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    query_blocks = visits.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("query_blocks"))
    split = saved(blocks.join(query_blocks, "cell"))

    def spread(side: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Rows of a cell dealt over its own blocks, and repeated for each block of the other side."""
        dealt = side.join(split, "cell").withColumn(f"{own}_no", F.pmod(F.xxhash64(key), F.col(own)).cast("int"))
        return dealt.withColumn(f"{other}_no", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).drop("blocks", "query_blocks")

    keys = ["cell", "blocks_no", "query_blocks_no"]
    left = spread(visits, "query_id", "query_blocks", "blocks").groupBy(*keys)
    right = spread(placed.select("vec_id", "x", "cell"), "vec_id", "blocks", "query_blocks").groupBy(*keys)

    def rank(queries: pa.Table, block: pa.Table) -> pa.Table:
        ids, scores = [], []
        if queries.num_rows and block.num_rows:
            query_ids = queries["query_id"].to_numpy()
            for found, score in best_of_block(matrix(queries["q"]), query_ids, matrix(block["x"]), block["vec_id"].to_numpy(), k):
                ids.append(found)
                scores.append(-score)
        own = queries["query_id"] if ids else pa.array([], pa.int64())
        return pa.table({"query_id": own, "away": pa.array(scores, pa.list_(pa.float64())), "ids": pa.array(ids, pa.list_(pa.int64()))})

    hits = left.cogroup(right).applyInArrow(rank, "query_id long, away array<double>, ids array<long>")
    best = hits.groupBy("query_id").agg(F.flatten(F.collect_list(F.arrays_zip("away", "ids"))).alias("hits"))
    top = best.select("query_id", F.posexplode(F.slice(F.array_sort("hits"), 1, k)))
    return top.select("query_id", (F.col("pos") + 1).alias("rank"), F.col("col.ids").alias("vec_id"), (-F.col("col.away")).alias("score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector id, among all embeddings."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
