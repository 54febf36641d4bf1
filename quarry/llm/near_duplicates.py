"""Near-duplicate documents through SetSketch registers.

The set of a document is its distinct five-word shingles. Two documents are
linked when their sets have a Jaccard similarity of 0.75 or more, and linked
documents, directly or through others, form one component.

A SetSketch register is the smallest of the exponentially distributed hashes of
a set's elements, rounded to a whole power of a base near 1 and truncated to 16
bits. Registers of two sets agree about as often as their Jaccard similarity,
and the registers of a union are the maxima of both. The search runs in steps:

1. Documents with equal sets fall into one class, whose smallest id stands for it.
2. Bands of four registers put similar classes into common buckets. Each member
   is compared with the pivot of those of its size, not with every other member.
3. Where a bucket's members are still in several components, those outside its
   largest one are compared with the member that was most alike to all it met, as
   the original of a group of edited copies is.
4. Members that are still outside are compared with all others that share one of
   their rarest shingles, so no link within a bucket is lost. Sets without a common
   band are linked only through others; five in a million pairs at a similarity of
   exactly 0.75 have none, and fewer above it.
5. A comparison in steps 2 and 3 first estimates the similarity from all registers by maximum
   likelihood and drops pairs that are clearly too far apart; the rest is decided
   on the full sets of both texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.lineage import saved, written
from quarry.llm.named_rows import named_rows
from quarry.llm.words import mix, shingle_hashes, text_slices, word_hashes
from quarry.sources.tables import read_table, run_dir

BANDS = 32
BAND_REGISTERS = 4
REGISTERS = BANDS * BAND_REGISTERS
#: Register value k stands for minima near RATE * BASE ** -k.
BASE, RATE, TOP = 1.001, 20.0, (1 << 16) - 1
#: A pair is dropped when 0.75 or more is this much less likely (natural log) than the best estimate.
LIKELIHOOD_DROP = 12.0
LEAST_PERCENT = 75
#: The most documents of either side that are compared in one group.
BLOCK_ROWS = 1000
#: Pairs that are compared at a time, which bounds a Python worker's memory.
BATCH_PAIRS = 512

_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_GRID = np.linspace(0.0, 1.0, 101)


def registers(elements: np.ndarray) -> np.ndarray:
    """The SetSketch of a non-empty set of 64-bit hashes."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(elements), 1024):
        least = np.minimum(least, (elements[at : at + 1024, None] * _FACTORS).min(axis=0))
    smallest = -np.log1p(-((least >> np.uint64(11)) + 0.5) / 2.0**53)
    return np.clip(np.floor(1.0 - np.log(smallest / RATE) / np.log(BASE)), 0, TOP).astype(np.uint16)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, xors, sketches, bands = [], [], [], [], []
        for _, data, rows in text_slices(batch.column(1)):
            hashes, at = shingle_hashes(*word_hashes(data, rows))
            for i in range(len(rows) - 1):
                own = np.unique(hashes[at[i] : at[i + 1]])
                sizes.append(len(own))
                sums.append(own.sum(dtype=np.uint64))
                xors.append(np.bitwise_xor.reduce(mix(own), initial=np.uint64(0)))
                if len(own):
                    sketch = registers(own)
                    keys = np.arange(BANDS, dtype=np.uint64)
                    for part in sketch.reshape(BANDS, BAND_REGISTERS).T.astype(np.uint64):
                        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + part)
                    sketches.append(sketch.tobytes())
                    bands.append(keys.view(np.int64))
                else:
                    sketches.append(None)
                    bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(sums, dtype=np.uint64).view(np.int64)),
                pa.array(np.array(xors, dtype=np.uint64).view(np.int64)),
                pa.array(sketches, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "set_sum", "set_xor", "sketch", "bands"],
        )


def sketch_documents(docs: DataFrame) -> DataFrame:
    """One row per document: set size, two set checksums, the sketch and its band keys."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _sketches, "doc_id long, n_shingles long, set_sum long, set_xor long, sketch binary, bands array<long>"
    )


def could_be_similar(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether the likelihood of the registers leaves room for a similarity of 0.75.

    ``a`` and ``b`` hold a sketch in each row. The chance that a register of one
    set exceeds that of the other follows from both sizes and the similarity.
    """
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - above - below
    u = (size_a / (size_a + size_b))[:, None]
    v = 1.0 - u
    most = np.minimum(u / v, v / u)
    j = _GRID[None, :] * most

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.maximum(x, 0.0) * (BASE - 1.0) / BASE) / np.log(BASE)

    more, fewer = chance(u - v * j), chance(v - u * j)
    tiny = 1e-12
    fit = above * np.log(more + tiny) + below * np.log(fewer + tiny) + equal * np.log(np.maximum(1.0 - more - fewer, tiny))
    near = np.where(j >= LEAST_PERCENT / 100 - 0.01, fit, -np.inf).max(axis=1)
    return near >= fit.max(axis=1) - LIKELIHOOD_DROP


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS) for k in (4, 5))
        size_a, size_b = (batch.column(k).to_numpy().astype(np.float64) for k in (2, 3))
        keep = np.concatenate(
            [could_be_similar(*(x[at : at + BATCH_PAIRS] for x in (a, b, size_a, size_b))) for at in range(0, len(a), BATCH_PAIRS)]
        )
        agree = (a == b).sum(axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(agree, pa.int32())], ["a", "b", "agree"]
        ).filter(pa.array(keep))


def _similar_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(at, BATCH_PAIRS) for whole in batches for at in range(0, whole.num_rows, BATCH_PAIRS)):
        sets = []
        for k in (2, 3):
            own = []
            for _, data, rows in text_slices(batch.column(k)):
                hashes, at = shingle_hashes(*word_hashes(data, rows))
                own += [np.unique(hashes[at[i] : at[i + 1]]) for i in range(len(rows) - 1)]
            sets.append(own)
        keep = []
        for x, y in zip(*sets):
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(both > 0 and 100 * both >= LEAST_PERCENT * (len(x) + len(y) - both))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _likely_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs that their sketches do not rule out, with the number of equal registers."""
    side = classes.select("id", "n_shingles", "sketch")
    full = pairs.join(side.toDF("a", "size_a", "sketch_a"), "a").join(side.toDF("b", "size_b", "sketch_b"), "b")
    return full.select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b").mapInArrow(
        _likely, "a long, b long, agree int"
    )


def _texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``id`` and ``text`` of the documents that ``ids`` names."""
    return named_rows(docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")), "id", ids)


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    pairs = saved(pairs)
    texts = _texts_of(pairs.select(F.col("a").alias("id")).union(pairs.select("b")), docs)
    full = pairs.select("a", "b").join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return full.select("a", "b", "text_a", "text_b").mapInArrow(_similar_texts, "a long, b long")


def _best_partner(likely: DataFrame) -> DataFrame:
    """For each ``a``, the ``b`` with the most equal registers."""
    return likely.groupBy("a").agg(F.max(F.struct("agree", "b")).alias("m")).select("a", "m.b")


def _parted_members(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of the buckets that still hold several components, with the largest as ``main``.

    Sets whose sizes allow the similarity are in the same or in neighbouring size
    classes, so each member is in the buckets of two.
    """
    placed = members.join(found, "id", "left").select(
        "band", F.explode(F.array(F.col("size"), F.col("size") + 1)).alias("size"), "id", F.coalesce("component", "id").alias("component")
    )
    sizes = placed.groupBy("band", "size", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("band", "size").agg(F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("m"))
    return saved(placed.join(main.where("parts > 1").select("band", "size", F.col("m.component").alias("main")), ["band", "size"]))


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and distinct shingle, with the size of the set."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first, data, rows in text_slices(batch.column(1)):
            hashes, at = shingle_hashes(*word_hashes(data, rows))
            sets = [np.unique(hashes[at[i] : at[i + 1]]) for i in range(len(rows) - 1)]
            sizes = np.array([len(own) for own in sets])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(ids[first : first + len(sets)], sizes)),
                    pa.array(np.concatenate(sets).view(np.int64)),
                    pa.array(np.repeat(sizes, sizes)),
                ],
                ["id", "shingle", "n"],
            )


def _text_sets(texts: pa.ChunkedArray) -> list[np.ndarray]:
    sets = []
    for chunk in texts.chunks:
        for _, data, rows in text_slices(chunk):
            hashes, at = shingle_hashes(*word_hashes(data, rows))
            sets += [np.unique(hashes[at[i] : at[i + 1]]) for i in range(len(rows) - 1)]
    return sets


def _links_of_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
    """For each document on the left, its closest link into every other component on the right."""
    found = []
    if left.num_rows and right.num_rows:
        sets = _text_sets(right["text"])
        sizes = np.array([len(own) for own in sets])
        shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        ids, components = right["id"].to_numpy(), right["component"].to_numpy()
        for a, component, own in zip(left["id"].to_pylist(), left["component"].to_pylist(), _text_sets(left["text"])):
            first, last = np.searchsorted(shingles, own, "left"), np.searchsorted(shingles, own, "right")
            runs = last - first
            at = np.repeat(first - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
            both = np.bincount(owner[at], minlength=len(sets))
            near = np.flatnonzero((100 * both >= LEAST_PERCENT * (len(own) + sizes - both)) & (components != component))
            found += [(a, int(ids[near[k]])) for k in np.unique(components[near], return_index=True)[1]]
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})


def _remaining_links(parted: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between different components of ``parted``, enough to join all that belong together.

    Two sets that are similar enough share one of their rarest shingles: with three
    quarters in common, the rarest quarter and one more cannot all differ. Text that
    shares none of these with another component is not compared further.
    """
    who = parted.groupBy("id", "component").agg(F.max(F.col("component") != F.col("main")).alias("outside"))
    who = saved(who)
    rows = _texts_of(who.select("id"), docs).mapInArrow(_shingle_rows, "id long, shingle long, n long")
    rows = written(rows)
    often = rows.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1")
    order = Window.partitionBy("id").orderBy(F.coalesce("often", F.lit(1)), "shingle")
    ranked = rows.join(often, "shingle", "left").withColumn("place", F.row_number().over(order))
    rarest = ranked.where((F.col("place") <= F.col("n") - F.ceil(F.col("n") * LEAST_PERCENT / 100) + 1) & F.col("often").isNotNull())
    rarest = written(rarest.select("id", "shingle", "n").join(who, "id"))
    open_shingles = rarest.groupBy("shingle").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d")
    active = saved(rarest.join(open_shingles.select("shingle"), "shingle", "left_semi").select("id").distinct())

    family = saved(parted.select("main", "id", "component").distinct().join(active, "id", "left_semi"))
    outside = F.col("component") != F.col("main")
    sizes = family.groupBy("main").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"), F.ceil(F.count_if(outside) / BLOCK_ROWS).cast("int").alias("outer")
    )
    members = family.join(sizes.where("outer > 0"), "main").join(_texts_of(active, docs), "id")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Rows of a family dealt over its own blocks, and repeated for each block of the other side."""
        side = side.withColumn(f"{own}_no", F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
        side = side.withColumn(f"{other}_no", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        names = ["main", "outer_no", "blocks_no", "id", "component", "text"]
        return side.select(*(F.col(name).alias(name) for name in names))

    keys = ["main", "outer_no", "blocks_no"]
    outer = dealt(members.where(outside), "outer", "blocks").groupBy(*keys)
    return outer.cogroup(dealt(members, "blocks", "outer").groupBy(*keys)).applyInArrow(_links_of_blocks, "a long, b long")


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``docs`` needs a unique ``doc_id`` and ``text``; further columns are ignored.
    A null or blank text has an empty set, links with nothing and is kept. A text
    of fewer than five words has one shingle, all its words. Rows with a null
    ``doc_id`` are returned as they are, in no component, and kept.
    """
    sketched = saved(sketch_documents(docs))
    same_set = ["n_shingles", "set_sum", "set_xor"]
    full = sketched.where("n_shingles > 0 and doc_id is not null")
    leaders = full.groupBy(same_set).agg(F.min("doc_id").alias("id"))
    classes = saved(full.join(leaders.select("id"), F.col("doc_id") == F.col("id"), "left_semi").withColumnRenamed("doc_id", "id"))

    buckets = classes.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    size_class = F.floor(F.log("n_shingles") / F.log(F.lit(100 / LEAST_PERCENT)) + 1e-9).cast("int")
    members = saved(buckets.join(shared, "band").select("band", "id", size_class.alias("size")))

    rank = F.struct(F.xxhash64("id").alias("rank"), F.col("id").alias("pivot"))
    pivots = members.groupBy("band", "size").agg(F.min(rank).alias("p")).select("band", "size", "p.pivot")
    starred = members.join(pivots, ["band", "size"]).where("id <> pivot")
    starred = starred.select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    likely = saved(_likely_pairs(starred, classes))
    links = saved(_confirmed(_best_partner(likely), docs))

    ends = likely.select("a", "agree").union(likely.select("b", "agree"))
    central = ends.groupBy(F.col("a").alias("id")).agg(F.avg("agree").alias("score"))
    hubs = members.join(central, "id").groupBy("band", "size").agg(F.max(F.struct("score", F.col("id").alias("hub"))).alias("m"))
    parted = _parted_members(members, connected_components(links))
    toward = parted.where("component <> main").join(hubs.select("band", F.col("size").alias("hub_size"), "m.hub"), "band")
    toward = toward.where("id <> hub and hub_size between size - 1 and size").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    links = saved(links.union(_confirmed(_best_partner(_likely_pairs(toward, classes)), docs)))

    parted = _parted_members(members, connected_components(links))
    found = connected_components(links.union(saved(_remaining_links(parted, docs))))

    component = leaders.join(found, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component_id"))
    joined = sketched.select("doc_id", *same_set).join(component, same_set, "left")
    lone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    own = F.when(lone, F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select("doc_id", "n_shingles", own.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each component, its columns unchanged.

    The smallest ``doc_id`` stays. Rows are stored with a number each and compared by
    it, so those without a ``doc_id`` or with a repeated one are like any other.
    """
    path = run_dir(docs.sparkSession, "near_duplicates")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    found = near_duplicate_components(rows.select(F.col("_row").alias("doc_id"), "text"))
    found = saved(found.select(F.col("doc_id").alias("_row"), "component_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    stay = found.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first).select("first._row")
    dropped = found.select("_row").join(stay, "_row", "left_anti")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)
