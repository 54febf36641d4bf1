"""Removing long passages that occur more than once, wherever they stand.

A passage is repeated if a string of ``LENGTH`` bytes also starts anywhere else. The search
never holds all suffixes of the corpus in one order:

1. Every window of ``LENGTH`` bytes has an anchor, the part of it with the smallest hash.
   Equal windows have equal anchors. A piece is a run of windows with the same anchor, so
   repeated windows can only lie in pieces with equal anchors.
2. Pieces with the same text are repeated as a whole. Only an anchor with different
   pieces needs a closer look, and each different piece is looked at once.
3. There, the Burrows-Wheeler transform of each piece is merged with the others by refining
   their interleave: following the symbols before each row turns an order by the first n
   symbols into one by more of them. Rows that share their prefix stay in one block,
   and rows alone in their block are dropped. The blocks left after ``LENGTH`` symbols are the
   repeated intervals.

An anchor with very many different pieces, such as the edge of a passage that a third of
all documents quote, would be too much for one merge. Its windows are counted by digest
instead, spread over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.lineage import written
from quarry.llm.words import mix, text_slices
from quarry.sources.tables import read_table

LENGTH = 200
#: Bytes of pieces that are merged together.
MERGED_BYTES = 1 << 16
#: The most different pieces with one anchor that are merged.
MERGED_PIECES = 1000
#: Long texts are cut into pieces this many windows at a time.
STRETCH = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE_BITS = np.uint64(22)


class Sums:
    """Hashes of any stretches of some bytes, from running sums of a polynomial."""

    def __init__(self, data: np.ndarray, base: int = _BASE):
        powers = np.full(len(data) + 1, np.uint64(base))
        inverse = np.full(len(data) + 1, np.uint64(pow(base, -1, 1 << 64)))
        powers[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data] * np.cumprod(powers)[:-1], out=self.sums[1:])

    def between(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - width + size], values[width - size :])


def _stretches(texts: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Texts a bounded number of bytes at a time: first row, first byte in it, the bytes, and the offsets of the rows.

    Parts of one long text overlap so that each window lies in exactly one of them.
    """
    for first, data, rows in text_slices(texts):
        if len(rows) > 2:
            yield first, 0, data, rows
            continue
        for at in range(0, max(len(data) - length + 1, 0), STRETCH):
            part = data[at : at + STRETCH + length - 1]
            yield first, at, part, np.array([0, len(part)])


def pieces(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """All pieces of ``docs`` (``doc_id``, ``digest``, ``text``): where they stand, their anchor and a hash of their text."""
    anchor_bytes = length // 3

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, at, data, rows in _stretches(batch.column("text"), length):
                if len(data) < length:
                    continue
                sums = Sums(data)
                parts = sums.between(slice(None, -anchor_bytes), slice(anchor_bytes, None))
                place = np.arange(len(parts), dtype=np.uint64)
                anchors = _least((parts >> _PLACE_BITS << _PLACE_BITS) | place, length - anchor_bytes + 1)
                anchors = (anchors & np.uint64((1 << 22) - 1)).astype(np.int64)
                # Windows that reach into the next text don't count; nor may a piece.
                inside = np.ones(len(anchors) + 1, dtype=bool)
                for border in rows[1:-1]:
                    inside[max(border - length + 1, 0) : border] = False
                inside[-1] = False
                begins = np.ones(len(anchors), dtype=bool)
                begins[1:] = (anchors[1:] != anchors[:-1]) | ~inside[:-2]
                begins &= inside[:-1]
                starts = np.flatnonzero(begins)
                stops = np.flatnonzero(inside[:-1] & (np.append(begins[1:], True) | ~inside[1:])) + length
                row = np.searchsorted(rows, starts, "right") - 1
                owner = pa.array(row + first)
                columns = [
                    batch.column("doc_id").take(owner),
                    batch.column("digest").take(owner),
                    pa.array(starts - rows[row] + at),
                    pa.array(stops - starts),
                    pa.array(parts[anchors[starts]].view(np.int64)),
                    pa.array(sums.between(starts, stops).view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "start", "size", "anchor", "content"])

    return docs.mapInArrow(cut, "doc_id long, digest long, start long, size long, anchor long, content long")


def transform(piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted rotations of ``piece``, and the rank of the rotation that starts at each byte."""
    around = np.concatenate((piece, piece)) + np.uint8(1)
    rotations = np.lib.stride_tricks.sliding_window_view(around, len(piece))[:-1]
    order = np.argsort(np.ascontiguousarray(rotations).view(f"S{len(piece)}").ravel(), kind="stable")
    rank = np.empty(len(piece), dtype=np.int64)
    rank[order] = np.arange(len(piece))
    return order, rank


def _stable_order(values: np.ndarray) -> np.ndarray:
    """``np.argsort`` of numbers below 2**32 by their lower and then their upper half, which numpy sorts in linear time."""
    order = np.argsort(values.astype(np.uint16), kind="stable")
    if len(values) and values.max() >= 1 << 16:
        order = order[np.argsort((values[order] >> 16).astype(np.uint16), kind="stable")]
    return order


def _refined(rows: np.ndarray, block: np.ndarray, symbol: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The interleave ``rows`` and its blocks with one more symbol before each row taken into account."""
    before = symbol[rows]
    order = _stable_order(before)
    before, block = before[order], block[order]
    new = np.zeros(len(rows), dtype=bool)
    new[1:] = (before[1:] != before[:-1]) | (block[1:] != block[:-1])
    return step[rows[order]], np.cumsum(new, dtype=np.uint32)


def repeated_windows(texts: list[bytes], length: int = LENGTH) -> np.ndarray:
    """Whether each byte of the joined ``texts`` starts a string of ``length`` bytes that also starts elsewhere in them.

    Each text has at least ``length`` bytes.
    """
    stride = math.gcd(length, 8)
    symbols, steps, places, ahead = [], [], [], []
    at = 0
    for text in texts:
        piece = np.frombuffer(text, dtype=np.uint8)
        order, rank = transform(piece)
        # The symbols before each row; following them leads to the row that starts with them.
        symbols.append(np.lib.stride_tricks.sliding_window_view(np.concatenate((piece[-stride:], piece)), stride)[order])
        steps.append(rank[order - stride] + at)
        places.append(order + at)
        ahead.append(len(piece) - order >= length)
        at += len(piece)
    step, place = np.concatenate(steps), np.concatenate(places)
    numbers = np.zeros((at, 8), dtype=np.uint8)
    numbers[:, :stride] = np.concatenate(symbols)
    symbol = np.unique(numbers.view(np.uint64).ravel(), return_inverse=True)[1].astype(np.uint32)
    rows, block = np.arange(at), np.zeros(at, dtype=np.uint32)
    rounds = length // stride
    first = max(n for n in range(1, math.isqrt(rounds) + 1) if rounds % n == 0)
    for _ in range(first):
        rows, block = _refined(rows, block, symbol, step)
    # From here on a block, which stands for all symbols read so far, serves as one symbol.
    name = np.empty(at, dtype=np.uint32)
    name[rows] = block
    leap = np.arange(at)
    for _ in range(first):
        leap = step[leap]
    symbol = name[leap]
    for _ in range(rounds // first - 1):
        new = np.diff(block, prepend=np.uint32(at), append=np.uint32(at)) != 0
        shared = np.flatnonzero(~(new[:-1] & new[1:]))
        rows, block = _refined(rows[shared], block[shared], symbol, leap)
    whole = np.concatenate(ahead)[rows]
    rows, block = rows[whole], block[whole]
    again = np.zeros(at, dtype=bool)
    again[place[rows[np.bincount(block, minlength=1)[block] > 1]]] = True
    return again


def _ranges(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last index of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], marks, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


_PLACE = "doc_id long, digest long, start long, stop long"


def _merged(contested: DataFrame, length: int) -> DataFrame:
    """The repeated stretches of pieces that occur once, found by merging the pieces of each anchor.

    Pieces arrive in order of anchor and content. Anchors are taken together until they
    fill one merge, since pieces of different anchors have no window in common.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(some: list[dict]) -> pa.RecordBatch:
            again = repeated_windows([row["piece"] for row in some], length)
            rows, at = [], 0
            for row in some:
                if row["copies"] == 1:
                    for a, b in zip(*_ranges(again[at : at + len(row["piece"])])):
                        rows.append((row["doc_id"], row["digest"], row["start"] + a, row["start"] + b + length - 1))
                at += len(row["piece"])
            columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "digest", "start", "stop"])

        some, size, last = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if last and (row["anchor"], row["content"]) == (last["anchor"], last["content"]):
                    continue
                if last and row["anchor"] != last["anchor"] and size >= MERGED_BYTES:
                    yield found(some)
                    some, size = [], 0
                some.append(row)
                size += len(row["piece"])
                last = row
        if some:
            yield found(some)

    return contested.repartition("anchor").sortWithinPartitions("anchor", "content").mapInArrow(merge, _PLACE)


def _counted(contested: DataFrame, length: int) -> DataFrame:
    """The same as :func:`_merged` for anchors with very many pieces, by two digests of each window."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "content", "copies", "doc_id", "digest", "w1", "w2", "start"]
        for batch in batches:
            for row in batch.to_pylist():
                data = np.frombuffer(row["piece"], dtype=np.uint8)
                digests = [Sums(data, base).between(slice(None, -length), slice(length, None)) for base in (_BASE, _BASE ^ 0x5555550)]
                starts = row["start"] + np.arange(len(digests[0]))
                same = [pa.array([row[name]] * len(starts), pa.int64()) for name in names[:5]]
                yield pa.RecordBatch.from_arrays([*same, *(pa.array(d.view(np.int64)) for d in digests), pa.array(starts)], names)

    every = contested.mapInArrow(
        windows, "anchor long, content long, copies long, doc_id long, digest long, w1 long, w2 long, start long"
    )
    key = ["anchor", "w1", "w2"]
    shared = every.groupBy(key).agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a <> b").select(key)
    again = every.where("copies = 1").join(shared, key, "left_semi")
    return again.select("doc_id", "digest", "start", (F.col("start") + length).alias("stop"))


def repeated_stretches(docs: DataFrame, length: int = LENGTH, merged_pieces: int = MERGED_PIECES) -> DataFrame:
    """``doc_id``, ``digest``, ``start`` and ``stop`` of stretches of bytes that are repeated; they may overlap.

    ``docs`` has ``doc_id``, ``digest`` (a hash of the text) and ``text``. Together they cover
    every string of ``length`` bytes that also starts anywhere else.
    """
    found = written(pieces(docs, length))
    place = F.struct("doc_id", "digest", "start", "size")
    different = written(found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("one")))
    crowds = different.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    contested = different.join(crowds, "anchor").select("anchor", "content", "copies", "variants", "one.*")
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.digest") == F.col("c.digest"))
    texts = written(
        docs.alias("d")
        .join(contested.alias("c"), same)
        .select("c.*", F.expr("substring(cast(text AS binary), cast(start + 1 AS int), cast(size AS int))").alias("piece"))
    )
    copied = found.join(different.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    return (
        copied.select("doc_id", "digest", "start", (F.col("start") + F.col("size")).alias("stop"))
        .union(_merged(texts.where(F.col("variants") <= merged_pieces), length))
        .union(_counted(texts.where(F.col("variants") > merged_pieces), length))
    )


def without_repeats(docs: DataFrame, length: int = LENGTH, merged_pieces: int = MERGED_PIECES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept`` of each row of ``docs``.

    Every byte in a string of ``length`` bytes that also starts anywhere else is removed,
    in all places, the first included. Texts count as UTF-8; what is kept may begin or end
    within a character. A null text is empty. Repeated rows are repeated text like any
    other. Only ``doc_id`` and ``text`` are read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("digest"), "text")
    stretches = repeated_stretches(texts, length, merged_pieces).groupBy("doc_id", "digest")
    spans = written(stretches.agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    same = F.col("t.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("t.digest") == F.col("s.digest"))
    marked = texts.alias("t").join(spans.alias("s"), same, "left").select("t.doc_id", F.col("text").cast("binary").alias("text"), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for row in batch.slice(at, 256).to_pylist():
                    data = np.frombuffer(row["text"], dtype=np.uint8)
                    change = np.zeros(len(data) + 1, dtype=np.int64)
                    for span in row["spans"] or ():
                        change[span["start"]] += 1
                        change[span["stop"]] -= 1
                    gone = np.cumsum(change)[:-1] > 0
                    rows.append((row["doc_id"], len(data), int(gone.sum()), len(_ranges(gone)[0]), data[~gone].tobytes()))
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return marked.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages of 200 bytes and more leave of every document, as counts and a digest."""
    cut = without_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
