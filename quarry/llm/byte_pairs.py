"""Byte-pair encoding and decoding of whole texts, also very long ones.

A long text is cut into parts that are encoded in parallel as rows of their own.
Neighbouring results are then joined pair by pair, as in a tree. Encoding on
either side of a cut can differ from that of the whole text only near the cut, so
a window of tokens around it is encoded again, and doubled until its first and
last token are those that the two sides already had. All neighbouring tokens are
then valid neighbours, which holds for exactly one encoding of a text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Texts above this many characters are encoded in parts of this size.
PART_CHARS = 1 << 16
WINDOW = 16
#: Rows whose results a worker holds at a time.
ROWS = 256
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How texts are split into pieces before merging, and the one special token of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS``."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


@lru_cache(maxsize=4)
def encoder(ranks_path: str) -> tiktoken.Encoding:
    """The encoder of a file of base64 tokens and their ranks."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-pairs", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def encode_text(codec: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of ``text``; the string of a special token gives that token."""
    return codec.encode_to_numpy(text, allowed_special="all").astype("<u4")


def _window_edge(codec: tiktoken.Encoding, ids: np.ndarray, at: int, step: int) -> int:
    """``at`` moved by ``step`` to a token that starts a character and has no apostrophe at its edge.

    The split pattern takes an apostrophe and the letters after it as one piece,
    so whether they belong together cannot be told from there.
    """
    while 0 < at < len(ids):
        before, after = codec.decode_single_token_bytes(int(ids[at - 1])), codec.decode_single_token_bytes(int(ids[at]))
        if after[0] & 0xC0 != 0x80 and after[:1] != b"'" and before[-1:] != b"'":
            break
        at += step
    return min(max(at, 0), len(ids))


def join_encodings(codec: tiktoken.Encoding, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The encoding of two neighbouring texts together, from the encodings of each."""
    size = WINDOW
    while len(left) and len(right):
        start = _window_edge(codec, left, len(left) - size, -1)
        stop = _window_edge(codec, right, size, 1)
        text = codec.decode_bytes([*left[start:].tolist(), *right[:stop].tolist()]).decode()
        window = encode_text(codec, text)
        if (start == 0 or window[0] == left[start]) and (stop == len(right) or window[-1] == right[stop - 1]):
            return np.concatenate([left[:start], window, right[stop:]])
        size *= 2
    return np.concatenate([left, right])


def join_tree(codec: tiktoken.Encoding, parts: list[np.ndarray]) -> np.ndarray:
    """The encoding of all parts together, joining neighbours level by level."""
    while len(parts) > 1:
        pairs = [join_encodings(codec, *parts[i : i + 2]) for i in range(0, len(parts) - 1, 2)]
        parts = pairs + parts[len(parts) - len(parts) % 2 :]
    return parts[0]


def encode_documents(docs: DataFrame, ranks_path: str, part_chars: int = PART_CHARS) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) for each row of ``docs``.

    A null text counts as empty and has no ids. Repeated rows are encoded each;
    columns other than ``doc_id`` and ``text`` are ignored. ``ranks_path`` is read
    on the executors.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(ranks_path)
        for batch in _few(batches):
            ids = [encode_text(codec, text.as_py()).tobytes() for text in batch.column("text")]
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), pa.array(ids, pa.binary())], [*kept, "ids"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(ranks_path)
        for batch in _few(batches):
            ids = [join_tree(codec, [np.frombuffer(p["ids"], "<u4") for p in row]).tobytes() for row in batch.column("parts").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    kind = dict(texts.dtypes)["doc_id"]
    short = texts.where(F.length("text") <= part_chars).mapInArrow(encode, f"doc_id {kind}, ids binary")
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(part_chars))
    parts = (
        texts.where(F.length("text") > part_chars)
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", "doc_id", "text", F.explode(starts).alias("start"))
        .select("row", "doc_id", "start", F.col("text").substr(F.col("start") + 1, F.lit(part_chars)).alias("text"))
        .repartition("row", "start")
        .mapInArrow(encode, f"row long, doc_id {kind}, start int, ids binary")
    )
    together = parts.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("start", "ids"))).alias("parts")
    )
    return short.union(together.select("doc_id", "parts").mapInArrow(join, f"doc_id {kind}, ids binary"))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with a column ``text``, decoded from ``ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(ranks_path)
        for batch in _few(batches):
            texts = [codec.decode(np.frombuffer(ids.as_py(), "<u4").tolist()) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(decode, f"{schema}, text string")


def ranks_path() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, id digest and digest of the decoded text of every document."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), ranks_path())
    return decode_documents(encoded, ranks_path()).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
