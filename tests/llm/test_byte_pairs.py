"""Joined encodings equal the encoding of the whole text."""

import hashlib
import os
import random

import numpy as np
import pytest

from quarry.llm import byte_pairs as bp


@pytest.fixture(scope="module")
def codec():
    return bp.encoder(bp.ranks_path())


@pytest.fixture(scope="module")
def library():
    tokenizers = pytest.importorskip("tokenizers")
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


ALPHABETS = ["ab", "abcdefghijklmnopqrstuvwxyz", "a '", "'sretvlmd ", " \n\t ", "é€𝄞x", "0123456789a", "!'s?<|endoftext|>"]


def test_join_equals_whole(codec, library):
    rng = random.Random(5)
    for trial in range(600):
        letters = ALPHABETS[trial % len(ALPHABETS)]
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(2, 400)))
        if trial % 5 == 0:
            text = text[:50] + "<|endoftext|>" + text[50:]
        size = rng.randrange(1, 120)
        parts = [bp.encode_text(codec, text[i : i + size]) for i in range(0, len(text), size)]
        assert bp.join_tree(codec, parts).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_documents(spark, library):
    texts = [None, "", "one", "x" * 1000, "word and word " * 90, " " * 500 + "end", "it's <|endoftext|> 'til", "same", "same"]
    rows = [(i if text != "same" else 7, text, "extra") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = bp.encode_documents(docs, bp.ranks_path(), part_chars=64)
    found = bp.decode_documents(encoded, bp.ranks_path()).collect()
    assert len(found) == len(rows)
    want = sorted((i, text or "", tuple(library.encode(text or "", add_special_tokens=False).ids)) for i, text, _ in rows)
    assert sorted((r.doc_id, r.text, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == want


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bp.encode_documents(docs, bp.ranks_path()).count() == 0


def test_table(spark, data_root, library):
    tables = os.path.join(data_root, "sf0.001")
    found = {r.doc_id: r for r in bp.document_encodings(spark, tables).collect()}
    for row in spark.read.parquet(f"{tables}/documents.parquet").collect():
        ids = np.array(library.encode(row.text or "", add_special_tokens=False).ids, dtype="<u4")
        digest = hashlib.sha256((row.text or "").encode()).hexdigest()
        assert tuple(found[row.doc_id])[1:] == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), digest)
