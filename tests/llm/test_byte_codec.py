"""Byte-level tokens against the tiktoken library, whole and in chunks."""

import os
import random

import numpy as np
import pytest

from txnspark.llm import byte_codec

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def codec():
    return byte_codec.ByteCodec.load(os.path.join(os.environ["TOKENIZER_DIR"], byte_codec.RANKS))


@pytest.fixture(scope="module")
def library(codec):
    from tiktoken import Encoding

    return Encoding("library", pat_str=SPLIT, mergeable_ranks=codec.ranks, special_tokens={})


def made_up(rng: random.Random, size: int) -> str:
    parts = [*"abe'sdt  \n\t\x1c 　é漢字😀ß12٣,.!", "'re", "'ll", "the ", "ing", "   ", "\r\n", "՘", "word "]
    return "".join(rng.choices(parts, k=size))


def test_tokens_equal_the_library(codec, library):
    rng = random.Random(1)
    texts = [made_up(rng, rng.randrange(60)) for _ in range(3000)] + ["", " " * 3000, "a" * 5000, "x'", "'"]
    texts += ["".join(map(chr, range(at, at + 500))) for at in (*range(0, 0xD000, 500), *range(0xE000, 0x32000, 500))]
    for text in texts:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text
        assert codec.decode(ids) == text.encode()


def test_chunks_change_nothing(spark, codec, library):
    """Chunks of 64 characters with an overlap of 24: some words fill the overlap, some texts repeat."""
    rng = random.Random(2)
    texts = [made_up(rng, rng.randrange(400)) for _ in range(150)]
    texts += ["b" * 300, " " * 500 + "x", "word " * 60, "a" * 64, "a" * 65, "it's " * 40 + "'" * 90 + "re", "", None]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(0, texts[0], None, None), (None, texts[1], "y", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, part int").repartition(3)
    got = byte_codec.decode_ids(byte_codec.encode_texts(docs, codec, chunk=64, overlap=24), codec).collect()
    want = sorted((-1 if i is None else i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, *_ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.text))
                  for r in got) == want
    assert byte_codec.encode_texts(docs.limit(0), codec).count() == 0


def test_every_document(spark, sf0001, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = byte_codec.encoded_documents(spark, sf0001).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(library.encode_ordinary(t)) for i, t in texts.items()}
