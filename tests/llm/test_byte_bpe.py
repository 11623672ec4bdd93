"""Byte-level BPE against the tiktoken library, and its round trip."""

from __future__ import annotations

import hashlib
import random

import pytest
import tiktoken

from ledgerline.llm import byte_bpe
from tests.llm.builders import SCHEMA, documents, prose

ALPHABETS = ["ab", "aA ", "the in", "erstion", "0123456789", "éèüß", "=-_*#", "日本語中文", "aaaa\n ", " \n\t", "'s't've x"]


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.ByteBpe(byte_bpe.load_ranks(byte_bpe.default_ranks()))


@pytest.fixture(scope="module")
def library(bpe):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=bpe.ranks, special_tokens={})


def test_ids_equal_the_librarys(bpe, library):
    rng = random.Random(3)
    for _ in range(8000):
        text = "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randrange(1, 150)))
        assert bpe.encode(text) == library.encode_ordinary(text), text
    for text in ("x" * 30000, "abcdefgh" * 3000, " " * 5000 + "a", "=" * 7000):
        ids = bpe.encode(text)
        assert ids == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_digests_and_odd_rows(spark, library):
    texts = ["", None, "a", prose(1, 50), "<|endoftext|> é́"]
    rows = byte_bpe.token_digests(documents(spark, texts), byte_bpe.default_ranks()).collect()
    for row, text in zip(sorted(rows, key=lambda r: r.doc_id), texts):
        ids = library.encode_ordinary(text or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.token_digests(spark.createDataFrame([], SCHEMA), byte_bpe.default_ranks()).count() == 0
    frame = spark.createDataFrame([(None, "a b", None, None, 3)] * 2, SCHEMA).selectExpr("*", "1 as token_ids")
    encoded = byte_bpe.encode_documents(frame, byte_bpe.default_ranks())
    decoded = byte_bpe.decode_documents(encoded, byte_bpe.default_ranks()).collect()
    assert [(r.doc_id, bytes(r.data)) for r in decoded] == [(None, b"a b")] * 2
