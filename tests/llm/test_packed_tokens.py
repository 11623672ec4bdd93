"""Packed token files: bit packing, random access, and the library's ids."""

from __future__ import annotations

import io
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import packed_tokens as packed
from tests.llm.builders import SCHEMA, prose

ALPHABETS = ["ab'sAΣ ", "aA\x1c\x85\xa0 ", "thIİ\n\t 's't", "0123 ½٣.,", "é́ ̈èß", "=-_*# ", "日本語 中 文　", "<|endoftext|> A."]


def test_pack_and_unpack_every_width():
    rng = np.random.default_rng(2)
    for bits in range(1, 33):
        for count in (0, 1, 7, 8, 9, 1000):
            ids = rng.integers(0, 1 << bits, count, dtype=np.uint64).astype(np.uint32)
            data = packed.pack(ids, bits)
            assert len(data) == -(-count * bits // 8)
            assert (packed.unpack(data, bits, count) == ids).all()


def test_any_range_of_a_shard_can_be_read(monkeypatch):
    monkeypatch.setattr(packed, "BLOCK_IDS", 64)
    ids = np.random.default_rng(3).integers(0, 50000, 1000).astype(np.uint32)
    out = io.BytesIO()
    packed.write_shard(out, [4, 9], [300, 1000], [packed.pack(ids[i:i + 64], 16) for i in range(0, 1000, 64)], 16)
    out.seek(0)
    shard = packed.Shard(out)
    for start, stop in ((0, 1000), (0, 0), (63, 65), (640, 704), (999, 1000), (5, 700)):
        assert (shard.read(start, stop) == ids[start:stop]).all()
    with pytest.raises(ValueError):
        packed.Shard(io.BytesIO(b"something else" * 9))


def test_word_encoder_equals_the_library():
    encoder, library = packed.WordEncoder(packed.default_tokenizer()), Tokenizer.from_file(packed.default_tokenizer())
    rng = random.Random(3)
    for _ in range(6000):
        text = "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randrange(1, 60)))
        text += rng.choice(["", "", "<|endoftext|>", "<|ENDOFTEXT|>"])
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_files_give_back_every_document_in_order(spark):
    library = Tokenizer.from_file(packed.default_tokenizer())
    texts = {7 * i % 101: prose(i, 11 * i) for i in range(60)} | {500: None, 501: "", None: "no id"}
    frame = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], SCHEMA).selectExpr("*", "1 as start")
    found = {r.doc_id: r for r in packed.token_file_index(frame, packed.default_tokenizer()).collect()}
    start = 0
    for doc_id in sorted(texts, key=lambda i: -1 if i is None else i):
        ids = library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        row = found.pop(doc_id)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not found
    assert packed.token_file_index(spark.createDataFrame([], SCHEMA), packed.default_tokenizer()).count() == 0
