"""Byte-level BPE by tree reduction: encode halves, then mend their border.

A piece of text is halved until it is short, the halves are encoded on their
own, and neighbours are joined by re-encoding a window around their border.
The window grows until the tokens outside provably stay as they are: a token
sequence is the encoding of its bytes exactly if every two neighbouring tokens
are the encoding of theirs, so it is enough that the window's first and last
tokens agree with their outer neighbours. Decoding concatenates up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_documents

# Splits a text into the pieces that are encoded separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 16
PIECES_KEPT = 250_000


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encoder and decoder for one table of ranks; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.settled = lru_cache(1 << 16)(self._settled)
        self.split = regex.compile(PIECES).findall
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, data: bytes) -> list[bytes]:
        """Join the neighbours of lowest rank, leftmost first, until none can be joined."""
        rank_of, none = self.ranks.get, 1 << 60
        parts = [data[i:i + 1] for i in range(len(data))]
        ranks = [rank_of(data[i:i + 2], none) for i in range(len(data) - 1)]
        while ranks and (lowest := min(ranks)) < none:
            at = ranks.index(lowest)
            joined = parts[at] + parts[at + 1]
            parts[at:at + 2] = [joined]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank_of(joined + parts[at + 1], none)
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] + joined, none)
        return parts

    def _settled(self, left: bytes, right: bytes) -> bool:
        return self.merge(left + right) == [left, right]

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of the bytes of two encoded neighbours."""
        if not left or not right or self.settled(left[-1], right[0]):
            return left + right
        before, after = 1, 1
        while True:
            start = max(0, len(left) - before)
            window = self.merge(b"".join(left[start:] + right[:after]))
            left_holds = start == 0 or self.settled(left[start - 1], window[0])
            right_holds = after >= len(right) or self.settled(window[-1], right[after])
            if left_holds and right_holds:
                return left[:start] + window + right[after:]
            before += before * (not left_holds)
            after += after * (not right_holds)

    def reduce(self, data: bytes) -> list[bytes]:
        """Tokens of one piece: short leaves are merged directly, then joined pairwise."""
        level = [self.merge(data[i:i + LEAF_BYTES]) for i in range(0, len(data), LEAF_BYTES)]
        while len(level) > 1:
            level = [self.join(*level[i:i + 2]) if i + 1 < len(level) else level[i]
                     for i in range(0, len(level), 2)]
        return level[0]

    def encode(self, text: str) -> list[int]:
        known, ids = self.known, []
        for piece in self.split(text):
            tokens = known.get(piece)
            if tokens is None:
                tokens = tuple(map(self.ranks.__getitem__, self.reduce(piece.encode())))
                if len(known) >= PIECES_KEPT:
                    known.clear()
                if len(piece) <= 64:
                    known[piece] = tokens
            ids += tokens
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _encoder(ranks_path: str, made: dict = {}) -> ByteBpe:
    """One encoder per Python worker and path."""
    if ranks_path not in made:
        made[ranks_path] = ByteBpe(load_ranks(ranks_path))
    return made[ranks_path]


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, token_ids) of every row of ``docs(doc_id, text)``; a null text has no tokens."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _encoder(ranks_path)
        for frame in frames:
            for at in range(0, len(frame), 256):
                part = frame.iloc[at:at + 256]
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"),
                                    "token_ids": [bpe.encode(x or "") for x in part["text"]]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, data) with the bytes of every row of ``encoded(doc_id, token_ids)``."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _encoder(ranks_path)
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"),
                                "data": [bpe.decode(x.tolist()) for x in frame["token_ids"]]})

    return encoded.select("doc_id", "token_ids").mapInPandas(run, "doc_id long, data binary")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): each text encoded and decoded again.

    The ids are digested as decimal numbers joined by spaces, the decoded
    bytes as they are. A null text is encoded as an empty one.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _encoder(ranks_path)
        for frame in frames:
            rows = []
            for text in frame["text"]:
                ids = bpe.encode(text or "")
                rows.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", frame["doc_id"].astype("Int64").to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded bytes."""
    return token_digests(read_documents(spark, data_dir), default_ranks())
