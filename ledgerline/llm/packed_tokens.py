"""Token ids in files of fixed-width packed bits.

Every id takes the fewest bits that hold the vocabulary. A shard file has a
header, a table of its documents, the byte offsets of its blocks and the
blocks. All blocks but the last hold the same number of ids, so the block of
any token follows from its number, and numpy unpacks a block in one step.

File layout, little-endian:

    8 bytes    b"TOKBITS1"
    5 x u64    bits per id, ids, documents, ids per block, blocks
    i64 x documents    document ids
    u64 x documents    ids up to and including each document
    u64 x (blocks + 1) block offsets from the start of the file
    blocks     ids as packed bits, highest bit first, each block padded to a byte
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from ledgerline.llm.tables import read_documents
from ledgerline.session import new_work_dir

MAGIC = b"TOKBITS1"
BLOCK_IDS = 1 << 16
WORDS_KEPT = 600_000
WORDS_AT_ONCE = 5000
CHARACTERS_AT_ONCE = 1 << 21
END_ID = 1


def _overlaps(bits: int) -> Iterator[tuple[int, int, int]]:
    """(id, byte, left shift) for every id and byte that share bits in a run of eight ids."""
    for number in range(8):
        end = (number + 1) * bits
        for byte in range(number * bits // 8, (end - 1) // 8 + 1):
            yield number, byte, 8 * (byte + 1) - end


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive numbers of ``bits`` bits, padded to a whole byte."""
    runs = np.zeros((-(-len(ids) // 8), 8), np.uint32)
    runs.ravel()[:len(ids)] = ids
    columns = np.ascontiguousarray(runs.T)
    packed = np.zeros((bits, len(runs)), np.uint8)
    for number, byte, shift in _overlaps(bits):
        moved = columns[number] << shift if shift >= 0 else columns[number] >> -shift
        packed[byte] |= moved.astype(np.uint8)
    return packed.T.tobytes()[:-(-len(ids) * bits // 8)]


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    padded = np.zeros((-(-count // 8), bits), np.uint8)
    padded.ravel()[:len(data)] = np.frombuffer(data, np.uint8)
    columns = np.ascontiguousarray(padded.T).astype(np.uint32)
    ids = np.zeros((8, len(padded)), np.uint32)
    for number, byte, shift in _overlaps(bits):
        ids[number] |= columns[byte] >> shift if shift >= 0 else columns[byte] << -shift
    return (ids & np.uint32((1 << bits) - 1)).T.ravel()[:count].astype("<u4")


def write_shard(out, doc_ids: list[int], ends: list[int], blocks: list[bytes], bits: int) -> None:
    ids = ends[-1] if ends else 0
    head = len(MAGIC) + 8 * (5 + 2 * len(doc_ids) + len(blocks) + 1)
    out.write(MAGIC)
    out.write(np.array([bits, ids, len(doc_ids), BLOCK_IDS, len(blocks)], "<u8").tobytes())
    out.write(np.array(doc_ids, "<i8").tobytes())
    out.write(np.array(ends, "<u8").tobytes())
    out.write((head + np.cumsum([0, *map(len, blocks)])).astype("<u8").tobytes())
    for block in blocks:
        out.write(block)


class Shard:
    """Random access to the ids of one shard file."""

    def __init__(self, source):
        self.source = source
        head = source.read(len(MAGIC) + 40)
        if head[:len(MAGIC)] != MAGIC:
            raise ValueError("not a file of packed token ids")
        self.bits, self.ids, docs, self.block_ids, blocks = map(int, np.frombuffer(head, "<u8", offset=len(MAGIC)))
        self.doc_ids = np.frombuffer(source.read(8 * docs), "<i8")
        self.ends = np.frombuffer(source.read(8 * docs), "<u8").astype(np.int64)
        self.offsets = np.frombuffer(source.read(8 * (blocks + 1)), "<u8").astype(np.int64)
        self.last = (-1, np.zeros(0, np.uint32))

    def block(self, number: int) -> np.ndarray:
        if self.last[0] != number:
            self.source.seek(int(self.offsets[number]))
            data = self.source.read(int(self.offsets[number + 1] - self.offsets[number]))
            count = min(self.block_ids, self.ids - number * self.block_ids)
            self.last = (number, unpack(data, self.bits, count))
        return self.last[1]

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` up to ``stop``, counted over the whole shard."""
        parts = [self.block(b)[max(0, start - b * self.block_ids):stop - b * self.block_ids]
                 for b in range(start // self.block_ids, -(-stop // self.block_ids))]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer that never joins across white space.

    Each distinct word is encoded once by the library and remembered. Marks at
    the end of a word are tokens of their own, so they are remembered apart.
    """

    MARKS = b".,;:!?%$#&*"
    LETTERS = frozenset(b"abcdefghijklmnopqrstuvwxyz")

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {b"": b""}
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words.

        A word of letters has one token that ends a word, so many of them are
        encoded in one text and told apart by those tokens.
        """
        plain, others = [], []
        for word in words:
            (plain if word.decode().lower().isalpha() else others).append(word)
        for at in range(0, len(plain), WORDS_AT_ONCE):
            part = plain[at:at + WORDS_AT_ONCE]
            ids = np.array(self._encoded([b" ".join(part)])[0].ids, "<u4")
            stops = np.flatnonzero(self.ends_word[ids]) + 1
            if len(stops) != len(part):
                others += part
                continue
            start = 0
            for word, stop in zip(part, stops.tolist()):
                self.known[word] = ids[start:stop].tobytes()
                start = stop
        for word, found in zip(others, self._encoded(others)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def _encoded(self, texts: list[bytes]) -> list[Encoding]:
        """The library's tokens without their places in the texts, which take it about half of the time."""
        return self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text. Words are looked up once, and the new words of many texts are learnt together."""
        start = 0
        while start < len(texts):
            split, characters, new = [], 0, set()
            while start < len(texts) and characters < CHARACTERS_AT_ONCE:
                words = self._words(texts[start])
                ids = list(map(self.known.get, words))
                missing = [i for i, x in enumerate(ids) if x is None] if None in ids else []
                new.update([words[i] for i in missing])
                split.append((ids, [(i, words[i]) for i in missing]))
                characters, start = characters + len(texts[start]), start + 1
            self._know(new)
            for ids, missing in split:
                for i, word in missing:
                    ids[i] = self.known[word]
                yield np.frombuffer(b"".join(ids), "<u4")

    def _words(self, text: str) -> list[bytes]:
        data = text.encode()
        return (data if b"<|" in data else data.lower()).split()

    def _know(self, words: set[bytes]) -> None:
        known = self.known
        if len(known) > WORDS_KEPT:
            known.clear()
            known[b""] = b""
        new = {w for w in words if w not in known}
        split = {w: len(stem) for w in new
                 if (stem := w.rstrip(self.MARKS)) and len(stem) < len(w) and stem[-1] in self.LETTERS}
        parts = (new - split.keys()).union(*((w[:n], w[n:]) for w, n in split.items()))
        self._learn([w for w in parts if w not in known])
        for word, n in split.items():
            known[word] = known[word[:n]] + known[word[n:]]

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all([text]))


def _encoder(path: str, made: dict = {}) -> WordEncoder:
    """One encoder per Python worker and path."""
    if path not in made:
        made[path] = WordEncoder(path)
    return made[path]


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Encode texts and write them as shard files in ascending doc_id order.

    Returns (shard, path, n_ids), one row per shard, computed when used. A null
    text counts as empty; every document ends with the end id. Rows without an
    id come first. A repeated attempt writes its own file and reports that
    path, so readers never see a half-written one.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_path)
        bits = max(1, (encoder.tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length())
        doc_ids, ends, blocks, total = [], [], [], 0
        held, held_ids = [], 0
        for frame in frames:
            encoded = encoder.encode_all([text or "" for text in frame["text"]])
            for doc_id, found in zip(frame["doc_id"], encoded):
                ids = np.append(found, np.uint32(END_ID))
                total += len(ids)
                doc_ids.append(doc_id)
                ends.append(total)
                held.append(ids)
                held_ids += len(ids)
                if held_ids >= BLOCK_IDS:
                    joined = np.concatenate(held)
                    whole = held_ids // BLOCK_IDS * BLOCK_IDS
                    blocks += [pack(joined[i:i + BLOCK_IDS], bits) for i in range(0, whole, BLOCK_IDS)]
                    held, held_ids = [joined[whole:]], held_ids - whole
        if not doc_ids:
            return
        if held_ids:
            blocks.append(pack(np.concatenate(held), bits))
        shard = TaskContext.get().partitionId()
        storage, root = _storage(folder)
        storage.create_dir(root, recursive=True)
        path = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex[:8]}.tokens"
        with storage.open_output_stream(_storage(path)[1]) as out:
            write_shard(out, doc_ids, ends, blocks, bits)
        yield pd.DataFrame({"shard": [shard], "path": [path], "n_ids": [total]})

    ordered = (docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return ordered.mapInPandas(run, "shard long, path string, n_ids long")


def read_token_files(spark: SparkSession, shards: list[tuple[str, int]]) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files.

    ``shards`` lists each file with the number of ids before it. The checksum
    is over the ids as little-endian 32-bit numbers.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, before in zip(frame["path"], frame["before"]):
                storage, inner = _storage(path)
                with storage.open_input_file(inner) as source:
                    shard = Shard(source)
                    starts = np.concatenate([[0], shard.ends[:-1]]).astype(np.int64)
                    sums = [zlib.crc32(shard.read(int(a), int(b)).tobytes()) for a, b in zip(starts, shard.ends)]
                yield pd.DataFrame({"doc_id": shard.doc_ids, "start": before + starts,
                                    "n_tokens": shard.ends - starts, "ids_crc32": sums})

    files = spark.createDataFrame(shards, "path string, before long").repartition(max(1, len(shards)))
    found = files.mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.when(F.col("doc_id") > -(1 << 63), F.col("doc_id")))


def token_file_index(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the token files of ``docs(doc_id, text)`` and index them by document.

    Only the list of files, one entry per written partition, passes the driver.
    """
    spark = docs.sparkSession
    written = write_token_files(docs, tokenizer_path, new_work_dir(spark, "token-files")).collect()
    shards, before = [], 0
    for row in sorted(written, key=lambda r: r.shard):
        shards.append((row.path, before))
        before += row.n_ids
    return read_token_files(spark, shards)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the packed token files."""
    return token_file_index(read_documents(spark, data_dir), default_tokenizer())
