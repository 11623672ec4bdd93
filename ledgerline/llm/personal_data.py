"""Personal data in texts: fixed patterns, and identifiers learnt from context.

Mail addresses, network addresses, card and phone numbers follow fixed
patterns. They are also the seeds of a bootstrap, together with long random
strings such as access tokens: the words around them form lexical patterns,
patterns and values form a graph, and scores pass between the two sides. A
pattern counts every word it surrounds anywhere, so common words are no
evidence. A value no fixed pattern knows, random or not, is reported as ``id``
when the patterns around it are reliable, wherever in the corpus it stands.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.minhash import mix
from ledgerline.llm.tables import read_documents, stored

KINDS = ("email", "ip", "card", "phone", "id")

MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A failed match cannot succeed from a later digit of the same run, so only run starts are tried.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
TOKEN_END = re.compile(r"[\w-]*")

CONTEXT_CHARS = 80
MIN_DIGITS = 4
LETTERS = re.compile(r"[A-Za-z]+")
RANDOM_CHARS = 20
RANDOM_CHANGES = 4  # runs of letters, and of digits, in a random string
ROUNDS = 3
MIN_SEEDS = 3  # distinct seeds that a pattern needs
CONFIDENCE = 0.8
WORDS_KEPT = 150_000
SLOT_BITS = 23  # of the table that tells which patterns to count


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mail_addresses(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in MAIL_NAME:
            start -= 1
        if start < at and (domain := MAIL_DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        else:
            end = at + 1
        at = text.find("@", end)


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, number of the kind) of every fixed pattern, in order.

    Matches of one kind do not overlap; those of different kinds may.
    """
    spans = [(a, b, 0) for a, b in mail_addresses(text)]
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append((*m.span(), 1))
    for m in CARD.finditer(text):
        if m.end() - m.start() <= 37 and 14 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and passes_luhn(d):
            spans.append((*m.span(), 2))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdecimal, m[0])) <= 15:
            spans.append((*m.span(), 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def number_tokens(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Words with at least a few digits that touch no fixed span."""
    end, spans = 0, iter(taken)
    span = next(spans, None)
    for m in DIGITS.finditer(text):
        if m.start() < end:
            continue
        start = m.start()
        while start > end and (text[start - 1].isalnum() or text[start - 1] in "_-"):
            start -= 1
        end = TOKEN_END.match(text, m.end()).end()
        while span and span[1] <= start:
            span = next(spans, None)
        if not (span and span[0] < end) and sum(map(str.isdecimal, text[start:end])) >= MIN_DIGITS:
            yield start, end


def looks_random(word: str) -> bool:
    """Whether a word is as long and mixes letters and digits as often as a random string."""
    return (len(word) >= RANDOM_CHARS and len(DIGITS.findall(word)) >= RANDOM_CHANGES
            and len(LETTERS.findall(word)) >= RANDOM_CHANGES)


def contexts(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns of a span: two words before it, one word on either side."""
    before = text[max(0, start - CONTEXT_CHARS):start].lower().split()[-2:]
    after = text[end:end + CONTEXT_CHARS].lower().split()[:1]
    patterns = [" ".join(before) + " _"] if len(before) == 2 else []
    return patterns + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


class WordParts(dict):
    """Rows of a table with the hashes of a word, of what precedes its first letter or digit and what follows its last."""

    def __init__(self) -> None:
        self.hashes = np.zeros((1024, 3), np.uint64)

    def __missing__(self, word: str) -> int:
        if len(self) == len(self.hashes):
            self.hashes = np.concatenate([self.hashes, np.zeros_like(self.hashes)])
        start, end = 0, len(word)
        while start < end and not (word[start].isalnum() or word[start] in "_-"):
            start += 1
        while end > start and not (word[end - 1].isalnum() or word[end - 1] in "_-"):
            end -= 1
        parts = (word, word[:start], word[end:]) if start < end else (word, "", "")
        self[word] = row = len(self)
        self.hashes[row] = [xxhash.xxh64_intdigest(part) if part else 0 for part in parts]
        return row


def _keys(first: np.ndarray, second: np.ndarray, between: bool) -> np.ndarray:
    return mix(mix(first + np.uint64(between)) + second)


def pattern_key(pattern: str) -> int:
    """The number under which ``surroundings`` has a pattern."""
    first, second, third = pattern.split(" ")
    between = third != "_"
    words = [np.array([xxhash.xxh64_intdigest(word)], np.uint64) for word in (first, third if between else second)]
    return int(_keys(*words, between).view(np.int64)[0])


def surroundings(text: str, parts: WordParts) -> np.ndarray:
    """Numbers of the patterns around every word of a text, as in ``contexts``."""
    words = text.lower().split()
    if len(parts) > WORDS_KEPT:
        parts.clear()
    rows = np.fromiter(map(parts.__getitem__, words), np.int64, len(words))
    whole, lead, trail = parts.hashes[rows].T
    before = np.concatenate([np.zeros(2, np.uint64), whole])
    near = np.where(lead > 0, lead, before[1:-1])
    far = np.where(lead > 0, before[1:-1], before[:-2])
    after = np.where(trail > 0, trail, np.concatenate([whole[1:], np.zeros(1, np.uint64)])[:len(whole)])
    return np.concatenate([_keys(far, near, False)[far > 0], _keys(near, after, True)[(near > 0) & (after > 0)]]).view(np.int64)


_SPAN = "struct<start: long, end: long, kind: int>"
_MENTION = "struct<start: long, end: long, value: string, fixed: boolean, seed: boolean, patterns: array<string>>"


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, fixed, mentions) of every row; a null text counts as empty."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            fixed, mentions = [], []
            for text in frame["text"]:
                text = text or ""
                spans = fixed_spans(text)
                fixed.append([{"start": a, "end": b, "kind": k} for a, b, k in spans])
                mentions.append([{"start": a, "end": b, "value": text[a:b], "fixed": known,
                                  "seed": known or looks_random(text[a:b]), "patterns": contexts(text, a, b)}
                                 for known, found in ((True, [s[:2] for s in spans]), (False, number_tokens(text, spans)))
                                 for a, b in found])
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "text_hash": frame["text_hash"],
                                "fixed": fixed, "mentions": mentions})

    return (docs.select("doc_id", "text", text_hash(F.col("text")).alias("text_hash"))
            .mapInPandas(run, f"doc_id long, text_hash long, fixed array<{_SPAN}>, mentions array<{_MENTION}>"))


def text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def pattern_counts(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, total): how often each pattern surrounds any word in the texts.

    A table of fixed size tells the workers which patterns may be asked for;
    they add up each batch before its counts are shuffled.
    """
    @F.pandas_udf("long")
    def key(patterns: pd.Series) -> pd.Series:
        return patterns.map(pattern_key).astype("int64")

    keyed = stored(patterns.select("pattern", key("pattern").alias("key")), "pattern-keys")
    slots = keyed.select(F.shiftrightunsigned("key", 64 - SLOT_BITS).cast("int").alias("slot")).distinct().toPandas()["slot"]
    wanted = np.zeros(1 << SLOT_BITS, bool)
    wanted[slots.to_numpy(np.int64)] = True
    packed = np.packbits(wanted)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked, parts = np.unpackbits(packed).view(bool), WordParts()
        for frame in frames:
            found = [np.zeros(0, np.int64)]
            for text in frame["text"]:
                keys = surroundings(text, parts)
                found.append(keys[asked[keys.view(np.uint64) >> np.uint64(64 - SLOT_BITS)]])
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"key": keys, "n": counts})

    counts = (docs.where("text is not null").select("text").mapInPandas(count, "key long, n long")
              .groupBy("key").agg(F.sum("n").alias("total")))
    return keyed.join(counts, "key").select("pattern", "total")


def reliable_values(scanned: DataFrame, docs: DataFrame) -> DataFrame:
    """(value) of the identifiers that reliable patterns surround, those of fixed patterns left out.

    A pattern's confidence is the score of the values it surrounds, out of all
    words it surrounds in ``docs`` and one more counted as wrong; a value's score
    is the chance that at least one of its patterns is right. Seeds count as
    score one for their patterns, but a random string is reported by its
    patterns alone.
    """
    edges = stored(scanned.select(F.inline("mentions")).select("value", "fixed", "seed", F.explode("patterns").alias("pattern"))
                   .groupBy("pattern", "value").agg(F.max("fixed").alias("fixed"), F.max("seed").alias("seed"),
                                                    F.count("*").alias("n")), "pattern-graph")
    # Only patterns that enough seeds share can ever become reliable.
    useful = stored(edges.groupBy("pattern").agg(F.count_if("seed").alias("seeds"))
                    .where(F.col("seeds") >= MIN_SEEDS), "useful-patterns")
    edges = stored(edges.join(useful, "pattern", "left_semi"), "pattern-graph")
    totals = stored(pattern_counts(docs, useful), "pattern-counts")
    values = None
    for _ in range(ROUNDS):
        scored = edges if values is None else edges.join(values, "value", "left")
        score = F.when(F.col("seed"), 1.0).otherwise(F.lit(0.0) if values is None else F.coalesce("score", F.lit(0.0)))
        sums = scored.groupBy("pattern").agg(F.sum(score * F.col("n")).alias("right"), F.sum("n").alias("numbers"))
        # A span of several words may be counted under other patterns, so the numbers are the least total.
        every = F.greatest("numbers", F.coalesce("total", F.lit(0)))
        patterns = stored(sums.join(totals, "pattern", "left").select(
            "pattern", (F.col("right") / (every + 1)).alias("confidence")), "pattern-scores")
        values = stored(edges.where("not fixed").join(patterns, "pattern").groupBy("value").agg(
            (1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-9)))))).alias("score")), "value-scores")
    return values.where(F.col("score") >= CONFIDENCE).select("value")


def learnt_spans(scanned: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, learnt) with the learnt spans of each text that has some."""
    mentions = scanned.select("doc_id", "text_hash", F.inline("mentions")).where("not fixed")
    found = mentions.join(reliable_values(scanned, docs), "value", "left_semi")
    span = F.struct("start", "end", F.lit(KINDS.index("id")).alias("kind"))
    return stored(found.groupBy("doc_id", "text_hash").agg(F.collect_set(span).alias("learnt")), "learnt-spans")


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, fixed, spans) of every row of ``docs(doc_id, text)``.

    ``fixed`` holds the spans of fixed patterns, ``spans`` those and the learnt
    ones, each as (start, end, kind) in code points with the end excluded, in
    order of start and kind. Rows without text or findings have empty lists.
    """
    scanned = stored(scan(docs), "personal-data")
    learnt = learnt_spans(scanned, docs).withColumnsRenamed({"doc_id": "learnt_id", "text_hash": "learnt_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("learnt_id")) & (F.col("text_hash") == F.col("learnt_hash"))
    every = F.concat("fixed", F.coalesce("learnt", F.array().cast(f"array<{_SPAN}>")))
    in_order = F.expr("""array_sort(spans, (a, b) -> CASE
        WHEN a.start <> b.start THEN int(sign(a.start - b.start)) ELSE a.kind - b.kind END)""")
    return (scanned.drop("mentions").join(learnt, same, "left")
            .select("doc_id", "fixed", every.alias("spans")).withColumn("spans", in_order))


def _written(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the fixed spans and the list of all spans."""
    counts = [F.expr(f"size(filter(fixed, s -> s.kind = {kind}))").cast("long").alias(f"n_{name}")
              for kind, name in enumerate(KINDS[:4])]
    return personal_data(docs).select("doc_id", *counts, F.sha2(_written("fixed"), 256).alias("base_sha256"),
                                      _written("spans").alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by its kind in brackets.

    Where findings overlap, the first, and of those the longest, names the kind
    and the whole overlap goes. A column ``n_chars`` follows the new text.
    """
    scanned = stored(scan(docs), "personal-data")
    learnt = learnt_spans(scanned, docs).select(F.col("doc_id").alias("_learnt_id"), F.col("text_hash").alias("_learnt_hash"),
                                          F.to_json("learnt").alias("_learnt"))
    same = docs["doc_id"].eqNullSafe(F.col("_learnt_id")) & (text_hash(docs["text"]) == F.col("_learnt_hash"))

    @F.pandas_udf("string")
    def masked(texts: pd.Series, learnt: pd.Series) -> pd.Series:
        return pd.Series([mask(text, more) for text, more in zip(texts, learnt)], dtype=object)

    text = F.when(F.col("text").isNotNull(), masked("text", "_learnt"))
    found = docs.join(learnt, same, "left").withColumn("text", text).select(*docs.columns)
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found


def mask(text: str | None, learnt: str | None = None) -> str | None:
    """The text with its fixed spans and the given learnt ones replaced."""
    if text is None:
        return None
    spans = fixed_spans(text)
    if learnt:
        spans += [(s["start"], s["end"], s["kind"]) for s in json.loads(learnt)]
    parts, end = [], 0
    for start, stop, kind in sorted(spans, key=lambda s: (s[0], -s[1], s[2])):
        if start >= end:
            parts += [text[end:start], f"[{KINDS[kind]}]"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data_report(read_documents(spark, data_dir))
