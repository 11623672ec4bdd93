"""Language of texts and of the spans within them.

A word's script leaves only the languages that use it. Each word then gets a
score per language from hashed character n-grams, counted over all labelled
documents. Viterbi labels the words of a text, with a penalty for switching
language, so that mixed texts fall into spans; the language that covers most
words is the text's.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import bound_batches, read_documents

FEATURES = 1 << 16  # bounds the model: one number per feature and language
LANGUAGES = 256  # a corpus with more labels than this is refused
SWITCH_PENALTY = 12.0
OTHER_SCRIPT = 30.0
SCRIPT_SHARE = 0.01
WORDS_KEPT = 200_000
TEXTS_AT_ONCE = 500
UNKNOWN = "und"

# First code point of each script's main block, in Unicode order; letters
# between a block and the next belong to the block.
SCRIPTS = {
    0x0041: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew",
    0x0600: "Arabic", 0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Other Indic", 0x0E00: "Thai",
    0x0E80: "Other Asian", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Other", 0x1E00: "Latin",
    0x1F00: "Greek", 0x2000: "Other", 0x3040: "Kana", 0x3100: "Han", 0xA000: "Other", 0xAC00: "Hangul",
    0xD7B0: "Other", 0xF900: "Han", 0xFB00: "Other",
}
_STARTS = list(SCRIPTS)
SCRIPT_NAMES = sorted(set(SCRIPTS.values()))


def script_of(word: str) -> int | None:
    """Number of the script of a word's first letter; None without letters."""
    for letter in word:
        if letter.isalpha():
            return SCRIPT_NAMES.index(SCRIPTS[_STARTS[max(0, bisect_right(_STARTS, ord(letter)) - 1)]])
    return None


class Grams(dict):
    """Feature numbers of n-grams, each hashed once."""

    def __missing__(self, gram: str) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[gram] = number = zlib.crc32(gram.encode()) % FEATURES
        return number


_GRAMS = Grams()


def features(word: str) -> list[int]:
    """Hashed runs of three letters, with the word's ends, and the word as a whole."""
    letters = word if word.isalpha() else "".join(filter(str.isalpha, word))
    framed = f" {letters} "
    found = [_GRAMS[framed[i:i + 3]] for i in range(len(framed) - 2)]
    found.append(zlib.crc32(letters.encode()) % FEATURES)
    return found


def feature_counts(labelled: DataFrame) -> DataFrame:
    """(lang, feature, n) over all of ``labelled(text, lang)``.

    Features below zero count words by script.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter] = defaultdict(Counter)
        counts: dict[str, np.ndarray] = {}

        def settle(lang: str) -> None:
            total = counts.setdefault(lang, np.zeros(FEATURES + len(SCRIPT_NAMES)))
            found = [([FEATURES + script, *features(word)], n) for word, n in words[lang].items()
                     if (script := script_of(word)) is not None]
            sizes = [len(numbers) for numbers, _ in found]
            numbers = np.fromiter(chain.from_iterable(numbers for numbers, _ in found), np.int64, sum(sizes))
            total += np.bincount(numbers, np.repeat([n for _, n in found], sizes), len(total))
            words[lang].clear()

        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"]):
                words[lang].update(text.lower().split())
                if len(words[lang]) > WORDS_KEPT // 4:
                    settle(lang)
        for lang in words:
            settle(lang)
            seen = np.flatnonzero(counts[lang])
            yield pd.DataFrame({"lang": lang, "feature": np.where(seen < FEATURES, seen, FEATURES - 1 - seen),
                                "n": counts[lang][seen].astype(np.int64)})

    return (labelled.where("text is not null and lang is not null").select("text", "lang")
            .mapInPandas(run, "lang string, feature int, n long")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")))


@dataclass
class LanguageModel:
    """Log-likelihoods of features (rows) by language (columns), and the scripts in use."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray
    known: dict[str, int] = field(default_factory=dict, repr=False)
    scores: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "known": {}, "scores": None}

    def word_scores(self, words: list[str], scripts: list[int]) -> np.ndarray:
        """Score of each word with letters per language, zero for the best."""
        if not words:
            return np.zeros((0, len(self.languages)), np.float32)
        found = [features(word) for word in words]
        starts = np.cumsum([0, *map(len, found)])
        numbers = np.fromiter(chain.from_iterable(found), np.int64, starts[-1])
        scores = np.add.reduceat(self.weights[numbers], starts[:-1], axis=0)
        fits = self.scripts[scripts]
        fits |= ~fits.any(1, keepdims=True)
        scores = np.where(fits, scores, scores.min(1, keepdims=True) - np.float32(OTHER_SCRIPT))
        return scores - scores.max(1, keepdims=True)

    def words(self, texts: list[str]) -> list[np.ndarray]:
        """Row of each word in ``scores``; row zero is for words without letters."""
        if self.scores is None or len(self.known) > WORDS_KEPT:
            self.known, self.scores = {}, np.zeros((1, len(self.languages)), np.float32)
        found = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            # Words of earlier texts keep their rows until the next call.
            split = [text.lower().split() for text in texts[at:at + TEXTS_AT_ONCE]]
            new = {word: script_of(word) for word in set().union(*split) - self.known.keys()}
            self.known.update((word, 0) for word, script in new.items() if script is None)
            lettered = [word for word, script in new.items() if script is not None]
            self.known.update(zip(lettered, range(len(self.scores), len(self.scores) + len(lettered))))
            self.scores = np.concatenate([self.scores, self.word_scores(lettered, [new[word] for word in lettered])])
            found += [np.fromiter(map(self.known.__getitem__, words), np.int32, len(words)) for words in split]
        return found


def train(labelled: DataFrame) -> LanguageModel:
    """Fit the model to ``labelled(text, lang)``; only its fixed-size table reaches the driver."""
    bound_batches(labelled.sparkSession)
    rows = feature_counts(labelled).toPandas()
    languages = sorted(rows["lang"].unique())
    if len(languages) > LANGUAGES:
        raise ValueError(f"{len(languages)} languages; at most {LANGUAGES} are supported")
    table = np.zeros((FEATURES + len(SCRIPT_NAMES), len(languages)))
    feature = rows["feature"].to_numpy()
    table[np.where(feature < 0, FEATURES - 1 - feature, feature), np.searchsorted(languages, rows["lang"])] = rows["n"]
    grams, scripts = table[:FEATURES] + 0.5, table[FEATURES:]
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32),
                         scripts >= np.maximum(1, SCRIPT_SHARE * scripts.sum(0)))


def label_words(model: LanguageModel, texts: list[np.ndarray]) -> list[np.ndarray]:
    """Viterbi labels of the words of many texts at once, one step per word position."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order])
    steps = int(lengths[0]) if len(lengths) else 0
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(1, steps + 1))
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    words = np.concatenate([texts[i] for i in order]) if order else np.zeros(0, np.int32)
    best = np.zeros((len(order), len(model.languages)), np.float32)
    came_from, switched = [], []
    for step in range(steps):
        now = best[:active[step]]
        top = now.argmax(1)
        leave = now[np.arange(len(now)), top][:, None] - np.float32(SWITCH_PENALTY)
        change = now < leave
        came_from.append(top.astype(np.uint8))
        switched.append(np.packbits(change, axis=1))
        best[:active[step]] = np.where(change, leave, now) + model.scores[words[starts[:active[step]] + step]]
    labels = np.zeros(len(words), np.uint8)
    state = best.argmax(1)
    for step in range(steps - 1, -1, -1):
        n = active[step]
        labels[starts[:n] + step] = state[:n]
        change = switched[step][np.arange(n), state[:n] // 8] >> (7 - state[:n] % 8).astype(np.uint8) & 1
        state[:n] = np.where(change, came_from[step], state[:n])
    found: list[np.ndarray] = [labels[:0]] * len(order)
    for place, i in enumerate(order):
        found[i] = labels[starts[place]:starts[place] + lengths[place]]
    return found


def _describe(model: LanguageModel, words: np.ndarray, labels: np.ndarray) -> tuple[str, float, list[dict]]:
    counts = np.bincount(labels[words > 0], minlength=len(model.languages))
    if not counts.any():
        return UNKNOWN, 0.0, []
    edges = np.concatenate([[0], np.flatnonzero(np.diff(labels)) + 1, [len(labels)]])
    spans = [{"first_word": int(a), "words": int(b - a), "lang": model.languages[labels[a]]}
             for a, b in zip(edges, edges[1:])]
    return model.languages[counts.argmax()], float(counts.max() / counts.sum()), spans


def language_of(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """(lang_pred, score, spans) of a text column.

    ``spans`` lists the runs of one language as (first word, number of words,
    language), words being separated by white space. ``lang_pred`` has the most
    words with letters, ``score`` is their share of all such words. A null text
    or one without letters is ``und`` with score 0 and no spans.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, spans array<struct<first_word: int, words: int, lang: string>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = replace(shared.value, known={}, scores=None)  # its memory goes with the task
        for texts in batches:
            if model.languages:
                words = model.words([text or "" for text in texts])
                found = [_describe(model, w, labels) for w, labels in zip(words, label_words(model, words))]
            else:
                found = [(UNKNOWN, 0.0, [])] * len(texts)
            yield pd.DataFrame(found, columns=["lang_pred", "score", "spans"])

    return find.asNondeterministic()(text)  # so that the optimizer never runs it twice


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, spans) of every row of ``docs(doc_id, text)``."""
    found = language_of(F.col("text"), model, docs.sparkSession)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def in_training(doc_id: Column) -> Column:
    """Three quarters of the ids, by checksum; the others are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 != 2, F.lit(False))


def predict_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, spans), learnt from the documents not held out."""
    model = train(docs.where(in_training(F.col("doc_id"))))
    return identify(docs, model).select(
        "doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "lang_pred", "score", "spans")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return predict_languages(read_documents(spark, data_dir)).drop("spans")
