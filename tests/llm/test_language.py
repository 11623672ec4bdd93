"""Language labels: held-out accuracy, mixed texts, scripts and a plain Viterbi."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import language
from tests.llm.builders import SCHEMA, documents


@pytest.fixture(scope="module")
def model(spark, data_root):
    docs = language.read_documents(spark, f"{data_root}/sf0.01")
    return language.train(docs.where(language.in_training(F.col("doc_id"))))


def test_held_out_accuracy(spark, data_root):
    docs = language.read_documents(spark, f"{data_root}/sf0.01")
    found = language.predict_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(found) > 200
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.98


def test_spans_of_a_mixed_text(spark, model):
    english, german = "the thing of and the with that " * 6, "der die und nicht einheit ist von " * 6
    row = language.identify(documents(spark, [english + german + english * 2]), model).first()
    assert [s.lang for s in row.spans] == ["en", "de", "en"]
    assert row.spans[1].first_word == pytest.approx(42, abs=2)
    assert row.lang_pred == "en" and row.score == pytest.approx(0.75, abs=0.05)


def test_viterbi_finds_the_best_labelling(model):
    rng = np.random.default_rng(4)
    size = len(model.languages)
    toy = language.LanguageModel(model.languages, model.weights, model.scripts)
    toy.scores = -rng.integers(0, 30, (40, size)).astype(np.float32)
    texts = [rng.integers(0, 40, n) for n in (5, 0, 6, 1, 5)]
    for words, labels in zip(texts, language.label_words(toy, texts)):
        def total(path):
            return sum(toy.scores[w, p] for w, p in zip(words, path)) - language.SWITCH_PENALTY * sum(
                a != b for a, b in zip(path, path[1:]))
        assert total(labels) == max(map(total, itertools.product(range(size), repeat=len(words))))


def test_scripts_narrow_the_candidates(spark):
    rows = [("привет мир как дела", "ru"), ("hello world how are you", "en"), ("hallo welt wie geht es", "de")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert language.SCRIPT_NAMES[language.script_of("(Ж")] == "Cyrillic"
    found = language.identify(documents(spark, ["щука", "zzz", "ελλάδα"]), model).collect()
    assert found[0].lang_pred == "ru" and found[1].lang_pred in ("en", "de") and found[2].lang_pred in model.languages


def test_odd_rows(spark, model):
    found = language.identify(documents(spark, [None, "", "123 !?", "the"]), model).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * 3 + [("en", 1.0)]
    empty = spark.createDataFrame([], SCHEMA)
    assert language.predict_languages(empty).count() == 0
    unlabelled = language.predict_languages(documents(spark, ["some words", None]).withColumn("held_out", F.lit(1)))
    assert [r.lang_pred for r in unlabelled.collect()] == ["und", "und"]
