"""The pipeline's stages take effect and leave clean documents alone."""

from __future__ import annotations

import tiktoken
import pytest

import corpus_pipeline
from ledgerline.llm import byte_bpe, language
from tests.llm.builders import SCHEMA, prose

ENGLISH = "the thing of and with that "


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented documents: 0-9 clean, then one to drop or change per stage."""
    folder = str(tmp_path_factory.mktemp("tables"))
    item = prose(77, 20) + "? " + prose(78, 9) + "."
    texts = [ENGLISH + prose(i, 120) for i in range(10)]
    texts += ["12345 !!", None, texts[3], ENGLISH + item + prose(50, 80), ENGLISH + "write to jo.doe@example.org now"]
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_run(spark, tables):
    folder, texts = tables
    ranks = byte_bpe.load_ranks(byte_bpe.default_ranks())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r.token_ids for r in corpus_pipeline.run(spark, folder).collect()}
    expected = dict(enumerate(texts[:10])) | {14: texts[14].replace("jo.doe@example.org", "[email]")}
    assert found == {i: library.encode_ordinary(t) for i, t in expected.items()}


def test_stages_keep_the_columns_and_take_odd_rows(spark, tables):
    folder, _ = tables
    rows = [(None, None, None, None, None), (1, "a b c", None, None, None), (1, "a b c", None, None, None), (2, "", None, "s", 0)]
    for docs in (spark.createDataFrame([], SCHEMA), spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as spans")):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, docs, folder)
            assert found.columns == docs.columns
            found.collect()
        assert stage is not corpus_pipeline.STAGES[-1][1]
        kept = corpus_pipeline.label_languages(spark, docs, folder).collect()
        assert [(r.doc_id, r.text, r.lang) for r in kept] == [(1, "a b c", language.UNKNOWN)] * (2 if docs.count() else 0)
        assert corpus_pipeline.encode_tokens(spark, docs, folder).count() == docs.count()
