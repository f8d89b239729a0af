"""The pipeline from documents to packed sequences.  All texts are made up."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.test_text_operators import words

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, match string, piece int"


@pytest.fixture(autouse=True)
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")


def prose(seed, n=200):
    return " ".join(words(n, seed, kinds=50_000))


def stages(spark, folder, docs, items):
    """The documents after each stage."""
    items.write.parquet(f"{folder}/benchmark.parquet")
    after = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(folder)).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        after.append(docs)
    return after


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    test_item, key = prose(99, 30), "0123456789abcdef" * 2 + "89abcdef"
    texts = {i: prose(i) for i in range(20)}
    texts |= {100: texts[3], 101: texts[3], 102: None, 103: "", 104: "too short", 105: "same words here " * 40,
              106: f"{prose(50, 50)} {test_item} {prose(51, 50)}", 107: f'{prose(52)}\napi_token = "{key}"\n{prose(53)}',
              108: f"{prose(54, 2000)} {test_item}"}
    docs = spark.createDataFrame([(k, t, "en", "s", 1, "m", 5) for k, t in texts.items()], COLUMNS)
    after = stages(spark, tmp_path, docs, spark.createDataFrame([(1, test_item)], "item_id long, text string"))
    assert all(step.columns == docs.columns for step in after[:-1])
    kept = [{r.doc_id: r.text for r in step.collect()} for step in after[:-1]]
    assert set(texts) - set(kept[0]) == {102, 103, 104, 105}
    assert set(kept[0]) - set(kept[1]) == {100, 101}
    assert set(kept[1]) - set(kept[2]) == {106} and test_item not in kept[2][108]
    assert key not in kept[3][107] and "[secret]" in kept[3][107]
    assert all(kept[3][i] == texts[i] for i in range(20))
    assert {r.doc_id for r in after[-1].collect()} == set(kept[3])


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    empty = spark.createDataFrame([], COLUMNS)
    after = stages(spark, tmp_path, empty, spark.createDataFrame([], "item_id long, text string"))
    assert [step.count() for step in after] == [0] * 5
