"""Filtering stages keep all columns whatever they are called, and training does not depend on how rows are dealt to tasks."""

import pytest
from pyspark.sql import functions as F

from gatherscope.llm import contamination, lines, near, quality
from tests.llm.test_documents import words

NAMES = ["bad", "dropped", "all_lines", "row_key", "row", "leaf", "repeated"]


@pytest.fixture(scope="module")
def docs(spark):
    # Texts and the insult in them are made up for this test.
    texts = [" ".join(words(seed, 60) + (["vileword"] if seed % 4 == 0 else [])) for seed in range(80)]
    rows = [(i, text) for i, text in enumerate([*texts, texts[1], None, ""])]
    return spark.createDataFrame([*rows, rows[2]], "doc_id long, text string").withColumns({name: F.lit(name) for name in NAMES})


def test_stages_keep_columns_with_any_name(spark, docs):
    labels = docs.select("doc_id", (F.col("text").contains("vileword")).cast("int").alias("toxic"))
    benchmark = docs.where("doc_id = 3").select(F.col("doc_id").alias("item_id"), "text")
    kept = {
        "good": quality.keep_good(docs, labels),
        "lines": lines.dedupe_lines(docs),
        "one of each": near.keep_one_of_each(docs),
        "clean": contamination.decontaminate(docs, benchmark),
    }
    for name, result in kept.items():
        assert result.columns == docs.columns, name
        assert 0 < result.where(" and ".join(f"`{c}` = '{c}'" for c in NAMES)).count() == result.count() < docs.count(), name
    assert lines.drop_recurring_lines(docs).count() == docs.count()


def test_equal_rows_give_equal_scores_however_they_are_dealt(docs):
    labels = docs.select("doc_id", (F.col("text").contains("vileword")).cast("int").alias("toxic"))
    scores = []
    for n in (2, 7):
        dealt = docs.repartition(n)
        judged = quality.judge(docs, quality.learn(dealt, labels.repartition(n)))
        scores.append(sorted(map(repr, judged.collect())))
    assert scores[0] == scores[1]
