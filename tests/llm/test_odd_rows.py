"""Every operator over NULL, empty, long and repeated rows, clashing columns, and an empty table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quire.llm import chat_format, decontaminate, jaccard_groups, lm_scoring, middle_fill, mixing, page_language, quality_rules, simhash, target_resampling, token_files, token_rollup, toxicity
from quire.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words long, code string, row int"
LONG = "the quick brown fox and the lazy dog went to that old house by the river " * 3000
PROSE = " ".join(f"the fox{i} ran to a house{i % 37} and saw it was cold in winter{i % 11}." for i in range(30))
ROWS = [
    (1, PROSE, "en", "a", 1, 7, "x", 1),
    (1, PROSE, "en", "a", 1, 7, "x", 1),
    (2, PROSE + " again", "en", None, 1, 7, None, 1),
    (None, None, None, None, None, None, None, None),
    (None, "", "de", "b", 0, 0, "", 0),
    (3, LONG, "en", "b", 1, 1, "y", 2),
    (4, "x" * 200_000, "en", "b", 1, 1, "y", 2),
    (5, " \t\n ", None, "b", 4, 0, "y", 2),
]
ITEMS = "item_id long, text string"


def _documents(docs, spark):
    labels = spark.createDataFrame([(1, 1), (3, 0), (None, 1), (4, None)], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, PROSE[:200]), (None, None), (2, "house by the river")], ITEMS)
    path = work_dir(spark, "odd")
    token_files.write_token_files(docs, path)
    return {
        "toxicity": toxicity.score_texts(docs, toxicity.fit(docs, labels)),
        "decontamination": decontaminate.contamination(docs, items),
        "simhash": simhash.near_duplicates(docs),
        "n-gram groups": jaccard_groups.similar_groups(docs),
        "middle fill": middle_fill.restored(middle_fill.fill_in_middle(docs)),
        "resampling": target_resampling.resample(docs, items),
        "quality": docs.select("doc_id", quality_rules.verdict(F.col("text"))),
        "scores": lm_scoring.score_texts(docs, F.col("doc_id") == 2),
        "mixing": mixing.mix(docs, mixing.Target(max_repeats=1.0)),
        "token files": token_files.read_token_files(spark, path),
        "token counts": token_rollup.count_tokens(docs, ["doc_id", "source"]),
        "language": page_language.identify(docs.withColumn("url", F.col("code")), docs, id_col="doc_id", html_col="text"),
    }


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_every_row_gets_a_result(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for name, result in _documents(docs, spark).items():
        # Collected, so that Spark computes every column.
        assert len(result.collect()) == len(rows), name


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_every_stage_keeps_the_columns(spark, tmp_path, rows):
    spark.createDataFrame([(1, PROSE[:200])], ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    for n, name in enumerate(["_code", "_pass", "_passes", "a.b", "from", "root", "end"]):
        docs = docs.withColumn(name, F.concat(F.lit(name), F.lit(n), F.coalesce(F.col("text"), F.lit(""))))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert kept.subtract(docs).isEmpty()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == len(rows)


def test_chats_with_missing_values(spark):
    rows = [(None, None, None, None), (None, 1, "user", ""), (1, 0, "assistant", None), (1, 0, "assistant", None)]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat_format.format_chats(chats).collect()}
    assert {k: r["n_turns"] for k, r in found.items()} == {None: 2, 1: 2}
    assert chat_format.format_chats(chats.limit(0)).count() == 0
