"""Tests that each pipeline stage filters or redacts the expected documents and leaves clean ones unchanged."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from ridegap.workspace import materialize
from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.corpus import SYLLABLES, make_documents, prose, with_conflicting_columns

BENCHMARK_TEXT = prose(random.Random(1), 30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    table(
        spark, "item_id bigint, text string", [(1, BENCHMARK_TEXT), (2, None)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_filters_or_redacts_expected_documents(spark, folder):
    rng = random.Random(2)
    clean = [
        (doc_id, prose(rng, 200, lang), lang, "web", 7)
        for doc_id, lang in enumerate(list(SYLLABLES) * 20)
    ]
    clean += [
        (None, prose(rng, 50), None, None, None),
        (60, prose(rng, 60_000), "aa", "web", 7),
    ]
    rejected = [
        (100, None, "aa"),
        (101, "", "aa"),
        (102, "12 34", None),
        (103, "совсем другой язык и буквы", None),
    ]
    duplicates = [(110, *clean[0][1:]), (111, clean[1][1] + " ung", "bb"), clean[2]]
    contaminated = [(120, f"{prose(rng, 90)} {BENCHMARK_TEXT}", "aa")]
    # The password is a dummy test value.
    prefix = prose(rng, 90)
    doc_with_secret = (130, f"{prefix} password=hunter22", "aa", "web", 7)
    redacted_text = f"{prefix} password=[SECRET]"

    docs = make_documents(
        spark, [*clean, *rejected, *duplicates, *contaminated, doc_with_secret]
    )
    extra_doc_counts = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, with_conflicting_columns(docs), folder), name)
        extra_doc_counts.append(docs.count() - len(clean))
        assert (
            name == "bpe"
            or docs.schema.simpleString()
            == make_documents(spark, []).schema.simpleString()
        )
    assert extra_doc_counts == [5, 2, 1, 1, 1]
    assert_rows(
        docs.select(corpus_pipeline.COLUMNS),
        [*clean, (130, redacted_text, "aa", "web", len(redacted_text))],
    )
    assert (
        docs.filter(
            "round_trips AND n_tokens = size(token_ids) AND n_tokens > 0"
        ).count()
        == len(clean) + 1
    )


@pytest.mark.parametrize("name", ["decontamination", "secret_scan", "bpe"])
def test_downstream_stages_preserve_null_and_duplicate_rows(spark, folder, name):
    rows = [(None, None, None, None, None), *[(1, "", "aa", "web", 0)] * 2]
    result = dict(corpus_pipeline.STAGES)[name](
        spark, make_documents(spark, rows), folder
    )
    assert_rows(result.select(corpus_pipeline.COLUMNS), rows)


def test_empty_corpus_produces_empty_output(spark, folder):
    make_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
