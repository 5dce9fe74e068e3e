"""Tests for the language classifier's held-out accuracy, calibration and rejection."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridegap.llm import queries
from ridegap.llm.language_id import (
    LanguageClassifier,
    identify_language,
    hash_subwords,
    train_language_classifier,
)
from tests.comparison import assert_rows
from tests.llm.corpus import SYLLABLES, make_documents, prose, with_conflicting_columns


@pytest.fixture(scope="module")
def model(spark) -> LanguageClassifier:
    rng = random.Random(1)
    rows = [
        (doc_id, prose(rng, 80, lang), lang)
        for doc_id in range(100)
        for lang in SYLLABLES
    ]
    invalid_rows = [(None, None, "zz"), (1, "123", "zz"), (2, "unlabelled", None)]
    return train_language_classifier(
        with_conflicting_columns(make_documents(spark, rows + invalid_rows))
    )


def test_subwords_ignore_case_punctuation_and_adjacent_texts():
    first, empty, second = hash_subwords(pa.array(["Éa, 12 b!", "", "éa b"])).rows()
    assert (
        first.tolist() == second.tolist() and len(second) == 10 + 3 and len(empty) == 0
    )


def test_single_word_scores_are_calibrated(model):
    rng = random.Random(2)
    labels = rng.choices(list(SYLLABLES), k=2000)
    predictions, scores, rejected = model.predict(
        pa.array([prose(rng, 1, lang) for lang in labels])
    )
    is_correct = predictions == np.array(labels)
    assert abs(scores.mean() - is_correct.mean()) < 0.05
    assert is_correct[~rejected].mean() >= 0.98 and rejected.mean() < 0.1


def test_unseen_languages_are_rejected(model):
    texts = [
        "это текст на совсем другом языке и другими буквами",
        "これは全く別の言語で書かれた文章です",
        "xkqj wvzzy mlkjq bdfx",
    ]
    predictions, _, rejected = model.predict(pa.array(texts))
    assert rejected.all() and set(predictions) <= set(SYLLABLES)


def test_classifies_edge_case_rows_without_truncation(spark, model):
    rng = random.Random(3)
    mixed_language_text = prose(rng, 5000, "aa") + " " + prose(rng, 90_000, "cc")
    rows = [
        (1, None),
        (2, ""),
        (None, "12 !? 😀"),
        (4, mixed_language_text, "aa"),
        *[(5, "überung schkeit")] * 2,
    ]
    predictions_df = identify_language(
        with_conflicting_columns(make_documents(spark, rows)), model
    )
    expected = [(doc_id, "und", False, True) for doc_id in (1, 2, None)] + [
        (4, "cc", True, False)
    ]
    expected += [(5, "bb", True, False)] * 2
    assert_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "score > 0", "rejected"),
        expected,
    )
    assert model.languages == tuple(SYLLABLES)
    assert identify_language(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("lang", "predicted"), [(None, "und"), ("aa", "aa")])
def test_trains_with_no_labels_or_single_class(spark, lang, predicted):
    docs = make_documents(spark, [(1, "theron", lang), (2, "...", lang)])
    predictions_df = identify_language(docs, train_language_classifier(docs, steps=500))
    assert_rows(
        predictions_df.select("lang_pred", "rejected"),
        [(predicted, False), ("und", True)],
    )


def test_report_is_accurate_on_held_out_documents_without_label_leakage(
    spark, city_dir, tmp_path
):
    docs = pq.read_table(f"{city_dir}/documents.parquet").to_pylist()
    held_out_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if crc32(str(doc["doc_id"]).encode()) % 4 == 2
    }
    rows = queries.language_predictions(spark, city_dir).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out_labels.keys()
    assert (
        np.mean(
            [
                row.lang_pred == held_out_labels[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        >= 0.98
    )
    assert np.mean([row.rejected for row in rows]) <= 0.01

    masked_docs = [
        (
            doc | {"lang": "xx", "source": None}
            if doc["doc_id"] in held_out_labels
            else doc
        )
        for doc in reversed(docs)
    ]
    pq.write_table(pa.Table.from_pylist(masked_docs), tmp_path / "documents.parquet")
    assert_rows(queries.language_predictions(spark, str(tmp_path)), rows)
