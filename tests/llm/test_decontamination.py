"""Tests for block-max WAND search and contamination detection on synthetic benchmark items."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from ridegap.llm import queries
from ridegap.llm.arrays import RaggedArray
from ridegap.llm.bm25 import BlockMaxIndex, compute_term_weights
from ridegap.llm.decontamination import (
    LeakRules,
    as_completion_items,
    drop_contaminated,
    find_leaks,
)
from tests.builders import table
from tests.comparison import assert_rows, assert_same_rows
from tests.llm.corpus import make_documents, prose, with_conflicting_columns

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("block_entries", [1, 8, 1000])
@pytest.mark.parametrize("threshold", [0.1, 0.5, 1.0])
def test_search_matches_exhaustive_scoring(block_entries, threshold):
    rng = np.random.default_rng(1)
    weights = rng.random((90, 60)) * (rng.random((90, 60)) < 0.1)
    weights[:, 0] += 0.01
    weights /= weights.sum(axis=1, keepdims=True)
    entries, terms = np.nonzero(weights)
    index = BlockMaxIndex(
        RaggedArray.of_sizes(terms, np.bincount(entries)),
        weights[entries, terms],
        block_entries,
    )
    sizes = rng.integers(0, 90, 60)
    query_terms = RaggedArray.of_sizes(rng.integers(0, 70, sizes.sum()), sizes)
    scores = (
        np.array([np.isin(np.arange(60), row) for row in query_terms.rows()])
        @ weights.T
    )
    expected = [
        (query, entry, scores[query, entry])
        for query, entry in zip(*np.nonzero(scores >= threshold - 1e-9))
    ]
    assert expected
    assert_same_rows(
        list(
            index.search(
                RaggedArray(
                    index.number_terms(query_terms.values), query_terms.offsets
                ),
                threshold,
            )
        ),
        expected,
    )


def test_term_weights_match_normalized_bm25(spark):
    entries = table(spark, "entry int, terms array<bigint>", [(1, [7, 7, 8]), (2, [8])])
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    rare = math.log(2) * 2 * 2.2 / (2 + length_norm)
    common = math.log(1.2) * 2.2 / (1 + length_norm)
    expected = [
        (1, 7, rare / (rare + common)),
        (1, 8, common / (rare + common)),
        (2, 8, 1.0),
    ]
    assert_rows(
        compute_term_weights(entries).selectExpr("entry", "inline(postings)"), expected
    )


@pytest.mark.parametrize("shard_words", [400, 10**6])
def test_finds_leaks_regardless_of_position_and_formatting(spark, shard_words):
    rng = random.Random(2)
    items = [
        (i, prose(rng, word_count), prose(rng, 3))
        for i, word_count in enumerate([12, 30, 48, 49, 200] * 3)
    ]
    rows, expected = [], []
    for doc_id in range(120):
        item_id, question, answer = items[doc_id % len(items)]
        reformatted = f"{question}? {answer}".upper().replace(
            " ", rng.choice([" ", ",\n", "\u00a0— "])
        )
        rows.append(
            (
                doc_id,
                f"{prose(rng, doc_id)} “{reformatted}” {prose(rng, rng.choice([0, 70]))}",
            )
        )
        rows.append(
            (-1 - doc_id, " ".join(rng.sample(question.split(), len(question.split()))))
        )
        expected.append((doc_id, item_id, 1.0, 1.0, 1.0))
    leaks = find_leaks(
        make_documents(spark, rows),
        table(spark, ITEMS_SCHEMA, items),
        LeakRules(shard_words=shard_words),
    )
    assert_rows(leaks.drop("text_hash"), expected)


def test_leak_verification_handles_partial_matches_nulls_and_duplicates(spark):
    rng = random.Random(3)
    question, answer = prose(rng, 20), prose(rng, 20)
    items = [
        (1, "what is six times nine", "forty two"),
        (2, question, answer),
        (2, question, answer),
    ]
    items += [(None, question, None), (4, None, None), (5, "what is", "")]
    reworded = " ".join(
        "other" if i == 10 else word for i, word in enumerate(question.split())
    )
    clean = [
        (1, "What is six times nine? Fifty-four."),
        (2, None),
        (3, ""),
        (None, "forty two"),
        (6, "fine"),
    ]
    contaminated = [*[(None, "What is six times nine? Forty-two.")] * 2, (5, reworded)]
    contaminated.append((6, f"{prose(rng, 90_000)} {answer}"))
    docs = with_conflicting_columns(
        make_documents(spark, clean + contaminated)
    ).withColumnRenamed("form", "text_hash")
    leaks = find_leaks(
        docs, with_conflicting_columns(table(spark, ITEMS_SCHEMA, items))
    )
    expected = [
        (None, 1, 1.0, 1.0),
        (5, 2, 0.95, 0.0),
        (5, None, 0.95, None),
        (6, 2, 0.0, 1.0),
    ]
    assert_rows(leaks.drop("text_hash", "score"), expected)
    clean_df = drop_contaminated(docs, leaks)
    assert clean_df.columns == docs.columns
    assert_rows(clean_df.select("doc_id", "text"), clean)


def test_ignores_answer_words_far_from_retrieved_passages(spark):
    rng = random.Random(4)
    question = "what is six times nine minus twelve"
    filler = prose(rng, 1000)
    far = f"{question} {filler} forty two {filler} {question}"
    near = f"{question} {filler} {question} forty two"
    leaks = find_leaks(
        make_documents(spark, [(1, far), (2, near)]),
        table(spark, ITEMS_SCHEMA, [(7, question, "forty two")]),
    )
    assert_rows(leaks.select("doc_id", "item_id"), [(2, 7)])


def test_deduplicates_leaks_when_document_repeats_benchmark(spark):
    rng = random.Random(5)
    items = [(item_id, prose(rng, 30), prose(rng, 5)) for item_id in range(1500)]
    dump = " ".join(f"{question} {answer}" for _, question, answer in items * 2)
    leaks = find_leaks(
        make_documents(spark, [(1, dump)]), table(spark, ITEMS_SCHEMA, items)
    )
    assert_rows(
        leaks.select("item_id", "question_overlap", "answer_overlap"),
        [(item[0], 1.0, 1.0) for item in items],
    )


def test_empty_tables_have_no_leaks(spark):
    docs = make_documents(spark, [(1, "a b c d e")])
    items = table(spark, ITEMS_SCHEMA, [(1, "a b c d", "e")])
    assert find_leaks(docs.limit(0), items).collect() == []
    assert drop_contaminated(docs, find_leaks(docs, items.limit(0))).count() == 1


def test_text_items_are_split_into_prompt_and_completion(spark):
    benchmark = table(
        spark,
        "item_id bigint, text string",
        [(1, "a b\nc d e f g h"), (2, "a"), (3, None)],
    )
    assert_rows(
        as_completion_items(benchmark),
        [(1, "a b c d e f", "g h"), (2, "a", ""), (3, "", "")],
    )


def test_report_flags_only_contaminated_documents(spark, city_dir):
    def read_normalized_texts(table_name: str) -> dict:
        rows = pq.read_table(f"{city_dir}/{table_name}.parquet").to_pylist()
        return {
            next(iter(row.values())): " ".join(
                ["", *re.findall(r"\w+", row["text"].lower()), ""]
            )
            for row in rows
        }

    items = read_normalized_texts("benchmark")
    item_ids_by_doc = {
        doc_id: [str(item_id) for item_id in items if items[item_id] in text]
        for doc_id, text in read_normalized_texts("documents").items()
    }
    assert any(item_ids_by_doc.values())
    report = queries.benchmark_leaks(spark, city_dir).select(
        "doc_id", "contaminated", "n_items", "item_ids"
    )
    assert_rows(
        report,
        [
            (doc_id, bool(ids), len(ids), ",".join(ids))
            for doc_id, ids in item_ids_by_doc.items()
        ],
    )
