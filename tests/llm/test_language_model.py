"""Tests for the GRU language model: parity with a token-by-token reference, gradients and held-out scores."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegap.llm import gru, language_model, queries, sql
from ridegap.llm.arrays import RaggedArray
from ridegap.llm.language_model import score_documents, train_language_model
from ridegap.llm.training import softmax
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    split_ascii_words,
    make_documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def network() -> gru.Network:
    template = gru.Network.from_counts(1000 // np.arange(1, 21), hidden=5, classes=6)
    return template.with_values(
        np.random.default_rng(1).normal(0, 0.7, len(template.flattened()))
    )


def reference_log_likelihood(network: gru.Network, tokens: list[int]) -> float:
    weights = network.parameters
    class_starts = network.class_starts
    state, total = np.zeros(network.hidden), 0.0
    for previous, token in zip([gru.END, *tokens], tokens):
        input_proj = np.split(
            weights["input"] @ weights["embedding"][previous] + weights["bias"][:, 0], 3
        )
        hidden_proj = np.split(weights["recurrent"] @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        ) + update * state
        class_logits, token_logits = np.split(
            weights["output"] @ np.append(state, 1), [len(class_starts) - 1]
        )
        conditional_probs = map(softmax, np.split(token_logits, class_starts[1:-1]))
        total += math.log(
            np.concatenate(
                [
                    class_prob * token_probs
                    for class_prob, token_probs in zip(
                        softmax(class_logits), conditional_probs
                    )
                ]
            )[token]
        )
    return total


@pytest.mark.parametrize("window", [1, 7, 10_000])
def test_hidden_state_persists_across_windows(network, monkeypatch, window):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", window)
    rng = random.Random(2)
    sequences = [
        [*rng.choices(range(1, 20), k=length), gru.END] for length in (3, 0, 150, 3, 40)
    ]
    scores = network.log_likelihoods(
        RaggedArray.of_sizes(np.concatenate(sequences), list(map(len, sequences)))
    )
    assert scores == pytest.approx(
        [reference_log_likelihood(network, tokens) for tokens in sequences]
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(3)
    sequences = [[4, 19, 0], [7, 7, 1, 0], [12, 2, 9, 15, 3, 5, 0]]
    targets = np.concatenate(sequences).reshape(2, 7)
    gradients, _ = network.gradients(
        np.roll(targets, 1, axis=1).T.copy(), targets.T.copy(), np.zeros((5, 2))
    )

    def compute_loss(name: str, perturbation: np.ndarray) -> float:
        perturbed = gru.Network(
            network.parameters | {name: network.parameters[name] + perturbation},
            network.class_starts,
        )
        return -sum(reference_log_likelihood(perturbed, tokens) for tokens in sequences)

    for name, gradient in gradients.items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        assert compute_loss(name, perturbation) - compute_loss(
            name, -perturbation
        ) == pytest.approx(2 * np.vdot(gradient, perturbation), rel=1e-5)


def test_averaged_replicas_learn_word_order(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_AVERAGED_AT_ONCE", 2)
    cyclic_texts = [
        " ".join(f"w{(start + step) % 12}" for step in range(150 + start % 97))
        for start in range(1500)
    ]
    model = train_language_model(
        make_documents(spark, list(enumerate(cyclic_texts))).repartition(5)
    )
    shuffled_text = " ".join(random.Random(4).sample(cyclic_texts[0].split(), 150))
    scored = score_documents(
        make_documents(spark, [(1, cyclic_texts[0]), (2, shuffled_text)]), model
    )
    ordered, shuffled = scored.orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > 0.5 * ordered.base_score
        and shuffled.score < shuffled.base_score
    )


def test_edge_case_rows_get_exact_counts_regardless_of_lexicon_size(spark):
    rng = random.Random(5)
    train_texts = [None, "", "A a\x0bÉ é", *[prose(rng, 300)] * 2, prose(rng, 300)]
    counts = Counter(
        token for text in train_texts for token in [*split_ascii_words(text), ""]
    )
    rows = [
        (1, None),
        (None, " \n"),
        (2, "a É unseen"),
        (2, "a É unseen"),
        (2, train_texts[3]),
        (3, prose(rng, 30_000)),
    ]
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_ascii_words(text), ""]]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                "extra",
                len(token_counts),
                np.count_nonzero(token_counts),
                base_score,
            )
        )

    scores = []
    for lexicon_words in (10, 10_000):
        docs = with_conflicting_columns(
            make_documents(spark, list(enumerate(train_texts)))
        )
        model = train_language_model(
            docs, predicted_words=5, lexicon_words=lexicon_words
        )
        scored = score_documents(
            with_conflicting_columns(make_documents(spark, rows)), model
        )
        assert_rows(
            scored.select("doc_id", "word", "n_tokens", "n_known", "base_score"),
            expected,
        )
        scores.append(sorted(row.score for row in scored.collect()))
    assert scores[0] == pytest.approx(scores[1]) and scores[0][-1] < 0


def test_untrained_network_matches_unigram_model(spark):
    docs = make_documents(
        spark, [(doc_id, prose(random.Random(doc_id), 50)) for doc_id in range(9)]
    )
    model = train_language_model(
        docs.filter("doc_id < 6"), predicted_words=20, passes=0, warm_up_rows=0
    )
    assert all(
        row.score == pytest.approx(row.base_score)
        for row in score_documents(docs, model).collect()
    )


def test_empty_tables(spark):
    model = train_language_model(make_documents(spark, []))
    assert score_documents(make_documents(spark, []), model).collect() == []
    (row,) = score_documents(make_documents(spark, [(1, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0


def test_report_matches_reference_sql_and_beats_unigram_baseline_on_held_out_text(
    spark, city_dir
):
    report = queries.language_model_scores(spark, city_dir)
    assert_matches_sql(report.drop("score"), city_dir, sql.UNIGRAM_SCORES)
    score, base_score = (
        report.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert 0.98 * base_score < score < 0
