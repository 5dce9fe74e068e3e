"""Test secret detection rules against reference regexes and the classifier on unseen findings.

All credentials in this file are fake test values.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridegap.llm import char_cnn, queries, secret_scan
from ridegap.llm.secret_examples import FINDING_SCHEMA, _FindingGenerator
from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.corpus import make_documents, prose, with_conflicting_columns

HEX = "0123456789abcdef01234567"
FRAGMENTS = [
    *"\"' :=\n😀é.a0ſ",
    "token",
    "PassWord",
    "api_key",
    "ſecret",
    "AKIA",
    "ABCDEFGH23456789",
    HEX,
    HEX[:12],
]
REFERENCE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def find_rule_spans(text: str, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark) -> secret_scan.SecretClassifier:
    return secret_scan.train_secret_classifier(
        secret_scan.build_seed_findings(make_documents(spark, []))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    parameters = {
        name: values.astype(float)
        for name, values in char_cnn._init_parameters(rng).items()
    }
    codes = rng.integers(128, size=(4, 80))
    labels = np.array([1.0, 0, 0, 1])

    def compute_loss(overrides: dict) -> float:
        logits = char_cnn._ForwardPass(parameters | overrides, codes).logits
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in (
        char_cnn._ForwardPass(parameters, codes).gradients(labels).items()
    ):
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss(
            {name: parameters[name] + perturbation}
        ) - compute_loss({name: parameters[name] - perturbation})
        assert loss_delta == pytest.approx(
            2 * np.vdot(gradient, perturbation), rel=1e-4
        )


def test_classifier_meets_recall_target_and_is_calibrated_on_unseen_findings(model):
    findings = [
        _FindingGenerator(seed).finding(seed % 2 == 0)
        for seed in range(10**6, 10**6 + 3000)
    ]
    labels = np.array([finding.pop("is_secret") for finding in findings])
    probabilities = model.probabilities(
        [tuple(finding.values()) for finding in findings]
    )
    assert (probabilities[labels] >= model.threshold).mean() >= 0.98
    assert (probabilities[~labels] >= model.threshold).mean() <= 0.05
    assert (
        abs(probabilities.mean() - 0.5) < 0.01
        and np.mean((probabilities - labels) ** 2) < 0.02
    )


def test_higher_recall_target_lowers_threshold():
    probabilities = np.linspace(0, 1, 10_001)
    assert [
        secret_scan._recall_threshold(probabilities, recall) for recall in (0.3, 0.9, 1)
    ] == pytest.approx([0.5, 0.094, 0])


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_scan_preserves_all_rule_spans(model, text):
    ((spans,),) = model.scan(pa.array([text]))
    assert [span[:3] for span in spans if span[0] != "model"] == find_rule_spans(text)


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_scan_preserves_all_rule_spans_with_whole_matches(model, text):
    ((spans,),) = model.scan(pa.array([text]), whole_matches=True)
    assert [span[:3] for span in spans if span[0] != "model"] == find_rule_spans(
        text, whole_matches=True
    )


def test_whole_assignment_match_starts_at_key_name(spark, model):
    docs = make_documents(
        spark, [(1, f"😀 Token = '{HEX}' passwd=short"), (2, f"{HEX}apikey:hunter22")]
    )
    findings_df = secret_scan.find_secrets(docs, model, whole_matches=True).select(
        "doc_id", F.inline("secrets")
    )
    expected = [
        (1, "assign", 2, 35),
        (1, "hex", 11, 35),
        (2, "hex", 0, 25),
        (2, "assign", 24, 39),
    ]
    assert_rows(findings_df.filter("kind != 'model'").drop("probability"), expected)


def test_classifier_uses_context_to_detect_secrets_missed_by_rules(model):
    key = "q8ZrT2mXw9Lk4VbN7sYc1HdF"
    secrets = {f"use ghp_{key} now": f"ghp_{key}", f"Authorization: Bearer {key}": key}
    secrets["db://me:Tr0ub4dor9@h.io"] = "Tr0ub4dor9"
    non_secrets = [
        "card 4929173650284417 was used",
        "id: 6f1c2a9e-04b7-4c1d-9a3e-77d2b5c8e901",
    ]
    non_secrets += ["see docs/setup/page-2.html", f"data:image/png;base64,{key}{key}"]
    (spans_per_text,) = model.scan(pa.array([*secrets, *non_secrets]))
    assert [
        [text[start:end] for _, start, end, _ in spans]
        for text, spans in zip(secrets, spans_per_text)
    ] == [[value] for value in secrets.values()]
    assert spans_per_text[len(secrets) :] == [[]] * 4


def test_scans_and_redacts_edge_case_rows_without_truncation(spark, model):
    long_text = prose(random.Random(1), 100_000)
    cases = [
        (None, None),
        ("", ""),
        (f"😀 token='{HEX}' and {HEX}", "😀 token='[SECRET]' and [SECRET]"),
        (f"secret=xx{HEX}yy", "secret=[SECRET]"),
        (f"{long_text} passwd: hunter22", f"{long_text} passwd: [SECRET]"),
        *[(HEX * 5000, "[SECRET]")] * 2,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [(None, text) for text, _ in cases])
    )
    scanned_df = secret_scan.find_secrets(
        docs.withColumn("_redacted", F.col("text")), model
    )
    redacted_df = secret_scan.redact_secrets(scanned_df, model)
    assert_rows(
        redacted_df.filter("n_secrets = size(secrets)").select("_redacted", "text"),
        cases,
    )
    assert secret_scan.find_secrets(make_documents(spark, []), model).collect() == []
    assert secret_scan.redact_secrets(make_documents(spark, []), model).collect() == []


def test_redacts_every_key_in_long_document(spark, model):
    docs = make_documents(spark, [(1, f"é {HEX}\n" * 30_000)])
    redacted_df = secret_scan.redact_secrets(docs, model, mark="*")
    assert_rows(redacted_df.select("text", "n_secrets"), [("é *\n" * 30_000, 30_000)])


def test_training_requires_both_classes(spark):
    only_secrets = table(
        spark, FINDING_SCHEMA, [(None, str(i), None, True) for i in range(9)]
    )
    with pytest.raises(ValueError, match="at least five"):
        secret_scan.train_secret_classifier(only_secrets)


def test_report_matches_reference_rule_spans_for_every_document(spark, city_dir):
    expected = []
    for doc in pq.read_table(f"{city_dir}/documents.parquet").to_pylist():
        spans = find_rule_spans(doc["text"], whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows(queries.secret_findings(spark, city_dir), expected)
