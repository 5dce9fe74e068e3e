"""Secret detection using regex rules and a character-level CNN that scores each candidate in context."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.llm.batches import add_columns, unique_column_name, text_or_empty
from ridegap.llm.char_cnn import (
    CHARS_AFTER,
    CHARS_BEFORE,
    CharNetwork,
    ValueWithContext,
)
from ridegap.llm.secret_examples import FINDING_SCHEMA, generate_synthetic_findings
from ridegap.llm.training import bounded_sample, excerpt, sigmoid
from ridegap.workspace import materialize

MODEL_KIND = "model"
_TRAINING_VALUE_BYTES = 400


class _Pattern(NamedTuple):
    """A regex that extracts ``value`` groups of at least ``shortest`` characters from leftmost non-overlapping matches.

    ``hint`` is a fast, single-pass Arrow prefilter. It must match every text that contains such a value.
    """

    hint: str
    expression: str
    shortest: int

    def spans(self, texts: pa.Array) -> Iterator[tuple[tuple[int, int, int], int]]:
        """Yield each value's ``(row, start, end)`` span and the start offset of its full match."""
        find_matches = re.compile(self.expression, re.ASCII).finditer
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.hint)
        ).to_pylist():
            for match in find_matches(texts[row].as_py()):
                start, end = match.span("value")
                if end - start >= self.shortest:
                    yield (row, start, end), match.start()


# Always reported, regardless of the model score: credential assignments, access key ids and long hex strings.
RULES = {
    "assign": _Pattern(
        r"(?i)password|passwd|secret|token|api_?key",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": _Pattern("AKIA", r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": _Pattern("[0-9a-f]{24}", r"(?P<value>[0-9a-f]{24,})", 24),
}
# Candidates for the model to score: long tokens with a digit or camel case, any assigned value, and URL passwords.
_CANDIDATE_PATTERNS = (
    _Pattern(
        r"[0-9]|[a-z][A-Z]",
        r"(?<![\w+/.-])(?=[\w+/.-]{16})(?=[\w+/.-]*?(?:\d|[a-z][A-Z]))(?P<value>[\w+/.-]*[\w+/-]=*)",
        16,
    ),
    _Pattern(
        r"[:=]", r"""(?<=[\w"']) ?[:=] ?["']?(?!//)(?P<value>[^\s"',;&<>=@]+)""", 6
    ),
    _Pattern(r"://", r"://[^\s/:@]*:(?P<value>[^\s/@]+)@", 4),
)


class _Candidate(NamedTuple):
    row: int
    kind: str
    start: int
    end: int
    in_context: ValueWithContext
    match_start: int


def _find_candidates(texts: pa.Array) -> list[_Candidate]:
    """Return rule matches and model candidates, sorted by row, start, kind (as declared) and descending length."""
    matches = [
        (span, kind, match_start)
        for kind, rule in RULES.items()
        for span, match_start in rule.spans(texts)
    ]
    model_spans = {
        span for pattern in _CANDIDATE_PATTERNS for span, _ in pattern.spans(texts)
    } - {span for span, *_ in matches}
    matches += [
        (span, MODEL_KIND, span[1]) for span in sorted(model_spans, reverse=True)
    ]
    text_by_row = {row: texts[row].as_py() for row in {span[0] for span, *_ in matches}}
    candidates = []
    for (row, start, end), kind, match_start in sorted(
        matches, key=lambda match: match[0][:2]
    ):
        text = text_by_row[row]
        in_context = (
            text[max(start - CHARS_BEFORE, 0) : start],
            text[start:end],
            text[end : end + CHARS_AFTER],
        )
        candidates.append(_Candidate(row, kind, start, end, in_context, match_start))
    return candidates


@dataclass(frozen=True)
class SecretClassifier:
    """A trained network with its Platt scaling parameters (``slope``, ``shift``) and probability threshold."""

    network: CharNetwork
    slope: float
    shift: float
    threshold: float

    def probabilities(self, inputs: list[ValueWithContext]) -> np.ndarray:
        return sigmoid(self.slope * self.network.logits(inputs) + self.shift)

    def scan(self, texts: pa.Array, whole_matches: bool = False) -> list:
        candidates = _find_candidates(texts)
        if whole_matches:
            expanded = (
                candidate._replace(start=candidate.match_start)
                for candidate in candidates
            )
            candidates = sorted(
                expanded, key=lambda c: (c.row, c.start, c.kind == MODEL_KIND)
            )
        probabilities = self.probabilities(
            [candidate.in_context for candidate in candidates]
        )
        findings = [[] for _ in range(len(texts))]
        max_end_by_row = [0] * len(texts)
        for (row, kind, start, end, *_), probability in zip(candidates, probabilities):
            if kind != MODEL_KIND or (
                probability >= self.threshold and end > max_end_by_row[row]
            ):
                findings[row].append((kind, start, end, probability))
                max_end_by_row[row] = max(max_end_by_row[row], end)
        return [findings]


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to Platt's smoothed targets by Newton's method and return the slope and intercept."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - targets)
        )
    return coefficients


def _recall_threshold(secret_probabilities: np.ndarray, recall: float) -> float:
    """Return a threshold of 0.5, or lower if needed to reach ``recall`` with a margin of two standard errors."""
    expected_misses = len(secret_probabilities) * (1 - recall)
    allowed_misses = max(
        math.floor(expected_misses - 2 * math.sqrt(expected_misses * recall)), 0
    )
    return min(0.5, float(np.sort(secret_probabilities)[allowed_misses]))


def train_secret_classifier(
    findings: DataFrame,
    recall: float = 0.98,
    sample_rows: int = 16_000,
    steps: int = 600,
) -> SecretClassifier:
    """Train a classifier on up to ``sample_rows`` distinct labelled findings (``before, value, after, is_secret``).

    A fifth of each class is held out to calibrate the probabilities and choose a threshold that
    meets the target ``recall``. Null strings are treated as empty and unlabelled rows are ignored.
    Raises ``ValueError`` if either class has fewer than five findings.
    """
    examples_df = findings.select(
        F.right(text_or_empty("before"), F.lit(CHARS_BEFORE)).alias("before"),
        excerpt(text_or_empty("value"), _TRAINING_VALUE_BYTES).alias("value"),
        F.left(text_or_empty("after"), F.lit(CHARS_AFTER)).alias("after"),
        F.col("is_secret").cast("boolean"),
    )
    sample = sorted(
        bounded_sample(examples_df, sample_rows, by="is_secret").collect(),
        key=lambda row: row.is_secret,
    )
    inputs = [row[:3] for row in sample]
    labels = np.array([row.is_secret for row in sample], bool)
    if min(labels.sum(), (~labels).sum()) < 5:
        raise ValueError(
            "training needs at least five secrets and five harmless findings"
        )
    train_idx = np.flatnonzero(np.arange(len(sample)) % 5)
    network = CharNetwork.fit(
        [inputs[row] for row in train_idx],
        labels[train_idx],
        steps,
        np.random.default_rng(0),
    )
    logits = network.logits(inputs[::5])
    labels = labels[::5]
    slope, shift = _fit_platt_scaling(logits, labels)
    return SecretClassifier(
        network,
        slope,
        shift,
        _recall_threshold(sigmoid(slope * logits[labels] + shift), recall),
    )


def _extract_high_confidence_findings(texts: pa.Array) -> list:
    findings = [[] for _ in range(len(texts))]
    for row, kind, _, _, (before, value, after), _ in _find_candidates(texts):
        if (
            kind in ("assign", "access")
            and len(value) >= 16
            and any(map(str.isdigit, value))
        ):
            findings[row].append((before, value, after, True))
        elif kind == MODEL_KIND and value.isdigit() and not {":", "="} & set(before):
            findings[row].append((before, value, after, False))
    return [findings]


def build_seed_findings(docs: DataFrame, corpus_rows: int = 2000) -> DataFrame:
    """Build training data for an unlabelled corpus from synthetic examples and high-confidence corpus findings.

    At most ``corpus_rows`` findings come from the corpus. Long keys matched by the ``assign`` or ``access``
    rule are labelled as secrets, and plain numbers in prose as non-secrets.
    """
    schema = f"findings array<struct<{FINDING_SCHEMA}>>"
    scanned_df = add_columns(
        docs.select("text"),
        text_or_empty("text"),
        _extract_high_confidence_findings,
        schema,
    )
    sample_df = bounded_sample(
        materialize(scanned_df.select(F.inline("findings")), "evident"),
        corpus_rows,
        by="is_secret",
    )
    return materialize(
        generate_synthetic_findings(docs.sparkSession).union(sample_df), "findings"
    )


def find_secrets(
    docs: DataFrame,
    model: SecretClassifier,
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Scan each text in full and add ``secrets``, an array of ``kind, start, end, probability`` structs.

    The array contains every :data:`RULES` match, plus any other candidate (kind ``model``) that meets the
    threshold and is not contained in an earlier span. Offsets are zero-based code points, end exclusive.
    Spans are sorted by start, then by kind in declaration order. Null or empty text gives an empty array.

    :param whole_matches: if true, rule spans cover the full regex match, so an assignment starts
        at its credential keyword. Otherwise they cover only the secret value.
    """
    schema = (
        "secrets array<struct<kind string, start int, end int, probability double>>"
    )
    return add_columns(
        docs,
        text_or_empty(text_col),
        partial(model.scan, whole_matches=whole_matches),
        schema,
    )


def _redact_spans(text: str, findings: list[tuple], mark: str) -> str:
    segments, max_end = [], 0
    for _, start, end, _ in findings:
        if start >= max_end:
            segments.append(text[max_end:start])
        max_end = max(max_end, end)
    return mark.join([*segments, text[max_end:]])


def redact_secrets(
    docs: DataFrame,
    model: SecretClassifier,
    text_col: str = "text",
    mark: str = "[SECRET]",
) -> DataFrame:
    """Replace the spans reported by :func:`find_secrets` with ``mark``, merging overlaps, and add ``n_secrets``.

    Texts without secrets, including nulls, are left unchanged and are not serialized back from Python.
    Runtime is linear in the text length, regardless of the number of secrets.
    """

    def redact_batch(texts: pa.Array) -> list:
        (findings,) = model.scan(texts)
        redacted = [
            _redact_spans(texts[row].as_py(), spans, mark) if spans else None
            for row, spans in enumerate(findings)
        ]
        return [redacted, list(map(len, findings))]

    redacted_col = unique_column_name(docs, "redacted")
    scanned_df = add_columns(
        docs,
        text_or_empty(text_col),
        redact_batch,
        f"{redacted_col} string, n_secrets bigint",
    )
    return scanned_df.withColumn(text_col, F.coalesce(redacted_col, text_col)).drop(
        redacted_col
    )
