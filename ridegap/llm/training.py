"""Shared training utilities: bounded sampling, activation functions and an optimizer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CLASSES = 1000

Parameters = dict[str, np.ndarray]


def bounded_sample(df: DataFrame, limit: int, by: str | None = None) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` distinct rows, selected and ordered by row hash.

    If ``by`` is set, the sample is stratified with an equal quota for each non-null value of that column. Rows
    are filtered before the shuffle, so only about ``limit`` are shuffled, regardless of the partition count.
    """
    label = F.lit("") if by is None else F.col(by).cast("string")
    counts = df.filter(label.isNotNull()).groupBy(label).count().take(MAX_CLASSES + 1)
    if len(counts) > MAX_CLASSES:
        raise ValueError(
            f"{by} has more than {MAX_CLASSES} values, which is too many for a class label"
        )
    if not counts or not limit:
        return df.limit(0)
    fractions = F.create_map(
        *(
            F.lit(item)
            for name, count in counts
            for item in (name, limit / len(counts) / count)
        )
    )
    sample_key = (
        F.pmod(F.xxhash64(*df.columns), F.lit(2**53))
        / 2**53
        / F.try_element_at(fractions, label)
    )
    return (
        df.filter(sample_key < 1)
        .distinct()
        .orderBy(sample_key, *df.columns)
        .limit(limit)
    )


def excerpt(text: Column, max_bytes: int) -> Column:
    """Extract up to ``max_bytes`` bytes at an offset derived from the text's hash. Either end may split a character."""
    num_offsets = F.greatest(F.octet_length(text) - max_bytes + 1, F.lit(1))
    return F.substring(
        text.cast("binary"),
        F.pmod(F.xxhash64(text), num_offsets).cast("int") + 1,
        max_bytes,
    ).cast("string")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * logits) + 0.5


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: Parameters):
        self.parameters = parameters
        self.means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self.squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self.steps = 0

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            first_moment = self.means[name]
            second_moment = self.squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self.parameters[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
