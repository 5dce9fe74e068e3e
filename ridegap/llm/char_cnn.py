"""A character-level CNN that scores a string together with its left and right context.

Characters are embedded and convolved. The feature maps are max-pooled separately over the left
context, the string and the right context, and one hidden layer maps them to a logit (Kim, 2014;
Saxe and Berlin, 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ridegap.llm.arrays import RaggedArray
from ridegap.llm.training import Adam, Parameters, sigmoid

CHARS_BEFORE, CHARS_AFTER = 28, 12
_VALUE_CHARS = 40
_KERNEL = 5
_EMBEDDING = 12
_FILTERS = 40
_HIDDEN = 32
# Each convolution position is assigned to the pooling region of its center character.
_REGIONS = (
    slice(0, CHARS_BEFORE - 2),
    slice(CHARS_BEFORE - 2, -CHARS_AFTER + 2),
    slice(-CHARS_AFTER + 2, None),
)
_BATCH_SIZE = 64

ValueWithContext = tuple[str, str, str]


def _encode_windows(samples: Sequence[ValueWithContext]) -> RaggedArray:
    """Encode samples as fixed-width windows of character codes, using as many as needed to cover each value."""
    rows, counts = [], []
    for before, value, after in samples:
        left, right = before[-CHARS_BEFORE:].rjust(CHARS_BEFORE, "\0"), after[
            :CHARS_AFTER
        ].ljust(CHARS_AFTER, "\0")
        last_start = max(len(value) - _VALUE_CHARS, 0)
        starts = [*range(0, last_start, _VALUE_CHARS), last_start]
        rows += [
            left + value[start : start + _VALUE_CHARS].ljust(_VALUE_CHARS, "\0") + right
            for start in starts
        ]
        counts.append(len(starts))
    codes = np.minimum(
        np.frombuffer("".join(rows).encode("utf-32-le"), "<u4"), 127
    ).astype(np.uint8)
    return RaggedArray.of_sizes(
        codes.reshape(-1, CHARS_BEFORE + _VALUE_CHARS + CHARS_AFTER), counts
    )


def _init_parameters(rng: np.random.Generator) -> Parameters:
    # Initialize embeddings close together within each character class (digit, lowercase, uppercase),
    # so rare characters do not have to be learned individually.
    char_classes = np.array(
        [
            char.isdigit() + 2 * char.islower() + 3 * char.isupper()
            for char in map(chr, range(128))
        ]
    )
    noise_scale = np.where(char_classes == 0, 1.0, 0.5)[:, None]
    shapes = {
        "kernel": (_KERNEL * _EMBEDDING, _FILTERS),
        "hidden": (3 * _FILTERS, _HIDDEN),
        "output": (_HIDDEN, 1),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {f"{name}_bias": np.zeros(shape[1]) for name, shape in shapes.items()}
    weights["embedding"] = 0.7 * rng.normal(size=(4, _EMBEDDING))[
        char_classes
    ] + noise_scale * rng.normal(size=(128, _EMBEDDING))
    return {name: array.astype(np.float32) for name, array in weights.items()}


class _ForwardPass:
    """A forward pass over a batch of windows that caches activations for backpropagation."""

    def __init__(self, parameters: Parameters, codes: np.ndarray):
        self.parameters, self.codes = parameters, codes
        embedded = parameters["embedding"].take(codes, axis=0).reshape(len(codes), -1)
        self.patches = sliding_window_view(embedded, _KERNEL * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ].copy()
        self.responses = self.patches @ parameters["kernel"]
        self.peaks = np.stack(
            [self.responses[:, region].max(axis=1) for region in _REGIONS], axis=1
        )
        self.pooled = np.maximum(self.peaks + parameters["kernel_bias"], 0).reshape(
            len(codes), -1
        )
        self.hidden = np.maximum(
            self.pooled @ parameters["hidden"] + parameters["hidden_bias"], 0
        )
        self.logits = (self.hidden @ parameters["output"] + parameters["output_bias"])[
            :, 0
        ]

    def gradients(self, labels: np.ndarray) -> Parameters:
        """Compute the gradients of the mean cross-entropy loss."""
        weights = self.parameters
        grad_logits = ((sigmoid(self.logits) - labels) / len(labels))[:, None]
        grad_hidden = grad_logits @ weights["output"].T * (self.hidden > 0)
        grad_peaks = (grad_hidden @ weights["hidden"].T * (self.pooled > 0)).reshape(
            self.peaks.shape
        )
        grad_responses = np.zeros_like(self.responses)
        for region_idx, region in enumerate(_REGIONS):
            max_indices = self.responses[:, region].argmax(axis=1, keepdims=True)
            np.put_along_axis(
                grad_responses[:, region],
                max_indices,
                grad_peaks[:, region_idx, None],
                axis=1,
            )
        grad_embedded = np.zeros((*self.codes.shape, _EMBEDDING), grad_responses.dtype)
        for offset, kernel in enumerate(np.split(weights["kernel"], _KERNEL)):
            grad_embedded[:, offset : offset + grad_responses.shape[1]] += (
                grad_responses @ kernel.T
            )
        grad_embedding = [
            np.bincount(self.codes.ravel(), grad, 128)
            for grad in grad_embedded.reshape(-1, _EMBEDDING).T
        ]
        return {
            "embedding": np.stack(grad_embedding, axis=1),
            "kernel": self.patches.reshape(-1, _KERNEL * _EMBEDDING).T
            @ grad_responses.reshape(-1, _FILTERS),
            "kernel_bias": grad_peaks.sum(axis=(0, 1)),
            "hidden": self.pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": self.hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }


@dataclass(frozen=True)
class CharNetwork:
    """A character-level CNN classifier with about 8,000 parameters."""

    parameters: Parameters

    @classmethod
    def fit(
        cls,
        samples: Sequence[ValueWithContext],
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> CharNetwork:
        windows = _encode_windows(samples)
        targets = labels[windows.owners].astype(np.float32)
        # Draw samples uniformly, regardless of how many windows each one has.
        sample_indices = rng.integers(len(samples), size=(steps, _BATCH_SIZE))
        optimizer = Adam(_init_parameters(rng))
        for step, batch in enumerate(
            windows.offsets[sample_indices]
            + rng.integers(windows.sizes[sample_indices])
        ):
            gradients = _ForwardPass(
                optimizer.parameters, windows.values[batch]
            ).gradients(targets[batch])
            optimizer.step(gradients, 0.01 * (1 - step / steps))
        return cls(optimizer.parameters)

    def logits(self, samples: Sequence[ValueWithContext]) -> np.ndarray:
        """Return the maximum logit over the windows of each ``(before, value, after)`` sample."""
        if not samples:
            return np.zeros(0)
        codes, offsets = _encode_windows(samples)
        logits = [
            _ForwardPass(self.parameters, batch).logits
            for batch in np.split(codes, range(_BATCH_SIZE, len(codes), _BATCH_SIZE))
        ]
        return np.maximum.reduceat(np.concatenate(logits), offsets[:-1]).astype(float)
