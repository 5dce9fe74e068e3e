"""Language identification by averaged hashed subword embeddings and a linear softmax.

The model follows Joulin et al., *Bag of Tricks for Efficient Text Classification* (2017). One
extra class represents unknown languages. It is trained on random buckets, because the subwords
of an unseen language hash to effectively random buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sliding_uint64,
    space_padded_bytes,
)
from ridegap.llm.batches import add_columns, iter_slices, text_or_empty
from ridegap.llm.training import bounded_sample, excerpt, softmax

UNDETERMINED = "und"

_SUBWORD_BYTES = (2, 3, 4, 5)
_BUCKET_BITS = 16
_EMBEDDING_DIM = 16
_SLICE_BYTES = 1 << 18
_LOOKUPS_PER_BATCH = 1 << 14
# Map ASCII digits, punctuation and control characters to spaces so they act as word separators.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint8
)

Example = tuple[np.ndarray, int]


def hash_subwords(texts: pa.Array) -> RaggedArray:
    """Return the hash buckets of the 2- to 5-byte n-grams of each text's lower-cased, space-padded words."""
    data, offsets = space_padded_bytes(pc.utf8_lower(texts))
    data = _BYTE_NORMALIZATION_TABLE.take(data)
    is_letter = np.concatenate([data != 32, np.zeros(max(_SUBWORD_BYTES), bool)])
    windows = sliding_uint64(data).copy()
    buckets = np.empty((len(data), len(_SUBWORD_BYTES)), np.uint16)
    is_subword = np.empty(buckets.shape, bool)
    for column, length in enumerate(_SUBWORD_BYTES):
        buckets[:, column] = (windows & (256**length - 1)) * GOLDEN_GAMMA >> (
            64 - _BUCKET_BITS
        )
        letter_masks = [is_letter[shift : shift + len(data)] for shift in range(length)]
        is_subword[:, column] = np.logical_and.reduce(
            letter_masks[1:-1] or [letter_masks[0] | letter_masks[1]]
        )
    return RaggedArray(buckets.ravel(), offsets * len(_SUBWORD_BYTES)).keep(
        is_subword.ravel()
    )


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained classifier of about 4 MB.

    ``sharpness`` and ``half_length`` calibrate its probabilities so that short texts get lower confidence.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 1.0
    threshold: float = 0.0

    def logits(self, buckets: np.ndarray) -> np.ndarray:
        embedding_sum = np.zeros(_EMBEDDING_DIM)
        for start in range(0, len(buckets), _LOOKUPS_PER_BATCH):
            batch = buckets[start : start + _LOOKUPS_PER_BATCH]
            embedding_sum += np.ones(len(batch), np.float32) @ self.embeddings.take(
                batch, axis=0
            )
        return embedding_sum / max(len(buckets), 1) @ self.weights

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities, with one column per language and a final one for the unknown class."""
        return softmax(
            logits * (self.sharpness * lengths / (lengths + self.half_length))[:, None]
        )

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if not self.languages:
            return [
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                ~has_letter,
            ]
        features = hash_subwords(texts)
        lang_probs = self.probabilities(
            np.array([*map(self.logits, features.rows())]), features.sizes
        )[:, :-1]
        predictions = np.where(
            has_letter,
            np.array(self.languages)[lang_probs.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = lang_probs.max(axis=1) * has_letter
        return [predictions, scores, ~has_letter | (scores < self.threshold)]


def _sample_snippets(
    examples: list[Example], unknown_label: int, count: int, rng: np.random.Generator
) -> Iterator[Example]:
    """Yield random spans of the examples, from a word to a full text. About 10% are noise labelled as unknown."""
    for index in rng.integers(len(examples), size=count):
        buckets, label = examples[index]
        length = min(len(buckets), int(16 * 256 ** rng.random()))
        if rng.random() < 0.1:
            yield rng.integers(1 << _BUCKET_BITS, size=length), unknown_label
        else:
            start = rng.integers(len(buckets) - length + 1)
            yield buckets[start : start + length], label


def _run_sgd(
    model: LanguageClassifier,
    examples: list[Example],
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train in place with SGD on cross-entropy loss, one snippet per step, decaying the learning rate to zero."""
    embeddings = model.embeddings
    weights = model.weights
    for step, (buckets, label) in enumerate(
        _sample_snippets(examples, len(model.languages), steps, rng)
    ):
        lr_scale = 1 - step / steps
        bucket_ids, counts = np.unique(buckets, return_counts=True)
        freqs = (counts / len(buckets)).astype(np.float32)
        vectors = embeddings.take(bucket_ids, axis=0)
        mean_embedding = freqs @ vectors
        logit_grad = softmax(mean_embedding @ weights)
        logit_grad[label] -= 1
        # Divide by the squared norm of the frequencies so the mean embedding's step size is independent of text length.
        embeddings[bucket_ids] = vectors - np.outer(
            freqs * (0.5 * lr_scale / (freqs @ freqs)), weights @ logit_grad
        )
        weights -= np.outer(0.002 * lr_scale * mean_embedding, logit_grad)


def _calibrate(
    model: LanguageClassifier, snippets: list[Example], precision: float
) -> LanguageClassifier:
    """Fit the temperature on held-out snippets, then pick the lowest threshold >= 0.5 that reaches ``precision``."""
    logits = np.array([model.logits(buckets) for buckets, _ in snippets])
    lengths, labels = np.array([(len(buckets), label) for buckets, label in snippets]).T

    def log_loss(candidate: LanguageClassifier) -> float:
        return -np.log(
            candidate.probabilities(logits, lengths)[np.arange(len(labels)), labels]
            + 1e-9
        ).mean()

    grid = product(np.geomspace(0.25, 8, 16), (1, 4, 16, 64))
    model = min(
        (
            replace(model, sharpness=sharpness, half_length=length)
            for sharpness, length in grid
        ),
        key=log_loss,
    )
    lang_probs = model.probabilities(logits, lengths)[:, :-1]
    scores = lang_probs.max(axis=1)
    is_correct = lang_probs.argmax(axis=1) == labels
    thresholds = np.linspace(0.5, 0.95, 46)
    valid_thresholds = (
        t
        for t in thresholds
        if is_correct[scores >= t].sum() >= precision * max((scores >= t).sum(), 1)
    )
    return replace(model, threshold=float(next(valid_thresholds, thresholds[0])))


def train_language_classifier(
    docs: DataFrame,
    sample_rows: int = 8000,
    sample_bytes: int = 1000,
    steps: int = 4000,
    precision: float = 0.98,
) -> LanguageClassifier:
    """Train a classifier on the ``text`` and ``lang`` columns of a sample balanced by language.

    The sample holds one excerpt of up to ``sample_bytes`` bytes from each of up to ``sample_rows``
    distinct rows; 20% is held out for calibration. SGD runs ``steps`` iterations per language.
    Rows with no language or no letters are ignored. If the labels are too noisy to reach ``precision``,
    the threshold falls back to 0.5. The result is independent of row order and other columns.
    """
    labelled = docs.select(
        F.col("lang").cast("string"),
        excerpt(text_or_empty("text"), sample_bytes).alias("text"),
    )
    sample = (
        bounded_sample(labelled, sample_rows, by="lang")
        .filter(F.col("text").rlike(r"\p{L}"))
        .toArrow()
    )
    sample_langs = sample["lang"].to_pylist()
    languages = tuple(sorted(set(sample_langs)))
    rng = np.random.default_rng(0)
    weights = rng.normal(
        0, _EMBEDDING_DIM**-0.5, (_EMBEDDING_DIM, len(languages) + 1)
    ).astype(np.float32)
    model = LanguageClassifier(
        languages, np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32), weights
    )
    if not languages:
        return model

    features = [
        row
        for chunk in iter_slices(sample["text"].combine_chunks(), _SLICE_BYTES)
        for row in hash_subwords(chunk).rows()
    ]
    examples = sorted(
        zip(features, map(languages.index, sample_langs)),
        key=lambda example: example[1],
    )
    labels = np.array([label for _, label in examples])
    is_holdout = (np.arange(len(labels)) - np.searchsorted(labels, labels)) % 5 == 4
    _run_sgd(
        model,
        [examples[index] for index in np.flatnonzero(~is_holdout)],
        steps * len(languages),
        rng,
    )
    holdout = [examples[index] for index in np.flatnonzero(is_holdout)] or examples
    return _calibrate(
        model, list(_sample_snippets(holdout, len(languages), steps, rng)), precision
    )


def identify_language(
    docs: DataFrame, model: LanguageClassifier, text_col: str = "text"
) -> DataFrame:
    """Classify each full text independently, adding ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    A text is rejected if its score is below the model's threshold. It still gets the most likely
    language, with ties broken by name. A null text or one with no letters is labelled ``und`` with
    score 0 and rejected. A model trained on no labels predicts ``und`` for every text and rejects
    only those that are null or have no letters.
    """
    schema = "lang_pred string, score double, rejected boolean"
    return add_columns(
        docs, text_or_empty(text_col), model.predict, schema, _SLICE_BYTES
    )
