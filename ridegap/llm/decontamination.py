"""Detect benchmark contamination in training text using per-passage BM25 retrieval and n-gram overlap.

The search never shuffles the corpus. The benchmark index is sent to the executors in shards of
bounded size, and each shard requires one scan of the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegap.llm.arrays import GOLDEN_GAMMA, RaggedArray, hash_words, concat_ranges
from ridegap.llm.batches import add_columns, text_or_empty
from ridegap.llm.bm25 import BlockMaxIndex, compute_term_weights
from ridegap.llm.sieve import bloom_anti_join
from ridegap.workspace import materialize

_LEAK_SCHEMA = (
    "item_id bigint, score double, question_overlap double, answer_overlap double"
)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection. Matching ignores case and punctuation.

    Items are indexed in chunks of up to ``piece_words`` words. Passages are twice as long and overlap
    by half, so a copied chunk always fits within one passage. A chunk is retrieved if the passage
    matches at least ``min_score`` of its BM25 weight. The overlap of a question or answer is the
    fraction of its words covered by n-grams of length ``run_words`` found near that passage. An item
    has leaked if both fields reach ``min_overlap``, or if one with at least ``telling_words`` words
    does. ``shard_words`` limits the memory used by the index and does not affect the result.
    """

    piece_words: int = 48
    min_score: float = 0.5
    run_words: int = 4
    min_overlap: float = 0.6
    telling_words: int = 10
    shard_words: int = 1_000_000


def _get_word_hashes(texts: pa.Array) -> RaggedArray:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    hashes, offsets = hash_words(normalized, _IS_WORD_BYTE)
    return RaggedArray(hashes.view(np.int64), offsets)


def _ngram_overlap(
    field: np.ndarray, context: np.ndarray, ngram_size: int
) -> float | None:
    """Return the fraction of ``field`` covered by n-grams shared with ``context``, or None if ``field`` is empty."""
    if not len(field):
        return None
    width = min(ngram_size, len(field))

    def hash_ngrams(words: np.ndarray) -> np.ndarray:
        count = max(len(words) - width + 1, 0)
        shifted = (
            words[offset : offset + count].view(np.uint64) for offset in range(width)
        )
        return reduce(lambda acc, x: acc * GOLDEN_GAMMA + x, shifted)

    return float(
        np.mean(
            np.convolve(
                np.isin(hash_ngrams(field), hash_ngrams(context)), np.ones(width)
            )
            > 0
        )
    )


def _extract_context(words: np.ndarray, centers: np.ndarray, radius: int) -> np.ndarray:
    """Return the words within ``radius`` of any of ``centers`` (sorted ascending), with a 0 marking each gap."""
    starts = np.maximum(centers - radius, 0)
    ends = np.minimum(centers + radius, len(words))
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    positions = concat_ranges(starts, ends - starts)
    return np.insert(words[positions], np.flatnonzero(np.diff(positions) > 1) + 1, 0)


class _IndexShard:
    """A shard of benchmark items and the BM25 index of their chunks."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        self.rules = rules
        self.item_ids = items["item_id"].to_pylist()
        self.parts = [
            RaggedArray.from_arrow(items["question"]),
            RaggedArray.from_arrow(items["answer"]),
        ]
        self.item_of_entry = np.repeat(
            np.arange(len(items)), pc.list_value_length(items["entries"]).to_numpy()
        )
        entries = items["entries"].combine_chunks().flatten()
        terms, weights = (values.to_numpy() for values in entries.flatten().flatten())
        self.index = BlockMaxIndex(
            RaggedArray.of_sizes(terms, entries.value_lengths().to_numpy()), weights
        )

    def find(self, texts: pa.Array) -> list:
        words = _get_word_hashes(texts)
        stride = self.rules.piece_words
        passage_counts = np.maximum((words.sizes - 1) // stride, 1)
        doc_indices = np.repeat(np.arange(len(texts)), passage_counts)
        starts = stride * concat_ranges(np.zeros_like(passage_counts), passage_counts)
        sizes = np.minimum(words.sizes[doc_indices] - starts, 2 * stride)
        term_ids = self.index.number_terms(words.values)
        passages = RaggedArray.of_sizes(
            term_ids[concat_ranges(words.offsets[doc_indices] + starts, sizes)], sizes
        )

        candidates = defaultdict(list)
        for passage_idx, entry_idx, score in self.index.search(
            passages, self.rules.min_score
        ):
            candidates[doc_indices[passage_idx], self.item_of_entry[entry_idx]].append(
                (starts[passage_idx], score)
            )
        leaks = [[] for _ in range(len(texts))]
        for (doc_idx, item_idx), hits in candidates.items():
            hit_starts, scores = zip(*hits)
            fields = [field.row(item_idx) for field in self.parts]
            context = _extract_context(
                words.row(doc_idx),
                np.unique(hit_starts) + stride,
                3 * stride + sum(map(len, fields)),
            )
            overlaps = [
                _ngram_overlap(field, context, self.rules.run_words) for field in fields
            ]
            if self._has_leaked(fields, overlaps):
                leaks[doc_idx].append(
                    (self.item_ids[item_idx], round(max(scores), 6), *overlaps)
                )
        return [leaks]

    def _has_leaked(
        self, fields: list[np.ndarray], overlaps: list[float | None]
    ) -> bool:
        matched_lengths = [
            len(field)
            for field, overlap in zip(fields, overlaps)
            if (overlap or 0) >= self.rules.min_overlap
        ]
        return (
            sum(matched_lengths) == sum(map(len, fields))
            or max(matched_lengths, default=0) >= self.rules.telling_words
        )


def _tokenize_items(items: DataFrame, rules: LeakRules) -> DataFrame:
    df = items.select(F.col("item_id").cast("bigint"), "question", "answer")
    for field in ("question", "answer"):
        df = add_columns(
            df,
            text_or_empty(field),
            lambda texts: [_get_word_hashes(texts).to_arrow()],
            f"{field} array<bigint>",
        )
    df = df.withColumn("words", F.size("question") + F.size("answer")).filter(
        F.col("words") >= rules.run_words
    )
    return materialize(df.withColumn("item", F.monotonically_increasing_id()), "items")


def _chunk_items(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Split each field with at least ``telling_words`` words into chunks of roughly equal length.

    If neither field is long enough, chunk the concatenated question and answer instead.
    """
    long_fields = F.filter(
        F.array("question", "answer"),
        lambda field: F.size(field) >= rules.telling_words,
    )
    texts = F.when(F.size(long_fields) > 0, long_fields).otherwise(
        F.array(F.concat("question", "answer"))
    )

    def split_into_chunks(words: Column) -> Column:
        length = F.ceil(F.size(words) / F.ceil(F.size(words) / rules.piece_words)).cast(
            "int"
        )
        return F.transform(
            F.sequence(F.lit(1), F.size(words), length),
            lambda start: F.slice(words, start, length),
        )

    chunks = items.select(
        "item",
        F.posexplode(F.flatten(F.transform(texts, split_into_chunks))).alias(
            "piece", "terms"
        ),
    )
    return chunks.select(F.struct("item", "piece").alias("entry"), "terms")


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty("text"))


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document (``doc_id, text``) and item (``item_id, question, answer``) found in it.

    The output columns are ``doc_id, text_hash, item_id``, the best BM25 ``score`` from 0 to 1,
    ``question_overlap`` and ``answer_overlap``. A null or empty question or answer has a null overlap
    and is not required to match. Items with fewer than ``run_words`` words and null or empty texts
    never match. Null ids are preserved, duplicate rows are deduplicated, and all tied items are returned.
    """
    items = _tokenize_items(items, rules)
    entries = (
        compute_term_weights(_chunk_items(items, rules))
        .groupBy("entry.item")
        .agg(F.collect_list("postings").alias("entries"))
    )
    indexed = materialize(items.join(entries, "item"), "index")
    num_shards = math.ceil(
        (items.agg(F.sum("words")).first()[0] or 0) / rules.shard_words
    )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    leak_dfs = []
    for shard_idx in range(num_shards):
        if len(
            shard_items := indexed.filter(
                F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard_idx
            ).toArrow()
        ):
            hits_df = add_columns(
                texts,
                text_or_empty("text"),
                _IndexShard(shard_items, rules).find,
                f"hits array<struct<{_LEAK_SCHEMA}>>",
            )
            leak_dfs.append(
                hits_df.select(
                    "doc_id", _text_hash().alias("text_hash"), F.inline("hits")
                )
            )
    if not leak_dfs:
        return docs.sparkSession.createDataFrame(
            [], f"doc_id bigint, text_hash bigint, {_LEAK_SCHEMA}"
        )
    return materialize(reduce(DataFrame.union, leak_dfs).distinct(), "leaks")


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents whose text was flagged by :func:`find_leaks`, preserving all columns."""
    return bloom_anti_join(docs, _text_hash(), leaks.select("text_hash"))


def as_completion_items(benchmark: DataFrame) -> DataFrame:
    """Convert plain ``text`` items to completion tasks, using the last quarter of the words as the answer."""
    words = benchmark.select(
        "item_id",
        F.regexp_extract_all(text_or_empty("text"), F.lit(r"\S+"), 0).alias("words"),
    )
    return words.withColumn(
        "asked", F.ceil(F.size("words") * 0.75).cast("int")
    ).selectExpr(
        "item_id",
        "array_join(slice(words, 1, asked), ' ') AS question",
        "array_join(slice(words, asked + 1, size(words)), ' ') AS answer",
    )
