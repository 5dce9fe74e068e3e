"""Document scoring with a gated recurrent unit (GRU) language model trained on the full corpus.

Texts are split on ASCII whitespace, with A to Z lower-cased and one end token per document.
The network predicts frequent words directly and uses a single rare token for the rest. Rare words
split that token's probability in proportion to their add-one smoothed counts, so the model covers
the same open vocabulary as the add-one unigram baseline reported alongside it. The word counts
stay in a Spark table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.llm.arrays import RaggedArray
from ridegap.llm.batches import (
    BATCH_BYTES,
    add_columns,
    configure_arrow_batch_size,
    iter_slices,
    unique_column_name,
    text_or_empty,
    sanitize_utf8,
)
from ridegap.llm.gru import END, Network
from ridegap.llm.training import Adam, bounded_sample, excerpt
from ridegap.workspace import materialize

# The empty string marks the end of a document because it cannot collide with a real word.
_END_WORD = ""
_RARE_TOKEN_ID = END + 1
_WARM_UP_BYTES = 2000
_WARM_UP_RATE, _RATE = 0.02, 0.004
_VALUES_PER_ROW = 256
_AVERAGED_AT_ONCE = 4096


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into words and an end token. Appending a space makes the split emit the empty end token."""
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts), _END_WORD, " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


@dataclass(frozen=True)
class _Lexicon:
    """The end token and the most frequent words, with counts. The top ``predicted`` words have their own token ids."""

    words: pa.Array
    counts: np.ndarray
    predicted: int

    def ranks(self, tokens: pa.ListArray) -> RaggedArray:
        """Return each token's index in the lexicon, or the lexicon size for out-of-vocabulary (OOV) tokens."""
        ranks = pc.index_in(tokens.values, self.words).fill_null(len(self.words))
        return RaggedArray(ranks.to_numpy(), tokens.offsets.to_numpy())

    def symbols(self, ranks: np.ndarray) -> np.ndarray:
        return np.where(ranks > self.predicted, _RARE_TOKEN_ID, ranks + (ranks != END))

    def symbol_stream(self, texts: pa.Array) -> np.ndarray:
        """Encode the texts as one flat array of token ids. Only the predicted words need to be looked up."""
        truncated = _Lexicon(
            self.words[: self.predicted + 1],
            self.counts[: self.predicted + 1],
            self.predicted,
        )
        return truncated.symbols(truncated.ranks(_tokenize(texts)).values)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``word_counts`` grows with the corpus; the rest is bounded in size and sent to the executors."""

    word_counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: _Lexicon
    network: Network
    # Sum of the add-one smoothed counts of words without their own token id, plus 1 for the unknown word.
    rare_mass: int


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"], BATCH_BYTES):
                yield pa.record_batch(
                    _tokenize(chunk).values.value_counts().flatten(), ["word", "count"]
                )

    return (
        texts.mapInArrow(count_partition, "word string, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _get_top_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return the ``limit`` most frequent words.

    Prefiltering on a minimum count taken from a histogram avoids collecting every partition's top words.
    """
    histogram = (
        word_counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .limit(limit)
        .toArrow()
    )
    cutoff_index = np.searchsorted(np.cumsum(histogram["words"].to_numpy()), limit)
    min_count = (
        histogram["count"][cutoff_index].as_py() if cutoff_index < len(histogram) else 0
    )
    return (
        word_counts.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _warm_up(
    network: Network, lexicon: _Lexicon, texts: DataFrame, max_rows: int
) -> None:
    """Pretrain on a sample so that all tasks start in the same loss basin and their parameters can be averaged."""
    sample = bounded_sample(
        texts.select(excerpt(F.col("text"), _WARM_UP_BYTES).alias("text")), max_rows
    ).toArrow()
    if len(sample):
        token_ids = lexicon.symbol_stream(
            sanitize_utf8(sample["text"].combine_chunks())
        )
        network.learn(token_ids, Adam(network.parameters), _WARM_UP_RATE)


def _weighted_mean(copies: pa.Table) -> pa.Table:
    copies = copies.sort_by("task")
    params = RaggedArray.from_arrow(copies["values"]).values.reshape(len(copies), -1)
    token_counts = copies["tokens"].to_numpy()
    mean = pa.array(
        [np.average(params, axis=0, weights=token_counts).astype(np.float32)]
    )
    return pa.table(
        {
            "task": copies["group"][:1],
            "part": copies["part"][:1],
            "tokens": [token_counts.sum()],
            "values": mean,
        }
    )


def _train_epoch(network: Network, lexicon: _Lexicon, texts: DataFrame) -> Network:
    """Train one model replica per partition and average their parameters (McDonald, Hall and Mann, 2010)."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = network.with_values(network.flattened())
        optimizer, n_tokens = Adam(replica.parameters), 0
        for batch in batches:
            for token_ids in map(
                lexicon.symbol_stream, iter_slices(batch["text"], BATCH_BYTES)
            ):
                replica.learn(token_ids, optimizer, _RATE)
                n_tokens += len(token_ids)
        if n_tokens:
            params = replica.flattened()
            shards = np.split(
                params, range(_VALUES_PER_ROW, len(params), _VALUES_PER_ROW)
            )
            task_id = TaskContext.get().partitionId()
            shard_ids = np.arange(len(shards))
            columns = [
                np.full_like(shard_ids, task_id),
                shard_ids,
                np.full_like(shard_ids, n_tokens),
                pa.array(shards),
            ]
            yield pa.record_batch(columns, ["task", "part", "tokens", "values"])

    schema = "task bigint, part bigint, tokens bigint, values array<float>"
    replicas = materialize(texts.mapInArrow(train_partition, schema), "copies")
    max_task_id = replicas.agg(F.max("task")).first()[0]
    if max_task_id is None:
        return network
    while max_task_id:
        grouped = replicas.withColumn(
            "group", F.expr(f"task div {_AVERAGED_AT_ONCE}")
        ).groupBy("part", "group")
        replicas = grouped.applyInArrow(_weighted_mean, schema)
        max_task_id //= _AVERAGED_AT_ONCE
    return network.with_values(
        RaggedArray.from_arrow(
            replicas.toArrow().sort_by("part")["values"]
        ).values.copy()
    )


def train_language_model(
    docs: DataFrame,
    predicted_words: int = 4096,
    hidden: int = 16,
    classes: int = 48,
    passes: int = 1,
    warm_up_rows: int = 3000,
    lexicon_words: int = 200_000,
) -> LanguageModel:
    """Count all tokens in ``text`` and train the network on the full corpus for ``passes`` epochs.

    Only the warm-up uses a sample, of at most ``warm_up_rows`` excerpts. The network depends
    slightly on the input partitioning; the counts do not. Counts for the top ``lexicon_words`` words
    are sent to the executors and rarer ones are joined in, so that limit does not affect scores. A null
    text is treated as empty, duplicate rows are each counted, and count ties are broken lexicographically.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(text_or_empty("text").alias("text"))
    word_counts = materialize(_count_words(texts), "word-counts")
    is_end = F.col("word") == _END_WORD
    totals = word_counts.agg(
        F.sum("count"), F.count("*"), F.sum(F.when(is_end, F.col("count")))
    ).first()
    n_tokens, n_distinct, n_end_tokens = (total or 0 for total in totals)

    top_words = _get_top_words(
        word_counts.filter(~is_end), max(lexicon_words, predicted_words)
    )
    words = pa.concat_arrays(
        [pa.array([_END_WORD]), top_words["word"].combine_chunks().cast(pa.string())]
    )
    lexicon = _Lexicon(
        words,
        np.append(n_end_tokens, top_words["count"].to_numpy()),
        min(predicted_words, len(top_words)),
    )
    smoothed_counts = lexicon.counts[: lexicon.predicted + 1] + 1
    rare_mass = max(n_tokens + n_distinct + 1 - int(smoothed_counts.sum()), 1)
    network = Network.from_counts(
        np.insert(smoothed_counts, _RARE_TOKEN_ID, rare_mass), hidden, classes
    )
    _warm_up(network, lexicon, texts, warm_up_rows)
    for _ in range(passes):
        network = _train_epoch(network, lexicon, texts)
    return LanguageModel(word_counts, n_tokens, n_distinct, lexicon, network, rare_mass)


def _score_slice(
    network: Network, lexicon: _Lexicon, rare_mass: int, texts: pa.Array
) -> list:
    """Return each text's token counts, partial scores and OOV tokens, which are treated as unknown at this stage."""
    tokens = _tokenize(texts)
    ranks, offsets = lexicon.ranks(tokens)
    counts = np.append(lexicon.counts, 0)
    log_counts = np.log10(counts + 1)
    rare_log_probs = np.where(
        np.arange(len(counts)) > lexicon.predicted,
        log_counts - math.log10(rare_mass),
        0,
    )

    def sum_per_text(values_by_rank: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values_by_rank.take(ranks), offsets[:-1])

    score = network.log_likelihoods(
        RaggedArray(lexicon.symbols(ranks), offsets)
    ) / math.log(10) + sum_per_text(rare_log_probs)
    oov_indices = np.flatnonzero(ranks == len(lexicon.words))
    oov_tokens = RaggedArray(
        tokens.values.take(oov_indices), np.searchsorted(oov_indices, offsets)
    ).to_arrow()
    return [
        np.diff(offsets),
        sum_per_text(np.sign(counts)),
        sum_per_text(log_counts),
        score,
        oov_tokens,
    ]


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    The scores are the log10 probabilities of the full text under the add-one unigram model and the
    GRU model, respectively. A null, empty or blank text has only the end token. Each row is scored
    independently, regardless of its other columns. If the training corpus was empty, no token is known.
    """
    row_id_col, oov_col, known_col, log_count_col = (
        unique_column_name(docs, name) for name in ("row", "others", "known", "weight")
    )
    schema = f"n_tokens bigint, n_known bigint, base_score double, score double, {oov_col} array<string>"
    score_fn = partial(_score_slice, model.network, model.lexicon, model.rare_mass)
    scored = add_columns(
        docs, text_or_empty("text"), score_fn, schema, BATCH_BYTES
    ).drop("text")
    # Materialize the row ids before using them so that a task retry cannot change them.
    scored = materialize(
        scored.withColumn(row_id_col, F.monotonically_increasing_id()), "scored"
    )

    oov_counts = scored.select(row_id_col, F.explode(oov_col).alias("word")).join(
        model.word_counts, "word"
    )
    oov_totals = oov_counts.groupBy(row_id_col).agg(
        F.count("*").alias(known_col),
        F.sum(F.log10(F.col("count") + 1)).alias(log_count_col),
    )
    known_delta, score_delta = (
        F.coalesce(name, F.lit(0)) for name in (known_col, log_count_col)
    )
    normalizer = F.col("n_tokens") * math.log10(
        model.train_tokens + model.distinct_tokens + 1
    )
    final_columns = {
        "n_known": F.col("n_known") + known_delta,
        "base_score": F.col("base_score") + score_delta - normalizer,
        "score": F.col("score") + score_delta,
    }
    return (
        scored.drop(oov_col)
        .join(oov_totals, row_id_col, "left")
        .withColumns(final_columns)
        .drop(row_id_col, known_col, log_count_col)
    )
