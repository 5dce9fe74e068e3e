"""An inverted index that uses block-max WAND to retrieve all entries meeting a score threshold.

See Ding and Suel, *Faster Top-k Document Retrieval Using Block-Max Indexes* (2011). Blocks are
entry ID ranges aligned across all posting lists (Dimopoulos, Nepomnyachiy and Suel, 2013).
This lets the block-max check be vectorized across queries, and cursors only visit blocks that pass it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.llm.arrays import RaggedArray, concat_ranges, split_by_budget
from ridegap.operators.balance import skew_safe_join

_BLOCKS_PER_BATCH = 1 << 17
# Upper bounds and scores are summed in different orders, so allow for rounding error to avoid missing a hit.
_ROUNDING_TOLERANCE = 1e-9


def compute_term_weights(
    entries: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Compute normalized BM25 weights for rows with a unique ``entry`` and its ``terms``.

    Returns ``entry`` and ``postings``, an array of ``term, weight`` structs. Weights are computed over
    all entries and divided by the entry's self-score. A query's score is therefore the weighted fraction
    of the entry that it contains, so a single threshold works for entries of any length.
    """
    num_entries, mean_length = entries.agg(F.count("*"), F.avg(F.size("terms"))).first()
    occurrences = entries.select(
        "entry", F.size("terms").alias("length"), F.explode("terms").alias("term")
    )
    postings = occurrences.groupBy("entry", "length", "term").agg(
        F.count("*").alias("tf")
    )
    idf = F.log1p((num_entries - F.count("*") + 0.5) / (F.count("*") + 0.5)).alias(
        "idf"
    )
    weight = (
        F.col("idf")
        * F.col("tf")
        * (k1 + 1)
        / (F.col("tf") + k1 * (1 - b + b * F.col("length") / mean_length))
    )
    postings_by_entry = (
        skew_safe_join(postings, postings.groupBy("term").agg(idf), ["term"])
        .groupBy("entry")
        .agg(
            F.collect_list(F.struct("term", weight.alias("raw"))).alias("postings"),
            F.sum(weight).alias("own"),
        )
    )
    return postings_by_entry.selectExpr(
        "entry",
        "transform(postings, p -> (p.term AS term, p.raw / own AS weight)) AS postings",
    )


class BlockMaxIndex:
    """Posting lists sorted by entry ID, with each term's maximum weight per block of entries."""

    def __init__(self, terms: RaggedArray, weights: np.ndarray, block_entries: int = 8):
        """Build the index from each entry's distinct ``terms`` and the ``weights`` aligned with ``terms.values``."""
        vocabulary, term_ids = np.unique(terms.values, return_inverse=True)
        order = np.argsort(term_ids, kind="stable")
        self.terms = pd.Index(vocabulary)
        self.block_entries = block_entries
        self.block_count = len(terms.sizes) // block_entries + 1
        # Pack all postings into one array sorted by (term, entry), so one searchsorted call can advance many cursors.
        self.postings = (term_ids * self.block_count * block_entries + terms.owners)[
            order
        ]
        self.weights = weights[order]
        keys, starts = np.unique(self.postings // block_entries, return_index=True)
        self.blocks = RaggedArray.of_sizes(
            keys % self.block_count, np.bincount(keys // self.block_count)
        )
        self.block_starts = np.append(starts, len(order))
        self.block_maxima = np.maximum.reduceat(self.weights, starts)

    def number_terms(self, terms: np.ndarray) -> np.ndarray:
        """Map terms to their IDs in this index, or -1 for out-of-vocabulary terms."""
        return self.terms.get_indexer(terms)

    def search(
        self, queries: RaggedArray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query, entry, score)`` for each match scoring at least ``threshold``. Queries are lists of term IDs."""
        queries = queries.keep(queries.values >= 0)
        keys = np.sort(queries.owners << 32 | queries.values)
        queries = RaggedArray(keys & 0xFFFFFFFF, queries.offsets).keep(
            np.diff(keys, prepend=-1) != 0
        )
        query_ids = queries.owners
        blocks_per_term = self.blocks.sizes[queries.values]
        costs = np.bincount(query_ids, blocks_per_term, len(queries.sizes)).astype(
            np.int64
        )
        for start, end in split_by_budget(costs + self.block_count, _BLOCKS_PER_BATCH):
            term_slice = slice(queries.offsets[start], queries.offsets[end])
            blocks = concat_ranges(
                self.blocks.offsets[queries.values[term_slice]],
                blocks_per_term[term_slice],
            )
            group_keys = np.repeat(
                np.arange(end - start) * self.block_count, costs[start:end]
            )
            group_keys += self.blocks.values[blocks]
            is_candidate = (
                np.bincount(group_keys, self.block_maxima[blocks])
                >= threshold - _ROUNDING_TOLERANCE
            )
            candidate_keys = np.flatnonzero(is_candidate)
            selected = np.flatnonzero(is_candidate[group_keys])
            for group_id, offset, score in self._pivot(
                blocks[selected],
                (np.cumsum(is_candidate) - 1)[group_keys[selected]],
                threshold,
            ):
                query, block = divmod(int(candidate_keys[group_id]), self.block_count)
                yield start + query, block * self.block_entries + offset, score

    def _pivot(
        self, blocks: np.ndarray, group_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Run WAND with block maxima as upper bounds, yielding ``(group ID, offset in block, score)`` per hit.

        A group is one query's cursors within one block, and all groups advance in lockstep. The
        pivot is the first entry at which the cursors' cumulative upper bound reaches the threshold.
        It is scored if no cursor precedes it; otherwise the lagging cursors skip to it.
        """
        cursors = self.block_starts[blocks]
        ends = self.block_starts[blocks + 1]
        bounds = self.block_maxima[blocks]
        block_size = self.block_entries
        while len(cursors):
            offsets = self.postings[cursors] % block_size
            num_groups = group_ids.max() + 1
            entry_bounds = np.bincount(
                group_ids * block_size + offsets, bounds, num_groups * block_size
            ).reshape(num_groups, block_size)
            meets_threshold = (
                entry_bounds.cumsum(axis=1) >= threshold - _ROUNDING_TOLERANCE
            )
            pivots = np.where(
                meets_threshold[:, -1], meets_threshold.argmax(axis=1), block_size
            )
            should_score = (entry_bounds > 0).argmax(axis=1) == pivots
            at_pivot = np.flatnonzero(
                should_score[group_ids] & (offsets == pivots[group_ids])
            )
            scores = np.bincount(
                group_ids[at_pivot], self.weights[cursors[at_pivot]], num_groups
            )
            hits = np.flatnonzero(
                should_score & (scores >= threshold - _ROUNDING_TOLERANCE)
            )
            yield from zip(hits.tolist(), pivots[hits].tolist(), scores[hits].tolist())

            targets = (pivots + should_score)[group_ids]
            lagging = np.flatnonzero((offsets < targets) & (targets < block_size))
            cursors[lagging] = np.searchsorted(
                self.postings,
                self.postings[cursors[lagging]] + (targets - offsets)[lagging],
            )
            active = np.flatnonzero((cursors < ends) & (targets < block_size))
            cursors = cursors[active]
            ends = ends[active]
            bounds = bounds[active]
            group_ids = group_ids[active]
