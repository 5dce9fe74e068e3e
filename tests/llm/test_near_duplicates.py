"""Test SuperMinHash against a sequential reference and near-duplicate groups against all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from ridegap.llm import near_duplicates, queries, superminhash
from ridegap.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64
from ridegap.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.comparison import assert_rows
from tests.llm.corpus import (
    split_ascii_words,
    make_documents,
    prose,
    with_conflicting_columns,
    words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = split_ascii_words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def brute_force_near_duplicates(rows: list[tuple], width: int) -> list[tuple]:
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    group_ids = {doc_id: doc_id for doc_id in sets}
    for left, right in combinations(sets, 2):
        if sets[left] and 100 * len(sets[left] & sets[right]) >= 80 * len(
            sets[left] | sets[right]
        ):
            low, high = sorted((group_ids[left], group_ids[right]))
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return [
        (doc_id, len(sets[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in sets
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = f"x{rng.getrandbits(40)}"
    return edited


def reference_signature(elements: np.ndarray, size: int) -> list[int]:
    """Compute a SuperMinHash signature from each element's full permutation, without early stopping."""
    minima = [2**64 - 1] * size
    for element in elements:
        slots = list(range(size))
        for rank, random_bits in enumerate(
            mix64(
                element + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).tolist()
        ):
            swap_index = rank + ((random_bits >> 32) * (size - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            minima[slots[rank]] = min(
                minima[slots[rank]], (rank << 32) + random_bits % 2**32
            )
    return minima


def test_early_stopping_preserves_signatures(monkeypatch):
    monkeypatch.setattr(superminhash, "_ELEMENTS_AT_ONCE", 64)
    sizes = [1, 0, 3, 200, 20, 0]
    sets = RaggedArray.of_sizes(mix64(np.arange(sum(sizes), dtype=np.uint64)), sizes)
    assert superminhash.compute_signatures(sets, 24).tolist() == [
        reference_signature(row, 24) for row in sets.rows()
    ]


def test_signatures_estimate_jaccard_with_lower_variance_than_minhash():
    elements = mix64(np.arange(600 * 60, dtype=np.uint64)).reshape(600, 60)
    left, right = (
        RaggedArray.of_sizes(part.ravel(), [45] * 600)
        for part in (elements[:, :45], elements[:, 15:])
    )
    estimates = (
        superminhash.compute_signatures(left, 240)
        == superminhash.compute_signatures(right, 240)
    ).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.7 * 0.25 / 240


def test_shingle_set_sizes_match_reference():
    texts = ["", " \n", "one", "A a\x0bA\u00a0a", "a b a b a b", "É é", "x " * 9]
    for width in (1, 2, 5):
        sizes = superminhash.shingle_sets(pa.array(texts), width).sizes
        assert sizes.tolist() == [len(shingles(text, width)) for text in texts]


def test_dense_neighbourhoods_match_brute_force(spark):
    """Check near-threshold variants, a transitive chain and shared boilerplate using small tiles."""
    rng = random.Random(3)
    base = words(rng, 80)
    boilerplate = words(rng, 70)
    chain = [words(rng, 80)]
    while len(chain) < 25:
        chain.append(apply_random_edits(rng, chain[-1], 3))
    variants = [apply_random_edits(rng, base, rng.randint(0, 8)) for _ in range(120)]
    derived_variants = [
        apply_random_edits(rng, variant, 4) for variant in variants[:60]
    ]
    boilerplate_docs = [boilerplate + words(rng, rng.randint(5, 30)) for _ in range(60)]
    texts = [
        " ".join(tokens)
        for tokens in variants + derived_variants + chain + boilerplate_docs
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    groups = group_near_duplicates(
        make_documents(spark, rows),
        SimilarityConfig(shingle_words=2, block_shingles=3000),
    )
    assert_rows(groups, brute_force_near_duplicates(rows, 2))


def test_large_near_duplicate_group_is_split_into_small_tiles(spark, monkeypatch):
    rng = random.Random(4)
    original_verify = near_duplicates._verify
    tile_sizes = []
    base = words(rng, 200)

    def verify_spy(tiles, config):
        tile_sizes.extend(
            row["count"]
            for row in tiles.groupBy("neighbourhood", "tile").count().collect()
        )
        return original_verify(tiles, config)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    docs = make_documents(
        spark,
        [
            (doc_id, " ".join(apply_random_edits(rng, base, 1)))
            for doc_id in range(1500)
        ],
    )
    assert (
        group_near_duplicates(docs, SimilarityConfig(block_rows=45))
        .filter("kept")
        .count()
        == 1
    )
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 3 * 1500


def test_repartitioning_colocates_tile_rows_and_avoids_skew(spark):
    tiles = spark.range(1400).selectExpr(
        "0 AS neighbourhood", "if(id < 1200, id div 200, id) AS tile"
    )
    assignments = (
        near_duplicates._repartition_tiles(tiles)
        .selectExpr("tile", "spark_partition_id() AS task")
        .collect()
    )
    assert len(assignments) == 1400 and len(set(assignments)) == 6 + 200
    assert max(Counter(row.task for row in assignments).values()) < 2 * 200


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    long_text = prose(random.Random(5), 90_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Word"),
        (6, "word "),
        (7, long_text),
        (8, long_text + " more"),
    ]
    rows += [
        (9, "a b c d e"),
        (10, "a b c d e f"),
        (11, "p q r s"),
        (12, "p q r s t"),
        (13, "É"),
        (14, "é"),
    ]
    extra_rows = [(None, "word"), (5, "Word"), (6, "something else")]
    groups = group_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows + extra_rows)),
        SimilarityConfig(shingle_words=2),
    )
    expected = brute_force_near_duplicates(rows, 2)
    assert [row[0] for row in expected if not row[3]] == [6, 8, 10]
    assert_rows(
        groups, [*expected, (None, 1, None, True), (5, 1, 5, True), (6, 1, 5, False)]
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (3, None),
        (None, "a b"),
        (4, "z"),
        (4, "y"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "A b"), (3, None), (None, "a b"), (4, "y")],
    )


def test_empty_table_has_no_groups(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, village_dir):
    docs = pq.read_table(f"{village_dir}/documents.parquet").to_pydict()
    expected = brute_force_near_duplicates(list(zip(docs["doc_id"], docs["text"])), 2)
    assert_rows(queries.near_duplicate_groups(spark, village_dir), expected)


def test_shared_boilerplate_does_not_trigger_exhaustive_comparison(spark, monkeypatch):
    rng = random.Random(6)
    boilerplate = prose(rng, 150)
    docs = make_documents(
        spark, [(doc_id, f"{boilerplate} {prose(rng, 50)}") for doc_id in range(600)]
    )
    monkeypatch.delattr(near_duplicates, "_exhaustive_tiles")
    assert group_near_duplicates(docs).filter("kept").count() == 600
