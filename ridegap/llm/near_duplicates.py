"""Near-duplicate detection with SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Candidate pairs are never materialized as rows. Documents that share an LSH bucket are grouped into a
tile of bounded size, where a task verifies the pairs that are not yet connected and returns only a
spanning forest.

1. Documents with identical shingle sets are linked by digest and deduplicated to one representative.
2. Overlapping buckets are merged into neighbourhoods, so a text is shuffled once or twice, not once per band.
3. Each neighbourhood forms one tile. An oversized one is split into overlapping tiles, which connect
   a large cluster of near-duplicates in linear time.
4. Components that remain disconnected in an oversized neighbourhood are compared block against block,
   so no candidate pair is missed. Only this step can scale superlinearly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegap.llm.arrays import RaggedArray, concat_ranges
from ridegap.llm.batches import add_columns, text_or_empty
from ridegap.llm.sieve import bloom_anti_join, bloom_join
from ridegap.llm.superminhash import band_keys, shingle_sets
from ridegap.operators.balance import skew_safe_join
from ridegap.operators.graph import attach_component
from ridegap.workspace import materialize

# A shingle is common if it appears in more than this many texts of a slice.
_RARE_DOC_FREQUENCY = 3
_TILE_KEYS = ("neighbourhood", "tile")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``min_percent``. With 40 bands of 6 values, the false negative rate is about 5 in a
    million at 80% similarity and below 1 in 100 million at 85%; a lower threshold needs shorter
    bands. A tile holds two blocks, each limited to roughly ``block_rows`` texts and
    ``block_shingles`` shingles. Neither limit affects the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_size: int = 6
    block_rows: int = 100
    block_shingles: int = 1_000_000


def _add_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_sketches(chunk: pa.Array) -> list:
        shingles = shingle_sets(chunk, similarity.shingle_words)
        keys = band_keys(shingles, similarity.bands, similarity.band_size)
        buckets = RaggedArray.of_sizes(
            keys.ravel(), np.full(len(keys), similarity.bands)
        )
        return [
            shingles.sizes,
            [xxhash.xxh3_128_digest(row) for row in shingles.rows()],
            buckets.to_arrow(),
        ]

    return add_columns(
        texts,
        F.col("text"),
        compute_sketches,
        "n_shingles bigint, set_digest binary, buckets array<bigint>",
    )


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the tile's verified candidate pairs, skipping pairs already in the same component."""
    shingles = shingle_sets(
        tile["text"].combine_chunks().cast(pa.string()), similarity.shingle_words
    )
    shingles = RaggedArray(
        pa.array(shingles.values).dictionary_encode().indices.to_numpy(),
        shingles.offsets,
    )
    sizes = shingles.sizes
    doc_ids = tile["doc_id"].to_numpy()
    buckets = RaggedArray.from_arrow(tile["buckets"]).values.reshape(len(doc_ids), -1)
    # Union-find with flat trees: every row points directly to its root.
    roots = tile["component"].to_numpy().copy()
    in_current_doc = np.zeros(len(shingles.values), bool)
    sources, targets = [], []
    for row in range(len(doc_ids) - 1):
        candidates = row + 1 + np.flatnonzero(roots[row + 1 :] != roots[row])
        min_sizes = np.minimum(sizes[candidates], sizes[row])
        max_sizes = np.maximum(sizes[candidates], sizes[row])
        candidates = candidates[100 * min_sizes >= similarity.min_percent * max_sizes]
        candidates = candidates[(buckets[candidates] == buckets[row]).any(axis=1)]
        if not len(candidates):
            continue
        in_current_doc[shingles.row(row)] = True
        hits = RaggedArray.of_sizes(
            in_current_doc[
                shingles.values[
                    concat_ranges(shingles.offsets[candidates], sizes[candidates])
                ]
            ],
            sizes[candidates],
        )
        in_current_doc[shingles.row(row)] = False
        overlap = np.add.reduceat(hits.values, hits.offsets[:-1], dtype=np.int64)
        matches = candidates[
            100 * overlap
            >= similarity.min_percent * (sizes[candidates] + sizes[row] - overlap)
        ]
        matched_roots, first_indices = np.unique(roots[matches], return_index=True)
        roots[np.isin(roots, matched_roots)] = roots[row]
        sources += [doc_ids[row]] * len(matched_roots)
        targets += doc_ids[matches[first_indices]].tolist()
    return pa.table(
        {
            "source": pa.array(sources, pa.int64()),
            "target": pa.array(targets, pa.int64()),
        }
    )


def _repartition_tiles(tiles: DataFrame) -> DataFrame:
    """Range-partition whole tiles by a hash of their keys (``turn``) to balance tasks, since tile sizes are skewed."""
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiles.withColumn("turn", F.xxhash64(*_TILE_KEYS)).repartitionByRange(
        n_partitions, "turn"
    )


def _verify(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    grouped = _repartition_tiles(
        tiles.select(*_TILE_KEYS, "doc_id", "component", "text", "buckets")
    ).groupBy("turn", *_TILE_KEYS)
    edges = grouped.applyInArrow(
        lambda tile: _find_spanning_edges(tile, similarity), "source long, target long"
    )
    return materialize(edges, "verified")


def _assign_neighbourhoods(distinct_sets: DataFrame) -> DataFrame:
    """Return ``neighbourhood, key, reach`` rows such that all members of a bucket share a neighbourhood.

    A bucket's neighbourhood is the smallest key that shares any bucket with its own minimum key.
    ``reach`` sums the sizes of a member's buckets, so it is highest for the text that the others are variants of.
    """
    memberships = distinct_sets.select("key", F.explode("buckets").alias("bucket"))
    bucket_stats = memberships.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("key").alias("lowest")
    )
    collisions = memberships.join(
        materialize(bucket_stats.filter("size > 1"), "buckets"), "bucket"
    )
    neighbours = materialize(
        collisions.groupBy("key", "lowest").agg(F.sum("size").alias("reach")),
        "partners",
    )
    neighbourhoods = (
        neighbours.groupBy("key")
        .agg(F.min("lowest").alias("neighbourhood"))
        .withColumnRenamed("key", "lowest")
    )
    assignments = skew_safe_join(neighbours, neighbourhoods, ["lowest"])
    return assignments.groupBy("neighbourhood", "key").agg(
        F.sum("reach").alias("reach")
    )


def _block_count(similarity: SimilarityConfig) -> Column:
    by_rows = F.count("*") / similarity.block_rows
    by_shingles = F.sum("n_shingles") / similarity.block_shingles
    return F.ceil(F.greatest(by_rows, by_shingles)).alias("blocks")


def _block_id(seed: int) -> Column:
    return F.pmod(F.xxhash64("set_digest", F.lit(seed)), F.coalesce("blocks", F.lit(1)))


def _assign_overlapping_tiles(members: DataFrame, oversized: DataFrame) -> DataFrame:
    """Assign each member of an oversized neighbourhood to up to two of its tiles, and replicate the hub to all."""
    all_tile_ids = F.sequence(F.lit(0), F.col("blocks") - 1)
    tile_ids = F.when(F.col("set_digest") == F.col("hub"), all_tile_ids).otherwise(
        F.array(_block_id(0), _block_id(1))
    )
    tiles = members.join(oversized, "neighbourhood", "left").withColumn(
        "tile", F.explode(F.array_distinct(tile_ids))
    )
    return tiles.withColumn("component", F.col("doc_id"))


def _split_shingles_by_frequency(texts: pa.Array, similarity: SimilarityConfig) -> list:
    """Return each text's rare and common shingles within ``texts``, listing common ones only at their first occurrence."""
    shingles = shingle_sets(texts, similarity.shingle_words)
    shingles = RaggedArray(shingles.values.view(np.int64), shingles.offsets)
    _, first_indices, inverse, counts = np.unique(
        shingles.values, return_index=True, return_inverse=True, return_counts=True
    )
    is_rare = counts[inverse] <= _RARE_DOC_FREQUENCY
    is_first = first_indices[inverse] == np.arange(len(inverse))
    return [
        shingles.keep(is_rare).to_arrow(),
        shingles.keep(is_first & ~is_rare).to_arrow(),
    ]


def _prune_unlinkable_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that share too few shingles with other components to reach the similarity threshold.

    This prunes texts that only share boilerplate. Common shingles are assumed to be shared, which
    can only retain extra members and lets each be emitted once per task rather than once per text.
    """
    spans_components = "min(component) != max(component)"
    unresolved = materialize(
        members.groupBy("neighbourhood")
        .agg(F.expr(f"{spans_components} AS open"))
        .filter("open"),
        "open",
    )
    members = members.join(unresolved, "neighbourhood", "left_semi")
    split_fn = partial(_split_shingles_by_frequency, similarity=similarity)
    shingles = add_columns(
        members, F.col("text"), split_fn, "rare array<bigint>, common array<bigint>"
    )
    shingles = materialize(
        shingles.select("set_digest", "n_shingles", "component", "rare", "common"),
        "shingles",
    )

    rare = shingles.withColumn("shingle", F.explode("rare"))
    occurrences = rare.select("shingle", "component").union(
        shingles.select(F.explode("common"), F.lit(None))
    )
    shared = (
        occurrences.groupBy("shingle")
        .agg(F.expr(f"any(component IS NULL) OR {spans_components} AS shared"))
        .filter("shared")
    )
    unshared = rare.join(materialize(shared, "shared"), "shingle", "left_anti").groupBy(
        "set_digest", "n_shingles"
    )
    unlinkable = unshared.agg(F.count_distinct("shingle").alias("own")).filter(
        100 * (F.col("n_shingles") - F.col("own"))
        < similarity.min_percent * F.col("n_shingles")
    )
    return members.join(unlinkable, "set_digest", "left_anti")


def _exhaustive_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build two-block tiles that cover every pair of a neighbourhood's members from different components.

    A component larger than one block gets its own group (``camp``), whose blocks need not be compared
    with each other. All smaller components share one mixed group with a null key.
    """
    component_keys = ["neighbourhood", "component"]
    large_components = (
        members.groupBy(*component_keys)
        .agg(_block_count(similarity))
        .filter("blocks > 1")
    )
    labelled = members.join(
        materialize(
            large_components.select(*component_keys, F.col("component").alias("camp")),
            "large",
        ),
        component_keys,
        "left",
    )
    labelled = labelled.withColumn("camp", F.struct(F.col("camp").alias("component")))
    groups = materialize(
        labelled.groupBy("neighbourhood", "camp").agg(_block_count(similarity)), "camps"
    )
    right_groups = groups.select(
        "neighbourhood",
        F.col("camp").alias("rival"),
        F.col("blocks").alias("rival_blocks"),
    )
    block_pairs = (
        labelled.join(groups, ["neighbourhood", "camp"])
        .join(right_groups, "neighbourhood")
        .filter("camp.component IS NULL OR camp != rival")
        .withColumn(
            "rival_block", F.explode(F.sequence(F.lit(0), F.col("rival_blocks") - 1))
        )
    )
    left_block = F.struct("camp", _block_id(0).alias("block"))
    right_block = F.struct(
        F.col("rival").alias("camp"), F.col("rival_block").alias("block")
    )
    return block_pairs.withColumn(
        "tile", F.sort_array(F.array(left_block, right_block)).cast("string")
    )


def _find_near_duplicate_edges(
    texts: DataFrame, distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges between distinct shingle sets, giving the same components as all matching candidate pairs."""
    assigned_texts = (
        bloom_join(
            texts, materialize(_assign_neighbourhoods(distinct_sets), "seats"), "key"
        )
        .drop("key")
        .distinct()
    )
    members = materialize(_add_sketches(assigned_texts, similarity), "members")
    hub = F.max(F.struct("reach", "set_digest"))["set_digest"].alias("hub")
    neighbourhood_stats = members.groupBy("neighbourhood").agg(
        _block_count(similarity), hub
    )
    oversized = materialize(neighbourhood_stats.filter("blocks > 1"), "crowded")
    edges = _verify(_assign_overlapping_tiles(members, oversized), similarity)
    if oversized.isEmpty():
        return edges
    labelled_members = attach_component(
        members.join(oversized, "neighbourhood", "left_semi"), "doc_id", edges
    )
    unresolved = materialize(
        _prune_unlinkable_members(materialize(labelled_members, "crowds"), similarity),
        "unsettled",
    )
    if unresolved.isEmpty():
        return edges
    return edges.union(_verify(_exhaustive_tiles(unresolved, similarity), similarity))


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents by ``text`` similarity and return ``doc_id, n_shingles, component_id, kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Null, empty and blank texts have no shingles and match nothing. Rows with a null id also match
    nothing and are kept with a null component. Rows that share an id count as one document: each is
    returned with the same component. Texts of any length are compared in full, and other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    sketches = materialize(_add_sketches(texts, similarity).drop("text"), "sketches")
    linkable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = linkable.groupBy("set_digest").agg(
        F.min("doc_id").alias("target"),
        F.min("key").alias("key"),
        F.first("buckets").alias("buckets"),
    )
    distinct_sets = materialize(distinct_sets, "sets")
    exact_edges = (
        linkable.selectExpr("set_digest", "doc_id AS source")
        .join(distinct_sets, "set_digest")
        .select("source", "target")
    )
    edges = materialize(
        exact_edges.filter("source != target").union(
            _find_near_duplicate_edges(texts, distinct_sets, similarity)
        ),
        "links",
    )

    vertices = edges.select(
        F.explode(F.array("source", "target")).alias("doc_id")
    ).distinct()
    components = materialize(attach_component(vertices, "doc_id", edges), "groups")
    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    labelled = sketches.join(
        skew_safe_join(components, min_ids, ["component"]), "doc_id", "left"
    )
    assignments = labelled.select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )
    return assignments.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps, with all their columns.

    Rows that share a kept id are deduplicated to the one whose text sorts first. All rows with a null id are kept.
    """
    groups = group_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    duplicates = materialize(
        groups.groupBy("doc_id", "kept").count().filter("count > 1 OR NOT kept"),
        "surplus",
    )
    unique_docs = bloom_anti_join(
        docs, F.col("doc_id").cast("bigint"), duplicates.select("doc_id")
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    keyed_rows = docs.select(
        F.col("doc_id").cast("bigint"),
        text_or_empty("text").alias("text"),
        F.struct("*").alias("row"),
    )
    first_row = F.min_by("row", F.struct("text", F.col("row").cast("string"))).alias(
        "row"
    )
    return unique_docs.union(
        bloom_join(keyed_rows, repeated_ids, "doc_id")
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )
