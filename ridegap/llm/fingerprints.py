"""Merkle trees over paragraphs and sections: equal roots mean equal texts, and differing branches locate edits.

A paragraph is a line with the line breaks after it, so the leaves hold every character. A section
ends at a blank line, and after one paragraph in four, picked by its digest. Boundaries thus depend
on content alone, and an insertion disturbs only the section that it falls in.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ridegap.llm.batches import configure_arrow_batch_size, text_or_empty
from ridegap.llm.sieve import bloom_join
from ridegap.workspace import materialize

_PARAGRAPH_PATTERN = re.compile(r"[^\n]+\n*|\n+")
_ROWS_PER_BATCH = 256

_SECTION_SCHEMA = (
    "digest binary, paragraphs array<struct<digest binary, start int, end int>>"
)
_TREE_SCHEMA = f"root string, sections array<struct<{_SECTION_SCHEMA}>>"
_DIFF_SCHEMA = "likeness double, removed array<struct<start int, end int>>, added array<struct<start int, end int>>"


def _hash_node(level: bytes, children: Iterable[bytes]) -> bytes:
    """Each level has its own prefix, so that no text can pose as a list of digests."""
    return sha256(level + b"".join(children)).digest()


def _build_tree(data: bytes) -> dict:
    groups = [[]]
    for match in _PARAGRAPH_PATTERN.finditer(data.decode(errors="replace")):
        paragraph = match[0]
        digest = _hash_node(b"P", [paragraph.encode()])
        groups[-1].append((digest, *match.span()))
        if digest[0] < 64 or paragraph.isspace() or paragraph.endswith("\n\n"):
            groups.append([])
    sections = [
        (_hash_node(b"S", (leaf[0] for leaf in leaves)), leaves)
        for leaves in groups
        if leaves
    ]
    return {
        "root": _hash_node(b"R", (digest for digest, _ in sections)).hex(),
        "sections": sections,
    }


def _find_unmatched_nodes(nodes: list[dict], others: list[dict]) -> list[dict]:
    """The nodes that are left when each of ``others`` takes away the first one with its digest."""
    spare = Counter(node["digest"] for node in others)
    left = []
    for node in nodes:
        if spare.get(node["digest"]):
            spare[node["digest"]] -= 1
        else:
            left.append(node)
    return left


def _merge_spans(paragraphs: list[dict]) -> list[tuple[int, int]]:
    spans = []
    for paragraph in paragraphs:
        start = (
            spans.pop()[0]
            if spans and spans[-1][1] == paragraph["start"]
            else paragraph["start"]
        )
        spans.append((start, paragraph["end"]))
    return spans


def _diff_trees(old: dict | None, new: dict | None) -> dict | None:
    if old is None or new is None:
        return None
    if old["root"] == new["root"]:
        return {"likeness": 1.0, "removed": [], "added": []}
    old_leaves, new_leaves = (
        [
            leaf
            for section in _find_unmatched_nodes(own["sections"], other["sections"])
            for leaf in section["paragraphs"]
        ]
        for own, other in ((old, new), (new, old))
    )
    removed = _merge_spans(_find_unmatched_nodes(old_leaves, new_leaves))
    added = _merge_spans(_find_unmatched_nodes(new_leaves, old_leaves))
    length = sum(
        tree["sections"][-1]["paragraphs"][-1]["end"]
        for tree in (old, new)
        if tree["sections"]
    )
    changed = max(sum(end - start for start, end in removed + added), 1)
    return {"likeness": 1 - changed / length, "removed": removed, "added": added}


def _apply_arrow_udf(
    function: Callable[..., dict | None], schema: str, *columns: Column
) -> Column:
    """Apply a function to the rows of Arrow batches, with only a few at a time as Python objects."""
    struct = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct)

    def apply(*arrays: pa.Array) -> pa.Array:
        parts = [pa.array([], arrow_type)]
        for start in range(0, len(arrays[0]), _ROWS_PER_BATCH):
            values = (
                array[start : start + _ROWS_PER_BATCH].to_pylist() for array in arrays
            )
            parts.append(pa.array(list(map(function, *values)), arrow_type))
        return pa.concat_arrays(parts)

    return F.arrow_udf(apply, struct)(*columns)


def merkle_tree(text: str) -> Column:
    """The tree of a text column: its ``root`` in hex, and its ``sections`` with their ``paragraphs``.

    Paragraphs carry their place in code points from 0, end exclusive. A null text has the tree of
    the empty text, which has a root and no sections.
    """
    return _apply_arrow_udf(
        _build_tree, _TREE_SCHEMA, text_or_empty(text).cast("binary")
    )


def compare_trees(old: Column, new: Column) -> Column:
    """How two texts differ, from their trees alone: ``likeness``, and the spans ``removed`` and ``added``.

    Only sections without an equal on the other side are opened. Likeness is the share of both
    texts' characters that lie in common paragraphs. It is 1 only for equal texts, empty ones too: a
    mere reordering has no spans and costs one character. Of repeated paragraphs the first ones
    match. If either tree is null, so is the result.
    """
    return _apply_arrow_udf(_diff_trees, _DIFF_SCHEMA, old, new)


def add_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add each whole text's ``tree`` (see :func:`merkle_tree`) and its root as ``fingerprint``.

    A null text has the fingerprint of the empty one. Repeated rows stay, and other columns pass through.
    """
    configure_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("tree", merkle_tree(text)).withColumn(
        "fingerprint", F.col("tree.root")
    )


def _get_root_hashes(docs: DataFrame, name: str) -> DataFrame:
    roots = docs.select("doc_id", merkle_tree("text")["root"].alias(name))
    return roots.groupBy("doc_id").agg(F.min(name).alias(name))


def _materialize_trees(docs: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    trees = bloom_join(docs, wanted, "doc_id").select(
        "doc_id", merkle_tree("text").alias(name)
    )
    return materialize(trees.groupBy("doc_id").agg(F.min(name).alias(name)), "trees")


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """How each document changed between two versions of a corpus with ``doc_id`` and ``text``.

    One row for each id: ``change`` (added, removed, edited or unchanged), ``old_fingerprint``,
    ``new_fingerprint``, and for edited documents the ``difference`` of :func:`compare_trees`. All
    documents meet as roots, and only edited ones are shuffled as texts and trees. Rows without an id
    and other columns are ignored. Of rows that share an id, that with the lowest root counts.
    """
    configure_arrow_batch_size(old.sparkSession)
    old, new = (
        docs.select(F.col("doc_id").cast("bigint"), "text").dropna(subset="doc_id")
        for docs in (old, new)
    )
    before = F.col("old_fingerprint")
    after = F.col("new_fingerprint")
    change = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(before == after, "unchanged")
    )
    roots = _get_root_hashes(old, "old_fingerprint").join(
        _get_root_hashes(new, "new_fingerprint"), "doc_id", "full"
    )
    changes = materialize(
        roots.select(
            "doc_id", change.otherwise("edited").alias("change"), before, after
        ),
        "changes",
    )

    edited = changes.filter("change = 'edited'").select("doc_id")
    trees = _materialize_trees(old, edited, "old").join(
        _materialize_trees(new, edited, "new"), "doc_id"
    )
    differences = trees.select(
        "doc_id", compare_trees(F.col("old"), F.col("new")).alias("difference")
    )
    return changes.join(differences, "doc_id", "left")
