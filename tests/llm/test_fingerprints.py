"""Tests for Merkle tree fingerprints and for locating edits by comparing trees."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ridegap.llm.fingerprints import (
    add_fingerprints,
    compare_trees,
    locate_edits,
    merkle_tree,
)
from tests.builders import table
from tests.llm.corpus import make_documents, prose, with_conflicting_columns

LINES = [prose(random.Random(seed), 8, "cc") + "\n" for seed in range(20_000)]


def compare_text_pairs(spark, pairs: list[tuple]) -> list:
    pairs_df = table(spark, "old string, new string", pairs)
    return [
        row[0]
        for row in pairs_df.select(
            compare_trees(merkle_tree("old"), merkle_tree("new"))
        ).collect()
    ]


def test_root_hashes_match_iff_texts_are_equal(spark):
    rng = random.Random(1)
    texts = [
        None,
        *("".join(rng.choices("ab \n\n\r", k=rng.randrange(7))) for _ in range(1500)),
    ]
    rows = add_fingerprints(
        with_conflicting_columns(
            make_documents(spark, [(None, text) for text in texts])
        )
    ).collect()
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert len(rows) == len(texts) and {row.score for row in rows} == {"extra"}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
    )
    for row in rows:
        leaves = [leaf for section in row.tree.sections for leaf in section.paragraphs]
        assert "".join(row.text[leaf.start : leaf.end] for leaf in leaves) == (
            row.text or ""
        )
    assert add_fingerprints(make_documents(spark, [])).collect() == []


def test_locates_edits_in_long_text(spark):
    old = "".join(LINES)
    new = "".join(
        [*LINES[:5], "😀 inserted\n", *LINES[5:900], *LINES[902:-1], "changed"]
    )
    (difference,) = compare_text_pairs(spark, [(old, new)])
    assert [old[start:end] for start, end in difference.removed] == [
        LINES[900] + LINES[901],
        LINES[-1],
    ]
    assert [new[start:end] for start, end in difference.added] == [
        "😀 inserted\n",
        "changed",
    ]
    assert 0.999 < difference.likeness < 1


def test_insertion_preserves_other_section_digests(spark):
    docs = make_documents(
        spark, [(1, "".join(LINES[:400])), (2, "".join(["first\n", *LINES[:400]]))]
    )
    old, new = (
        set(row[0])
        for row in add_fingerprints(docs).select("tree.sections.digest").collect()
    )
    assert len(old) > 50 and len(old - new) <= 1


def test_similarity_matches_hand_computed_values(spark):
    cases = {
        (None, ""): (1.0, [], []),
        ("", "ab"): (0.0, [], [(0, 2)]),
        ("abc\nxyz\n", "abc\nuvw\n"): (0.5, [(4, 8)], [(4, 8)]),
        ("a\n\na\n\na\n\n", "a\n\n"): (0.5, [(3, 9)], []),
        ("a\nb\n", "b\na\n"): (0.875, [], []),
    }
    assert compare_text_pairs(spark, list(cases)) == list(cases.values())
    trees = add_fingerprints(make_documents(spark, [(1, "a")]))
    assert (
        trees.select(
            compare_trees(F.col("tree"), F.when(F.lit(False), F.col("tree")))
        ).first()[0]
        is None
    )


def test_compares_corpus_versions_by_doc_id(spark):
    long_text = "".join(LINES)
    old = [
        (1, "abc\nxyz\n"),
        *[(2, "same")] * 3,
        (3, None),
        (4, "gone"),
        (6, "a"),
        (6, "b"),
        (7, long_text),
        (None, "a"),
    ]
    new = [
        *[(1, "abc\nuvw\n")] * 2,
        (2, "same"),
        (3, ""),
        (5, None),
        (6, "b"),
        (6, "a"),
        (7, long_text + "z"),
        (None, "b"),
    ]
    changes = locate_edits(
        with_conflicting_columns(make_documents(spark, old)), make_documents(spark, new)
    ).collect()
    assert sorted((row.doc_id, row.change, row.difference) for row in changes) == [
        (1, "edited", (0.5, [(4, 8)], [(4, 8)])),
        (2, "unchanged", None),
        (3, "unchanged", None),
        (4, "removed", None),
        (5, "added", None),
        (6, "unchanged", None),
        (
            7,
            "edited",
            (
                1 - 1 / (2 * len(long_text) + 1),
                [],
                [(len(long_text), len(long_text) + 1)],
            ),
        ),
    ]
    assert (
        locate_edits(make_documents(spark, []), make_documents(spark, [])).collect()
        == []
    )
