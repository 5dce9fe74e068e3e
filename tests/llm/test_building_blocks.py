"""Tests for array helpers, batch slicing, bounded sampling and Bloom filter joins."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridegap.llm import sieve
from ridegap.llm.arrays import hash_words, concat_ranges, split_by_budget
from ridegap.llm.batches import add_columns, iter_slices, text_or_empty
from ridegap.llm.training import bounded_sample


def test_concat_ranges_and_split_by_budget():
    assert concat_ranges(np.array([5, 9, 0]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        0,
        1,
        2,
    ]
    assert list(split_by_budget(np.array([4, 4, 4, 30, 1]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 5),
    ]
    assert list(split_by_budget(np.array([], int), 10)) == []


@settings(deadline=None)
@given(st.lists(st.text("ab\0é ", max_size=40), min_size=2, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_words(pa.array(texts)[1:], np.arange(256) != 32)
    words_per_text = [list(filter(None, text.split(" "))) for text in texts[1:]]
    assert hashes.sizes.tolist() == list(map(len, words_per_text))
    pairs = set(zip(sum(words_per_text, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len(set(sum(words_per_text, [])))
        == len(set(hashes.values.tolist()))
    )


def test_iter_slices_preserves_rows_and_order():
    texts = ["a" * size for size in (0, 5000, 10, 10, 3000, 0)]
    chunks = [chunk.to_pylist() for chunk in iter_slices(pa.array(texts), 1000)]
    assert len(chunks) > 2 and sum(chunks, []) == texts


def test_add_columns_evaluates_udf_once_when_output_is_filtered(spark):
    df = spark.range(5).select(
        F.concat(F.unhex(F.lit("ff")).cast("string"), "id").alias("text")
    )
    result = add_columns(
        df, text_or_empty("text"), lambda texts: [texts], "copy string"
    ).filter("copy LIKE '%3'")
    assert (
        result._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython")
        == 1
    )
    assert [row.copy for row in result.select("copy").collect()] == ["\ufffd3"]


def test_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "if(id < 2000, 7, id) AS value", "if(id >= 4990, 'rare', 'usual') AS kind"
    )
    sample = bounded_sample(df, 100, by="kind").collect()
    assert 20 < len(sample) == len(set(sample)) <= 100
    assert sum(row.kind == "rare" for row in sample) == 10
    assert bounded_sample(df.repartition(3), 100, by="kind").collect() == sample
    assert bounded_sample(df.limit(0), 100).collect() == []


@pytest.mark.parametrize(
    ("filter_words", "most_suspects"), [(1, 10_000), (sieve.FILTER_WORDS, 1000)]
)
def test_bloom_joins_are_exact_even_with_saturated_filter(
    spark, monkeypatch, filter_words, most_suspects
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", filter_words)
    df = spark.range(10_000).selectExpr("nullif(id, 10) AS id")
    keys = spark.range(0, 20_000, 10)
    assert sieve.bloom_join(df, keys, "id").count() == 999
    assert sieve.bloom_anti_join(df, F.col("id"), keys).count() == 9001
    assert (
        sieve._split_by_bloom_filter(df, F.col("id"), keys)[0].count() <= most_suspects
    )
