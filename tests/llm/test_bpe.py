"""Tests that the trie-based BPE encoder matches the ``tokenizers`` library and that decoding round-trips."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridegap.llm import bpe, queries
from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.corpus import make_documents, prose, with_conflicting_columns

FRAGMENTS = [
    *"ab e'st1 \n\t\u00a0\u2003\x1c\x85é中😀<|>.",
    "'ll",
    "  ",
    "<|endoftext|>",
    "the",
    "\U000323b0",
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE)))


def encode_with_reference(tokenizer: Tokenizer, texts: list) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_encode_matches_reference_for_arbitrary_text(vocabulary, library, texts):
    assert bpe.encode_texts(
        vocabulary, pa.array(texts)
    ).to_pylist() == encode_with_reference(library, texts)


def test_encode_matches_reference_for_concatenated_tokens_and_prefixes(
    vocabulary, library
):
    rng = random.Random(1)
    tokens = [token.decode() for token in vocabulary.spellings if token.isalpha()]
    words = ["".join(rng.choices(tokens, k=3)) for _ in range(1500)]
    texts = [word[:end] for word in words for end in range(len(word))] + [
        c * n for c in "a=0 é" for n in range(70)
    ]
    assert bpe.encode_texts(
        vocabulary, pa.array(texts)
    ).to_pylist() == encode_with_reference(library, texts)


def test_encode_matches_reference_across_unicode_blocks(vocabulary, library):
    code_points = [
        code_point
        for code_point in range(0, 0x40000, 13)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"a{chr(code_point)}'s 1{chr(code_point)}'t" for code_point in code_points]
    assert bpe.encode_texts(
        vocabulary, pa.array(texts)
    ).to_pylist() == encode_with_reference(library, texts)


def test_trie_compresses_shared_prefixes():
    traversal = bpe._Trie([b"tested", b"a", b"testing", b"test"]).depth_first()
    assert list(traversal) == [
        (0, b"a", 1),
        (0, b"test", 3),
        (4, b"ed", 0),
        (4, b"ing", 2),
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "x<|endoftext|> y",
        "a" * 100_000,
        prose(random.Random(2), 50_000),
    ]
    rows = [
        (None if index == 3 else index // 2, text) for index, text in enumerate(texts)
    ]
    result = bpe.decode(
        bpe.encode(with_conflicting_columns(make_documents(spark, rows)), vocabulary),
        vocabulary,
    )
    expected = [
        (row[0], ids, row[1] or "", "extra")
        for row, ids in zip(rows, encode_with_reference(library, texts))
    ]
    assert_rows(result.select("doc_id", "token_ids", "decoded", "score"), expected)
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, vocabulary, library):
    truncated_ids = encode_with_reference(library, ["a😀"])[0][:-1]
    df = table(
        spark,
        "token_ids array<int>",
        [(None,), ([],), ([64, None, -1, 10**6, 65],), (truncated_ids,)],
    )
    assert [row.decoded for row in bpe.decode(df, vocabulary).collect()] == [
        "",
        "",
        "ab",
        library.decode(truncated_ids),
    ]


def test_load_vocabulary_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not supported"):
        bpe.load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_round_trip_report_digests_match_reference(spark, village_dir, library):
    docs = pq.read_table(f"{village_dir}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(ids),
            *(
                sha256(text.encode()).hexdigest()
                for text in (",".join(map(str, ids)), decoded)
            ),
        )
        for doc_id, ids in zip(
            docs["doc_id"], encode_with_reference(library, docs["text"])
        )
        for decoded in [library.decode(ids, skip_special_tokens=False)]
    ]
    assert_rows(queries.bpe_round_trip(spark, village_dir), expected)
