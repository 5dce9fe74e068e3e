"""Trie-based byte-level BPE encoding, and the corresponding decoding.

Dropping the last token of an encoding gives the encoding of the remaining prefix. Storing the last
token of each prefix is therefore enough to recover every encoding, and words with a common prefix
reuse that state.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Replace

from ridegap.llm.arrays import RaggedArray, utf8_bytes
from ridegap.llm.batches import add_columns, text_or_empty

DEFAULT_FILE = "byte_bpe_50k.json"

# Pre-tokenization pattern that byte-level tokenizers use to split text into words.
_WORD_PATTERN_TEMPLATE = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?[^\s{letter}{number}]+|\s+(?!\S)|\s+"
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)
# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_NO_TOKEN = -1
_TRIE_TEXT_BYTES = 2 << 20
_PAIR_CACHE_SIZE = 1 << 17


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's tokens and merge rules. Sent to every executor; its size is independent of the corpus."""

    spellings: list[bytes]
    byte_ids: list[int]
    merges: dict[tuple[int, int], int]
    # Maps each merged token id to (merge rank, right token id).
    origins: dict[int, tuple[int, int]]
    added: dict[str, int]
    # Regex character class of letters and numbers that are newer than the tokenizer's Unicode tables.
    too_new: str

    def absorb(self, prev_token: int, token: int) -> int:
        """Return the first merge of ``token`` with a prefix ending in ``prev_token``, or ``_NO_TOKEN``.

        As merges are applied, the prefix ends in successively longer right subtokens of ``prev_token``.
        The result uses the earliest one that merges with ``token`` before merging with its left neighbor.
        """
        best_merge = _NO_TOKEN
        rank_limit = len(self.merges)
        while prev_token != _NO_TOKEN:
            merged = self.merges.get((prev_token, token))
            if merged is not None and self.origins[merged][0] < rank_limit:
                best_merge = merged
            rank_limit, prev_token = self.origins.get(prev_token, (0, _NO_TOKEN))
        return best_merge


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = {
        "a model other than plain BPE": model["type"] != "BPE"
        or any(map(model.get, options)),
        "a normalizer": config.get("normalizer"),
        "another pre-tokenizer than ByteLevel": pre_tokenizer.get("type")
        != "ByteLevel",
        "pre-tokenizer options": pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        "added tokens that hold or strip spaces": any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        ),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(
            f"the tokenizer has {' and '.join(found)}, which is not supported"
        )


def _get_unsupported_characters() -> str:
    """Return a character class of the letters and numbers recognized by ``regex`` but not by ``tokenizers``."""
    all_chars = np.arange(0x40000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    alphanumerics = regex.sub(r"[^\p{L}\p{N}]+", "", all_chars)
    # U+10FFFF is never a letter, and keeps the class from being empty.
    code_points = np.array(
        [
            *map(
                ord, Replace(Regex(r"[\p{L}\p{N}]+"), "").normalize_str(alphanumerics)
            ),
            0x10FFFF,
        ]
    )
    spans = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(span[0])}-{chr(span[-1])}" for span in spans) + "]"


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE ``tokenizer.json``, defaulting to :data:`DEFAULT_FILE` in ``$TOKENIZER_DIR``."""
    config = json.loads(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
    )
    _validate_tokenizer_config(config)
    ids = config["model"]["vocab"]
    added = {token["content"]: token["id"] for token in config["added_tokens"]}
    escaped = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(escaped)
    }

    token_bytes = [b""] * (max([*ids.values(), *added.values()]) + 1)
    for token, token_id in ids.items():
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if token not in added else b""
        )
    for token, token_id in added.items():
        token_bytes[token_id] = token.encode()

    merges, origins = {}, {}
    for rank, merge in enumerate(config["model"]["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        merged = ids[left + right]
        if merged in origins or any(
            len(part) > 1 and ids[part] not in origins for part in (left, right)
        ):
            raise ValueError(
                f"merge {rank} repeats a token, or uses one that no earlier merge makes"
            )
        merges[ids[left], ids[right]] = merged
        origins[merged] = (rank, ids[right])
    byte_ids = [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
    return Vocabulary(
        token_bytes, byte_ids, merges, origins, added, _get_unsupported_characters()
    )


class _Trie:
    """A trie of distinct words, stored as one branch per word: the common prefix length and remaining suffix.

    Words are inserted in byte order, so each one branches off the path of the previous word and
    the branches are stored in depth-first order.
    """

    def __init__(self, words: list[bytes]):
        self.numbers = sorted(range(len(words)), key=words.__getitem__)
        self.forks, self.branches = [], []
        prev_word = b""
        for word in map(words.__getitem__, self.numbers):
            prefix_len = 0
            for byte, prev_byte in zip(word, prev_word):
                if byte != prev_byte:
                    break
                prefix_len += 1
            self.forks.append(prefix_len)
            self.branches.append(word[prefix_len:])
            prev_word = word

    def depth_first(self) -> Iterator[tuple[int, bytes, int]]:
        """Iterate over the branches depth-first as (common prefix length, suffix, word index) tuples."""
        return zip(self.forks, self.branches, self.numbers)


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.ListArray:
    """Encode distinct words as token ids, computing the last token of each distinct prefix only once."""
    find_merge = lru_cache(_PAIR_CACHE_SIZE)(vocabulary.absorb)
    byte_ids = vocabulary.byte_ids
    token_lengths = list(map(len, vocabulary.spellings))
    encodings = [()] * len(words)
    last_tokens = [_NO_TOKEN]
    for prefix_len, suffix, word_idx in _Trie(
        words.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    ).depth_first():
        del last_tokens[prefix_len + 1 :]
        for byte in suffix:
            token = byte_ids[byte]
            while (
                merged := find_merge(last_tokens[-token_lengths[token]], token)
            ) != _NO_TOKEN:
                token = merged
            last_tokens.append(token)
        reversed_tokens, depth = [], len(last_tokens) - 1
        while depth:
            reversed_tokens.append(last_tokens[depth])
            depth -= token_lengths[last_tokens[depth]]
        encodings[word_idx] = tuple(reversed_tokens[::-1])
    for token, token_id in vocabulary.added.items():
        if (word_idx := words.index(token).as_py()) >= 0:
            encodings[word_idx] = (token_id,)
    return pa.array(encodings, pa.list_(pa.int32()))


def _encode_distinct(
    string_lists: pa.ListArray, encode_fn: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token ids for each list of strings, deduplicating the strings before encoding."""
    distinct = string_lists.values.dictionary_encode()
    encoded = encode_fn(distinct.dictionary).take(distinct.indices)
    return pa.ListArray.from_arrays(
        encoded.offsets.take(string_lists.offsets), encoded.values
    )


def _get_word_pattern(vocabulary: Vocabulary, chunks: pa.Array) -> regex.Pattern:
    """Compile the word pattern. Excluding unsupported characters is slower, so do it only if any are present."""
    letter, number = r"\p{L}", r"\p{N}"
    if pc.any(pc.match_substring_regex(chunks, vocabulary.too_new)).as_py():
        letter = f"[{letter}--{vocabulary.too_new}]"
        number = f"[{number}--{vocabulary.too_new}]"
    return regex.compile(
        _WORD_PATTERN_TEMPLATE.format(letter=letter, number=number), regex.VERSION1
    )


def _encode_chunks(vocabulary: Vocabulary, chunks: pa.Array) -> pa.ListArray:
    find_words = _get_word_pattern(vocabulary, chunks).findall
    added_tokens = sorted(vocabulary.added, key=len, reverse=True)
    split_on_added_tokens = re.compile(
        f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
    ).split
    words, offsets = [], [0]
    for chunk in chunks.to_numpy(zero_copy_only=False):
        for part in split_on_added_tokens(chunk):
            words += [part] if part in vocabulary.added else find_words(part)
        offsets.append(len(words))
    words_per_chunk = pa.ListArray.from_arrays(offsets, pa.array(words, pa.string()))
    return _encode_distinct(words_per_chunk, partial(_encode_words, vocabulary))


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode each text as token ids. The input must not contain nulls."""
    # A space before a non-whitespace character always starts a word, so the word pattern only needs
    # to run on the distinct chunks between those spaces.
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & ~_IS_WHITESPACE_LEAD_BYTE.take(data[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1,
        pa.py_buffer(boundaries.astype(np.int32)),
        pa.py_buffer(data),
    )
    chunks_per_text = pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets).astype(np.int32), chunks
    )
    return _encode_distinct(chunks_per_text, partial(_encode_chunks, vocabulary))


def _decode_lists(token_bytes: pa.Array, id_lists: pa.ListArray) -> list[str]:
    ids = id_lists.flatten().fill_null(_NO_TOKEN).to_numpy()
    tokens = token_bytes.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
    ).fill_null(b"")
    text_bytes = pc.binary_join(
        RaggedArray.of_sizes(tokens, id_lists.value_lengths().to_numpy()).to_arrow(),
        b"",
    )
    return [data.decode(errors="replace") for data in text_bytes.to_pylist()]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of each full text, without adding BOS or EOS tokens.

    Special token strings in the text are encoded as those tokens. Null or empty text produces no
    tokens. Duplicate rows are preserved, and other columns pass through unchanged, including nulls.
    """

    def encode_batch(texts: pa.Array) -> list:
        return [encode_texts(vocabulary, texts)]

    return add_columns(
        docs,
        text_or_empty(text_col),
        encode_batch,
        "token_ids array<int>",
        _TRIE_TEXT_BYTES,
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text for each list of token ids, including special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    token_bytes = pa.array(vocabulary.spellings, pa.binary())
    id_lists = F.coalesce(F.col(token_ids_col), F.array())
    return add_columns(
        docs,
        id_lists,
        lambda batch: [_decode_lists(token_bytes, batch)],
        "decoded string",
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one step, so each task needs one Python worker instead of two."""
    token_bytes = pa.array(vocabulary.spellings, pa.binary())

    def round_trip_batch(texts: pa.Array) -> list:
        token_ids = encode_texts(vocabulary, texts)
        return [token_ids, _decode_lists(token_bytes, token_ids)]

    return add_columns(
        docs,
        text_or_empty(text_col),
        round_trip_batch,
        "token_ids array<int>, decoded string",
        _TRIE_TEXT_BYTES,
    )
