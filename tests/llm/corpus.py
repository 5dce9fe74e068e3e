"""Builders for small test corpora. All words are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha ing tion".split(),
    "bb": "sch ung ei ch über ge ver keit ß zu pf".split(),
    "cc": "eau que ou ai é è elle oi ç aux".split(),
}

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "score count key row word form kept rule host digest payload tree secrets token_ids component parts".split()
CONFLICTING_COLUMNS += "_computed __COMPUTED _word _bits _hashed _key _row _others _suffix _features".split()


def words(rng: random.Random, word_count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(word_count)
    ]


def prose(rng: random.Random, word_count: int, lang: str = "aa") -> str:
    return " ".join(words(rng, word_count, lang))


def split_ascii_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").encode().lower().decode())


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )
