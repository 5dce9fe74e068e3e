"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, secret redaction, BPE.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the Parquet
tables ``documents`` and ``benchmark``. Every stage except the last returns the ``documents`` schema;
extra input columns are ignored. Texts are never truncated, and empty input produces empty output.
Each stage's docstring describes how it handles nulls and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap.llm import bpe, decontamination, language_id, near_duplicates, secret_scan
from ridegap.llm.queries import read_table
from ridegap.session import build_session
from ridegap.workspace import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop the rows it rejects.

    Rejects include null texts and texts without letters. Other rows are unchanged, even if duplicated or unlabelled.
    """
    docs = docs.select(COLUMNS)
    model = language_id.train_language_classifier(docs)
    return (
        language_id.identify_language(docs, model)
        .filter("NOT rejected")
        .select(COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% similarity over five-word shingles, keeping the smallest id per cluster.

    Rows with no words or a null id are never treated as duplicates.
    """
    return near_duplicates.drop_near_duplicates(docs.select(COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null texts and uncontaminated duplicates are kept."""
    docs = docs.select(COLUMNS)
    benchmark_items = decontamination.as_completion_items(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(
        docs, decontamination.find_leaks(docs, benchmark_items)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with ``[SECRET]`` and recompute ``n_chars`` for the affected rows. No rows are dropped."""
    docs = docs.select(COLUMNS)
    model = secret_scan.train_secret_classifier(secret_scan.build_seed_findings(docs))
    n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        secret_scan.redact_secrets(docs, model)
        .withColumn("n_chars", n_chars)
        .select(COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text). Nulls get no tokens."""
    decoded = bpe.encode_and_decode(docs.select(COLUMNS), bpe.load_vocabulary())
    round_trips = (F.col("decoded") == F.coalesce("text", F.lit(""))).alias(
        "round_trips"
    )
    return decoded.select(
        *COLUMNS,
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        round_trips,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
