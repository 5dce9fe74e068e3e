"""Predefined reports. Each runs one operator with its production settings on a full table in a data directory.

The tables are stored as Parquet: ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap.llm import (
    bpe,
    decontamination,
    language_id,
    language_model,
    secret_scan,
    url_filter,
    warc,
)
from ridegap.llm.licenses import scan_licenses
from ridegap.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from ridegap.llm.url_filter import ALLOW, BLOCK, Rule
from ridegap.workspace import create_scratch_folder

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(num_folds: int) -> Column:
    """Flag documents in the holdout fold, one of ``num_folds`` hash-based folds. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), bpe.load_vocabulary()
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 80% similarity threshold on two-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, storing duplicate payloads as revisit records, and read the records back."""
    archive_dir = create_scratch_folder(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    headers = F.col("headers")
    content_length = F.col("http_headers")["content-length"].cast("bigint")
    is_revisit = F.col("record_type") == "revisit"
    return warc.read_archives(spark, archive_dir, strict=True).select(
        headers[warc.PAGE_ID.lower()].cast("bigint").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        headers[warc.REFERS_TO_PAGE_ID.lower()].cast("bigint").alias("refers_to"),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and a comma-separated list of the known licenses it declares."""
    matches_df = scan_licenses(read_table(spark, data_dir, "documents"))
    with_counts_df = matches_df.withColumn(
        "n_licenses", F.size("licenses").cast("bigint")
    )
    return with_counts_df.withColumn("licenses", F.array_join("licenses", ","))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using :data:`URL_RULES`, falling back to a model trained on the rule-labelled URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labelled_df = url_filter.apply_rules(pages, URL_RULES).withColumn(
        "blocked", F.col("verdict") == BLOCK
    )
    classified_df = url_filter.classify_urls(
        pages, url_filter.train_url_classifier(labelled_df), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, per-rule match counts and a digest of the rules' full-match spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = secret_scan.train_secret_classifier(secret_scan.build_seed_findings(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(4)
    )
    model = language_id.train_language_classifier(docs.filter("NOT held_out"))
    return language_id.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with comma-separated item ids and the maximum match metrics."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    items = decontamination.as_completion_items(
        read_table(spark, data_dir, "benchmark")
    )
    leaks = decontamination.find_leaks(docs, items).groupBy(
        F.col("doc_id").alias("leaking_id")
    )
    metric_cols = ("score", "question_overlap", "answer_overlap")
    summary_df = leaks.agg(
        F.collect_set("item_id").alias("items"),
        *(F.max(name).alias(name) for name in metric_cols),
    )
    item_ids = F.coalesce("items", F.array())
    return docs.join(
        summary_df, F.col("doc_id").eqNullSafe(F.col("leaking_id")), "left"
    ).select(
        "doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.array_join(F.sort_array(item_ids).cast("array<string>"), ",").alias(
            "item_ids"
        ),
        *(F.coalesce(name, F.lit(0.0)).alias(name) for name in metric_cols),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and recurrent models trained with a 1/7 holdout."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(7)
    )
    model = language_model.train_language_model(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    scored_df = language_model.score_documents(docs, model)
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
