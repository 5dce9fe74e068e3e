"""Licence detection by matching digests of canonicalized text, using only DataFrame functions.

Canonicalization follows the SPDX matching guidelines: case, punctuation, whitespace, list markers,
copyright lines and equivalent spellings are ignored. Any other change produces a different digest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap.llm.batches import text_or_empty
from ridegap.llm.license_texts import KnownLicense, default_licenses
from ridegap.operators.balance import skew_safe_join
from ridegap.workspace import materialize

# Equivalent spellings in licence text, mapping each variant stem to its canonical stem.
EQUIVALENTS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organis": "organiz",
    "per cent": "percent",
    "programme": "program",
    "recognis": "recogniz",
    "sub licens": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
}

_MAX_BROADCAST_LICENSES = 100_000
_FILLER_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
# Matches a copyright notice, but not a line that merely starts with "copyright", as wrapped licence text may.
_COPYRIGHT_PATTERN = (
    r"(?:copyright\W{0,3}?(?:\(c\)|©|\d{4}|year|yyyy)|©|\(c\) *\d{4})[^\n]*"
)
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-h]|i{1,3})[.)] "
_IGNORED_PATTERN = rf"\n{_FILLER_PATTERN}(?:{_COPYRIGHT_PATTERN}(?:\n{_FILLER_PATTERN}all rights reserved)?|{_LIST_MARKER_PATTERN})"
_BLANK_LINE_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"


def canonicalize_text(text: Column) -> Column:
    """Return the canonical form of a text: lower-cased words and numbers separated by single spaces."""
    body = F.regexp_replace(
        F.concat(F.lit("\n"), F.lower(text)), _IGNORED_PATTERN, "\n"
    )
    normalized = F.regexp_replace(
        F.replace(body, F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{N}]+", " "
    )
    for variant, canonical in EQUIVALENTS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    return F.trim(normalized)


def _build_catalog(
    spark: SparkSession, known_licenses: Sequence[KnownLicense]
) -> DataFrame:
    schema = pa.schema({"license_id": pa.string(), "text": pa.string()})
    licenses = spark.createDataFrame(
        pa.Table.from_pylist([entry._asdict() for entry in known_licenses], schema)
    )
    canonical_forms = licenses.select(
        "license_id", canonicalize_text(text_or_empty("text")).alias("form")
    )
    catalog = canonical_forms.groupBy("form").agg(
        F.collect_set("license_id").alias("license_ids")
    )
    return materialize(catalog, "licenses").filter("form != ''")


def _select_prefilter_keywords(canonical_forms: list[str]) -> list[str]:
    """Greedily select a few keywords, preferring long ones, so that every canonical form contains at least one."""
    keywords, uncovered = [], [set(form.split()) for form in canonical_forms]
    while uncovered:
        counts = Counter(word for word_set in uncovered for word in word_set)
        keywords.append(
            max(counts, key=lambda word: (min(len(word), 7), counts[word], word))
        )
        uncovered = [word_set for word_set in uncovered if keywords[-1] not in word_set]
    return keywords


def scan_licenses(
    docs: DataFrame, known_licenses: Sequence[KnownLicense] | None = None
) -> DataFrame:
    """Scan each row's ``text`` and return ``doc_id, canonical_digest, licenses, is_license_text``.

    ``licenses`` is the sorted list of known licences that match the full text, a full paragraph or
    a full line; ``is_license_text`` is true if the full text matches. A mention within a line does
    not match. Null and empty texts get the digest of the empty string and no licences. Rows with
    null or duplicate ids are all returned, and other columns are ignored.
    """
    known_licenses = default_licenses() if known_licenses is None else known_licenses
    catalog = _build_catalog(docs.sparkSession, known_licenses)
    license_digests = catalog.select(F.sha2("form", 256).alias("digest"), "license_ids")
    license_digests = (
        F.broadcast(license_digests)
        if len(known_licenses) <= _MAX_BROADCAST_LICENSES
        else license_digests
    )

    # Skip splitting texts with no keyword: any word in a paragraph or line also appears in the full text.
    keywords = _select_prefilter_keywords(
        catalog.select("form").toArrow()["form"].to_pylist()
    )
    has_keyword = F.exists(
        F.lit(keywords).cast("array<string>"),
        lambda keyword: F.contains("form", keyword),
    )
    parts = F.array_union(F.split("text", _BLANK_LINE_PATTERN), F.split("text", "\n"))
    part_digests = F.when(
        has_keyword,
        F.transform(parts, lambda part: F.sha2(canonicalize_text(part), 256)),
    ).otherwise(F.array())
    texts = docs.select("doc_id", text_or_empty("text").alias("text")).withColumn(
        "form", canonicalize_text(F.col("text"))
    )
    hashed = texts.select(
        "doc_id",
        F.sha2("form", 256).alias("canonical_digest"),
        part_digests.alias("parts"),
    )
    hashed = materialize(hashed, "digests").withColumn(
        "layout", F.xxhash64("canonical_digest", "parts")
    )

    part_matches = hashed.select("layout", F.explode("parts").alias("digest")).join(
        license_digests, "digest"
    )
    part_licenses = part_matches.groupBy("layout").agg(
        F.flatten(F.collect_set("license_ids")).alias("part_ids")
    )
    full_text_licenses = hashed.join(
        license_digests, F.col("canonical_digest") == F.col("digest"), "left"
    )
    matched_ids = F.array_sort(
        F.array_distinct(F.flatten(F.array_compact(F.array("license_ids", "part_ids"))))
    )
    return skew_safe_join(full_text_licenses, part_licenses, ["layout"], "left").select(
        "doc_id",
        "canonical_digest",
        matched_ids.alias("licenses"),
        F.col("license_ids").isNotNull().alias("is_license_text"),
    )
