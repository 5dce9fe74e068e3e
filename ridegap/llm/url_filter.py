"""URL filtering with allow/block rules, falling back to gradient-boosted trees on lexical features."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegap.llm.batches import unique_column_name, text_or_empty
from ridegap.llm.training import bounded_sample
from ridegap.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_SUFFIX_LABELS = (1, 2, 3)
_FOLDS = 5
# Pseudocount, in URLs, for smoothing each suffix's block rate toward a prior of 0.5.
_PRIOR_URLS = 4


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _url_part(group_index: int) -> Column:
    return F.regexp_extract(text_or_empty("url"), _URL_PATTERN, group_index)


def _host() -> Column:
    return F.translate(_url_part(1), string.ascii_uppercase, string.ascii_lowercase)


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each URL's ``host`` and ``path``, plus the longest matching ``rule`` and its ``verdict`` (null if no match).

    The host is the text from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    A null URL or one without ``://`` has an empty host and path. Ties in length go to the first rule listed.
    """
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    matches = [
        F.concat(F.lit("."), host).endswith(f".{rule.host}")
        & path.startswith(rule.path)
        for rule in sorted_rules
    ]

    def select_first_match(values: list[str]) -> Column:
        return F.coalesce(*map(F.when, matches, values), F.lit(None).cast("string"))

    names = [rule.host + rule.path for rule in sorted_rules]
    verdicts = [rule.verdict for rule in sorted_rules]
    parsed_df = urls.withColumns({"host": _host(), "path": _url_part(2)})
    return parsed_df.withColumns(
        {"rule": select_first_match(names), "verdict": select_first_match(verdicts)}
    )


def _char_ratio(text: Column, characters: str) -> Column:
    return 1 - F.coalesce(
        F.try_divide(F.length(F.translate(text, characters, "")), F.length(text)),
        F.lit(1),
    )


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits."""
    characters = F.array_distinct(F.array_remove(F.split(text, ""), ""))
    probabilities = F.transform(
        characters,
        lambda character: 1 - F.length(F.replace(text, character)) / F.length(text),
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def lexical_features() -> Column:
    """Build the lexical feature array for the ``url`` column.

    It contains the length, digit ratio, hyphen/underscore ratio and entropy of the URL, host and path,
    followed by host and path depth, query parameter counts, query length and file extension length.
    """
    host = _host()
    path = _url_part(2)
    query = _url_part(3)
    component_features = F.transform(
        F.array(text_or_empty("url"), host, path),
        lambda text: F.array(
            F.length(text),
            _char_ratio(text, string.digits),
            _char_ratio(text, "-_"),
            _entropy(text),
        ),
    )
    count_patterns = (
        (host, r"[^.]+"),
        (path, r"[^/]+"),
        (query, r"[^&]+"),
        (query, r"=[^&]"),
    )
    counts = [F.regexp_count(text, F.lit(pattern)) for text, pattern in count_patterns]
    extension = F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1)
    return F.concat(
        F.flatten(component_features),
        F.array(*counts, F.length(query), F.length(extension)),
    )


def _suffix(labels: int) -> Column:
    return F.concat(F.lit(f"{labels} "), F.substring_index(_host(), ".", -labels))


def _fold() -> Column:
    return F.pmod(F.hash(text_or_empty("url")), F.lit(_FOLDS))


def _compute_suffix_statistics(labelled_df: DataFrame) -> DataFrame:
    """Compute the out-of-fold log count and smoothed block rate for each host suffix and fold.

    Excluding a URL's own fold prevents target leakage and keeps features consistent between training and scoring.
    """
    suffix = F.explode(F.array(*map(_suffix, _SUFFIX_LABELS))).alias("suffix")
    fold_stats = []
    for fold in range(_FOLDS):
        is_out_of_fold = F.col("fold") != fold
        url_count = F.count_if(is_out_of_fold)
        blocked_count = F.count_if(is_out_of_fold & F.col("blocked"))
        fold_stats.append(
            F.array(
                F.log1p(url_count),
                (blocked_count + _PRIOR_URLS / 2) / (url_count + _PRIOR_URLS),
            )
        )
    exploded_df = labelled_df.select("blocked", _fold().alias("fold"), suffix)
    return exploded_df.groupBy("suffix").agg(F.array(*fold_stats).alias("by_fold"))


def _with_features(
    urls: DataFrame, suffix_stats_df: DataFrame, features_col: str
) -> DataFrame:
    suffix_col = unique_column_name(urls, "suffix")
    stats_col = unique_column_name(urls, "by_fold")
    df = urls.withColumn(features_col, F.array())
    for labels in _SUFFIX_LABELS:
        df = df.withColumn(suffix_col, _suffix(labels)).join(
            suffix_stats_df.toDF(suffix_col, stats_col), suffix_col, "left"
        )
        statistics = F.coalesce(
            F.get(stats_col, _fold()), F.array(F.lit(0.0), F.lit(0.5))
        )
        df = df.withColumn(features_col, F.concat(features_col, statistics)).drop(
            suffix_col, stats_col
        )
    return df.withColumn(
        features_col, array_to_vector(F.concat(lexical_features(), features_col))
    )


@dataclass(frozen=True)
class UrlClassifier:
    """A gradient-boosted tree model and its host suffix statistics.

    ``trees`` is ``None`` if there were no labelled rows. ``suffixes`` grows with the number of labelled hosts.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame


def train_url_classifier(
    labelled_df: DataFrame,
    sample_rows: int = 20_000,
    trees: int = 20,
    max_depth: int = 4,
) -> UrlClassifier:
    """Train gradient-boosted trees on ``url, blocked`` rows. Rows with a null label are ignored.

    Suffix statistics are computed from all labelled rows. The trees are trained on at most
    ``sample_rows`` distinct rows, with an equal quota for each class.
    """
    df = labelled_df.select(
        text_or_empty("url").alias("url"), F.col("blocked").cast("boolean")
    ).dropna()
    df = materialize(df, "labelled-urls")
    suffix_stats_df = materialize(_compute_suffix_statistics(df), "suffixes")
    sample_df = _with_features(
        bounded_sample(df, sample_rows, by="blocked"), suffix_stats_df, "features"
    )
    # The sample is small enough to sort in a single partition, which makes training deterministic.
    sorted_df = sample_df.repartition(1).sortWithinPartitions("url", "blocked")
    sample_df = materialize(
        sorted_df.select("features", F.col("blocked").cast("int").alias("label")),
        "url-sample",
    )
    estimator = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.3, checkpointInterval=-1, seed=0
    )
    return UrlClassifier(
        None if sample_df.isEmpty() else estimator.fit(sample_df.coalesce(1)),
        suffix_stats_df,
    )


def classify_urls(
    urls: DataFrame,
    model: UrlClassifier,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the :func:`apply_rules` columns and the model's ``block_probability``.

    If no rule matches, the verdict is ``block`` when the probability exceeds ``threshold`` and ``allow`` otherwise.
    Null URLs are treated as empty. A model trained without labelled rows gives every URL a probability of 0.
    """
    if model.trees is None:
        scored_df = urls.withColumn("block_probability", F.lit(0.0))
    else:
        features_col = unique_column_name(urls, "features")
        prob_col = unique_column_name(urls, "odds")
        trees = (
            model.trees.copy().setFeaturesCol(features_col).setProbabilityCol(prob_col)
        )
        trees = trees.setRawPredictionCol("").setPredictionCol("")
        scored_df = trees.transform(_with_features(urls, model.suffixes, features_col))
        scored_df = scored_df.withColumn(
            "block_probability", vector_to_array(F.col(prob_col))[1]
        ).drop(features_col, prob_col)
    predicted_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return apply_rules(scored_df, rules).withColumn(
        "verdict", F.coalesce("verdict", predicted_verdict)
    )
