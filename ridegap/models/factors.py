"""Multiplicative model that predicts a positive target as a base level times one factor per term.

A term is a combination of categorical features, such as a zone pair or an hour of the day. Terms are
fitted sequentially to the residuals of the earlier terms, each with one grouped aggregation, so
fitting takes a few scans regardless of row count. The fitted model is a set of small lookup tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap.functions.constants import array_literal
from ridegap.sources.parquet import write_table
from ridegap.workspace import materialize


@dataclass(frozen=True)
class Term:
    """A model term with one factor per distinct combination of values in ``columns``.

    :param prior: pseudo-count of zero-residual rows added to each category, which regularizes rare categories.
    :param clip: maximum absolute log residual per row, which limits the influence of outliers.
    """

    columns: tuple[str, ...]
    prior: float
    clip: float


def _category_hash_expr(columns: Sequence[str]) -> str:
    """Return a SQL expression that hashes ``columns`` to a 64-bit key, treating null as a distinct value."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"


@dataclass(frozen=True)
class FactorModel:
    """A fitted model, with ``level`` and each table's ``effect`` in log space. Unseen categories have zero effect."""

    level: float
    terms: tuple[tuple[str, ...], ...]
    tables: tuple[DataFrame, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, label_col: str, terms: Sequence[Term], level: float
    ) -> FactorModel:
        """Fit ``terms`` in order, using ``level`` as the log-space intercept."""
        model = cls(level, (), ())
        for term in terms:
            residual_sql = f"least(greatest(ln({label_col}) - log_prediction, {-term.clip}D), {term.clip}D)"
            # Round to nine decimals to remove floating-point noise from summation order, so refits are reproducible.
            effect = F.bround(
                F.expr(f"sum({residual_sql}) / (count(*) + {term.prior}D)"), 9
            ).alias("effect")
            category = F.expr(_category_hash_expr(term.columns)).alias("category")
            effects = model._with_log_prediction(df).groupBy(category).agg(effect)
            model = cls(
                level,
                (*model.terms, term.columns),
                (*model.tables, materialize(effects, "effects")),
            )
        return model

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Add predictions as ``prediction_col``. They are always finite and positive."""
        return self._with_log_prediction(df).select(
            *df.columns, F.exp("log_prediction").alias(prediction_col)
        )

    def _with_log_prediction(self, df: DataFrame) -> DataFrame:
        scored = df.withColumn("log_prediction", F.lit(self.level))
        for columns, table in zip(self.terms, self.tables):
            scored = scored.join(
                table, F.expr(f"category = {_category_hash_expr(columns)}"), "left"
            ).selectExpr(
                *df.columns, "log_prediction + coalesce(effect, 0) AS log_prediction"
            )
        return scored

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        spark = self.tables[0].sparkSession
        for index, table in enumerate(self.tables):
            write_table(table, f"{path}/term_{index}")
        settings = {
            "level": F.lit(self.level),
            "terms": array_literal(list(self.terms), "array<array<string>>"),
        }
        write_table(
            spark.range(1, numPartitions=1).withColumns(settings).drop("id"),
            f"{path}/settings",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load a model written by :meth:`save`."""
        level, terms = (
            spark.read.schema("level double, terms array<array<string>>")
            .parquet(f"{path}/settings")
            .first()
        )
        reader = spark.read.schema("category bigint, effect double")
        tables = tuple(
            reader.parquet(f"{path}/term_{index}") for index in range(len(terms))
        )
        return cls(level, tuple(map(tuple, terms)), tables)
