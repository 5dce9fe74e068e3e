"""Apply vectorized functions to a column in size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ridegap.llm.arrays import split_by_budget

SLICE_SIZE = 1 << 20
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Fixed overhead added to each row's size, so that slices of short rows are also bounded.
_ROW_SIZE = 256


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    name = f"_{name}"
    return unique_column_name(df, name) if name in map(str.lower, df.columns) else name


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 with U+FFFD. Expects no nulls. Arrow validates UTF-8 much faster than the JVM."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                data.decode(errors="replace")
                for data in texts.cast(pa.binary()).to_pylist()
            ]
        )
    return texts.cast(pa.string())


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Split non-null strings or lists at row boundaries into slices of about ``slice_size`` bytes or elements."""
    is_list = pa.types.is_list(values.type)
    row_sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    costs = row_sizes.to_numpy().astype(int) + _ROW_SIZE
    for start, end in split_by_budget(
        costs, costs.sum() // max(round(costs.sum() / slice_size), 1) + 1
    ):
        yield values[start:end] if is_list else sanitize_utf8(values[start:end])


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to :data:`BATCH_BYTES`, unless the session already sets a limit.

    Spark's default is eight times as large, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def add_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Sequence],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``compute_fn`` to each slice of ``input_col``.

    Only ``input_col`` is sent to Python, and there is no shuffle. Spark serializes everything that
    ``compute_fn`` captures, such as a model, to every executor, so the closure must be bounded in size.
    """
    configure_arrow_batch_size(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_size):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(
                        compute_fn(batch_slice), fields, strict=True
                    )
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
            pa.default_memory_pool().release_unused()

    # Wrap the UDF in explode_outer so it is evaluated once, even if both a filter and a projection use its result.
    result_col = unique_column_name(df, "computed")
    result_df = df.withColumn(
        result_col,
        F.explode_outer(F.array(F.arrow_udf(compute_slices, return_type)(input_col))),
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in return_type.names}
    ).drop(result_col)
