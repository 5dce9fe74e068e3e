"""Predefined analyses of the airport zone, each a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a directory of Parquet tables, as described by :class:`ridegap.sources.inputs.ParquetInputs`.
Analyses backed by a job write to a temporary directory that exists for the lifetime of the
application. Call the job directly to set the output directory, the origin or other options.
"""
