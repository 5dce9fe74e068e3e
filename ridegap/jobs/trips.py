"""Jobs that write trip data: the unified table, quarantined rows, trimmed trips and incremental totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ridegap import filesystem
from ridegap.functions.constants import array_literal
from ridegap.jobs.reporting import log, report_rejects
from ridegap.operators import audits, demand, trips
from ridegap.sources.parquet import write_table
from ridegap.sources.stored_table import StoredTable, partition_by_value
from ridegap.sources.trips import (
    FAMILIES,
    read_file_schemas,
    find_trip_files,
    read_trip_files,
)
from ridegap.study import Study
from ridegap.workspace import materialize

# Progress key, stored alongside the ingested file versions, for the contributions commit that the totals reflect.
_SUMMED_COMMIT = "contributions"


def ingest(study: Study, output_dir: str) -> DataFrame:
    """Overwrite the trip table with all rows from both services, using their common schema."""
    return write_table(study.all_trips.select(*trips.TRIP_COLUMNS), output_dir)


def store_raw(spark: SparkSession, trip_dir: str, output_dir: str) -> DataFrame:
    """Load each family's files into one table with all rows and columns, and return a column profile per file."""
    files_by_family = find_trip_files(spark, trip_dir)
    schemas = read_file_schemas(spark, files_by_family)
    raw_trips = read_trip_files(spark, files_by_family, by_path=True)
    profiles = []
    for family in filter(files_by_family.get, FAMILIES):
        written_df = write_table(
            raw_trips[family.service], f"{output_dir}/{family.file_prefix}.parquet"
        )
        profile_df = audits.profile_columns(
            written_df, {file.name: schemas[file] for file in files_by_family[family]}
        )
        profiles.append(
            profile_df.selectExpr(f"'{family.service}' AS service_type", "*")
        )
    return reduce(DataFrame.union, profiles)


def reconcile_refunds(study: Study, unmatched_dir: str) -> DataFrame:
    """Write refunds with no matching charge, and return demand per zone pair net of duplicates and refunds."""
    refund_counts = materialize(audits.tally_refunds(study.all_trips), "refunds")
    report_rejects(
        audits.get_unmatched_refunds(refund_counts),
        "refunds that match no charge",
        unmatched_dir,
    )
    return audits.compute_net_demand(refund_counts)


def audit(study: Study, quarantine_dir: str) -> DataFrame:
    """Quarantine invalid rows with their source file and rejection reason, and return the per-file audit report."""
    write_table(audits.get_invalid_trips(study.all_trips), quarantine_dir)
    return audits.audit_trip_files(study.all_trips)


def trim_outliers(study: Study, output_dir: str, outlier_pct: float = 1.0) -> DataFrame:
    """Write the outlier ``bounds`` per origin and service, and the ``trips`` within them partitioned by origin."""
    valid_trips = study.city_trips.select(*trips.TRIP_COLUMNS)
    bounds = write_table(
        trips.compute_quantile_bounds(valid_trips, outlier_pct), f"{output_dir}/bounds"
    )
    # Rebalance to handle skew: a low-volume origin gets one file, and a high-volume one is split across tasks.
    trimmed_trips = trips.trim_outliers(valid_trips, bounds).hint(
        "rebalance", "pu_location_id"
    )
    return write_table(
        trimmed_trips, f"{output_dir}/trips", partition_by="pu_location_id"
    )


def _get_file_version(spark: SparkSession, file: filesystem.FileEntry) -> list[int]:
    """Return the size and modification time used to detect whether a file has changed since it was ingested."""
    parts = filesystem.glob(spark, f"{file.path}/*") if file.is_folder else [file]
    return [
        sum(part.size for part in parts),
        max((part.modified_ms for part in parts), default=0),
    ]


def merge_files(spark: SparkSession, trip_dir: str, store_dir: str) -> DataFrame:
    """Incrementally update the stored totals per zone pair from the files in ``trip_dir``, and return them.

    Only new and modified files are read. Each file's contribution is stored separately, and the
    totals are adjusted by the delta between its versions. They are fully recomputed only if
    subtracting a very large amount would lose precision. The ingested file versions are committed
    last, together with the totals, so an interrupted run can simply be retried.
    """
    totals = StoredTable(spark, f"{store_dir}/totals")
    files_by_family = find_trip_files(spark, trip_dir)
    versions = {
        file.name: _get_file_version(spark, file)
        for files in files_by_family.values()
        for file in files
    }
    new_versions = {
        name: version
        for name, version in versions.items()
        if totals.progress.get(name) != version
    }
    log.info(
        "%d of %d trip files are new or republished", len(new_versions), len(versions)
    )
    if not new_versions:
        return totals.read()

    changed_files = {
        family: [file for file in files if file.name in new_versions]
        for family, files in files_by_family.items()
    }
    raw_trips = read_trip_files(spark, changed_files, by_path=True)
    file_names = spark.tvf.explode(
        array_literal(list(new_versions), "array<string>")
    ).toDF("source_file")
    contributions = StoredTable(
        spark, f"{store_dir}/contributions", partition_by_value("source_file")
    )
    contributions.go_back_to(
        totals.progress.get(
            _SUMMED_COMMIT, contributions.number if totals.exists else 0
        )
    )

    def read_signed_contributions(sign: int) -> DataFrame:
        return demand.to_signed_totals(
            contributions.read(beside=file_names).join(
                file_names, "source_file", "left_semi"
            ),
            sign,
        )

    base_dfs = [totals.read(), read_signed_contributions(-1)] if totals.exists else []
    contributions.replace_groups(
        demand.compute_file_contributions(
            trips.valid_trips(trips.union_trips(raw_trips))
        ),
        file_names,
    )
    new_totals = demand.sum_totals(
        reduce(DataFrame.unionByName, base_dfs, read_signed_contributions(1))
    )
    if (
        new_versions.keys() & totals.progress.keys()
        and new_totals.filter("NOT is_precise").head()
    ):
        new_totals = demand.sum_totals(demand.to_signed_totals(contributions.read()))
    totals.replace(
        new_totals.drop("is_precise"),
        totals.progress | new_versions | {_SUMMED_COMMIT: contributions.number},
    )
    return totals.read()
