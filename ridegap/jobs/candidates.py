"""Transit gap analysis based on the stored outputs of the demand, bus and subway jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ridegap import defaults
from ridegap.functions import labels
from ridegap.jobs.reporting import log
from ridegap.operators import coverage, gaps
from ridegap.sources import schemas
from ridegap.sources.delimited import scan_result_csv, write_csv
from ridegap.sources.route_json import scan_route_json

SUMMARY_TOP_N = 3


@dataclass(frozen=True)
class StoredResults:
    """Outputs of the demand, bus and subway jobs. ``stations_path`` is not required for the bus-only analysis.

    :param null_value: string that represents a missing name in the CSV files, such as ``N/A``.
    """

    spark: SparkSession
    demand_path: str
    routes_path: str
    stations_path: str | None = None
    null_value: str | None = None

    @cached_property
    def demand(self) -> DataFrame:
        return scan_result_csv(
            self.spark, self.demand_path, schemas.DEMAND_RESULT_SCHEMA, self.null_value
        )

    @cached_property
    def routes(self) -> DataFrame:
        return coverage.with_zone_ids(scan_route_json(self.spark, self.routes_path))

    @cached_property
    def stations(self) -> DataFrame:
        if self.stations_path is None:
            raise FileNotFoundError(
                "this analysis needs the station table, which was not given"
            )
        return scan_result_csv(
            self.spark,
            self.stations_path,
            schemas.STATION_RESULT_SCHEMA,
            self.null_value,
        )

    @cached_property
    def route_counts(self) -> DataFrame:
        return coverage.count_routes_per_zone(self.routes)

    @cached_property
    def bus_status(self) -> DataFrame:
        return gaps.classify_by_bus(self.demand, self.route_counts)

    @cached_property
    def transit_status(self) -> DataFrame:
        return gaps.classify_zones(self.demand, self.route_counts, self.stations)

    def transit_candidates(self, top_n: int = defaults.TOP_N) -> DataFrame:
        """Return the highest-demand destinations with no bus route from the origin and no subway station."""
        return gaps.get_top_transit_gaps(self.transit_status, top_n)

    def bus_candidates(self, top_n: int = defaults.TOP_N) -> DataFrame:
        """Return the highest-demand destinations with no bus route from the origin."""
        return gaps.get_top_bus_gaps(
            gaps.filter_uncovered_by_bus(self.demand, self.route_counts), top_n
        )


def summarize_candidates(
    candidates: DataFrame, top_n: int = SUMMARY_TOP_N
) -> DataFrame:
    """Return ``demand_rank`` and a one-line ``summary`` for each of the ``top_n`` highest-ranked candidates."""
    summary = labels.describe_candidate(
        with_routes="bus_route_count" in candidates.columns
    )
    return (
        candidates.orderBy("demand_rank")
        .limit(top_n)
        .select("demand_rank", summary.alias("summary"))
    )


def publish(candidates: DataFrame, output_dir: str) -> DataFrame:
    """Write the candidates to a single CSV file and log the top three."""
    written_candidates = write_csv(candidates, output_dir, ["demand_rank"])
    for rank, summary in summarize_candidates(written_candidates).collect():
        log.info("candidate %d: %s", rank, summary)
    return written_candidates


def run(
    results: StoredResults, output_dir: str, top_n: int = defaults.TOP_N
) -> DataFrame:
    """Write ``candidates``, ``summary`` (by coverage status) and ``boroughs`` (trips by borough).

    Returns the candidates. Falls back to the bus-only analysis if no station table is provided.
    """
    if results.stations_path is None:
        zones = results.bus_status
        status_col = "bus_coverage"
        statuses = labels.BUS_COVERAGES
        candidates = results.bus_candidates(top_n)
    else:
        zones = results.transit_status
        status_col = "transit_status"
        statuses = labels.TRANSIT_STATUSES
        candidates = results.transit_candidates(top_n)
    summary = gaps.summarize_by(zones, status_col)
    write_csv(
        summary, f"{output_dir}/summary", [summary["total_trips"].desc(), status_col]
    )
    write_csv(
        gaps.pivot_by_borough(zones, status_col, statuses),
        f"{output_dir}/boroughs",
        ["borough"],
    )
    return publish(candidates, f"{output_dir}/candidates")
