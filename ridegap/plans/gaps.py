"""Transit gap analyses: zones with high airport taxi demand and no public transit coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegap import defaults
from ridegap.functions.labels import BUS_COVERAGES, TRANSIT_STATUSES
from ridegap.jobs import candidates, full_study, maps
from ridegap.operators import gaps, ranking
from ridegap.study import Study
from ridegap.workspace import materialize, create_scratch_folder


def zone_transit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand, bus and subway coverage, and transit status for each airport trip destination."""
    return Study.of_tables(spark, data_dir).transit_status


def transit_gap_candidates(
    spark: SparkSession,
    data_dir: str,
    origin_id: int = defaults.ORIGIN_ID,
    top_n: int = defaults.TOP_N,
) -> DataFrame:
    """Return new route candidates: the busiest destinations with neither an airport bus nor a station."""
    ranked_df = gaps.get_top_transit_gaps(
        Study.of_tables(spark, data_dir, origin_id).transit_status, top_n
    )
    return candidates.publish(ranked_df, create_scratch_folder(spark, "candidates"))


def bus_gap_candidates(
    spark: SparkSession,
    data_dir: str,
    origin_id: int = defaults.ORIGIN_ID,
    top_n: int = defaults.TOP_N,
) -> DataFrame:
    """Return the busiest destinations with no airport bus coverage, regardless of subway coverage."""
    study = Study.of_tables(spark, data_dir, origin_id)
    ranked_df = gaps.get_top_bus_gaps(
        gaps.filter_uncovered_by_bus(study.demand, study.route_counts), top_n
    )
    return candidates.publish(ranked_df, create_scratch_folder(spark, "candidates"))


def candidate_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify zones removed from or added to the bus-only candidate list when subway coverage is included."""
    return gaps.compare_candidate_lists(
        materialize(Study.of_tables(spark, data_dir).transit_status, "status")
    )


def hidden_gap_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destinations missing from the candidate list because airport buses pass through without stopping."""
    study = Study.of_tables(spark, data_dir)
    return gaps.find_hidden_gaps(
        study.demand, study.route_visits, study.station_coverage
    )


def transit_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate zone count, trip count and mean fare by transit status."""
    return gaps.summarize_by(
        Study.of_tables(spark, data_dir).transit_status, "transit_status"
    )


def bus_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate zone count, trip count and mean fare by the destination's airport bus coverage."""
    return gaps.summarize_by(
        Study.of_tables(spark, data_dir).bus_status, "bus_coverage"
    )


def borough_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot airport trip counts by destination borough and transit status."""
    return gaps.pivot_by_borough(
        Study.of_tables(spark, data_dir).transit_status,
        "transit_status",
        TRANSIT_STATUSES,
    )


def borough_bus_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot airport trip counts by destination borough and bus coverage."""
    return gaps.pivot_by_borough(
        Study.of_tables(spark, data_dir).bus_status, "bus_coverage", BUS_COVERAGES
    )


def transit_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build map layers: zones by transit status, demand bubbles, the origin, schematic routes and stations."""
    return maps.publish(
        Study.of_tables(spark, data_dir), create_scratch_folder(spark, "map")
    )


def bus_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build map layers: zones by bus coverage, demand bubbles, the origin and schematic routes."""
    return maps.publish(
        Study.of_tables(spark, data_dir),
        create_scratch_folder(spark, "map"),
        with_subway=False,
    )


def gap_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study end to end, write all outputs and return the control totals."""
    return full_study.run(
        Study.of_tables(spark, data_dir), create_scratch_folder(spark, "study")
    )


def all_origin_gap_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank new route candidates for every origin zone that has a polygon."""
    study = Study.of_tables(spark, data_dir)
    return gaps.rank_gaps_per_origin(
        study.city_trips,
        study.polygons,
        study.lookup,
        study.routes,
        study.station_coverage,
    )


def monthly_gap_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the airport's gap zones per month to identify year-round candidates."""
    study = Study.of_tables(spark, data_dir)
    return gaps.rank_by_month(
        study.real_gaps(gaps.aggregate_monthly_demand(study.origin_trips))
    )


def two_way_gap_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank gap zones by total trips to and from the airport, since a new route would serve both directions."""
    study = Study.of_tables(spark, data_dir)
    gaps_df = study.real_gaps(
        gaps.aggregate_two_way_demand(study.valid_trips, study.origin_id), "location_id"
    )
    return ranking.demand_rank(gaps_df.drop("borough"), "total_trips", "location_id")


def candidate_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly profile of airport pickups for each candidate to inform scheduling."""
    study = Study.of_tables(spark, data_dir)
    return gaps.build_weekly_profile(
        study.origin_trips, gaps.get_top_transit_gaps(study.transit_status)
    )
