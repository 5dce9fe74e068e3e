"""Display names, category labels and summary text used in job outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps ride-hail licence numbers to operator names.
OPERATOR_NAMES = {"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"}

GAP = "gap"
TRANSIT_STATUSES = ("bus_and_subway", "bus_only", "subway_only", GAP)
BUS_COVERAGES = ("covered", "uncovered")


def decode_operator(licence_col: str) -> Column:
    """Map licence numbers to operator names. Unknown codes pass through unchanged."""
    when_clauses = " ".join(
        f"WHEN '{licence}' THEN '{name}'" for licence, name in OPERATOR_NAMES.items()
    )
    return F.expr(f"CASE {licence_col} {when_clauses} ELSE {licence_col} END")


def classify_transit(has_bus: Column, has_subway: Column) -> Column:
    """Map the bus and subway flags to one of :data:`TRANSIT_STATUSES`."""
    both, bus, subway, gap = TRANSIT_STATUSES
    return (
        F.when(has_bus & has_subway, both)
        .when(has_bus, bus)
        .when(has_subway, subway)
        .otherwise(gap)
    )


def label_bus_coverage(has_bus: Column) -> Column:
    """Map the bus flag to one of :data:`BUS_COVERAGES`."""
    covered, uncovered = BUS_COVERAGES
    return F.when(has_bus, covered).otherwise(uncovered)


def describe_candidate(with_routes: bool) -> Column:
    """Format a candidate row as a one-line summary."""
    summary = F.format_string(
        "%s (%s): %,d trips, mean fare $%.2f",
        F.coalesce("zone", F.format_string("zone %d", "do_location_id")),
        F.coalesce("borough", F.lit("no borough")),
        "trip_count",
        "avg_fare",
    )
    return (
        F.format_string("%s, %d bus routes", summary, "bus_route_count")
        if with_routes
        else summary
    )
