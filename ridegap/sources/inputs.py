"""Load study inputs from Parquet tables or from raw published files."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from ridegap import filesystem
from ridegap.session import run_concurrently
from ridegap.sources import boundaries, delimited, schemas, trips
from ridegap.sources.gtfs import GtfsFeedReader

# Without these GTFS columns, the coverage jobs would silently return no matches.
REQUIRED_GTFS_COLUMNS = {
    "routes": ("route_id",),
    "trips": ("trip_id", "route_id", "service_id", "shape_id"),
    "stop_times": ("trip_id", "departure_time", "stop_sequence"),
    "shapes": schemas.GTFS_COLUMNS["shapes"],
    "stops": ("stop_id", "stop_lat", "stop_lon", "location_type"),
}
# Required and optional tables for a bus feed.
BUS_TABLES = ("trips", "shapes", "stop_times", "routes")
OPTIONAL_BUS_TABLES = ("agency", "calendar")


class Inputs(ABC):
    """Lazily loaded input tables for one city.

    With an explicit schema, Spark reads missing columns as null, producing plausible but incorrect results.
    Required columns are therefore validated on load, except in feed directories, which need :meth:`check_gtfs`.
    """

    spark: SparkSession

    @abstractmethod
    def raw_trips(self) -> dict[str, DataFrame]:
        """Return raw taxi trips keyed by service, each with its own schema."""

    @abstractmethod
    def lookup(self) -> DataFrame:
        """Return the zone lookup: ``location_id, zone, borough``."""

    @abstractmethod
    def polygons(self) -> DataFrame:
        """Return zone polygons in projected coordinates: ``objectid, location_id, zone, borough, geometry``."""

    @abstractmethod
    def gtfs(self, table: str) -> DataFrame:
        """Return a GTFS table across all feeds as strings, with the feed name in ``gtfs_source``."""

    @abstractmethod
    def paths(self, name: str) -> list[str]:
        """Return the paths or glob patterns for ``taxi_trips``, ``lookup``, ``polygons`` or a GTFS table."""

    def check_gtfs(self, tables: Sequence[str]) -> None:
        """Validate that these GTFS tables exist and have the required columns."""
        run_concurrently(self.spark, (partial(self.gtfs, table) for table in tables))

    def check_all(self) -> None:
        """Validate that all inputs and columns required for a full study are present."""
        run_concurrently(self.spark, (self.raw_trips, self.lookup, self.polygons))
        self.check_gtfs(BUS_TABLES)
        self.check_gtfs(["stops"])

    def edition(self, names: Sequence[str]) -> list[int]:
        """Fingerprint the named inputs by file path, size and modification time, without opening any files."""
        patterns = {pattern for name in names for pattern in self.paths(name)}
        matched_paths = {
            entry.pattern
            for pattern in patterns
            for entry in filesystem.glob(self.spark, pattern)
        }
        files_df = self.spark.read.load(
            sorted(matched_paths), "binaryFile", recursiveFileLookup=True
        )
        return list(
            files_df.selectExpr(
                "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()
        )


@dataclass(frozen=True)
class ParquetInputs(Inputs):
    """A directory with one Parquet table per input, such as ``zone_lookup.parquet``."""

    spark: SparkSession = field(repr=False)
    folder: str
    _checked: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _table(
        self, name: str, schema: str, required_columns: Sequence[str] | None = None
    ) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            *filesystem.find(self.spark, self._path(name), f"table {name}")
        )
        if name not in self._checked:
            inferred_df = self.spark.read.parquet(self._path(name))
            schemas.require_columns(
                inferred_df.columns, required_columns or df.columns, self._path(name)
            )
            self._checked.add(name)
        return df

    def raw_trips(self) -> dict[str, DataFrame]:
        return trips.scan_trips(self.spark, self.folder)

    def lookup(self) -> DataFrame:
        return self._table("zone_lookup", schemas.ZONE_LOOKUP_SCHEMA).withColumnRenamed(
            "locationid", "location_id"
        )

    def polygons(self) -> DataFrame:
        return self._table(
            "zone_polygons", schemas.ZONE_POLYGONS_SCHEMA
        ).withColumnRenamed("locationid", "location_id")

    def gtfs(self, table: str) -> DataFrame:
        name = f"gtfs_{table}"
        schema = schemas.gtfs_schema(table)
        if table in OPTIONAL_BUS_TABLES and not filesystem.exists(
            self.spark, self._path(name)
        ):
            return self.spark.createDataFrame([], schema)
        return self._table(
            name, schema, ("gtfs_source", *REQUIRED_GTFS_COLUMNS.get(table, ()))
        )

    def boundary_files(self) -> DataFrame:
        """Return the raw boundary release files: ``file_path, modified_at, content``."""
        return self._table("boundary_files", schemas.BOUNDARY_FILES_SCHEMA)

    def paths(self, name: str) -> list[str]:
        if name == "taxi_trips":
            return [family.pattern(self.folder) for family in trips.FAMILIES]
        return [
            self._path(
                f"gtfs_{name}" if name in schemas.GTFS_COLUMNS else f"zone_{name}"
            )
        ]


@dataclass(frozen=True)
class RawFileInputs(Inputs):
    """Inputs in their original published formats. Only those used by the job are required.

    :param trip_dir: directory of monthly trip files.
    :param lookup_path: zone lookup CSV.
    :param zones_path: a shapefile, a GeoJSON file or a directory of them.
    :param zones_srid: fallback SRID for shapefiles without a recognized coordinate system.
    :param feed_dirs: GTFS feed directories or glob patterns.
    :param stops_path: subway stops file. If provided, stations in the other feeds are ignored.
    """

    spark: SparkSession = field(repr=False)
    trip_dir: str | None = None
    lookup_path: str | None = None
    zones_path: str | None = None
    zones_srid: int | None = None
    feed_dirs: Sequence[str] = ()
    stops_path: str | None = None

    def _given(self, name: str) -> str:
        path = getattr(self, name)
        if path is None:
            raise FileNotFoundError(f"this job needs {name}, which was not given")
        return path

    @cached_property
    def _feeds(self) -> GtfsFeedReader:
        return GtfsFeedReader(self.spark, self.feed_dirs)

    @cached_property
    def _zone_map(self) -> DataFrame:
        return boundaries.scan_zone_map(
            self.spark, self._given("zones_path"), self.zones_srid
        )

    def raw_trips(self) -> dict[str, DataFrame]:
        return trips.scan_trips(self.spark, self._given("trip_dir"))

    def lookup(self) -> DataFrame:
        return delimited.scan_zone_lookup(self.spark, self._given("lookup_path"))

    def polygons(self) -> DataFrame:
        return self._zone_map

    def gtfs(self, table: str) -> DataFrame:
        if table != "stops" or self.stops_path is None:
            return self._feeds.table(table)
        subway_stops_df = delimited.scan_gtfs_stops(self.spark, self.stops_path)
        if not self.feed_dirs:
            return subway_stops_df
        other_stops_df = self._feeds.table(table).join(
            subway_stops_df.select("gtfs_source").distinct(), "gtfs_source", "left_anti"
        )
        return subway_stops_df.unionByName(
            other_stops_df.filter(
                f"NOT location_type <=> '{schemas.STATION_LOCATION_TYPE}'"
            )
        )

    def paths(self, name: str) -> list[str]:
        if name == "taxi_trips":
            return [
                family.pattern(self._given("trip_dir")) for family in trips.FAMILIES
            ]
        if name == "lookup":
            return [self._given("lookup_path")]
        if name == "polygons":
            return [boundaries.with_companions(self._given("zones_path"))]
        return (
            [self.stops_path]
            if name == "stops" and self.stops_path
            else list(self.feed_dirs)
        )

    def check_gtfs(self, tables: Sequence[str]) -> None:
        """Validate the tables and raise if a feed has only some of them. Bus feeds may omit ``location_type``."""
        for table in tables:
            if table != "stops":
                self._feeds.require(table, REQUIRED_GTFS_COLUMNS[table])
            elif self.stops_path is None:
                self._feeds.require(
                    table, ("stop_id", "stop_lat", "stop_lon"), in_any=["location_type"]
                )
            else:
                delimited.scan_gtfs_stops(self.spark, self.stops_path)
        if len(tables) > 1:
            self._feeds.require_together(tables)
