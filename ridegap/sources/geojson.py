"""Read zone boundaries and write map layers as GeoJSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap import filesystem
from ridegap.functions.projection import DEGREES_SRID, geometry_to_positions

# Accepted names for the zone ID property, in order of preference.
ID_PROPERTIES = ("LocationID", "location_id", "locationid")

ERROR_NOT_FEATURE_COLLECTION = "not a UTF-8 FeatureCollection"
ERROR_NO_ID_PROPERTY = (
    f"no feature has any of the properties {', '.join(ID_PROPERTIES)}"
)
ERROR_INVALID_ID = "a feature has an absent or malformed zone id"

# The JSON parser ignores trailing content, so each file is wrapped in an envelope object to detect it.
_COLLECTION_SCHEMA = """
    collection struct<
        type:string,
        features:array<struct<properties:map<string,variant>,geometry:struct<type:string,coordinates:string>>>>,
    is_closed boolean,
    unparsed string"""
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "unparsed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Normalize a Polygon to a single-part MultiPolygon.
_GEOMETRY_EXPR = """transform(
    from_json(
        CASE feature.geometry.type
            WHEN 'MultiPolygon' THEN feature.geometry.coordinates
            WHEN 'Polygon' THEN concat('[', feature.geometry.coordinates, ']')
        END,
        'array<array<array<array<double>>>>'),
    piece -> transform(piece, ring -> transform(ring, p -> named_struct('x', get(p, 0), 'y', get(p, 1)))))"""


def parse_collections(files_df: DataFrame) -> DataFrame:
    """Parse each ``.geojson`` file into ``features``, which is null unless it is a valid FeatureCollection."""
    text = F.ltrim(
        F.try_validate_utf8(F.col("content").cast("string")),
        F.lit("\N{BYTE ORDER MARK}"),
    )
    envelope = F.concat(F.lit('{"collection":'), text, F.lit(',"is_closed":true}'))
    is_collection = (
        "is_closed AND unparsed IS NULL AND collection.type = 'FeatureCollection'"
    )
    return (
        files_df.filter("endswith(file_path, '.geojson')")
        .repartition("file_path")
        .select(
            "file_path",
            "modified_at",
            F.inline(
                F.array(F.from_json(envelope, _COLLECTION_SCHEMA, _STRICT_JSON_OPTIONS))
            ),
        )
        .selectExpr(
            "file_path",
            "modified_at",
            f"if({is_collection}, collection.features, NULL) AS features",
        )
    )


def resolve_zone_id(collections_df: DataFrame) -> DataFrame:
    """Add each file's ``id_property``, its features' ``location_ids`` and any validation error as ``problem``."""
    property_names = ", ".join(f"'{name}'" for name in ID_PROPERTIES)
    present_properties = f"filter(array({property_names}), name -> exists(features, f -> map_contains_key(f.properties, name)))"
    location_ids = r"""transform(
        transform(features, f -> try_element_at(f.properties, id_property)),
        id -> CASE
            WHEN schema_of_variant(id) = 'BIGINT'
                OR schema_of_variant(id) = 'STRING' AND CAST(id AS STRING) RLIKE r'^[0-9]+\z'
            THEN try_cast(id AS BIGINT)
        END)"""
    validation_error = (
        F.when(F.isnull("features"), ERROR_NOT_FEATURE_COLLECTION)
        .when(
            F.expr("id_property IS NULL AND size(features) > 0"), ERROR_NO_ID_PROPERTY
        )
        .when(F.expr("exists(location_ids, id -> id IS NULL)"), ERROR_INVALID_ID)
    )
    return (
        collections_df.withColumn(
            "id_property", F.expr(f"get({present_properties}, 0)")
        )
        .withColumn("location_ids", F.expr(location_ids))
        .withColumn("problem", validation_error)
    )


def decode_geojson(files_df: DataFrame) -> DataFrame:
    """Return one row per feature of each valid file and one per rejected file. Coordinates stay in degrees."""
    features_df = resolve_zone_id(parse_collections(files_df)).selectExpr(
        "file_path",
        "modified_at",
        "problem",
        "posexplode_outer(if(problem IS NULL, arrays_zip(features, location_ids), NULL)) AS (index, item)",
    )
    return (
        features_df.filter("problem IS NOT NULL OR index IS NOT NULL")
        .withColumn("feature", F.col("item.features"))
        .selectExpr(
            "file_path",
            "modified_at",
            "problem",
            "CAST(index + 1 AS BIGINT) AS feature_no",
            "item.location_ids AS location_id",
            "CAST(try_element_at(feature.properties, 'zone') AS STRING) AS zone",
            "CAST(try_element_at(feature.properties, 'borough') AS STRING) AS borough",
            f"{DEGREES_SRID} AS srid",
            f"{_GEOMETRY_EXPR} AS geometry",
        )
    )


def write_geojson_layers(layers_df: DataFrame, path: str) -> None:
    """Write map features in degrees as newline-delimited GeoJSON, partitioned by ``layer``."""
    properties = "named_struct('layer', layer, 'label', label, 'status', status, 'weight', weight)"

    def build_feature_expr(geometry_type: str, coordinates: str) -> str:
        geometry_struct = (
            f"named_struct('type', '{geometry_type}', 'coordinates', {coordinates})"
        )
        geometry = (
            f"if(get(flatten(flatten(geometry)), 0).x IS NULL, NULL, {geometry_struct})"
        )
        return f"""to_json(
            named_struct('type', 'Feature', 'id', feature_id, 'properties', {properties}, 'geometry', {geometry}),
            map('ignoreNullFields', 'false'))"""

    features_df = layers_df.withColumn(
        "positions", geometry_to_positions("geometry")
    ).selectExpr(
        "layer",
        f"""CASE layer
            WHEN 'zone' THEN {build_feature_expr("MultiPolygon", "positions")}
            WHEN 'route' THEN {build_feature_expr("LineString", "positions[0][0]")}
            ELSE {build_feature_expr("Point", "positions[0][0][0]")}
        END AS value""",
    )
    filesystem.require_replaceable(layers_df.sparkSession, path)
    features_df.write.mode("overwrite").partitionBy("layer").text(path)
