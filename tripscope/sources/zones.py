"""Neighborhood zones: GeoJSON features as polygons with rings and extent.

A zone is one GeoJSON feature with ``neighborhood`` and ``borough``
properties and a Polygon or MultiPolygon geometry, coordinates in
[longitude, latitude]. Zone tables hold one row per feature with the
geometry as GeoJSON text: ``(zone_id, neighborhood, borough, geom_type,
geometry)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RINGS = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))

_FEATURES = T.StructType(
    [
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField(
                            "properties",
                            T.StructType(
                                [
                                    T.StructField("zone_id", T.LongType()),
                                    T.StructField("neighborhood", T.StringType()),
                                    T.StructField("borough", T.StringType()),
                                ]
                            ),
                        ),
                        # Kept as raw JSON text: its nesting depends on the geometry type.
                        T.StructField("geometry", T.StringType()),
                    ]
                )
            ),
        )
    ]
)


def read_zone_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoJSON ``FeatureCollection`` file as zone rows.

    ``zone_id`` is the feature's ``zone_id`` property, else its ``id``, else
    its position in the file.
    """
    doc = spark.read.schema(_FEATURES).option("multiLine", "true").json(path)
    features = doc.select(F.posexplode("features").alias("pos", "f"))
    return features.select(
        F.coalesce(F.col("f.properties.zone_id"), F.col("f.id"), F.col("pos").cast("bigint")).alias("zone_id"),
        F.col("f.properties.neighborhood").alias("neighborhood"),
        F.col("f.properties.borough").alias("borough"),
        F.get_json_object("f.geometry", "$.type").alias("geom_type"),
        F.col("f.geometry").alias("geometry"),
    )


def zone_polygons(zones: DataFrame) -> DataFrame:
    """One row per polygon: ``(zone_id, polygon_index, neighborhood, borough,
    rings, min_lon, min_lat, max_lon, max_lat)``.

    A Polygon gives polygon 0; a MultiPolygon one row per member polygon in
    file order. Rings keep the file's order (outer ring first) and closing
    point. The extent is that of the outer ring.
    """
    as_polygon = F.from_json("geometry", T.StructType([T.StructField("coordinates", RINGS)]))
    as_multi = F.from_json("geometry", T.StructType([T.StructField("coordinates", T.ArrayType(RINGS))]))
    members = (
        F.when(F.col("geom_type") == "Polygon", F.array(as_polygon.getField("coordinates")))
        .when(F.col("geom_type") == "MultiPolygon", as_multi.getField("coordinates"))
    )
    polygons = zones.select(
        "zone_id", "neighborhood", "borough", F.posexplode(members).alias("polygon_index", "rings")
    )
    outer = F.col("rings").getItem(0)
    lons = F.transform(outer, lambda p: p.getItem(0))
    lats = F.transform(outer, lambda p: p.getItem(1))
    return polygons.select(
        "zone_id",
        F.col("polygon_index").cast("int").alias("polygon_index"),
        "neighborhood",
        "borough",
        "rings",
        F.array_min(lons).alias("min_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lons).alias("max_lon"),
        F.array_max(lats).alias("max_lat"),
    )


READ_ZONE_POLYGONS_SQL = """
WITH features AS (
  SELECT zone_id, neighborhood, borough,
         CASE WHEN geom_type = 'Polygon'
              THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
              ELSE CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS members
  FROM zones
), numbered AS (
  SELECT zone_id, neighborhood, borough, members, unnest(range(1, len(members) + 1)) AS i FROM features
)
SELECT zone_id, (i - 1)::INT AS polygon_index, neighborhood, borough, members[i] AS rings,
       list_min(list_transform(members[i][1], lambda p: p[1])) AS min_lon,
       list_min(list_transform(members[i][1], lambda p: p[2])) AS min_lat,
       list_max(list_transform(members[i][1], lambda p: p[1])) AS max_lon,
       list_max(list_transform(members[i][1], lambda p: p[2])) AS max_lat
FROM numbered
"""
