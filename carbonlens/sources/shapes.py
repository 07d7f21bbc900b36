"""Scan of country outlines (one GeoJSON feature per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.sources.tables import read_input

def flatten_shapes(df: DataFrame) -> DataFrame:
    """id, type, properties.name, properties.continent and the geometry text."""
    props = F.col("properties")
    continent = (props.getField("continent") if "continent" in
                 df.schema["properties"].dataType.fieldNames() else F.lit(None).cast("string"))
    return df.select(
        "id", "type",
        props.getField("name").alias("name"),
        continent.alias("continent"),
        F.col("geometry").cast("string").alias("geometry"),
    )


def read_country_shapes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan country features; geometry stays the stored GeoJSON text, unchanged.

    ``fmt='geojson'`` reads a GeoJSON FeatureCollection file instead, keeping
    each geometry as its JSON text.
    """
    if fmt == "geojson":
        raw = read_input(spark, path, "text", wholetext=True)
        features = raw.select(F.explode(F.from_json(
            "value",
            "struct<features:array<struct<id:string,type:string,"
            "properties:struct<name:string,continent:string>,geometry:string>>>",
        ).getField("features")).alias("f")).select("f.*")
        return flatten_shapes(features)
    return flatten_shapes(read_input(spark, path, fmt))
