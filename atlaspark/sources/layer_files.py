"""Polygon layers as they are delivered: whole GeoJSON files with attributes and coordinate systems of their own.

A file that cannot be used is kept with the reason, so that no layer is lost
without a word.  Features without a polygon stay too; they match no point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.functions.geo import CRS84, known_system
from atlaspark.sources.text_files import polygon_parts

# An attribute holds zone names if one of these occurs in its own name, whatever its case.
NAME_TERMS = ("BAIRRO", "SDU", "ZONA", "NOME", "NM_", "REGIA")

COLLECTION = ("type string, crs struct<properties: struct<name: string>>, features array<struct<"
              "properties: map<string, string>, geometry: struct<type: string, coordinates: string>>>")


def scan_layer_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` as file_name and body."""
    name = F.substring_index(F.col("_metadata.file_path"), "/", -1)
    return spark.read.text(path, wholetext=True).select(F.url_decode(name).alias("file_name"), F.col("value").alias("body"))


def name_attribute(attributes: Column, terms: Sequence[str] = NAME_TERMS) -> Column:
    """The first of an array of attribute names in which one of ``terms`` occurs; null if there is none."""
    return F.get(F.filter(attributes, lambda a: F.exists(F.array(*map(F.lit, terms)), lambda t: F.contains(F.upper(a), t))), F.lit(0))


def parse_layer_files(files: DataFrame) -> DataFrame:
    """``files`` with crs, name_attribute, features and ``problem`` in place of ``body``.

    ``problem`` is null for usable files, else ``no collection``, ``unknown
    coordinate system`` or ``no name attribute``.  A file that names no system has
    longitude and latitude.
    """
    read = files.withColumn("_c", F.from_json(F.ltrim("body", F.lit("﻿ \t\r\n")), COLLECTION))
    named = F.col("_c.crs.properties.name")
    found = read.select(
        *[c for c in files.columns if c != "body"], F.col("_c.features").alias("features"), F.col("_c.type").alias("_type"),
        F.when(named.isNull(), F.lit(CRS84)).otherwise(known_system(named)).alias("crs"),
        name_attribute(F.map_keys(F.get("_c.features", F.lit(0))["properties"])).alias("name_attribute"))
    readable = F.coalesce((F.col("_type") == "FeatureCollection") & F.col("features").isNotNull(), F.lit(False))
    problem = (F.when(~readable, "no collection").when(F.col("crs").isNull(), "unknown coordinate system")
               .when(F.col("name_attribute").isNull(), "no name attribute"))
    return found.withColumn("problem", problem).drop("_type")


def layer_features(parsed: DataFrame, layer: str) -> DataFrame:
    """Zone rows of the usable files: zone_id, layer (the column of that name as text), name, crs and geometry."""
    features = parsed.where("problem IS NULL").select(
        F.col(layer).cast("string").alias("layer"), "crs", "name_attribute", F.explode("features").alias("f"))
    return features.select(F.monotonically_increasing_id().alias("zone_id"), "layer",
                           F.try_element_at("f.properties", F.col("name_attribute")).alias("name"), "crs",
                           polygon_parts(F.col("f.geometry")).alias("geometry"))
