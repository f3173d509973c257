"""Declared schemas and readers for the input tables.

Every reader binds a declared schema, so a file whose types drift fails
loudly instead of silently changing a postal code into a number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REGISTER_SCHEMA = T.StructType([
    T.StructField("establishment_id", T.LongType()),
    T.StructField("municipality_id", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("jobs", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("activity_code", T.StringType()),
    T.StructField("size_band", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

POSTAL_REPLIES_SCHEMA = T.StructType([
    T.StructField("postal_code", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

GEOCODER_REPLIES_SCHEMA = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

CACHE_SCHEMA = T.StructType([
    T.StructField("postal_code", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("cached_at", T.TimestampNTZType()),
])

PREFIX_SCHEMA = T.StructType([
    T.StructField("prefix", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("area", T.StringType()),
])

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

ZONES_SCHEMA = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("layer", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("crs", T.StringType()),
    T.StructField("geometry", GEOMETRY),
])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_register(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, REGISTER_SCHEMA)


def read_postal_replies(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, POSTAL_REPLIES_SCHEMA)


def read_geocoder_replies(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, GEOCODER_REPLIES_SCHEMA)


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, CACHE_SCHEMA)


def read_prefixes(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, PREFIX_SCHEMA)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, ZONES_SCHEMA)


@dataclass(frozen=True)
class Inputs:
    """The input tables of one run, read lazily from a folder of Parquet files."""

    register: DataFrame
    postal_replies: DataFrame
    geocoder_replies: DataFrame
    cache: DataFrame
    prefixes: DataFrame
    zones: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Inputs":
        base = folder.rstrip("/")
        return cls(
            register=read_register(spark, f"{base}/establishment_years.parquet"),
            postal_replies=read_postal_replies(spark, f"{base}/postal_replies.parquet"),
            geocoder_replies=read_geocoder_replies(spark, f"{base}/geocoder_replies.parquet"),
            cache=read_cache(spark, f"{base}/geocode_cache.parquet"),
            prefixes=read_prefixes(spark, f"{base}/prefix_centroids.parquet"),
            zones=read_zones(spark, f"{base}/zones.parquet"),
        )
