"""CSV extracts, JSON cache documents and GeoJSON layers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlaspark.sources.tables import GEOMETRY

# Options that keep text exactly as stored: no trimming, empty strings stay
# distinct from nulls (an empty string is written quoted, a null as nothing).
_CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as headed CSV part files (no index column), text kept verbatim."""
    writer = df.write.mode(mode)
    for key, value in _CSV_TEXT_OPTIONS.items():
        if key != "multiLine":
            writer = writer.option(key, value)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV binding columns by header name; values that do not parse become null.

    Every column is read as text first, then cast by name with ``try_cast``,
    so a non-numeric value nulls one field instead of failing the read and
    codes keep their leading zeros, punctuation and spaces.
    """
    reader = spark.read
    for key, value in _CSV_TEXT_OPTIONS.items():
        if key != "emptyValue":
            reader = reader.option(key, value)
    # A null is written as an unquoted empty field and an empty string as "";
    # a null marker that never occurs keeps the two apart when reading.
    raw = (reader.option("inferSchema", "false").option("emptyValue", "").option("nullValue", "\u0000")
           .csv(path))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV lacks columns {missing}")
    return raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


EXTRACT_CSV_SCHEMA = T.StructType([
    T.StructField("municipality_id", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("jobs", T.LongType()),
    T.StructField("year", T.IntegerType()),
])

GEOCODED_CSV_SCHEMA = T.StructType(EXTRACT_CSV_SCHEMA.fields[:2] + [
    T.StructField("clean_code", T.StringType())] + EXTRACT_CSV_SCHEMA.fields[2:] + [
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("coord_source", T.StringType()),
])

CACHE_ENTRY = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
                            T.StructField("source", T.StringType())])
ADDRESS_MEMO_PREFIX = "addr_"


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def load_cache_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a cache saved as one JSON object of code -> {lat, lon, source} or null.

    One row per key (address memos left out); a null value gives a row of
    nulls.  A missing, empty or unparsable document is an empty cache.
    """
    schema = T.StructType([T.StructField("postal_code", T.StringType()), *CACHE_ENTRY.fields])
    try:
        docs = spark.read.text(path, wholetext=True)
        docs.schema  # resolves the path now, so a missing file is caught here
    except AnalysisException:
        return _empty(spark, schema)
    parsed = docs.select(F.from_json("value", T.MapType(T.StringType(), CACHE_ENTRY)).alias("m"))
    entries = parsed.select(F.explode("m").alias("postal_code", "e"))
    return (entries.where(~F.col("postal_code").startswith(ADDRESS_MEMO_PREFIX))
            .select("postal_code", "e.lat", "e.lon", "e.source"))


_FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.StructType([T.StructField("zone_id", T.LongType()),
                                              T.StructField("name", T.StringType())])),
    T.StructField("geometry", T.StructType([T.StructField("type", T.StringType()),
                                            T.StructField("coordinates", T.StringType())])),
])


def _to_points(rings_of_pairs):
    return F.transform(rings_of_pairs, lambda ring: F.transform(
        ring, lambda p: F.struct(F.element_at(p, 1).alias("x"), F.element_at(p, 2).alias("y"))))


def polygon_parts(geometry: Column) -> Column:
    """Parts of a GeoJSON geometry (``type``, and ``coordinates`` as text); null unless it is a well-formed polygon or several."""
    coords, kind = geometry["coordinates"], geometry["type"]
    single = F.from_json(coords, "array<array<array<double>>>")
    parts = (F.when(kind == "MultiPolygon", F.from_json(coords, "array<array<array<array<double>>>>"))
             .when(kind == "Polygon", F.when(single.isNotNull(), F.array(single))))
    ok_pairs = F.forall(F.flatten(F.flatten(parts)), lambda p: (F.size(p) >= 2) & p.isNotNull())
    return F.when(parts.isNotNull() & F.coalesce(ok_pairs, F.lit(False)), F.transform(parts, _to_points)).cast(GEOMETRY)


def read_geojson_features(spark: SparkSession, path: str) -> DataFrame:
    """Read newline-delimited GeoJSON features into (zone_id, name, geometry).

    Polygons become one-part multipolygons; orders are kept; a geometry that
    does not parse gives a null geometry rather than a failed read.
    """
    lines = spark.read.text(path).where(F.length(F.trim("value")) > 0)
    f = lines.select(F.from_json("value", _FEATURE).alias("f")).select("f.*")
    return f.select(F.col("properties.zone_id").alias("zone_id"), F.col("properties.name").alias("name"),
                    polygon_parts(F.col("geometry")).alias("geometry"))


def write_geojson_features(zones: DataFrame, path: str) -> None:
    """Write zone rows as newline-delimited GeoJSON MultiPolygon features."""
    coords = F.transform("geometry", lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda v: F.array(v["x"], v["y"]))))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct("zone_id", "name").alias("properties"),
        F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates")).alias("geometry"))
    zones.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value")).write.text(path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one UTF-8 file of exactly that name to any file system that Spark knows, in place of an older one."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
