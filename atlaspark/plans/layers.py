"""Jobs over polygon layers that arrive as GeoJSON files, each with its own attributes and coordinate system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.functions.geo import CRS84
from atlaspark.operators import spatial, zonal
from atlaspark.operators.joins import sized_lookup
from atlaspark.plans.run import Run
from atlaspark.session import cut_lineage
from atlaspark.sources.layer_files import layer_features, parse_layer_files


def read_layers(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's layer files, parsed and written once."""
    return cut_lineage(parse_layer_files(spark.read.parquet(f"{folder.rstrip('/')}/layer_files.parquet")), "layer-files")


def file_matches(run: Run, layers: DataFrame) -> DataFrame:
    """Points of the run inside features of the files: lat, lon, layer (the file's id), zone_id and zone."""
    zones = cut_lineage(layer_features(layers, "file_id"), "layer-features")
    systems = [r.crs for r in zones.select("crs").distinct().collect()]  # one for each known system at most
    points = spatial.distinct_points(run.resolved, systems or [CRS84])
    return cut_lineage(spatial.point_matches(points, spatial.zone_cells(zones, run.cell_m), run.cell_m), "file-matches")


def layer_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs per zone and year of every usable layer file, with each zone's share of its file's year."""
    run = Run(spark, folder)
    matches = file_matches(run, read_layers(spark, folder))
    joined = zonal.point_year_totals(run.geocoded).join(sized_lookup(matches), ["lat", "lon"])
    totals = zonal.zonal_totals_by_point(joined)
    return totals.select(F.col("layer").cast("long").alias("file_id"), "zone", "year", "jobs", "share_pct")


def layer_file_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Every layer file: why it can't be read, or how many of the geocoded rows lie in one of its zones."""
    run = Run(spark, folder)
    layers = read_layers(spark, folder)
    points = zonal.point_year_totals(run.geocoded).groupBy("lat", "lon").agg(F.sum("rows").alias("rows"))
    hit = file_matches(run, layers).select(F.col("layer").cast("long").alias("file_id"), "lat", "lon").distinct()
    found = points.join(sized_lookup(hit), ["lat", "lon"]).groupBy("file_id").agg(F.sum("rows").alias("assigned"))
    every = F.lit(run.geocoded.count())
    files = layers.select("file_id", "file_name", "crs", "name_attribute", "problem", F.coalesce(F.size("features"), F.lit(0)).alias("features"))
    assigned = F.when(F.col("problem").isNull(), F.coalesce("assigned", F.lit(0)))
    return files.join(found, "file_id", "left").select(
        "file_id", "file_name", "crs", "name_attribute", "problem", F.greatest("features", F.lit(0)).alias("features"),
        assigned.cast("long").alias("assigned_rows"), every.alias("rows"), F.try_divide(F.lit(100.0) * assigned, every).alias("coverage_pct"))
