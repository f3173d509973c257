"""Zonal statistics over assigned rows: totals, shares, rankings and comparisons.

The assigned rows are aggregated to one row per (layer, zone, year) first;
every window below works on that small table, never on register rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlaspark.functions.text import normalise_zone_name

ZONAL_COLUMNS = ["layer", "zone", "year", "jobs", "lat", "lon", "share_pct"]


def zone_names(zones: DataFrame) -> DataFrame:
    """(zone_id, layer, zone): each feature's normalised name, the grouping key of zonal results."""
    return zones.select("zone_id", "layer", normalise_zone_name(F.col("name")).alias("zone"))


def zonal_totals(assigned: DataFrame) -> DataFrame:
    """Per layer, zone and year with a match: jobs, unweighted mean lat/lon and share of the year.

    Features sharing a normalised name merge.  Shares divide by the layer's
    assigned jobs of the year, so each layer has its own total.
    """
    matched = assigned.where(F.col("zone_id").isNotNull())
    agg = (matched.groupBy("layer", "zone", "year")
           .agg(F.sum("jobs").cast("long").alias("jobs"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon")))
    total = F.sum("jobs").over(Window.partitionBy("layer", "year"))
    return agg.withColumn("share_pct", F.try_divide(F.lit(100.0) * F.col("jobs"), total)).select(*ZONAL_COLUMNS)


def point_year_totals(rows: DataFrame) -> DataFrame:
    """Rows with coordinates totalled per year and point: ``rows`` and ``jobs``.

    Combined map-side, so however many register rows share a point (a city's
    general postal code holds a large share), the output is bounded by the
    distinct points times the years.
    """
    located = rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.groupBy("year", "lat", "lon").agg(F.count(F.lit(1)).alias("rows"), F.sum("jobs").alias("jobs"))


def zonal_totals_by_point(matched: DataFrame) -> DataFrame:
    """:func:`zonal_totals` from per-point totals joined to the features each point lies in.

    ``matched`` holds layer, zone, year, lat, lon, rows and jobs, one row per
    point-year and feature.  The mean of a zone's row coordinates is the
    row-weighted mean of its points.
    """
    rows = F.col("rows")
    agg = (matched.groupBy("layer", "zone", "year")
           .agg(F.sum("jobs").cast("long").alias("jobs"),
                (F.sum(F.col("lat") * rows) / F.sum(rows)).alias("lat"),
                (F.sum(F.col("lon") * rows) / F.sum(rows)).alias("lon")))
    total = F.sum("jobs").over(Window.partitionBy("layer", "year"))
    return agg.withColumn("share_pct", F.try_divide(F.lit(100.0) * F.col("jobs"), total)).select(*ZONAL_COLUMNS)


def ranked(zonal: DataFrame) -> DataFrame:
    """Rank zones per layer and year by jobs descending, ties by zone in code-point order."""
    w = Window.partitionBy("layer", "year").orderBy(F.desc("jobs"), F.asc("zone"))
    return zonal.withColumn("rank", F.row_number().over(w))


def top_zones(zonal: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` zones per layer and year with rank numbers (a partial top-k per partition first)."""
    if k < 1:
        raise ValueError("k must be positive")
    return (ranked(zonal).where(F.col("rank") <= k)
            .select("layer", "year", F.col("rank").cast("int"), "zone", "jobs", "share_pct"))


def year_summary(zonal: DataFrame) -> DataFrame:
    """Per layer and year: total jobs, zones with jobs, mean jobs per such zone."""
    return (zonal.groupBy("layer", "year")
            .agg(F.sum("jobs").cast("long").alias("total_jobs"), F.count(F.lit(1)).alias("zones"))
            .withColumn("mean_jobs", F.col("total_jobs") / F.col("zones")))


def jobs_rollup(zonal: DataFrame) -> DataFrame:
    """Jobs per layer and year plus one row per layer (year null) for all years together."""
    return (zonal.rollup("layer", "year").agg(F.sum("jobs").cast("long").alias("jobs"))
            .where(F.col("layer").isNotNull()))


def features_by_year(zones: DataFrame, years: Sequence[int]) -> DataFrame:
    """Every feature once per year; years are a short list, repeated by a generator."""
    return zone_names(zones).withColumn("year", F.explode(F.array(*[F.lit(int(y)) for y in years])))


def fill_listing(zones: DataFrame, zonal: DataFrame, years: Sequence[int]) -> DataFrame:
    """Every feature per year with its name's merged jobs (0 if none) and share (null if none)."""
    z = zonal.select("layer", "zone", "year", "jobs", "share_pct")
    return (features_by_year(zones, years).join(z, ["layer", "zone", "year"], "left")
            .select("zone_id", "layer", "year", "zone", F.coalesce("jobs", F.lit(0)).cast("long").alias("jobs"),
                    "share_pct"))


def zones_without_jobs(zones: DataFrame, zonal: DataFrame, years: Sequence[int]) -> DataFrame:
    """Features whose name has no zonal row in its layer and year."""
    z = zonal.select("layer", "zone", "year")
    return (features_by_year(zones, years).join(z, ["layer", "zone", "year"], "left_anti")
            .select("zone_id", "year", "layer", "zone"))


def year_pairs(zonal: DataFrame) -> DataFrame:
    """(layer, year, prev_year): consecutive years present per layer, gaps skipped."""
    ly = zonal.select("layer", "year").distinct()
    w = Window.partitionBy("layer").orderBy("year")
    return ly.withColumn("prev_year", F.lag("year").over(w)).where(F.col("prev_year").isNotNull())


def year_over_year(zonal: DataFrame) -> DataFrame:
    """Per zone and year with a previous year: jobs change, relative change and share change."""
    pairs = F.broadcast(year_pairs(zonal))
    z = zonal.select("layer", "zone", "year", "jobs", "share_pct")
    cur = z.join(pairs, ["layer", "year"])
    prev = (z.withColumnRenamed("year", "prev_year").withColumnRenamed("jobs", "prev_jobs")
            .withColumnRenamed("share_pct", "prev_share").join(pairs, ["layer", "prev_year"]))
    both = cur.join(prev, ["layer", "zone", "year", "prev_year"], "full")
    jobs = F.coalesce("jobs", F.lit(0)).cast("long")
    prev_jobs = F.coalesce("prev_jobs", F.lit(0)).cast("long")
    return both.select(
        "layer", "zone", "year", "prev_year", jobs.alias("jobs"), prev_jobs.alias("prev_jobs"),
        (jobs - prev_jobs).alias("change"),
        F.when(prev_jobs != 0, F.lit(100.0) * (jobs - prev_jobs) / prev_jobs).alias("pct_change"),
        (F.coalesce("share_pct", F.lit(0.0)) - F.coalesce("prev_share", F.lit(0.0))).alias("share_change"))


def rank_movement(zonal: DataFrame) -> DataFrame:
    """Rank now and in the previous year present, for zones ranked in both."""
    pairs = F.broadcast(year_pairs(zonal))
    r = ranked(zonal).select("layer", "zone", "year", F.col("rank").cast("int"))
    prev = r.select("layer", "zone", F.col("year").alias("prev_year"), F.col("rank").alias("prev_rank"))
    return (r.join(pairs, ["layer", "year"]).join(prev, ["layer", "zone", "prev_year"])
            .select("layer", "zone", "year", "rank", "prev_rank",
                    (F.col("prev_rank") - F.col("rank")).cast("int").alias("moved")))


def concentration(zonal: DataFrame, k: int = 5) -> DataFrame:
    """Per layer and year: zones, share of the top ``k``, Herfindahl index and effective zones."""
    r = ranked(zonal)
    agg = r.groupBy("layer", "year").agg(
        F.count(F.lit(1)).alias("zones"),
        F.sum(F.when(F.col("rank") <= k, F.col("share_pct")).otherwise(0.0)).alias("top5_share"),
        F.sum(F.pow(F.col("share_pct") / 100.0, 2)).alias("hhi"))
    return agg.withColumn("effective_zones", F.when(F.col("hhi") != 0, F.lit(1.0) / F.col("hhi")))


def layer_years(zonal: DataFrame) -> DataFrame:
    """(layer, year) pairs present in the zonal table: at most layers x years rows."""
    return zonal.select("layer", "year").distinct()


def job_density(zones: DataFrame, zonal: DataFrame, areas: DataFrame) -> DataFrame:
    """Per feature and year present for its layer: merged jobs, merged area and jobs per km2."""
    names = zone_names(zones)
    merged_area = (names.join(areas, "zone_id").groupBy("layer", "zone")
                   .agg((F.sum("area_m2") / 1e6).alias("area_km2")))
    ly = F.broadcast(layer_years(zonal))
    z = zonal.select("layer", "zone", "year", "jobs")
    return (names.join(ly, "layer").join(z, ["layer", "zone", "year"], "left")
            .join(merged_area, ["layer", "zone"], "left")
            .select("zone_id", "layer", "year", "zone", F.coalesce("jobs", F.lit(0)).cast("long").alias("jobs"),
                    "area_km2",
                    F.when(F.col("area_km2") != 0, F.coalesce("jobs", F.lit(0)) / F.col("area_km2")).alias("density")))
