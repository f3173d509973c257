"""Dot-density layer: rows become styled, jittered, projected dots.

Per year the row-level job range scales marker size and opacity.  The range
is a per-year aggregate broadcast back (one row per year), so no window ever
holds a whole year in one task.  Jitter is a seeded hash of the row number,
dot number and axis: the same input gives the same dots on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlaspark.functions.dots import JITTER_DEG, dot_count, jitter, marker_opacity, marker_size
from atlaspark.functions.geo import UTM_23S, TransverseMercator, project
from atlaspark.operators.joins import sized_lookup

UNKNOWN_ZONE = "Desconhecido"


def year_job_range(rows: DataFrame) -> DataFrame:
    """Per year: smallest and largest row-level jobs and the row count (rows without points included)."""
    return rows.groupBy("year").agg(F.min("jobs").alias("lo"), F.max("jobs").alias("hi"),
                                    F.count(F.lit(1)).alias("rows"))


def dot_rows(rows: DataFrame) -> DataFrame:
    """Rows that get dots, with n_dots, size and opacity (all other columns kept).

    The range is taken over every row of the year before rows without jobs or
    points are dropped.
    """
    ranges = F.broadcast(year_job_range(rows).select("year", "lo", "hi"))
    eligible = (rows.join(ranges, "year")
                .where((F.col("jobs") > 0) & F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    return (eligible
            .withColumn("n_dots", dot_count(F.col("jobs")))
            .withColumn("size", marker_size(F.col("jobs"), F.col("lo"), F.col("hi")))
            .withColumn("opacity", marker_opacity(F.col("jobs"), F.col("lo"), F.col("hi")))
            .drop("lo", "hi"))


def code_style(dots: DataFrame) -> DataFrame:
    """Per year and raw postal code: total dots and jobs, styled like the code's lowest row_no."""
    return dots.groupBy("year", "postal_code").agg(
        F.sum("n_dots").cast("long").alias("dots"), F.sum("jobs").cast("long").alias("jobs"),
        F.min_by("size", "row_no").alias("size"), F.min_by("opacity", "row_no").alias("opacity"))


def styled_by_code(dots: DataFrame) -> DataFrame:
    """Rows with dots, where all of a year and raw postal code look like the code's first row."""
    styles = code_style(dots).select("year", "postal_code", "size", "opacity")
    return dots.drop("size", "opacity").join(sized_lookup(styles), ["year", "postal_code"])


def expand_dots(dots: DataFrame, seed: int = 0, radius: float = JITTER_DEG,
                proj: TransverseMercator = UTM_23S) -> DataFrame:
    """One row per dot (dot_no 1..n_dots) with jittered WGS84 point projected to x, y."""
    exploded = dots.withColumn("dot_no", F.explode(F.sequence(F.lit(1), F.col("n_dots"))))
    s, r, d = F.lit(seed), F.col("row_no"), F.col("dot_no")
    jittered = (exploded
                .withColumn("dot_lat", jitter(F.col("lat"), radius, s, r, d, F.lit("lat")))
                .withColumn("dot_lon", jitter(F.col("lon"), radius, s, r, d, F.lit("lon"))))
    return (jittered.withColumn("_p", project(F.col("dot_lat"), F.col("dot_lon"), proj))
            .withColumn("x", F.col("_p.x")).withColumn("y", F.col("_p.y")).drop("_p"))


def dot_layer(rows: DataFrame, seed: int = 0, by_code: bool = False) -> DataFrame:
    """The published dot layer: year, postal_code, zone, jobs, dot_no, size, opacity, x, y.

    With ``by_code``, dots of one postal code and year share one style, as on the maps.
    """
    styled = styled_by_code(dot_rows(rows)) if by_code else dot_rows(rows)
    dots = expand_dots(styled, seed)
    return dots.select("year", "postal_code", F.lit(UNKNOWN_ZONE).alias("zone"), "jobs",
                       F.col("dot_no").cast("int"), "size", "opacity", "x", "y", "row_no")
