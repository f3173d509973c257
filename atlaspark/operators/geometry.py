"""Polygon geometry as tables: segments, centroids, extents, checks, adjacency, folding.

Geometry is ``array<array<array<struct<x, y>>>>``: parts, then rings (ring 0
is the shell, later rings are holes), then vertices.  Operators explode it
into one row per segment so the work is plain aggregation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlaspark.functions.text import is_blank


def rings(zones: DataFrame, *keep: str) -> DataFrame:
    """One row per ring: zone_id, part_no, ring_no, ring (vertex array)."""
    cols = ["zone_id", *keep]
    parts = zones.select(*cols, F.posexplode("geometry").alias("part_no", "part"))
    return parts.select(*cols, "part_no", F.posexplode("part").alias("ring_no", "ring"))


def _closed(ring: Column) -> Column:
    return F.coalesce(F.element_at(ring, 1) == F.element_at(ring, -1), F.lit(False))


def segment_count(ring: Column) -> Column:
    """Stored consecutive pairs, plus a closing segment when the ring is not closed."""
    n = F.size(ring)
    return F.when(n <= 0, F.lit(0)).when(_closed(ring), n - 1).otherwise(n)


def outline_segments(zones: DataFrame, *keep: str) -> DataFrame:
    """One row per segment: zone_id, part_no, ring_no, seq, x1, y1, x2, y2 (plus ``keep``)."""
    r = rings(zones, *keep).withColumn("_n", F.size("ring")).withColumn("_segs", segment_count(F.col("ring")))
    seqs = F.when(F.col("_segs") > 0, F.sequence(F.lit(0), F.col("_segs") - 1)).otherwise(F.array().cast("array<int>"))
    exploded = r.select("zone_id", *keep, "part_no", "ring_no", "ring", "_n", F.explode(seqs).alias("seq"))
    a = F.element_at(F.col("ring"), F.col("seq") + 1)
    b = F.element_at(F.col("ring"), F.pmod(F.col("seq") + 1, F.col("_n")) + 1)
    return exploded.select("zone_id", *keep, F.col("part_no").cast("int"), F.col("ring_no").cast("int"),
                           F.col("seq").cast("int"), a.x.alias("x1"), a.y.alias("y1"),
                           b.x.alias("x2"), b.y.alias("y2"))


def _covered(parts: np.ndarray, rings: np.ndarray) -> np.ndarray:
    """Whether the region holds the ground after each of the sides that a line meets one after another."""
    inside: set[tuple[int, int]] = set()
    out = []
    for ring in zip(parts.tolist(), rings.tolist()):
        inside ^= {ring}
        holes = {part for part, number in inside if number > 0}
        out.append(any(number == 0 and part not in holes for part, number in inside))
    return np.array(out, bool)


def region_moments(sides: np.ndarray, parts: np.ndarray, rings: np.ndarray) -> tuple[float, float, float]:
    """Area and first moments of the union of a feature's parts, each its shell minus its holes.

    ``sides`` has a row x1, y1, x2, y2 for each side of each ring.  The region is
    cut at the height of every vertex and crossing; in the slabs between, sides do
    not meet, and the ground between two neighbouring sides is a trapezoid.
    """
    x1, y1, x2, y2 = np.where((sides[:, 1] > sides[:, 3])[:, None], sides[:, [2, 3, 0, 1]], sides).T
    total = np.zeros(3)
    heights = np.unique(sides[:, [1, 3]])
    for low, high in zip(heights[:-1], heights[1:]):
        here = np.flatnonzero((y1 <= low) & (y2 >= high) & (y1 < y2))
        slope = (x2[here] - x1[here]) / (y2[here] - y1[here])
        start, end = x1[here] + (low - y1[here]) * slope, x1[here] + (high - y1[here]) * slope
        order = np.lexsort((end, start))
        here, start, end = here[order], start[order], end[order]
        i, j = np.nonzero(np.triu(end[:, None] > end[None, :], 1)) if (np.diff(end) < 0).any() else (here[:0],) * 2
        meet = (start[j] - start[i]) / (start[j] - start[i] + end[i] - end[j])
        cuts = np.unique(np.concatenate([[0.0, 1.0], meet]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            bottom, top = start + a * (end - start), start + b * (end - start)
            order = np.argsort(bottom + top, kind="stable")
            bottom, top, own = bottom[order], top[order], here[order]
            ground = _covered(parts[own], rings[own])[:-1]
            b0, b1, t0, t1 = bottom[:-1][ground], bottom[1:][ground], top[:-1][ground], top[1:][ground]
            height, y = (b - a) * (high - low), low + a * (high - low)
            wide, narrow = b1 - b0, t1 - t0
            total += height * np.array([
                (wide + narrow).sum() / 2,
                (b1 * b1 + b1 * t1 + t1 * t1 - b0 * b0 - b0 * t0 - t0 * t0).sum() / 6,
                (y * (wide + narrow) / 2 + height * (wide + 2 * narrow) / 6).sum()])
    return tuple(total.tolist())


def _moments(segments: pd.Series) -> pd.DataFrame:
    """Area and centre of each feature from its sides, relative to its least coordinates (precision)."""
    out = []
    for rows in segments:
        table = np.array([tuple(r.values()) if isinstance(r, dict) else tuple(r) for r in rows], float).reshape(-1, 6)
        sides = table[:, 2:]
        origin = sides.reshape(-1, 2).min(axis=0) if len(sides) else np.zeros(2)
        area, mx, my = region_moments(sides - np.tile(origin, 2), table[:, 0].astype(int), table[:, 1].astype(int))
        out.append((area, origin[0] + mx / area, origin[1] + my / area) if area > 0 else (0.0, None, None))
    return pd.DataFrame(out, columns=["area_m2", "cx", "cy"])


def centroids(zones: DataFrame) -> DataFrame:
    """Area and area centroid of every feature's region: the union of its parts, each its shell minus its holes.

    Ring direction is irrelevant.  A feature without area has no centre.
    """
    side = F.struct("part_no", "ring_no", "x1", "y1", "x2", "y2")
    sides = outline_segments(zones).groupBy("zone_id").agg(F.collect_list(side).alias("sides"))
    found = sides.select("zone_id", F.pandas_udf(_moments, "area_m2 double, cx double, cy double")("sides").alias("m"))
    return zones.select("zone_id").join(found, "zone_id", "left").select(
        "zone_id", F.coalesce("m.area_m2", F.lit(0.0)).alias("area_m2"), "m.cx", "m.cy")


def vertex_bounds(zones: DataFrame, *keys: str) -> DataFrame:
    """min/max x and y over every vertex, grouped by ``keys``."""
    v = zones.select(*keys, F.explode(F.flatten(F.flatten("geometry"))).alias("v"))
    return v.groupBy(*keys).agg(F.min("v.x").alias("minx"), F.max("v.x").alias("maxx"),
                                F.min("v.y").alias("miny"), F.max("v.y").alias("maxy"))


def layer_extent(zones: DataFrame, pad: float = 0.02) -> DataFrame:
    """Each layer's bounding box, padded by ``pad`` of its width and height on each side."""
    b = vertex_bounds(zones, "layer")
    w, h = F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny")
    return b.select("layer", (F.col("minx") - pad * w).alias("xmin"), (F.col("maxx") + pad * w).alias("xmax"),
                    (F.col("miny") - pad * h).alias("ymin"), (F.col("maxy") + pad * h).alias("ymax"))


def geometry_checks(zones: DataFrame) -> DataFrame:
    """Per feature: counts, unclosed, short and clockwise rings, missing name, validity."""
    r = rings(zones)
    distinct_vertices = F.size(F.array_distinct("ring"))
    segs = outline_segments(zones)
    signed = (segs.where(F.col("ring_no") == 0)
              .groupBy("zone_id", "part_no")
              .agg(F.sum(F.col("x1") * F.col("y2") - F.col("x2") * F.col("y1")).alias("a2")))
    cw = signed.groupBy("zone_id").agg(F.count(F.when(F.col("a2") < 0, 1)).cast("int").alias("clockwise_shells"))
    per_ring = r.groupBy("zone_id").agg(
        F.count(F.lit(1)).cast("int").alias("rings"),
        F.sum(F.size("ring")).cast("int").alias("vertices"),
        F.count(F.when(~_closed(F.col("ring")), 1)).cast("int").alias("unclosed_rings"),
        F.count(F.when(distinct_vertices < 3, 1)).cast("int").alias("short_rings"))
    base = zones.select("zone_id", "layer", F.size("geometry").cast("int").alias("parts"),
                        is_blank(F.col("name")).alias("name_missing"))
    out = (base.join(per_ring, "zone_id", "left").join(cw, "zone_id", "left")
           .na.fill(0, ["rings", "vertices", "unclosed_rings", "short_rings", "clockwise_shells"]))
    valid = (F.col("short_rings") == 0) & (F.col("vertices") > 0) & (F.col("parts") > 0)
    return out.select("zone_id", "layer", F.greatest(F.col("parts"), F.lit(0)).alias("parts"), "rings",
                      "vertices", "unclosed_rings", "short_rings", "clockwise_shells", "name_missing",
                      valid.alias("valid"))


def valid_zones(zones: DataFrame) -> DataFrame:
    """Features that pass :func:`geometry_checks`; the rest are quarantined before any join."""
    ok = geometry_checks(zones).where("valid").select("zone_id")
    return zones.join(ok, "zone_id", "left_semi")


def adjacency(zones: DataFrame) -> DataFrame:
    """Pairs of features of one layer sharing boundary segments of positive length, with the length.

    Segments are keyed by their end points in canonical order, so shared
    stretches meet in an equi-join; a segment key is shared by only the few
    features that border it.
    """
    segs = outline_segments(zones, "layer")
    a = F.struct(F.col("x1").alias("x"), F.col("y1").alias("y"))
    b = F.struct(F.col("x2").alias("x"), F.col("y2").alias("y"))
    keyed = (segs.where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))
             .select("layer", "zone_id", F.least(a, b).alias("p"), F.greatest(a, b).alias("q"))
             .dropDuplicates(["layer", "zone_id", "p", "q"])
             .withColumn("len", F.sqrt(F.pow(F.col("q.x") - F.col("p.x"), 2) + F.pow(F.col("q.y") - F.col("p.y"), 2))))
    left = keyed.select("layer", "p", "q", F.col("zone_id").alias("zone_a_id"), "len")
    right = keyed.select("layer", "p", "q", F.col("zone_id").alias("zone_b_id"))
    pairs = left.join(right, ["layer", "p", "q"]).where(F.col("zone_a_id") < F.col("zone_b_id"))
    return pairs.groupBy("layer", "zone_a_id", "zone_b_id").agg(F.sum("len").alias("shared_m"))


def explode_vertices(zones: DataFrame) -> DataFrame:
    """One row per stored vertex: zone_id, layer, name, part_no, ring_no, seq, x, y."""
    r = rings(zones, "layer", "name")
    v = r.select("zone_id", "layer", "name", "part_no", "ring_no", F.posexplode("ring").alias("seq", "v"))
    return v.select("zone_id", "layer", "name", F.col("part_no").cast("int"), F.col("ring_no").cast("int"),
                    F.col("seq").cast("int"), F.col("v.x").alias("x"), F.col("v.y").alias("y"))


def fold_vertices(vertices: DataFrame) -> DataFrame:
    """Rebuild nested geometry from a vertex table, ordered by part_no, ring_no and seq.

    Each level is a ``sort_array`` of ``collect_list`` keyed by its number, so
    the result does not depend on the order rows arrive in.
    """
    ring_level = (vertices.groupBy("zone_id", "part_no", "ring_no")
                  .agg(F.sort_array(F.collect_list(F.struct("seq", F.struct("x", "y").alias("v")))).alias("vs"))
                  .select("zone_id", "part_no", "ring_no", F.transform("vs", lambda e: e["v"]).alias("ring")))
    part_level = (ring_level.groupBy("zone_id", "part_no")
                  .agg(F.sort_array(F.collect_list(F.struct("ring_no", "ring"))).alias("rs"))
                  .select("zone_id", "part_no", F.transform("rs", lambda e: e["ring"]).alias("part")))
    geom = (part_level.groupBy("zone_id")
            .agg(F.sort_array(F.collect_list(F.struct("part_no", "part"))).alias("ps"))
            .select("zone_id", F.transform("ps", lambda e: e["part"]).alias("geometry")))
    attrs = vertices.groupBy("zone_id").agg(F.first("layer", ignorenulls=True).alias("layer"),
                                            F.first("name", ignorenulls=True).alias("name"))
    return attrs.join(geom, "zone_id").select("zone_id", "layer", "name", "geometry")
