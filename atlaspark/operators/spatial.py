"""Distributed point-in-polygon join on a grid of square cells.

The index of a feature keeps boundary segments only in the cells that they pass
through, so it grows with the length of the boundary.  Each such cell also has a
reference point, known to lie inside or outside each ring.  A point is inside a
ring if the straight line to its cell's reference point crosses the ring an even
number of times and that point is inside, or an odd number and it is not.  Cells
between two boundary cells of a row are all inside or all outside the feature;
those inside are kept as runs without segments.

Parts and holes are tested one by one: a point is in a feature if it is strictly
inside some part's shell and neither inside nor on any hole of that part.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atlaspark.functions.geo import CRS84, project, project_to
from atlaspark.functions.text import normalise_zone_name
from atlaspark.operators.geometry import outline_segments
from atlaspark.operators.joins import Size, sized_lookup

DEFAULT_CELL_M = 500.0
# Points look up the cells of a row in blocks; a long run of inner cells takes a row for each block.
BLOCK_CELLS = 8
# Where in its cell a reference point lies, as a share of its width and height: the fractions of the roots of 2 and 3,
# as no line between round coordinates goes through such a point.
REFERENCE_X, REFERENCE_Y = 0.4142135623730951, 0.7320508075688772
LAYERS = ("neighbourhood", "district")


def _cell(df: DataFrame, cell_m: float) -> Column:
    """Cell size in the units of a row's coordinate system: metres, or degrees of about as many."""
    if "crs" not in df.columns:
        return F.lit(cell_m)
    return F.when(F.col("crs") == CRS84, F.lit(cell_m / 100_000)).otherwise(F.lit(cell_m))


def _odd_beyond(xs: Column, x: Column) -> Column:
    return F.size(F.filter(xs, lambda v: v > x)) % 2 == 1


def _in_feature(rings: Column, within: Callable[[Column], Column], touches: Callable[[Column], Column]) -> Column:
    """Whether ``within`` holds for a shell that none of its part's holes ``touches``."""
    return F.exists(rings, lambda shell: (shell["ring_no"] == 0) & within(shell) & ~F.exists(
        rings, lambda hole: (hole["ring_no"] > 0) & (hole["part_no"] == shell["part_no"]) & touches(hole)))


def zone_cells(zones: DataFrame, cell_m: float = DEFAULT_CELL_M) -> DataFrame:
    """The index: layer, zone_id, zone, crs (if given), cy, block, and the cells first_cx to last_cx with their rings."""
    keep = [c for c in ("layer", "crs") if c in zones.columns]
    feature = ["zone_id", *keep]
    c = F.col("c")
    segs = outline_segments(zones, *keep)
    bands = segs.withColumn("c", _cell(segs, cell_m)).withColumn("cy", F.explode(F.sequence(
        F.floor(F.least("y1", "y2") / c), F.floor(F.greatest("y1", "y2") / c))))

    def x_at(y: Column) -> Column:
        along = F.col("x1") + (y - F.col("y1")) * (F.col("x2") - F.col("x1")) / F.nullif(F.col("y2") - F.col("y1"), F.lit(0.0))
        return F.greatest(F.least(along, F.greatest("x1", "x2")), F.least("x1", "x2"))

    line = (F.col("cy") + REFERENCE_Y) * c
    crossed = F.when((F.col("y1") > line) != (F.col("y2") > line), x_at(line))
    lines = (bands.groupBy(*feature, "c", "cy", "part_no", "ring_no").agg(F.collect_list(crossed).alias("xs"))
             .groupBy(*feature, "c", "cy").agg(F.collect_list(F.struct("part_no", "ring_no", "xs")).alias("lines")))
    bottom, top = x_at(F.greatest(F.least("y1", "y2"), F.col("cy") * c)), x_at(F.least(F.greatest("y1", "y2"), (F.col("cy") + 1) * c))
    flat = F.col("y1") == F.col("y2")
    low = F.when(flat, F.least("x1", "x2")).otherwise(F.least(bottom, top))
    high = F.when(flat, F.greatest("x1", "x2")).otherwise(F.greatest(bottom, top))
    margin = c * 1e-6  # rounding never takes a segment out of a cell that it passes through
    touched = (bands.withColumn("cx", F.explode(F.sequence(F.floor((low - margin) / c), F.floor((high + margin) / c))))
               .groupBy(*feature, "cy", "cx").agg(F.collect_list(F.struct("part_no", "ring_no", "x1", "y1", "x2", "y2")).alias("edges"))
               .withColumn("next_cx", F.lead("cx").over(Window.partitionBy(*feature, "cy").orderBy("cx"))))

    at, after = (F.col("cx") + REFERENCE_X) * c, (F.col("cx") + 1 + REFERENCE_X) * c
    rings = F.filter(F.transform("lines", lambda r: F.struct(
        r["part_no"].alias("part_no"), r["ring_no"].alias("ring_no"), _odd_beyond(r["xs"], at).alias("inside"),
        F.filter("edges", lambda e: (e["part_no"] == r["part_no"]) & (e["ring_no"] == r["ring_no"])).alias("edges"))),
        lambda r: r["inside"] | (F.size(r["edges"]) > 0))

    def beyond(r: Column) -> Column:
        return _odd_beyond(r["xs"], after)

    run = F.when((F.col("next_cx") > F.col("cx") + 1) & _in_feature(F.col("lines"), beyond, beyond), F.col("next_cx") - 1)
    cells = touched.join(lines, [*feature, "cy"]).select(*feature, "cx", "cy", rings.alias("rings"), run.alias("run_to"))
    own = cells.select(*feature, "cy", F.col("cx").alias("first_cx"), F.col("cx").alias("last_cx"), "rings")
    runs = cells.where("run_to IS NOT NULL").select(
        *feature, "cy", (F.col("cx") + 1).alias("first_cx"), F.col("run_to").alias("last_cx"), F.slice("rings", 1, 0).alias("rings"))
    blocks = F.sequence(F.floor(F.col("first_cx") / BLOCK_CELLS), F.floor(F.col("last_cx") / BLOCK_CELLS))
    names = zones.select("zone_id", *keep, normalise_zone_name(F.col("name")).alias("zone"))
    return own.unionByName(runs).withColumn("block", F.explode(blocks)).join(names, feature)


def _inside(cells: DataFrame, x: Column, y: Column, cx: Column, cy: Column, c: Column) -> Column:
    """Whether a point of the cell (cx, cy) is in the feature that a row of the index stands for."""
    rx, ry = (cx + REFERENCE_X) * c, (cy + REFERENCE_Y) * c

    def crosses(e: Column) -> Column:
        dx, dy = rx - x, ry - y
        ends = ((dx * (e["y1"] - y) - dy * (e["x1"] - x) > 0) != (dx * (e["y2"] - y) - dy * (e["x2"] - x) > 0))
        ex, ey = e["x2"] - e["x1"], e["y2"] - e["y1"]
        return ends & ((ex * (y - e["y1"]) - ey * (x - e["x1"]) > 0) != (ex * (ry - e["y1"]) - ey * (rx - e["x1"]) > 0))

    def on_segment(e: Column) -> Column:
        cross = (x - e["x1"]) * (e["y2"] - e["y1"]) - (y - e["y1"]) * (e["x2"] - e["x1"])
        return ((cross == 0)
                & (x >= F.least(e["x1"], e["x2"])) & (x <= F.greatest(e["x1"], e["x2"]))
                & (y >= F.least(e["y1"], e["y2"])) & (y <= F.greatest(e["y1"], e["y2"])))

    def inside(ring: Column) -> Column:
        return ring["inside"] != (F.size(F.filter(ring["edges"], crosses)) % 2 == 1)

    found = _in_feature(cells["rings"], lambda r: inside(r) & ~F.exists(r["edges"], on_segment),
                        lambda r: inside(r) | F.exists(r["edges"], on_segment))
    return (cells["first_cx"] <= cx) & (cells["last_cx"] >= cx) & ((F.size(cells["rings"]) == 0) | found)


def _with_features(points: DataFrame, cells: DataFrame, cell_m: float, how: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Points joined to the features they lie in, with both sides to pick columns from."""
    c = _cell(points, cell_m)
    p = points.withColumns({"_c": c, "_cx": F.floor(F.col("x") / c), "_cy": F.floor(F.col("y") / c)})
    z = sized_lookup(cells, max_rows=500_000)
    keys = [p["_cy"] == z["cy"], F.floor(p["_cx"] / BLOCK_CELLS) == z["block"]]
    if "crs" in points.columns and "crs" in cells.columns:
        keys.append(p["crs"] == z["crs"])
    return p.join(z, [*keys, _inside(z, p["x"], p["y"], p["_cx"], p["_cy"], p["_c"])], how), p, z


def project_points(points: DataFrame) -> DataFrame:
    """Add x, y to a frame with lat, lon, in the coordinate system ``crs`` of each row, or UTM 23S without that column."""
    place = project_to(F.col("crs"), F.col("lat"), F.col("lon")) if "crs" in points.columns else project(F.col("lat"), F.col("lon"))
    return points.withColumn("_p", place).withColumn("x", F.col("_p.x")).withColumn("y", F.col("_p.y")).drop("_p")


def point_matches(points: DataFrame, cells: DataFrame, cell_m: float = DEFAULT_CELL_M,
                  keys: Sequence[str] = ("lat", "lon")) -> DataFrame:
    """(keys..., layer, zone_id, zone) for every point strictly inside a feature.

    ``points`` holds distinct keys with projected x, y.  The cell table is
    broadcast when its measured size allows, else both sides shuffle on the cell.
    """
    joined, p, z = _with_features(points.where(F.col("x").isNotNull()), cells, cell_m, "inner")
    return joined.select(*[p[k] for k in keys], z["layer"], z["zone_id"], z["zone"])


def tag_points(points: DataFrame, cells: DataFrame, cell_m: float = DEFAULT_CELL_M) -> DataFrame:
    """Every row of ``points`` (projected x, y) with ``zone`` of each feature it lies strictly in.

    A left join onto the cell table: a row in no feature keeps one row with a
    null zone, a row in overlapping features gets one row per feature.  With
    the cell table broadcast, the rows are never shuffled.
    """
    joined, p, z = _with_features(points, cells, cell_m, "left")
    return joined.select(*[p[c] for c in points.columns], z["zone"])


def assign_rows(rows: DataFrame, matches: DataFrame, layers: Sequence[str] = LAYERS,
                keys: Sequence[str] = ("lat", "lon"), matches_size: Size | None = None) -> DataFrame:
    """Per layer, each row paired with every feature it lies in, or once with a null zone.

    Rows are repeated once per layer by a generator (no join), then left-joined
    to the point matches, which are few: one per distinct point and feature.
    """
    per_layer = rows.withColumn("layer", F.explode(F.array(*[F.lit(l) for l in layers])))
    m = sized_lookup(matches, size=matches_size)
    return per_layer.join(m, [*keys, "layer"], "left")


def distinct_points(rows: DataFrame, systems: Sequence[str] = ()) -> DataFrame:
    """Distinct (lat, lon) of rows with coordinates, projected to UTM 23S or to each of ``systems`` (then with ``crs``)."""
    pts = rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("lat", "lon").distinct()
    if systems:
        pts = pts.withColumn("crs", F.explode(F.array(*[F.lit(s) for s in systems])))
    return project_points(pts)
