"""The spatial join and areas against plain Python, on made-up features with overlapping parts and holes."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from atlaspark.functions.geo import known_system, project_to
from atlaspark.operators import geometry, spatial
from atlaspark.sources.tables import ZONES_SCHEMA


def ring_of(points):
    return [{"x": float(x), "y": float(y)} for x, y in points]


def square(x0, y0, x1, y1):
    return ring_of([(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)])


def side(ring, x, y):
    """1 inside a ring, 0 on it, -1 outside, in exact arithmetic."""
    found = -1
    for a, b in zip(ring, ring[1:] + ring[:1]):
        x1, y1, x2, y2, px, py = (Fraction(v) for v in (a["x"], a["y"], b["x"], b["y"], x, y))
        if (px - x1) * (y2 - y1) == (py - y1) * (x2 - x1) and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
            return 0
        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
            found = -found
    return found


def lies_in(parts, x, y):
    return any(part and side(part[0], x, y) > 0 and all(side(hole, x, y) < 0 for hole in part[1:]) for part in parts)


def star(rng, x, y, size):
    """A ring that does not cross itself, on round coordinates so that points fall on it."""
    spots = {(round(x + rng.randrange(-size, size + 1)), round(y + rng.randrange(-size, size + 1))) for _ in range(rng.randrange(3, 9))}
    import math
    cx, cy = x + 0.37, y + 0.21
    return ring_of(sorted(spots, key=lambda p: math.atan2(p[1] - cy, p[0] - cx)))


@pytest.mark.parametrize("cell", [0.8, 2.0, 5.0, 200.0])
def test_points_in_random_features(spark, cell):
    rng = random.Random(int(cell * 10))
    features = [(i, "neighbourhood", str(i), "EPSG:31983", [
        [star(rng, rng.randrange(30), rng.randrange(30), rng.choice([4, 12])) for _ in range(rng.choice([1, 1, 2, 3]))]
        for _ in range(rng.choice([1, 2, 3]))]) for i in range(25)]
    points = [(k, rng.randrange(-40, 160) / 4, rng.randrange(-40, 160) / 4) for k in range(400)]
    zones = spark.createDataFrame(features, ZONES_SCHEMA)
    got = spatial.point_matches(spark.createDataFrame(points, "k int, x double, y double"), spatial.zone_cells(zones, cell), cell, ["k"])
    want = sorted((k, f[0]) for k, x, y in points for f in features if lies_in(f[4], x, y))
    assert sorted((r.k, r.zone_id) for r in got.collect()) == want and len(want) > 200


def test_index_grows_with_the_boundary(spark):
    zones = spark.createDataFrame([(side, "neighbourhood", "a", "EPSG:31983", [[square(0, 0, side, side)]])
                                   for side in (1000, 8000)], ZONES_SCHEMA)
    sizes = {r.zone_id: (r.cells, r.edges) for r in spatial.zone_cells(zones, 10.0).groupBy("zone_id").agg(
        F.count("*").alias("cells"), F.sum(F.size(F.flatten("rings.edges"))).alias("edges")).collect()}
    assert sizes[8000][1] < 9 * sizes[1000][1] and sizes[8000][0] < 0.2 * 800 * 800


@pytest.mark.parametrize("parts, area, centre", [
    ([[square(0, 0, 4, 4)], [square(2, 2, 6, 6)]], 28, (3, 3)),
    ([[square(0, 0, 4, 4), square(1, 1, 3, 3)], [square(1, 1, 3, 3)]], 16, (2, 2)),
    ([[square(0, 0, 4, 4)], [square(0, 0, 4, 4)]], 16, (2, 2)),
    ([[square(0, 0, 6, 6), square(1, 1, 3, 3), square(2, 2, 4, 4)]], 29, None),
    ([[square(0, 0, 2, 2)], [square(5, 0, 7, 2)]], 8, (3.5, 1)),
    ([[square(0, 0, 2, 2)], [square(0, 5, 2, 7)]], 8, (1, 3.5)),
    ([[ring_of([(0, 0), (4, 4), (8, 0)])], [ring_of([(0, 4), (4, 0), (8, 4)])]], 24, (4, 2)),
    ([[ring_of([(1, 1), (2, 2)])]], 0, None)])
def test_area_is_that_of_the_union(spark, parts, area, centre):
    shifted = [[[{"x": v["x"] + 700_000, "y": v["y"] + 9_400_000} for v in ring] for ring in part] for part in parts]
    found = geometry.centroids(spark.createDataFrame([(1, "district", "a", "EPSG:31983", shifted)], ZONES_SCHEMA)).first()
    assert found.area_m2 == pytest.approx(area, abs=1e-6)
    if centre:
        assert (found.cx - 700_000, found.cy - 9_400_000) == pytest.approx(centre, abs=1e-6)
    assert (found.cx is None) == (area == 0)


def test_systems_are_read_in_their_usual_forms(spark):
    names = {"urn:ogc:def:crs:EPSG::31984": "EPSG:31984", "EPSG:31983": "EPSG:31983", "urn:ogc:def:crs:OGC:1.3:CRS84": "CRS84",
             "EPSG:4674": None, "": None, None: None, "urn:ogc:def:crs:EPSG:8.5:31978": "EPSG:31978", "EPSG:131983": None}
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    assert {r.name: r.system for r in rows.select("name", known_system(F.col("name")).alias("system")).collect()} == names


def test_each_zone_has_its_own_meridian(spark):
    rows = spark.createDataFrame([(f"EPSG:{31960 + z}", -5.0, 6.0 * z - 183) for z in range(18, 26)] + [("CRS84", -5.0, -43.0), ("X", 1.0, 1.0)],
                                 "crs string, lat double, lon double")
    got = [r.p for r in rows.select(project_to(F.col("crs"), F.col("lat"), F.col("lon")).alias("p")).collect()]
    assert all(p.x == pytest.approx(500_000) for p in got[:8]) and len({p.y for p in got[:8]}) == 1
    assert tuple(got[8]) == (-43.0, -5.0) and got[9] is None
