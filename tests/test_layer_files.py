"""Layer files: made-up files that cannot be read, and all given ones against plain Python."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from atlaspark.plans import layers
from atlaspark.plans.run import Run
from atlaspark.sources.layer_files import layer_features, parse_layer_files, scan_layer_files
from tests.test_spatial import lies_in

NAME_TERMS = ["BAIRRO", "SDU", "ZONA", "NOME", "NM_", "REGIA"]


def collection(properties, geometry=None, **more):
    return json.dumps({"type": "FeatureCollection", **more, "features": [
        {"type": "Feature", "properties": p, "geometry": geometry} for p in properties]})


def test_unreadable_files_are_reported(spark, scratch):
    utm = {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::4674"}}
    ring = [[0, 0], [1, 0], [1, 1], [0, 0]]
    files = {"a b.geojson": collection([{"id": 1, "Zona": 7}, {"id": 2, "Zona": None}, {"id": 3}], {"type": "Polygon", "coordinates": [ring]}),
             "b.geojson": collection([{"zona": "x"}], crs=utm), "c.geojson": collection([{"id": 1}, {"zona": "x"}]),
             "d.geojson": collection([]), "e.geojson": '{"type": "FeatureCollection", "features": [', "f.geojson": "[1, 2]",
             "g.geojson": '{"type": "Feature", "properties": {"zona": "x"}}', "h.geojson": "﻿" + collection([{"nm_x": 1.5}])}
    import pathlib
    folder = pathlib.Path(scratch) / "layers"
    folder.mkdir()
    for name, body in files.items():
        (folder / name).write_text(body, encoding="utf-8")
    parsed = parse_layer_files(scan_layer_files(spark, str(folder)))
    got = {r.file_name: r.problem for r in parsed.collect()}
    assert got == {"a b.geojson": None, "b.geojson": "unknown coordinate system", "c.geojson": "no name attribute",
                   "d.geojson": "no name attribute", "e.geojson": "no collection", "f.geojson": "no collection",
                   "g.geojson": "no collection", "h.geojson": None}
    rows = layer_features(parsed, "file_name").orderBy("layer", "zone_id").collect()
    assert [(r.layer, r.name, r.crs, r.geometry is None) for r in rows] == [
        ("a b.geojson", "7", "CRS84", False), ("a b.geojson", None, "CRS84", False), ("a b.geojson", None, "CRS84", False),
        ("h.geojson", "1.5", "CRS84", True)]


def parts_of(geometry):
    kind, coordinates = (geometry or {}).get("type"), (geometry or {}).get("coordinates")
    polygons = coordinates if kind == "MultiPolygon" else [coordinates] if kind == "Polygon" else []
    return [[[{"x": x, "y": y} for x, y in ring] for ring in part] for part in polygons]


@pytest.fixture
def degrees_only(spark, sf001):
    """The given files whose coordinates are degrees, so that plain Python needs no projection."""
    files = [r for r in spark.read.parquet(f"{sf001}/layer_files.parquet").collect() if "EPSG" not in r.body[:400]]
    assert len(files) == 2
    return files


def test_layer_file_job_equals_plain_python(spark, sf001, degrees_only):
    totals, places = defaultdict(int), {}
    rows = Run(spark, sf001).geocoded.where("lat IS NOT NULL").groupBy("lat", "lon", "year").agg(F.sum("jobs").alias("jobs")).collect()
    for file in degrees_only:
        features = json.loads(file.body)["features"]
        attribute = next(a for a in features[0]["properties"] if any(t in a.upper() for t in NAME_TERMS))
        for f in features:
            name, parts = f["properties"][attribute], parts_of(f["geometry"])
            zone = "NONE" if name is None else str(name).strip().upper()
            corners = [v for part in parts for ring in part for v in ring]
            if not corners:
                continue
            west, east = min(v["x"] for v in corners), max(v["x"] for v in corners)
            south, north = min(v["y"] for v in corners), max(v["y"] for v in corners)
            for r in rows:
                if west <= r.lon <= east and south <= r.lat <= north:
                    key = file.file_id, f["properties"].get("fid", id(f)), r.lat, r.lon
                    if key not in places:
                        places[key] = lies_in(parts, r.lon, r.lat)
                    if places[key]:
                        totals[file.file_id, zone, r.year] += r.jobs
    got = layers.layer_file_job(spark, sf001).collect()
    known = {f.file_id for f in degrees_only}
    assert {(r.file_id, r.zone, r.year): r.jobs for r in got if r.file_id in known} == dict(totals)
    assert len({r.file_id for r in got}) == 4
    shares = defaultdict(float)
    for r in got:
        shares[r.file_id, r.year] += r.share_pct
    assert all(s == pytest.approx(100) for s in shares.values())


def test_every_file_has_a_coverage_row(spark, sf001):
    rows = layers.layer_file_coverage(spark, sf001).collect()
    assert len(rows) == 4 and all(r.problem is None and 0 < r.assigned_rows < r.rows for r in rows)
