"""Hand-written edge cases for column functions and small operators."""

import pytest
from pyspark.sql import functions as F

from atlaspark.functions.codes import clean_code, is_well_formed
from atlaspark.functions.dots import dot_count, marker_opacity, marker_size
from atlaspark.functions.geo import great_circle_m, project
from atlaspark.functions.text import fixed_decimals, normalise_zone_name, shorten, thousands, title_case
from atlaspark.operators import geocode, geometry, replies, spatial


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("raw,clean,ok", [
    ("64.000-020", "64000020", True), (" 52301234 ", " 52301234 ", False),
    ("52301234.0", "523012340", False), ("5230123", "5230123", False), ("", "", False),
])
def test_clean_code(spark, raw, clean, ok):
    assert one(spark, clean_code, raw, "string") == clean
    assert one(spark, lambda c: is_well_formed(clean_code(c)), raw, "string") is ok


@pytest.mark.parametrize("name,title", [
    ("OLHO D'ÁGUA", "Olho D'Água"), ("CENTRO-NORTE", "Centro-Norte"), ("DIRCEU II", "Dirceu Ii"),
    ("SÃO JOÃO/NORTE 2A", "São João/Norte 2A"),
])
def test_title_case_matches_python(spark, name, title):
    assert title == name.title()
    assert one(spark, title_case, name, "string") == title


def test_shorten_and_normalise(spark):
    assert one(spark, lambda c: shorten(title_case(c)), "DIRCEU ARCOVERDE", "string") == "Dirceu Arcov..."
    assert one(spark, normalise_zone_name, "  são bairro\t", "string") == "SÃO BAIRRO"
    assert one(spark, normalise_zone_name, None, "string") == "NONE"


@pytest.mark.parametrize("value", [0.25, 0.35, 2.65, 30.649999, 99.95, 12.05, 0.05])
def test_one_decimal_matches_python(spark, value):
    assert one(spark, lambda c: fixed_decimals(c, 1), value, "double") == f"{value:.1f}"


@pytest.mark.parametrize("value", [64695.2, 2836.5, 2837.5, 0.5, 1.5])
def test_no_decimals_matches_python(spark, value):
    assert one(spark, lambda c: fixed_decimals(c, 0), value, "double") == f"{value:.0f}"


def test_thousands(spark):
    assert one(spark, thousands, 323476, "long") == "323,476"


def test_dot_count_ties_and_thinning(spark):
    jobs = [1, 500, 1500, 2500, 3500, 4999, 5000, 5001, 7000]
    want = [1, 1, 2, 2, 4, 5, 2, 3, 4]
    df = spark.createDataFrame([(j,) for j in jobs], "jobs long")
    got = [r.n for r in df.select(dot_count(F.col("jobs")).alias("n")).collect()]
    assert got == want
    assert want == [max(1, round(j / (2000 if j >= 5000 else 1000))) for j in jobs]


def test_marker_size_and_opacity(spark):
    df = spark.createDataFrame([(1,), (51,), (101,)], "jobs long").select(
        marker_size(F.col("jobs"), F.lit(1), F.lit(101)).alias("s"),
        marker_opacity(F.col("jobs"), F.lit(1), F.lit(101)).alias("o"))
    rows = df.collect()
    assert [round(r.s, 6) for r in rows] == [8.0, 52.675, 90.0]
    assert [round(r.o, 6) for r in rows] == [0.1, 0.49, 0.88]
    flat = spark.createDataFrame([(7,)], "jobs long").select(
        marker_size(F.col("jobs"), F.lit(7), F.lit(7)).alias("s"),
        marker_opacity(F.col("jobs"), F.lit(7), F.lit(7)).alias("o")).first()
    assert (flat.s, flat.o) == (90.0, 0.88)


def test_projection_example(spark):
    r = spark.createDataFrame([(-6.35, -43.55)], "lat double, lon double") \
        .select(project(F.col("lat"), F.col("lon")).alias("p")).first().p
    assert abs(r.x - 660382.173) < 1e-3 and abs(r.y - 9297880.927) < 1e-3


def test_projection_null_and_nan(spark):
    df = spark.createDataFrame([(None, -43.0), (float("nan"), -43.0)], "lat double, lon double")
    assert [r.p for r in df.select(project(F.col("lat"), F.col("lon")).alias("p")).collect()] == [None, None]


def test_great_circle(spark):
    d = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double").select(
        great_circle_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m")).first().m
    assert abs(d - 111195.0796) < 0.01


def test_directory_reply_flags(spark):
    # Made-up replies for the test: error key with a false value, empty street, HTML body.
    rows = [("1", 200, '{"erro":false,"logradouro":"Rua A"}'),
            ("2", 200, '{"logradouro":"Rua A","bairro":"","localidade":"Teresina","uf":"PI"}'),
            ("3", 200, '{"logradouro":"","bairro":"Centro"}'),
            ("4", 500, "<html></html>"), ("5", 200, "not json")]
    df = spark.createDataFrame(rows, "postal_code string, status int, body string") \
        .withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))
    got = {r.postal_code: r for r in replies.directory_reply_fields(df).collect()}
    assert got["1"].has_error and not got["1"].usable
    assert got["2"].usable and got["2"].address == "Rua A, Teresina, PI"
    assert not got["3"].usable and got["3"].address is None
    assert not got["4"].usable and got["4"].street is None
    assert not got["5"].usable and not got["5"].has_error


def test_geocoder_first_candidate_never_uses_later_ones(spark):
    # Made-up geocoder replies for the test.
    rows = [("a", 200, '[{"lat":"0.0","lon":"-42.8"},{"lat":"-5.1","lon":"-42.8"}]'),
            ("b", 200, "[]"), ("c", 503, ""), ("d", 200, '[{"lat":"-5.1","lon":""}]'),
            ("e", 200, '[{"lat":"-5.1","lon":"-42.8"},{"lat":"-9.0","lon":"-40.0"}]'),
            ("f", 200, '{"lat":"-5.1","lon":"-42.8"}'),
            ("g", 200, ' \n[{"lat": -5.2, "lon": -42.7}]'), ("h", 200, "<html>busy</html>")]
    df = spark.createDataFrame(rows, "address string, status int, body string") \
        .withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))
    got = {r.address: r for r in replies.geocoder_first_candidate(df).collect()}
    assert not got["a"].usable and got["a"].lat == 0.0 and got["a"].n_candidates == 2
    assert not got["b"].usable and got["b"].n_candidates == 0
    assert not got["c"].usable and got["c"].n_candidates == 0
    assert not got["d"].usable and got["d"].lon is None
    assert got["e"].usable and (got["e"].lat, got["e"].lon) == (-5.1, -42.8)
    assert not got["f"].usable and got["f"].n_candidates == 0
    assert got["g"].usable and (got["g"].lat, got["g"].lon) == (-5.2, -42.7) and got["g"].n_candidates == 1
    assert not got["h"].usable and got["h"].n_candidates == 0
    kept = {r.address: r for r in replies.geocoder_first_candidate(df, zero_is_miss=False).collect()}
    assert kept["a"].usable and (kept["a"].lat, kept["a"].lon) == (0.0, -42.8)
    assert not kept["d"].usable and kept["e"].usable


def test_cascade_prefix_and_default(spark):
    # Made-up codes, replies and prefixes for the test.
    codes = spark.createDataFrame([("64049000",), ("65000000",)], "clean_code string")
    directory = replies.directory_reply_fields(spark.createDataFrame(
        [], "postal_code string, status int, body string, fetched_at timestamp_ntz"))
    candidates = replies.geocoder_first_candidate(spark.createDataFrame(
        [], "address string, status int, body string, fetched_at timestamp_ntz"))
    prefixes = spark.createDataFrame([("6404", -5.0781, -42.7842, "x")], "prefix string, lat double, lon double, area string")
    got = {r.clean_code: (r.lat, r.lon, r.source) for r in
           geocode.resolve_pending(codes, directory, candidates, prefixes).collect()}
    assert got["64049000"] == (-5.0781, -42.7842, "prefix")
    assert got["65000000"] == (-6.35, -43.55, "default")


def test_pending_treats_null_entry_as_present(spark):
    codes = spark.createDataFrame([("1", 1), ("2", 1)], "clean_code string, rows long")
    entries = spark.createDataFrame([("1", None, None, None)], "postal_code string, lat double, lon double, source string")
    assert [r.clean_code for r in geocode.pending_codes(codes, entries).collect()] == ["2"]


def square(x0, y0, x1, y1, clockwise=False, closed=True):
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
    if clockwise:
        ring = ring[::-1]
    if closed:
        ring = ring + [ring[0]]
    return [{"x": float(x), "y": float(y)} for x, y in ring]


def zones_df(spark, features):
    rows = [(zid, layer, name, "EPSG:31983", geom) for zid, layer, name, geom in features]
    from atlaspark.sources.tables import ZONES_SCHEMA
    return spark.createDataFrame(rows, ZONES_SCHEMA)


def test_centroid_of_holed_square(spark):
    z = zones_df(spark, [(1, "neighbourhood", "a", [[square(0, 0, 4, 4), square(0.5, 0.5, 1.5, 1.5, clockwise=True)]])])
    r = geometry.centroids(z).first()
    assert abs(r.area_m2 - 15.0) < 1e-9
    assert abs(r.cx - 31 / 15) < 1e-9 and abs(r.cy - 31 / 15) < 1e-9


@pytest.mark.parametrize("cell", [0.7, 1.0, 3.0, 50.0])
def test_point_in_polygon_edges_holes_and_notches(spark, cell):
    notch = [{"x": 10.0, "y": 0.0}, {"x": 14.0, "y": 0.0}, {"x": 14.0, "y": 4.0}, {"x": 12.0, "y": 2.0},
             {"x": 10.0, "y": 4.0}]
    z = zones_df(spark, [
        (1, "neighbourhood", "holed", [[square(0, 0, 4, 4, clockwise=True, closed=False), square(1, 1, 2, 2)]]),
        (2, "neighbourhood", "notch", [[notch]]),
        (3, "district", "big", [[square(-1, -1, 20, 20)]]),
        (4, "district", "overlap", [[square(3, 3, 5, 5)]]),
    ])
    pts = spark.createDataFrame([
        ("inside", 3.0, 0.5), ("edge", 4.0, 2.0), ("vertex", 0.0, 0.0), ("hole_edge", 1.5, 1.0),
        ("in_hole", 1.5, 1.5), ("notch", 12.0, 3.0), ("notch_in", 12.0, 1.0), ("overlap", 3.5, 3.5),
    ], "k string, x double, y double")
    cells = spatial.zone_cells(z, cell)
    got = {(r.k, r.zone_id) for r in spatial.point_matches(pts, cells, cell, keys=("k",)).collect()}
    want = {("inside", 1), ("inside", 3), ("edge", 3), ("vertex", 3), ("hole_edge", 3), ("in_hole", 3),
            ("notch", 3), ("notch_in", 2), ("notch_in", 3), ("overlap", 1), ("overlap", 3), ("overlap", 4)}
    assert got == want


def test_tag_points_keeps_every_row(spark):
    z = zones_df(spark, [
        (1, "neighbourhood", " Left ", [[square(0, 0, 4, 4), square(1, 1, 2, 2)]]),
        (2, "neighbourhood", "right", [[square(4, 0, 8, 4)]]),
        (3, "neighbourhood", "over", [[square(6, 0, 10, 4)]]),
    ])
    pts = spark.createDataFrame([
        (1, 0.5, 0.5), (2, 1.5, 1.5), (3, 4.0, 2.0), (4, 5.0, 1.0), (5, 7.0, 1.0), (6, 50.0, 50.0),
        (7, None, None), (7, None, None),
    ], "k int, x double, y double")
    got = sorted((r.k, r.zone) for r in spatial.tag_points(pts, spatial.zone_cells(z, 1.0), 1.0).collect())
    assert got == [(1, "LEFT"), (2, None), (3, None), (4, "RIGHT"), (5, "OVER"), (5, "RIGHT"), (6, None),
                   (7, None), (7, None)]


def test_zonal_totals_by_point_equal_row_level_totals(spark):
    from atlaspark.operators import zonal
    # Made-up assigned rows: point (1, 1) lies in two features, (3, 3) in none.
    assigned = spark.createDataFrame([
        ("neighbourhood", 1, 10, "A", 2020, 1.0, 1.0, 5), ("neighbourhood", 2, 10, "A", 2020, 1.0, 1.0, 7),
        ("district", 1, 20, "D", 2020, 1.0, 1.0, 5), ("district", 2, 20, "D", 2020, 1.0, 1.0, 7),
        ("neighbourhood", 3, 11, "B", 2020, 2.0, 2.5, None), ("neighbourhood", 4, 11, "B", 2021, 2.0, 2.5, 3),
        ("neighbourhood", 5, None, None, 2020, 3.0, 3.0, 9),
    ], "layer string, row_no long, zone_id long, zone string, year int, lat double, lon double, jobs long")
    rows = assigned.where("layer = 'neighbourhood'").select("row_no", "year", "lat", "lon", "jobs")
    matches = assigned.where("zone_id IS NOT NULL").select("lat", "lon", "layer", "zone").distinct()
    by_point = zonal.zonal_totals_by_point(zonal.point_year_totals(rows).join(matches, ["lat", "lon"]))
    want = sorted(tuple(r) for r in zonal.zonal_totals(assigned).collect())
    got = sorted(tuple(r) for r in by_point.collect())
    assert len(got) == len(want) == 4
    for g, w in zip(got, want):
        assert g[:4] == w[:4] and g[4:] == pytest.approx(w[4:])


def test_measure_counts_rows_and_bytes(spark):
    from atlaspark.operators.joins import measure
    df = spark.createDataFrame(
        [("ab", 1, [{"x": 1.0, "y": 2.0}]), ("çé", None, []), (None, 3, None)],
        "s string, n int, edges array<struct<x double, y double>>")
    size = measure(df)
    # strings 2 + 4 bytes (UTF-8), ints 3 x 4, one edge of two doubles
    assert size.rows == 3 and size.bytes == 6 + 12 + 16
    assert measure(df.limit(0)) == (0, 0)


def test_sized_lookup_broadcasts_only_within_both_bounds(spark, capsys):
    from atlaspark.operators.joins import Size, sized_lookup
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        probe = spark.range(100).withColumnRenamed("id", "k")
        lookup = spark.range(10).withColumnRenamed("id", "k")
        for size, broadcast in [(Size(10, 80), True), (Size(10, 10 ** 12), False), (Size(10 ** 9, 80), False)]:
            probe.join(sized_lookup(lookup, size=size), "k").explain()
            assert ("BroadcastHashJoin" in capsys.readouterr().out) is broadcast
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_projection_works_out_its_point_on_the_sphere_once(spark):
    """Repeated in each term of the series, it makes generated code that is too long to be compiled."""
    assert repr(project(F.col("lat"), F.col("lon"))).lower().count("atan2") == 1
