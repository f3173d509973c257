"""Small cases of replies, remembered misses and delays, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from atlaspark.operators import geocode, register, replies
from atlaspark.plans import geocoding, zonal
from atlaspark.sources.layer_files import name_attribute


def test_a_remembered_miss_has_neither_longitude_nor_tier(spark, odd):
    rows = geocoding.geocode_establishments(spark, odd)
    assert rows.where("lat IS NULL AND (lon IS NOT NULL OR coord_source IS NOT NULL)").count() == 0
    entries = spark.createDataFrame([("52300000", None, -43.0, "city")], "postal_code string, lat double, lon double, source string")
    assert geocode.known_points(entries).first()[1:] == (None, None, None)


def test_directory_bodies_must_be_one_json_object(spark):
    bodies = ['{"logradouro":"Rua A"}', "{'logradouro':'Rua A'}", '{"logradouro":"Rua A"} junk', '[{"logradouro":"Rua A"}]', "", None]
    rows = spark.createDataFrame([(str(i), 200, b) for i, b in enumerate(bodies)], "postal_code string, status int, body string")
    got = {r.postal_code: r.usable for r in replies.directory_reply_fields(rows).collect()}
    assert got == {"0": True, "1": False, "2": False, "3": False, "4": False, "5": False}


def test_geocoder_numbers_must_be_plain_and_candidates_are_counted(spark):
    bodies = ['[{"lat":"5d","lon":"1"}]', '[{"lat":"Infinity","lon":"1"}]', '["x",{"lat":"1","lon":"1"}]', '[{"lat":"-6.3","lon":"4.1e1"}]']
    rows = spark.createDataFrame([(str(i), 200, b) for i, b in enumerate(bodies)], "address string, status int, body string")
    got = {r.address: (r.n_candidates, r.usable) for r in replies.geocoder_first_candidate(rows).collect()}
    assert got == {"0": (1, False), "1": (1, False), "2": (2, False), "3": (1, True)}


def test_delays_do_not_depend_on_the_time_zone(spark):
    rows = spark.createDataFrame([(1, "m", 2015, 3, dt.datetime(2017, 3, 15, 1))], "establishment_id long, municipality_id string, "
                                 "year int, jobs int, loaded_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert register.late_loaded_rows(rows).first()["delay_days"] == 73
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_years_come_in_order_and_need_no_row_numbers(spark, sf001):
    years = [(r.year, r.layer) for r in zonal.distinct_years(spark, sf001).collect()]
    assert years == sorted(years)
    from atlaspark.plans.run import Run
    assert "row_no" not in Run(spark, sf001).geocoded.columns
    assert Run(spark, sf001, numbered=True).geocoded.where(F.col("row_no").isNull()).count() == 0


def test_name_attribute_is_the_first_that_a_term_occurs_in(spark):
    rows = spark.createDataFrame([(["ID", "nm_zone", "Nome"],), (["id", None],), ([],), (None,)], "names array<string>")
    assert [r.a for r in rows.select(name_attribute(F.col("names"), ("NOME", "NM_")).alias("a")).collect()] == ["nm_zone", None, None, None]
