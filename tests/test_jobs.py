"""The writing jobs: outputs exist, the cache resumes, a second run looks nothing up."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from atlaspark.operators import geocode
from atlaspark.plans import geocoding, jobs, zonal
from atlaspark.sources.cache_store import CacheStore
from atlaspark.sources.text_files import GEOCODED_CSV_SCHEMA, read_csv


def test_geocoding_job_resumes_without_new_lookups(spark, sf001, tmp_path):
    out = str(tmp_path / "geo")
    first = jobs.run_geocoding(spark, sf001, out)
    store = CacheStore(f"{out}/cache")
    snap1 = spark.read.parquet(first["snapshot"]).select("postal_code", "lat", "lon", "source")
    expected = geocoding.geocode_cache_update(spark, sf001)
    assert snap1.exceptAll(expected).count() == 0 and expected.exceptAll(snap1).count() == 0

    resumed = jobs.ResumingRun(spark, sf001, store)
    assert resumed.pending.count() == 0
    second = jobs.run_geocoding(spark, sf001, out)
    assert second["snapshot"] != first["snapshot"]
    snap2 = spark.read.parquet(second["snapshot"]).select("postal_code", "lat", "lon", "source")
    assert snap2.exceptAll(snap1).count() == 0 and snap1.exceptAll(snap2).count() == 0
    assert spark.read.parquet(first["snapshot"]).count() == snap1.count()

    rows = read_csv(spark, first["geocoded_csv"], GEOCODED_CSV_SCHEMA)
    want = geocoding.geocode_establishments(spark, sf001)
    assert rows.exceptAll(want).count() == 0 and want.exceptAll(rows).count() == 0
    mapping = spark.read.json(f"{out}/coordinate_mapping")
    assert mapping.count() == snap1.where(F.col("lat").isNotNull()).count()


def test_a_stopped_run_loses_no_lookup(spark, sf001, tmp_path):
    out = str(tmp_path / "geo")
    store = CacheStore(f"{out}/cache")
    early = jobs.ResumingRun(spark, sf001, store, loaded_before=dt.datetime(2020, 1, 1))
    asked = {r.clean_code for r in early.pending.collect()}
    saved = early.save_cache()  # stops here: no rows are written
    (tmp_path / "geo/cache/snapshots/v000001-unfinished").mkdir()
    assert asked and not (tmp_path / "geo/geocoded_csv").exists()

    second = jobs.run_geocoding(spark, sf001, out)
    rows = {r.postal_code: r for r in spark.read.parquet(second["snapshot"]).collect()}
    given = {r.postal_code for r in geocode.cache_entries(spark.read.parquet(f"{sf001}/geocode_cache.parquet")).collect()}
    assert {k for k, r in rows.items() if r.run == 0} == given
    assert {k for k, r in rows.items() if r.run == 1} == asked and any(r.run == 2 for r in rows.values())
    first = {r.postal_code: r for r in spark.read.parquet(saved).collect()}
    assert all(rows[k] == r for k, r in first.items())  # times of lookup included
    snapshot = spark.read.parquet(second["snapshot"]).select("postal_code", "lat", "lon", "source")
    assert_same(snapshot, geocoding.geocode_cache_update(spark, sf001))
    assert_same(read_csv(spark, second["geocoded_csv"], GEOCODED_CSV_SCHEMA), geocoding.geocode_establishments(spark, sf001))
    assert jobs.ResumingRun(spark, sf001, store).pending.count() == 0


def assert_same(got, want):
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_register_row_numbers_follow_files_and_positions(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    from atlaspark.plans.run import numbered_register
    # Made-up register rows, split over files whose names need URL encoding.
    loaded = dt.datetime(2021, 3, 1)
    names = {"b file%2.parquet": [(1, "2931705", "52300000", 5, 2020, "1", 1, loaded),
                                  (2, "2931705", "52300000", 5, 2020, "1", 1, loaded)],
             "a.parquet": [(3, "2931705", None, None, 2020, None, 0, loaded)]}
    schema = pa.schema([("establishment_id", pa.int64()), ("municipality_id", pa.string()),
                        ("postal_code", pa.string()), ("jobs", pa.int64()), ("year", pa.int32()),
                        ("activity_code", pa.string()), ("size_band", pa.int32()), ("loaded_at", pa.timestamp("us"))])
    for name, rows in names.items():
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
        pq.write_table(table, tmp_path / name)
    got = {r.establishment_id: r.row_no for r in numbered_register(spark, str(tmp_path)).collect()}
    assert got == {3: 0, 1: 1 << 40, 2: (1 << 40) + 1}
