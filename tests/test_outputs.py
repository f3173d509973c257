"""Queries without reference SQL, checked against brute-force Python over collected inputs."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from atlaspark.plans import geocoding, zonal
from atlaspark.plans.run import Run


@pytest.fixture(scope="module")
def zonal_rows(spark, sf001):
    return zonal.zonal_job(spark, sf001).toPandas()


def top(z, layer, year, k):
    g = z[(z.layer == layer) & (z.year == year)]
    return sorted(g.itertuples(), key=lambda r: (-r.jobs, r.zone.encode("utf-8")))[:k]


def test_point_zone_matches_cover_every_row(spark, sf001):
    m = zonal.point_zone_matches(spark, sf001)
    n = geocoding.geocode_establishments(spark, sf001).count()
    per_layer = m.groupBy("layer").agg(F.count_distinct("row_no").alias("rows")).collect()
    assert {r.layer: r.rows for r in per_layer} == {"neighbourhood": n, "district": n}
    assert m.groupBy("layer", "row_no", "zone_id").count().where("count > 1").count() == 0


def test_quantiles_rank_error(spark, sf001):
    q = zonal.approx_zone_job_quantiles(spark, sf001).toPandas()
    m = Run(spark, sf001).assigned.where("layer = 'neighbourhood' AND zone_id IS NOT NULL").select("zone", "year", "jobs").toPandas()
    for (zone, year), g in m.groupby(["zone", "year"]):
        vals = sorted(g.jobs)
        r = q[(q.zone == zone) & (q.year == year)].iloc[0]
        assert r.rows == len(vals)
        for p, est in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = math.ceil(p * len(vals))
            lo = vals[max(0, math.floor(exact_rank - 0.01 * len(vals)) - 1)]
            hi = vals[min(len(vals) - 1, math.ceil(exact_rank + 0.01 * len(vals)) - 1)]
            assert lo <= est <= hi


def test_kmeans_hotspots_cover_all_jobs(spark, sf001):
    hot = zonal.job_hotspot_kmeans(spark, sf001).toPandas()
    located = geocoding.geocode_establishments(spark, sf001).where("lat IS NOT NULL").agg(F.sum("jobs")).first()[0]
    assert len(hot) == 8 and int(hot.jobs.sum()) == located


def test_retry_and_drift(spark, sf001):
    retry = geocoding.geocode_retry_fallback_tiers(spark, sf001)
    snap = geocoding.geocode_cache_update(spark, sf001)
    assert retry.count() == snap.count()
    assert retry.where(F.col("lat").isNull() | F.col("source").isNull()).count() == 0
    drift = geocoding.cache_coordinate_drift(spark, sf001)
    entries = Run(spark, sf001).entries.where(F.col("source").isin("street", "city")).count()
    assert drift.count() == entries
    assert drift.where("distance_m < 0").count() == 0
