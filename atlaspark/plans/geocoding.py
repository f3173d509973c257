"""Geocoding jobs: the extract, the lookup cascade, the cache snapshot and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.operators import geocode, quality, register, replies
from atlaspark.plans.run import Run

GEOCODED_COLUMNS = ["municipality_id", "postal_code", "clean_code", "jobs", "year", "lat", "lon", "coord_source"]


def register_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The target city's usable establishment-year rows, columns copied unchanged."""
    return register.register_extract(Run(spark, folder).inputs.register)


def postal_code_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw code of the register with its clean key and quality flags."""
    return register.postal_code_profile(Run(spark, folder).inputs.register)


def directory_reply_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Stored directory replies parsed into address fields and a usable flag."""
    return Run(spark, folder).directory


def geocoder_first_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Stored geocoder replies reduced to the first candidate's usable point."""
    return Run(spark, folder).candidates.drop("status")


def lookup_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Per code to geocode: street address, city address and prefix."""
    run = Run(spark, folder)
    return geocode.lookup_addresses(run.codes.select("clean_code"), run.directory, run.settings)


def pending_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct codes with no cache entry and the extract rows carrying them."""
    run = Run(spark, folder)
    return run.pending.select("clean_code", "rows")


def street_tier_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Pending codes resolved through their directory street address."""
    fresh = Run(spark, folder).fresh
    return fresh.where(F.col("street").isNotNull()).select(
        "clean_code", F.col("street_address").alias("address"), F.col("street.lat").alias("lat"),
        F.col("street.lon").alias("lon"))


def city_tier_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Pending codes the street tier missed, resolved through the city-plus-code address."""
    fresh = Run(spark, folder).fresh
    return fresh.where(F.col("street").isNull() & F.col("city").isNotNull()).select(
        "clean_code", F.col("city.lat").alias("lat"), F.col("city.lon").alias("lon"))


def prefix_fallback_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Pending codes no lookup resolved: their prefix centroid, else the default point."""
    fresh = Run(spark, folder).fresh
    return fresh.where(F.col("source").isin("prefix", "default")).select("clean_code", "lat", "lon", "source")


def geocode_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract row with coordinates and the tier that answered."""
    return Run(spark, folder).geocoded.select(*GEOCODED_COLUMNS)


def attach_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows joined to the next cache snapshot by clean code; row count unchanged."""
    run = Run(spark, folder)
    snapshot = geocode.known_points(run.snapshot)
    needed = snapshot.join(run.codes.select("clean_code"), "clean_code", "left_semi")
    from atlaspark.operators.joins import sized_lookup
    return geocode.attach_coordinates(run.extract, sized_lookup(needed)).select(*GEOCODED_COLUMNS)


def geocode_cache_update(spark: SparkSession, folder: str) -> DataFrame:
    """The next cache snapshot: old entries plus every newly resolved code."""
    return Run(spark, folder).snapshot


def coordinate_mapping_export(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot's code -> point mapping without remembered misses."""
    return Run(spark, folder).snapshot.where(F.col("lat").isNotNull()).select("postal_code", "lat", "lon")


def geocode_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Geocoded rows with coordinates, all rows, and the percentage."""
    return quality.geocode_coverage(Run(spark, folder).geocoded)


def tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct codes per resolving tier, split by whether the cache answered."""
    return quality.tier_counts(Run(spark, folder).resolved)


def input_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of a run's inputs: extract rows, distinct codes, cache entries and zones per layer."""
    run = Run(spark, folder)
    return quality.input_profile(run.extract, run.inputs.cache, run.inputs.zones)


def jobs_per_postal_code(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and jobs per clean code and year, with the code's point and tier."""
    run = Run(spark, folder)
    per = (run.extract.groupBy("clean_code", "year")
           .agg(F.count(F.lit(1)).alias("rows"), F.sum("jobs").cast("long").alias("jobs")))
    point = run.resolved.select("clean_code", "lat", "lon", "coord_source")
    return per.join(point, "clean_code", "left")


def shared_address_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Street addresses carried by two or more codes, and whether the geocoder found them."""
    run = Run(spark, folder)
    shared = (run.directory.where("usable").groupBy("address")
              .agg(F.count_distinct("postal_code").alias("n_codes")).where(F.col("n_codes") >= 2))
    found = run.candidates.where("usable").select("address", "lat", "lon")
    return (shared.join(found, "address", "left")
            .select("address", "n_codes", F.col("lat").isNotNull().alias("found"), "lat", "lon"))


def directory_reply_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Codes the extract asks for, counted by why their directory reply gives no street address."""
    run = Run(spark, folder)
    return quality.directory_failures(run.codes, run.directory_parsed)


def geocoder_miss_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Street and city addresses of the extract's codes that gave no usable point."""
    run = Run(spark, folder)
    addresses = geocode.lookup_addresses(run.codes.select("clean_code"), run.directory, run.settings)
    lookups = geocode.address_lookups(addresses)
    return quality.geocoder_misses(
        lookups, replies.geocoder_reply_reasons(run.inputs.geocoder_replies, run.settings.zero_is_miss))


def code_prefix_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per code prefix: codes and rows by resolving tier, to show where fallbacks concentrate."""
    run = Run(spark, folder)
    return quality.prefix_coverage(run.geocoded, run.inputs.prefixes, run.settings.prefix_length)


def geocode_outliers(spark: SparkSession, folder: str, max_m: float = 5000.0) -> DataFrame:
    """Codes whose point lies more than ``max_m`` metres from their prefix area's centre."""
    run = Run(spark, folder)
    per_code = run.extract.groupBy("clean_code").agg(F.count(F.lit(1)).alias("rows"),
                                                     F.sum("jobs").cast("long").alias("jobs"))
    return quality.far_from_prefix(run.resolved, per_code, run.inputs.prefixes, max_m, run.settings.prefix_length)


def _re_resolve(run: Run, entries: DataFrame) -> DataFrame:
    """Resolve the keys of ``entries`` again by tiers 2-5."""
    keys = entries.select(F.col("postal_code").alias("clean_code"))
    return geocode.resolve_pending(keys, run.directory, run.candidates, run.inputs.prefixes, run.settings)


def geocode_retry_fallback_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Re-resolve snapshot entries below the city tier (or misses); better answers replace them."""
    run = Run(spark, folder)
    snap = run.snapshot
    keep = snap.where(F.col("source").isin("street", "city")).withColumn("changed", F.lit(False))
    retry = snap.where(~F.coalesce(F.col("source").isin("street", "city"), F.lit(False)))
    again = _re_resolve(run, retry).select(F.col("clean_code").alias("postal_code"),
                                           F.col("lat").alias("n_lat"), F.col("lon").alias("n_lon"),
                                           F.col("source").alias("n_source"))
    redone = retry.join(again, "postal_code").select(
        "postal_code", F.col("n_lat").alias("lat"), F.col("n_lon").alias("lon"), F.col("n_source").alias("source"),
        (~(F.col("lat").eqNullSafe(F.col("n_lat")) & F.col("lon").eqNullSafe(F.col("n_lon"))
           & F.col("source").eqNullSafe(F.col("n_source")))).alias("changed"))
    return keep.unionByName(redone)


def cache_coordinate_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Cached street and city points compared with what the stored replies give now."""
    from atlaspark.functions.geo import great_circle_m
    run = Run(spark, folder)
    old = run.entries.where(F.col("source").isin("street", "city")).select("postal_code", "source", "lat", "lon")
    again = _re_resolve(run, old).select(F.col("clean_code").alias("postal_code"), F.col("source").alias("new_source"),
                                         F.col("lat").alias("new_lat"), F.col("lon").alias("new_lon"))
    return (old.join(again, "postal_code")
            .select("postal_code", "source", "new_source", "lat", "lon", "new_lat", "new_lon",
                    great_circle_m(F.col("lat"), F.col("lon"), F.col("new_lat"), F.col("new_lon")).alias("distance_m")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views under their
# names).  It restates the cascade in plain SQL so tests can compare it with
# the Spark jobs above.
GEOCODING_CTES = """
extract AS (
  SELECT municipality_id, postal_code, jobs, year,
         replace(replace(postal_code, '-', ''), '.', '') AS clean_code
  FROM establishment_years
  WHERE municipality_id = '2931705' AND jobs > 0 AND postal_code IS NOT NULL
    AND postal_code <> '99999999'
),
codes AS (SELECT clean_code, count(*) AS rows FROM extract GROUP BY clean_code),
cache_entries AS (
  SELECT DISTINCT ON (k) k AS postal_code, lat, lon, source
  FROM (SELECT replace(replace(postal_code, '-', ''), '.', '') AS k, * FROM geocode_cache)
  ORDER BY k, cached_at DESC, lat DESC NULLS LAST, lon DESC NULLS LAST, source DESC NULLS LAST
),
dir_raw AS (
  SELECT postal_code, status,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj
  FROM (SELECT DISTINCT postal_code, status, body FROM postal_replies)
),
dir_parts AS (
  SELECT postal_code, status, obj,
         json_extract_string(obj, '$.logradouro') AS street,
         json_extract_string(obj, '$.bairro') AS neighbourhood,
         json_extract_string(obj, '$.localidade') AS city,
         json_extract_string(obj, '$.uf') AS state,
         coalesce(list_contains(json_keys(obj), 'erro'), false) AS has_error
  FROM dir_raw
),
dir_fields AS (
  SELECT postal_code, status, street, neighbourhood, city, state, has_error,
         coalesce(status = 200 AND obj IS NOT NULL AND NOT has_error AND length(street) > 0, false) AS usable
  FROM dir_parts
),
directory AS (
  SELECT *, CASE WHEN usable THEN concat_ws(', ', nullif(street, ''), nullif(neighbourhood, ''),
                                             nullif(city, ''), nullif(state, '')) END AS address
  FROM dir_fields
),
geo_raw AS (
  SELECT address, status,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN body END AS arr
  FROM (SELECT DISTINCT address, status, body FROM geocoder_replies)
),
geo_first AS (
  SELECT address,
         CAST(CASE WHEN status = 200 THEN coalesce(json_array_length(arr), 0) ELSE 0 END AS INTEGER) AS n_candidates,
         TRY_CAST(json_extract_string(arr, '$[0].lat') AS DOUBLE) AS lat,
         TRY_CAST(json_extract_string(arr, '$[0].lon') AS DOUBLE) AS lon,
         status
  FROM geo_raw
),
candidates AS (
  SELECT address, n_candidates, lat, lon,
         coalesce(status = 200 AND lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0, false) AS usable
  FROM geo_first
),
pending AS (SELECT * FROM codes WHERE clean_code NOT IN (SELECT postal_code FROM cache_entries)),
street_tier AS (
  SELECT p.clean_code, d.address, g.lat, g.lon
  FROM pending p JOIN directory d ON d.postal_code = p.clean_code AND d.usable
  JOIN candidates g ON g.address = d.address AND g.usable
),
city_tier AS (
  SELECT p.clean_code, g.lat, g.lon
  FROM pending p JOIN candidates g ON g.address = 'Campo Alto, SB, Brasil, CEP ' || p.clean_code AND g.usable
  WHERE p.clean_code NOT IN (SELECT clean_code FROM street_tier)
),
fallback_tier AS (
  SELECT p.clean_code, coalesce(c.lat, -6.35) AS lat, coalesce(c.lon, -43.55) AS lon,
         CASE WHEN c.prefix IS NULL THEN 'default' ELSE 'prefix' END AS source
  FROM pending p LEFT JOIN prefix_centroids c ON c.prefix = substr(p.clean_code, 1, 4)
  WHERE p.clean_code NOT IN (SELECT clean_code FROM street_tier)
    AND p.clean_code NOT IN (SELECT clean_code FROM city_tier)
),
fresh AS (
  SELECT clean_code, lat, lon, 'street' AS source FROM street_tier
  UNION ALL SELECT clean_code, lat, lon, 'city' FROM city_tier
  UNION ALL SELECT clean_code, lat, lon, source FROM fallback_tier
),
resolved AS (
  SELECT c.clean_code, c.rows, e.lat, CASE WHEN e.lat IS NOT NULL THEN e.lon END AS lon,
         CASE WHEN e.lat IS NOT NULL THEN e.source END AS coord_source, true AS from_cache
  FROM codes c JOIN cache_entries e ON e.postal_code = c.clean_code
  UNION ALL
  SELECT f.clean_code, c.rows, f.lat, f.lon, f.source, false FROM fresh f JOIN codes c USING (clean_code)
),
geocoded AS (
  SELECT x.municipality_id, x.postal_code, x.clean_code, x.jobs, x.year, r.lat, r.lon, r.coord_source
  FROM extract x LEFT JOIN resolved r USING (clean_code)
),
snapshot AS (
  SELECT postal_code, lat, lon, source FROM cache_entries
  UNION ALL SELECT clean_code, lat, lon, source FROM fresh
)
"""

REGISTER_EXTRACT_SQL = f"WITH {GEOCODING_CTES} SELECT municipality_id, postal_code, jobs, year FROM extract"
DIRECTORY_REPLY_FIELDS_SQL = (f"WITH {GEOCODING_CTES} SELECT postal_code, status, street, neighbourhood, city, "
                              "state, has_error, usable, address FROM directory")
GEOCODER_FIRST_CANDIDATE_SQL = f"WITH {GEOCODING_CTES} SELECT address, n_candidates, lat, lon, usable FROM candidates"
PENDING_CODES_SQL = f"WITH {GEOCODING_CTES} SELECT clean_code, rows FROM pending"
STREET_TIER_SQL = f"WITH {GEOCODING_CTES} SELECT clean_code, address, lat, lon FROM street_tier"
CITY_TIER_SQL = f"WITH {GEOCODING_CTES} SELECT clean_code, lat, lon FROM city_tier"
FALLBACK_TIER_SQL = f"WITH {GEOCODING_CTES} SELECT clean_code, lat, lon, source FROM fallback_tier"
GEOCODE_ESTABLISHMENTS_SQL = f"WITH {GEOCODING_CTES} SELECT * FROM geocoded"
CACHE_SNAPSHOT_SQL = f"WITH {GEOCODING_CTES} SELECT * FROM snapshot"
COORDINATE_MAPPING_SQL = f"WITH {GEOCODING_CTES} SELECT postal_code, lat, lon FROM snapshot WHERE lat IS NOT NULL"
TIER_COUNTS_SQL = (f"WITH {GEOCODING_CTES} SELECT from_cache, coord_source AS source, count(*) AS codes, "
                   "CAST(sum(rows) AS BIGINT) AS rows FROM resolved GROUP BY ALL")
GEOCODE_COVERAGE_SQL = (f"WITH {GEOCODING_CTES} SELECT count(lat) AS with_coordinates, count(*) AS total_rows, "
                        "CASE WHEN count(*) > 0 THEN 100.0 * count(lat) / count(*) END AS pct FROM geocoded")
JOBS_PER_POSTAL_CODE_SQL = (f"WITH {GEOCODING_CTES} SELECT clean_code, year, count(*) AS rows, "
                            "CAST(sum(jobs) AS BIGINT) AS jobs, any_value(lat) AS lat, any_value(lon) AS lon, "
                            "any_value(coord_source) AS coord_source FROM geocoded GROUP BY clean_code, year")
LOOKUP_ADDRESSES_SQL = f"""WITH {GEOCODING_CTES}
SELECT c.clean_code, d.address AS street_address, 'Campo Alto, SB, Brasil, CEP ' || c.clean_code AS city_address,
       substr(c.clean_code, 1, 4) AS prefix
FROM codes c LEFT JOIN directory d ON d.postal_code = c.clean_code AND d.usable"""
INPUT_PROFILE_SQL = f"""WITH {GEOCODING_CTES}
SELECT (SELECT count(*) FROM extract) AS extract_rows,
       (SELECT count(DISTINCT clean_code) FROM extract) AS distinct_codes,
       (SELECT count(*) FROM cache_entries) AS cache_entries,
       (SELECT count(*) FROM (SELECT replace(replace(postal_code, '-', ''), '.', '') AS k FROM geocode_cache
                              GROUP BY k HAVING count(lat) = 0)) AS cache_misses,
       (SELECT count(*) FROM zones WHERE layer = 'neighbourhood') AS neighbourhood_features,
       (SELECT count(*) FROM zones WHERE layer = 'district') AS district_features"""
SHARED_ADDRESS_CODES_SQL = f"""WITH {GEOCODING_CTES}
SELECT s.address, s.n_codes, g.address IS NOT NULL AS found, g.lat, g.lon
FROM (SELECT address, count(DISTINCT postal_code) AS n_codes FROM directory WHERE usable GROUP BY address
      HAVING count(DISTINCT postal_code) >= 2) s
LEFT JOIN candidates g ON g.address = s.address AND g.usable"""
DIRECTORY_REPLY_FAILURES_SQL = f"""WITH {GEOCODING_CTES}
SELECT reason, count(*) AS codes, CAST(sum(rows) AS BIGINT) AS rows FROM (
  SELECT c.clean_code, c.rows,
         CASE WHEN p.postal_code IS NULL THEN 'no_reply'
              WHEN p.status <> 200 THEN 'status'
              WHEN p.obj IS NULL THEN 'unparsable'
              WHEN p.has_error THEN 'error'
              WHEN coalesce(length(p.street), 0) = 0 THEN 'no_street'
              ELSE 'ok' END AS reason
  FROM codes c LEFT JOIN dir_parts p ON p.postal_code = c.clean_code)
GROUP BY reason"""
GEOCODER_MISS_ADDRESSES_SQL = f"""WITH {GEOCODING_CTES},
asked AS (
  SELECT d.address, c.clean_code FROM codes c JOIN directory d ON d.postal_code = c.clean_code AND d.usable
  UNION ALL SELECT 'Campo Alto, SB, Brasil, CEP ' || clean_code, clean_code FROM codes),
per_address AS (SELECT address, count(DISTINCT clean_code) AS codes FROM asked GROUP BY address),
stored AS (SELECT DISTINCT address, status, body FROM geocoder_replies),
judged AS (
  SELECT a.address, a.codes,
         CASE WHEN s.address IS NULL THEN 'no_reply'
              WHEN s.status <> 200 THEN 'status'
              WHEN NOT coalesce(json_valid(s.body) AND json_type(s.body) = 'ARRAY'
                                AND json_array_length(s.body) > 0, false) THEN 'empty'
              WHEN TRY_CAST(json_extract_string(s.body, '$[0].lat') AS DOUBLE) = 0
                OR TRY_CAST(json_extract_string(s.body, '$[0].lon') AS DOUBLE) = 0 THEN 'zero'
              WHEN TRY_CAST(json_extract_string(s.body, '$[0].lat') AS DOUBLE) IS NULL
                OR TRY_CAST(json_extract_string(s.body, '$[0].lon') AS DOUBLE) IS NULL THEN 'unparsable' END AS reason
  FROM per_address a LEFT JOIN stored s USING (address))
SELECT address, reason, codes FROM judged WHERE reason IS NOT NULL"""
CODE_PREFIX_COVERAGE_SQL = f"""WITH {GEOCODING_CTES}
SELECT substr(clean_code, 1, 4) AS prefix, count(DISTINCT clean_code) AS codes, count(*) AS rows,
       CAST(sum(jobs) AS BIGINT) AS jobs,
       substr(clean_code, 1, 4) IN (SELECT prefix FROM prefix_centroids) AS has_centroid,
       count(*) FILTER (WHERE coord_source = 'street') AS street_rows,
       count(*) FILTER (WHERE coord_source = 'city') AS city_rows,
       count(*) FILTER (WHERE coord_source = 'prefix') AS prefix_rows,
       count(*) FILTER (WHERE coord_source = 'default') AS default_rows,
       count(*) FILTER (WHERE coord_source IS NULL) AS null_rows
FROM geocoded GROUP BY substr(clean_code, 1, 4)"""
GEOCODE_OUTLIERS_SQL = f"""WITH {GEOCODING_CTES},
dist AS (
  SELECT r.clean_code, r.coord_source, r.lat, r.lon,
         2 * 6371008.8 * asin(sqrt(least(1, sin(radians(p.lat - r.lat) / 2) ** 2
             + cos(radians(r.lat)) * cos(radians(p.lat)) * sin(radians(p.lon - r.lon) / 2) ** 2))) AS distance_m
  FROM resolved r JOIN prefix_centroids p ON p.prefix = substr(r.clean_code, 1, 4) WHERE r.lat IS NOT NULL)
SELECT d.clean_code, d.coord_source, d.lat, d.lon, d.distance_m, count(*) AS rows, CAST(sum(x.jobs) AS BIGINT) AS jobs
FROM dist d JOIN extract x USING (clean_code) WHERE d.distance_m > 5000
GROUP BY d.clean_code, d.coord_source, d.lat, d.lon, d.distance_m"""
