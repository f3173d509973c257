"""Zonal jobs: the spatial join, per-zone totals and the comparisons built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.functions.geo import project
from atlaspark.operators import clusters, geometry, quality, sketches, zonal
from atlaspark.plans.run import Run
from atlaspark.session import cut_lineage


def point_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct geocoded point projected to UTM 23S metres."""
    run = Run(spark, folder)
    pts = run.resolved.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("lat", "lon").distinct()
    p = project(F.col("lat"), F.col("lon"))
    return pts.select("lat", "lon", p.x.alias("x"), p.y.alias("y"))


def point_zone_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Per layer, every geocoded row paired with each feature it lies strictly within (or null)."""
    return Run(spark, folder, numbered=True).assigned.select("layer", "row_no", "zone_id", "jobs", "year")


def zonal_job(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs per layer, normalised zone name and year, with mean point and share of the year."""
    return Run(spark, folder).zonal


def top_zones_entry(spark: SparkSession, folder: str) -> DataFrame:
    """The five neighbourhoods with the most jobs each year and their share of the year.

    Shares are per layer, so the run joins points to the neighbourhood layer alone.
    """
    z = Run(spark, folder, layers=("neighbourhood",)).zonal
    return zonal.top_zones(z, 5).select("year", "rank", "zone", "jobs", "share_pct")


def top_zones_ranked(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top ``k`` zones by jobs per layer and year, numbered from 1."""
    return zonal.top_zones(Run(spark, folder).zonal, k)


def assignment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per layer: join rows that found a zone, all join rows, and the percentage."""
    return quality.assignment_coverage(Run(spark, folder).assigned_totals)


def year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per layer and year: assigned jobs, zones with jobs and mean jobs per such zone."""
    return zonal.year_summary(Run(spark, folder).zonal)


def jobs_rollup_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned jobs per layer and year, plus each layer's total over all years."""
    return zonal.jobs_rollup(Run(spark, folder).zonal)


def distinct_years(spark: SparkSession, folder: str) -> DataFrame:
    """Years of the geocoded rows per layer, flagged when the layer has zonal rows that year."""
    run = Run(spark, folder)
    present = run.zonal.select("layer", "year").distinct().withColumn("in_aggregate", F.lit(True))
    years = run.extract.select("year").distinct()
    per_layer = years.withColumn("layer", F.explode(F.array(*[F.lit(l) for l in run.layers])))
    return (per_layer.join(F.broadcast(present), ["layer", "year"], "left")
            .select("layer", "year", F.coalesce("in_aggregate", F.lit(False)).alias("in_aggregate"))
            .orderBy("year", "layer"))


def zone_fill_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every zone feature per year with that year's jobs (0 if none), for choropleth fills."""
    run = Run(spark, folder)
    return zonal.fill_listing(run.inputs.zones, run.zonal, run.years)


def zones_without_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Zone features with no assigned jobs in a year present for their layer."""
    run = Run(spark, folder)
    return zonal.zones_without_jobs(run.inputs.zones, run.zonal, run.years)


def zone_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's change in jobs and share between consecutive years present."""
    return zonal.year_over_year(Run(spark, folder).zonal)


def zone_rank_movement(spark: SparkSession, folder: str) -> DataFrame:
    """How each zone's rank by jobs moved from one year present to the next."""
    return zonal.rank_movement(Run(spark, folder).zonal)


def top5_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per layer and year: share of the top five zones and a concentration index."""
    return zonal.concentration(Run(spark, folder).zonal, 5)


def zone_job_density(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs per square kilometre of every zone feature and year."""
    run = Run(spark, folder)
    return zonal.job_density(run.inputs.zones, run.zonal, run.centroids)


def unassigned_geocoded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Geocoded rows in no zone of a layer, with the tier that placed them."""
    return quality.unassigned_rows(Run(spark, folder).assigned_totals)


def overlapping_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Rows counted in more than one feature of one layer, where polygons overlap."""
    return quality.overlapping_pairs(Run(spark, folder).assigned_totals)


def fallback_exposure_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone and year: jobs by tier and the share resting on prefix or default points."""
    run = Run(spark, folder)
    return quality.fallback_exposure(run.assigned_totals, run.zonal)


def cross_layer_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs per year by neighbourhood and district together."""
    return quality.cross_layer(Run(spark, folder).assigned_totals)


def job_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every register row and job of the city by outcome, per layer and year; fails if any is unaccounted for."""
    run = Run(spark, folder)
    outcomes = cut_lineage(quality.reconcile(run.inputs.register, run.municipality, run.resolved, run.matches, run.layers), "outcomes")
    missing = quality.unaccounted(outcomes, run.inputs.register, run.municipality, run.layers).take(1)
    if missing:
        raise RuntimeError(f"outcomes do not add up to the register: {missing[0].asDict()}")
    return outcomes


def approx_zone_job_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """KLL median and 90th percentile of jobs per row, per neighbourhood and year."""
    a = Run(spark, folder, layers=("neighbourhood",)).assigned.where(F.col("zone_id").isNotNull())
    return sketches.approx_quantiles(a, ["zone", "year"], "jobs")


def hotspot_grid_cells(spark: SparkSession, folder: str, cell_m: float = 500.0) -> DataFrame:
    """Jobs per square grid cell and year, ranked densest first.

    Rows are first totalled per year and point (combined map-side), so the
    projection runs once per distinct point and year, not once per row.
    """
    from pyspark.sql import Window
    run = Run(spark, folder)
    pts = (run.geocoded.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
           .groupBy("year", "lat", "lon").agg(F.count(F.lit(1)).alias("rows"), F.sum("jobs").alias("jobs")))
    p = project(F.col("lat"), F.col("lon"))
    cells = (pts.select("year", "rows", "jobs", F.floor(p.x / cell_m).alias("cx"), F.floor(p.y / cell_m).alias("cy"))
             .groupBy("year", "cx", "cy").agg(F.sum("rows").cast("long").alias("rows"),
                                              F.sum("jobs").cast("long").alias("jobs")))
    w = Window.partitionBy("year").orderBy(F.desc("jobs"), "cx", "cy")
    return cells.withColumn("cell_rank", F.row_number().over(w).cast("int"))


def job_hotspot_kmeans(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Weighted k-means of job locations (projected metres), one row per hotspot."""
    run = Run(spark, folder)
    located = run.geocoded.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    per_point = located.groupBy("lat", "lon").agg(F.sum("jobs").cast("double").alias("jobs"),
                                                   F.count(F.lit(1)).alias("rows"))
    p = project(F.col("lat"), F.col("lon"))
    pts = per_point.select("lat", "lon", "jobs", "rows", p.x.alias("x"), p.y.alias("y"))
    return clusters.job_hotspots(pts, k)


def high_density_zone_clusters(spark: SparkSession, folder: str, factor: float = 2.0) -> DataFrame:
    """Connected clusters of adjacent neighbourhoods whose density is at least ``factor`` x the median."""
    run = Run(spark, folder, layers=("neighbourhood",))
    density = zonal.job_density(run.inputs.zones, run.zonal, run.centroids).where(F.col("layer") == "neighbourhood")
    median = (density.where(F.col("jobs") > 0).groupBy("year")
              .agg(F.median("density").alias("median")))
    dense = (density.join(F.broadcast(median), "year")
             .where(F.col("density") >= F.lit(factor) * F.col("median"))
             .select("year", F.col("zone_id").alias("node"), "zone", "jobs"))
    adj = geometry.adjacency(run.inputs.zones.where(F.col("layer") == "neighbourhood"))
    nodes_a = dense.select("year", F.col("node").alias("a"))
    nodes_b = dense.select("year", F.col("node").alias("b"))
    edges = (adj.select(F.col("zone_a_id").alias("a"), F.col("zone_b_id").alias("b"))
             .join(nodes_a, "a").join(nodes_b, ["year", "b"]))
    labels = clusters.connected_components(dense.select("year", "node"), edges, ["year"])
    members = dense.join(labels, ["year", "node"])
    per_cluster = (members.select("year", "label", "zone", "jobs").dropDuplicates(["year", "label", "zone"])
                   .groupBy("year", "label").agg(F.sum("jobs").cast("long").alias("cluster_jobs")))
    size = members.groupBy("year", "label").agg(F.count(F.lit(1)).cast("int").alias("cluster_size"))
    return (members.join(per_cluster, ["year", "label"]).join(size, ["year", "label"])
            .select("year", F.col("node").alias("zone_id"), F.col("label").alias("cluster_id"),
                    "cluster_size", "cluster_jobs"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  The projection is written with exp/ln forms of the
# hyperbolic functions and containment tests every segment of a feature (no
# grid), so it shares no code with the Spark jobs.
def _projection_sql() -> str:
    from atlaspark.functions.geo import UTM_23S
    e, big_a, alpha = UTM_23S.constants()
    k = UTM_23S.k0 * big_a

    def sinh(v):
        return f"((exp({v}) - exp(-({v}))) / 2)"

    def cosh(v):
        return f"((exp({v}) + exp(-({v}))) / 2)"

    def atanh(v):
        return f"(0.5 * ln((1 + ({v})) / (1 - ({v}))))"

    sx = " + ".join(f"{a!r} * cos({2 * j} * xi) * {sinh(f'{2 * j} * eta')}" for j, a in enumerate(alpha, 1))
    sy = " + ".join(f"{a!r} * sin({2 * j} * xi) * {cosh(f'{2 * j} * eta')}" for j, a in enumerate(alpha, 1))
    t = sinh(f"{atanh('sin(radians(lat))')} - {e!r} * {atanh(f'{e!r} * sin(radians(lat))')}")
    return f"""
pts AS (SELECT DISTINCT lat, lon FROM geocoded WHERE lat IS NOT NULL AND lon IS NOT NULL),
pts_t AS (SELECT lat, lon, {t} AS t, radians(lon - ({UTM_23S.lon0!r})) AS dl FROM pts),
pts_xe AS (SELECT lat, lon, atan2(t, cos(dl)) AS xi, {atanh('sin(dl) / sqrt(1 + t * t)')} AS eta FROM pts_t),
projected AS (
  SELECT lat, lon,
         {UTM_23S.false_easting!r} + {k!r} * (eta + {sx}) AS x,
         {UTM_23S.false_northing!r} + {k!r} * (xi + {sy}) AS y
  FROM pts_xe
)"""


ZONE_SQL_CTES = r"""
parts AS (SELECT zone_id, layer, name, geometry, unnest(generate_series(1, len(geometry))) AS pi FROM zones),
ring_ix AS (SELECT zone_id, layer, name, geometry[pi] AS part, pi,
                   unnest(generate_series(1, len(geometry[pi]))) AS ri FROM parts),
ring_rows AS (SELECT zone_id, layer, name, pi, ri, part[ri] AS ring FROM ring_ix),
seg_ix AS (
  SELECT *, unnest(generate_series(1, CASE WHEN len(ring) = 0 THEN 0
                                           WHEN ring[1] = ring[len(ring)] THEN len(ring) - 1
                                           ELSE len(ring) END)) AS k
  FROM ring_rows
),
segs AS (
  SELECT zone_id, layer, name, pi - 1 AS part_no, ri - 1 AS ring_no, k - 1 AS seq,
         ring[k].x AS x1, ring[k].y AS y1,
         ring[CASE WHEN k = len(ring) THEN 1 ELSE k + 1 END].x AS x2,
         ring[CASE WHEN k = len(ring) THEN 1 ELSE k + 1 END].y AS y2
  FROM seg_ix
),
boxes AS (
  SELECT zone_id, layer, min(least(x1, x2)) AS minx, max(greatest(x1, x2)) AS maxx,
         min(least(y1, y2)) AS miny, max(greatest(y1, y2)) AS maxy
  FROM segs GROUP BY zone_id, layer
),
names AS (
  SELECT zone_id, layer,
         coalesce(upper(regexp_replace(name,
           '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$',
           '', 'g')), 'NONE') AS zone
  FROM zones
)"""

# Signed shoelace sums per ring (relative to a per-feature origin), folded into
# each feature's area and area moments: shells add, holes subtract.
FEATURE_AREA_CTES = """origin AS (SELECT zone_id, min(x1) AS ox, min(y1) AS oy FROM segs GROUP BY zone_id),
ring_sums AS (
  SELECT s.zone_id, s.part_no, s.ring_no,
         sum((s.x1 - o.ox) * (s.y2 - o.oy) - (s.x2 - o.ox) * (s.y1 - o.oy)) / 2 AS a,
         sum(((s.x1 - o.ox) + (s.x2 - o.ox)) * ((s.x1 - o.ox) * (s.y2 - o.oy) - (s.x2 - o.ox) * (s.y1 - o.oy))) / 6 AS mx,
         sum(((s.y1 - o.oy) + (s.y2 - o.oy)) * ((s.x1 - o.ox) * (s.y2 - o.oy) - (s.x2 - o.ox) * (s.y1 - o.oy))) / 6 AS my
  FROM segs s JOIN origin o USING (zone_id) GROUP BY s.zone_id, s.part_no, s.ring_no),
feature AS (
  SELECT zone_id, sum(CASE WHEN ring_no = 0 THEN 1 ELSE -1 END * abs(a)) AS area,
         sum(CASE WHEN ring_no = 0 THEN 1 ELSE -1 END * sign(a) * mx) AS mx,
         sum(CASE WHEN ring_no = 0 THEN 1 ELSE -1 END * sign(a) * my) AS my
  FROM ring_sums GROUP BY zone_id)"""

MATCH_SQL_CTES = """
cand AS (
  SELECT p.lat, p.lon, p.x, p.y, b.zone_id, b.layer FROM projected p
  JOIN boxes b ON p.x > b.minx AND p.x < b.maxx AND p.y > b.miny AND p.y < b.maxy
),
hits AS (
  SELECT c.lat, c.lon, c.layer, c.zone_id,
         sum(CASE WHEN (s.y1 > c.y) <> (s.y2 > c.y)
                   AND c.x < s.x1 + (c.y - s.y1) * (s.x2 - s.x1) / (s.y2 - s.y1) THEN 1 ELSE 0 END) AS crossings,
         bool_or((c.x - s.x1) * (s.y2 - s.y1) - (c.y - s.y1) * (s.x2 - s.x1) = 0
                 AND c.x BETWEEN least(s.x1, s.x2) AND greatest(s.x1, s.x2)
                 AND c.y BETWEEN least(s.y1, s.y2) AND greatest(s.y1, s.y2)) AS on_edge
  FROM cand c JOIN segs s ON s.zone_id = c.zone_id
  GROUP BY c.lat, c.lon, c.layer, c.zone_id
),
matches AS (SELECT lat, lon, layer, zone_id FROM hits WHERE crossings % 2 = 1 AND NOT on_edge),
zonal_base AS (
  SELECT m.layer, n.zone, g.year, CAST(sum(g.jobs) AS BIGINT) AS jobs, avg(g.lat) AS lat, avg(g.lon) AS lon
  FROM geocoded g JOIN matches m ON m.lat = g.lat AND m.lon = g.lon
  JOIN names n ON n.zone_id = m.zone_id
  GROUP BY m.layer, n.zone, g.year
),
zonal AS (
  SELECT layer, zone, year, jobs, lat, lon,
         100.0 * jobs / sum(jobs) OVER (PARTITION BY layer, year) AS share_pct
  FROM zonal_base
)"""


def _zonal_sql(select: str) -> str:
    from atlaspark.plans.geocoding import GEOCODING_CTES
    return f"WITH {GEOCODING_CTES}, {_projection_sql()}, {ZONE_SQL_CTES}, {MATCH_SQL_CTES} {select}"


POINT_PROJECTION_SQL = _zonal_sql("SELECT lat, lon, x, y FROM projected")
ZONAL_JOB_SQL = _zonal_sql("SELECT * FROM zonal")
TOP_ZONES_ENTRY_SQL = _zonal_sql("""
SELECT year, rank, zone, jobs, share_pct FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY jobs DESC, zone ASC) AS INTEGER) AS rank
  FROM zonal WHERE layer = 'neighbourhood') WHERE rank <= 5""")
YEAR_SUMMARY_SQL = _zonal_sql("""
SELECT layer, year, CAST(sum(jobs) AS BIGINT) AS total_jobs, count(*) AS zones,
       sum(jobs) / count(*) AS mean_jobs FROM zonal GROUP BY layer, year""")
ASSIGNMENT_COVERAGE_SQL = _zonal_sql("""
SELECT l.layer, count(m.zone_id) AS matched, count(*) AS total,
       CASE WHEN count(*) > 0 THEN 100.0 * count(m.zone_id) / count(*) END AS pct
FROM geocoded g CROSS JOIN (VALUES ('neighbourhood'), ('district')) l(layer)
LEFT JOIN matches m ON m.lat = g.lat AND m.lon = g.lon AND m.layer = l.layer
GROUP BY l.layer""")

TOP_ZONES_RANKED_SQL = _zonal_sql("""
SELECT layer, year, rank, zone, jobs, share_pct FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY layer, year ORDER BY jobs DESC, zone ASC) AS INTEGER) AS rank
  FROM zonal) WHERE rank <= 5""")
JOBS_ROLLUP_TOTALS_SQL = _zonal_sql("""
SELECT layer, year, CAST(sum(jobs) AS BIGINT) AS jobs FROM zonal GROUP BY layer, year
UNION ALL SELECT layer, NULL, CAST(sum(jobs) AS BIGINT) FROM zonal GROUP BY layer""")
DISTINCT_YEARS_SQL = _zonal_sql("""
SELECT l.layer, y.year, EXISTS (SELECT 1 FROM zonal z WHERE z.layer = l.layer AND z.year = y.year) AS in_aggregate
FROM (SELECT DISTINCT year FROM geocoded) y CROSS JOIN (VALUES ('neighbourhood'), ('district')) l(layer)""")
ZONE_FILL_LISTING_SQL = _zonal_sql("""
SELECT n.zone_id, n.layer, y.year, n.zone, CAST(coalesce(z.jobs, 0) AS BIGINT) AS jobs, z.share_pct
FROM names n CROSS JOIN (SELECT DISTINCT year FROM geocoded) y
LEFT JOIN zonal z ON z.layer = n.layer AND z.zone = n.zone AND z.year = y.year""")
ZONES_WITHOUT_JOBS_SQL = _zonal_sql("""
SELECT n.zone_id, y.year, n.layer, n.zone
FROM names n CROSS JOIN (SELECT DISTINCT year FROM geocoded) y
WHERE NOT EXISTS (SELECT 1 FROM zonal z WHERE z.layer = n.layer AND z.zone = n.zone AND z.year = y.year)""")


def _zonal_sql_with(ctes: str, select: str) -> str:
    from atlaspark.plans.geocoding import GEOCODING_CTES
    return f"WITH {GEOCODING_CTES}, {_projection_sql()}, {ZONE_SQL_CTES}, {MATCH_SQL_CTES}, {ctes} {select}"


YEAR_PAIRS_CTES = """
year_list AS (SELECT layer, year, lag(year) OVER (PARTITION BY layer ORDER BY year) AS prev_year
              FROM (SELECT DISTINCT layer, year FROM zonal)),
pairs AS (SELECT * FROM year_list WHERE prev_year IS NOT NULL),
ranks AS (SELECT layer, zone, year,
                 CAST(row_number() OVER (PARTITION BY layer, year ORDER BY jobs DESC, zone ASC) AS INTEGER) AS rank
          FROM zonal)"""

ZONE_YEAR_OVER_YEAR_SQL = _zonal_sql_with(YEAR_PAIRS_CTES + """,
zones_in AS (
  SELECT p.layer, z.zone, p.year, p.prev_year FROM pairs p JOIN zonal z ON z.layer = p.layer AND z.year = p.year
  UNION SELECT p.layer, z.zone, p.year, p.prev_year FROM pairs p JOIN zonal z ON z.layer = p.layer AND z.year = p.prev_year)""", """
SELECT k.layer, k.zone, k.year, k.prev_year, CAST(coalesce(c.jobs, 0) AS BIGINT) AS jobs,
       CAST(coalesce(p.jobs, 0) AS BIGINT) AS prev_jobs,
       CAST(coalesce(c.jobs, 0) - coalesce(p.jobs, 0) AS BIGINT) AS change,
       CASE WHEN coalesce(p.jobs, 0) <> 0 THEN 100.0 * (coalesce(c.jobs, 0) - p.jobs) / p.jobs END AS pct_change,
       coalesce(c.share_pct, 0) - coalesce(p.share_pct, 0) AS share_change
FROM zones_in k
LEFT JOIN zonal c ON c.layer = k.layer AND c.zone = k.zone AND c.year = k.year
LEFT JOIN zonal p ON p.layer = k.layer AND p.zone = k.zone AND p.year = k.prev_year""")

ZONE_RANK_MOVEMENT_SQL = _zonal_sql_with(YEAR_PAIRS_CTES, """
SELECT r.layer, r.zone, r.year, r.rank, q.rank AS prev_rank, CAST(q.rank - r.rank AS INTEGER) AS moved
FROM pairs p JOIN ranks r ON r.layer = p.layer AND r.year = p.year
JOIN ranks q ON q.layer = p.layer AND q.year = p.prev_year AND q.zone = r.zone""")

TOP5_CONCENTRATION_SQL = _zonal_sql_with(YEAR_PAIRS_CTES, """
SELECT z.layer, z.year, count(*) AS zones,
       sum(CASE WHEN r.rank <= 5 THEN z.share_pct ELSE 0 END) AS top5_share,
       sum((z.share_pct / 100) * (z.share_pct / 100)) AS hhi,
       CASE WHEN sum((z.share_pct / 100) * (z.share_pct / 100)) <> 0
            THEN 1 / sum((z.share_pct / 100) * (z.share_pct / 100)) END AS effective_zones
FROM zonal z JOIN ranks r USING (layer, zone, year) GROUP BY z.layer, z.year""")

ASSIGNED_CTES = """
assigned AS (
  SELECT l.layer, g.year, g.jobs, g.lat, g.lon, g.clean_code, g.coord_source, m.zone_id, n.zone
  FROM geocoded g CROSS JOIN (VALUES ('neighbourhood'), ('district')) l(layer)
  LEFT JOIN matches m ON m.lat = g.lat AND m.lon = g.lon AND m.layer = l.layer
  LEFT JOIN names n ON n.zone_id = m.zone_id)"""

UNASSIGNED_GEOCODED_ROWS_SQL = _zonal_sql_with(ASSIGNED_CTES, """
SELECT layer, year, coord_source, count(*) AS rows, CAST(sum(jobs) AS BIGINT) AS jobs,
       count(DISTINCT clean_code) AS codes
FROM assigned WHERE zone_id IS NULL GROUP BY layer, year, coord_source""")

FALLBACK_EXPOSURE_BY_ZONE_SQL = _zonal_sql_with(ASSIGNED_CTES, """
SELECT layer, zone, year, street_jobs, city_jobs, prefix_jobs, default_jobs,
       CASE WHEN street_jobs + city_jobs + prefix_jobs + default_jobs <> 0
            THEN 100.0 * (prefix_jobs + default_jobs) / (street_jobs + city_jobs + prefix_jobs + default_jobs) END
         AS fallback_pct
FROM (SELECT layer, zone, year,
             CAST(coalesce(sum(jobs) FILTER (WHERE coord_source = 'street'), 0) AS BIGINT) AS street_jobs,
             CAST(coalesce(sum(jobs) FILTER (WHERE coord_source = 'city'), 0) AS BIGINT) AS city_jobs,
             CAST(coalesce(sum(jobs) FILTER (WHERE coord_source = 'prefix'), 0) AS BIGINT) AS prefix_jobs,
             CAST(coalesce(sum(jobs) FILTER (WHERE coord_source = 'default'), 0) AS BIGINT) AS default_jobs
      FROM assigned WHERE zone_id IS NOT NULL GROUP BY layer, zone, year)""")

CROSS_LAYER_JOBS_SQL = _zonal_sql("""
SELECT g.year, na.zone AS neighbourhood, nb.zone AS district, CAST(sum(g.jobs) AS BIGINT) AS jobs
FROM geocoded g
JOIN matches a ON a.lat = g.lat AND a.lon = g.lon AND a.layer = 'neighbourhood'
JOIN matches b ON b.lat = g.lat AND b.lon = g.lon AND b.layer = 'district'
JOIN names na ON na.zone_id = a.zone_id JOIN names nb ON nb.zone_id = b.zone_id
GROUP BY g.year, na.zone, nb.zone""")

OVERLAPPING_ASSIGNMENTS_SQL = _zonal_sql("""
SELECT a.layer, a.zone_id AS zone_a_id, b.zone_id AS zone_b_id, count(*) AS rows, CAST(sum(g.jobs) AS BIGINT) AS jobs
FROM geocoded g
JOIN matches a ON a.lat = g.lat AND a.lon = g.lon
JOIN matches b ON b.lat = g.lat AND b.lon = g.lon AND b.layer = a.layer AND a.zone_id < b.zone_id
GROUP BY a.layer, a.zone_id, b.zone_id""")

HOTSPOT_GRID_CELLS_SQL = _zonal_sql("""
SELECT year, cx, cy, rows, jobs,
       CAST(row_number() OVER (PARTITION BY year ORDER BY jobs DESC, cx, cy) AS INTEGER) AS cell_rank
FROM (SELECT g.year, CAST(floor(p.x / 500) AS BIGINT) AS cx, CAST(floor(p.y / 500) AS BIGINT) AS cy,
             count(*) AS rows, CAST(sum(g.jobs) AS BIGINT) AS jobs
      FROM geocoded g JOIN projected p ON p.lat = g.lat AND p.lon = g.lon GROUP BY ALL)""")

ZONE_JOB_DENSITY_SQL = _zonal_sql_with(FEATURE_AREA_CTES + """,
areas AS (SELECT z.zone_id, coalesce(f.area, 0) AS area_m2 FROM zones z LEFT JOIN feature f USING (zone_id)),
merged_area AS (SELECT n.layer, n.zone, sum(a.area_m2) / 1e6 AS area_km2
                FROM names n JOIN areas a USING (zone_id) GROUP BY n.layer, n.zone),
layer_years AS (SELECT DISTINCT layer, year FROM zonal)""", """
SELECT n.zone_id, n.layer, ly.year, n.zone, CAST(coalesce(z.jobs, 0) AS BIGINT) AS jobs, m.area_km2,
       CASE WHEN m.area_km2 <> 0 THEN coalesce(z.jobs, 0) / m.area_km2 END AS density
FROM names n JOIN layer_years ly ON ly.layer = n.layer
LEFT JOIN zonal z ON z.layer = n.layer AND z.zone = n.zone AND z.year = ly.year
LEFT JOIN merged_area m ON m.layer = n.layer AND m.zone = n.zone""")
