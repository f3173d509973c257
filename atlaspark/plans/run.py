"""One run over a folder of input tables: the shared, lazily built stages.

Stages that later stages read more than once (the resolved codes, the
point-zone matches, the zonal table) are written as Parquet tables to the
cluster's shared checkpoint folder, which cuts their lineage and lets every
consumer read the written result.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.functions.geo import CRS84, known_system
from atlaspark.operators import geocode, geometry, replies, spatial, zonal
from atlaspark.operators.joins import materialise, sized_lookup
from atlaspark.operators.register import TARGET_MUNICIPALITY, usable_for_mapping, with_clean_code
from atlaspark.session import cut_lineage
from atlaspark.sources.tables import Inputs, read_register

# Row numbers combine the file's ordinal with the row's position in it.
_ROW_BITS = 40

# A file URI with an empty authority ("file:///data/x") is also written with
# one slash ("file:/data/x"), the form in which Hadoop paths print.
_EMPTY_AUTHORITY = re.compile(r"^([A-Za-z][A-Za-z0-9+.-]*):///")


def file_spellings(files: Sequence[str]) -> list[tuple[int, str]]:
    """(file ordinal, spelling) for each input file in sorted order, both spellings where two exist."""
    rows = []
    for no, uri in enumerate(sorted(files)):
        rows.append((no, uri))
        empty = _EMPTY_AUTHORITY.match(uri)
        if empty:
            rows.append((no, f"{empty.group(1)}:/{uri[empty.end():]}"))
    return rows


def numbered_register(spark: SparkSession, path: str) -> DataFrame:
    """The register with ``row_no``: unique, and fixed by the stored files alone.

    It is built from the Parquet file metadata (file ordinal, row index in the
    file), so it does not depend on how Spark splits or shuffles the input and
    needs no window over the data.  Rows join the small, broadcast file list on
    their file path as stored, with no per-row rewriting; a file missing from
    the list fails the job rather than losing its rows.
    """
    scan = read_register(spark, path)
    ordinals = spark.createDataFrame(file_spellings(scan.inputFiles()), "file_no long, _file string")
    with_pos = scan.select("*", F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.row_index").alias("_pos"))
    numbered = with_pos.join(F.broadcast(ordinals), "_file", "left")
    file_no = F.coalesce(F.col("file_no"),
                         F.raise_error(F.concat(F.lit("file missing from the input file list: "), F.col("_file"))))
    row_no = F.shiftleft(file_no, _ROW_BITS) + F.col("_pos")
    return numbered.select(*scan.columns, row_no.alias("row_no"))


class Run:
    """Stages of one geocoding and zonal run over ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, municipality: str = TARGET_MUNICIPALITY,
                 years: Sequence[int] | None = None, layers: Sequence[str] = spatial.LAYERS,
                 settings: geocode.GeocodeSettings = geocode.GeocodeSettings(),
                 cell_m: float = spatial.DEFAULT_CELL_M, numbered: bool = False):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.inputs = Inputs.from_folder(spark, self.folder)
        self.municipality = municipality
        self.year_filter = years
        self.layers = tuple(layers)
        self.settings = settings
        self.cell_m = cell_m
        self.numbered = numbered

    # -- register ---------------------------------------------------------
    @cached_property
    def register(self) -> DataFrame:
        """Register rows; with row_no only in a ``numbered`` run, since it takes a join with the list of files."""
        if not self.numbered:
            return self.inputs.register
        return numbered_register(self.spark, f"{self.folder}/establishment_years.parquet")

    @cached_property
    def extract(self) -> DataFrame:
        """Extract rows with clean_code, and row_no in a numbered run."""
        kept = self.register.where(usable_for_mapping(self.municipality, self.year_filter))
        return with_clean_code(kept.select(*["row_no"] * self.numbered, "municipality_id", "postal_code", "jobs", "year"))

    # -- lookups ----------------------------------------------------------
    @cached_property
    def entries(self) -> DataFrame:
        return geocode.cache_entries(self.inputs.cache)

    @cached_property
    def codes(self) -> DataFrame:
        return geocode.code_rows(self.extract)

    @cached_property
    def directory_parsed(self) -> DataFrame:
        return replies.parse_directory_replies(self.inputs.postal_replies)

    @cached_property
    def directory(self) -> DataFrame:
        return self.directory_parsed.drop("is_object")

    @cached_property
    def candidates(self) -> DataFrame:
        return replies.geocoder_first_candidate(self.inputs.geocoder_replies, self.settings.zero_is_miss)

    @cached_property
    def pending(self) -> DataFrame:
        return geocode.pending_codes(self.codes, self.entries)

    @cached_property
    def resolved(self) -> DataFrame:
        """Every distinct extract code: rows, lat, lon, coord_source, from_cache (written once).

        Codes the cache lacked also carry the cascade's diagnostics
        (street_address, street, city, has_prefix); they are null for cache hits.
        """
        point = "struct<lat:double,lon:double>"
        cached = (self.codes.join(geocode.known_points(self.entries), "clean_code")
                  .select("clean_code", "rows", "lat", "lon", "coord_source", F.lit(True).alias("from_cache"),
                          F.lit(None).cast("string").alias("street_address"), F.lit(None).cast(point).alias("street"),
                          F.lit(None).cast(point).alias("city"), F.lit(None).cast("boolean").alias("has_prefix")))
        fresh = geocode.resolve_pending(self.pending, self.directory, self.candidates,
                                        self.inputs.prefixes, self.settings)
        new = (fresh.join(self.pending, "clean_code")
               .select("clean_code", "rows", "lat", "lon", F.col("source").alias("coord_source"),
                       F.lit(False).alias("from_cache"), "street_address", "street", "city", "has_prefix"))
        written, self.resolved_size = materialise(cached.unionByName(new), "resolved-codes")
        return written

    @cached_property
    def fresh(self) -> DataFrame:
        """Codes the cache lacked, resolved by tiers 2-5, with per-tier diagnostics."""
        return (self.resolved.where(~F.col("from_cache"))
                .select("clean_code", "lat", "lon", F.col("coord_source").alias("source"),
                        "street_address", "street", "city", "has_prefix"))

    @cached_property
    def snapshot(self) -> DataFrame:
        """The next cache: previous entries plus every newly resolved code."""
        return geocode.cache_snapshot(self.entries, self.fresh)

    @cached_property
    def geocoded(self) -> DataFrame:
        """Extract rows with lat, lon, coord_source (and row_no, clean_code)."""
        resolved = self.resolved
        return geocode.attach_coordinates(self.extract, sized_lookup(resolved, size=self.resolved_size))

    # -- zones ------------------------------------------------------------
    @cached_property
    def zones(self) -> DataFrame:
        """Features of the run's layers, each with its coordinate system; a degenerate ring holds no point."""
        z = self.inputs.zones.where(F.col("layer").isin(list(self.layers)))
        return z.withColumn("crs", known_system(F.col("crs")))

    @cached_property
    def matches(self) -> DataFrame:
        """Distinct points strictly inside features: lat, lon, layer, zone_id, zone (written once)."""
        systems = [r.crs for r in self.zones.select("crs").distinct().collect() if r.crs]  # one for each known system at most
        points = spatial.distinct_points(self.resolved, systems or [CRS84])
        cells = spatial.zone_cells(self.zones, self.cell_m)
        written, self.matches_size = materialise(spatial.point_matches(points, cells, self.cell_m),
                                                "point-matches")
        return written

    @cached_property
    def assigned(self) -> DataFrame:
        """Point-zone matches of every geocoded row, per layer (a row per feature, or one null)."""
        rows = self.geocoded.select(*["row_no"] * self.numbered, "clean_code", "lat", "lon", "jobs", "year", "coord_source")
        matches = self.matches
        return spatial.assign_rows(rows, matches, self.layers, matches_size=self.matches_size)

    @cached_property
    def assigned_totals(self) -> DataFrame:
        """Rows and jobs per year and code, with the features of each layer that hold them (or one null).

        Register rows are totalled first, so none is repeated for each layer.
        """
        keys = ["year", "clean_code", "lat", "lon", "coord_source"]
        totals = self.geocoded.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sum("jobs").alias("jobs"))
        matches = self.matches
        return spatial.assign_rows(totals, matches, self.layers, matches_size=self.matches_size)

    @cached_property
    def zonal(self) -> DataFrame:
        """Zone-year totals, built from per-point totals so the join never sees register rows."""
        per_point = zonal.point_year_totals(self.geocoded)
        matches = self.matches
        joined = per_point.join(sized_lookup(matches, size=self.matches_size), ["lat", "lon"])
        return cut_lineage(zonal.zonal_totals_by_point(joined), "zone-year")

    @cached_property
    def years(self) -> list[int]:
        """Distinct years of the geocoded rows (a short list of calendar years)."""
        return sorted(r.year for r in self.extract.select("year").distinct().collect())

    @cached_property
    def centroids(self) -> DataFrame:
        return geometry.centroids(self.inputs.zones)
