"""Whole jobs that write their outputs: geocoding, zonal statistics and map tables.

``run_geocoding`` resumes from the newest committed cache snapshot when one
exists, looks up only codes not yet cached, and commits a new snapshot to a
new folder before it writes any row; a run that stops in between loses no lookup.  ``run_zonal`` writes the zone-year table partitioned by year,
one UTF-8 text report per layer, and chart and map tables per layer and year.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.operators import dots, geometry, quality, report, zonal
from atlaspark.operators.register import register_extract
from atlaspark.plans.geocoding import GEOCODED_COLUMNS
from atlaspark.plans.run import Run
from atlaspark.sources.cache_store import CacheStore
from atlaspark.sources.tables import read_register
from atlaspark.sources.text_files import write_csv, write_text_file

MAP_TABLES = ("zone_fills", "outlines", "extent", "dots", "labels", "bars", "captions")


def write_extract(spark: SparkSession, folder: str, out: str) -> None:
    """Write the register extract as Parquet partitioned by year (read with a declared schema)."""
    register_extract(read_register(spark, f"{folder}/establishment_years.parquet")) \
        .write.mode("overwrite").partitionBy("year").parquet(out)


class ResumingRun(Run):
    """A run whose cache is the newest committed snapshot of a store, if any.

    ``loaded_before`` leaves out register rows published at that time or later.
    """

    def __init__(self, spark: SparkSession, folder: str, store: CacheStore, loaded_before: datetime | None = None, **kw):
        super().__init__(spark, folder, **kw)
        self.store = store
        previous = store.latest(spark)
        if previous is not None:
            self.inputs = replace(self.inputs, cache=previous)
        if loaded_before is not None:
            known = F.col("loaded_at") < F.lit(loaded_before.isoformat()).cast("timestamp_ntz")
            self.inputs = replace(self.inputs, register=self.inputs.register.where(known))

    def save_cache(self) -> str:
        """Look up the codes that the cache lacks and commit the next snapshot; returns its folder."""
        columns = ["postal_code", "lat", "lon", "source", "cached_at", "run"]
        new = self.fresh.select(F.col("clean_code").alias("postal_code"), "lat", "lon", "source",
                                F.localtimestamp().cast("timestamp_ntz").alias("cached_at"),
                                F.lit(self.store.next_run(self.spark)).alias("run"))
        return self.store.commit(self.spark, self.entries.select(*columns).unionByName(new))


def run_geocoding(spark: SparkSession, folder: str, out: str, store_path: str | None = None) -> dict:
    """Geocode the extract and write rows (CSV), the next cache snapshot, the mapping (JSON) and reports."""
    store = CacheStore(store_path or f"{out}/cache")
    run = ResumingRun(spark, folder, store)
    snapshot_path = run.save_cache()
    geocoded = run.geocoded.select(*GEOCODED_COLUMNS)
    write_csv(geocoded, f"{out}/geocoded_csv", mode="overwrite")
    (spark.read.parquet(snapshot_path).where(F.col("lat").isNotNull()).select("postal_code", "lat", "lon")
     .write.mode("overwrite").json(f"{out}/coordinate_mapping"))
    coverage = quality.geocode_coverage(geocoded)
    coverage.write.mode("overwrite").json(f"{out}/geocode_coverage")
    quality.tier_counts(run.resolved).write.mode("overwrite").json(f"{out}/tier_counts")
    return {"snapshot": snapshot_path, "geocoded_csv": f"{out}/geocoded_csv"}


def map_tables(run: Run, seed: int = 0) -> dict[str, DataFrame]:
    """Every table a map needs, each with layer and year columns where they apply."""
    z = run.zonal
    return {
        "zone_fills": zonal.fill_listing(run.inputs.zones, z, run.years),
        "outlines": geometry.outline_segments(run.inputs.zones, "layer"),
        "extent": geometry.layer_extent(run.inputs.zones),
        "dots": dots.dot_layer(run.geocoded, seed, by_code=True),
        "labels": report.label_anchors(z, run.inputs.zones, run.centroids),
        "bars": report.bar_rows(z),
        "captions": report.map_captions(z),
    }


def write_map_tables(run: Run, out: str, seed: int = 0) -> DataFrame:
    """Write each map table in folders by layer and year, where it has them; returns an index of rows.

    Rows are brought together by folder first, so that a folder has few files, and
    a large one is still written by many tasks.
    """
    index = []
    spark = run.spark
    for name, df in map_tables(run, seed).items():
        keys = [c for c in ("layer", "year") if c in df.columns]
        path = f"{out}/{name}"
        df.hint("rebalance", *map(F.col, keys)).write.mode("overwrite").partitionBy(*keys).parquet(path)
        counts = spark.read.parquet(path).groupBy(*keys).count()
        for k in ("layer", "year"):
            if k not in counts.columns:
                counts = counts.withColumn(k, F.lit(None).cast("string" if k == "layer" else "int"))
        index.append(counts.select(F.lit(name).alias("table"), "layer", F.col("year").cast("int"),
                                   F.col("count").alias("rows"), F.lit(path).alias("path")))
    return reduce(DataFrame.unionByName, index)


def read_map(spark: SparkSession, out: str, layer: str, year: int) -> dict[str, DataFrame]:
    """The rows of one map from each table that ``write_map_tables`` wrote; only that map's folders are read."""
    wanted = {"layer": layer, "year": year}
    tables = {}
    for name in MAP_TABLES:
        table = spark.read.parquet(f"{out}/{name}")
        for key in wanted.keys() & set(table.columns):
            table = table.where(F.col(key) == wanted[key])
        tables[name] = table
    return tables


def count_maps(spark: SparkSession, out: str) -> DataFrame:
    """What each written map holds: a row per layer and year, also for maps without dots, labels or bars."""
    read = {name: spark.read.parquet(f"{out}/{name}") for name in MAP_TABLES}
    maps = read["zone_fills"].groupBy("layer", "year").agg(
        F.count(F.lit(1)).alias("features"), F.count(F.when(F.col("jobs") > 0, 1)).alias("filled"))
    length = F.sqrt(F.pow(F.col("x2") - F.col("x1"), 2) + F.pow(F.col("y2") - F.col("y1"), 2))
    outlines = read["outlines"].groupBy("layer").agg(F.sum(length).alias("outline_m"))
    looks = read["dots"].groupBy("year", "postal_code", "size", "opacity").count()
    drawn = looks.groupBy("year").agg(F.sum("count").alias("dots"), F.count_distinct("postal_code").alias("codes"),
                                      F.count(F.lit(1)).alias("styles"))
    labels, bars = (read[n].groupBy("layer", "year").agg(F.count(F.lit(1)).alias(n)) for n in ("labels", "bars"))
    found = (maps.join(outlines, "layer", "left").join(drawn, "year", "left").join(labels, ["layer", "year"], "left")
             .join(bars, ["layer", "year"], "left").join(read["captions"].select("layer", "year", "title"), ["layer", "year"], "left"))
    return found.na.fill(0, ["outline_m", "dots", "codes", "styles", "labels", "bars"]).select(
        "layer", F.col("year").cast("int").alias("year"), "features", "filled", "outline_m", "dots", "codes", "styles",
        "labels", "bars", "title")


def write_reports(zone_years: DataFrame, out: str, words: tuple[report.LayerWords, ...] = report.DEFAULT_WORDS) -> dict[str, str]:
    """Write the text report of each layer to a file of its own name under ``out``; returns layer to path.

    A report has a dozen lines a year, so each is written from one string.
    """
    lines = report.report_lines(zone_years, words).groupBy("layer").agg(
        F.array_sort(F.collect_list(F.struct("line_no", F.concat("line", F.lit("\n")).alias("line")))).alias("lines"))
    texts = {r.layer: r.text for r in lines.select("layer", F.array_join("lines.line", "").alias("text")).collect()}
    paths = {w.layer: f"{out}/{w.report_file}" for w in words}
    for layer, path in paths.items():
        write_text_file(zone_years.sparkSession, path, texts[layer])
    return paths


def read_reports(spark: SparkSession, out: str, words: tuple[report.LayerWords, ...] = report.DEFAULT_WORDS) -> DataFrame:
    """The report files under ``out``: file_name, layer, bytes and content."""
    name = F.substring_index("path", "/", -1)
    layer = F.try_element_at(F.create_map(*[F.lit(x) for w in words for x in (w.report_file, w.layer)]), name)
    return spark.read.format("binaryFile").load(out).select(
        name.alias("file_name"), layer.alias("layer"), F.col("length").alias("bytes"), F.decode("content", "UTF-8").alias("content"))


def run_zonal(spark: SparkSession, folder: str, out: str) -> dict:
    """Zone-year table by year, coverage, one text report per layer, and chart and map tables."""
    run = Run(spark, folder, numbered=True)
    run.zonal.write.mode("overwrite").partitionBy("year").parquet(f"{out}/zone_year")
    quality.assignment_coverage(run.assigned_totals).write.mode("overwrite").json(f"{out}/assignment_coverage")
    write_reports(run.zonal, f"{out}/report")
    write_map_tables(run, f"{out}/maps")
    return {"zone_year": f"{out}/zone_year", "report": f"{out}/report", "maps": f"{out}/maps"}
