"""Streaming jobs over register rows: current-row upserts, zone totals, incremental geocoding.

Every job reads a streaming DataFrame of register rows (any source: a folder
of files, a message bus) and keeps exactly-once state through its own
checkpoint folder.  Micro-batch outputs are written under the batch id, so a
batch replayed after a restart overwrites its own output instead of adding to
it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from atlaspark.operators import geocode, replies, spatial
from atlaspark.operators.joins import sized_lookup
from atlaspark.operators.register import latest_rows, usable_for_mapping, with_clean_code
from atlaspark.sources.tables import REGISTER_SCHEMA

BATCH_COLUMN = "batch_id"


def register_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Register rows from a folder of Parquet files, oldest files first, as a stream."""
    return (spark.readStream.schema(REGISTER_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of every committed batch folder under ``path`` (empty before the first batch)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- upserts
REGISTER_DDL = ("establishment_id long, municipality_id string, postal_code string, jobs long, year int, "
                "activity_code string, size_band int, loaded_at timestamp_ntz")


def start_register_upsert(rows: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch into the target keyed by (establishment_id, year).

    The merge rule (later loaded_at, then larger jobs) is a maximum, so it is
    commutative and idempotent: each batch writes its per-key winners under
    its batch id, and the current table is the per-key maximum over them
    (merge on read).  Batch boundaries and replays therefore never change
    the result.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        winners = latest_rows(batch.select(*[f.name for f in REGISTER_SCHEMA.fields]))
        (winners.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite")
         .parquet(f"{target}/{BATCH_COLUMN}={batch_id}"))

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_register(spark: SparkSession, target: str) -> DataFrame:
    """The current register: one row per (establishment_id, year), the merged winner."""
    return latest_rows(_read_batches(spark, target, REGISTER_DDL + ", batch_id long").drop(BATCH_COLUMN))


# ------------------------------------------------------------ zone totals
def start_zone_totals(rows: DataFrame, snapshot: DataFrame, zones: DataFrame, target: str, checkpoint: str,
                      municipality: str, layer: str = "neighbourhood", cell_m: float = spatial.DEFAULT_CELL_M,
                      available_now: bool = True) -> StreamingQuery:
    """Keep jobs per zone and year current as register rows arrive (late rows included).

    Rows that the extract keeps get their point from the static cache
    snapshot and their zones from static point matches, both joined as
    measured lookups; the running sums live in the streaming state, which
    holds one entry per zone and year.  Each batch writes the complete
    totals under its batch id.
    """
    lookup = sized_lookup(snapshot.select(F.col("postal_code").alias("clean_code"), "lat", "lon"))
    points = spatial.distinct_points(snapshot.select("lat", "lon"))
    cells = spatial.zone_cells(zones.where(F.col("layer") == layer), cell_m)
    matches = sized_lookup(spatial.point_matches(points, cells, cell_m).select("lat", "lon", "zone"))
    kept = with_clean_code(rows.where(usable_for_mapping(municipality)))
    located = kept.join(lookup, "clean_code").join(matches, ["lat", "lon"])
    totals = located.groupBy("zone", "year").agg(F.sum("jobs").cast("long").alias("jobs"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{target}/{BATCH_COLUMN}={batch_id}")

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_zone_totals(spark: SparkSession, target: str) -> DataFrame:
    """Totals of the newest batch with each zone's share of its year."""
    all_batches = _read_batches(spark, target, "zone string, year int, jobs long, batch_id long")
    newest = all_batches.agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    latest = all_batches.join(newest, BATCH_COLUMN).drop(BATCH_COLUMN)
    total = F.sum("jobs").over(Window.partitionBy("year"))
    return latest.withColumn("share_pct", F.try_divide(F.lit(100.0) * F.col("jobs"), total))


# ----------------------------------------------------- incremental geocoding
CACHE_DDL = "postal_code string, lat double, lon double, source string"


def start_incremental_geocoding(rows: DataFrame, base_cache: DataFrame, postal_replies: DataFrame,
                                geocoder_replies: DataFrame, prefixes: DataFrame, added: str, checkpoint: str,
                                municipality: str, settings: geocode.GeocodeSettings = geocode.GeocodeSettings(),
                                available_now: bool = True) -> StreamingQuery:
    """Per batch, resolve only codes with no entry yet and persist them under the batch id.

    Entries written by earlier batches are read back from ``added``; the
    batch's own folder is excluded, so a replayed batch recomputes the same
    codes and overwrites its folder with the same entries.
    """
    entries = geocode.cache_entries(base_cache).select("postal_code", "lat", "lon", "source")
    directory = replies.directory_reply_fields(postal_replies)
    candidates = replies.geocoder_first_candidate(geocoder_replies, settings.zero_is_miss)

    def resolve(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = _read_batches(spark, added, CACHE_DDL + ", batch_id long") \
            .where(F.col(BATCH_COLUMN) < batch_id).drop(BATCH_COLUMN)
        known = entries.unionByName(earlier)
        codes = geocode.code_rows(with_clean_code(batch.where(usable_for_mapping(municipality))))
        pending = geocode.pending_codes(codes, known)
        fresh = geocode.resolve_pending(pending, directory, candidates, prefixes, settings)
        (fresh.select(F.col("clean_code").alias("postal_code"), "lat", "lon", "source")
         .write.mode("overwrite").parquet(f"{added}/{BATCH_COLUMN}={batch_id}"))

    writer = rows.writeStream.foreachBatch(resolve).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def grown_cache(spark: SparkSession, base_cache: DataFrame, added: str) -> DataFrame:
    """The starting cache plus every entry persisted by the batches so far."""
    entries = geocode.cache_entries(base_cache).select("postal_code", "lat", "lon", "source")
    return entries.unionByName(_read_batches(spark, added, CACHE_DDL + ", batch_id long").drop(BATCH_COLUMN))
