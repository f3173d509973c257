"""Versioned cache snapshots with a manifest, so a stopped job resumes from the last complete one.

A snapshot is written to a new folder and only then recorded in the
manifest (an append of one small JSON row).  Readers take the highest
recorded version, so a snapshot is never read while being written, one that a
stop left unfinished is never read at all, and the folder being read is never
overwritten.  Entries keep the time and the run of their own lookup.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlaspark.sources.tables import CACHE_SCHEMA

SNAPSHOT_SCHEMA = T.StructType([*CACHE_SCHEMA.fields, T.StructField("run", T.IntegerType())])
MANIFEST_SCHEMA = "version long, path string, rows long, written_at string"


class CacheStore:
    """Cache snapshots under ``base``: ``base/snapshots/...`` plus ``base/manifest``."""

    def __init__(self, base: str):
        self.base = base.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.base}/manifest"

    def manifest(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema(MANIFEST_SCHEMA).json(self.manifest_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # anything else must not start an empty cache
                raise
            return None

    def latest_entry(self, spark: SparkSession):
        m = self.manifest(spark)
        if m is None:
            return None
        return m.orderBy(F.desc("version")).limit(1).first()

    def latest(self, spark: SparkSession) -> DataFrame | None:
        """The newest committed snapshot (postal_code, lat, lon, source, cached_at, run), or None."""
        entry = self.latest_entry(spark)
        if entry is None:
            return None
        return spark.read.schema(SNAPSHOT_SCHEMA).parquet(entry.path)

    def next_run(self, spark: SparkSession) -> int:
        """Number of the run that will commit next, from 1."""
        entry = self.latest_entry(spark)
        return 1 if entry is None else int(entry.version) + 2

    def commit(self, spark: SparkSession, snapshot: DataFrame) -> str:
        """Write ``snapshot`` to a fresh folder, then record it; returns the folder."""
        entry = self.latest_entry(spark)
        version = 0 if entry is None else int(entry.version) + 1
        path = f"{self.base}/snapshots/v{version:06d}-{uuid.uuid4().hex[:8]}"
        snapshot.select(*SNAPSHOT_SCHEMA.fieldNames()).write.parquet(path)
        rows = spark.read.parquet(path).count()
        record = spark.createDataFrame([(version, path, rows, time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()))],
                                       MANIFEST_SCHEMA)
        record.coalesce(1).write.mode("append").json(self.manifest_path)
        return path
