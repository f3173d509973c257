"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library expects; AQE coalesces small shuffles and
# splits skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Paths of the tables written inside the innermost ``settled`` call, if there is one.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "atlaspark", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster the folder must be configured (``spark.checkpoint.dir``); only
    a local-mode session without one gets a fresh private folder, since there
    the driver's disk is the only disk.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="atlaspark-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder for written tables."""
    base = ensure_checkpoint_dir(spark)
    return base.rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage", batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    One job computes and writes the stage; every later reader scans the
    written files, so the stage's lineage is cut and a lost executor costs a
    re-read of files, never a recomputation of the plan behind them.  The
    files also give the optimizer real sizes for the next joins.  Spark drops
    the job's shuffle files as soon as the table is written.  Where rows are
    large, ``batch_rows`` sets how many Python functions get at once.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    before = {SHUFFLE_CLEANUP: spark.conf.get(SHUFFLE_CLEANUP, "false"), BATCH_ROWS: spark.conf.get(BATCH_ROWS)}
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    if batch_rows:
        spark.conf.set(BATCH_ROWS, str(batch_rows))
    written = _WRITTEN.get()
    if written is not None:
        written.append(path)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.parquet(path)


def settled(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write the table that ``make`` returns, and delete those that ``cut_lineage`` wrote on the way to it.

    No other table that ``make`` derives from them may be used afterwards.
    """
    outer, inner = _WRITTEN.get(), []
    _WRITTEN.set(inner)
    try:
        df = make()
        _WRITTEN.set(outer)
        out = cut_lineage(df, name)
    finally:
        _WRITTEN.set(outer)
    spark = out.sparkSession
    for path in inner:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    return out


__all__ = ["build_session", "checkpoint_dir", "ensure_checkpoint_dir", "work_path",
           "cut_lineage", "settled"]
