"""Register operators: the usable extract, versions of a row, late loads, quarantine."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlaspark.functions.codes import SENTINEL_CODE, clean_code, is_well_formed

# The municipality the project maps by default.
TARGET_MUNICIPALITY = "2931705"
EXTRACT_COLUMNS = ["municipality_id", "postal_code", "jobs", "year"]


def usable_for_mapping(municipality: Column | str | None = None,
                       years: Iterable[int] | None = None) -> "Column":
    """Row predicate of the extract: municipality, year set, jobs > 0, a code that is not the sentinel.

    ``municipality`` may be a column (to test every row against its own
    municipality) or a literal value.  The sentinel test compares the raw text.
    """
    if municipality is None:
        muni_ok = F.lit(True)
    elif isinstance(municipality, str):
        muni_ok = F.col("municipality_id") == F.lit(municipality)
    else:
        muni_ok = F.col("municipality_id") == municipality
    cond = (muni_ok & (F.col("jobs") > 0) & F.col("postal_code").isNotNull()
            & (F.col("postal_code") != F.lit(SENTINEL_CODE)))
    if years is not None:
        cond = cond & F.col("year").isin([int(y) for y in years])
    # Plain comparisons (no coalesce) so the predicate reaches the Parquet scan;
    # a null result drops the row as false would.
    return cond


def register_extract(register: DataFrame, municipality: str = TARGET_MUNICIPALITY,
                     years: Iterable[int] | None = None) -> DataFrame:
    """The target city's rows usable for job mapping; repeats and corrections are all kept.

    The filters reach the Parquet scan as pushed filters and only the four
    extract columns are read.
    """
    return register.where(usable_for_mapping(municipality, years)).select(*EXTRACT_COLUMNS)


def with_clean_code(df: DataFrame, source: str = "postal_code") -> DataFrame:
    return df.withColumn("clean_code", clean_code(F.col(source)))


def latest_rows(register: DataFrame) -> DataFrame:
    """One current row per (establishment_id, year): latest loaded_at, then larger jobs.

    ``max_by`` over a struct ordered by (loaded_at, jobs, the rest) is a plain
    hash aggregate with a map-side partial step, so a key with many versions
    never gathers its rows in one sort buffer.  Exact copies collapse.
    """
    cols = register.columns
    rest = [c for c in cols if c not in ("establishment_id", "year", "loaded_at", "jobs")]
    order = F.struct(F.col("loaded_at"), F.col("jobs"), *[F.col(c) for c in rest])
    best = F.max(F.struct(order.alias("o"), F.struct(*[F.col(c) for c in cols]).alias("row")))
    return (register.groupBy("establishment_id", "year").agg(best.alias("b"))
            .select("b.row.*").select(*cols))


def repeated_rows_profile(register: DataFrame) -> DataFrame:
    """(establishment_id, year) keys delivered more than once: copies, versions, ranges."""
    cols = register.columns
    per_version = (register.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")))
    return (per_version.groupBy("establishment_id", "year")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"),
                 F.min("jobs").alias("min_jobs"), F.max("jobs").alias("max_jobs"),
                 F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
            .where(F.col("copies") > 1)
            .select("establishment_id", "year", F.col("copies").cast("long").alias("copies"),
                    F.col("versions").cast("long").alias("versions"), "min_jobs", "max_jobs",
                    "first_loaded", "last_loaded"))


def late_loaded_rows(register: DataFrame, grace_years: int = 2) -> DataFrame:
    """Rows loaded at or after 1 January of year + ``grace_years``, with whole days of delay."""
    close = F.make_timestamp_ntz(F.col("year") + F.lit(grace_years), F.lit(1), F.lit(1),
                                 F.lit(0), F.lit(0), F.lit(0))
    return (register.withColumn("_close", close)
            .where(F.col("loaded_at") >= F.col("_close"))
            .select("establishment_id", "municipality_id", "year", "jobs", "loaded_at",
                    F.timestamp_diff("DAY", F.col("_close"), F.col("loaded_at")).cast("int").alias("delay_days")))


def quarantine_reason(postal_code: Column, clean: Column) -> Column:
    """Why a code is unusable: missing, sentinel or malformed; null when valid."""
    return (F.when(postal_code.isNull() | (postal_code == ""), F.lit("missing"))
            .when(clean == F.lit(SENTINEL_CODE), F.lit("sentinel"))
            .when(~is_well_formed(clean), F.lit("malformed")))


def code_quarantine(register: DataFrame) -> DataFrame:
    """Every register row once, with its clean code and quarantine reason (null = valid)."""
    clean = clean_code(F.col("postal_code"))
    return register.select(
        "establishment_id", "municipality_id", "postal_code", "year", "jobs",
        clean.alias("clean_code"),
        quarantine_reason(F.col("postal_code"), clean).alias("reason"))


def municipality_year_totals(register: DataFrame) -> DataFrame:
    """Rows, establishments, jobs and usable rows per municipality and year, before any filter."""
    usable = usable_for_mapping(F.col("municipality_id"))
    return (register.groupBy("municipality_id", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("establishment_id").alias("establishments"),
        F.coalesce(F.sum("jobs"), F.lit(0)).cast("long").alias("jobs"),
        F.count(F.when(F.col("jobs") == 0, 1)).alias("zero_job_rows"),
        F.count(F.when(F.col("jobs").isNull(), 1)).alias("null_job_rows"),
        F.count(F.when(usable, 1)).alias("usable_rows")))


def postal_code_profile(register: DataFrame) -> DataFrame:
    """Each distinct raw code with its clean key, well-formedness, sentinel flag and row count."""
    clean = clean_code(F.col("postal_code"))
    return (register.where(F.col("postal_code").isNotNull())
            .groupBy("postal_code").agg(F.count(F.lit(1)).alias("rows"))
            .select("postal_code", clean.alias("clean_code"),
                    is_well_formed(clean).alias("well_formed"),
                    (clean == F.lit(SENTINEL_CODE)).alias("is_sentinel"), "rows"))

