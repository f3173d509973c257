"""Mergeable sketches for distinct counts, quantiles and heavy hitters.

All three are built per partition and merged, so no group's raw values
ever meet in one task:

* distinct codes: an HLL sketch (Apache DataSketches, built into Spark),
  exact while a group is small (the sketch keeps a coupon list);
* quantiles: a KLL sketch per group;
* heavy hitters: a Misra-Gries summary per partition, merged by summing
  counters and cutting at the (k+1)-th largest, in a tree of groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's register count: relative standard error about 0.8%.
HLL_LG_K = 14
# KLL accuracy parameter: normalised rank error well under 1%.
KLL_K = 400


def approx_distinct(df: DataFrame, keys: list[str], value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null ``value`` per group (``approx_codes``).

    The sketch is fed a 64-bit hash of the value: the sketch skips empty
    strings, which are real values here.
    """
    hashed = F.when(F.col(value).isNotNull(), F.xxhash64(F.col(value)))
    return (df.groupBy(*keys).agg(F.hll_sketch_agg(hashed, lg_k).alias("_s"))
            .select(*keys, F.hll_sketch_estimate("_s").cast("long").alias("approx_codes")))


def approx_quantiles(df: DataFrame, keys: list[str], value: str, fractions=(0.5, 0.9),
                     names=("p50", "p90"), k: int = KLL_K) -> DataFrame:
    """Exact group sizes and KLL-estimated quantiles of a 64-bit integer column per group."""
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                F.kll_sketch_agg_bigint(F.col(value).cast("long"), F.lit(k)).alias("_s"))
    return agg.select(*keys, "rows", *[
        F.kll_sketch_get_quantile_bigint(F.col("_s"), F.lit(float(q))).cast("long").alias(n)
        for q, n in zip(fractions, names)])


def _misra_gries(counts: dict, k: int) -> dict:
    """Keep the k largest counters, lowered by the (k+1)-th largest (never overcounts)."""
    if len(counts) <= k:
        return counts
    ordered = sorted(counts.values(), reverse=True)
    cut = ordered[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def _summarise(k: int, column: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        for batch in batches:
            vc = batch[column].value_counts()
            for key, c in vc.items():
                counts[key] = counts.get(key, 0) + int(c)
            if len(counts) > 4 * k:
                counts = _misra_gries(counts, k)
        counts = _misra_gries(counts, k)
        yield pd.DataFrame({"item": list(counts.keys()), "count": list(counts.values()),
                            "group": [0] * len(counts)})
    return run


def _merge(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        group = int(pdf["group"].iloc[0]) if len(pdf) else 0
        counts = _misra_gries(pdf.groupby("item")["count"].sum().to_dict(), k)
        return pd.DataFrame({"item": list(counts.keys()), "count": list(counts.values()),
                             "group": [group] * len(counts)})
    return run


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01, error_share: float = 0.005,
                  fan_in: int = 64) -> DataFrame:
    """Items whose share of non-null rows is at least ``min_share``, with undercounting estimates.

    Misra-Gries with k counters undercounts by at most N/(k+1), so
    k = ceil(1/error_share) bounds the error by ``error_share`` of all rows.
    Reported items have an estimate of at least (min_share - error_share) N:
    every item at or above ``min_share`` qualifies and none below
    ``min_share - error_share`` can.  Summaries are merged in a tree whose
    groups hold at most ``fan_in`` summaries.
    """
    k = int(math.ceil(1.0 / error_share))
    rows = df.where(F.col(column).isNotNull()).select(F.col(column).alias("item"))
    schema = "item string, count long, group int"
    summary = rows.mapInPandas(_summarise(k, "item"), schema).withColumn("group", F.spark_partition_id())
    groups = rows.rdd.getNumPartitions()
    while True:
        groups = max(1, math.ceil(groups / fan_in))
        summary = (summary.withColumn("group", F.col("group") % groups)
                   .groupBy("group").applyInPandas(_merge(k), schema))
        if groups == 1:
            break
    total = rows.agg(F.count(F.lit(1)).alias("n"))
    threshold = F.col("n") * F.lit(min_share - error_share)
    return (summary.join(total.withColumn("group", F.lit(0)), "group")
            .where(F.col("count") >= threshold)
            .select(F.col("item").alias(column), F.col("count").alias("approx_rows")))
