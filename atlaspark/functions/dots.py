"""Dot-density styling: dots per row, marker size and opacity, seeded jitter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default styling constants of the dot-density maps.
JOBS_PER_DOT = 1000
BIG_ROW_JOBS = 5000
BIG_ROW_JOBS_PER_DOT = 2000
SIZE_MIN, SIZE_SPAN, SIZE_BOOST, SIZE_MAX = 8.0, 82.0, 0.15, 90.0
OPACITY_MIN, OPACITY_SPAN, OPACITY_MAX = 0.1, 0.78, 0.88
JITTER_DEG = 0.00015


def dot_count(jobs: Column, per_dot: int = JOBS_PER_DOT, big_jobs: int = BIG_ROW_JOBS,
              big_per_dot: int = BIG_ROW_JOBS_PER_DOT) -> Column:
    """max(1, jobs / d rounded half to even); d grows for big rows, so 5,000 gives 2."""
    d = F.when(jobs >= big_jobs, F.lit(big_per_dot)).otherwise(F.lit(per_dot))
    return F.greatest(F.lit(1), F.bround(jobs.cast("double") / d, 0).cast("int"))


def _scaled(jobs: Column, lo: Column, hi: Column) -> Column:
    return (jobs - lo).cast("double") / (hi - lo).cast("double")


def marker_size(jobs: Column, lo: Column, hi: Column) -> Column:
    """min(90, (8 + 82t)(1 + 0.15t)) with t scaled by the year's range; 90 when flat."""
    t = _scaled(jobs, lo, hi)
    grown = (F.lit(SIZE_MIN) + F.lit(SIZE_SPAN) * t) * (F.lit(1.0) + F.lit(SIZE_BOOST) * t)
    return F.when(hi == lo, F.lit(SIZE_MAX)).otherwise(F.least(F.lit(SIZE_MAX), grown))


def marker_opacity(jobs: Column, lo: Column, hi: Column) -> Column:
    """min(0.88, 0.1 + 0.78t); 0.88 when the year's range is flat."""
    t = _scaled(jobs, lo, hi)
    return F.when(hi == lo, F.lit(OPACITY_MAX)).otherwise(
        F.least(F.lit(OPACITY_MAX), F.lit(OPACITY_MIN) + F.lit(OPACITY_SPAN) * t))


def seeded_uniform(*key_parts: Column) -> Column:
    """A uniform number in [0, 1) from a hash of the key: stable across partitioning and retries."""
    key = F.concat_ws(":", *[p.cast("string") for p in key_parts])
    word = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double")
    return word / F.lit(float(2 ** 32))


def jitter(value: Column, radius: float, *key_parts: Column) -> Column:
    """value + (2u - 1) * radius with u from :func:`seeded_uniform`."""
    return value + (F.lit(2.0) * seeded_uniform(*key_parts) - F.lit(1.0)) * F.lit(radius)
