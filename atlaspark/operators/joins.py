"""Lookup joins whose broadcast is decided by a measured size."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlaspark.session import cut_lineage

# Most rows, and most estimated bytes, a lookup side may have and still be
# broadcast to every executor.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024

# Bytes per value of fixed-width types; other scalar types count 8.
_FIXED_WIDTH = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.FloatType: 4,
                T.DateType: 4, T.DecimalType: 16}


class Size(NamedTuple):
    """Measured size of a written lookup table."""

    rows: int
    bytes: int


def value_bytes(col: Column, dtype: T.DataType) -> Column:
    """Estimated in-memory bytes of one value: string lengths plus fixed widths, nested types summed."""
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(col), F.lit(0)).cast("long")
    if isinstance(dtype, T.StructType):
        return reduce(lambda a, b: a + b, [value_bytes(col[f.name], f.dataType) for f in dtype.fields],
                      F.lit(0).cast("long"))
    if isinstance(dtype, T.ArrayType):
        items = F.aggregate(col, F.lit(0).cast("long"), lambda acc, x: acc + value_bytes(x, dtype.elementType))
        return F.coalesce(items, F.lit(0).cast("long"))
    if isinstance(dtype, T.MapType):
        entries = F.aggregate(F.map_entries(col), F.lit(0).cast("long"),
                              lambda acc, e: acc + value_bytes(e["key"], dtype.keyType)
                              + value_bytes(e["value"], dtype.valueType))
        return F.coalesce(entries, F.lit(0).cast("long"))
    return F.lit(_FIXED_WIDTH.get(type(dtype), 8)).cast("long")


def measure(df: DataFrame) -> Size:
    """Row count and estimated bytes of ``df``, in one aggregate job."""
    row = F.lit(0).cast("long")
    for field in df.schema.fields:
        row = row + value_bytes(F.col(f"`{field.name}`"), field.dataType)
    got = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row), F.lit(0)).alias("bytes")).first()
    return Size(int(got["rows"]), int(got["bytes"]))


def materialise(df: DataFrame, name: str = "lookup") -> tuple[DataFrame, Size]:
    """Write ``df`` to the shared folder and measure it (the measure reads the written files)."""
    written = cut_lineage(df, name)
    return written, measure(written)


def sized_lookup(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, size: Size | None = None,
                 max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast of a lookup side only if its rows and estimated bytes are within bounds.

    Without a known ``size`` the side is first written to the checkpoint
    folder and measured.  Beyond either bound the join stays a shuffle join,
    where adaptive execution splits skewed partitions of the probe side.
    """
    if size is None:
        df, size = materialise(df)
    return F.broadcast(df) if size.rows <= max_rows and size.bytes <= max_bytes else df
