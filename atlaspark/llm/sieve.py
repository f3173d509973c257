"""Find keys that occur often enough without moving every key whole.

Tasks send short codes of their keys, the first bits of each, sorted and split
into bytes of one kind, so that a code takes about two bytes.  A key whose code is
rare is rare itself.  What passes is given back to the tasks as a bitmap of fixed
size.  Both steps let a few rare keys through and never lose a frequent one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlaspark.session import cut_lineage

FILTER_BITS = 27
HELD_KEYS = 1 << 22


class Bitmap:
    """Which 64-bit keys are in a set of any size; the more there are, the more others are let through."""

    def __init__(self, keys: DataFrame) -> None:
        place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
        found = keys.groupBy(F.shiftright(place, 6).alias("cell")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
        cells = np.zeros(1 << FILTER_BITS - 6, np.int64)
        cells[found.column("cell").to_numpy()] = found.column("bits").to_numpy()
        self.shared = keys.sparkSession.sparkContext.broadcast(cells.view(np.uint64))

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - FILTER_BITS)
        return self.shared.value[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1) == 1


def frequent_keys(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], least: int, every: int) -> DataFrame:
    """``key`` of each key that may occur ``least`` times (255 at most), to the precision that a bitmap needs.

    ``keys_of`` gives the keys of a batch of rows.  A code names one of ``2 ** bits``
    ranges, in proportion to ``every``, about how many keys there are, and 32 bits more.
    """
    bits = max(6, (every >> 22).bit_length())

    def coded(held: list[np.ndarray]) -> pa.RecordBatch:
        codes, counts = np.unique(np.concatenate(held) >> np.uint64(32 - bits), return_counts=True)
        ranges, first = np.unique(codes >> np.uint64(32), return_index=True)
        low = np.split(codes.astype(np.uint32).view(np.uint8).reshape(-1, 4), first[1:])
        counts = np.split(np.minimum(counts, least).astype(np.uint8), first[1:])
        return pa.RecordBatch.from_arrays([
            pa.array(ranges.astype(np.int64)), pa.array([part.T.tobytes() for part in low], pa.binary()),
            pa.array([part.tobytes() for part in counts], pa.binary())], ["range", "codes", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                entries += len(keys)
                if entries > HELD_KEYS:
                    yield coded(held)
                    held, entries = [], 0
        if entries:
            yield coded(held)

    def frequent(key: tuple, table: pa.Table) -> pa.Table:
        codes = np.concatenate([np.frombuffer(c.as_buffer(), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()
                                for c in table.column("codes")])
        counts = np.concatenate([np.frombuffer(c.as_buffer(), np.uint8) for c in table.column("counts")])
        order = np.argsort(codes)
        first = np.flatnonzero(np.append(True, np.diff(codes[order]) != 0))
        often = codes[order[first]][np.add.reduceat(counts[order], first, dtype=np.int64) >= least].astype(np.uint64)
        return pa.table({"key": ((np.uint64(key[0].as_py()) << np.uint64(32) | often) << np.uint64(32 - bits)).view(np.int64)})

    found = rows.mapInArrow(run, "range long, codes binary, counts binary")
    return cut_lineage(found.groupBy("range").applyInArrow(frequent, "key long"), "sieve")
