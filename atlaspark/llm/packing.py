"""Best-fit packing of token sequences by exact complements of lengths.

Packing needs only how many pieces there are of each length, at most as many
numbers as a sequence has tokens.  The plan is made from these counts on the
driver: for each length, largest first, lengths are looked up that fill the gap
exactly, alone, as a pair or as three, and used as often as the counts allow;
what stays is packed best-fit.  A plan entry says how many sequences follow a
pattern of lengths, so its size does not grow with the corpus.  Pieces then take
their places by their rank among those of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlaspark.llm.bpe import encode
from atlaspark.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_ID = 0
# Pieces of one length are numbered in blocks of about this many rows.
BLOCK_ROWS = 2000


def _complement(free: np.ndarray, gap: int, parts: int) -> tuple[int, ...] | None:
    """Available lengths, at most ``parts`` of them, with the sum ``gap``; fewest first."""
    if gap <= 0:
        return None
    if free[gap] > 0:
        return (gap,)
    here = free[: gap + 1] > 0
    if parts >= 2:
        fits = np.flatnonzero(here & here[::-1])
        for a in fits[fits * 2 >= gap].tolist():
            if a * 2 != gap or free[a] > 1:
                return (a, gap - a)
    if parts >= 3:
        for a in np.flatnonzero(here)[::-1].tolist():
            free[a] -= 1
            rest = _complement(free, gap - a, 2)
            free[a] += 1
            if rest:
                return (a, *rest)
    return None


def plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[dict[int, int], int]]:
    """Patterns (how many pieces of which length) and how many sequences follow each."""
    free = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        free[length] = n
    out: list[tuple[dict[int, int], int]] = []
    left = np.zeros(size + 1, np.int64)
    for length in range(size, 0, -1):
        while free[length]:
            free[length] -= 1
            rest = () if length == size else _complement(free, size - length, 3)
            free[length] += 1
            if rest is None:
                left[length], free[length] = free[length], 0
                break
            pattern: dict[int, int] = {}
            for x in (length, *rest):
                pattern[x] = pattern.get(x, 0) + 1
            times = min(int(free[x]) // k for x, k in pattern.items())
            for x, k in pattern.items():
                free[x] -= k * times
            out.append((pattern, times))
    return out + _best_fit(left, size)


def _best_fit(left: np.ndarray, size: int) -> list[tuple[dict[int, int], int]]:
    """Best-fit decreasing over counts: equal pieces go into equal sequences together."""
    open_: dict[int, list[tuple[dict[int, int], int]]] = {}
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            gap = min((g for g in open_ if g >= length), default=None)
            if gap is None:
                each = size // length
                if n >= each:
                    open_.setdefault(size - each * length, []).append(({length: each}, n // each))
                if n % each:
                    open_.setdefault(size - n % each * length, []).append(({length: n % each}, 1))
                break
            pattern, times = open_[gap].pop()
            used = min(n, times)
            if used < times:
                open_[gap].append((pattern, times - used))
            if not open_[gap]:
                del open_[gap]
            open_.setdefault(gap - length, []).append((pattern | {length: pattern.get(length, 0) + 1}, used))
            n -= used
    return [entry for entries in open_.values() for entry in entries]


class Places(NamedTuple):
    """For each length and run of ranks, where its pieces go; sorted by length and first rank."""

    key: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray


def places(patterns: list[tuple[dict[int, int], int]]) -> Places:
    """Turn patterns into places; a key is the length times 2^48 plus the first rank."""
    rows, taken, sequence = [], {}, 0
    for pattern, times in patterns:
        offset = 0
        for length, each in pattern.items():
            rows.append(((length << 48) + taken.get(length, 0), sequence, each, offset))
            taken[length] = taken.get(length, 0) + each * times
            offset += each * length
        sequence += times
    rows.sort()
    return Places(*(np.array(x, np.int64) for x in (zip(*rows) if rows else ((), (), (), ()))))


def cut_pieces(encoded: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``size`` tokens of each row's ``ids``, with the end id added; the first may be shorter."""
    ids = F.concat("ids", F.lit(bytearray(END_ID.to_bytes(4, "little"))))
    n = (F.octet_length("ids") / 4).cast("long")
    head = (F.col("n") - 1) % size + 1
    start = F.when(F.col("piece") == 0, 0).otherwise(head + (F.col("piece") - 1) * size)
    length = F.when(F.col("piece") == 0, head).otherwise(size)
    return (encoded.withColumn("ids", ids).withColumn("n", n)
            .withColumn("piece", F.explode(F.sequence(F.lit(0), ((F.col("n") - 1) / size).cast("int"))))
            .withColumn("start", start.cast("long")).withColumn("length", length.cast("long"))
            .withColumn("ids", F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))")).drop("n"))


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to written pieces with a ``length`` of 1 to ``size``.

    Each sequence is filled from 0 without gaps.  An empty table gives no rows.
    """
    counts = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n"))
    found = {row["length"]: row["n"] for row in counts.collect()}  # at most ``size`` rows
    where = places(plan(found, size))
    blocks = F.broadcast(pieces.sparkSession.createDataFrame(
        [(k, n // BLOCK_ROWS + 1) for k, n in found.items()], "length long, blocks long"))
    salted = (pieces.join(blocks, "length")
              .withColumn("block", F.pmod(F.xxhash64(*[c for c in pieces.columns if c != "length"]), "blocks")))
    sizes = salted.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("length", "block").orderBy(*[c for c in pieces.columns if c != "length"])
    ranked = (salted.withColumn("rank", F.row_number().over(inside) - 1).join(starts, ["length", "block"])
              .withColumn("rank", F.col("first") + F.col("rank")).drop("blocks", "block", "first"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            entry = np.searchsorted(where.key, (length << 48) + rank, side="right") - 1
            within = (length << 48) + rank - where.key[entry]
            sequence = where.sequence[entry] + within // where.each[entry]
            offset = where.offset[entry] + within % where.each[entry] * length
            kept = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], pa.array(sequence), pa.array(offset)],
                                             [*kept, "sequence_id", "offset"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema.fields if f.name != "rank")
    return ranked.mapInArrow(assign, f"{types}, sequence_id long, offset long")


def pack(docs: DataFrame, folder: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document's tokens goes.

    ``docs`` has ``doc_id`` and ``text`` (null as empty); other columns are
    ignored.  A document's tokens are its text's and the end id, so an empty
    text is one token.  Only documents over ``size`` tokens are cut.  Repeated
    rows are packed as often as they occur.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row_tag"), "text")
    pieces = cut_pieces(encode(rows, folder), size)
    written = cut_lineage(pieces.select("doc_id", "row_tag", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                          "pieces")
    return place_pieces(written, size).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
