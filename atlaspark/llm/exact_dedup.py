"""Exact duplicates by composable polynomial fingerprints.

Each text is cut into chunks; a chunk's fingerprint is its polynomial value
modulo a prime, and the fingerprints of neighbouring chunks combine by
shifting the left one by the length of the right one.  So one text can be
hashed in parts, in any grouping, with the same outcome.  Texts with equal
fingerprints are then compared chunk by chunk, as distinct chunk contents per
position, which Spark reduces before it shuffles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlaspark.llm.rows import number_rows, texts, without
from atlaspark.llm.words import plain_text, text_bytes
from atlaspark.operators.joins import sized_lookup
from atlaspark.session import cut_lineage, settled

CHUNK_BYTES = 1 << 16
# Primes below 2^31: a product with a byte, summed over a chunk, fits in 64 bits.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
BASES = (1000003, 998244353, 1234567891, 1610612741)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _powers(base: int, prime: int) -> np.ndarray:
    out = [1]
    for _ in range(CHUNK_BYTES):
        out.append(out[-1] * base % prime)
    return np.array(out, np.uint64)


class Polynomials:
    """Fingerprints of byte strings as tuples of polynomial values, one for each prime."""

    def __init__(self) -> None:
        self.powers = [_powers(b, p) for b, p in zip(BASES, PRIMES)]

    def chunk(self, body: np.ndarray) -> tuple[int, ...]:
        """Fingerprint of at most ``CHUNK_BYTES`` bytes."""
        wide = body.astype(np.uint64) + np.uint64(1)
        return tuple(int((wide * w[: len(wide)][::-1]).sum()) % p for w, p in zip(self.powers, PRIMES))

    @staticmethod
    def join(left: tuple[int, ...], right: tuple[int, ...], right_bytes: int) -> tuple[int, ...]:
        """Fingerprint of two neighbouring parts from theirs and the right part's length."""
        return tuple((a * pow(b, right_bytes, p) + c) % p for a, c, b, p in zip(left, right, BASES, PRIMES))

    def whole(self, body: np.ndarray) -> tuple[int, ...]:
        """Fingerprint of a text of any length, chunk by chunk."""
        total = (0,) * len(PRIMES)
        for at in range(0, len(body), CHUNK_BYTES):
            part = body[at : at + CHUNK_BYTES]
            total = self.join(total, self.chunk(part), len(part))
        return total


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    polynomials = Polynomials()
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    for batch in batches:
        at, body = text_bytes(plain_text(batch.column("text")))
        marks, digests = [], []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            text = lower[body[a:b]]
            w, x, y, z = polynomials.whole(text)
            marks.append(f"{b - a:x}.{w << 31 | x:x}.{y << 31 | z:x}")
            digests.append(hashlib.sha256(text).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row_tag"), pa.array(marks, pa.string()),
             pa.array(digests, pa.string())], ["doc_id", "row_tag", "mark", "text_sha256"])


def duplicate_groups(rows: DataFrame) -> DataFrame:
    """One row per document with the row that stays for its text.

    ``rows`` are numbered documents (``number_rows``) with ``doc_id`` and
    ``text``.  Texts are equal when identical after lower-casing A-Z; null
    counts as empty.  The row with the largest ``doc_id`` of a group stays (a
    null id is the smallest; of rows that repeat an id with an equal text, one
    stays).  An empty table gives no rows.

    Returns doc_id, row_tag, keep_id, group_size, kept, text_sha256.
    """
    marked = cut_lineage(texts(rows).mapInArrow(
        _fingerprints, "doc_id long, row_tag long, mark string, text_sha256 string"), "fingerprints")
    collided = cut_lineage(_collisions(rows, marked), "collisions")
    if not collided.isEmpty():
        marked = (marked.join(collided.withColumn("differs", F.lit(True)), "mark", "left")
                  .withColumn("mark", F.when("differs", F.concat("mark", "text_sha256")).otherwise(F.col("mark"))))
    groups = cut_lineage(  # written, so that the join below can split the rows of a text with very many copies
        marked.groupBy("mark")
        .agg(F.count(F.lit(1)).alias("size"), F.max(F.struct("doc_id", "row_tag")).alias("stays")).where("size > 1"), "groups")
    return marked.join(groups, "mark", "left").select(
        "doc_id", "row_tag",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("stays.row_tag") == F.col("row_tag"), F.lit(True)).alias("kept"),
        "text_sha256")


def _collisions(rows: DataFrame, marked: DataFrame) -> DataFrame:
    """Fingerprints shared by texts that differ, found by comparing equally placed chunks.

    The distinct contents of each chunk are taken before the shuffle, so a
    text with many copies moves once for each task that holds some.
    """
    repeated = marked.groupBy("mark").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    suspects = marked.join(repeated, "mark", "left_semi").select("row_tag", "mark")
    step = CHUNK_BYTES // 4
    lowered = F.translate("text", _UPPER, _UPPER.lower())
    return (texts(rows).join(sized_lookup(suspects), "row_tag")
            .select("mark", lowered.alias("text"))
            .select("mark", "text", F.explode(F.sequence(F.lit(0), F.length("text"), F.lit(step))).alias("start"))
            .select("mark", "start", F.expr(f"substring(text, start + 1, {step})").alias("chunk"))
            .distinct()
            .groupBy("mark", "start").agg(F.count(F.lit(1)).alias("contents"))
            .where("contents > 1").select("mark").distinct())


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each text, with all their columns."""
    rows = number_rows(docs)
    return without(rows, settled(lambda: duplicate_groups(rows).where("NOT kept").select("row_tag"), "copies"))
