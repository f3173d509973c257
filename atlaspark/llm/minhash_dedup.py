"""Near duplicates by one-permutation hashing, banded buckets and star-shaped candidate links.

Documents with equal shingle sets form a class, and only one of each class is
compared.  One hash of each shingle fills all bins of a signature: its top
part picks the bin, and the bin keeps its least value.  Empty bins borrow from
bins picked by a second hash of the bin's number (optimal densification), so
that two signatures agree in a bin with the sets' Jaccard similarity.  Classes
that agree in a band of bins share a bucket.  A bucket links all its members to
its hub, the member that shares most buckets with others, which bounds links by
members; small buckets link every pair.  Links whose signatures come near the
threshold are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlaspark.llm.components import components
from atlaspark.llm.rows import number_rows, texts, without
from atlaspark.llm.words import mix, plain_text, shingle_sets, slices
from atlaspark.operators.joins import sized_lookup
from atlaspark.session import cut_lineage, settled

SHINGLE_WORDS = 5
BANDS, BAND_BINS = 20, 6
BINS = BANDS * BAND_BINS
# Buckets of so many members link every pair; larger ones form a star.
SMALL_BUCKET = 6
# Share of agreeing bins, below the threshold by over four standard deviations, that a link needs to be confirmed.
SIGNATURE_SLACK = 0.15
_TRIES = 64


def _donors() -> np.ndarray:
    """For each try and bin, the bin to borrow from."""
    at = np.arange(_TRIES * BINS, dtype=np.uint64).reshape(_TRIES, BINS)
    return (mix(at + np.uint64(77)) % np.uint64(BINS)).astype(np.int64)


def signature(shingles: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """Densified one-permutation signature of a non-empty sorted set of shingles."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    used, first = np.unique(bins.astype(np.int64), return_index=True)
    out = np.zeros(BINS, np.uint64)
    out[used] = mix(shingles[first])
    full = np.zeros(BINS, bool)
    full[used] = True
    source = np.arange(BINS)
    empty = np.flatnonzero(~full)
    for row in donors:
        if not len(empty):
            break
        found = full[row[empty]]
        source[empty[found]] = row[empty[found]]
        empty = empty[~found]
    source[empty] = used[0]
    return out[source]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    donors = _donors()
    weights = mix(np.arange(1, BINS + 1, dtype=np.uint64)).reshape(BANDS, BAND_BINS) | np.uint64(1)
    names = ["doc_id", "row_tag", "n_shingles", "set_a", "set_b", "bands", "sketch"]
    for batch in batches:
        column = plain_text(batch.column("text"))
        for begin, part in slices(column):
            sizes, sums, others, bands, sketches = [], [], [], [], []
            for shingles in shingle_sets(part, SHINGLE_WORDS):
                sizes.append(len(shingles))
                sums.append(shingles.sum(dtype=np.uint64))
                others.append(mix(shingles ^ np.uint64(5)).sum(dtype=np.uint64))
                if len(shingles):
                    bins = signature(shingles, donors)
                    keys = mix((bins.reshape(BANDS, BAND_BINS) * weights).sum(axis=1, dtype=np.uint64))
                    bands.append(keys.view(np.int64))
                    sketches.append(bins.astype(np.uint8).tobytes())
                else:
                    bands.append(None)
                    sketches.append(None)
            own = batch.slice(begin, len(part))
            yield pa.RecordBatch.from_arrays(
                [own.column("doc_id"), own.column("row_tag"), pa.array(sizes, pa.int64()),
                 pa.array(np.array(sums, np.uint64).view(np.int64)), pa.array(np.array(others, np.uint64).view(np.int64)),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())], names)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, part in slices(plain_text(batch.column("text"))):
            shingles = [x.tobytes() for x in shingle_sets(part, SHINGLE_WORDS)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_tag").slice(begin, len(part)), pa.array(shingles, pa.binary())], ["row_tag", "shingles"])


def _candidates(classes: DataFrame) -> DataFrame:
    """Distinct candidate links (a, b) between classes that share a bucket."""
    members = classes.select(F.col("row_tag").alias("node"), F.posexplode("bands").alias("band", "key"))
    sizes = members.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = cut_lineage(members.join(sizes, ["band", "key"]), "buckets")
    central = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = (shared.where(F.col("size") > SMALL_BUCKET).join(central, "node")
            .groupBy("band", "key").agg(F.max(F.struct("weight", "node")).alias("best"))
            .select("band", "key", F.col("best.node").alias("a")))
    small = shared.where(F.col("size") <= SMALL_BUCKET)
    pairs = (small.withColumnRenamed("node", "a").drop("size")
             .join(small.select("band", "key", F.col("node").alias("b")), ["band", "key"]).where("a < b"))
    star = shared.withColumnRenamed("node", "b").join(hubs, ["band", "key"]).where("a <> b")
    return (star.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .unionByName(pairs.select("a", "b")).distinct())


def _confirmed(threshold: int):
    """Keeps the links whose full sets have ``100 * intersection >= threshold * union``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if len(y) > len(x):
                    x, y = y, x
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                both = int((x[at] == y).sum())
                keep.append(100 * both >= threshold * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return check


def _promising(threshold: int):
    """Keeps the links whose signatures agree in about as many bins as the threshold asks for."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BINS)
                    for c in ("sketch_a", "sketch_b"))
            keep = (x == y).mean(axis=1) >= threshold / 100 - SIGNATURE_SLACK
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return check


def _both(links: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """Links with a value of either end, as name_a and name_b."""
    for end in ("a", "b"):
        links = links.join(values.select(F.col("row_tag").alias(end), F.col(name).alias(f"{name}_{end}")), end)
    return links


def near_duplicates(rows: DataFrame, threshold: int = 85) -> DataFrame:
    """One row per document with its group of near duplicates.

    ``rows`` are numbered documents (``number_rows``) with ``doc_id`` and
    ``text``.  Documents are linked when their sets of distinct five-word
    shingles have a Jaccard similarity of at least ``threshold`` per cent; fewer
    words count as one shingle, and texts without words (null, empty) have an
    empty set and no links.  A group is what links reach.  An empty table gives
    no rows; a null ``doc_id`` counts as the smallest.

    Returns doc_id, row_tag, n_shingles, component_id (smallest doc_id of the
    group) and kept (true for one row of each group, with that id).
    """
    signed = cut_lineage(texts(rows).mapInArrow(
        _signatures, "doc_id long, row_tag long, n_shingles long, set_a long, set_b long, "
        "bands array<long>, sketch binary"), "signatures")
    heads = (signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
             .agg(F.min(F.struct("doc_id", "row_tag")).alias("head")))
    heads = cut_lineage(heads.select("set_a", "set_b", "n_shingles", "head", F.col("head.row_tag").alias("row_tag")), "classes")
    classes = signed.select("row_tag", "bands", "sketch").join(heads.select("row_tag"), "row_tag")
    likely = cut_lineage(_both(_candidates(classes), classes, "sketch").mapInArrow(
        _promising(threshold), "a long, b long"), "candidates")
    wanted = likely.select(F.col("a").alias("row_tag")).unionByName(likely.select(F.col("b").alias("row_tag"))).distinct()
    sets = cut_lineage(texts(rows).join(sized_lookup(wanted), "row_tag").select("row_tag", "text")
                       .mapInArrow(_sets, "row_tag long, shingles binary"), "sets")
    links = _both(likely, sets, "shingles").mapInArrow(_confirmed(threshold), "a long, b long")
    reached = components(links).withColumnRenamed("node", "row_tag")
    grouped = heads.join(reached, "row_tag", "left").withColumn("component", F.coalesce("component", "row_tag"))
    least = grouped.groupBy("component").agg(F.min("head").alias("least"))
    named = grouped.join(least, "component").select("set_a", "set_b", "n_shingles", "least")
    return signed.drop("bands", "sketch").join(named, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "row_tag", "n_shingles",
        F.when(F.col("least").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        F.coalesce(F.col("least.row_tag") == F.col("row_tag"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, threshold: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay, one for each group of near duplicates, with all their columns."""
    rows = number_rows(docs)
    return without(rows, settled(lambda: near_duplicates(rows, threshold).where("NOT kept").select("row_tag"), "near-copies"))
