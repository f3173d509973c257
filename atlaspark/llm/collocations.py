"""Collocations: phrases of two to four words that occur together more than their parts suggest.

Counts are kept in stripes: each prefix has an associative counter of the words
that follow it.  A task gathers stripes for its texts and hands them on by range of
prefixes; equal prefixes then meet and their stripes are merged element by element.  From the merged stripes come the
counts of all phrases (a prefix and a word that follows), with them the totals of
all longer prefixes, and how much of a phrase's occurrences its most frequent
longer phrase covers.

Prefixes grow by a word at a time.  Only those that are frequent enough are
counted further, which loses nothing, as no phrase is more frequent than its
parts.  Before a longer phrase enters a stripe, a sieve counts short codes of all
such phrases, which travel in about two bytes each; phrases whose code is rare
are rare themselves.  Tasks know what passed by a bitmap of fixed size, whose
errors cost only work.
Words travel as 64-bit hashes that include the language and are spelled out for
the phrases that remain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atlaspark.llm.sieve import Bitmap, frequent_keys
from atlaspark.llm.words import mix, plain_text, slices, text_bytes, words
from atlaspark.session import cut_lineage

LEAST_COUNT = 30
LONGEST = 4
# A phrase is dropped if a longer one covers this share of it, in per cent.
COVERED_PERCENT = 80
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"

HELD_ENTRIES = 1 << 20
# Stripes of prefixes that make up a thousandth of all words, so a thousand at most, are merged in parts.
COMMON_SHARE, STRIPE_PARTS = 1000, 256
# Stripes are merged in ranges, one for about so many bytes of text (as a power of 2), and 64 at least.
RANGE_BYTES_LOG = 24
_BASE = np.uint64(0x9E3779B97F4A7C15)
_ENDS = np.zeros(256, bool)
_ENDS[list(PIECE_ENDS)] = True
_AS_SPACE = np.where(_ENDS, 10, np.arange(256)).astype(np.uint8)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def piece_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a slice of texts: hash, words left in the piece, index of the text, start and end byte."""
    at, body = text_bytes(texts)
    spaced = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(at), pa.py_buffer(_AS_SPACE[body])])
    got = words(spaced)
    text = np.repeat(np.arange(len(texts)), np.diff(got.first))
    piece = np.cumsum(_ENDS[body], dtype=np.int64)[got.start] if len(got.start) else got.start
    last = np.flatnonzero(np.append((np.diff(piece) != 0) | (np.diff(text) != 0), len(piece) > 0))
    left = np.repeat(last, np.diff(np.append(-1, last))) + 1 - np.arange(len(piece))
    return got.hashes, left, text, got.start, got.end


def longer(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Keys of phrases led on by one word; the key of no words is that of the language."""
    return mix(keys * _BASE + hashes)


def to_stripes(keys: np.ndarray, parts: np.ndarray, phrases: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each prefix (and part of it) from entries of phrases; equal entries are added up."""
    order = np.lexsort((phrases[:, -1], parts, keys))
    keys, parts, phrases, counts = keys[order], parts[order], phrases[order], counts[order]
    row = np.append(True, (np.diff(keys) != 0) | (np.diff(parts) != 0))[: len(keys)]
    entry = np.flatnonzero(row | np.append(True, np.diff(phrases[:, -1]) != 0)[: len(keys)])
    first = np.flatnonzero(row)
    offsets = np.append(np.searchsorted(entry, first), len(entry)).astype(np.int32)
    prefixes = phrases[first, :-1]
    summed = np.add.reduceat(counts, entry) if len(entry) else counts
    return pa.RecordBatch.from_arrays([
        pa.array(keys[first].view(np.int64)), pa.array(parts[first]),
        pa.ListArray.from_arrays(np.arange(len(first) + 1, dtype=np.int32) * prefixes.shape[1], prefixes.ravel().view(np.int64)),
        pa.ListArray.from_arrays(offsets, phrases[entry, -1].view(np.int64)), pa.ListArray.from_arrays(offsets, summed)],
        ["key", "part", "prefix", "next", "count"])


def by_range(stripes: pa.RecordBatch, bits: int) -> pa.RecordBatch:
    """One row for each of ``2 ** bits`` ranges of prefixes and parts, with all stripes in it."""
    keys, parts = stripes.column("key").to_numpy().view(np.uint64), stripes.column("part").to_numpy().astype(np.uint64)
    ranges = (longer(keys, parts) >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(ranges, kind="stable")
    found, first = np.unique(ranges[order], return_index=True)
    rows = stripes.take(pa.array(order)).to_struct_array()
    return pa.RecordBatch.from_arrays(
        [pa.array(found), pa.ListArray.from_arrays(np.append(first, len(order)).astype(np.int32), rows)], ["range", "stripes"])


STRIPES = "range long, stripes array<struct<key: long, part: int, prefix: array<long>, next: array<long>, count: array<long>>>"


def continued(texts: pa.Array, tongues: np.ndarray, size: int, known: Bitmap | None) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each place of a known prefix of ``size`` words: its key, and columns of its language, words and next word.

    The next word is 0 where the piece ends or the words after the first are no known prefix.
    """
    hashes, left, text, _, _ = piece_words(texts)
    columns = [tongues[text], *(np.append(hashes[i:], np.zeros(min(i, len(hashes)), np.uint64)) for i in range(size + 1))]
    keys = columns[0]
    for column in columns[1:-1]:
        keys = longer(keys, column)
    if known is None:
        return keys, columns
    frequent = known.has(keys) & (left >= size)
    columns[-1] = np.where(np.append(frequent[1:], False) & (left > size), columns[-1], np.uint64(0))
    return keys[frequent], [c[frequent] for c in columns]


def likely_phrases(docs: DataFrame, size: int, known: Bitmap, every: int) -> Bitmap:
    """Phrases of ``size`` + 1 words that may be frequent; ``every`` is the number of all words."""
    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        tongues = batch.column("tongue").to_numpy().view(np.uint64)
        for begin, part in slices(plain_text(batch.column("text"))):
            keys, columns = continued(part, tongues[begin : begin + len(part)], size, known)
            follows = columns[-1] != 0
            yield longer(keys[follows], columns[-1][follows])

    return Bitmap(frequent_keys(docs, keys_of, LEAST_COUNT, every))


def count_stripes(size: int, known: Bitmap | None, likely: Bitmap | None, common: np.ndarray, bits: int) -> Callable:
    """Stripes, by range, of known prefixes of ``size`` words with what follows them and is likely to be frequent."""
    def found(texts: pa.Array, tongues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, columns = continued(texts, tongues, size, known)
        phrases = np.stack(columns, axis=1)
        if likely is None:
            return keys, phrases
        chosen = (columns[-1] != 0) & likely.has(longer(keys, columns[-1]))
        return keys[chosen], phrases[chosen]

    def summed(keys: np.ndarray, phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        whole = longer(keys, phrases[:, -1])
        order = np.argsort(whole)
        first = np.flatnonzero(np.append(True, np.diff(whole[order]) != 0)[: len(whole)])
        return keys[order[first]], phrases[order[first]], np.add.reduceat(counts[order], first) if len(first) else counts

    def stripes(keys: np.ndarray, phrases: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        split = np.isin(keys, common) if size else np.ones(len(keys), bool)
        parts = np.where(split, phrases[:, -1] % np.uint64(STRIPE_PARTS), np.uint64(0)).astype(np.int32)
        return by_range(to_stripes(keys, parts, phrases, counts), bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        entries = 0
        for batch in batches:
            tongues = batch.column("tongue").to_numpy().view(np.uint64)
            for begin, part in slices(plain_text(batch.column("text"))):
                keys, phrases = found(part, tongues[begin : begin + len(part)])
                held.append(summed(keys, phrases, np.ones(len(keys), np.int64)))
                entries += len(held[-1][0])
                if entries > HELD_ENTRIES:
                    held = [summed(*map(np.concatenate, zip(*held)))]
                    entries = len(held[0][0])
                if entries > HELD_ENTRIES // 2 and len(held) == 1:
                    yield stripes(*held[0])
                    held, entries = [], 0
        if entries:
            yield stripes(*summed(*map(np.concatenate, zip(*held))))

    return run


def merge_stripes(table: pa.Table) -> pa.Table:
    """Merge all stripes of a range; entries below ``LEAST_COUNT`` stay in the total only."""
    whole = pa.concat_arrays([rows.flatten() for rows in table.column("stripes").chunks])
    key, part, prefix, following, counts = whole.flatten()
    sizes = np.diff(following.offsets.to_numpy())
    prefixes = prefix.flatten().to_numpy().view(np.uint64).reshape(len(whole), -1)
    merged = to_stripes(np.repeat(key.to_numpy().view(np.uint64), sizes), np.repeat(part.to_numpy(), sizes),
                        np.column_stack([np.repeat(prefixes, sizes, axis=0), following.flatten().to_numpy().view(np.uint64)]),
                        counts.flatten().to_numpy())
    offsets = merged.column("next").offsets.to_numpy()
    following, counts = (merged.column(n).flatten().to_numpy() for n in ("next", "count"))
    keep = counts >= LEAST_COUNT
    ends = np.append(0, np.cumsum(keep))[offsets].astype(np.int32)
    keys = longer(np.repeat(merged.column("key").to_numpy().view(np.uint64), np.diff(offsets)), following.view(np.uint64))
    return pa.table([merged.column("prefix"), pa.array(np.add.reduceat(counts, offsets[:-1])),
                     *(pa.ListArray.from_arrays(ends, v[keep].view(np.int64)) for v in (following, keys, counts))],
                    ["prefix", "total", "next", "key", "count"])


def read_stripes(docs: DataFrame, size: int, known: Bitmap | None, likely: Bitmap | None, common: np.ndarray, bits: int) -> DataFrame:
    """Merged stripes of prefixes of ``size`` words, written: prefix, total, and next, key and count of frequent phrases."""
    found = docs.mapInArrow(count_stripes(size, known, likely, common, bits), STRIPES)
    return cut_lineage(found.groupBy("range").applyInArrow(
        merge_stripes, "prefix array<long>, total long, next array<long>, key array<long>, count array<long>"), "stripes")


def spell(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """The words, in lower case, of the hashes ``key`` in ``asked``, found in the texts: key, word."""
    known = Bitmap(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = np.zeros(0, np.uint64)
        for batch in batches:
            for _, part in slices(plain_text(batch.column("text"))):
                hashes, _, _, start, end = piece_words(part)
                keys, first = np.unique(hashes, return_index=True)
                new = known.has(keys) & ~np.isin(keys, told)
                told = np.append(told, keys[new]) if len(told) < HELD_ENTRIES else keys[new]
                body = text_bytes(part)[1]
                spelled = [body[a:b].tobytes().translate(_LOWER).decode() for a, b in zip(start[first[new]], end[first[new]])]
                yield pa.RecordBatch.from_arrays([pa.array(keys[new].view(np.int64)), pa.array(spelled, pa.string())], ["key", "word"])

    found = docs.mapInArrow(run, "key long, word string").groupBy("key").agg(F.min("word").alias("word"))
    return found.join(asked, "key", "left_semi")


def _union(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _best(phrases: DataFrame, rank: Column, tongue: Column, *order: Column, most: int) -> DataFrame:
    """The first ``most`` phrases of each language with their ``rank``; in parts first, so that no task ranks a whole language."""
    for group in ([tongue, F.pmod(F.xxhash64("phrase"), F.lit(64))], [tongue]):
        phrases = phrases.withColumn("rank", rank.over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= most)
    return phrases


def collocations(docs: DataFrame, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  A null language
    is ``und``, a null text is empty; texts without words add nothing, repeated rows
    count each time.  Texts are cut into pieces at ``PIECE_ENDS`` and pieces into
    words at spaces and tabs; case of A-Z does not matter.  A phrase lies in one
    piece and occurs at least ``LEAST_COUNT`` times.  Cut in two, its score is
    2,000,000 times its count over the sum of its parts' counts, rounded down; the
    lowest cut counts, the first of equal ones.  Phrases that a longer one covers by
    ``COVERED_PERCENT`` are dropped.  An empty table gives no rows.

    Returns lang, rank (from 1), phrase, a (its count), l and r (its parts'), n (all
    words of the language) and score, by score, a and phrase.
    """
    spoken = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    told = spoken.select("text", F.xxhash64("lang").alias("tongue"))
    letters = told.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(6, (letters >> RANGE_BYTES_LOG).bit_length())
    stripes = [read_stripes(told, 0, None, None, np.zeros(0, np.uint64), bits)]
    every = stripes[0].agg(F.sum("total")).first()[0] or 0
    for size in range(1, LONGEST):
        found = stripes[-1].select(F.explode(F.arrays_zip("key", "count")).alias("x")).select("x.*")
        common = found.where(F.col("count") >= max(1, every // COMMON_SHARE)).select("key").toArrow()
        known = Bitmap(found)
        likely = likely_phrases(told, size, known, every)
        stripes.append(read_stripes(told, size, known, likely, common.column("key").to_numpy().view(np.uint64), bits))

    counted = _union(s.select("prefix", F.explode(F.arrays_zip("next", "count")).alias("x")) for s in stripes).select(
        "prefix", F.concat("prefix", F.array("x.next")).alias("phrase"), F.col("x.count").alias("a"))
    counted = cut_lineage(counted, "phrases")
    phrases = counted.where(F.size("phrase") > 2)
    rest = F.concat(F.slice("phrase", 1, 1), F.slice("phrase", F.lit(3), F.size("phrase")))
    longest = phrases.select(F.explode(F.array("prefix", rest)).alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("most"))
    kept = phrases.join(longest, "phrase", "left").where(
        F.col("most").isNull() | (F.col("most").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * COVERED_PERCENT))

    cuts = kept.select("phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 2)).alias("k")).select(
        "phrase", "a", "k", F.slice("phrase", F.lit(1), F.col("k") + 1).alias("left"),
        F.concat(F.slice("phrase", 1, 1), F.slice("phrase", F.col("k") + 2, F.size("phrase"))).alias("right"))
    scored = (cuts.join(counted.select(F.col("phrase").alias("left"), F.col("a").alias("l")), "left")
              .join(counted.select(F.col("phrase").alias("right"), F.col("a").alias("r")), "right")
              .withColumn("score", F.expr("cast(a as decimal(20,0)) * 2000000 div (l + r)"))
              .groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    scored = cut_lineage(_best(scored, F.rank(), F.col("phrase")[0], F.desc("cut.score"), F.desc("a"), most=most), "scored")

    said = F.posexplode(F.slice("phrase", F.lit(2), F.size("phrase"))).alias("place", "key")
    places = scored.select("phrase", "a", "cut", said)
    spelled = places.join(cut_lineage(spell(told.select("text"), places.select("key").distinct()), "spelled"), "key")
    names = spoken.select("lang").distinct().select("lang", F.xxhash64("lang").alias("tongue"))
    tongues = names.join(stripes[0].groupBy(F.col("prefix")[0].alias("tongue")).agg(F.sum("total").alias("n")), "tongue")
    written = (spelled.groupBy("phrase", "a", "cut").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
               .withColumn("tongue", F.col("phrase")[0]).withColumn("phrase", F.array_join("words.word", " "))
               .join(tongues, "tongue"))
    best = _best(written, F.row_number(), F.col("lang"), F.desc("cut.score"), F.desc("a"), F.asc("phrase"), most=most)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
