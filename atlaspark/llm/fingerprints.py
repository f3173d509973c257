"""Homomorphic multiset fingerprints of documents.

Every paragraph is hashed to a wide vector and a document's fingerprint is the
sum of its paragraphs' vectors, each number modulo a power of two.  So the order
of paragraphs does not matter, and a paragraph is added or removed by adding or
subtracting its vector.  A vector has three parts: a count of phrases, three
sums of hashes of the whole paragraph, which tell texts apart, and 64 counters
of hash bits of its phrases, packed two to a number, whose angle estimates how
much two texts share.  A counter holds up to 2^30 phrases.  A phrase ends after
a word that ends in a letter of ``BREAKS``, so an edit changes only phrases that
it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAKS = "[\n ](?<=[ers][\n ])"
EXACT_SUMS, COUNTERS, PER_NUMBER, COUNTER_BITS = 3, 32, 2, 30
MODULUS = 1 << COUNTER_BITS * PER_NUMBER
_ONES = sum(1 << COUNTER_BITS * i for i in range(PER_NUMBER))


def _total(hashes: str, value) -> Column:
    """Sum of a value of each hash, modulo the modulus."""
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, h: (a + value(h)).bitwiseAND(F.lit(MODULUS - 1)))


def fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``, an array of longs: the fingerprint of column ``text``.

    Null counts as empty; the empty text is one empty paragraph.  Equal texts,
    and texts of the same paragraphs in another order, have equal fingerprints.
    """
    paragraphs = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    exact = [_total("paragraphs_", lambda h, i=i: F.xxhash64(h, F.lit(i)).bitwiseAND(F.lit(MODULUS - 1)))
             for i in range(EXACT_SUMS)]
    bits = [_total("phrases_", lambda h, i=i: F.shiftrightunsigned(h, i).bitwiseAND(F.lit(_ONES))) for i in range(COUNTER_BITS)]
    bits += [_total("phrases_", lambda h, i=i: F.shiftrightunsigned(F.xxhash64(h), i).bitwiseAND(F.lit(_ONES))) for i in (0, 15)]
    phrases = F.flatten(F.transform(paragraphs, lambda p: F.split(p, BREAKS)))
    return (df.withColumn("paragraphs_", F.transform(paragraphs, lambda p: F.xxhash64(p)))
            .withColumn("phrases_", F.transform(phrases, lambda p: F.xxhash64(p)))
            .withColumn(name, F.array(F.size("phrases_").cast("long"), *exact, *bits))
            .drop("paragraphs_", "phrases_"))


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """Fingerprint of two texts' paragraphs together, or with ``sign`` -1 of the left ones without the right ones."""
    return F.zip_with(left, right, lambda a, b: F.pmod(a + sign * b, F.lit(MODULUS)))


def _signed(mark: Column) -> Column:
    """The counters as sums of +1 and -1."""
    packed = F.slice(mark, EXACT_SUMS + 2, COUNTERS)
    return F.flatten(F.transform(packed, lambda x: F.array(*[
        (2 * F.shiftright(x, COUNTER_BITS * i).bitwiseAND(F.lit((1 << COUNTER_BITS) - 1)) - mark[0]).cast("double")
        for i in range(PER_NUMBER)])))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common phrases of two fingerprinted texts, from 0 to 1."""
    def product(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    a, b = _signed(left), _signed(right)
    size = F.sqrt(product(a, a) * product(b, b))
    angle = F.when(size > 0, product(a, b) / size).otherwise(0.0)
    return F.when(left == right, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), angle)))


def as_text(mark: Column) -> Column:
    """A fingerprint as hexadecimal text of fixed length."""
    return F.array_join(F.transform(mark, lambda x: F.lpad(F.hex(x), 16, "0")), "")
