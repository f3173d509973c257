"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

Terms are words and the first bytes of words, which covers inflected forms.
Those whose share among toxic and other examples differs clearly become the
vocabulary; document frequencies are counted over the whole corpus.  The
examples' vectors lie in an inverted index in blocks that keep each term's
largest weight.  A search visits blocks by falling upper bound and ends when no
block can hold a nearer example, so its result is exact.  Neighbours vote with
their cosine, and votes are mapped to the rate of toxic examples found at such
votes among the examples themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlaspark.llm.words import mix, plain_text, runs, slices, text_bytes, words
from atlaspark.operators.joins import sized_lookup
from atlaspark.session import cut_lineage

# Most labelled examples and terms that the index is made of; both fit in every task.
MOST_EXAMPLES = 20_000
MOST_TERMS = 4096
STEM_BYTES = 4
# A term counts from this log-likelihood ratio and this ratio of rates on.
LEAST_EVIDENCE, LEAST_RATIO = 20.0, 4.0
NEIGHBOURS = 15
BLOCK = 64
PRIOR_VOTES = 0.5


def _terms(part: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each text, and for every word its hash and its stem's hash."""
    got = words(part)
    _, body = text_bytes(part)
    stems = np.zeros(len(got.hashes), np.uint64)
    for i in range(STEM_BYTES):
        at = got.start + i
        inside = at < got.end
        code = np.zeros(len(at), np.uint64)
        letters = body[at[inside]]
        code[inside] = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint64) + np.uint64(1)
        stems = stems * np.uint64(257) + code
    return got.first, got.hashes, mix(stems ^ np.uint64(99))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct terms of labelled texts, and their least run of three words, which near copies share."""
    for batch in batches:
        for begin, part in slices(plain_text(batch.column("text"))):
            first, whole, stems = _terms(part)
            three = runs(whole, 3)
            terms, least = [], []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                terms.append(np.unique(np.concatenate([whole[a:b], stems[a:b]])).view(np.int64))
                own = three[a : b - 2] if b - a > 2 else whole[a:b]
                least.append(int(own.min()) >> 1 if len(own) else 0)
            own = batch.slice(begin, len(part))
            yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("toxic"), pa.array(least, pa.int64()),
                                              pa.array(terms, pa.list_(pa.int64()))], ["doc_id", "toxic", "alike", "terms"])


def _vocabulary(examples: DataFrame) -> np.ndarray:
    """Sorted hashes of the terms that tell the classes apart."""
    total = examples.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")).first()
    toxic, other = float(total["toxic"] or 0), float(total["other"] or 0)
    if not toxic or not other:
        return np.zeros(0, np.int64)
    found = (examples.select("toxic", F.explode("terms").alias("term")).groupBy("term")
             .agg(F.sum("toxic").cast("double").alias("t"), F.sum(1 - F.col("toxic")).cast("double").alias("o")))
    expected = (F.col("t") + F.col("o")) / (toxic + other)

    def gain(n, of):
        return F.when(n > 0, n * F.log(n / (expected * of))).otherwise(0.0)
    evidence = 2 * (gain(F.col("t"), toxic) + gain(F.col("o"), other))
    ratio = (F.col("t") + 0.5) / toxic / ((F.col("o") + 0.5) / other)
    best = (found.withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE)
            .where(F.greatest(ratio, 1 / ratio) >= LEAST_RATIO).orderBy(F.desc("evidence"), "term").limit(MOST_TERMS))
    return np.sort(np.array([row["term"] for row in best.select("term").collect()], np.int64))


def _vectors(vocabulary: np.ndarray):
    """Counts of the vocabulary's terms in each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in slices(plain_text(batch.column("text"))):
                first, whole, stems = _terms(part)
                hits = []
                for hashes in (whole.view(np.int64), stems.view(np.int64)) if len(vocabulary) else ():
                    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                    at = np.flatnonzero(vocabulary[place] == hashes)
                    text = np.searchsorted(first, at, side="right") - 1
                    hits.append(text * len(vocabulary) + place[at])
                keys, n = np.unique(np.concatenate(hits) if hits else np.zeros(0, np.int64), return_counts=True)
                width = max(1, len(vocabulary))
                ends = pa.array(np.searchsorted(keys, np.arange(len(part) + 1) * width), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(begin, len(part)) for c in ("doc_id", "row_tag")),
                     pa.ListArray.from_arrays(ends, pa.array(keys % width, pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(n, pa.int32()))], ["doc_id", "row_tag", "terms", "counts"])
    return run


class BlockMaxIndex:
    """Inverted index of weighted examples in blocks, searched exactly."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, ids: np.ndarray, terms: int) -> None:
        order = sorted(range(len(vectors)), key=lambda i: (int(vectors[i][0][vectors[i][1].argmax()]), i))
        self.labels, self.ids = labels[order], ids[order]
        n = -(-len(order) // BLOCK)
        self.most = np.zeros((terms, n), np.float32)
        self.row = np.full((n, terms), -1, np.int32)
        self.lists = []
        for b in range(n):
            own = [vectors[i] for i in order[b * BLOCK : (b + 1) * BLOCK]]
            present = np.unique(np.concatenate([t for t, _ in own]))
            self.row[b, present] = np.arange(len(present))
            weights = np.zeros((len(present), len(own)), np.float32)
            for j, (t, w) in enumerate(own):
                weights[self.row[b, t], j] = w
            self.most[present, b] = weights.max(axis=1)
            self.lists.append(weights)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples that share a term; ``without`` leaves one out."""
        bound = weights @ self.most[terms]
        best, at = np.zeros(0, np.float32), np.zeros(0, np.int64)
        for b in np.argsort(-bound, kind="stable").tolist():
            if bound[b] <= 0 or len(best) == k and bound[b] < best[-1]:
                break
            rows = self.row[b, terms]
            near = weights[rows >= 0] @ self.lists[b][rows[rows >= 0]]
            own = np.arange(len(near)) + b * BLOCK
            use = (near > 0) & (own != without)
            best, at = np.concatenate([best, near[use]]), np.concatenate([at, own[use]])
            top = np.lexsort((at, -best))[:k]
            best, at = best[top], at[top]
        return at, best


class Scorer:
    """Votes of the nearest examples, mapped to calibrated scores."""

    def __init__(self, examples: list, frequencies: np.ndarray, documents: int) -> None:
        self.idf = np.log((documents + 1) / (frequencies + 1)).astype(np.float32) + 1
        weighted = [(*self.weights(r["terms"], r["counts"]), r["toxic"], r["doc_id"]) for r in examples]
        known = [x for x in weighted if len(x[0])]
        bare = [x[2] for x in weighted if not len(x[0])]
        self.prior = (sum(x[2] for x in weighted) + 0.5) / (len(weighted) + 1)
        self.bare = (sum(bare) + self.prior) / (len(bare) + 1)
        self.index = BlockMaxIndex([x[:2] for x in known], np.array([x[2] for x in known], np.float64),
                                   np.array([-1 if x[3] is None else x[3] for x in known], np.int64), len(frequencies)) if known else None
        self.votes, self.rates = np.array([0.0, 1.0]), np.array([0.0, 1.0])
        if known:
            self._calibrate(known, {int(i): n for n, i in enumerate(self.index.ids)})

    def weights(self, terms: list[int], counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Unit vector of logarithmic counts times inverse document frequencies."""
        terms = np.array(terms, np.int64)
        out = (1 + np.log(np.array(counts, np.float32))) * self.idf[terms]
        return terms, out / max(np.sqrt((out * out).sum()), 1e-9)

    def _vote(self, terms: np.ndarray, weights: np.ndarray, without: int = -1) -> tuple[float, np.ndarray]:
        at, near = self.index.nearest(terms, weights, without=without)
        return float((near @ self.index.labels[at] + PRIOR_VOTES * self.prior) / (near.sum() + PRIOR_VOTES)), at

    def _calibrate(self, known: list, place: dict[int, int], most: int = 2000) -> None:
        """Rates of toxic examples at ten levels of votes, never falling, each example judged by the others."""
        some = known[:: -(-len(known) // most)]
        votes = np.array([self._vote(t, w, place.get(-1 if i is None else i, -1))[0] for t, w, _, i in some])
        toxic = np.array([y for _, _, y, _ in some], np.float64)
        level = np.minimum((votes * 10).astype(int), 9)
        middle = np.arange(10) / 10 + 0.05
        n, hit = np.bincount(level, minlength=10), np.bincount(level, toxic, minlength=10)
        self.votes, self.rates = middle, np.clip(np.maximum.accumulate((hit + 4 * middle) / (n + 4)), 0, 1)

    def score(self, terms: list[int], counts: list[int]) -> tuple[float, list[int]]:
        """Score, and the ids of the nearest examples as evidence."""
        if not len(terms) or self.index is None:
            return self.bare, []
        vote, at = self._vote(*self.weights(terms, counts))
        return float(np.interp(vote, self.votes, self.rates)), self.index.ids[at[:3]].tolist()


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of ``docs`` from 0 to 1: the higher, the likelier it is toxic.

    ``docs`` has doc_id and text; ``labels`` has doc_id and toxic (0 or 1) of the
    documents to learn from; only rows given there are learned from.  Other columns are
    ignored.  Null labels are left out; an id labelled both ways counts as toxic.
    At most about ``MOST_EXAMPLES`` labelled rows, picked by a hash of their
    text, fill the index; near copies count once.  Texts without any telling term
    (null and empty ones too) get the rate of toxic examples without one; with no
    usable labels every score is the even prior.  An empty table gives no rows.

    Returns doc_id, row_tag (null unless given), score and evidence (ids of up to three nearest examples).
    """
    tag = F.col("row_tag") if "row_tag" in docs.columns else F.lit(None).cast("long").alias("row_tag")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tag, "text")
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("toxic").cast("long")).alias("toxic"))
    known = cut_lineage(known, "labels")
    share = int((1 << 20) * min(1.0, MOST_EXAMPLES / max(1, known.count())))
    picked = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share
    examples = cut_lineage(
        docs.where(picked).join(sized_lookup(known), "doc_id").select("doc_id", "toxic", "text")
        .mapInArrow(_examples, "doc_id long, toxic long, alike long, terms array<long>").dropDuplicates(["alike"]), "examples")
    vocabulary = _vocabulary(examples)
    vectors = cut_lineage(docs.mapInArrow(_vectors(vocabulary), "doc_id long, row_tag long, terms array<int>, counts array<int>"), "vectors")
    seen = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()
    frequencies = np.zeros(len(vocabulary))
    for row in seen:  # one row for each term of the vocabulary
        frequencies[row["term"]] = row["n"]
    rows = vectors.join(F.broadcast(examples.select("doc_id", "toxic")), "doc_id").orderBy("doc_id", "toxic").collect()
    shared = docs.sparkSession.sparkContext.broadcast((rows, frequencies, vectors.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, met = Scorer(*shared.value), {}
        for batch in batches:
            scores, evidence = [], []
            for terms, counts in zip(batch.column("terms").to_pylist(), batch.column("counts").to_pylist()):
                key = (tuple(terms), tuple(counts))
                if key not in met:
                    if len(met) > 50_000:
                        met.clear()
                    met[key] = scorer.score(terms, counts)
                scores.append(met[key][0])
                evidence.append(met[key][1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_tag"), pa.array(scores, pa.float64()),
                                              pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "row_tag", "score", "evidence"])
    return vectors.mapInArrow(run, "doc_id long, row_tag long, score double, evidence array<long>")
