"""Runs of repeated words, byte-level tokens and collocations against plain Python, on made-up rows."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from atlaspark.llm import byte_bpe, collocations, periodic_runs

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def runs_by_comparing(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Every lag at every place; the smallest period of a stretch comes first."""
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        at = 0
        while at + lag < len(words):
            end = at
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end - at + lag >= max(6, 4 * lag):
                found.setdefault((at, end - at + lag), lag)
            at = end + 1
    return sorted(((start, length, lag) for (start, length), lag in found.items()), key=lambda r: (r[0], r[2]))


def made_up_text(rng: random.Random) -> str:
    words = []
    for _ in range(rng.randrange(8)):
        part = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, rng.choice([4, 12, 60])))]
        words += (part * 9)[: int(len(part) * rng.uniform(1, 8))]
    return " ".join(words)


def test_runs_equal_comparing_all_lags():
    rng = random.Random(5)
    for _ in range(300):
        texts = [made_up_text(rng).encode() for _ in range(rng.randrange(1, 5))]
        for text, (runs, kept) in zip(texts, periodic_runs.find_runs(texts)):
            words = text.split()
            assert [tuple(r) for r in runs] == runs_by_comparing(words)
            gone = {i for start, length, lag in runs for i in range(start + lag, start + length)}
            assert kept.tolist() == [i not in gone for i in range(len(words))]


def test_run_lengths_of_odd_rows(spark):
    rows = [(1, None, "a"), (2, " \t\n", "b"), (3, "x " * 5, "c"), (4, "so x\tx x\nx x x", "d"), (4, "so x x x x x x", "d"),
            (None, "up and down " * 4 + "up", "e"), (5, "X x X x X x X x", "f"), (6, "é ü  " * 4, "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = periodic_runs.run_lengths(docs)
    assert got.columns == ["doc_id", "runs", "collapsed"]
    assert Counter((r.doc_id, tuple(tuple(x) for x in r.runs), r.collapsed) for r in got.collect()) == Counter([
        (1, (), ""), (2, (), ""), (3, (), "x x x x x"), (4, ((1, 6, 1),), "so x"), (4, ((1, 6, 1),), "so x"),
        (None, ((0, 13, 3),), "up and down"), (5, ((0, 8, 2),), "X x"), (6, ((0, 8, 2),), "é ü ")])
    assert periodic_runs.run_lengths(docs.limit(0)).count() == 0


def test_strongest_run_breaks_ties_by_start(spark):
    runs = spark.sql("""SELECT * FROM VALUES (array(named_struct('start', 1L, 'length', 8L, 'period', 2L), named_struct('start', 9L,
        'length', 13L, 'period', 3L), named_struct('start', 40L, 'length', 26L, 'period', 6L))), (array()) AS t(runs)""")
    assert [r.best and tuple(r.best) for r in runs.select(periodic_runs.strongest(F.col("runs")).alias("best")).collect()] == [
        (9, 13, 3), None]


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(byte_bpe, "PART_CHARS", 100)
    monkeypatch.setattr(byte_bpe, "PART_TOKENS", 64)


def test_long_texts_encode_as_the_library_does(small_parts):
    coder, rng = byte_bpe.encoding(byte_bpe.read_ranks(RANKS)), random.Random(2)
    bits = ["plain words ", "  \n\n ", "x1y2's ", "漢字", "é　", "\t\t", "don't", " \x85", "\x1c ", "<|endoftext|>", " " * 70_000]
    for _ in range(40):
        text = "".join(rng.choices(bits, [9] * 10 + [1], k=rng.randrange(300)))
        ids = byte_bpe.encode_text(coder, text)
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == coder.encode_ordinary(text)
        assert byte_bpe.decode_ids(coder, ids).decode() == text


def test_spaces_that_the_library_gives_up_on():
    coder = byte_bpe.encoding(byte_bpe.read_ranks(RANKS))
    text = "a" + " " * 3_000_000 + "b"
    assert byte_bpe.decode_ids(coder, byte_bpe.encode_text(coder, text)) == text.encode()


def test_tokens_of_odd_rows(spark, odd_documents):
    docs = odd_documents.withColumn("ids", F.lit("clashes"))
    back = byte_bpe.decode(byte_bpe.encode(docs, RANKS, F.col("text")), RANKS, F.col("ids"))
    assert back.columns == [*docs.columns, "bytes"]
    assert all(bytes(r.bytes).decode() == (r.text or "") for r in back.collect()) and back.count() == docs.count()
    assert byte_bpe.encode(docs.limit(0), RANKS, F.col("text")).count() == 0


def phrases_by_counting(rows: list[tuple[str | None, str | None]], most: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(zip(*(words[i:] for i in range(size))))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= 30}
        kept = []
        for phrase, a in often.items():
            inside = [b for p, b in often.items() if len(p) > len(phrase) and 100 * b >= 80 * a
                      and any(p[i : i + len(phrase)] == phrase for i in range(len(p)))]
            if not inside:
                score, k = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
                kept.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:most], 1)]
    return sorted(out)


def test_collocations_equal_plain_counts(spark, monkeypatch):
    rng = random.Random(9)
    monkeypatch.setattr(collocations, "HELD_ENTRIES", 50)  # stripes are given out many times in a task
    words = ["The", "the", "of", "and", "é", "Ü", "x'", "word s", "last"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for _ in range(rng.randrange(200))),
             rng.choice(["en", "de", None, "und"])) for _ in range(120)]
    rows += [("as soon as possible", "en")] * 40 + [(None, "en"), ("", None), (" ?! ", "fr"), ("one of a kind", "en")]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("tongue", F.lit("clashes"))
    got = sorted(map(tuple, collocations.collocations(docs.repartition(5), most=50).collect()))
    assert got == phrases_by_counting(rows, 50)
    assert "as soon as possible" in {r[2] for r in got} and "as soon as" not in {r[2] for r in got}
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_collocations_do_not_depend_on_batches(spark):
    """Counts stay whole however few rows reach a task at once, as on tables with many prefixes."""
    rng = random.Random(4)
    rows = [(" ".join(f"w{min(rng.randrange(40), rng.randrange(40))}" for _ in range(150)), rng.choice(["en", "de", "fr"]))
            for _ in range(200)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        got = sorted(map(tuple, collocations.collocations(docs).collect()))
    finally:
        spark.conf.set(size, before)
    assert got == phrases_by_counting(rows, 2000)
