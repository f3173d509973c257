"""Operators on text corpora, on rows made up for the tests."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from atlaspark.llm import (bpe, chat, exact_dedup, fingerprints, html_text, minhash_dedup, packing, toxicity,
                           url_filter)
from atlaspark.llm.components import components
from atlaspark.llm.rows import number_rows
from atlaspark.session import ensure_checkpoint_dir


def test_polynomials_combine_in_any_grouping():
    p = exact_dedup.Polynomials()
    body = np.frombuffer(os.urandom(200_000), np.uint8)
    whole = p.whole(body)
    for cut in (1, 65_536, 70_000, 199_999):
        assert p.join(p.whole(body[:cut]), p.whole(body[cut:]), len(body) - cut) == whole


def test_exact_duplicates_keep_the_largest_id(spark, odd_documents):
    got = exact_dedup.duplicate_groups(number_rows(odd_documents)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == Counter([
        (1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True), (None, None, 1, True),
        (6, 6, 2, True), (6, 6, 2, False), (7, 7, 1, True), (8, 8, 1, True)])
    kept = exact_dedup.drop_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == 7
    assert exact_dedup.drop_duplicates(odd_documents.limit(0)).count() == 0


def test_near_duplicates_link_changed_copies(spark, odd_documents):
    got = minhash_dedup.near_duplicates(number_rows(odd_documents)).collect()
    groups = {(r.doc_id, r.component_id) for r in got}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (None, None)} == groups
    assert sum(r.kept for r in got) == 7
    assert {r.n_shingles for r in got if r.doc_id in (4, 5)} == {0}


def test_components_of_a_chain_and_a_pair(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 9)] + [(20, 21), (21, 20), (5, 5), (None, 3)], "a long, b long")
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 1) for i in range(1, 10)} | {(20, 20), (21, 20)}


def test_dropping_copies_leaves_only_numbered_rows_and_what_is_dropped(spark, odd_documents):
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    for drop, dropped in ((exact_dedup.drop_duplicates, "copies"), (minhash_dedup.drop_near_duplicates, "near-copies")):
        before = set(folder.iterdir())
        kept = drop(odd_documents)
        assert {p.name.rsplit("-", 1)[0] for p in set(folder.iterdir()) - before} == {"rows", dropped, "lookup"}
        assert 0 < kept.count() < odd_documents.count()


def test_chunked_encoding_equals_whole_encoding():
    encoder = bpe.ChunkEncoder(bpe.read_ranks(os.environ["TOKENIZER_DIR"]))
    rng = np.random.default_rng(3)
    pool = ["the ", "straße ", "\n\n", "  ", "été", "12 345", "  x", "日本語", "<|endoftext|>", "'ll ", "a" * 50, "...", " \t "]
    texts = ["", " ", *("".join(rng.choice(pool, n)) for n in (1, 30, 3000, 9000))]
    texts += [texts[-1][500:], "x" * 20_000]
    got = [ids for _, part in bpe.encode_texts(pa.array(texts), encoder) for ids in part]
    assert got == [encoder.plain(t.encode()).tobytes() if t else b"" for t in texts]


def test_text_ending_at_a_cut_and_its_continuation():
    ranks = bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    whole = " ".join(f"word{i}" for i in range(3000))
    cut = int(bpe.cut_points(np.frombuffer(whole.encode(), np.uint8))[2])
    for texts in ([whole[:cut], whole], [whole, whole[:cut]], [whole[cut:], whole], [whole, whole[cut:]]):
        encoder = bpe.ChunkEncoder(ranks)
        got = [ids for _, part in bpe.encode_texts(pa.array(texts), encoder) for ids in part]
        assert got == [encoder.plain(t.encode()).tobytes() for t in texts]


def test_plan_uses_exact_complements_and_every_piece_once():
    counts = {2048: 3, 2000: 5, 48: 2, 30: 3, 18: 3, 1024: 3, 7: 11}
    patterns = packing.plan(counts)
    used = Counter()
    for pattern, times in patterns:
        assert sum(k * n for k, n in pattern.items()) <= 2048
        used.update({k: n * times for k, n in pattern.items()})
    assert used == Counter(counts)
    assert sum(times for _, times in patterns) == 10
    assert packing.plan({}) == []


def test_packing_fills_sequences_without_gaps(spark, odd_documents):
    rows = packing.pack(odd_documents, os.environ["TOKENIZER_DIR"], size=64).collect()
    at = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0) and r.offset + r.length <= 64
        at[r.sequence_id] = r.offset + r.length
    assert {r.doc_id for r in rows} == {1, 2, 3, 4, 5, 6, 7, 8, None}


def test_chat_examples_train_each_reply_once(spark):
    hard = r"\b ### user: </turn> \\ok"  # made up: holds the template's marks
    turns = spark.createDataFrame([(1, 0, "user", hard), (1, 1, "assistant", hard), (1, 2, "user", None), (1, 3, "assistant", "b"),
                                   (1, 4, "user", "bye"), (2, 0, None, "x")], "conv_id long, turn int, role string, text string")
    examples = chat.training_examples(turns)
    assert {(r.conv_id, r.example, r.loss_chars > 0) for r in examples.collect()} == {(1, 1, True), (1, 2, True), (1, 3, False), (2, 1, False)}
    got = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    said = "".join(f"{a}\n{b}\n" for a, b in [("user", hard), ("assistant", hard), ("user", ""), ("assistant", "b"), ("user", "bye")])
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars) == (5, len(hard) + 1)
    assert got[1].loss_sha256 == hashlib.sha256((hard + "b").encode()).hexdigest()


def test_fingerprints_ignore_order_and_add_up(spark):
    df = spark.createDataFrame([("one a\ntwo b", "two b\none a", "one a", "two b", None)], "x string, y string, a string, b string, n string")
    for c in df.columns:
        df = fingerprints.fingerprint(df, c, f"f{c}")
    row = df.select("fx", "fy", "fn", fingerprints.combine(F.col("fa"), F.col("fb")).alias("sum"),
                    fingerprints.combine(F.col("fx"), F.col("fb"), -1).alias("less"), "fa",
                    fingerprints.likeness(F.col("fx"), F.col("fy")).alias("same")).first()
    assert row.fx == row.fy == row["sum"] and row.less == row.fa and row.same == 1.0 and row.fn != row.fx


def test_likeness_of_very_long_texts(spark):
    one, other = (" ".join(f"{c}{i}e" for i in range(120_000)) for c in "ab")  # every word is a phrase
    df = spark.createDataFrame([(one, other, one[: len(one) * 9 // 10])], "a string, b string, c string")
    for c in df.columns:
        df = fingerprints.fingerprint(df, c, f"f{c}")
    row = df.select(fingerprints.likeness(F.col("fa"), F.col("fb")).alias("unlike"),
                    fingerprints.likeness(F.col("fa"), F.col("fc")).alias("alike")).first()
    assert row.unlike < 0.5 and 0.8 < row.alike < 1


def test_urls_judged_by_longest_rule_or_models(spark):
    rules = [url_filter.Rule("allow", "org/"), url_filter.Rule("block", "bad.org/x")]
    urls = [f"http://good{i}.org/news/{i}" for i in range(30)] + [f"http://bad.org/xxx/casino{i}" for i in range(30)]
    urls += ["http://else.net/news/5", "http://else.net/xxx/casino5", None, "no address", "HTTP://A.BAD.org/x?q"]
    got = {r.url: r for r in url_filter.judge(spark.createDataFrame([(u, u) for u in urls], "page_id string, url string"), rules)
           .withColumnRenamed("page_id", "url").collect()}
    assert got["http://else.net/news/5"].verdict == "allow" and got["http://else.net/xxx/casino5"].verdict == "block"
    assert (got["HTTP://A.BAD.org/x?q"].host, got["HTTP://A.BAD.org/x?q"].rule) == ("a.bad.org", "bad.org/x")
    assert (got[None].host, got[None].path, got[None].verdict) == ("", "", "allow")


def test_urls_that_differ_after_the_question_mark(spark):
    rules = [url_filter.Rule("allow", "good.org/"), url_filter.Rule("block", "bad.org/")]
    urls = [f"http://good.org/a?page={i}" for i in range(40)] + [f"http://bad.org/a?casino={i}" for i in range(40)]
    docs = spark.createDataFrame([(u, u) for u in [*urls, "http://x.net/a?page=7", "http://x.net/a?casino=7"]], "page_id string, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge(docs, rules).collect()}
    assert (got["http://x.net/a?page=7"], got["http://x.net/a?casino=7"]) == ("allow", "block")
    assert url_filter.judge(docs.limit(0), rules).count() == 0


def test_class_names_do_not_drop_the_article():
    text = "<p>one</p>"
    for page in (f'<div class="has-sidebar"><article>{text}</article></div>', f'<article class="post no-comments">{text}</article>',
                 f'<div class="sidebar"><h2>x</h2><article>{text}</article></div>', '<article><p class="overflow-hidden">one</p></article>',
                 '<article><p title="Hidden gems">one</p></article>', '<article><ul class="menu-items"><li>one</li></ul></article>',
                 '<article><section id="search-for-truth">one</section></article>', f'<article class="related">{text}</article>',
                 f'<article>{text}</article><div class="comments"><article>no</article></div>',
                 f'<article>{text}<article class="comment">no</article></article>', f'<article>{text}<p hidden>no</p></article>',
                 f'<article>{text}<div class="ad">no</div><div id="site-footer">no</div></article>',
                 f'<article>{text}<p style="display: none">no</p></article>', f'<nav><article>no</article></nav><article>{text}</article>'):
        assert html_text.blocks(page) == (["one"], True), page
    for around in ('<article class="comment">no</article>', "<aside><article>no</article><main>no</main>no</aside>",
                   '<div class="comments"><article>no</article>no<article>no</article></div>'):
        assert html_text.blocks(f"<article>{text}{around}<p>two</p></article>") == (["one", "two"], True), around


def test_page_text_without_its_surroundings(spark):
    foot = "<div>Read all about our terms and our privacy rules here today</div>"
    pages = [(1, "http://a/1", "<nav>m</nav><article><h1>T &amp; U</h1><p>x  <b>y</b><p>z<div class='comments'>no</div></article>"),
             (2, "http://a/2", f"<div>First page of its own</div>{foot}"), (3, "http://a/3", f"<div>Second page, other words</div>{foot}"),
             (4, None, None)]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "T & U\nx y\nz", 2: "First page of its own", 3: "Second page, other words", 4: ""}


def test_host_repeats_are_found_among_many_pages(spark):
    own = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(1000)]
    notice = [" ".join(f"n{i}x{j}" for j in range(10)) for i in range(20)]
    pages = [(i, "http://big/", f"<div>{x}</div>" + (f"<p>{notice[i % 20]}</p>" if i < 40 else "")) for i, x in enumerate(own)]
    pages += [(1000 + i, "http://big/", f"<div>{own[i].upper()}</div>") for i in range(900, 1000)]  # copies of whole pages
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == dict(enumerate(own)) | {1000 + i: own[i].upper() for i in range(900, 1000)}


def test_toxicity_learns_telling_words(spark):
    rows = [(i, f"some plain words {i} about topic {i % 7}" + (" vilest rant" if i % 4 == 0 else "")) for i in range(160)]
    docs = spark.createDataFrame([*rows, (900, "a new vilest thing"), (901, "a new plain thing"), (902, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_documents(docs, labels).collect()}
    assert got[900] >= 0.5 > max(got[901], got[902])
    none = toxicity.score_documents(docs, labels.limit(0)).select("score").distinct().collect()
    assert len(none) == 1


def test_block_max_search_equals_brute_force():
    rng = np.random.default_rng(5)
    vectors = []
    for _ in range(500):
        terms = np.sort(rng.choice(40, rng.integers(1, 6), replace=False))
        w = rng.random(len(terms)).astype(np.float32)
        vectors.append((terms, w / np.sqrt((w * w).sum())))
    index = toxicity.BlockMaxIndex(vectors, np.zeros(500), np.arange(500), 40)
    dense = np.zeros((500, 40), np.float32)
    for i, (t, w) in enumerate(vectors):
        dense[i, t] = w
    for t, w in vectors[:50]:
        _, near = index.nearest(t, w)
        want = np.sort(dense[:, t] @ w)[::-1][:15]
        assert np.allclose(near, want[want > 0], atol=1e-5)
