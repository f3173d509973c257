"""Main text of web pages from their markup and from what a host repeats.

Markup that names its purpose decides first: the text of an article (or
``main``) is kept without the menus, adverts, forms, comments and the like inside
it.  On pages that mark no article, runs of words that another page of the same
host has too are boilerplate, and the other words stay.  Runs are counted over
the whole host, and pages of the same words count as one page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlaspark.llm.url_filter import parse
from atlaspark.llm.words import mix, plain_text, runs, words
from atlaspark.operators.joins import sized_lookup
from atlaspark.session import cut_lineage

# A run of this many words on two different pages of a host is boilerplate.
RUN_WORDS = 8

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe|svg|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_UNSHOWN = re.compile(r"display\s*:\s*none", re.I)
_SPACE = re.compile(r"[\s\x1c-\x1f]+")
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = set("nav footer aside form button head dialog menu".split())
# Names in class, id or role of a part around the article.
AROUND = set("ad ads advert adverts advertisement advertisements advertising banner sponsor sponsored promo promotion cookie cookies consent "
             "notice notices comment comments disqus replies sidebar menu navbar nav navigation breadcrumb breadcrumbs footer masthead share "
             "sharing social related newsletter subscribe popup modal complementary contentinfo search".split())
# Words that such a name may have beside it, as in site-footer; with any other word it names something else.
BESIDE = set("area bar bottom box container form left links list main page right section site slot top widget wrapper".split())


def is_around(attributes: str) -> tuple[bool, bool]:
    """Whether an element's names say that it is a part around the article, and whether it is hidden."""
    found = {m[1].lower(): (m[2] or "").strip("\"'") for m in _ATTRIBUTE.finditer(attributes)}
    names = [set(re.split("[-_]+", name)) for key in ("class", "id", "role") for name in found.get(key, "").lower().split()]
    hidden = found.get("hidden", "false").lower() != "false" or bool(_UNSHOWN.search(found.get("style", "")))
    return any(name & AROUND and name <= AROUND | BESIDE for name in names), hidden


def blocks(page: str) -> tuple[list[str], bool]:
    """Text blocks of a page in order, and whether an article holds them.

    Names of classes never drop the page's first article or what holds it.
    """
    inside, outside = [], []
    text: list[str] = []
    article = 0
    skipped, depth, nested, by_name = "", 0, 0, False

    def close() -> None:
        line = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        if line:
            (inside if article else outside).append(line)

    at = 0
    for tag in _TAG.finditer(page):
        if not skipped:
            text.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if skipped:
            if name == skipped and name not in VOID:
                depth += -1 if tag[2] else 1
                if not depth:
                    skipped = ""
                continue
            if name not in ("article", "main", "body"):
                continue
            if name != "body" and (nested if tag[2] else not by_name or article or inside):
                nested += -1 if tag[2] else 1
                continue
            if name == "body" and not tag[2]:
                continue
            skipped = ""  # it holds the first article, or was never closed
            if name == "body":
                continue
        if name == "br":
            text.append(" ")
        if name in INLINE and not tag[4]:
            continue
        around, hidden = is_around(tag[4]) if tag[4] and not tag[2] and name not in VOID else (False, False)
        by_name = around and name not in ("html", "body") and (name not in ("article", "main") or bool(article or inside))
        drop = by_name or hidden or not tag[2] and (name in DROPPED or name == "header" and not article)
        by_name = by_name and not hidden and name not in DROPPED
        if name not in INLINE or drop:
            close()
        if drop:
            skipped, depth, nested = name, 1, 0
        elif name in ("article", "main"):
            article = max(0, article + (-1 if tag[2] else 1))
    if not skipped:
        text.append(page[at:])
    close()
    return (inside, True) if inside else (outside, False)


def page_runs(page: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Hash of all words of a page's blocks, hash of every run of words, and each word's place among the runs.

    A mark after each block counts as a word of the runs.
    """
    got = words(plain_text(pa.array(page, pa.large_string())))
    place = np.arange(len(got.hashes)) + np.repeat(np.arange(len(page)), np.diff(got.first))
    stream = np.zeros(len(got.hashes) + len(page), np.uint64)
    stream[place] = got.hashes
    content = mix(got.hashes ^ mix(np.arange(1, len(got.hashes) + 1, dtype=np.uint64))).sum()
    return int(content.view(np.int64)), runs(stream, RUN_WORDS).view(np.int64), place


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [blocks(page or "") for page in batch.column("html").to_pylist()]
        certain = [y or not x for x, y in found]
        told = [(None, None) if sure else page_runs(x)[:2] for (x, _), sure in zip(found, certain)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), batch.column("row_tag"),
             pa.array([x for x, _ in found], pa.list_(pa.string())), pa.array(certain, pa.bool_()),
             pa.array([x for x, _ in told], pa.int64()), pa.array([x for _, x in told], pa.list_(pa.int64()))],
            ["page_id", "url", "row_tag", "blocks", "certain", "content", "runs"])


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of pages without the words of the runs that begin at the given places."""
    for batch in batches:
        texts = []
        for page, begins in zip(batch.column("blocks").to_pylist(), batch.column("begins").to_pylist()):
            if begins:
                _, own, place = page_runs(page)
                change = np.zeros(len(own) + RUN_WORDS, np.int64)
                change[begins] += 1
                change[np.array(begins) + RUN_WORDS] -= 1
                kept = iter((np.cumsum(change)[place] == 0).tolist())
                page = [" ".join([w for w in block.split() if next(kept)]) for block in page]
            texts.append("\n".join(x for x in page if x))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages`` has page_id, url and html; other columns are ignored.  Character
    references are decoded, white space inside a block becomes one space, and
    blocks are joined by line ends.  Null, empty and text-free pages give an empty
    text; pages with a null url count as one host.  Repeated rows stay; neither
    they nor a page that repeats itself count as a second page.  An empty table
    gives no rows.

    Returns page_id, url, text.
    """
    key = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string"
    parsed = cut_lineage(
        pages.select("page_id", "url", F.monotonically_increasing_id().alias("row_tag"), "html").mapInArrow(
            _parsed, f"{key}, row_tag long, blocks array<string>, certain boolean, content long, runs array<long>"), "blocks")
    marked = parsed.where("certain").select("page_id", "url", F.array_join("blocks", "\n").alias("text"))
    open_ = parsed.where("NOT certain")
    found = open_.select("row_tag", "content", F.xxhash64(parse(F.col("url"))[0]).alias("host"),
                         F.posexplode("runs").alias("place", "run"))
    shared = (found.groupBy("host", "run").agg(F.min("content").alias("least"), F.max("content").alias("most"))
              .where("least <> most").select("host", "run"))
    begins = (found.join(sized_lookup(shared), ["host", "run"]).groupBy("row_tag")
              .agg(F.collect_list("place").alias("begins")))
    told = (open_.join(begins, "row_tag", "left").select("page_id", "url", "blocks", "begins")
            .mapInArrow(_without_repeats, f"{key}, text string"))
    return marked.unionByName(told)
