"""Byte-pair encoding that encodes passages shared by documents once.

Texts are cut where a rolling hash of their bytes says so; equal passages are
therefore cut alike wherever they stand, and each distinct chunk is encoded
once in a task.  A cut can fall inside a word, so the tokens next to it may
differ from those of the whole text.  Tokens never cross the point between a
printable ASCII character and a following space.  Around each cut, the text
between the nearest such points is encoded again and replaces the chunks' own
tokens there; from those points on, both encodings agree exactly.

Token ids travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from atlaspark.llm.words import plain_text, slices, text_bytes

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
# How texts are split before merging; tokens never cross these parts.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WINDOW = 8
_CUT_BITS = 11  # a cut every 2^11 bytes on average
_CACHED_BYTES = 32 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(folder: str) -> bytes:
    """The vocabulary file of a tokenizer folder, read where the job is started."""
    with open(os.path.join(folder, RANKS_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def cut_points(body: np.ndarray) -> np.ndarray:
    """Where the hash of the last eight bytes asks for a cut, moved on to the next whole character."""
    if len(body) <= _WINDOW:
        return np.zeros(0, np.int64)
    last = np.ndarray(len(body) - _WINDOW + 1, "<u8", np.ascontiguousarray(body).data, strides=(1,))
    cuts = np.flatnonzero(last * _BASE < np.uint64(1 << 64 - _CUT_BITS)) + _WINDOW
    for _ in range(3):
        inside = cuts < len(body)
        cuts[inside] += (body[cuts[inside]] & 0xC0) == 0x80
    return np.unique(cuts[cuts < len(body)])


class ChunkEncoder:
    """Encodes texts, reusing the tokens of chunks that it has met."""

    def __init__(self, ranks: bytes) -> None:
        self.encoding = _encoding(ranks)
        self.sizes = np.array([len(self.encoding.decode_single_token_bytes(i)) for i in range(self.encoding.n_vocab)])
        self.known: dict[tuple[bytes, int, int], np.ndarray] = {}
        self.held = 0

    def plain(self, body: bytes) -> np.ndarray:
        return self.encoding.encode_to_numpy(body.decode("utf-8"), allowed_special="all")

    def _inner(self, chunk: bytes, begin: int, end: int) -> np.ndarray:
        """The chunk's tokens between two byte positions that no token crosses."""
        key = chunk, begin, end  # the same chunk is trimmed differently at the ends of a text
        found = self.known.get(key)
        if found is None:
            ids = self.plain(chunk)
            ends = np.cumsum(self.sizes[ids])
            found = ids[np.searchsorted(ends, begin, side="right") : np.searchsorted(ends, end, side="right")]
            self.held += 3 * len(chunk)
            if self.held > _CACHED_BYTES:
                self.known.clear()
                self.held = 3 * len(chunk)
            self.known[key] = found
        return found

    def encode(self, body: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Token ids of a whole text, given as bytes and the places to cut it at."""
        text = body.tobytes()
        if not len(cuts):
            return self._inner(text, 0, len(text)) if text else np.zeros(0, np.uint32)
        agreed = np.flatnonzero((body[1:] == 32) & (body[:-1] > 32) & (body[:-1] < 127)) + 1
        edges = [0, *cuts.tolist(), len(text)]
        first = np.searchsorted(agreed, edges[:-1], side="right")
        last = np.searchsorted(agreed, edges[1:], side="left") - 1
        parts, done = [], 0
        for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            begin = 0 if i == 0 else int(agreed[first[i]]) if first[i] <= last[i] else b
            end = b if i == len(edges) - 2 else int(agreed[last[i]]) if last[i] >= first[i] else a
            if begin < end:
                if done < begin:
                    parts.append(self.plain(text[done:begin]))
                parts.append(self._inner(text[a:b], begin - a, end - a))
                done = end
        if done < len(text):
            parts.append(self.plain(text[done:]))
        return np.concatenate(parts)


def encode_texts(column: pa.Array, encoder: ChunkEncoder) -> Iterator[tuple[int, list[bytes]]]:
    """Ids of the texts of a column in slices, each with the index of its first text."""
    for begin, part in slices(plain_text(column)):
        at, body = text_bytes(part)
        cuts = cut_points(body)
        bounds = np.searchsorted(cuts, at, side="left")
        out = []
        for a, b, lo, hi in zip(at[:-1].tolist(), at[1:].tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
            inner = cuts[lo:hi] - a
            out.append(encoder.encode(body[a:b], inner[inner > _WINDOW]).tobytes())
        yield begin, out


def _over_batches(df: DataFrame, ranks: bytes, make: Callable[[bytes], Callable], source: str, target: str,
                  kind: pa.DataType) -> DataFrame:
    """Replace column ``source`` by ``target``, whose values ``make(ranks)`` yields in slices."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    others = [name for name in df.columns if name not in (source, target)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make(shared.value)
        for batch in batches:
            for begin, values in work(batch.column(source)):
                own = batch.slice(begin, len(values))
                yield pa.RecordBatch.from_arrays([*[own.column(n) for n in others], pa.array(values, kind)], [*others, target])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name in others)
    return df.mapInArrow(run, f"{types}, {target} {'string' if kind == pa.string() else 'binary'}")


def encode(docs: DataFrame, folder: str) -> DataFrame:
    """Replace ``text`` by ``ids``, its token ids; other columns stay (one called ``ids`` is replaced).

    ``folder`` holds the tokenizer's vocabulary.  No token is added; the
    end-of-text string inside a text becomes its own id.  Null and empty texts
    give no ids.
    """
    def make(ranks: bytes) -> Callable:
        encoder = ChunkEncoder(ranks)
        return lambda column: encode_texts(column, encoder)
    return _over_batches(docs, read_ranks(folder), make, "text", "ids", pa.binary())


def decode(encoded: DataFrame, folder: str) -> DataFrame:
    """Replace ``ids`` by ``text``; bytes that form no character become U+FFFD.  Null ids give the empty text."""
    def make(ranks: bytes) -> Callable:
        encoding = _encoding(ranks)

        def work(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
            for i, ids in enumerate(column):
                found = np.frombuffer(ids.as_py() or b"", np.uint32)
                yield i, [encoding.decode_bytes(found.tolist()).decode("utf-8", "replace")]
        return lambda column: _gathered(work(column))
    return _over_batches(encoded, read_ranks(folder), make, "ids", "text", pa.string())


def _gathered(items: Iterator[tuple[int, list[str]]], most: int = 4 << 20) -> Iterator[tuple[int, list[str]]]:
    """Join single values to runs of about ``most`` characters."""
    begin, run, size = 0, [], 0
    for i, values in items:
        run += values
        size += len(values[0])
        if size >= most:
            yield begin, run
            begin, run, size = i + 1, [], 0
    if run:
        yield begin, run
