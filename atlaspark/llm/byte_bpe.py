"""Byte-level BPE encoding and raw-byte decoding with the tiktoken library.

The library splits a text by a pattern and merges the bytes of each match by
their ranks.  Long texts are handed to it in parts, cut only where a match ends
whatever follows: before white space that follows something else.  A very long
run of white space, on which the library's pattern matching gives up, is one
match but for its last character and is merged on its own.

Token ids travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How texts are split before merging, for the rank files of this vocabulary's family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PART_CHARS = 1 << 18
PART_TOKENS = 1 << 18
_BOUNDARY = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")
_LONG_SPACE = regex.compile(r"\p{White_Space}{65536,}")


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The library's encoding for the contents of a rank file, without special tokens."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def parts(text: str) -> Iterator[tuple[str, bool]]:
    """Parts of a text that encode as they do inside it, each with whether it is a single match."""
    if len(text) <= PART_CHARS:
        yield text, False
        return
    at = 0
    spaces = [(m.start(), m.end() - (m.end() < len(text))) for m in _LONG_SPACE.finditer(text)]
    for begin, end in [*spaces, (len(text), len(text))]:
        while begin - at > PART_CHARS:
            found = _BOUNDARY.search(text, at + PART_CHARS, begin)
            cut = found.start() if found else begin
            yield text[at:cut], False
            at = cut
        if at < begin:
            yield text[at:begin], False
        if begin < end:
            yield text[begin:end], True
        at = end


def encode_text(coder: tiktoken.Encoding, text: str) -> bytes:
    """Token ids of a whole text."""
    return b"".join(np.array(coder._encode_single_piece(part) if single else coder.encode_ordinary(part), "<u4").tobytes()
                    for part, single in parts(text))


def decode_ids(coder: tiktoken.Encoding, ids: bytes) -> bytes:
    """The bytes that token ids stand for, whether or not they form characters."""
    numbers = np.frombuffer(ids, "<u4")
    return b"".join(coder.decode_bytes(numbers[at : at + PART_TOKENS].tolist()) for at in range(0, len(numbers), PART_TOKENS))


def read_ranks(path: str) -> bytes:
    """A rank file's contents, read where the job is started."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, path: str, text: Column, ids: str = "ids") -> DataFrame:
    """Add column ``ids``, the token ids of ``text`` by the rank file at ``path``.

    Null and empty texts give no ids.  Strings that look like special tokens are
    ordinary text.  An existing column of that name is replaced; all others stay.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def run(texts: pa.Array) -> pa.Array:
        coder = encoding(ranks.value)
        return pa.array((encode_text(coder, t.as_py()) for t in texts), pa.binary())

    return docs.withColumn(ids, F.arrow_udf(run, "binary")(F.coalesce(text, F.lit(""))))


def decode(encoded: DataFrame, path: str, ids: Column, content: str = "bytes") -> DataFrame:
    """Add column ``content``, the bytes that the token ids stand for; null gives no bytes.

    An id that the rank file lacks ends the job with an error.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(path))

    def run(column: pa.Array) -> pa.Array:
        coder = encoding(ranks.value)
        return pa.array((decode_ids(coder, i.as_buffer()) for i in column), pa.binary())

    return encoded.withColumn(content, F.arrow_udf(run, "binary")(F.coalesce(ids, F.lit(b""))))
