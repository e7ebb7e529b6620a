"""Byte-level BPE encoding and decoding with a local rank file.

The rank file has a fixed size (below one megabyte), so its content travels to
the executors as a broadcast; the executors need no copy of the file.  Texts are
encoded whole: a long text is first cut where the split pattern always starts a
new match, so that one call never holds more than a part of it, and the ids are
those of the uncut text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a text is split before merging; it belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters per part of a long text.
PART_CHARS = 100_000

# Bytes that a task converts before it passes them on.
SLICE_BYTES = 4 << 20

# No match of the split pattern runs from a visible character into white space.
_SAFE_CUT = re.compile(r"(?<=\S)[ \t\r\n]")

# White space as the split pattern knows it.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_WHITE = re.compile(f"[{_WHITE}]{{{PART_CHARS},}}")


def text_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """Cut ``text`` into parts of about ``part_chars`` that encode independently.

    A stretch without white space stays in one part, however long it is.
    """
    start = 0
    while len(text) - start > part_chars:
        cut = _SAFE_CUT.search(text, start + part_chars)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=2)
def load_encoding(rank_lines: bytes) -> tiktoken.Encoding:
    """Build the encoding from the lines of a rank file, once per worker process."""
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in rank_lines.splitlines() if line)}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


@lru_cache(maxsize=2)
def _white_encoding(encoding: tiktoken.Encoding) -> tiktoken.Encoding:
    """The same vocabulary for text of white space alone, which is one match of the split pattern."""
    return tiktoken.Encoding("white", pat_str=r"\s+", mergeable_ranks=encoding._mergeable_ranks, special_tokens={})


def _white_runs_apart(text: str) -> Iterator[tuple[bool, str]]:
    """Cut ``text`` around very long runs of white space; tells which pieces are such runs.

    The split pattern looks ahead from every place in a run, for which a very long one leaves it
    no room.  It matches all of the run but the last character, or all at the end of the text.
    """
    start = 0
    if len(text) > PART_CHARS:
        for run in _LONG_WHITE.finditer(text):
            end = run.end() - (run.end() < len(text))
            yield False, text[start:run.start()]
            yield True, text[run.start():end]
            start = end
    yield False, text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text; strings of special tokens are ordinary text."""
    parts = [(_white_encoding(encoding) if white else encoding).encode_to_numpy(piece, disallowed_special=())
             for part in text_parts(text) for white, piece in _white_runs_apart(part)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _map_slices(df: DataFrame, column: str, rank_file: str, schema: str, result: str,
                convert: Callable[[tiktoken.Encoding, object], bytes]) -> DataFrame:
    """Replace ``column`` of (doc_id, column) by ``result``, passing on a few megabytes at a time."""
    with open(rank_file, "rb") as lines:
        ranks = df.sparkSession.sparkContext.broadcast(lines.read())

    def convert_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in batches:
            start, size, done = 0, 0, []
            for row, value in enumerate(batch.column(column), 1):
                done.append(convert(encoding, value.as_py()))
                size += len(done[-1])
                if size > SLICE_BYTES or row == batch.num_rows:
                    yield batch.slice(start, row - start).append_column(result, pa.array(done, pa.binary()))
                    start, size, done = row, 0, []

    return df.mapInArrow(convert_rows, schema)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Return (doc_id, token_ids) for every row of ``docs``.

    ``token_ids`` packs the ids of the whole text as little-endian unsigned 32-bit
    integers, the form that training readers map into memory.  A null or empty text has
    none, repeated rows stay repeated, and other columns are dropped.
    """
    encoded = _map_slices(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "text", rank_file,
        "doc_id long, text string, token_ids binary", "token_ids",
        lambda encoding, text: encode_text(encoding, text or "").astype("<u4").tobytes())
    return encoded.select("doc_id", "token_ids")


def decode_documents(tokens: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the tokens' raw bytes, to (doc_id, token_ids); null ids give no bytes."""
    return _map_slices(
        tokens.select("doc_id", "token_ids"), "token_ids", rank_file,
        "doc_id long, token_ids binary, decoded binary", "decoded",
        lambda encoding, ids: encoding.decode_bytes(np.frombuffer(ids or b"", "<u4").tolist()))
