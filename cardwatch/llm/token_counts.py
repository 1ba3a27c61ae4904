"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

PART = 1 << 16  # characters after which a long text is split
BATCH = 1 << 20  # UTF-8 bytes that are encoded together

# A blank after a visible character starts a new piece: no piece of the vocabularies runs on across it. U+2581 stands
# for a blank inside pieces, so one in the text may merge with the blank after it.
SAFE_CUT = re.compile(r"(?<=[^\s▁]) (?=.)", re.DOTALL)


@cache
def piece_processor(path: str) -> SentencePieceProcessor:
    """One processor per file and process."""
    return SentencePieceProcessor(model_file=path)


def safe_parts(text: str, size: int = PART) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut where no token can cross.

    The blank at each cut is left out, since the encoder puts one before every
    text. Text without such a blank stays whole.
    """
    at = 0
    while len(text) - at > size and (cut := SAFE_CUT.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.end()
    yield text[at:]


def count_pieces(texts: list[str | None], encode: Callable[[list[str]], list[list[int]]]) -> list[int]:
    """Tokens per text. ``encode`` gets parts of texts in batches of about ``BATCH`` bytes, whatever the texts' lengths."""
    counts, owners, parts, held = [0] * len(texts), [], [], 0

    def flush() -> None:
        for owner, ids in zip(owners, encode(parts)):
            counts[owner] += len(ids)
        owners.clear()
        parts.clear()

    for k, text in enumerate(texts):
        for part in safe_parts(text) if text else ():
            owners.append(k)
            parts.append(part)
            held += len(part.encode())
            if held >= BATCH:
                flush()
                held = 0
    flush()
    return counts


def token_count(text: Column, model: str) -> Column:
    """How many tokens the SentencePiece ``model`` file gives each whole text; 0 for a null or empty one.

    Only numbers leave the Arrow function. Strings of special tokens are
    counted as the plain text they are. Equal texts get equal counts.
    """
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = lambda parts: piece_processor(model).encode(parts, num_threads=1)
        return pa.array(count_pieces(texts.to_pylist(), encode), pa.int64())

    return count(text)
