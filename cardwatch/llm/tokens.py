"""Fast token ids for word-level BPE vocabularies."""

from __future__ import annotations

import json
from functools import cache
from unicodedata import normalize

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# How the vocabulary splits lower-cased text into pieces before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
WORD_END = "</w>"


def byte_symbols() -> dict[str, int]:
    """Byte-level BPE writes printable bytes as themselves and the others as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@cache
def _exact_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


class WordTokenizer:
    """Ids of a vocabulary file as the ``tokenizers`` library gives them, at several times its speed.

    The merges are the library's own. They run in ``tiktoken``, which knows
    no word ends; a space after each piece stands for them.
    """

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        symbols, ranks = byte_symbols(), {}
        for token, number in spec["model"]["vocab"].items():
            if token not in self.special:
                ranks[bytes(symbols[c] for c in token.removesuffix(WORD_END)) + b" " * token.endswith(WORD_END)] = number
        self.merges = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.array(_exact_tokenizer(self.path).encode(text, add_special_tokens=False).ids, "<u4")
        lower = normalize("NFC", text).replace("Σ", "σ").lower()
        pieces = PIECE.findall(lower)
        return self.merges.encode_to_numpy(" ".join(pieces) + " ").astype("<u4") if pieces else np.zeros(0, "<u4")


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and process."""
    return WordTokenizer(path)
