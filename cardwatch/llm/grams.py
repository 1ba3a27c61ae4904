"""Character n-grams as integers that index dense tables.

Every character falls into one of 64 symbol classes, so an n-gram of order 4
is a number below 2**24. Tables over all n-grams therefore have a fixed size,
whatever the corpus, and can be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

BITS = 6
SYMBOLS = 1 << BITS
SLICE = 1 << 20  # characters handled at once, so a very long text needs no more memory than this


@cache
def symbol_classes() -> np.ndarray:
    """Code point to class: 0 white space, 1-26 a-z, 27 digits, 28-51 other letters, 52-63 punctuation."""
    classes = 28 + np.arange(0x110000) % 24
    classes[:0x80] = 60
    classes[0x80:0xC0] = 61
    classes[0x2000:0x2070] = 62
    classes[0x2070:0x2C00] = 63
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    classes[ord("A") : ord("Z") + 1] = np.arange(1, 27)
    classes[ord("0") : ord("9") + 1] = 27
    for group, symbol in (".", 52), (",", 53), ("!", 54), ("?;:", 55), ("'\"`", 56), ("-_", 57), ("()[]{}", 58), ("#$%&*<>|", 59):
        classes[[ord(c) for c in group]] = symbol
    classes[[*range(9, 14), 32, 0x85, 0xA0]] = 0
    return classes.astype(np.int32)


def gram_keys(text: str, order: int) -> Iterator[np.ndarray]:
    """The key of the n-gram that ends at each character, slice by slice; white space stands before the text."""
    lead = np.zeros(order - 1, np.int32)
    for at in range(0, len(text), SLICE):
        points = np.frombuffer(text[at : at + SLICE].lower().encode("utf-32-le", "replace"), np.uint32)
        symbols = np.concatenate([lead, symbol_classes()[points]])
        n = len(symbols) - order + 1
        keys = symbols[:n].copy()
        for k in range(1, order):
            keys <<= BITS
            keys |= symbols[k : k + n]
        lead = symbols[n:]
        yield keys
