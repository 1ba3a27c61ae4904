"""Runs of repeated word sequences inside texts, and the texts without the repeats.

A run is a stretch of consecutive words that repeats with a smallest period of
``q`` words, covers at least two periods and ``MIN_WORDS`` words, and cannot be
extended to either side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cardwatch.llm.frames import short_batches

MIN_WORDS = 12
WORDS_TOGETHER = 1 << 20  # words of texts that are searched at once
FOUND = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def split_at_rare_words(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that may lie in a run, and the segment of each.

    ``owner`` numbers the text of each word. Every word of a run occurs in it
    at least twice, so a word that occurs once in its segment splits it, and
    what is shorter than a run goes. Segments are split again until they are
    stable. A pass that splits off less than a hundredth is the last one: the
    scan that follows is exact on any segment.
    """
    at, segment = np.arange(len(words)), owner
    order = np.argsort(words, kind="stable")  # equal words together, in text order
    while len(at):
        word, place = words[at[order]], segment[order]
        same = (word[1:] == word[:-1]) & (place[1:] == place[:-1])
        keep = np.empty(len(at), bool)
        keep[order] = np.append(same, False) | np.append(False, same)
        left = np.flatnonzero(keep)
        if len(left):
            starts = np.append(True, (np.diff(left) > 1) | (np.diff(segment[left]) != 0))
            number = np.cumsum(starts) - 1
            long = np.bincount(number)[number] >= MIN_WORDS
            left, number = left[long], number[long]
        done = len(left) > 0.99 * len(at)
        moved = np.full(len(at), -1)
        moved[left] = np.arange(len(left))
        order = moved[order]
        order = order[order >= 0]
        at, segment = at[left], number if len(left) else left
        if done:
            break
    return at, segment


def block_names(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest``: numbers that are equal where blocks of so many words are equal."""
    n, names = len(words), [pd.factorize(words)[0]]
    while 2 << (len(names) - 1) <= longest:
        half = 1 << (len(names) - 1)
        pairs = names[-1][: n - half].astype(np.int64) * (2 * n + 1) + names[-1][half:] + n
        found = -1 - np.arange(n)  # a block that would pass the end equals no other
        whole = n - 2 * half + 1
        found[:whole] = pd.factorize(pairs[:whole])[0]
        names.append(found)
    return names


def lag_scan(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs (start, length, period) in segments that lie one after another, longest first.

    ``sizes`` has the segments' lengths; the word after each segment differs
    from all others. For a lag ``q``, a run holds at least ``max(q, MIN_WORDS - q)``
    words that equal the word ``q`` on. It is enough to compare blocks at every
    half of that length, and to extend the equal ones with larger blocks.
    """
    names, n = block_names(words, int(sizes[0])), len(words)
    ends = np.cumsum(sizes + 1)
    found = [np.zeros((0, 3), np.int64)]
    reach, step = np.zeros(n, np.int64), np.ones(n, np.int64)  # the furthest run over each word, and its period
    for scale in range(int(sizes[0] // 2).bit_length()):
        lags = np.arange(1 << scale, min(2 << scale, sizes[0] // 2 + 1))
        needed = np.maximum(lags, MIN_WORDS - lags)
        apart = (needed + 1) // 2
        fitting = np.searchsorted(-sizes, -np.maximum(2 * lags, MIN_WORDS), "right")
        counts = np.where(fitting > 0, -(-ends[fitting - 1] // apart), 0)
        lag, apart = np.repeat(lags, counts), np.repeat(apart, counts)
        left = (np.arange(len(lag)) - np.repeat(np.cumsum(counts) - counts, counts)) * apart
        level = int((int(needed.min()) + 1) // 2).bit_length() - 1
        fits = left + lag < n
        left, lag = left[fits], lag[fits]
        # A lag that is a multiple of a known period finds the same run again.
        new = (names[level][left] == names[level][left + lag]) & ((reach[left] < left + 2 * lag) | (lag % step[left] > 0))
        left, lag = left[new], lag[new]
        right = left.copy()
        for k in reversed(range(len(names))):
            ahead = right + lag < n
            ahead[ahead] = names[k][right[ahead]] == names[k][(right + lag)[ahead]]
            right[ahead] += 1 << k
            back = left >= 1 << k
            back[back] = names[k][left[back] - (1 << k)] == names[k][(left + lag)[back] - (1 << k)]
            left[back] -= 1 << k
        length = right + lag - left
        runs = np.unique(np.stack([left, length, lag], 1)[length >= np.maximum(2 * lag, MIN_WORDS)], axis=0)
        for start, length, period in runs:
            if start + length > reach[start]:
                reach[start : start + length], step[start : start + length] = start + length, period
        found.append(runs)
    runs = np.concatenate(found)
    return runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]] if len(runs) else runs  # the smallest period comes first


def find_runs(texts: list[list]) -> list[np.ndarray]:
    """The runs (start, length, period) of each text, given as a list of words, by start and period."""
    sizes = np.array([len(words) for words in texts])
    words = pd.factorize(np.array([w for words in texts for w in words] or [b""], object))[0][: sizes.sum()]
    found = [np.zeros((0, 3), np.int64)] * len(texts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    at, segment = split_at_rare_words(words, owner)
    if not len(at):
        return found
    first = np.flatnonzero(np.append(True, np.diff(segment) != 0))
    lengths = np.diff(np.append(first, len(at)))
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    # The segments with one unique number after each.
    begins = np.cumsum(lengths + 1) - lengths - 1
    line = -1 - np.arange(lengths.sum() + len(lengths))
    inside = np.repeat(begins, lengths) + np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    source = np.repeat(first, lengths) + inside - np.repeat(begins, lengths)
    line[inside] = words[at[source]]
    runs = lag_scan(line, lengths)
    if len(runs):
        k = np.searchsorted(begins, runs[:, 0], "right") - 1
        place = at[first[k]] + runs[:, 0] - begins[k]
        text = owner[place]
        runs = np.stack([place - (np.cumsum(sizes) - sizes)[text], runs[:, 1], runs[:, 2]], 1)
        order = np.lexsort((runs[:, 2], runs[:, 0], text))
        cuts = np.flatnonzero(np.diff(text[order])) + 1
        for part in np.split(order, cuts):
            found[text[part[0]]] = runs[part]
    return found


def without_repeats(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by blanks, less those that a run holds after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    covered = np.cumsum(change)
    return b" ".join(w for w, n in zip(words, covered.tolist()) if not n).decode()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs and collapsed text of every row of ``docs`` (doc_id, text).

    Words are what stands between ASCII white space. Runs come by start, then
    period; runs of different periods may overlap. The collapsed text keeps
    the words outside runs and the first period of each. A null or white text
    has no words, no runs and an empty collapsed text. Repeated rows give
    repeated results.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(text or "").encode().split() for text in batch["text"]]
            runs, held = [], []
            for words in texts:
                held.append(words)
                if sum(map(len, held)) >= WORDS_TOGETHER:
                    runs += find_runs(held)
                    held = []
            runs += find_runs(held) if held else []
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_words": [len(words) for words in texts],
                "runs": [[{"start": s, "length": n, "period": q} for s, n, q in r.tolist()] for r in runs],
                "collapsed": [without_repeats(words, r) if len(r) else b" ".join(words).decode() for words, r in zip(texts, runs)],
            })

    result = T.StructType([docs.select("doc_id").schema[0], *T.StructType.fromDDL(FOUND)])
    return short_batches(docs).select("doc_id", "text").mapInPandas(search, result)
