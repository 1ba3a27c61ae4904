"""How the tokens of two vocabularies line up over the same text.

Texts are read as words that no token runs across. A batch of texts encodes
each different word once, aligns its tokens, and keeps every text as a list
of word numbers. How often two ids meet in the corpus is counted over the
batches' sums, and the answers are joined to the batches, so no task holds
the whole table of pairs.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor

from cardwatch.llm.frames import stored
from cardwatch.llm.token_counts import SAFE_CUT, piece_processor
from cardwatch.llm.tokens import byte_symbols

TOGETHER = 1 << 22  # characters of texts that are aligned at once
HALF = 32  # bits of an id in a pair of ids
# How byte-level vocabularies split text before they merge.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_CUT = re.compile(r"[\s▁] ")  # a blank that tokens may cross
TOTALS = ("n_a", "n_b", "n_groups", "n_links")


def words_of(text: str) -> list[str]:
    """``text`` cut at every blank that no token can cross, without those blanks."""
    return SAFE_CUT.split(text) if text[0] == " " or text[-1] == " " or NO_CUT.search(text) else text.split(" ")


@cache
def byte_vocabulary(path: str) -> tuple[tiktoken.Encoding, list[bytes], np.ndarray]:
    """The encoder of a byte-level vocabulary file, and the bytes of each id and how many they are.

    The merges run in ``tiktoken``, which gives the ids of the ``tokenizers``
    library several times faster. Strings of special tokens are plain text to it.
    """
    symbols = byte_symbols()
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(symbols[c] for c in token): number for token, number in spec["model"]["vocab"].items() if token not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        tokens[number] = token
    return tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}), tokens, np.array([len(t) for t in tokens])


@cache
def piece_vocabulary(path: str) -> tuple[SentencePieceProcessor, list[bytes], np.ndarray]:
    """The processor of a SentencePiece model file, and the bytes of each id and how many they are. U+2581 in a piece stands for a blank."""
    model = piece_processor(path)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    tokens = [bytes([int(piece[3:5], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode() for k, piece in enumerate(pieces)]
    return model, tokens, np.array([len(t) for t in tokens])


def encode_words(words: list[str], path_a: str, path_b: str) -> Iterator[tuple[int, list[int], list[int]] | None]:
    """(words, A ids, B ids) for stretches of ``words``, each word with a blank before it; None for a word whose tokens do not spell it."""
    (encoder, tokens_a, _), (model, tokens_b, _) = byte_vocabulary(path_a), piece_vocabulary(path_b)
    text = " ".join(words)
    a, b, spelled = encoder.encode_ordinary(" " + text), model.encode(text), (" " + text).encode()
    if b"".join(map(tokens_a.__getitem__, a)) == spelled == b"".join(map(tokens_b.__getitem__, b)):
        yield len(words), a, b
    elif len(words) == 1:
        yield None
    else:
        yield from encode_words(words[: len(words) // 2], path_a, path_b)
        yield from encode_words(words[len(words) // 2 :], path_a, path_b)


def groups_of(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval: a new one begins where a start reaches the furthest end before it."""
    order = np.lexsort((ends, starts))
    furthest = np.maximum.accumulate(ends[order])
    found = np.empty(len(order), np.int64)
    found[order] = np.cumsum(np.append(True, starts[order][1:] >= furthest[:-1])) - 1
    return found


def overlaps(starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an A and a B interval that overlap; the intervals of each side are disjoint and in order."""
    first = np.searchsorted(ends_b, starts_a, "right")
    number = np.searchsorted(starts_b, ends_a, "left") - first
    a = np.repeat(np.arange(len(starts_a)), number)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(number) - number, number) + first[a]


class WordAlignment:
    """The tokens of distinct words, aligned: per word its totals, its groups as text, and the id pairs of its links."""

    def __init__(self, words: list[str], path_a: str, path_b: str):
        # A word that ends in white space ends its text, and its last token may differ before other words.
        inner = [k for k, w in enumerate(words) if not w[-1:].isspace() and w]
        last = sorted(set(range(len(words))) - set(inner))
        order, ids, spans = [], ([], []), ([], [])
        self.bad = np.zeros(len(words), bool)
        for chosen in [inner, *([k] for k in last)]:
            at = 0
            for found in encode_words([words[k] for k in chosen], path_a, path_b) if chosen else ():
                if found is None:
                    self.bad[chosen[at]] = True
                    at += 1
                    continue
                order += chosen[at : at + found[0]]
                at += found[0]
                for side in (0, 1):
                    ids[side].extend(found[side + 1])
        a, b = (np.array(x, np.int64) for x in ids)
        ends_a, ends_b = np.cumsum(byte_vocabulary(path_a)[2][a]), np.cumsum(piece_vocabulary(path_b)[2][b])
        starts_a, starts_b = (np.append(0, e[:-1])[: len(e)] for e in (ends_a, ends_b))
        begins = np.cumsum([0, *(len(words[k].encode()) + 1 for k in order)])
        place = np.array(order, np.int64)
        word_of = lambda starts: place[np.searchsorted(begins, starts, "right") - 1] if len(starts) else starts

        group = groups_of(np.append(starts_a, starts_b), np.append(ends_a, ends_b))
        first = np.append(True, np.diff(group[: len(a)]) > 0)[: len(a)]  # each group has an A token
        link_a, link_b = overlaps(starts_a, ends_a, starts_b, ends_b)
        totals = [word_of(x) for x in (starts_a, starts_b, starts_a[first], starts_a[link_a])]
        self.totals = np.stack([np.bincount(t, minlength=len(words)) for t in totals], 1)

        # Tokens by group, A before B, each with the mark that follows it.
        side = np.repeat([0, 1], [len(a), len(b)])
        line = np.lexsort((side, group))
        side, group = side[line], group[line]
        mark = np.where(np.append(np.diff(group) > 0, True)[: len(line)], 2, np.append(np.diff(side) > 0, False)[: len(line)])
        texts = list(map("{}{}".format, np.append(a, b)[line].tolist(), map(",|;".__getitem__, mark.tolist())))
        ends = np.cumsum((self.totals[:, 0] + self.totals[:, 1])[order])
        self.groups = [""] * len(words)
        for k, start, end in zip(order, [0, *ends[:-1].tolist()], ends.tolist()):
            self.groups[k] = "".join(texts[start:end])

        by_word = np.argsort(totals[3], kind="stable")
        self.links = (a[link_a] << HALF | b[link_b])[by_word]  # word after word


def align_batches(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row per batch of texts: the totals and groups of each text, the texts as word numbers, and the links of the words."""
    doc_id = docs.select("doc_id").schema[0].dataType
    result = T.StructType([
        T.StructField("batch", T.LongType()), T.StructField("doc_id", T.ArrayType(doc_id)),
        *T.StructType.fromDDL(
            f"{', '.join(f'{c} array<bigint>' for c in TOTALS)}, groups_sha256 array<string>, sizes array<bigint>, words array<int>, "
            "word_links array<bigint>, links array<int>, pairs array<bigint>, counts array<bigint>")])
    arrow = to_arrow_schema(result)

    def align(number: int, ids: list, texts: list[str | None]) -> pa.RecordBatch:
        codes: dict[str, int] = defaultdict(count().__next__)
        read = [np.fromiter(map(codes.__getitem__, words_of(t) if t else ()), np.int32) for t in texts]
        known = WordAlignment([*codes], path_a, path_b)
        read = [np.zeros(0, np.int32) if known.bad[r].any() else r for r in read]
        words = np.concatenate(read)
        digests = [sha256("".join([known.groups[w] for w in r.tolist()])[:-1].encode()).hexdigest() if len(r) else "" for r in read]
        totals = np.array([known.totals[r].sum(0) for r in read]).reshape(-1, len(TOTALS))
        pairs, links = np.unique(known.links, return_inverse=True)
        occurs = np.repeat(np.bincount(words, minlength=len(codes)), known.totals[:, 3])
        counts = np.bincount(links, weights=occurs, minlength=len(pairs)).astype(np.int64)
        columns = [number, ids, *totals.T, digests, [len(r) for r in read], words, known.totals[:, 3], links.astype(np.int32), pairs, counts]
        return pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(columns, arrow)], schema=arrow)


    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << HALF
        ids, texts, held = [], [], 0
        for batch in rows:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids.append(doc)
                texts.append(text)
                held += len(text or "")
                if held >= TOGETHER:
                    yield align(first, ids, texts)
                    first, ids, texts, held = first + 1, [], [], 0
        if ids:
            yield align(first, ids, texts)

    return docs.select("doc_id", "text").mapInArrow(batches, result)


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of vocabulary A (byte-level) and B (SentencePiece) line up in each row of ``docs`` (doc_id, text).

    Returns doc_id, the numbers of tokens, of groups (stretches between the
    places where tokens of both sides end) and of links (overlapping A and B
    tokens), a digest of the groups' ids, and from the corpus: ``n_best``,
    links whose pair of ids is the most frequent of its B id, ties included,
    and ``count_sum``, the sum of the links' frequencies. Null and empty
    texts, and texts that the tokens do not spell out exactly, have no tokens,
    zeros and an empty digest. Repeated rows count as often as they occur.
    """
    batches = stored(align_batches(docs, path_a, path_b), "alignment", free_shuffles=True, rows_at_once=1)
    each = batches.select("batch", F.explode(F.arrays_zip("pairs", "counts")).alias("p")).select("batch", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("n"))
    met = each.groupBy("pair").agg(F.sum("n").alias("n"))
    top = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << HALF) - 1))))
    answers = each.select(F.col("batch").alias("asked_by"), "pair").join(met.select("pair", "n", (F.col("n") == top).alias("best")), "pair")

    doc_id = docs.select("doc_id").schema[0]
    result = T.StructType([doc_id, *T.StructType.fromDDL(f"{', '.join(f'{c} bigint' for c in TOTALS)}, n_best bigint, count_sum bigint, groups_sha256 string")])

    def finish(batch: pa.Table, known: pa.Table) -> pa.Table:
        array = lambda name: batch[name].combine_chunks().flatten()
        order = np.argsort(known["pair"].to_numpy())  # as the batch numbers its pairs
        ends = np.cumsum(array("word_links").to_numpy())
        sizes, words, links = (array(c).to_numpy() for c in ("sizes", "words", "links"))
        found = []
        for name in ("best", "n"):
            values = known[name].to_numpy()[order].astype(np.int64)
            upto = np.append(0, np.cumsum(values[links]))
            of_word = np.diff(np.append(0, upto[ends]))
            found.append(np.diff(np.append(0, np.append(0, np.cumsum(of_word[words]))[np.cumsum(sizes)])))
        return pa.table([array("doc_id"), *(array(c) for c in TOTALS), *map(pa.array, found), array("groups_sha256")], names=result.names)

    return batches.drop("pairs", "counts").groupBy("batch").cogroup(answers.groupBy("asked_by")).applyInArrow(finish, result)
