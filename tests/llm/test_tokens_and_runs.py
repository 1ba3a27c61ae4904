"""Token counts, token alignment and word runs against plain restatements."""

import os
import random
from collections import Counter
from hashlib import sha256

import plain
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardwatch.llm import frames, periodic_runs, token_alignment, token_counts

ALPHABET = [*" \n\t\xa0　\x1c\x85ab.1é知▁\x00’ß", "  ", "the", " the", " of", "<s>", "<0x41>", "<|endoftext|>"]


@pytest.fixture(scope="module")
def odd_texts():
    """Random texts of letters, blanks of many kinds and strings that look like special tokens; made up for these tests."""
    rng = random.Random(5)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randrange(14))) for _ in range(3000)]


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def byte_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("size", [1, 5, 40])
def test_parts_of_a_long_text_keep_its_tokens(odd_texts, pieces, size):
    model = SentencePieceProcessor(model_file=pieces)
    text = "".join(odd_texts[:500])
    parts = [*token_counts.safe_parts(text, size)]
    assert len(parts) > 20 and " ".join(parts) == text
    assert [k for part in parts for k in model.encode(part)] == model.encode(text)


def test_batches_hold_a_bounded_number_of_bytes(monkeypatch):
    monkeypatch.setattr(token_counts, "BATCH", 100)
    sizes = []
    encode = lambda parts: sizes.append(sum(map(len, parts))) or [p.split() for p in parts]
    assert token_counts.count_pieces(["one two"] * 50 + [None, "", "x " * 400 + "x"], encode) == [2] * 50 + [0, 0, 401]
    assert max(sizes[:-1]) < 907 and len(sizes) > 3


def side_by_side(pieces, byte_vocabulary):
    byte_level, model = Tokenizer.from_file(byte_vocabulary), SentencePieceProcessor(model_file=pieces)
    byte_level.encode_special_tokens = True
    known = token_alignment.byte_vocabulary(byte_vocabulary)[1], token_alignment.piece_vocabulary(pieces)[1]
    return (lambda text: [(k, known[0][k]) for k in byte_level.encode(" " + text, add_special_tokens=False).ids],
            lambda text: [(k, known[1][k]) for k in model.encode(text)])


def test_stored_alignments_are_held_one_batch_at_a_time(spark, tmp_path, pieces, byte_vocabulary, monkeypatch):
    monkeypatch.setattr(token_alignment, "TOGETHER", 1)
    monkeypatch.setattr(frames, "new_work_dir", lambda session, label: f"{tmp_path}/{label}")
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(30)], "doc_id long, text string").coalesce(1)
    assert token_alignment.align_tokens(docs, byte_vocabulary, pieces).count() == 30
    groups = [m.row_group(k).num_rows for m in map(pq.read_metadata, tmp_path.glob("alignment/*.parquet")) for k in range(m.num_row_groups)]
    assert groups == [1] * 30


def test_runs_of_random_words():
    rng = random.Random(3)
    for _ in range(300):
        texts = []
        for _ in range(rng.randrange(1, 6)):
            word = lambda kinds=rng.choice([1, 2, 3, 5, 30]): b"%d" % rng.randrange(kinds)
            part = [word() for _ in range(rng.randrange(1, 25))]
            texts.append([word() for _ in range(rng.randrange(60))] + (part * 9)[: rng.randrange(90)] + [word() for _ in range(rng.randrange(30))])
        assert [[tuple(r) for r in found.tolist()] for found in periodic_runs.find_runs(texts)] == [plain.runs(t) for t in texts]
