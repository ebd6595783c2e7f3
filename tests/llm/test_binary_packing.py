"""Sequences whose lengths are powers of two, and the token ids behind them. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from romiflow.llm import binary_packing
from romiflow.llm.tokens import encoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    return path, library


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_those_of_the_library(name):
    path, library = tokenizer(name)
    encode, rng = encoder(path), random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz'ABCÉé. ,1\n"
    texts = ["".join(rng.choices(letters, k=300)) for _ in range(300)]
    texts += ["".join(chr(rng.randrange(0xD800)) for _ in range(100)) for _ in range(300)]
    texts += ["", " ", "don't 'sunny ''s 12's", "<|endoftext|> x", "ΑΣ ΣΑΣ. İI", "\x1c\x1da\x1fb", "a  \n", "é ͸", "\n " * 300_000 + "b"]
    for text in texts:
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text[:80])
    assert encode(None).tolist() == []


def test_pieces_are_the_binary_digits_of_the_length():
    assert binary_packing.binary_pieces(11, 4) == [(0, 4), (4, 4), (8, 2), (10, 1)]
    for total in range(1, 300):
        pieces = binary_packing.binary_pieces(total, 16)
        assert [at for at, _ in pieces] == list(np.cumsum([0, *[n for _, n in pieces]])[:-1])
        assert sum(n for _, n in pieces) == total
        assert len(pieces) == total // 16 + (total % 16).bit_count()


def test_sequences_hold_every_token_once_in_batches_of_one_length(spark):
    path, library = tokenizer("word_bpe_49k.json")
    rng = random.Random(4)
    texts = {k: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randrange(400))) for k in range(60)} | {60: None, 61: "", None: "no id", 62: "x" * 50_000}
    # A column named as one that the operator works with.
    docs = spark.createDataFrame([(k, t, "y") for k, t in texts.items()], "doc_id long, text string, bucket string")
    rows = binary_packing.binary_sequences(docs, 64, path, batch_tokens=256, with_tokens=True).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for key, text in texts.items():
        mine = sorted((r for r in rows if r["doc_id"] == key), key=lambda r: r["start"])
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert [i for r in mine for i in r["tokens"]] == ids
        assert {r["doc_tokens"] for r in mine} == {len(ids)}
        assert all(r["length"] in (1, 2, 4, 8, 16, 32, 64) and r["offset"] == 0 for r in mine)
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["tokens"], "<u4").tobytes()) for r in mine)
    batches = {}
    for r in rows:
        batches.setdefault(r["batch_id"], []).append(r["length"])
    assert all(len(set(lengths)) == 1 and sum(lengths) <= 256 for lengths in batches.values())
    assert sum(sum(lengths) < 256 for lengths in batches.values()) <= 7


def test_an_empty_table_gives_no_sequences(spark):
    assert binary_packing.binary_sequences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
