"""Packed sequences against the tokenizer itself. All texts are made up."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from cellpulse.llm import packing

SCHEMA = "doc_id long, text string, ids string, start int, tail string"


def _texts() -> list[str | None]:
    pick = random.Random(4)
    alphabet = ["the", "The", "l'été,", "don't", "a,,b", "x.\n", "!", "42", "Straße", "İ", "ΟΔΟΣ", "ét", " ", "\t", "a.", "<|endoftext|>", "日本", "?"]
    return [None, "", " \n ", "word " * 700, *(" ".join(pick.choices(alphabet, k=pick.randint(0, 90))) for _ in range(300))]


@lru_cache
def _tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def _ids(text: str | None) -> list[int]:
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, packing.END_ID]


def test_sequences_hold_every_id_once(spark):
    rows = [(k, text, "x", 1, "y") for k, text in enumerate(_texts())]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    pieces = packing.pack(frame, window=64).collect()
    documents, sequences = defaultdict(dict), defaultdict(dict)
    for row in pieces:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        documents[row["doc_id"]][row["start"]] = ids
        sequences[row["sequence_id"]][row["offset"]] = ids
        assert row["doc_tokens"] == len(_ids(rows[row["doc_id"]][1]))
    for k, text, *_ in rows:
        assert [i for _, part in sorted(documents[k].items()) for i in part] == _ids(text)
    lengths = []
    for k in range(len(sequences)):
        at = 0
        for offset, ids in sorted(sequences[k].items()):
            assert offset == at
            at += len(ids)
        lengths.append(at)
    assert set(lengths[:-1]) == {64} and 0 < lengths[-1] <= 64


def test_plain_words_are_merged_as_the_tokenizer_does():
    coder = packing.WordCoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pick = random.Random(9)
    stems = [token.removesuffix("</w>") for token in coder.tokenizer.get_vocab() if token.isalpha() and token.isascii()]
    words = {"".join(pick.choices(stems, k=2)).lower() for _ in range(20_000)} | {"".join(pick.choices("aeéßtsh", k=9)) for _ in range(5_000)}
    coder.learn(words)
    listed = sorted(words)
    assert [np.frombuffer(coder.known[w], np.int32).tolist() for w in listed] == [x.ids for x in coder.tokenizer.encode_batch(listed, add_special_tokens=False)]


def test_repeated_rows_and_missing_ids_are_packed_too(spark):
    frame = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], "doc_id long, text string")
    rows = packing.packed_pieces(frame).collect()
    assert sorted((row["doc_id"] or 0, row["length"]) for row in rows) == [(0, 2), (1, 3), (1, 3)]
    want = zlib.crc32(np.array(_ids("three"), "<u4").tobytes())
    assert [row["ids_crc32"] for row in rows if row["doc_id"] is None] == [want]
    assert packing.packed_pieces(frame.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_repeats_come_near_the_best_fit(seed):
    """The squared error is close to that of many small steps down the gradient."""
    pick = np.random.default_rng(seed)
    wanted = pick.integers(0, 500, 20)
    parts = packing.combinations(np.flatnonzero(wanted[1:]) + 1, 20)
    assert (parts.sum(axis=1) == 20).all()
    table = np.zeros((20, len(parts)))
    for k, lengths in enumerate(parts):
        for n in lengths[lengths > 0]:
            table[n, k] += 1
    target = np.where(np.arange(20) > 0, wanted, 0)
    slow, step = np.zeros(len(parts)), 1 / np.linalg.norm(table, 2) ** 2
    for _ in range(20_000):
        slow = np.maximum(slow - table.T @ (table @ slow - target) * step, 0)
    found = packing.fit_repeats(parts, wanted, rounds=5_000, enough=0)
    least, reached = (np.linalg.norm(table @ x - target) for x in (slow, found))
    assert (found >= 0).all() and reached <= 1.01 * least + 3


def test_most_tails_stay_whole():
    lengths = np.exp(np.random.default_rng(1).normal(6.3, 1, 50_000)).astype(int) % packing.WINDOW
    tails = np.bincount(lengths, minlength=packing.WINDOW)
    plan = packing.plan_packing(tails, np.zeros_like(tails))
    assert plan.combined[1:].sum() > 0.8 * tails[1:].sum()
