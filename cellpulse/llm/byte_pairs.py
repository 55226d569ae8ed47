"""Byte-level BPE encoding and decoding with a segment tree.

A text is cut by the split pattern and every piece is merged on its own: again
and again the neighbouring pair of parts with the lowest rank, the leftmost
first.  A segment tree over the piece's byte positions holds, for each part,
the rank of the pair it begins, so the next merge is at the root, and a merge
changes only the leaves of the two parts and of their left neighbour.  That
keeps very long pieces at n log n steps.  Short new pieces are merged side by
side, one tree each, as rows of one array.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

#: How the vocabulary expects text to be cut before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Merged pieces that a worker remembers before it starts afresh.
REMEMBERED = 400_000

#: Pieces of up to this many bytes are merged together, longer ones alone.
SHORT = 64

#: Texts are encoded in groups of about this many characters.
CHARS_PER_BATCH = 1_000_000


class BytePairCoder:
    """Encodes and decodes texts by a table of ranks, remembering the ids of pieces."""

    def __init__(self, rank_lines: bytes, split: str):
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.pieces = regex.compile(split).findall
        self.known: dict[str, tuple[int, ...]] = {}
        joined = [
            (self.ranks[token[:at]] << 32 | self.ranks[token[at:]], rank)
            for token, rank in self.ranks.items()
            for at in range(1, len(token))
            if token[:at] in self.ranks and token[at:] in self.ranks
        ]
        self.pair_keys, self.pair_ranks = np.array(sorted(joined), dtype=np.int64).reshape(-1, 2).T.copy()
        self.byte_ids = np.array([self.ranks[bytes([value])] for value in range(256)], dtype=np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, list[int]]:
        """Ids of all texts in a row, and where each text's ids begin and end; none for null and empty texts."""
        pieces = [self.pieces(text) if text else [] for text in texts]
        new = set().union(*pieces).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = set().union(*pieces)
        short: dict[int, list[str]] = {}
        for piece in new:
            raw = piece.encode()
            whole = self.ranks.get(raw)
            if whole is not None:
                self.known[piece] = (whole,)
            elif len(raw) <= SHORT:
                short.setdefault((len(raw) - 1).bit_length(), []).append(piece)
            else:
                self.known[piece] = self.merge(raw)
        for bits, alike in short.items():
            self.known.update(zip(alike, self.merge_together([piece.encode() for piece in alike], bits)))
        ids: list[int] = []
        ends = [0]
        for found in pieces:
            ids.extend(chain.from_iterable(map(self.known.__getitem__, found)))
            ends.append(len(ids))
        return np.array(ids, dtype=np.int32), ends

    def merge_together(self, raws: list[bytes], bits: int) -> list[tuple[int, ...]]:
        """Ids of many short pieces, with one tree of ``2 ** bits`` leaves for each: all trees take their next merge at once."""
        leaves, count, none = 1 << bits, len(raws), 1 << 62
        lengths = np.array([len(raw) for raw in raws])
        places = np.arange(leaves + 1)
        ids = np.full((count, leaves + 1), -1)
        ids[:, :leaves] = self.byte_ids[np.frombuffer(b"".join(raw.ljust(leaves, b"\0") for raw in raws), np.uint8)].reshape(count, leaves)
        ids[places >= lengths[:, None]] = -1
        end = np.minimum(places + 1, lengths[:, None])  # of the part that begins here
        before = np.tile(places - 1, (count, 1))  # where the part to the left begins

        def pairs(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
            """Rank of the parts here joined with the next ones; the position in the low bits breaks ties."""
            right = ids[rows, end[rows, at]]
            key = ids[rows, at] << 32 | right
            found = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            known = (right >= 0) & (self.pair_keys[found] == key)
            return np.where(known, self.pair_ranks[found] << bits | at, none)

        def put(rows: np.ndarray, at: np.ndarray, value: np.ndarray | int) -> None:
            root, node = rows * (2 * leaves), at + leaves
            flat[root + node] = value
            for _ in range(bits):
                value = np.minimum(flat.take(root + node), flat.take(root + (node ^ 1)))
                node = node >> 1
                flat[root + node] = value

        tree = np.full((count, 2 * leaves), none)
        flat = tree.reshape(-1)
        every, at = (x.ravel() for x in np.mgrid[:count, :leaves])
        inside = at + 1 < lengths[every]
        tree[every[inside], at[inside] + leaves] = pairs(every[inside], at[inside])
        for node in range(leaves - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        rows = np.arange(count)
        while len(rows := rows[tree[rows, 1] != none]):
            at = tree[rows, 1] & (leaves - 1)
            ids[rows, at] = tree[rows, 1] >> bits
            gone = end[rows, at]
            end[rows, at] = stop = end[rows, gone]
            before[rows, stop] = at
            ids[rows, gone] = -1
            put(rows, gone, none)
            put(rows, at, pairs(rows, at))
            left = before[rows, at]
            some = left >= 0
            put(rows[some], left[some], pairs(rows[some], left[some]))
        kept = ids >= 0
        merged, ends = ids[kept].tolist(), np.cumsum(kept.sum(axis=1)).tolist()
        return [tuple(merged[start:stop]) for start, stop in zip([0, *ends], ends)]

    def merge(self, raw: bytes) -> tuple[int, ...]:
        """Ids of one piece of any length."""
        rank_of, longest, n = self.ranks.get, self.longest, len(raw)
        leaves = 1 << max(0, n - 1).bit_length()
        none = 1 << 62
        end = [*range(1, n + 1), n]  # of the part that begins here
        before = list(range(-1, n))  # where the part to the left begins

        def pair(at: int) -> int:
            """Rank of the part here joined with the next; the position in the low bits breaks ties."""
            stop = end[end[at]]
            if stop == end[at] or stop - at > longest:
                return none
            rank = rank_of(raw[at:stop])
            return none if rank is None else rank * leaves + at

        tree = [none] * leaves + [pair(at) for at in range(n)] + [none] * (leaves - n)
        for node in range(leaves - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right

        def put(at: int, value: int) -> None:
            node = leaves + at
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                least = value if value < other else other
                if tree[node] == least:
                    return
                tree[node] = value = least

        while tree[1] != none:
            at = tree[1] & (leaves - 1)
            gone = end[at]
            end[at] = end[gone]
            before[end[at]] = at
            put(gone, none)
            put(at, pair(at))
            if before[at] >= 0:
                put(before[at], pair(before[at]))
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[raw[at : end[at]]])
            at = end[at]
        return tuple(ids)

    def decode(self, ids: list[int] | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids or ()))


#: One coder stays in each Python worker, with the pieces it remembers.
_coder = lru_cache(maxsize=1)(BytePairCoder)


def _encode_batches(batches: Iterator[pa.RecordBatch], ranks: bytes, split: str) -> Iterator[pa.RecordBatch]:
    coder = _coder(ranks, split)
    for batch in batches:
        at = batch.schema.get_field_index("__text")
        names = [name for name in batch.schema.names if name != "__text"]
        chars = np.cumsum([len(text.as_py() or "") for text in batch.column(at)]) // CHARS_PER_BATCH
        cuts = [0, *(np.flatnonzero(np.diff(chars)) + 1).tolist(), batch.num_rows]
        for part in (batch.slice(start, stop - start) for start, stop in zip(cuts, cuts[1:]) if stop > start):
            ids, ends = coder.encode(part.column(at).to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*(part.column(name) for name in names), lists], [*names, "token_ids"])


def _decode_batches(batches: Iterator[pa.RecordBatch], ranks: bytes, split: str) -> Iterator[pa.RecordBatch]:
    coder = _coder(ranks, split)
    for batch in batches:
        ids = batch.column("token_ids")
        decoded = pa.array([None if row.as_py() is None else coder.decode(row.values.to_numpy().tolist()) for row in ids], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])


def rank_file(path: str | None = None) -> bytes:
    """The rank table (one line per token: base64 bytes, rank), by default that of ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()


def encode(rows: DataFrame, text: str = "text", ranks: str | None = None, split: str = SPLIT) -> DataFrame:
    """Add ``token_ids`` (array of int), empty for null and empty texts.

    An input column of that name is replaced.
    """
    keep = [c for c in rows.columns if c != "token_ids"]
    schema = StructType([*rows.select(*keep).schema, StructField("token_ids", ArrayType(IntegerType()))])
    coded = partial(_encode_batches, ranks=rank_file(ranks), split=split)
    return rows.select(*keep, F.col(text).alias("__text")).mapInArrow(coded, schema)


def decode(rows: DataFrame, ranks: str | None = None, split: str = SPLIT) -> DataFrame:
    """Add ``decoded`` (bytes) for the ids in ``token_ids``; null ids stay null.  An id outside the vocabulary is an error."""
    keep = rows.drop("decoded")
    schema = StructType([*keep.schema, StructField("decoded", BinaryType())])
    return keep.mapInArrow(partial(_decode_batches, ranks=rank_file(ranks), split=split), schema)


def token_digests(documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """Per document: number of tokens, SHA-256 of the ids written in decimal, and of the decoded bytes."""
    coded = encode(documents.select("doc_id", "text"), ranks=ranks).drop("text")
    return decode(coded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
