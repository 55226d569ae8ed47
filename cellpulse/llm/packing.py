"""Packing of tokenised documents into training sequences of a fixed length.

A document becomes as many full windows as fit and one shorter tail.  Tails are
combined so that two or three of them fill a window exactly: how often each
such combination is used is a non-negative least-squares problem against the
histogram of tail lengths, which has one bin for each length below the window,
however many documents there are.  The counts are rounded, and the tails that
remain follow one another and are cut where a window ends.  So only the very
last sequence needs padding.

Every tail knows its rank among the tails of its length, and the plan says for
ranges of ranks which sequence they go to.  No task receives all tails of a
length, however common it is.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellpulse.llm.text import stored

WINDOW = 2048

#: Ends every document.
END_ID = 1

#: The fit is repeated this often, each time for what the rounded counts before left over.
FITS = 2

#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 600_000

#: Texts are tokenised in groups of about this many bytes.
BYTES_PER_STEP = 1_000_000

#: A single mark between a word and a space. Tokens never reach across its ends, so it may stand alone.
CLOSING_MARK = re.compile(r"(?<=[a-z0-9])([.,;:!?])(?=[ \n])")

#: Small letters that no normalisation changes.
LETTERS = re.compile("[a-zà-öø-ÿ]+")

#: Stands for the end of a word in the bytes of a token.
WORD_END = b"\0"

#: The characters by which vocabulary files write bytes: printable ones stand for themselves, the others follow from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(byte): byte for byte in PRINTABLE} | {
    chr(256 + k): byte for k, byte in enumerate(sorted(set(range(256)).difference(PRINTABLE)))
}


def _token_bytes(token: str) -> bytes:
    stem = token.removesuffix("</w>")
    return bytes(map(BYTE_OF.__getitem__, stem)) + (WORD_END if stem != token else b"")


class WordCoder:
    """Ids of texts by a byte-level BPE tokenizer with word ends, remembering the ids of words.

    Words of small letters alone are most of the new ones, and have no special
    rules.  They are merged together by the same ranks, with a zero byte for
    the word end; all others go through the tokenizer.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {_token_bytes(token): rank for token, rank in self.tokenizer.get_vocab().items() if token not in special}
        self.letters = tiktoken.Encoding("letters", pat_str="[^ ]+", mergeable_ranks=ranks, special_tokens={})
        self.ends_word = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.ends_word[[rank for token, rank in ranks.items() if len(token) > 1 and token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}  # ids as 32-bit numbers, which join fast

    def learn(self, words: set[str]) -> None:
        letters = [word for word in words if LETTERS.fullmatch(word)]
        others = list(words.difference(letters))
        ids = self.letters.encode_ordinary(" ".join(word + "\0" for word in letters))
        listed = np.array(ids, dtype=np.int32)
        ends = (4 * np.flatnonzero(self.ends_word[listed]) + 4).tolist()
        raw = listed.tobytes()
        self.known.update(zip(letters, [raw[start:stop] for start, stop in zip([0, *ends], ends)]))
        coded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update(zip(others, [array("i", found.ids).tobytes() for found in coded]))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by ``END_ID``, and where each text begins; the last entry is the end."""
        plain = [text.encode().lower().decode() for text in texts]  # bytes: A-Z only; the tokenizer lower-cases too
        words = [CLOSING_MARK.sub(r" \1", text).replace("\n", " ").split(" ") for text in plain]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = set().union(*words)
        self.learn(new)
        end = array("i", [END_ID]).tobytes()
        parts = [b"".join(map(self.known.__getitem__, found)) + end for found in words]
        starts = np.cumsum([0, *map(len, parts)]) // 4
        return np.frombuffer(b"".join(parts), np.int32), starts.astype(np.int32)


_coder = lru_cache(maxsize=1)(WordCoder)


def _tokenise(batches: Iterator[pa.RecordBatch], path: str, window: int) -> Iterator[pa.RecordBatch]:
    """Ids of each document, its tail length, and the rank of its tail and full windows among those of the task with that tail length."""
    coder, task = _coder(path), TaskContext.get().partitionId()
    tails_before, windows_before = [0] * window, [0] * window
    for batch in batches:
        texts = batch.column("text")
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)) // BYTES_PER_STEP
        cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            ids, starts = coder.encode([text or "" for text in texts.slice(start, stop - start).to_pylist()])
            places = []
            for length in np.diff(starts).tolist():
                windows, tail = divmod(length, window)
                places.append((tail, tails_before[tail], windows_before[tail], windows))
                tails_before[tail] += 1
                windows_before[tail] += windows
            columns = [pa.array(x, pa.int64()) for x in zip(*places)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(start, stop - start), pa.ListArray.from_arrays(starts, ids), pa.array([task] * (stop - start), pa.int64()), *columns],
                ["doc_id", "ids", "task", "tail", "tail_place", "window_place", "windows"],
            )


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Every two or three of the given lengths that fill the window, longest first; 0 stands for no third."""
    present = np.zeros(window + 1, dtype=bool)
    present[[0, *lengths]] = True
    first, second = (x.ravel() for x in np.meshgrid(lengths, lengths))
    third = window - first - second
    fits = (second <= first) & (third >= 0) & (third <= second)
    found = np.stack([first[fits], second[fits], third[fits]], axis=1)
    return found[present[found[:, 2]]]


def fit_repeats(parts: np.ndarray, wanted: np.ndarray, rounds: int = 150, enough: float = 1e-3) -> np.ndarray:
    """How often to use each combination: non-negative least squares against the wanted number of each length.

    Coordinate descent: each round solves exactly for the combinations that
    lower the squared error most and share no length, so few are used at all.
    """
    repeats, left = np.zeros(len(parts)), wanted.astype(float)
    left[0] = 0
    a, b, c = parts.T
    squares = 1 + (1 + 2 * (a == b)) + (1 + 2 * (b == c) + 2 * (a == c)) * (c > 0)
    for _ in range(rounds if len(parts) else 0):
        along = left[a] + left[b] + left[c]
        step = np.maximum(along / squares, -repeats)
        gain = step * (2 * along - step * squares)
        most = min(len(gain), 4 * len(wanted))
        best = np.argpartition(-gain, most - 1)[:most]
        best = best[np.argsort(-gain[best], kind="stable")]
        taken, chosen = set(), []
        for k, lengths in zip(best.tolist(), parts[best].tolist()):
            own = set(lengths) - {0}
            if taken.isdisjoint(own):
                taken |= own
                chosen.append(k)
        repeats[chosen] += step[chosen]
        np.subtract.at(left, parts[chosen].ravel(), np.repeat(step[chosen], 3))
        left[0] = 0
        if gain[chosen].sum() <= max(1.0, enough * (left @ left)):  # counts are rounded in the end
            break
    return repeats


@dataclass(frozen=True)
class PackingPlan:
    """Where the tails of each length go, by their rank.

    Range k holds the tails of one length from rank ``starts[k]`` on; they lie
    at ``offsets[k]`` in the sequences from ``sequences[k]`` on.  Tails from
    rank ``combined[length]`` on follow each other from token
    ``stream[length]`` of the sequences that begin with ``stream_sequence``.
    """

    window: int
    keys: np.ndarray
    starts: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray
    combined: np.ndarray
    stream: np.ndarray
    window_sequence: np.ndarray
    stream_sequence: int

    def pieces(self, tail: int, rank: int) -> list[tuple[int, int, int]]:
        """(sequence, offset, length) of the one or two pieces of a tail."""
        if rank < self.combined[tail]:
            at = int(np.searchsorted(self.keys, (tail << 44) + rank, side="right")) - 1
            return [(int(self.sequences[at] + rank - self.starts[at]), int(self.offsets[at]), tail)]
        sequence, offset = divmod(int(self.stream[tail]) + (rank - int(self.combined[tail])) * tail, self.window)
        here = min(tail, self.window - offset)
        found = [(self.stream_sequence + sequence, offset, here)]
        return found if here == tail else [*found, (self.stream_sequence + sequence + 1, 0, tail - here)]


def plan_packing(tails: np.ndarray, windows: np.ndarray, window: int = WINDOW) -> PackingPlan:
    """The plan for ``tails[n]`` tails of length n and ``windows[n]`` full windows of documents with such a tail."""
    left = tails.copy()
    left[0] = 0
    ranges, next_sequence = [], 0
    for _ in range(FITS):
        parts = combinations(np.flatnonzero(left), window)
        repeats = np.rint(fit_repeats(parts, left)).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)].tolist():
            lengths = [n for n in parts[k].tolist() if n]
            times = min(int(repeats[k]), *(int(left[n]) // lengths.count(n) for n in lengths))
            if times <= 0:
                continue
            offset = 0
            for n in lengths:
                ranges.append((n, int(tails[n] - left[n]), next_sequence, offset))
                left[n] -= times
                offset += n
            next_sequence += times
    ranges.sort()
    lengths, starts, sequences, offsets = (np.array(x, dtype=np.int64) for x in (zip(*ranges) if ranges else [()] * 4))
    full = np.cumsum(windows)
    rest = np.cumsum(left * np.arange(window))
    return PackingPlan(
        window, (lengths << 44) + starts, starts, sequences, offsets, tails - left, rest - left * np.arange(window),
        next_sequence + full - windows, next_sequence + int(full[-1]),
    )


def _cut(batches: Iterator[pa.RecordBatch], plan: PackingPlan) -> Iterator[pa.RecordBatch]:
    names = ["doc", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    for batch in batches:
        rows: list[tuple] = []
        places = (batch.column(name).to_pylist() for name in ("tail", "tail_rank", "window_rank", "windows"))
        for doc, (found, tail, tail_rank, window_rank, windows) in enumerate(zip(batch.column("ids"), *places)):
            raw = found.values.to_numpy().astype("<u4").tobytes()
            first = int(plan.window_sequence[tail]) + window_rank
            pieces = [(first + k, 0, plan.window) for k in range(windows)] + (plan.pieces(tail, tail_rank) if tail else [])
            start = 0
            for sequence, offset, length in pieces:
                rows.append((doc, start, raw[4 * start : 4 * (start + length)], len(raw) // 4, sequence, offset))
                start += length
        columns = dict(zip(names, zip(*rows))) if rows else dict.fromkeys(names, ())
        doc_ids = batch.column("doc_id").take(pa.array(columns.pop("doc"), pa.int64()))
        others = [pa.array(x, pa.binary() if name == "ids" else pa.int64()) for name, x in columns.items()]
        yield pa.RecordBatch.from_arrays([doc_ids, *others], ["doc_id", *names[1:]])


def pack(documents: DataFrame, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """The pieces of all documents: (``doc_id``, ``start``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``).

    ``ids`` are little-endian unsigned 32-bit token ids, ``start`` counts the
    document's ids before the piece, and ``doc_tokens`` all of its ids with the
    end.  Sequences are numbered from 0 without gaps, and their pieces join
    without gaps; all but the last hold ``window`` ids.  Null and empty texts
    have only the end.  Every row is packed, also one that repeats another or
    has no id; other columns are left out.  ``tokenizer`` is the file of a
    tokenizer that parts words at white space, by default the one in the folder
    ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    coded = stored(
        documents.select("doc_id", "text").mapInArrow(
            partial(_tokenise, path=path, window=window),
            f"doc_id {id_type}, ids array<int>, task long, tail long, tail_place long, window_place long, windows long",
        ),
        "packing_tokens",
    )
    counts = coded.groupBy("task", "tail").agg(F.count("*").alias("tails"), F.sum("windows").alias("full"))
    tails, windows = np.zeros(window, dtype=np.int64), np.zeros(window, dtype=np.int64)
    for row in counts.groupBy("tail").agg(F.sum("tails").alias("tails"), F.sum("full").alias("full")).collect():
        tails[row["tail"]], windows[row["tail"]] = row["tails"], row["full"]
    before = Window.partitionBy("tail").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select(
        "task",
        "tail",
        F.coalesce(F.sum("tails").over(before), F.lit(0)).alias("tails_before"),
        F.coalesce(F.sum("full").over(before), F.lit(0)).alias("windows_before"),
    )
    ranked = coded.join(earlier, ["task", "tail"]).select(
        "doc_id",
        "ids",
        "tail",
        (F.col("tail_place") + F.col("tails_before")).alias("tail_rank"),
        (F.col("window_place") + F.col("windows_before")).alias("window_rank"),
        "windows",
    )
    return ranked.mapInArrow(
        partial(_cut, plan=plan_packing(tails, windows, window)),
        f"doc_id {id_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def packed_pieces(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return pack(documents, tokenizer).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
