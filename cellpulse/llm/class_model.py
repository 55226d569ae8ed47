"""A class-based bigram language model.

Every word belongs to a class.  A text's probability is the product, over its
words, of the probability of the word's class after the class before it and
the probability of the word within its class.

1. Texts become chunks: the hashes of the chunk's distinct words as they come
   up, and each text as numbers into that list.  Later steps read only chunks.
2. Exchange clustering groups the most frequent words (a fixed number): each
   moves to the class that raises the likelihood most, until none moves.
3. Every other word is counted after each class over the whole training text
   and moves once, to the class whose words follow the same classes.
4. With all words classed, class transitions are counted and texts scored.

The vocabulary is never held whole anywhere: a chunk receives the classes and
counts of its own words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.text import stored

FREQUENT, CLASSES = 600, 64

#: Bytes of text in a chunk.
CHUNK_BYTES = 16_000_000

#: Tokens scored at a time.
TOKENS_PER_STEP = 1_000_000

#: The end of a text; white space can't be a word.  It keeps a class of its own, 0.
END = b"\n"
END_HASH = xxhash.xxh3_64_intdigest(END) - (1 << 63)

#: Pseudo-counts: of a class after another, and of every word in its class.
CLASS_PRIOR, WORD_PRIOR = 50.0, 0.5


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as bytes: all lowest bytes first, so that the mostly empty high ones take little room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, length: int, kind: type = np.int32) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=size * length, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(kind).ravel()


def _chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    numbers = count(TaskContext.get().partitionId() << 32)

    def chunk(ids: list, held_out: list, numbered: dict, tokens: list[np.ndarray]) -> pa.RecordBatch:
        row = {
            "chunk": [next(numbers)],
            "ids": [ids],
            "held_out": [held_out],
            "lengths": [[len(text) for text in tokens]],
            "tokens": [_pack(np.concatenate(tokens))],
            "words": [np.array([xxhash.xxh3_64_intdigest(word) - (1 << 63) for word in numbered], dtype=np.int64)],
        }
        return pa.RecordBatch.from_pydict(row, pa.schema([*_CHUNK[:1], ("ids", pa.list_(id_type)), *_CHUNK[1:]]))

    id_type, size = pa.int64(), 0
    ids, held_out, tokens = [], [], []
    numbered: dict[bytes, int] = defaultdict(count().__next__)
    for batch in batches:
        id_type = batch.schema.field("id").type
        for doc, held, raw in zip(*(batch.column(name) for name in ("id", "held_out", "raw"))):
            text = raw.as_py() or b""
            found = text.lower().split()  # bytes: lower-cases A-Z and splits at ASCII white space only
            found.append(END)
            tokens.append(np.fromiter(map(numbered.__getitem__, found), np.int32, len(found)))
            ids.append(doc.as_py())
            held_out.append(held.as_py())
            size += len(text)
            if size >= chunk_bytes:
                yield chunk(ids, held_out, numbered, tokens)
                ids, held_out, tokens, numbered, size = [], [], [], defaultdict(count().__next__), 0
    if ids:
        yield chunk(ids, held_out, numbered, tokens)


_CHUNK = [
    ("chunk", pa.int64()),
    ("held_out", pa.list_(pa.bool_())),
    ("lengths", pa.list_(pa.int32())),
    ("tokens", pa.binary()),
    ("words", pa.list_(pa.int64())),
]


def _rows(batches: Iterator[pa.RecordBatch], most: int = 1 << 62) -> Iterator[tuple[dict, slice, np.ndarray, np.ndarray]]:
    """Each chunk in parts of about ``most`` tokens: the chunk, its texts in the part, their token numbers, and which are for training."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            lengths = row["lengths"].values.to_numpy()
            training = ~np.array(row["held_out"].as_py(), dtype=bool)
            ends = np.cumsum(lengths, dtype=np.int64)
            tokens = _unpack(row["tokens"].as_py(), int(ends[-1]))
            cuts = [0, *(np.flatnonzero(np.diff(ends // most)) + 1).tolist(), len(ends)]
            for start, stop in zip(cuts, cuts[1:]):
                part = slice(start, stop)
                first = ends[start] - lengths[start]
                yield row, part, tokens[first : ends[stop - 1]], np.repeat(training[part], lengths[part])


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns.values()], list(columns))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, _, tokens, training in _rows(batches):
        counts = np.bincount(tokens[training], minlength=len(row["words"]))
        seen = np.flatnonzero(counts)
        yield _table(word=row["words"].values.to_numpy()[seen], n=counts[seen])


def _places(words: np.ndarray, listed: np.ndarray, other: int) -> np.ndarray:
    """For each word its place in ``listed``, or ``other``."""
    order = np.argsort(listed)
    at = order[np.minimum(np.searchsorted(listed, words, sorter=order), len(listed) - 1)]
    return np.where(listed[at] == words, at, other)


def _before(values: np.ndarray, end_value: int) -> np.ndarray:
    """The value before each token; texts follow each other, so each begins after an end."""
    return np.concatenate([np.array([end_value], dtype=values.dtype), values[:-1]])


def _frequent_pairs(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    side = len(frequent) + 1
    for row, _, tokens, training in _rows(batches):
        place = _places(row["words"].values.to_numpy(), frequent, len(frequent))[tokens]
        pairs = np.bincount((_before(place, 0) * side + place)[training], minlength=side * side)
        seen = np.flatnonzero(pairs)
        yield _table(a=seen // side, b=seen % side, n=pairs[seen])


def _after_classes(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, classes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for row, _, tokens, training in _rows(batches):
        words = row["words"].values.to_numpy()
        word_class = classes[_places(words, frequent, len(frequent))].astype(np.int32)
        previous = _before(word_class[tokens], 0)[training]
        pairs = tokens[training].astype(np.int64) * (CLASSES + 1)
        pairs += previous
        seen, n = np.unique(pairs, return_counts=True)
        yield _table(word=words[seen // (CLASSES + 1)], previous=seen % (CLASSES + 1), n=n)


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange(pairs: np.ndarray, classes: int, sweeps: int = 20) -> np.ndarray:
    """Class of each word of a square table of word-pair counts, by exchange clustering.

    Word 0 (the end of a text) stays alone in class 0, and the last row and
    column (all other words) in a class after the others.
    """
    n = len(pairs)
    of = np.array([0, *(1 + np.arange(n - 2) % (classes - 1)), classes])
    member = np.zeros((n, classes + 1))
    member[np.arange(n), of] = 1
    table = member.T @ pairs @ member
    diagonal = np.arange(classes + 1)
    for _ in range(sweeps):
        moved = 0
        for word in range(1, n - 1):
            member[word] = 0
            right, left, own = pairs[word] @ member, pairs[:, word] @ member, pairs[word, word]

            def put(to: int, times: int) -> None:
                table[to] += times * right
                table[:, to] += times * left
                table[to, to] += times * own

            put(of[word], -1)
            # Change of the likelihood if the word joins class c: row c gains `right`, column c gains `left`.
            rows = _x_log_x(table + right) - _x_log_x(table)
            columns = _x_log_x(table + left[:, None]) - _x_log_x(table)
            corner = _x_log_x(table[diagonal, diagonal] + right + left + own) - _x_log_x(table[diagonal, diagonal])
            gain = rows.sum(axis=1) - rows[diagonal, diagonal] + columns.sum(axis=0) - columns[diagonal, diagonal] + corner
            for totals, more in ((table.sum(axis=1), right.sum() + own), (table.sum(axis=0), left.sum() + own)):
                gain -= _x_log_x(totals + more) - _x_log_x(totals)
            best = 1 + int(np.argmax(gain[1:classes]))
            moved += best != of[word]
            of[word] = best
            put(best, 1)
            member[word, best] = 1
        if not moved:
            break
    return of


def _choose(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, classes: np.ndarray, gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_numpy()
        seen = batch.column("seen")
        owner = np.repeat(np.arange(len(words)), np.diff(seen.offsets.to_numpy()))
        fields = seen.flatten()
        evidence = np.zeros((len(words), CLASSES + 1))
        np.add.at(evidence, (owner, fields.field("previous").to_numpy()), fields.field("n").to_numpy())
        place = _places(words, frequent, len(frequent))
        chosen = np.where(place < len(frequent), classes[place], 1 + np.argmax(evidence @ gains, axis=1))
        yield _table(word=words, n=evidence.sum(axis=1).astype(np.int64), word_class=chosen)


def _transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, _, tokens, training in _rows(batches, TOKENS_PER_STEP):
        classes = _unpack(row["classes"].as_py(), row["n_words"].as_py())[tokens]
        known = training & (classes >= 0)
        seen = np.bincount(_before(classes[known], 0) * CLASSES + classes[known], minlength=CLASSES**2)
        yield _table(a=np.arange(CLASSES**2) // CLASSES, b=np.arange(CLASSES**2) % CLASSES, n=seen)


def _scores(batches: Iterator[pa.RecordBatch], after: np.ndarray, unseen: np.ndarray, totals: np.ndarray, n_all: int, n_words: int) -> Iterator[pa.RecordBatch]:
    log_after, log_unknown = np.log10(after), np.log10(after @ unseen)
    for row, part, tokens, _ in _rows(batches, TOKENS_PER_STEP):
        size = row["n_words"].as_py()
        word_class, word_count = _unpack(row["classes"].as_py(), size), _unpack(row["counts"].as_py(), size, np.int64)
        base = np.log10((word_count + 0.5) / (n_all + 0.5 * (n_words + 1)))[tokens]
        within = np.log10((word_count + WORD_PRIOR) / totals[np.maximum(word_class, 0)])
        classes = word_class[tokens]
        # An unknown word has no class: the word after it follows the last known one.
        last_known = np.maximum.accumulate(np.where(classes >= 0, np.arange(len(classes)), -1))
        previous = _before(np.where(last_known >= 0, classes[last_known], 0), 0)
        score = np.where(classes >= 0, log_after[previous, classes] + within[tokens], log_unknown[previous])
        lengths = row["lengths"].values.to_numpy()[part]
        starts = np.cumsum(lengths) - lengths
        per_text = [np.add.reduceat(x, starts) for x in ((classes >= 0).astype(np.int64), base, score)]
        columns = [row["ids"].values[part], row["held_out"].values[part], pa.array(lengths, pa.int64()), *map(pa.array, per_text)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])


def _attach(chunk: pa.Table, words: pa.Table) -> pa.Table:
    """A chunk with the class (-1: unknown) and training count of each of its words, in its own order."""
    order = np.argsort(words.column("place").to_numpy())
    classes, counts = (words.column(name).to_numpy()[order] for name in ("word_class", "n"))
    added = {"n_words": pa.array([len(order)]), "classes": pa.array([_pack(classes.astype(np.int32))]), "counts": pa.array([_pack(counts.astype(np.int64))])}
    for name, column in added.items():
        chunk = chunk.append_column(name, column)
    return chunk


def score_texts(documents: DataFrame, held_out, id_column: str = "doc_id", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Learn from the rows where ``held_out`` is not true, and score all rows.

    Returns (id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score``, ``score``): log10 probabilities by word frequency alone
    and by the class model.  A null text is an empty one, which still has its
    end.  Words are compared by 64-bit hashes.  Without training rows every
    word is unknown.
    """
    spark = documents.sparkSession
    id_type = documents.schema[id_column].dataType.simpleString()
    schema = f"chunk long, ids array<{id_type}>, held_out array<boolean>, lengths array<int>, tokens binary, words array<long>"
    texts = documents.select(
        F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("raw")
    )
    chunks = stored(texts.mapInArrow(partial(_chunks, chunk_bytes=chunk_bytes), schema), "text_chunks")

    counted = chunks.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counted.where(F.col("word") != END_HASH).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent = np.array([END_HASH, *(row["word"] for row in top)], dtype=np.int64)
    pairs = np.zeros((len(frequent) + 1,) * 2)
    counted = chunks.mapInArrow(partial(_frequent_pairs, frequent=frequent), "a long, b long, n long")
    for a, b, n in counted.groupBy("a", "b").agg(F.sum("n")).collect():
        pairs[a, b] = n
    classes = exchange(pairs, CLASSES)

    member = np.zeros((len(classes), CLASSES + 1))
    member[np.arange(len(classes)), classes] = 1
    table = member.T @ pairs @ member
    expected = np.outer(table.sum(axis=1), table.sum(axis=0)) / max(table.sum(), 1) + 1e-9
    gains = np.log((table + 5 * expected / (1 + expected) + 1e-9) / expected)[:, 1:CLASSES]
    gains[:, table.sum(axis=0)[1:CLASSES] == 0] = -1e9 if table.sum() else 0

    after = chunks.mapInArrow(partial(_after_classes, frequent=frequent, classes=classes), "word long, previous long, n long")
    # Dealt by word once: both groupings below then stay in place.
    evidence = after.repartition("word").groupBy("word", F.col("previous").cast("int").alias("previous")).agg(F.sum("n").alias("n"))
    listed = evidence.groupBy("word").agg(F.collect_list(F.struct("previous", "n")).alias("seen"))
    choose = partial(_choose, frequent=frequent, classes=classes, gains=gains)
    vocabulary = stored(listed.mapInArrow(choose, "word long, n long, word_class long"), "vocabulary")
    per_class = {r["word_class"]: r for r in vocabulary.groupBy("word_class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    n_all, n_words = (sum(r[name] for r in per_class.values()) for name in ("n", "words"))
    totals = np.array([per_class[c]["n"] + WORD_PRIOR * (per_class[c]["words"] + 1) if c in per_class else WORD_PRIOR for c in range(CLASSES)])

    asked = chunks.select("chunk", F.posexplode("words").alias("place", "word")).join(vocabulary, "word", "left")
    answers = asked.select(F.col("chunk").alias("of"), "place", F.coalesce("word_class", F.lit(-1)).cast("int").alias("word_class"), F.coalesce("n", F.lit(0)).alias("n"))
    classed = stored(
        chunks.drop("words").groupBy("chunk").cogroup(answers.groupBy("of")).applyInArrow(
            _attach, schema.replace(", words array<long>", "") + ", n_words long, classes binary, counts binary"
        ),
        "classed_chunks",
    )
    table = np.zeros((CLASSES, CLASSES))
    for a, b, n in classed.mapInArrow(_transitions, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n")).collect():
        table[a, b] = n
    usual = (table.sum(axis=0) + 1e-3) / (table.sum() + 1e-3 * CLASSES)
    follows = (table + CLASS_PRIOR * usual) / (table.sum(axis=1, keepdims=True) + CLASS_PRIOR)
    scores = partial(_scores, after=follows, unseen=WORD_PRIOR / totals, totals=totals, n_all=n_all, n_words=n_words)
    scored = classed.mapInArrow(scores, f"id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(
        F.col("id").alias(id_column), "held_out", "n_tokens", "n_known", F.lit(n_all).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(documents: DataFrame) -> DataFrame:
    """Scores of all documents; one in five, by its id, is held out from training."""
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
