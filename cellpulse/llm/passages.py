"""Removal of passages that occur in earlier documents, by hashing runs of words.

Words are compared without regard to case and white space.  Each run of
``PASSAGE_WORDS`` words that also stands at an earlier place, by document id
and position, is removed; runs that overlap make one longer passage, wherever
sentences and lines begin or end.  Shorter matches, such as a common phrase or
heading, stay.  Removed passages are reported by their offsets in the original
text.

Equal runs also agree on the smallest hash among their shorter runs of words.
Neighbouring runs mostly share it, so a first pass compares these few marks;
only runs whose mark repeats are then compared themselves.  A copy of a whole
earlier text is told by its marks and needs no comparison of its runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.llm.text import stored

#: Words in a row that make a passage.
PASSAGE_WORDS = 25

#: Fewer words match by chance: where a passage runs so little into the next sentence, that sentence stays whole.
TELLING_WORDS = 4

#: Texts cut into words at a time.
TEXTS_PER_STEP = 200

WORD = re.compile(r"\S+")
SENTENCE_END = re.compile(r"[.!?][^\w\s]*$")

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _ODD
    return values ^ (values >> np.uint64(29))


def _joined(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` neighbouring values."""
    n = len(hashes) - length + 1
    found = np.full(n, length, dtype=np.uint64)
    for at in range(length):
        found = _mixed(found + hashes[at : at + n])
    return found


def word_runs(texts: list[str], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, place, mark, digest) of every run of ``length`` words in each text."""
    cut = [text.lower().split() for text in texts]
    sizes = np.array([len(words) for words in cut], dtype=np.int64)
    if sizes.sum() < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    coded = pa.array(chain.from_iterable(cut), pa.large_string()).dictionary_encode()
    digests = b"".join(blake2b(word.encode(), digest_size=8).digest() for word in coded.dictionary.to_pylist())
    hashes = np.frombuffer(digests, np.uint64)[coded.indices.to_numpy()]
    part = (length + 1) // 2
    marks = np.lib.stride_tricks.sliding_window_view(_joined(hashes, part), length - part + 1).min(axis=1)
    of = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = np.flatnonzero(place + length <= sizes[of])
    return of[inside], place[inside], marks[inside], _joined(hashes, length)[inside]


def passages(text: str, places: Iterable[int], length: int) -> list[tuple[int, int]]:
    """(start, end) in characters of the passages made by the runs of ``length`` words that begin at ``places``."""
    words = list(WORD.finditer(text))
    starts = [word.start() for word in words] + [len(text)]

    def begins_sentence(at: int) -> bool:
        return at in (0, len(words)) or "\n" in text[words[at - 1].end() : starts[at]] or bool(SENTENCE_END.search(words[at - 1].group()))

    runs: list[list[int]] = []
    for place in sorted(places):
        if runs and place <= runs[-1][1]:
            runs[-1][1] = place + length
        else:
            runs.append([place, place + length])
    found = []
    for first, end in runs:
        few = range(min(TELLING_WORDS, length // 2))
        first = next((first + k for k in few if begins_sentence(first + k)), first)
        end = next((end - k for k in few if begins_sentence(end - k)), end)
        found.append((starts[first], starts[end]))
    return found


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for whole in batches:
        for start in range(0, whole.num_rows, TEXTS_PER_STEP):
            batch = whole.slice(start, TEXTS_PER_STEP)
            yield batch, [text or "" for text in batch.column("text").to_pylist()]


def _mark_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each mark once for neighbouring runs that share it, and again after ``length`` of them."""
    for batch, texts in _steps(batches):
        of, place, marks, _ = word_runs(texts, length)
        new = np.ones(len(of), dtype=bool)
        new[1:] = (of[1:] != of[:-1]) | (marks[1:] != marks[:-1])
        at = np.arange(len(of))
        kept = np.flatnonzero((at - np.maximum.accumulate(np.where(new, at, 0))) % length == 0)
        rows = pa.array(of[kept])
        columns = [batch.column("id").take(rows), batch.column("text_hash").take(rows), pa.array(marks[kept].view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "text_hash", "mark"])


def _run_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The runs whose mark is among the repeated ones, once for each text with all their places in order."""
    for batch, texts in _steps(batches):
        of, place, marks, digests = word_runs(texts, length)
        kept = np.flatnonzero(np.isin(marks.view(np.int64), batch.column("marks").flatten().to_numpy()))
        kept = kept[np.lexsort((digests[kept], of[kept]))]
        new = np.ones(len(kept), dtype=bool)
        new[1:] = (of[kept[1:]] != of[kept[:-1]]) | (digests[kept[1:]] != digests[kept[:-1]])
        ends = np.append(np.flatnonzero(new), len(kept)).astype(np.int32)
        rows = pa.array(of[kept[new]])
        places = pa.ListArray.from_arrays(pa.array(ends), pa.array(place[kept].astype(np.int32)))
        columns = [batch.column("id").take(rows), batch.column("text_hash").take(rows), places, pa.array(digests[kept[new]].view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "text_hash", "places", "digest"])


def remove_repeated_passages(documents: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """Add ``removed`` (array of start and end offsets, in characters) and ``kept_text`` to the documents.

    Null texts stay null.  Rows with the same id count as one document in
    which passages may repeat only once; rows without an id come first.
    Same-named input columns are replaced.
    """
    keep = [c for c in documents.columns if c not in ("removed", "kept_text")]
    rows = documents.select(*keep).withColumn("__hash", F.xxhash64("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = rows.select(F.col("doc_id").alias("id"), F.col("__hash").alias("text_hash"), "text")
    same_row = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__hash") == F.col("__text_hash"))
    row_key = [F.col("id").alias("__id"), F.col("text_hash").alias("__text_hash")]

    # A text names each run once and a mark seldom twice, so none of them has more than a small share of the rows.
    marks = texts.mapInArrow(partial(_mark_rows, length=least_words), f"id {id_type}, text_hash long, mark long").repartition("mark")
    first_copy = F.min(F.struct("id")).over(Window.partitionBy("mark", "text_hash"))
    marks = marks.withColumn("copy", ~F.col("id").eqNullSafe(first_copy["id"]))
    n_others = F.count(F.when(~F.col("copy"), 1)).over(Window.partitionBy("mark"))
    repeats = marks.withColumn("n", n_others).where("copy or n > 1").groupBy(*row_key)
    held = stored(repeats.agg(F.max("copy").alias("copy"), F.collect_set(F.when(~F.col("copy"), F.col("mark"))).alias("marks")), "passage_marks")
    copies = held.where("copy").select("__id", "__text_hash", F.lit(None).cast("array<int>").alias("__places"))

    runs = (
        rows.join(held.where("not copy"), same_row)
        .select(F.col("doc_id").alias("id"), F.col("__hash").alias("text_hash"), "text", "marks")
        .mapInArrow(partial(_run_rows, length=least_words), f"id {id_type}, text_hash long, places array<int>, digest long")
        .repartition("digest")
    )
    first = F.min(F.struct("id", "text_hash", F.get("places", F.lit(0)).alias("place"))).over(Window.partitionBy("digest"))
    in_first = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))
    later = F.filter("places", lambda place: place >= F.col("first.place") + least_words)
    repeated = (
        runs.withColumn("first", first)
        .select(*row_key, F.explode(F.when(in_first, later).otherwise(F.col("places"))).alias("place"))
        .groupBy("__id", "__text_hash")
        .agg(F.collect_set("place").alias("__places"))
    )
    spans = "array<struct<start:int,end:int>>"

    @F.udf(spans)
    def removed(text, places):
        if text is None:
            return None
        return passages(text, range(len(text.split()) - least_words + 1) if places is None else places, least_words)

    edges = F.concat(
        F.array(F.lit(0)), F.flatten(F.transform("__removed", lambda span: F.array(span["start"], span["end"]))), F.array(F.length("text"))
    )
    kept = F.transform(
        F.sequence(F.lit(0), F.size("__removed")),
        lambda i: F.substring(F.col("text"), F.get(F.col("__edges"), 2 * i) + 1, F.get(F.col("__edges"), 2 * i + 1) - F.get(F.col("__edges"), 2 * i)),
    )
    return (
        rows.join(repeated.unionByName(copies), same_row, "left")
        .withColumn("__removed", removed(F.when(F.col("__text_hash").isNotNull(), F.col("text")), "__places"))
        .withColumn("__edges", edges)
        .select(
            *keep,
            F.coalesce("__removed", F.array().cast(spans)).alias("removed"),
            F.when(F.col("__removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "")).alias("kept_text"),
        )
    )


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document: how many passages were removed, where they stood, and the text that stays."""
    cleaned = remove_repeated_passages(documents.select("doc_id", "text"))
    return cleaned.select("doc_id", F.size("removed").alias("n_removed"), "removed", F.col("kept_text").alias("text"))
