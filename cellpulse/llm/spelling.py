"""Spelling variants: words that differ by one character, and the usual form of each.

A word with an end mark has one rotation for each place.  A rotation that
begins behind a character and ends before it is the same for all words that
differ in just that character, and it is a whole rotation of the word without
it.  So with all rotations sorted, words one replacement, insertion or deletion
apart stand together, and every such pair stands together exactly once.  At
most as many words as there are letters share a rotation.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.text import stored

#: Runs of Latin letters, once A-Z are in lower case.
LETTERS = re.compile("[a-zÀ-ÿ]+")

#: Stands at the end of every word and in none.
END = "$"

#: Rotations with more characters are sorted by their hash, so that a very long word does not grow to its square.
LONG = 100

#: Distinct words that a task counts before it passes them on.
COUNTED = 200_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column("raw"):
            counts.update(LETTERS.findall((text.as_py() or b"").lower().decode()))  # bytes: lower-cases A-Z only
            if len(counts) > COUNTED:
                yield counted()
                counts.clear()
    yield counted()


def count_words(documents: DataFrame) -> DataFrame:
    """(``word``, ``n``) for the runs of Latin letters in all texts, A-Z in lower case; null texts have none."""
    found = documents.select(F.col("text").cast("binary").alias("raw")).mapInArrow(_count_words, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """Every rotation of every word, with and without the character before its start.

    ``whole`` tells the first kind.  ``deletes`` tells the rotations that stand
    for deleting their character; in a row of equal ones only the first does.
    """
    word, length, at = F.col("word"), F.length("word"), F.col("at")

    def around(skipped: int) -> Column:
        """The word from behind place ``at`` and ``skipped`` characters, around the end to ``at``."""
        return F.concat(F.substring(word, at + skipped + 1, length), F.lit(END), F.substring(word, F.lit(1), at))

    repeats = (at > 0) & (F.substring(word, at, F.lit(1)) == F.substring(word, at + 1, F.lit(1)))
    without = F.when(at < length, F.struct(around(1).alias("rotation"), F.lit(False).alias("whole"), (~repeats).alias("deletes")))
    whole = F.struct(around(0).alias("rotation"), F.lit(True).alias("whole"), F.lit(False).alias("deletes"))
    placed = words.where(length > 0).select("word", "n", F.explode(F.sequence(F.lit(0), length)).alias("at"))
    found = placed.select("word", "n", F.explode(F.array(without, whole)).alias("turned")).where(F.col("turned").isNotNull())
    short = F.when(F.length("rotation") <= LONG, F.col("rotation")).otherwise(F.sha2(F.col("rotation").cast("binary"), 256))
    return found.select("word", "n", "turned.*").withColumn("rotation", short)


def _neighbours(rows: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
    """Neighbours of the words in whole groups of sorted rotations; ``starts`` holds where each group begins."""
    sizes = np.diff([*starts, rows.num_rows])
    starts, sizes = starts[sizes > 1], sizes[sizes > 1]
    start = np.repeat(starts, sizes)
    at = start + np.arange(len(start)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole, deletes = (rows.column(name).to_numpy(zero_copy_only=False) for name in ("whole", "deletes"))
    # The most frequent come first, and the word without the character last.
    last = start + np.repeat(sizes, sizes) - 1
    edited = last + 1 - start - whole[last]
    found = [(at, edited - 1, np.where(at == start, start + 1, start), ~whole[at] & (edited > 1))]  # one replaced
    found.append((at, np.ones_like(at), last, deletes[at] & whole[last]))  # one deleted
    if len(starts):
        held = deletes[at].astype(np.int64)
        groups = np.cumsum(sizes) - sizes
        first = np.minimum.reduceat(np.where(deletes[at], at, rows.num_rows), groups)
        found.append((starts + sizes - 1, np.add.reduceat(held, groups), first, whole[starts + sizes - 1] & (first < rows.num_rows)))  # one inserted
    own, near, best = (np.concatenate([part[k][part[3]] for part in found]) for k in range(3))
    own, best = pa.array(own), pa.array(best)
    columns = [rows.column("word").take(own), rows.column("n").take(own), pa.array(near.astype(np.int64)), rows.column("less").take(best), rows.column("word").take(best)]
    return pa.RecordBatch.from_arrays(columns, ["word", "n", "n_near", "less", "near"])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rotations group by group; the last group of a batch may go on in the next."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        rotation = rows.column("rotation")
        new = pc.not_equal(rotation.slice(1), rotation.slice(0, len(rotation) - 1)).to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.flatnonzero(new) + 1])
        rest = rows.slice(starts[-1])
        yield _neighbours(rows.slice(0, starts[-1]), starts[:-1])
    if rest is not None:
        yield _neighbours(rest, np.array([0]))


def near_words(words: DataFrame) -> DataFrame:
    """(``word``, ``n``, ``n_near``, ``best``) for words with others one character apart.

    ``best`` holds the most frequent of them as (``less``: its count below
    zero, ``near``); ties go to the first by code point.
    """
    turned = rotations(words).withColumn("less", -F.col("n"))
    in_order = turned.repartition("rotation").sortWithinPartitions("rotation", "whole", "less", "word")
    found = in_order.mapInArrow(_scan, "word string, n long, n_near long, less long, near string")
    return found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``): the last word reached from each by following ``form``.

    ``forms`` holds only words with a form, and no circle.  Every round doubles
    the steps taken.
    """
    current = stored(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        ahead = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        current = stored(current.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        if current.where("moved").isEmpty():
            return current.drop("moved")
        current = current.drop("moved")


def spelling_variants(documents: DataFrame, least_chars: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """The words of all texts with their usual forms.

    Words are runs of Latin letters with at least ``least_chars`` characters
    that occur at least ``least_count`` times.  A word's ``form`` is the most
    frequent word one character apart, if that is at least ``times`` (2 or
    more) times as frequent; else null.  ``root`` is where the forms lead in
    the end.  ``n_near`` counts the words one character apart, ``form_n`` is
    the form's count.
    """
    words = stored(count_words(documents).where((F.length("word") >= least_chars) & (F.col("n") >= least_count)), "word_counts")
    usual = -F.col("best.less") >= times * F.col("n")
    near = near_words(words).select(
        "word", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")
    )
    near = stored(near, "near_words")
    return (
        words.join(near, "word", "left")
        .join(roots(near.where(F.col("form").isNotNull())), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
