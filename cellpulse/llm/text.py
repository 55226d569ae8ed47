"""Shared text expressions and the store for intermediate tables."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.session import run_id, work_dir
from cellpulse.sources import store

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CHARS = " \t\n\x0b\f\r"
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: A table with at most this many rows may be broadcast.
BROADCAST_ROWS = 100_000


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the fast built-in ``lower``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(translated)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null, empty or blank text."""
    trimmed = F.trim(text, F.lit(SPACE_CHARS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE)).otherwise(F.array().cast("array<string>"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once for each row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back, so that later
    steps neither repeat its work nor depend on the executors that did it."""
    return store.publish_and_read(df, f"{work_dir(df.sparkSession)}/llm/{name}-{run_id()}")


def small(df: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast only if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
