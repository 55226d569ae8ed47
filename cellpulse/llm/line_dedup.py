"""Removal of lines that many documents repeat, by levelled sorted runs of line hashes.

Line hashes arrive in batches.  A batch becomes a sorted run: one row for each
distinct line with the number of documents holding it and the last of them.
When a level holds ``fan_in`` runs they are merged into one run of the next
level, so n batches leave only about log(n) runs and every hash is rewritten
about log(n) times.  A repeated line stays in the last document that holds it,
which any later batch may change.  So the line hashes are joined with the runs
once, after the last batch, and the documents keep all lines that this join
does not name.

Lines are compared by 128 bits of hash, after stripping white space at both
ends and lower-casing A-Z.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.text import SPACE_CHARS, ascii_lower, let, stored

HASH = ["k1", "k2"]


def line_key(line: Column) -> Column:
    return ascii_lower(F.trim(line, F.lit(SPACE_CHARS)))


def split_lines(text: Column) -> Column:
    """Lines of a text; null and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """What earlier batches held: sorted runs by level, merged as levels fill up."""

    def __init__(self, fan_in: int = 3):
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (``doc``, ``k1``, ``k2``).  A document's lines must all be in one batch."""
        once = lines.select("doc", *HASH).distinct()
        self._store(once.groupBy(*HASH).agg(F.count("*").alias("docs"), F.max("doc").alias("last_doc")), 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions(*HASH), f"line_run_{level}"))
        if len(self.levels[level]) == self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._store(self._merged(full), level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy(*HASH).agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))

    def repeated(self, min_docs: int) -> DataFrame | None:
        """Lines held by at least ``min_docs`` documents, or None before the first batch."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("docs") >= min_docs) if runs else None


def drop_repeated_lines(
    documents: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4, fan_in: int = 3
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text`` to a table with ``doc_id`` and ``text``.

    A line whose key has at least ``min_chars`` characters and stands in at
    least ``min_docs`` documents stays only in the document with the largest
    id.  Rows with the same id count as one document, and so do all rows
    without an id, which come before every other.  Same-named input columns
    are replaced.
    """
    keep = [c for c in documents.columns if c not in ("n_lines", "n_dropped", "kept_text")]
    identified = documents.select(*keep).withColumn("__text_hash", F.xxhash64("text"))
    keyed = identified.select(
        "doc_id", F.col("__text_hash").alias("text_hash"), F.posexplode(split_lines(F.col("text"))).alias("line_no", "line")
    ).withColumn("key", line_key(F.col("line")))
    lines = stored(
        keyed.where(F.length("key") >= min_chars).select(
            F.struct(F.col("doc_id").isNotNull().alias("named"), "doc_id").alias("doc"),
            "text_hash",
            "line_no",
            F.xxhash64("key").alias("k1"),
            F.xxhash64(F.lit(1), "key").alias("k2"),
        ),
        "line_hashes",
    )
    runs = LineRuns(fan_in)
    for batch in range(batches):
        runs.add(lines.where(F.pmod(F.xxhash64("doc"), F.lit(batches)) == batch))
    extra = (
        lines.join(runs.repeated(min_docs), HASH)
        .where(F.col("doc") != F.col("last_doc"))
        .groupBy("doc", F.col("text_hash").alias("__hash"))
        .agg(F.collect_set("line_no").alias("__extra"))
        .select(F.col("doc.doc_id").alias("__doc_id"), "__hash", "__extra")
    )
    all_lines = split_lines(F.col("text"))

    def without_extra(found: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(found) - 1), F.col("__extra"))
        return F.array_join(F.transform(stay, lambda i: found[i]), "\n")

    same_row = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.col("__text_hash") == F.col("__hash"))
    return identified.join(extra, same_row, "left").select(
        *keep,
        F.size(all_lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("__extra"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("__extra").isNull(), F.coalesce("text", F.lit("")))
        .otherwise(let(all_lines, without_extra))
        .alias("kept_text"),
    )


def line_dedup_digests(documents: DataFrame) -> DataFrame:
    """Per document: lines, dropped lines and the SHA-256 of the text that stays."""
    kept = drop_repeated_lines(documents.select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with their repeated lines removed, in their own columns."""
    kept = drop_repeated_lines(documents)
    return kept.select(*[F.when(F.col("text").isNotNull(), F.col("kept_text")).alias(c) if c == "text" else c for c in documents.columns])
