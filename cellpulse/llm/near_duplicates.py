"""Near-duplicate documents by min-max hashing.

A document is its set of word shingles.  Under each hash function both the
smallest and the largest value of the set are kept: both agree between two sets
with a probability equal to their similarity, so half the hash functions give a
signature of the same length with less variance.  Sets that agree on a whole
band of signature values meet in a bucket.

Equal sets are merged first.  The buckets with the same smallest member form a
group, and within a group the full sets are compared, so a large group of
copies never becomes a list of pairs: a task reports, for each set, only the
root of its component.  Groups too large for a task are cut into blocks; then
the sets that are not linked to the group's pivot are compared with all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.components import connected
from cellpulse.llm.text import ascii_lower, small, stored, words

#: Hash functions; each gives two signature values.
HASHES = 60

#: Of the pairs that are just similar enough, at most this share has no band in common.
MISSED = 1 / 10_000

#: Sets compared by one task.
BLOCK = 1_000

#: Shingles hashed at a time.
SHINGLES_PER_STEP = 400_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(7)
_MULTIPLIERS = _random.integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 62, HASHES, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _ODD
    return values ^ (values >> np.uint64(29))


def shingle_set(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """The distinct shingles of ``length`` words as sorted 64-bit hashes; fewer words make one shingle."""
    hashes = word_hashes.view(np.uint64)
    length = min(length, len(hashes))
    if not length:
        return hashes
    found = np.full(len(hashes) - length + 1, length, dtype=np.uint64)
    for at in range(length):
        found = _mixed(found + hashes[at : len(hashes) - length + 1 + at])
    return np.unique(found)


def band_width(percent: int) -> int:
    """Signature values in a band: as many as ``MISSED`` allows at this similarity, as wider bands bring fewer unlike sets together."""
    values = 2 * HASHES
    widths = [width for width in range(1, HASHES + 1) if values % width == 0]
    return max((width for width in widths if (1 - (percent / 100) ** width) ** (values // width) <= MISSED), default=1)


def band_keys(sets: list[np.ndarray], width: int) -> np.ndarray:
    """For each non-empty set, one key per band of its min-max signature."""
    shingles = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    signature = np.empty((len(sets), 2 * HASHES), dtype=np.uint64)
    for k in range(HASHES):
        hashed = (shingles * _MULTIPLIERS[k] + _OFFSETS[k]) >> np.uint64(20)
        signature[:, 2 * k] = np.minimum.reduceat(hashed, starts)
        signature[:, 2 * k + 1] = np.maximum.reduceat(hashed, starts)
    bands = signature.reshape(len(sets), -1, width)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for k in range(width):
        keys = _mixed(keys + bands[:, :, k])
    return keys.view(np.int64)


def _sets(batch: pa.RecordBatch, length: int) -> list[np.ndarray]:
    return [shingle_set(row.values.to_numpy(), length) for row in batch.column("word_hashes")]


def _digests(sets: list[np.ndarray]) -> list[bytes]:
    return [blake2b(found.tobytes(), digest_size=16).digest() for found in sets]


def _sign(batches: Iterator[pa.RecordBatch], length: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = _sets(batch, length)
        keys: list = [[] for _ in sets]
        full = [k for k, found in enumerate(sets) if len(found)]
        while full:
            ends = np.cumsum([len(sets[k]) for k in full])
            step = full[: 1 + int(np.searchsorted(ends, SHINGLES_PER_STEP))]
            for k, row in zip(step, band_keys([sets[k] for k in step], width)):
                keys[k] = row
            full = full[len(step) :]
        columns = [pa.array(_digests(sets), pa.binary()), pa.array([len(x) for x in sets], pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
        kept = [batch.column("id"), batch.column("text_hash")]
        yield pa.RecordBatch.from_arrays([*kept, *columns], ["id", "text_hash", "set_id", "n_shingles", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [found.tobytes() for found in _sets(batch, length)]
        yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array(sets, pa.binary())], ["set_id", "shingles"])


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its component; sets are linked at ``percent`` similarity or more.

    Starts at each set not reached yet and follows links to unreached sets,
    counting common shingles through an index from shingles to sets.
    """
    sizes = np.array([len(found) for found in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    by_code = np.argsort(codes, kind="stable")
    holders = owner[by_code]
    first = np.searchsorted(codes[by_code], np.arange(codes.max(initial=0) + 2))
    starts = np.cumsum([0, *sizes])
    root = np.full(len(sets), -1)
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed], reached = seed, [seed]
        while reached:
            at = reached.pop()
            own = codes[starts[at] : starts[at + 1]]
            counts = first[own + 1] - first[own]
            places = np.arange(counts.sum()) + np.repeat(first[own] - np.cumsum(counts) + counts, counts)
            common = np.bincount(holders[places], minlength=len(sets))
            linked = np.flatnonzero((100 * common >= percent * (sizes + sizes[at] - common)) & (root < 0))
            root[linked] = seed
            reached.extend(linked.tolist())
    return root


def _link(table: pa.Table, percent: int) -> pa.Table:
    ids = table.column("set_id").to_pylist()
    root = link_sets([np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()], percent)
    pivot = table.column("pivot").to_pylist()
    to_pivot = root == (root[ids.index(pivot[0])] if pivot[0] in ids else -1)
    columns = {"pivot": pivot, "set_id": ids, "root": [ids[k] for k in root], "to_pivot": to_pivot.tolist()}
    return pa.table([pa.array(x, pa.binary() if name != "to_pivot" else pa.bool_()) for name, x in columns.items()], list(columns))


LINKED = "pivot binary, set_id binary, root binary, to_pivot boolean"


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", length: int = 5, percent: int = 80) -> DataFrame:
    """(id, ``text_hash``, ``n_shingles``, ``component_id``) for every row of ``documents``.

    Documents whose sets of ``length``-word shingles are at least ``percent``
    similar are linked; ``component_id`` is the smallest id that can be
    reached.  Texts without words have no shingles and no links.  A row without
    an id can link others; its own ``component_id`` is null only if it reaches no id.
    Equal rows get equal results.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    word_hashes = F.transform(words(ascii_lower(F.col("text"))), lambda word: F.xxhash64(word)).alias("word_hashes")
    id_type = documents.schema[id_column].dataType.simpleString()
    signed = stored(
        texts.select("id", "text_hash", word_hashes).mapInArrow(
            partial(_sign, length=length, width=band_width(percent)), f"id {id_type}, text_hash long, set_id binary, n_shingles long, bands array<long>"
        ),
        "signatures",
    )
    sets = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("id", "text_hash")).alias("example"), F.first("bands").alias("bands")
    )
    banded = stored(sets.select("set_id", "example", F.explode("bands").alias("band")), "bands")
    buckets = banded.groupBy("band").agg(F.min("set_id").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(banded.join(buckets, "band").select("pivot", "set_id", "example").distinct(), "bucket_members")

    blocks = members.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own_block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = members.join(blocks, "pivot").select(
        "pivot",
        "set_id",
        "blocks",
        F.explode(F.when(F.col("set_id") == F.col("pivot"), every_block).otherwise(F.array(own_block))).alias("block"),
    )
    examples = members.groupBy("set_id").agg(F.first("example").alias("example")).select("set_id", "example.*")
    # A merge join at every size: the plan, and what it writes, then grow evenly with the documents.
    full = stored(
        texts.join(examples.withColumnRenamed("id", "__id").hint("merge"), ["text_hash"])
        .where(F.col("id").eqNullSafe(F.col("__id")))
        .select("set_id", word_hashes)
        .mapInArrow(partial(_full_sets, length=length), "set_id binary, shingles binary"),
        "shingle_sets",
    )

    def link(table: pa.Table) -> pa.Table:
        return _link(table, percent)

    linked = stored(placed.join(full, "set_id").groupBy("pivot", "block").applyInArrow(link, LINKED), "set_links")
    links = linked.select(F.col("set_id").alias("a"), F.col("root").alias("b"))

    split = placed.where("blocks > 1")
    apart = linked.where(~F.col("to_pivot")).select("pivot", "set_id").join(blocks.where("blocks > 1"), "pivot")
    if not apart.isEmpty():
        slices = apart.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("slices"))
        own_slice = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("slices")).cast("int")
        left = apart.join(slices, "pivot").select("pivot", "set_id", F.explode(every_block).alias("block"), own_slice.alias("slice"))
        right = split.join(slices, "pivot").select(
            "pivot", "set_id", "block", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
        )
        tiles = left.union(right).distinct().join(full, "set_id").groupBy("pivot", "block", "slice")
        across = tiles.applyInArrow(link, LINKED)
        links = links.union(across.select("set_id", "root"))

    roots = connected(links).withColumnRenamed("node", "set_id")
    rooted = signed.drop("bands").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    rooted = stored(rooted.drop("set_id"), "set_roots")
    least = rooted.where("n_shingles > 0").groupBy("root").agg(F.min("id").alias("least"))
    component = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("id"))
    return rooted.join(least, "root", "left").select(
        F.col("id").alias(id_column), "text_hash", "n_shingles", component.alias("component_id")
    )


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """Per document its group of near copies: three-word shingles, similarity 0.85."""
    found = near_duplicates(documents.select("doc_id", "text"), length=3, percent=85)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near copies of others: of each group the smallest id stays.

    Five-word shingles, similarity 0.8.  Texts without words stay.  Rows are
    told apart by id and text: a document that shares its id with a near copy
    stays, and of rows equal in both one stays.  A row without an id goes if a
    near copy has one.
    """
    found = near_duplicates(documents.select("doc_id", "text")).where("n_shingles > 0")
    least = F.col("doc_id").eqNullSafe(F.col("component_id"))
    counted = found.groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__of")).agg(F.count("*").alias("n"), F.bool_or(least).alias("least"))
    listed = stored(counted.where("n > 1 OR NOT least"), "near_copies")
    rows = documents.withColumn("__hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__hash") == F.col("__of"))
    kept = rows.join(small(listed), same, "left_anti")
    repeated = listed.where("least")
    if not repeated.isEmpty():
        kept = kept.union(rows.join(small(repeated), same, "left_semi").dropDuplicates(["doc_id", "__hash"]))
    return kept.select(*documents.columns)
