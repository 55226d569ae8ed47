"""Whitening of vectors: uncorrelated components of unit variance, the widest first.

The scatter matrix of the centred vectors is small whatever their number, and
is factored by a pivoted Cholesky decomposition.  Jacobi rotations then make
the columns of that triangular factor orthogonal: the squares of their lengths
are the variances, and the columns at unit length are the components.  Working
on the factor keeps small variances exact, which squaring would lose.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.text import stored

EPSILON = float(np.finfo(float).eps)

#: A dimension follows from others if they leave less than this share of its variance, which rounding alone can do.
DEPENDENT = 1e-11

#: Whole numbers up to here are exact in double precision.
EXACT = 1 << 53


@dataclass(frozen=True)
class Whitening:
    """``count`` vectors with the given ``sums`` in each dimension; one column of ``components`` per entry of ``variances``."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray, most: int) -> np.ndarray:
        return (vectors - self.sums / self.count) @ self.components[:, :most] / np.sqrt(self.variances[:most])


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix``: each column starts at the row with most variance left.

    With the rows in the order of these pivots the factor is triangular.  It
    has as many columns as the matrix has rank.
    """
    left, columns, pivots = matrix.diagonal().copy(), np.zeros((len(matrix), 0)), []
    enough = DEPENDENT * left
    while (free := np.where(left > enough, left, 0)).any():
        pivot = int(np.argmax(free))
        column = (matrix[:, pivot] - columns @ columns[pivot]) / np.sqrt(left[pivot])
        column[pivots] = 0
        column[pivot] = np.sqrt(left[pivot])
        columns = np.column_stack([columns, column])
        left -= column**2
        pivots.append(pivot)
        left[pivots] = 0
    return columns


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor rotated until its columns are orthogonal, the longest first.

    A sweep meets every pair of columns once.  It goes in steps of disjoint
    pairs, whose rotations are applied together.
    """
    columns = factor.copy()
    n = columns.shape[1]
    seats = np.arange(n + n % 2)
    for _ in range(sweeps if n > 1 else 0):
        worst = 0.0
        for _ in range(len(seats) - 1):
            left, right = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            real = (left < n) & (right < n)
            a, b = columns[:, left[real]], columns[:, right[real]]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            off = np.abs(ab) / np.sqrt(aa * bb)
            worst = max(worst, off.max(initial=0))
            turn = off > EPSILON
            ratio = (bb - aa) / (2 * np.where(turn, ab, 1))
            tangent = np.where(turn, np.where(ratio >= 0, 1, -1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, left[real]] = cosine * (a - tangent * b)
            columns[:, right[real]] = cosine * (b + tangent * a)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst <= 8 * EPSILON:
            break
    return columns[:, np.argsort(-(columns**2).sum(axis=0), kind="stable")]


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The batch's vectors as one matrix for each length, with the places of its rows."""
    lists = batch.column("vector")
    lengths = lists.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, lists.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), length)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, list] = {}
    for batch in batches:
        for rows, vectors in _by_length(batch):
            count, total = found.get(vectors.shape[1], (0, 0.0))
            found[vectors.shape[1]] = (count + len(rows), total + vectors.sum(axis=0))
    for length, (count, total) in found.items():
        yield _entries(length, [[count], total])


def _products(batches: Iterator[pa.RecordBatch], project) -> Iterator[pa.RecordBatch]:
    """Entries of the summed outer products of the projected vectors."""
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, vectors in _by_length(batch):
            centred = project(vectors)
            found[vectors.shape[1]] = found.get(vectors.shape[1], 0.0) + centred.T @ centred
    for length, products in found.items():
        yield _entries(length, products)


def _entries(length: int, rows) -> pa.RecordBatch:
    at = [(i, j) for i, row in enumerate(rows) for j in range(len(row))]
    i, j = zip(*at) if at else ((), ())
    columns = [pa.array([length] * len(at), pa.int64()), pa.array(i, pa.int64()), pa.array(j, pa.int64()), pa.array(np.concatenate([*map(np.asarray, rows), []]), pa.float64())]
    return pa.RecordBatch.from_arrays(columns, ["length", "i", "j", "value"])


def _collected(vectors: DataFrame, add_up) -> dict[int, dict[tuple[int, int], float]]:
    """One small table of entries for each vector length."""
    found: dict[int, dict] = {}
    entries = vectors.mapInArrow(add_up, "length long, i long, j long, value double")
    for row in entries.groupBy("length", "i", "j").agg(F.sum("value").alias("value")).collect():
        found.setdefault(row["length"], {})[row["i"], row["j"]] = row["value"]
    return found


def _matrix(entries: dict[tuple[int, int], float]) -> np.ndarray:
    side = max(i for i, _ in entries) + 1
    return np.array([[entries[i, j] for j in range(side)] for i in range(side)])


def fit_whitening(vectors: DataFrame) -> dict[int, Whitening]:
    """A model for each length of the arrays in ``vector`` (double, no nulls, not empty), over all rows.

    Vectors of whole numbers have exact ``sums`` as long as these stay below
    2 to the power of 53.  Dimensions without variance, and ones that follow
    from others, leave fewer components.
    """
    centres = {}
    for length, entries in _collected(vectors, _sums).items():
        centres[length] = int(entries[0, 0]), np.array([entries[1, j] for j in range(length)])

    def centred(rows: np.ndarray) -> np.ndarray:
        count, sums = centres[rows.shape[1]]
        return rows - sums / count

    models = {}
    for length, entries in _collected(vectors, partial(_products, project=centred)).items():
        count, sums = centres[length]
        covariance = _matrix(entries) / count
        columns = orthogonal_columns(pivoted_cholesky(covariance))
        variances = (columns**2).sum(axis=0)
        models[length] = Whitening(count, sums, columns / np.sqrt(variances), variances, float(covariance.trace()))
    return models


def identity_errors(vectors: DataFrame, models: dict[int, Whitening], most: int) -> dict[int, float]:
    """For each vector length, how far the whitened vectors' covariance is from the identity in its worst entry."""

    def whitened(rows: np.ndarray) -> np.ndarray:
        return models[rows.shape[1]].apply(rows, most)

    found = _collected(vectors, partial(_products, project=whitened))
    covariances = {length: _matrix(entries) / models[length].count for length, entries in found.items() if entries}
    return {length: float(np.abs(x - np.eye(len(x))).max()) for length, x in covariances.items()}


def _deviations(vectors: np.ndarray, model: Whitening) -> list[int | None]:
    """Sum of squares of count * vector - sums for whole numbers; None beyond 64 bits."""
    if model.count * np.abs(vectors).max(initial=0) >= EXACT or np.abs(model.sums).max(initial=0) >= EXACT:
        return [None] * len(vectors)
    apart = model.count * vectors - model.sums
    fits = (apart**2).sum(axis=1) < 9.2e18
    exact = (np.where(fits[:, None], apart, 0).astype(np.int64) ** 2).sum(axis=1)
    return [value if ok else None for value, ok in zip(exact.tolist(), fits.tolist())]


def _whiten(batches: Iterator[pa.RecordBatch], models: dict[int, Whitening], errors: dict[int, float], most: int) -> Iterator[pa.RecordBatch]:
    names = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    for batch in batches:
        for rows, vectors in _by_length(batch):
            model = models[vectors.shape[1]]
            values = model.apply(vectors, most)
            count = values.shape[1]
            columns = [
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(values.size, model.count)),
                pa.array([value for value in _deviations(vectors, model) for _ in range(count)], pa.int64()),
                pa.array(values.ravel()),
                pa.array(np.tile(model.variances[:count] / model.total_variance if count else [], len(rows)), pa.float64()),
                pa.array(np.full(values.size, errors.get(vectors.shape[1], 0.0))),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(np.repeat(rows, count))), *columns], ["id", *names])


def whitened_vectors(vectors: DataFrame, most: int = 4, steps: int = 256, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The first ``most`` whitened components of every vector, one row for each.

    Entries are first rounded down to whole numbers of ``1 / steps``; the model
    is fitted to every distinct vector of them once, so copies carry no weight.
    Vectors that are null or empty, or hold a null or non-finite entry, take no
    part.  Vectors of different lengths have models of their own.  Where fewer
    directions vary, there are fewer components: none for a single vector.
    Rows with the same id stay apart; other columns are left out.

    Columns: the id; ``component`` from 1; ``n``, the distinct vectors;
    ``deviation``, the squared distance of ``n`` times the vector from the sum
    of all (null if it needs more than 64 bits); ``whitened``; ``explained``,
    the component's share of the variance; ``identity_error``.
    """
    values = F.col(vector).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))) & (F.size(vector) > 0)
    whole = F.transform(values, lambda x: F.floor(x * steps).cast("double") + 0)
    rows = vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(id_column).alias("id"), whole.alias("vector"))
    distinct = stored(rows.select("vector").distinct(), "distinct_vectors")
    models = fit_whitening(distinct)
    errors = identity_errors(distinct, models, most)
    id_type = vectors.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.mapInArrow(partial(_whiten, models=models, errors=errors, most=most), schema).withColumnRenamed("id", id_column)
