"""Whitening of integer vectors along the directions in which they vary most.

The directions are the right singular vectors of the centred table X, found by Golub-Kahan-Lanczos bidiagonalisation: the
products Xv and Xᵀu alternate, each new vector is made orthogonal to all earlier ones, and the singular vectors of the
small bidiagonal matrix that results lead to those of X. Spark computes the products over all rows, block by block. A
left vector has an entry for each row and is never stored or collected: as it lies in the span of X, it is kept as the
short vector p with u = Xp. The driver only holds vectors as long as a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toxsurv.llm.common import saved


@dataclass
class Whitening:
    count: int  # vectors in the fit list
    sums: list[int]  # exact, one for each dimension
    components: np.ndarray  # component by dimension, unit length
    variances: np.ndarray
    explained: np.ndarray  # share of the whole variance
    identity_error: float = 0.0


def usable(vector: Column | str, largest: float = 2.0 ** 40) -> Column:
    """Whether a vector is not null or empty and all its entries are finite numbers below ``largest`` in size."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) < largest, F.lit(False))), F.lit(False))


def scaled(vector: Column | str, scale: int, offset: int) -> Column:
    """Entries as whole numbers: ``floor(scale * entry) + offset``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    """Vectors of a batch as a matrix of whole numbers."""
    column = batch.column("x")
    lengths = np.asarray(column.value_lengths())
    if len(lengths) and (lengths != lengths[0]).any():
        raise ValueError("vectors of different lengths can't be whitened together")
    return column.flatten().to_numpy().reshape(len(lengths), -1)


def _deviations(x: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    """``count`` times each entry less its dimension's sum, exactly: as Python integers where 64 bits may not do."""
    largest = max(abs(int(x.max())), abs(int(x.min())), 1) if x.size else 1
    if count * largest + max(map(abs, sums), default=0) < 1 << 62:
        return count * x - np.array(sums, np.int64)
    return count * x.astype(object) - np.array(sums, object)


def _summed(vectors: DataFrame, count: int, sums: list[int], products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all blocks of centred vectors of what ``products`` gives for each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = np.ravel(products((_deviations(_rows(batch), count, sums) / count).astype(float)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(len(total))), "total": pa.array(total)})

    found = vectors.mapInArrow(run, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    out = np.zeros(found.num_rows)
    out[found.column("place").to_numpy()] = found.column("total").to_numpy()
    return out


def _apart(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its parts along ``others``, which have unit length; twice, so that rounding leaves none."""
    for _ in range(2 if others else 0):
        basis = np.array(others)
        vector = vector - basis.T @ (basis @ vector)
    return vector


def bidiagonalise(gram: Callable[[np.ndarray], np.ndarray], width: int, wanted: int,
                  tolerance: float = 1e-15) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of a table X and their right singular vectors, as rows.

    ``gram(v)`` gives Xᵀ(Xv). Stops once the wanted values and vectors are settled to within ``tolerance`` of the largest,
    at the latest after ``width`` steps. Directions in which X has nothing are left out.
    """
    start = np.random.default_rng(0).standard_normal(width)
    right, left, back = [start / np.linalg.norm(start)], [], []  # v, p with u = Xp, and Xᵀu
    diagonal, above = [], []
    while True:
        v = right[-1]
        p, product = v, gram(v)
        for _ in range(2 if left else 0):  # Xv without its parts along earlier u
            along = np.array(back) @ p
            p, product = p - np.array(left).T @ along, product - np.array(back).T @ along
        length = np.sqrt(max(0.0, float(p @ product)))
        if length <= 1e-7 * max(diagonal, default=0.0) or length == 0:  # less is rounding: Xv lies in the span of earlier u
            break
        diagonal.append(length)
        left.append(p / length)
        back.append(product / length)
        rest = _apart(back[-1], right)
        step = float(np.linalg.norm(rest))
        small = np.diag(diagonal) + np.diag(above, 1)
        u, values, _ = np.linalg.svd(small)
        open_part = step * np.abs(u[-1, :wanted])
        if len(right) == width or step <= 1e-14 * values[0] or (len(values) >= wanted and (open_part <= tolerance * values[0]).all()):
            break
        above.append(step)
        right.append(rest / step)
    if not diagonal:
        return np.zeros(0), np.zeros((0, width))
    small = np.zeros((len(diagonal), len(right)))
    small[np.arange(len(diagonal)), np.arange(len(diagonal))] = diagonal
    small[np.arange(len(above)), np.arange(len(above)) + 1] = above
    _, values, rotation = np.linalg.svd(small, full_matrices=False)
    return values[:wanted], rotation[:wanted] @ np.array(right)


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Fit on all ``vectors`` (a column ``x`` of whole numbers); none without vectors.

    Gives fewer components where the vectors vary in fewer directions, and none where they are all equal.
    """
    totals = vectors.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("total"), F.count("*").alias("count")).orderBy("place").collect()
    if not totals:
        return None
    count, sums = totals[0]["count"], [int(row["total"]) for row in totals]
    if any(row["count"] != count for row in totals):
        raise ValueError("vectors of different lengths can't be whitened together")
    whole = _summed(vectors, count, sums, lambda x: np.array([np.square(x).sum()]))[0] / count
    values, directions = bidiagonalise(lambda v: _summed(vectors, count, sums, lambda x: x.T @ (x @ v)) / count, len(sums), components)
    fitted = Whitening(count, sums, directions, values ** 2, values ** 2 / whole if whole else values)
    if len(values):
        scale = directions.T / values

        def moments(x: np.ndarray) -> np.ndarray:
            w = x @ scale
            return np.concatenate([w.sum(0), np.ravel(w.T @ w)])

        sums_of = _summed(vectors, count, sums, moments) / count
        mean, square = sums_of[:len(values)], sums_of[len(values):].reshape(len(values), -1)
        fitted.identity_error = float(np.abs(square - np.outer(mean, mean) - np.eye(len(values))).max())
    return fitted


def apply_whitening(vectors: DataFrame, fitted: Whitening, id_col: str) -> DataFrame:
    """Each vector's id, its ``whitened`` coordinates, and its ``deviation`` (38 digits at most, else null).

    ``deviation`` is the exact sum over the dimensions of ``(count * x - sum)`` squared.
    """
    count, sums = fitted.count, fitted.sums
    scale = fitted.components.T / np.sqrt(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = _deviations(_rows(batch), count, sums)
            if apart.dtype != object and int(np.abs(apart).max()) ** 2 * apart.shape[1] >= 1 << 63:
                apart = apart.astype(object)
            squares = [Decimal(int(s)) if s < 10 ** 38 else None for s in (apart * apart).sum(1)]
            whitened = (apart / count).astype(float) @ scale
            ends = pa.array(np.arange(len(whitened) + 1, dtype=np.int32) * scale.shape[1])
            yield pa.RecordBatch.from_pydict({
                "row_id": batch.column("row_id"), "deviation": pa.array(squares, pa.decimal128(38, 0)),
                "whitened": pa.ListArray.from_arrays(ends, pa.array(np.ravel(whitened)))})

    rows = vectors.select(F.col(id_col).alias("row_id"), "x")
    kind = rows.schema["row_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"row_id {kind}, deviation decimal(38,0), whitened array<double>").withColumnRenamed("row_id", id_col)


def whitened_vectors(vectors: DataFrame, components: int = 8, scale: int = 1024, offset: int = 100_000, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """Whiten all vectors: one row for each vector and component.

    Entries first become whole numbers, ``floor(scale * entry) + offset``, so that sums and deviations are exact. Returns
    the id, ``component`` (from 1, by falling variance), ``n`` (vectors in the fit), ``deviation``, ``whitened`` (the
    coordinate, of mean 0 and variance 1), ``explained`` (the component's share of the variance) and ``identity_error``
    (how far the covariance of all coordinates is from the identity). Vectors that are null or empty, or hold null,
    non-finite or huge entries (2^40 or more once scaled), are left out; repeated rows count each time. Equal vectors
    only, or none, give no rows. Vectors of different lengths are an error. Other columns are not read.
    """
    whole = vectors.where(usable(vector_col, 2.0 ** 40 / scale)).select(F.col(id_col).alias(id_col), scaled(vector_col, scale, offset).alias("x"))
    whole = saved(whole)
    fitted = fit_whitening(whole, components)
    if fitted is None or not len(fitted.variances):
        fitted = Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
        whole = whole.limit(0)
    explained = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    rows = apply_whitening(whole, fitted, id_col)
    return rows.select(id_col, F.posexplode("whitened").alias("place", "whitened"), "deviation").select(
        id_col, (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
