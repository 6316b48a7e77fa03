"""Whitened principal components of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The matrix X has one centred row for each distinct vector. Starting from a random v, its
products u = Xv and Xᵀu alternate; each new u and v is made orthogonal to all earlier ones.
In these two bases X is a small bidiagonal matrix, whose singular values and vectors give
the deviations and the components of X.

X is never held in one place. The rows of u belong to those of X, so both products are one
pass over the written rows: each task multiplies its rows, and only sums of the vectors'
length leave it. An earlier u is known by the w with u = Xw, so its inner products with a new
one come from the same sums. The driver holds a few dozen vectors, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starmart.sources.store import materialize

CONVERGED = 1e-14  # rest of a component's products, as a share of the largest singular value
NOTHING = 1e-7  # singular values below this share can't be told from rounding


def usable(vector: Column) -> Column:
    """True for vectors with entries that are all there and finite."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(F.forall(vector, finite), F.lit(False))


def in_steps(vector: Column, steps: int) -> Column:
    """The entries as whole numbers of steps of 1 / ``steps``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def matrix(lists: pa.Array) -> np.ndarray:
    """A list column of equally long lists as a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def summed(rows: DataFrame, work: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``work`` over all parts of the one-column table ``rows``; ``work`` returns a short vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = work(matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "value": total})

    parts = rows.mapInArrow(run, f"place int, value {kind}")
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    return found["value"].to_numpy()


def without(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``vector`` made orthogonal to an orthonormal ``basis``; twice, as once leaves rounding errors."""
    for _ in range(2 if basis else 0):
        vector = vector - np.array(basis).T @ (np.array(basis) @ vector)
    return vector


def bidiagonalised(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X and their right vectors (rows), ``wanted`` or as many as there are.

    ``product`` returns XᵀXv for a vector of length ``size``.
    """
    random = np.random.default_rng(20250301)
    fresh = lambda: (x := without(random.standard_normal(size), vs)) / np.linalg.norm(x)
    vs: list[np.ndarray] = []
    ws: list[np.ndarray] = []  # u = Xw
    backs: list[np.ndarray] = []  # Xᵀu
    columns: list[np.ndarray] = []  # of the small matrix UᵀXV
    v = fresh()
    while True:
        vs.append(v)
        w, back = v, product(v)
        shares = np.zeros(len(ws))
        for _ in range(2 if ws else 0):
            more = np.array(ws) @ back
            w, back, shares = w - np.array(ws).T @ more, back - np.array(backs).T @ more, shares + more
        length = np.sqrt(max(0.0, w @ back))
        largest = max([length, *(np.abs(c).max() for c in columns)])
        new = length > NOTHING * largest
        columns.append(np.append(shares, length) if new else shares)
        if new:
            ws.append(w / length)
            backs.append(back / length)
        small = np.zeros((len(ws), len(vs)))
        for k, column in enumerate(columns):
            small[: len(column), k] = column
        left, values, right = np.linalg.svd(small, full_matrices=False) if len(ws) else (np.zeros((0, 0)), np.zeros(0), np.zeros((0, len(vs))))
        rest = without(backs[-1], vs) if new else np.zeros(size)
        further = np.linalg.norm(rest)
        ends = len(vs) == size
        exhausted = not new or further <= NOTHING * largest
        settled = len(values) >= wanted and not exhausted and (further * np.abs(left[-1, :wanted]) <= CONVERGED * values[0]).all()
        if ends or settled:
            held = values > NOTHING * values[0] if len(values) else values > 0
            return values[held][:wanted], (right @ np.array(vs))[held][:wanted]
        # What the vectors so far span is closed: go on outside of it, as equal values may hide there.
        v = fresh() if exhausted else rest / further


def whiten(vectors: DataFrame, vector_col: str = "embedding", components: int = 4, steps: int = 256) -> DataFrame:
    """The rows of ``vectors`` that have a usable vector, with n, deviation, whitened, explained and identity_error.

    Entries are taken in whole ``steps`` of 1/256, rounded down. Components are fitted on the
    ``n`` distinct vectors of these, so copies carry no weight. ``whitened`` has the coordinate
    on each component, by falling variance, in standard deviations; ``explained`` the
    components' shares of the variance. ``deviation`` is the exact squared distance from the
    mean, times n squared, or null where that exceeds a long. ``identity_error`` is the
    largest error of the whitened vectors' covariance.

    Vectors that are null, empty or hold null or non-finite entries are left out, and so are
    those of another length than most have. There are fewer components if the vectors vary in
    fewer directions, none if all are equal. Columns named as the new ones are replaced.
    """
    good = vectors.where(usable(F.col(vector_col)))
    sizes = good.groupBy(F.size(vector_col).alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("size")).take(1)
    size = sizes[0]["size"] if sizes else 0
    good = good.where(F.size(vector_col) == size).withColumn("_x", in_steps(F.col(vector_col), steps))
    fit = materialize(good.select("_x").distinct(), "distinct_vectors")
    totals = summed(fit, lambda x: np.append(x.sum(axis=0), len(x)), "long") if sizes else np.array([0])
    sums, n = totals[:-1], int(totals[-1])
    mean = sums / max(1, n)

    def product(v: np.ndarray) -> np.ndarray:
        return summed(fit, lambda x: (c := x - mean).T @ (c @ v))

    spread = summed(fit, lambda x: np.array([((x - mean) ** 2).sum()]))[0] if sizes else 0.0
    values, directions = bidiagonalised(product, size, min(components, size)) if spread > 0 else (np.zeros(0), np.zeros((0, size)))
    scaled = directions.T * (np.sqrt(n) / values)
    explained, error = (values**2 / spread).tolist() if spread > 0 else [], 0.0
    if len(values):
        width = len(values)
        products = summed(fit, lambda x: np.append((z := (x - mean) @ scaled).T @ z, z.sum(axis=0)))
        centre = products[width * width :] / n
        error = float(np.abs(products[: width * width].reshape(width, width) / n - np.outer(centre, centre) - np.eye(width)).max())

    @arrow_udf("deviation long, whitened array<double>")
    def projected(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            x = matrix(lists) if len(lists) else np.zeros((0, size), dtype=np.int64)
            far = (n * x.astype(float) - sums) ** 2
            fits = far.sum(axis=1) < 2.0**62
            exact = ((n * x - sums) ** 2).sum(axis=1)
            flat = pa.array(((x - mean) @ scaled).ravel(), pa.float64())
            places = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(values))
            yield pa.StructArray.from_arrays(
                [pa.array(exact, mask=~fits), pa.ListArray.from_arrays(places, flat)], names=["deviation", "whitened"])

    added = ("n", "deviation", "whitened", "explained", "identity_error")
    kept = [F.col(f"`{c}`") for c in vectors.columns if c not in added]
    done = good.withColumn("_p", projected("_x"))
    return done.select(*kept, F.lit(n).cast("long").alias("n"), "_p.deviation", "_p.whitened",
                       F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
