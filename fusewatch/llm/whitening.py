"""Whitening of embeddings: uncorrelated components of equal variance, fitted on distinct vectors.

Entries become whole numbers first, so sums over any number of rows are exact and don't depend on
how Spark deals the rows. The covariance is factored by pivoted Cholesky, and a one-sided Jacobi
iteration turns the columns of the triangular factor until they are orthogonal. Their squared
lengths are the eigenvalues and their directions the components. Working on the factor keeps small
eigenvalues accurate, which the covariance itself would blur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fusewatch.llm.common import stored
from fusewatch.session import ship_package
from fusewatch.sources.tables import read_table

#: Entries are counted in steps of 1 / STEPS, from ORIGIN on.
STEPS, ORIGIN = 64, 1_000_000
LARGEST = 2.0 ** 54
#: Vectors handled at once, and components that are returned.
ROWS, COMPONENTS = 4096, 16


@dataclass(frozen=True)
class Whitening:
    """A fitted transform of whole-number vectors with ``size`` entries.

    ``count`` distinct vectors have the sums ``sums``. ``components`` holds one unit vector per row,
    by falling ``eigenvalues``; ``trace`` is the total variance.
    """

    count: int
    sums: tuple[int, ...]
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Centred rows of ``x``, projected on the components and scaled to unit variance."""
        if not self.count:
            return np.zeros((len(x), 0))
        near = np.array([round(s / self.count) for s in self.sums], np.int64)
        rest = np.array([float(s - self.count * int(m)) for s, m in zip(self.sums, near)]) / self.count
        # A matrix product may round a row otherwise in another batch; this gives equal vectors equal results.
        return np.einsum("ij,kj->ik", (x - near).astype(np.float64) - rest, self.components / np.sqrt(self.eigenvalues)[:, None])


def whole_numbers(vector: Column) -> Column:
    """``vector`` as whole numbers, rounded down; NULL if it is NULL, empty or has a NULL or non-finite entry.

    Entries beyond ``LARGEST`` count as that.
    """
    def usable(c: Column) -> Column:
        return c.isNotNull() & (F.abs(c.cast("double")) < F.lit(float("inf")))

    def step(c: Column) -> Column:
        inside = F.greatest(F.least(c.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST))
        return F.floor(inside * STEPS) + F.lit(ORIGIN).cast("long")

    return F.when((F.size(vector) > 0) & F.forall(vector, usable), F.transform(vector, step))


def cholesky(v: np.ndarray) -> np.ndarray:
    """A factor of ``v`` with as many columns as its rank: ``v`` is the factor times its transpose.

    The largest remaining variance is eliminated first. The factor is triangular but for the order
    of its rows.
    """
    rest, columns = v.copy(), []
    least = len(v) * np.finfo(float).eps * max(v.diagonal().max(initial=0), 0)
    for _ in range(len(v)):
        k = int(rest.diagonal().argmax())
        if rest[k, k] <= least:
            break
        column = rest[:, k] / np.sqrt(rest[k, k])
        rest -= np.outer(column, column)
        rest[k], rest[:, k] = 0, 0
        columns.append(column)
    return np.array(columns).reshape(-1, len(v)).T


def orthogonal(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns turned against each other until all are orthogonal, longest first.

    Each round of a sweep turns disjoint pairs of columns at once; after all rounds every pair has met.
    """
    a = factor.T.copy()
    n = len(a)
    seats = np.arange(n + n % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(seats) - 1):
            p, q = seats[:len(seats) // 2], seats[len(seats) // 2:][::-1]
            real = (p < n) & (q < n)
            p, q = p[real], q[real]
            pp, qq, pq = (np.einsum("ij,ij->i", x, y) for x, y in ((a[p], a[p]), (a[q], a[q]), (a[p], a[q])))
            size = np.sqrt(pp * qq)
            off = np.divide(np.abs(pq), size, out=np.zeros_like(pq), where=size > 0)
            worst = max(worst, off.max(initial=0))
            turn = off > 1e-16
            p, q, pp, qq, pq = p[turn], q[turn], pp[turn], qq[turn], pq[turn]
            slope = (qq - pp) / (2 * pq)
            t = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.sqrt(1 + slope * slope))
            c = 1 / np.sqrt(1 + t * t)
            s = c * t
            a[p], a[q] = c[:, None] * a[p] - s[:, None] * a[q], s[:, None] * a[p] + c[:, None] * a[q]
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if worst < 1e-15 * np.sqrt(max(n, 1)):
            break
    return a[np.argsort(-np.einsum("ij,ij->i", a, a), kind="stable")].T


def _rows(batch: pa.RecordBatch, column: str) -> np.ndarray:
    lists = batch.column(column)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _products(vectors: DataFrame, count: int, sums: list[int]) -> list[list[int]]:
    """Sums of products of the entries, each less the nearest whole number to its mean."""
    near = np.array([round(s / count) for s in sums], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(near) + 1, len(near)), object)
        for batch in (b.slice(k, ROWS) for b in batches for k in range(0, len(b), ROWS)):
            x = _rows(batch, "x") - near
            # Products of doubles are exact below 2 ** 53 and several times faster than of integers.
            exact = len(x) * float(np.abs(x).max()) ** 2 < 1 << 53
            y = x.astype(np.float64 if exact else object)
            found = y.T @ y
            total[:-1] += found.astype(np.int64).astype(object) if exact else found
            total[-1] += x.sum(0) if exact else x.astype(object).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([list(map(str, r)) for r in total])],
                                         ["i", "row"])

    parts = vectors.select("x").mapInArrow(run, "i int, row array<string>")
    found = parts.select("i", F.posexplode("row").alias("j", "v")).groupBy("i", "j").agg(
        F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect()
    out = [[0] * len(near) for _ in range(len(near) + 1)]
    for r in found:
        out[r.i][r.j] = int(r.v)
    return out


def fit(vectors: DataFrame) -> Whitening:
    """Fit on the distinct vectors of the column ``x`` (array of long), which all have one length.

    Only sums come to the driver: one per pair of entries. Means are taken off before multiplying.
    Components without variance are left out, and no vectors give no components.
    """
    ship_package(vectors.sparkSession)
    totals = vectors.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(
        F.count("*").alias("n"), F.sum(F.col("v").cast("decimal(38,0)")).alias("s")).orderBy("i").collect()
    if not totals:
        return Whitening(0, (), np.zeros(0), np.zeros((0, 0)), 0.0)
    n, sums = totals[0].n, [int(r.s) for r in totals]
    *products, left = _products(vectors, n, sums)
    v = np.array([[(n * p - a * b) / (n * n) for p, b in zip(row, left)] for row, a in zip(products, left)])
    turned = orthogonal(cholesky(v))
    lengths = np.sqrt(np.einsum("ij,ij->j", turned, turned))
    return Whitening(n, tuple(sums), lengths ** 2, (turned / lengths).T, float(np.trace(v)))


def whiten(rows: DataFrame, model: Whitening, out: str = "whitened") -> DataFrame:
    """Add ``out`` to rows with a column ``x``: one number per component of ``model``. An ``out`` that was there is replaced."""
    ship_package(rows.sparkSession)
    rows = rows.drop(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, ROWS) for b in batches for k in range(0, len(b), ROWS)):
            found = model.whiten(_rows(batch, "x"))
            offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))],
                                             [*batch.schema.names, out])

    return rows.mapInArrow(run, rows.withColumn(out, F.lit(None).cast("array<double>")).schema)


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Add ``x``, the whole numbers of ``vector``, and drop rows without.

    Vectors of another length than most have are dropped too; of lengths equally frequent the
    greatest counts.
    """
    found = rows.withColumn("x", whole_numbers(F.col(vector))).where("x is not null")
    sizes = found.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    return found.where(F.size("x") == (sizes[0]["size"] if sizes else 0))


def unit_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: the greatest difference of an entry."""
    k = len(model.eigenvalues)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in (b.slice(j, ROWS) for b in batches for j in range(0, len(b), ROWS)):
            y = _rows(batch, "y")
            total += np.vstack([y.T @ y, y.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array(total.ravel()), pa.array(range(total.size))], ["v", "at"])

    if not k:
        return 0.0
    parts = whiten(vectors.select("x"), model, "y").select("y").mapInArrow(run, "v double, at long")
    found = np.array([r.v for r in parts.groupBy("at").agg(F.sum("v").alias("v")).orderBy("at").collect()]).reshape(-1, k)
    mean = found[-1] / model.count
    return float(np.abs(found[:-1] / model.count - np.outer(mean, mean) - np.eye(k)).max())


def leading(model: Whitening, most: int = COMPONENTS) -> Whitening:
    """``model`` with its first ``most`` components only."""
    return Whitening(model.count, model.sums, model.eigenvalues[:most], model.components[:most], model.trace)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading whitened components of every usable embedding, one row each.

    ``deviation`` is the squared distance from the mean in whole numbers, times the squared count of
    distinct vectors; NULL where it is too large for a long.
    """
    rows = usable_vectors(read_table(spark, tables_dir, "embeddings")).select("vec_id", "x")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    model = leading(fit(distinct))
    error = unit_error(distinct, model)
    n = F.lit(model.count).cast("long")
    off = F.zip_with("x", F.array(*(F.lit(s) for s in model.sums)).cast("array<decimal(38,0)>"),
                     lambda x, s: n.cast("decimal(19,0)") * x.cast("decimal(19,0)") - s)
    squares = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(
        d.try_cast("long"), d.try_cast("long"))))
    explained = F.array(*(F.lit(float(e / model.trace)) for e in model.eigenvalues)).cast("array<double>")
    out = whiten(rows.withColumn("deviation", squares), model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return out.select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                      F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
