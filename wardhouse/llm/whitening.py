"""Whiten embeddings: turn them so that their components are uncorrelated and have variance 1.

The covariance is never formed from raw products.  Every task keeps spectra
(eigenvalues and eigenvectors of the scatter around the mean) and updates them
vector by vector: a centred vector adds a rank-one term, whose new eigenvalues
are the roots of a secular equation between the old ones.  Spectra of different
tasks are combined the same way, one weighted eigenvector at a time.  A last
pass over all vectors projects the covariance on the basis found and solves
that small problem (Rayleigh-Ritz), which takes away what rounding has left.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Spectra that a task updates at once, each with its own share of the vectors.
LANES = 16
#: Tasks that combine the spectra of all others, before one combines theirs.
COMBINERS = 32
#: Poles closer than this part of the largest count as one; a variance below it counts as none.
NEGLIGIBLE = 1e-12
SPECTRUM = "n double, mean array<double>, values array<double>, vectors array<double>"


def secular_roots(d: np.ndarray, z: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of diag(d) + z z' for many problems at once, and d[j] - root[i] without cancellation.

    ``d`` rises along each row.  Where ``active`` is false, z is 0 and d stays
    an eigenvalue.  A root is looked for from the nearer of the poles around
    it, by fitting both poles; a step that leaves the bracket halves it instead.
    """
    z2 = np.where(active, z * z, 0.0)
    above = np.minimum.accumulate(np.where(active, d, np.inf)[:, ::-1], axis=1)[:, ::-1]
    above = np.concatenate([above[:, 1:], np.full((len(d), 1), np.inf)], axis=1)
    gap = np.where(np.isinf(above), z2.sum(1, keepdims=True), above - d)
    apart = d[:, None, :] - d[:, :, None]
    roots = np.zeros_like(d)
    # One line for each root looked for: its group, and its place there.
    group, place = np.nonzero(active)
    gap, last, poles, weights = gap[group, place], np.isinf(above[group, place]), apart[group, place], z2[group]
    higher = (poles > 0).astype(np.float64)
    middle = 1 + (weights / (poles - gap[:, None] / 2)).sum(1)
    right = ~last & (middle < 0)
    poles -= np.where(right, gap, 0.0)[:, None]
    below, top = np.where(right, -gap, 0.0), np.where(right, 0.0, gap)
    low, high = np.where(right, -gap / 2, 0.0), np.where(right, 0.0, np.where(last, gap, gap / 2))
    root, todo = (low + high) / 2, np.arange(len(group))
    for _ in range(200):
        at, is_last = root[todo], last[todo]
        inverse = 1 / (poles[todo] - at[:, None])
        terms = weights[todo] * inverse
        value = 1 + terms.sum(1)
        terms *= inverse
        slope, slope_higher = terms.sum(1), np.einsum("ij,ij->i", terms, higher[todo])
        low[todo], high[todo] = np.where(value < 0, at, low[todo]), np.where(value < 0, high[todo], at)
        a, b = below[todo] - at, top[todo] - at
        c = value - a * (slope - slope_higher) - b * slope_higher
        p, q = (a + b) * value - a * b * slope, a * b * value
        spread = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(p <= 0, (p - spread) / (2 * c), 2 * q / (p + spread))
            step = np.where(is_last, a + a * a * slope / (value - a * slope), step)
        more = ~(np.abs(step) <= 1e-14 * np.abs(at))
        if not more.any():
            break
        todo, new = todo[more], (at + step)[more]
        root[todo] = np.where((new > low[todo]) & (new < high[todo]), new, (low[todo] + high[todo]) / 2)
    apart[group, place] = poles - root[:, None]
    roots[group, place] = np.where(right, gap, 0.0) + root
    return d + roots, apart


class Spectra:
    """Counts, means and eigendecompositions of the scatter of several groups of vectors."""

    def __init__(self, lanes: int, size: int):
        self.n, self.mean = np.zeros(lanes), np.zeros((lanes, size))
        self.values, self.vectors = np.zeros((lanes, size)), np.tile(np.eye(size), (lanes, 1, 1))

    def update(self, v: np.ndarray) -> None:
        """Add v v' to the scatter of each group, one vector ``v`` for each."""
        d, q = self.values, self.vectors
        z = np.einsum("kij,ki->kj", q, v)
        scale = np.maximum(d[:, -1], (z * z).sum(1))[:, None]
        active = np.abs(z) > NEGLIGIBLE * np.sqrt(scale)
        self._join_close(d, q, z, active, NEGLIGIBLE * scale[:, 0])
        z[~active] = 0
        roots, apart = secular_roots(d, z, active)
        # The vector for which the roots found are exact: eigenvectors made from it are orthogonal.
        both = active[:, :, None] & active[:, None, :]
        poles = np.abs(d[:, None, :] - d[:, :, None])
        diagonal = np.arange(d.shape[1])
        poles[:, diagonal, diagonal] = 1
        ratio = np.where(both, np.abs(apart) / np.where(both, poles, 1), 1)
        exact = np.copysign(np.sqrt(ratio.prod(1)), z)
        turn = np.where(both, exact[:, None, :] / np.where(both, apart, 1), 0)
        turn[:, diagonal, diagonal] += ~active
        turn /= np.sqrt((turn * turn).sum(2, keepdims=True))
        order = np.argsort(roots, axis=1)
        self.values = np.take_along_axis(roots, order, 1)
        self.vectors = np.matmul(q, np.take_along_axis(turn, order[:, :, None], 1).transpose(0, 2, 1))

    @staticmethod
    def _join_close(d: np.ndarray, q: np.ndarray, z: np.ndarray, active: np.ndarray, close: np.ndarray) -> None:
        """Turn eigenvectors of (nearly) equal eigenvalues so that only the last of them meets the new vector."""
        if not (active[:, 1:] & (np.diff(d, axis=1) <= close[:, None])).any():
            return
        before = np.full(len(d), -1)
        for i in range(d.shape[1]):
            on = np.flatnonzero(active[:, i] & (before >= 0))
            on = on[d[on, i] - d[on, before[on]] <= close[on]]
            if len(on):
                j = before[on]
                length = np.hypot(z[on, i], z[on, j])
                c, s = (z[on, i] / length)[:, None], (z[on, j] / length)[:, None]
                one, other = q[on, :, j], q[on, :, i]
                q[on, :, j], q[on, :, i] = c * one - s * other, s * one + c * other
                z[on, i], z[on, j], active[on, j] = length, 0, False
            before = np.where(active[:, i], i, before)

    def add(self, x: np.ndarray, there: np.ndarray) -> None:
        """Add a vector to each group; ``there`` is 0 for groups that get none."""
        self.n += there
        off = (x - self.mean) * there[:, None]
        n = np.maximum(self.n, 1)[:, None]
        self.mean += off / n
        self.update(off * np.sqrt((n - 1) / n))

    def folded(self) -> "Spectra":
        """All groups as one, combined two by two.  Their number is a power of two."""
        now = self
        while len(now.n) > 1:
            half = len(now.n) // 2
            out = now.part(slice(0, half))
            out.absorb(now.part(slice(half, None)))
            now = out
        return now

    def part(self, which: slice) -> "Spectra":
        out = Spectra(0, self.mean.shape[1])
        out.n, out.mean, out.values, out.vectors = (x[which].copy() for x in (self.n, self.mean, self.values, self.vectors))
        return out

    def absorb(self, other: "Spectra") -> None:
        """Add the groups of ``other`` to these: each of their weighted eigenvectors, and the way between the means."""
        n = self.n + other.n
        share = other.n / np.maximum(n, 1)
        off = other.mean - self.mean
        for i in np.flatnonzero((other.values > 0).any(0)):
            self.update(other.vectors[:, :, i] * np.sqrt(np.maximum(other.values[:, i], 0))[:, None])
        self.update(off * np.sqrt(self.n * share)[:, None])
        self.n, self.mean = n, self.mean + off * share[:, None]


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as a matrix."""
    lengths = pc.unique(pc.list_value_length(column)).to_pylist()
    if len(lengths) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(lengths)}")
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _spectra_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spectrum of a task's vectors."""
    found = None
    for batch in batches:
        x = _matrix(batch.column(0)) if batch.num_rows else np.zeros((0, 0))
        for i in range(0, len(x), LANES):
            found = found or Spectra(LANES, x.shape[1])
            there = np.zeros(LANES)
            row = np.zeros((LANES, x.shape[1]))
            row[: len(x) - i], there[: len(x) - i] = x[i : i + LANES], 1
            found.add(row, there)
    if found:
        yield _packed(found.folded())


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spectrum of all spectra that a task is given."""
    found = None
    for batch in batches:
        for i in range(batch.num_rows):
            one = batch.slice(i, 1)
            new = Spectra(1, len(one.column(1)[0]))
            new.n, new.mean, new.values = _matrix_or_number(one, 0), _matrix(one.column(1)), _matrix(one.column(2))
            new.vectors = _matrix(one.column(3)).reshape(new.vectors.shape)
            if found:
                found.absorb(new)
            else:
                found = new
    if found:
        yield _packed(found)


def _matrix_or_number(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return batch.column(column).to_numpy(zero_copy_only=False).copy()


def _packed(s: Spectra) -> pa.RecordBatch:
    arrays = pa.list_(pa.float64())
    return pa.RecordBatch.from_arrays(
        [pa.array(s.n), *(pa.array([x.ravel()], arrays) for x in (s.mean, s.values, s.vectors))], ["n", "mean", "values", "vectors"])


class Whitening(NamedTuple):
    """What :func:`fitted` learns: components in columns by falling variance, and the sum of all variances."""

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def fitted(vectors: DataFrame, column: str = "embedding") -> Whitening | None:
    """Mean, components and variances of all vectors; None when there are none.

    ``column`` holds arrays of finite numbers of one length (another length is
    an error); null arrays are left out, equal ones count each time.  The
    driver gets one square matrix, whose size the dimension sets.
    """
    x = vectors.select(F.col(column).cast("array<double>").alias("x")).where("x is not null")
    partial = x.mapInArrow(_spectra_of, SPECTRUM)
    whole = partial.repartition(COMBINERS).mapInArrow(_combined, SPECTRUM).repartition(1).mapInArrow(_combined, SPECTRUM).first()
    if whole is None:
        return None
    mean, n = np.array(whole["mean"]), whole["n"]
    basis = np.array(whole["vectors"]).reshape(len(mean), len(mean))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                y = (_matrix(batch.column(0)) - mean) @ basis
                total = total + y.T @ y
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["p"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_matrix(b.column(0)).sum(0) for b in batches if b.num_rows]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([sum(parts)], pa.list_(pa.float64()))], ["p"])

    small = x.mapInArrow(projected, "p array<double>")
    small = small.repartition(COMBINERS).mapInArrow(summed, "p array<double>").repartition(1).mapInArrow(summed, "p array<double>").first()
    variances, turn = np.linalg.eigh(np.array(small["p"]).reshape(basis.shape) / n)
    variances = np.maximum(variances[::-1], 0)
    return Whitening(mean, basis @ turn[:, ::-1], variances, float(variances.sum()))


def whitened(vectors: DataFrame, model: Whitening | None, components: int, column: str = "embedding", into: str = "whitened") -> DataFrame:
    """Add ``into``: each vector on the first ``components`` components, all with mean 0 and variance 1.

    Components without variance give 0, null vectors null.  A column named
    ``into`` is replaced; all others stay.
    """
    base = vectors.drop(into)
    if model is None:
        return base.withColumn(into, F.lit(None).cast("array<double>"))
    scale = np.zeros(min(components, len(model.variances)))
    some = model.variances[: len(scale)] > NEGLIGIBLE * model.total
    scale[some] = 1 / np.sqrt(model.variances[: len(scale)][some])
    turn, mean = model.components[:, : len(scale)] * scale, model.mean
    schema = StructType([*base.schema, *StructType.fromDDL(f"`{into}` array<double>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(column)
            there = np.flatnonzero(x.is_valid().to_numpy(zero_copy_only=False))
            out = [None] * batch.num_rows
            if len(there):
                for i, y in zip(there, (_matrix(x.drop_null()) - mean) @ turn):
                    out[i] = y
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.float64()))], schema.names)

    return base.mapInArrow(run, schema)
