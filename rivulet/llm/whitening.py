"""Whitening of embeddings: principal components that vary alike and independently.

The covariance is summed up by tasks; only its matrix reaches one place. Its eigenvectors are first
computed in single precision, which is cheap, and then corrected in double precision by the iteration of
Ogita and Aishima, a few matrix products each time. The iteration can't tell eigenvectors apart whose
eigenvalues are nearly equal; the small space that such a cluster spans is solved by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
MAX_ITERATIONS = 20
BLOCK_ROWS = 4096


class Whitening(NamedTuple):
    """``n`` vectors with these sums per dimension; eigenvectors are columns, largest eigenvalue first."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and eigenvectors of a symmetric matrix, corrected from single precision."""
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0) or 1.0
    matrix = matrix / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1][:, ::-1].astype(np.float64)
    norm = np.linalg.norm(matrix)
    for _ in range(MAX_ITERATIONS):
        off = np.eye(size) - vectors.T @ vectors
        held = vectors.T @ matrix @ vectors
        held = (held + held.T) / 2  # else the corrections of two vectors wouldn't keep them orthogonal
        values = np.diag(held) / (1 - np.diag(off))
        unsure = 2 * (np.linalg.norm(held - np.diag(values)) + norm * np.linalg.norm(off))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > unsure
        change = np.where(apart, (held + values[None, :] * off) / np.where(apart, gaps, 1), off / 2)
        vectors = vectors + vectors @ change
        order = np.argsort(-values, kind="stable")
        values, vectors = values[order], vectors[:, order]
        clusters = np.split(np.arange(size), np.flatnonzero(-np.diff(values) > unsure) + 1)
        for cluster in clusters:
            if len(cluster) > 1:
                # Within the cluster only differences from its mean matter: without the mean they keep all their digits.
                part, mean = vectors[:, cluster], values[cluster].mean()
                inner = part.T @ (matrix @ part - mean * part)
                vectors[:, cluster] = part @ np.linalg.eigh((inner + inner.T) / 2)[1][:, ::-1]
        if np.abs(change).max(initial=0) < 1e-14 * size:
            break
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors) / np.einsum("ij,ij->j", vectors, vectors)
    return values * scale, vectors / np.linalg.norm(vectors, axis=0)


def rows_of(vectors: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The vectors as matrices of bounded height; short ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    starts = np.cumsum(sizes) - sizes
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    for first in range(0, len(sizes), BLOCK_ROWS):
        part = sizes[first: first + BLOCK_ROWS]
        block = np.zeros((len(part), width))
        inside = np.arange(width) < part[:, None]
        block[inside] = flat[starts[first]: starts[first] + part.sum()]
        yield block


def totals(vectors: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of ``vector`` rows of what ``of`` makes of each: tasks add up their own first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for block in rows_of(batch[0], width):
                total = total + of(block).reshape(-1)
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

    summed = vectors.select("vector").mapInArrow(add, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    return np.array([row.total for row in sorted(summed.collect())])


def covariance(vectors: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance of the vectors, centred before they are multiplied."""
    found = totals(vectors, width, lambda block: np.append(block.sum(axis=0), len(block)))
    if not len(found):
        return 0, np.zeros(width), np.zeros((width, width))
    sums, n = found[:-1], int(found[-1])
    mean = sums / n
    products = totals(vectors, width, lambda block: (block - mean).T @ (block - mean))
    return n, sums, products.reshape(width, width) / n


def fit(vectors: DataFrame) -> Whitening:
    """Learn from all rows of ``vector``, which hold finite numbers only; short ones end in zeros.

    One matrix, as wide as the vectors, comes to the driver and is solved there.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    n, sums, matrix = covariance(vectors, width)
    values, directions = refined_eigenvectors(matrix)
    return Whitening(n, sums, values, directions, float(np.trace(matrix)))


def whiten(vectors: DataFrame, model: Whitening, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, vector, whitened``: the vector's part along each of the first components, in units of its spread.

    Every row stays, whatever its id. Short vectors end in zeros. A component along which the fitted vectors
    don't vary, but for rounding, is zero for all.
    """
    values = model.values[:components]
    varies = values > 1e-12 * model.trace
    scaled = np.where(varies, model.vectors[:, :components] / np.sqrt(np.where(varies, values, 1)), 0)
    mean, width = model.sums / max(model.n, 1), len(model.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [((block - mean) @ scaled).reshape(-1) for block in rows_of(batch["vector"], width)]
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(values))
            whitened = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(parts or [np.zeros(0)])))
            yield pa.record_batch([batch["vec_id"], batch["vector"], whitened], ["vec_id", "vector", "whitened"])

    return vectors.select("vec_id", "vector").mapInArrow(project, "vec_id long, vector array<double>, whitened array<double>")
