"""Whitening of embeddings from exact integer cross-products.

Entries are rounded down to fixed-point integers. For a block of rows, every dimension is shifted
to start at zero and its bits are sliced: bit ``a`` of all rows is packed into 64-bit words. The
sum of products of two dimensions is then the number of common ones of each pair of bit planes,
weighted by ``2 ** (a + b)``. Blocks add up exactly, whatever their number and order, and the
covariance is centred as integers before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read, stored, text_batches

SCALE = 1024
SHIFT = 100_000
COMPONENTS = 8
#: Entries must stay below this size, so that scaled values are exact 64-bit integers.
LARGEST = float(2 ** 40)
BLOCK_ROWS = 8192


def usable_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is there and has finite entries only.

    Where vectors differ in length, those of the most frequent length stay (the shorter, if two are
    equally frequent): others cannot be compared with them.
    """
    limit = F.lit(float("inf"))
    rows = df.where(F.col(column).isNotNull() & F.forall(
        column, lambda c: F.coalesce(F.abs(c.cast("double")) < limit, F.lit(False))))
    length = rows.agg(F.mode(F.size(column), True)).first()[0]
    return rows.where(F.size(column) == F.lit(length))


def _fixed_point(vectors: pd.Series) -> np.ndarray:
    entries = np.stack(vectors.to_numpy()).astype(np.float64)
    if entries.size and np.abs(entries).max() >= LARGEST:
        raise ValueError(f"an entry of a vector is {LARGEST:.0f} or more in size")
    return np.floor(entries * SCALE).astype(np.int64) + SHIFT


def cross_products(values: np.ndarray) -> np.ndarray:
    """``values.T @ values`` of integers, exact at any size, by counting common bits of bit planes."""
    rows, dims = values.shape
    low = values.min(axis=0)
    shifted = values - low
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.zeros((dims, bits, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((shifted >> bit).astype(np.uint8) & 1, axis=0)
        planes[:, bit, :packed.shape[0]] = packed.T
    planes = planes.view(np.uint64)
    weights = np.array([1 << bit for bit in range(bits)], dtype=object)
    products = np.zeros((dims, dims), dtype=object)
    for i in range(dims):
        for bit in range(bits):
            common = np.bitwise_count(planes[i, bit] & planes[i:]).sum(axis=2, dtype=np.int64)
            products[i, i:] += (common.astype(object) @ weights) << bit
    products = np.triu(products) + np.triu(products, 1).T
    low, sums = low.astype(object), shifted.sum(axis=0).astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: row count, sums per dimension, and per component its direction and variances."""

    rows: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn the components of all vectors; None if there are none.

    Each task returns one number per pair of dimensions, however many rows it has, and Spark adds these up.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                values = _fixed_point(batch.column(0).to_pandas())
                # products with a column of ones are the sums and the row count
                found = cross_products(np.column_stack([np.ones(len(values), np.int64), values]))
                total = found if total is None else total + found
        if total is not None:
            i, j = np.triu_indices(len(total))
            sums = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], ["i", "j", "total"])

    text_batches(vectors.sparkSession, BLOCK_ROWS)
    parts = vectors.select(column).mapInArrow(multiply, "i int, j int, total decimal(38, 0)")
    entries = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    if not entries:
        return None
    size = max(e.i for e in entries) + 1
    products = np.zeros((size, size), dtype=object)
    for e in entries:
        products[e.i, e.j] = products[e.j, e.i] = int(e.total)
    rows, sums = products[0, 0], products[0, 1:]
    centred = rows * products[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / rows ** 2).astype(np.float64).reshape(size - 1, size - 1)
    variances, directions = np.linalg.eigh(covariance)
    kept = np.argsort(-variances, kind="stable")[:components]
    trace = float(np.trace(covariance))
    # below this, a variance is rounding error
    variances = np.where(variances > trace * size * np.finfo(float).eps, variances, 0.0)
    explained = variances[kept] / trace if trace else np.full(len(kept), np.nan)
    return Whitening(rows, sums.tolist(), directions[:, kept], variances[kept], explained)


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add ``whitened``, the vector's components scaled to unit variance, and ``deviation``.

    ``deviation`` is the exact squared distance from the mean, times the squared row count. A
    component without variance cannot be scaled and is null. Columns of these names are replaced.
    """
    whole = np.array([s // model.rows for s in model.sums], dtype=np.int64)
    rest = np.array([s % model.rows for s in model.sums], dtype=object)
    with np.errstate(divide="ignore", invalid="ignore"):
        scaled = model.directions / np.sqrt(model.variances)
    fraction = (rest / model.rows).astype(np.float64)
    flat = model.variances == 0

    @F.pandas_udf("whitened array<double>, deviation decimal(38, 0)")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            offset = _fixed_point(batch) - whole
            with np.errstate(invalid="ignore"):
                placed = (offset - fraction) @ np.where(flat, 0.0, scaled)
            rows = [[None if f else v for f, v in zip(flat, row, strict=True)] for row in placed.tolist()] if flat.any() else list(placed)
            # 64-bit integers where every sum fits, else Python's
            largest = (int(np.abs(offset).max(initial=0)) + 1) * model.rows
            exact = np.int64 if largest ** 2 * max(1, offset.shape[1]) < 2 ** 63 else object
            away = offset.astype(exact) * model.rows - rest.astype(exact)
            yield pd.DataFrame({"whitened": rows, "deviation": [Decimal(int(d)) for d in (away * away).sum(axis=1)]})

    kept = [F.col(f"`{c}`") for c in vectors.columns if c.lower() not in ("whitened", "deviation")]
    return vectors.select(*kept, project(F.col(column)).alias("_found")).select(*kept, "_found.whitened", "_found.deviation")


def identity_error(whitened: DataFrame, model: Whitening) -> float | None:
    """Largest difference between the covariance of the whitened vectors and the identity matrix."""
    live = np.flatnonzero(model.variances).tolist()
    pairs = [(i, j) for i in live for j in live if i <= j]
    if not pairs:
        return None
    found = whitened.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True))


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable embedding on the eight strongest components, one row per vector and component.

    Vectors that are null or hold null or non-finite entries are left out; repeated rows count as often
    as they occur, and a null id is kept. Without any usable vector the result is empty.
    """
    vectors = usable_vectors(read(spark, sf_dir, "embeddings").select("vec_id", "embedding"))
    model = fit(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    placed = stored(whiten(vectors, model).drop("embedding"), "whitened-embeddings")
    error = identity_error(placed, model)
    shares = F.array(*(F.lit(None if np.isnan(e) else float(e)).cast("double") for e in model.explained))
    return placed.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened", shares[F.col("at")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))
