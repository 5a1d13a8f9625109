"""Whitening of integer vectors: uncorrelated components of unit variance, strongest first.

Sums and products are kept as exact integers, so neither a large common
offset nor the number of rows costs precision. Only they (embedding width
squared) reach the driver, where the exact spectrum of the scatter matrix
gives the components; the vectors themselves stay where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limitwise.llm.integer_spectrum import characteristic_polynomial, largest_roots, null_vectors

COMPONENTS = 32
# Products are summed in two halves of this many bits, as one may exceed a decimal's 38 digits.
_HALF_BITS = 62


def _integers(batch: pa.RecordBatch, largest: int) -> np.ndarray:
    """The vectors of a batch, a row each: 64-bit numbers where sums up to `largest` times their square fit, else Python's."""
    x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
    top = max(int(x.max()), -int(x.min()), 1)
    return x if largest * top * top < 1 << 63 else x.astype(object)


def moments(vectors: DataFrame, width: int) -> list[list[int]]:
    """Exact sums of x_i * x_j over all rows of `vectors` (x), each vector having a further entry 1.

    The last row thus holds the sums of the entries and, at its end, the number of rows.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            if batch.num_rows:
                x = _integers(batch, batch.num_rows)
                x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
                total += (x.T @ x).astype(object)
        row, column = np.triu_indices(width + 1)
        halves = [divmod(value, 1 << _HALF_BITS) for value in total[row, column]]
        high, low = (pa.array(map(Decimal, half), pa.decimal128(38)) for half in zip(*halves, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), high, low], ["i", "j", "high", "low"])

    parts = vectors.mapInArrow(add_up, "i long, j long, high decimal(38,0), low decimal(38,0)")
    result = [[0] * (width + 1) for _ in range(width + 1)]
    for cell in parts.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect():
        result[cell.i][cell.j] = result[cell.j][cell.i] = (int(cell.high) << _HALF_BITS) + int(cell.low)
    return result


def _commonest_width(vectors: DataFrame) -> int:
    """The length most vectors have (of equally common ones, the largest); 0 without vectors."""
    widths = vectors.groupBy(F.size("x").alias("width")).count().filter("width > 0")
    first = widths.orderBy(F.desc("count"), F.desc("width")).first()
    return first["width"] if first else 0


def whiten(vectors: DataFrame, id_col: str, vector_col: str, components: int = COMPONENTS) -> DataFrame:
    """Every vector's leading components, scaled so that over all rows they are uncorrelated with variance 1.

    `vector_col` holds integers (array<long>). Returns a row a vector and
    component: (id, component, n, deviation, whitened, explained,
    identity_error). `n` rows were fitted; `deviation` is the exact sum over
    the entries of (n * entry - their sum) squared, null beyond 38 digits;
    `explained` is the component's share of the total variance;
    `identity_error` the largest difference between the covariance measured
    on the whitened rows and the identity.

    Components without variance are left out, so there may be fewer than
    asked for, or none if all vectors are equal. Vectors that are null, empty
    or hold a null, and those of another length than most, take no part.
    Repeated rows count as often as they occur; other columns are ignored.
    """
    spark = vectors.sparkSession
    entries = F.col(vector_col).cast("array<bigint>")
    valid = vectors.select(F.col(id_col).alias("id"), entries.alias("x")).filter(~F.exists("x", F.isnull))
    id_type = valid.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double"
    width = _commonest_width(valid)
    if not width:
        return spark.createDataFrame([], f"{schema}, identity_error double")
    valid = valid.filter(F.size("x") == width)

    summed = moments(valid.select("x"), width)
    sums, n = summed[-1][:-1], summed[-1][-1]
    scatter = [[n * summed[i][j] - sums[i] * sums[j] for j in range(width)] for i in range(width)]
    trace = sum(scatter[i][i] for i in range(width))
    # The scatter is n squared times the covariance.
    roots = largest_roots(characteristic_polynomial(spark, scatter), components)
    explained = np.array([root / (trace << bits) for root, bits in roots])
    deviations = np.array([isqrt((root << 128) >> bits) / (n << 64) for root, bits in roots])
    axes = null_vectors(scatter, roots).T / deviations

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        """n times the vectors less their sums, exactly."""
        x = _integers(batch, 4 * width * n * n)
        return x * n - np.array(sums, x.dtype)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = [w.T @ w for w in ((centred(batch) / n).astype(float) @ axes for batch in batches if batch.num_rows)]
        total = reduce(np.add, products, np.zeros((len(roots), len(roots)))).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "product"])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = centred(batch)
            squares = [Decimal(int(total)) for total in (x * x).sum(axis=1)]
            whitened = (x / n).astype(float) @ axes
            row = np.repeat(np.arange(batch.num_rows), len(roots))
            squares = pa.array([s if s < 10**38 else None for s in squares], pa.decimal128(38)).take(pa.array(row))
            component = np.tile(np.arange(1, len(roots) + 1, dtype=np.int32), batch.num_rows)
            columns = [component, np.full(len(row), n), squares, whitened.ravel(), explained[component - 1]]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), *map(pa.array, columns)], names)

    names = ["id", "component", "n", "deviation", "whitened", "explained"]
    covariance = valid.select("x").mapInArrow(multiply, "cell long, product double").groupBy("cell").agg(F.sum("product") / n)
    identity = np.eye(len(roots)).ravel()
    error = max((abs(value - identity[cell]) for cell, value in covariance.collect()), default=0.0)
    return valid.mapInArrow(project, schema).withColumn("identity_error", F.lit(float(error)))
