"""Whitening of embeddings by the spectrum of their covariance.

Two passes over the vectors sum up their mean and their centred covariance. The
covariance, whose size depends on the vectors' length only, is taken apart on
the driver: the polar factor of the covariance minus a shift (QDWH iteration)
tells the directions above the shift from those below it, and each side is split
again until single components are left. The tasks then project every vector on
the leading components.

Components are counted in steps of 1/1024, so that sums are exact. Vectors that
are null or hold null, NaN or infinity are left out; rows with a null or repeated
id are kept; shorter vectors end in zeros. Directions without any spread (fewer
different vectors than components, say) give no component. An empty table, or one
whose vectors are all equal, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.llm.vectors import as_matrix, is_sound
from backroom.session import job_dir

STEPS = 1024
LARGEST = 2.0 ** 53  # scaled components beyond this count as this
LEAST_SHARE = 1e-10  # of the whole variance; less is rounding error
WIDEST = 10 ** 38  # what a decimal can hold


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: the matrix with every
    eigenvalue replaced by its sign. Each step weighs the matrix so that its
    least singular value, known to be ``low`` or more, nears 1 fastest."""
    x, low, one = matrix / np.linalg.norm(matrix), np.finfo(float).eps, np.eye(len(matrix))
    while low < 1 - 1e-15:
        root = np.sqrt(1 + np.cbrt(4 * (1 - low ** 2) / low ** 4))
        a = root + np.sqrt(8 - 4 * (root ** 2 - 1) + 8 * (2 - low ** 2) / (low ** 2 * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, one]))[0]
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:len(x)] @ q[len(x):].T
        x = (x + x.T) / 2
        low = min(1.0, low * (a + b * low ** 2) / (1 + c * low ** 2))
    return x


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors (a
    column each). Parts of the space below those wanted are not taken apart."""
    size, noise = len(covariance), np.finfo(float).eps * len(covariance) * np.linalg.norm(covariance)
    random, open_parts, found = np.random.default_rng(0), [np.eye(size)], []
    while open_parts and sum(b.shape[1] for b in found) < k:
        basis = open_parts.pop()
        part = basis.T @ covariance @ basis
        shift, n = np.trace(part) / len(part), len(part)
        spread = np.linalg.norm(part - shift * np.eye(n))
        if n == 1 or spread <= noise:  # one direction, or all alike
            found.append(basis)
            continue
        while True:
            above = (polar_factor(part - shift * np.eye(n)) + np.eye(n)) / 2
            rank = round(np.trace(above))
            if np.linalg.norm(above @ above - above) < 1e-6 and 0 < rank < n:
                break
            shift += random.uniform(-0.1, 0.1) * spread / np.sqrt(n)  # an eigenvalue lay on the shift
        sides = np.linalg.qr(above @ random.standard_normal((n, rank)), mode="complete")[0]
        open_parts += [basis @ sides[:, rank:], basis @ sides[:, :rank]]
    vectors = np.linalg.qr(np.hstack(found)[:, :k])[0]
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def dot(rows: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Exact products of integer rows with an integer vector, as Python integers."""
    reach = int(np.abs(rows).max(initial=0)) * max(map(abs, by.tolist()), default=0) * len(by)
    return (rows @ by.astype(np.int64)).astype(object) if reach < 1 << 62 else rows.astype(object) @ by


def whiten(vectors: DataFrame, k: int = 8) -> DataFrame:
    """For every sound row of ``vectors`` (vec_id, embedding) and each of the
    ``k`` leading components: vec_id, component (from 1), n (the rows fitted on),
    deviation (n squared times the squared distance from the mean, in steps; null
    beyond 38 digits), whitened, explained (the component's share of the
    variance) and identity_error (how far the covariance of the whitened values
    is from the identity, at most)."""
    spark, folder = vectors.sparkSession, job_dir(vectors.sparkSession, "whitened")
    rows = vectors.where(is_sound("embedding")).select(F.col("vec_id").cast("long"), "embedding")
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not n or not width:
        return spark.createDataFrame([], schema)

    def steps(batch: pa.RecordBatch) -> np.ndarray:
        return np.clip(np.floor(STEPS * as_matrix(batch.column("embedding"), width)), -LARGEST, LARGEST).astype(np.int64)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, object)
        for batch in batches:
            total += dot(steps(batch).T, np.ones(batch.num_rows, object))
        yield pa.record_batch([pa.array(range(width)), pa.array(map(Decimal, total), pa.decimal128(38))], ["i", "total"])

    sums = np.zeros(width, object)
    for i, total in rows.mapInArrow(add_up, "i long, total decimal(38,0)").groupBy("i").agg(F.sum("total")).collect():
        sums[i] = int(total)
    middle = np.array([round(Fraction(s, n)) for s in sums], np.int64)
    left = np.array([float(Fraction(s, n) - int(m)) for s, m in zip(sums, middle, strict=True)])  # what the middle is off the mean
    above, right_of = np.triu_indices(width)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = (steps(batch) - middle).astype(float)
            total += centred.T @ centred
        yield pa.record_batch([above, right_of, total[above, right_of]], ["i", "j", "total"])

    covariance = np.zeros((width, width))
    for i, j, total in rows.mapInArrow(multiply, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total")).collect():
        covariance[i, j] = covariance[j, i] = total / n - left[i] * left[j]
    variance = np.trace(covariance)
    if variance <= 0:
        return spark.createDataFrame([], schema)
    values, components = leading_components(covariance, min(k, width))
    values = values[values > LEAST_SHARE * variance]
    scaled = components[:, :len(values)] / np.sqrt(values)
    shares, sums_squared = (values / variance).tolist(), sum(int(s) ** 2 for s in sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = steps(batch)
            small = x if np.abs(x).max(initial=0) < 1 << 24 else x.astype(object)
            far = n * n * (small * small).sum(1).astype(object) - 2 * n * dot(x, sums) + sums_squared
            white = ((x - middle) - left) @ scaled
            yield pa.record_batch(
                [batch.column("vec_id"), pa.array([Decimal(f) if f < WIDEST else None for f in far], pa.decimal128(38)),
                 pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(shares), white.ravel())],
                ["vec_id", "deviation", "white"])

    rows.mapInArrow(project, "vec_id long, deviation decimal(38,0), white array<double>").write.parquet(folder)
    white = spark.read.parquet(folder)
    pairs = [(i, j) for i in range(len(shares)) for j in range(i, len(shares))]
    spreads = white.agg(*[F.covar_pop(F.col("white")[i], F.col("white")[j]) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(spreads, pairs, strict=True))
    return white.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, shares))[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``embeddings`` on their eight leading components. ``deviation`` is null
    where it takes over 63 bits; ``exact_deviation`` still has it then."""
    white = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding"))
    return white.select("vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained",
                        "identity_error", F.col("deviation").alias("exact_deviation"))
