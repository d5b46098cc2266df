"""Approximate nearest neighbours by how vectors order a set of pivots.

Vectors that are alike see the same pivots near them, in much the same order. A
vector is stored as its ``PREFIX`` nearest pivots in order. The index keeps an
inverted file for each pivot: the place that the pivot takes for each row. A query
reads the files of its own nearest pivots only, ranks the rows by the footrule
(how far the places in both orders are apart in all), and compares the first of
them by the true measure.

Rows are dealt to shards by length, as the order of pivots tells directions
apart, not lengths. Queries stream past every shard, so memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backroom.llm.vectors import as_matrix, is_sound
from backroom.session import job_dir

PIVOTS, PREFIX = 256, 64
SAMPLE = 2_048  # vectors that pivots are chosen from
ROWS_PER_SHARD = 32_768
#: Rows of a shard that are compared by the true measure: this many and this part.
FEWEST, SHARE = 1_024, 0.05


def usable(rows: DataFrame) -> DataFrame:
    """Rows with an id and a sound vector other than zero."""
    return rows.where(F.col("vec_id").isNotNull() & is_sound("embedding")).where(F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))


def sample_vectors(rows: DataFrame, count: int) -> list[list[float]]:
    """``count`` different vectors at random: those with the least hashes."""
    mark = F.xxhash64("embedding").alias("mark")
    least = [r.mark for r in rows.select(mark).distinct().orderBy("mark").limit(count).collect()]
    picked = rows.select(mark, "embedding").where(F.col("mark").isin(least)).groupBy("mark").agg(F.first("embedding").alias("v"))
    return [r.v for r in sorted(picked.collect(), key=lambda r: r.mark)]


def spread_out(directions: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the unit vectors, each as far from those before it as can be:
    a large group of like vectors would else give many pivots that say the same."""
    nearest, chosen = np.full(len(directions), -np.inf), []
    while len(chosen) < min(count, len(directions)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, directions @ directions[chosen[-1]])
        nearest[chosen] = np.inf
    return directions[chosen]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's ``PREFIX`` nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :PREFIX]


def inverted_files(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """A file for each pivot: its place for every row, from 0. Rows that don't
    have it among their nearest ones get the place after the last."""
    near = nearest_pivots(vectors, pivots)
    files = np.full((len(pivots), len(vectors)), near.shape[1], np.uint16)
    files[near, np.arange(len(vectors))[:, None]] = np.arange(near.shape[1])
    return files


def by_footrule(files: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` rows whose order of pivots is nearest to ``near``, and all
    rows as near as the last of them.

    The footrule adds up |a - b| over all pivots, for places a and b. Summing
    max(a, b) over the query's own pivots gives the same order of rows: both sums
    differ by a constant, because every row gives away the same set of places."""
    total, larger, place = (np.zeros(files.shape[1], np.uint16) for _ in range(3))
    for pivot in near:
        total += np.maximum(files[pivot], place, out=larger)
        place += 1
    if most >= len(total):
        return np.arange(len(total))
    return np.flatnonzero(total <= np.partition(total.astype(np.int32), most - 1)[most - 1])


def best(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the ``k`` best rows; ties go to smaller ids."""
    rough = vectors @ query
    if len(rough) > k:  # the fast product may differ in its last bits for equal rows
        least = np.partition(rough, -k)[-k]
        some = np.flatnonzero(rough >= least - 1e-9 * (1 + abs(least)))
        vectors, ids = vectors[some], ids[some]
    score = (vectors * query).sum(1)
    order = np.lexsort((ids, -score))[:k]
    return ids[order], score[order]


@dataclass
class PermutationIndex:
    """Shards in ``folder``: a row each, with ids, vectors and inverted files."""

    spark: SparkSession
    folder: str
    shards: int
    pivots: np.ndarray

    @classmethod
    def build(cls, rows: DataFrame) -> PermutationIndex:
        """Indexes every usable row of ``rows`` (vec_id, embedding)."""
        spark, folder = rows.sparkSession, job_dir(rows.sparkSession, "permutations")
        rows = usable(rows)
        count, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
        sample = as_matrix(pa.array(sample_vectors(rows, SAMPLE), pa.list_(pa.float64())), width)
        pivots = spread_out(sample / np.sqrt((sample ** 2).sum(1))[:, None], PIVOTS)

        shards = max(1, -(-count // ROWS_PER_SHARD))
        length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
        cuts = rows.agg(F.percentile_approx(length, [i / shards for i in range(1, shards)] or [0.5], max(10_000, 20 * shards))).first()[0]
        cuts = np.array(cuts if shards > 1 else [], float)

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                size = (as_matrix(batch.column("embedding"), width) ** 2).sum(1)
                first, last = np.searchsorted(cuts, size), np.searchsorted(cuts, size, "right")  # these differ where many are as long
                mixed = batch.column("vec_id").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
                yield batch.append_column("shard", pa.array(first + mixed.astype(np.int64) % (last - first + 1)))

        def index(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id").combine_chunks()
            vectors = as_matrix(rows["embedding"].chunk(0), width)
            return pa.table([rows["shard"][:1], [rows["vec_id"].to_numpy().tobytes()], [vectors.tobytes()], [inverted_files(vectors, pivots).tobytes()]],
                            ["shard", "ids", "vectors", "files"])

        (rows.mapInArrow(deal, "vec_id long, embedding array<double>, shard long").groupBy("shard")
         .applyInArrow(index, "shard long, ids binary, vectors binary, files binary").write.parquet(folder))
        return cls(spark, folder, shards, pivots)

    def search(self, queries: DataFrame, k: int, share: float = SHARE, fewest: int = FEWEST) -> DataFrame:
        """query_id, rank, vec_id, score: for each usable row of ``queries``
        (vec_id, embedding) the ``k`` rows found with the largest inner product,
        leaving out rows under the query's own id. A query id in several rows gets
        an answer for each. ``share`` and ``fewest`` set how many rows of a shard
        are compared by the true measure."""
        pivots, width = self.pivots, self.pivots.shape[1]

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard = ids = vectors = files = None
            for batch in batches:
                found, packed = [], batch.column("ids").is_valid().to_numpy(zero_copy_only=False)
                asked = as_matrix(batch.column("embedding").filter(pa.array(~packed)), width)
                near = iter(zip(asked, nearest_pivots(asked, pivots), strict=True))
                for i, (at, own, uid) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("shard", "vec_id", "uid")), strict=True)):
                    if packed[i]:  # a shard comes before the queries that it gets
                        shard = at
                        ids, vectors, files = (np.frombuffer(batch.column(c)[i].as_buffer(), t).copy() for c, t in
                                               (("ids", np.int64), ("vectors", np.float64), ("files", np.uint16)))
                        vectors, files = vectors.reshape(len(ids), -1), files.reshape(-1, len(ids))
                        continue
                    query, order = next(near)
                    if at == shard:  # else no row was dealt to this shard
                        rows = by_footrule(files, order, int(fewest + share * len(ids)))
                        rows = rows[ids[rows] != own]
                        got, score = best(vectors[rows], ids[rows], query, k)
                        found.append((np.full(len(got), uid), np.full(len(got), own), got, score))
                columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 3 + [np.empty(0)]
                yield pa.record_batch(columns, ["uid", "query_id", "vec_id", "score"])

        every_shard = F.sequence(F.lit(0), F.lit(self.shards - 1))
        asked = usable(queries).withColumn("uid", F.monotonically_increasing_id()).withColumn("shard", F.explode(every_shard))
        found = (self.spark.read.parquet(self.folder).unionByName(asked, allowMissingColumns=True).repartition("shard")
                 .sortWithinPartitions("shard", F.col("ids").isNull())
                 .mapInArrow(ask, "uid long, query_id long, vec_id long, score double"))
        order = Window.partitionBy("uid").orderBy(F.col("score").desc(), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 20th of the ``embeddings`` the twenty others most like it."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return PermutationIndex.build(rows).search(rows.where(F.col("vec_id") % 20 == 0), k=20)
