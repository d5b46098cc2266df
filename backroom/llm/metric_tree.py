"""Exact search for the largest inner products with metric trees.

Vectors get one more component that brings all of them to the same length; the
largest inner product is then the nearest neighbour, and the triangle
inequality holds. Rows are dealt evenly over shards, each with a tree (M-tree)
of bounded size: nodes keep a pivot, the radius that covers all below it and the
distance to the parent's pivot. Queries stream past each shard's tree in blocks
and are searched best-first; the shards' answers are merged.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backroom.session import job_dir

ROWS_PER_SHARD, PAGE, FANOUT = 8_192, 256, 16
BLOCK = 1_024  # queries that search a tree together


@dataclass
class Node:
    """``far``: from each child's pivot, or each vector of a leaf, to this
    node's pivot; ``radius`` covers everything below."""

    pivot: np.ndarray
    radius: float
    far: np.ndarray
    children: list[Node] = field(default_factory=list)
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None


def distances(vectors: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - to) ** 2).sum(1))


def grow(ids: np.ndarray, vectors: np.ndarray) -> Node:
    """A tree whose leaves hold at most ``PAGE`` vectors."""
    pivot = vectors[len(vectors) // 2]
    far = distances(vectors, pivot)
    if len(ids) <= PAGE:
        return Node(pivot, float(far.max(initial=0)), far, ids=ids, vectors=vectors)
    pivots = vectors[np.linspace(0, len(vectors) - 1, FANOUT).astype(int)]
    near = np.argmin((pivots ** 2).sum(1) - 2 * vectors @ pivots.T, axis=1)
    parts = [np.flatnonzero(near == k) for k in range(FANOUT)]
    if max(map(len, parts)) > 0.9 * len(ids):  # mostly equal vectors: no pivot can part them
        parts = np.array_split(np.argsort(near, kind="stable"), FANOUT)
    children = [grow(ids[p], vectors[p]) for p in parts if len(p)]
    return Node(pivot, float(far.max()), np.array([float(distances(c.pivot[None], pivot)[0]) for c in children]), children)


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> tuple[Node, float]:
    """The tree over lengthened vectors, and their common squared length."""
    squares = (vectors ** 2).sum(1)
    top = float(squares.max())
    return grow(ids, np.column_stack([vectors, np.sqrt(top - squares)])), top


def search(tree: Node, top: float, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest inner products of each query with the tree's vectors,
    and their ids (both one row a query). Equal products go to smaller ids; ids
    equal to ``own`` are left out; missing places have a product of -infinity.

    Queries go down the tree together. A query first follows its nearest pivots
    to a leaf; what it left aside on the way waits in order of its lower bound,
    and is dropped if the query has found ``k`` nearer vectors by then."""
    wide = np.column_stack([queries, np.zeros(len(queries))])
    reach = (queries ** 2).sum(1) + top  # squared distance = reach - 2 * product
    slack = 1e-6 * (1 + reach) ** 0.5
    score, ids = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    limit = np.full(len(queries), np.inf)  # distance of the k-th best; only what is surely beyond it is skipped
    everyone = np.arange(len(queries))
    start = distances(wide, tree.pivot)
    queue, serial = [(False, 0.0, 0, everyone, start, tree)], 0
    while queue:
        aside, _, _, asked, to_pivot, node = heapq.heappop(queue)
        open_ = to_pivot - node.radius <= limit[asked]
        asked, to_pivot = asked[open_], to_pivot[open_]
        if not len(asked):
            continue
        near = np.abs(node.far - to_pivot[:, None])  # no computed distance can be less
        if node.vectors is not None:
            rows = np.flatnonzero((near <= limit[asked, None]).any(0))
            found = wide[asked] @ node.vectors[rows].T
            found[node.ids[rows] == own[asked, None]] = -np.inf
            better = (found >= score[asked, -1:]).any(1)
            asked = asked[better]
            keep_best(score, ids, asked, found[better], node.ids[rows])
            limit[asked] = np.sqrt(np.maximum(reach[asked] - 2 * score[asked, -1], 0)) + slack[asked]
        else:
            far = np.full(near.shape, np.inf)
            for c, child in enumerate(node.children):
                ask = np.flatnonzero(near[:, c] - child.radius <= limit[asked])
                far[ask, c] = distances(wide[asked[ask]], child.pivot)
            first = far.argmin(1)
            for c, child in enumerate(node.children):
                for later, some in ((aside, first == c), (True, first != c)):
                    some = np.flatnonzero(some & (far[:, c] < np.inf))
                    if len(some):
                        serial += 1
                        heapq.heappush(queue, (later, float(far[some, c].min() - child.radius), serial, asked[some], far[some, c], child))
    return score, ids


def keep_best(score: np.ndarray, ids: np.ndarray, asked: np.ndarray, found: np.ndarray, found_ids: np.ndarray) -> None:
    """Puts ``found`` (a row for each of ``asked``, a column for each id) among
    the best so far, which stay in order of falling score and rising id."""
    k = score.shape[1]
    scores = np.column_stack([score[asked], found])
    all_ids = np.column_stack([ids[asked], np.broadcast_to(found_ids, found.shape)])
    row, column = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k, None])
    value, own = scores[row, column], all_ids[row, column]
    order = np.lexsort((own, -value, row))
    row, value, own = row[order], value[order], own[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kept = place < k
    score[asked[row[kept]], place[kept]], ids[asked[row[kept]], place[kept]] = value[kept], own[kept]


def as_matrix(rows: list, width: int | None = None) -> np.ndarray:
    """floor(256 * x) of every component; shorter vectors end in zeros."""
    width = max([1, *map(len, rows)]) if width is None else width
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :min(len(row), width)] = row[:width]
    return np.floor(out * 256)


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id, score: for every row of ``queries`` the ``k``
    rows of ``vectors`` (both vec_id, embedding) with the largest inner product
    of the components times 256, rounded down. Ties go to the smaller vec_id;
    rows under the query's own id are left out; vectors that are null or hold
    null, NaN or infinity take no part; shorter vectors count as if they ended
    in zeros."""
    spark, folder = vectors.sparkSession, job_dir(vectors.sparkSession, "trees")
    sound = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    clean = lambda df: df.where(sound).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    shards = max(1, -(-vectors.count() // ROWS_PER_SHARD))

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        tree = build_tree(rows["vec_id"].to_numpy(), as_matrix(rows["embedding"].tolist()))
        return pd.DataFrame({"shard": [rows["shard"][0]], "tree": [pickle.dumps(tree)]})

    (clean(vectors).withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards))).groupBy("shard")
     .applyInPandas(index, "shard long, tree binary").write.parquet(folder))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree = None, None
        for batch in filter(len, batches):
            at = batch.column("shard").to_numpy()
            packed, out = batch.column("tree"), []
            begins = np.flatnonzero(np.diff(at, prepend=at[:1] - 1) | packed.is_valid().to_numpy(zero_copy_only=False))
            for a, b in zip(begins, [*begins[1:], len(at)], strict=True):  # a shard's tree comes before the queries
                if packed[a].is_valid:
                    shard, tree, a = at[a], pickle.loads(packed[a].as_py()), a + 1
                for some in (batch.slice(i, min(BLOCK, b - i)) for i in range(a, b, BLOCK) if at[a] == shard):
                    asked = some.column("query").to_numpy()
                    score, ids = search(*tree, as_matrix(some.column("vector").to_numpy(zero_copy_only=False), len(tree[0].pivot) - 1), asked, k)
                    real = score > -np.inf
                    out.append((np.repeat(some.column("uid").to_numpy(), real.sum(1)), np.repeat(asked, real.sum(1)), ids[real], score[real].astype(np.int64)))
            columns = [np.concatenate(c) for c in zip(*out, strict=True)] or [np.empty(0, np.int64)] * 4
            yield pa.record_batch([*map(pa.array, columns)], ["uid", "query_id", "vec_id", "score"])

    trees = spark.read.parquet(folder).select("shard", "tree", F.lit(None).cast("long").alias("query"), F.lit(None).cast("array<double>").alias("vector"), F.lit(None).cast("long").alias("uid"))
    asked = clean(queries).withColumn("uid", F.monotonically_increasing_id()).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.lit(None).cast("binary").alias("tree"),
                                  F.col("vec_id").alias("query"), F.col("embedding").alias("vector"), "uid")
    found = trees.union(asked).repartition("shard").sortWithinPartitions("shard", F.col("tree").isNull()).mapInArrow(ask, "uid long, query_id long, vec_id long, score long")
    order = Window.partitionBy("uid").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 50th of the ``embeddings`` the five others most like it."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
