"""Line de-duplication that can be undone.

A table counts, for every distinct line, the documents that hold it. Lines
over the limit are kept in shards by their key: each shard has a cuckoo filter,
which screens lookups, and the exact keys behind it. Documents can be added
and taken away again; a line that falls under the limit leaves its filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.llm import text as T
from backroom.session import job_dir

KEYS_PER_SHARD, LEAST_SHARDS = 50_000, 64
SLOTS, MAX_KICKS = 4, 200
PAIR = np.dtype([("hi", "<i8"), ("lo", "<i8")])


class CuckooFilter:
    """Membership of 128-bit keys by 16-bit fingerprints in two buckets each.
    Never misses a key; takes deletions. Fingerprints that find no room go to
    an overflow list, so an insertion never fails."""

    def __init__(self, capacity: int):
        self.table = np.zeros((1 << max(1, int(capacity / SLOTS / 0.8)).bit_length(), SLOTS), "<u2")
        self.rest: list[tuple[int, int]] = []

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        new, (n, more) = cls(1), np.frombuffer(data, "<u4", 2)
        new.table = np.frombuffer(data, "<u2", n * SLOTS, 8).reshape(n, SLOTS).copy()
        new.rest = [*map(tuple, np.frombuffer(data, "<u4", 2 * more, 8 + 2 * n * SLOTS).reshape(-1, 2).tolist())]
        return new

    def dump(self) -> bytes:
        return np.array([len(self.table), len(self.rest)], "<u4").tobytes() + self.table.tobytes() + np.array(self.rest, "<u4").tobytes()

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each key."""
        print_ = (keys["lo"].view("<u8") >> np.uint64(48)).astype(np.int64) | 1
        first = keys["lo"] & (len(self.table) - 1)
        return print_, first, self.other(first, print_)

    def other(self, bucket, print_):
        return bucket ^ (print_ * 0x5BD1E995 >> 8) & (len(self.table) - 1)

    def __contains__(self, key) -> bool:
        return bool(self.contains(np.array([key], PAIR))[0])

    def contains(self, keys: np.ndarray) -> np.ndarray:
        print_, first, second = self.places(keys)
        found = ((self.table[first] == print_[:, None]) | (self.table[second] == print_[:, None])).any(1)
        if self.rest:
            held = np.array([b << 16 | p for b, p in self.rest])
            found |= np.isin(first << 16 | print_, held) | np.isin(second << 16 | print_, held)
        return found

    def add(self, keys: np.ndarray) -> None:
        for p, a, b in zip(*(x.tolist() for x in self.places(keys)), strict=True):
            for kick in range(MAX_KICKS):
                free = np.flatnonzero(self.table[a] == 0)
                if not len(free) and not kick:
                    a, free = b, np.flatnonzero(self.table[b] == 0)
                if len(free):
                    self.table[a, free[0]] = p
                    break
                slot = (p + kick) % SLOTS  # push one out to its other bucket
                p, self.table[a, slot] = int(self.table[a, slot]), p
                a = self.other(a, p)
            else:
                self.rest.append((a, p))

    def remove(self, keys: np.ndarray) -> None:
        """``keys`` must have been added."""
        for p, a, b in zip(*(x.tolist() for x in self.places(keys)), strict=True):
            for bucket in (a, b):
                if len(at := np.flatnonzero(self.table[bucket] == p)):
                    self.table[bucket, at[0]] = 0
                    break
            else:
                self.rest.remove((a, p) if (a, p) in self.rest else (b, p))


def line_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Lines of each text as codes into distinct lines, and for each distinct
    line its key (128-bit hash of the line stripped of white space at its ends,
    A-Z in lower case; zero for lines with nothing left)."""
    ends, codes, lines = T.encode_parts(pc.split_pattern(T.filled(texts), "\n"))
    plain = pc.ascii_lower(pc.ascii_trim_whitespace(lines)).to_pylist()
    keys = np.frombuffer(b"".join([xxhash.xxh3_128_digest(x) if x else bytes(16) for x in plain]), PAIR)
    return ends, codes, keys, lines


def count_lines(docs: DataFrame) -> DataFrame:
    """hi, lo, n_docs: documents that hold each distinct line key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in T.slices(batch, "text"):
                keys, _, _ = postings(some.column("text"))
                distinct, n = np.unique(keys, return_counts=True)
                yield pa.record_batch({"hi": distinct["hi"], "lo": distinct["lo"], "n_docs": n.astype(np.int64)})

    return docs.select("text").mapInArrow(run, "hi long, lo long, n_docs long").groupBy("hi", "lo").agg(F.sum("n_docs").alias("n_docs"))


def postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct non-empty line keys, in key order: the keys, the
    rows, and where a new key begins."""
    ends, codes, keys, _ = line_keys(texts)
    both = np.empty(len(codes), [*PAIR.descr, ("row", "<i8")])
    both["hi"], both["lo"], both["row"] = keys["hi"][codes], keys["lo"][codes], T.row_of(ends)
    both = both[(both["hi"] != 0) | (both["lo"] != 0)]
    both = both[np.lexsort((both["row"], both["lo"], both["hi"]))]
    same_key = (both["hi"][1:] == both["hi"][:-1]) & (both["lo"][1:] == both["lo"][:-1])
    both = both[np.concatenate([[True], ~(same_key & (both["row"][1:] == both["row"][:-1]))])[:len(both)]]
    found = np.empty(len(both), PAIR)
    found["hi"], found["lo"] = both["hi"], both["lo"]
    return found, both["row"], np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])[:len(found)])


class LineIndex:
    """Counts and shards in a folder; every change makes a new folder, so that
    earlier states stay readable."""

    def __init__(self, spark: SparkSession, folder: str, shards: int, min_docs: int):
        self.spark, self.folder, self.shards, self.min_docs = spark, folder, shards, min_docs

    @property
    def counts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/counts")

    @property
    def filters(self) -> DataFrame:
        """shard, filter, keys: the lines found in at least ``min_docs``
        documents, as a cuckoo filter and as the sorted exact keys."""
        return self.spark.read.parquet(f"{self.folder}/filters")

    @classmethod
    def build(cls, docs: DataFrame, min_docs: int) -> LineIndex:
        spark = docs.sparkSession
        new = cls(spark, job_dir(spark, "lines"), 0, min_docs)
        count_lines(docs).write.parquet(f"{new.folder}/counts")
        new.shards = max(LEAST_SHARDS, -(-new.counts.count() // KEYS_PER_SHARD))
        new._write_filters(None, new.counts.where(F.col("n_docs") >= min_docs).withColumn("up", F.lit(True)))
        return new

    def change(self, added: DataFrame | None = None, removed: DataFrame | None = None) -> LineIndex:
        """The index with documents added or taken away."""
        new = LineIndex(self.spark, job_dir(self.spark, "lines"), self.shards, self.min_docs)
        moved = self.counts.select("hi", "lo", F.col("n_docs").alias("old"), "n_docs")
        for docs, sign in ((added, 1), (removed, -1)):
            if docs is not None:
                moved = moved.union(count_lines(docs).select("hi", "lo", F.lit(0).cast("long"), sign * F.col("n_docs")))
        moved.groupBy("hi", "lo").agg(F.sum("old").alias("old"), F.sum("n_docs").alias("n_docs")).write.parquet(f"{new.folder}/moved")
        moved = self.spark.read.parquet(f"{new.folder}/moved")
        moved.where("n_docs > 0").select("hi", "lo", "n_docs").write.parquet(f"{new.folder}/counts")
        up = F.col("n_docs") >= self.min_docs
        new._write_filters(self.filters, moved.where(up != (F.col("old") >= self.min_docs)).withColumn("up", up))
        return new

    def _write_filters(self, old: DataFrame | None, moved: DataFrame) -> None:
        """Applies the keys that crossed the limit, shard by shard; a shard
        holds about ``KEYS_PER_SHARD`` keys at most."""
        old = old if old is not None else self.spark.createDataFrame([], "shard long, filter binary, keys binary")

        def update(before: pd.DataFrame, now: pd.DataFrame) -> pd.DataFrame:
            keys = np.empty(len(now), PAIR)
            keys["hi"], keys["lo"] = now["hi"], now["lo"]
            up = now["up"].to_numpy(bool)
            screen = CuckooFilter.load(before["filter"][0]) if len(before) else CuckooFilter(2 * len(keys))
            held = np.frombuffer(before["keys"][0], PAIR) if len(before) else keys[:0]
            screen.remove(keys[~up])
            screen.add(keys[up])
            held = np.sort(np.concatenate([held[~np.isin(held, keys[~up])], keys[up]]))
            shard = before["shard"][0] if len(before) else now["shard"][0]
            return pd.DataFrame({"shard": [shard], "filter": [screen.dump()], "keys": [held.tobytes()]})

        moved = moved.select(F.pmod("hi", F.lit(self.shards)).alias("shard"), "hi", "lo", "up")
        (old.groupBy("shard").cogroup(moved.groupBy("shard"))
         .applyInPandas(update, "shard long, filter binary, keys binary").write.parquet(f"{self.folder}/filters"))

    def repeated_lines(self, docs: DataFrame) -> DataFrame:
        """doc_id, keys: for documents with lines over the limit, those lines'
        keys. Each task streams lines past one shard at a time; a line costs
        one row for each slice of documents, however many hold it."""
        shards = self.shards

        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for some in T.slices(batch, "text"):
                    keys, rows, first = postings(some.column("text"))
                    ids = pa.ListArray.from_arrays(pa.array(np.append(first, len(keys)), pa.int32()), some.column("doc_id").take(pa.array(rows)))
                    yield pa.record_batch({"shard": keys["hi"][first] % shards, "filter": pa.nulls(len(first), pa.binary()),
                                           "keys": pa.array([k.tobytes() for k in keys[first]], pa.binary()), "docs": ids})

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, screen, exact = None, None, None
            for batch in batches:
                ids = batch.column("shard").to_numpy()
                cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1), len(ids)]
                for a, b in zip(cuts, cuts[1:], strict=False):
                    some = batch.slice(a, b - a)
                    if b > a and some.column("filter")[0].is_valid:  # the shard's own row comes before its lines
                        shard, screen = ids[a], CuckooFilter.load(some.column("filter")[0].as_py())
                        exact, some = np.frombuffer(some.column("keys")[0].as_py(), PAIR), some.slice(1)
                    if not some.num_rows or ids[a] != shard:
                        continue
                    keys = np.frombuffer(b"".join(some.column("keys").to_pylist()), PAIR)
                    maybe = np.flatnonzero(screen.contains(keys))
                    hit = maybe[np.isin(keys[maybe], exact)]
                    yield some.take(pa.array(hit)).select(["keys", "docs"])

        lines = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(spread, "shard long, filter binary, keys binary, docs array<long>")
        filters = self.filters.select("shard", "filter", "keys", F.lit(None).cast("array<long>").alias("docs"))
        found = (filters.union(lines).repartition("shard").sortWithinPartitions("shard", F.col("filter").isNull())
                 .mapInArrow(look_up, "keys binary, docs array<long>"))
        return found.select("keys", F.explode("docs").alias("doc_id")).groupBy("doc_id").agg(F.collect_set("keys").alias("keys"))


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` without the lines that the index counts in enough documents;
    the lines left are joined by line breaks. Adds n_lines, n_dropped. Null
    text is an empty line and stays null. All other columns stay."""
    names = docs.columns
    found = index.repeated_lines(docs).select(F.col("doc_id").alias("_doc"), F.col("keys").alias("_keys"))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(*names, "_keys")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in T.slices(batch, "text"):
                texts = some.column("text")
                ends, codes, keys, lines = line_keys(texts)
                drop, gone = some.column("_keys").to_pylist(), np.zeros(len(texts), np.int64)
                out = texts.to_pylist()
                for row in np.flatnonzero([bool(d) for d in drop]):
                    own = codes[ends[row]:ends[row + 1]]
                    away = np.isin(keys[own], np.frombuffer(b"".join(drop[row]), PAIR))
                    gone[row] = away.sum()
                    out[row] = "\n".join(lines.take(pa.array(own[~away])).to_pylist())
                yield pa.record_batch([pa.array(out, pa.string()) if n == "text" else some.column(n) for n in names]
                                      + [pa.array(np.diff(ends)), pa.array(gone)], [*names, "n_lines", "n_dropped"])

    schema = docs.select(*names).schema.add("n_lines", "long").add("n_dropped", "long")
    return joined.mapInArrow(cut, schema)


def deduplicate_lines(spark: SparkSession, sf_dir: str, min_docs: int = 10) -> DataFrame:
    """Removes every line that at least ``min_docs`` of the ``documents`` hold,
    and reports for each document how many lines went and the hash of what is
    left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs, LineIndex.build(docs, min_docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
