"""Near-duplicate join: texts whose sets of word n-grams are much alike.

MinHash signatures are cut into bands, and texts that agree in a whole band
meet. Meeting texts form families; a family is compared in blocks of bounded
size on the full n-gram sets, and only each text's number of links and enough
links to hold a group together leave a task. So a group of many thousand copies
costs no row for each pair, and no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.llm import text as T
from backroom.llm.components import components
from backroom.llm.repetition import STEP, mixed
from backroom.session import job_dir

BLOCK = 512
ROWS = 7  # signature values a band; more of them keep loosely alike texts apart


def bands_for(similarity: float, recall: float, rows: int = ROWS) -> int:
    """Bands at which two texts of this similarity meet with this chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams as sorted 64-bit hashes, and where each
    text's begin (with the end). Fewer than n words are one n-gram."""
    ends, codes, values = T.words(texts)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, values.to_pylist()), np.uint64, len(values))
    word, row = hashes[codes], T.row_of(ends)
    size = np.diff(ends)
    span = np.minimum(size, n)[row]
    left, rolling = ends[1:][row] - np.arange(len(codes)), np.zeros(len(codes), np.uint64)
    for k in range(n):
        more = np.flatnonzero(left > k)
        more = more[span[more] > k]
        rolling[more] = rolling[more] * STEP + word[more + k]
    starts = left >= span
    row, gram = row[starts], mixed(rolling[starts])
    order = np.lexsort((gram, row))
    row, gram = row[order], gram[order]
    new = np.concatenate([[True], (gram[1:] != gram[:-1]) | (row[1:] != row[:-1])])[:len(gram)]
    return gram[new], np.searchsorted(row[new], np.arange(len(size) + 1))


def band_hashes(grams: np.ndarray, first: np.ndarray, bands: int, rows: int = ROWS) -> np.ndarray:
    """One hash for each text and band; texts without words get zeros."""
    full = np.flatnonzero(np.diff(first))
    out = np.zeros((len(first) - 1, bands), np.uint64)
    factors = np.random.default_rng(7).integers(1, 1 << 63, (bands, rows), np.uint64) | np.uint64(1)
    for band in range(bands) if len(full) else ():
        for factor in factors[band]:
            least = np.minimum.reduceat((grams ^ factor >> np.uint64(7)) * factor, first[full])
            out[full, band] = mixed(out[full, band] * STEP + least + np.uint64(band))
    return out


def overlaps(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Common n-grams of every two of the sets. Frequent ones are counted by a
    matrix product, the others by their short lists of owners."""
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    order = np.argsort(grams, kind="stable")
    gram, owner = grams[order], owner[order]
    _, code, count = np.unique(gram, return_inverse=True, return_counts=True)
    often = count > 16
    own, out = often[code], np.zeros((n, n), np.int64)
    place, of = (np.cumsum(often) - 1)[code[own]], owner[own]
    for at in range(0, int(often.sum()), 8192):  # a bounded part of the matrix at a time
        cut, common = slice(*np.searchsorted(place, [at, at + 8192])), np.zeros((n, 8192), np.float32)
        common[of[cut], place[cut] - at] = 1
        out += (common @ common.T).astype(np.int64)
    code, owner = code[~own], owner[~own]
    for k in range(1, 16):
        same = np.flatnonzero(code[k:] == code[:-k])
        if not len(same):
            break
        pairs = np.bincount(owner[same] * n + owner[same + k], minlength=n * n).reshape(n, n)
        out += pairs + pairs.T
    return out


def near_duplicates(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """One row for every row of ``docs`` (doc_id, text): doc_id, class_id (the
    smallest doc_id of all that links connect with it), copies (rows with just
    its n-grams, itself included), linked_texts (different sets of n-grams with
    at least this Jaccard similarity) and links (the other rows with them or
    with its own). Null texts are empty; texts without words are copies of each
    other."""
    rows = docs.select(F.monotonically_increasing_id().alias("uid"), "doc_id", "text")
    return group_rows(rows, n, similarity, recall).drop("uid", "root")


def group_rows(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """The columns of :func:`near_duplicates` after the uid that each row brings
    and the root, which is the same for all rows that links connect."""
    spark, bands = docs.sparkSession, bands_for(similarity, recall)
    folder = job_dir(spark, "ngrams")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in T.slices(batch, "text", T.SLICE_BYTES // 2):
                grams, first = ngram_sets(some.column("text"), n)
                hashes = band_hashes(grams, first, bands).view(np.int64)
                short = (grams >> np.uint64(32)).astype("<u4")  # two texts mistake a gram once in 2**32 pairs of them
                sets = [short[a:b].tobytes() for a, b in zip(first, first[1:], strict=False)]
                node = [xxhash.xxh3_64_intdigest(grams[a:b].tobytes()) for a, b in zip(first, first[1:], strict=False)]
                yield pa.record_batch({
                    "uid": some.column("uid"), "doc_id": some.column("doc_id"), "node": pa.array(np.array(node, np.uint64).view(np.int64)),
                    "bands": pa.ListArray.from_arrays(pa.array(np.arange(len(node) + 1) * bands, pa.int32()), pa.array(hashes.ravel())), "grams": pa.array(sets, pa.binary())})

    (docs.select("uid", F.col("doc_id").cast("long"), "text")
     .mapInArrow(sketch, "uid long, doc_id long, node long, bands array<long>, grams binary").write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")
    rows.groupBy("node").agg(F.count("*").alias("copies"), F.min("uid").alias("uid")).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    met = rows.select("uid", "bands").join(texts.select("uid", "node"), "uid").select("node", F.posexplode("bands").alias("band", "hash"))
    least = met.groupBy("band", "hash").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    family = components(met.join(least, ["band", "hash"]).select(F.col("node").alias("a"), F.col("least").alias("b")))

    family.write.parquet(f"{folder}/families")
    family = spark.read.parquet(f"{folder}/families")
    parts = family.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    blocks = (family.join(parts, "root").join(texts, "node").withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
              .join(rows.select("uid", "grams"), "uid")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "copies", "grams"))
    (blocks.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j")
     .mapInArrow(compare_blocks(similarity), "node long, linked_texts long, linked_rows long, least long").write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")
    group = components(links.select(F.col("node").alias("a"), F.col("least").alias("b")))
    counted = links.groupBy("node").agg(F.sum("linked_texts").alias("linked_texts"), F.sum("linked_rows").alias("linked_rows"))
    by_text = texts.join(counted, "node", "left").join(group, "node", "left").select(
        "node", "copies", F.coalesce("linked_texts", F.lit(0)).alias("linked_texts"), F.coalesce("linked_rows", F.lit(0)).alias("linked_rows"), F.coalesce("root", "node").alias("root"))
    by_text.write.parquet(f"{folder}/groups")
    by_text = spark.read.parquet(f"{folder}/groups")
    ids = rows.groupBy("node").agg(F.min("doc_id").alias("least"))
    class_id = by_text.select("node", "root").join(ids, "node").groupBy("root").agg(F.min("least").alias("class_id"))
    return rows.select("uid", "doc_id", "node").join(by_text.join(class_id, "root"), "node").select(
        "uid", "root", "doc_id", "class_id", "copies", "linked_texts", (F.col("linked_rows") + F.col("copies") - 1).alias("links"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the
    smallest id; a null id comes last."""
    rows, folder = T.number_rows(docs), job_dir(docs.sparkSession, "near")
    group_rows(rows).select("uid", "doc_id", "root").write.parquet(folder)
    groups = docs.sparkSession.read.parquet(folder)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "uid")).alias("first")).select("first.uid")
    return rows.join(groups.select("uid").join(first, "uid", "left_anti"), "uid", "left_anti").select(docs.columns)


def compare_blocks(similarity: float):
    """Compares the texts of each (root, i, j) with each other: within the one
    block if i = j, else across the two. A text's row has its links and the
    smallest text that links lead to."""

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        _, i, j, own, node, copies, grams = zip(*rows, strict=True)
        size = np.array([len(g) // 4 for g in grams])
        common = overlaps(np.frombuffer(b"".join(grams), "<u4"), np.concatenate([[0], np.cumsum(size)]))
        linked = common >= similarity * (size[:, None] + size - common) - 1e-9
        np.fill_diagonal(linked, False)
        side, node = np.array(own), np.array(node)
        if i[0] != j[0]:
            linked &= side[:, None] != side
        least, before = node.copy(), None
        while before is None or (least != before).any():
            before = least
            least = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(1))
        found = linked.any(1)
        return pa.record_batch({"node": node[found], "linked_texts": linked.sum(1)[found], "linked_rows": (linked @ np.array(copies))[found], "least": least[found]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and held[0][:3] != row[:3]:
                    yield compare(held)
                    held = []
                held.append(row)
        if held:
            yield compare(held)

    return run


def join_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near duplicates among all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
