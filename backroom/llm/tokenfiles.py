"""Token-id files for training: one concatenated id array per segment, with
document boundaries in Elias-Fano form.

A segment is a byte string: a header, the ids as little-endian 16- or 32-bit
integers, and the boundaries (each document's end offset) split into low bits,
stored as they are, and high bits, stored as a unary bit vector with a sampled
select index. That takes about 2 + log2(ids / documents) bits a document.
Segments are rows of a Parquet folder, so any store that Spark reaches can
hold them and Spark commits them.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.llm import text as T
from backroom.session import job_dir

MAGIC = b"EFID"
HEADER = struct.Struct("<4sBBxxQQ")  # magic, bytes an id, low bits a boundary, documents, ids
SAMPLE = 256  # boundaries between two entries of the select index
WORDS_KEPT = 300_000  # words after which an encoder forgets those it hasn't met since the last time
SLICE_BYTES = 12 << 20


class EliasFano:
    """A non-decreasing integer sequence with constant-time access by rank."""

    def __init__(self, n: int, bits: int, low: np.ndarray, high: np.ndarray, index: np.ndarray):
        self.n, self.bits, self.low, self.high, self.index = n, bits, low, high, index

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        places = (values >> bits) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        low = (values[:, None] >> np.arange(bits)) & 1
        return cls(n, bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), places[::SAMPLE].astype("<u8"))

    @classmethod
    def size(cls, n: int, bits: int, last: int) -> tuple[int, int, int]:
        """Bytes of the low bits, the high bits and the select index."""
        return (n * bits + 7) // 8, ((last >> bits) + n + 7) // 8 if n else 0, 8 * -(-n // SAMPLE)

    def select(self, i: int) -> int:
        """Value ``i``, from the nearest indexed place on."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at, left = int(self.index[i // SAMPLE]), i % SAMPLE
        byte, skip = at // 8, at % 8
        while True:  # a window of the bit vector at a time
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + 256], bitorder="little")[skip:])
            if left < len(ones):
                place = byte * 8 + skip + int(ones[left])
                break
            left, byte, skip = left - len(ones), byte + 256, 0
        first = i * self.bits
        part = int.from_bytes(self.low[first // 8:(first + self.bits) // 8 + 1].tobytes(), "little") >> first % 8
        return (place - i) << self.bits | part & ((1 << self.bits) - 1)

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        low = np.unpackbits(self.low, count=self.n * self.bits, bitorder="little").reshape(self.n, self.bits)
        return (places - np.arange(self.n) << self.bits) | low.astype(np.int64) @ (1 << np.arange(self.bits, dtype=np.int64))


def pack_segment(ids: np.ndarray, ends: np.ndarray) -> bytes:
    """``ends``: where each document's ids end; the last is ``len(ids)``."""
    ef, width = EliasFano.of(ends), 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return b"".join([HEADER.pack(MAGIC, width, ef.bits, len(ends), len(ids)), ef.index.tobytes(), ef.low.tobytes(),
                     ef.high.tobytes(), ids.astype(f"<u{width}").tobytes()])


def read_segment(data: bytes) -> tuple[np.ndarray, EliasFano]:
    """The ids and the document ends of a segment."""
    magic, width, bits, n, total = HEADER.unpack_from(data)
    low, high, index = EliasFano.size(n, bits, total)
    if magic != MAGIC or len(data) != HEADER.size + index + low + high + width * total:
        raise ValueError("not a whole token segment")
    at = np.cumsum([HEADER.size, index, low, high])
    part = lambda k, kind: np.frombuffer(data, kind, offset=at[k], count=(at[k + 1] - at[k]) // np.dtype(kind).itemsize)
    return (np.frombuffer(data, f"<u{width}", offset=at[3]), EliasFano(n, bits, part(1, np.uint8), part(2, np.uint8), part(0, "<u8")))


class WordEncoder:
    """Ids of texts under a tokenizer that drops white space, so that each word
    can be encoded once. A bounded number of words is remembered."""

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer, self.known, self.older = Tokenizer.from_file(tokenizer), {}, {}

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, ``end_id`` after each, and where each text ends."""
        ends, codes, values = T.words(texts)
        values = values.to_pylist()
        if len(self.known) > WORDS_KEPT:
            self.known, self.older = {}, self.known
        if self.older:
            self.known.update((w, self.older[w]) for w in values if w in self.older)
        new = [w for w in values if w not in self.known]
        for at in range(0, len(new), 50_000):
            some = new[at:at + 50_000]
            coded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(some, coded, strict=True))
        of_word = [*map(self.known.__getitem__, values), np.array([end_id], "<u4").tobytes()]
        ids, done = T.spread(of_word, np.insert(codes, ends[1:], len(values)))
        return ids, done[ends[1:] + np.arange(len(texts))]


@functools.cache
def shared_encoder(tokenizer: str) -> WordEncoder:
    """One encoder for each Python process; Spark reuses these, so a task knows
    the words that earlier ones met."""
    return WordEncoder(tokenizer)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encodes ``docs`` (doc_id, text) and writes segments in ascending doc_id
    order; equal ids go by text, null ids come first, null text is empty.
    Columns: part and before (the task, and the ids that it wrote earlier),
    n_ids, doc_ids, segment."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = shared_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for some in T.slices(batch, "text", SLICE_BYTES):
                ids, ends = encode(some.column("text"), end_id)
                yield pa.record_batch({"part": pa.array([part], pa.int32()), "before": [before], "n_ids": [len(ids)],
                                       "doc_ids": pa.array([some.column("doc_id")], pa.list_(pa.int64())), "segment": [pack_segment(ids, ends)]})
                before += len(ids)

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(pack, "part int, before long, n_ids long, doc_ids array<long>, segment binary").write.parquet(folder))


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents
    before it), n_tokens, and ids_crc32 over its ids as 32-bit integers."""
    files = spark.read.parquet(folder)
    start, starts = 0, {}  # one entry for each task that wrote
    for part, n in sorted(map(tuple, files.groupBy("part").agg(F.max(F.col("before") + F.col("n_ids"))).collect())):
        starts[part], start = start, start + n

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, before, doc_ids, segment in zip(*batch.columns, strict=True):
                ids, boundaries = read_segment(segment.as_py())
                ends = boundaries.all()
                first = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                crc = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(first, ends, strict=True)]
                yield pa.record_batch({"doc_id": doc_ids.values, "start": first + (starts[part.as_py()] + before.as_py()),
                                       "n_tokens": ends - first, "ids_crc32": pa.array(crc, pa.int64())})

    return files.select("part", "before", "doc_ids", "segment").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all ``documents`` as token files and reports, from the files,
    where each document lies. ``tokenizer`` defaults to the word-level BPE in
    the folder that TOKENIZER_DIR names."""
    folder = job_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder,
                 tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_index(spark, folder)
