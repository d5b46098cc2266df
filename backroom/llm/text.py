"""Arrow helpers shared by the corpus operators: words, lines and batches."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backroom.session import job_dir

#: Bytes of text handled at once; keeps index arrays of a task at some 100 MB.
SLICE_BYTES = 12 << 20


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a uid for each row, written to the shared folder so that
    every reader sees the same ones; ids may be null or repeated."""
    folder = job_dir(docs.sparkSession, "rows")
    docs.withColumn("uid", F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def give_back_memory() -> None:
    """Returns freed memory to the system. Arrow and the C library would keep it,
    and Spark keeps Python processes from task to task."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose text takes about ``most`` bytes (a
    longer single text makes a run of its own)."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        done = size[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(size, done + most, side="right")))
        yield batch.slice(at, end - at)
        at = end
        give_back_memory()


def filled(texts: pa.Array) -> pa.Array:
    """Texts as 64-bit-offset strings, null as empty text. They are copied:
    Arrow's lower-casing misreads a slice that shares its parent's buffers."""
    return pc.fill_null(texts.cast(pa.large_string()), "").take(pa.array(np.arange(len(texts))))


def encode_parts(parts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary codes of a list array's strings: ``(ends, codes, values)``,
    where row i holds ``codes[ends[i]:ends[i + 1]]``."""
    ends = parts.offsets.to_numpy().astype(np.int64)
    coded = pc.dictionary_encode(parts.values.slice(ends[0], ends[-1] - ends[0]))
    return ends - ends[0], coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Runs of characters other than ASCII white space, as dictionary codes in
    the form of :func:`encode_parts`; ``lower`` turns A-Z to a-z."""
    texts = filled(texts)
    ends, codes, values = encode_parts(pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts))
    empty = pc.index(values, pa.scalar("", values.type)).as_py()
    if empty >= 0:  # white space at either end of a text leaves an empty part
        real = codes != empty
        ends = np.concatenate([[0], np.cumsum(real)])[ends]
        codes = codes[real]
    return ends, codes, values


def row_of(ends: np.ndarray) -> np.ndarray:
    """The row number of every part."""
    return np.repeat(np.arange(len(ends) - 1), np.diff(ends))


def row_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each row's parts (0 for rows without parts)."""
    run = np.concatenate([[0], np.cumsum(values)])
    return run[ends[1:]] - run[ends[:-1]]


def spread(ids_of: list[bytes], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit ids of all parts in a row, given those of each distinct part,
    and the number of ids up to each part's end."""
    size = np.fromiter(map(len, ids_of), np.int64, len(ids_of)) // 4
    first, ids = np.cumsum(size) - size, np.frombuffer(b"".join(ids_of), "<u4")
    counts = size[codes]
    done = np.cumsum(counts)
    return ids[np.repeat(first[codes] - done + counts, counts) + np.arange(done[-1] if len(done) else 0)], done
