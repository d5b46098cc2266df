"""Quality rules on repetition: how much of a text lies in repeated n-grams
and repeated lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.llm import text as T

#: The largest share of a text's word characters that may lie in repeated
#: n-grams, by n, and in repeated lines: the limits that published rules for
#: web text use.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20
STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit integers over all bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them are not the first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:]] = same
    any_ = again.copy()
    any_[order[:-1]] |= same
    return any_, again


def covered(starts: np.ndarray, n: int) -> np.ndarray:
    """Words inside the n-word windows that begin where ``starts`` is true."""
    steps = np.concatenate([starts.astype(np.int32), np.zeros(n, np.int32)])
    steps[n:] -= starts.astype(np.int32)
    return np.cumsum(steps)[:len(starts)] > 0


def measure(texts: pa.Array, lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Repetition figures for each text; ``gram_n`` are the word characters in
    n-grams that the text holds at least twice."""
    texts = T.filled(texts)
    ends, codes, values = T.words(texts)
    row, size = T.row_of(ends), pc.utf8_length(values).to_numpy(zero_copy_only=False)[codes].astype(np.int64)
    out = {"n_words": np.diff(ends), "word_chars": T.row_sums(size, ends),
           "n_symbols": pc.count_substring_regex(texts, r"[#*$%&|<>]").to_numpy(zero_copy_only=False).astype(np.int64)}
    token = mixed(codes.astype(np.uint64) + STEP)
    left = ends[1:][row] - np.arange(len(codes))  # words from here to the end of the text
    rolling = mixed(row.astype(np.uint64))  # equal windows count only within a text
    for n in range(1, max(3, *lengths) + 1):
        rolling = rolling * STEP  # Horner's rule, one word further
        rolling[:len(codes) - n + 1] += token[n - 1:]
        if n == 3 or n in lengths:
            whole = np.flatnonzero(left >= n)
            twice = np.zeros(len(codes), bool)
            twice[whole] = repeated(rolling[whole])[0]
            inside = covered(twice, n)
            if n == 3:
                out["n_repeat_words"] = T.row_sums(inside, ends)
            if n in lengths:
                out[f"gram_{n}"] = T.row_sums(size * inside, ends)
    line_ends, line_codes, lines = T.encode_parts(pc.split_pattern(texts, "\n"))
    of_line, _, _ = T.words(lines)
    filled = (np.diff(of_line) > 0)[line_codes]
    again = np.zeros(len(line_codes), bool)
    again[filled] = repeated(T.row_of(line_ends)[filled].astype(np.int64) << 32 | line_codes[filled])[1]
    out["n_dup_lines"] = T.row_sums(again, line_ends)
    letters = pc.utf8_length(pc.replace_substring_regex(lines, r"[\x20\x09-\x0D]+", "")).to_numpy(zero_copy_only=False)
    out["dup_line_chars"] = T.row_sums(letters[line_codes].astype(np.int64) * again, line_ends)
    return out


def repetition_rules(docs: DataFrame, ngram_limits: dict[int, float] = NGRAM_LIMITS, line_limit: float = LINE_LIMIT,
                     least_words: int = 50) -> DataFrame:
    """Judges every text of ``docs`` (doc_id, text; null text is empty).

    ``base_failed``: fewer than ``least_words`` words, or over half of the
    words lie in three-word windows that occur again. ``kept``: not so, and no
    length n has more than its share of characters in repeated n-grams, nor
    the lines that repeat an earlier one more than ``line_limit``."""
    lengths = tuple(sorted(ngram_limits))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars", *(f"gram_{n}" for n in lengths)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in T.slices(batch, "text"):
                found = measure(some.column("text"), lengths)
                yield pa.record_batch([some.column("doc_id"), *(pa.array(found[n].astype(np.int64)) for n in names)], ["doc_id", *names])

    share = lambda c: F.col(c) / F.greatest(F.col("word_chars"), F.lit(1))
    fine = share("dup_line_chars") <= line_limit
    for n in lengths:
        fine &= share(f"gram_{n}") <= ngram_limits[n]
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, " + ", ".join(f"{n} long" for n in names))
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fine))


def judge_repetition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition figures and verdict for every row of ``documents``."""
    return repetition_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"))
