"""How the sources of a language differ in their use of words.

Every document becomes an exact sparse vector of term counts. The terms that
enough documents of a language hold are kept, however many there are. The vectors
are added up by source, and the sources of a language compared pair by pair and
with the language as a whole. All arithmetic is on integers.

A term is a run of letters, where every character beyond ASCII counts as one;
A-Z are lower-cased. Null texts, languages and sources count as empty ones, and
repeated documents count each time. Very frequent terms are added up within each
task before they are sent on, so a source with most of the documents is no heavier
for one task than others. The driver gets a row for each source of a language, no
terms; the result has a row for each pair of sources, so they must be countable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backroom.llm.text import filled, row_of, slices, words
from backroom.session import job_dir

UNIT = 1_000_000_000
#: What every byte of a text becomes: letters lower-cased, other ASCII a space.
AS_TERMS = bytes(b | 0x20 if chr(b).isalpha() and b < 128 else b if b > 127 else 0x20 for b in range(256))


def document_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """The nonzero term counts of every text: ``(rows, terms, counts, names)``."""
    texts = filled(texts)
    _, offsets, data = texts.buffers()
    plain = pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(data.to_pybytes().translate(AS_TERMS) if data else b""))
    ends, codes, names = words(plain)
    cells, counts = np.unique(row_of(ends) * (len(names) + 1) + codes, return_counts=True)
    return cells // (len(names) + 1), cells % (len(names) + 1), counts, names


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, source, term, docs, n: the vectors of some documents added up."""
    for batch in batches:
        for part in slices(batch, "text"):
            rows, terms, counts, names = document_vectors(part.column("text"))
            lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            cells, cell = np.unique(group[rows] * max(1, len(names)) + terms, return_inverse=True)
            group, terms = np.divmod(cells, max(1, len(names)))
            columns = [lang.dictionary.take(pa.array(group // len(source.dictionary))), source.dictionary.take(pa.array(group % len(source.dictionary))),
                       names.take(pa.array(terms)), np.bincount(cell, minlength=len(cells)), np.bincount(cell, counts, len(cells)).astype(np.int64)]
            yield pa.record_batch([c.cast(pa.string()) if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["lang", "source", "term", "docs", "n"])


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """lang, term, n and by_source (source, n): every term that at least
    ``min_docs`` documents of the language hold, with its counts."""
    counts = docs.mapInArrow(count_terms, "lang string, source string, term string, docs long, n long").groupBy("lang", "source", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    return counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("by_source")).where(
        F.col("docs") >= min_docs).drop("docs")


def share(n: Column, size: Column) -> Column:
    """The smoothed share of a term, in billionths; ``size`` counts all terms
    and, once more, the different ones."""
    return F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(UNIT), size.cast("decimal(20,0)")) + 1


def shares(n: np.ndarray, size: np.ndarray) -> np.ndarray:
    """:func:`share` by long division, three digits at a time to stay in 64 bits."""
    whole, rest = np.divmod(n + 1, size)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + digits
    return whole + 1


def pair_sums(terms: DataFrame, sources: dict[str, tuple[list[str], list[int]]]) -> DataFrame:
    """lang, source, item, value: the distance of each source of a language from
    each other one, over all kept terms. ``sources``: their names and sizes."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                names, sizes = sources[lang]
                total = totals.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                some = batch.column("by_source").filter(pa.array(langs.indices.to_numpy() == code))
                for at in range(0, len(some), step := max(1, 1_000_000 // len(names))):
                    entries = some.slice(at, step)
                    inner, counts = entries.flatten(), np.zeros((len(entries), len(names)), np.int64)
                    column = pc.index_in(inner.field("source"), pa.array(names)).to_numpy()
                    counts[np.repeat(np.arange(len(entries)), np.diff(entries.offsets.to_numpy())), column] = inner.field("n").to_numpy()
                    p = shares(counts, np.array(sizes))
                    for item, q in enumerate(p.T):
                        total[:, item] += ((p - q[:, None]) ** 2 // q[:, None]).sum(0)
        for lang, total in totals.items():
            names = pa.array(sources[lang][0])
            row, item = map(pa.array, np.divmod(np.arange(total.size), len(names)))
            yield pa.record_batch([pa.array([lang] * total.size), names.take(row), names.take(item), pa.array(total.ravel())], ["lang", "source", "item", "value"])

    return terms.select("lang", "by_source").mapInArrow(add_up, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))


def compare_sources(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """lang, source, part, item, value, rank for ``docs`` (text, lang, source).

    Part ``pair`` has the distance from each other source of the language, all
    ranked. Part ``term`` has the terms that the source uses more than the language
    does, with what each adds to the distance from it, up to rank ``top``. A
    distance adds up (p - q)^2 / q over terms, for shares p of the source and q."""
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "divergence")
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    kept_terms(docs, min_docs).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    by_source = terms.select("lang", "term", F.col("n").alias("all_n"), F.inline("by_source"))
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("n").alias("lang_n"))
    found = by_source.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    (docs.select("lang", "source").distinct().join(found, ["lang", "source"], "left").join(langs, "lang", "left")
     .select("lang", "source", (F.coalesce("source_n", F.lit(0)) + F.col("kept")).alias("size"), (F.col("lang_n") + F.col("kept")).alias("lang_size"))
     .write.parquet(f"{folder}/sources"))
    sources = spark.read.parquet(f"{folder}/sources")
    known: dict[str, tuple[list[str], list[int]]] = {}
    for r in sources.where("size is not null").collect():
        for values, value in zip(known.setdefault(r.lang, ([], [])), (r.source, r.size), strict=True):
            values.append(value)

    others = sources.select("lang", F.col("source").alias("item"))
    pairs = (sources.select("lang", "source").join(others, "lang").where(F.col("source") != F.col("item"))
             .join(pair_sums(terms, known), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    p, q = F.col("p"), F.col("q")
    telling = (by_source.join(sources, ["lang", "source"]).withColumns({"p": share(F.col("n"), F.col("size")), "q": share(F.col("all_n"), F.col("lang_size"))})
               .where(p > q).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), q).alias("value")))

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")))

    return ranked(pairs).union(ranked(telling).where(F.col("rank") <= top))


def audit_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compares the sources of ``documents`` within each language."""
    return compare_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
