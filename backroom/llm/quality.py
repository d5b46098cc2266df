"""Document quality by hierarchical empirical Bayes.

A small classifier gives each document evidence of its own. The sites that
documents come from (host, and path below it) have rates of bad documents,
estimated from all documents and shrunk: a path towards its host, a host
towards the whole corpus, the more the fewer documents it has. The verdict
combines the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.llm import text as T
from backroom.session import job_dir

#: Labelled documents taken for training at most, and marker words kept.
TRAINING_ROWS, MARKER_WORDS = 20_000, 2_000
SURE = 4.5  # standard errors between a marker word's rate and the label's
#: Characters whose share of a text tells prose from tables, markup and junk.
SHAPES = {"symbols": r"[#*$%&<>]", "bars": r"\|", "capitals": r"\p{Lu}", "digits": r"\d", "marks": r"[!?]", "stops": r"[.,;:]", "other": r"[^\p{L}\s]"}
LABELS = ("poor", "toxic")
SLICE_BYTES = T.SLICE_BYTES // 2  # of text measured at once


@dataclass
class Model:
    """Marker words with their log odds for each label, and the weights of the
    logistic regressions over :func:`features`."""

    words: pa.Array
    odds: np.ndarray
    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray


def features(texts: pa.Array, words: pa.Array, odds: np.ndarray) -> np.ndarray:
    """Per text: for each label the largest log odds and the sum over distinct
    marker words, then shares of character kinds, and repetition."""
    texts = T.filled(texts)
    ends, codes, values = word_set(texts)
    place = pc.fill_null(pc.index_in(values, words), -1).to_numpy(zero_copy_only=False)
    row = T.row_of(ends)
    pairs = np.unique(row << 32 | codes)
    row_, mark = pairs >> 32, place[pairs & 0xFFFFFFFF]
    row_, mark = row_[mark >= 0], mark[mark >= 0]
    chars = np.maximum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), 1).astype(float)
    n, distinct = np.diff(ends), np.bincount(pairs >> 32, minlength=len(texts))
    out = []
    for k in range(len(LABELS)):
        top = np.zeros(len(texts))
        np.maximum.at(top, row_, odds[mark, k])
        out += [top, np.sign(s := np.bincount(row_, odds[mark, k], len(texts))) * np.log1p(np.abs(s))]
    for pattern in SHAPES.values():
        share = pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False) / chars
        out += [share, np.sqrt(share)]
    return np.column_stack([*out, np.log1p(n), n / chars, distinct / np.maximum(n, 1), np.log1p(distinct) / np.log(n + np.e)])


def word_set(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words without the punctuation around them, in lower case."""
    ends, codes, values = T.words(texts, lower=True)
    plain = pc.dictionary_encode(pc.ascii_trim(values, ".,;:!?\"'()"))
    return ends, plain.indices.to_numpy(zero_copy_only=False)[codes] if len(codes) else codes, plain.dictionary


def labelled(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """doc_id, text, poor, toxic for at most ``rows`` labelled documents, chosen
    by a hash of the id. A document with several labels is as bad as the worst."""
    one = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.coalesce(1 - F.col("quality"), F.lit(0))).alias("poor"), F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    some = one.orderBy(F.xxhash64("doc_id")).limit(rows)
    return docs.select(F.col("doc_id"), "text").join(F.broadcast(some), "doc_id")  # bounded by the limit


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the offset."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * len(x) * np.eye(len(w)), x.T @ (y - p) - ridge * len(x) * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def choose_markers(words: DataFrame, totals: dict[str, int]) -> tuple[pa.Array, np.ndarray]:
    """The words that most surely occur more often under a label than
    elsewhere, with their log odds, which are shrunk towards the label's rate."""
    words = words.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", *LABELS))).where("n >= 3 and word <> ''")
    for k in LABELS:
        rate = F.lit((totals[k] + 1) / (totals["n"] + 2))
        prior = (F.col(k) + 3 * rate) / (F.col("n") + 3)
        words = words.withColumn(f"odds_{k}", F.log(prior / (1 - prior)) - F.log(rate / (1 - rate))).withColumn(
            f"sure_{k}", (F.col(k) - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate)))
    surest = F.greatest(*(F.col(f"sure_{k}") for k in LABELS))
    best = words.where(surest > SURE).orderBy(surest.desc(), "word").limit(MARKER_WORDS).toArrow()
    odds = [np.where(best[f"sure_{k}"].to_numpy() > SURE, best[f"odds_{k}"].to_numpy(), 0) for k in LABELS]
    return best["word"].combine_chunks().cast(pa.large_string()), np.column_stack(odds)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """The weights are fitted on features from marker words that the other half
    of the labelled documents chose, so they know how far to trust such words;
    the finished model has marker words from all of them."""
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "labelled")
    labelled(docs, labels, rows).select("text", *(F.col(k).cast("int").alias(k) for k in LABELS),
                                        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int").alias("half")).write.parquet(folder)
    known = spark.read.parquet(folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in T.slices(batch, "text", SLICE_BYTES):
                ends, codes, values = word_set(some.column("text"))
                pairs = np.unique(T.row_of(ends) << 32 | codes)
                row, code = pairs >> 32, pairs & 0xFFFFFFFF
                half, y = some.column("half").to_numpy()[row], [some.column(k).to_numpy()[row] for k in LABELS]
                for h in (0, 1):
                    sums = [np.bincount(code[half == h], v[half == h], len(values)).astype(np.int64) for v in (np.ones(len(row)), *y)]
                    yield pa.record_batch([values.cast(pa.string()), pa.array(np.full(len(values), h, np.int32)), *map(pa.array, sums)], ["word", "half", "n", *LABELS])

    known.mapInArrow(count, "word string, half int, n long, " + ", ".join(f"{k} long" for k in LABELS)).groupBy("word", "half").agg(
        *(F.sum(c).alias(c) for c in ("n", *LABELS))).where("n > 0").write.parquet(f"{folder}-words")
    words = spark.read.parquet(f"{folder}-words")
    totals = {r["half"]: r.asDict() for r in known.groupBy("half").agg(F.count("*").alias("n"), *(F.sum(k).alias(k) for k in LABELS)).collect()}
    total = lambda halves: {c: sum(totals[h][c] for h in halves if h in totals) for c in ("n", *LABELS)}

    x, y = [], []
    for half in (0, 1):
        markers, odds = choose_markers(words.where(F.col("half") != half), total([1 - half]))

        def measure(batches: Iterator[pa.RecordBatch], markers=markers, odds=odds) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for some in T.slices(batch, "text", SLICE_BYTES):
                    found = features(some.column("text"), markers, odds)
                    yield pa.record_batch({"x": pa.array(found.tolist(), pa.list_(pa.float64())), **{k: some.column(k) for k in LABELS}})

        found = known.where(F.col("half") == half).mapInArrow(measure, "x array<double>, " + ", ".join(f"{k} int" for k in LABELS)).toArrow()
        x += found["x"].to_pylist()
        y += zip(*(found[k].to_pylist() for k in LABELS), strict=True)
    markers, odds = choose_markers(words, total([0, 1]))
    width = features(pa.array([""]), markers, odds).shape[1]
    x, y = np.array(x, float).reshape(-1, width), np.array(y, float).reshape(-1, len(LABELS))
    centre, scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(width), np.ones(width))
    weights = [fit((x - centre) / scale, v) if 0 < v.sum() < len(v) else np.append(np.zeros(width), -10.0) for v in y.T]  # no examples: never
    return Model(markers, odds, np.column_stack(weights), centre, scale)


def evidence(docs: DataFrame, model: Model) -> DataFrame:
    """uid, doc_id, host, path and each label's log odds from the text alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in T.slices(batch, "text", SLICE_BYTES):
                x = (features(some.column("text"), model.words, model.odds) - model.centre) / model.scale
                z = np.clip(x @ model.weights[:-1] + model.weights[-1], -30, 30)
                yield pa.record_batch([*(some.column(c) for c in ("uid", "doc_id", "host", "path")), *map(pa.array, z.T)], ["uid", "doc_id", "host", "path", *LABELS])

    return docs.select("uid", F.col("doc_id").cast("long"), "host", "path", "text").mapInArrow(
        run, "uid long, doc_id long, host string, path string, " + ", ".join(f"{k} double" for k in LABELS))


def chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def shrunk_rates(found: DataFrame, strength: float) -> DataFrame:
    """For each host and path the rates of bad documents: a path's mean chance
    counts as much as its documents, its host's rate as ``strength`` more, and
    the host's rate is drawn towards the whole corpus in the same way."""
    by_path = found.groupBy("host", "path").agg(F.count("*").alias("n"), *(F.sum(chance(F.col(k))).alias(k) for k in LABELS))
    by_host = by_path.groupBy("host").agg(F.sum("n").alias("n_host"), *(F.sum(k).alias(f"host_{k}") for k in LABELS))
    whole = by_host.agg(F.sum("n_host").alias("n_all"), *(F.sum(f"host_{k}").alias(f"all_{k}") for k in LABELS))
    rates = by_path.join(by_host, by_path["host"].eqNullSafe(by_host["host"])).drop(by_host["host"]).join(F.broadcast(whole))  # one row
    for k in LABELS:
        rates = rates.withColumn(f"all_{k}", F.col(f"all_{k}") / F.col("n_all"))
        rates = rates.withColumn(f"host_{k}", (F.col(f"host_{k}") + strength * F.col(f"all_{k}")) / (F.col("n_host") + strength))
        rates = rates.withColumn(f"site_{k}", (F.col(k) + strength * F.col(f"host_{k}")) / (F.col("n") + strength))
    return rates.select("host", "path", *(f"{a}_{k}" for k in LABELS for a in ("all", "site")))


def classify(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", strength: float = 50.0, limit: float = 0.5) -> DataFrame:
    """Judges every row of ``docs`` (doc_id, text and the two site columns).

    Columns: doc_id, host, path, poor and toxic (the chances, from the text and
    from where it comes), kept (neither is over ``limit``). Null texts are
    empty; null hosts and paths are sites of their own; without labels of a
    kind no document is rejected for it."""
    return judge_rows(docs.withColumn("uid", F.monotonically_increasing_id()), labels, host, path, strength, limit).drop("uid")


def judge_rows(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", strength: float = 50.0, limit: float = 0.5) -> DataFrame:
    """The columns of :func:`classify` after the uid that each row brings."""
    spark = docs.sparkSession
    docs = docs.select("uid", "doc_id", F.col(host).alias("host"), F.col(path).alias("path"), "text")
    folder = job_dir(spark, "evidence")
    evidence(docs, train(docs, labels)).write.parquet(folder)
    found = spark.read.parquet(folder)
    shrunk_rates(found, strength).write.parquet(f"{folder}-sites")
    rates = spark.read.parquet(f"{folder}-sites").withColumnsRenamed({"host": "h", "path": "p"})
    out = found.join(rates, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")), "left")
    logit = lambda c: F.log(F.greatest(c, F.lit(1e-6)) / F.greatest(1 - c, F.lit(1e-6)))
    for k in LABELS:  # the text's odds hold the corpus-wide rate; the site's takes its place
        out = out.withColumn(k, chance(F.col(k) + logit(F.col(f"site_{k}")) - logit(F.col(f"all_{k}"))))
    return out.withColumn("kept", (F.col("poor") <= limit) & (F.col("toxic") <= limit)).select("uid", "doc_id", "host", "path", *LABELS, "kept")


def drop_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that are poor or toxic."""
    rows = T.number_rows(docs)
    bad = judge_rows(rows, labels).where(~F.col("kept")).select("uid")
    return rows.join(bad, "uid", "left_anti").select(docs.columns)


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chance that each of the ``documents`` is poor or toxic."""
    return classify(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
