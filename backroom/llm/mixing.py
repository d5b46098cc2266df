"""Mixing documents to target weights of their domains.

Documents belong to domains by degrees: a naive Bayes classifier over letter
counts, learned from documents whose domain is known, gives each document a
probability for every domain. Projected gradient descent then finds a rate for
each document, at least one, so that the expected tokens of the
domains come to the target weights. Everything is a Spark expression; the
driver handles one number for each domain and letter, or domain and step.
"""

from __future__ import annotations

import math
import warnings
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.session import job_dir

#: Share of the tokens wanted for each domain (here: languages).
TARGETS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
#: Letters counted, in lower case: frequent ones, and some that few languages have.
LETTERS = "aeiounhtwkdqjzéèñóßü"
TEMPER = 0.2  # letters of a text aren't independent, so their evidence counts less
CLOSE = 0.01  # a larger miss of a domain's share is reported
WORD = r"[^\x20\x09-\x0D]+"


def total(columns: list[Column]) -> Column:
    return reduce(add, columns)


def letter_counts(docs: DataFrame) -> DataFrame:
    """Adds n_0, n_1, ... for LETTERS, and tokens; null text has none."""
    text = F.coalesce("text", F.lit(""))
    found = {f"n_{i}": (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit("")))) / len(c.encode()) for i, c in enumerate(LETTERS)}
    return docs.withColumns(found | {"tokens": F.regexp_count(text, F.lit(WORD)).cast("long")})


def learn_domains(counted: DataFrame, known: DataFrame, domains: list[str]) -> dict[str, tuple[float, list[float]]]:
    """Log prior and log letter rates of each domain, from the rows of
    ``counted`` that ``known`` (doc_id, domain) names."""
    columns = [f"n_{i}" for i in range(len(LETTERS))]
    one = known.where(F.col("domain").isin(domains)).groupBy("doc_id").agg(F.min("domain").alias("domain"))
    rows = {r["domain"]: r for r in counted.join(one, "doc_id").groupBy("domain").agg(F.count("*").alias("docs"), *(F.sum(c).alias(c) for c in columns)).collect()}
    docs, model = sum(r["docs"] for r in rows.values()), {}
    for k in domains:
        n = [(rows[k][c] if k in rows else 0) + 1 for c in columns]
        model[k] = (math.log(((rows[k]["docs"] if k in rows else 0) + 1) / (docs + len(domains))), [math.log(x / sum(n)) for x in n])
    return model


def posteriors(counted: DataFrame, model: dict[str, tuple[float, list[float]]]) -> DataFrame:
    """Adds p_0, p_1, ...: the chance of each domain of ``model``."""
    fit = [F.lit(prior) + TEMPER * total([F.col(f"n_{i}") * r for i, r in enumerate(rates)]) for prior, rates in model.values()]
    logs = counted.withColumns({f"l_{k}": x for k, x in enumerate(fit)})
    chance = {f"p_{k}": 1 / total([F.exp(F.least(F.col(f"l_{j}") - F.col(f"l_{k}"), F.lit(500.0))) for j in range(len(fit))]) for k in range(len(fit))}
    return logs.withColumns(chance).drop(*(f"l_{k}" for k in range(len(fit))))


def fit_rates(soft: DataFrame, targets: dict[str, float], steps: int = 40, close: float = 1e-3) -> list[list[float]]:
    """Gradient steps of the least-squares fit: each holds a number for every
    domain, and :func:`rate` turns them into a document's rate.

    The squared misses are weighted by one over the domain's tokens, and a
    document's gradient by one over its own, so that a step length of one is
    safe and all documents move alike. The total is the smallest at which no
    domain needs less than it has. Warns if a domain's share ends away from
    its target."""
    weights = [w / sum(targets.values()) for w in targets.values()]
    expected = lambda r: [float(x or 0) for x in soft.agg(*(F.sum(r * F.col("tokens") * F.col(f"p_{k}")) for k in range(len(weights)))).first()]
    have, taken = expected(F.lit(1.0)), []
    whole = max([n / w for n, w in zip(have, weights, strict=True) if w > 0], default=0)
    now = have
    while len(taken) < steps and any(abs(x - w * whole) > close * whole for x, w in zip(now, weights, strict=True)):
        taken.append([(x - w * whole) / n if n else 0.0 for x, w, n in zip(now, weights, have, strict=True)])
        before, now = now, expected(rate(taken))
        if max(abs(a - b) for a, b in zip(now, before, strict=True)) <= 1e-6 * whole:
            break  # the lower bound allows nothing closer
    shares = {k: (x / sum(now), w) for k, x, w in zip(targets, now, weights, strict=True)} if sum(now) else {}
    if missed := [f"{k} {x:.4f} instead of {w:.4f}" for k, (x, w) in shares.items() if abs(x - w) > CLOSE]:
        warnings.warn(f"the mix misses its targets: {', '.join(missed)}", stacklevel=2)
    return taken


def rate(steps: list[list[float]]) -> Column:
    """A document's rate after the steps, each followed by a projection onto
    the rates of at least one."""
    r = F.lit(1.0)
    for step in steps:
        r = F.greatest(r - total([F.col(f"p_{k}") * g for k, g in enumerate(step)]), F.lit(1.0))
    return r


def copies(r: Column) -> Column:
    """A whole number of copies whose mean over documents is the rate."""
    return (F.floor(r) + (F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(1 << 20)) / (1 << 20) < r - F.floor(r)).cast("int")).cast("int")


def plan_mix(docs: DataFrame, known: DataFrame, targets: dict[str, float] = TARGETS) -> tuple[DataFrame, dict, list[list[float]]]:
    """Letter counts with posteriors for every row of ``docs`` (kept in the
    shared folder, without the texts), the domain model and the fitted steps."""
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "letters")
    letter_counts(docs.select("doc_id", "text")).drop("text").write.parquet(folder)
    counted = spark.read.parquet(folder)
    model = learn_domains(counted, known, list(targets))
    soft = posteriors(counted, model)
    return soft, model, fit_rates(soft, targets)


def mix_documents(docs: DataFrame, known: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``docs`` with each row as often as its rate says, at least once. Rows
    without text have the corpus's average membership."""
    _, model, steps = plan_mix(docs, known, targets)
    names = docs.columns
    own = posteriors(letter_counts(docs.select(F.struct(*names).alias("row"), "doc_id", "text")), model)
    return own.select("row", F.explode(F.sequence(F.lit(1), copies(rate(steps)))).alias("copy")).select("row.*")


def known_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """doc_id, domain: the language of the documents that people have labelled."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return docs.join(labels.select("doc_id").distinct(), "doc_id").select("doc_id", F.col("lang").alias("domain"))


def mix_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each of the ``documents``: tokens, its chance of each language, the
    rate at which it enters the mix, and the copies that come of it."""
    soft, model, steps = plan_mix(spark.read.parquet(f"{sf_dir}/documents.parquet"), known_domains(spark, sf_dir))
    return soft.select("doc_id", "tokens", *(F.col(f"p_{i}").alias(f"p_{k}") for i, k in enumerate(model)),
                       rate(steps).alias("rate")).withColumn("copies", copies(F.col("rate")))
