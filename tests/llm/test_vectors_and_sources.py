"""Whitening, neighbours by pivots and the comparison of sources, against plain
versions on small made-up rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from backroom.llm import divergence, permutation_index, whitening

NAN, INF = float("nan"), float("inf")
VECTORS = "vec_id long, embedding array<double>, uid string, n string"


@pytest.fixture(scope="module")
def vectors(spark):
    rnd = np.random.default_rng(5)
    rows = rnd.normal(size=(700, 6)) * [3, 1, 1, 0.5, 0.2, 0.1] + 0.7
    odd = [(9000, None), (9001, [1.0, None]), (9002, [NAN] * 6), (9003, [INF] * 6), (9004, [0.0] * 6), (9005, []), (9006, [2.0, 1.0]), (None, [1.0] * 6)]
    same = [(i, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]) for i in range(2000, 2060)]
    data = [*((i, r.tolist()) for i, r in enumerate(rows)), *odd, *same]
    return spark.createDataFrame([(*r, "x", "y") for r in data], VECTORS).repartition(3).cache()


def sound(rows):
    return [(r.vec_id, [*r.embedding, *[0.0] * (6 - len(r.embedding))]) for r in rows
            if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]


def test_whitening(vectors):
    rows = sound(vectors.collect())
    x = np.floor(1024 * np.array([v for _, v in rows])).astype(int) + 100_000
    n, total = len(x), x.sum(0)
    covariance = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    got = whitening.whiten(vectors, k=4).collect()
    assert len(got) == 4 * n and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-6
    far = Counter((i, int(f)) for (i, _), f in zip(rows, ((n * x - total) ** 2).sum(1), strict=True))
    for component in range(1, 5):
        mine = [r for r in got if r.component == component]
        assert Counter((r.vec_id, int(r.deviation)) for r in mine) == far
        want = (x - total / n) @ directions[:, -component] / np.sqrt(values[-component])
        by_id = dict(zip((i for i, _ in rows), want, strict=True))
        pairs = np.array([(r.whitened, by_id[r.vec_id]) for r in mine])
        assert np.allclose(pairs[:, 0] * np.sign(pairs[0].prod()), pairs[:, 1], atol=1e-8)
        assert np.isclose(mine[0].explained, values[-component] / values.sum())


def test_large_numbers_stay_exact(spark):
    rows = [(1, [3e38, 1.0]), (2, [-5e30, 2.0]), (3, [4e8, 1.5])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=1).collect()
    x = np.array([[2 ** 53, 1024], [-2 ** 53, 2048], [int(4e8) * 1024, 1536]], object)
    want = ((3 * x - x.sum(0)) ** 2).sum(1)
    assert {r.vec_id: int(r.deviation) for r in got} == dict(zip([1, 2, 3], want, strict=True))


def test_components_of_equal_and_missing_spread(spark):
    for spectrum in ([5, 5, 5, 2, 2, 0, 0], [1e8, 1e4, 1, 1, 1e-3, 0, 0], [1] * 7, [4, 3, 2, 1, 0, -1, -2]):
        q = np.linalg.qr(np.random.default_rng(1).normal(size=(7, 7)))[0]
        matrix = (q * spectrum) @ q.T
        values, directions = whitening.leading_components((matrix + matrix.T) / 2, 4)
        assert np.allclose(values, sorted(spectrum, reverse=True)[:4], atol=1e-14 * max(spectrum) * 50)
        assert np.allclose(directions.T @ directions, np.eye(4)) and np.allclose(matrix @ directions, directions * values, atol=1e-13 * max(spectrum))
    alike = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert whitening.whiten(alike).count() == 0 and whitening.whiten(alike.limit(0)).count() == 0


def plain_neighbours(rows, queries, k):
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = {}
    for own, v in queries:
        score = (matrix * np.array(v)).sum(1)
        out[own] = [(int(ids[i]), score[i]) for i in np.lexsort((ids, -score)) if ids[i] != own][:k]
    return out


def test_small_tables_are_searched_exactly(vectors):
    rows = [(i, v) for i, v in sound(vectors.collect()) if i is not None and any(v)]
    got = defaultdict(list)
    for r in permutation_index.PermutationIndex.build(vectors).search(vectors.where("vec_id % 7 = 0"), k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    assert got == plain_neighbours(rows, [r for r in rows if r[0] % 7 == 0], 5)


def test_recall_and_copies(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "ROWS_PER_SHARD", 2_000)
    rnd = np.random.default_rng(2)
    matrix = rnd.normal(size=(6_000, 32)) * rnd.uniform(0.5, 2, size=(6_000, 1))
    matrix[::3] = matrix[0]  # a third of all rows are copies
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in permutation_index.PermutationIndex.build(data).search(data.where("vec_id % 100 = 0"), k=10, share=0.15, fewest=0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    want = plain_neighbours(rows, rows[::100], 10)
    assert got.keys() == want.keys() and got[0] == want[0] == [(i, got[0][0][1]) for i in range(3, 33, 3)]
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) > 0.9


def test_footrule_ranks_as_its_definition():
    rnd = np.random.default_rng(3)
    vectors, pivots = rnd.normal(size=(300, 8)), rnd.normal(size=(90, 8))
    places = np.full((301, 90), permutation_index.PREFIX)
    order = permutation_index.nearest_pivots(np.vstack([vectors, rnd.normal(size=8)]), pivots)
    places[np.arange(301)[:, None], order] = np.arange(permutation_index.PREFIX)
    footrule = np.abs(places[:300] - places[300]).sum(1)
    got = permutation_index.by_footrule(permutation_index.inverted_files(vectors, pivots), order[300], 40)
    assert set(got) == set(np.flatnonzero(footrule <= np.sort(footrule)[39]))


def test_empty_index(vectors):
    index = permutation_index.PermutationIndex.build(vectors.limit(0))
    assert index.search(vectors, 3).count() == 0


def plain_comparison(docs, min_docs, top):
    by_lang, out = defaultdict(list), set()
    for text, lang, source in docs:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        by_lang[lang or ""].append((source or "", Counter(terms)))
    for lang, rows in by_lang.items():
        held = Counter(t for _, c in rows for t in c)
        kept = {t for t, n in held.items() if n >= min_docs}
        groups = {s: Counter() for s, _ in rows} | {None: Counter()}
        for s, c in rows:
            for t in c.keys() & kept:
                groups[s][t] += c[t]
                groups[None][t] += c[t]
        p = {s: {t: 1 + 10 ** 9 * (c[t] + 1) // (c.total() + len(kept)) for t in kept} for s, c in groups.items()}
        f = lambda a, b: (a - b) ** 2 // b
        for s in groups.keys() - {None}:
            pairs = [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in groups.keys() - {None, s}]
            terms = [(t, f(p[s][t], p[None][t])) for t in kept if groups[s][t] and p[s][t] > p[None][t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:most]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)}
    return out


def test_comparison_of_sources(spark):
    rnd = np.random.default_rng(4)
    vocabulary = np.array(["Ant", "bee", "CAT's", "dög", "\U0001F600x", "漢字", "e-f", "g1h", "i", "ant", "\x7fz", "É"] + [f"w{chr(97 + i)}" for i in range(20)])
    docs = [(" ".join(rnd.choice(vocabulary, rnd.integers(0, 60))), rnd.choice(["en", "de"]).item(), rnd.choice(["a", "b", "c"]).item()) for _ in range(80)]
    docs += [(None, "en", "silent"), ("", None, None), ("rare words", "fr", "a"), ("other", "fr", None), ("ant " * 9000, "en", "a"), *docs[:5]]
    table = spark.createDataFrame([(*d, "x", 3) for d in docs], "text string, lang string, source string, term string, n int").repartition(4)
    got = divergence.compare_sources(table, top=7).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_comparison(docs, 3, 7)
    assert divergence.compare_sources(table.limit(0)).count() == 0


def test_shares_of_large_counts(spark):
    n, size = [0, 7, 10 ** 12, 3 * 10 ** 14], [1, 9, 10 ** 12 + 5, 10 ** 15]
    want = [1 + 10 ** 9 * (a + 1) // b for a, b in zip(n, size, strict=True)]
    assert divergence.shares(np.array(n), np.array(size)).tolist() == want
    rows = spark.createDataFrame(list(zip(n, size, strict=True)), "n long, size long").coalesce(1)
    assert [r[0] for r in rows.select(divergence.share(F.col("n"), F.col("size"))).collect()] == want
