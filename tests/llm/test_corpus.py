"""Corpus operators against brute force, round trips and held-out labels, on
small made-up rows that include nulls, empty and long texts, and repeats."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from backroom.llm import jaccard, lines, metric_tree, mixing, pieces, quality, repetition, suffix_tree, tokenfiles, warc
from backroom.llm.components import components
from backroom.session import job_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts():
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice(["ka", "lo", "mi", "ten", "ür", "sa"]) for _ in range(rnd.randint(1, 3)))
    prose = [" ".join(word() for _ in range(rnd.randint(60, 120))) for _ in range(30)]
    near = [prose[0] + f" extra{i}" for i in range(12)]
    shared = [f"{word()} {word()}\n  Shared LINE \n{word()}" for _ in range(11)]
    return [*prose, *near, *shared, prose[1], prose[1], None, None, "", " \n\t ", "a", "x" * 5000, "the end " * 400,
            "tab\there\x0b\r\nline", "naïve ▁ 漢字 \U0001F600  two  spaces"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else "de", "a" if i % 3 else None, 0) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None), rows[5]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_suffix_tree_scores(docs, empty):
    low = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in texts_of(docs) if not held(i) for w in [*WORD.findall(low(t)), ""])
    total, kinds = sum(counts.values()), len(counts)
    want = Counter()
    for i, t in texts_of(docs):
        w = [*WORD.findall(low(t)), ""]
        want[i, held(i), len(w), sum(counts[x] > 0 for x in w), total, round(sum(math.log10((counts[x] + 1) / (total + kinds + 1)) for x in w), 6)] += 1
    got = suffix_tree.score_texts(docs).collect()
    assert Counter((*r[:5], round(r.base_score, 6)) for r in got) == want
    assert sum(r.score for r in got) > sum(r.base_score for r in got) and all(r.score <= 0 for r in got)
    assert suffix_tree.score_texts(empty).count() == 0


def test_suffix_tree_learns_pairs_of_uncommon_words(spark):
    # made-up texts: one pair of uncommon words that stand together in a few of 200,000 places, and once in reverse
    rnd = random.Random(4)
    filler = lambda n: " ".join(f"w{int(rnd.paretovariate(0.7)) % 5000}" for _ in range(n))
    rows = [(i, filler(1000) + (" zebra quagga" if i % 50 == 0 else "")) for i in range(200)]
    table = spark.createDataFrame([*rows, (1000, "zebra quagga"), (1001, "quagga zebra")], "doc_id long, text string").repartition(3).cache()
    whole, split = ({r.doc_id: r for r in suffix_tree.score_texts(table, bucket=b).collect()} for b in (1 << 20, 1 << 13))
    assert whole[1000].score > whole[1001].score + 2 and whole[1000].base_score == pytest.approx(whole[1001].base_score)
    assert len(split) == 202 and all(split[i].score == pytest.approx(r.score) and split[i].base_score == pytest.approx(r.base_score) for i, r in whole.items())


def test_packed_positions_of_a_context_lie_together():
    # made-up numbers of words: some frequent, some rare ones with a hash
    rnd = np.random.default_rng(5)
    words = np.append(np.arange(40), suffix_tree.RARE + rnd.integers(0, suffix_tree.RARE, 10))
    older, last, word = rnd.choice(words, (3, 5000))
    older[::9] = suffix_tree.CROSSES
    at, bucket = np.stack([older, last, word, np.zeros(5000, np.int64), np.arange(5000)]), last % 3
    packed = suffix_tree.deal(at, bucket, False)
    assert packed["bucket"].to_pylist() == [0, 1, 2]
    for b, data in enumerate(packed["data"].to_pylist()):
        got = [tuple(r) for r in suffix_tree.unpack(data, 5).T.tolist()]
        place = lambda r: (r[1], r[0] if max(r[:2]) < suffix_tree.RARE else suffix_tree.RARE if r[1] < suffix_tree.RARE else 0, r[4])
        assert got == sorted((tuple(r) for r in at[:, bucket == b].T.tolist()), key=place)


def test_buckets_get_only_the_followers_that_they_hold():
    # made-up numbers of words: the first two have several buckets, and so has their pair
    rnd = np.random.default_rng(6)
    layout = suffix_tree.Layout(50, np.array([40, 30, 1]), np.array([1]), np.array([900]))
    words = np.append(np.arange(300), suffix_tree.RARE + np.arange(300))
    at = np.stack([rnd.integers(0, 4, 6000), rnd.integers(0, 4, 6000), rnd.choice(words, 6000), rnd.integers(0, 500, 6000)])
    to, want, held = layout.bucket(at[0], at[1], at[3]).tolist(), Counter(), set()
    for (older, last, word, text), bucket in zip(at.T.tolist(), to, strict=True):
        for context in [(suffix_tree.CROSSES, last)] * (last < 2) + [(older, last)] * ((older, last) == (0, 1)):
            want[*context, word] += text % 2 == 0
            held.add((*context, word, bucket))
    asked = np.concatenate([x for part in np.split(at, 3, axis=1) for x in suffix_tree.ask_followers(part, layout)], axis=1)
    rare = np.stack([suffix_tree.RARE + np.arange(300)] * 3 + [np.arange(300)] * 2)
    got = {(older, last, word, bucket): (rare_n, n) for older, last, word, rare_n, n, bucket in suffix_tree.answer_followers(asked, rare).T.tolist()}
    none = [suffix_tree.answer_followers(x, rare) for x in suffix_tree.ask_followers(at[:, at[1] > 1], layout)]
    assert [suffix_tree.unpack(suffix_tree.pack(list(x)), 6).shape for x in none] == [(6, 0)] * 2
    assert suffix_tree.deal(none[0][:5], none[0][5], True).num_rows == 0
    assert suffix_tree.compare_followers(none[0], np.ones(3, np.int64), 9, layout, []).shape == (4, 3)
    assert got == {(*s, b): (max(s[2] - suffix_tree.RARE, 0), want[s]) for *s, b in held for s in [tuple(s)] if want[s] >= 2}


def test_tree_probabilities_sum_to_one():
    gram = lambda *s: sum(x << suffix_tree.BITS * k for k, x in enumerate(reversed(s)))
    any_ = suffix_tree.ANY
    seen = pa.table({"k": pa.array([1, 1, 1, 2, 2], pa.int32()), "gram": [gram(2, 3), gram(2, 2), gram(2, any_), gram(3, 2, 3), gram(3, 2, any_)], "n": [90, 5, 100, 60, 60]})
    tree = suffix_tree.grow_tree(np.array([0.1, 0.2, 0.4, 0.3]), seen, 2, 1.0)
    assert len(tree.levels[0].contexts) == 1 and len(tree.levels[1].contexts) == 1
    for last, two in ((2, gram(3, 2)), (2, gram(2, 2)), (3, gram(2, 3))):
        p = tree.probabilities([np.full(4, last), np.full(4, two)], np.arange(4))
        assert p.sum() == pytest.approx(1)


def brute_lines(texts, least):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    counts = Counter(k for t in texts for k in {key(x) for x in t.split("\n")} if k)
    return lambda t: "\n".join(x for x in t.split("\n") if counts[key(x)] < least)


def test_line_dedup_and_its_reversal(docs, empty):
    rows = texts_of(docs)
    index = lines.LineIndex.build(docs, 10)
    kept = lambda index, docs: Counter((r.doc_id, r.text or "") for r in lines.drop_repeated_lines(docs, index).collect())
    cut = brute_lines([t for _, t in rows], 10)
    assert kept(index, docs) == Counter((i, cut(t)) for i, t in rows)
    gone = docs.where("text like '%Shared LINE%' and doc_id % 4 = 0")
    fewer = index.change(removed=gone)
    rest = docs.join(gone.select("doc_id"), "doc_id", "left_anti")
    assert kept(fewer, rest) == Counter(texts_of(rest))  # the line fell under the limit
    assert kept(fewer.change(added=gone), docs) == kept(index, docs)
    assert lines.drop_repeated_lines(empty, lines.LineIndex.build(empty, 10)).count() == 0


def test_cuckoo_filter_takes_deletions_and_overflow():
    keys = np.frombuffer(random.Random(1).randbytes(16 * 600), lines.PAIR)
    screen = lines.CuckooFilter(50)  # far too small on purpose
    screen.add(keys)
    screen = lines.CuckooFilter.load(screen.dump())
    assert screen.contains(keys).all()
    screen.remove(keys[:300])
    assert screen.contains(keys[300:]).all()
    screen.remove(keys[300:])
    assert not screen.table.any() and not screen.rest


def test_repetition_rules(docs, empty):
    want = Counter()
    for i, t in texts_of(docs):
        w = WORD.findall(t)
        grams = Counter(zip(w, w[1:], w[2:], strict=False))
        inside = {j for k in range(len(w) - 2) if grams[tuple(w[k:k + 3])] > 1 for j in (k, k + 1, k + 2)}
        own = [x for x in t.split("\n") if WORD.search(x)]
        want[i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(own) - len(set(own)), len(inside)] += 1
    got = repetition.repetition_rules(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == want
    assert {r.doc_id for r in got if r.kept} >= set(range(30)) and not any(r.kept for r in got if r.gram_5 > 1000)
    assert repetition.repetition_rules(empty).count() == 0


def test_sentencepiece_equals_the_library(docs, empty):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = pieces.decode_ids(pieces.encode_texts(docs, model), model).collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == Counter((i, tuple(library.encode(t))) for i, t in texts_of(docs))
    assert Counter((r.doc_id, r.text) for r in got) == Counter((i, t.replace("▁", " ")) for i, t in texts_of(docs))
    assert pieces.encode_texts(empty, model).count() == 0


def test_viterbi_path_is_the_cheapest(spark):
    table = pieces.Pieces([None, "a", "b", "ab", "ba", "aba", "bab"], [0, -3.0, -3.5, -4.0, -4.5, -6.5, -5.0], [], 0, merges=False)
    cost = {p: -s for p, s in zip(table.texts, table.scores, strict=True) if p}
    def best(u):
        return min([best(u[:k]) + (cost[u[k:]] if u[k:] in cost else pieces.UNKNOWN_COST if k == len(u) - 1 else math.inf) for k in range(len(u))], default=0.0)
    words = ["a", "abab", "babab", "abba", "abcab", "c", "bbabaab"]
    for r in pieces.encode_units(spark.createDataFrame([(w,) for w in words], "unit string"), table).collect():
        assert sum(cost.get(r.unit[a:b], pieces.UNKNOWN_COST) for a, b in zip(r.cuts, r.cuts[1:], strict=False)) == pytest.approx(best(r.unit))


def test_units_take_one_path_wherever_they_are_encoded(spark):
    # made-up units; every second score table has many equally cheap paths
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abc") for _ in range(rnd.randint(1, 9))) for _ in range(60)]
    texts = [None, "a", "b", "ab", "ba", "aba", "bab", "bb", "abab"]
    for merges, scores in ((True, [0, -9, -8, -3, -1, -2, -5, -4, -6]), (False, [0, -3, -3.5, -4, -4.5, -6.5, -5, -9, -8]), (False, [0, *[-1.0] * 8])):
        table = pieces.Pieces(texts, [float(x) for x in scores], [], 0, merges=merges)
        encode, id_of = table.encode, {p: i for i, p in enumerate(texts) if p}
        for r in pieces.encode_units(spark.createDataFrame([(w,) for w in words], "unit string"), table).collect():
            assert encode(r.unit) == table.ids(r.unit, r.cuts, id_of), (r.unit, r.cuts)


def test_rare_and_long_units_go_through_the_lattice():
    import sentencepiece

    # made-up texts: no unit occurs twice, one is far longer than the others
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, encode = sentencepiece.SentencePieceProcessor(model_file=model), pieces.Pieces.load(model).encode
    for text in ("unrepeated wörds \U0001F600 only", "abcdefghij" * 3000):
        assert np.frombuffer(b"".join(encode(f" {w}") for w in text.split(" ")), "<u4").tolist() == library.encode(text)


def test_token_files(spark, docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, at, want = Tokenizer.from_file(path), 0, []
    for i, t in sorted(texts_of(docs), key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        ids = [*tokenizer.encode(t, add_special_tokens=False).ids, 2]
        want.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    for table, expected in ((docs, want), (empty, [])):
        folder = job_dir(spark, "test")
        tokenfiles.write_tokens(table, folder, path, end_id=2)
        assert sorted(map(tuple, tokenfiles.read_token_index(spark, folder).collect()), key=lambda r: r[1]) == expected


def test_elias_fano_selects_every_boundary():
    rnd = np.random.default_rng(1)
    for ends in (np.cumsum(rnd.integers(0, 900, 3000)), np.array([0, 0, 0]), np.array([10 ** 9]), np.zeros(0, np.int64)):
        ef = tokenfiles.EliasFano.of(ends)
        assert (ef.all() == ends).all() and [ef.select(i) for i in range(0, len(ends), 7)] == ends[::7].tolist()


def test_vector_search(spark):
    rnd = np.random.default_rng(5)
    rows = [(i, (rnd.normal(size=8) if i % 3 else np.ones(8)).tolist()) for i in range(700)]
    odd = [(900, None), (901, [1.0, None]), (902, [math.nan] * 8), (903, [math.inf] * 8), (904, [2.0]), (950, []), (None, [1.0] * 8)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    sound = [*rows, (904, [2.0]), (950, [])]
    whole = {i: np.floor(256 * np.pad(np.array(v, float), (0, 8 - len(v)))) for i, v in sound}
    want = {(q, k + 1, i, int(s)) for q in whole if q % 50 == 0
            for k, (s, i) in enumerate(sorted(((whole[q] @ v, i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:5])}
    assert set(map(tuple, metric_tree.nearest(table, table.where("vec_id % 50 = 0"), 5).collect())) == want
    assert metric_tree.nearest(table.limit(0), table, 5).count() == 0
    twice = table.where("vec_id = 50").union(table.where("vec_id = 50"))
    assert Counter(map(tuple, metric_tree.nearest(table, twice, 5).collect())) == Counter({r: 2 for r in want if r[0] == 50})


def test_quality_finds_poor_and_toxic_texts(spark, empty):
    rnd = random.Random(2)  # made-up prose, with made-up abuse and junk in some of it
    prose = lambda: " ".join(rnd.choice(["stone", "river", "garden", "walks", "the", "of", "quiet", "morning"]) for _ in range(60)) + "."
    rows = [(i, prose() + (" grobnik" if i % 7 == 0 else "") if i % 5 else "$$$ ### " * 30, "en", f"site{i % 4}", 0) for i in range(800)]
    table = spark.createDataFrame([*rows, (None, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 > 0), int(i % 7 == 0 and i % 5 > 0)) for i in range(0, 800, 2)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in quality.classify(table, labels).collect()}
    right = [got[i] == (i % 5 > 0 and i % 7 > 0) for i in range(1, 800, 2)]  # those without a label
    assert len(got) == 801 and sum(right) / len(right) > 0.99
    assert quality.drop_rejected(table, labels).columns == table.columns
    assert quality.classify(table, labels.limit(0)).where("not kept").count() == 0 and quality.classify(empty, labels).count() == 0


def test_near_duplicates(docs, empty):
    rows, sets = texts_of(docs), []
    for _, t in rows:
        w = WORD.findall(t)
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    alike = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b)
    links = Counter((i, sum(alike(s, o) for o in sets) - 1) for (i, _), s in zip(rows, sets, strict=True))
    got = jaccard.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.links) for r in got) == links
    assert {r.class_id for r in got if r.doc_id in (0, 30, 41)} == {0} and {r.class_id for r in got if r.doc_id == 54} == {1}
    kept = [r.doc_id for r in jaccard.keep_one_of_each(docs).collect()]
    assert 0 in kept and not {30, 41, 53, 54} & set(kept) and kept.count(5) == 1 and None in kept
    assert jaccard.near_duplicates(empty).count() == 0


def test_rows_without_an_id_are_judged_one_by_one(spark):
    # made-up prose and junk; several rows have no id
    rnd = random.Random(6)
    prose = lambda: " ".join(rnd.choice(["stone", "river", "garden", "walks", "the", "of", "quiet", "morning"]) for _ in range(60)) + "."
    texts, junk = [prose() for _ in range(400)], "$$$ ### " * 30
    rows = [(i, t if i % 5 else junk + str(i), "en", "a", 0) for i, t in enumerate(texts)]
    alone = prose()
    table = spark.createDataFrame([*rows, (None, texts[1], "en", "a", 0), (None, alone, "en", "a", 0), (None, junk, "en", "a", 0)], SCHEMA)
    without_id = lambda df: [r.text for r in df.where("doc_id is null").collect()]
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(400)], "doc_id long, quality int, toxic int")
    assert sorted(without_id(quality.drop_rejected(table, labels))) == sorted([texts[1], alone])
    assert without_id(jaccard.keep_one_of_each(table.where("text not like '$%'"))) == [alone]


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 7), (201, 200), (200, 203), (5, 5)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys([*range(41), 100], 0), **dict.fromkeys([200, 201, 203], 200)}


def test_mix_meets_its_targets(spark, docs, empty):
    table = spark.createDataFrame([(i, ("wow how we know " if i % 4 else "qué año niño ") * (5 + i % 9), "x") for i in range(600)], "doc_id long, text string, tokens string")
    known = table.select("doc_id", F.when(F.col("doc_id") % 4 > 0, "en").otherwise("es").alias("domain")).where("doc_id % 3 = 0")
    soft, model, steps = mixing.plan_mix(table, known, {"en": 0.5, "es": 0.5})
    rates = soft.withColumn("rate", mixing.rate(steps))
    en, es, least = rates.agg(*(F.sum(F.col("rate") * F.col("tokens") * F.col(f"p_{k}")) for k in (0, 1)), F.min("rate")).first()
    assert en / (en + es) == pytest.approx(0.5, abs=0.01) and least >= 1
    mixed = mixing.mix_documents(table, known, {"en": 0.5, "es": 0.5})
    assert mixed.columns == table.columns and mixed.select("doc_id").distinct().count() == 600
    assert mixing.mix_documents(docs, known).where("doc_id is null").count() >= 1
    assert mixing.mix_documents(empty, known).count() == 0


def test_mix_meets_targets_of_scarce_domains(spark):
    chances = {"en": 920, "de": 40, "fr": 20, "es": 20}
    rows = [tuple(float(k == own) for k in chances) + (100,) for own, n in chances.items() for _ in range(n)]
    soft = spark.createDataFrame(rows, "p_0 double, p_1 double, p_2 double, p_3 double, tokens long")
    r = mixing.rate(mixing.fit_rates(soft, mixing.TARGETS))
    got = soft.agg(*(F.sum(r * F.col("tokens") * F.col(f"p_{k}")) for k in range(4))).first()
    assert [x / sum(got) for x in got] == pytest.approx(list(mixing.TARGETS.values()), abs=0.002)
    with pytest.warns(UserWarning, match="es 0.0000 instead of 0.1500"):
        mixing.fit_rates(soft.where("p_3 = 0"), mixing.TARGETS)


def test_web_archives(spark):
    page = "<p>" + "words " * 300
    rows = [(1, "http://a", page), (2, None, page), (9, "http://b\n", page), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "é" * 3000), (None, "u", "x\r\n\r\ny")]
    table, folder = spark.createDataFrame(rows, "page_id long, url string, html string"), job_dir(spark, "test")
    warc.write_archives(table, folder)
    got = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == 8
    for i, _, html in rows:
        r, body = got[f"<urn:page:{'none' if i is None else i}>"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:9>") if i in (1, 2) else ("response", None))
        assert r.payload is None if i in (1, 2) else bytes(r.payload) == body
    archive = bytes(spark.read.parquet(folder).first()[0])
    for broken in (archive[:-3], archive[4:], archive.replace(archive[-40:], bytes(40))):
        with pytest.raises(Exception):
            list(warc.read_archive(broken))
