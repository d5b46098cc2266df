"""Language-model scores from a probabilistic suffix tree over words.

The tree's states are contexts of up to two words. A context is kept only if
the words that follow it differ enough from what its own suffix predicts. Its
distribution is smoothed with that of the suffix, down to single-word counts,
and a word is scored in the state of the longest kept context before it.

Every sequence seen twice in training can enter the tree, whatever the size of
the corpus, so the tree grows with it and no task holds all of it. Each word of
the corpus travels with the two before it to the bucket of the last of these,
where all contexts that end in that word are counted, grown into a part of the
tree and used for scoring. Words too frequent for one bucket have several. What
follows such a word is counted beforehand, dealt by both words; each bucket gets
the counts of those sequences that it holds. Whether such a context is kept
depends on sums over all that follows it, which are added up once for all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.llm import text as T
from backroom.session import job_dir

BITS = 21  # of a symbol, the number of a word within a bucket; three fit a long
OTHER, ANY = 0, (1 << BITS) - 1  # a word that no repeated sequence holds; every next word
KNOWN_SHARE = 1 / (1 << 22)  # least share of the tokens for a word whose count every task holds
LEAST = 2  # times that a sequence must occur
BUCKET = 1 << 20  # tokens that are counted and scored together
DISCOUNT = 0.75
CROSSES = np.int64(-1)  # in place of a word: the context would reach into another text
END = 0  # a text's end or start; other known words have their rank, rarer ones a hash from RARE on
RARE = 1 << 62


@dataclass
class Level:
    """Kept contexts of one length (sorted), the share of probability that each
    leaves to its suffix, and the sequences with a probability of their own."""

    contexts: np.ndarray
    rest: np.ndarray
    grams: np.ndarray
    own: np.ndarray


@dataclass
class Tree:
    root: np.ndarray
    levels: list[Level] = field(default_factory=list)

    def probabilities(self, contexts: list[np.ndarray], symbols: np.ndarray) -> np.ndarray:
        """Of each symbol after its context; ``contexts`` has the last word,
        the last two words, and so on (negative: not to be used)."""
        p, live = self.root[symbols], np.arange(len(symbols))
        for level, context in zip(self.levels, contexts, strict=False):
            if not len(level.contexts):
                break
            own = context[live]
            at = np.minimum(np.searchsorted(level.contexts, own), len(level.contexts) - 1)
            here = level.contexts[at] == own
            live, at, own = live[here], at[here], own[here]
            p[live] *= level.rest[at]
            if not len(level.grams):
                continue
            gram = own << BITS | symbols[live]
            at = np.minimum(np.searchsorted(level.grams, gram), len(level.grams) - 1)
            hit = level.grams[at] == gram
            p[live[hit]] += level.own[at[hit]]
        return p


def held_out(doc_id) -> F.Column:
    """One document in seven, by its id, is left out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def pack(columns: list[np.ndarray]) -> bytes:
    """Whole numbers, compressed with bytes of the same place side by side."""
    planes = np.stack(columns).astype("<i8").view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[..., 0]


def number_words(docs: DataFrame) -> DataFrame:
    """Rows of many texts each: their uid, doc_id, held_out and size in words,
    the words in them (A-Z in lower case) with the count n in training texts,
    and the texts as packed places in that list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in T.slices(batch, "text"):
                ends, codes, values = T.words(some.column("text"), lower=True)
                train = ~some.column("held_out").to_numpy(zero_copy_only=False)
                lists = {c: some.column(c) for c in ("uid", "doc_id", "held_out")} | {
                    "size": pa.array(np.diff(ends)), "word": values.cast(pa.string()),
                    "n": pa.array(np.bincount(codes[train[T.row_of(ends)]], minlength=len(values)))}
                yield pa.record_batch({c: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for c, x in lists.items()}
                                      | {"codes": pa.array([pack([codes])], pa.binary())})

    return docs.withColumn("uid", F.monotonically_increasing_id()).mapInArrow(
        run, "uid array<long>, doc_id array<long>, held_out array<boolean>, size array<long>, word array<string>, n array<long>, codes binary")


def positions(batches: Iterator[pa.RecordBatch], words: pa.Array) -> Iterator[np.ndarray]:
    """For each row of :func:`number_words` and each word or text end in it:
    the word before the last, the last word, the word itself, and twice the
    text's uid, plus one if it is held out."""
    for batch in batches:
        for row in range(batch.num_rows):
            uid, held, size, values = (batch.column(c)[row].values for c in ("uid", "held_out", "size", "word"))
            ids = pc.fill_null(pc.index_in(values, words.cast(values.type)), -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
            rare = ids == 0
            ids[rare] = [xxhash.xxh64_intdigest(w.encode(), seed=42) & RARE - 1 | RARE for w in values.filter(pa.array(rare)).to_pylist()]
            size = size.to_numpy()
            stream = np.insert(ids[unpack(batch.column("codes")[row].as_py(), 1)[0]], np.append(0, np.cumsum(size)), END)
            last = stream[:-1]
            older = np.where(last == END, CROSSES, np.append(CROSSES, stream[:-2]))
            yield np.stack([older, last, stream[1:], np.repeat(uid.to_numpy() * 2 + held.to_numpy(zero_copy_only=False), size + 1)])


def scatter(x: np.ndarray) -> np.ndarray:
    """Evenly spread nonnegative numbers for any whole numbers."""
    x = x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (x >> np.uint64(20)).astype(np.int64)


@dataclass
class Layout:
    """Where contexts are counted. ``parts`` has the number of buckets for END
    and the most frequent words, ``pairs`` the frequent contexts of two such
    words (sorted) and ``pair_counts`` their counts."""

    buckets: int
    parts: np.ndarray
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    pair_counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def parts_of(self, last: np.ndarray) -> np.ndarray:
        return np.where(last < len(self.parts), self.parts[np.minimum(last, len(self.parts) - 1)], 1)

    def pair(self, older: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A number for a context of two frequent words, -1 for others."""
        size = len(self.parts)
        both = (older >= 0) & (older < size) & (last < size)
        return np.where(both, np.where(both, older, 0) * size + np.where(both, last, 0), -1)

    def frequent_pair(self, older: np.ndarray, last: np.ndarray) -> np.ndarray:
        return np.isin(self.pair(older, last), self.pairs)

    def bucket(self, older: np.ndarray, last: np.ndarray, text: np.ndarray) -> np.ndarray:
        """All of a context's positions share a bucket unless it is frequent."""
        apart = (older < 0) | self.frequent_pair(older, last)
        return (scatter(last) + scatter(np.where(apart, text, older)) % self.parts_of(last)) % self.buckets


def deal(columns: np.ndarray, bucket: np.ndarray, followers: bool) -> pa.RecordBatch:
    """One packed row for each bucket. Positions of one context lie together, in
    the order of the texts, as they then take less space."""
    older, last = columns[:2]
    near = np.where(last < RARE, last << 18 | np.minimum(older + 1, (1 << 18) - 1), 1 << 45 | last - RARE >> 17)
    order = np.argsort(bucket << 46 | near, kind="stable")
    columns, bucket = columns[:, order], bucket[order]
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    return pa.record_batch({"bucket": pa.array(bucket[first].astype(np.int32)), "followers": pa.array(np.full(len(first), followers)),
                            "data": pa.array([pack(columns[:, a:b]) for a, b in zip(first, np.append(first, len(bucket))[1:], strict=True)], pa.binary())})


def gathered(batches: Iterator[pa.RecordBatch], names: list[str], most: int = BUCKET) -> Iterator[np.ndarray]:
    """Columns of whole numbers from about ``most`` rows at a time."""
    held, rows = [], 0
    for batch in batches:
        held.append(np.stack([batch.column(c).to_numpy() for c in names]))
        rows += batch.num_rows
        if rows >= most:
            yield np.concatenate(held, axis=1)
            held, rows = [], 0
    if rows:
        yield np.concatenate(held, axis=1)


def each_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The two tables of each bucket from rows of :func:`deal`, sorted by bucket."""
    now, held = None, {False: [], True: []}
    tables = lambda: tuple(np.concatenate([np.zeros((5, 0), np.int64), *(unpack(x, 5) for x in held[kind])], axis=1) for kind in (False, True))
    for batch in batches:
        for own, kind, data in zip(*(batch.column(c) for c in ("bucket", "followers", "data")), strict=True):
            if own != now:
                if now is not None:
                    yield tables()
                now, held = own, {False: [], True: []}
            held[kind.as_py()].append(data.as_py())
    if now is not None:
        yield tables()


def count_sequences(contexts: list[np.ndarray], symbols: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(k, gram, n) for sequences of a k-symbol context (negative: none) and the
    next symbol, or ANY for the context alone, found at least LEAST times."""
    out = []
    for k, context in enumerate(contexts, 1):
        own = context >= 0
        grams, n = np.unique(context[own] << BITS | symbols[own], return_counts=True)
        first = np.flatnonzero(np.diff(grams >> BITS, prepend=-1))
        totals = np.add.reduceat(n, first) if len(n) else n
        often, whole = (n >= LEAST) & (grams & ANY != OTHER), totals >= LEAST
        out += [(k, grams[often], n[often]), (k, grams[first][whole] | ANY, totals[whole])]
    return out


def compare(own: np.ndarray, n: np.ndarray, before: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """What :func:`judge` needs of each context's sequences, to be added up:
    their number, their count, the suffix's probability of their next words and
    the gain from these. ``own`` has each sequence's place in ``totals``."""
    return np.stack([np.bincount(own, x, len(totals)) for x in (np.ones(len(n)), n, before, n * np.log(n / totals[own] / before))])


def judge(sums: np.ndarray, totals: np.ndarray, least_gain: float) -> tuple[np.ndarray, np.ndarray]:
    """Whether to keep each context, and the share that it leaves to its suffix."""
    sequences, seen, expected, gain = sums
    left = np.maximum(totals - seen, 0)
    gain = gain + np.where(left > 0, left * np.log(np.maximum(left, 1) / totals / np.maximum(1 - expected, 1e-12)), 0)
    return gain > least_gain * (sequences + 1), 1 - (seen - DISCOUNT * sequences) / totals


def grow_tree(root: np.ndarray, sequences: pa.Table, depth: int, least_gain: float, judged: tuple = ()) -> Tree:
    """Adds the contexts, shortest first, under which the observed next words
    are more likely than under the suffix by ``least_gain`` nats (the count
    times the Kullback-Leibler divergence) for each probability stored.
    ``judged`` has, for each length, contexts with a known result of :func:`judge`."""
    tree = Tree(root)
    for k in range(1, depth + 1):
        mine = sequences.filter(pc.equal(sequences["k"], k)).sort_by("gram")
        gram, n = mine["gram"].to_numpy(), mine["n"].to_numpy().astype(float)
        total = gram & ANY == ANY
        contexts, totals, gram, n = gram[total] >> BITS, n[total], gram[~total], n[~total]
        own = np.searchsorted(contexts, gram >> BITS)
        suffixes = [(gram >> BITS) & (1 << BITS * j) - 1 for j in range(1, k)]
        before = tree.probabilities(suffixes, gram & ANY)
        keep, rest = judge(compare(own, n, before, totals), totals, least_gain)
        if k <= len(judged):
            known, *result = judged[k - 1]
            at = np.searchsorted(contexts, known)
            keep[at], rest[at] = result
        if k > 1:  # the tree holds every suffix of a context that it holds
            keep &= np.isin(contexts & (1 << BITS * (k - 1)) - 1, tree.levels[-1].contexts)
        value = (n - DISCOUNT) / totals[own]
        stays = keep[own] if len(own) else np.zeros(0, bool)
        tree.levels.append(Level(contexts[keep], rest[keep], gram[stays], value[stays]))
        if not keep.any():
            break
    return tree


def single_share(word: np.ndarray, rare_n: np.ndarray, n_of: np.ndarray, size: int) -> np.ndarray:
    """Probability of words by their own count, which ``rare_n`` has for rare ones."""
    return (np.where(word < RARE, n_of[np.minimum(word, len(n_of) - 1)], rare_n) + 1) / size


def ask_followers(at: np.ndarray, layout: Layout) -> Iterator[np.ndarray]:
    """Each sequence after a context with several buckets, once for each bucket
    that holds it: the word before the last (CROSSES if the context is one
    word), the last, the next, the count in training texts and the bucket."""
    older, last, word, text = at[:, layout.parts_of(at[1]) > 1]
    to, train = layout.bucket(older, last, text), text & 1 == 0
    ids, code = np.unique(word, return_inverse=True)
    for context, own in ((last, last >= 0), (np.searchsorted(layout.pairs, layout.pair(older, last)), layout.frequent_pair(older, last))):
        _, first, same = np.unique((context[own] * len(ids) + code[own]) * layout.buckets + to[own], return_index=True, return_inverse=True)
        before = np.full(len(first), CROSSES) if context is last else older[own][first]
        yield np.stack([before, last[own][first], word[own][first], np.bincount(same, train[own], len(first)).astype(np.int64), to[own][first]])


def new_sequences(rows: np.ndarray) -> np.ndarray:
    """Where another sequence starts in sorted rows."""
    return np.append(True, (rows[:3, 1:] != rows[:3, :-1]).any(axis=0))[:rows.shape[1]]


def answer_followers(asked: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """Adds up the counts from :func:`ask_followers` and drops sequences found
    less than LEAST times. Rows are sorted and have the two words before, the
    next, its count if it is rare, the sequence's count and the bucket."""
    asked = asked[:, np.lexsort(asked[2::-1])]
    start = new_sequences(asked)
    n = np.add.reduceat(asked[3], np.flatnonzero(start))[np.cumsum(start) - 1] if len(start) else asked[3]
    (older, last, word, _, to), n = asked[:, n >= LEAST], n[n >= LEAST]
    words, first = np.unique(rare[2], return_index=True)
    rare_n = np.zeros(len(word), np.int64)
    rare_n[word >= RARE] = rare[3, first[np.searchsorted(words, word[word >= RARE])]]
    return np.stack([older, last, word, rare_n, n, to])


def compare_followers(rows: np.ndarray, n_of: np.ndarray, size: int, layout: Layout, judged: list) -> np.ndarray:
    """Sums for :func:`judge` from rows of :func:`answer_followers`: of one-word
    contexts, or of frequent pairs once ``judged`` has the former's results."""
    older, last, word, rare_n, n, _ = rows[:, new_sequences(rows)]
    before, one = single_share(word, rare_n, n_of, size), older < 0
    if not judged:
        return compare(last[one], n[one], before[one], n_of[:len(layout.parts)])
    keep, rest = judged[0]
    ids, code = np.unique(word, return_inverse=True)
    key, pair = last * len(ids) + code, ~one
    shorter = n[one][np.searchsorted(key[one], key[pair])]
    last, before = last[pair], before[pair]
    before = np.where(keep[last], rest[last] * before + (shorter - DISCOUNT) / n_of[last], before)
    return compare(np.searchsorted(layout.pairs, layout.pair(older[pair], last)), n[pair], before, layout.pair_counts)


def score_bucket(at: np.ndarray, followers: np.ndarray, n_of: np.ndarray, size: int, layout: Layout, judged: list, least_gain: float) -> pa.RecordBatch:
    """Grows the part of the tree that a bucket's positions need and adds up
    each text's scores in it. Both tables have the two words before, the word
    and its count if it is rare; then the text or the sequence's count.
    ``judged`` has the results for contexts with several buckets."""
    older, last, word, rare_n, text = at
    train = text & 1 == 0
    single = single_share(word, rare_n, n_of, size)
    often = [layout.parts_of(last) > 1, layout.frequent_pair(older, last)]
    ids, n = np.unique(at[:3, train], return_counts=True)
    ids = reduce(np.union1d, (followers[:3], last[often[0]], older[often[1]]), ids[n >= LEAST])
    ids = ids[ids >= 0]
    if len(ids) >= ANY:
        raise OverflowError(f"{len(ids)} different words in one bucket")

    def symbol(x: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(ids, x), max(len(ids) - 1, 0))
        return np.where(ids[place] == x, place + 1, OTHER) if len(ids) else np.zeros(len(x), np.int64)

    def contexts(older: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
        a, b = symbol(older), symbol(last)
        return [np.where(b > 0, b, CROSSES), np.where((a > 0) & (b > 0), a << BITS | b, CROSSES)]

    symbols, before, root = symbol(word), contexts(older, last), np.ones(len(ids) + 1)
    root[symbols] = single
    found = count_sequences([np.where(f, CROSSES, c)[train] for f, c in zip(often, before, strict=True)], symbols[train])
    places, totals, results = (last, np.searchsorted(layout.pairs, layout.pair(older, last))), (n_of, layout.pair_counts), []
    for k, (result, mine) in enumerate(zip(judged, (followers[0] < 0, followers[0] >= 0), strict=False)):
        context, first = np.unique(before[k][often[k]], return_index=True)
        place = places[k][often[k]][first]
        results.append((context, *(x[place] for x in result)))
        own = contexts(*followers[:2, mine])[k]
        found += [(k + 1, own << BITS | symbol(followers[2, mine]), followers[4, mine]), (k + 1, context << BITS | ANY, totals[k][place])]
    root[OTHER] = 1
    sequences = pa.table({"k": np.concatenate([np.full(len(g), k, np.int32) for k, g, _ in found]),
                          "gram": np.concatenate([g for _, g, _ in found]), "n": np.concatenate([n for _, _, n in found])})
    p = grow_tree(root, sequences, 2, least_gain, results).probabilities(before, symbols) * np.where(symbols == OTHER, single, 1)
    uid, own = np.unique(text >> 1, return_inverse=True)
    return pa.record_batch({"uid": uid, "n_known": np.bincount(own, single * size > 1.5).astype(np.int64),
                            "base_score": np.bincount(own, np.log10(single)), "score": np.bincount(own, np.log10(p))})


def score_texts(docs: DataFrame, least_gain: float = 3.0, bucket: int = BUCKET) -> DataFrame:
    """Learns from the documents that aren't held out and scores all of ``docs``
    (doc_id, text; a null text is empty, each row is scored by itself).
    ``bucket`` is the number of tokens to handle together.

    Columns: doc_id, held_out, n_tokens (words and the text's end), n_known
    (those seen in training), train_tokens, base_score (log10 probability from
    single-word counts plus one) and score (log10 probability by the tree)."""
    spark = docs.sparkSession
    folder, counted = job_dir(spark, "texts"), job_dir(spark, "words")
    number_words(docs.select(F.col("doc_id").cast("long"), "text", held_out(F.col("doc_id")).alias("held_out"))).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    (numbered.select(F.inline(F.arrays_zip("word", "n"))).where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))).write.parquet(counted)
    counts = spark.read.parquet(counted)
    texts = numbered.select(F.inline(F.arrays_zip("uid", "doc_id", "held_out", "size")))
    n_texts, n_all = texts.agg(F.count_if(~F.col("held_out")), F.coalesce(F.sum(F.col("size") + 1), F.lit(0))).first()
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)) + n_texts, F.count("*") + int(n_texts > 0)).first()
    known_from = max(LEAST, int(tokens * KNOWN_SHARE))
    known = counts.where(F.col("n") >= known_from).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    n_of = np.append(n_texts, known["n"].to_numpy()).astype(np.int64)
    rare = counts.where(F.col("n") < known_from).select(F.xxhash64("word").bitwiseAND(F.lit(RARE - 1)).bitwiseOR(F.lit(RARE)).alias("word"), F.col("n").alias("rare_n"))
    words = spark.sparkContext.broadcast(known["word"].combine_chunks())

    most, buckets = bucket // 2, -(-n_all // bucket) or 1
    frequent = 1 + int((n_of[1:] > most).sum())
    layout = Layout(buckets, np.clip(-(-n_of[:frequent] // most), 1, buckets))
    inputs = numbered.select("uid", "held_out", "size", "word", "codes")
    names = ["older", "last", "word", "rare_n", "n"]
    size, parts, judged = tokens + kinds + 1, [], []
    if layout.parts.max() > 1:
        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for older, last, _, text in positions(batches, words.value):
                pair, n = np.unique(layout.pair(older, last)[text & 1 == 0], return_counts=True)
                yield pa.record_batch({"pair": pair, "n": n})

        pairs = inputs.mapInArrow(count_pairs, "pair long, n long").where("pair >= 0").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") > most).toArrow().sort_by("pair")
        layout = Layout(buckets, layout.parts, pairs["pair"].to_numpy(), pairs["n"].to_numpy())

        def count_followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for at in positions(batches, words.value):
                for asked in ask_followers(at, layout):
                    yield deal(asked, (scatter(asked[2]) + np.where(asked[2] < RARE, scatter(asked[1]), 0)) % buckets, True)

        def send_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for word, n in gathered(batches, ["word", "rare_n"]):
                yield deal(np.stack([word, word, word, n, n]), scatter(word) % buckets, False)

        def add_followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for counts, asked in each_bucket(batches):
                yield pa.record_batch({"data": pa.array([pack(list(answer_followers(asked, counts)))], pa.binary())})

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = sum(compare_followers(unpack(x.as_py(), 6), n_of, size, layout, judged) for batch in batches for x in batch.column("data"))
            if np.ndim(sums):
                yield pa.record_batch({"context": np.arange(sums.shape[1]), **dict(zip("abcd", sums, strict=True))})

        def send_followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for data in batch.column("data"):
                    rows = unpack(data.as_py(), 6)
                    yield deal(rows[:5], rows[5], True)

        followers, dealt = job_dir(spark, "followers"), "bucket int, followers boolean, data binary"
        asked = inputs.mapInArrow(count_followers, dealt).unionByName(rare.where(F.col("rare_n") >= LEAST).mapInArrow(send_counts, dealt))
        asked.repartition(-(-buckets // 4), "bucket").sortWithinPartitions("bucket").mapInArrow(add_followers, "data binary").write.parquet(followers)
        answers = spark.read.parquet(followers)
        for totals in (n_of[:frequent], layout.pair_counts)[:1 + (len(layout.pairs) > 0)]:
            sums = answers.mapInArrow(add_up, "context long, a double, b double, c double, d double").groupBy("context").agg(*(F.sum(c).alias(c) for c in "abcd")).toArrow().sort_by("context")
            judged = [*judged, judge(np.stack([sums[c].to_numpy() for c in "abcd"]), np.maximum(totals, 1), least_gain)]
        parts.append(answers.mapInArrow(send_followers, dealt))

    def send_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at in positions(batches, words.value):
            older, last, word, text = at[:, at[2] < RARE]
            yield deal(np.stack([older, last, word, np.zeros_like(word), text]), layout.bucket(older, last, text), False)

    def find_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at in positions(batches, words.value):
            yield pa.record_batch(dict(zip(("older", "last", "word", "n"), at[:, at[2] >= RARE], strict=True)))

    def send_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in gathered(batches, names):
            yield deal(rows, layout.bucket(rows[0], rows[1], rows[4]), False)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, followers in each_bucket(batches):
            yield score_bucket(at, followers, n_of, size, layout, judged, least_gain)

    parts.append(inputs.mapInArrow(send_known, "bucket int, followers boolean, data binary"))
    parts.append(inputs.mapInArrow(find_rare, "older long, last long, word long, n long").join(rare, "word", "left")
                 .select("older", "last", "word", F.coalesce("rare_n", F.lit(0)).alias("rare_n"), "n").mapInArrow(send_rare, "bucket int, followers boolean, data binary"))
    dealt = reduce(DataFrame.unionByName, parts).repartition(-(-buckets // 4), "bucket").sortWithinPartitions("bucket")
    sums = dealt.mapInArrow(score, "uid long, n_known long, base_score double, score double")
    return texts.unionByName(sums, allowMissingColumns=True).groupBy("uid").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), (F.sum("size") + 1).alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), F.sum("base_score").alias("base_score"), F.sum("score").alias("score")).drop("uid")


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all ``documents``."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
