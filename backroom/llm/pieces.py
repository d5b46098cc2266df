"""SentencePiece encoding and decoding as a relational lattice.

Texts fall into units (a word with the spaces before it, or a control
character) that no piece of the model crosses. The common units are encoded
once for the whole corpus: their substrings are joined with the piece table,
which gives the edges of a lattice, and a fold over the edges picks the path.
For unigram models that is the Viterbi path. For byte-pair models the best merge
is taken at each step, as the pieces' scores are merge ranks there, not log
probabilities. Rare and very long units take the same path in the tasks where
they occur, which look the edges up in the piece table as they reach them.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backroom.llm import text as T
from backroom.session import job_dir

SPACE = "▁"
COMMON_SHARE = 1 / (1 << 20)  # least share of all units for one that the lattice encodes
LONG = 200  # characters; the time of a fold over all edges grows with the square of a unit's length
UNKNOWN_COST = 1e6
REMEMBERED = 1 << 18  # units; some 50 MB
BREAKS = "\t\n\x0b\x0c"
SEPARATORS = [chr(c) for c in range(0xFDD0, 0xFDF0)]  # code points that Unicode keeps out of texts


@dataclass
class Pieces:
    """A model's pieces by id, their scores, the ids of the 256 byte pieces and
    of the unknown piece, and whether scores are merge ranks."""

    texts: list[str | None]
    scores: list[float]
    bytes_: list[int]
    unknown: int
    merges: bool

    @classmethod
    def load(cls, path: str) -> Pieces:
        """From a ``.model`` file that leaves texts as they are (identity
        normalization) and marks a word's start by the space before it."""
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        normal, byte = [p.piece if p.type in (1, 4) else None for p in model.pieces], {p.piece: i for i, p in enumerate(model.pieces) if p.type == 6}
        new = cls(normal, [p.score for p in model.pieces], [byte[f"<0x{b:02X}>"] for b in range(256)] if byte else [],
                  next(i for i, p in enumerate(model.pieces) if p.type == 2), model.trainer_spec.model_type == 2)
        if len(model.normalizer_spec.precompiled_charsmap) or model.normalizer_spec.remove_extra_whitespaces or any(
                len(p) > 1 and (SPACE in p.lstrip(SPACE) or set(BREAKS) & set(p)) for p in normal if p):
            raise ValueError("the model changes texts, or has pieces that cross words")
        return new

    def ids(self, chars: str, cuts: list[int], id_of: dict[str, int]) -> bytes:
        """Ids of the parts between ``cuts`` as 32-bit integers; a character
        without a piece becomes its bytes."""
        out: list[int] = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            i = id_of.get(chars[a:b])
            out += [i] if i is not None else [self.bytes_[x] for x in chars[a:b].encode()] if self.bytes_ else [self.unknown]
        return struct.pack(f"<{len(out)}I", *out)

    @cached_property
    def encode(self) -> Callable[[str], bytes]:
        """A function from a unit to its ids, for units without a row of their own.
        It keeps its latest results, also from task to task of a Python process."""
        id_of = {p: i for i, p in enumerate(self.texts) if p}
        cost, longest = {p: -self.scores[i] for p, i in id_of.items()}, max(map(len, id_of))

        @lru_cache(REMEMBERED)
        def encode(unit: str) -> bytes:
            chars = unit.replace(" ", SPACE)
            return self.ids(chars, merged_cuts(chars, cost) if self.merges else viterbi_cuts(chars, cost, longest), id_of)

        return encode


def units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Units of each text as dictionary codes, in the form of
    :func:`backroom.llm.text.encode_parts`. A text begins with a space of its
    own, an empty text has no units."""
    texts = pc.replace_substring(T.filled(texts), SPACE, " ")  # to the model they are the same
    mark = next(c for c in SEPARATORS if not pc.any(pc.match_substring(texts, c)).as_py())
    texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type)))
    texts = pc.replace_substring(pc.replace_substring(texts, " ", f"{mark} "), f" {mark}", " ")  # runs of spaces stay whole
    for c in BREAKS:
        texts = pc.replace_substring(texts, c, mark + c + mark)
    ends, codes, values = T.encode_parts(pc.split_pattern(texts, mark))
    real = codes != pc.index(values, pa.scalar("", values.type)).as_py()
    return np.concatenate([[0], np.cumsum(real)])[ends], codes[real], values


def lattice(words: DataFrame, pieces: Pieces) -> DataFrame:
    """unit, chars, edges: for distinct units the pieces found in them, as
    (cost, start, end, id), the cheapest and leftmost first."""
    spark = words.sparkSession
    table = spark.createDataFrame([(p, i, -s) for i, (p, s) in enumerate(zip(pieces.texts, pieces.scores, strict=True)) if p], "piece string, id int, cost double")
    longest = max(len(p) for p in pieces.texts if p)
    chars = words.select("unit", F.translate("unit", " ", SPACE).alias("chars"))
    parts = (chars.select("unit", "chars", F.explode(F.sequence(F.lit(1), F.length("chars"))).alias("at"))
             .select("unit", "at", F.substring("chars", F.col("at"), F.lit(longest)).alias("rest"))
             .select("unit", "at", "rest", F.explode(F.sequence(F.lit(1), F.length("rest"))).alias("size"))
             .select("unit", "at", "size", F.substring("rest", F.lit(1), F.col("size")).alias("piece")))
    # the piece table is the model's vocabulary, of fixed size; a character without a piece has no edge
    return parts.join(F.broadcast(table), "piece").groupBy("unit").agg(F.sort_array(F.collect_list(
        F.struct("cost", (F.col("at") - 1).alias("start"), (F.col("at") - 1 + F.col("size")).alias("end"), "id"))).alias("edges"))


def merged_path(edges: Column, length: Column) -> Column:
    """Boundaries left after the best merges: at each step the cheapest edge
    that joins two neighbouring parts, the leftmost of equals."""
    def step(cuts: Column, _: Column) -> Column:
        def joins(e: Column) -> Column:
            at = F.array_position(cuts, e["start"]).cast("int")
            return (e["end"] > e["start"] + 1) & (at > 0) & F.coalesce(F.try_element_at(cuts, at + 2) == e["end"], F.lit(False))
        best = F.slice(F.filter(edges, joins), 1, 1)
        return F.coalesce(F.try_element_at(F.transform(best, lambda e: F.filter(cuts, lambda c: (c <= e["start"]) | (c >= e["end"]))), F.lit(1)), cuts)
    return F.aggregate(F.sequence(F.lit(1), length), F.sequence(F.lit(0), length), step)


def viterbi_path(edges: Column, length: Column) -> Column:
    """Boundaries of the cheapest path, of equals one with the longest last piece;
    a character without a piece costs more than any path of pieces."""
    state = "array<struct<cost:double,start:int,cuts:array<int>>>"
    def step(done: Column, i: Column) -> Column:
        back = lambda start, cost: F.struct((F.element_at(done, start + 1)["cost"] + cost).alias("cost"), start.alias("start"), F.concat(F.element_at(done, start + 1)["cuts"], F.array(i)).alias("cuts"))
        ways = F.transform(F.filter(edges, lambda e: e["end"] == i), lambda e: back(e["start"], e["cost"]))
        return F.concat(done, F.array(F.array_min(F.concat(ways, F.array(back(i - 1, F.lit(UNKNOWN_COST))))))).cast(state)
    first = F.array(F.struct(F.lit(0.0).alias("cost"), F.lit(0).alias("start"), F.array(F.lit(0)).alias("cuts"))).cast(state)
    return F.aggregate(F.sequence(F.lit(1), length), first, step, lambda done: F.element_at(done, -1)["cuts"])


def encode_units(words: DataFrame, pieces: Pieces) -> DataFrame:
    """unit, cuts for a table of distinct units: where the pieces end."""
    path = merged_path if pieces.merges else viterbi_path
    found = words.join(lattice(words, pieces), "unit", "left")  # without edges: only characters that have no piece
    return found.select("unit", F.when(F.col("edges").isNotNull(), path(F.col("edges"), F.length("unit"))).otherwise(F.sequence(F.lit(0), F.length("unit"))).alias("cuts"))


def merged_cuts(chars: str, cost: dict[str, float]) -> list[int]:
    """What :func:`merged_path` gives for one unit. Only edges that join two
    neighbouring parts are held, so long units take little more time a character."""
    size = len(chars)
    end, before = [*range(1, size + 1)], [*range(-1, size)]  # of the part that starts at a place
    edges = [(cost[p], i, i + 2) for i in range(size - 1) if (p := chars[i:i + 2]) in cost]
    heapify(edges)
    while edges:
        _, a, b = heappop(edges)
        middle = end[a]
        if not a < middle < b or end[middle] != b:
            continue  # one of its parts has been merged with another
        end[a], end[middle], before[b] = b, 0, a
        if b < size and (p := chars[a:end[b]]) in cost:
            heappush(edges, (cost[p], a, end[b]))
        if a and (p := chars[before[a]:b]) in cost:
            heappush(edges, (cost[p], before[a], b))
    cuts = [0]
    while cuts[-1] < size:
        cuts.append(end[cuts[-1]])
    return cuts


def viterbi_cuts(chars: str, cost: dict[str, float], longest: int) -> list[int]:
    """What :func:`viterbi_path` gives for one unit."""
    best = [(0.0, 0)]
    for i in range(1, len(chars) + 1):
        ways = [(best[a][0] + cost[p], a) for a in range(max(0, i - longest), i) if (p := chars[a:i]) in cost]
        best.append(min([*ways, (best[i - 1][0] + UNKNOWN_COST, i - 1)]))
    cuts = [len(chars)]
    while cuts[-1]:
        cuts.append(best[cuts[-1]][1])
    return cuts[::-1]


def count_units(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in T.slices(batch, "text"):
                _, codes, values = units(some.column("text"))
                n = np.bincount(codes, minlength=len(values))
                yield pa.record_batch({"unit": values.filter(pa.array(n > 0)).cast(pa.string()), "n": n[n > 0]})

    return docs.select("text").mapInArrow(run, "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n"))


def encode_texts(docs: DataFrame, model: str, restore: bool = False) -> DataFrame:
    """doc_id, ids for every row of ``docs``; null and empty texts have no ids.
    ``restore`` adds the text that the ids decode to.

    Every task holds the ids of the common units, of which there are at most
    ``1 / COMMON_SHARE``, whatever the corpus."""
    spark, pieces, folder = docs.sparkSession, Pieces.load(model), job_dir(docs.sparkSession, "units")
    count_units(docs).write.parquet(folder)
    counts = spark.read.parquet(folder)
    least = max(2, int((counts.agg(F.sum("n")).first()[0] or 0) * COMMON_SHARE))
    common = encode_units(counts.where((F.col("n") >= least) & (F.length("unit") <= LONG)).select("unit"), pieces).toArrow()
    id_of = {p: i for i, p in enumerate(pieces.texts) if p}
    known = [pieces.ids(u.replace(" ", SPACE), cuts, id_of) for u, cuts in zip(common["unit"].to_pylist(), common["cuts"].to_pylist(), strict=True)]
    shared = spark.sparkContext.broadcast((pieces, dict(zip(common["unit"].to_pylist(), known, strict=True))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, common = shared.value
        encode, decode = pieces.encode, decoder(pieces)
        for batch in batches:
            for some in T.slices(batch, "text", T.SLICE_BYTES // 2):
                ends, codes, values = units(some.column("text"))
                values = values.to_pylist()
                of_unit = [common[u] if u in common else encode(u) for u in values]
                ids, done = T.spread(of_unit, codes)
                ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], done])[ends], pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.record_batch({"doc_id": some.column("doc_id"), "ids": ids} | ({"text": decode(ids)} if restore else {}))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>" + ", text string" * restore)


def decoder(pieces: Pieces):
    """A function from a list array of ids to texts: the pieces in a row, without
    the space that encoding put first. Bytes that aren't UTF-8 become U+FFFD."""
    of_id = [(p or "").replace(SPACE, " ").encode() for p in pieces.texts]
    for b, i in enumerate(pieces.bytes_):
        of_id[i] = bytes([b])
    text = lambda ids: b"".join(map(of_id.__getitem__, ids.to_numpy().tolist())).decode(errors="replace").removeprefix(" ")
    return lambda rows: pa.array((text(r.values) if r.is_valid else "" for r in rows), pa.string())


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """Adds ``text`` to rows with ``ids``."""
    pieces = Pieces.load(model)
    names, schema = encoded.columns, StructType(list(encoded.schema)).add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = decoder(pieces)
        for batch in batches:
            yield pa.record_batch([*batch.columns, decode(batch.column("ids"))], [*names, "text"])

    return encoded.mapInArrow(run, schema)


def encode_documents(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """Ids of all ``documents``, and the texts decoded from them. ``model``
    defaults to the SentencePiece model in the folder that TOKENIZER_DIR names."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), model, restore=True)
