"""Codecs over whole batches agree with those for single messages, also on
messages that are cut off or altered for the test."""

import math
import random

from pyspark.sql import functions as F

from backroom.streaming import codecs


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


def spoilt(rnd, message):
    out = bytearray(message)
    for _ in range(rnd.choice([0, 0, 1, 2, 4])):
        if out:
            out[rnd.randrange(len(out))] = rnd.choice([0, 1, 0x7F, 0x80, 0xFF, rnd.randrange(256)])
    cut = rnd.choice([None, None, rnd.randrange(len(out) + 1)])
    return bytes(out[:cut]) + rnd.choice([b"", b"", b"", b"\x00", b"\x22\x01a", b"\x25abcd", b"\x10" + b"\xff" * 9 + b"\x01", b"\x08" + b"\xff" * 10])


def check(spark, messages, column, single):
    rows = spark.createDataFrame([(i, m and bytearray(m)) for i, m in enumerate(messages)], "i int, m binary").repartition(3)
    got = {r.i: tuple(r.d) for r in rows.select("i", column(F.col("m")).alias("d")).collect()}
    good = 0
    for i, m in enumerate(messages):
        try:
            want = (True, *single(m)) if m is not None else None
        except codecs.DecodeError:
            want = None
        good += want is not None
        want = want or (False, *[None] * (len(got[i]) - 1))
        assert all(map(same, got[i], want)), (m, got[i], want)
    assert 0 < good < len(messages)


def test_batches_of_orders(spark):
    rnd = random.Random(1)
    whole = [(rnd.choice([0, 1, -1, 63, 64, 2 ** 63 - 1, -2 ** 63, rnd.getrandbits(40)]), rnd.getrandbits(30), rnd.choice([0.0, -1.5, float("nan"), 1e300]), rnd.choice(["", "2024-01-01", "é" * 70])) for _ in range(800)]
    check(spark, [spoilt(rnd, codecs.encode_order_avro(*o)) for o in whole] + [None, b""], codecs.decode_orders_avro, codecs.decode_order_avro)
    rows = spark.createDataFrame([(i, *o) for i, o in enumerate(whole)], "i int, a long, b long, c double, d string").repartition(3)
    for r in rows.select("i", codecs.encode_orders_avro(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m")).collect():
        assert bytes(r.m) == codecs.encode_order_avro(*whole[r.i])


def test_batches_of_user_events(spark):
    rnd = random.Random(2)
    whole = [(rnd.choice([None, 0, 1, 300, -1, 2 ** 31 - 1, -2 ** 31]), rnd.choice([None, "", "view", "漢字" * 40]), rnd.choice([None, 0.0, 2.5, float("nan")])) for _ in range(800)]
    check(spark, [spoilt(rnd, codecs.encode_user_event(*e)) for e in whole] + [None, b""], codecs.decode_user_events, codecs.decode_user_event)
    rows = spark.createDataFrame([(i, *e) for i, e in enumerate(whole)], "i int, a int, b string, c double").repartition(3)
    for r in rows.select("i", codecs.encode_user_events(F.col("a"), F.col("b"), F.col("c")).alias("m")).collect():
        assert bytes(r.m) == codecs.encode_user_event(*whole[r.i])
