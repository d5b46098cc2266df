"""Decoded doubles keep NaN apart from null."""

import math

from pyspark.sql import functions as F

from backroom.streaming import codecs


def test_nan_is_not_null(spark):
    nan = float("nan")
    orders = [bytearray(codecs.encode_order_avro(1, 2, x, "2024-01-01 00:00:00")) for x in (nan, 1.5)]
    got = spark.createDataFrame([(v,) for v in [*orders, None]], "v binary").select(codecs.decode_orders_avro(F.col("v")).alias("o")).select("o.*").collect()
    assert math.isnan(got[0].amount) and got[1].amount == 1.5 and got[2].amount is None and not got[2].ok
    events = [bytearray(codecs.encode_user_event(1, "view", x)) for x in (nan, 2.5)]
    got = spark.createDataFrame([(v,) for v in [*events, None]], "v binary").select(codecs.decode_user_events(F.col("v")).alias("e")).select("e.*").collect()
    assert math.isnan(got[0].value) and got[1].value == 2.5 and got[2].value is None and not got[2].ok


def test_nan_is_written(spark):
    rows = spark.createDataFrame([(1, "view", float("nan")), (2, "view", None), (3, "view", 0.5)], "u int, a string, v double").coalesce(1)
    sent = rows.select(codecs.encode_user_events(F.col("u"), F.col("a"), F.col("v")).alias("m")).collect()
    values = [codecs.decode_user_event(bytes(r.m))[2] for r in sent]
    assert math.isnan(values[0]) and values[1:] == [None, 0.5]
