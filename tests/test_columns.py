"""Column transforms on small made-up rows, including odd values."""

import pytest
from pyspark.sql import functions as F
from backroom.functions.times import local_label, whole_days_between


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_local_label_and_whole_days(spark):
    df = spark.createDataFrame([("2025-01-01 10:00:00", "2025-01-02 12:00:00")], "a string, b string") \
        .select(F.col("a").cast("timestamp").alias("a"), F.col("b").cast("timestamp").alias("b"))
    r = df.select(local_label("a"), whole_days_between("a", "b")).first()
    assert r[0] == "01-Jan-2025 03:30 PM" and r[1] == 1
