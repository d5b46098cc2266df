"""Distributed, seeded generation of the synthetic report tables.

Every column is a pure function of the row id and the seed
(``xxhash64(id, seed, column)``), so a table is identical whatever the
number of partitions or executors, and generation runs in parallel from
``spark.range`` with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BITS = 1 << 53


def _h(seed: int, salt: str) -> Column:
    return F.xxhash64(F.col("id"), F.lit(seed), F.lit(salt))


def uniform_int(seed: int, salt: str, lo: int, hi: int) -> Column:
    """Integer in ``[lo, hi]``."""
    return (F.lit(lo) + F.pmod(_h(seed, salt), F.lit(hi - lo + 1))).cast("int")


def uniform_double(seed: int, salt: str, lo: float, hi: float) -> Column:
    """Double in ``[lo, hi)``."""
    u = F.pmod(_h(seed, salt), F.lit(_BITS)).cast("double") / F.lit(float(_BITS))
    return F.lit(float(lo)) + u * F.lit(float(hi - lo))


def pick(seed: int, salt: str, values: list[str]) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(_h(seed, salt), F.lit(len(values))) + 1).cast("int"))


def letters(seed: int, salt: str, n: int) -> Column:
    """A string of ``n`` lower-case letters."""
    chars = F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                        lambda i: F.chr(F.lit(97) + F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(salt), i),
                                                           F.lit(26))))
    return F.array_join(chars, "")


def _numbered(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    return spark.range(1, int(n) + 1, numPartitions=partitions) if partitions else spark.range(1, int(n) + 1)


# Row counts of the tables as first specified (ten million rows at most);
# ``generate_report_tables`` scales them.
TABLE_ROWS = {
    "customers": 5_000_000, "store_sales": 10_000_000, "logs": 5_000_000, "products": 2_000_000,
    "sensors": 3_000_000, "users": 1_000_000, "posts": 2_000_000, "account_txns": 3_000_000,
    "employees": 1_000_000, "students": 1_500_000, "txn_customers": 2_000_000, "customer_txns": 5_000_000,
    "log_entries": 9_999_999,
}


# Areas trips start and end in.
TRIP_AREAS = ["Harbor Point", "Cedar Row", "Pinecrest", "Sunvale", "Old Mill Square", "Lakeview Gate",
              "Granite Market", "Northfield Junction"]


def generate_trips(spark: SparkSession, n: int, as_of: str = "2024-04-01 00:00:00", seed: int = 42,
                   partitions: int | None = None) -> DataFrame:
    """Trips in the landed CSV layout: starts up to 99,999 minutes before
    ``as_of``, ends 5 to 54 minutes later, fare = distance x 10..19."""
    s = seed
    df = _numbered(spark, n, partitions)
    start = (F.lit(as_of).cast("timestamp_ntz")
             - F.make_dt_interval(F.lit(0), F.lit(0), uniform_int(s, "start", 0, 99_999)))
    end = start + F.make_dt_interval(F.lit(0), F.lit(0), uniform_int(s, "dur", 5, 54))
    dist = F.round(uniform_int(s, "dist", 100, 1600) / F.lit(100.0), 2)
    iso = "yyyy-MM-dd'T'HH:mm:ss"
    return df.select(
        F.col("id").alias("tripId"), uniform_int(s, "driver", 0, 4999).cast("bigint").alias("driverId"),
        pick(s, "vehicle", ["AUTO", "TAXI", "BIKE"]).alias("vehicleType"),
        F.date_format(start, iso).alias("startTime"), F.date_format(end, iso).alias("endTime"),
        pick(s, "from", TRIP_AREAS).alias("startLocation"), pick(s, "to", TRIP_AREAS).alias("endLocation"),
        dist.alias("distanceKm"), F.round(dist * uniform_int(s, "rate", 10, 19), 2).alias("fareAmount"),
        pick(s, "pay", ["CASH", "UPI", "CARD"]).alias("paymentMethod"),
        F.round(uniform_int(s, "rating", 100, 500) / F.lit(100.0), 2).alias("customerRating"))


def generate_table(spark: SparkSession, kind: str, n: int, seed: int = 42, partitions: int | None = None,
                   parent_rows: int | None = None) -> DataFrame:
    """One synthetic table of ``n`` rows. ``parent_rows`` is the size of the
    table that foreign keys point into (users for posts, customers for
    customer transactions)."""
    df = _numbered(spark, n, partitions)
    s = seed
    parent = int(parent_rows or n)
    if kind == "customers":
        return df.select(F.col("id").alias("customerId"), letters(s, "name", 10).alias("name"),
                         uniform_int(s, "age", 18, 70).alias("age"),
                         F.concat(F.lit("City_"), uniform_int(s, "city", 1, 50).cast("string")).alias("city"))
    if kind == "store_sales":
        return df.select(F.concat(F.lit("Store_"), uniform_int(s, "store", 1, 100).cast("string")).alias("storeId"),
                         uniform_double(s, "amount", 0, 500).alias("amount"))
    if kind == "logs":
        ts = F.lit(1_700_000_000_000) + F.pmod(_h(s, "ts"), F.lit(86_400_000 * 90))
        line = F.concat_ws("|", ts.cast("string"), pick(s, "level", ["INFO", "WARN", "ERROR"]),
                           letters(s, "msg", 15), uniform_int(s, "user", 0, 9999).cast("string"))
        return df.select(line.alias("value"))
    if kind == "products":
        return df.select(F.col("id").alias("productId"), pick(s, "cat", ["Electronics", "Clothes", "Books"])
                         .alias("category"), uniform_double(s, "price", 0, 2000).alias("price"),
                         letters(s, "desc", 50).alias("description"))
    if kind == "sensors":
        return df.select(F.concat(F.lit("DEV_"), uniform_int(s, "dev", 0, 4999).cast("string")).alias("deviceId"),
                         uniform_double(s, "temp", 20, 35).alias("temperature"),
                         uniform_double(s, "hum", 40, 60).alias("humidity"), uniform_int(s, "hour", 0, 23).alias("hour"))
    if kind == "users":
        return df.select(F.col("id").cast("int").alias("userId"), letters(s, "name", 8).alias("name"),
                         uniform_int(s, "age", 15, 74).alias("age"))
    if kind == "posts":
        return df.select(F.col("id").cast("int").alias("postId"), uniform_int(s, "user", 1, parent).alias("userId"),
                         letters(s, "text", 20).alias("text"))
    if kind == "account_txns":
        return df.select(F.concat(F.lit("ACC_"), uniform_int(s, "acc", 0, 99_999).cast("string")).alias("accountId"),
                         uniform_double(s, "amount", 0, 10_000).alias("amount"))
    if kind == "employees":
        return df.select(F.col("id").cast("int").alias("empId"), letters(s, "name", 7).alias("name"),
                         pick(s, "dept", ["HR", "IT", "Sales", "Finance"]).alias("department"),
                         uniform_int(s, "salary", 30_000, 99_999).alias("salary"))
    if kind == "students":
        return df.select(F.col("id").cast("int").alias("studentId"), letters(s, "name", 6).alias("name"),
                         uniform_int(s, "score", 0, 99).alias("score"))
    if kind == "txn_customers":
        return df.select(F.col("id").cast("int").alias("customerId"), letters(s, "name", 8).alias("name"))
    if kind == "customer_txns":
        return df.select(F.col("id").cast("int").alias("txnId"), uniform_int(s, "cust", 1, parent).alias("customerId"),
                         uniform_double(s, "amount", 0, 1000).alias("amount"))
    if kind == "log_entries":
        return df.select(F.concat(F.lit("log-entry-"), F.col("id").cast("string")).alias("log"))
    raise ValueError(f"unknown table {kind!r}")
