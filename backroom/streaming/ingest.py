"""Incremental ingest: publish rows of a table past a persisted id cursor.

One poll reads the cursor, fixes the upper bound as the largest id present
at read time, writes the rows in ``(cursor, high]`` to the topic and only
then stores ``high`` as the new cursor. A stop between the two writes
replays the same range on restart (at-least-once); on a file sink the range
folder is keyed by its bounds and a completed range is not written again. The range filter is pushed down to the table scan.
Run continuously with ``run_polling``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backroom.session import attempt_dir, committed
from backroom.streaming import codecs
from backroom.streaming.topics import rate_source, start

CURSOR_SCHEMA = "cursor bigint"


def read_cursor(spark, path: str, default: int = 0) -> int:
    """The persisted cursor (the largest committed one), or ``default``
    before the first completed run."""
    done = committed(spark, f"{path}/attempt=*")
    if not done:
        return default
    row = spark.read.schema(CURSOR_SCHEMA).parquet(*done).agg(F.max("cursor")).first()
    return default if row is None or row[0] is None else int(row[0])


def encode_orders(orders: DataFrame) -> DataFrame:
    """Orders as bare Avro values; ``encodable`` is false where a field the
    record needs is null (such rows are set aside, not published)."""
    created = F.date_format(F.col("created_at"), "yyyy-MM-dd HH:mm:ss")
    ok = (F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("amount").isNotNull()
          & F.col("created_at").isNotNull())
    value = F.when(ok, codecs.encode_orders_avro(F.col("order_id"), F.col("customer_id"), F.col("amount"),
                                                  created))
    return orders.select("order_id", ok.alias("encodable"), value.alias("value"))


def publish_increment(orders: DataFrame, cursor_path: str, topic_path: str, start_cursor: int = 0,
                      key: str = "order_id", fmt: str = "parquet", topic: str = "orders-avro",
                      options: dict | None = None) -> DataFrame:
    spark = orders.sparkSession
    low = read_cursor(spark, cursor_path, start_cursor)
    high = orders.filter(F.col(key) > F.lit(low)).agg(F.max(key)).first()[0]
    if high is None:
        return spark.createDataFrame([], "order_id bigint, value binary")
    batch = encode_orders(orders.filter((F.col(key) > F.lit(low)) & (F.col(key) <= F.lit(int(high)))))
    range_dir = f"{topic_path}/range={low}-{high}"
    done = committed(spark, f"{range_dir}/attempt=*/published")
    if done:
        # An earlier run published this range but stopped before moving the
        # cursor: move it now without publishing again.
        staged = spark.read.parquet(f"{done[0].rsplit('/', 1)[0]}/staged")
        spark.createDataFrame([(int(high),)], CURSOR_SCHEMA).write.parquet(attempt_dir(cursor_path))
        return staged.filter(F.col("encodable")).select("order_id", "value")
    batch_dir = attempt_dir(range_dir)
    batch.write.parquet(f"{batch_dir}/staged")
    staged = spark.read.parquet(f"{batch_dir}/staged")
    staged.filter(~F.col("encodable")).drop("value").write.parquet(f"{batch_dir}/set_aside")
    msgs = staged.filter(F.col("encodable")).select(F.lit(None).cast("binary").alias("key"), "value",
                                                    F.lit(topic).alias("topic"), "order_id")
    if fmt == "kafka":
        w = msgs.select("key", "value").write.format("kafka").option("topic", topic)
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
    else:
        msgs.write.parquet(f"{batch_dir}/messages")
    # Only now is the range published; a stop before this line repeats orders but loses none.
    spark.createDataFrame([(int(high),)], CURSOR_SCHEMA).write.parquet(f"{batch_dir}/published")
    spark.createDataFrame([(int(high),)], CURSOR_SCHEMA).write.parquet(attempt_dir(cursor_path))
    return staged.filter(F.col("encodable")).select("order_id", "value")


def run_polling(read_orders, cursor_path: str, topic_path: str, checkpoint: str, interval: str = "5 seconds",
                fmt: str = "parquet", options: dict | None = None):
    """Polls every ``interval``: each tick of a rate stream runs one
    ``publish_increment`` over a fresh read of the table."""
    ticks = rate_source(read_orders().sparkSession)

    def poll(_batch, _batch_id):
        publish_increment(read_orders(), cursor_path, topic_path, fmt=fmt, options=options)

    w = ticks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(poll)
    return start(w, interval, False)
