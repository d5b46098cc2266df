"""The producer side of the user-events topic.

A counter stream (the rate source, or any table with a ``value`` counter)
becomes user events: ``userId = n``, ``value = 5 n`` and the action chosen
by ``n % 3`` (0 click, 1 purchase, 2 view). Events are encoded as proto3
messages keyed by the user id as text and published to the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backroom.streaming import codecs
from backroom.streaming.topics import start

# Action per counter value modulo 3, in order.
ACTIONS = ["click", "purchase", "view"]


def derive_user_events(counter: DataFrame, col: str = "value") -> DataFrame:
    n = F.col(col)
    action = F.element_at(F.array(*[F.lit(a) for a in ACTIONS]), (F.pmod(n, F.lit(3)) + 1).cast("int"))
    return counter.select(n.cast("int").alias("userId"), action.alias("action"),
                          (n * F.lit(5)).cast("double").alias("value"))


def user_event_messages(events: DataFrame, topic: str = "user-events") -> DataFrame:
    """Events as broker rows: ``key`` (user id text), ``value`` (proto3), ``topic``."""
    return events.select(F.col("userId").cast("string").cast("binary").alias("key"),
                         codecs.encode_user_events(F.col("userId"), F.col("action"), F.col("value")).alias("value"),
                         F.lit(topic).alias("topic"))


def run_producer(counter_stream: DataFrame, checkpoint: str, fmt: str = "kafka", path: str | None = None,
                 options: dict | None = None, topic: str = "user-events", trigger: str | None = None,
                 available_now: bool = False):
    """Continuously publishes derived events from a counter stream."""
    msgs = user_event_messages(derive_user_events(counter_stream), topic)
    w = msgs.writeStream.option("checkpointLocation", checkpoint)
    if fmt == "kafka":
        w = w.format("kafka").option("topic", topic)
        for k, v in (options or {}).items():
            w = w.option(k, v)
    else:
        w = w.format(fmt).option("path", path)
    return start(w, trigger, available_now)
