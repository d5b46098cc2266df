"""Time-driven rules run continuously.

A rate stream ticks at the rule's interval and each micro-batch runs the
rule once with ``as_of`` set to the tick's time. The instant is recorded
under ``state/as_of/batch=<id>`` before the rule runs, so if the job stops
and the batch is replayed from the checkpoint, the replay uses the same
instant; outputs are written once per batch (see ``changelog.write_once``), so
nothing is lost and nothing is sent twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from backroom.session import attempt_dir, committed
from backroom.streaming.topics import rate_source

AS_OF_SCHEMA = "as_of timestamp"


def batch_instant(spark: SparkSession, state: str, batch_id: int) -> dt.datetime:
    path = f"{state}/as_of/batch={batch_id}"
    done = committed(spark, f"{path}/attempt=*")
    if done:
        row = spark.read.schema(AS_OF_SCHEMA).parquet(done[0]).first()
        return row.as_of.replace(tzinfo=dt.timezone.utc)
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    spark.createDataFrame([(now,)], AS_OF_SCHEMA).write.parquet(attempt_dir(path))
    return now


def run_every(spark: SparkSession, interval: str, checkpoint: str, state: str, rule):
    """Runs ``rule(as_of, batch_id)`` once per tick of ``interval``."""
    ticks = rate_source(spark, 1)

    def each(_batch, batch_id: int) -> None:
        rule(batch_instant(spark, state, batch_id), batch_id)

    return (ticks.writeStream.option("checkpointLocation", checkpoint).trigger(processingTime=interval)
            .foreachBatch(each).start())
