"""Continuous runs of the timed rules: several ticks remind or release once."""

import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from backroom.plans import notices


def _run(query, batches=3, limit=120):
    t0 = time.time()
    while time.time() - t0 < limit:
        p = query.lastProgress
        if p is not None and int(p["batchId"]) >= batches - 1:
            break
        time.sleep(0.5)
    query.stop()


def test_overdue_reminders_repeat_daily_not_per_tick(spark, small, tmp_out):
    q = notices.run_rule(spark, small, tmp_out, "overdue", interval="1 second")
    _run(q)
    sent = spark.read.parquet(f"{tmp_out}/reminders")
    loans = pq.read_table(f"{small}/allocations.parquet").to_pylist()
    overdue = {r["allocation_id"] for r in loans if r["returned_at"] is None}
    per_loan = {r.allocation_id: r.n for r in sent.groupBy("allocation_id").agg(F.count("*").alias("n")).collect()}
    assert set(per_loan) == overdue and set(per_loan.values()) == {1}


def test_auto_release_releases_once(spark, small, tmp_out):
    q = notices.run_rule(spark, small, tmp_out, "release", interval="1 second")
    _run(q)
    released = spark.read.parquet(f"{tmp_out}/released")
    ids = [r.reservation_id for r in released.select("reservation_id").collect()]
    assert len(ids) == len(set(ids))
    assert spark.read.parquet(f"{tmp_out}/events").count() == len(ids) > 0
