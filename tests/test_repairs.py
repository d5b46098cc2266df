"""Values and stops that jobs have to survive."""

import pytest
from pyspark.sql import functions as F

from backroom.functions.times import parse_iso_instant
from backroom.operators.accounts import register_rooms
from backroom.operators.requests import routed
from backroom.sources import readers, writers
from backroom.streaming import ingest


def test_csv_round_trip_keeps_edge_spaces_and_empty_text(spark, tmp_out):
    rows = [(" HR ", "1"), ("HR", "2"), ("", "3"), (None, "4")]
    writers.write_csv(spark.createDataFrame(rows, "department string, n string"), f"{tmp_out}/csv")
    assert sorted(map(tuple, readers.scan_csv_header(spark, f"{tmp_out}/csv").collect()), key=lambda r: r[1]) == rows


def test_orders_survive_a_failed_publish(spark, base, tmp_out):
    orders = spark.read.parquet(f"{base}/shop_orders.parquet")
    where = (f"{tmp_out}/cursor", f"{tmp_out}/topic")
    with pytest.raises(Exception):  # no such connector here, so the topic can't be written
        ingest.publish_increment(orders, *where, fmt="kafka").count()
    sent = ingest.publish_increment(orders, *where).count()
    assert sent > 0 and spark.read.parquet(f"{tmp_out}/topic/*/*/messages").count() == sent
    assert ingest.publish_increment(orders, *where).count() == 0


def test_a_time_with_a_line_break_is_invalid(spark):
    times = spark.createDataFrame([("2024-01-01T10:00:00Z",), ("2024-01-01T10:00:00Z\n",)], "t string")
    assert [r[0] is None for r in times.select(parse_iso_instant("t")).collect()] == [False, True]


def test_an_oversized_floor_rejects_one_request(spark):
    body = '{"roomName": "%s", "floor": %d, "capacity": 4, "hasProjector": true, "hasWhiteboard": false}'
    requests = spark.createDataFrame([(1, "POST", "/api/meeting-rooms", 1, body % ("Attic", 3_000_000_000)), (2, "POST", "/api/meeting-rooms", 1, body % ("Cellar", -1))],
                                     "request_seq long, method string, path string, user_id long, body string").withColumn("received_at", F.timestamp_seconds(F.col("request_seq")))
    rooms = spark.createDataFrame([], "room_id long, room_name string")
    got = {r.room_name: r.reject_reason for r in register_rooms(routed(requests), rooms, 100).collect()}
    assert got["Attic"] is not None and got["Cellar"] is None
