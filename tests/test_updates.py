"""Keyed updates, free room times, the audit of published orders and the export of
matching log entries, on rows made up for the tests."""

import datetime as dt
import glob
import random

from pyspark.sql import functions as F
from backroom.operators.relational import update_rows
from backroom.plans import equipment, reports, reservations

NAN = float("nan")


def test_last_change_decides_every_value(spark):
    table = spark.createDataFrame([(1, "a", 1, "x"), (2, "b", 2, "y"), (3, "c", 3, "z"), (None, "d", 4, "w")], "id long, name string, n int, kept string")
    rows = [(1, 5, "late", None), (1, 4, "early", 9), (2, 1, None, 7), (9, 1, "who", 1), (9, 2, "who", 2), (None, 3, "none", 0), (1, 5, "late", None), (9, 2, "who", 2)]
    expected = [(None, "d", 4, "w", False), (1, "late", None, "x", True), (2, None, 7, "y", True), (3, "c", 3, "z", False)]
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        changes = spark.createDataFrame(rows, "id long, seq long, name string, n int").repartition(3)
        updated, unknown = update_rows(table, changes, "id", ["seq"], ["name", "n"])
        assert sorted(map(tuple, updated.collect()), key=lambda r: r[0] or 0) == expected
        assert sorted(map(tuple, unknown.collect()), key=str) == [(9, 1, "who", 1), (9, 2, "who", 2), (None, 3, "none", 0)]


def test_room_and_employee_updates_are_written(spark, small, tmp_out):
    first = spark.read.parquet(f"{small}/rooms.parquet").first()
    changes = spark.createDataFrame([(first.room_id, 1, None, 3, True, True, "UNAVAILABLE"), (-5, 2, 1, 1, True, True, "AVAILABLE")],
                                    "room_id long, request_seq long, floor int, capacity int, has_projector boolean, has_whiteboard boolean, status string")
    rooms = reservations.update_meeting_rooms(spark, small, changes, f"{tmp_out}/rooms")
    assert tuple(rooms.filter("updated").first()) == (first.room_id, first.room_name, None, 3, True, True, "UNAVAILABLE", True)
    assert [(r.room_id, r.reject_reason) for r in spark.read.parquet(f"{tmp_out}/rooms/rejected").collect()] == [(-5, "RoomNotFound")]
    at = dt.datetime(2024, 1, 1)
    feed = spark.createDataFrame([(1, at, 0, 7, " New ", "N@x"), (1, at, 1, 2, "Newer", "n@x"), (-1, at, 0, 1, "q", "q")],
                                 "employee_id long, timestamp timestamp, partition int, offset long, name string, email string")
    employees = equipment.update_employees(spark, small, feed, f"{tmp_out}/employees")
    assert [(r.name, r.email) for r in employees.filter("updated").collect()] == [("Newer", "n@x")]
    assert spark.read.parquet(f"{tmp_out}/employees/unknown").first().employee_id == -1


def test_a_new_export_replaces_the_last(spark, tmp_out):
    logs = spark.range(0, 3_000, 1, 12).select(F.concat(F.lit("log-entry-"), F.col("id").cast("string")).alias("log"))
    for needle in ("999", "none of them", "-29"):
        got = sorted(r.log for r in reports.export_matching_logs(logs, needle, f"{tmp_out}/export").collect())
        assert got == sorted(f"log-entry-{i}" for i in range(3_000) if needle in f"log-entry-{i}")
        newest = max(glob.glob(f"{tmp_out}/export/version=*"))
        assert len(glob.glob(f"{newest}/text/part-*")) <= 2 and spark.read.parquet(f"{newest}/matches").first().matches == len(got)
    assert len(glob.glob(f"{tmp_out}/export/version=*")) == 3


def test_returned_loans_do_not_change_the_status_audit(spark, small, tmp_out):
    items = [(1, "a", "AVAILABLE"), (2, "b", "AVAILABLE"), (3, "c", "ALLOCATED"), (4, "d", "ALLOCATED"), (5, "e", "ON_HOLD"), (6, "f", "ON_HOLD")]
    loans = [(1, None), (2, 5), (4, None), (5, None), (5, None), (6, None), (99, None), (3, 8)]
    spark.createDataFrame(items, "equipment_id long, serial_number string, status string").write.parquet(f"{tmp_out}/equipment.parquet")
    spark.createDataFrame(loans, "equipment_id long, returned_at long").write.parquet(f"{tmp_out}/allocations.parquet")
    got = equipment.equipment_status_audit(spark, tmp_out).select("equipment_id", "open_loans").collect()
    assert sorted(map(tuple, got)) == [(1, 1), (3, 0), (5, 2)]
