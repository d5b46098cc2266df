"""Boundary cases of the loan and booking rules on tiny made-up tables."""

import datetime as dt
import json
import os


from backroom.plans import equipment as EQP
from backroom.plans import reservations as RSP

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 15, 9, 0, tzinfo=UTC)

SCHEMAS = {
    "api_requests": "request_seq bigint, received_at timestamp, method string, path string, user_id bigint, body string",
    "employees": "employee_id bigint, name string, department string, email string",
    "equipment": "equipment_id bigint, serial_number string, type_id bigint, status string, created_at timestamp",
    "equipment_types": "type_id bigint, type_name string",
    "allocations": "allocation_id bigint, equipment_id bigint, employee_id bigint, allocated_at timestamp, "
                   "expected_return_at timestamp, returned_at timestamp, condition_on_return string",
    "rooms": "room_id bigint, room_name string, floor int, capacity int, has_projector boolean, "
             "has_whiteboard boolean, status string",
    "reservations": "reservation_id bigint, room_id bigint, booked_by bigint, employee_id bigint, start_time timestamp, "
                    "end_time timestamp, status string, special_requirements string, is_occupied boolean, "
                    "created_at timestamp",
}


def folder(spark, path, **tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.mode("overwrite").parquet(
            os.path.join(path, f"{name}.parquet"))
    return path


def req(seq, method, path, body):
    return (seq, T0 + dt.timedelta(seconds=seq), method, path, 1, None if body is None else json.dumps(body))


# Made-up people, items and rooms.
EMP = [(1, "Ana Lee", "IT", "ana@corp.invalid")]
ITEM = [(10, "SN-1", 1, "AVAILABLE", T0 - dt.timedelta(days=90))]
ROOM = [(5, "R5", None, 4, True, False, "AVAILABLE")]


def test_allocation_order(spark, tmp_out):
    reqs = [req(1, "POST", "/api/allocations", {"equipmentId": 10, "employeeId": 99, "expectedReturnAt": "2024-04-01T00:00:00Z"}),
            req(2, "POST", "/api/allocations", {"equipmentId": 10, "employeeId": 1, "expectedReturnAt": "2024-04-01T00:00:00Z"}),
            req(3, "POST", "/api/allocations", {"equipmentId": 10, "employeeId": 1, "expectedReturnAt": "2024-04-01T00:00:00Z"}),
            req(4, "POST", "/api/allocations", {"equipmentId": "10", "employeeId": 1, "expectedReturnAt": "2024-04-01T00:00:00Z"})]
    base = folder(spark, tmp_out, api_requests=reqs, employees=EMP, equipment=ITEM, equipment_types=[(1, "Laptop")])
    got = {r.request_seq: r.reject_reason for r in EQP.allocate_equipment(spark, base).collect()}
    assert got == {1: "EmployeeNotFound", 2: None, 3: "EquipmentNotAvailable", 4: "InvalidRequest"}


def test_return_damaged_then_good(spark, tmp_out):
    loan = [(7, 10, 1, T0 - dt.timedelta(days=3), T0 + dt.timedelta(days=3), None, None)]
    reqs = [req(1, "PATCH", "/api/allocations/7/return", {"conditionOnReturn": "damaged"}),
            req(2, "PATCH", "/api/allocations/7/return", {"conditionOnReturn": "GOOD"}),
            req(3, "PATCH", "/api/allocations/8/return", {"conditionOnReturn": "GOOD"})]
    base = folder(spark, tmp_out, api_requests=reqs, employees=EMP, equipment=[(10, "SN-1", 1, "ALLOCATED", T0)],
                  allocations=loan)
    got = {r.request_seq: (r.reject_reason, r.equipment_status, r.condition)
           for r in EQP.return_equipment(spark, base).collect()}
    assert got == {1: (None, "ON_HOLD", "DAMAGED"), 2: ("AlreadyReturned", None, "GOOD"),
                   3: ("AllocationNotFound", None, "GOOD")}
    final = {r.equipment_id: r.status for r in EQP.apply_equipment_requests(spark, base).collect()}
    assert final == {10: "ON_HOLD"}


def _book(seq, start, end, room=5):
    return req(seq, "POST", "/api/reservations", {"roomId": room, "bookedBy": 1, "employeeId": 1, "startTime": start,
                                                  "endTime": end, "purpose": "sync"})


def test_booking_chain_depends_on_order(spark, tmp_out):
    reqs = [_book(1, "2024-03-15T09:00:00Z", "2024-03-15T10:00:00Z"),
            _book(2, "2024-03-15T09:30:00Z", "2024-03-15T10:30:00Z"),
            _book(3, "2024-03-15T10:15:00Z", "2024-03-15T11:00:00Z"),
            _book(4, "2024-03-15T11:00:00Z", "2024-03-15T11:00:00Z"),
            _book(5, "2024-03-15T11:00:00+01:00", "2024-03-15T11:30:00Z"),
            _book(6, "2024-03-15T12:00:00Z", "2024-03-15T13:00:00Z", room=6)]
    base = folder(spark, tmp_out, api_requests=reqs, employees=EMP, rooms=ROOM)
    got = {r.request_seq: r.reject_reason for r in RSP.book_rooms(spark, base).collect()}
    assert got == {1: None, 2: "RoomTimeConflict", 3: None, 4: "InvalidInterval", 5: "RoomTimeConflict",
                   6: "RoomNotFound"}


def test_free_slots_half_open_and_only_booked_block(spark, tmp_out):
    res = [(1, 5, 1, 1, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2), "BOOKED", None, False, T0),
           (2, 5, 1, 1, T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=4), "CANCELLED", None, False, T0)]
    reqs = [_book(1, "2024-03-15T11:00:00Z", "2024-03-15T12:00:00Z"),
            _book(2, "2024-03-15T10:59:00Z", "2024-03-15T11:30:00Z"),
            _book(3, "2024-03-15T12:00:00Z", "2024-03-15T13:00:00Z")]
    base = folder(spark, tmp_out, api_requests=reqs, employees=EMP, rooms=ROOM, reservations=res)
    got = {r.request_seq: r.free for r in RSP.free_slots(spark, base).collect()}
    assert got == {1: True, 2: False, 3: True}


def test_overdue_whole_days_and_daily_reminders(spark, tmp_out):
    loans = [(1, 10, 1, T0 - dt.timedelta(days=9), T0, None, None),
             (2, 10, 1, T0 - dt.timedelta(days=9), T0 - dt.timedelta(hours=1), None, None),
             (3, 10, 1, T0 - dt.timedelta(days=9), T0 - dt.timedelta(hours=26), None, None),
             (4, 10, 1, T0 - dt.timedelta(days=9), T0 - dt.timedelta(hours=50), None, None)]
    base = folder(spark, tmp_out, allocations=loans)
    got = {r.allocation_id: r.days_overdue for r in EQP.overdue_allocations(spark, base).collect()}
    assert got == {2: 0, 3: 1, 4: 2}
    log = [(2, T0 - dt.timedelta(hours=23, minutes=59), None), (3, T0 - dt.timedelta(hours=48), T0 - dt.timedelta(hours=24))]
    spark.createDataFrame(log, EQP.LOG_SCHEMA).write.mode("overwrite").parquet(f"{tmp_out}/log")
    run = EQP.overdue_reminders(spark, base, log_path=f"{tmp_out}/log", out=f"{tmp_out}/run1")
    assert {r.allocation_id: r.first_reminder for r in run.collect()} == {3: False, 4: True}
    again = EQP.overdue_reminders(spark, base, log_path=f"{tmp_out}/run1/log", out=f"{tmp_out}/run2")
    assert again.count() == 0


def test_reminder_window_and_release_grace(spark, tmp_out):
    def res(i, start, occupied=False):
        return (i, 5, 1, 1, start, start + dt.timedelta(hours=1), "BOOKED", None, occupied, T0)
    base = folder(spark, tmp_out, employees=EMP, rooms=ROOM, reservations=[
        res(1, T0 + dt.timedelta(seconds=899)), res(2, T0 + dt.timedelta(seconds=900)),
        res(3, T0 + dt.timedelta(seconds=960)), res(4, T0 + dt.timedelta(seconds=961)),
        res(5, T0 - dt.timedelta(seconds=900)), res(6, T0 - dt.timedelta(seconds=901)),
        res(7, T0 - dt.timedelta(seconds=901), occupied=True)])
    rem = {r.reservationId for r in RSP.meeting_reminders(spark, base, as_of=T0).collect()}
    assert rem == {2, 3}
    rel = {r.reservation_id for r in RSP.auto_release_meetings(spark, base, as_of=T0).collect()}
    assert rel == {6}
