"""Plain sequential models of the replayed request logs, for tests.

Each model applies requests one at a time in ``request_seq`` order, exactly
as the rules read, with no attempt at being fast.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

ISO_INSTANT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$")


def table(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def body(text):
    try:
        v = json.loads(text) if text is not None else None
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def as_time(v):
    if not isinstance(v, str) or not ISO_INSTANT.match(v):
        return None
    s = v.replace("Z", "+00:00")
    frac = re.search(r"\.(\d+)", s)
    if frac and len(frac.group(1)) > 6:
        s = s.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        t = dt.datetime.fromisoformat(s)
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc)


def equipment_replay(base):
    """Final (status, open_loans) per equipment id, and the allocation verdicts."""
    reqs = sorted(table(base, "api_requests"), key=lambda r: r["request_seq"])
    emps = {r["employee_id"] for r in table(base, "employees")}
    items = {r["equipment_id"]: r["status"] for r in table(base, "equipment")}
    loans = {r["allocation_id"]: {"item": r["equipment_id"], "open": r["returned_at"] is None}
             for r in table(base, "allocations")}
    new_open = {}
    verdicts = {}
    for r in reqs:
        m, p, b = r["method"], r["path"], body(r["body"])
        if m == "POST" and p == "/api/allocations":
            ok = (b is not None and is_int(b.get("equipmentId")) and is_int(b.get("employeeId"))
                  and as_time(b.get("expectedReturnAt")) is not None)
            if not ok:
                verdicts[r["request_seq"]] = "InvalidRequest"
            elif b["employeeId"] not in emps:
                verdicts[r["request_seq"]] = "EmployeeNotFound"
            elif b["equipmentId"] not in items:
                verdicts[r["request_seq"]] = "EquipmentNotFound"
            elif items[b["equipmentId"]] != "AVAILABLE":
                verdicts[r["request_seq"]] = "EquipmentNotAvailable"
            else:
                verdicts[r["request_seq"]] = None
                items[b["equipmentId"]] = "ALLOCATED"
                new_open[b["equipmentId"]] = new_open.get(b["equipmentId"], 0) + 1
        elif m == "PATCH" and re.fullmatch(r"/api/allocations/[0-9]+/return", p):
            lid = int(p.split("/")[3])
            cond = b.get("conditionOnReturn") if b is not None else None
            if not isinstance(cond, str) or cond.upper() not in ("GOOD", "DAMAGED"):
                continue
            if lid not in loans or not loans[lid]["open"]:
                continue
            loans[lid]["open"] = False
            if loans[lid]["item"] in items:
                items[loans[lid]["item"]] = "AVAILABLE" if cond.upper() == "GOOD" else "ON_HOLD"
        elif m == "PATCH" and re.fullmatch(r"/api/equipment/[0-9]+/status", p):
            eid = int(p.split("/")[3])
            st = b.get("status") if b is not None else None
            if st in ("AVAILABLE", "ALLOCATED", "UNDER_MAINTENANCE", "ON_HOLD") and eid in items:
                items[eid] = st
    open_count = {}
    for lo in loans.values():
        if lo["open"]:
            open_count[lo["item"]] = open_count.get(lo["item"], 0) + 1
    final = {eid: (st, open_count.get(eid, 0) + new_open.get(eid, 0)) for eid, st in items.items()}
    return final, verdicts


def _utc(t):
    if t is None:
        return None
    return t.astimezone(dt.timezone.utc) if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


def room_replay(base, bookings=True, amends=True):
    """Sequential model of booking, update and cancellation requests.

    Returns (booking verdicts, amend verdicts, final reservations) where
    booking verdicts map request_seq -> (reject_reason, accepted order
    index), amend verdicts map request_seq -> (reject_reason, status, start,
    end), and the final table maps reservation_id -> (status, start, end)
    for existing reservations and ('new', k) -> ... for the k-th accepted
    booking.
    """
    reqs = sorted(table(base, "api_requests"), key=lambda r: r["request_seq"])
    rooms = {r["room_id"]: r["status"] for r in table(base, "rooms")}
    res = {r["reservation_id"]: {"room": r["room_id"], "start": _utc(r["start_time"]), "end": _utc(r["end_time"]),
                                 "status": r["status"], "req": r["special_requirements"]}
           for r in table(base, "reservations")}
    book_v, amend_v = {}, {}
    n_new = 0

    def blocked(room, s, e, skip=None):
        return any(k != skip and x["room"] == room and x["status"] == "BOOKED" and x["start"] < e and x["end"] > s
                   for k, x in res.items())

    for r in reqs:
        m, p, b = r["method"], r["path"], body(r["body"])
        seq = r["request_seq"]
        if bookings and m == "POST" and p == "/api/reservations":
            ok = (b is not None and all(is_int(b.get(k)) for k in ("roomId", "bookedBy", "employeeId"))
                  and as_time(b.get("startTime")) is not None and as_time(b.get("endTime")) is not None
                  and isinstance(b.get("purpose"), str)
                  and (b.get("specialRequirements") is None or isinstance(b.get("specialRequirements"), str)))
            if not ok:
                book_v[seq] = ("InvalidRequest", None)
                continue
            room, s, e = b["roomId"], as_time(b["startTime"]), as_time(b["endTime"])
            if room not in rooms:
                book_v[seq] = ("RoomNotFound", None)
            elif rooms[room] != "AVAILABLE":
                book_v[seq] = ("RoomNotAvailable", None)
            elif s >= e:
                book_v[seq] = ("InvalidInterval", None)
            elif blocked(room, s, e):
                book_v[seq] = ("RoomTimeConflict", None)
            else:
                res[("new", n_new)] = {"room": room, "start": s, "end": e, "status": "BOOKED",
                                       "req": b.get("specialRequirements")}
                book_v[seq] = (None, n_new)
                n_new += 1
        elif amends and m in ("PUT", "DELETE") and re.fullmatch(r"/api/reservations/[0-9]+", p):
            rid = int(p.split("/")[3])
            if m == "DELETE":
                if rid not in res:
                    amend_v[seq] = ("ReservationNotFound", None, None, None)
                else:
                    res[rid]["status"] = "CANCELLED"
                    x = res[rid]
                    amend_v[seq] = (None, x["status"], x["start"], x["end"])
                continue
            st = b.get("status") if b is not None else None

            def opt(k, conv):
                return b.get(k) is None or conv(b.get(k)) is not None
            ok = (b is not None and st in ("BOOKED", "CANCELLED", "COMPLETED", "AUTO_RELEASED")
                  and opt("startTime", as_time) and opt("endTime", as_time)
                  and opt("specialRequirements", lambda v: v if isinstance(v, str) else None))
            if rid not in res:
                amend_v[seq] = ("InvalidRequest" if not ok else "ReservationNotFound", None, None, None)
                continue
            x = res[rid]
            if not ok:
                reason = "InvalidRequest"
            elif x["room"] not in rooms:
                reason = "RoomNotFound"
            else:
                ns = as_time(b.get("startTime")) or x["start"]
                ne = as_time(b.get("endTime")) or x["end"]
                if rooms[x["room"]] != "AVAILABLE" and x["status"] != "BOOKED":
                    reason = "RoomNotAvailable"
                elif ns >= ne:
                    reason = "InvalidInterval"
                elif st == "BOOKED" and blocked(x["room"], ns, ne, skip=rid):
                    reason = "ReservationUpdateConflict"
                else:
                    reason = None
                    x["start"], x["end"], x["status"] = ns, ne, st
                    if isinstance(b.get("specialRequirements"), str):
                        x["req"] = b["specialRequirements"]
            amend_v[seq] = (reason, x["status"], x["start"], x["end"])
    final = {k: (x["status"], x["start"], x["end"]) for k, x in res.items()}
    return book_v, amend_v, final
