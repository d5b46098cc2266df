"""The timed rules over several ticks, stopped after every single write."""

import datetime as dt
import html
import os

import pytest
from pyspark.sql import functions as F

from backroom.plans import equipment, notices, reservations
from backroom.streaming import changelog
from backroom.streaming.changelog import ChangeLog

AS_OF = notices.DEFAULT_AS_OF
MINUTE, DAY = dt.timedelta(minutes=1), dt.timedelta(days=1)


def outbox(spark, out):
    return sorted((r.event, r.source_id, r.audience, r.recipient, r.body) for r in spark.read.parquet(f"{out}/outbox").collect())


def test_notices_match_the_single_rules(spark, base, tmp_out):
    mails = notices.scheduled_notices(spark, base, out=f"{tmp_out}/all").collect()
    got = {(r.event, r.source_id, r.audience) for r in mails}
    assert len(got) == len(mails)
    overdue = equipment.overdue_reminders(spark, base, out=f"{tmp_out}/overdue")
    events = spark.read.parquet(f"{tmp_out}/overdue/events")
    want = {("AllocationOverdueEvent", r.allocation_id, a) for r in events.collect() for a in ("employee", "inventory")}
    want |= {("MeetingReminderEvent", r.reservationId, a) for r in reservations.meeting_reminders(spark, base, AS_OF).collect() for a in ("employee", "room_service")}
    want |= {("AutoReleaseEvent", r.reservation_id, a) for r in reservations.auto_release_meetings(spark, base, AS_OF).collect() for a in ("employee", "room_service")}
    assert got == want and overdue.count() >= events.count() > 0
    days = {r.allocation_id: r for r in events.collect()}
    for r in mails:
        if r.event == "AllocationOverdueEvent":
            e = days[r.source_id]
            due = (e.overdueAt + dt.timedelta(hours=5, minutes=30)).strftime("%d-%b-%Y %I:%M %p")
            assert html.escape(e.equipmentSerial) in r.body and f" {e.overdueByDays} " in r.body and due in r.body
        if r.event == "AutoReleaseEvent":
            assert "15-Mar-2024 02:30 PM" in r.body


def test_a_tick_goes_on_after_any_stop(spark, small, tmp_out, monkeypatch):
    """Every run completes one write and is then stopped."""
    notices.scheduled_notices(spark, small, out=f"{tmp_out}/whole")
    make, left = changelog.attempt_dir, [0]

    def stop_after_one(folder):
        left[0] -= 1
        if left[0] < 0:
            raise InterruptedError
        return make(folder)

    monkeypatch.setattr(changelog, "attempt_dir", stop_after_one)
    for stops in range(40):
        left[0] = 1
        try:
            notices.scheduled_notices(spark, small, out=f"{tmp_out}/stopped")
            break
        except InterruptedError:
            continue
    assert stops > 8 and outbox(spark, f"{tmp_out}/stopped") == outbox(spark, f"{tmp_out}/whole") != []
    left[0] = 0  # a second run at the same instant writes nothing at all
    notices.scheduled_notices(spark, small, out=f"{tmp_out}/stopped")


def test_later_ticks_repeat_only_daily_reminders(spark, small, tmp_out):
    def tick(as_of):
        return {(r.event, r.source_id) for r in notices.scheduled_notices(spark, small, as_of, tmp_out).collect()}

    first, next_minute = tick(AS_OF), tick(AS_OF + MINUTE)
    assert first and not first & next_minute
    next_day = tick(AS_OF + DAY)
    kinds = {k: {i for e, i in first | next_minute if e == k} for k in ("AllocationOverdueEvent", "AutoReleaseEvent")}
    assert kinds["AllocationOverdueEvent"] <= {i for e, i in next_day if e == "AllocationOverdueEvent"}
    assert not kinds["AutoReleaseEvent"] & {i for e, i in next_day if e == "AutoReleaseEvent"}
    released = spark.read.parquet(f"{tmp_out}/released_reservations/changes")
    assert released.filter("status != 'AUTO_RELEASED'").isEmpty() and released.select("reservation_id").distinct().count() == released.count()


def test_change_log_merges_days(spark, tmp_out):
    log = ChangeLog(spark, tmp_out, "k long, v string, at timestamp", ["k"])
    for n, (days, rows) in enumerate([(0, [(1, "a"), (2, "b")]), (0, [(1, None)]), (3, [(3, "c")]), (4, [(2, "d")])]):
        at = AS_OF + days * DAY + n * MINUTE
        log.current(at)
        for _ in range(2):  # the second attempt changes nothing
            log.append(spark.createDataFrame(rows, "k long, v string").withColumn("at", F.lit(at)), at, n)
    assert sorted(r[:2] for r in log.current(AS_OF + 4 * DAY).collect()) == [(1, None), (2, "d"), (3, "c")]
    assert sorted(r[:2] for r in log.current(AS_OF + 9 * DAY).collect()) == [(1, None), (2, "d"), (3, "c")]
    assert sorted(os.listdir(f"{tmp_out}/merged")) == [f"day={AS_OF + d * DAY:%Y-%m-%d}" for d in (0, 3, 4, 9)]


def test_unknown_rule(spark, small, tmp_out):
    with pytest.raises(KeyError):
        notices.run_rule(spark, small, tmp_out, "holidays")


def test_loans_reach_the_outbox(spark, base, tmp_out):
    from backroom.plans.messages import loans_to_outbox
    mails = loans_to_outbox(spark, base, out=f"{tmp_out}/o").collect()
    read = lambda t: spark.read.parquet(f"{tmp_out}/o/replay/{t}").filter("reject_reason is null")
    items = spark.read.parquet(f"{base}/equipment.parquet").join(spark.read.parquet(f"{base}/equipment_types.parquet"), "type_id")
    serial = {r.equipment_id: r.serial_number for r in items.collect()}
    people = {r.employee_id: r.email for r in spark.read.parquet(f"{base}/employees.parquet").collect()}
    loans = {r.allocation_id: r for r in spark.read.parquet(f"{base}/allocations.parquet").collect()}
    want = {}
    for r in read("outcome").collect():
        if r.equipment_id in serial:
            want[r.request_seq, "employee"] = people[r.employee_id], serial[r.equipment_id], r.received_at, ""
            want[r.request_seq, "inventory"] = "inventory@corp.invalid", serial[r.equipment_id], r.received_at, ""
    for r in read("requests/return").collect():
        if r.equipment_id in serial and loans[r.allocation_id].employee_id in people:
            audience = "inventory" if r.condition == "GOOD" else "maintenance"
            want[r.request_seq, audience] = f"{audience}@corp.invalid", serial[r.equipment_id], r.received_at, r.notes or "No notes provided"
    assert {(r.request_seq, r.audience) for r in mails} == want.keys() and len(mails) == len(want) and {a for _, a in want} == {"employee", "inventory", "maintenance"}
    for r in mails:
        recipient, number, at, notes = want[r.request_seq, r.audience]
        local = (at + dt.timedelta(hours=5, minutes=30)).strftime("%d-%b-%Y %I:%M %p")
        assert r.recipient == recipient and html.escape(number) in r.body and local in r.body and html.escape(notes) in r.body.replace("&#39;", "&#x27;")
    silent = loans_to_outbox(spark, base, inventory_mail=None, out=f"{tmp_out}/s")
    assert silent.count() == sum(a != "inventory" for _, a in want)
