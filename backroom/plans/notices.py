"""Timed rules: reminders of overdue loans, reminders of coming meetings, and the
release of meetings that nobody attends.

Every rule works in ticks. A tick first writes down what it decided, then what
follows from that: the changes to its state, the events, their messages and the
mails. Each step is written once, so a tick that is run again after a stop goes on
where it stopped, and nothing is sent twice. A tick writes only what it changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.operators import events as EV
from backroom.operators import notifications as N
from backroom.operators import requests as Q
from backroom.operators import reservations as RS
from backroom.plans.equipment import DEFAULT_AS_OF, LOG_SCHEMA, due_reminders
from backroom.session import job_dir
from backroom.sources.readers import read_table
from backroom.streaming.changelog import ChangeLog, write_once
from backroom.streaming.timers import run_every

ADDRESSES = {"inventory": "inventory@corp.invalid", "room_service": "roomservice@corp.invalid"}


def _tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def remind_overdue(spark: SparkSession, base: str, out: str, as_of: dt.datetime, tick: int) -> DataFrame:
    """An event for each overdue loan that wasn't reminded in the last day."""
    loans, *details = _tables(spark, base, "allocations", "employees", "equipment", "equipment_types")
    log = ChangeLog(spark, f"{out}/reminder_log", f"{LOG_SCHEMA}, at timestamp", ["allocation_id"])
    due = write_once(due_reminders(loans, log.current(as_of), as_of), f"{out}/reminders/tick={tick}")
    log.append(due.withColumn("at", F.lit(as_of)), as_of, tick)
    return EV.overdue_events(due, *details).withColumns({"sourceId": F.col("allocation_id"), "occurrence": F.lit(as_of)})


def _released(spark: SparkSession, reservations: DataFrame, out: str) -> ChangeLog:
    schema = ", ".join(f"{name} {kind}" for name, kind in reservations.dtypes)
    return ChangeLog(spark, f"{out}/released_reservations", f"{schema}, at timestamp", ["reservation_id"])


def _meetings(spark: SparkSession, base: str, out: str, as_of: dt.datetime) -> DataFrame:
    """Reservations as they stand after earlier releases, with their details."""
    reservations, *details = _tables(spark, base, "reservations", "employees", "rooms")
    changed = _released(spark, reservations, out).current(as_of).select("reservation_id", F.col("status").alias("_status"))
    now = reservations.join(changed, "reservation_id", "left").withColumn("status", F.coalesce("_status", "status")).drop("_status")
    return EV.reservation_details(now, *details)


def announce_meetings(spark: SparkSession, base: str, out: str, as_of: dt.datetime, tick: int) -> DataFrame:
    """An event for each meeting about to start. The window includes both ends, so
    two ticks can meet it; each (reservation, start time) is announced once."""
    log = ChangeLog(spark, f"{out}/announced", "reservationId bigint, startTime timestamp, at timestamp", ["reservationId", "startTime"])
    due = RS.meeting_reminders(_meetings(spark, base, out, as_of), F.lit(as_of)).join(log.current(as_of), ["reservationId", "startTime"], "left_anti")
    due = write_once(due, f"{out}/meetings/tick={tick}")
    log.append(due.withColumn("at", F.lit(as_of)), as_of, tick)
    return due.select(F.lit(EV.MEETING_REMINDER).alias("event"), "*", F.col("reservationId").alias("sourceId"), F.col("startTime").alias("occurrence"))


def release_meetings(spark: SparkSession, base: str, out: str, as_of: dt.datetime, tick: int) -> DataFrame:
    """An event for each meeting released; its reservation is written with status
    AUTO_RELEASED, for the table's owner to take over."""
    reservations, = _tables(spark, base, "reservations")
    released = write_once(RS.auto_release(_meetings(spark, base, out, as_of), F.lit(as_of)), f"{out}/released/tick={tick}")
    rows = reservations.join(released.select("reservation_id"), "reservation_id", "left_semi")
    _released(spark, reservations, out).append(rows.withColumns({"status": F.lit("AUTO_RELEASED"), "at": F.lit(as_of)}), as_of, tick)
    return EV.auto_release_events(released).withColumns({"sourceId": F.col("reservationId"), "occurrence": F.col("startTime")})


def send_mails(events: DataFrame, out: str, tick: int, addresses: dict[str, str | None]) -> DataFrame:
    """Publishes ``events`` as messages, consumes them and appends the mails of
    valid ones to the outbox; others are quarantined. ``addresses`` has the mail
    address of each audience but employees. A mail's id names the event,
    what it is about, when it happened and the audience, so a message that arrives
    twice gives one mail."""
    info = F.struct(*[F.lit(mail).cast("string").alias(N.AUDIENCE_FIELDS[audience]) for audience, mail in addresses.items()])
    messages = N.encode_events(events.withColumn("additionalInfo", info)).withColumn("value", F.col("value").cast("binary"))
    topic = write_once(messages, f"{out}/topic/tick={tick}")
    checked = N.validate(topic.withColumns({"partition": F.lit(0), "offset": F.monotonically_increasing_id()}))
    write_once(checked.filter(F.col("reject_reason").isNotNull()).drop("v"), f"{out}/quarantine/tick={tick}")
    source: Column = Q.int_field(F.col("v"), "sourceId")
    mails = N.render(N.route(checked)).select(
        F.concat_ws("/", "event", source, Q.text_field(F.col("v"), "occurrence"), "audience").alias("mail_id"),
        "event", source.alias("source_id"), "audience", "recipient", "subject", "body")
    return write_once(mails.dropDuplicates(["mail_id"]), f"{out}/outbox/tick={tick}")


RULES = {"overdue": remind_overdue, "meetings": announce_meetings, "release": release_meetings}
INTERVALS = {"overdue": "5 minutes", "meetings": "1 minute", "release": "2 minutes"}


def run_tick(spark: SparkSession, base: str, out: str, as_of: dt.datetime, tick: int, rules: list[str] | None = None) -> DataFrame:
    """Runs ``rules`` (all by default) at ``as_of``; returns the tick's mails."""
    parts = [RULES[r](spark, base, out, as_of, tick) for r in rules or RULES]
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part, allowMissingColumns=True)
    return send_mails(write_once(events, f"{out}/events/tick={tick}"), out, tick, ADDRESSES)


def scheduled_notices(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """One tick of all rules at ``as_of``. ``out`` keeps state and outbox from run
    to run; a second run at the same instant adds no mail. After a stop, run it
    again with the same ``as_of``."""
    mails = run_tick(spark, base, (out or job_dir(spark, "notices")).rstrip("/"), as_of, int(as_of.timestamp()))
    return mails.drop("mail_id")


def run_rule(spark: SparkSession, base: str, out: str, rule: str, interval: str | None = None):
    """Runs one of ``RULES`` as a stream, by default as often as it needs to. Each
    rule has an ``out`` folder of its own."""
    return run_every(spark, interval or INTERVALS[rule], f"{out}/checkpoint", f"{out}/state",
                     lambda as_of, tick: run_tick(spark, base, out, as_of, tick, [rule]))
