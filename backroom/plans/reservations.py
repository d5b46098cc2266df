"""Meeting-room jobs over a folder of tables (api_requests, rooms,
reservations, employees)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.functions import columns as C
from backroom.functions.times import local_label
from backroom.operators import accounts as AC
from backroom.operators import equipment as EQ
from backroom.operators import events as EV
from backroom.operators import requests as Q
from backroom.operators import reservations as RS
from backroom.operators.relational import update_rows
from backroom.session import job_dir, new_dir
from backroom.sources.readers import read_table

REMINDER_AS_OF = dt.datetime(2024, 3, 15, 8, 45, tzinfo=dt.timezone.utc)
RELEASE_AS_OF = dt.datetime(2024, 3, 15, 9, 0, tzinfo=dt.timezone.utc)
OPEN_FROM = RELEASE_AS_OF
OPEN_UNTIL = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
ROOM_NOT_FOUND = "RoomNotFound"


def _t(spark, base, name):
    return read_table(spark, base, name)


def _out(spark, out, name):
    return new_dir(spark, out, name)


def _reservation_id_base(spark, base) -> int:
    api = _t(spark, base, "api_requests")
    targets = Q.of_route(api, "amend").select("target_id").unionByName(Q.of_route(api, "cancel").select("target_id"))
    return EQ.new_id_base(_t(spark, base, "reservations").select("reservation_id"), targets)


def _replay(spark, base, out, with_bookings, with_amends, state=None):
    from backroom.operators.resume import commit, resume_inputs
    api, rooms, res = _t(spark, base, "api_requests"), _t(spark, base, "rooms"), _t(spark, base, "reservations")
    api, snaps = resume_inputs(spark, state, api, {"reservations": res})
    res = snaps["reservations"]
    bookings = RS.booking_requests(api) if with_bookings else None
    amends = RS.amend_requests(api) if with_amends else None
    book_out, amend_out, replayed = RS.replay_room_requests(rooms, res, bookings, amends,
                                                            _reservation_id_base(spark, base), out)
    RS.apply_state(res, replayed).write.parquet(f"{out}/reservations")
    commit(spark, state, api, {"reservations": spark.read.parquet(f"{out}/reservations")})
    return book_out, amend_out, replayed


def book_rooms(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Booking requests applied in order. Writes the new reservations
    snapshot, the rejected requests and a ReservationCreatedEvent per
    accepted booking; returns one verdict row per request."""
    out = _out(spark, out, "book-rooms")
    book_out, _, _ = _replay(spark, base, out, True, False)
    book_out.write.parquet(f"{out}/outcome")
    result = spark.read.parquet(f"{out}/outcome")
    result.filter(F.col("reject_reason").isNotNull()).write.parquet(f"{out}/rejected")
    snap = spark.read.parquet(f"{out}/reservations")
    accepted = snap.join(result.filter(F.col("reject_reason").isNull()).select("reservation_id"), "reservation_id")
    EV.reservation_events(accepted, _t(spark, base, "employees"), _t(spark, base, "rooms")) \
        .write.parquet(f"{out}/events")
    return result


def amend_reservations(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Updates and cancellations applied in order; writes the snapshot and
    rejected requests; returns each request's verdict and values after it."""
    out = _out(spark, out, "amend-reservations")
    _, amend_out, _ = _replay(spark, base, out, False, True)
    amend_out.write.parquet(f"{out}/outcome")
    result = spark.read.parquet(f"{out}/outcome")
    result.filter(F.col("reject_reason").isNotNull()).write.parquet(f"{out}/rejected")
    return result


def apply_room_requests(spark: SparkSession, base: str, out: str | None = None,
                        state: str | None = None) -> DataFrame:
    """Every booking, update and cancellation replayed together; returns the
    final reservations table. With ``state``, a rerun resumes after the
    last request a previous run applied (see ``operators.resume``)."""
    out = _out(spark, out, "room-replay")
    book_out, amend_out, _ = _replay(spark, base, out, True, True, state)
    rejected = (book_out.filter(F.col("reject_reason").isNotNull()).select("request_seq", "reject_reason")
                .unionByName(amend_out.filter(F.col("reject_reason").isNotNull())
                             .select("request_seq", "reject_reason")))
    rejected.write.parquet(f"{out}/rejected")
    snap = spark.read.parquet(f"{out}/reservations")
    return snap.select("reservation_id", "room_id", "employee_id", "start_time", "end_time", "status",
                       "special_requirements")


def room_availability(spark: SparkSession, base: str) -> DataFrame:
    b = RS.booking_requests(_t(spark, base, "api_requests")).filter(F.col("room_id").isNotNull())
    return RS.room_availability(b, _t(spark, base, "rooms"))


def free_slots(spark: SparkSession, base: str) -> DataFrame:
    b = RS.booking_requests(_t(spark, base, "api_requests")).filter(
        F.col("room_id").isNotNull() & F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    return RS.free_slots(b, _t(spark, base, "reservations"))


def reservation_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return RS.reservation_conflicts(_t(spark, base, "reservations"))


def _details(spark, base):
    return EV.reservation_details(_t(spark, base, "reservations"), _t(spark, base, "employees"),
                                  _t(spark, base, "rooms"))


def meeting_reminders(spark: SparkSession, base: str, as_of=REMINDER_AS_OF, out: str | None = None) -> DataFrame:
    """Reminders for meetings starting 15 to 16 minutes after ``as_of``;
    writes a MeetingReminderEvent per row."""
    out = _out(spark, out, "meeting-reminders")
    rows = RS.meeting_reminders(_details(spark, base), F.lit(as_of).cast("timestamp"))
    rows.withColumn("event", F.lit(EV.MEETING_REMINDER)).write.parquet(f"{out}/events")
    return spark.read.parquet(f"{out}/events").drop("event")


def auto_release_meetings(spark: SparkSession, base: str, as_of=RELEASE_AS_OF, out: str | None = None) -> DataFrame:
    """Releases unoccupied meetings 15 minutes past their start; writes the
    new snapshot and an AutoReleaseEvent per release. Rerunning on the new
    snapshot releases nothing more."""
    out = _out(spark, out, "auto-release")
    released = RS.auto_release(_details(spark, base), F.lit(as_of).cast("timestamp"))
    released.write.parquet(f"{out}/released")
    released = spark.read.parquet(f"{out}/released")
    EV.auto_release_events(released).write.parquet(f"{out}/events")
    res = _t(spark, base, "reservations")
    hit = released.select("reservation_id", F.lit(True).alias("_rel"))
    res.join(hit, "reservation_id", "left").withColumn(
        "status", F.when(F.col("_rel"), F.lit("AUTO_RELEASED")).otherwise(F.col("status"))).drop("_rel") \
        .write.parquet(f"{out}/reservations")
    return released.drop("employeeName", "employeeEmail", "start_time")


def room_utilization(spark: SparkSession, base: str) -> DataFrame:
    """Booked minutes per room, day (UTC) and status. A reservation counts for
    each day it touches; those that don't end after their start don't count."""
    r = _t(spark, base, "reservations").filter(F.col("start_time") < F.col("end_time"))
    last = F.to_date(F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND"))
    days = r.select("room_id", "status", "start_time", "end_time", F.explode(F.sequence(F.to_date("start_time"), last)).alias("day"))
    part = F.timestamp_diff("MICROSECOND", F.greatest("start_time", F.col("day").cast("timestamp")), F.least("end_time", F.date_add("day", 1).cast("timestamp")))
    return days.groupBy("room_id", "day", "status").agg((F.sum(part) / 60_000_000).alias("booked_minutes"))


def reservation_events(spark: SparkSession, base: str) -> DataFrame:
    return EV.reservation_events(_t(spark, base, "reservations"), _t(spark, base, "employees"),
                                 _t(spark, base, "rooms"))


def register_meeting_rooms(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "rooms")
    rooms = _t(spark, base, "rooms")
    res = AC.register_rooms(_t(spark, base, "api_requests"), rooms, EQ.new_id_base(rooms.select("room_id")))
    res.write.parquet(f"{out}/outcome")
    res = spark.read.parquet(f"{out}/outcome")
    new = res.filter(F.col("reject_reason").isNull()).select(
        "room_id", "room_name", "floor", "capacity", "has_projector", "has_whiteboard",
        F.lit("AVAILABLE").alias("status"))
    rooms.unionByName(new).write.parquet(f"{out}/rooms")
    return res.select("request_seq", "room_name", "reject_reason", "room_id")


def update_meeting_rooms(spark: SparkSession, base: str, changes: DataFrame, out: str | None = None) -> DataFrame:
    """Room updates applied in order of ``request_seq``. ``changes`` gives all five
    values of a room but its name, which stays. Writes the new rooms and the
    requests for rooms that don't exist; returns the rooms, with ``updated``."""
    out = _out(spark, out, "room-updates")
    rooms, unknown = update_rows(_t(spark, base, "rooms"), changes, "room_id", ["request_seq"],
                                 ["floor", "capacity", "has_projector", "has_whiteboard", "status"])
    rooms.write.parquet(f"{out}/rooms")
    unknown.withColumn("reject_reason", F.lit(ROOM_NOT_FOUND)).write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rooms")


def open_room_times(spark: SparkSession, base: str, start=OPEN_FROM, end=OPEN_UNTIL) -> DataFrame:
    """When each AVAILABLE room is free between ``start`` and ``end``."""
    rooms = _t(spark, base, "rooms").filter(F.col("status") == "AVAILABLE").select("room_id", "room_name")
    booked = _t(spark, base, "reservations").filter(F.col("status") == "BOOKED")
    return RS.free_times(rooms, booked, F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))


def flatten_requirements(spark: SparkSession, base: str, sep: str = ", ") -> DataFrame:
    """One labelled row per listed requirement (``id : item``)."""
    res = _t(spark, base, "reservations").filter(F.col("special_requirements").isNotNull())
    import re
    items = F.split(F.col("special_requirements"), re.escape(sep), -1)
    return res.select("reservation_id", F.posexplode(items).alias("position", "item")).select(
        "reservation_id", F.col("position").cast("int").alias("position"),
        F.concat(F.col("reservation_id").cast("string"), F.lit(" : "), F.col("item")).alias("label"))


def requirement_word_count(spark: SparkSession, base: str, lowercase: bool = True) -> DataFrame:
    """Word counts over requirement texts split on single spaces."""
    text = F.col("special_requirements")
    if lowercase:
        text = F.lower(text)
    res = _t(spark, base, "reservations").filter(F.col("special_requirements").isNotNull())
    words = res.select(F.explode(C.split_keep_inner(text, " ")).alias("word"))
    return words.groupBy("word").count()


def local_time_labels(spark: SparkSession, base: str, zone: str = "Asia/Kolkata") -> DataFrame:
    return _t(spark, base, "reservations").select("reservation_id", local_label("start_time", zone).alias("start_label"))


def classify_meeting_day(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "reservations").select("reservation_id", C.local_or_weekend("start_time").alias("day_kind"))


def merge_room_attributes(spark: SparkSession, base: str, updates: dict | None = None,
                          remove: tuple[str, ...] = ("whiteboard",), lookup: str = "floor",
                          default: str = "unknown") -> DataFrame:
    """Room attribute maps merged with an update map, minus removed keys,
    with one key looked up (or a default)."""
    updates = {"status": "REVIEW", "wing": "east"} if updates is None else updates
    rooms = _t(spark, base, "rooms")
    attrs = F.map_filter(F.create_map(
        F.lit("projector"), F.lower(F.col("has_projector").cast("string")),
        F.lit("whiteboard"), F.lower(F.col("has_whiteboard").cast("string")),
        F.lit("status"), F.col("status"),
        F.lit("floor"), F.col("floor").cast("string")), lambda k, v: v.isNotNull())
    merged = C.merge_maps(attrs, updates, list(remove))
    return rooms.select("room_id", merged.alias("merged")).select(
        "room_id", "merged", C.lookup_default(F.col("merged"), lookup, default).alias("floor_value"))


def pair_types_by_length(spark: SparkSession, base: str) -> DataFrame:
    """Ordered pairs of equipment type names, the first at least as long."""
    from backroom.operators.relational import pair_by_length
    t = _t(spark, base, "equipment_types")
    return pair_by_length(t, t, "type_name")
