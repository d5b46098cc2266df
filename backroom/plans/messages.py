"""Message and stream jobs over a folder holding a topic dump
(``broker_messages.parquet``) and the operational tables.

The stream jobs read the dump as a file stream (``available_now``: process
what is there, then stop), checkpoint under the session's shared folder,
and return their final output as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.operators import events as EV
from backroom.operators import messages as M
from backroom.operators import notifications as N
from backroom.session import job_dir, new_dir
from backroom.sources.readers import read_table
from backroom.sources.writers import write_topic
from backroom.streaming import jobs as J
from backroom.streaming.topics import read_topic

DUMP = "broker_messages"
ROOM_SERVICE_MAIL = "roomservice@corp.invalid"
ADMIN_MAIL = "admin@corp.invalid"
INVENTORY_MAIL = "inventory@corp.invalid"
MAINTENANCE_MAIL = "maintenance@corp.invalid"


def _t(spark, base, name):
    return read_table(spark, base, name)


def _out(spark, out, name):
    return new_dir(spark, out, name)


def _state_out(spark, out, name):
    """Folder of a job that keeps state across runs (checkpoints, cursors):
    an existing folder is resumed, never cleared."""
    return (out or job_dir(spark, name)).rstrip("/")


def _stream(spark, base, topic):
    """The dump as a stream, whether it is one file or a folder of files. (Given a
    path without a pattern, Spark's file stream reads folders only.)"""
    return read_topic(spark, topic, source=f"{base.rstrip('/')}/{DUMP}.parque[t]", fmt="parquet")


def decode_user_events(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Decoded user events without user or action dropped; undecodable and
    null messages are written aside."""
    out = _out(spark, out, "user-events")
    dec = M.decode_user_events(M.topic_records(_t(spark, base, DUMP), "user-events"))
    dec.write.parquet(f"{out}/decoded")
    dec = spark.read.parquet(f"{out}/decoded")
    dec.filter(~F.col("ok")).write.parquet(f"{out}/undecodable")
    return M.clean_user_events(dec).select("partition", "offset", "userId", "action", "value")


def publish_new_orders_avro(spark: SparkSession, base: str, cursor: int | None = None,
                            out: str | None = None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """One poll of the orders table: publishes orders past the persisted
    cursor as bare Avro records and then advances the cursor. Returns the
    published ``order_id, value`` rows."""
    from backroom.streaming.ingest import publish_increment
    out = _state_out(spark, out, "orders-publish")
    published = publish_increment(_t(spark, base, "shop_orders"), f"{out}/cursor", f"{out}/topic",
                                  start_cursor=cursor or 0, fmt=fmt, options=options)
    return published


def decode_people_json(spark: SparkSession, base: str) -> DataFrame:
    return M.decode_people(M.topic_records(_t(spark, base, DUMP), "people"))


def decode_notification_events(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every notification message with the reason for its rejection, if any;
    rejected messages are also written to a quarantine, with key and value."""
    out = _out(spark, out, "notification-check")
    checked = N.validate(M.topic_records(_t(spark, base, DUMP), "notifications")).drop("v")
    checked.write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.filter(F.col("reject_reason").isNotNull()).write.parquet(f"{out}/quarantine")
    return checked.drop("key", "value", "timestamp")


def route_notifications(spark: SparkSession, base: str) -> DataFrame:
    checked = N.validate(M.topic_records(_t(spark, base, DUMP), "notifications"))
    return N.route(checked).select("partition", "offset", "event", "audience", "recipient")


def running_action_counts(spark: SparkSession, base: str, out: str | None = None,
                          available_now: bool = True) -> DataFrame:
    out = _state_out(spark, out, "action-counts")
    report = J.running_action_counts(J.clean_event_stream(_stream(spark, base, "user-events")))
    J.await_done(J.run_complete_report(report, f"{out}/result", f"{out}/checkpoint", available_now=available_now))
    return spark.read.parquet(J.latest_batch(spark, f"{out}/result"))


def running_top_users(spark: SparkSession, base: str, k: int = 5, out: str | None = None,
                      available_now: bool = True) -> DataFrame:
    out = _state_out(spark, out, "top-users")
    totals = J.user_totals(J.clean_event_stream(_stream(spark, base, "user-events")))
    J.await_done(J.run_complete_report(totals, f"{out}/result", f"{out}/checkpoint",
                                       available_now=available_now, finish=lambda b: J.top_users(b, k)))
    return J.top_users(spark.read.parquet(J.latest_batch(spark, f"{out}/result")), k)


def land_order_messages_json(spark: SparkSession, base: str, out: str | None = None,
                             available_now: bool = True) -> DataFrame:
    out = _state_out(spark, out, "orders-landing")
    J.await_done(J.land_orders_json(_stream(spark, base, "orders-avro"), f"{out}/json", f"{out}/checkpoint",
                                    available_now=available_now))
    schema = ("partition int, offset bigint, order_id bigint, customer_id bigint, amount double, "
              "created_at string, kafka_timestamp timestamp")
    return spark.read.schema(schema).json(f"{out}/json")


OUTBOX_SCHEMA = "partition int, offset bigint, audience string, recipient string, subject string, body string"


def notification_outbox(spark: SparkSession, base: str, out: str | None = None,
                        available_now: bool = True) -> DataFrame:
    out = _state_out(spark, out, "outbox")
    J.await_done(J.notification_outbox(_stream(spark, base, "notifications"), f"{out}/outbox",
                                       f"{out}/quarantine", f"{out}/checkpoint", available_now=available_now))
    return J.all_batches(spark, f"{out}/outbox", OUTBOX_SCHEMA)


def booking_to_outbox(spark: SparkSession, base: str, room_service_mail: str = ROOM_SERVICE_MAIL,
                      out: str | None = None) -> DataFrame:
    """End to end: accepted bookings become ReservationCreatedEvent
    messages on a topic, which are consumed, validated, routed and rendered
    into an outbox. Returns the outbox rows keyed by the booking request."""
    from backroom.plans.reservations import book_rooms
    out = _out(spark, out, "booking-outbox")
    verdicts = book_rooms(spark, base, f"{out}/booking")
    accepted = spark.read.parquet(f"{out}/booking/reservations").join(
        verdicts.filter(F.col("reject_reason").isNull()).select("request_seq", "reservation_id"), "reservation_id")
    events = EV.reservation_events(accepted, _t(spark, base, "employees"), _t(spark, base, "rooms"))
    msgs = N.event_messages(events, room_service_mail=room_service_mail)
    topic = f"{out}/topic"
    write_topic(msgs.select("key", F.col("value").cast("binary").alias("value"), "topic"), None,
                fmt="parquet", path=topic)
    dump = (spark.read.parquet(topic)
            .withColumn("offset", F.monotonically_increasing_id()).withColumn("partition", F.lit(0))
            .withColumn("timestamp", F.current_timestamp()))
    checked = N.validate(dump.filter(F.col("topic") == "notifications"))
    mails = N.render(N.route(checked))
    keyed = mails.withColumn("reservation_id", F.try_variant_get(F.col("v"), "$.reservationId", "bigint"))
    res = keyed.join(accepted.select("reservation_id", "request_seq"), "reservation_id")
    res = res.select("request_seq", "audience", "recipient", "subject", "body")
    res.write.mode("append").parquet(f"{out}/outbox")
    return spark.read.parquet(f"{out}/outbox")


def loans_to_outbox(spark: SparkSession, base: str, inventory_mail: str | None = INVENTORY_MAIL,
                    maintenance_mail: str | None = MAINTENANCE_MAIL, out: str | None = None) -> DataFrame:
    """End to end: the loan requests are replayed, and every accepted allocation
    and return becomes an event, a message and mails in an outbox. Returned items
    go to the inventory, damaged ones to maintenance. An address of None gives no
    mail."""
    from backroom.plans.equipment import apply_equipment_requests
    from backroom.plans.notices import send_mails
    out = _out(spark, out, "loans-outbox")
    apply_equipment_requests(spark, base, f"{out}/replay")
    given, returned = (spark.read.parquet(f"{out}/replay/{t}").filter(F.col("reject_reason").isNull()) for t in ("outcome", "requests/return"))
    loans, details = spark.read.parquet(f"{out}/replay/allocations"), [_t(spark, base, t) for t in ("employees", "equipment", "equipment_types")]
    events = [EV.allocation_events(loans.join(requests.select("allocation_id"), "allocation_id", "left_semi"), *details, kinds=(kind,))
              .join(requests.select("allocation_id", F.col("request_seq").alias("sourceId"), notes.alias("notes")), "allocation_id")
              for requests, kind, notes in ((given, "created", F.lit(None).cast("string")), (returned, "returned", F.col("notes")))]
    events = events[0].unionByName(events[1]).withColumn("occurrence", F.col("event_time"))
    mails = send_mails(events, out, 0, {"inventory": inventory_mail, "maintenance": maintenance_mail})
    return mails.select(F.col("source_id").alias("request_seq"), "event", "audience", "recipient", "subject", "body")


def encode_reservation_messages(spark: SparkSession, base: str, out: str | None = None,
                                room_service_mail: str = ROOM_SERVICE_MAIL, admin_mail: str = ADMIN_MAIL,
                                fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Reservation-created events as JSON messages, published to the topic
    named in each row (``fmt='kafka'`` for a broker)."""
    out = _out(spark, out, "reservation-messages")
    events = EV.reservation_events(_t(spark, base, "reservations"), _t(spark, base, "employees"),
                                   _t(spark, base, "rooms"))
    msgs = N.event_messages(events, room_service_mail=room_service_mail, admin_mail=admin_mail)
    msgs.write.parquet(f"{out}/messages")
    msgs = spark.read.parquet(f"{out}/messages")
    write_topic(msgs.select("key", "value", "topic"), None, options, fmt=fmt, path=f"{out}/topic")
    return msgs
