"""Message codecs, topic decoders and the stream jobs."""

import struct

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backroom.plans import messages as P
from backroom.streaming import codecs as C


# --- fixed byte vectors -------------------------------------------------------

def test_protobuf_vectors():
    assert C.encode_user_event(1, "purchase", 5.0).hex() == "080112087075726368617365190000000000001440"
    assert C.encode_user_event(0, "click", 0.0).hex() == "1205636c69636b"
    assert C.decode_user_event(bytes.fromhex("1205636c69636b")) == (None, "click", None)


def test_avro_vector():
    assert C.encode_order_avro(1, 2, 5.0, "x").hex() == "020400000000000014400278"
    assert C.decode_order_avro(bytes.fromhex("020400000000000014400278")) == (1, 2, 5.0, "x")


def test_avro_rejects_trailing_and_truncated_bytes():
    good = C.encode_order_avro(7, 8, 1.5, "2024-01-01 00:00:00")
    for bad in (good + b"\x00", good[:-1], good[:3], b""):
        with pytest.raises(C.DecodeError):
            C.decode_order_avro(bad)


def test_protobuf_last_field_wins_and_unknown_fields_skip():
    msg = (bytes.fromhex("0801") + bytes.fromhex("0802") + bytes.fromhex("2003")  # field 4 varint, unknown
           + bytes.fromhex("1201") + b"a" + bytes.fromhex("2d00000000"))  # field 5 fixed32, unknown
    assert C.decode_user_event(msg) == (2, "a", None)
    neg = bytes.fromhex("08") + bytes.fromhex("ffffffffffffffffff01")
    assert C.decode_user_event(neg) == (-1, None, None)
    with pytest.raises(C.DecodeError):
        C.decode_user_event(bytes.fromhex("0b"))  # wire type 3 is not supported


@settings(max_examples=200, deadline=None)
@given(st.integers(-2**63, 2**63 - 1), st.integers(-2**63, 2**63 - 1),
       st.floats(allow_nan=False), st.text())
def test_avro_round_trip(a, b, x, text):
    assert C.decode_order_avro(C.encode_order_avro(a, b, x, text)) == (a, b, x, text)


@settings(max_examples=200, deadline=None)
@given(st.integers(-2**31, 2**31 - 1), st.text(), st.floats(allow_nan=False))
def test_protobuf_round_trip(user, action, value):
    u, a, v = C.decode_user_event(C.encode_user_event(user, action, value))
    assert (u, a, v) == (user or None, action or None, value or None)


# --- jobs against brute force over the dump -----------------------------------

def _records(base, topic):
    rows = pq.read_table(f"{base}/broker_messages.parquet").to_pylist()
    seen = {}
    for r in rows:
        if r["topic"] == topic:
            seen[(r["partition"], r["offset"])] = r
    return seen


def _events(base):
    out = {}
    for k, r in _records(base, "user-events").items():
        if r["value"] is None:
            continue
        try:
            u, a, v = C.decode_user_event(r["value"])
        except C.DecodeError:
            continue
        if u is None or a is None:
            continue
        out[k] = (u, a, v if v is not None else 0.0)
    return out


@pytest.mark.parametrize("which", ["base", "odd"])
def test_user_events_and_running_reports(spark, base, odd, which):
    folder = base if which == "base" else odd
    want = _events(folder)
    got = {(r.partition, r.offset): (r.userId, r.action, r.value) for r in P.decode_user_events(spark, folder).collect()}
    assert got == want
    counts = {}
    for _, a, _ in want.values():
        counts[a] = counts.get(a, 0) + 1
    assert {r.action: r.event_count for r in P.running_action_counts(spark, folder).collect()} == counts
    totals = {}
    for u, _, v in want.values():
        t, n = totals.get(u, (0.0, 0))
        totals[u] = (t + v, n + 1)
    top = sorted(totals.items(), key=lambda kv: (-kv[1][0], kv[0]))[:5]
    got_top = [(r.userId, r.total_value, r.event_count) for r in P.running_top_users(spark, folder).collect()]
    assert [g[0] for g in got_top] == [u for u, _ in top]
    for (u, (t, n)), g in zip(top, got_top):
        assert g[1] == pytest.approx(t) and g[2] == n


@pytest.mark.parametrize("which", ["base", "odd"])
def test_landed_orders_match_decoder(spark, base, odd, which):
    folder = base if which == "base" else odd
    want = {}
    for k, r in _records(folder, "orders-avro").items():
        if r["value"] is None:
            continue
        try:
            want[k] = C.decode_order_avro(r["value"])
        except C.DecodeError:
            pass
    got = {(r.partition, r.offset): (r.order_id, r.customer_id, r.amount, r.created_at)
           for r in P.land_order_messages_json(spark, folder).collect()}
    assert got == want


def test_outbox_matches_routing_and_renders_local_times(spark, base):
    routed = {(r.partition, r.offset, r.audience, r.recipient) for r in P.route_notifications(spark, base).collect()}
    rows = P.notification_outbox(spark, base).collect()
    assert {(r.partition, r.offset, r.audience, r.recipient) for r in rows} == routed
    assert len(rows) == len(routed)
    assert all(r.body and (" AM" in r.body or " PM" in r.body) for r in rows)


def test_outbox_restart_does_not_repeat(spark, base, tmp_out):
    first = P.notification_outbox(spark, base, out=tmp_out).count()
    again = P.notification_outbox(spark, base, out=tmp_out).count()
    assert first == again


def test_published_orders_decode_and_cursor_advances(spark, base, tmp_out):
    first = P.publish_new_orders_avro(spark, base, out=tmp_out).collect()
    orders = {r["order_id"]: r for r in pq.read_table(f"{base}/shop_orders.parquet").to_pylist()}
    assert {r.order_id for r in first} == {k for k, r in orders.items() if r["amount"] is not None}
    for r in first:
        oid, cid, amount, created = C.decode_order_avro(bytes(r.value))
        assert (oid, cid, amount) == (r.order_id, orders[oid]["customer_id"], orders[oid]["amount"])
        assert created == orders[oid]["created_at"].strftime("%Y-%m-%d %H:%M:%S")
    assert P.publish_new_orders_avro(spark, base, out=tmp_out).count() == 0


def test_reservation_messages_parse_back(spark, base):
    import json
    rows = P.encode_reservation_messages(spark, base).collect()
    assert rows and all(r.key == "ReservationCreatedEvent" and r.topic == "notifications" for r in rows)
    doc = json.loads(rows[0].value)
    assert set(doc) == {"topic", "event", "employeeId", "employeeName", "employeeEmail", "roomName", "floor",
                        "reservationId", "startTime", "endTime", "specialRequirements", "additionalInfo"}
    assert doc["startTime"].endswith("Z") and len(doc["startTime"]) == len("2024-01-01T00:00:00.000000Z")


def test_struct_pack_is_little_endian():
    assert struct.pack("<d", 5.0).hex() == "0000000000001440"
