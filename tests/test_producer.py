from backroom.streaming.codecs import decode_user_event
from backroom.streaming.producer import derive_user_events, user_event_messages


def test_messages_are_keyed_and_decode(spark):
    ev = derive_user_events(spark.range(0, 6).withColumnRenamed("id", "value"))
    rows = user_event_messages(ev).collect()
    assert [bytes(r.key).decode() for r in rows] == [str(i) for i in range(6)]
    # User 0 with value 0.0 encodes to an empty user field, read back as null.
    assert decode_user_event(bytes(rows[0].value)) == (None, "click", None)
    assert decode_user_event(bytes(rows[4].value)) == (4, "purchase", 20.0)
