import datetime as dt
import random

import pytest
from backroom.plans import reservations as P
from tests.models import room_replay


def _utc(t):
    if t is None:
        return None
    return t.astimezone(dt.timezone.utc) if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("which", ["base", "odd"])
def test_bookings_match_sequential_model(spark, base, odd, which):
    folder = base if which == "base" else odd
    want, _, _ = room_replay(folder, bookings=True, amends=False)
    rows = P.book_rooms(spark, folder).collect()
    got = {r.request_seq: r.reject_reason for r in rows}
    assert got == {k: v[0] for k, v in want.items()}
    # New ids are unused and follow request order.
    ids = [r.reservation_id for r in sorted(rows, key=lambda r: r.request_seq) if r.reject_reason is None]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)


@pytest.mark.parametrize("which", ["base", "odd"])
def test_amendments_match_sequential_model(spark, base, odd, which):
    folder = base if which == "base" else odd
    _, want, _ = room_replay(folder, bookings=False, amends=True)
    got = {r.request_seq: (r.reject_reason, r.status, _utc(r.start_time), _utc(r.end_time))
           for r in P.amend_reservations(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["base", "odd"])
def test_full_room_replay_matches_sequential_model(spark, base, odd, which):
    folder = base if which == "base" else odd
    _, _, want = room_replay(folder)
    rows = P.apply_room_requests(spark, folder).collect()
    existing = {k: v for k, v in want.items() if not isinstance(k, tuple)}
    new = sorted(v for k, v in want.items() if isinstance(k, tuple))
    got_existing = {r.reservation_id: (r.status, _utc(r.start_time), _utc(r.end_time)) for r in rows
                    if r.reservation_id in existing}
    got_new = sorted((r.status, _utc(r.start_time), _utc(r.end_time)) for r in rows
                     if r.reservation_id not in existing)
    assert got_existing == existing
    assert got_new == new


def test_resumed_room_replay_equals_single_run(spark, base, tmp_out):
    import os
    from pyspark.sql import functions as F
    from backroom.sources.readers import read_table

    def final(rows):
        return sorted((r.room_id, r.status, r.start_time, r.end_time) for r in rows)

    whole = final(P.apply_room_requests(spark, base).collect())
    half = os.path.join(tmp_out, "half")
    for name in ("rooms", "reservations", "employees"):
        read_table(spark, base, name).write.parquet(f"{half}/{name}.parquet")
    api = read_table(spark, base, "api_requests")
    mid = api.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY request_seq)")).first()[0]
    api.filter(F.col("request_seq") <= mid).write.parquet(f"{half}/api_requests.parquet")
    state = os.path.join(tmp_out, "state")
    P.apply_room_requests(spark, half, state=state).collect()
    assert final(P.apply_room_requests(spark, base, state=state).collect()) == whole
