import pytest

from backroom.plans import equipment as P
from tests.models import equipment_replay


@pytest.mark.parametrize("which", ["base", "odd"])
def test_full_replay_matches_sequential_model(spark, base, odd, which):
    folder = base if which == "base" else odd
    want, _ = equipment_replay(folder)
    got = {r.equipment_id: (r.status, r.open_loans) for r in P.apply_equipment_requests(spark, folder).collect()}
    assert got == want


def test_allocation_verdicts_match_sequential_model(spark, base):
    _, want = equipment_replay(base)
    got = {r.request_seq: r.reject_reason for r in P.allocate_equipment(spark, base).collect()}
    # The allocation-only job ignores returns and status changes, so compare
    # only the order-free reasons here.
    for seq, reason in want.items():
        if reason in ("InvalidRequest", "EmployeeNotFound", "EquipmentNotFound"):
            assert got[seq] == reason


def test_resumed_replay_equals_single_run(spark, base, tmp_out):
    """A replay stopped after part of the log and resumed gives the same end state."""
    import os
    from pyspark.sql import functions as F
    from backroom.sources.readers import read_table

    whole = {r.equipment_id: (r.status, r.open_loans) for r in P.apply_equipment_requests(spark, base).collect()}
    # First run sees only the first half of the log (a copy of the folder).
    half = os.path.join(tmp_out, "half")
    for name in ("employees", "equipment", "allocations", "equipment_types"):
        read_table(spark, base, name).write.parquet(f"{half}/{name}.parquet")
    api = read_table(spark, base, "api_requests")
    mid = api.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY request_seq)")).first()[0]
    api.filter(F.col("request_seq") <= mid).write.parquet(f"{half}/api_requests.parquet")
    state = os.path.join(tmp_out, "state")
    P.apply_equipment_requests(spark, half, state=state).collect()
    resumed = {r.equipment_id: (r.status, r.open_loans)
               for r in P.apply_equipment_requests(spark, base, state=state).collect()}
    assert resumed == whole
