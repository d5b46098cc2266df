"""Physical-plan properties the jobs rely on at scale."""
from backroom.operators import reports as R
from backroom.plans import retail


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_range_reaches_the_scan(spark, base):
    p = plan(retail.order_high_water_mark(spark, base, 1000))
    assert "PushedFilters: [IsNotNull(order_id), GreaterThan(order_id,1000)]" in p
    assert "ReadSchema: struct<order_id:bigint>" in p


def test_aggregates_are_partial_before_the_shuffle(spark, base):
    p = plan(retail.spend_per_customer(spark, base))
    assert "partial_sum(amount" in p


def test_rate_table_is_broadcast(spark):
    txns = spark.createDataFrame([("1", 75.0, "EUR"), ("2", 10.0, "XYZ")], "transaction_id string, amount double, currency string")
    out = R.convert_currency(txns)
    assert "BroadcastHashJoin" in plan(out)
    got = {r.transaction_id: r.amount_in_usd for r in out.collect()}
    assert abs(got["1"] - 81.0) < 1e-9 and got["2"] == 0.0
