import pytest
from pyspark.sql import functions as F

from backroom.operators.generate import TABLE_ROWS, generate_table


@pytest.mark.parametrize("kind", sorted(TABLE_ROWS))
def test_tables_do_not_depend_on_partitioning(spark, kind):
    a = generate_table(spark, kind, 500, seed=7, partitions=1, parent_rows=50)
    b = generate_table(spark, kind, 500, seed=7, partitions=5, parent_rows=50)
    assert a.count() == 500
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_value_ranges(spark):
    c = generate_table(spark, "customers", 2000, seed=1).agg(F.min("age"), F.max("age"), F.countDistinct("city"),
                                                              F.min(F.length("name")), F.max(F.length("name"))).first()
    assert 18 <= c[0] and c[1] <= 70 and c[2] <= 50 and c[3] == c[4] == 10
    s = generate_table(spark, "store_sales", 2000, seed=1).agg(F.min("amount"), F.max("amount")).first()
    assert 0 <= s[0] and s[1] < 500
    p = generate_table(spark, "posts", 2000, seed=1, parent_rows=30).agg(F.min("userId"), F.max("userId")).first()
    assert 1 <= p[0] and p[1] <= 30


def test_generated_customer_transactions_join_and_spend(spark):
    from backroom.operators.reports import join_customer_transactions, spend_per_customer
    cust = generate_table(spark, "txn_customers", 200, seed=3)
    txns = generate_table(spark, "customer_txns", 3000, seed=3, parent_rows=200)
    joined = join_customer_transactions(txns, cust)
    assert joined.count() == 3000
    spend = {r.customerId: r.totalSpent for r in spend_per_customer(txns, cust).collect()}
    want = {}
    for r in txns.collect():
        want[r.customerId] = want.get(r.customerId, 0.0) + r.amount
    assert spend.keys() == want.keys()
    assert all(abs(spend[k] - want[k]) < 1e-6 for k in want)


def test_count_matching(spark):
    from pyspark.sql import functions as F
    from backroom.operators.reports import count_matching
    df = spark.createDataFrame([("a|ERROR|x",), ("b|INFO|y",), (None,), ("c|ERROR|",)], "value string")
    assert count_matching(df, F.col("value").contains("|ERROR|")).first()[0] == 2
