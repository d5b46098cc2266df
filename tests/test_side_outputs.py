"""What jobs write beside the rows they return."""

import pytest
from backroom.plans import messages


def test_rejected_messages_keep_their_content(spark, small, tmp_out):
    checked = messages.decode_notification_events(spark, small, f"{tmp_out}/n")
    kept = spark.read.parquet(f"{tmp_out}/n/quarantine")
    assert kept.count() == checked.filter("reject_reason is not null").count() and not kept.filter("value is not null").isEmpty()
    messages.decode_user_events(spark, small, f"{tmp_out}/u")
    assert not spark.read.parquet(f"{tmp_out}/u/undecodable").filter("original is not null").isEmpty()


def test_export_keeps_types(spark, small):
    from backroom.plans.retail import export_sales_by_customer
    assert dict(export_sales_by_customer(spark, small).dtypes)["customer_id"] == "bigint"
