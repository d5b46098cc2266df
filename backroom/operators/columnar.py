"""Row filters and labels over nested and derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_nested_prefix(df: DataFrame, struct: str, field: str, code: str, prefix: str = "C",
                         key: str = "customer_id") -> DataFrame:
    """Rows whose ``struct.field`` starts with ``prefix`` (case-sensitive),
    labelled ``<field> - <code>``."""
    f = F.col(f"{struct}.{field}")
    return (df.filter(f.startswith(prefix))
            .select(key, F.concat(f, F.lit(" - "), F.col(f"{struct}.{code}")).alias("label")))


def delivered_orders(orders: DataFrame, min_amount: float = 500.0) -> DataFrame:
    """Delivered orders above ``min_amount`` with a display label."""
    return (orders.filter((F.col("status") == "Delivered") & (F.col("amount") > F.lit(float(min_amount))))
            .select("order_id", "amount",
                    F.format_string("Order %d delivered: %.2f", F.col("order_id"), F.col("amount")).alias("label")))


def validate_required(df: DataFrame, key: str, required: list[str]) -> DataFrame:
    """Tags each row with the first required column that is null or empty."""
    from backroom.functions.columns import first_missing
    return df.select(key, first_missing(required).alias("first_missing"))
