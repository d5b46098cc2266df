"""Batch reports over generated or landed business tables.

Store sales, application logs, sensor readings, products, users and posts,
account transactions, employees, students and currency transactions. Each
operator is a DataFrame transformation; the jobs that write results live in
``backroom.plans.reports``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.functions.columns import exact_sum

# US-dollar value of one unit of each currency.
USD_RATES = {"USD": 1.0, "EUR": 1.08, "INR": 0.012, "JPY": 0.0064, "GBP": 1.25, "AUD": 0.66,
             "CAD": 0.74}


def sales_per_store(sales: DataFrame) -> DataFrame:
    """``totalAmount`` per ``storeId`` (partial sums per task, then one merge)."""
    return sales.groupBy("storeId").agg(F.sum("amount").alias("totalAmount"))


def parse_logs(lines: DataFrame, col: str = "value", sep: str = "|") -> DataFrame:
    """Delimited log lines to ``timestamp, level, message, userId`` text.

    A line with fewer parts gets nulls for the missing fields.
    """
    parts = F.split(F.col(col), re.escape(sep), -1)
    return lines.select(*[F.get(parts, i).alias(n) for i, n in
                          enumerate(["timestamp", "level", "message", "userId"])])


def filter_log_level(logs: DataFrame, level: str = "ERROR") -> DataFrame:
    return logs.filter(F.col("level") == F.lit(level))


def filter_contains(lines: DataFrame, needle: str, col: str = "value") -> DataFrame:
    return lines.filter(F.col(col).contains(needle))


def count_matching(df: DataFrame, predicate) -> DataFrame:
    """One row with the number of rows satisfying ``predicate``."""
    return df.agg(F.count_if(predicate).alias("count"))


def join_customer_transactions(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions with their customer's columns (inner join on customerId)."""
    return txns.join(customers, "customerId", "inner")


def spend_per_customer(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """``totalSpent`` per customer with transactions: summed per customer
    first, then joined to one customer row per key."""
    totals = txns.groupBy("customerId").agg(F.sum("amount").alias("totalSpent"))
    return totals.join(customers, "customerId", "inner")


def count_error_lines(lines: DataFrame, level: str = "ERROR", sep: str = "|",
                      col: str = "value") -> DataFrame:
    """One row: lines containing ``|ERROR|`` and lines whose level field is ERROR.

    Both counts come from a single pass over the lines.
    """
    parts = F.split(F.col(col), re.escape(sep), -1)
    return lines.agg(
        F.count_if(F.col(col).contains(f"{sep}{level}{sep}")).alias("raw_matches"),
        F.count_if(F.get(parts, 1) == F.lit(level)).alias("parsed_errors"))


def avg_temperature_by_hour(readings: DataFrame) -> DataFrame:
    return readings.groupBy("hour").agg(F.avg("temperature").alias("avgTemperature"))


def expensive_products(products: DataFrame, min_price: float = 1000.0) -> DataFrame:
    return products.filter(F.col("price") > F.lit(float(min_price)))


def products_by_price(products: DataFrame) -> DataFrame:
    """Global sort, most expensive first; product id breaks ties."""
    return products.orderBy(F.col("price").desc(), F.col("productId").asc())


def join_user_posts(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Posts with their author's columns; posts of unknown users drop out."""
    return posts.join(users, "userId", "inner")


def posts_per_age(joined: DataFrame) -> DataFrame:
    return joined.groupBy("age").count()


def top_accounts(txns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest ``totalSpent`` (top-k, no full sort)."""
    return (txns.groupBy("accountId").agg(exact_sum("amount").alias("totalSpent"))
            .orderBy(F.col("totalSpent").desc(), F.col("accountId").asc()).limit(int(k)))


def avg_salary_by_department(employees: DataFrame) -> DataFrame:
    return employees.groupBy("department").agg(F.avg("salary").alias("avgSalary"))


def students_by_score(students: DataFrame) -> DataFrame:
    """All students, best score first; student id breaks the many ties."""
    return students.orderBy(F.col("score").desc(), F.col("studentId").asc())


def rates_table(spark: SparkSession, rates: dict[str, float] | None = None) -> DataFrame:
    rates = USD_RATES if rates is None else rates
    return spark.createDataFrame(sorted(rates.items()), "currency string, rate double")


def convert_currency(txns: DataFrame, rates: DataFrame | dict | None = None,
                     default_rate: float = 0.0) -> DataFrame:
    """Adds ``amount_in_usd = amount x rate``; unknown currencies use ``default_rate``.

    Rates given as a dict are broadcast, as they come from the driver anyway;
    for a table Spark chooses the join strategy.
    """
    literal = rates is None or isinstance(rates, dict)
    table = F.broadcast(rates_table(txns.sparkSession, rates)) if literal else rates
    joined = txns.join(table, "currency", "left")
    return joined.select(*txns.columns,
                         (F.col("amount") * F.coalesce(F.col("rate"), F.lit(float(default_rate))))
                         .alias("amount_in_usd"))


def transactions_per_currency(converted: DataFrame) -> DataFrame:
    return converted.groupBy("currency").count()


def preview(df: DataFrame, n: int = 20, order: list | None = None) -> DataFrame:
    """The first ``n`` rows in the given order (every column, nulls first, by default)."""
    order = order or [F.col(c).asc_nulls_first() for c in df.columns]
    return df.orderBy(*order).limit(int(n))
