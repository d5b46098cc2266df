"""Retail jobs over a folder of tables (shoppers, shop_orders, order_lines,
employees). Each takes a session and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from backroom.functions import columns as C
from backroom.operators import relational as REL
from backroom.operators import retail as R
from backroom.session import job_dir, new_dir
from backroom.sources.readers import read_folders, read_table, scan_jdbc, scan_wide_column
from backroom.sources.writers import (write_compacted, write_multi_format,
                                      write_partitioned, write_wide_column)


def _t(spark, base, name):
    return read_table(spark, base, name)


# --- the retail load: database -> wide rows -> per-customer export -> report ---

def read_retail_sources(spark: SparkSession, url: str, options: dict | None = None,
                        tables: tuple[str, str, str] = ("customers", "orders", "order_items"),
                        partitions: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three source tables from a relational database."""
    return tuple(scan_jdbc(spark, url, t, options) for t in tables)


def store_denormalized_sales(customers: DataFrame, orders: DataFrame, items: DataFrame,
                             keyspace: str, table: str, fmt: str = "org.apache.spark.sql.cassandra",
                             options: dict | None = None) -> DataFrame:
    """Joins the sources into wide rows and appends them to a wide-column table."""
    sales = R.denormalize_sales(customers, orders, items)
    write_wide_column(sales, keyspace, table, options, fmt=fmt)
    return sales


def denormalize_retail_sales(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Wide sales rows from the folder's tables, appended to a Parquet-backed
    wide-column table under ``store``; returns the stored rows."""
    store = new_dir(spark, store, "retail-sales")
    store_denormalized_sales(_t(spark, base, "shoppers"), _t(spark, base, "shop_orders"),
                             _t(spark, base, "order_lines"), "retail", store, fmt="parquet")
    return scan_wide_column(spark, "retail", store, fmt="parquet")


def export_sales_by_customer(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The five export columns written as Parquet, one folder per customer;
    returns the dataset as read back (partition column recovered)."""
    out = new_dir(spark, out, "sales-export")
    sales = denormalize_retail_sales(spark, base, f"{out}/wide")
    sales = R.project_sales(sales)
    write_partitioned(sales, f"{out}/by_customer", "customer_id")
    back = read_folders(spark, f"{out}/by_customer", sales.schema)  # without a schema folder names decide customer_id's type
    return back.select(*R.EXPORT_COLUMNS)


def product_revenue_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Quantity and revenue per product from the exported sales, highest
    revenue first, written as one ordered JSON lines file."""
    out = new_dir(spark, out, "product-revenue")
    exported = export_sales_by_customer(spark, base, f"{out}/export")
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()]
    R.product_revenue(exported).write.parquet(f"{out}/totals")
    totals = spark.read.parquet(f"{out}/totals")
    write_compacted(totals, f"{out}/report", fmt="json", order_by=order)
    return totals.orderBy(*order)


# --- order reports -----------------------------------------------------------

def order_high_water_mark(spark: SparkSession, base: str, cursor: int = 0) -> DataFrame:
    return R.order_high_water_mark(_t(spark, base, "shop_orders"), cursor)


def sales_load_rejects(spark: SparkSession, base: str) -> DataFrame:
    """What the retail load leaves out, to be repaired."""
    return R.unloaded_sales(*(read_table(spark, base, t) for t in ("shoppers", "shop_orders", "order_lines")))


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of each week's new shoppers who order again in the weeks after."""
    return R.customer_retention(read_table(spark, base, "shop_orders"))


def spend_per_customer(spark: SparkSession, base: str) -> DataFrame:
    return R.spend_per_customer(_t(spark, base, "shoppers"), _t(spark, base, "shop_orders"))


def customers_per_city(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Shoppers per city, computed once and written as CSV, JSON and Parquet."""
    out = new_dir(spark, out, "customers-per-city")
    result = R.customers_per_city(_t(spark, base, "shoppers"))
    write_multi_format(result, {"csv": f"{out}/csv", "json": f"{out}/json", "parquet": f"{out}/parquet"})
    return spark.read.parquet(f"{out}/parquet")


def high_value_order_count(spark: SparkSession, base: str, threshold: float = 500.0,
                           out: str | None = None) -> DataFrame:
    """Orders above ``threshold``, counted as a side metric of the pass that
    writes the per-day order totals (no second scan of the orders)."""
    out = new_dir(spark, out, "order-totals")
    orders = _t(spark, base, "shop_orders")
    obs = Observation("high_value")
    observed = orders.observe(obs, F.count_if(F.col("amount") > F.lit(float(threshold))).alias("n"))
    (observed.groupBy("order_date").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("orders"))
     .write.parquet(out))
    n = int(obs.get["n"])
    return spark.createDataFrame([(n,)], "high_value_count bigint")


def shared_sales_totals(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = new_dir(spark, out, "shared-totals")
    res = R.shared_sales_totals(_t(spark, base, "shop_orders"), _t(spark, base, "order_lines"), out)
    return res.select("dimension", "member", "total")


def running_order_total(spark: SparkSession, base: str, offset: float = 0.0) -> DataFrame:
    return R.running_order_total(_t(spark, base, "shop_orders"), offset)


def remaining_order_total(spark: SparkSession, base: str) -> DataFrame:
    return R.remaining_order_total(_t(spark, base, "shop_orders"))


def round_money(spark: SparkSession, base: str, step: float = 0.05) -> DataFrame:
    o = _t(spark, base, "shop_orders")
    return o.select("order_id", "amount", C.round_money("amount", step).alias("rounded"))


def format_labels(spark: SparkSession, base: str, width: int = 12, stars: int = 3) -> DataFrame:
    """Display labels for orders: zero-padded id, left-padded customer,
    amount with two decimals, a repeated marker for refunds, wrapped in
    brackets."""
    o = _t(spark, base, "shop_orders")
    marker = F.when(F.col("amount") < 0, F.repeat(F.lit("*"), stars)).otherwise(F.lit(""))
    text = F.format_string("Order %010d | customer %s | %s", F.col("order_id"),
                           F.lpad(F.col("customer_id").cast("string"), width, " "),
                           F.coalesce(F.format_string("%.2f", F.col("amount")), F.lit("n/a")))
    label = F.concat(F.lit("["), F.concat_ws(" ", text, marker), F.lit("]"))
    return o.select("order_id", "customer_id", "amount", label.alias("label"))


# --- contact e-mails -----------------------------------------------------------

def _emails(spark, base):
    emp = _t(spark, base, "employees").select(F.col("email"))
    shop = _t(spark, base, "shoppers").select(F.col("email"))
    return emp, shop


def all_contact_emails(spark: SparkSession, base: str) -> DataFrame:
    emp, shop = _emails(spark, base)
    return REL.append_rows(emp.select(F.lit("employee").alias("source"), "email"),
                           shop.select(F.lit("shopper").alias("source"), "email"))


def distinct_contact_emails(spark: SparkSession, base: str) -> DataFrame:
    emp, shop = _emails(spark, base)
    return REL.union_distinct(emp, shop)


def shopper_only_emails(spark: SparkSession, base: str) -> DataFrame:
    emp, shop = _emails(spark, base)
    return REL.except_distinct(shop, emp)


# --- shopper columns -------------------------------------------------------------

def split_emails(spark: SparkSession, base: str) -> DataFrame:
    s = _t(spark, base, "shoppers")
    user, domain = C.split_email("email")
    return s.select("customer_id", user.alias("email_user"), domain.alias("email_domain"))


def normalize_shopper_names(spark: SparkSession, base: str) -> DataFrame:
    s = _t(spark, base, "shoppers")
    return s.select("customer_id", C.normalize_text("name").alias("name_normalized"))


def validate_required_fields(spark: SparkSession, base: str,
                             required: tuple[str, ...] = ("name", "email", "city")) -> DataFrame:
    s = _t(spark, base, "shoppers")
    return s.select("customer_id", C.first_missing(list(required)).alias("first_missing"))


# --- per-order lists of line values ------------------------------------------------

def profile_order_quantities(spark: SparkSession, base: str, needle: int = 1) -> DataFrame:
    """Length, ends, needle membership and position, and maximum of each
    order's quantity list (non-null quantities in item order).

    Computed with aggregates only, so no order's list is ever materialized:
    first and last come from ``min_by`` / ``max_by`` on the item id, and the
    needle's position is the number of listed quantities before the first
    needle.
    """
    lines = _t(spark, base, "order_lines").select("order_id", "item_id", "quantity")
    q = F.col("quantity")
    listed = q.isNotNull()
    stats = lines.groupBy("order_id").agg(
        F.count(q).cast("int").alias("n"),
        F.min_by(q, F.when(listed, F.col("item_id"))).alias("first_q"),
        F.max_by(q, F.when(listed, F.col("item_id"))).alias("last_q"),
        F.min(F.when(q == F.lit(needle), F.col("item_id"))).alias("_needle_item"),
        F.coalesce(F.max(q), F.lit(0)).alias("max_q"))
    before = (lines.join(stats.select("order_id", "_needle_item").filter(F.col("_needle_item").isNotNull()),
                         "order_id")
              .groupBy("order_id")
              .agg(F.count_if(listed & (F.col("item_id") < F.col("_needle_item"))).cast("int").alias("_pos")))
    out = stats.join(before, "order_id", "left")
    return out.select("order_id", "n", "first_q", "last_q",
                      F.col("_needle_item").isNotNull().alias("has_needle"),
                      F.coalesce(F.col("_pos"), F.lit(-1)).cast("int").alias("needle_pos"),
                      F.col("max_q").cast("int").alias("max_q"))


def _ordered_list(lines: DataFrame, value: str) -> DataFrame:
    """Per order, the non-null ``value`` list in item order."""
    pairs = F.array_sort(F.collect_list(F.when(F.col(value).isNotNull(),
                                               F.struct(F.col("item_id"), F.col(value).alias("v")))))
    return lines.groupBy("order_id").agg(F.transform(pairs, lambda s: s["v"]).alias("items"))


def reshape_order_products(spark: SparkSession, base: str) -> DataFrame:
    lists = _ordered_list(_t(spark, base, "order_lines"), "product_name")
    a = F.col("items")
    return lists.select("order_id", C.wrap_array(a).alias("wrapped"), F.reverse(a).alias("reversed"),
                        F.array_sort(a).alias("sorted_names"), C.mirror_array(a).alias("mirrored"),
                        F.array_join(a, ", ").alias("joined"))


def transform_order_quantities(spark: SparkSession, base: str) -> DataFrame:
    lists = _ordered_list(_t(spark, base, "order_lines"), "quantity")
    a = F.col("items")
    return lists.select("order_id", F.transform(a, lambda x: x * 2).alias("doubled"),
                        F.filter(a, lambda x: x % 2 == 0).alias("evens"),
                        F.aggregate(a, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))
                        .alias("total"))
