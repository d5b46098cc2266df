"""Generates the thirteen report tables in proportion to a reference table.

Sizes follow ``TABLE_ROWS`` scaled by ``rows(reference) / reference_rows``
so the generated volume grows with the data it accompanies; each table is
written as Parquet under ``out``. Returns one row per table with its row
count as read back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.operators.generate import TABLE_ROWS, generate_table
from backroom.session import job_dir, new_dir
from backroom.sources.readers import read_table

PARENTS = {"posts": "users", "customer_txns": "txn_customers"}


def generate_report_tables(spark: SparkSession, base: str, out: str | None = None, seed: int = 42,
                           reference: str = "lineitem", reference_rows: int = 6_000_000) -> DataFrame:
    out = new_dir(spark, out, "report-tables")
    scale = read_table(spark, base, reference).count() / float(reference_rows)
    sizes = {k: max(1, math.ceil(v * scale)) for k, v in TABLE_ROWS.items()}
    for kind, n in sizes.items():
        parent = sizes.get(PARENTS.get(kind, ""), None)
        generate_table(spark, kind, n, seed, parent_rows=parent).write.parquet(f"{out}/{kind}")
    parts = [spark.read.parquet(f"{out}/{k}").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(k).alias("table_name"), "rows") for k in sizes]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
