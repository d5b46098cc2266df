"""Traffic violation job: reports checked against vehicles and signals,
accepted ones appended to the violations table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backroom.operators import traffic as TR
from backroom.session import job_dir, new_dir


def record_traffic_violations(reports: DataFrame, vehicles: DataFrame, signals: DataFrame,
                              violations_path: str | None = None) -> DataFrame:
    spark = reports.sparkSession
    path = new_dir(spark, violations_path, "violations")
    checked = TR.record_violations(reports, vehicles, signals)
    checked.write.parquet(f"{path}/checked")
    checked = spark.read.parquet(f"{path}/checked")
    checked.filter(F.col("reject_reason").isNull()).drop("reject_reason") \
        .write.mode("append").parquet(f"{path}/violations")
    return checked
