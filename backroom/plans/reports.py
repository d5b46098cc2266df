"""Report jobs: each computes a report with ``backroom.operators.reports``
and writes it (and any intermediate it is asked to keep) under ``out``.

``out`` defaults to a fresh folder under the session's shared checkpoint
folder. Every job returns its result as a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from backroom.operators import reports as R
from backroom.session import committed, job_dir, new_dir
from backroom.sources.readers import scan_csv_header, scan_text
from backroom.sources.writers import (write_csv, write_json, write_multi_format,
                                      write_parquet, write_partitioned)


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return new_dir(spark, out, name)


def export_matching_logs(logs: DataFrame, needle: str = "999", place: str | None = None) -> DataFrame:
    """The rows of ``logs`` (log) that contain ``needle``, as at most two text files.

    Every run writes a new version below ``place`` that counts once it is complete,
    so readers of ``latest_export`` find the earlier export until then. The rows are
    counted as they are written; ``matches`` beside the text holds their number."""
    spark = logs.sparkSession
    place = (place or job_dir(spark, "matching-logs")).rstrip("/")
    found = Observation()
    few = R.filter_contains(logs.select("log"), needle, "log").observe(found, F.count(F.lit(1)).alias("matches"))
    folder = f"{place}/version={len(committed(spark, f'{place}/version=*/text')) + 1:08d}-{uuid.uuid4().hex[:8]}"
    few.repartition(2).write.text(f"{folder}/text")  # the log is filtered by many tasks, written by two
    spark.createDataFrame([(found.get["matches"],)], "matches long").write.parquet(f"{folder}/matches")
    return latest_export(spark, place)


def latest_export(spark: SparkSession, place: str) -> DataFrame:
    """The newest complete export below ``place``."""
    return spark.read.text(committed(spark, f"{place.rstrip('/')}/version=*/text")[-1]).select(F.col("value").alias("log"))


def sales_per_store(sales: DataFrame, out: str | None = None) -> DataFrame:
    """Total amount per store, written as Parquet (overwriting)."""
    out = _out(sales.sparkSession, out, "sales-per-store")
    write_parquet(R.sales_per_store(sales), out)
    return sales.sparkSession.read.parquet(out)


def error_log_report(lines: DataFrame, out: str | None = None) -> DataFrame:
    """Lands log lines as text, re-reads them, counts errors two ways and
    writes the ERROR entries as JSON lines. Returns the ERROR entries and
    records the two counts as ``counts`` (Parquet) beside them.
    """
    spark = lines.sparkSession
    out = _out(spark, out, "error-logs")
    lines.select(F.col(lines.columns[0]).alias("value")).write.text(f"{out}/lines")
    landed = scan_text(spark, f"{out}/lines")
    write_parquet(R.count_error_lines(landed), f"{out}/counts")
    errors = R.filter_log_level(R.parse_logs(landed))
    write_json(errors, f"{out}/errors")
    return spark.read.schema(errors.schema).json(f"{out}/errors")


def avg_temperature_by_hour(readings: DataFrame, out: str | None = None) -> DataFrame:
    """Mean temperature per hour; the readings are kept one folder per hour."""
    spark = readings.sparkSession
    out = _out(spark, out, "sensor-readings")
    write_partitioned(readings, out, "hour")
    return R.avg_temperature_by_hour(spark.read.parquet(out))


def expensive_products_by_price(products: DataFrame, min_price: float = 1000.0,
                                out: str | None = None) -> DataFrame:
    """Products above ``min_price``, most expensive first, as CSV, JSON and Parquet."""
    out = _out(products.sparkSession, out, "expensive-products")
    ranked = R.products_by_price(R.expensive_products(products, min_price))
    write_multi_format(ranked, {"csv": f"{out}/csv", "json": f"{out}/json",
                                "parquet": f"{out}/parquet"})
    return ranked


def posts_per_age(posts: DataFrame, users: DataFrame, out: str | None = None) -> DataFrame:
    """Post count per exact author age; the joined posts are kept as JSON."""
    spark = posts.sparkSession
    out = _out(spark, out, "user-posts")
    joined = R.join_user_posts(posts, users)
    write_json(joined, out)
    return R.posts_per_age(spark.read.schema(joined.schema).json(out))


def avg_salary_by_department(employees: DataFrame, out: str | None = None) -> DataFrame:
    """Mean salary per department as CSV; the result is read back from the CSV."""
    spark = employees.sparkSession
    out = _out(spark, out, "salary-by-department")
    write_csv(R.avg_salary_by_department(employees), out, header=True)
    text = scan_csv_header(spark, out)
    return text.select("department", F.col("avgSalary").cast("double").alias("avgSalary"))


def students_by_score(students: DataFrame, out: str | None = None) -> DataFrame:
    """All students by score, best first, written as JSON lines."""
    out = _out(students.sparkSession, out, "students-by-score")
    ranked = R.students_by_score(students)
    write_json(ranked, out)
    return ranked
