"""Readers: files, relational tables, wide-column tables and literal rows.

Every reader returns a DataFrame and leaves pruning and pushdown to Spark:
select columns and filter after reading and Catalyst moves both into the
scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table ``<base>/<name>.parquet``.

    Instants in these tables are UTC and the jobs derive dates, hours and
    labels from them, so the session time zone is pinned to UTC here (Spark
    binds the zone into expressions when a plan is built).
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a column ``value``."""
    return spark.read.text(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dataset; directory partition columns are recovered."""
    return spark.read.option("mergeSchema", "false").parquet(path)


def read_folders(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet dataset in many folders, such as one for each customer. A few
    tasks list them; Spark's own choice is a task for each folder, up to 10,000.
    A page that doesn't match its checksum fails the job."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(4 * spark.sparkContext.defaultParallelism))
    try:
        return spark.read.schema(schema).option("parquet.page.verify-checksum.enabled", True).parquet(path)
    finally:
        spark.conf.set(setting, before)


def scan_csv_header(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header line; every column is read as text. An empty field is
    null, a quoted empty one ("") is empty text."""
    return spark.read.option("header", True).option("sep", sep).option("nullValue", "\u0000").csv(path)


def scan_csv_typed(spark: SparkSession, path: str, schema: StructType,
                   header_line: str | None = None, sep: str = ",") -> DataFrame:
    """CSV text with a fixed schema.

    Every line equal to the header line is dropped wherever it occurs (files
    that were concatenated keep their headers in the middle). Quoted fields
    are honoured, text is kept exactly (no trimming), empty fields read as
    null, and a value that does not parse as its column type fails the job.
    """
    header = header_line if header_line is not None else sep.join(schema.fieldNames())
    lines = spark.read.text(path).filter(F.col("value") != F.lit(header))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    # An unquoted empty field is null while a quoted one ("") is empty text;
    # with an empty nullValue Spark would read both as null, so the null
    # marker is a character that plain CSV text does not hold.
    parsed = F.from_csv(F.col("value"), ddl, {"sep": sep, "mode": "FAILFAST", "ignoreLeadingWhiteSpace": "false",
                                              "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0000"})
    return lines.select(parsed.alias("r")).select("r.*")


def scan_jdbc(spark: SparkSession, url: str, table: str, options: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A whole relational table.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that run in parallel; filters written
    after the read reach the database as a WHERE clause.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    return reader.load()


def scan_wide_column(spark: SparkSession, keyspace: str, table: str, options: dict | None = None,
                     fmt: str = "org.apache.spark.sql.cassandra") -> DataFrame:
    """A table of a wide-column store through its Spark connector.

    The format is a parameter so the same job runs against any connector
    (or a Parquet folder, where ``table`` is the path).
    """
    reader = spark.read.format(fmt)
    if fmt == "parquet":
        return reader.load(table)
    reader = reader.option("keyspace", keyspace).option("table", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def inline_table(spark: SparkSession, rows: list, schema) -> DataFrame:
    """Literal rows as a table (small lookup tables such as rates)."""
    return spark.createDataFrame(rows, schema)


def exact_match(col: str, value) -> Column:
    return F.col(col) == F.lit(value)
