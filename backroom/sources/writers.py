"""Writers: text, CSV, JSON, Parquet, partitioned and compacted layouts,
relational tables and wide-column tables.

File writers refuse an existing target unless the caller passes
``mode="overwrite"`` (the caller then decides what may be replaced). None
of them collects data to the driver; each partition is written by the task
that holds it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_text_lines(df: DataFrame, style: str = "plain", sep: str = ",") -> DataFrame:
    """Rows as one text column: ``plain`` a,b ; ``tuple`` (a,b) ; ``row`` [a,b]."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
    body = F.concat_ws(sep, *cols)
    if style == "tuple":
        body = F.concat(F.lit("("), body, F.lit(")"))
    elif style == "row":
        body = F.concat(F.lit("["), body, F.lit("]"))
    elif style != "plain":
        raise ValueError(f"unknown text style {style!r}")
    return df.select(body.alias("value"))


ERROR_IF_EXISTS = "errorifexists"

# For many small local Parquet files: no checksum file beside each, which also
# saves a process that sets its permissions. Parquet's pages have checksums.
WITHOUT_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_text(df: DataFrame, path: str, style: str = "plain", mode: str = ERROR_IF_EXISTS) -> None:
    as_text_lines(df, style).write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = ERROR_IF_EXISTS) -> None:
    """Text keeps its white space; null is written empty, empty text as ""."""
    (df.write.mode(mode).option("header", header).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def write_json(df: DataFrame, path: str, timestamp_format: str | None = None, mode: str = ERROR_IF_EXISTS) -> None:
    w = df.write.mode(mode)
    if timestamp_format:
        w = w.option("timestampFormat", timestamp_format)
    w.json(path)


def write_parquet(df: DataFrame, path: str, mode: str = ERROR_IF_EXISTS) -> None:
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: list[str] | str, mode: str = ERROR_IF_EXISTS,
                      partitions: int | None = None) -> None:
    """One directory per value of ``by``.

    Rows are dealt to tasks in ranges of ``by`` and a hash of the row, which
    Spark chooses from a sample so that the tasks get equal shares. A value
    thus lies in one file, or two at a range's edge, unless it has more rows
    than a task's share: then several tasks write it. With a high-cardinality
    key such as a customer id this still makes one directory per value;
    prefer a coarser key for very large tables. Local directories get no
    checksum files; ``read_folders`` checks those in the Parquet pages.
    """
    by = [by] if isinstance(by, str) else list(by)
    n = int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartitionByRange(n, *by, F.xxhash64(*df.columns))
    spread.write.mode(mode).options(**WITHOUT_CHECKSUM_FILES).partitionBy(*by).parquet(path)


def write_multi_format(df: DataFrame, paths: dict[str, str], mode: str = ERROR_IF_EXISTS) -> None:
    """One result written as several formats, computed once.

    ``paths`` maps a format (csv, json, parquet) to its folder. The input is
    persisted (memory, spilling to disk) for the duration of the writes.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for fmt, path in paths.items():
            if fmt == "csv":
                write_csv(cached, path, header=True, mode=mode)
            elif fmt == "json":
                write_json(cached, path, mode=mode)
            elif fmt == "parquet":
                write_parquet(cached, path, mode=mode)
            else:
                raise ValueError(f"unknown format {fmt!r}")
    finally:
        cached.unpersist()


def write_compacted(df: DataFrame, path: str, fmt: str = "json", n_files: int = 1,
                    order_by: list | None = None, mode: str = ERROR_IF_EXISTS) -> None:
    """Writes at most ``n_files`` files.

    With ``order_by`` one task sorts all rows (spilling to disk) and writes one
    ordered file, so this is for results that are small, such as reports.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by).coalesce(1)
    else:
        out = out.coalesce(n_files)
    out.write.mode(mode).format(fmt).save(path)


def write_jdbc(df: DataFrame, url: str, table: str, options: dict | None = None,
               batch_size: int = 1000) -> None:
    """Appends to a relational table in batches; any failure raises."""
    w = (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
         .option("batchsize", batch_size))
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()


def write_wide_column(df: DataFrame, keyspace: str, table: str, options: dict | None = None,
                      fmt: str = "org.apache.spark.sql.cassandra") -> None:
    """Appends to a wide-column table through its connector (or Parquet)."""
    w = df.write.mode("append").format(fmt)
    if fmt == "parquet":
        w.save(table)
        return
    w = w.option("keyspace", keyspace).option("table", table)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()


def write_topic(df: DataFrame, topic: str | None, options: dict | None = None,
                fmt: str = "kafka", path: str | None = None) -> None:
    """Publishes ``value`` (and ``key`` if present) to a topic.

    With ``fmt='kafka'`` this is Spark's Kafka sink; a per-row ``topic``
    column overrides ``topic``. Any other format appends the message rows to
    ``path`` with the broker's column names, which is how the jobs are run
    where no broker is reachable.
    """
    cols = [c for c in ("key", "value", "topic") if c in df.columns]
    out = df.select(*cols)
    if fmt == "kafka":
        w = out.write.format("kafka")
        if topic and "topic" not in out.columns:
            w = w.option("topic", topic)
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
    else:
        if "topic" not in out.columns:
            out = out.withColumn("topic", F.lit(topic))
        out.write.mode("append").format(fmt).save(path)
