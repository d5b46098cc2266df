import os

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from backroom.sources.readers import scan_csv_typed
from backroom.sources.writers import write_compacted

SCHEMA = StructType([StructField("id", LongType()), StructField("name", StringType()),
                     StructField("amount", DoubleType())])


def _write(path, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_drops_headers_anywhere_and_honours_quotes(spark, tmp_out):
    # Made-up rows; the header repeats in the middle as in concatenated files.
    _write(tmp_out, 'id,name,amount\n1,"a, b",1.5\nid,name,amount\n2,,\n3,"",2\n4, padded ,3\n')
    rows = {r.id: (r.name, r.amount) for r in scan_csv_typed(spark, tmp_out, SCHEMA).collect()}
    assert rows == {1: ("a, b", 1.5), 2: (None, None), 3: ("", 2.0), 4: (" padded ", 3.0)}


def test_csv_fails_on_bad_number(spark, tmp_out):
    _write(tmp_out, "id,name,amount\n1,x,notanumber\n")
    with pytest.raises(Exception):
        scan_csv_typed(spark, tmp_out, SCHEMA).collect()


def test_compacted_sorted_json_is_one_ordered_file(spark, tmp_out):
    df = spark.range(0, 1000, numPartitions=7).selectExpr("id", "id % 13 AS k")
    out = os.path.join(tmp_out, "json")
    write_compacted(df, out, fmt="json", order_by=["k", "id"])
    files = [f for f in os.listdir(out) if f.endswith(".json")]
    assert len(files) == 1
    import json
    with open(os.path.join(out, files[0]), encoding="utf-8") as fh:
        keys = [(d["k"], d["id"]) for d in map(json.loads, fh)]
    assert keys == sorted(keys) and len(keys) == 1000


def test_partitioned_write_splits_hot_values_and_keeps_rows(spark, tmp_out):
    from pyspark.sql import functions as F
    from backroom.sources.writers import write_partitioned
    # One made-up key holds most rows; it must be spread over several files.
    df = spark.range(0, 5000).select(F.when(F.col("id") < 4000, 1).otherwise(F.col("id") % 7 + 2).alias("k"),
                                     F.col("id"))
    out = os.path.join(tmp_out, "parts")
    write_partitioned(df, out, "k", partitions=8)
    back = spark.read.parquet(out)
    assert back.count() == 5000 and back.select("id").distinct().count() == 5000
    hot_files = [f for f in os.listdir(os.path.join(out, "k=1")) if f.endswith(".parquet")]
    cold_files = [f for f in os.listdir(os.path.join(out, "k=2")) if f.endswith(".parquet")]
    assert len(hot_files) >= 3 and len(cold_files) == 1


def test_many_folders_are_listed_by_few_tasks(spark, tmp_out):
    from backroom.sources.readers import read_folders
    sc, rows = spark.sparkContext, spark.range(100).selectExpr("id", "id as folder")
    rows.coalesce(1).write.partitionBy("folder").parquet(f"{tmp_out}/many")
    sc.setJobGroup("listing", "lists the folders")
    try:
        back = read_folders(spark, f"{tmp_out}/many", rows.schema)
        jobs = [sc.statusTracker().getJobInfo(j) for j in sc.statusTracker().getJobIdsForGroup("listing")]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tasks = [sc.statusTracker().getStageInfo(s).numTasks for j in jobs for s in j.stageIds]
    assert tasks and max(tasks) <= 4 * sc.defaultParallelism < 100
    assert sorted(map(tuple, back.collect())) == [(i, i) for i in range(100)]


def test_folders_hold_only_parquet_files_and_damage_is_noticed(spark, tmp_out):
    import pyarrow.parquet as pq
    from backroom.sources.readers import read_folders
    from backroom.sources.writers import write_partitioned
    rows, out = spark.range(40).selectExpr("id * 1000003 as id", "id % 4 as folder"), f"{tmp_out}/checked"
    write_partitioned(rows, out, "folder", partitions=2)
    files = [os.path.join(out, f"folder={k}", f) for k in range(4) for f in os.listdir(os.path.join(out, f"folder={k}"))]
    assert all(f.endswith(".parquet") for f in files)
    assert sorted(map(tuple, read_folders(spark, out, rows.schema).collect())) == [(i * 1000003, i % 4) for i in range(40)]
    # Damaged on purpose: the last byte of a page of values.
    chunk = pq.read_metadata(files[0]).row_group(0).column(0)
    with open(files[0], "r+b") as f:
        f.seek((chunk.dictionary_page_offset or chunk.data_page_offset) + chunk.total_compressed_size - 1)
        last = f.read(1)[0]
        f.seek(-1, os.SEEK_CUR)
        f.write(bytes([last ^ 1]))
    with pytest.raises(Exception, match="(?i)checksum|CRC"):
        read_folders(spark, out, rows.schema).collect()
