"""Set operations, keyed lookups and other relational building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def append_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenation by column name; duplicates kept."""
    return a.unionByName(b)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set union (nulls compare equal)."""
    return a.unionByName(b).distinct()


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b`` (EXCEPT DISTINCT; nulls compare equal)."""
    return a.subtract(b)


def pair_by_length(left: DataFrame, right: DataFrame, col: str) -> DataFrame:
    """Ordered pairs (a, b) with ``length(a) >= length(b)``.

    The output itself grows with the product of the sides, so this is only
    meant for small dimension tables; Spark picks the join by their sizes.
    """
    l = left.select(F.col(col).alias("a"), F.length(col).alias("_la"))
    r = right.select(F.col(col).alias("b"), F.length(col).alias("_lb"))
    return l.join(r, F.col("_la") >= F.col("_lb"), "inner").select("a", "b")


def update_rows(table: DataFrame, changes: DataFrame, key: str, order: list[str],
                columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``table`` after ``changes``, and the changes whose key it lacks.

    ``changes`` holds ``key``, new values for all of ``columns`` and the columns of
    ``order``; the last change of a key decides every value, nulls included.
    ``updated`` tells the rows that a change named, whatever it changed. The last
    change is an aggregate, combined before the shuffle, so one key may hold most
    of the changes. A change that was read twice counts once; a null key names no
    row.
    """
    value = F.struct(*columns)
    last = changes.groupBy(F.col(key).alias("_key")).agg(F.max_by(value, F.struct(*order, value)).alias("_new"))
    hit = F.col("_new").isNotNull()
    updated = (table.join(last, F.col(key) == F.col("_key"), "left")
               .select(*[F.when(hit, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in table.columns],
                       hit.alias("updated")))
    unknown = changes.select(key, *order, *columns).join(table.select(key).distinct(), key, "left_anti").distinct()
    return updated, unknown


def lookup_by_key(requests: DataFrame, table: DataFrame, req_key: str, key: str,
                  columns: list[str], found: str = "found") -> DataFrame:
    """Left join of requests to the table row named by ``req_key``.

    When the table holds the key more than once, the row with the lowest
    first column (its primary key) wins. Adds ``found``.
    """
    pk = table.columns[0]
    if pk == key:
        dedup = table.select(key, *columns)
    else:
        w = Window.partitionBy(key).orderBy(F.col(pk).asc())
        dedup = (table.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
                 .select(key, *columns))
    dedup = dedup.withColumn("_hit", F.lit(True))
    out = requests.join(dedup, requests[req_key] == dedup[key], "left")
    return out.withColumn(found, F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")
