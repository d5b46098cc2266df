"""State of timed rules, kept as a log of changes.

A tick appends only the rows that it changed. Reading merges them: the latest row
of each key counts. Changes lie in one folder a day, and the first tick of a day
writes the merged state of the days before, so reading never goes further back.
Nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.session import attempt_dir, committed


def write_once(df: DataFrame, folder: str) -> DataFrame:
    """``df`` as written to ``folder``, or what an earlier attempt completed there:
    a step that is run again after a stop repeats its first result."""
    spark = df.sparkSession
    if not committed(spark, f"{folder}/attempt=*"):
        df.write.parquet(attempt_dir(folder))
    return spark.read.schema(df.schema).parquet(committed(spark, f"{folder}/attempt=*")[0])


@dataclass
class ChangeLog:
    """Rows of ``schema`` under ``folder``, one in force for each ``key``. ``at``,
    a column of every log, tells when a row was changed."""

    spark: SparkSession
    folder: str
    schema: str
    key: list[str]

    def current(self, as_of: dt.datetime) -> DataFrame:
        """The rows in force, all changes up to the day of ``as_of`` included."""
        today = f"{as_of:%Y-%m-%d}"
        if not committed(self.spark, f"{self.folder}/merged/day={today}/attempt=*"):
            write_once(self._merged(*self._before(today)), f"{self.folder}/merged/day={today}")
        return self._merged(committed(self.spark, f"{self.folder}/merged/day={today}/attempt=*")[:1], [today])

    def append(self, rows: DataFrame, as_of: dt.datetime, tick: int) -> None:
        """Adds the changes of a tick, unless an earlier attempt has done so."""
        write_once(rows.select(self.spark.createDataFrame([], self.schema).columns), f"{self.folder}/changes/day={as_of:%Y-%m-%d}/tick={tick}")

    def _before(self, today: str) -> tuple[list[str], list[str]]:
        """The last merged state before ``today``, and the days that it lacks."""
        merged = [p for p in committed(self.spark, f"{self.folder}/merged/day=*/attempt=*") if _day_of(p) < today]
        if not merged:
            return [], sorted({d for p in committed(self.spark, f"{self.folder}/changes/day=*/tick=*/attempt=*") if (d := _day_of(p)) < today})
        since, until = (dt.date.fromisoformat(d) for d in (_day_of(merged[-1]), today))
        return merged[-1:], [str(since + dt.timedelta(n)) for n in range((until - since).days)]

    def _merged(self, paths: list[str], days: list[str]) -> DataFrame:
        for day in days:
            attempts = committed(self.spark, f"{self.folder}/changes/day={day}/tick=*/attempt=*")
            paths = [*paths, *{p.rsplit("/", 1)[0]: p for p in reversed(attempts)}.values()]
        rows = self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
        row = F.struct("at", *rows.columns)
        return rows.groupBy(*self.key).agg(F.max_by(F.struct(*rows.columns), row).alias("_row")).select("_row.*")


def _day_of(path: str) -> str:
    return path.rsplit("day=", 1)[1][:10]
