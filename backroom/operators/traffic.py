"""Traffic code tables and violation reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Code tables: code -> name, with the name used for any other code.
VEHICLE_TYPES = {1: "car", 2: "bike", 3: "truck"}
VEHICLE_DEFAULT = "car"
SIGNAL_STATUSES = {1: "green", 2: "yellow", 3: "red"}
SIGNAL_DEFAULT = "green"
VIOLATION_TYPES = {1: "speeding", 2: "signal", 3: "jump"}
VIOLATION_DEFAULT = "jump"

VEHICLE_NOT_FOUND = "VehicleNotFound"
SIGNAL_NOT_FOUND = "SignalNotFound"


def decode_code(code: Column, mapping: dict[int, str], default: str) -> Column:
    """Looks a code up in a literal map; unknown codes get ``default``."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, code.cast("int")), F.lit(default))


def decode_traffic_codes(codes: DataFrame, key: str) -> DataFrame:
    return codes.select(key,
                        decode_code(F.col("vehicle_code"), VEHICLE_TYPES, VEHICLE_DEFAULT).alias("vehicle_type"),
                        decode_code(F.col("signal_code"), SIGNAL_STATUSES, SIGNAL_DEFAULT).alias("signal_status"),
                        decode_code(F.col("violation_code"), VIOLATION_TYPES, VIOLATION_DEFAULT)
                        .alias("violation_type"))


def record_violations(reports: DataFrame, vehicles: DataFrame, signals: DataFrame) -> DataFrame:
    """Reports with ``reject_reason``: VehicleNotFound, else SignalNotFound,
    else null (accepted)."""
    v = vehicles.select(F.col("vehicle_id").alias("_vid")).distinct().withColumn("_v", F.lit(True))
    s = signals.select(F.col("signal_id").alias("_sid")).distinct().withColumn("_s", F.lit(True))
    j = (reports.join(v, reports["vehicle_id"] == v["_vid"], "left")
         .join(s, reports["signal_id"] == s["_sid"], "left"))
    reason = (F.when(F.col("_v").isNull(), F.lit(VEHICLE_NOT_FOUND))
              .when(F.col("_s").isNull(), F.lit(SIGNAL_NOT_FOUND)))
    return j.select(*reports.columns, reason.alias("reject_reason"))
