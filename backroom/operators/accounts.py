"""Accounts, employees and meeting rooms created from the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backroom.operators import requests as Q

# Account roles accepted when provisioning, in order.
ROLES = ["SYSTEM_ADMIN", "RECEPTION_STAFF", "INVENTORY_STAFF", "MAINTENANCE_STAFF", "ADMIN_STAFF",
         "ROOM_SERVICE"]

EMPLOYEE_NOT_FOUND = "EmployeeNotFound"
ROOM_NAME_TAKEN = "RoomNameTaken"


def email_key(col) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def provision_users(requests: DataFrame, employees: DataFrame, id_base: int = 0) -> DataFrame:
    """Resolves each account request's e-mail to an employee (letter case and
    surrounding spaces ignored; the lowest employee id wins) and creates an
    active account with a new id ``id_base + request_seq``."""
    r = Q.of_route(requests, "user")
    v = F.col("v")
    role = Q.text_field(v, "role")
    r = r.select("request_seq", Q.text_field(v, "email").alias("email"), role.alias("role"),
                 (Q.body_complete("user") & role.isin(*ROLES)).alias("_valid"))
    by_email = (employees.select(email_key("email").alias("_key"), "employee_id")
                .groupBy("_key").agg(F.min("employee_id").alias("_emp")))
    r = r.join(by_email, email_key("email") == F.col("_key"), "left")
    reason = (F.when(~F.col("_valid"), F.lit(Q.INVALID_REQUEST))
              .when(F.col("_emp").isNull(), F.lit(EMPLOYEE_NOT_FOUND)))
    ok = reason.isNull()
    return r.select("request_seq", F.when(ok, F.col("_emp")).alias("employee_id"), "role",
                    F.when(ok, F.lit(True)).alias("is_active"), reason.alias("reject_reason"),
                    F.when(ok, F.lit(id_base) + F.col("request_seq")).cast("bigint").alias("user_id"))


def active_user_directory(accounts: DataFrame, employees: DataFrame) -> DataFrame:
    """Active accounts with the employee's name and e-mail."""
    act = accounts.filter(F.col("is_active") & F.col("reject_reason").isNull()).select("employee_id", "role")
    return act.join(employees.select("employee_id", "name", "email"), "employee_id", "inner") \
        .select("employee_id", "name", "email", "role")


def register_employees(requests: DataFrame, id_base: int) -> DataFrame:
    r = Q.of_route(requests, "employee")
    v = F.col("v")
    ok = Q.body_complete("employee")
    return r.select("request_seq", Q.text_field(v, "name").alias("name"),
                    Q.text_field(v, "department").alias("department"), Q.text_field(v, "email").alias("email"),
                    F.when(~ok, F.lit(Q.INVALID_REQUEST)).alias("reject_reason"),
                    F.when(ok, F.lit(id_base) + F.col("request_seq")).cast("bigint").alias("employee_id"))


def register_rooms(requests: DataFrame, rooms: DataFrame, id_base: int) -> DataFrame:
    """New rooms; a name equal (ignoring case) to an existing room or to one
    accepted earlier in the log is refused. The first valid request of a
    free name is the accepted one, so this is a min per name, not a loop."""
    r = Q.of_route(requests, "room")
    v = F.col("v")
    floor_ok = Q.is_present_null(v, "floor") | Q.int_field(v, "floor").try_cast("int").isNotNull()
    cap_ok = Q.is_present_null(v, "capacity") | Q.int_field(v, "capacity").try_cast("int").isNotNull()
    valid = (Q.body_complete("room") & floor_ok & cap_ok & Q.bool_field(v, "hasProjector").isNotNull()
             & Q.bool_field(v, "hasWhiteboard").isNotNull())
    r = r.select("request_seq", Q.text_field(v, "roomName").alias("room_name"),
                 Q.int_field(v, "floor").try_cast("int").alias("floor"),
                 Q.int_field(v, "capacity").try_cast("int").alias("capacity"),
                 Q.bool_field(v, "hasProjector").alias("has_projector"),
                 Q.bool_field(v, "hasWhiteboard").alias("has_whiteboard"), valid.alias("_valid"))
    taken = rooms.select(F.lower("room_name").alias("_name")).distinct().withColumn("_taken", F.lit(True))
    r = r.withColumn("_name", F.lower("room_name")).join(taken, "_name", "left")
    first = (r.filter(F.col("_valid") & F.col("_taken").isNull()).groupBy("_name")
             .agg(F.min("request_seq").alias("_first")))
    r = r.join(first, "_name", "left")
    reason = (F.when(~F.col("_valid"), F.lit(Q.INVALID_REQUEST))
              .when(F.col("_taken").isNotNull() | (F.col("request_seq") != F.col("_first")), F.lit(ROOM_NAME_TAKEN)))
    return r.select("request_seq", "room_name", "floor", "capacity", "has_projector", "has_whiteboard",
                    reason.alias("reject_reason"),
                    F.when(reason.isNull(), F.lit(id_base) + F.col("request_seq")).cast("bigint").alias("room_id"))
