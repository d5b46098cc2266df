"""Equipment-loan jobs over a folder of tables (api_requests, employees,
equipment, equipment_types, allocations).

Jobs that change tables write the new snapshots (and the rejected
requests) under ``out`` and return their per-request outcome.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.functions.times import whole_days_between
from backroom.operators import accounts as AC
from backroom.operators import equipment as EQ
from backroom.operators import events as EV
from backroom.operators import requests as Q
from backroom.operators.relational import lookup_by_key, update_rows
from backroom.session import job_dir, new_dir
from backroom.sources.readers import read_table

DEFAULT_AS_OF = dt.datetime(2024, 3, 15, 9, 0, 0, tzinfo=dt.timezone.utc)


def _t(spark, base, name):
    return read_table(spark, base, name)


def _out(spark, out, name):
    return new_dir(spark, out, name)


def _ts(as_of) -> F.Column:
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    return F.lit(as_of).cast("timestamp")


def _loan_id_base(spark, base) -> int:
    api = _t(spark, base, "api_requests")
    targets = Q.of_route(api, "return").select("target_id")
    return EQ.new_id_base(_t(spark, base, "allocations").select("allocation_id"), targets)


def allocate_equipment(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Allocation requests applied in order; writes new loans, the equipment
    snapshot, rejected requests and AllocationCreatedEvent rows."""
    out = _out(spark, out, "allocate")
    api, emp, eq = _t(spark, base, "api_requests"), _t(spark, base, "employees"), _t(spark, base, "equipment")
    allocs = EQ.allocation_requests(api, emp, eq)
    outcome, state = EQ.replay(eq, allocs=allocs)
    id_base = _loan_id_base(spark, base)
    result = outcome.withColumn("allocation_id", F.when(F.col("reject_reason").isNull(),
                                                        F.lit(id_base) + F.col("request_seq")).cast("bigint"))
    result.write.parquet(f"{out}/outcome")
    result = spark.read.parquet(f"{out}/outcome")
    accepted = result.filter(F.col("reject_reason").isNull())
    new_loans = accepted.select("allocation_id", "equipment_id", "employee_id",
                                F.col("received_at").alias("allocated_at"), "expected_return_at",
                                F.lit(None).cast("timestamp").alias("returned_at"),
                                F.lit(None).cast("string").alias("condition_on_return"))
    _t(spark, base, "allocations").unionByName(new_loans).write.parquet(f"{out}/allocations")
    eq.drop("status").join(state.select("equipment_id", "status"), "equipment_id") \
        .write.parquet(f"{out}/equipment")
    result.filter(F.col("reject_reason").isNotNull()).write.parquet(f"{out}/rejected")
    from backroom.operators.events import allocation_events
    allocation_events(new_loans, emp, eq, _t(spark, base, "equipment_types"), kinds=("created",)) \
        .write.parquet(f"{out}/events")
    return result.select("request_seq", "equipment_id", "employee_id", "reject_reason", "allocation_id")


def return_equipment(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Return requests applied in order; writes new loan and equipment
    snapshots and an AllocationReturnedEvent per accepted request."""
    out = _out(spark, out, "return")
    api, alloc, eq = _t(spark, base, "api_requests"), _t(spark, base, "allocations"), _t(spark, base, "equipment")
    rets = EQ.return_requests(api, alloc)
    rets.write.parquet(f"{out}/outcome")
    rets = spark.read.parquet(f"{out}/outcome")
    acc = rets.filter(F.col("reject_reason").isNull())
    closed = alloc.join(acc.select("allocation_id", F.col("received_at").alias("_ret"), F.col("condition").alias("_c")),
                        "allocation_id", "left")
    closed.select("allocation_id", "equipment_id", "employee_id", "allocated_at", "expected_return_at",
                  F.coalesce("_ret", "returned_at").alias("returned_at"),
                  F.coalesce("_c", "condition_on_return").alias("condition_on_return")) \
        .write.parquet(f"{out}/allocations")
    returned = spark.read.parquet(f"{out}/allocations").join(acc.select("allocation_id").distinct(), "allocation_id", "left_semi")
    EV.allocation_events(returned, _t(spark, base, "employees"), eq, _t(spark, base, "equipment_types"), kinds=("returned",)) \
        .write.parquet(f"{out}/events")
    _, state = EQ.replay(eq, returns=rets)
    eq.drop("status").join(state.select("equipment_id", "status"), "equipment_id") \
        .write.parquet(f"{out}/equipment")
    return rets.select("request_seq", "allocation_id", "condition", "reject_reason", "equipment_status")


def update_equipment_status(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "equipment-status")
    api, eq = _t(spark, base, "api_requests"), _t(spark, base, "equipment")
    st = EQ.status_requests(api, eq)
    st.filter(F.col("reject_reason").isNotNull()).write.parquet(f"{out}/rejected")
    _, state = EQ.replay(eq, statuses=st)
    snap = eq.select("equipment_id", "serial_number", "type_id").join(state, "equipment_id") \
        .select("equipment_id", "serial_number", "type_id", "status", "changed")
    snap.write.parquet(f"{out}/equipment")
    return spark.read.parquet(f"{out}/equipment")


def apply_equipment_requests(spark: SparkSession, base: str, out: str | None = None,
                             state: str | None = None) -> DataFrame:
    """All allocation, return and status requests replayed together. With
    ``state``, a rerun resumes after the last request a previous run
    applied, from the equipment and loan snapshots it left. The request log is
    parsed once, into the typed tables ``requests/*``; ``outcome`` has the verdict
    on every allocation."""
    from backroom.operators.resume import commit, resume_inputs
    out = _out(spark, out, "equipment-replay")
    api, emp = _t(spark, base, "api_requests"), _t(spark, base, "employees")
    api, snaps = resume_inputs(spark, state, api, {"equipment": _t(spark, base, "equipment"),
                                                   "allocations": _t(spark, base, "allocations")})
    eq, alloc = snaps["equipment"], snaps["allocations"]

    def stored(df, name):
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    allocs = stored(EQ.allocation_requests(api, emp, eq), "requests/allocate")
    rets = stored(EQ.return_requests(api, alloc), "requests/return")
    sts = stored(EQ.status_requests(api, eq), "requests/status")
    outcome, items = EQ.replay(eq, allocs=allocs, returns=rets, statuses=sts)
    id_base = _loan_id_base(spark, base)
    outcome = stored(outcome.withColumn("allocation_id", F.when(F.col("reject_reason").isNull(),
                                                                F.lit(id_base) + F.col("request_seq")).cast("bigint")), "outcome")
    rejected = (outcome.filter(F.col("reject_reason").isNotNull()).select("request_seq", "reject_reason")
                .unionByName(rets.filter(F.col("reject_reason").isNotNull()).select("request_seq", "reject_reason"))
                .unionByName(sts.filter(F.col("reject_reason").isNotNull()).select("request_seq", "reject_reason")))
    rejected.write.parquet(f"{out}/rejected")
    still_open = (alloc.join(rets.filter(F.col("reject_reason").isNull()).select("allocation_id", F.lit(True).alias("_r")),
                             "allocation_id", "left")
                  .filter(F.col("returned_at").isNull() & F.col("_r").isNull())
                  .groupBy("equipment_id").agg(F.count(F.lit(1)).alias("_open")))
    final = (items.join(still_open, "equipment_id", "left")
             .select("equipment_id", "status",
                     (F.coalesce(F.col("_open"), F.lit(0)) + F.col("allocated")).cast("bigint").alias("open_loans")))
    final.write.parquet(f"{out}/equipment")
    # New snapshots: equipment with its new status; loans closed by accepted
    # returns and opened by accepted allocations.
    acc_ret = rets.filter(F.col("reject_reason").isNull()).select(
        "allocation_id", F.col("received_at").alias("_ret"), F.col("condition").alias("_c"))
    loans = (alloc.join(acc_ret, "allocation_id", "left")
             .select("allocation_id", "equipment_id", "employee_id", "allocated_at", "expected_return_at",
                     F.coalesce("_ret", "returned_at").alias("returned_at"),
                     F.coalesce("_c", "condition_on_return").alias("condition_on_return"))
             .unionByName(outcome.filter(F.col("reject_reason").isNull()).select(
                 "allocation_id", "equipment_id", "employee_id", F.col("received_at").alias("allocated_at"),
                 "expected_return_at", F.lit(None).cast("timestamp").alias("returned_at"),
                 F.lit(None).cast("string").alias("condition_on_return"))))
    loans.write.parquet(f"{out}/allocations")
    eq.drop("status").join(items.select("equipment_id", "status"), "equipment_id") \
        .write.parquet(f"{out}/equipment_snapshot")
    commit(spark, state, api, {"equipment": spark.read.parquet(f"{out}/equipment_snapshot"),
                              "allocations": spark.read.parquet(f"{out}/allocations")})
    return spark.read.parquet(f"{out}/equipment")


def overdue_allocations(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return overdue(_t(spark, base, "allocations"), as_of)


def overdue(allocations: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open loans due strictly before ``as_of`` with complete days overdue."""
    t = _ts(as_of)
    return (allocations.filter(F.col("returned_at").isNull() & (F.col("expected_return_at") < t))
            .select("allocation_id", "equipment_id", "employee_id", "expected_return_at",
                    whole_days_between(F.col("expected_return_at"), t).alias("days_overdue")))


LOG_SCHEMA = "allocation_id bigint, notified_at timestamp, last_reminder_at timestamp"


def due_reminders(allocations: DataFrame, log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Reminders due at ``as_of``, each with its loan's row in the reminder log
    after sending (notified_at, last_reminder_at).

    A loan is reminded when it has no log row, or when its last reminder (or
    first notice) is at least 24 hours old.
    """
    t = _ts(as_of)
    known = log.select("allocation_id", "notified_at", F.coalesce("last_reminder_at", "notified_at").alias("_last"), F.lit(True).alias("_logged"))
    first = F.col("_logged").isNull()
    return (overdue(allocations, as_of).join(known, "allocation_id", "left")
            .filter(first | (F.timestamp_diff("SECOND", F.col("_last"), t) >= 86400))
            .select("allocation_id", "employee_id", "days_overdue", first.alias("first_reminder"), "equipment_id", "expected_return_at",
                    F.when(first, t).otherwise(F.col("notified_at")).alias("notified_at"), F.when(~first, t).alias("last_reminder_at")))


def overdue_reminders(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, log_path: str | None = None,
                      out: str | None = None) -> DataFrame:
    """One reminder run: reads the log at ``log_path`` (empty when absent),
    writes reminders, an AllocationOverdueEvent for each and, from the reminders as
    written, the new log under ``out``. Rerunning with the previous run's log
    reminds nobody at the same instant."""
    out = _out(spark, out, "overdue-reminders")
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path) if log_path else spark.createDataFrame([], LOG_SCHEMA)
    due_reminders(_t(spark, base, "allocations"), log, as_of).write.parquet(f"{out}/reminders")
    reminders = spark.read.parquet(f"{out}/reminders")
    log.join(reminders, "allocation_id", "left_anti").unionByName(reminders.select(log.columns)).write.parquet(f"{out}/log")
    EV.overdue_events(reminders, *(_t(spark, base, t) for t in ("employees", "equipment", "equipment_types"))).write.parquet(f"{out}/events")
    return reminders.select("allocation_id", "employee_id", "days_overdue", "first_reminder")


def loan_turnaround(spark: SparkSession, base: str) -> DataFrame:
    """Per equipment type: returned loans, mean days from allocation to return, and
    the share of them that came back late. Loans of unknown items form a group
    without a type; a return before the allocation counts as negative time."""
    done = _t(spark, base, "allocations").filter(F.col("returned_at").isNotNull())
    held = F.timestamp_diff("MICROSECOND", F.col("allocated_at"), F.col("returned_at"))
    late = F.count_if(F.col("returned_at") > F.col("expected_return_at"))
    by_type = done.join(_t(spark, base, "equipment").select("equipment_id", "type_id"), "equipment_id", "left").groupBy("type_id").agg(
        F.count(F.lit(1)).alias("returned_loans"), (F.avg(held) / 86_400_000_000).alias("avg_days"), (late / F.count(F.lit(1))).alias("overdue_share"))
    return by_type.join(_t(spark, base, "equipment_types"), "type_id", "left").select("type_id", "type_name", "returned_loans", "avg_days", "overdue_share")


def allocation_events(spark: SparkSession, base: str) -> DataFrame:
    from backroom.operators.events import allocation_events as build
    return build(_t(spark, base, "allocations"), _t(spark, base, "employees"), _t(spark, base, "equipment"),
                 _t(spark, base, "equipment_types"))


def lookup_requested_equipment(spark: SparkSession, base: str) -> DataFrame:
    r = Q.of_route(_t(spark, base, "api_requests"), "allocate")
    r = r.select("request_seq", Q.int_field(F.col("v"), "equipmentId").alias("equipment_id")) \
        .filter(F.col("equipment_id").isNotNull())
    eq = _t(spark, base, "equipment").select(F.col("equipment_id").alias("_eid"), "serial_number", "status")
    out = lookup_by_key(r, eq, "equipment_id", "_eid", ["serial_number", "status"])
    return out.select("request_seq", "equipment_id", "found", "serial_number", "status")


def delete_untyped_equipment(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Equipment of unknown type is deleted unless a loan references it."""
    out = _out(spark, out, "delete-untyped")
    eq, types, alloc = _t(spark, base, "equipment"), _t(spark, base, "equipment_types"), _t(spark, base, "allocations")
    cand = eq.join(types.select("type_id"), "type_id", "left_anti")
    refs = alloc.select("equipment_id").distinct().withColumn("_ref", F.lit(True))
    res = cand.join(refs, "equipment_id", "left").select(
        "equipment_id", F.col("_ref").isNull().alias("deleted"),
        F.when(F.col("_ref").isNotNull(), F.lit("Referenced")).alias("reason"))
    res.write.parquet(f"{out}/outcome")
    res = spark.read.parquet(f"{out}/outcome")
    eq.join(res.filter("deleted").select("equipment_id"), "equipment_id", "left_anti") \
        .write.parquet(f"{out}/equipment")
    return res


def provision_user_accounts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "accounts")
    res = AC.provision_users(_t(spark, base, "api_requests"), _t(spark, base, "employees"))
    res.filter(F.col("reject_reason").isNull()).write.mode("append").parquet(f"{out}/accounts")
    return res


def active_user_directory(spark: SparkSession, base: str) -> DataFrame:
    acc = AC.provision_users(_t(spark, base, "api_requests"), _t(spark, base, "employees"))
    return AC.active_user_directory(acc, _t(spark, base, "employees"))


def register_employees(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "employees")
    emp = _t(spark, base, "employees")
    id_base = EQ.new_id_base(emp.select("employee_id"))
    res = AC.register_employees(_t(spark, base, "api_requests"), id_base)
    res.write.parquet(f"{out}/outcome")
    res = spark.read.parquet(f"{out}/outcome")
    emp.unionByName(res.filter(F.col("reject_reason").isNull()).select("employee_id", "name", "department", "email")) \
        .write.parquet(f"{out}/employees")
    return res


def update_employees(spark: SparkSession, base: str, changes: DataFrame, out: str | None = None) -> DataFrame:
    """A feed of new names and e-mails applied to the employees, in order of
    timestamp, partition and offset. Writes the new employees and the changes for
    unknown ones; returns the employees, with ``updated``."""
    out = _out(spark, out, "employee-updates")
    employees, unknown = update_rows(_t(spark, base, "employees"), changes, "employee_id", ["timestamp", "partition", "offset"], ["name", "email"])
    employees.write.parquet(f"{out}/employees")
    unknown.write.parquet(f"{out}/unknown")
    return spark.read.parquet(f"{out}/employees")


def equipment_status_audit(spark: SparkSession, base: str) -> DataFrame:
    """Equipment whose status contradicts its number of open loans."""
    open_loans = _t(spark, base, "allocations").filter(F.col("returned_at").isNull()).groupBy("equipment_id").agg(F.count(F.lit(1)).alias("open_loans"))
    items = _t(spark, base, "equipment").join(open_loans, "equipment_id", "left").select(
        "equipment_id", "serial_number", "status", F.coalesce("open_loans", F.lit(0)).alias("open_loans"))
    n, status = F.col("open_loans"), F.col("status")
    return items.filter((n > 1) | ((n > 0) & (status == "AVAILABLE")) | ((n == 0) & (status == "ALLOCATED")))


def validate_api_requests(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Routes every request, writes each route's valid requests as a typed
    table and the rest to a quarantine with the reason."""
    out = _out(spark, out, "requests")
    api = _t(spark, base, "api_requests")
    res = Q.validate_requests(api)
    res.write.parquet(f"{out}/verdicts")
    res = spark.read.parquet(f"{out}/verdicts")
    bad = api.join(res.filter(F.col("reject_reason").isNotNull()), "request_seq")
    bad.write.parquet(f"{out}/quarantine")
    # Parse the valid requests once into one table with every typed field,
    # partitioned by route; each route's table is then a pruned read of it.
    good = Q.routed(api).join(res.filter(F.col("reject_reason").isNull()).select("request_seq", "route"),
                              ["request_seq", "route"])
    fields = {}
    for route_fields in Q.REQUIRED_FIELDS.values():
        for n, k in route_fields:
            fields.setdefault(n, k)
    typed = good.select("request_seq", "received_at", "target_id", "route",
                        *[Q.typed_field(F.col("v"), n, k).alias(n) for n, k in fields.items()])
    typed.write.partitionBy("route").parquet(f"{out}/valid_all")
    for route, route_fields in Q.REQUIRED_FIELDS.items():
        part = spark.read.schema(typed.schema).parquet(f"{out}/valid_all").filter(F.col("route") == route)
        part.select("request_seq", "received_at", "target_id", *[n for n, _ in route_fields]) \
            .write.parquet(f"{out}/valid/{route}")
    return res
