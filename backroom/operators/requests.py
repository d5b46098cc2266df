"""The HTTP request log of the loan and booking services.

Each logged request is routed by method and path, its JSON body is parsed
once into Spark's VARIANT type, and typed fields are read from it with an
exact type check (an integer must be a JSON integer, text must be a JSON
string, a time must be ISO-8601 text with a zone). Routing and validation
are column expressions, so the log is processed in one pass with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backroom.functions.times import parse_iso_instant

# Route name per (method, path pattern); ``{id}`` is a decimal id.
ROUTES = [
    ("POST", r"^/api/reservations$", "book"),
    ("PUT", r"^/api/reservations/([0-9]+)$", "amend"),
    ("DELETE", r"^/api/reservations/([0-9]+)$", "cancel"),
    ("POST", r"^/api/allocations$", "allocate"),
    ("PATCH", r"^/api/allocations/([0-9]+)/return$", "return"),
    ("PATCH", r"^/api/equipment/([0-9]+)/status$", "equipment_status"),
    ("POST", r"^/api/users$", "user"),
    ("POST", r"^/api/employees$", "employee"),
    ("POST", r"^/api/meeting-rooms$", "room"),
]

# Fields a body must carry per route: (name, kind) with kind int, text or time.
REQUIRED_FIELDS = {
    "book": [("roomId", "int"), ("bookedBy", "int"), ("employeeId", "int"), ("startTime", "time"),
             ("endTime", "time"), ("purpose", "text")],
    "amend": [("status", "text")],
    "cancel": [],
    "allocate": [("equipmentId", "int"), ("employeeId", "int"), ("expectedReturnAt", "time")],
    "return": [("conditionOnReturn", "text")],
    "equipment_status": [("status", "text")],
    "user": [("email", "text"), ("role", "text")],
    "employee": [("name", "text"), ("department", "text"), ("email", "text")],
    "room": [("roomName", "text")],
}

UNKNOWN_ROUTE = "UnknownRoute"
INVALID_JSON = "InvalidJson"
MISSING_FIELD = "MissingField"
INVALID_REQUEST = "InvalidRequest"

_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def body_variant(col: str = "body") -> Column:
    """The body parsed as VARIANT; null when it is not valid JSON."""
    return F.expr(f"try_parse_json({col})")


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def int_field(v: Column, name: str) -> Column:
    """A JSON integer field as bigint; null when absent, null or not an integer."""
    return F.when(field_type(v, name).isin(*_INT_TYPES), F.try_variant_get(v, f"$.{name}", "bigint"))


def text_field(v: Column, name: str) -> Column:
    """A JSON string field; null when absent, null or of another type."""
    return F.when(field_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def bool_field(v: Column, name: str) -> Column:
    return F.when(field_type(v, name) == "BOOLEAN", F.try_variant_get(v, f"$.{name}", "boolean"))


def time_field(v: Column, name: str) -> Column:
    """ISO-8601 text with ``Z`` or an offset, as an instant; else null."""
    return parse_iso_instant(text_field(v, name))


def is_present_null(v: Column, name: str) -> Column:
    """True when the field is absent or JSON null."""
    t = field_type(v, name)
    return t.isNull() | (t == "VOID")


def typed_field(v: Column, name: str, kind: str) -> Column:
    return {"int": int_field, "text": text_field, "time": time_field, "bool": bool_field}[kind](v, name)


def route_of() -> Column:
    out = F.lit("unknown")
    for method, pattern, name in reversed(ROUTES):
        out = F.when((F.col("method") == method) & F.col("path").rlike(pattern), F.lit(name)).otherwise(out)
    return out


def target_of() -> Column:
    """The decimal id in the path, for routes that carry one."""
    return F.regexp_extract(F.col("path"), r"^/api/[a-z-]+/([0-9]+)(/[a-z]+)?$", 1).try_cast("bigint")


def routed(requests: DataFrame) -> DataFrame:
    """Adds ``route``, ``target_id`` and the parsed body ``v``."""
    return (requests.withColumn("route", route_of())
            .withColumn("target_id", F.when(F.col("route").isin("amend", "cancel", "return", "equipment_status"),
                                            target_of()))
            .withColumn("v", body_variant("body")))


def body_complete(route: str, v: Column | None = None) -> Column:
    """True when every required field of ``route`` is present and typed."""
    v = F.col("v") if v is None else v
    cond = is_object(v)
    for name, kind in REQUIRED_FIELDS[route]:
        cond = cond & typed_field(v, name, kind).isNotNull()
    return cond


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request: ``request_seq, route, target_id, reject_reason``."""
    r = routed(requests)
    missing = F.lit(None).cast("string")
    for route in reversed(list(REQUIRED_FIELDS)):
        if not REQUIRED_FIELDS[route]:
            continue
        missing = F.when(F.col("route") == route,
                         F.when(~body_complete(route), F.lit(MISSING_FIELD))).otherwise(missing)
    reason = (F.when(F.col("route") == "unknown", F.lit(UNKNOWN_ROUTE))
              .when((F.col("route") != "cancel") & ~is_object(F.col("v")), F.lit(INVALID_JSON))
              .otherwise(missing))
    return r.select("request_seq", "route", "target_id", reason.alias("reject_reason"))


def of_route(requests: DataFrame, route: str) -> DataFrame:
    """The requests of one route, with ``target_id`` and parsed body ``v``."""
    method = {name: m for m, _, name in ROUTES}[route]
    pattern = {name: p for _, p, name in ROUTES}[route]
    pre = requests.filter((F.col("method") == method) & F.col("path").rlike(pattern))
    return routed(pre)
