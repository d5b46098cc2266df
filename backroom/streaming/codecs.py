"""Binary message formats: bare Avro records and proto3 messages.

Spark's own ``to_avro`` / ``from_protobuf`` need connector jars that a
cluster may not ship, so the two small fixed schemas used by the jobs are
encoded and decoded here, following the public Avro and Protocol Buffers
wire specifications. The column functions work on whole Arrow batches inside
tasks; the functions for single messages state the formats plainly.
"""

from __future__ import annotations

import sys

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from backroom.streaming import wire

# Avro order record, field order and types: order_id long, customer_id long,
# amount double, created_at string.
ORDER_AVRO_FIELDS = [("order_id", "long"), ("customer_id", "long"), ("amount", "double"),
                     ("created_at", "string")]
# proto3 user event: field number -> (name, type).
USER_EVENT_FIELDS = {1: ("userId", "int32"), 2: ("action", "string"), 3: ("value", "double")}


# Functions of this module run inside tasks; ship them with the task so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(wire)

class DecodeError(ValueError):
    pass


# --- Avro (binary encoding, no container header) ------------------------------

def _zigzag_long(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift, acc = 0, 0
    for i in range(10):
        if pos >= len(buf):
            raise DecodeError("truncated varint")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            if acc >= 1 << 64:
                raise DecodeError("varint too long")
            return (acc >> 1) ^ -(acc & 1), pos
        shift += 7
    raise DecodeError("varint too long")


def encode_order_avro(order_id: int, customer_id: int, amount: float, created_at: str) -> bytes:
    text = created_at.encode("utf-8")
    return (_zigzag_long(int(order_id)) + _zigzag_long(int(customer_id)) + struct.pack("<d", float(amount))
            + _zigzag_long(len(text)) + text)


def decode_order_avro(buf: bytes) -> tuple[int, int, float, str]:
    """Exactly one record with valid UTF-8 and no bytes left over."""
    order_id, pos = _read_long(buf, 0)
    customer_id, pos = _read_long(buf, pos)
    if pos + 8 > len(buf):
        raise DecodeError("truncated double")
    amount = struct.unpack_from("<d", buf, pos)[0]
    pos += 8
    n, pos = _read_long(buf, pos)
    if n < 0 or pos + n != len(buf):
        raise DecodeError("bad string length")
    try:
        text = buf[pos:pos + n].decode("utf-8")
    except UnicodeDecodeError as e:
        raise DecodeError("bad utf-8") from e
    return order_id, customer_id, amount, text


# --- Protocol Buffers (proto3) -------------------------------------------------

def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift, acc = 0, 0
    for _ in range(10):
        if pos >= len(buf):
            raise DecodeError("truncated varint")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            return acc & ((1 << 64) - 1), pos
        shift += 7
    raise DecodeError("varint too long")


def encode_user_event(user_id, action, value) -> bytes:
    """proto3 encoding; fields holding their default value are omitted."""
    out = bytearray()
    if user_id:
        out += _varint(1 << 3 | 0) + _varint(int(user_id))
    if action:
        text = action.encode("utf-8")
        out += _varint(2 << 3 | 2) + _varint(len(text)) + text
    if value:
        out += _varint(3 << 3 | 1) + struct.pack("<d", float(value))
    return bytes(out)


def decode_user_event(buf: bytes) -> tuple:
    """``(userId, action, value)``; a field absent or holding its default is
    None. Unknown fields are skipped and the last occurrence wins."""
    pos, seen = 0, {}
    while pos < len(buf):
        key, pos = _read_varint(buf, pos)
        field, wire = key >> 3, key & 7
        if field == 0:
            raise DecodeError("field number 0")
        if wire == 0:
            v, pos = _read_varint(buf, pos)
            if field == 1:
                v &= 0xFFFFFFFF
                seen[1] = v - (1 << 32) if v & 0x80000000 else v
        elif wire == 1:
            if pos + 8 > len(buf):
                raise DecodeError("truncated fixed64")
            if field == 3:
                seen[3] = struct.unpack_from("<d", buf, pos)[0]
            pos += 8
        elif wire == 2:
            n, pos = _read_varint(buf, pos)
            if pos + n > len(buf):
                raise DecodeError("truncated bytes")
            if field == 2:
                try:
                    seen[2] = buf[pos:pos + n].decode("utf-8")
                except UnicodeDecodeError as e:
                    raise DecodeError("bad utf-8") from e
            pos += n
        elif wire == 5:
            if pos + 4 > len(buf):
                raise DecodeError("truncated fixed32")
            pos += 4
        else:
            raise DecodeError(f"wire type {wire}")
    user = seen.get(1) or None
    action = seen.get(2) or None
    value = seen.get(3)
    value = value if value else None
    return user, action, value


# --- Arrow-batched column functions ---------------------------------------------

AVRO_ORDER_TYPE = StructType([StructField("ok", BooleanType()), StructField("order_id", LongType()),
                              StructField("customer_id", LongType()), StructField("amount", DoubleType()),
                              StructField("created_at", StringType())])
USER_EVENT_TYPE = StructType([StructField("ok", BooleanType()), StructField("userId", IntegerType()),
                              StructField("action", StringType()), StructField("value", DoubleType())])


def _structs(kind: StructType, ok: np.ndarray, columns: list[pa.Array]) -> pa.Array:
    """``ok`` and the other fields, which are null in rows that aren't."""
    types = to_arrow_schema(kind).types
    fields = [wire.nulled(c, ~ok).cast(t) for c, t in zip(columns, types[1:], strict=True)]
    return pa.StructArray.from_arrays([pa.array(ok), *fields], kind.names)


@arrow_udf(AVRO_ORDER_TYPE)
def _decode_orders(values: pa.Array) -> pa.Array:
    read = wire.Reader(values)
    rows = np.arange(len(values))
    order, customer, amount, size = read.signed(rows), read.signed(rows), read.doubles(rows), read.signed(rows)
    text = read.texts(rows, size)
    return _structs(AVRO_ORDER_TYPE, read.ok & (read.at == read.end), [pa.array(order), pa.array(customer), pa.array(amount), text])


@arrow_udf(BinaryType())
def _encode_orders(order_id: pa.Array, customer_id: pa.Array, amount: pa.Array, created_at: pa.Array) -> pa.Array:
    null = np.any([c.is_null().to_numpy(zero_copy_only=False) for c in (order_id, customer_id, amount, created_at)], axis=0)
    order, customer, amount = (pc.fill_null(c, 0).to_numpy(zero_copy_only=False) for c in (order_id.cast(pa.int64()), customer_id.cast(pa.int64()), amount.cast(pa.float64())))
    text = pc.fill_null(created_at, "")
    size = pc.binary_length(text).to_numpy(zero_copy_only=False).astype(np.int64)
    return wire.join([wire.signed_parts(order), wire.signed_parts(customer), wire.double_parts(amount), wire.signed_parts(size), text], null)


@arrow_udf(USER_EVENT_TYPE)
def _decode_events(values: pa.Array) -> pa.Array:
    read = wire.Reader(values)
    user, value = np.zeros(len(values), np.int64), np.zeros(len(values))
    action = pa.array([""] * len(values))
    while len(rows := np.flatnonzero(read.ok & (read.at < read.end))):  # the next field of every message
        key = read.varints(rows)
        field, kind = key >> np.uint64(3), key & np.uint64(7)
        read.ok[rows[(field == 0) | ~np.isin(kind, [0, 1, 2, 5])]] = False
        pick = lambda k: read.ok[rows] & (kind == k)
        numbers, doubles, texts = pick(0), pick(1), pick(2)
        number = read.varints(rows[numbers]).astype(np.uint32).view(np.int32)
        user[rows[numbers][field[numbers] == 1]] = number[field[numbers] == 1]
        double = read.doubles(rows[doubles])
        value[rows[doubles][field[doubles] == 3]] = double[field[doubles] == 3]
        size = read.varints(rows[texts])
        size = np.where(size >> np.uint64(62), np.uint64(1 << 62), size).astype(np.int64)  # longer than any message
        named = field[texts] == 2
        if named.any():
            place = rows[texts][named]
            text, where = read.texts(place, size[named]), np.zeros(len(values), bool)
            where[place] = True
            action = pc.replace_with_mask(action, pa.array(where), text)
        read.skip(rows[texts][~named], size[~named])
        read.skip(rows[pick(5)], 4)
    absent = lambda column, empty: wire.nulled(pa.array(column), empty)
    return _structs(USER_EVENT_TYPE, read.ok, [absent(user, user == 0), pc.if_else(pc.equal(action, ""), None, action), absent(value, value == 0)])


@arrow_udf(BinaryType())
def _encode_events(user_id: pa.Array, action: pa.Array, value: pa.Array) -> pa.Array:
    user, value = pc.fill_null(user_id.cast(pa.int64()), 0).to_numpy(zero_copy_only=False), pc.fill_null(value, 0.0).to_numpy(zero_copy_only=False)
    text = pc.fill_null(action, "")
    length = pc.binary_length(text).to_numpy(zero_copy_only=False).astype(np.int64)

    def unless_default(part: tuple[np.ndarray, np.ndarray], given: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return part[0], np.where(given, part[1], 0)

    def key(field: int, kind: int) -> tuple[np.ndarray, np.ndarray]:
        return np.full((len(user), 1), field << 3 | kind, np.uint8), np.ones(len(user), np.int64)

    return wire.join([unless_default(key(1, 0), user != 0), unless_default(wire.varint_parts(user.view(np.uint64)), user != 0),
                      unless_default(key(2, 2), length > 0), unless_default(wire.varint_parts(length), length > 0), text,
                      unless_default(key(3, 1), value != 0), unless_default(wire.double_parts(value), value != 0)])


def decode_orders_avro(value: Column) -> Column:
    """Struct ``ok, order_id, customer_id, amount, created_at`` per message."""
    return _decode_orders(value)


def encode_orders_avro(order_id: Column, customer_id: Column, amount: Column, created_at: Column) -> Column:
    return _encode_orders(order_id, customer_id, amount, created_at)


def decode_user_events(value: Column) -> Column:
    """Struct ``ok, userId, action, value`` per message."""
    return _decode_events(value)


def encode_user_events(user_id: Column, action: Column, value: Column) -> Column:
    """A null value is written as 0.0, which takes no bytes; NaN is written."""
    return _encode_events(user_id, action, F.coalesce(value, F.lit(0.0)))
