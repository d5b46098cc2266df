"""Parts of binary messages, read and written for a whole Arrow batch at once.

A ``Reader`` holds a position in every message. Each call reads the same kind of
part from all messages asked for; a message that doesn't hold it is marked as bad.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


class Reader:
    """``at`` and ``end``: where each message is read next, and where it ends."""

    def __init__(self, messages: pa.Array):
        messages = messages.cast(pa.large_binary())
        _, offsets, data = messages.buffers()
        offsets = np.frombuffer(offsets, np.int64)[messages.offset:messages.offset + len(messages) + 1] if len(messages) else np.zeros(1, np.int64)
        self.data = np.concatenate([np.frombuffer(data or b"", np.uint8), np.zeros(10, np.uint8)])
        self.at, self.end = offsets[:-1].copy(), offsets[1:]
        self.ok = messages.is_valid().to_numpy(zero_copy_only=False)

    def varints(self, rows: np.ndarray, wraps: bool = True) -> np.ndarray:
        """Integers of seven bits a byte. One of over 64 bits is cut to these, or
        bad unless it ``wraps``."""
        value, left = np.zeros(len(rows), np.uint64), np.arange(len(rows))
        for shift in range(0, 70, 7):
            inside = self.at[rows[left]] < self.end[rows[left]]
            self.ok[rows[left[~inside]]] = False
            left = left[inside]
            if not len(left):
                return value
            byte = self.data[self.at[rows[left]]]
            self.at[rows[left]] += 1
            value[left] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            if shift == 63 and not wraps:
                self.ok[rows[left[(byte & 0x7F) > 1]]] = False
            left = left[byte > 0x7F]
        self.ok[rows[left]] = False
        return value

    def signed(self, rows: np.ndarray) -> np.ndarray:
        """Varints whose last bit is the sign."""
        value = self.varints(rows, wraps=False)
        return (value >> np.uint64(1)).view(np.int64) ^ -(value & np.uint64(1)).view(np.int64)

    def skip(self, rows: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Passes ``size`` bytes; returns where they begin. Too large a size, also
        one whose sum would overflow, is bad and passes none."""
        begin = self.at[rows]
        fits = (0 <= np.asarray(size)) & (size <= self.end[rows] - begin)
        self.ok[rows[~fits]] = False
        self.at[rows] += np.where(fits, size, 0)
        return begin

    def doubles(self, rows: np.ndarray) -> np.ndarray:
        begin = np.minimum(self.skip(rows, 8), len(self.data) - 8)
        return self.data[begin[:, None] + np.arange(8)].view("<f8").ravel()

    def texts(self, rows: np.ndarray, size: np.ndarray) -> pa.Array:
        """UTF-8 text of ``size`` bytes; a bad row gets null."""
        begin = self.skip(rows, size)
        size = np.where(self.ok[rows], size, 0)
        ends = np.concatenate([[0], np.cumsum(size)])
        place = np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])
        raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(self.data[place])])
        valid = is_text(raw)
        self.ok[rows[~valid]] = False
        return nulled(raw, ~self.ok[rows]).cast(pa.string())


def nulled(values: pa.Array, where: np.ndarray) -> pa.Array:
    """``values`` with null in some places."""
    return values.take(pa.array(np.arange(len(values)), mask=where))


def is_text(raw: pa.Array) -> np.ndarray:
    """Which values are UTF-8: all at once, or by halves down to those that aren't."""
    try:
        raw.cast(pa.large_string())
        return np.ones(len(raw), bool)
    except pa.ArrowInvalid:
        half = len(raw) // 2
        return np.concatenate([is_text(raw[:half]), is_text(raw[half:])]) if half else np.zeros(1, bool)


def varint_parts(value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each integer's bytes, a row of ten, and how many of them count."""
    rest = value.astype(np.uint64)[:, None] >> np.arange(0, 70, 7, dtype=np.uint64).clip(max=63)
    rest[:, 9] = value.astype(np.uint64) >> np.uint64(63)
    size = np.maximum((rest != 0).sum(1), 1)
    return (rest & np.uint64(0x7F)).astype(np.uint8) | np.where(np.arange(10) < size[:, None] - 1, 0x80, 0).astype(np.uint8), size


def signed_parts(value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The form that :meth:`Reader.signed` reads."""
    return varint_parts(((value << 1) ^ (value >> 63)).view(np.uint64))


def double_parts(value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.ascontiguousarray(value, "<f8").view(np.uint8).reshape(-1, 8), np.full(len(value), 8)


def join(parts: list[tuple[np.ndarray, np.ndarray] | pa.Array], null: np.ndarray | None = None) -> pa.Array:
    """Messages from parts: bytes in rows with the number that count, or texts."""
    texts = [p.cast(pa.large_binary()) if isinstance(p, pa.Array) else None for p in parts]
    starts = [None if t is None else np.frombuffer(t.buffers()[1], np.int64)[t.offset:t.offset + len(t) + 1] for t in texts]
    sizes = [p[1] if s is None else np.diff(s) for p, s in zip(parts, starts, strict=True)]
    ends = np.concatenate([[0], np.cumsum(np.sum(sizes, axis=0))]).astype(np.int64)
    out, at = np.zeros(ends[-1], np.uint8), ends[:-1].copy()
    for part, text, start, size in zip(parts, texts, starts, sizes, strict=True):
        row = np.repeat(np.arange(len(size)), size)
        within = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        out[at[row] + within] = part[0][row, within] if text is None else np.frombuffer(text.buffers()[2] or b"", np.uint8)[start[row] + within]
        at += size
    messages = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(out)])
    return (messages if null is None else nulled(messages, null)).cast(pa.binary())
