"""Binary encoding of flat records, as used by the log's framed messages.

A message is a zero byte, the writer-schema ID as 4 big-endian bytes, then the
record body. The body concatenates the fields in schema order:

* ``long`` / ``int`` / enum index: zig-zag variable-length integer;
* ``string``: zig-zag length, then that many UTF-8 bytes;
* ``double``: 8 bytes, little-endian IEEE 754;
* ``boolean``: one byte, 0 or 1.

This module is the per-row helper that runs inside Arrow-batched UDFs on the
executors; Spark does the partitioning, header checks and everything else.
Only the flat record shapes of the ledger are supported: primitive fields and
enums, with ``timestamp-millis`` longs for times.
"""

from __future__ import annotations

import json
import struct
from dataclasses import dataclass

_DOUBLE = struct.Struct("<d")


class BodyError(ValueError):
    """The body does not decode completely under the writer schema."""


@dataclass(frozen=True)
class Field:
    name: str
    kind: str                 # "long", "int", "string", "double", "boolean", "enum"
    symbols: tuple = ()
    default: object = None
    has_default: bool = False


def parse_record_schema(text: str) -> tuple[Field, ...]:
    """Fields of a record schema given as JSON text."""
    doc = json.loads(text)
    if doc.get("type") != "record":
        raise ValueError("only record schemas are supported")
    fields = []
    for f in doc["fields"]:
        t = f["type"]
        symbols = ()
        if isinstance(t, dict):
            kind = t["type"]
            if kind == "enum":
                symbols = tuple(t["symbols"])
        else:
            kind = t
        if kind not in ("long", "int", "string", "double", "boolean", "enum"):
            raise ValueError(f"unsupported field type {kind!r}")
        fields.append(Field(f["name"], kind, symbols, f.get("default"), "default" in f))
    return tuple(fields)


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    n = len(buf)
    while True:
        if pos >= n or shift > 63:
            raise BodyError("truncated or overlong integer")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if b < 0x80:
            return (acc >> 1) ^ -(acc & 1), pos
        shift += 7


def decode_body(buf: bytes, pos: int, fields: tuple[Field, ...]) -> dict:
    """Decode one record body starting at ``pos``; trailing bytes are ignored."""
    out = {}
    n = len(buf)
    for f in fields:
        k = f.kind
        if k in ("long", "int"):
            out[f.name], pos = _read_varint(buf, pos)
        elif k == "enum":
            idx, pos = _read_varint(buf, pos)
            if idx < 0 or idx >= len(f.symbols):
                raise BodyError("enum index out of range")
            out[f.name] = f.symbols[idx]
        elif k == "string":
            size, pos = _read_varint(buf, pos)
            if size < 0 or pos + size > n:
                raise BodyError("truncated string")
            try:
                out[f.name] = bytes(buf[pos:pos + size]).decode("utf-8")
            except UnicodeDecodeError as exc:
                raise BodyError("string is not UTF-8") from exc
            pos += size
        elif k == "double":
            if pos + 8 > n:
                raise BodyError("truncated double")
            out[f.name] = _DOUBLE.unpack_from(buf, pos)[0]
            pos += 8
        elif k == "boolean":
            if pos >= n or buf[pos] > 1:
                raise BodyError("bad boolean")
            out[f.name] = buf[pos] == 1
            pos += 1
    return out


def _write_varint(v: int, out: bytearray) -> None:
    z = (v << 1) ^ (v >> 63)
    z &= (1 << 64) - 1
    while z >= 0x80:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)


def encode_body(values: dict, fields: tuple[Field, ...]) -> bytes:
    """Encode one record body; every field of the schema must have a value."""
    out = bytearray()
    for f in fields:
        v = values[f.name]
        k = f.kind
        if k in ("long", "int"):
            _write_varint(int(v), out)
        elif k == "enum":
            _write_varint(f.symbols.index(v), out)
        elif k == "string":
            raw = v.encode("utf-8")
            _write_varint(len(raw), out)
            out += raw
        elif k == "double":
            out += _DOUBLE.pack(v)
        elif k == "boolean":
            out.append(1 if v else 0)
    return bytes(out)


def frame(schema_id: int, body: bytes) -> bytes:
    """Prefix a body with the zero byte and the 4-byte big-endian schema ID."""
    return b"\x00" + int(schema_id).to_bytes(4, "big") + body
