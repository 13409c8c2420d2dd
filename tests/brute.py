"""Small, independent reference implementations used only by the tests."""

from __future__ import annotations

import json
import struct

import pandas as pd


def varint(buf: bytes, i: int):
    shift = val = 0
    while True:
        if i >= len(buf) or shift > 63:
            return None, i
        b = buf[i]
        i += 1
        val |= (b & 0x7F) << shift
        if not b & 0x80:
            return (val >> 1) ^ -(val & 1), i
        shift += 7


def decode(buf, schemas: dict, subject_ids: set):
    """(reason, record) of one framed message under the given schemas."""
    if buf is None:
        return "null_value", None
    buf = bytes(buf)
    if len(buf) < 5 or buf[0] != 0:
        return "bad_magic", None
    sid = int.from_bytes(buf[1:5], "big")
    if sid not in subject_ids:
        return "unknown_schema", None
    fields = schemas[sid]
    i = 5
    rec = {}
    for name, typ in fields:
        if typ == "enum":
            v, i = varint(buf, i)
            if v is None or not 0 <= v <= 2:
                return "bad_body", None
            rec[name] = ["OPENING", "WITHDRAW", "DEPOSIT"][v]
        elif typ == "long":
            v, i = varint(buf, i)
            if v is None:
                return "bad_body", None
            rec[name] = v
        elif typ == "string":
            n, i = varint(buf, i)
            if n is None or n < 0 or i + n > len(buf):
                return "bad_body", None
            try:
                rec[name] = buf[i:i + n].decode("utf-8")
            except UnicodeDecodeError:
                return "bad_body", None
            i += n
        elif typ == "double":
            if i + 8 > len(buf):
                return "bad_body", None
            rec[name] = struct.unpack("<d", buf[i:i + 8])[0]
            i += 8
        elif typ == "boolean":
            if i >= len(buf) or buf[i] > 1:
                return "bad_body", None
            rec[name] = buf[i] == 1
            i += 1
    return None, rec


def registry(data_dir: str, name: str = "writer_schemas"):
    reg = pd.read_parquet(f"{data_dir}/{name}.parquet")
    schemas, subjects = {}, {}
    for r in reg.itertuples():
        doc = json.loads(r.schema_text)
        fields = []
        for f in doc["fields"]:
            t = f["type"]
            fields.append((f["name"], t["type"] if isinstance(t, dict) else t))
        schemas[int(r.schema_id)] = fields
        subjects.setdefault(r.subject, set()).add(int(r.schema_id))
    return schemas, subjects
