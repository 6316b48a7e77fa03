"""A plain-Python, character-by-character reading of the landing rules.

Independent of the regex-based Spark implementation; the tests compare both.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re

from starmart.schema import STAGING_FIELDS
from pyspark.sql import types as T

_INT = re.compile(r"-?[0-9]+")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def split_fields(body: str):
    """Fields of a line, or None when the quoting is broken."""
    fields, i, n = [], 0, len(body)
    while True:
        if i < n and body[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None  # never closed
                c = body[i]
                if c == '"':
                    if i + 1 < n and body[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(c)
                i += 1
            fields.append(("q", "".join(buf)))
            if i < n and body[i] != ",":
                return None  # text after the closing quote
        else:
            j = body.find(",", i)
            j = n if j < 0 else j
            fields.append(("u", body[i:j]))
            i = j
        if i >= n:
            return fields
        i += 1  # the comma
        if i == n:
            fields.append(("u", ""))
            return fields


def _typed(kind_text, dtype):
    kind, text = kind_text
    if kind == "u" and text == "":
        return True, None
    if isinstance(dtype, T.StringType):
        return True, text
    if text == "":
        return True, None
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        if not _INT.fullmatch(text):
            return False, None
        v = int(text)
        bits = 63 if isinstance(dtype, T.LongType) else 31
        return (-(2 ** bits) <= v < 2 ** bits), v
    if isinstance(dtype, T.DateType):
        if not _DATE.fullmatch(text):
            return False, None
        try:
            return True, dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
        except ValueError:
            return False, None
    if isinstance(dtype, T.DecimalType):
        m = re.fullmatch(r"-?([0-9]+)(?:\.([0-9]+))?", text)
        if not m or (m.group(2) is not None and len(m.group(2)) > dtype.scale):
            return False, None
        v = decimal.Decimal(text)
        if abs(v) >= decimal.Decimal(10) ** (dtype.precision - dtype.scale):
            return False, None
        return True, v.quantize(decimal.Decimal(1).scaleb(-dtype.scale))
    raise TypeError(dtype)


def classify(line_no: int, line: str):
    """('header'|'blank'|'data', typed row or None)."""
    body = line[:-1] if line.endswith("\r") else line
    if line_no == 1:
        return "header", None
    if body == "":
        return "blank", None
    fields = split_fields(body)
    if fields is None or len(fields) != len(STAGING_FIELDS):
        return "data", None
    row = []
    for f, (_, dtype) in zip(fields, STAGING_FIELDS):
        ok, v = _typed(f, dtype)
        if not ok:
            return "data", None
        row.append(v)
    return "data", tuple(row)
