"""Building Spark schemas from short column specs without a running session.

``StructType.fromDDL`` needs a live Spark context, which Python workers do
not have; these helpers build the same types directly so schema constants
can be defined at import time anywhere.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
}


def data_type(spec: str) -> T.DataType:
    """The Spark type named by ``spec``: a simple name, ``decimal(p,s)`` or ``array<...>``."""
    spec = spec.strip()
    if spec in _SIMPLE:
        return _SIMPLE[spec]
    dec = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", spec)
    if dec:
        return T.DecimalType(int(dec.group(1)), int(dec.group(2)))
    arr = re.fullmatch(r"array<(.+)>", spec)
    if arr:
        return T.ArrayType(data_type(arr.group(1)))
    raise ValueError(f"unsupported column type: {spec}")


def schema(spec: str) -> T.StructType:
    """A schema from ``"name type, name type, ..."`` (types as in ``data_type``)."""
    fields = []
    depth, start = 0, 0
    parts = []
    for i, ch in enumerate(spec):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(spec[start:i])
            start = i + 1
    parts.append(spec[start:])
    for part in parts:
        name, kind = part.strip().split(None, 1)
        fields.append(T.StructField(name, data_type(kind)))
    return T.StructType(fields)
