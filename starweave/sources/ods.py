"""Where the loads read their source tables from.

``SourceDir`` reads the operational store as Parquet files named after the
tables.  ``OperationalStore`` is a writable store on top of one: snapshots
appended by later runs are kept in a ``Table`` and read together
with the rows of the underlying store, so the existing history is never
copied.  A table rewritten as a whole (for example by a price correction)
is read from its rewritten copy alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import timestamp_literal
from .tables import Table, read_source


class SourceDir:
    """Read-only tables stored as ``<dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return read_source(self.spark, self.path, name)


class AsOf:
    """A source as it was at a load: the rows stamped up to then, or only those before it."""

    def __init__(self, source: SourceDir, load: dt.datetime, included: bool = True):
        self.source, self.load, self.included = source, load, included

    def read(self, name: str) -> DataFrame:
        rows, at = self.source.read(name), timestamp_literal(self.load)
        return rows.where(F.col("date_integration") <= at if self.included else F.col("date_integration") < at)


class OperationalStore:
    """An append-only store of stamped snapshots layered over a base store."""

    def __init__(self, spark: SparkSession, root: str, base: SourceDir | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def table(self, name: str) -> Table:
        """The store's own rows: a rewritten copy, or else what was appended."""
        rewritten = Table(self.spark, f"{self.root}/rewritten/{name}")
        return rewritten if rewritten.exists() else Table(self.spark, f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        own = self.table(name)
        if self.base is None or own.path.endswith(f"/rewritten/{name}"):
            return own.read()
        base = self.base.read(name)
        return base.unionByName(own.read().select(*base.columns)) if own.exists() else base

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows to a table; returns the number appended."""
        table = self.table(name)
        if not table.exists() and self.base is not None:
            rows = rows.select(*self.base.read(name).columns)
        table.append(rows)
        return table.last_write_rows

    def rewrite(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table's full contents (every snapshot) with ``rows``."""
        return Table(self.spark, f"{self.root}/rewritten/{name}").replace(rows)
