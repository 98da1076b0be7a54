"""Stored tables: catalog tables over Parquet files, addressed by their folder.

A table is an external table of Spark's catalog, so its schema, its columns'
changes and its current files are the catalog's business.  Replacing its rows
writes a folder of its own first and then points the table there, so a write
that stops leaves the old rows in place and readers that have them open keep
them.  Appending is an ``INSERT INTO``, which commits its files together.

The catalog must outlive the session for a table to be found by the next one:
that takes a metastore, as clusters have; a local session's catalog ends with it.
One writer per table is assumed.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folders that this process wrote, oldest first, per table.
_WRITTEN_HERE: dict[str, list[str]] = {}


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Every row and column of a source table, with its stored types."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def hadoop_path(spark: SparkSession, path: str):
    """A path of any store that Spark can reach, and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def conform(
    df: DataFrame, schema: T.StructType, fill_missing: bool = True, defaults: dict | None = None
) -> DataFrame:
    """Match columns by name and cast them to the declared types.

    Columns the rows lack take their default from ``defaults`` (a column
    expression) or else NULL (when ``fill_missing``); a column the rows
    supply keeps its values, explicit NULLs included.  Columns the schema
    lacks are an error, as they would be for an INSERT.
    """
    defaults = {k.lower(): v for k, v in (defaults or {}).items()}
    have = {c.lower(): c for c in df.columns}
    extra = set(have) - {f.name.lower() for f in schema.fields}
    if extra:
        raise ValueError(f"columns not in the declared schema: {sorted(extra)}")
    cols = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        if src is None:
            if f.name.lower() in defaults:
                cols.append(defaults[f.name.lower()].cast(f.dataType).alias(f.name))
                continue
            if not fill_missing:
                raise ValueError(f"missing column {f.name}")
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(src).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class Table:
    """The table whose files lie under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        label = re.sub(r"\W+", "_", self.path.rsplit("/", 1)[-1])
        self.name = f"{label}_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        self.last_write_rows: int | None = None

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    @property
    def schema(self) -> T.StructType:
        return self.read().schema

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _make_current(self, folder: str, schema: T.StructType) -> None:
        """Point the table at a folder."""
        kinds = lambda fields: [(f.name, f.dataType) for f in fields]
        if self.exists() and kinds(self.schema) == kinds(schema):
            quoted = folder.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{quoted}'")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self.spark.catalog.createTable(self.name, path=folder, source="parquet", schema=schema)
        own = _WRITTEN_HERE.setdefault(self.name, [])
        own.append(folder)
        # The state before the current one stays for readers that have it open.
        while len(own) > 2:
            path, file_system = hadoop_path(self.spark, own.pop(0))
            file_system.delete(path, True)

    def _counted(self, rows: DataFrame, write) -> None:
        """Write rows, counting them on the way (no second pass)."""
        seen = Observation(f"written_{uuid.uuid4().hex}")
        write(rows.observe(seen, F.count(F.lit(1)).alias("rows")).write)
        self.last_write_rows = int(seen.get["rows"])

    def replace(self, rows: DataFrame) -> DataFrame:
        """Recreate the table with the incoming rows' schema."""
        folder = f"{self.path}/{uuid.uuid4().hex}"
        self._counted(rows, lambda writer: writer.parquet(folder))
        self._make_current(folder, rows.schema)
        return self.read()

    def reload(self, rows: DataFrame, schema: T.StructType | None = None) -> DataFrame:
        """Replace the rows, keeping the declared schema (cast by column name)."""
        return self.replace(conform(rows, schema or (self.schema if self.exists() else rows.schema)))

    def create(self, schema: T.StructType) -> None:
        """Make the table an empty one with a declared schema."""
        self._make_current(f"{self.path}/{uuid.uuid4().hex}", schema)

    def drop(self) -> None:
        """Take the table out of the catalog; files that another run wrote stay in their folder, unread."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def append(self, rows: DataFrame, defaults: dict | None = None) -> None:
        """Append rows by column name; a missing table is created.

        Columns of the table that the rows omit get their entry of
        ``defaults`` (a column expression) or NULL.
        """
        if not self.exists():
            self.create(rows.schema)
        self._counted(conform(rows, self.schema, defaults=defaults), lambda writer: writer.insertInto(self.name))

    def add_columns(self, fields: Iterable[T.StructField]) -> list[str]:
        """Add columns that are absent; rows already stored read NULL there."""
        have = {name.lower() for name in self.schema.fieldNames()}
        added = [f for f in fields if f.name.lower() not in have]
        if added:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns})")
        return [f.name for f in added]
