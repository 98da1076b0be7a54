"""All layers of the warehouse, kept between runs and brought up to date load by load.

A source load goes through the web staging area, the web operational store,
the star, the store staging area and the store's operational copy, and ends in
the star again with the store's sales.  Each finished layer is recorded with
the rows of its tables; a run that stopped goes on with the first layer that is
not.  The steps in between can be repeated without harm.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import timestamp_literal
from ..functions.schemas import schema
from ..sources.ods import AsOf, OperationalStore
from ..sources.settled import frees_settled
from ..sources.tables import Table
from . import layers, model
from .warehouse import Warehouse

STORE_TABLES = ("invoice", "invoice_line")
# The warehouse's tables by the names that reports use.
STAR_TABLES = {
    "Dim_DATE_": "dim_date",
    "Dim_PLAYLIST": "dim_playlist",
    "Dim_TRACK": "dim_track",
    "Dim_CUSTOMER": "dim_customer",
    "BR_PLAYLIST_TRACK": "bridge_playlist_track",
    "SALES": "sales",
}
_COUNTS = schema("load_stamp timestamp_ntz, layer string, table_name string, rows bigint")


class LayeredWarehouse:
    """The five layers under one root folder; ``base`` is a store that the web operational store continues."""

    def __init__(self, spark: SparkSession, root: str, base=None):
        self.spark, self.root = spark, root.rstrip("/")
        self.ods = OperationalStore(spark, f"{self.root}/ods/web", base=base)
        self.warehouse = Warehouse(spark, f"{self.root}/warehouse")
        self._counts = self._table("layer_counts")

    def _table(self, path: str) -> Table:
        return Table(self.spark, f"{self.root}/{path}")

    def counts(self) -> DataFrame:
        """Rows of every table after each load: load_stamp, layer, table_name, rows."""
        return self._counts.read() if self._counts.exists() else self.spark.createDataFrame([], _COUNTS)

    def _finish(self, layer: str, load: dt.datetime, tables: dict[str, DataFrame]) -> None:
        rows = [(load, layer, name, rows.count()) for name, rows in tables.items()]
        self._counts.append(self.spark.createDataFrame(rows, _COUNTS))

    def _append_snapshot(self, load: dt.datetime) -> None:
        """Append the staged web tables to the operational store, but for those that a stopped run has appended."""

        def staged(name: str) -> DataFrame:
            rows, own = self._table(f"staging/web/{name}").read(), self.ods.table(name)
            there = own.exists() and not own.read().where(F.col(model.STAMP) == timestamp_literal(load)).isEmpty()
            return rows.limit(0) if there else rows

        layers.ods_append_snapshot(staged, self.ods, load)

    @frees_settled
    def load(self, source, load: dt.datetime, run_date: dt.date) -> None:
        """Take a source load through all layers that have not finished it."""
        done = {row["layer"] for row in self.counts().where(F.col("load_stamp") == timestamp_literal(load)).collect()}
        if "DWH" in done:
            return
        if "DSA" not in done:
            layers.stage_web_sources(source.read, self.spark, f"{self.root}/staging/web")
            self._finish("DSA", load, {name: self._table(f"staging/web/{name}").read() for name in model.SOURCE_TABLES})
        if "ODS" not in done:
            self._append_snapshot(load)
            self._finish("ODS", load, {name: self.ods.table(name).read() for name in model.SOURCE_TABLES})
        self.warehouse.refresh(self.ods, run_date)
        if "DSA_magasin" not in done:
            layers.stage_store_sources(
                source.read("invoice"), source.read("invoice_line"), self.spark, f"{self.root}/staging/store"
            )
            self._finish("DSA_magasin", load, {name: self._table(f"staging/store/{name}").read() for name in STORE_TABLES})
        if "ODS_magasin" not in done:
            staged = (self._table(f"staging/store/{name}").read() for name in STORE_TABLES)
            copies = layers.ods_reload_store_snapshot(*staged, self.spark, f"{self.root}/ods/store", load)
            self._finish("ODS_magasin", load, dict(zip(STORE_TABLES, copies)))
        copies = (self._table(f"ods/store/{name}").read() for name in STORE_TABLES)
        self.warehouse.integrate_store(*layers.store_inputs_from_staged(*copies))
        self._finish("DWH", load, {name: self.warehouse.read(table) for name, table in STAR_TABLES.items()})

    def replay(self, source) -> None:
        """Apply every load of a source in turn, each to the source as it was then."""
        stamps = None
        for name in model.SOURCE_TABLES:
            own = source.read(name).select(model.STAMP)
            stamps = own if stamps is None else stamps.unionByName(own)
        for row in stamps.dropna().distinct().orderBy(model.STAMP).collect():
            self.load(AsOf(source, row[0]), row[0], row[0].date())
