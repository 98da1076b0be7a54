"""The music-store warehouse: loads that write the star and report what they did.

A ``Warehouse`` owns six tables under one root folder.  Each load reads its
inputs, computes the table's next state as one plan and writes it with a
swap (or appends a complete batch), then returns counts.  Dimensions are
written before the bridge and facts read them back, which also cuts the
lineage between the steps.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import timestamp_literal
from ..functions.schemas import schema
from ..operators.keys import assign_dense_keys, max_key
from ..operators.scd2 import merge
from ..sources.settled import frees_settled, settled
from ..sources.tables import Table
from . import dimensions as dims
from . import facts as fx
from . import model

TABLE_SCHEMAS = {
    "dim_date": model.DIM_DATE,
    "dim_playlist": model.DIM_PLAYLIST,
    "dim_track": model.DIM_TRACK,
    "dim_customer": model.DIM_CUSTOMER,
    "bridge_playlist_track": model.BRIDGE_PLAYLIST_TRACK,
    "sales": model.SALES,
}
# The order in which tables may be dropped: none goes before those that refer to it.
DROP_ORDER = ("sales", "bridge_playlist_track", "dim_track", "dim_customer", "dim_playlist", "dim_date")
FINISHED_LOADS = schema("step string, load_stamp timestamp_ntz")
STORE_STEP = "store sales"  # how the store's loads are recorded as finished
# A line becomes a fact once its invoice has a date and its track and customer are known.
_LOADABLE = "invoice_ts is not null and tk_track is not null and tk_customer is not null"


@dataclass
class LoadReport:
    """Counts reported by one load."""

    table: str
    counts: dict[str, int] = field(default_factory=dict)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}")

    def ensure_tables(self) -> list[str]:
        """Create every missing warehouse table, empty, with its declared schema; returns those created."""
        created = []
        for name, declared in TABLE_SCHEMAS.items():
            table = self.table(name)
            if not table.exists():
                table.create(declared)
                created.append(name)
        return created

    def reset(self) -> None:
        """Make all tables empty ones with their declared columns, whatever run wrote them; facts go first."""
        for name in (*DROP_ORDER, "store_queue", "finished_loads"):
            self.table(name).drop()
        self.ensure_tables()

    def last_load(self, step: str) -> dt.datetime | None:
        """The stamp of the last source load that a step has applied."""
        table = self.table("finished_loads")
        return table.read().where(F.col("step") == step).agg(F.max("load_stamp")).first()[0] if table.exists() else None

    def finish_load(self, step: str, stamp: dt.datetime) -> None:
        """Record that a step has applied a source load."""
        table = self.table("finished_loads")
        table.append(self.spark.createDataFrame([(step, stamp)], FINISHED_LOADS))

    def forget_loads(self, step: str) -> None:
        """Let a step apply all source loads again."""
        if self.last_load(step) is not None:
            table = self.table("finished_loads")
            table.reload(table.read().where(F.col("step") != step))

    def read(self, name: str) -> DataFrame:
        """A warehouse table; an empty table of the declared schema when never written."""
        table = self.table(name)
        if table.exists():
            return table.read()
        return self.spark.createDataFrame([], TABLE_SCHEMAS[name])

    def _reload(self, name: str, rows: DataFrame) -> int:
        """Replace a table's rows (declared schema kept); returns the rows written."""
        table = self.table(name)
        table.reload(rows, TABLE_SCHEMAS[name])
        return table.last_write_rows

    # -- web refresh ----------------------------------------------------
    def load_dim_date(self, source) -> LoadReport:
        return LoadReport("dim_date", {"rows": self._reload("dim_date", dims.dim_date(source.read("invoice"), model.WEB))})

    def load_dim_playlist(self, source) -> LoadReport:
        return LoadReport("dim_playlist", {"rows": self._reload("dim_playlist", dims.dim_playlist(source.read("playlist")))})

    @frees_settled
    def load_dim_track(self, source, run_date: dt.date, snapshot: DataFrame | None = None) -> LoadReport:
        """Type-2 merge of the latest track rows (or a given snapshot) into the track dimension."""
        if snapshot is None:
            tracks = self.new_or_repriced(dims.latest_tracks(source.read))
            snapshot = dims.track_snapshot(tracks, dims.latest_lookups(source.read))
        return self.merge_track_snapshot(snapshot, run_date)

    def new_or_repriced(self, tracks: DataFrame) -> DataFrame:
        """The track rows that can open a version: those of unknown tracks and of tracks with another price.

        No other row changes the dimension, so only these need their album,
        artist and genre.
        """
        price = F.struct("TRACK_UNITPRICE")  # a missing price is a value too
        active = self.read("dim_track").where("is_active = 1").groupBy(F.col("nk_track_id").alias("track_id"))
        known = active.agg(F.min(price).alias("__least"), F.max(price).alias("__most"))
        same = F.col("__least.TRACK_UNITPRICE").eqNullSafe(F.col("unit_price")) & F.col("__most.TRACK_UNITPRICE").eqNullSafe(
            F.col("unit_price")
        )
        joined = tracks.join(known, "track_id", "left")
        return joined.where(F.col("__least").isNull() | ~same).select(*tracks.columns)

    @frees_settled
    def merge_track_snapshot(self, snapshot: DataFrame, run_date: dt.date) -> LoadReport:
        state = self.read("dim_track")
        before_max, before_closed = 0, 0
        if self.table("dim_track").exists():
            before = state.agg(
                F.coalesce(F.max("tk_track"), F.lit(0)).alias("max_key"),
                F.count_if(F.col("is_active") == 0).alias("closed"),
            ).first()
            before_max, before_closed = int(before["max_key"]), int(before["closed"])
        result = merge(state, snapshot, dims.TRACK_SCD2, run_date, model.OPEN_END, start_key=before_max)
        written = self.table("dim_track").reload(result.state, model.DIM_TRACK)
        counts = written.agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.col("tk_track") > before_max).alias("inserted"),
            F.count_if(F.col("is_active") == 0).alias("closed_total"),
        ).first()
        return LoadReport(
            "dim_track",
            {
                "versions": counts["versions"],
                "inserted": counts["inserted"],
                "closed": counts["closed_total"] - before_closed,
            },
        )

    @frees_settled
    def load_dim_customer(self, source) -> LoadReport:
        rows = dims.dim_customer(source.read("buyer"), source.read("employee"))
        return LoadReport("dim_customer", {"rows": self._reload("dim_customer", rows)})

    def load_bridge(self, source) -> LoadReport:
        rows = dims.bridge_playlist_track(source.read("playlist_track"), self.read("dim_track"))
        return LoadReport("bridge_playlist_track", {"rows": self._reload("bridge_playlist_track", rows)})

    def ensure_sales_columns(self) -> list[str]:
        """Add the channel and unit-price columns to an older fact table."""
        table = self.table("sales")
        if not table.exists():
            return []
        return table.add_columns(model.SALES_LATER_COLUMNS)

    def _checked_lines(self, lines: DataFrame, invoices: DataFrame, leave_out: DataFrame | None = None) -> DataFrame:
        tracks, customers = fx.track_key_map(self.read("dim_track")), fx.customer_key_map(self.read("dim_customer"))
        return fx.keyed_sale_lines(lines, invoices, tracks, customers, leave_out)

    @staticmethod
    def _numbered(checked: DataFrame, loadable: F.Column, start: int = 0) -> DataFrame:
        """The lines with ``tk_sales`` from ``start`` + 1 on by line id; those that cannot be loaded have none.

        Only what the facts are made from is sorted and written, and of the invoice's time the day alone.
        """
        rows = checked.select(*fx.FACT_SOURCE).withColumn("invoice_ts", F.to_date("invoice_ts"))
        return assign_dense_keys(rows, ["invoice_line_id"], "tk_sales", start, among=loadable)

    @staticmethod
    def _facts(numbered: DataFrame, channel_name: str, keep_unit_price: bool = True) -> DataFrame:
        """The fact rows of the lines that have a key."""
        facts = fx.fact_columns(numbered.where("tk_sales is not null"), channel_name, keep_unit_price, "tk_sales")
        return facts.select(*model.SALES.fieldNames())

    def _numbered_web_lines(self, source) -> DataFrame:
        lines = fx.channel_rows(source.read("invoice_line"), model.WEB)
        checked = self._checked_lines(lines, fx.channel_rows(source.read("invoice"), model.WEB))
        return self._numbered(checked, F.expr(_LOADABLE))

    def web_sales(self, source) -> DataFrame:
        """Web fact rows from the operational store, keyed 1..n by line id."""
        return self._facts(self._numbered_web_lines(source), model.CHANNEL_NAMES[model.WEB])

    @frees_settled
    def load_fact_sales_web(self, source) -> LoadReport:
        """Replace every fact (store ones included) with the web facts."""
        self.forget_loads(STORE_STEP)
        self.ensure_sales_columns()
        numbered = self._numbered_web_lines(source)
        candidates = numbered.count()
        loaded = self._reload("sales", self._facts(numbered, model.CHANNEL_NAMES[model.WEB]))
        return LoadReport("sales", {"candidates": candidates, "loaded": loaded, "dropped": candidates - loaded})

    @frees_settled
    def upsert_fact_sales_web(self, source, after: dt.datetime) -> LoadReport:
        """Apply the source rows stamped later than ``after`` to the stored web facts, which keep their keys.

        A load can change a fact through its line or its invoice, and through
        a track or customer that was unknown before or a newer version of the
        track.  Only the lines concerned are joined again; all other facts are
        copied as they are.  The customer dimension must have kept its keys.
        Facts that no longer qualify are removed, and new ones get keys after
        the greatest one.  Applying a load again changes nothing.
        """
        newer, channel = F.col(model.STAMP) > timestamp_literal(after), model.CHANNEL_NAMES[model.WEB]
        lines = fx.channel_rows(source.read("invoice_line"), model.WEB)
        invoices = fx.channel_rows(source.read("invoice"), model.WEB)

        def first_seen(name: str, key: str) -> DataFrame:
            return source.read(name).groupBy(key).agg(F.min(model.STAMP).alias(model.STAMP)).where(newer).select(key)

        changed_invoices = invoices.where(newer).select("invoice_id").unionByName(
            invoices.join(first_seen("buyer", "customer_id"), "customer_id", "left_semi").select("invoice_id")
        )
        versions = self.read("dim_track").select("nk_track_id", "tk_track")
        superseded = versions.join(fx.track_key_map(versions), ["nk_track_id", "tk_track"], "left_anti")
        sales = self.read("sales")
        web = sales.where(F.col("canal_vente") == channel)
        concerned = settled(
            lines.where(newer)
            .select("invoice_line_id")
            .unionByName(lines.join(changed_invoices.distinct(), "invoice_id", "left_semi").select("invoice_line_id"))
            .unionByName(
                lines.join(first_seen("track", "track_id"), "track_id", "left_semi").select("invoice_line_id")
            )
            .unionByName(
                web.join(superseded, "tk_track", "left_semi").select(F.col("nk_invoice_line_id").alias("invoice_line_id"))
            )
            .distinct()
        )
        own_lines = lines.join(concerned, "invoice_line_id", "left_semi")
        own_invoices = invoices.join(own_lines.select("invoice_id").distinct(), "invoice_id", "left_semi")
        checked = self._checked_lines(own_lines, own_invoices)

        line = "nk_invoice_line_id"
        values = [c for c in model.SALES.fieldNames() if c not in ("tk_sales", line)]
        now = fx.fact_columns(checked.where(_LOADABLE), channel).select(line, F.struct(*values).alias("now"))
        ids = concerned.withColumnRenamed("invoice_line_id", line)
        before = web.join(ids, line, "left_semi").select(line, "tk_sales", F.struct(*values).alias("before"))
        merged = settled(before.join(now, line, "full"))
        stored, kept = F.col("before").isNotNull(), F.col("now").isNotNull()
        counts = merged.agg(
            F.count_if(~stored).alias("added"),
            F.count_if(stored & kept & ~F.col("now").eqNullSafe(F.col("before"))).alias("updated"),
            F.count_if(~kept).alias("removed"),
        ).first()
        counts = counts.asDict()
        if any(counts.values()):
            untouched = sales.where(~F.col("canal_vente").eqNullSafe(channel)).unionByName(web.join(ids, line, "left_anti"))
            added = assign_dense_keys(
                merged.where(~stored).select(line, "now"), [line], "tk_sales", max_key(sales, "tk_sales")
            )
            facts = merged.where(stored & kept).select("tk_sales", line, "now.*")
            facts = facts.unionByName(added.select("tk_sales", line, "now.*"))
            self.table("sales").reload(untouched.unionByName(facts), model.SALES)
        return LoadReport("sales", counts)

    def refresh(self, source, run_date: dt.date) -> list[LoadReport]:
        """The whole web refresh: dimensions first, then bridge and facts."""
        return [
            self.load_dim_date(source),
            self.load_dim_playlist(source),
            self.load_dim_track(source, run_date),
            self.load_dim_customer(source),
            self.load_bridge(source),
            self.load_fact_sales_web(source),
        ]

    # -- store integration ----------------------------------------------
    @frees_settled
    def add_dates(self, timestamps: DataFrame, ts_col: str = "invoice_ts") -> LoadReport:
        """Append dates the dimension lacks; dates already present keep their row."""
        rows = dims.date_rows(timestamps, ts_col)
        missing = settled(rows.join(self.read("dim_date").select("InvoiceDate"), "InvoiceDate", "left_anti"))
        added = missing.count()
        if added:
            self.table("dim_date").append(missing)
        return LoadReport("dim_date", {"added": added})

    @frees_settled
    def add_customers(self, source) -> LoadReport:
        """Append customers the dimension lacks; those present keep their row and key, so that facts stay right."""
        stored = self.read("dim_customer")
        rows = dims.dim_customer_rows(source.read("buyer"), source.read("employee")).where("nk_customer_id is not null")
        missing = rows.join(stored.select("nk_customer_id"), "nk_customer_id", "left_anti")
        keyed = assign_dense_keys(missing, ["nk_customer_id"], "tk_customer", max_key(stored, "tk_customer"))
        table = self.table("dim_customer")
        table.append(keyed.select(*model.DIM_CUSTOMER.fieldNames()))
        return LoadReport("dim_customer", {"added": table.last_write_rows})

    def loaded_lines(self, channel_name: str) -> DataFrame:
        """The ids of a channel's lines that are facts already, as ``invoice_line_id``."""
        sales = self.read("sales")
        if "canal_vente" not in sales.columns:  # an older table, from before there were channels
            return sales.limit(0).select(F.col("nk_invoice_line_id").alias("invoice_line_id"))
        own = sales.where(F.col("canal_vente") == channel_name)
        return own.select(F.col("nk_invoice_line_id").alias("invoice_line_id"))

    @frees_settled
    def append_channel_sales(self, sale_lines: DataFrame, channel_name: str) -> LoadReport:
        """Append lines not yet loaded for ``channel_name``; orphans are counted and dropped.

        ``sale_lines`` holds one row per line id with the line, invoice and
        ``invoice_ts`` columns.  Lines whose id is already a fact of this
        channel are not candidates, so a rerun appends nothing.
        """
        self.ensure_sales_columns()
        candidates = sale_lines.select(*fx.SALE_LINE).where(
            F.col("invoice_ts").isNotNull() & F.col("quantity").isNotNull()
        ).join(self.loaded_lines(channel_name), "invoice_line_id", "left_anti")
        keyed = fx.attach_keys(
            candidates,
            fx.track_key_map(self.read("dim_track")),
            fx.customer_key_map(self.read("dim_customer")),
            how="left",
        )
        return self._append_keyed(keyed, channel_name)

    @frees_settled
    def append_logged_sales(self, source, channel: str) -> LoadReport:
        """Append the lines of a source's logs that are not yet loaded for ``channel``, as ``append_channel_sales`` does."""
        self.ensure_sales_columns()
        name = model.CHANNEL_NAMES[channel]
        lines, invoices = (fx.channel_rows(source.read(table), channel) for table in ("invoice_line", "invoice"))
        checked = self._checked_lines(lines, invoices, leave_out=self.loaded_lines(name))
        return self._append_keyed(checked.where("invoice_ts is not null and quantity is not null"), name)

    def _append_keyed(self, candidates: DataFrame, channel_name: str) -> LoadReport:
        """Append the candidates whose track and customer are known, with keys after the greatest one."""
        no_track, no_customer = F.col("tk_track").isNull(), F.col("tk_customer").isNull()
        numbered = self._numbered(candidates, ~no_track & ~no_customer, max_key(self.read("sales"), "tk_sales"))
        tally = numbered.agg(
            F.count(F.lit(1)).alias("candidates"),
            F.count("tk_sales").alias("inserted"),
            F.count_if(no_track | no_customer).alias("orphans"),
            F.count_if(no_track).alias("unknown_track"),
            F.count_if(~no_track & no_customer).alias("unknown_customer"),
        ).first()
        if tally["inserted"]:
            self.table("sales").append(self._facts(numbered, channel_name, keep_unit_price=False))
        return LoadReport("sales", tally.asDict())

    def integrate_store(self, store_invoices: DataFrame, store_sale_lines: DataFrame) -> list[LoadReport]:
        """Add missing store dates, then append store facts.

        ``store_invoices`` carries ``invoice_ts``; ``store_sale_lines`` is
        one row per store line joined to its invoice, with ``invoice_ts``.
        """
        return [
            self.add_dates(store_invoices),
            self.append_channel_sales(store_sale_lines, model.CHANNEL_NAMES[model.STORE]),
        ]

    def integrate_store_logs(self, source) -> list[LoadReport]:
        """``integrate_store`` for store invoices and lines in a source's logs."""
        invoices = fx.channel_rows(source.read("invoice"), model.STORE)
        return [self.add_dates(dims.with_invoice_ts(invoices)), self.append_logged_sales(source, model.STORE)]


def store_inputs_from_ods(source, loaded: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Store invoices and sale lines read from the operational snapshot logs.

    With ``loaded``, the line ids that are facts already, only other lines
    are returned.  They are found from the id columns alone, so the whole
    rows of the log's loaded lines and their invoices are never sorted or joined.
    """
    invoices = fx.channel_rows(source.read("invoice"), model.STORE)
    lines = fx.channel_rows(source.read("invoice_line"), model.STORE)
    dated = dims.with_invoice_ts(invoices)
    if loaded is not None:
        new = lines.select("invoice_line_id", "invoice_id").distinct().join(loaded, "invoice_line_id", "left_anti")
        new = settled(new)
        lines = lines.join(new.select("invoice_line_id").distinct(), "invoice_line_id", "left_semi")
        invoices = invoices.join(new.select("invoice_id").distinct(), "invoice_id", "left_semi")
    return dated, fx.parsed_sale_lines(lines, invoices)
