"""Warehouse load jobs: each builds (part of) the star in a fresh folder and returns a table.

Every job reads the operational store at ``source_dir``, writes its tables
under a new folder of the session's shared checkpoint folder, and returns
the written table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import timestamp_literal
from ..operators.dedupe import latest_per_key
from ..operators.stretches import compact_copies
from ..plans import dimensions as dims
from ..plans import layers
from ..plans import model
from ..plans import store_queue
from ..plans.layered import STAR_TABLES, LayeredWarehouse
from ..plans.warehouse import Warehouse, store_inputs_from_ods
from ..session import new_run_dir
from ..sources.ods import AsOf, OperationalStore, SourceDir
from ..sources.tables import Table
from .common import RUN_DATE, RUN_TS, prepare, two_channel_star, web_star


def _fresh(spark: SparkSession, source_dir: str, label: str = "warehouse") -> tuple[Warehouse, SourceDir]:
    prepare(spark)
    return Warehouse(spark, new_run_dir(spark, label)), SourceDir(spark, source_dir)


def dim_date_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension from web invoices."""
    warehouse, src = _fresh(spark, source_dir)
    warehouse.load_dim_date(src)
    return warehouse.read("dim_date")


def dim_playlist_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The playlist dimension: latest name of every playlist."""
    warehouse, src = _fresh(spark, source_dir)
    warehouse.load_dim_playlist(src)
    return warehouse.read("dim_playlist")


def dim_track_scd2_load(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """First load of the type-2 track dimension."""
    warehouse, src = _fresh(spark, source_dir)
    warehouse.load_dim_track(src, run_date)
    return warehouse.read("dim_track")


def dim_customer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension with support employees; keys renumbered by customer id."""
    warehouse, src = _fresh(spark, source_dir)
    warehouse.load_dim_customer(src)
    return warehouse.read("dim_customer")


def bridge_playlist_track_load(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The playlist-track bridge over every version of the first track load."""
    warehouse, src = _fresh(spark, source_dir)
    warehouse.load_dim_track(src, run_date)
    warehouse.load_bridge(src)
    return warehouse.read("bridge_playlist_track")


def fact_sales_web_load(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The web sales facts, keyed against freshly loaded track and customer dimensions."""
    warehouse, src = _fresh(spark, source_dir)
    warehouse.load_dim_track(src, run_date)
    warehouse.load_dim_customer(src)
    warehouse.load_fact_sales_web(src)
    return warehouse.read("sales")


def warehouse_refresh(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The whole web refresh; returns the fact table."""
    return web_star(spark, source_dir, run_date).read("sales")


def dim_date_store_increment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The web date dimension with the store's missing dates appended."""
    warehouse, src = _fresh(spark, source_dir)
    warehouse.load_dim_date(src)
    invoices, _ = store_inputs_from_ods(src)
    warehouse.add_dates(invoices)
    return warehouse.read("dim_date")


def fact_sales_store_increment(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Store facts appended after the web facts; returns the appended rows."""
    warehouse, src = _fresh(spark, source_dir)
    warehouse.load_dim_track(src, run_date)
    warehouse.load_dim_customer(src)
    warehouse.load_fact_sales_web(src)
    warehouse.append_logged_sales(src, model.STORE)
    return warehouse.read("sales").where(F.col("canal_vente") == model.CHANNEL_NAMES[model.STORE])


def warehouse_integrate_store(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The two-channel fact table: web refresh, then store dates and facts."""
    return two_channel_star(spark, source_dir, run_date).read("sales")


def refresh_after_repeat_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh, append an identical snapshot to the operational store, refresh again."""
    prepare(spark)
    root = new_run_dir(spark, "repeat-snapshot")
    base = SourceDir(spark, source_dir)
    ods = OperationalStore(spark, f"{root}/ods", base=base)
    warehouse = Warehouse(spark, f"{root}/warehouse")
    warehouse.refresh(ods, RUN_DATE)
    staging_root = f"{root}/staging"
    layers.stage_web_sources(ods.read, spark, staging_root)
    layers.ods_append_snapshot(lambda name: _staged_table(spark, staging_root, name), ods, RUN_TS)
    warehouse.refresh(ods, RUN_DATE + dt.timedelta(days=1))
    return warehouse.read("sales")


def _staged_table(spark: SparkSession, staging_root: str, name: str) -> DataFrame:
    return Table(spark, f"{staging_root}/{name}").read()


def update_latest_rows(df: DataFrame, key: str, ids: list[int], values: dict, stamp: str = model.STAMP) -> DataFrame:
    """Set columns on the latest row of each listed key; every other row is unchanged."""
    latest = df.groupBy(key).agg(F.max(stamp).alias("__latest"))
    marked = df.join(latest, key, "left")
    hit = F.col(key).isin(ids) & (F.col(stamp) == F.col("__latest"))
    out = marked
    for name, value in values.items():
        out = out.withColumn(name, F.when(hit, F.lit(value).cast(df.schema[name].dataType)).otherwise(F.col(name)))
    return out.select(*df.columns)


# Demonstration price change: 48 track ids set to one price.
PRICE_CHANGE_TRACKS = list(range(100, 148))
PRICE_CHANGE_VALUE = "0.49"


def track_price_update(
    spark: SparkSession,
    source_dir: str,
    track_ids: list[int] | None = None,
    new_price: str = PRICE_CHANGE_VALUE,
    first_date: dt.date = RUN_DATE,
    change_date: dt.date = RUN_DATE + dt.timedelta(days=1),
) -> DataFrame:
    """First track load, a price change in the operational store, then a type-2 refresh."""
    prepare(spark)
    ids = PRICE_CHANGE_TRACKS if track_ids is None else track_ids
    root = new_run_dir(spark, "price-update")
    ods = OperationalStore(spark, f"{root}/ods", base=SourceDir(spark, source_dir))
    warehouse = Warehouse(spark, f"{root}/warehouse")
    warehouse.load_dim_track(ods, first_date)
    changed = update_latest_rows(ods.read("track"), "track_id", ids, {"unit_price": new_price})
    ods.rewrite("track", changed)
    warehouse.load_dim_track(ods, change_date)
    return warehouse.read("dim_track")


def replay_track_history(spark: SparkSession, read, warehouse: Warehouse) -> list:
    """Apply every track load in stamp order to the type-2 track dimension."""
    tracks = read("track")
    stamps = [r[0] for r in tracks.select(model.STAMP).distinct().orderBy(model.STAMP).collect()]
    reports = []
    for stamp in stamps:
        at = timestamp_literal(stamp)
        # Placed by track before repeats are dropped, so that the rows move once to meet their active version.
        snapshot_rows = tracks.where(F.col(model.STAMP) == at).repartition("track_id").distinct()
        snapshot = dims.track_snapshot(warehouse.new_or_repriced(snapshot_rows), dims.latest_lookups(read, up_to=at))
        reports.append(warehouse.merge_track_snapshot(snapshot, stamp.date()))
    return reports


def dim_track_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full type-2 price history of tracks, replaying every load in order."""
    warehouse, src = _fresh(spark, source_dir, "track-history")
    replay_track_history(spark, src.read, warehouse)
    return warehouse.read("dim_track")


def warehouse_full_build(
    spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Stage and snapshot the web channel, refresh the star, then stage and integrate the store."""
    prepare(spark)
    source = SourceDir(spark, source_dir)
    build = LayeredWarehouse(spark, new_run_dir(spark, "full-build"), base=source)
    build.load(source, run_ts, run_date)
    return build.warehouse.read("sales")


def warehouse_replay_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source load taken through all layers in turn; returns the rows of each table after each load."""
    prepare(spark)
    build = LayeredWarehouse(spark, new_run_dir(spark, "replay"))
    build.replay(SourceDir(spark, source_dir))
    return build.counts()


def warehouse_reset(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """A two-channel warehouse with track history, reset to empty tables and built anew; returns the table sizes."""
    star, source = two_channel_star(spark, source_dir, run_date), SourceDir(spark, source_dir)
    star.table("dim_track").drop()
    replay_track_history(spark, source.read, star)
    star.load_bridge(source)

    def sizes() -> dict[str, int]:
        return {name: star.read(table).count() for name, table in STAR_TABLES.items()}

    before = sizes()
    star.reset()
    emptied = sizes()
    star.refresh(source, run_date)
    after = sizes()
    keys = {"Dim_TRACK": "tk_track", "Dim_CUSTOMER": "tk_customer", "SALES": "tk_sales"}
    greatest = {name: star.read(STAR_TABLES[name]).agg(F.max(key)).first()[0] for name, key in keys.items()}
    rows = [(name, before[name], emptied[name], after[name], greatest.get(name)) for name in STAR_TABLES]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_reset bigint, rows_after bigint, max_key bigint"
    )


def fact_sales_web_upsert(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The web facts of all loads but the last, brought up to date with the last one."""
    warehouse, source = _fresh(spark, source_dir)
    warehouse.load_dim_track(source, run_date)
    warehouse.load_dim_customer(source)
    web = F.col("source_system") == model.WEB
    stamps = [source.read(name).where(web).agg(F.max(model.STAMP)).first()[0] for name in ("invoice", "invoice_line")]
    last = max(filter(None, stamps), default=dt.datetime.max)
    warehouse.load_fact_sales_web(AsOf(source, last, included=False))
    warehouse.upsert_fact_sales_web(source, after=last - dt.timedelta(microseconds=1))
    return warehouse.read("sales")


def store_orphan_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store sales loaded one source load at a time; returns the lines that had to wait for a track or customer."""
    warehouse, source = _fresh(spark, source_dir, "store-queue")
    warehouse.ensure_tables()
    for load in store_queue.source_loads(source):
        known = AsOf(source, load)
        warehouse.load_dim_track(known, load.date())
        warehouse.add_customers(known)
        store_queue.load_store_sales(warehouse, source, load)
    return store_queue.waiting_lines(warehouse)


def bridge_after_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The playlist-track bridge over every version of the replayed track history."""
    warehouse, source = _fresh(spark, source_dir, "track-history")
    replay_track_history(spark, source.read, warehouse)
    warehouse.load_bridge(source)
    return warehouse.read("bridge_playlist_track")


def ods_compact_track_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The track log with one row per unchanged stretch of loads, written and read back."""
    prepare(spark)
    compacted = Table(spark, f"{new_run_dir(spark, 'compact')}/track")
    return compacted.replace(compact_copies(SourceDir(spark, source_dir).read("track")))


def latest_tracks_before_last_load(read) -> tuple[DataFrame, DataFrame]:
    """Latest track rows before the last load, and the rows of the last load."""
    tracks = read("track")
    last = tracks.agg(F.max(model.STAMP)).first()[0]
    at = timestamp_literal(last)
    before = latest_per_key(tracks.where(F.col(model.STAMP) < at), ["track_id"])
    return before, tracks.where(F.col(model.STAMP) == at).distinct()
