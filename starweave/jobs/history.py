"""Type-2 history jobs: the steps of one merge, and views of a replayed history.

The step jobs share one scenario: the track dimension as first loaded from
every load before the last, and the last load as the incoming snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import timestamp_literal
from ..operators import scd2
from ..plans import dimensions as dims
from ..plans import facts as fx
from ..plans import model
from ..plans.warehouse import Warehouse
from ..session import new_run_dir
from ..sources.ods import SourceDir
from ..sources.settled import settled
from .common import RUN_DATE, prepare, two_channel_star
from .loads import latest_tracks_before_last_load, replay_track_history

PRIOR_DATE = RUN_DATE
SNAPSHOT_DATE = RUN_DATE + dt.timedelta(days=1)


def prior_state_and_snapshot(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The dimension first loaded from the loads before the last, and the last load's snapshot."""
    prepare(spark)
    src = SourceDir(spark, source_dir)
    lookups = dims.latest_lookups(src.read)
    before, last = latest_tracks_before_last_load(src.read)
    prior = dims.first_track_versions(dims.track_snapshot(before, lookups), PRIOR_DATE).checkpoint(eager=True)
    snapshot = dims.track_snapshot(last, lookups)
    return prior, snapshot


def _compared(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    prior, snapshot = prior_state_and_snapshot(spark, source_dir)
    return prior, scd2.compare_to_active(snapshot, prior, dims.TRACK_SCD2, extra_old=("TRACK_Name",))


def scd2_initial_load(spark: SparkSession, source_dir: str, run_date: dt.date = dt.date(2024, 1, 15)) -> DataFrame:
    """Open versions for the tracks of the first load, against an empty dimension."""
    prepare(spark)
    src = SourceDir(spark, source_dir)
    tracks = src.read("track")
    first = tracks.agg(F.min(model.STAMP)).first()[0]
    at = timestamp_literal(first)
    snapshot = dims.track_snapshot(tracks.where(F.col(model.STAMP) == at).distinct(), dims.latest_lookups(src.read, up_to=at))
    empty = spark.createDataFrame([], model.DIM_TRACK)
    return scd2.merge(empty, snapshot, dims.TRACK_SCD2, run_date, model.OPEN_END).state


def scd2_classify_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot tracks counted by status against the active versions, plus active tracks absent."""
    prior, compared = _compared(spark, source_dir)
    statuses = compared.groupBy("status").agg(F.count(F.lit(1)).alias("tracks"))
    absent = (
        prior.where(F.col("is_active") == 1)
        .join(compared.select("nk_track_id"), "nk_track_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("tracks"))
        .select(F.lit("absent").alias("status"), "tracks")
    )
    every = spark.createDataFrame([(s,) for s in (scd2.NEW, scd2.CHANGED, scd2.UNCHANGED, "absent")], "status string")
    return every.join(statuses.unionByName(absent), "status", "left").select(
        "status", F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks")
    )


def scd2_expire_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prior dimension with the versions of repriced tracks closed."""
    prior, compared = _compared(spark, source_dir)
    closing = compared.where(F.col("status") == scd2.CHANGED).select(F.col("tk_track_dwh").alias("tk_track"))
    return scd2.expire(prior, closing, dims.TRACK_SCD2, SNAPSHOT_DATE)


def scd2_insert_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open versions a merge inserts: new tracks first, then repriced ones."""
    prior, snapshot = prior_state_and_snapshot(spark, source_dir)
    return scd2.merge(prior, snapshot, dims.TRACK_SCD2, SNAPSHOT_DATE, model.OPEN_END).inserted


def split_matched_unmatched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot tracks left-matched to their active version."""
    _, compared = _compared(spark, source_dir)
    return compared.select(
        F.col("nk_track_id").alias("track_id"),
        F.col("TRACK_UNITPRICE").alias("unit_price"),
        F.col("tk_track_dwh").alias("tk_track"),
        F.col("tk_track_dwh").isNotNull().alias("matched"),
    )


def compare_snapshot_to_active(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot tracks beside their active version's values, with a status."""
    _, compared = _compared(spark, source_dir)
    return compared.select(
        F.col("nk_track_id").alias("track_id"),
        F.col("TRACK_UNITPRICE").alias("unit_price"),
        F.col("TRACK_Name").alias("name"),
        "tk_track_dwh",
        F.col("TRACK_UNITPRICE_dwh").alias("unit_price_dwh"),
        F.col("TRACK_Name_dwh").alias("name_dwh"),
        "status",
    )


def filter_changed_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched snapshot tracks whose price differs NULL-safely from the active version."""
    _, compared = _compared(spark, source_dir)
    return compared.where(F.col("status") == scd2.CHANGED).select(
        F.col("nk_track_id").alias("track_id"),
        F.col("tk_track_dwh").alias("tk_track"),
        F.col("TRACK_UNITPRICE_dwh").alias("old_price"),
        F.col("TRACK_UNITPRICE").alias("new_price"),
    )


def union_new_and_changed(spark: SparkSession, source_dir: str) -> DataFrame:
    """New snapshot tracks stacked over changed ones, duplicates kept."""
    _, compared = _compared(spark, source_dir)
    cols = [F.col("nk_track_id").alias("track_id"), F.col("TRACK_UNITPRICE").alias("unit_price"), "status"]
    new = compared.where(F.col("status") == scd2.NEW).select(*cols)
    changed = compared.where(F.col("status") == scd2.CHANGED).select(*cols)
    return new.unionByName(changed)


def replayed_history(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    warehouse = Warehouse(spark, new_run_dir(spark, "track-history"))
    replay_track_history(spark, SourceDir(spark, source_dir).read, warehouse)
    return warehouse.read("dim_track")


def filter_active_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The active version of every track after replaying the history."""
    versions = replayed_history(spark, source_dir)
    return versions.where(F.col("is_active") == 1).select("tk_track", "nk_track_id", "TRACK_UNITPRICE", "start_date")


def price_history(versions: DataFrame) -> DataFrame:
    """Per track: version count, first and current price, ordered prices, date of the last change."""
    entry = F.struct("start_date", "tk_track", "TRACK_UNITPRICE", "is_active")
    per_track = versions.groupBy("nk_track_id").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.sort_array(F.collect_list(entry)).alias("__hist"),
        F.max_by(F.struct("TRACK_UNITPRICE", "start_date"), F.struct("is_active", "tk_track")).alias("__active"),
    )
    return per_track.select(
        "nk_track_id",
        "versions",
        F.col("__hist")[0]["TRACK_UNITPRICE"].alias("first_price"),
        F.col("__active.TRACK_UNITPRICE").alias("current_price"),
        F.transform("__hist", lambda e: e["TRACK_UNITPRICE"]).alias("prices"),
        F.col("__active.start_date").alias("changed_on"),
    )


def track_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each track's price history from the replayed type-2 dimension."""
    return price_history(replayed_history(spark, source_dir))


def join_all_track_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Playlist memberships joined to every version of their tracks."""
    versions = replayed_history(spark, source_dir).select(
        F.col("nk_track_id").alias("track_id"), "tk_track", "is_active"
    )
    pairs = dims.membership_pairs(SourceDir(spark, source_dir).read("playlist_track"))
    return pairs.join(versions, "track_id", "inner").select("playlist_id", "track_id", "tk_track", "is_active")


def lookup_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest lines with track and customer surrogate keys; lines missing either are dropped."""
    versions = replayed_history(spark, source_dir)
    src = SourceDir(spark, source_dir)
    customers = dims.dim_customer(src.read("buyer"), src.read("employee"))
    lines = fx.join_lines_to_invoices(
        fx.latest_lines(src.read("invoice_line")), fx.latest_invoices(src.read("invoice")), header=("customer_id",)
    )
    tracks = fx.track_key_map(versions)
    keyed = lines.join(tracks, lines["track_id"] == tracks["nk_track_id"], "inner")
    cust = fx.customer_key_map(customers)
    keyed = keyed.join(cust, keyed["customer_id"] == cust["nk_customer_id"], "inner")
    return keyed.select("source_system", "invoice_line_id", "tk_track", "tk_customer")


def version_valid_on(facts: DataFrame, sold: DataFrame, versions: DataFrame) -> DataFrame:
    """Facts with their track and its version valid on their date (``start <= date < end``).

    ``sold`` names the track of every key that the facts hold.  A sale that no
    version is valid for takes the earliest one.  A track's few versions are put
    in one sorted list and given to the keys first, so the facts are joined
    once.  The lists are written down for that, as Spark divides a frequent
    track's facts among tasks only where nothing is left to compute beside them.
    """
    version = F.struct("start_date", "tk_track", F.col("TRACK_UNITPRICE").alias("list_price"), "end_date")
    lists = versions.groupBy("nk_track_id").agg(F.sort_array(F.collect_list(version)).alias("__versions"))
    listed = settled(sold.select("tk_track", "nk_track_id").join(lists, "nk_track_id", "left"))
    valid = F.filter("__versions", lambda v: (v["start_date"] <= F.col("date_")) & (F.col("date_") < v["end_date"]))
    picked = F.coalesce(F.get(valid, F.lit(0)), F.get("__versions", F.lit(0)))
    return (
        facts.join(listed, "tk_track", "left")
        .withColumn("__picked", picked)
        .withColumns({"valid_tk_track": F.col("__picked.tk_track"), "list_price": F.col("__picked.list_price")})
        .drop("__versions", "__picked")
    )


def sales_at_valid_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact matched to the track version valid on its sale date, paid versus list price."""
    star = two_channel_star(spark, source_dir)
    versions = replayed_history(spark, source_dir)
    paid = F.when(F.col("QUANTITY").isNull() | (F.col("QUANTITY") == 0), F.lit(None)).otherwise(
        F.col("AMOUNT") / F.col("QUANTITY")
    )
    return version_valid_on(star.read("sales"), star.read("dim_track"), versions).select(
        "tk_sales",
        "canal_vente",
        "nk_track_id",
        "valid_tk_track",
        "list_price",
        paid.cast("decimal(10,2)").alias("paid_price"),
    )
