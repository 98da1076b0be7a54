"""Continuous loads with Structured Streaming.

Sources are streaming DataFrames over landing folders where each load of a
snapshot log arrives whole, as a folder of any number of files (``land_load``).  Sinks are file sinks or
``foreachBatch`` writers with a checkpoint location, so a restarted query
resumes from its last committed batch and emits nothing twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions.dates import parse_timestamp, timestamp_literal
from ..functions.money import line_amount
from ..functions.schemas import schema
from ..plans import dimensions as dims
from ..plans import model
from ..plans.warehouse import Warehouse
from ..sources.tables import hadoop_path
from .revenue_state import DELTA_COLUMNS, INVOICE_BLOCK, revenue_state_step


def land_load(rows: DataFrame, landing: str, name: str) -> None:
    """Add one load to a landing folder; it is written aside and appears whole, by one rename."""
    aside = f"{landing}/_{name}"
    rows.write.parquet(aside)
    source, file_system = hadoop_path(rows.sparkSession, aside)
    if not file_system.rename(source, hadoop_path(rows.sparkSession, f"{landing}/{name}")[0]):
        raise OSError(f"cannot move {aside} to {landing}/{name}")


def read_landing(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream over a landing folder's loads; a batch takes all that has landed, or at most ``files_per_batch`` files."""
    stream = spark.readStream.schema(schema)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available, then stop (for scheduled, batch-like runs)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def run_load_by_load(start: Callable[[], StreamingQuery], landings: Iterable[Callable[[], None]]) -> None:
    """Land loads one after another, each when the stream has taken all before it, then stop.

    A load is one batch, however many files it has.  The stream starts when the first load is there.
    """
    query = None
    try:
        for land in landings:
            land()
            query = query or start()
            query.processAllAvailable()
    finally:
        if query:
            query.stop()


# -- validation -------------------------------------------------------------

def line_rules() -> list[tuple[str, F.Column]]:
    """Rules a streamed invoice line must pass, in the order they are reported."""
    return [
        ("track_id_null", F.col("track_id").isNull()),
        ("unit_price_null", F.col("unit_price").isNull()),
        ("quantity_null", F.col("quantity").isNull()),
        ("quantity_below_1", F.col("quantity") < 1),
        ("unit_price_negative", F.col("unit_price") < 0),
    ]


def first_failed_rule() -> F.Column:
    out = F.lit(None).cast("string")
    for name, cond in reversed(line_rules()):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def validate_invoice_lines(
    lines: DataFrame, good_path: str, bad_path: str, checkpoint_root: str
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append good lines to the operational store and bad ones, with their rule, to a quarantine."""
    checked = lines.withColumn("failed_rule", first_failed_rule())
    good = (
        checked.where(F.col("failed_rule").isNull())
        .drop("failed_rule")
        .writeStream.format("parquet")
        .option("path", good_path)
        .option("checkpointLocation", f"{checkpoint_root}/good")
        .outputMode("append")
        .start()
    )
    bad = (
        checked.where(F.col("failed_rule").isNotNull())
        .writeStream.format("parquet")
        .option("path", bad_path)
        .option("checkpointLocation", f"{checkpoint_root}/bad")
        .outputMode("append")
        .start()
    )
    return good, bad


# -- store sales ------------------------------------------------------------


def store_sales_stream(
    lines: DataFrame, invoices: DataFrame, tracks: DataFrame, buyers: DataFrame, channel_name: str = "magasin"
) -> DataFrame:
    """One sale per store line once its invoice is known; first arrivals win.

    Each id keeps the first row that arrives (later corrections are ignored)
    by streaming de-duplication.  Which of two loads in one batch comes first
    is not defined, so land a load when the one before is through
    (``run_load_by_load``); lines and invoices meet in a stream-stream join that waits for whichever side comes later.  Known tracks and
    customers are static lookups.
    """
    store_lines = lines.where(F.col("source_system") == model.STORE).dropDuplicates(["invoice_line_id"])
    store_invoices = (
        invoices.where(F.col("source_system") == model.STORE)
        .dropDuplicates(["invoice_id"])
        .select(
            F.col("invoice_id").alias("inv_id"),
            "customer_id",
            parse_timestamp("invoice_date").alias("invoice_ts"),
        )
    )
    joined = store_lines.join(store_invoices, store_lines["invoice_id"] == store_invoices["inv_id"], "inner")
    known_tracks = tracks.select(F.col("track_id").alias("known_track")).distinct()
    known_customers = buyers.select(F.col("customer_id").alias("known_customer")).distinct()
    usable = (
        joined.where(F.col("invoice_ts").isNotNull() & F.col("quantity").isNotNull())
        .join(known_tracks, F.col("track_id") == F.col("known_track"), "inner")
        .join(known_customers, F.col("customer_id") == F.col("known_customer"), "inner")
    )
    return usable.select(
        F.col("invoice_line_id").alias("nk_invoice_line_id"),
        F.col("invoice_id").alias("nk_invoice_id"),
        F.col("track_id").alias("nk_track_id"),
        F.col("customer_id").alias("nk_customer_id"),
        F.to_date("invoice_ts").alias("date_"),
        F.col("quantity").alias("QUANTITY"),
        line_amount("unit_price", "quantity").alias("AMOUNT"),
        F.lit(channel_name).alias("canal_vente"),
    )


def write_append(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Exactly-once append of a stream to a Parquet folder.

    Every batch opens and saves the state stores of every partition, so a new
    stream gets two partitions per core at most; it keeps their number when restarted.
    """
    spark, setting = stream.sparkSession, "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(usual), 2 * spark.sparkContext.defaultParallelism)))
    try:
        return (
            stream.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .start()
        )
    finally:
        spark.conf.set(setting, usual)


# -- daily revenue ----------------------------------------------------------

_DELTA_SCHEMA = schema(
    "source_system string, sale_date date, d_lines bigint, d_quantity bigint, d_quantity_n bigint, "
    "d_revenue decimal(38,2), d_revenue_n bigint"
)
assert _DELTA_SCHEMA.fieldNames() == list(DELTA_COLUMNS)
_STATE_SCHEMA = schema(
    "inv_ids array<bigint>, inv_stamps array<timestamp_ntz>, inv_dates array<date>, line_inv array<bigint>, "
    "line_ids array<bigint>, line_stamps array<timestamp_ntz>, line_qty array<int>, line_amount array<decimal(38,2)>"
)


def revenue_events(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Lines and invoices as one stream of events keyed by (channel, invoice id)."""
    head = invoices.select(
        "source_system",
        "invoice_id",
        F.lit("invoice").alias("kind"),
        F.col(model.STAMP).alias("stamp"),
        F.to_date(parse_timestamp("invoice_date")).alias("sale_date"),
        # Never read, but a NULL would turn the state function's whole id column into floats.
        F.lit(0).cast("bigint").alias("invoice_line_id"),
        F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast("decimal(38,2)").alias("amount"),
    )
    line = lines.select(
        "source_system",
        "invoice_id",
        F.lit("line").alias("kind"),
        F.col(model.STAMP).alias("stamp"),
        F.lit(None).cast("date").alias("sale_date"),
        "invoice_line_id",
        "quantity",
        (F.col("unit_price") * F.col("quantity")).cast("decimal(38,2)").alias("amount"),
    )
    return head.unionByName(line)


def revenue_deltas(events: DataFrame) -> DataFrame:
    """The change each batch makes to revenue per channel and sale date.

    State is kept per channel and block of consecutive invoice ids (see
    ``revenue_state``): bounded per key whatever the skew of tracks or
    customers, and one Python call per block rather than per invoice.
    """
    blocked = events.withColumn("invoice_block", F.expr(f"invoice_id div {INVOICE_BLOCK}"))
    return blocked.groupBy("source_system", "invoice_block").applyInPandasWithState(
        revenue_state_step,
        outputStructType=_DELTA_SCHEMA,
        stateStructType=_STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def daily_revenue(deltas: DataFrame) -> DataFrame:
    """Current revenue per channel and sale date: the sum of all deltas so far."""
    totals = deltas.groupBy("source_system", "sale_date").agg(
        F.sum("d_lines").alias("lines"),
        F.sum("d_quantity").alias("quantity"),
        F.sum("d_quantity_n").alias("quantity_n"),
        F.sum("d_revenue").alias("revenue"),
        F.sum("d_revenue_n").alias("revenue_n"),
    )
    return totals.where(F.col("lines") > 0).select(
        "source_system",
        "sale_date",
        F.col("lines").cast("bigint").alias("lines"),
        F.when(F.col("quantity_n") > 0, F.col("quantity")).cast("bigint").alias("quantity"),
        F.when(F.col("revenue_n") > 0, F.col("revenue")).cast("decimal(38,2)").alias("revenue"),
    )


# -- type-2 track dimension ---------------------------------------------------


class TrackDimensionWriter:
    """``foreachBatch`` writer merging each arriving track load into the type-2 dimension.

    The warehouse records the stamp of each applied load, so a batch replayed
    after a failure is recognised and skipped.
    """

    def __init__(self, spark: SparkSession, warehouse_root: str, read_lookup):
        self.spark = spark
        self.root = warehouse_root
        self.read_lookup = read_lookup

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(self.spark, self.root)
        stamps = [r[0] for r in batch.select(model.STAMP).distinct().orderBy(model.STAMP).collect()]
        for stamp in stamps:
            applied = warehouse.last_load("dim_track")
            if applied is not None and stamp <= applied:
                continue
            at = timestamp_literal(stamp)
            rows = batch.where(F.col(model.STAMP) == at).distinct()
            snapshot = dims.track_snapshot(rows, dims.latest_lookups(self.read_lookup, up_to=at))
            warehouse.merge_track_snapshot(snapshot, stamp.date())
            warehouse.finish_load("dim_track", stamp)


def maintain_track_dimension(
    tracks: DataFrame, spark: SparkSession, warehouse_root: str, read_lookup, checkpoint: str
) -> StreamingQuery:
    """Start the stream that keeps the type-2 track dimension current."""
    writer = TrackDimensionWriter(spark, warehouse_root, read_lookup)
    return tracks.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).start()
