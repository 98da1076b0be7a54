"""Store sales loaded step by step, with a queue of the lines that cannot be facts yet.

A run reads the invoice lines of the source loads that came after the last one
applied, and the queue: every line seen so far is either a fact or in there, so
older lines are never read again.  The queue holds lines without an invoice, a
readable date or a quantity, and those whose track or customer is unknown; the
latter are the ones that wait.  All are tried again in every run.

A run that stopped can be repeated: lines that it made facts are found among
the facts, and the load counts as applied only once the queue is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_timestamp, timestamp_literal
from ..functions.schemas import schema
from ..operators.keys import assign_dense_keys, max_key
from ..sources.ods import AsOf
from ..sources.settled import frees_settled, settled
from . import dimensions as dims
from . import facts as fx
from . import model
from .warehouse import STORE_STEP, LoadReport, Warehouse

SOURCES = ("invoice", "invoice_line", "buyer", "track")
_LINE = ("invoice_id", "track_id", "unit_price", "quantity")
QUEUE = schema(
    "invoice_line_id bigint, invoice_id bigint, track_id bigint, unit_price decimal(10,2), quantity int, "
    "waiting_since timestamp_ntz, missing string, loaded_at timestamp_ntz"
)


def source_loads(source) -> list[dt.datetime]:
    """The stamps of all loads that concern store sales, oldest first."""
    stamps = [{row[0] for row in source.read(name).select(model.STAMP).distinct().collect()} for name in SOURCES]
    return sorted(set().union(*stamps) - {None})


def read_queue(warehouse: Warehouse) -> DataFrame:
    table = warehouse.table("store_queue")
    return table.read() if table.exists() else warehouse.spark.createDataFrame([], QUEUE)


def waiting_lines(warehouse: Warehouse) -> DataFrame:
    """Every line that ever waited for its track or customer: since when, for what, and when it became a fact."""
    waited = read_queue(warehouse).where(F.col("waiting_since").isNotNull())
    return waited.select(F.col("invoice_line_id").alias("nk_invoice_line_id"), "waiting_since", "missing", "loaded_at")


@frees_settled
def load_store_sales(warehouse: Warehouse, source, load: dt.datetime) -> list[LoadReport]:
    """Add the dates and facts of the store's sales up to a source load.

    The dimensions are taken as they are; see ``Warehouse.add_customers`` for
    customers.  Repeating a load adds nothing unless the dimensions have grown.
    """
    channel, after = model.CHANNEL_NAMES[model.STORE], warehouse.last_load(STORE_STEP)
    known, at = AsOf(source, load), timestamp_literal(load)
    newer = F.lit(True) if after is None else F.col(model.STAMP) > timestamp_literal(after)
    invoices = fx.channel_rows(known.read("invoice"), model.STORE)
    dates = warehouse.add_dates(dims.with_invoice_ts(invoices.where(newer)))
    warehouse.ensure_sales_columns()

    new = fx.latest_lines(fx.channel_rows(known.read("invoice_line"), model.STORE).where(newer))
    queue = read_queue(warehouse).withColumn("queued", F.struct(*_LINE)).drop(*_LINE)
    loaded = warehouse.loaded_lines(channel).withColumn("is_fact", F.lit(True))
    lines = settled(
        new.select("invoice_line_id", F.struct(*[F.col(c).cast(QUEUE[c].dataType).alias(c) for c in _LINE]).alias("new"))
        .join(queue, "invoice_line_id", "full")
        .join(loaded, "invoice_line_id", "left")
        .withColumn("line", F.coalesce("new", "queued"))
        .select("invoice_line_id", "line.*", "waiting_since", "missing", "loaded_at", "is_fact")
        # Facts stay as they are, whatever corrections follow.
        .where(F.col("is_fact").isNull() | F.col("waiting_since").isNotNull())
    )
    wanted = lines.where(F.col("is_fact").isNull()).select("invoice_id").distinct()
    heads = fx.latest_invoices(
        invoices.select("source_system", "invoice_id", *fx.SALE_HEADER, model.STAMP).join(wanted, "invoice_id", "left_semi")
    ).drop("source_system", model.STAMP)
    sales = lines.join(heads, "invoice_id", "left").withColumn("invoice_ts", parse_timestamp("invoice_date"))
    tracks, customers = (warehouse.read(name) for name in ("dim_track", "dim_customer"))
    sales = fx.attach_keys(sales, fx.track_key_map(tracks), fx.customer_key_map(customers), how="left")
    candidate = F.col("is_fact").isNull() & F.col("invoice_ts").isNotNull() & F.col("quantity").isNotNull()
    no_track, no_customer = F.col("tk_track").isNull(), F.col("tk_customer").isNull()
    unknown = F.when(no_track & no_customer, "both").when(no_track, "track").when(no_customer, "customer")
    sales = settled(sales.withColumns({"candidate": candidate, "unknown": F.when(candidate, unknown)}))
    waits = F.col("unknown").isNotNull()
    ready = F.col("candidate") & ~waits
    counts = sales.agg(
        F.count_if("candidate").alias("candidates"), F.count_if(ready).alias("inserted"), F.count_if(waits).alias("waiting")
    ).first()

    if counts["inserted"]:
        rows = fx.fact_columns(sales.where(ready), channel, keep_unit_price=False)
        keyed = assign_dense_keys(rows, ["nk_invoice_line_id"], "tk_sales", max_key(warehouse.read("sales"), "tk_sales"))
        warehouse.table("sales").append(keyed.select(*model.SALES.fieldNames()))
    became_fact = F.when(F.col("is_fact") | ready, F.coalesce("loaded_at", at))
    queue = sales.select(
        "invoice_line_id",
        *_LINE,
        F.coalesce("waiting_since", F.when(waits, at)).alias("waiting_since"),
        F.coalesce("missing", "unknown").alias("missing"),
        became_fact.alias("loaded_at"),
    )
    warehouse.table("store_queue").reload(
        queue.where(F.col("waiting_since").isNotNull() | F.col("loaded_at").isNull()), QUEUE
    )
    if after is None or load > after:
        warehouse.finish_load(STORE_STEP, load)
    return [dates, LoadReport("sales", counts.asDict())]
