"""Sales fact rows: invoice lines joined to their invoices and keyed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_timestamp
from ..functions.money import line_amount
from ..operators.dedupe import latest_per_key
from ..operators.keys import highest_key_per_natural_key
from . import model

INVOICE_HEADER = (
    "customer_id",
    "invoice_date",
    "billing_address",
    "billing_city",
    "billing_state",
    "billing_country",
    "billing_postal_code",
    "total",
)


def channel_rows(df: DataFrame, channel: str) -> DataFrame:
    return df.where(F.col("source_system") == channel)


def latest_lines(lines: DataFrame) -> DataFrame:
    return latest_per_key(lines, list(model.SOURCE_KEYS["invoice_line"]))


def latest_invoices(invoices: DataFrame) -> DataFrame:
    return latest_per_key(invoices, list(model.SOURCE_KEYS["invoice"]))


def join_lines_to_invoices(lines: DataFrame, invoices: DataFrame, header=INVOICE_HEADER) -> DataFrame:
    """Lines with their invoice's header; a line meets only its own channel's invoice."""
    head = invoices.select("source_system", "invoice_id", *header)
    return lines.drop(model.STAMP).join(head, ["source_system", "invoice_id"], "inner")


# Invoice columns the sales facts use.
SALE_HEADER = (
    "customer_id",
    "invoice_date",
    "billing_address",
    "billing_city",
    "billing_country",
    "billing_postal_code",
)

# Columns of a sale line, joined to its invoice, that the facts are made from.
SALE_LINE = (
    "invoice_line_id",
    "invoice_id",
    "track_id",
    "unit_price",
    "quantity",
    "invoice_ts",
    *[c for c in SALE_HEADER if c != "invoice_date"],
)

# Columns of a keyed sale line that the facts are made from.
FACT_SOURCE = ("tk_track", "tk_customer", *[c for c in SALE_LINE if c not in ("track_id", "customer_id")])


def parsed_sale_lines(lines: DataFrame, invoices: DataFrame, how: str = "inner") -> DataFrame:
    """Latest lines joined to latest invoices, with the parsed invoice time.

    Only the columns the facts use are read before the latest row is picked.
    With ``how="left"`` lines without an invoice are kept, flagged by a NULL
    ``__has_invoice``.
    """
    joined = latest_lines(lines).drop(model.STAMP).join(sale_heads(invoices), ["source_system", "invoice_id"], how)
    return joined.withColumn("invoice_ts", parse_timestamp("invoice_date"))


def sale_heads(invoices: DataFrame) -> DataFrame:
    """The latest header of every invoice, flagged by ``__has_invoice``."""
    head = latest_invoices(invoices.select("source_system", "invoice_id", *SALE_HEADER, model.STAMP))
    return head.select("source_system", "invoice_id", *SALE_HEADER).withColumn("__has_invoice", F.lit(True))


def keyed_sale_lines(
    lines: DataFrame,
    invoices: DataFrame,
    track_keys: DataFrame,
    customer_keys: DataFrame,
    leave_out: DataFrame | None = None,
) -> DataFrame:
    """Every latest line of a channel with its invoice, the invoice's time and the keys of its track and customer, where known.

    ``lines`` and ``invoices`` are rows of one channel; lines whose id is in
    ``leave_out`` are not returned.  The line finds its track before it takes
    on the invoice's columns, and the customer is looked up by the ids alone.
    So addresses move once with their invoice and once with its lines, and no
    column moves that the facts do not hold.
    """
    short = latest_per_key(lines.drop("source_system"), ["invoice_line_id"]).drop(model.STAMP)
    if leave_out is not None:
        short = short.join(leave_out, "invoice_line_id", "left_anti")
    short = short.join(track_keys, F.col("track_id") == F.col("nk_track_id"), "left").drop("track_id", "nk_track_id")
    heads = latest_per_key(invoices.select("invoice_id", *SALE_HEADER, model.STAMP), ["invoice_id"])
    buyers = (
        heads.select("invoice_id", "customer_id")
        .join(customer_keys, F.col("customer_id") == F.col("nk_customer_id"))
        .select("invoice_id", "tk_customer")
    )
    heads = heads.select(
        "invoice_id",
        *[c for c in SALE_HEADER if c.startswith("billing")],
        parse_timestamp("invoice_date").alias("invoice_ts"),
        F.lit(True).alias("__has_invoice"),
    )
    return short.join(heads.join(buyers, "invoice_id", "left"), "invoice_id", "left")


def track_key_map(track_dim: DataFrame) -> DataFrame:
    """Highest surrogate key per track: sales point at the newest version."""
    return highest_key_per_natural_key(track_dim, "nk_track_id", "tk_track")


def customer_key_map(customer_dim: DataFrame) -> DataFrame:
    return highest_key_per_natural_key(customer_dim, "nk_customer_id", "tk_customer")


def attach_keys(sale_lines: DataFrame, track_keys: DataFrame, customer_keys: DataFrame, how: str = "inner") -> DataFrame:
    """Sale lines with the track's highest key and the customer's key; NULL ids never match."""
    with_track = sale_lines.join(track_keys, sale_lines["track_id"] == track_keys["nk_track_id"], how)
    return with_track.join(customer_keys, with_track["customer_id"] == customer_keys["nk_customer_id"], how)


def fact_columns(keyed: DataFrame, channel_name: str, keep_unit_price: bool = True, *kept: str) -> DataFrame:
    """The fact table's columns (all but tk_sales) from keyed sale lines, after those named in ``kept``."""
    unit_price = F.col("unit_price") if keep_unit_price else F.lit(None).cast("decimal(10,2)")
    return keyed.select(
        *kept,
        F.col("tk_track"),
        F.col("tk_customer"),
        F.to_date("invoice_ts").alias("date_"),
        F.col("invoice_id").alias("nk_invoice_id"),
        F.col("invoice_line_id").alias("nk_invoice_line_id"),
        F.col("billing_address").alias("BillingAddress"),
        F.col("billing_city").alias("BillingCity"),
        F.col("billing_country").alias("BillingCountry"),
        F.col("billing_postal_code").alias("BillingPostalCode"),
        unit_price.alias("UNIT_PRICE"),
        line_amount("unit_price", "quantity").alias("AMOUNT"),
        F.col("quantity").alias("QUANTITY"),
        F.lit(channel_name).alias("canal_vente"),
    )


def keyed_sales(
    sale_lines: DataFrame,
    track_keys: DataFrame,
    customer_keys: DataFrame,
    channel_name: str,
    keep_unit_price: bool = True,
) -> DataFrame:
    """Fact columns (all but tk_sales) for dated lines with a known track and customer."""
    dated = sale_lines.where(F.col("invoice_ts").isNotNull())
    return fact_columns(attach_keys(dated, track_keys, customer_keys), channel_name, keep_unit_price)
