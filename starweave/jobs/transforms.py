"""Row-level jobs over the operational store: scans, projections, dedupes, joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_status, parse_timestamp, timestamp_literal, weekday_name
from ..functions.money import line_amount, money_sum
from ..operators.dedupe import latest_per_key
from ..operators.keys import assign_dense_keys
from ..plans import dimensions as dims
from ..plans import facts as fx
from ..plans import model
from ..sources.ods import SourceDir
from ..sources.tables import Table
from .common import RUN_TS, prepare


def _src(spark: SparkSession, source_dir: str) -> SourceDir:
    prepare(spark)
    return SourceDir(spark, source_dir)


def scan_table(spark: SparkSession, source_dir: str, name: str = "invoice_line") -> DataFrame:
    """Every row and column of a stored table, with its stored types."""
    return _src(spark, source_dir).read(name)


# Source-side extraction of sales lines: every line joined to every invoice row
# of the same channel and id, with price times quantity.
SALES_EXTRACT_SQL = """
SELECT l.track_id AS nk_track_id, i.customer_id AS nk_customer_id, i.invoice_date AS InvoiceDate,
       i.invoice_id AS nk_invoice_id, l.invoice_line_id AS nk_invoice_line_id,
       i.billing_address AS BillingAddress, i.billing_city AS BillingCity,
       i.billing_country AS BillingCountry, i.billing_postal_code AS BillingPostalCode,
       l.unit_price AS UNIT_PRICE, l.unit_price * l.quantity AS AMOUNT, l.quantity AS QUANTITY,
       l.source_system
FROM {invoice_line} l JOIN {invoice} i
  ON l.source_system = i.source_system AND l.invoice_id = i.invoice_id
"""


def scan_query(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Evaluate one SQL query whose ``{name}`` placeholders are the given tables."""
    return spark.sql(query, **tables)


def scan_sales_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice lines joined to their invoices with the line amount, as one query."""
    src = _src(spark, source_dir)
    return scan_query(spark, SALES_EXTRACT_SQL, invoice_line=src.read("invoice_line"), invoice=src.read("invoice"))


def project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Playlist rows with the warehouse's column names and order."""
    rows = _src(spark, source_dir).read("playlist")
    return rows.select(F.col("playlist_id").alias("nk_playlist_id"), F.col("name").alias("Name"), model.STAMP)


def copy_drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Album rows with the title copied into a second name column and no stamp."""
    rows = _src(spark, source_dir).read("album")
    return rows.withColumn("album_name", F.col("title")).drop(model.STAMP)


def channel_name(source_system) -> F.Column:
    """The warehouse's name of a source channel."""
    col = F.col(source_system) if isinstance(source_system, str) else source_system
    out = F.lit(None).cast("string")
    for src, name in reversed(list(model.CHANNEL_NAMES.items())):
        out = F.when(col == src, F.lit(name)).otherwise(out)
    return out


def tag_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice lines tagged with the warehouse sales channel."""
    rows = _src(spark, source_dir).read("invoice_line")
    return rows.withColumn("canal_vente", channel_name("source_system"))


def stamp_rows(df: DataFrame, run_ts: dt.datetime, stamp: str = model.STAMP) -> DataFrame:
    """Every row with the run's load stamp (one literal for the whole run)."""
    return df.withColumn(stamp, timestamp_literal(run_ts))


def audit_stamp(spark: SparkSession, source_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Genre, media type and playlist rows all carrying the same run stamp."""
    src = _src(spark, source_dir)
    parts = []
    for name, id_col in (("genre", "genre_id"), ("media_type", "media_type_id"), ("playlist", "playlist_id")):
        rows = src.read(name).select(F.lit(name).alias("table_name"), F.col(id_col).alias("id"), "name")
        parts.append(stamp_rows(rows, run_ts))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _channel_dates(invoices: DataFrame, channel: str) -> DataFrame:
    rows = invoices.where(F.col("source_system") == channel).select(
        parse_timestamp("invoice_date").alias("ts")
    )
    return rows.where(F.col("ts").isNotNull()).groupBy(F.to_date("ts").alias("invoice_date")).agg(
        F.min("ts").alias("first_ts")
    )


def anti_join_new_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store invoice dates that the web dates lack, with their earliest store time."""
    invoices = _src(spark, source_dir).read("invoice")
    web = _channel_dates(invoices, model.WEB).select("invoice_date")
    return _channel_dates(invoices, model.STORE).join(web, "invoice_date", "left_anti")


def last_stamp(df: DataFrame, stamp: str = model.STAMP):
    """The latest load stamp of a log (one value)."""
    return df.agg(F.max(stamp)).first()[0]


def store_line_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store line ids of the last load that no earlier load brought."""
    lines = _src(spark, source_dir).read("invoice_line")
    last = timestamp_literal(last_stamp(lines))
    store = lines.where(F.col("source_system") == model.STORE)
    loaded = store.where(F.col(model.STAMP) < last).select("invoice_line_id")
    newest = store.where(F.col(model.STAMP) == last).select("invoice_line_id").distinct()
    return newest.join(loaded, "invoice_line_id", "left_anti")


def distinct_invoice_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct web invoice date texts, as stored, with their row counts."""
    invoices = _src(spark, source_dir).read("invoice")
    web = invoices.where((F.col("source_system") == model.WEB) & F.col("invoice_date").isNotNull())
    return web.groupBy("invoice_date").agg(F.count(F.lit(1)).alias("rows"))


def earliest_timestamp_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest parsed invoice time of every calendar date, both channels."""
    invoices = _src(spark, source_dir).read("invoice")
    stamps = invoices.select(parse_timestamp("invoice_date").alias("ts")).where(F.col("ts").isNotNull())
    days = stamps.groupBy(F.to_date("ts").alias("invoice_date")).agg(F.min("ts").alias("first_ts"))
    return days.withColumn("first_hour", F.hour("first_ts"))


def last_line_per_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last-loaded row of every invoice line."""
    return fx.latest_lines(_src(spark, source_dir).read("invoice_line"))


def latest_row_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recently loaded row of every customer."""
    return latest_per_key(_src(spark, source_dir).read("buyer"), ["customer_id"])


def assign_surrogate_keys(spark: SparkSession, source_dir: str, start: int = 1000) -> DataFrame:
    """Dense keys after ``start`` for the distinct (channel, line id) pairs."""
    pairs = _src(spark, source_dir).read("invoice_line").select("source_system", "invoice_line_id").distinct()
    return assign_dense_keys(pairs, ["source_system", "invoice_line_id"], "sk", start)


def sort_by_key_stamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track log rows sorted by track id, then load stamp."""
    rows = _src(spark, source_dir).read("track").select("track_id", model.STAMP, "unit_price")
    return rows.orderBy(F.col("track_id").asc(), F.col(model.STAMP).asc_nulls_last())


def invoice_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar parts of every parsed invoice time."""
    invoices = _src(spark, source_dir).read("invoice")
    parsed = invoices.select("source_system", "invoice_id", parse_timestamp("invoice_date").alias("invoice_ts"))
    ts = F.col("invoice_ts")
    return parsed.where(ts.isNotNull()).select(
        "source_system",
        "invoice_id",
        "invoice_ts",
        F.to_date(ts).alias("invoice_day_date"),
        F.dayofmonth(ts).alias("day"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
        F.hour(ts).alias("hour"),
        weekday_name(ts).alias("weekday"),
    )


def parsed_invoice_dates(invoices: DataFrame, on_bad: str = "keep", quarantine: Table | None = None) -> DataFrame:
    """Invoice rows with ``invoice_ts`` and ``status``; ``on_bad`` says what happens to unreadable dates.

    'keep' flags them, 'fail' stops the job at the first, and 'quarantine'
    moves them to the ``quarantine`` table and returns the other rows.
    """
    if on_bad not in ("keep", "fail", "quarantine"):
        raise ValueError(f"on_bad is 'keep', 'fail' or 'quarantine', not {on_bad!r}")
    if (on_bad == "quarantine") != (quarantine is not None):
        raise ValueError("a quarantine table belongs to on_bad='quarantine'")
    ts = parse_timestamp("invoice_date")
    rows = invoices.select(
        "source_system", "invoice_id", model.STAMP, "invoice_date", ts.alias("invoice_ts")
    ).withColumn("status", parse_status("invoice_date", F.col("invoice_ts")))
    if on_bad == "fail":
        message = F.concat(F.lit("unreadable invoice_date: "), F.col("invoice_date"))
        check = F.when(F.col("status") == "bad", F.raise_error(message)).otherwise(F.col("status"))
        return rows.withColumn("status", check)
    if on_bad == "quarantine":
        quarantine.append(rows.where(F.col("status") == "bad"))
        return rows.where(F.col("status") != "bad")
    return rows


def parse_invoice_dates(
    spark: SparkSession, source_dir: str, on_bad: str = "keep", quarantine: Table | None = None
) -> DataFrame:
    """Every invoice row with its parsed time and a parse status; see ``parsed_invoice_dates`` for the choices."""
    return parsed_invoice_dates(_src(spark, source_dir).read("invoice"), on_bad, quarantine)


# Declared store line schema (32-bit ids) used when conforming lines.
DECLARED_LINE_TYPES = {
    "invoice_line_id": "int",
    "invoice_id": "int",
    "track_id": "int",
    "unit_price": "decimal(10,2)",
    "quantity": "int",
}


def conform_with_check(df: DataFrame, types: dict[str, str], flag: str = "fits") -> DataFrame:
    """Cast columns to declared types (NULL where a value does not fit) and flag rows that fit."""
    out = df
    fits = F.lit(True)
    for name, kind in types.items():
        cast = F.col(name).try_cast(kind)
        fits = fits & (F.col(name).isNull() | cast.isNotNull())
    out = out.withColumn(flag, fits)
    for name, kind in types.items():
        out = out.withColumn(name, F.col(name).try_cast(kind))
    return out


def cast_to_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice lines conformed to the declared store line schema, flagged when a value does not fit."""
    rows = _src(spark, source_dir).read("invoice_line")
    out = conform_with_check(rows, DECLARED_LINE_TYPES)
    return out.select(
        "source_system", *DECLARED_LINE_TYPES, model.STAMP, "fits"
    )


def line_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact amount of every latest invoice line."""
    lines = fx.latest_lines(_src(spark, source_dir).read("invoice_line"))
    return lines.select(
        "source_system", "invoice_line_id", "unit_price", "quantity",
        line_amount("unit_price", "quantity").alias("amount"),
    )


def join_lines_to_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest lines joined to their latest invoice of the same channel."""
    src = _src(spark, source_dir)
    joined = fx.join_lines_to_invoices(
        fx.latest_lines(src.read("invoice_line")), fx.latest_invoices(src.read("invoice")),
        header=("customer_id", "invoice_date"),
    )
    return joined.select(
        "source_system", "invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity",
        "customer_id", "invoice_date",
    )


def denormalize_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each track's latest row flattened with album, artist, genre and media type names."""
    src = _src(spark, source_dir)
    flat = dims.track_snapshot(dims.latest_tracks(src.read), dims.latest_lookups(src.read))
    return flat.select(
        F.col("nk_track_id").alias("track_id"),
        F.col("nk_album_id").alias("album_id"),
        F.col("nk_artist_id").alias("artist_id"),
        F.col("nk_genre_id").alias("genre_id"),
        F.col("nk_mediatype_id").alias("media_type_id"),
        F.col("TRACK_Name").alias("track_name"),
        F.col("ALBUM_TITLE").alias("album_title"),
        F.col("ARTIST_NAME").alias("artist_name"),
        F.col("GENRE_NAME").alias("genre_name"),
        F.col("MEDIATYPE_NAME").alias("media_type_name"),
    )


def denormalize_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's latest row with their support employee's name and title."""
    src = _src(spark, source_dir)
    dim = dims.dim_customer_rows(src.read("buyer"), src.read("employee"))
    return dim.select(
        F.col("nk_customer_id").alias("customer_id"),
        F.col("nk_employee_id").alias("support_rep_id"),
        F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"),
        F.col("Employee_FirstName").alias("employee_first_name"),
        F.col("Employee_LastName").alias("employee_last_name"),
        F.col("Employee_Title").alias("employee_title"),
    )


def filter_tracks_in_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track rows whose id is one of the tracks named by playlist memberships."""
    src = _src(spark, source_dir)
    keys = src.read("playlist_track").select("track_id").distinct()
    return src.read("track").join(keys, "track_id", "left_semi")


def weekday_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices, lines and revenue per channel, weekday and hour of the invoice time."""
    src = _src(spark, source_dir)
    lines = fx.parsed_sale_lines(src.read("invoice_line"), src.read("invoice"))
    ts = F.col("invoice_ts")
    return (
        lines.where(ts.isNotNull())
        .groupBy("source_system", weekday_name(ts).alias("weekday"), F.hour(ts).alias("hour"))
        .agg(
            F.countDistinct("invoice_id").alias("invoices"),
            F.count(F.lit(1)).alias("lines"),
            money_sum(F.col("unit_price") * F.col("quantity")).alias("revenue"),
        )
    )
