"""Data-quality jobs: validation, orphans, volumes, repeats, changes and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_timestamp
from ..operators import quality
from ..plans import facts as fx
from ..plans import layers
from ..plans import model
from ..sources.ods import SourceDir
from .common import prepare

NO_INVOICE, BAD_DATE, NO_TRACK, NO_CUSTOMER = "no_invoice", "bad_date", "no_track", "no_customer"
REASONS = (NO_INVOICE, BAD_DATE, NO_TRACK, NO_CUSTOMER)


def _src(spark: SparkSession, source_dir: str) -> SourceDir:
    prepare(spark)
    return SourceDir(spark, source_dir)


def store_staging_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every violation of the store staging rules, per table, rule and id."""
    src = _src(spark, source_dir)
    return layers.store_staging_violations(src.read("invoice"), src.read("invoice_line"))


def line_fates(lines: DataFrame, invoices: DataFrame, tracks: DataFrame, buyers: DataFrame) -> DataFrame:
    """Latest lines with the first reason each cannot become a fact (NULL when it can).

    Checked in order: no invoice of the same channel and id, unreadable
    invoice date, unknown track, missing or unknown customer.
    """
    head = fx.latest_invoices(invoices).select(
        "source_system", "invoice_id", "customer_id", "invoice_date", F.lit(True).alias("__has_invoice")
    )
    known_tracks = tracks.select("track_id").distinct().withColumn("__known_track", F.lit(True))
    known_customers = buyers.select(F.col("customer_id").alias("__cust")).distinct().withColumn("__known_customer", F.lit(True))
    joined = (
        fx.latest_lines(lines)
        .join(head, ["source_system", "invoice_id"], "left")
        .join(known_tracks, "track_id", "left")
    )
    joined = joined.join(known_customers, joined["customer_id"] == known_customers["__cust"], "left")
    reason = (
        F.when(F.col("__has_invoice").isNull(), F.lit(NO_INVOICE))
        .when(parse_timestamp("invoice_date").isNull(), F.lit(BAD_DATE))
        .when(F.col("__known_track").isNull(), F.lit(NO_TRACK))
        .when(F.col("__known_customer").isNull(), F.lit(NO_CUSTOMER))
    )
    return joined.select(
        "source_system", "invoice_line_id", "invoice_id", "track_id", "customer_id", reason.alias("reason")
    )


def _fates(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return line_fates(src.read("invoice_line"), src.read("invoice"), src.read("track"), src.read("buyer"))


def orphan_lines_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every latest line that cannot become a fact, with the first reason."""
    return _fates(spark, source_dir).where(F.col("reason").isNotNull())


def orphan_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel: lines, lines lost per reason, and lines loaded; the parts add up."""
    fates = _fates(spark, source_dir)
    counts = fates.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
        F.count_if(F.col("reason").isNull()).alias("loaded"),
    )
    channels = spark.createDataFrame([(model.WEB,), (model.STORE,)], "source_system string")
    cols = ["lines", *REASONS, "loaded"]
    return channels.join(counts, "source_system", "left").select(
        "source_system", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def load_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and distinct keys per table and load stamp."""
    src = _src(spark, source_dir)
    parts = [
        quality.load_row_counts(spark, name, src.read(name), model.SOURCE_KEYS[name], model.STAMP)
        for name in model.SOURCE_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeats, keys loaded at several stamps, and conflicting rows per table."""
    src = _src(spark, source_dir)
    parts = []
    for name in model.SOURCE_TABLES:
        parts.append(quality.duplicate_summary(spark, name, src.read(name), model.SOURCE_KEYS[name], model.STAMP))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Catalog logs compared load by load; the track log holds full copies.
CHANGE_LOGS = ("track", "artist", "album", "buyer", "playlist")


def snapshot_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalog table and load: records new, changed, unchanged and gone."""
    src = _src(spark, source_dir)
    parts = [
        quality.change_summary(spark, name, src.read(name), model.SOURCE_KEYS[name], model.STAMP, name == "track")
        for name in CHANGE_LOGS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def late_arrivals(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows per table, channel and number of loads they arrived after the expected one."""
    stamps = [r[0] for r in invoices.select(model.STAMP).distinct().where(F.col(model.STAMP).isNotNull()).orderBy(model.STAMP).collect()]
    inv = invoices.distinct().withColumn("__ts", parse_timestamp("invoice_date"))
    inv = inv.withColumn("__expected", F.when(F.col("__ts").isNotNull(), quality.first_stamp_after(stamps, F.col("__ts"))))
    inv = inv.withColumn("__loaded", quality.stamp_number(stamps, F.col(model.STAMP)))
    inv_late = inv.where(F.col("__expected").isNotNull()).select(
        F.lit("invoice").alias("table_name"), "source_system", (F.col("__loaded") - F.col("__expected")).alias("loads_late")
    )
    earliest = (
        inv.groupBy("source_system", "invoice_id")
        .agg(F.min_by("__expected", F.struct(F.col(model.STAMP).isNull(), F.col(model.STAMP), F.col("__expected").isNull())).alias("__expected"))
    )
    ln = lines.distinct().withColumn("__loaded", quality.stamp_number(stamps, F.col(model.STAMP)))
    ln_late = (
        ln.join(earliest, ["source_system", "invoice_id"], "inner")
        .where(F.col("__expected").isNotNull())
        .select(F.lit("invoice_line").alias("table_name"), "source_system", (F.col("__loaded") - F.col("__expected")).alias("loads_late"))
    )
    return (
        inv_late.unionByName(ln_late)
        .groupBy("table_name", "source_system", F.col("loads_late").cast("int").alias("loads_late"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many loads late invoices and lines arrived, per channel."""
    src = _src(spark, source_dir)
    return late_arrivals(src.read("invoice"), src.read("invoice_line"))
