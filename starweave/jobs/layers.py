"""Staging and operational-store jobs for the web and store channels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.dates import timestamp_literal
from ..plans import layers
from ..plans import model
from ..session import new_run_dir
from ..sources.ods import OperationalStore, SourceDir
from ..sources.tables import Table
from .common import RUN_TS, prepare


def _counts_frame(spark: SparkSession, counts: dict[str, int], value_col: str) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), f"table_name string, {value_col} bigint")


def stage_web_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite one staging table per web source table with the source's current image."""
    prepare(spark)
    root = new_run_dir(spark, "staging")
    counts = layers.stage_web_sources(SourceDir(spark, source_dir).read, spark, root)
    return _counts_frame(spark, counts, "rows_staged")


def ods_append_snapshot(spark: SparkSession, source_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Stage the web image, then append it to the operational store with one stamp."""
    prepare(spark)
    root = new_run_dir(spark, "ods-append")
    source = SourceDir(spark, source_dir)
    layers.stage_web_sources(source.read, spark, f"{root}/staging")
    ods = OperationalStore(spark, f"{root}/ods", base=source)
    counts = layers.ods_append_snapshot(lambda name: Table(spark, f"{root}/staging/{name}").read(), ods, run_ts)
    out = _counts_frame(spark, counts, "rows_appended")
    return out.withColumn(model.STAMP, timestamp_literal(run_ts))


def stage_store_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, validated store staging; returns the staged invoices."""
    prepare(spark)
    source = SourceDir(spark, source_dir)
    staging = layers.stage_store_sources(
        source.read("invoice"), source.read("invoice_line"), spark, new_run_dir(spark, "store-staging")
    )
    return staging.invoices


def ods_reload_store_snapshot(spark: SparkSession, source_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Stage the store tables, then replace the store operational copies with one stamp."""
    prepare(spark)
    root = new_run_dir(spark, "store-ods")
    source = SourceDir(spark, source_dir)
    staging = layers.stage_store_sources(source.read("invoice"), source.read("invoice_line"), spark, f"{root}/staging")
    _, lines = layers.ods_reload_store_snapshot(staging.invoices, staging.lines, spark, f"{root}/ods", run_ts)
    return lines
