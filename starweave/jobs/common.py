"""Shared pieces of the runnable jobs: default run times and star building."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ..plans.warehouse import Warehouse
from ..session import apply_runtime_settings, new_run_dir
from ..sources.ods import SourceDir

# Default run date and load time of a warehouse run.
RUN_DATE = dt.date(2024, 10, 16)
RUN_TS = dt.datetime(2024, 10, 16, 2, 0, 0)


def prepare(spark: SparkSession) -> None:
    apply_runtime_settings(spark)


def web_star(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> Warehouse:
    """A fresh warehouse refreshed from the web channel of the operational store."""
    prepare(spark)
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))
    warehouse.refresh(SourceDir(spark, source_dir), run_date)
    return warehouse


def two_channel_star(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> Warehouse:
    """The web star with the store channel integrated."""
    warehouse = web_star(spark, source_dir, run_date)
    warehouse.integrate_store_logs(SourceDir(spark, source_dir))
    return warehouse
