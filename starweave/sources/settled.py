"""Intermediate rows of a load, written once and read back.

A load computes some rows once and uses them several times.  They are kept as
Parquet, which takes a fraction of a checkpoint's disk and tells Spark their
size, and are removed when the load that made them has ended.

Spark removes a load's shuffle files once its driver has collected the objects
that refer to them, which a driver with memory to spare puts off.  A load that
ends asks for it, so that the next one finds the disk free.
"""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame

from ..session import new_run_dir
from .tables import hadoop_path

# The folders of the running load, per thread, as loads can run side by side.
_OWN = threading.local()


def settled(rows: DataFrame) -> DataFrame:
    """The same rows, computed now; outside a load their files stay as long as the shared folder does."""
    folder = new_run_dir(rows.sparkSession, "settled")
    rows.write.option("compression", "zstd").parquet(folder)
    if (folders := getattr(_OWN, "folders", None)) is not None:
        folders.append(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def frees_settled(load: Callable) -> Callable:
    """Remove what a load of a warehouse has settled once it ends; it must return no rows that read it."""

    @functools.wraps(load)
    def run(warehouse, *args, **kwargs):
        before, _OWN.folders = getattr(_OWN, "folders", None), []
        try:
            return load(warehouse, *args, **kwargs)
        finally:
            own, _OWN.folders = _OWN.folders, before
            for folder in own:
                path, file_system = hadoop_path(warehouse.spark, folder)
                file_system.delete(path, True)
            warehouse.spark.sparkContext._jvm.System.gc()

    return run
