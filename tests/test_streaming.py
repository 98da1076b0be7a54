"""Streaming daily revenue on hand-made loads: corrections, late lines, late invoices."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starweave.jobs.history import replayed_history
from starweave.plans.warehouse import Warehouse
from starweave.sources.ods import SourceDir
from starweave.streaming import loads as streams

L1, L2, L3 = dt.datetime(2024, 1, 15, 2), dt.datetime(2024, 4, 15, 2), dt.datetime(2024, 7, 15, 2)
LINE_SCHEMA = (
    "invoice_line_id bigint, source_system string, invoice_id bigint, track_id bigint, "
    "unit_price decimal(10,2), quantity int, date_integration timestamp_ntz"
)
INVOICE_SCHEMA = "invoice_id bigint, source_system string, invoice_date string, date_integration timestamp_ntz"

LINES = {
    L1: [(1, "web", 10, 1, Decimal("0.99"), 2, L1), (2, "web", 10, 2, Decimal("1.99"), 1, L1),
         (3, "web", 11, 1, Decimal("0.99"), 1, L1)],
    # Line 1 is corrected, line 4 arrives before its invoice, line 5 belongs to an unreadable date.
    L2: [(1, "web", 10, 1, Decimal("0.99"), 5, L2), (4, "web", 12, 3, Decimal("2.00"), None, L2),
         (5, "store", 10, 1, Decimal("1.00"), 3, L2)],
    L3: [(6, "web", 10, 2, Decimal("1.00"), 1, L3)],
}
INVOICES = {
    L1: [(10, "web", "2024-01-05 10:00:00", L1), (11, "web", "2024-01-06 09:00:00", L1),
         (10, "store", "not a date", L1)],
    L2: [],
    L3: [(12, "web", "1/7/2024 12:00", L3)],
}


def test_daily_revenue_applies_corrections_and_late_rows(spark, workdir):
    for i, stamp in enumerate((L1, L2, L3), start=1):
        streams.land_load(spark.createDataFrame(LINES[stamp], LINE_SCHEMA), f"{workdir}/lines", f"load-{i}")
        streams.land_load(spark.createDataFrame(INVOICES[stamp], INVOICE_SCHEMA), f"{workdir}/invoices", f"load-{i}")
    lines = streams.read_landing(spark, f"{workdir}/lines/*", spark.createDataFrame([], LINE_SCHEMA).schema)
    invoices = streams.read_landing(spark, f"{workdir}/invoices/*", spark.createDataFrame([], INVOICE_SCHEMA).schema)
    deltas = streams.revenue_deltas(streams.revenue_events(lines, invoices))
    streams.run_to_end(streams.write_append(deltas, f"{workdir}/deltas", f"{workdir}/checkpoint"))
    got = {
        (r.source_system, r.sale_date): (r.lines, r.quantity, r.revenue)
        for r in streams.daily_revenue(spark.read.parquet(f"{workdir}/deltas")).collect()
    }
    assert got == {
        ("web", dt.date(2024, 1, 5)): (3, 7, Decimal("7.94")),
        ("web", dt.date(2024, 1, 6)): (1, 1, Decimal("0.99")),
        ("web", dt.date(2024, 1, 7)): (1, None, None),
    }


def test_line_ids_above_two_to_the_53_stay_apart(spark, workdir):
    big = 2**53
    lines = [(big + i, "web", 10, 1, Decimal("1.00"), 1, L1) for i in range(3)]
    streams.land_load(spark.createDataFrame(lines, LINE_SCHEMA), f"{workdir}/lines", "load-1")
    streams.land_load(spark.createDataFrame(INVOICES[L1], INVOICE_SCHEMA), f"{workdir}/invoices", "load-1")
    read = [
        streams.read_landing(spark, f"{workdir}/{name}/*", spark.createDataFrame([], schema).schema)
        for name, schema in (("lines", LINE_SCHEMA), ("invoices", INVOICE_SCHEMA))
    ]
    deltas = streams.revenue_deltas(streams.revenue_events(*read))
    streams.run_to_end(streams.write_append(deltas, f"{workdir}/deltas", f"{workdir}/checkpoint"))
    (row,) = streams.daily_revenue(spark.read.parquet(f"{workdir}/deltas")).collect()
    assert (row.lines, row.revenue) == (3, Decimal("3.00"))


@pytest.mark.parametrize("files", [1, 4])
def test_track_dimension_takes_every_file_of_a_load(spark, workdir, smallest, files):
    source = SourceDir(spark, smallest)
    tracks = source.read("track")
    stamps = sorted(r[0] for r in tracks.select("date_integration").distinct().collect())
    first, second = stamps[:2], stamps[2:]
    for part in (first, second):  # the second part lands after the stream has stopped
        for stamp in part:
            rows = tracks.where(F.col("date_integration") == F.lit(str(stamp)).cast("timestamp_ntz")).repartition(files)
            streams.land_load(rows, f"{workdir}/track", f"load-{stamps.index(stamp)}")
        stream = streams.read_landing(spark, f"{workdir}/track/*", tracks.schema)
        root, checkpoint = f"{workdir}/warehouse", f"{workdir}/checkpoint"
        streams.run_to_end(streams.maintain_track_dimension(stream, spark, root, source.read, checkpoint))
    versions = Warehouse(spark, f"{workdir}/warehouse").read("dim_track")
    assert versions.select("nk_track_id").distinct().count() == tracks.select("track_id").distinct().count()
    replayed = replayed_history(spark, smallest)
    assert sorted(map(str, versions.collect())) == sorted(map(str, replayed.select(*versions.columns).collect()))
