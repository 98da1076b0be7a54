"""Invariants of the warehouse loads over the smallest data set."""

import datetime as dt
import math

from pyspark.sql import functions as F

from starweave.jobs import history, loads, quality, transforms
from starweave.jobs.common import two_channel_star
from starweave.plans import model
from starweave.plans.warehouse import store_inputs_from_ods
from starweave.sources.ods import SourceDir


def test_two_channel_facts_are_unique_dense_and_rerun_safe(spark, smallest):
    star = two_channel_star(spark, smallest)
    sales = star.read("sales")
    n = sales.count()
    assert sales.select("canal_vente", "nk_invoice_line_id").distinct().count() == n
    keys = sales.agg(F.min("tk_sales"), F.max("tk_sales"), F.countDistinct("tk_sales")).first()
    assert tuple(keys) == (1, n, n)
    invoices, sale_lines = store_inputs_from_ods(SourceDir(spark, smallest))
    reports = star.integrate_store(invoices, sale_lines)
    assert reports[0].counts["added"] == 0 and reports[1].counts["inserted"] == 0
    assert star.read("sales").count() == n


def test_refresh_twice_leaves_tables_unchanged(spark, smallest):
    star = two_channel_star(spark, smallest)
    before = {t: sorted(star.read(t).collect()) for t in ("dim_track", "dim_customer", "bridge_playlist_track")}
    star.refresh(SourceDir(spark, smallest), dt.date(2024, 10, 16))
    for table, rows in before.items():
        assert sorted(star.read(table).collect()) == rows


def test_history_replay_has_one_active_version_and_adjacent_intervals(spark, smallest):
    versions = loads.dim_track_history_replay(spark, smallest)
    active = versions.where(F.col("is_active") == 1)
    assert active.count() == active.select("nk_track_id").distinct().count() == versions.select("nk_track_id").distinct().count()
    rows = sorted((r.nk_track_id, r.start_date, r.tk_track, r.end_date) for r in versions.collect())
    for prev, cur in zip(rows, rows[1:]):
        if prev[0] == cur[0]:
            assert prev[3] == cur[1]


def test_price_change_closes_and_inserts_one_version_per_changed_track(spark, smallest):
    dim = loads.track_price_update(spark, smallest)
    first = loads.dim_track_scd2_load(spark, smallest)
    listed = first.where(F.col("nk_track_id").between(100, 147))
    changed = listed.where(~F.col("TRACK_UNITPRICE").eqNullSafe(F.lit("0.49").cast("decimal(10,2)"))).count()
    assert dim.count() == first.count() + changed
    assert dim.where(F.col("is_active") == 0).count() == changed


def test_orphan_categories_add_up(spark, smallest):
    for r in quality.orphan_reconciliation(spark, smallest).collect():
        assert r.lines == r.no_invoice + r.bad_date + r.no_track + r.no_customer + r.loaded


def test_track_price_history_lists_every_version(spark, smallest):
    hist = history.track_price_history(spark, smallest)
    assert hist.where(F.size("prices") != F.col("versions")).count() == 0


def test_no_python_udf_or_cartesian_product_in_fact_plans(spark, smallest):
    star = two_channel_star(spark, smallest)
    plan = star.web_sales(SourceDir(spark, smallest))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    assert model.SALES.fieldNames() == star.read("sales").columns


def test_track_log_sorted_by_key_then_stamp(spark, smallest):
    rows = [(r.track_id, r.date_integration) for r in transforms.sort_by_key_stamp(spark, smallest).collect()]
    assert rows == sorted(rows) and len(rows) == SourceDir(spark, smallest).read("track").count()
