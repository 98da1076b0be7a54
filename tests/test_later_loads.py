"""What a second source load does to the warehouse, on the hand-written store.

The second load is made up for the test: it reprices a track, corrects a line and an invoice's date, and brings
an invoice whose line came first, a sale on the day of the price change and one without a quantity.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from starweave.jobs import history, loads
from starweave.plans import model
from starweave.plans.layered import LayeredWarehouse
from starweave.plans.warehouse import Warehouse
from starweave.sources import tables
from starweave.sources.ods import AsOf, SourceDir
from tests.test_golden import S1, S2, TABLES

LATER = {
    "track": [
        (1, "t1", 10, 1, 1, None, 1000, 10, D("0.99"), S2),
        (2, "t2", 11, 1, None, None, 1000, 10, D("0.49"), S2),
        (3, "t3", None, 1, 1, None, 1000, 10, D("1.99"), S2),
    ],
    "invoice": [
        (2, "web", 2, "N/A", None, None, None, "X", None, D("5.97"), S2),
        (8, "web", 2, "2024-01-20 10:00:00", None, None, None, "X", None, D("0.99"), S2),
        (9, "web", 1, "2024-02-15 01:00:00", None, None, None, "X", None, D("0.49"), S2),
    ],
    "invoice_line": [
        (1, "web", 1, 1, D("0.99"), 5, S2),
        (6, "web", 9, 2, D("0.49"), 1, S2),
        (7, "web", 9, 2, D("0.99"), None, S2),
    ],
}


@pytest.fixture
def source_dir(spark, workdir):
    for name, (schema, rows) in TABLES.items():
        frame = spark.createDataFrame(rows + LATER.get(name, []), schema)
        frame.coalesce(1).write.parquet(f"{workdir}/source/{name}.parquet")
    return f"{workdir}/source"


def facts(warehouse):
    """Facts by channel and line: key, track version, customer, date and amount."""
    columns = ("tk_sales", "tk_track", "tk_customer", "date_", "AMOUNT")
    rows = warehouse.read("sales").collect()
    return {(r.canal_vente, r.nk_invoice_line_id): tuple(r[c] for c in columns) for r in rows}


def test_upsert_changes_only_what_the_load_concerns(spark, workdir, source_dir):
    source, warehouse = SourceDir(spark, source_dir), Warehouse(spark, f"{workdir}/dwh")
    warehouse.refresh(AsOf(source, S1), S1.date())
    assert {line: key for (_, line), (key, *_) in facts(warehouse).items()} == {1: 1, 2: 2, 3: 3}
    warehouse.load_dim_track(source, S2.date())
    report = warehouse.upsert_fact_sales_web(source, after=S1)
    # Line 1 is corrected, line 2's track has a new version, line 3 lost its date, line 5 got its invoice.
    assert report.counts == {"added": 3, "updated": 2, "removed": 1}
    upserted = facts(warehouse)
    assert {line: key for (_, line), (key, *_) in upserted.items()} == {1: 1, 2: 2, 5: 4, 6: 5, 7: 6}
    assert upserted["web", 1][4] == D("4.95") and upserted["web", 2][1] == 4 and upserted["web", 7][4] is None
    assert warehouse.upsert_fact_sales_web(source, after=S1).counts == {"added": 0, "updated": 0, "removed": 0}
    assert facts(warehouse) == upserted
    warehouse.load_fact_sales_web(source)
    assert {k: v[1:] for k, v in facts(warehouse).items()} == {k: v[1:] for k, v in upserted.items()}


def test_a_customer_who_was_unknown_brings_old_lines(spark, workdir, source_dir):
    source, warehouse = SourceDir(spark, source_dir), Warehouse(spark, f"{workdir}/dwh")
    warehouse.refresh(source, S2.date())
    schema, rows = TABLES["buyer"]
    known = spark.createDataFrame([*rows, (9, *rows[0][1:-1], S2 + dt.timedelta(days=1))], schema)

    class WithCustomer:
        def read(self, name):
            return known if name == "buyer" else source.read(name)

    warehouse.load_dim_customer(WithCustomer())
    assert warehouse.upsert_fact_sales_web(WithCustomer(), after=S2).counts == {"added": 1, "updated": 0, "removed": 0}
    assert ("web", 4) in facts(warehouse)


def test_the_upsert_job_equals_a_full_load(spark, smallest):
    upserted, full = (job(spark, smallest) for job in (loads.fact_sales_web_upsert, loads.fact_sales_web_load))
    assert sorted(map(str, upserted.drop("tk_sales").collect())) == sorted(map(str, full.drop("tk_sales").collect()))
    assert upserted.select("tk_sales").distinct().count() == upserted.count()


def test_a_stopped_replay_goes_on_where_it_ended(spark, workdir, source_dir, monkeypatch):
    source = SourceDir(spark, source_dir)
    whole = LayeredWarehouse(spark, f"{workdir}/whole")
    whole.replay(source)
    counts = {(r.load_stamp, r.layer, r.table_name): r.rows for r in whole.counts().collect()}
    assert len(counts) == 2 * (11 + 11 + 2 + 2 + 6) == whole.counts().count()
    assert counts[S1, "ODS", "track"] == 3 and counts[S2, "ODS", "track"] == 6
    assert counts[S1, "DWH", "Dim_TRACK"] == 3 and counts[S2, "DWH", "Dim_TRACK"] == 4
    assert counts[S2, "DWH", "SALES"] == len(facts(whole.warehouse)) == 7

    stopped, append = LayeredWarehouse(spark, f"{workdir}/stopped"), tables.Table.append
    with monkeypatch.context() as patched:
        # The second load stops while the operational store takes its tables, some of which it has by then.
        def stop(table, rows, *more):
            if table.path.endswith("stopped/ods/web/track") and table.exists():
                raise KeyboardInterrupt
            return append(table, rows, *more)

        patched.setattr(tables.Table, "append", stop)
        with pytest.raises(KeyboardInterrupt):
            stopped.replay(source)
    resumed = LayeredWarehouse(spark, f"{workdir}/stopped")
    resumed.replay(source)
    assert {(r.load_stamp, r.layer, r.table_name): r.rows for r in resumed.counts().collect()} == counts
    assert facts(resumed.warehouse) == facts(whole.warehouse)
    resumed.replay(source)
    assert resumed.counts().count() == len(counts)


def test_reset_leaves_no_old_row(spark, workdir, source_dir, monkeypatch):
    source, used = SourceDir(spark, source_dir), Warehouse(spark, f"{workdir}/dwh")
    used.refresh(AsOf(source, S1), S1.date())
    used.refresh(source, S2.date())
    used.finish_load("dim_track", S2)
    monkeypatch.setattr(tables, "_WRITTEN_HERE", {})  # as if another run had written the tables
    warehouse = Warehouse(spark, f"{workdir}/dwh")
    warehouse.reset()
    assert all(warehouse.read(name).count() == 0 for name in ("sales", "dim_track", "dim_customer", "dim_date"))
    assert warehouse.read("sales").columns == model.SALES.fieldNames() and warehouse.last_load("dim_track") is None
    warehouse.refresh(source, S2.date())
    assert sorted(r.tk_track for r in warehouse.read("dim_track").collect()) == [1, 2, 3]


def test_views_of_the_track_history(spark, source_dir):
    first, change = S1.date(), S2.date()
    active = sorted(map(tuple, history.filter_active_versions(spark, source_dir).collect()))
    assert active == [(1, 1, D("0.99"), first), (3, 3, D("1.99"), first), (4, 2, D("0.49"), change)]
    versions = sorted(map(tuple, history.join_all_track_versions(spark, source_dir).collect()))
    assert versions == [(1, 1, 1, 1), (1, 2, 2, 0), (1, 2, 4, 1)]
    keyed = sorted(map(tuple, history.lookup_surrogate_keys(spark, source_dir).collect()))
    assert keyed == [("store", 1, 4, 1), ("store", 3, 3, 2)] + [
        ("web", 1, 1, 1), ("web", 2, 4, 1), ("web", 3, 3, 2), ("web", 5, 1, 2), ("web", 6, 4, 1), ("web", 7, 4, 1)
    ]
    bridge = sorted(map(tuple, loads.bridge_after_history_replay(spark, source_dir).collect()))
    assert bridge == [(1, 1), (1, 2), (1, 4)]


def test_sales_meet_the_version_of_their_day(spark, source_dir):
    rows = history.sales_at_valid_version(spark, source_dir).orderBy("tk_sales").collect()
    # Before the first version, under the first, and on the day of the change; the last has no quantity.
    assert [tuple(r)[1:] for r in rows] == [
        ("web", 1, 1, D("0.99"), D("0.99")),
        ("web", 2, 2, D("0.99"), D("0.99")),
        ("web", 1, 1, D("0.99"), D("0.99")),
        ("web", 2, 4, D("0.49"), D("0.49")),
        ("web", 2, 4, D("0.49"), None),
        ("magasin", 2, 2, D("0.99"), D("0.49")),
        ("magasin", 3, 3, D("1.99"), D("1.99")),
    ]
