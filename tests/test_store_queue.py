"""Store sales loaded one source load at a time, on the hand-written store.

The later rows are made up for the test: an unknown track and an unknown customer arrive, a line gets its invoice, and a
line that is a fact already is corrected.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from starweave.functions.schemas import schema
from starweave.jobs.transforms import parsed_invoice_dates
from starweave.plans import store_queue
from starweave.plans.warehouse import Warehouse
from starweave.sources.ods import AsOf, SourceDir
from starweave.sources.tables import Table
from tests.test_golden import S1, S2, TABLES

S3 = dt.datetime(2024, 3, 15, 2, 0)
MORE = {
    "track": [(9, "t9", 10, 1, 1, None, 1000, 10, D("0.99"), S2)],
    "buyer": [(0, "Cy", "Zero", *[None] * 10, S3)],
    "invoice": [
        (3, "store", 0, "2024-02-01 10:00:00", None, None, None, "X", None, D("0.99"), S1),
        (4, "store", 1, "2024-02-02", None, None, None, "X", None, D("0.99"), S2),
        (5, "store", None, "2024-02-03", None, None, None, "X", None, D("0.99"), S2),
    ],
    "invoice_line": [
        (4, "store", 3, 9, D("0.99"), 1, S1),
        (5, "store", 4, 1, D("0.99"), 1, S1),
        (1, "store", 1, 77, D("0.49"), 400, S2),
        (6, "store", 5, 1, D("0.99"), 1, S2),
        (7, "store", 2, 3, D("1.99"), None, S2),
    ],
}


@pytest.fixture
def source(spark, workdir):
    for name, (columns, rows) in TABLES.items():
        frame = spark.createDataFrame(rows + MORE.get(name, []), columns)
        frame.coalesce(1).write.parquet(f"{workdir}/source/{name}.parquet")
    return SourceDir(spark, f"{workdir}/source")


def load(warehouse, source, stamp):
    known = AsOf(source, stamp)
    warehouse.load_dim_track(known, stamp.date())
    warehouse.add_customers(known)
    return store_queue.load_store_sales(warehouse, source, stamp)[1].counts


def state(warehouse):
    facts = {r.nk_invoice_line_id: (r.tk_sales, r.tk_customer, r.AMOUNT) for r in warehouse.read("sales").collect()}
    return facts, {r[0]: tuple(r[1:]) for r in store_queue.waiting_lines(warehouse).collect()}


def test_lines_wait_until_their_track_and_customer_are_known(spark, workdir, source):
    warehouse = Warehouse(spark, f"{workdir}/dwh")
    warehouse.ensure_tables()
    assert store_queue.source_loads(source) == [S1, S2, S3]
    assert load(warehouse, source, S1) == {"candidates": 4, "inserted": 2, "waiting": 2}
    assert state(warehouse)[1] == {2: (S1, "track", None), 4: (S1, "both", None)}
    # Line 5 finds its invoice; the correction of line 1 comes too late; line 7 has no quantity.
    assert load(warehouse, source, S2) == {"candidates": 4, "inserted": 2, "waiting": 2}
    assert load(warehouse, source, S3) == {"candidates": 2, "inserted": 1, "waiting": 1}
    facts, waited = state(warehouse)
    assert waited == {2: (S1, "track", S2), 4: (S1, "both", S3), 6: (S2, "customer", None)}
    # The new customer has the smallest id, but the others keep their keys.
    assert facts == {
        1: (1, 1, D("1.96")),
        3: (2, 2, D("1.99")),
        2: (3, 2, D("0.99")),
        5: (4, 1, D("0.99")),
        4: (5, 3, D("0.99")),
    }
    assert load(warehouse, source, S3) == {"candidates": 1, "inserted": 0, "waiting": 1}
    assert state(warehouse) == (facts, waited)


def test_a_run_stopped_before_the_queue_was_written_is_repeated(spark, workdir, source, monkeypatch):
    warehouse = Warehouse(spark, f"{workdir}/dwh")
    warehouse.ensure_tables()
    load(warehouse, source, S1)
    write = Table.reload

    def stop(table, rows, *more):
        if table.path.endswith("store_queue"):
            raise InterruptedError
        return write(table, rows, *more)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "reload", stop)
        with pytest.raises(InterruptedError):
            load(warehouse, source, S2)
    facts, _ = state(warehouse)
    assert load(warehouse, source, S2)["inserted"] == 0
    assert state(warehouse) == (facts, {2: (S1, "track", S2), 4: (S1, "both", None), 6: (S2, "customer", None)})


def test_a_full_web_load_brings_the_store_sales_back(spark, workdir, source):
    warehouse = Warehouse(spark, f"{workdir}/dwh")
    warehouse.refresh(source, S3.date())
    first = store_queue.load_store_sales(warehouse, source, S3)[1].counts
    warehouse.refresh(source, S3.date())
    assert warehouse.read("sales").where("canal_vente = 'magasin'").isEmpty()
    assert store_queue.load_store_sales(warehouse, source, S3)[1].counts == first


def test_unreadable_dates_go_to_quarantine(spark, workdir):
    columns = schema("source_system string, invoice_id bigint, date_integration timestamp_ntz, invoice_date string")
    rows = [("web", 1, S1, "2024-01-01"), ("web", 2, S1, "soon"), ("web", 3, S1, None)]
    invoices, bad = spark.createDataFrame(rows, columns), Table(spark, f"{workdir}/bad_invoices")
    good = parsed_invoice_dates(invoices, "quarantine", bad)
    assert {r.invoice_id: r.status for r in good.collect()} == {1: "ok", 3: "null"}
    assert [(r.invoice_id, r.invoice_date) for r in bad.read().collect()] == [(2, "soon")]
    with pytest.raises(ValueError):
        parsed_invoice_dates(invoices, "quarantine")
