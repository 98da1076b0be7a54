"""Multi-run warehouse scenarios on a tiny hand-written operational store.

The rows are made up for the test: one artist, two albums (one naming an
unknown artist), three tracks (one without genre, one without album), two
customers (one without support employee), one playlist naming an unknown
track, web invoices with an unknown customer and a line without invoice,
and store invoices whose ids collide with web ones.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starweave.plans import layers, model
from starweave.plans.warehouse import Warehouse, store_inputs_from_ods
from starweave.sources.ods import OperationalStore, SourceDir
from starweave.sources.tables import Table

S1 = dt.datetime(2024, 1, 15, 2, 0)
S2 = dt.datetime(2024, 2, 15, 2, 0)

TABLES = {
    "artist": ("artist_id bigint, name string, date_integration timestamp_ntz", [(1, "Ada", S1)]),
    "album": (
        "album_id bigint, title string, artist_id bigint, date_integration timestamp_ntz",
        [(10, "First", 1, S1), (11, "Lost", 99, S1)],
    ),
    "genre": ("genre_id bigint, name string, date_integration timestamp_ntz", [(1, "Rock", S1)]),
    "media_type": ("media_type_id bigint, name string, date_integration timestamp_ntz", [(1, "MP3", S1)]),
    "track": (
        "track_id bigint, name string, album_id bigint, media_type_id bigint, genre_id bigint, composer string, "
        "milliseconds bigint, bytes bigint, unit_price decimal(10,2), date_integration timestamp_ntz",
        [
            (1, "t1", 10, 1, 1, None, 1000, 10, D("0.99"), S1),
            (2, "t2", 11, 1, None, None, 1000, 10, D("0.99"), S1),
            (3, "t3", None, 1, 1, None, 1000, 10, D("1.99"), S1),
        ],
    ),
    "employee": (
        "employee_id bigint, last_name string, first_name string, title string, reports_to bigint, "
        "hire_date timestamp_ntz, email string, date_integration timestamp_ntz",
        [(7, "Lee", "Sam", "Support", None, S1, "sam@example.invalid", S1)],
    ),
    "buyer": (
        "customer_id bigint, first_name string, last_name string, company string, address string, city string, "
        "state string, country string, postal_code string, phone string, fax string, email string, "
        "support_rep_id bigint, date_integration timestamp_ntz",
        [
            (1, "Ann", "One", None, None, None, None, None, None, None, None, None, 7, S1),
            (2, "Bob", "Two", None, None, None, None, None, None, None, None, None, None, S1),
        ],
    ),
    "playlist": ("playlist_id bigint, name string, date_integration timestamp_ntz", [(1, "Mix", S1)]),
    "playlist_track": (
        "playlist_id bigint, track_id bigint, date_integration timestamp_ntz",
        [(1, 1, S1), (1, 2, S1), (1, 9, S1)],
    ),
    "invoice": (
        "invoice_id bigint, source_system string, customer_id bigint, invoice_date string, billing_address string, "
        "billing_city string, billing_state string, billing_country string, billing_postal_code string, "
        "total decimal(10,2), date_integration timestamp_ntz",
        [
            (1, "web", 1, "2024-01-01 09:00:00", None, None, None, "X", None, D("2.97"), S1),
            (2, "web", 2, "2024-01-01 15:00:00", None, None, None, "X", None, D("5.97"), S1),
            (3, "web", 9, "2024-01-02 10:00:00", None, None, None, "X", None, D("0.99"), S1),
            (1, "store", 1, "2024-01-02 11:00:00", None, None, None, "X", None, D("1.96"), S1),
            (2, "store", 2, "2024-01-06 12:00:00", None, None, None, "X", None, D("2.98"), S1),
        ],
    ),
    "invoice_line": (
        "invoice_line_id bigint, source_system string, invoice_id bigint, track_id bigint, unit_price decimal(10,2), "
        "quantity int, date_integration timestamp_ntz",
        [
            (1, "web", 1, 1, D("0.99"), 2, S1),
            (2, "web", 1, 2, D("0.99"), 1, S1),
            (3, "web", 2, 3, D("1.99"), 3, S1),
            (4, "web", 3, 1, D("0.99"), 1, S1),
            (5, "web", 8, 1, D("0.99"), 1, S1),
            (1, "store", 1, 2, D("0.49"), 4, S1),
            (2, "store", 2, 9, D("0.99"), 1, S1),
            (3, "store", 2, 3, D("1.99"), 1, S1),
        ],
    ),
}


@pytest.fixture
def store(spark, workdir):
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{workdir}/source/{name}.parquet")
    return OperationalStore(spark, f"{workdir}/ods", base=SourceDir(spark, f"{workdir}/source"))


def facts(warehouse):
    return sorted(
        (r.canal_vente, r.nk_invoice_line_id, r.tk_track, r.AMOUNT, r.UNIT_PRICE) for r in warehouse.read("sales").collect()
    )


def test_refresh_price_change_and_store_integration(spark, workdir, store):
    warehouse = Warehouse(spark, f"{workdir}/dwh")
    warehouse.refresh(store, dt.date(2024, 2, 1))
    dates = {r.InvoiceDate: (r.weekday, r.Hour_) for r in warehouse.read("dim_date").collect()}
    assert dates == {dt.date(2024, 1, 1): ("Monday", 9), dt.date(2024, 1, 2): ("Tuesday", 10)}
    assert [(r.tk_track, r.is_active) for r in warehouse.read("dim_track").orderBy("tk_track").collect()] == [(1, 1), (2, 1), (3, 1)]
    assert sorted(tuple(r) for r in warehouse.read("bridge_playlist_track").collect()) == [(1, 1), (1, 2)]
    assert facts(warehouse) == [("web", 1, 1, D("1.98"), D("0.99")), ("web", 2, 2, D("0.99"), D("0.99")), ("web", 3, 3, D("5.97"), D("1.99"))]

    before = facts(warehouse)
    warehouse.refresh(store, dt.date(2024, 2, 1))
    assert facts(warehouse) == before

    # Second snapshot: track 2 repriced, track 3 renamed, track 4 added.
    schema, _ = TABLES["track"]
    store.append("track", spark.createDataFrame(
        [(1, "t1", 10, 1, 1, None, 1000, 10, D("0.99"), S2), (2, "t2", 11, 1, None, None, 1000, 10, D("0.49"), S2),
         (3, "t3 renamed", None, 1, 1, None, 1000, 10, D("1.99"), S2), (4, "t4", 10, 1, 1, None, 1000, 10, D("0.99"), S2)],
        schema,
    ))
    warehouse.refresh(store, dt.date(2024, 3, 1))
    versions = {r.tk_track: (r.nk_track_id, r.is_active, r.end_date, r.TRACK_Name) for r in warehouse.read("dim_track").collect()}
    assert versions[2] == (2, 0, dt.date(2024, 3, 1), "t2")
    assert versions[3] == (3, 1, model.OPEN_END, "t3")
    assert versions[4][:2] == (4, 1) and versions[5][:2] == (2, 1)
    assert sorted(tuple(r) for r in warehouse.read("bridge_playlist_track").collect()) == [(1, 1), (1, 2), (1, 5)]
    assert ("web", 2, 5, D("0.99"), D("0.99")) in facts(warehouse)

    invoices, sale_lines = store_inputs_from_ods(store)
    dates_report, sales_report = warehouse.integrate_store(invoices, sale_lines)
    assert dates_report.counts["added"] == 1
    dates = {r.InvoiceDate: (r.weekday, r.Hour_) for r in warehouse.read("dim_date").collect()}
    assert dates[dt.date(2024, 1, 6)] == ("Saturday", 12) and dates[dt.date(2024, 1, 2)] == ("Tuesday", 10)
    assert sales_report.counts == {"candidates": 3, "inserted": 2, "orphans": 1, "unknown_track": 1, "unknown_customer": 0}
    stored = [f for f in facts(warehouse) if f[0] == "magasin"]
    assert stored == [("magasin", 1, 5, D("1.96"), None), ("magasin", 3, 3, D("1.99"), None)]
    assert sum(f[3] for f in facts(warehouse)) == D("12.89")
    keys = sorted(r.tk_sales for r in warehouse.read("sales").collect())
    assert keys == list(range(1, 6))

    again = warehouse.integrate_store(invoices, sale_lines)[1].counts
    assert (again["candidates"], again["orphans"], again["inserted"]) == (1, 1, 0)
    # Leaving out loaded lines before their rows are read changes nothing: the orphan is still retried.
    fresh = store_inputs_from_ods(store, warehouse.loaded_lines("magasin"))
    assert [r.invoice_line_id for r in fresh[1].collect()] == [2]
    assert warehouse.integrate_store(*fresh)[1].counts == again

    warehouse.refresh(store, dt.date(2024, 3, 1))
    assert len(facts(warehouse)) == 3 and warehouse.read("dim_date").count() == 2


def test_repeated_snapshot_does_not_multiply_facts_or_bridge_rows(spark, workdir, store):
    warehouse = Warehouse(spark, f"{workdir}/dwh")
    warehouse.refresh(store, dt.date(2024, 2, 1))
    for name in model.SOURCE_TABLES:
        rows = store.read(name).where(F.col(model.STAMP) == F.lit("2024-01-15 02:00:00").cast("timestamp_ntz"))
        store.append(name, rows.withColumn(model.STAMP, F.lit("2024-02-15 02:00:00").cast("timestamp_ntz")))
    warehouse.refresh(store, dt.date(2024, 3, 1))
    assert len(facts(warehouse)) == 3
    assert warehouse.read("bridge_playlist_track").count() == 2
    assert warehouse.read("dim_track").count() == 3


def test_store_staging_violations_block_the_write(spark, workdir):
    base = TABLES["invoice"]
    rows = base[1] + [
        (1, "store", 1, "2024-01-03 11:00:00", None, None, None, "X", None, D("1.96"), S2),
        (5, "store", None, "2024-01-04 11:00:00", None, None, None, "X", None, D("1.00"), S1),
        (6, "store", 1, "2024-01-04 11:00:00", None, None, None, "X", "12345678901", D("1.00"), S1),
    ]
    invoices = spark.createDataFrame(rows, base[0])
    lines = spark.createDataFrame(TABLES["invoice_line"][1], TABLES["invoice_line"][0])
    found = sorted((r.rule, r.id) for r in layers.store_staging_violations(invoices, lines).collect())
    assert found == [("duplicate_key", 1), ("not_null:customer_id", 5), ("too_long:billing_postal_code", 6)]
    with pytest.raises(layers.StagingRulesBroken):
        layers.stage_store_sources(invoices, lines, spark, f"{workdir}/staging", strict=True)
    assert not Table(spark, f"{workdir}/staging/invoice").exists()
