"""Stored tables: replace, reload, append by name, added columns and stopped writes."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.plans import layers
from starweave.plans.warehouse import TABLE_SCHEMAS, Warehouse
from starweave.sources.ods import OperationalStore, SourceDir
from starweave.sources.tables import Table


def test_replace_takes_the_incoming_schema(spark, workdir):
    table = Table(spark, f"{workdir}/t")
    table.replace(spark.createDataFrame([("x", 1)], "a string, b int"))
    out = table.replace(spark.createDataFrame([(1.5,)], "c double"))
    assert out.columns == ["c"] and [r.c for r in out.collect()] == [1.5]


def test_reload_keeps_declared_schema_and_casts_by_name(spark, workdir):
    table = Table(spark, f"{workdir}/t")
    table.replace(spark.createDataFrame([(1, "x")], "id bigint, name string"))
    out = table.reload(spark.createDataFrame([("y", 2)], "name string, id int"))
    assert out.schema["id"].dataType == T.LongType()
    assert [(r.id, r.name) for r in out.collect()] == [(2, "y")]


def test_append_by_name_fills_missing_columns_and_defaults(spark, workdir):
    table = Table(spark, f"{workdir}/t")
    table.replace(spark.createDataFrame([(1, "old", None)], "id bigint, note string, stamp string"))
    table.append(spark.createDataFrame([("new-stamp", 2)], "stamp string, id bigint"))
    table.append(spark.createDataFrame([(3, None)], "id bigint, stamp string"), defaults={"stamp": F.lit("default")})
    table.append(spark.createDataFrame([(4,)], "id bigint"), defaults={"stamp": F.lit("default")})
    got = sorted((r.id, r.note, r.stamp) for r in table.read().collect())
    assert got == [(1, "old", None), (2, None, "new-stamp"), (3, None, None), (4, None, "default")]


def test_append_rejects_unknown_columns(spark, workdir):
    table = Table(spark, f"{workdir}/t")
    table.replace(spark.createDataFrame([(1,)], "id bigint"))
    with pytest.raises(ValueError):
        table.append(spark.createDataFrame([(1, 2)], "id bigint, other int"))


def test_added_columns_read_null_in_old_rows(spark, workdir):
    table = Table(spark, f"{workdir}/t")
    table.replace(spark.createDataFrame([(1,)], "id bigint"))
    assert table.add_columns([T.StructField("extra", T.StringType())]) == ["extra"]
    assert table.add_columns([T.StructField("extra", T.StringType())]) == []
    assert [(r.id, r.extra) for r in table.read().collect()] == [(1, None)]


def test_failed_write_leaves_old_rows_readable(spark, workdir):
    table = Table(spark, f"{workdir}/t")
    table.replace(spark.createDataFrame([(1,)], "id bigint"))
    failing = spark.range(3).select(F.raise_error(F.lit("stop")).cast("bigint").alias("id"))
    with pytest.raises(Exception):
        table.reload(failing)
    assert [r.id for r in Table(spark, f"{workdir}/t").read().collect()] == [1]


def test_stopped_writes_never_become_current(spark, workdir, monkeypatch):
    table = Table(spark, f"{workdir}/t")
    table.replace(spark.createDataFrame([(1,)], "id bigint"))
    with monkeypatch.context() as stopped:
        stopped.setattr(Table, "_make_current", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
        for value in (2, 3):
            with pytest.raises(KeyboardInterrupt):
                table.replace(spark.createDataFrame([(value,)], "id bigint"))
            assert [r.id for r in Table(spark, f"{workdir}/t").read().collect()] == [1]
    assert [r.id for r in table.replace(spark.createDataFrame([(4,)], "id bigint")).collect()] == [4]


def test_a_reader_keeps_its_state_while_the_table_is_replaced(spark, workdir):
    table = Table(spark, f"{workdir}/t")
    opened = table.replace(spark.createDataFrame([(1,)], "id bigint"))
    table.replace(spark.createDataFrame([(2,)], "id bigint"))
    assert [r.id for r in opened.collect()] == [1]
    assert [r.id for r in table.read().collect()] == [2]


def test_a_rewritten_log_replaces_the_store_below_it_at_once(spark, workdir):
    spark.createDataFrame([(1, 5)], "id bigint, price int").write.parquet(f"{workdir}/base/track.parquet")
    store = OperationalStore(spark, f"{workdir}/ods", base=SourceDir(spark, f"{workdir}/base"))
    store.append("track", spark.createDataFrame([(2, 5)], "id bigint, price int"))
    assert store.read("track").count() == 2
    store.rewrite("track", store.read("track").withColumn("price", F.lit(4)))
    store.append("track", spark.createDataFrame([(3, 4)], "id bigint, price int"))
    assert sorted(map(tuple, store.read("track").collect())) == [(1, 4), (2, 4), (3, 4)]


def test_warehouse_tables_are_created_empty_with_declared_schemas(spark, workdir):
    warehouse = Warehouse(spark, workdir)
    assert sorted(warehouse.ensure_tables()) == sorted(TABLE_SCHEMAS)
    assert warehouse.ensure_tables() == []
    for name, schema in TABLE_SCHEMAS.items():
        table = warehouse.read(name)
        assert table.schema.fieldNames() == schema.fieldNames() and table.count() == 0


def test_strict_store_staging_refuses_to_write(spark, workdir):
    # Made-up store rows: invoice 1 has no customer, so the strict load must stop.
    invoices = spark.createDataFrame(
        [(1, "store", None, "2024-01-05 10:00:00", "a", "b", None, "c", "123", Decimal("1.00"), None)],
        "invoice_id bigint, source_system string, customer_id bigint, invoice_date string, billing_address string, "
        "billing_city string, billing_state string, billing_country string, billing_postal_code string, "
        "total decimal(10,2), date_integration timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [(1, "store", 1, 5, Decimal("1.00"), 1, None)],
        "invoice_line_id bigint, source_system string, invoice_id bigint, track_id bigint, unit_price decimal(10,2), "
        "quantity int, date_integration timestamp_ntz",
    )
    with pytest.raises(layers.StagingRulesBroken):
        layers.stage_store_sources(invoices, lines, spark, f"{workdir}/staging", strict=True)
    assert not Table(spark, f"{workdir}/staging/invoice").exists()


def test_quarantined_store_rows_are_whole_and_can_be_staged_after_repair(spark, workdir, smallest):
    source = SourceDir(spark, smallest)
    invoices, lines = source.read("invoice"), source.read("invoice_line")
    staged = layers.stage_store_sources(invoices, lines, spark, f"{workdir}/staging")
    latest = invoices.where("source_system = 'store'").select("invoice_id").distinct().count()
    assert staged.counts["staged_invoices"] + staged.counts["quarantined_invoices"] == latest
    bad = staged.quarantined_invoices
    assert bad.count() > 0 and set(invoices.columns) < set(bad.columns)
    repaired = bad.drop("broken_rules").withColumns(
        {"invoice_date": F.lit("2024-01-05 10:00:00"), "customer_id": F.lit(1).cast("bigint"), "total": F.lit(1).cast("decimal(10,2)")}
        | {c: F.lit("x") for c in invoices.columns if c.startswith("billing_")}
    )
    again = layers.stage_store_sources(repaired.select(*invoices.columns), lines, spark, f"{workdir}/repaired")
    assert again.counts["staged_invoices"] == bad.count() and again.counts["quarantined_invoices"] == 0
