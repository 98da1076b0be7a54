"""What keeps loads of large logs within a machine's memory, disk and time."""

import datetime as dt
import os
from functools import partial

import pytest
from pyspark.sql import functions as F

from starweave.jobs.history import version_valid_on
from starweave.operators.keys import assign_dense_keys
from starweave.plans import facts as fx
from starweave.plans import model
from starweave.plans.warehouse import Warehouse
from starweave.session import RUNTIME_SETTINGS
from starweave.sources.tables import conform, hadoop_path
from starweave.streaming import loads as streams


@pytest.fixture
def shuffled_joins(spark):
    """Settings under which small tables meet as large ones do."""
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    before = {name: spark.conf.get(name, None) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_lines_of_a_frequent_track_are_divided_among_tasks(spark, shuffled_joins):
    ids = spark.range(0, 60_000, numPartitions=8)
    lines = ids.select("id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("track_id"), (F.col("id") % 500).alias("customer_id"))
    scattered = ids.repartition(8)  # as stored rows are, which must be shuffled to be aggregated
    tracks = scattered.select(F.col("id").alias("nk_track_id"), (F.col("id") + 1).alias("tk_track"))
    customers = scattered.where("id < 500").select(F.col("id").alias("nk_customer_id"), (F.col("id") + 1).alias("tk_customer"))
    keyed = fx.attach_keys(lines, fx.track_key_map(tracks), fx.customer_key_map(customers), how="left")
    assert len(keyed.where("tk_track = nk_track_id + 1 and tk_customer = nk_customer_id + 1").collect()) == 60_000
    keyed.collect()
    assert "skew=true" in keyed._jdf.queryExecution().executedPlan().toString()


def test_sales_of_a_frequent_track_are_divided_when_they_find_their_version(spark, shuffled_joins):
    ids, day = spark.range(0, 60_000, numPartitions=8), dt.date(2024, 1, 5)
    facts = ids.select("id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("tk_track"), F.lit(day).alias("date_"))
    scattered = ids.repartition(8)
    sold = scattered.select(F.col("id").alias("tk_track"), (F.col("id") + 1).alias("nk_track_id"))
    ends = [F.lit(dt.date(year, 1, 1)).alias(name) for name, year in (("start_date", 2024), ("end_date", 2025))]
    versions = sold.select("nk_track_id", (F.col("nk_track_id") * 2).alias("tk_track"), F.lit(1).alias("TRACK_UNITPRICE"), *ends)
    matched = version_valid_on(facts, sold, versions)
    assert len(matched.where("valid_tk_track = 2 * (tk_track + 1) and list_price = 1").collect()) == 60_000
    matched.collect()
    assert "skew=true" in matched._jdf.queryExecution().executedPlan().toString()


def test_only_new_and_repriced_tracks_are_looked_up(spark, workdir):
    """An unchanged track opens no version, so a load leaves it out before it finds albums and artists."""
    warehouse = Warehouse(spark, f"{workdir}/warehouse")
    before = spark.createDataFrame([(1, 1), (2, 2), (3, None), (4, None), (5, 5)], "track_id long, price int")
    stored = before.selectExpr(
        "track_id as tk_track", "track_id as nk_track_id", "price as TRACK_UNITPRICE", "int(track_id < 5) as is_active"
    )
    warehouse.table("dim_track").reload(conform(stored, model.DIM_TRACK), model.DIM_TRACK)
    now = [(1, 1), (2, 3), (3, None), (4, 4), (5, 5), (6, None), (None, 1)]
    rows = spark.createDataFrame(now, "track_id long, price int").selectExpr("track_id", "cast(price as decimal(10,2)) as unit_price")
    assert {row["track_id"] for row in warehouse.new_or_repriced(rows).collect()} == {2, 4, 5, 6, None}


def test_a_frequent_key_is_divided_where_partitions_are_few(spark, shuffled_joins):
    """With eight partitions, a key with a quarter of the rows is less than five times a usual partition."""
    factor = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    spark.conf.set(factor, RUNTIME_SETTINGS.get(factor, "5"))
    ids = spark.range(0, 60_000, numPartitions=8)
    rows = ids.select("id", F.when(F.col("id") % 4 == 0, 0).otherwise(F.col("id")).alias("key"))
    joined = rows.join(ids.select(F.col("id").alias("key"), F.lit(1).alias("found")), "key", "left")
    assert len(joined.where("found = 1").collect()) == 60_000
    joined.collect()
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_lines_meet_their_track_before_they_take_on_the_invoice(spark, shuffled_joins):
    """The lines of a frequent track go through one join, which moves no address of an invoice."""
    at, day = dt.datetime(2024, 1, 5), "2024-01-05"
    lines = spark.createDataFrame(
        [("web", i, i % 4, 7 if i else 8, i, at) for i in range(6)],
        "source_system string, invoice_line_id long, invoice_id long, track_id long, quantity int, date_integration timestamp_ntz",
    )
    invoices = spark.createDataFrame(
        [("web", i, customer, day, *["made-up street"] * 4, at) for i, customer in ((0, 1), (1, None), (2, 9))],
        "source_system string, invoice_id long, customer_id long, invoice_date string, billing_address string, "
        "billing_city string, billing_country string, billing_postal_code string, date_integration timestamp_ntz",
    )
    tracks = spark.createDataFrame([(7, 70)], "nk_track_id long, tk_track long")
    customers = spark.createDataFrame([(1, 10), (None, 11)], "nk_customer_id long, tk_customer long")
    keyed = fx.keyed_sale_lines(lines, invoices, tracks, customers)
    got = keyed.select("invoice_line_id", "tk_track", "tk_customer", "__has_invoice", "invoice_ts").collect()
    day = dt.datetime(2024, 1, 5)
    assert sorted(map(tuple, got)) == [
        (0, None, 10, True, day), (1, 70, None, True, day), (2, 70, None, True, day),
        (3, 70, None, None, None), (4, 70, 10, True, day), (5, 70, None, True, day),
    ]
    steps = keyed._sc._jvm.PythonSQLUtils.explainString(keyed._jdf.queryExecution(), "formatted").split("\n\n")
    moved = [step for step in steps if "hashpartitioning(track_id" in step]
    assert moved and not any("billing_address" in step for step in moved)
    # Nor does the search for the customer.
    moved = [step for step in steps if "hashpartitioning(customer_id" in step]
    assert moved and not any("billing_address" in step for step in moved)


def test_tasks_do_not_grow_with_the_rows(spark, shuffled_joins):
    """More rows make more tasks, not larger ones, however few partitions the session asks for."""
    rows = spark.range(0, 200_000, numPartitions=8).withColumn("text", F.sha2(F.col("id").cast("string"), 256))
    keyed = assign_dense_keys(rows, ["id"], "key")
    assert keyed.where("key = id + 1").count() == 200_000
    assert len(set(keyed.inputFiles())) > 8


def test_a_load_removes_its_intermediate_rows(spark, workdir):
    runs, file_system = hadoop_path(spark, os.path.dirname(workdir))
    settled = lambda: {
        str(x.getPath()) for x in (file_system.listStatus(runs) if file_system.exists(runs) else []) if "/settled-" in str(x.getPath())
    }
    before = settled()
    warehouse = Warehouse(spark, f"{workdir}/warehouse")
    times = spark.createDataFrame([(dt.datetime(2024, 1, d, 9),) for d in (5, 5, 6)], "invoice_ts timestamp_ntz")
    assert warehouse.add_dates(times).counts == {"added": 2}
    assert warehouse.read("dim_date").count() == 2
    assert settled() == before


def test_a_load_of_many_files_goes_through_at_once(spark, workdir):
    """The first row of an id wins, and files have no batches of their own."""

    def land(load):
        rows = spark.createDataFrame([(i, load) for i in range(6 * load)], "id bigint, load int").repartition(3)
        streams.land_load(rows, f"{workdir}/rows", f"load-{load}")

    def start():
        rows = streams.read_landing(spark, f"{workdir}/rows/*", spark.createDataFrame([], "id bigint, load int").schema)
        return streams.write_append(rows.dropDuplicates(["id"]), f"{workdir}/out", f"{workdir}/checkpoint")

    streams.run_load_by_load(start, [partial(land, load) for load in (1, 2)])
    got = spark.read.parquet(f"{workdir}/out").collect()
    assert sorted(map(tuple, got)) == [(i, 1 if i < 6 else 2) for i in range(12)]
    assert len([name for name in os.listdir(f"{workdir}/checkpoint/commits") if name.isdigit()]) < 6
