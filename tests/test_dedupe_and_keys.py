import datetime as dt

from pyspark.sql import functions as F

from starweave.operators.dedupe import earliest_per_key, latest_per_key
from starweave.operators.keys import assign_dense_keys

T1 = dt.datetime(2024, 1, 15, 2, 0)
T2 = dt.datetime(2024, 4, 15, 2, 30)


def test_latest_per_key_collapses_repeats_and_ignores_null_stamps(spark):
    rows = [
        (1, "a", T1),
        (1, "b", T2),
        (1, "b", T2),  # exact repeat
        (2, "c", T1),
        (2, "z", None),  # a NULL stamp never wins
        (3, None, None),
    ]
    df = spark.createDataFrame(rows, "k bigint, v string, date_integration timestamp_ntz")
    got = {r.k: (r.v, r.date_integration) for r in latest_per_key(df, ["k"]).collect()}
    assert got == {1: ("b", T2), 2: ("c", T1), 3: (None, None)}
    first = {r.k: r.v for r in earliest_per_key(df, ["k"]).collect()}
    assert first == {1: "a", 2: "c", 3: None}


def test_dense_keys_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, "store").otherwise("web").alias("channel"),
        (F.col("id") * 7 + 11).alias("line_id"),
    )
    expected = None
    for parts, ranges in ((1, 1), (3, 5), (8, 13)):
        df = base.repartition(parts)
        keyed = assign_dense_keys(df, ["channel", "line_id"], "sk", 100, partitions=ranges)
        got = sorted((r.channel, r.line_id, r.sk) for r in keyed.collect())
        if expected is None:
            ordered = sorted((r.channel, r.line_id) for r in base.collect())
            expected = [(c, i, 101 + n) for n, (c, i) in enumerate(ordered)]
        assert got == expected


def test_dense_keys_with_clustered_ids(spark):
    # Made-up ids: one dense cluster far away from a few scattered ones.
    scattered = spark.createDataFrame([(1,), (10**15,), (5 * 10**17,)], "line_id bigint")
    cluster = spark.range(10**12, 10**12 + 3000).select(F.col("id").alias("line_id"))
    keyed = assign_dense_keys(cluster.unionByName(scattered), ["line_id"], "sk", 0, partitions=6)
    got = [r.line_id for r in keyed.orderBy("sk").collect()]
    assert got == sorted(got) and len(got) == 3003
    assert keyed.agg(F.min("sk"), F.max("sk"), F.countDistinct("sk")).first() == (1, 3003, 3003)


def test_dense_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "line_id bigint")
    assert assign_dense_keys(df, ["line_id"], "sk", 5).count() == 0


def test_rows_left_out_are_kept_without_a_key(spark):
    df = spark.range(0, 100, numPartitions=4).select("id", F.when(F.col("id") % 3 != 2, F.col("id") % 3 == 0).alias("wanted"))
    for ranges in (1, 7):
        rows = assign_dense_keys(df, ["id"], "sk", 10, partitions=ranges, among=F.col("wanted")).collect()
        assert {r.id: r.sk for r in rows} == {i: 11 + i // 3 if i % 3 == 0 else None for i in range(100)}
