"""Properties of the core operators against brute-force Python on generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starweave.operators.dedupe import latest_per_key
from starweave.operators.keys import assign_dense_keys

STAMPS = [None, dt.datetime(2024, 1, 15, 2), dt.datetime(2024, 4, 15, 2, 30), dt.datetime(2024, 7, 15, 2)]
rows_strategy = st.lists(
    st.tuples(st.integers(0, 6), st.sampled_from(["a", "b", None]), st.sampled_from(STAMPS)), max_size=40
)


def _brute_latest(rows):
    best = {}
    for key, value, stamp in rows:
        rank = (stamp is not None, stamp or dt.datetime.min, value is not None, value or "")
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (key, value, stamp))
    return sorted((v for _, v in best.values()), key=lambda r: r[0])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, v string, date_integration timestamp_ntz")
    got = sorted((tuple(r) for r in latest_per_key(df, ["k"]).collect()), key=lambda r: r[0])
    assert got == _brute_latest(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=st.sets(st.integers(-(10**12), 10**12), max_size=60), start=st.integers(0, 1000), parts=st.integers(1, 9))
def test_dense_keys_match_sorted_positions(spark, ids, start, parts):
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = {r.id: r.sk for r in assign_dense_keys(df, ["id"], "sk", start, partitions=parts).collect()}
    assert got == {i: start + n + 1 for n, i in enumerate(sorted(ids))}
