"""Type-2 merge scenarios on small hand-made dimensions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.operators import scd2
from starweave.plans import dimensions as dims
from starweave.plans import model

D1, D2, D3 = dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 1)


def snapshot(spark, rows):
    """Flattened track rows: (track id, name, price)."""
    full = [
        (tid, None, None, 1, 1, name, None, None, "MP3", "Rock", None if price is None else Decimal(price), 10, 20, None, None)
        for tid, name, price in rows
    ]
    cols = [f for f in model.DIM_TRACK.fields if f.name not in ("tk_track", "start_date", "end_date", "is_active")]
    return spark.createDataFrame(full, T.StructType(cols))


def merge(spark, state, rows, day):
    return scd2.merge(state, snapshot(spark, rows), dims.TRACK_SCD2, day, model.OPEN_END).state.checkpoint(eager=True)


def empty(spark):
    return spark.createDataFrame([], model.DIM_TRACK)


def versions(state):
    return sorted(
        (r.tk_track, r.nk_track_id, r.TRACK_UNITPRICE, r.start_date, r.end_date, r.is_active, r.TRACK_Name)
        for r in state.collect()
    )


def test_first_load_numbers_by_natural_key(spark):
    state = merge(spark, empty(spark), [(3, "t3", "1.99"), (1, "t1", "0.99"), (2, "t2", "0.99")], D1)
    assert [(v[0], v[1], v[5]) for v in versions(state)] == [(1, 1, 1), (2, 2, 1), (3, 3, 1)]


def test_price_change_closes_and_opens_new_first_then_changed(spark):
    state = merge(spark, empty(spark), [(1, "t1", "0.99"), (2, "t2", "0.99"), (3, "t3", "1.99")], D1)
    # Track 2 is repriced, track 3 renamed only, track 4 is new.
    state = merge(spark, state, [(1, "t1", "0.99"), (2, "t2", "0.49"), (3, "t3 new", "1.99"), (4, "t4", "0.99")], D2)
    got = versions(state)
    assert got[1] == (2, 2, Decimal("0.99"), D1, D2, 0, "t2")
    assert got[2] == (3, 3, Decimal("1.99"), D1, model.OPEN_END, 1, "t3")
    assert got[3][:2] == (4, 4) and got[4][:3] == (5, 2, Decimal("0.49"))
    assert len(got) == 5


def test_null_price_makes_one_version_not_one_per_refresh(spark):
    state = merge(spark, empty(spark), [(1, "t1", "0.99")], D1)
    state = merge(spark, state, [(1, "t1", None)], D2)
    state = merge(spark, state, [(1, "t1", None)], D2 + dt.timedelta(days=1))
    assert len(versions(state)) == 2
    assert state.where(F.col("is_active") == 1).first().TRACK_UNITPRICE is None


def test_two_changes_on_one_day_leave_a_zero_length_version(spark):
    state = merge(spark, empty(spark), [(1, "t1", "0.99")], D1)
    state = merge(spark, state, [(1, "t1", "0.49")], D3)
    state = merge(spark, state, [(1, "t1", "0.79")], D3)
    got = versions(state)
    assert len(got) == 3
    middle = got[1]
    assert middle[3] == middle[4] == D3 and middle[5] == 0


def test_absent_tracks_stay_active_and_equal_decimals_do_not_change(spark):
    state = merge(spark, empty(spark), [(1, "t1", "1.90"), (2, "t2", "0.99")], D1)
    state = merge(spark, state, [(1, "t1", "1.9")], D2)
    assert [v[5] for v in versions(state)] == [1, 1]
