import datetime as dt

import pytest
from pyspark.sql import functions as F

from starweave.functions.dates import parse_status, parse_timestamp, weekday_name

CASES = [
    ("2024-01-05 10:11:12", dt.datetime(2024, 1, 5, 10, 11, 12)),
    (" 2024-01-05T10:11:12 ", dt.datetime(2024, 1, 5, 10, 11, 12)),
    ("2024-01-05", dt.datetime(2024, 1, 5)),
    ("1/2/2024 10:00", dt.datetime(2024, 1, 2, 10, 0)),
    ("01/02/2024 10:00", dt.datetime(2024, 1, 2, 10, 0)),
    ("13/02/2024 09:30", dt.datetime(2024, 2, 13, 9, 30)),
    ("12/13/2024 10:00", dt.datetime(2024, 12, 13, 10, 0)),
    ("29/2/2024 10:00", dt.datetime(2024, 2, 29, 10, 0)),
    ("2024/1/5 10:11:12", dt.datetime(2024, 1, 5, 10, 11, 12)),
    ("2024/12/31 23:59:59", dt.datetime(2024, 12, 31, 23, 59, 59)),
    ("2024-02-30 10:00:00", None),
    ("31/31/2023 10:00", None),
    ("2/29/2023 10:00", None),
    ("2024-01-05 24:00:00", None),
    ("2024-01-05 10:11:60", None),
    ("2024-1-05 10:11:12", None),
    ("2024-01-05 10:11", None),
    ("N/A", None),
    ("tomorrow", None),
    ("", None),
    (" ", None),
    (None, None),
]


def test_layouts_first_valid_wins(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", parse_timestamp("t").alias("ts")).collect()}
    for i, (text, expected) in enumerate(CASES):
        assert got[i] == expected, text


def test_status(spark):
    df = spark.createDataFrame([("2024-01-05",), ("  ",), (None,), ("bad",)], "t string")
    ts = parse_timestamp("t")
    got = [r.s for r in df.select(parse_status("t", ts).alias("s")).collect()]
    assert got == ["ok", "null", "null", "bad"]


@pytest.mark.parametrize("day,name", [(dt.date(2024, 1, 1), "Monday"), (dt.date(2024, 1, 6), "Saturday")])
def test_weekday_names(spark, day, name):
    df = spark.createDataFrame([(day,)], "d date")
    assert df.select(weekday_name(F.col("d"))).first()[0] == name
