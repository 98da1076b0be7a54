"""Column functions on texts shared by the operators.

A word is a run of characters that are no ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("bigint")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where inner functions read it per element."""
    return F.transform(F.array(value), use)[0]


def in_small_batches(texts: DataFrame) -> DataFrame:
    """The same rows; from now on the session hands Python at most 1000 rows or about 16 MB at a time.

    Texts can be long, and a worker holds a batch of them several times over.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")
    return texts
