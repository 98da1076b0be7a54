"""Relational databases as sources and sinks, through Spark's JDBC data source.

Reads are split over a numeric column so every executor fetches a range;
writes go in batches (200 rows by default) and a reload can truncate the
target instead of dropping it, which keeps its declared columns and rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_ROWS = 200


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Every row of a table, fetched in ``partitions`` ranges of ``partition_column``."""
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=properties or {},
    )


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The result of a query evaluated by the database itself."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_batched(
    df: DataFrame,
    url: str,
    table: str,
    batch_rows: int = DEFAULT_BATCH_ROWS,
    truncate_first: bool = False,
    properties: dict[str, str] | None = None,
) -> None:
    """Load rows into a table in batches; with ``truncate_first`` the table is emptied, not dropped."""
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_rows)
        .option("truncate", truncate_first)
        .mode("overwrite" if truncate_first else "append")
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
