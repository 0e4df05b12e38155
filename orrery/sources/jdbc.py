"""Reading from and writing to an external relational database over JDBC.

Reads are split on a numeric column into ``num_partitions`` ranges, so each
task fetches its own slice in parallel; the bounds come from one
``min``/``max`` query pushed to the database. Writes go in batches from every
partition at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple:
    """Least and greatest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row["lo"], row["hi"]


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                     properties: dict[str, str], fetch_size: int = 10000) -> DataFrame:
    """``table`` (or a parenthesized query with an alias) read in parallel slices of ``column``."""
    lo, hi = column_bounds(spark, url, table, column, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    props = {**properties, "fetchsize": str(fetch_size)}
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=num_partitions, properties=props)


def write_batched(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append",
                  batch_size: int = 10000) -> None:
    """Insert ``df`` into ``table`` in batches of ``batch_size`` rows per partition."""
    df.write.jdbc(url, table, mode=mode, properties={**properties, "batchsize": str(batch_size)})
