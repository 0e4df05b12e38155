"""The landed sources of the warehouse, read from Parquet tables.

A source folder holds one table per source, named ``<source>.parquet``:

* ``sales_feed``   - sale lines as landed from the daily sales CSV files,
* ``customer_feed`` - records of the customer JSON export,
* ``product_feed`` - lines of the product catalog CSV,
* ``region_sheet`` - rows of the first sheet of the region workbook,
* ``product_updates`` / ``customer_updates`` - attribute changes.

Values stay as text, exactly as the files carried them; the load does all
conversion. Reading by name and selecting columns lets Spark prune the scan
to the columns a job needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SALES_COLUMNS = (
    "sale_id", "order_date", "customer_id", "product_id", "region",
    "quantity", "unit_price", "discount", "load_file", "arrived_at",
)
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "segment", "country", "city", "load_file", "record_no")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "subcategory", "unit_price", "load_file", "record_no")
REGION_COLUMNS = ("region_name", "country", "continent", "row_no")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table of the folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a scan that yields fewer partitions than the cluster has cores.

    A large feed lands as many files and splits on its own, so this is a no-op
    there; a feed landed as one unsplittable file would otherwise leave all of
    its per-line parsing to a single task. Hashing on ``key`` (rather than
    round-robin, which must sort every row to stay deterministic on retry)
    also lays the lines out the way the later per-sale aggregate needs them,
    so that aggregate adds no second shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
    return df


@dataclass(frozen=True)
class Sources:
    """The four sources a load reads."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame
    regions: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str, spread_sales: bool = True) -> "Sources":
        """The sources of ``source_dir``.

        ``spread_sales`` spreads an under-partitioned sales scan by sale id
        (see :func:`spread`); jobs that only aggregate the raw lines, whose
        partial aggregates already run where the lines are read, turn it off.
        """
        sales = read_table(spark, source_dir, "sales_feed")
        return cls(
            sales=spread(sales, "sale_id") if spread_sales else sales,
            customers=read_table(spark, source_dir, "customer_feed"),
            products=read_table(spark, source_dir, "product_feed"),
            regions=read_table(spark, source_dir, "region_sheet"),
        )
