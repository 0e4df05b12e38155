"""The stored star-schema warehouse and the jobs that load and maintain it.

Tables live in one Spark database whose location is the warehouse folder.
Every logical table (``dim_product``, ``fact_sales``, ``monthly_sales``, ...)
is a view over its current physical snapshot ``<name>__v<N>``:

* appends (new dimension members, new facts, rejects) go into the current
  snapshot;
* rewrites (a refreshed summary, an updated dimension, a re-clustered fact
  table) write snapshot ``N+1`` in full and only then repoint the view, so
  readers keep seeing the complete old table until the new one is complete;
* changes to stored sales write only the months they touch. The other months
  of snapshot ``N+1`` are the folders they were in before, which a small table
  beside the snapshot (``_folders/<name>__v<N+1>``) lists.

The fact table is partitioned by order month (``year_month``) and each
month's files are sorted by customer and product key, so month filters prune
whole folders and key joins read ordered row groups.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from orrery.functions.labels import date_key, year_month_label
from orrery.operators import dimensions as dims
from orrery.operators import buyers, history
from orrery.operators.facts import (
    FACT_COLUMNS,
    OTHER_REGION,
    RAW_SALES_COLUMNS,
    UNKNOWN,
    LoadOptions,
    Lookups,
    accepted_facts,
    evaluate_lines,
    first_accepted_of_files,
    rejected_lines,
)
from orrery.operators.regions import AliasMap, JoinedAliases
from orrery.operators.reports import REVENUE_TYPE, monthly_summary
from orrery.plans.star import Conformed
from orrery.session import materialize
from orrery.sources.tables import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, REGION_COLUMNS, Sources

log = logging.getLogger(__name__)

TABLE_COMMENTS = {
    "dim_product": "Products: one member per product id, first catalog line wins",
    "dim_customer": "Customers: one member per customer id, first export record wins",
    "dim_region": "Regions: one member per region name, first listed country wins",
    "dim_date": "Calendar days that have order lines, keyed yyyyMMdd",
    "fact_sales": "Sale lines: four dimension keys and the line measures, partitioned by order month",
    "sales_rejects": "Sale lines that broke a load rule, with the first broken rule",
    "sale_index": "Ids of all stored sales, partitioned by a hash, so that a load finds its own without reading facts",
    "load_log": "Landed sales files already loaded, with their line counts",
    "monthly_sales": "Revenue, distinct customers and lines per order month",
    "monthly_buyers": "The customers that bought in each order month, as bitmaps that add up over any months",
    "added_dimensions": "Dimensions added to the star, and the fact column that each describes",
    "withdrawn_files": "Landed sales files taken back out of the warehouse, which no load takes again",
}

REQUIRED_SOURCE_COLUMNS = {
    "sales_feed": ("sale_id", "order_date", "customer_id", "product_id", "region",
                   "quantity", "unit_price", "discount", "load_file", "arrived_at"),
    "customer_feed": CUSTOMER_COLUMNS,
    "product_feed": PRODUCT_COLUMNS,
    "region_sheet": REGION_COLUMNS,
}


INDEX_PARTS = 64


class MissingColumnsError(ValueError):
    """Raised before any row is processed when a source lacks required columns."""


def require_columns(sources: Sources) -> None:
    """Check every source's columns by name and name every missing one."""
    frames = {"sales_feed": sources.sales, "customer_feed": sources.customers,
              "product_feed": sources.products, "region_sheet": sources.regions}
    missing = {name: [c for c in cols if c not in frames[name].columns]
               for name, cols in REQUIRED_SOURCE_COLUMNS.items()}
    missing = {k: v for k, v in missing.items() if v}
    if missing:
        detail = "; ".join(f"{k}: {', '.join(v)}" for k, v in missing.items())
        raise MissingColumnsError(f"sources lack required columns: {detail}")


@dataclass
class LoadReport:
    """What one load wrote."""

    inserted: dict[str, int]
    loaded_lines: int
    rejected_lines: int


class Warehouse:
    """A star-schema warehouse in the database ``database`` located at ``location``."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.db = database or f"orrery_{hashlib.sha1(self.location.encode()).hexdigest()[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.db} LOCATION '{self.location}'")
        self.summaries: list[str] = []
        self._register_stored()

    def _stored(self) -> list[tuple[str, int, str, bool]]:
        """Snapshot folders at the location: table, version, path, and whether the write was finished."""
        paths = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        folder = paths(self.location)
        store = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = []
        for status in store.listStatus(folder) if store.exists(folder) else []:
            path = status.getPath()
            if name := re.fullmatch(r"(\w+)__v(\d+)", path.getName()):
                found.append((name[1], int(name[2]), path.toString(), store.exists(paths(path, "_SUCCESS"))))
        return found

    def _register_stored(self) -> None:
        """Make tables that an earlier session stored at the location known to this session's catalog.

        Only folders of finished writes count, and each name's latest one is shown.
        """
        known = {r["tableName"] for r in self.spark.sql(f"SHOW TABLES IN {self.db}").collect()}
        latest: dict[str, int] = {}
        for table, version, path, finished in self._stored():
            if not finished:
                continue
            latest[table] = max(latest.get(table, 0), version)
            if f"{table}__v{version}" in known:
                continue
            name = f"{self.db}.{table}__v{version}"
            self.spark.catalog.createTable(name, path, "parquet")
            if self.spark.sql(f"DESCRIBE TABLE {name}").where("col_name = '# Partition Information'").count():
                self.spark.catalog.recoverPartitions(name)
                self._link_partitions(table, version)
        for name, version in latest.items():
            if name not in known or version > 1:  # a stopped job may have left readers at an older snapshot
                self._point(name, f"{self.db}.{name}__v{version}")

    # ------------------------------------------------------------ snapshots

    def _versions(self, name: str) -> list[int]:
        rows = self.spark.sql(f"SHOW TABLES IN {self.db} LIKE '{name}__v*'").collect()
        return sorted(int(r["tableName"].rpartition("__v")[2]) for r in rows)

    def physical(self, name: str) -> str | None:
        """The current snapshot table of ``name``, or None."""
        v = self._versions(name)
        return f"{self.db}.{name}__v{v[-1]}" if v else None

    def exists(self, name: str) -> bool:
        return self.physical(name) is not None

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.db}.{name}")

    def _point(self, name: str, physical: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.db}.{name} AS SELECT * FROM {physical}")

    def write_snapshot(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` in full as the next snapshot of ``name``, then repoint the view.

        The version is one that no folder has yet: a write that was stopped leaves its folder behind.
        """
        version = 1 + max((v for table, v, *_ in self._stored() if table == name), default=0)
        physical = f"{self.db}.{name}__v{version}"
        writer = df.write.format("parquet").option("compression", "zstd").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(physical)
        if name in TABLE_COMMENTS:
            comment = TABLE_COMMENTS[name].replace("'", "")
            self.spark.sql(f"COMMENT ON TABLE {physical} IS '{comment}'")
        self._point(name, physical)
        return physical

    def _folders(self, name: str, version: int) -> dict[str, int]:
        """The partitions of a snapshot that lie in an older one's folder, and that one's version."""
        path = f"{self.location}/_folders/{name}__v{version}"
        paths = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        if not paths.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(paths):
            return {}
        return {r["partition"]: r["version"] for r in self.spark.read.parquet(path).collect()}

    def _link_partitions(self, name: str, version: int) -> None:
        """Add the partitions that a snapshot shares with older ones to its table."""
        shared = " ".join(f"PARTITION ({part}) LOCATION '{self.location}/{name}__v{of}/{part.replace(chr(39), '')}'"
                          for part, of in self._folders(name, version).items())
        if shared:
            self.spark.sql(f"ALTER TABLE {self.db}.{name}__v{version} ADD IF NOT EXISTS {shared}")

    def replace_partitions(self, name: str, rows: DataFrame, column: str, values: list) -> str:
        """Write the next snapshot of a table, in which ``rows`` replace the partitions ``values`` of ``column``.

        All other partitions stay in the folders where they are. Readers see the
        snapshot once the caller points the view to it; the list of shared folders
        is written first, so a finished snapshot is always complete.
        """
        current = self._versions(name)[-1]
        version = 1 + max(v for table, v, *_ in self._stored() if table == name)
        older = self._folders(name, current)
        parts = [r["partition"].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.db}.{name}__v{current}").collect()]
        kept = [f"{column}='{p}'" for p in parts if p not in map(str, values)]
        self.spark.createDataFrame([(p, older.get(p, current)) for p in kept], "partition string, version int") \
            .coalesce(1).write.parquet(f"{self.location}/_folders/{name}__v{version}")
        physical = f"{self.db}.{name}__v{version}"
        rows.write.format("parquet").option("compression", "zstd").mode("errorifexists").partitionBy(column).saveAsTable(physical)
        self._link_partitions(name, version)
        return physical

    def append(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        """Append rows to the current snapshot (creating the first one if needed)."""
        physical = self.physical(name)
        if physical is None:
            self.write_snapshot(name, df, partition_by)
            return
        # a column that was added later, such as the key of a new dimension, starts as null
        target = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                  for f in self.spark.table(physical).schema]
        writer = df.select(*target).write.format("parquet").option("compression", "zstd").mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(physical)
        self._point(name, physical)  # a rewrite may have been stopped before readers were sent to it

    # ------------------------------------------------------------ index of stored sales

    @contextmanager
    def _changing_sales(self) -> Iterator[None]:
        """Mark the index of stored sales as unsure until facts and index are both written.

        The mark is a file of its own. If the job stops it stays, and the next job
        builds the index anew and notes that under the mark's name.
        """
        mark = uuid.uuid4().hex
        self._mark("open", mark)
        yield
        paths = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        path = paths(f"{self.location}/_open/{mark}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, False)

    def _mark(self, kind: str, name: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.location}/_{kind}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(path).close()

    def _marks(self, kind: str) -> set[str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.location}/_{kind}")
        store = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return {f.getPath().getName() for f in store.listStatus(path)} if store.exists(path) else set()

    @staticmethod
    def _index_parts(ids: DataFrame) -> DataFrame:
        return ids.select("order_id", F.pmod(F.xxhash64("order_id"), F.lit(INDEX_PARTS)).cast("int").alias("part"))

    @classmethod
    def _index_rows(cls, ids: DataFrame) -> DataFrame:
        return cls._index_parts(ids).repartition("part").sortWithinPartitions("part", "order_id")

    def stored_sales(self, ids: DataFrame) -> DataFrame:
        """Those of the ``order_id`` in ``ids`` that have a fact."""
        return self._index_of(ids).join(ids.select("order_id"), "order_id", "left_semi")

    def _index_of(self, ids: DataFrame) -> DataFrame:
        """The parts of the index that can hold ``ids``."""
        stopped = self._marks("open") - self._marks("settled")
        if stopped or not self.exists("sale_index"):
            self.write_snapshot("sale_index", self._index_rows(self.table("fact_sales")), partition_by=("part",))
            for mark in stopped:
                self._mark("settled", mark)
        parts = [r["part"] for r in self._index_parts(ids).select("part").distinct().collect()]  # at most INDEX_PARTS
        return self.table("sale_index").where(F.col("part").isin(parts)).select("order_id")

    # ------------------------------------------------------------ schema

    STAR_SCHEMA = {
        "dim_product": ("product_key bigint, product_id string, product_name string, category string, "
                        "subcategory string, unit_price decimal(10,2), created_at timestamp, updated_at timestamp"),
        "dim_customer": ("customer_key bigint, customer_id string, customer_name string, segment string, "
                         "country string, city string, created_at timestamp, updated_at timestamp"),
        "dim_region": ("region_key bigint, region_name string, country string, continent string, "
                       "created_at timestamp, updated_at timestamp"),
        "dim_date": ("date_key bigint, full_date date, day int, month int, year int, quarter int, "
                     "day_of_week string, is_weekend boolean, created_at timestamp, updated_at timestamp"),
        "fact_sales": ("order_id string, product_key bigint, customer_key bigint, region_key bigint, date_key bigint, "
                       "quantity int, unit_price decimal(10,2), discount decimal(4,2), total_amount decimal(12,2), "
                       "load_file string, created_at timestamp, year_month string"),
    }

    def create_star_schema(self, drop: bool = False) -> None:
        """Create the five star tables, empty, with their declared types.

        Existing tables are kept unless ``drop`` is set, in which case their
        views are repointed to new, empty snapshots (older snapshots remain
        readable by their own names).
        """
        for name, ddl in self.STAR_SCHEMA.items():
            if self.exists(name) and not drop:
                continue
            empty = self.spark.createDataFrame([], ddl)
            self.write_snapshot(name, empty, partition_by=("year_month",) if name == "fact_sales" else ())

    # ------------------------------------------------------------ dimensions

    def load_dimensions(self, conformed: Conformed, load_ts: dt.datetime,
                        only: tuple[str, ...] | None = None) -> dict[str, int]:
        """Insert unseen members into the dimensions (all four, or those named in ``only``).

        Every dimension's new members are checked before the first write, so
        a rule violation in any of them leaves the warehouse untouched.
        """
        chosen = [(spec, candidates) for spec, candidates in (
            (dims.PRODUCT, conformed.products), (dims.CUSTOMER, conformed.customers),
            (dims.REGION, conformed.regions), (dims.DATE, conformed.dates)) if only is None or spec.name in only]

        def check(item):
            spec, candidates = item
            existing = self.table(spec.name) if self.exists(spec.name) else None
            fresh = dims.new_members(spec, candidates, existing)
            return spec, fresh, existing, dims.check_rows(spec, fresh)

        ts = F.lit(load_ts).cast("timestamp")

        def write(item) -> None:
            spec, fresh, existing, count = item
            if count:
                keyed = dims.number_members(spec, fresh, dims.max_key(spec, existing)).select(*spec.columns)
                self.append(spec.name, keyed.withColumns({"created_at": ts, "updated_at": ts}))

        # The dimensions are independent small jobs: check all of them, then
        # write all of them, each phase as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=len(chosen) or 1) as pool:
            plan = list(pool.map(check, chosen))
            list(pool.map(write, plan))
        inserted = {spec.name: count for spec, _, _, count in plan}
        log.info("new dimension members: %s", inserted)
        return inserted

    # ------------------------------------------------------------ facts

    def keyed_facts(self, facts: DataFrame) -> DataFrame:
        """Replace natural ids by surrogate keys, and add ``year_month``.

        Facts whose lines were checked against stored members have their keys already.
        Dimensions are far smaller than facts; adaptive execution broadcasts
        them at run time once their size is known, and splits skewed
        partitions when a dimension is too large to broadcast.
        """
        keyed = facts.join(self.table("dim_region").select("region_name", "region_key"), "region_name")
        for member in ("product", "customer"):
            members = self.table(f"dim_{member}").select(f"{member}_id", f"{member}_key")
            if f"{member}_key" not in facts.columns:
                keyed = keyed.join(members, f"{member}_id")
            elif "known" in facts.columns:  # lines of unknown members found no key
                placeholder = members.where(F.col(f"{member}_id") == UNKNOWN).first()
                keyed = keyed.withColumn(f"{member}_key", F.coalesce(f"{member}_key", F.lit(placeholder[1]).cast("long")))
        added = self.added_dimensions()
        for name, column in added.items():
            members = self.table(f"dim_{name}").select(F.col(column).alias(f"_{name}"), f"{name}_key")
            keyed = keyed.join(members, keyed[column].eqNullSafe(F.col(f"_{name}")), "left")
        return keyed.select(
            "order_id", "product_key", "customer_key", "region_key",
            date_key(F.col("order_date")).alias("date_key"),
            "quantity", "unit_price", "discount", "total_amount", "load_file",
            *[f"{name}_key" for name in added],
            *(["known"] if "known" in facts.columns else []),
            year_month_label(F.year("order_date"), F.month("order_date")).alias("year_month"),
        )

    def write_facts(self, keyed: DataFrame, load_ts: dt.datetime) -> None:
        """Append keyed facts laid out by month, sorted by customer and product within it.

        Range partitioning on (month, customer, product) gives every task a
        contiguous, evenly sized slice, so a month or a customer holding a
        third of the rows is still spread over many tasks, and each task
        writes few files.
        """
        laid_out = keyed.withColumn("created_at", F.lit(load_ts).cast("timestamp")) \
            .repartitionByRange("year_month", "customer_key", "product_key") \
            .sortWithinPartitions("year_month", "customer_key", "product_key")
        self.append("fact_sales", laid_out, partition_by=("year_month",))

    def _tell_known(self, facts: DataFrame) -> None:
        """Let the stored facts tell whether their members are known, if ``facts`` do. Those stored so far are."""
        if "known" in facts.columns and self.exists("fact_sales") and "known" not in self.table("fact_sales").columns:
            stored = self.table("fact_sales")
            columns = [c for c in stored.columns if c != "year_month"]
            self.write_snapshot("fact_sales", stored.select(*columns, F.lit(True).alias("known"), "year_month"), partition_by=("year_month",))

    def _add_placeholders(self) -> None:
        """Insert the members, all with key 0, that stand for unknown products, customers and regions."""
        now = F.current_timestamp()
        members = {
            "dim_product": {"product_id": UNKNOWN, "product_name": UNKNOWN, "category": UNKNOWN, "unit_price": 0},
            "dim_customer": {"customer_id": UNKNOWN, "customer_name": UNKNOWN},
            "dim_region": {"region_name": OTHER_REGION, "country": UNKNOWN, "continent": UNKNOWN},
        }
        for name, values in members.items():
            natural_key, value = next(iter(values.items()))
            if self.table(name).where(F.col(natural_key) == value).limit(1).count():
                continue
            columns = [F.lit(0 if f.name == f"{name[4:]}_key" else values.get(f.name)).cast(f.dataType).alias(f.name)
                       if not f.name.endswith("ed_at") else now.cast(f.dataType).alias(f.name) for f in self.table(name).schema]
            self.append(name, self.spark.range(1).select(*columns))

    def fact_rows(self) -> DataFrame:
        """Stored facts with natural ids, in the columns of a fact load.

        If a load used placeholders, ``known`` tells which facts needed none.
        """
        f = self.table("fact_sales")
        p = self.table("dim_product").select("product_key", "product_id")
        c = self.table("dim_customer").select("customer_key", "customer_id")
        r = self.table("dim_region").select("region_key", "region_name")
        d = self.table("dim_date").select("date_key", F.col("full_date").alias("order_date"))
        joined = f.join(p, "product_key").join(c, "customer_key").join(r, "region_key").join(d, "date_key")
        return joined.select(*FACT_COLUMNS, *([F.coalesce("known", F.lit(True)).alias("known")] if "known" in f.columns else []))

    def refresh_monthly_sales(self, touched_months: list[str] | None = None) -> None:
        """Rebuild the monthly summary as a new snapshot.

        With ``touched_months``, only those months are recomputed, from all of
        their stored facts (distinct customers do not add up across loads);
        the filter on the partition column reads only those months' folders.
        The other months are carried over from the current summary. Of the
        snapshots written here, the latest two are kept, so a stream doesn't
        pile them up and a running reader can finish.
        """
        if touched_months is None or not self.exists("monthly_sales"):
            fresh = self._summary(self.table("fact_sales"))
        else:
            if not touched_months:
                return
            fresh = self._summary_with(touched_months, self.table("fact_sales").where(F.col("year_month").isin(*touched_months)))
        self._write_summary(fresh)
        if self.exists("monthly_buyers"):
            self._refresh_buyers(touched_months, self.table("fact_sales"))

    def keep_monthly_buyers(self) -> DataFrame:
        """The table ``monthly_buyers``; once it is there, every load and change to stored sales keeps it current."""
        if not self.exists("monthly_buyers"):
            self._refresh_buyers(None, self.table("fact_sales"))
        return self.table("monthly_buyers")

    def _refresh_buyers(self, months: list[str] | None, facts: DataFrame) -> None:
        """Sum up the buyers of ``months`` anew from ``facts``, or those of all months."""
        if months is None:
            self.write_snapshot("monthly_buyers", buyers.monthly_buyers(facts).repartition("year_month"), partition_by=("year_month",))
            return
        fresh = buyers.monthly_buyers(facts.where(F.col("year_month").isin(*months))).repartition("year_month")
        self._point("monthly_buyers", self.replace_partitions("monthly_buyers", fresh, "year_month", months))

    def _summary_with(self, months: list[str], facts: DataFrame) -> DataFrame:
        """The stored monthly summary with ``months`` summed up anew from their stored facts."""
        kept = self.table("monthly_sales").where(~year_month_label(F.col("year"), F.col("month")).isin(*months))
        return kept.unionByName(self._summary(facts))

    def _summary(self, facts: DataFrame) -> DataFrame:
        """The monthly summary of stored facts. Customers are told apart by their keys, so none are looked up."""
        d = self.table("dim_date").select("date_key", F.col("full_date").alias("order_date"))
        return monthly_summary(facts.join(d, "date_key").select("order_date", F.col("customer_key").alias("customer_id"), "total_amount"))

    def _write_summary(self, fresh: DataFrame) -> None:
        self.summaries.append(self.write_snapshot("monthly_sales", fresh.coalesce(1)))
        if len(self.summaries) > 2:
            self.spark.sql(f"DROP TABLE {self.summaries.pop(0)}")

    def show_sales_summary(self) -> None:
        """Create the view ``vw_sales_summary``: sales by month, region, category and segment, always of the stored facts."""
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self.db}.vw_sales_summary AS
            WITH bought AS (
              SELECT year_month, region_key, product_key, customer_key,
                     count(*) AS lines, sum(quantity) AS units, sum(total_amount) AS amount
              FROM {self.db}.fact_sales GROUP BY ALL),
            summed AS (
              SELECT year_month, region_key, category, segment, sum(lines) AS lines, sum(units) AS units,
                     CAST(sum(amount) AS {REVENUE_TYPE}) AS amount, count(DISTINCT customer_key) AS buyers
              FROM bought JOIN {self.db}.dim_product USING (product_key) JOIN {self.db}.dim_customer USING (customer_key)
              GROUP BY ALL)
            SELECT CAST(left(year_month, 4) AS int) AS year, CAST(right(year_month, 2) AS int) AS month, region_name, category,
                   segment, lines AS total_orders, units AS total_quantity, amount AS total_revenue,
                   CAST(amount AS double) / buyers AS avg_revenue_per_customer
            FROM summed JOIN {self.db}.dim_region USING (region_key)""")

    # ------------------------------------------------------------ loads

    def stage(self, df: DataFrame, label: str) -> tuple[DataFrame, str, dict[str, int]]:
        """Write ``df`` once as a new staging table and read it back.

        Facts, rejects and counts are all taken from the staged lines, so the
        line checks run once, and a lost executor re-reads the staged files
        instead of recomputing the checks. Returns the rows, the table's name,
        which the caller drops once the lines are stored, and the numbers of
        accepted (``ok``) and rejected (``bad``) lines, counted while writing.

        The lines are partitioned by whether they were rejected, so the fact
        pass reads only accepted lines and the reject pass only rejected ones.
        Accepted lines leave out the texts that were converted.
        """
        name = f"{self.db}.staged_{label}_{uuid.uuid4().hex[:8]}"
        counts = Observation()
        bad = F.col("reject_reason").isNotNull()
        converted = {c: F.when(bad, F.col(c)) for c in ("order_date", "region", "quantity", "unit_price", "discount")}
        df.observe(counts, F.count_if(~bad).alias("ok"), F.count_if(bad).alias("bad")).withColumns({**converted, "rejected": bad}) \
            .write.format("parquet").option("compression", "zstd").mode("errorifexists").partitionBy("rejected").saveAsTable(name)
        return self.spark.table(name), name, counts.get

    def unstage(self, name: str) -> None:
        """Drop a staging table this run created."""
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def full_load(self, sources: Sources, load_ts: dt.datetime, partial_regions: bool = True,
                  options: LoadOptions = LoadOptions()) -> LoadReport:
        """Read all four sources, load dimensions, then every accepted line as a fact.

        Lines are checked against this run's product catalog, as the
        original load does; every passing line is appended, repeats included.
        """
        require_columns(sources)
        conformed = Conformed(sources, partial_regions, options)
        inserted = self.load_dimensions(conformed, load_ts)
        if options.country_regions is not None:
            self._add_placeholders()
        lookups = self._with_keys(conformed.lookups)
        lines, staged, counts = self.stage(evaluate_lines(sources.sales, lookups, keep=("arrived_at",)), "lines")
        self._store_lines(lines, load_ts, dedupe=False)
        self.unstage(staged)
        self.refresh_monthly_sales()
        self.show_sales_summary()
        report = LoadReport(inserted, counts["ok"], counts["bad"])
        log.info("full load: %s", report)
        return report

    def _with_keys(self, lookups: Lookups) -> Lookups:
        """Lookups of a run's own members with the keys under which they are stored."""
        products, customers = self.table("dim_product"), self.table("dim_customer")
        return replace(
            lookups,
            product_ids=materialize(lookups.product_ids.join(products.select("product_id", "product_key"), "product_id"), "products"),
            customer_ids=materialize(lookups.customer_ids.join(customers.select("customer_id", "customer_key"), "customer_id"), "customers"),
        )

    def _store_lines(self, lines: DataFrame, load_ts: dt.datetime, dedupe: bool) -> None:
        accepted = lines.where(~F.col("rejected"))
        ids = accepted.select(F.col("sale_id").alias("order_id"))
        facts = self.not_stored(first_accepted_of_files(accepted), ids) if dedupe else accepted_facts(accepted)
        self.store_facts(facts, load_ts, written=not dedupe)
        refused = lines.where(F.col("rejected"))
        rejects = rejected_lines(refused, keep=("arrived_at",)).withColumn(
            "rejected_at", F.lit(load_ts).cast("timestamp"))
        if dedupe and self.exists("sales_rejects"):
            stored_files = self.table("sales_rejects").select("load_file").distinct()
            rejects = rejects.join(stored_files, "load_file", "left_anti")
        self.append("sales_rejects", rejects.select(
            *RAW_SALES_COLUMNS, "arrived_at", "reject_reason", "rejected_at"))

    def store_facts(self, facts: DataFrame, load_ts: dt.datetime, written: bool = False) -> None:
        """Append facts with their keys, and their sales to the index.

        Both read the facts, so these are written down first, unless they come line by
        line from a ``written`` table. Without an index nothing but the fact table reads them.
        """
        self._tell_known(facts)
        if self.added_dimensions():
            facts = materialize(facts, "facts")
            self.add_members(facts)
        keyed = self.keyed_facts(facts)
        indexed = self.exists("sale_index")  # else the first job that needs the index builds it
        if indexed and not written:
            keyed = materialize(keyed, "keyed-facts")
        with self._changing_sales():
            self.write_facts(keyed, load_ts)
            if indexed:
                self.append("sale_index", self._index_rows(keyed), partition_by=("part",))

    def not_stored(self, facts: DataFrame, ids: DataFrame | None = None) -> DataFrame:
        """Those of ``facts`` whose sale has no stored fact.

        ``ids`` are their sales, more or repeated ones included, where they can be read without making the facts.
        """
        if not self.exists("fact_sales"):
            return facts
        if ids is None:
            facts = ids = materialize(facts, "candidates")
        return facts.join(self._index_of(ids), "order_id", "left_anti")

    def pending_files(self, sales: DataFrame) -> list[tuple[str, dt.datetime]]:
        """Landed files not yet in the load log, in arrival order.

        One row per file reaches the driver, never a sale line.
        """
        files = sales.select("load_file", "arrived_at").distinct()
        for done in ("load_log", "withdrawn_files"):
            if self.exists(done):
                files = files.join(self.table(done).select("load_file"), "load_file", "left_anti")
        return [(r["load_file"], r["arrived_at"]) for r in files.orderBy("arrived_at", "load_file").collect()]

    def load_sales_batch(self, batch: DataFrame, lookups: Lookups, load_ts: dt.datetime) -> list[str]:
        """Check one batch of landed lines and store each new sale once.

        The earliest file's accepted line of a sale wins within the batch, and
        a sale already stored is skipped, so batches taken in arrival order
        store each sale from its earliest file with an accepted line. A file's
        rejects are written in one job, and files whose rejects are stored are
        skipped. The monthly summary is refreshed for the batch's months, and
        the load log is written last, so a batch that was stopped anywhere is
        repeated in full and changes nothing twice. Withdrawn files are passed
        by. Returns those months.
        """
        if self.exists("withdrawn_files"):
            batch = batch.join(self.table("withdrawn_files"), "load_file", "left_anti")
        lines, staged, _ = self.stage(evaluate_lines(batch, lookups, keep=("arrived_at",)), "batch_lines")
        self.add_dates(lines.select(F.col("_date").alias("full_date")), load_ts)
        touched = sorted(self.touched_months(lines))
        self._store_lines(lines, load_ts, dedupe=True)
        self.refresh_monthly_sales(touched)
        per_file = lines.groupBy("load_file").agg(
            F.min("arrived_at").alias("arrived_at"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        ).withColumn("loaded_at", F.lit(load_ts).cast("timestamp"))
        if self.exists("load_log"):
            per_file = per_file.join(self.table("load_log").select("load_file"), "load_file", "left_anti")
        self.append("load_log", per_file)
        self.unstage(staged)
        return touched

    def add_dates(self, dates: DataFrame, load_ts: dt.datetime) -> None:
        """Insert the calendar days of ``full_date`` that dim_date lacks."""
        days = dims.calendar_days(dates)
        existing = self.table("dim_date") if self.exists("dim_date") else None
        fresh = dims.new_members(dims.DATE, days, existing)
        ts = F.lit(load_ts).cast("timestamp")
        self.append("dim_date", fresh.select(*dims.DATE.columns).withColumns({"created_at": ts, "updated_at": ts}))

    @staticmethod
    def touched_months(lines: DataFrame) -> list[str]:
        """Order months of a batch's accepted lines (at most one row per month)."""
        months = lines.where(F.col("reject_reason").isNull()).select(
            year_month_label(F.year("_date"), F.month("_date")).alias("m")).distinct()
        return [r["m"] for r in months.collect()]

    def incremental_load(self, sources: Sources, load_ts: dt.datetime, files_per_batch: int = 10_000,
                         partial_regions: bool = True, options: LoadOptions = LoadOptions()) -> int:
        """Repeatable load: new dimension members, then pending files in arrival order.

        Lines are checked against the stored dimensions, so a sales-only run
        works. Files already in the load log are skipped, so rerunning or
        resuming after a stop neither loses nor repeats a file. Order dates are
        taken from the pending files alone. A batch holds up to
        ``files_per_batch`` files. Returns the number of files loaded.
        """
        require_columns(sources)
        conformed = Conformed(sources, partial_regions, options)
        self.load_dimensions(conformed, load_ts, only=(dims.PRODUCT.name, dims.CUSTOMER.name, dims.REGION.name))
        lookups = self.stored_lookups(conformed.aliases, options)
        pending = self.pending_files(sources.sales)
        if not pending:
            return 0
        for i in range(0, len(pending), files_per_batch):
            chunk = pending[i:i + files_per_batch]
            names = self.spark.createDataFrame([(f,) for f, _ in chunk], "load_file string")
            batch = sources.sales.join(F.broadcast(names), "load_file", "left_semi")
            self.load_sales_batch(batch, lookups, load_ts)
        self.show_sales_summary()
        return len(pending)

    def stored_lookups(self, aliases: AliasMap | JoinedAliases, options: LoadOptions = LoadOptions()) -> Lookups:
        """What sale lines are checked against: the stored members. Placeholders are added if the options need them."""
        products, customers = self.table("dim_product"), self.table("dim_customer")
        if options.country_regions is not None:
            self._add_placeholders()
        return Lookups(
            product_ids=products.where("product_key > 0").select("product_id", "product_key"),
            customer_ids=customers.where("customer_key > 0").select("customer_id", "customer_key", *(["country"] if options.country_regions is not None else [])),
            aliases=aliases,
            options=options,
        )

    def restate(self, wanted: DataFrame, load_ts: dt.datetime) -> list[str]:
        """Bring the stored facts of some sales to the state in ``wanted``; returns the touched months.

        ``wanted`` has one row per sale, in the columns of a fact load; a sale
        without ``order_date`` loses its fact. Only months that hold a changed
        fact, before or after, are written anew. The monthly summary of the new
        state is written before the facts: a job that is stopped in between finds
        the same differences again. Running again changes nothing.
        """
        self._tell_known(wanted)
        self.add_members(wanted.where(F.col("order_date").isNotNull()))
        facts = self.table("fact_sales")
        told = ["known"] if "known" in facts.columns else []
        if told:
            facts = facts.withColumn("known", F.coalesce("known", F.lit(True)))
            wanted = wanted if "known" in wanted.columns else wanted.withColumn("known", F.lit(True))
        measures = ["product_key", "customer_key", "region_key", "date_key", "quantity", "unit_price", "discount",
                    "total_amount", "load_file", *[f"{name}_key" for name in self.added_dimensions()], *told]
        after = self.keyed_facts(wanted.where(F.col("order_date").isNotNull())).select(
            "order_id", F.struct(*measures).alias("after"), F.col("year_month").alias("month_after"))
        before = facts.join(wanted.select("order_id"), "order_id", "left_semi").select(
            "order_id", F.struct(*measures).alias("before"), F.col("year_month").alias("month_before"), "created_at")
        changed = materialize(after.join(before, "order_id", "full").where(~F.col("after").eqNullSafe(F.col("before"))), "changed")
        months = changed.select(F.explode(F.array("month_before", "month_after")).alias("m")).where("m IS NOT NULL").distinct()
        touched = sorted(r["m"] for r in months.collect())
        if not touched:
            return []
        new = changed.where(F.col("after").isNotNull()).select(
            "order_id", "after.*", F.coalesce("created_at", F.lit(load_ts).cast("timestamp")).alias("created_at"),
            F.col("month_after").alias("year_month"))
        kept = facts.where(F.col("year_month").isin(*touched)).join(changed.select("order_id"), "order_id", "left_anti")
        months_anew = materialize(kept.unionByName(new), "months")
        self._write_summary(self._summary_with(touched, months_anew))
        if self.exists("monthly_buyers"):
            self._refresh_buyers(touched, months_anew)
        laid_out = months_anew.select(*facts.columns).repartitionByRange("year_month", "customer_key", "product_key") \
            .sortWithinPartitions("year_month", "customer_key", "product_key")
        with self._changing_sales():
            self._point("fact_sales", self.replace_partitions("fact_sales", laid_out, "year_month", touched))
            self._index_again(changed.where("before IS NULL"), changed.where("after IS NULL"))
        return touched

    def _index_again(self, new: DataFrame, gone: DataFrame) -> None:
        """Add sales to the index and take others out; only their parts of it are written."""
        if not self.exists("sale_index"):
            return
        new, gone = self._index_parts(new), self._index_parts(gone)
        parts = [r["part"] for r in new.union(gone).select("part").distinct().collect()]
        if parts:
            kept = self.table("sale_index").where(F.col("part").isin(parts)).join(gone.select("order_id"), "order_id", "left_anti")
            rows = self._index_rows(kept.unionByName(new))
            self._point("sale_index", self.replace_partitions("sale_index", rows, "part", parts))

    # ------------------------------------------------------------ maintenance

    def update_dimension(self, spec: dims.DimensionSpec, changes: DataFrame, run_ts: dt.datetime) -> DataFrame:
        """Apply attribute changes to a stored dimension as a new snapshot.

        Per member and attribute, the latest change (by ``changed_at``) that
        sets a non-null value wins; changes for unknown members are ignored.
        Keys and creation times never change; ``updated_at`` moves only on
        changed rows. Returns the new snapshot with a ``changed`` flag.
        """
        current = self.table(spec.name)
        updated = materialize(apply_changes(spec, current, changes, run_ts), "changes")
        self.write_snapshot(spec.name, updated.drop("changed"))
        return updated

    def load_history(self, spec: dims.DimensionSpec, changes: DataFrame) -> DataFrame:
        """Write ``<dimension>_history``, the dated versions of a stored dimension's members, from a log of changes.

        The stored members are the first versions, so the log is applied to a
        dimension as it was loaded, before :meth:`update_dimension`.
        """
        name = f"{spec.name}_history"
        self.write_snapshot(name, history.versions(spec, self.table(spec.name), changes))
        return self.table(name)

    def cluster_facts(self) -> None:
        """Rewrite the fact table as a new snapshot: one folder per month,
        rows range-partitioned and sorted by customer and product key."""
        facts = self.table("fact_sales")
        laid_out = facts.repartitionByRange("year_month", "customer_key", "product_key") \
            .sortWithinPartitions("year_month", "customer_key", "product_key")
        self.write_snapshot("fact_sales", laid_out, partition_by=("year_month",))

    def analyze(self, names: tuple[str, ...] = ("dim_product", "dim_customer", "dim_region", "dim_date",
                                                  "fact_sales")) -> None:
        """Store table and column statistics in the catalog for the cost-based planner."""
        for name in names:
            self.spark.sql(f"ANALYZE TABLE {self.physical(name)} COMPUTE STATISTICS FOR ALL COLUMNS")

    def added_dimensions(self) -> dict[str, str]:
        """Names of the dimensions added to the star, each with the fact column that it describes."""
        if not self.exists("added_dimensions"):
            return {}
        return {r["name"]: r["fact_column"] for r in self.table("added_dimensions").distinct().orderBy("name").collect()}

    def add_dimension(self, name: str, members: DataFrame, fact_column: str) -> None:
        """Add the dimension ``dim_<name>`` and its key to the stored facts.

        ``members`` describes values of ``fact_column``, one of the columns of a
        fact load, once each; its other columns become attributes. Members are
        numbered from 1 in ascending order. Facts with a value that no member
        describes get a member without attributes, and so do those that later
        loads bring. Adding the dimension again describes such members and adds
        new ones; keys never change.
        """
        table, key = f"dim_{name}", f"{name}_key"
        attributes = [c for c in members.columns if c != fact_column]
        if self.exists(table):
            stored = self.table(table)
            described = members.select(F.col(fact_column).alias("_value"), F.struct(*attributes).alias("_new"))
            known = stored.join(described, F.col(fact_column).eqNullSafe(F.col("_value")), "left")
            self.write_snapshot(table, materialize(known.select(
                key, fact_column, *[F.coalesce(F.col(a), F.col(f"_new.{a}")).alias(a) for a in attributes]), "members"))
        self._append_members(table, key, fact_column, members)
        if name not in self.added_dimensions():
            self.append("added_dimensions", self.spark.createDataFrame([(name, fact_column)], "name string, fact_column string"))
        self.add_members(self.fact_rows(), only=name)
        facts = self.table("fact_sales")
        if key in facts.columns and not facts.where(F.col(key).isNull()).limit(1).count():
            return
        keys = self.table(table).select(F.col(fact_column).alias("_value"), key)
        values = self.fact_rows().select("order_id", F.col(fact_column).alias("_of")) if fact_column not in facts.columns else None
        of = facts.drop(key) if values is None else facts.drop(key).join(values, "order_id")
        filled = of.join(keys, F.col(fact_column if values is None else "_of").eqNullSafe(F.col("_value")), "left")
        columns = [c for c in facts.columns if c not in (key, "year_month")]
        self.write_snapshot("fact_sales", filled.select(*columns, key, "year_month"), partition_by=("year_month",))

    def add_members(self, facts: DataFrame, only: str | None = None) -> None:
        """Give values of ``facts`` that an added dimension doesn't know a member without attributes."""
        for name, column in self.added_dimensions().items():
            if only in (None, name):
                self._append_members(f"dim_{name}", f"{name}_key", column, facts.select(column).distinct())

    def _append_members(self, table: str, key: str, column: str, members: DataFrame) -> None:
        start = 0
        if self.exists(table):
            stored = self.table(table)
            members = members.join(stored.select(F.col(column).alias("_known")), F.col(column).eqNullSafe(F.col("_known")), "left_anti")
            start = int(stored.agg(F.max(key)).first()[0] or 0)
        # one row per member; a dimension is small beside the facts
        number = F.row_number().over(Window.orderBy(column)) + start
        self.append(table, members.withColumn(key, number.cast("long")).select(key, column, *[c for c in members.columns if c != column]))


def apply_changes(spec: dims.DimensionSpec, current: DataFrame, changes: DataFrame,
                  run_ts: dt.datetime) -> DataFrame:
    """A dimension with the latest non-null change of each attribute applied.

    Changes are reduced to one row per member with a grouped ``max`` over
    ``struct(changed_at, value)`` per attribute, taken only over rows that
    set the attribute; that aggregate combines map side, so a member with
    very many changes costs one row per partition in the shuffle.
    """
    nk = spec.natural_key
    attrs = [a for a in spec.attributes]
    known = changes.select(nk, "changed_at", *attrs).join(current.select(nk), nk, "left_semi")
    latest = known.groupBy(nk).agg(
        F.count(F.lit(1)).alias("_changes"),
        *[F.max(F.when(F.col(a).isNotNull(), F.struct(F.col("changed_at"), F.col(a).alias("v")))).alias(f"_n_{a}")
          for a in attrs],
    )
    joined = current.join(latest, nk, "left")
    changed = F.col("_changes").isNotNull()
    out_cols = [F.col(spec.key), F.col(nk)]
    for a in attrs:
        out_cols.append(F.coalesce(F.col(f"_n_{a}.v").cast(current.schema[a].dataType), F.col(a)).alias(a))
    extra = [c for c in current.columns if c not in (spec.key, nk, *attrs, "updated_at")]
    return joined.select(
        *out_cols, *[F.col(c) for c in extra],
        F.when(changed, F.lit(run_ts).cast("timestamp")).otherwise(F.col("updated_at")).alias("updated_at"),
        changed.alias("changed"),
    )
