"""The retail warehouse as a set of DataFrames.

``Warehouse`` wires sources, silver models, history and gold models together
for one source folder and one run.  Without a store, nothing is computed until
an action runs.  With one, a table is written when it is first used, from the
stored tables it needs, and everything after that reads it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import generations as gen
from tidewater.plans import gold, silver
from tidewater.plans.history import (CUSTOMER_HISTORY, EMPLOYEE_HISTORY, PRODUCT_HISTORY,
                                     replay_history)
from tidewater.plans.settings import AS_OF, RUN_TS
from tidewater.session import checkpoint_root, use_utc
from tidewater.sources import extracts as src
from tidewater.sources.bronze import bronze_table, to_bronze


# Tables that are joined by a key again and again are stored in buckets of it, so
# that these joins move no rows.  No order has more than a few lines, so buckets
# stay even; customers and products would not.
BUCKETED_BY = {"silver_orders": "ORDER_NUMBER", "silver_order_items": "ORDER_NUMBER"}
# Of compressed extracts.  A task sorts a bucket when it is written and joins it later;
# these are under a million order lines.
BUCKET_BYTES = 4_000_000


def bucket_count(extract_bytes: int) -> int:
    return max(extract_bytes // BUCKET_BYTES, 8)


class stored_table(cached_property):
    """A table of the warehouse, written on first use if it has a store."""

    def __get__(self, warehouse, owner=None):
        if warehouse is None or warehouse.store_dir is None:
            return super().__get__(warehouse, owner)
        name = self.attrname
        store = f"{warehouse.store_dir}/{name}"
        label = gen.latest_generation(warehouse.spark, store)
        if label is None:
            # A name of its own: another session may be writing the same table.
            label = uuid.uuid4().hex[:12]
            warehouse.write_table(self.func(warehouse), name, gen.generation_path(store, label))
        table = warehouse.read_table(name, gen.generation_path(store, label))
        warehouse.__dict__[name] = table
        return table


class Warehouse:
    """Every layer of the warehouse for one source folder and run."""

    def __init__(self, spark: SparkSession, source_dir: str,
                 run_ts: dt.datetime = RUN_TS, as_of: dt.date = AS_OF,
                 store_dir: str | None = None):
        use_utc(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.run_ts = run_ts
        self.as_of = as_of
        self.store_dir = store_dir

    @classmethod
    def shared(cls, spark: SparkSession, source_dir: str, run_ts: dt.datetime = RUN_TS,
               as_of: dt.date = AS_OF) -> Warehouse:
        """A warehouse whose tables are stored once for all jobs on the same extracts.

        The store lies under the session's checkpoint folder and is named after
        the extracts' names, sizes and times, so new extracts get a new one.
        """
        fs, folder, _ = gen.file_system(spark, source_dir)
        files = sorted((s.getPath().getName(), s.getModificationTime(),
                        fs.getContentSummary(s.getPath()).getLength())
                       for s in fs.listStatus(folder)
                       if s.getPath().getName().startswith(src.SOURCE_PREFIX))
        key = hashlib.sha256(repr((source_dir, files, run_ts, as_of)).encode()).hexdigest()[:16]
        return cls(spark, source_dir, run_ts, as_of, f"{checkpoint_root(spark)}/tidewater/tables-{key}")

    # -- stored tables --------------------------------------------------------
    @cached_property
    def _buckets(self) -> int:
        """Buckets of a stored table, by the size of the order-line extracts."""
        fs, path, _ = gen.file_system(
            self.spark, src.source_path(self.source_dir, src.ORDER_DETAILS))
        return bucket_count(fs.getContentSummary(path).getLength())

    def _dealt(self, rows: DataFrame, name: str) -> DataFrame:
        """A table's source rows, dealt before they are cleaned in the way that its buckets
        or, without a store, joins with orders need, so that they move once."""
        key = BUCKETED_BY[name]
        return rows.repartition(key) if self.store_dir is None else rows.repartition(
            self._buckets, key)

    def _catalog_name(self, name: str, path: str) -> str:
        return f"{name}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"

    def write_table(self, df: DataFrame, name: str, path: str) -> None:
        key = BUCKETED_BY.get(name)
        if key is None:
            df.write.option("compression", "zstd").parquet(path)
        else:
            # Its model deals the rows like the buckets, so that each task writes one file.
            df.write.option("compression", "zstd").bucketBy(self._buckets, key).sortBy(key).option(
                "path", path).saveAsTable(self._catalog_name(name, path))

    def read_table(self, name: str, path: str) -> DataFrame:
        key = BUCKETED_BY.get(name)
        if key is None:
            return self.spark.read.parquet(path)
        table = self._catalog_name(name, path)
        if not self.spark.catalog.tableExists(table):  # written by another session
            columns = self.spark.read.parquet(path).schema.toDDL()
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
                           f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self._buckets} BUCKETS "
                           f"LOCATION '{path}'")
        return self.spark.table(table)

    # -- sources and bronze -------------------------------------------------
    def extracts(self, table: src.SourceTable) -> DataFrame:
        return src.read_extracts(self.spark, self.source_dir, table)

    def bronze(self, table: src.SourceTable) -> DataFrame:
        """Rows a bronze load keeps (latest copy or every delivery)."""
        return bronze_table(self.extracts(table), table)

    def bronze_all_loads(self, table: src.SourceTable) -> DataFrame:
        """Every delivered row in bronze shape."""
        return to_bronze(self.extracts(table), table)

    # -- silver ---------------------------------------------------------------
    @stored_table
    def silver_customers(self) -> DataFrame:
        return silver.silver_customers(self.bronze(src.CUSTOMERS), self.run_ts)

    @stored_table
    def silver_employees(self) -> DataFrame:
        return silver.silver_employees(self.bronze(src.EMPLOYEES), self.run_ts)

    @stored_table
    def silver_offices(self) -> DataFrame:
        return silver.silver_offices(self.bronze(src.OFFICES), self.run_ts)

    @stored_table
    def silver_orders(self) -> DataFrame:
        return silver.silver_orders(self._dealt(self.bronze(src.ORDERS), "silver_orders"),
                                    self.as_of, self.run_ts)

    @stored_table
    def silver_order_items(self) -> DataFrame:
        return silver.silver_order_items(
            self._dealt(self.bronze(src.ORDER_DETAILS), "silver_order_items"), self.run_ts)

    @stored_table
    def silver_payments(self) -> DataFrame:
        return silver.silver_payments(self.bronze(src.PAYMENTS), self.run_ts)

    @stored_table
    def silver_products(self) -> DataFrame:
        return silver.silver_products(self.bronze(src.PRODUCTS), self.run_ts)

    @stored_table
    def silver_product_lines(self) -> DataFrame:
        return silver.silver_product_lines(self.bronze(src.PRODUCT_LINES), self.run_ts)

    def silver_tables(self) -> dict[str, DataFrame]:
        return {
            "silver_customers": self.silver_customers,
            "silver_employees": self.silver_employees,
            "silver_offices": self.silver_offices,
            "silver_orders": self.silver_orders,
            "silver_order_items": self.silver_order_items,
            "silver_payments": self.silver_payments,
            "silver_products": self.silver_products,
            "silver_product_lines": self.silver_product_lines,
        }

    # -- history (one-pass replay of every extract) ---------------------------
    @stored_table
    def customer_history(self) -> DataFrame:
        return replay_history(
            self.spark, self.bronze_all_loads(src.CUSTOMERS),
            lambda b: silver.silver_customers(b, None, by_load=True), CUSTOMER_HISTORY)

    @stored_table
    def product_history(self) -> DataFrame:
        return replay_history(
            self.spark, self.bronze_all_loads(src.PRODUCTS),
            lambda b: silver.silver_products(b, None, by_load=True), PRODUCT_HISTORY)

    @stored_table
    def employee_history(self) -> DataFrame:
        return replay_history(
            self.spark, self.bronze_all_loads(src.EMPLOYEES),
            lambda b: silver.silver_employees(b, None, by_load=True), EMPLOYEE_HISTORY)

    # -- gold -----------------------------------------------------------------
    @stored_table
    def dim_customer_scd2(self) -> DataFrame:
        return gold.dim_customer_scd2(self.customer_history, self.run_ts)

    @stored_table
    def dim_product_scd2(self) -> DataFrame:
        return gold.dim_product_scd2(self.product_history, self.run_ts)

    @stored_table
    def dim_employee_scd2(self) -> DataFrame:
        return gold.dim_employee_scd2(self.employee_history, self.run_ts)

    @stored_table
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.silver_orders, self.as_of, self.run_ts)

    @stored_table
    def fact_order_items(self) -> DataFrame:
        return gold.fact_order_items(
            self.silver_order_items, self.silver_orders, self.dim_customer_scd2,
            self.dim_product_scd2, self.as_of, self.run_ts)

    @stored_table
    def fact_customer_payments(self) -> DataFrame:
        return gold.fact_customer_payments(
            self.silver_payments, self.dim_customer_scd2, self.run_ts)

    # Build order: every table comes after the tables it is built from.
    BUILD_ORDER = ("silver_customers", "silver_employees", "silver_offices", "silver_orders",
                   "silver_order_items", "silver_payments", "silver_products",
                   "silver_product_lines", "dim_customer_scd2", "dim_product_scd2",
                   "dim_employee_scd2", "dim_date", "fact_order_items", "fact_customer_payments")

    def materialize(self, names, work_dir: str) -> None:
        """Write the named silver and gold tables once, in build order, and
        use the stored rows from then on (later tables are built from the
        stored inputs), so that many queries over one table do not
        recompute it."""
        for name in self.BUILD_ORDER:
            if name in names:
                path = f"{work_dir}/{name}"
                getattr(self, name).write.option("compression", "zstd").mode("overwrite").parquet(path)
                self.__dict__[name] = self.spark.read.parquet(path)

    def gold_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer_scd2": self.dim_customer_scd2,
            "dim_product_scd2": self.dim_product_scd2,
            "dim_employee_scd2": self.dim_employee_scd2,
            "dim_date": self.dim_date,
            "fact_order_items": self.fact_order_items,
            "fact_customer_payments": self.fact_customer_payments,
        }
