"""Runnable jobs: each takes a Spark session and the folder holding the
source extracts (``src_*.parquet``) and returns the job's result table.

These are the entry points a scheduler calls.  Jobs that keep durable state
(snapshots, bronze tables, published tables) write it to a fresh folder under
the session's ``spark.checkpoint.dir`` and return what they read back.  Reports and
checks read the warehouse's stored tables, which the first job that needs one writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import (approx, archive, changes, integrity, issues, org, personal_data,
                             pipelines, quality, reconcile, refresh, reports, restatements, silver)
from tidewater.plans.warehouse import Warehouse
from tidewater.session import new_work_dir, use_utc
from tidewater.sources import extracts as src


def _w(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse whose stored tables all jobs on these extracts share."""
    return Warehouse.shared(spark, source_dir)


def _written(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Build one table of the warehouse, write it, and return what is stored."""
    path = new_work_dir(spark, name)
    getattr(Warehouse(spark, source_dir), name).write.option("compression", "zstd").mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


# -- silver ----------------------------------------------------------------------

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned row per customer of the latest customer extract."""
    return _written(spark, source_dir, "silver_customers")


def silver_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned row per employee of the latest employee extract."""
    return _written(spark, source_dir, "silver_employees")


def silver_offices(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned row per office of the latest office extract."""
    return _written(spark, source_dir, "silver_offices")


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order at its latest delivered state, cleaned, with flags."""
    return _written(spark, source_dir, "silver_orders")


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order and product across all deliveries, with revenue."""
    return _written(spark, source_dir, "silver_order_items")


def silver_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer and check across all deliveries."""
    return _written(spark, source_dir, "silver_payments")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned row per product of the latest product extract."""
    return _written(spark, source_dir, "silver_products")


def silver_product_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned row per product line of the latest extract."""
    return _written(spark, source_dir, "silver_product_lines")


# -- history ---------------------------------------------------------------------

def customers_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history after running the snapshot once per extract."""
    return pipelines.snapshot(spark, source_dir, "customers_snapshot",
                              new_work_dir(spark, "customers_snapshot"))


def products_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product history after running the snapshot once per extract."""
    return pipelines.snapshot(spark, source_dir, "products_snapshot",
                              new_work_dir(spark, "products_snapshot"))


def employees_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee history after running the snapshot once per extract."""
    return pipelines.snapshot(spark, source_dir, "employees_snapshot",
                              new_work_dir(spark, "employees_snapshot"))


# -- gold --------------------------------------------------------------------------

def dim_customer_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "dim_customer_scd2")


def dim_product_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "dim_product_scd2")


def dim_employee_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "dim_employee_scd2")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "dim_date")


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line fact (the warehouse's central table)."""
    return _written(spark, source_dir, "fact_order_items")


def fact_customer_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "fact_customer_payments")


# -- checks ------------------------------------------------------------------------

def check_credit_limit(spark, source_dir):
    return quality.check_credit_limit(_w(spark, source_dir).silver_customers)


def check_order_dates(spark, source_dir):
    w = _w(spark, source_dir)
    return quality.check_order_dates(w.silver_orders, w.as_of)


def check_positive_revenue(spark, source_dir):
    return quality.check_positive_revenue(_w(spark, source_dir).silver_order_items)


def check_orders_have_lines(spark, source_dir):
    w = _w(spark, source_dir)
    return quality.check_orders_have_lines(w.silver_orders, w.silver_order_items)


def check_payment_amount(spark, source_dir):
    return quality.check_payment_amount(_w(spark, source_dir).silver_payments)


def check_customer_rowcount(spark, source_dir):
    w = _w(spark, source_dir)
    return quality.check_customer_rowcount(w.bronze(src.CUSTOMERS), w.silver_customers)


def check_order_status(spark, source_dir):
    return quality.check_order_status(_w(spark, source_dir).silver_orders)


def check_fact_customer_fk(spark, source_dir):
    w = _w(spark, source_dir)
    return quality.check_fact_customer_fk(w.fact_order_items, w.dim_customer_scd2)


def check_fact_measures(spark, source_dir):
    return quality.check_fact_measures(_w(spark, source_dir).fact_order_items)


def check_fact_grain(spark, source_dir):
    return quality.check_fact_grain(_w(spark, source_dir).fact_order_items)


def check_line_profit(spark, source_dir):
    return quality.check_line_profit(_w(spark, source_dir).fact_order_items)


def check_one_current_customer(spark, source_dir):
    return quality.check_one_current_customer(_w(spark, source_dir).dim_customer_scd2)


def check_one_current_employee(spark, source_dir):
    return quality.check_one_current_employee(_w(spark, source_dir).dim_employee_scd2)


def check_one_current_product(spark, source_dir):
    return quality.check_one_current_product(_w(spark, source_dir).dim_product_scd2)


def check_product_prices(spark, source_dir):
    return quality.check_product_prices(_w(spark, source_dir).dim_product_scd2)


def check_profit_margin(spark, source_dir):
    return quality.check_profit_margin(_w(spark, source_dir).dim_product_scd2)


def check_scd2_ranges(spark, source_dir):
    w = _w(spark, source_dir)
    return quality.check_scd2_ranges(w.dim_customer_scd2, w.as_of)


def _checked_tables(spark, source_dir, specs):
    """The stored tables that the checks read."""
    needed = set()
    for s in specs:
        needed.update(t for t in (s.table, s.parent, s.other) if t)
    return pipelines.warehouse_tables(_w(spark, source_dir), needed)


def bronze_declared_checks(spark, source_dir):
    """Declared not-null and unique checks of the bronze tables."""
    specs = quality.bronze_checks()
    return quality.declared_report(_checked_tables(spark, source_dir, specs), specs)


def silver_declared_checks(spark, source_dir):
    """Declared checks of the silver tables."""
    specs = quality.silver_checks()
    return quality.declared_report(_checked_tables(spark, source_dir, specs), specs)


def gold_declared_checks(spark, source_dir):
    """Declared checks of the dimensions and facts."""
    specs = quality.gold_checks()
    return quality.declared_report(_checked_tables(spark, source_dir, specs), specs)


def quality_report(spark, source_dir):
    """All 89 checks in one job."""
    w = _w(spark, source_dir)
    return quality.quality_report(pipelines.warehouse_tables(w), w.as_of)


# -- loads, gates and releases -------------------------------------------------------

def bronze_load(spark, source_dir):
    """Load and verify the eight bronze tables."""
    return pipelines.load_bronze(spark, source_dir, new_work_dir(spark, "warehouse"))


def publish_gate(spark, source_dir):
    """Stage, check and publish the silver and gold tables."""
    w = Warehouse(spark, source_dir)
    work = new_work_dir(spark, "publish")
    # Staging builds every table once, in dependency order, from staged inputs.
    w.materialize(set(Warehouse.BUILD_ORDER), pipelines.staging_dir(work, w.run_ts))
    tables = {**w.silver_tables(), **w.gold_tables()}
    return pipelines.publish_gate(spark, tables, w.bronze(src.CUSTOMERS), work, w.run_ts,
                                  already_staged=True)


def release_dim_customer(spark, source_dir):
    """The customer dimension without personal or confidential columns."""
    return pipelines.release(spark, _w(spark, source_dir).dim_customer_scd2,
                             pipelines.CUSTOMER_TAGS, ["pii", "confidential"],
                             new_work_dir(spark, "release") + "/dim_customer")


def release_dim_employee(spark, source_dir):
    """The employee dimension without personal columns."""
    return pipelines.release(spark, _w(spark, source_dir).dim_employee_scd2,
                             pipelines.EMPLOYEE_TAGS, ["pii"],
                             new_work_dir(spark, "release") + "/dim_employee")


def warehouse_build(spark, source_dir):
    """The whole build in dependency order, resumable."""
    w = _w(spark, source_dir)
    return pipelines.build_warehouse(spark, source_dir, new_work_dir(spark, "warehouse"),
                                     w.run_ts, w.as_of)


def monthly_refresh(spark, source_dir):
    """The warehouse refreshed at each monthly extract: rows and failed checks
    of every table, refresh by refresh."""
    w = _w(spark, source_dir)
    return refresh.monthly_refresh(spark, source_dir, new_work_dir(spark, "refresh"),
                                   w.run_ts, w.as_of)


def orders_incremental_upsert(spark, source_dir):
    """The cleaned orders table maintained by merging extracts one by one."""
    w = _w(spark, source_dir)
    merged = pipelines.merge_orders_extracts(spark, source_dir,
                                             new_work_dir(spark, "orders_upsert"), w.as_of)
    return merged


# -- archived extracts -----------------------------------------------------------------

def extract_changes(spark, source_dir):
    """Keys added, removed and changed between neighbouring full extracts."""
    return archive.all_extract_changes(spark, source_dir)


def snapshot_history_replay(spark, source_dir):
    """History rebuilt from all extracts at once, held against history kept
    extract by extract."""
    w = _w(spark, source_dir)
    rebuilt = {"customers_snapshot": w.customer_history, "products_snapshot": w.product_history,
               "employees_snapshot": w.employee_history}
    return archive.check_history(spark, source_dir, rebuilt, new_work_dir(spark, "history_check"))


def departed_customer_erasure(spark, source_dir):
    """Customer history without the personal data of customers who left."""
    return archive.erase_departed_customers(spark, source_dir, new_work_dir(spark, "erasure"),
                                            _w(spark, source_dir).run_ts)


def personal_data_register(spark, source_dir):
    """Every personal value held about each customer contact and employee."""
    use_utc(spark)
    return personal_data.write_register(src.read_sources(spark, source_dir),
                                        new_work_dir(spark, "register") + "/personal_data")


# -- history explained ---------------------------------------------------------------

def customer_change_log(spark, source_dir):
    return changes.customer_change_log(_w(spark, source_dir).customer_history)


def product_price_changes(spark, source_dir):
    return changes.product_price_changes(_w(spark, source_dir).product_history)


def order_status_history(spark, source_dir):
    return changes.order_status_history(_w(spark, source_dir).bronze(src.ORDERS))


def point_in_time_order_items(spark, source_dir):
    w = _w(spark, source_dir)
    return changes.point_in_time_order_items(w.silver_order_items, w.silver_orders,
                                             w.dim_customer_scd2, w.dim_product_scd2)


def result_restatements(spark, source_dir):
    """Reported revenue and profit per month, refresh by refresh."""
    w = _w(spark, source_dir)
    tables = (src.CUSTOMERS, src.PRODUCTS, src.ORDERS, src.ORDER_DETAILS)
    return restatements.result_restatements(
        spark,
        silver.silver_order_items(w.bronze_all_loads(src.ORDER_DETAILS), None, by_load=True),
        silver.silver_orders(w.bronze_all_loads(src.ORDERS), w.as_of, None, by_load=True),
        w.customer_history, w.product_history,
        refresh.refresh_dates({t.name: w.extracts(t) for t in tables}))


def revenue_reconciliation(spark, source_dir):
    """Every delivered order line accounted for, by month and outcome."""
    w = _w(spark, source_dir)
    path = new_work_dir(spark, "line_outcomes")
    reconcile.line_outcomes(w.bronze_all_loads(src.ORDER_DETAILS), w.silver_orders,
                            w.dim_customer_scd2, w.dim_product_scd2).write.option(
        "compression", "zstd").mode("overwrite").parquet(path)
    return reconcile.revenue_reconciliation(spark.read.parquet(path), w.fact_order_items)


def profit_change_drivers(spark, source_dir):
    """Profit against the year before, by volume, prices, costs and range."""
    w = _w(spark, source_dir)
    return reconcile.profit_change_drivers(point_in_time_order_items(spark, source_dir),
                                           w.silver_order_items, w.dim_product_scd2)


def data_issue_history(spark, source_dir):
    """When each data-quality issue appeared and when it was resolved."""
    w = _w(spark, source_dir)
    sources = src.read_sources(spark, source_dir)
    return issues.issue_history(spark, sources, refresh.refresh_dates(sources), w.as_of)


# -- integrity and profiles ------------------------------------------------------------

def orphan_references(spark, source_dir):
    return integrity.orphan_references(_w(spark, source_dir).silver_tables())


def bronze_duplicate_keys(spark, source_dir):
    w = _w(spark, source_dir)
    return integrity.bronze_duplicate_keys({t.bronze_name: w.bronze(t) for t in src.SOURCES.values()})


def column_profile(spark, source_dir):
    w = _w(spark, source_dir)
    return integrity.source_profiles({t.name: w.extracts(t) for t in src.SOURCES.values()})


def column_profile_approx(spark, source_dir):
    w = _w(spark, source_dir)
    return integrity.source_profiles({t.name: w.extracts(t) for t in src.SOURCES.values()},
                                     approx=True)


# -- reports -----------------------------------------------------------------------------

def monthly_sales_by_product_line(spark, source_dir):
    w = _w(spark, source_dir)
    return reports.monthly_sales_by_product_line(w.fact_order_items, w.dim_product_scd2)


def sales_by_country_region(spark, source_dir):
    w = _w(spark, source_dir)
    return reports.sales_by_country_region(w.fact_order_items, w.dim_customer_scd2)


def sales_cube(spark, source_dir):
    w = _w(spark, source_dir)
    return reports.sales_cube(w.fact_order_items, w.dim_product_scd2, w.dim_customer_scd2)


def customer_balance(spark, source_dir):
    w = _w(spark, source_dir)
    return reports.customer_balance(w.silver_customers, w.silver_orders, w.silver_order_items,
                                    w.silver_payments)


def credit_exposure(spark, source_dir):
    w = _w(spark, source_dir)
    balances = reports.customer_balance(w.silver_customers, w.silver_orders,
                                        w.silver_order_items, w.silver_payments)
    return reports.credit_exposure(balances, w.silver_customers)


def sales_rep_performance(spark, source_dir):
    w = _w(spark, source_dir)
    return reports.sales_rep_performance(w.fact_order_items, w.dim_customer_scd2,
                                         w.dim_employee_scd2)


def office_sales(spark, source_dir):
    w = _w(spark, source_dir)
    return reports.office_sales(w.fact_order_items, w.dim_customer_scd2, w.dim_employee_scd2,
                                w.silver_offices)


def late_shipment_rate(spark, source_dir):
    return reports.late_shipment_rate(_w(spark, source_dir).silver_orders)


def top_products_per_line(spark, source_dir):
    w = _w(spark, source_dir)
    return reports.top_products_per_line(w.fact_order_items, w.dim_product_scd2)


def yoy_growth_by_product_line(spark, source_dir):
    w = _w(spark, source_dir)
    return reports.yoy_growth_by_product_line(w.fact_order_items, w.dim_product_scd2)


def customer_rfm(spark, source_dir):
    w = _w(spark, source_dir)
    return reports.customer_rfm(w.silver_orders, w.silver_order_items, w.as_of)


def cohort_retention(spark, source_dir):
    return reports.cohort_retention(_w(spark, source_dir).silver_orders)


def running_customer_revenue(spark, source_dir):
    w = _w(spark, source_dir)
    return reports.running_customer_revenue(w.silver_orders, w.silver_order_items)


def open_receivables(spark, source_dir):
    """Unpaid orders, each customer's oldest settled first."""
    w = _w(spark, source_dir)
    return reports.open_receivables(w.silver_orders, w.silver_order_items, w.silver_payments,
                                    w.as_of)


def fulfillment_time_percentiles(spark, source_dir):
    return reports.fulfillment_time_percentiles(_w(spark, source_dir).silver_orders)


def inventory_cover(spark, source_dir):
    w = _w(spark, source_dir)
    return reports.inventory_cover(w.silver_products, w.silver_order_items, w.silver_orders,
                                   w.as_of)


def product_affinity(spark, source_dir):
    w = _w(spark, source_dir)
    return reports.product_affinity(w.silver_orders, w.silver_order_items)


def monthly_cash_vs_revenue(spark, source_dir):
    w = _w(spark, source_dir)
    return reports.monthly_cash_vs_revenue(w.silver_orders, w.silver_order_items,
                                           w.silver_payments)


def employee_hierarchy(spark, source_dir):
    return org.employee_hierarchy(_w(spark, source_dir).silver_employees)


def manager_sales_rollup(spark, source_dir):
    w = _w(spark, source_dir)
    hierarchy = org.employee_hierarchy(w.silver_employees)
    return org.manager_sales_rollup(w.fact_order_items, w.dim_customer_scd2,
                                    w.silver_employees, hierarchy)


def approx_distinct_customers_by_month(spark, source_dir):
    return approx.approx_distinct_customers_by_month(_w(spark, source_dir).silver_orders)


def approx_fulfillment_quantiles(spark, source_dir):
    return approx.approx_fulfillment_quantiles(_w(spark, source_dir).silver_orders)


def approx_top_products(spark, source_dir):
    return approx.approx_top_products(_w(spark, source_dir).extracts(src.ORDER_DETAILS))


# -- models --------------------------------------------------------------------------------

def late_shipment_model(spark, source_dir):
    """Open orders scored with their probability of shipping late."""
    from tidewater.plans import models
    w = _w(spark, source_dir)
    return models.late_shipment_model(w.silver_orders, w.silver_order_items, w.silver_customers,
                                      holdout_from=w.as_of.replace(year=w.as_of.year - 1))


def customer_segments(spark, source_dir):
    """Ordering customers grouped into spend-ranked segments."""
    from tidewater.plans import models
    w = _w(spark, source_dir)
    return models.customer_segments(w.silver_orders, w.silver_order_items, w.silver_customers,
                                    w.as_of)


def demand_forecast(spark, source_dir):
    """Next month's quantity per product line, with a back-test error."""
    from tidewater.plans import models
    w = _w(spark, source_dir)
    return models.demand_forecast(w.silver_orders, w.silver_order_items, w.dim_product_scd2)
