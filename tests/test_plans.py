"""Plan shape: no Cartesian products, no row-at-a-time Python, no window
over a whole table, and filters and column pruning reach the scans."""

from __future__ import annotations

import re

import pytest

from tidewater import jobs
from tidewater.operators import generations as gen
from tidewater.plans.warehouse import Warehouse, bucket_count
from tidewater.session import new_work_dir

# Jobs whose result is a plain lazy plan over the sources.
LAZY_JOBS = [
    "silver_customers", "silver_orders", "silver_order_items", "silver_payments",
    "silver_products", "dim_customer_scd2", "dim_product_scd2", "dim_date",
    "fact_order_items", "fact_customer_payments", "check_fact_grain", "check_fact_measures",
    "check_orders_have_lines", "check_one_current_customer", "customer_change_log",
    "product_price_changes", "order_status_history", "point_in_time_order_items",
    "orphan_references", "bronze_duplicate_keys", "column_profile", "column_profile_approx",
    "monthly_sales_by_product_line", "sales_by_country_region", "sales_cube",
    "customer_balance", "credit_exposure", "sales_rep_performance", "office_sales",
    "late_shipment_rate", "top_products_per_line", "yoy_growth_by_product_line",
    "customer_rfm", "cohort_retention", "running_customer_revenue",
    "fulfillment_time_percentiles", "inventory_cover", "product_affinity",
    "monthly_cash_vs_revenue", "approx_distinct_customers_by_month",
    "approx_fulfillment_quantiles", "approx_top_products",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_shape(spark, sample_dir, name):
    # Jobs that store their table return the stored rows; the plan is the warehouse's.
    plan = plan_of(getattr(Warehouse(spark, sample_dir), name) if hasattr(Warehouse, name)
                   else getattr(jobs, name)(spark, sample_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "MapInPandas" not in plan
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert m.group(1).strip(), f"window without partition keys in {name}"


def test_scans_prune_columns_and_push_filters(spark, sample_dir):
    plan = plan_of(jobs.approx_top_products(spark, sample_dir))
    assert "ReadSchema: struct<productCode:string>" in plan
    plan = plan_of(Warehouse(spark, sample_dir).silver_customers)
    assert "EqualTo(loadTime,ScalarSubquery" in plan


def test_hot_customers_and_products_are_split(spark, sample_dir):
    """Without broadcasts, both lookups of the order-line fact split the keys
    that hold far more rows than others."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.shuffle.partitions": "32",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        fact = Warehouse(spark, sample_dir).fact_order_items
        fact.collect()
        plan = plan_of(fact)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    split = [line for line in plan.split("== Initial Plan ==")[0].splitlines()
             if "SortMergeJoin(skew=true)" in line]
    for key in ("CUSTOMER_NUMBER", "PRODUCT_CODE"):
        assert any(key in line for line in split), f"the join on {key} is not split"


def test_stored_orders_and_lines_are_joined_without_a_shuffle(spark, sample_dir):
    """Also after the tables were forgotten by the session's catalog."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for _ in range(2):
            w = Warehouse.shared(spark, sample_dir)
            plan = plan_of(w.silver_order_items.join(w.silver_orders, "ORDER_NUMBER"))
            assert "SortMergeJoin" in plan and "Exchange" not in plan
            rows = w.silver_order_items.count()
            for table in spark.catalog.listTables():
                if table.name.startswith("silver_order"):
                    spark.sql(f"DROP TABLE {table.name}")
        assert rows == Warehouse(spark, sample_dir).silver_order_items.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_reports_read_stored_tables(spark, sample_dir):
    for name in ("sales_cube", "check_fact_measures", "monthly_sales_by_product_line"):
        read = getattr(jobs, name)(spark, sample_dir).inputFiles()
        assert any("/fact_order_items/gen=" in f for f in read)
        assert not any("/src_" in f for f in read)


def test_order_lines_move_once_for_cleaning_and_orders(spark, sample_dir):
    items = Warehouse(spark, sample_dir).silver_order_items
    plan = plan_of(items.groupBy("ORDER_NUMBER").count())
    assert plan.count("Exchange hashpartitioning") == 1


def test_buckets_grow_in_number_not_in_size():
    # A hundred million order lines take about 600 MB.
    assert bucket_count(5_000_000) == 8
    assert 100_000_000 / bucket_count(600_000_000) < 1_000_000


def test_stored_tables_are_packed_tightly(spark):
    keys = spark.range(2000).selectExpr("md5(string(id)) AS KEY")
    path = gen.write_generation(keys, new_work_dir(spark, "test-packed"), "1")
    stored = spark.read.parquet(path)
    assert all(".zstd." in name for name in stored.inputFiles())
    assert stored.count() == 2000
