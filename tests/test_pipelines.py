"""Jobs with durable effects: reruns, resumes, gates and releases."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater import jobs
from tidewater.operators import generations as gen
from tidewater.operators.release import column_tags
from tidewater.plans import pipelines
from tidewater.plans.refresh import table_store
from tidewater.plans.warehouse import Warehouse
from tidewater.session import new_work_dir
from tidewater.sources import extracts as src


def test_bronze_load_reruns_replace(spark, sample_dir):
    work = new_work_dir(spark, "test-bronze")
    first = {r.TABLE_NAME: tuple(r) for r in pipelines.load_bronze(spark, sample_dir, work).collect()}
    second = {r.TABLE_NAME: tuple(r) for r in pipelines.load_bronze(spark, sample_dir, work).collect()}
    assert first == second and len(first) == 8
    assert all(r[3] == "OK" for r in first.values())
    customers = spark.read.parquet(f"{work}/bronze/CUSTOMERS")
    assert customers.columns[-2:] == ["_LOADED_AT", "_SOURCE_TABLE"]
    assert "ADDRESS_LINE_1" in customers.columns


def test_snapshot_runs_skip_applied_loads(spark, sample_dir):
    store = new_work_dir(spark, "test-snapshot")
    h1 = pipelines.snapshot(spark, sample_dir, "customers_snapshot", store)
    labels = gen.list_generations(spark, store)
    h2 = pipelines.snapshot(spark, sample_dir, "customers_snapshot", store)
    assert gen.list_generations(spark, store) == labels and len(labels) == 6
    assert sorted(map(tuple, h1.collect()), key=repr) == sorted(map(tuple, h2.collect()), key=repr)
    replayed = Warehouse(spark, sample_dir).customer_history
    assert sorted(map(tuple, h1.collect()), key=repr) == \
        sorted(map(tuple, replayed.select(*h1.columns).collect()), key=repr)


def test_orders_upsert_resumes_and_equals_silver(spark, sample_dir):
    store = new_work_dir(spark, "test-upsert")
    w = Warehouse(spark, sample_dir)
    bronze = w.bronze_all_loads(src.ORDERS)
    loads = [r[0] for r in bronze.select("_LOADED_AT").distinct().orderBy("_LOADED_AT").collect()]
    for t in loads[:3]:
        pipelines.merge_orders_extract(spark, bronze, store, t, w.as_of)
    assert not pipelines.merge_orders_extract(spark, bronze, store, loads[1], w.as_of)
    final = pipelines.merge_orders_extracts(spark, sample_dir, store, w.as_of)
    expected = w.silver_orders.drop("PROCESSED_AT")
    assert final.columns == expected.columns
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0


def test_publish_gate_keeps_last_good_version(spark, sample_dir):
    w = Warehouse(spark, sample_dir)
    work = new_work_dir(spark, "test-gate")
    tables = {**w.silver_tables(), **w.gold_tables()}
    result = {r.TABLE_NAME: (r.FAILED_CHECKS, r.PUBLISHED) for r in pipelines.publish_gate(
        spark, tables, w.bronze(src.CUSTOMERS), work, w.run_ts).collect()}
    assert len(result) == 14
    for name, (failed, published) in result.items():
        inputs_ok = all(result[i][1] for i in pipelines.PUBLISH_INPUTS[name])
        assert published == (failed == 0 and inputs_ok)
    good = next(n for n, (_, p) in result.items() if p)
    before = gen.list_generations(spark, f"{work}/published/{good}")
    broken = dict(tables)
    key = {"silver_offices": "OFFICE_CODE", "silver_product_lines": "PRODUCT_LINE",
           "silver_employees": "EMPLOYEE_NUMBER"}.get(good)
    if key:
        broken[good] = tables[good].unionByName(tables[good])
        later = w.run_ts.replace(day=2)
        again = {r.TABLE_NAME: r.PUBLISHED for r in pipelines.publish_gate(
            spark, broken, w.bronze(src.CUSTOMERS), work, later).collect()}
        assert again[good] is False
        assert gen.list_generations(spark, f"{work}/published/{good}") == before


def test_release_attaches_tags(spark, sample_dir):
    out = jobs.release_dim_customer(spark, sample_dir)
    assert "PHONE" not in out.columns and "CREDIT_LIMIT" not in out.columns
    tags = column_tags(out)
    assert tags["CUSTOMER_NAME"] == [] and "CUSTOMER_KEY" in tags
    emp = jobs.release_dim_employee(spark, sample_dir)
    assert column_tags(emp)["JOB_TITLE"] == ["hr_data"] and "EMAIL" not in emp.columns


def test_warehouse_build_resumes_and_later_runs_build_anew(spark, sample_dir):
    w = Warehouse(spark, sample_dir)
    work = new_work_dir(spark, "test-build")
    first = pipelines.build_warehouse(spark, sample_dir, work, w.run_ts, w.as_of)
    assert {r.STATUS for r in first.collect()} == {"built"}
    second = pipelines.build_warehouse(spark, sample_dir, work, w.run_ts, w.as_of)
    assert {r.STATUS for r in second.collect()} == {"skipped"}
    fact = gen.read_current(spark, table_store(work, "gold", "fact_order_items"))
    assert fact.count() == w.fact_order_items.count()
    assert fact.where(F.col("ORDER_ITEM_KEY").isNull()).count() == 0
    later = pipelines.build_warehouse(spark, sample_dir, work, w.run_ts.replace(month=8), w.as_of)
    status = {r.TABLE_NAME: r.STATUS for r in later.collect()}
    assert status["fact_order_items"] == status["CUSTOMERS"] == "built"
    assert status["customers_snapshot"] == "skipped"  # no extract it hasn't had
