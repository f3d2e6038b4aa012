"""Every check passes on clean rows and fails on planted violations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tidewater.operators.checks import CheckSpec, evaluate_checks
from tidewater.plans import quality

TS = dt.datetime(2024, 1, 1)
OPEN = dt.datetime(9999, 12, 31)


def test_declared_checks_count_as_documented(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99), (3, 99), (None, 10)],
                                  "id long, parent long")
    parent = spark.createDataFrame([(10,), (11,)], "id long")
    specs = [CheckSpec("child", "not_null", "id"), CheckSpec("child", "unique", "id"),
             CheckSpec("child", "accepted_range", "parent", lo=0, hi=50),
             CheckSpec("child", "relationships", "parent", parent="parent", parent_field="id"),
             CheckSpec("child", "equal_rowcount", None, other="parent")]
    got = {(r.CHECK_TYPE, r.VIOLATIONS, r.STATUS) for r in
           evaluate_checks({"child": child, "parent": parent}, specs).collect()}
    assert got == {("not_null", 1, "fail"), ("unique", 1, "fail"), ("accepted_range", 2, "fail"),
                   ("relationships", 2, "fail"), ("equal_rowcount", 1, "fail")}


def fact(spark, rows):
    return spark.createDataFrame(rows, "ORDER_ITEM_KEY string, ORDER_NUMBER long, "
                                 "ORDER_LINE_NUMBER int, CUSTOMER_KEY string, QUANTITY_ORDERED int, "
                                 "PRICE_EACH decimal(12,2), LINE_REVENUE decimal(18,2), "
                                 "LINE_COST decimal(18,2), LINE_PROFIT decimal(18,2)")


def test_measure_and_profit_tolerances(spark):
    f = fact(spark, [
        ("ok", 1, 1, "c1", 2, D("5.00"), D("10.00"), D("4.00"), D("6.00")),
        ("cent", 1, 2, "c1", 2, D("5.00"), D("10.00"), D("4.00"), D("6.01")),
        ("two", 1, 3, "c9", 2, D("5.00"), D("10.00"), D("4.00"), D("6.02")),
        ("zero", 2, 1, None, 0, D("5.00"), D("0.00"), D("0.00"), D("0.00")),
        ("dup", 2, 1, "c1", 1, D("5.00"), D("5.00"), D("1.00"), D("4.00")),
    ])
    measures = {r.ORDER_ITEM_KEY for r in quality.check_fact_measures(f).collect()}
    profit = {r.ORDER_ITEM_KEY for r in quality.check_line_profit(f).collect()}
    assert measures == {"two", "zero"}
    assert profit == {"cent", "two"}
    grain = [(r.ORDER_NUMBER, r.ORDER_LINE_NUMBER, r.DUPLICATE_COUNT)
             for r in quality.check_fact_grain(f).collect()]
    assert grain == [(2, 1, 2)]
    dim = spark.createDataFrame([("c1",)], "CUSTOMER_KEY string")
    fk = {r.ORDER_ITEM_KEY for r in quality.check_fact_customer_fk(f, dim).collect()}
    assert fk == {"two", "zero"}


def test_current_version_checks(spark):
    dim = spark.createDataFrame(
        [(1, True), (1, True), (2, False), (3, True)], "CUSTOMER_NUMBER long, IS_CURRENT boolean")
    got = {(r.CUSTOMER_NUMBER, r.CURRENT_COUNT) for r in
           quality.check_one_current_customer(dim).collect()}
    assert got == {(1, 2), (2, 0)}
    emp = dim.withColumnRenamed("CUSTOMER_NUMBER", "EMPLOYEE_NUMBER")
    assert [(r.EMPLOYEE_NUMBER, r.CURRENT_VERSION_COUNT)
            for r in quality.check_one_current_employee(emp).collect()] == [(1, 2)]


def test_product_and_range_checks(spark):
    dim = spark.createDataFrame([
        ("k1", "P1", "ok", D("10.00"), D("15.00"), D("33.33")),
        ("k2", "P2", "loss", D("10.00"), D("5.00"), D("-100.00")),
        ("k3", "P3", "markup", D("1.00"), D("11.00"), D("90.91")),
        ("k4", "P4", "free", D("0.00"), D("11.00"), D("100.00")),
    ], "PRODUCT_KEY string, PRODUCT_CODE string, PRODUCT_NAME string, BUY_PRICE decimal(12,2), "
       "MSRP decimal(12,2), PROFIT_MARGIN_PCT decimal(12,2)")
    prices = {r.PRODUCT_KEY: r.PRICE_RATIO for r in quality.check_product_prices(dim).collect()}
    assert prices == {"k2": D("0.50"), "k3": D("11.00"), "k4": None}
    margin = {r.PRODUCT_KEY for r in quality.check_profit_margin(dim).collect()}
    assert margin == {"k2", "k4"}


def test_scd2_ranges_and_dates(spark):
    dim = spark.createDataFrame([
        ("a", 1, "x", TS, OPEN, True),
        ("b", 2, "y", TS, TS, False),
        ("c", 3, "z", TS, dt.datetime(2024, 3, 1), True),
    ], "CUSTOMER_KEY string, CUSTOMER_NUMBER long, CUSTOMER_NAME string, VALID_FROM timestamp, "
       "VALID_TO timestamp, IS_CURRENT boolean")
    got = {r.CUSTOMER_KEY for r in quality.check_scd2_ranges(dim, dt.date(2024, 6, 30)).collect()}
    assert got == {"b", "c"}
    orders = spark.createDataFrame([
        (1, dt.date(2024, 1, 1), dt.date(2024, 1, 5), None, "SHIPPED"),
        (2, dt.date(2025, 7, 1), dt.date(2025, 7, 5), None, "SHIPPED"),
        (3, dt.date(2024, 1, 5), dt.date(2024, 1, 1), None, "SHIPPED"),
        (4, dt.date(2024, 1, 5), dt.date(2024, 1, 9), dt.date(2024, 1, 4), "SHIPPED"),
        (5, dt.date(2002, 12, 31), None, None, None),
    ], "ORDER_NUMBER long, ORDER_DATE date, REQUIRED_DATE date, SHIPPED_DATE date, STATUS string")
    bad = {r.ORDER_NUMBER for r in quality.check_order_dates(orders, dt.date(2024, 6, 30)).collect()}
    assert bad == {2, 3, 4, 5}


def test_report_has_all_checks(spark, sample_dir):
    from tidewater import jobs
    report = jobs.quality_report(spark, sample_dir).collect()
    assert len(report) == 89
    assert len({r.CHECK_NAME for r in report}) == 89
    assert {r.LAYER for r in report} == {"bronze", "silver", "gold"}
