"""The warehouse's data checks: declared checks per layer, the hand-written
business rules, and a report that runs all of them in one job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.rules import VALID_STATUSES
from tidewater.operators.checks import (CheckSpec, duplicate_keys, evaluate_checks,
                                        row_count_difference)

# -- declared checks -------------------------------------------------------------

_BRONZE_NOT_NULL = {
    "CUSTOMERS": ["CUSTOMER_NUMBER", "CUSTOMER_NAME"],
    "EMPLOYEES": ["EMPLOYEE_NUMBER"],
    "OFFICES": ["OFFICE_CODE", "CITY", "COUNTRY"],
    "ORDERS": ["ORDER_NUMBER", "ORDER_DATE", "REQUIRED_DATE", "STATUS", "CUSTOMER_NUMBER"],
    "ORDER_DETAILS": ["ORDER_NUMBER", "PRODUCT_CODE", "QUANTITY_ORDERED", "PRICE_EACH",
                      "ORDER_LINE_NUMBER"],
    "PAYMENTS": ["CUSTOMER_NUMBER", "CHECK_NUMBER", "PAYMENT_DATE", "AMOUNT"],
    "PRODUCTS": ["PRODUCT_CODE", "PRODUCT_NAME", "PRODUCT_LINE", "QUANTITY_IN_STOCK",
                 "BUY_PRICE", "MSRP"],
    "PRODUCT_LINES": ["PRODUCT_LINE"],
}
_BRONZE_UNIQUE = {
    "CUSTOMERS": "CUSTOMER_NUMBER", "EMPLOYEES": "EMPLOYEE_NUMBER", "OFFICES": "OFFICE_CODE",
    "ORDERS": "ORDER_NUMBER", "PRODUCTS": "PRODUCT_CODE", "PRODUCT_LINES": "PRODUCT_LINE",
}


def bronze_checks() -> list[CheckSpec]:
    """Not-null and unique checks declared on the eight bronze tables (33)."""
    specs = [CheckSpec(t, "not_null", c) for t, cols in _BRONZE_NOT_NULL.items() for c in cols]
    specs += [CheckSpec(t, "unique", c) for t, c in _BRONZE_UNIQUE.items()]
    return specs


def _key(table: str, column: str) -> list[CheckSpec]:
    return [CheckSpec(table, "unique", column), CheckSpec(table, "not_null", column)]


def silver_checks() -> list[CheckSpec]:
    """Checks declared on the silver tables (21).  ``bronze_customers`` is the
    latest customer extract, for the row-count comparison."""
    return [
        *_key("silver_customers", "CUSTOMER_NUMBER"),
        CheckSpec("silver_customers", "not_null", "CUSTOMER_NAME"),
        CheckSpec("silver_customers", "not_null", "PHONE"),
        CheckSpec("silver_customers", "accepted_range", "CREDIT_LIMIT", lo=0, hi=500000),
        CheckSpec("silver_customers", "equal_rowcount", None, other="bronze_customers"),
        *_key("silver_employees", "EMPLOYEE_NUMBER"),
        *_key("silver_offices", "OFFICE_CODE"),
        *_key("silver_orders", "ORDER_NUMBER"),
        *_key("silver_products", "PRODUCT_CODE"),
        *_key("silver_product_lines", "PRODUCT_LINE"),
        CheckSpec("silver_order_items", "not_null", "ORDER_NUMBER"),
        CheckSpec("silver_order_items", "not_null", "PRODUCT_CODE"),
        CheckSpec("silver_orders", "relationships", "CUSTOMER_NUMBER",
                  parent="silver_customers", parent_field="CUSTOMER_NUMBER"),
        CheckSpec("silver_payments", "relationships", "CUSTOMER_NUMBER",
                  parent="silver_customers", parent_field="CUSTOMER_NUMBER"),
        CheckSpec("silver_order_items", "relationships", "PRODUCT_CODE",
                  parent="silver_products", parent_field="PRODUCT_CODE"),
    ]


def gold_checks() -> list[CheckSpec]:
    """Checks declared on the dimensions and facts (18)."""
    return [
        *_key("dim_customer_scd2", "CUSTOMER_KEY"),
        *_key("dim_product_scd2", "PRODUCT_KEY"),
        *_key("dim_employee_scd2", "EMPLOYEE_KEY"),
        *_key("fact_order_items", "ORDER_ITEM_KEY"),
        *_key("fact_customer_payments", "PAYMENT_KEY"),
        CheckSpec("dim_date", "unique", "DATE_KEY"),
        CheckSpec("dim_product_scd2", "accepted_range", "PROFIT_MARGIN_PCT", lo=-50, hi=95),
        CheckSpec("fact_order_items", "not_null", "CUSTOMER_KEY"),
        CheckSpec("fact_order_items", "relationships", "CUSTOMER_KEY",
                  parent="dim_customer_scd2", parent_field="CUSTOMER_KEY"),
        CheckSpec("fact_customer_payments", "not_null", "CUSTOMER_KEY"),
        CheckSpec("fact_customer_payments", "relationships", "CUSTOMER_KEY",
                  parent="dim_customer_scd2", parent_field="CUSTOMER_KEY"),
        CheckSpec("fact_order_items", "not_null", "PRODUCT_KEY"),
        CheckSpec("fact_order_items", "relationships", "PRODUCT_KEY",
                  parent="dim_product_scd2", parent_field="PRODUCT_KEY"),
    ]


def declared_report(tables: dict[str, DataFrame], specs: list[CheckSpec]) -> DataFrame:
    """One row per declared check: table, type, column, violations, status."""
    return evaluate_checks(tables, specs).select(
        "TABLE_NAME", "CHECK_TYPE", "COLUMN_NAME", "VIOLATIONS", "STATUS")


# -- hand-written business rules -------------------------------------------------

# The rules that look at one row, as conditions; the checks below and the history
# of issues use the same ones.

def bad_credit_limit(lo=0, hi=500000) -> Column:
    return (F.col("CREDIT_LIMIT") < lo) | (F.col("CREDIT_LIMIT") > hi)


def bad_order_dates(as_of: dt.date, first_day: dt.date = dt.date(2003, 1, 1),
                    last_day: dt.date = dt.date(2025, 12, 31)) -> Column:
    od = F.col("ORDER_DATE")
    return ((od > F.add_months(F.lit(as_of), 12)) | (F.col("REQUIRED_DATE") < od)
            | (F.col("SHIPPED_DATE") < od) | (od < F.lit(first_day)) | (od > F.lit(last_day)))


def bad_revenue() -> Column:
    return ((F.col("LINE_REVENUE") <= 0) | (F.col("QUANTITY_ORDERED") <= 0)
            | (F.col("PRICE_EACH") <= 0))


def bad_payment(limit=150000) -> Column:
    a = F.col("AMOUNT")
    return (a == 0) | (a > limit) | (a < -limit)


def bad_status(allowed=VALID_STATUSES) -> Column:
    return F.col("STATUS").isNotNull() & ~F.col("STATUS").isin(*allowed)


def check_credit_limit(customers: DataFrame, lo=0, hi=500000) -> DataFrame:
    """Cleaned customers with a negative or excessive credit limit."""
    return customers.where(bad_credit_limit(lo, hi)).select(
        "CUSTOMER_NUMBER", "CUSTOMER_NAME", "CREDIT_LIMIT")


def check_order_dates(orders: DataFrame, as_of: dt.date,
                      first_day: dt.date = dt.date(2003, 1, 1),
                      last_day: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Orders dated more than a year after ``as_of`` or outside the business
    period, or required or shipped before they were ordered."""
    return orders.where(bad_order_dates(as_of, first_day, last_day)).select(
        "ORDER_NUMBER", "ORDER_DATE", "REQUIRED_DATE", "SHIPPED_DATE", "STATUS")


def check_positive_revenue(items: DataFrame) -> DataFrame:
    """Order lines with non-positive revenue, quantity or price."""
    return items.where(bad_revenue()).select(
        "ORDER_NUMBER", "PRODUCT_CODE", "LINE_REVENUE", "QUANTITY_ORDERED", "PRICE_EACH")


def check_orders_have_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders without any line (a NULL order number never matches)."""
    keys = items.select("ORDER_NUMBER").distinct()
    return orders.join(keys, "ORDER_NUMBER", "left_anti").select(
        "ORDER_NUMBER", "ORDER_DATE", "CUSTOMER_NUMBER")


def check_payment_amount(payments: DataFrame, limit=150000) -> DataFrame:
    """Zero payments and payments or refunds beyond the limit."""
    return payments.where(bad_payment(limit)).select(
        "CUSTOMER_NUMBER", "CHECK_NUMBER", "PAYMENT_DATE", "AMOUNT", "PAYMENT_TYPE")


def check_customer_rowcount(bronze_customers: DataFrame, customers: DataFrame) -> DataFrame:
    """One row when bronze and silver customer counts differ."""
    return row_count_difference(bronze_customers, customers, "BRONZE_ROWS", "SILVER_ROWS")


def check_order_status(orders: DataFrame, allowed=VALID_STATUSES) -> DataFrame:
    """Orders whose cleaned status is set but not an allowed value."""
    return orders.where(bad_status(allowed)).select(
        "ORDER_NUMBER", "STATUS", "ORDER_DATE")


def check_fact_customer_fk(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Fact rows whose customer key is NULL or in no customer version."""
    keys = dim_customer.select("CUSTOMER_KEY").distinct()
    return fact.join(keys, "CUSTOMER_KEY", "left_anti").select(
        "ORDER_ITEM_KEY", "ORDER_NUMBER", "CUSTOMER_KEY")


def check_fact_measures(fact: DataFrame, tolerance=0.01) -> DataFrame:
    """Fact rows with invalid measures, or revenue or profit off its formula
    by more than the tolerance."""
    q, p = F.col("QUANTITY_ORDERED"), F.col("PRICE_EACH")
    rev, cost, profit = F.col("LINE_REVENUE"), F.col("LINE_COST"), F.col("LINE_PROFIT")
    tol = F.lit(tolerance).cast("decimal(18,2)")
    bad = ((q <= 0) | (p <= 0) | (rev <= 0) | (cost < 0)
           | (F.abs(rev - q.cast("decimal(10,0)") * p) > tol)
           | (F.abs(profit - (rev - cost)) > tol))
    return fact.where(bad).select(
        "ORDER_ITEM_KEY", "ORDER_NUMBER", "ORDER_LINE_NUMBER", "QUANTITY_ORDERED",
        "PRICE_EACH", "LINE_REVENUE", "LINE_COST", "LINE_PROFIT")


def check_fact_grain(fact: DataFrame) -> DataFrame:
    """Order and line-number pairs held by more than one fact row."""
    return duplicate_keys(fact, ["ORDER_NUMBER", "ORDER_LINE_NUMBER"], "DUPLICATE_COUNT")


def check_line_profit(fact: DataFrame, tolerance=0.01) -> DataFrame:
    """Fact rows whose profit differs from revenue minus cost by at least the
    tolerance."""
    expected = (F.col("LINE_REVENUE") - F.col("LINE_COST")).cast("decimal(18,2)")
    diff = F.abs(F.col("LINE_PROFIT") - expected).cast("decimal(18,2)")
    return (fact.withColumns({"EXPECTED_PROFIT": expected, "PROFIT_DIFF": diff})
            .where(F.col("PROFIT_DIFF") >= F.lit(tolerance).cast("decimal(18,2)"))
            .select("ORDER_ITEM_KEY", "LINE_REVENUE", "LINE_COST", "LINE_PROFIT",
                    "EXPECTED_PROFIT", "PROFIT_DIFF"))


def current_version_counts(dim: DataFrame, key: str, name: str) -> DataFrame:
    """Open versions per entity, zero included."""
    return dim.groupBy(key).agg(F.count_if(F.col("IS_CURRENT")).cast("bigint").alias(name))


def check_one_current_customer(dim: DataFrame, allow_zero: bool = False) -> DataFrame:
    """Customers without exactly one current version (deleted ones too)."""
    n = F.col("CURRENT_COUNT")
    bad = (n > 1) if allow_zero else (n != 1)
    return current_version_counts(dim, "CUSTOMER_NUMBER", "CURRENT_COUNT").where(bad)


def check_one_current_employee(dim: DataFrame) -> DataFrame:
    """Employees with two or more current versions."""
    return (current_version_counts(dim, "EMPLOYEE_NUMBER", "CURRENT_VERSION_COUNT")
            .where(F.col("CURRENT_VERSION_COUNT") > 1))


def check_one_current_product(dim: DataFrame) -> DataFrame:
    """Products with two or more current versions."""
    return (current_version_counts(dim, "PRODUCT_CODE", "CURRENT_VERSION_COUNT")
            .where(F.col("CURRENT_VERSION_COUNT") > 1))


def check_product_prices(dim: DataFrame, max_price=10000, max_markup=10) -> DataFrame:
    """Product versions with implausible prices, selling at a loss, or list
    price above ``max_markup`` times cost."""
    buy, msrp = F.col("BUY_PRICE"), F.col("MSRP")
    ratio = F.when(buy != 0, msrp / buy)
    bad = ((buy <= 0) | (msrp <= 0) | (msrp < buy) | (buy > max_price) | (msrp > max_price)
           | (ratio > max_markup))
    return dim.where(bad).select(
        "PRODUCT_KEY", "PRODUCT_CODE", "PRODUCT_NAME", "BUY_PRICE", "MSRP",
        F.round(ratio, 2).cast("decimal(12,2)").alias("PRICE_RATIO"))


def check_profit_margin(dim: DataFrame, lo=-50, hi=95) -> DataFrame:
    """Product versions whose margin on list price is out of bounds."""
    m = F.col("PROFIT_MARGIN_PCT")
    return dim.where((m < lo) | (m > hi)).select(
        "PRODUCT_KEY", "PRODUCT_CODE", "PRODUCT_NAME", "BUY_PRICE", "MSRP",
        "PROFIT_MARGIN_PCT")


def check_scd2_ranges(dim: DataFrame, as_of: dt.date) -> DataFrame:
    """Customer versions with an empty or inverted range, or current
    versions that already ended; each row is checked alone."""
    bad = ((F.col("VALID_FROM") >= F.col("VALID_TO"))
           | (F.col("IS_CURRENT") & (F.col("VALID_TO") < F.lit(as_of).cast("timestamp"))))
    return dim.where(bad).select(
        "CUSTOMER_KEY", "CUSTOMER_NUMBER", "CUSTOMER_NAME", "VALID_FROM", "VALID_TO",
        "IS_CURRENT")


def rule_checks(as_of: dt.date) -> list[CheckSpec]:
    """The seventeen hand-written rules as report entries."""
    def rule(table, name, fn):
        return CheckSpec(table, "custom", None, name=name, violations=fn)
    return [
        rule("silver_customers", "check_credit_limit",
             lambda t: check_credit_limit(t["silver_customers"])),
        rule("silver_orders", "check_order_dates",
             lambda t: check_order_dates(t["silver_orders"], as_of)),
        rule("silver_order_items", "check_positive_revenue",
             lambda t: check_positive_revenue(t["silver_order_items"])),
        rule("silver_orders", "check_orders_have_lines",
             lambda t: check_orders_have_lines(t["silver_orders"], t["silver_order_items"])),
        rule("silver_payments", "check_payment_amount",
             lambda t: check_payment_amount(t["silver_payments"])),
        rule("silver_customers", "check_customer_rowcount",
             lambda t: check_customer_rowcount(t["bronze_customers"], t["silver_customers"])),
        rule("silver_orders", "check_order_status",
             lambda t: check_order_status(t["silver_orders"])),
        rule("fact_order_items", "check_fact_customer_fk",
             lambda t: check_fact_customer_fk(t["fact_order_items"], t["dim_customer_scd2"])),
        rule("fact_order_items", "check_fact_measures",
             lambda t: check_fact_measures(t["fact_order_items"])),
        rule("fact_order_items", "check_fact_grain",
             lambda t: check_fact_grain(t["fact_order_items"])),
        rule("fact_order_items", "check_line_profit",
             lambda t: check_line_profit(t["fact_order_items"])),
        rule("dim_customer_scd2", "check_one_current_customer",
             lambda t: check_one_current_customer(t["dim_customer_scd2"])),
        rule("dim_employee_scd2", "check_one_current_employee",
             lambda t: check_one_current_employee(t["dim_employee_scd2"])),
        rule("dim_product_scd2", "check_one_current_product",
             lambda t: check_one_current_product(t["dim_product_scd2"])),
        rule("dim_product_scd2", "check_product_prices",
             lambda t: check_product_prices(t["dim_product_scd2"])),
        rule("dim_product_scd2", "check_profit_margin",
             lambda t: check_profit_margin(t["dim_product_scd2"])),
        rule("dim_customer_scd2", "check_scd2_ranges",
             lambda t: check_scd2_ranges(t["dim_customer_scd2"], as_of)),
    ]


def quality_report(tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """All 89 checks (33 bronze, 28 silver, 28 gold) in one job: layer,
    table, check, type, column, severity, violations and status."""
    layers = ([("bronze", s) for s in bronze_checks()]
              + [("silver", s) for s in silver_checks()]
              + [("gold", s) for s in gold_checks()])
    rules = rule_checks(as_of)
    layers += [("silver" if s.table.startswith("silver") else "gold", s) for s in rules]
    specs = [s for _, s in layers]
    layer_of = F.create_map(*[x for layer, s in layers
                              for x in (F.lit(s.check_name), F.lit(layer))])
    report = evaluate_checks(tables, specs)
    return report.select(
        layer_of[F.col("CHECK_NAME")].alias("LAYER"), "TABLE_NAME", "CHECK_NAME",
        "CHECK_TYPE", "COLUMN_NAME", "SEVERITY", "VIOLATIONS", "STATUS", "CHECK_ORDER")
