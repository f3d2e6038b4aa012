"""Sales, finance and operations reports over the warehouse tables.

Reports aggregate before they join wherever the grain allows, so the large
tables are shuffled once and hot keys (a customer or product holding a large
share of the rows) are combined on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.keys import month_start
from tidewater.functions.text import region_of
from tidewater.operators.aggregates import nearest_rank_percentiles, running_total

MONEY = "decimal(18,2)"


def _sum_money(c: str, name: str | None = None) -> Column:
    return F.sum(c).cast(MONEY).alias(name or c)


def _open_orders(orders: DataFrame) -> DataFrame:
    """Orders that were not cancelled."""
    return orders.where(~F.col("IS_CANCELLED"))


def order_revenue(items: DataFrame) -> DataFrame:
    """Revenue per order (exact), aggregated before any join with orders."""
    return items.groupBy("ORDER_NUMBER").agg(_sum_money("LINE_REVENUE", "ORDER_REVENUE"))


def _with_product(fact: DataFrame, dim_product: DataFrame, *cols: str) -> DataFrame:
    return fact.join(dim_product.select("PRODUCT_KEY", *cols), "PRODUCT_KEY")


def _with_customer(fact: DataFrame, dim_customer: DataFrame, *cols: str) -> DataFrame:
    return fact.join(dim_customer.select("CUSTOMER_KEY", *cols), "CUSTOMER_KEY")


def monthly_sales_by_product_line(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Orders, quantity, revenue, cost and profit per month and product line."""
    lines = _with_product(fact, dim_product, "PRODUCT_LINE").withColumn(
        "MONTH", month_start("ORDER_DATE"))
    per_order = lines.groupBy("MONTH", "PRODUCT_LINE", "ORDER_NUMBER").agg(
        F.sum("QUANTITY_ORDERED").alias("q"), F.sum("LINE_REVENUE").alias("r"),
        F.sum("LINE_COST").alias("c"), F.sum("LINE_PROFIT").alias("p"))
    return per_order.groupBy("MONTH", "PRODUCT_LINE").agg(
        F.count(F.lit(1)).alias("ORDERS"), F.sum("q").cast("bigint").alias("QUANTITY"),
        _sum_money("r", "REVENUE"), _sum_money("c", "COST"), _sum_money("p", "PROFIT"))


def sales_by_country_region(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Yearly customers, orders, revenue and profit per customer country."""
    lines = _with_customer(fact, dim_customer, "COUNTRY", "CUSTOMER_NUMBER").withColumn(
        "ORDER_YEAR", F.year("ORDER_DATE"))
    per_order = lines.groupBy("ORDER_YEAR", "COUNTRY", "CUSTOMER_NUMBER", "ORDER_NUMBER").agg(
        F.sum("LINE_REVENUE").alias("r"), F.sum("LINE_PROFIT").alias("p"))
    return per_order.groupBy("ORDER_YEAR", "COUNTRY").agg(
        F.count_distinct("CUSTOMER_NUMBER").alias("CUSTOMERS"),
        F.count(F.lit(1)).alias("ORDERS"),
        _sum_money("r", "REVENUE"), _sum_money("p", "PROFIT"),
    ).select("ORDER_YEAR", "COUNTRY", region_of("COUNTRY").alias("REGION"),
             "CUSTOMERS", "ORDERS", "REVENUE", "PROFIT")


def sales_cube(fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Lines, revenue and profit for every subset of (year, product line,
    country), with ``GROUPING_ID`` marking rolled-up columns (4, 2, 1).

    The lines are first reduced to one row per (year, line, country); the
    cube's eightfold expansion then works on that small table.
    """
    lines = _with_customer(_with_product(fact, dim_product, "PRODUCT_LINE"),
                           dim_customer, "COUNTRY").withColumn("ORDER_YEAR", F.year("ORDER_DATE"))
    base = lines.groupBy("ORDER_YEAR", "PRODUCT_LINE", "COUNTRY").agg(
        F.count(F.lit(1)).alias("n"), F.sum("LINE_REVENUE").alias("r"),
        F.sum("LINE_PROFIT").alias("p"))
    return base.cube("ORDER_YEAR", "PRODUCT_LINE", "COUNTRY").agg(
        F.grouping_id().cast("int").alias("GROUPING_ID"),
        F.sum("n").cast("bigint").alias("LINES"),
        _sum_money("r", "REVENUE"), _sum_money("p", "PROFIT"),
    ).select("GROUPING_ID", "ORDER_YEAR", "PRODUCT_LINE", "COUNTRY", "LINES", "REVENUE",
             "PROFIT")


def customer_balance(customers: DataFrame, orders: DataFrame, items: DataFrame,
                     payments: DataFrame) -> DataFrame:
    """Invoiced amount (lines of uncancelled orders), payments (refunds
    reduce them) and balance for every customer number seen anywhere."""
    zero = F.lit(0).cast(MONEY)
    invoiced = (_open_orders(orders).select("ORDER_NUMBER", "CUSTOMER_NUMBER")
                .join(order_revenue(items), "ORDER_NUMBER")
                .select("CUSTOMER_NUMBER", F.col("ORDER_REVENUE").alias("inv"),
                        zero.alias("paid")))
    paid = payments.select("CUSTOMER_NUMBER", zero.alias("inv"),
                           F.col("AMOUNT").cast(MONEY).alias("paid"))
    seen = (customers.select("CUSTOMER_NUMBER")
            .unionByName(orders.select("CUSTOMER_NUMBER"))
            .select("CUSTOMER_NUMBER", zero.alias("inv"), zero.alias("paid")))
    out = seen.unionByName(invoiced).unionByName(paid).groupBy("CUSTOMER_NUMBER").agg(
        _sum_money("inv", "INVOICED"), _sum_money("paid", "PAID"))
    return out.withColumn("BALANCE", (F.col("INVOICED") - F.col("PAID")).cast(MONEY))


def credit_exposure(balances: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose balance exceeds their credit limit (NULL limit = 0)."""
    limit = F.coalesce(F.col("CREDIT_LIMIT"), F.lit(0).cast("decimal(12,2)"))
    return (customers.select("CUSTOMER_NUMBER", "CUSTOMER_NAME", "CREDIT_LIMIT")
            .join(balances.select("CUSTOMER_NUMBER", "BALANCE"), "CUSTOMER_NUMBER")
            .where(F.col("BALANCE") > limit)
            .withColumn("EXCESS", (F.col("BALANCE") - limit).cast(MONEY)))


def _rep_lines(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return _with_customer(fact, dim_customer, "CUSTOMER_NUMBER",
                          "SALES_REP_EMPLOYEE_NUMBER").withColumn("ORDER_YEAR", F.year("ORDER_DATE"))


def sales_rep_performance(fact: DataFrame, dim_customer: DataFrame,
                          dim_employee: DataFrame) -> DataFrame:
    """Yearly customers, orders, revenue and profit per sales representative."""
    per_order = _rep_lines(fact, dim_customer).groupBy(
        F.col("SALES_REP_EMPLOYEE_NUMBER").alias("REP_EMPLOYEE_NUMBER"), "ORDER_YEAR",
        "CUSTOMER_NUMBER", "ORDER_NUMBER").agg(
        F.sum("LINE_REVENUE").alias("r"), F.sum("LINE_PROFIT").alias("p"))
    agg = per_order.groupBy("REP_EMPLOYEE_NUMBER", "ORDER_YEAR").agg(
        F.count_distinct("CUSTOMER_NUMBER").alias("CUSTOMERS"),
        F.count(F.lit(1)).alias("ORDERS"), _sum_money("r", "REVENUE"), _sum_money("p", "PROFIT"))
    names = dim_employee.where("IS_CURRENT").select(
        F.col("EMPLOYEE_NUMBER").alias("REP_EMPLOYEE_NUMBER"), F.col("FULL_NAME").alias("REP_NAME"))
    return agg.join(names, "REP_EMPLOYEE_NUMBER", "left").select(
        "REP_EMPLOYEE_NUMBER", "ORDER_YEAR", "REP_NAME", "CUSTOMERS", "ORDERS", "REVENUE",
        "PROFIT")


def office_sales(fact: DataFrame, dim_customer: DataFrame, dim_employee: DataFrame,
                 offices: DataFrame) -> DataFrame:
    """Yearly orders, revenue and profit per office of the customer's rep."""
    per_rep = _rep_lines(fact, dim_customer).groupBy(
        "SALES_REP_EMPLOYEE_NUMBER", "ORDER_YEAR", "ORDER_NUMBER").agg(
        F.sum("LINE_REVENUE").alias("r"), F.sum("LINE_PROFIT").alias("p"))
    reps = dim_employee.where("IS_CURRENT").select(
        F.col("EMPLOYEE_NUMBER").alias("SALES_REP_EMPLOYEE_NUMBER"), "OFFICE_CODE")
    per_office = per_rep.join(reps, "SALES_REP_EMPLOYEE_NUMBER", "left")
    agg = per_office.groupBy("OFFICE_CODE", "ORDER_YEAR").agg(
        F.count_distinct("ORDER_NUMBER").alias("ORDERS"),
        _sum_money("r", "REVENUE"), _sum_money("p", "PROFIT"))
    terr = offices.select("OFFICE_CODE", "TERRITORY")
    return agg.join(terr, "OFFICE_CODE", "left").select(
        "OFFICE_CODE", "ORDER_YEAR", "TERRITORY", "ORDERS", "REVENUE", "PROFIT")


def late_shipment_rate(orders: DataFrame) -> DataFrame:
    """Orders, shipped and late orders, late rate and mean days to ship per
    order month (cancelled orders excluded)."""
    o = _open_orders(orders).withColumn("MONTH", month_start("ORDER_DATE"))
    return o.groupBy("MONTH").agg(
        F.count(F.lit(1)).alias("ORDERS"),
        F.count("SHIPPED_DATE").alias("SHIPPED_ORDERS"),
        F.count_if(F.col("IS_LATE")).alias("LATE_ORDERS"),
        F.avg(F.when(F.col("SHIPPED_DATE").isNotNull(), F.col("DAYS_TO_SHIP")))
        .cast("double").alias("AVG_DAYS_TO_SHIP"),
    ).select("MONTH", "ORDERS", "SHIPPED_ORDERS", "LATE_ORDERS",
             (F.col("LATE_ORDERS") / F.col("ORDERS")).cast("double").alias("LATE_RATE"),
             "AVG_DAYS_TO_SHIP")


def top_products_per_line(fact: DataFrame, dim_product: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by revenue in each product line."""
    per_product = _with_product(fact, dim_product, "PRODUCT_CODE", "PRODUCT_NAME",
                                "PRODUCT_LINE").groupBy(
        "PRODUCT_LINE", "PRODUCT_CODE", "PRODUCT_NAME").agg(
        _sum_money("LINE_REVENUE", "REVENUE"),
        F.sum("QUANTITY_ORDERED").cast("bigint").alias("QUANTITY"))
    w = Window.partitionBy("PRODUCT_LINE").orderBy(F.col("REVENUE").desc(), "PRODUCT_CODE")
    return (per_product.withColumn("RANK_IN_LINE", F.row_number().over(w))
            .where(F.col("RANK_IN_LINE") <= k)
            .select("PRODUCT_LINE", "RANK_IN_LINE", "PRODUCT_CODE", "PRODUCT_NAME",
                    "REVENUE", "QUANTITY"))


def yoy_growth_by_product_line(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each product line's yearly revenue against the previous year."""
    yearly = _with_product(fact, dim_product, "PRODUCT_LINE").groupBy(
        "PRODUCT_LINE", F.year("ORDER_DATE").alias("ORDER_YEAR")).agg(
        _sum_money("LINE_REVENUE", "REVENUE"))
    prev = yearly.select("PRODUCT_LINE", (F.col("ORDER_YEAR") + 1).alias("ORDER_YEAR"),
                         F.col("REVENUE").alias("PREV_REVENUE"))
    j = yearly.join(prev, ["PRODUCT_LINE", "ORDER_YEAR"], "left")
    growth = F.when(F.col("PREV_REVENUE") != 0,
                    (F.col("REVENUE") - F.col("PREV_REVENUE")) * 100 / F.col("PREV_REVENUE"))
    return j.select("PRODUCT_LINE", "ORDER_YEAR", "REVENUE", "PREV_REVENUE",
                    growth.cast("double").alias("GROWTH_PCT"))


def customer_rfm(orders: DataFrame, items: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency and monetary value per ordering customer."""
    o = _open_orders(orders).select("ORDER_NUMBER", "CUSTOMER_NUMBER", "ORDER_DATE").join(
        order_revenue(items), "ORDER_NUMBER", "left")
    return o.groupBy("CUSTOMER_NUMBER").agg(
        F.max("ORDER_DATE").alias("LAST_ORDER_DATE"),
        F.count(F.lit(1)).alias("FREQUENCY"),
        F.coalesce(F.sum("ORDER_REVENUE"), F.lit(0)).cast(MONEY).alias("MONETARY"),
    ).select("CUSTOMER_NUMBER", "LAST_ORDER_DATE",
             F.datediff(F.lit(as_of), "LAST_ORDER_DATE").alias("RECENCY_DAYS"),
             "FREQUENCY", "MONETARY")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort ordering k months later, for
    every k up to the latest order month (zero activity included)."""
    o = _open_orders(orders)
    active = o.select("CUSTOMER_NUMBER", month_start("ORDER_DATE").alias("MONTH")).distinct()
    cohorts = active.groupBy("CUSTOMER_NUMBER").agg(F.min("MONTH").alias("COHORT_MONTH"))
    offset = F.months_between("MONTH", "COHORT_MONTH").cast("int")
    counts = (active.join(cohorts, "CUSTOMER_NUMBER")
              .groupBy("COHORT_MONTH", offset.alias("MONTH_OFFSET"))
              .agg(F.count(F.lit(1)).alias("ACTIVE_CUSTOMERS")))
    last_month = o.select(F.max(month_start("ORDER_DATE"))).scalar()
    sizes = cohorts.groupBy("COHORT_MONTH").agg(F.count(F.lit(1)).alias("COHORT_SIZE"))
    grid = sizes.withColumn("MONTH_OFFSET", F.explode(F.sequence(
        F.lit(0), F.months_between(last_month, "COHORT_MONTH").cast("int"))))
    return (grid.join(counts, ["COHORT_MONTH", "MONTH_OFFSET"], "left")
            .select("COHORT_MONTH", "MONTH_OFFSET", "COHORT_SIZE",
                    F.coalesce("ACTIVE_CUSTOMERS", F.lit(0)).cast("bigint").alias("ACTIVE_CUSTOMERS"))
            .withColumn("RETENTION", (F.col("ACTIVE_CUSTOMERS") / F.col("COHORT_SIZE")).cast("double")))


def running_customer_revenue(orders: DataFrame, items: DataFrame,
                             bucket_orders: int = 4096) -> DataFrame:
    """Every uncancelled order's revenue and its customer's cumulative
    revenue in (order date, order number) order.

    The running sum is split into buckets of (date, order-number block) so a
    customer with a very large share of the orders is spread over many tasks.
    """
    o = _open_orders(orders).select("CUSTOMER_NUMBER", "ORDER_NUMBER", "ORDER_DATE").join(
        order_revenue(items), "ORDER_NUMBER", "left").withColumn(
        "ORDER_REVENUE", F.coalesce("ORDER_REVENUE", F.lit(0).cast(MONEY)))
    out = running_total(
        o, ["CUSTOMER_NUMBER"], ["ORDER_DATE", "ORDER_NUMBER"], "ORDER_REVENUE",
        "CUMULATIVE_REVENUE",
        [F.col("ORDER_DATE"), F.floor(F.col("ORDER_NUMBER") / bucket_orders)])
    return out.select("CUSTOMER_NUMBER", "ORDER_NUMBER", "ORDER_DATE", "ORDER_REVENUE",
                      F.col("CUMULATIVE_REVENUE").cast(MONEY).alias("CUMULATIVE_REVENUE"))


def open_receivables(orders: DataFrame, items: DataFrame, payments: DataFrame, as_of: dt.date,
                     bucket_orders: int = 4096) -> DataFrame:
    """Orders not fully paid, with the open amount and its age in days.

    Payments name no order, so all that a customer paid (less refunds) and the
    value of orders below zero settle the customer's orders from the oldest on.
    Running sums are split as in ``running_customer_revenue``.
    """
    o = _open_orders(orders).select("CUSTOMER_NUMBER", "ORDER_NUMBER", "ORDER_DATE").join(
        order_revenue(items), "ORDER_NUMBER")
    credit = (payments.select("CUSTOMER_NUMBER", F.col("AMOUNT").cast(MONEY).alias("C"))
              .unionByName(o.where("ORDER_REVENUE < 0").select(
                  "CUSTOMER_NUMBER", (-F.col("ORDER_REVENUE")).cast(MONEY).alias("C")))
              .groupBy("CUSTOMER_NUMBER").agg(_sum_money("C", "CREDIT")))
    due = running_total(
        o.where("ORDER_REVENUE > 0"), ["CUSTOMER_NUMBER"], ["ORDER_DATE", "ORDER_NUMBER"],
        "ORDER_REVENUE", "DUE",
        [F.col("ORDER_DATE"), F.floor(F.col("ORDER_NUMBER") / bucket_orders)])
    zero = F.lit(0).cast(MONEY)
    unpaid = F.col("DUE") - F.greatest(F.coalesce("CREDIT", zero), zero)
    return due.join(credit, "CUSTOMER_NUMBER", "left").where(unpaid > 0).select(
        "CUSTOMER_NUMBER", "ORDER_NUMBER", "ORDER_DATE", "ORDER_REVENUE",
        F.least(unpaid, F.col("ORDER_REVENUE")).cast(MONEY).alias("OPEN_AMOUNT"),
        F.datediff(F.lit(as_of).cast("date"), "ORDER_DATE").alias("AGE_DAYS"))


def fulfillment_time_percentiles(orders: DataFrame) -> DataFrame:
    """Exact nearest-rank P50, P90, P99 and maximum of days to ship per year."""
    shipped = _open_orders(orders).where(F.col("DAYS_TO_SHIP").isNotNull()).withColumn(
        "ORDER_YEAR", F.year("ORDER_DATE"))
    p = nearest_rank_percentiles(shipped, ["ORDER_YEAR"], "DAYS_TO_SHIP",
                                 {"P50": 50, "P90": 90, "P99": 99, "MAX_DAYS": 100},
                                 count_name="SHIPPED_ORDERS")
    return p.select("ORDER_YEAR", F.col("SHIPPED_ORDERS").cast("bigint").alias("SHIPPED_ORDERS"),
                    "P50", "P90", "P99", "MAX_DAYS")


def inventory_cover(products: DataFrame, items: DataFrame, orders: DataFrame,
                    as_of: dt.date, months: int = 12) -> DataFrame:
    """Months of stock cover per product from the last ``months`` of demand."""
    end = F.lit(as_of).cast("date")
    start = F.date_add(F.add_months(end, -months), 1)
    recent = (_open_orders(orders)
              .where((F.col("ORDER_DATE") >= start) & (F.col("ORDER_DATE") <= end))
              .select("ORDER_NUMBER"))
    demand = (items.select("ORDER_NUMBER", "PRODUCT_CODE", "QUANTITY_ORDERED")
              .join(recent, "ORDER_NUMBER")
              .groupBy("PRODUCT_CODE").agg(F.sum("QUANTITY_ORDERED").alias("q")))
    avg = (F.coalesce(F.col("q"), F.lit(0)) / F.lit(float(months))).cast("double")
    out = products.select("PRODUCT_CODE", "QUANTITY_IN_STOCK").join(
        demand, "PRODUCT_CODE", "left").withColumn("AVG_MONTHLY_QUANTITY", avg)
    cover = F.when(F.col("QUANTITY_IN_STOCK").isNotNull() & (F.col("AVG_MONTHLY_QUANTITY") > 0),
                   F.col("QUANTITY_IN_STOCK") / F.col("AVG_MONTHLY_QUANTITY"))
    return out.select("PRODUCT_CODE", "QUANTITY_IN_STOCK", "AVG_MONTHLY_QUANTITY",
                      cover.cast("double").alias("MONTHS_OF_COVER"))


def product_affinity(orders: DataFrame, items: DataFrame, min_orders: int = 10) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` baskets, with
    support, confidence and lift.

    A pair can only reach the threshold if both products do, so baskets are
    first reduced to products that are frequent on their own; pairs are then
    formed by joining baskets with themselves on the order number, and
    counted with map-side partial aggregation.
    """
    baskets = (items.select("ORDER_NUMBER", "PRODUCT_CODE")
               .join(_open_orders(orders).select("ORDER_NUMBER"), "ORDER_NUMBER")
               .distinct())
    n_baskets = baskets.select(F.count_distinct("ORDER_NUMBER")).scalar()
    item_counts = baskets.groupBy("PRODUCT_CODE").agg(F.count(F.lit(1)).alias("n"))
    frequent = item_counts.where(F.col("n") >= min_orders).select("PRODUCT_CODE")
    kept = baskets.join(frequent, "PRODUCT_CODE")
    a = kept.select("ORDER_NUMBER", F.col("PRODUCT_CODE").alias("PRODUCT_A"))
    b = kept.select("ORDER_NUMBER", F.col("PRODUCT_CODE").alias("PRODUCT_B"))
    pairs = (a.join(b, "ORDER_NUMBER").where(F.col("PRODUCT_A") < F.col("PRODUCT_B"))
             .groupBy("PRODUCT_A", "PRODUCT_B").agg(F.count(F.lit(1)).alias("ORDERS_TOGETHER"))
             .where(F.col("ORDERS_TOGETHER") >= min_orders))
    ca = item_counts.select(F.col("PRODUCT_CODE").alias("PRODUCT_A"), F.col("n").alias("na"))
    cb = item_counts.select(F.col("PRODUCT_CODE").alias("PRODUCT_B"), F.col("n").alias("nb"))
    n = n_baskets.cast("double")
    t = F.col("ORDERS_TOGETHER").cast("double")
    return pairs.join(ca, "PRODUCT_A").join(cb, "PRODUCT_B").select(
        "PRODUCT_A", "PRODUCT_B", "ORDERS_TOGETHER",
        (t / n).alias("SUPPORT"), (t / F.col("na")).alias("CONFIDENCE_A_B"),
        ((t / n) / ((F.col("na") / n) * (F.col("nb") / n))).alias("LIFT"))


def monthly_cash_vs_revenue(orders: DataFrame, items: DataFrame,
                            payments: DataFrame) -> DataFrame:
    """Invoiced revenue by order month against cash in and refunds by
    payment month."""
    zero = F.lit(0).cast(MONEY)
    rev = (_open_orders(orders).select("ORDER_NUMBER", "ORDER_DATE")
           .join(order_revenue(items), "ORDER_NUMBER")
           .select(month_start("ORDER_DATE").alias("MONTH"),
                   F.col("ORDER_REVENUE").alias("r"), zero.alias("cin"), zero.alias("ref")))
    amt = F.col("AMOUNT").cast(MONEY)
    cash = payments.select(month_start("PAYMENT_DATE").alias("MONTH"), zero.alias("r"),
                           F.when(amt >= 0, amt).otherwise(zero).alias("cin"),
                           F.when(amt < 0, amt).otherwise(zero).alias("ref"))
    out = rev.unionByName(cash).groupBy("MONTH").agg(
        _sum_money("r", "REVENUE"), _sum_money("cin", "CASH_IN"), _sum_money("ref", "REFUNDS"))
    return out.withColumn("NET_CASH", (F.col("CASH_IN") + F.col("REFUNDS")).cast(MONEY))
