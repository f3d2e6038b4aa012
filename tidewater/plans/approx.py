"""Cheap one-pass estimates for dashboards: distinct customers, shipping
percentiles and the most frequent products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.keys import month_start
from tidewater.operators.profile import approx_distinct


def approx_distinct_customers_by_month(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact orders and sketched distinct customers per order month.

    The per-month HLL sketches are mergeable, so months (or days) can be
    sketched once and combined later without rereading orders.
    """
    o = orders.where(~F.col("IS_CANCELLED"))
    return o.groupBy(month_start("ORDER_DATE").alias("MONTH")).agg(
        F.count(F.lit(1)).alias("ORDERS"),
        approx_distinct(o, "CUSTOMER_NUMBER", lg_config_k).cast("bigint").alias("APPROX_CUSTOMERS"))


def approx_fulfillment_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Shipped orders and approximate P50, P90, P99 of days to ship per year
    (rank error at most 1/accuracy of the year's orders)."""
    o = orders.where(~F.col("IS_CANCELLED") & F.col("DAYS_TO_SHIP").isNotNull())
    q = F.percentile_approx("DAYS_TO_SHIP", [0.5, 0.9, 0.99], accuracy)
    return o.groupBy(F.year("ORDER_DATE").alias("ORDER_YEAR")).agg(
        F.count(F.lit(1)).alias("SHIPPED_ORDERS"), q.alias("q")).select(
        "ORDER_YEAR", "SHIPPED_ORDERS", F.col("q")[0].cast("int").alias("P50"),
        F.col("q")[1].cast("int").alias("P90"), F.col("q")[2].cast("int").alias("P99"))


def approx_top_products(order_lines: DataFrame, share: float = 0.0075,
                        tracked: int = 20_000) -> DataFrame:
    """Products in more than about ``share`` of all order lines, with counts
    estimated in one scan by a mergeable frequent-items sketch.

    The sketch tracks ``tracked`` codes, which keeps its error far below a
    tenth of a percent of the rows.  At most 1 / ``share`` codes can qualify.
    """
    found = order_lines.agg(
        F.expr(f"approx_top_k(productCode, {int(1 / share) + 1}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("n"))
    return found.select("n", F.explode("top").alias("hit")).where(
        F.col("hit.count") >= F.col("n") * share).select(
        F.col("hit.item").alias("PRODUCT_CODE"), F.col("hit.count").alias("APPROX_LINES"))
