"""Approximate jobs stay within their stated error bounds of exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater import jobs
from tidewater.sources import extracts as src


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, sample_dir, odd_dir):
    return sample_dir if request.param == "sample" else odd_dir


def test_top_products(spark, folder):
    lines = src.read_extracts(spark, folder, src.ORDER_DETAILS)
    n = lines.count()
    exact = {r.productCode: r["count"] for r in lines.groupBy("productCode").count().collect()}
    got = {r.PRODUCT_CODE: r.APPROX_LINES for r in jobs.approx_top_products(spark, folder).collect()}
    for code, c in exact.items():
        if c > 0.01 * n:
            assert code in got
        if c < 0.005 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.001 * n


def test_distinct_customers_by_month(spark, folder):
    got = {r.MONTH: (r.ORDERS, r.APPROX_CUSTOMERS)
           for r in jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    o = jobs.silver_orders(spark, folder).where(~F.col("IS_CANCELLED"))
    exact = o.groupBy(F.trunc("ORDER_DATE", "month").alias("MONTH")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("CUSTOMER_NUMBER").alias("d")).collect()
    assert len(exact) == len(got)
    for r in exact:
        orders, approx = got[r.MONTH]
        assert orders == r.n and abs(approx - r.d) <= 0.05 * r.d


def test_fulfillment_quantiles_rank_error(spark, folder):
    approx = {r.ORDER_YEAR: r for r in jobs.approx_fulfillment_quantiles(spark, folder).collect()}
    o = jobs.silver_orders(spark, folder).where(~F.col("IS_CANCELLED") & F.col("DAYS_TO_SHIP").isNotNull())
    values: dict[int, list[int]] = {}
    for r in o.select(F.year("ORDER_DATE").alias("y"), "DAYS_TO_SHIP").collect():
        values.setdefault(r.y, []).append(r.DAYS_TO_SHIP)
    for year, vs in values.items():
        vs.sort()
        n = len(vs)
        assert approx[year].SHIPPED_ORDERS == n
        for q, est in ((0.5, approx[year].P50), (0.9, approx[year].P90), (0.99, approx[year].P99)):
            lo = sum(1 for v in vs if v < est)
            hi = sum(1 for v in vs if v <= est)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_column_profile_approx(spark, folder):
    exact = {(r.TABLE_NAME, r.COLUMN_NAME): r for r in jobs.column_profile(spark, folder).collect()}
    for r in jobs.column_profile_approx(spark, folder).collect():
        e = exact[(r.TABLE_NAME, r.COLUMN_NAME)]
        assert (r.ROW_COUNT, r.NULL_COUNT) == (e.ROW_COUNT, e.NULL_COUNT)
        assert abs(r.APPROX_DISTINCT - e.DISTINCT_COUNT) <= 0.05 * e.DISTINCT_COUNT
