"""Business rules expressed as ordered conditions (first match wins)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(c: Column | str, rules: Sequence[tuple[str, object, str]], default: str,
         null_label: str | None = None) -> Column:
    """Label a value by the first matching ``(op, threshold, label)`` rule.

    ``op`` is one of ``>=``, ``>``, ``<=``, ``<``, ``==``.  A NULL value gets
    ``null_label`` when given, otherwise ``default``.
    """
    c = _col(c)
    ops = {">=": c.__ge__, ">": c.__gt__, "<=": c.__le__, "<": c.__lt__, "==": c.__eq__}
    expr = F.when(c.isNull(), F.lit(null_label if null_label is not None else default))
    for op, threshold, label in rules:
        expr = expr.when(ops[op](F.lit(threshold)), F.lit(label))
    return expr.otherwise(F.lit(default))


# Customer credit tier by credit limit.
CREDIT_TIERS = [(">=", 100000, "Platinum"), (">=", 50000, "Gold"), (">=", 25000, "Silver")]
# Product price category by list price.
PRICE_CATEGORIES = [(">=", 100, "Premium"), (">=", 50, "Standard")]
# Cleaned-layer stock status by quantity in stock.
SILVER_STOCK = [("==", 0, "OUT_OF_STOCK"), ("<", 100, "LOW_STOCK"), ("<", 500, "MEDIUM_STOCK")]
# Dimension stock status by quantity in stock.
GOLD_STOCK = [("==", 0, "Out of Stock"), ("<", 100, "Low Stock"), ("<", 500, "Normal Stock")]

# Order statuses that count as still open, and the full list of valid ones.
OPEN_STATUSES = ("IN PROCESS", "ON HOLD", "RESOLVED")
VALID_STATUSES = ("CANCELLED", "DISPUTED", "IN PROCESS", "ON HOLD", "RESOLVED", "SHIPPED")


def credit_tier(limit: Column | str) -> Column:
    return band(limit, CREDIT_TIERS, "Bronze")


def price_category(msrp: Column | str) -> Column:
    return band(msrp, PRICE_CATEGORIES, "Budget")


def silver_stock_status(qty: Column | str) -> Column:
    return band(qty, SILVER_STOCK, "HIGH_STOCK", null_label="UNKNOWN")


def gold_stock_status(qty: Column | str) -> Column:
    return band(qty, GOLD_STOCK, "High Stock")


def payment_type(amount: Column | str) -> Column:
    """REFUND for a negative amount, PAYMENT otherwise (zero and NULL too)."""
    return F.when(_col(amount) < 0, F.lit("REFUND")).otherwise(F.lit("PAYMENT"))


def job_level(title: Column | str) -> Column:
    """Executive for a president, Management for a VP or manager, else Staff;
    matching ignores case and a NULL title is Staff."""
    t = F.upper(_col(title))
    return (F.when(t.contains("PRESIDENT"), F.lit("Executive"))
            .when(t.contains("VP") | t.contains("MANAGER"), F.lit("Management"))
            .otherwise(F.lit("Staff")))


def is_flag(status: Column | str, values: Sequence[str]) -> Column:
    """True when the value is in ``values``; NULL gives false."""
    return F.coalesce(_col(status).isin(*values), F.lit(False))


def positive_or_null(c: Column | str) -> Column:
    """Keep values above zero; zero, negatives and NULL become NULL."""
    c = _col(c)
    return F.when(c > 0, c)


def is_late(shipped: Column | str, required: Column | str, as_of) -> Column:
    """Shipped (or, if unshipped, ``as_of``) after the required date; never NULL."""
    ref = F.coalesce(_col(shipped), F.lit(as_of).cast("date"))
    return F.coalesce(ref > _col(required), F.lit(False))


def safe_divide(num: Column | str, den: Column | str, default: object = 0) -> Column:
    """``num / den``, or ``default`` when the denominator is zero or NULL.

    A NULL numerator gives NULL.  With ``default=None`` there is no ratio
    without a denominator, which is what percentages in the models use.
    """
    n, d = _col(num), _col(den)
    return F.when(d != 0, n / d).otherwise(F.lit(default))


def pct_of(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """``num / den * 100`` rounded half up to ``scale`` places, on decimals;
    NULL when the denominator is zero or NULL."""
    ratio = safe_divide(_col(num) * 100, den, None)
    return F.round(ratio, scale).cast(f"decimal(12,{scale})")
