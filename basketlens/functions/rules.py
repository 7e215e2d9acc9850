"""Business rules as column expressions.

The constants here are the values the analyses must agree on: cleaning
limits, segment rules, risk band cuts, value tier quantiles and the
priority and action rules of the customer table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaning: home market, return prefix and inclusive upper limits.
HOME_COUNTRY = "United Kingdom"
CANCEL_PREFIX = "C"
MAX_QUANTITY = 1000
MAX_PRICE = 500

# RFM segment names, in rule order.
SEGMENTS = [
    "Champions",
    "Loyal Customers",
    "Potential Loyalists",
    "At Risk",
    "About to Sleep",
    "Lost",
    "Hibernating",
]

# Churn risk bands, lowest first, and the probability where each band starts.
RISK_BANDS = ["Low", "Medium", "High", "Critical"]
RISK_CUTS = (0.3, 0.6, 0.8)

# Value tiers, lowest first, and the quantiles that end the lower three.
TIERS = ["Bronze", "Silver", "Gold", "Platinum"]
TIER_QUANTILES = (0.4, 0.7, 0.9)

# Retention priorities, most urgent first.
PRIORITIES = ["Critical", "High", "Medium", "Low"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_cancellation(invoice: Column | str = "invoice", prefix: str = CANCEL_PREFIX) -> Column:
    """The invoice starts with the return prefix (case-sensitive); NULL is not a return."""
    return F.coalesce(_col(invoice).startswith(prefix), F.lit(False))


def valid_sale(
    quantity: Column | str = "quantity",
    price: Column | str = "price",
    max_quantity: int = MAX_QUANTITY,
    max_price: float = MAX_PRICE,
) -> Column:
    """0 < quantity <= max_quantity and 0 < price <= max_price."""
    q, p = _col(quantity), _col(price)
    return (q > 0) & (q <= max_quantity) & (p > 0) & (p <= F.lit(max_price))


def segment_of(r: Column | str, f: Column | str, m: Column | str) -> Column:
    """Segment name from R, F and M scores (1 to 4); the first rule that matches wins."""
    r, f, m = _col(r), _col(f), _col(m)
    return (
        F.when((r == 4) & (f == 4) & (m == 4), "Champions")
        .when((r >= 3) & (f >= 3) & (m >= 3), "Loyal Customers")
        .when((r >= 3) & (f <= 2), "Potential Loyalists")
        .when((r <= 2) & (f >= 3), "At Risk")
        .when((r <= 2) & (f <= 2) & (m >= 3), "About to Sleep")
        .when((r == 1) & (f == 1) & (m == 1), "Lost")
        .otherwise("Hibernating")
    )


def risk_band(prob: Column | str, cuts: Sequence[float] = RISK_CUTS) -> Column:
    """Low below the first cut, Medium below the second, High below the third, else Critical."""
    p = _col(prob)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < cuts[0], "Low")
        .when(p < cuts[1], "Medium")
        .when(p < cuts[2], "High")
        .otherwise("Critical")
    )


def risk_rank(band: Column | str) -> Column:
    """1 for Low up to 4 for Critical."""
    b = _col(band)
    expr = F.when(b == RISK_BANDS[0], 1)
    for i, name in enumerate(RISK_BANDS[1:], start=2):
        expr = expr.when(b == name, i)
    return expr.cast("int")


def tier_of(value: Column | str, e1: Column, e2: Column, e3: Column) -> Column:
    """Value tier from three ascending edges; a value on an edge takes the lower tier."""
    v = _col(value)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v <= e1, "Bronze")
        .when(v <= e2, "Silver")
        .when(v <= e3, "Gold")
        .otherwise("Platinum")
    )


def tier_rank(tier: Column | str) -> Column:
    """1 for Platinum, 2 Gold, 3 Silver, 4 Bronze."""
    t = _col(tier)
    return (
        F.when(t == "Platinum", 1).when(t == "Gold", 2).when(t == "Silver", 3).when(t == "Bronze", 4)
    ).cast("int")


def priority_of(segment: Column | str, prob: Column | str, clv: Column | str,
                clv_median: Column, clv_p30: Column) -> Column:
    """Retention priority; all comparisons strict, a NULL comparison is false."""
    s, p, v = _col(segment), _col(prob), _col(clv)
    critical = s.isin("At Risk", "About to Sleep") & (p > 0.6) & (v > clv_median)
    high = (p > 0.5) & (v > clv_p30)
    medium = p > 0.3
    return (
        F.when(F.coalesce(critical, F.lit(False)), "Critical")
        .when(F.coalesce(high, F.lit(False)), "High")
        .when(F.coalesce(medium, F.lit(False)), "Medium")
        .otherwise("Low")
    )


def action_of(priority: Column | str, segment: Column | str, clv: Column | str, clv_p30: Column) -> Column:
    """Next action code for a customer; the first rule that matches wins."""
    pr, s, v = _col(priority), _col(segment), _col(clv)
    exclude = s.isin("Lost", "Hibernating") & (v < clv_p30)
    return (
        F.when(pr == "Critical", "urgent_offer")
        .when(pr == "High", "reengage")
        .when(pr == "Medium", "nudge")
        .when(s == "Champions", "vip")
        .when(F.coalesce(exclude, F.lit(False)), "exclude")
        .otherwise("monitor")
    )
