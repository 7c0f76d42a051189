"""Exact decimal arithmetic for money, scores and ratios.

Amounts are ``decimal(12,2)``; sums widen to ``decimal(22,2)``.  Rounding is
half up on exact decimals, never on binary floats.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(22,2)"
METRIC = "decimal(18,2)"

#: Payment methods that add ten points to a payment's risk score.
RISKY_METHODS = ("PAYPAL", "NET_BANKING")


def risk_score(amount: Column, method: Column, threshold: float = 1000.0) -> Column:
    """Fraud risk score of a payment.

    The smaller of ``amount / threshold * 50`` and 90, plus 10 for a risky
    payment method, capped at 99.9 and rounded half up to two decimals.
    """
    scale = F.lit(Decimal(50) / Decimal(str(threshold))).cast("decimal(20,10)")
    base = F.least(amount.cast("decimal(20,4)") * scale, F.lit(Decimal("90")))
    bonus = F.when(method.isin(*RISKY_METHODS), F.lit(Decimal("10"))).otherwise(F.lit(Decimal("0")))
    capped = F.least(base + bonus, F.lit(Decimal("99.9")))
    return F.round(capped, 2).cast("decimal(5,2)")


def percent_half_up(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` rounded half up to cents."""
    exact = numerator.cast("decimal(20,0)") * F.lit(100) / denominator.cast("decimal(20,0)")
    return F.round(exact, 2).cast("decimal(12,2)")


def mean_half_up(total: Column, count: Column, scale: int = 6, precision: int = 16) -> Column:
    """``total / count`` rounded half up to ``scale`` decimals."""
    return F.round(total / count.cast("decimal(20,0)"), scale).cast(f"decimal({precision},{scale})")
