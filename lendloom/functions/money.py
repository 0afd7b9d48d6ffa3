"""Per-loan payment, interest and expected value calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expm1, lit, log1p, nanvl, try_divide, when


def monthly_payment(
    principal: Column, annual_rate_pct: Column, months: Column
) -> Column:
    """Return the amortized monthly payment, or ``principal / months`` without a positive rate."""
    monthly_rate = when(annual_rate_pct > 0, annual_rate_pct / 1200)
    amortized_payment = try_divide(
        principal * monthly_rate, -expm1(-months * log1p(monthly_rate))
    )
    return coalesce(amortized_payment, try_divide(principal, months))


def scheduled_interest(principal: Column, payment: Column, months: Column) -> Column:
    """Return total scheduled payments minus principal, floored at zero."""
    interest = payment * months - principal
    return when(interest < 0, 0.0).otherwise(interest)


def breakeven_probability(interest: Column, loss: Column) -> Column:
    """Return the default probability at which a loan's expected value is zero."""
    denominator = interest + loss
    return when(denominator <= 0, 0.0).otherwise(
        nanvl(interest / denominator, lit(0.0))
    )


def expected_value(p_default: Column, interest: Column, loss: Column) -> Column:
    """Return expected interest income minus expected loss."""
    return (1 - p_default) * interest - p_default * loss
