"""Exact money arithmetic on integer cents.

Prices are decimal(18,2). Means, differences and percentages are computed from integer
cents with an integer division that rounds half away from zero, so every published value
is the exact rational result rounded to two places. Spark's decimal average keeps only six
places and a double loses exactness, and either can round a half the wrong way.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.schemas import MONEY


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_cents(price) -> Column:
    """decimal(18,2) price as a long number of cents."""
    return (_c(price) * 100).cast("long")


def from_cents(cents) -> Column:
    """Long number of hundredths back to decimal(18,2)."""
    return (_c(cents).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def round_div(numerator, denominator) -> Column:
    """numerator / denominator rounded half away from zero to an integer; NULL when / 0.

    Both sides are integers; (2|a| + |b|) div (2|b|) is |a|/|b| rounded half up. The
    arithmetic runs in decimal(38,0), so products of large sums and counts cannot overflow.
    """
    a, b = _c(numerator).cast("decimal(38,0)"), _c(denominator).cast("decimal(38,0)")
    magnitude = F.call_function("div", F.abs(a) * 2 + F.abs(b), F.abs(b) * 2)
    negative = (a < 0) != (b < 0)
    return F.when(b == 0, F.lit(None).cast("long")).when(negative & (a != 0), -magnitude) \
        .otherwise(magnitude)


def mean_money(sum_cents, count) -> Column:
    """Exact mean of prices given their sum in cents, rounded to cents."""
    return from_cents(round_div(sum_cents, count))


def pct_of(diff_cents_times_n, base_cents_times_n) -> Column:
    """diff / base * 100 rounded to two places, both given in the same integer unit."""
    return from_cents(round_div(_c(diff_cents_times_n) * 10000, base_cents_times_n))
