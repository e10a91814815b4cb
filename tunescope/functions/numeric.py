"""Numeric expressions: the two rounding rules, and order-independent means.

Two rounding rules are in use. Values computed in Python-style code paths (derived columns and
the stored rollups) round half to even; the catalogue's SQL queries round half away from zero.
Both scale to an integer, round and scale back, which matches the usual "round to d decimals"
of each convention on every value the catalogue holds.

A mean of doubles depends on the order of summation, which differs between partitionings. The
exact mean sums the values as decimals (exact), and divides once, so a mean that is exactly a
tie (such as 72.125) is seen as one and rounds the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision of the exact sum: 26 integer digits hold any play-count total; 12 decimals hold
# every stored value (at most 6 decimals) and medians of them exactly.
EXACT_SUM_TYPE = "decimal(38,12)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that it counts as missing like every other missing value."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even: rint(x * 10^d) / 10^d."""
    scale = float(10**digits)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties away from zero: round(x * 10^d) / 10^d."""
    scale = float(10**digits)
    return F.round(_col(c).cast("double") * F.lit(scale), 0) / F.lit(scale)


def exact_sum(c: Column | str) -> Column:
    """Sum as an exact decimal, returned as a double."""
    return F.sum(_col(c).cast(EXACT_SUM_TYPE)).cast("double")


def exact_avg(c: Column | str) -> Column:
    """Mean of the non-null values from an exact decimal sum; null when there are none."""
    c = _col(c)
    n = F.count(c)
    return F.when(n > 0, exact_sum(c) / n.cast("double"))


def mean_half_even(c: Column | str, digits: int) -> Column:
    """Mean of the non-null values, rounded to ``digits`` decimals with ties to even. It is decided by the
    exact sum and the count: the mean of 1 and 0.025 is a tie, though no double equals it. Sums of more
    than 20 digits are rounded as doubles."""
    c = _col(c)
    n = F.count(c)
    total = F.sum(c.cast(EXACT_SUM_TYPE))
    scaled = (F.abs(total).try_cast("decimal(32,12)") * F.lit(10**digits)).cast("decimal(37,12)")
    whole = F.floor(scaled / n).cast("decimal(25,0)")
    # The quotient is itself rounded and may reach the next whole number.
    whole = whole - F.when((whole * n).cast("decimal(25,0)") > scaled, 1).otherwise(0)
    twice = 2 * (scaled - (whole * n).cast("decimal(25,0)"))
    up = (twice > n) | ((twice == n) & (whole % 2 == 1))
    rounded = (whole + F.when(up, 1).otherwise(0)).cast("double") / F.lit(float(10**digits))
    return F.when(n > 0, F.coalesce(F.signum(total.cast("double")) * rounded, round_half_even(exact_avg(c), digits)))


def mean_half_even_sql(column: str, digits: int) -> str:
    """:func:`mean_half_even` of non-negative values as a DuckDB expression over whole numbers."""
    units = f"CAST(replace(CAST(sum(CAST({column} AS DECIMAL(38,12))) AS VARCHAR), '.', '') AS HUGEINT) * {10**digits}"
    per = f"(count({column})::HUGEINT * 1000000000000)"
    whole, twice = f"({units} // {per})", f"(2 * ({units} % {per}))"
    return f"(({whole} + CASE WHEN {twice} > {per} OR ({twice} = {per} AND {whole} % 2 = 1) THEN 1 ELSE 0 END)::DOUBLE / {10**digits})"
