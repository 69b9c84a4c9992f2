"""Numeric expressions with safe division and rounding that is stable across partitionings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NOISE_SCALE = 1e7


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def safe_divide(
    numerator: Column | str,
    denominator: Column | str,
    default: Column | float | None = None,
    per: float = 1.0,
) -> Column:
    """Return ``numerator * per / denominator`` if the denominator is positive, else ``default``."""
    denominator = as_column(denominator)
    quotient = as_column(numerator) * float(per) / denominator
    return F.when(denominator > 0, quotient).otherwise(default)


def percentage(
    part: Column | str, whole: Column | str, default: float | None = None
) -> Column:
    """Return ``part`` as a percentage of ``whole`` if ``whole`` is positive, else ``default``."""
    return safe_divide(part, whole, default, per=100)


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round half to even, first removing floating-point error that could mask a tie.

    A mean of exactly 7.625 may evaluate to 7.625000000000001 depending on the partitioning;
    both values round to 7.62 here.
    """
    scale = 10.0**decimals
    denoised = F.rint(as_column(value) * (scale * _NOISE_SCALE)) / _NOISE_SCALE
    # Adding zero turns -0.0 into 0.0.
    return F.rint(denoised) / scale + 0.0


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null."""
    return F.abs(as_column(value)) < float("inf")


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    value = as_column(value)
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))
