"""Scoring rules as expressions over the ``mult`` and ``points`` columns of a pick."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_active() -> Column:
    """Check whether the pick is in the active lineup, which includes captains.

    A pick with a null multiplier is not active, benched or a captain.
    """
    return F.col("mult") > 0


def is_benched() -> Column:
    """Check whether the pick is on the bench."""
    return F.col("mult") == 0


def is_captain() -> Column:
    """Check whether the pick is a captain (multiplier of 2 or more)."""
    return F.col("mult") >= 2


def multiplied_points() -> Column:
    """Return the pick's points times its multiplier."""
    return F.col("mult").cast("bigint") * F.col("points")


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that meet ``condition``; null if there are none."""
    return F.sum(F.when(condition, value))


def coalesce_zero(value: Column | str) -> Column:
    """Return ``value``, or 0 if it is null."""
    return F.coalesce(value, F.lit(0))


def gross_points() -> Column:
    """Sum the multiplied points of active picks, before any transfer penalty."""
    return sum_where(is_active(), multiplied_points())


def captain_points() -> Column:
    """Sum the multiplied points of captain picks."""
    return sum_where(is_captain(), multiplied_points())


def bench_points() -> Column:
    """Sum the points of benched picks, which do not count towards the score."""
    return sum_where(is_benched(), F.col("points"))


def price_from_tenths(tenths: Column) -> Column:
    """Convert a price from tenths, using a decimal type so that sums do not depend on row order."""
    return (tenths.cast("decimal(10,0)") / 10).try_cast("decimal(6,1)")
