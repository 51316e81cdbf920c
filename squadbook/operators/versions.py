"""Record deduplication and version history (SCD Type 2)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadbook.functions.times import truncate_to_utc_hour
from squadbook.scratch import materialize


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Keep the last row per key by ``order``, adding any ``aggregates`` over all the key's rows.

    This is an aggregation, so a key with millions of versions is reduced to one row per task
    before the shuffle. It also runs unchanged on a stream in update mode.
    """
    return _deduplicate_by_key(F.max_by, df, keys, order, *aggregates)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key by ``order``; see :func:`keep_last`."""
    return _deduplicate_by_key(F.min_by, df, keys, order)


def _deduplicate_by_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in keys))
    deduped = df.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order)).alias("row"), *aggregates
    )
    if not keys:
        # A global aggregate returns one null row for empty input.
        deduped = deduped.filter(F.col("row").isNotNull())
    return deduped.select("*", "row.*").drop("row")


def version_history(
    df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    time: str,
    tiebreak: Sequence[str],
) -> DataFrame:
    """Collapse each key's consecutive records with equal ``value_cols`` into numbered versions.

    Returns ``key``, ``version``, the values, ``valid_from`` and ``valid_to`` (null while current).

    To avoid sending all records of a key to one task, duplicates are dropped map-side and runs of
    equal values are detected per hour. A window over the hourly summaries then determines which
    runs continue from the previous hour, and each hour's version offset.
    """
    runs = materialize(_runs_by_hour(df, key, value_cols, time, tiebreak))
    reconciled = runs.join(_reconcile_hour_boundaries(runs, key), [key, "hour"])
    return reconciled.filter(F.col("run") > F.col("carried")).select(
        key,
        (F.col("earlier") + F.col("run") - F.col("carried"))
        .cast("int")
        .alias("version"),
        "state.*",
        "valid_from",
        F.coalesce("valid_to", "next_change").alias("valid_to"),
    )


def _runs_by_hour(
    df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    time: str,
    tiebreak: Sequence[str],
) -> DataFrame:
    hour_window = Window.partitionBy(key, "hour").orderBy(time, *tiebreak)
    return (
        df.select(key, time, *tiebreak, F.struct(*value_cols).alias("state"))
        .distinct()
        .withColumn("hour", truncate_to_utc_hour(time))
        .withColumn(
            "repeats", F.col("state").eqNullSafe(F.lag("state").over(hour_window))
        )
        .filter(~F.col("repeats"))
        .select(
            key,
            "hour",
            "state",
            F.row_number().over(hour_window).alias("run"),
            F.col(time).alias("valid_from"),
            F.lead(time).over(hour_window).alias("valid_to"),
        )
    )


def _reconcile_hour_boundaries(runs: DataFrame, key: str) -> DataFrame:
    hourly_summaries = runs.groupBy(key, "hour").agg(
        F.count("*").alias("runs"),
        F.min_by(F.struct("state", "valid_from", "valid_to"), "run").alias("opening"),
        F.max_by("state", "run").alias("closing"),
    )
    key_window = Window.partitionBy(key).orderBy("hour")
    preceding_hours = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_hours = preceding_hours.orderBy(F.desc("hour"))
    continues_run = (
        F.col("opening.state").eqNullSafe(F.lag("closing").over(key_window)).cast("int")
    )
    first_change = F.when(F.col("carried") == 1, F.col("opening.valid_to")).otherwise(
        F.col("opening.valid_from")
    )
    offset = F.coalesce(
        F.sum(F.col("runs") - F.col("carried")).over(preceding_hours), F.lit(0)
    )
    return hourly_summaries.withColumn("carried", continues_run).select(
        key,
        "hour",
        "carried",
        offset.alias("earlier"),
        F.min(first_change).over(following_hours).alias("next_change"),
    )
