"""Join helpers: a size-checked broadcast, and salted joins for skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadbook.operators.partitions import is_hot, repartition_to_fit

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024

# Maximum number of tasks that the rows of one hot key are distributed across.
NUM_SALT_BUCKETS = 1024


def broadcast_if_small(rows: DataFrame, limit_bytes: int | None = None) -> DataFrame:
    """Mark ``rows`` for broadcast only if its size is known to be within the limit.

    The size is Spark's estimate from the underlying files, so the check triggers no job. A larger
    or unknown size falls back to a shuffle join, which adaptive query execution can optimize.
    """
    return F.broadcast(rows) if _is_small(rows, limit_bytes) else rows


def hint_shuffle_hash_if_fits(rows: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with ``rows`` as the build side, to avoid sorting the other side.

    A hash table cannot spill, so the size per partition must be known to be within the limit.
    No hint is added if Spark would broadcast ``rows`` automatically.
    """
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    fits_in_memory = _is_small(
        rows, BROADCAST_LIMIT_BYTES * conf.numShufflePartitions()
    )
    needs_shuffle = not _is_small(rows, conf.autoBroadcastJoinThreshold())
    return rows.hint("shuffle_hash") if fits_in_memory and needs_shuffle else rows


def partition_for_join(rows: DataFrame, key: str, larger_side: DataFrame) -> DataFrame:
    """Partition ``rows`` so that a join on ``key`` sorts ``larger_side`` in tasks of bounded size.

    ``larger_side`` is counted, so it should be a stored table. Spark shuffles it to match, but
    preserves its bucketing if the result is joined unchanged, without even a column rename.
    ``rows`` is returned as is if Spark would broadcast it automatically.
    """
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    if _is_small(rows, conf.autoBroadcastJoinThreshold()):
        return rows
    return repartition_to_fit(rows, key, load=larger_side.count())


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    bulky: bool = False,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup ``table`` with few rows per key.

    A table within the size limit is broadcast. A larger one is joined on the keys plus a salt
    derived from ``spread_by``, and its rows are replicated only to the salts in use for their key;
    this reads ``rows`` twice. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    Salting shuffles the table twice, so set ``bulky`` if it is larger than ``rows``. It is then
    salted only where the first key is hot, and is not marked for broadcast. The rest of it is
    shuffled once, or not at all if it is partitioned by the keys. In this mode ``rows`` should be
    a stored table.
    """
    if bulky:
        hot = is_hot(rows, keys[0], rows.count())
        unsalted = hint_shuffle_hash_if_fits(rows.filter(~hot)).join(
            table, list(keys), how
        )
        salted = _salted_join(rows.filter(hot), table.filter(hot), keys, spread_by, how)
        return unsalted.unionByName(salted)
    if _is_small(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return _salted_join(rows, table, keys, spread_by, how)


def salt(
    columns: Sequence[str], num_buckets: Column | int = NUM_SALT_BUCKETS
) -> Column:
    """Hash ``columns`` to a salt in ``[0, num_buckets)`` that is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: Sequence[str],
    refine: Callable[[DataFrame], DataFrame] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add aggregates grouped by ``keys`` to every row of the group, tolerating skewed groups.

    A window would send a whole group to one task. Instead, the aggregates are combined map-side
    and joined back on the keys plus a salt derived from ``spread_by``. Each summary is replicated
    only to the salts present in its group, so small groups incur no unnecessary replication.

    ``refine`` may filter the one-row-per-group summaries or add columns to them before the join.
    ``rows`` is read twice, so it should be a stored or materialized table.
    """
    salted = rows.withColumn("_salt", salt(spread_by))
    summaries = salted.groupBy(*keys).agg(
        *aggregates, F.collect_set("_salt").alias("_salt")
    )
    if refine is not None:
        summaries = refine(summaries)
    # Repartition explicitly, or Spark may run the join partitioned by the keys without the salt.
    replicated = summaries.withColumn("_salt", F.explode("_salt")).repartition(
        *keys, "_salt"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    salted = rows.withColumn("_salt", salt(spread_by))
    replicated = salted.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted.join(
        replicated.repartition(*keys, "_salt"), [*keys, "_salt"], how
    ).drop("_salt")


def _is_small(rows: DataFrame, limit_bytes: int | None = None) -> bool:
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= (BROADCAST_LIMIT_BYTES if limit_bytes is None else limit_bytes)
