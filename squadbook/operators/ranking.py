"""Ranks, score gaps and top-N per group."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadbook.operators.joins import with_group_aggregates
from squadbook.operators.partitions import split_hot
from squadbook.scratch import materialize


def with_ranks(
    rows: DataFrame,
    score: str,
    tiebreak: Sequence[str],
    within: Sequence[str] = (),
    mostly_small: bool = False,
) -> DataFrame:
    """Rank rows by an integer ``score``, descending, in each group of ``within``.

    To avoid sorting the rows, they are counted per distinct score, the windows run over those few
    counts, and the result is joined back. ``tiebreak`` orders rows with equal scores and must be
    unique within a group. The following columns are added; unused ones are pruned at no cost:

    * ``place``: 1 plus the number of rows with a higher score
    * ``tied``: the number of other rows with the same score
    * ``entrants``: the number of rows with a non-null score in the group
    * ``leader``: the gap to the highest score
    * ``next``: the gap to the preceding row, 0 for the first row
    * ``cushion``: the gap to the next lower score, null for the lowest score

    A row with a null score or group key gets 0 for ``next`` and null for the rest.

    A small group has about as many distinct scores as rows, so counting saves nothing. With
    ``mostly_small``, scores are counted only where the first column of ``within`` is a hot key.
    The other rows are shuffled once, by that column, and sorted.
    """
    rows = materialize(rows)
    if not mostly_small:
        return _rank_by_score_counts(rows, score, tiebreak, within)
    small_groups, large_groups = split_hot(rows, within[0])
    return _rank_by_sorting(small_groups, score, tiebreak, within).unionByName(
        _rank_by_score_counts(large_groups, score, tiebreak, within)
    )


def top_per_group(
    rows: DataFrame,
    within: Sequence[str],
    order: Sequence[Column | str],
    limit: Column | int,
) -> DataFrame:
    """Keep the first ``limit`` rows of each group and number them from 1 as ``place``.

    Spark applies a constant limit map-side, before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= limit)


def _rank_by_sorting(
    rows: DataFrame, score: str, tiebreak: Sequence[str], within: Sequence[str]
) -> DataFrame:
    score_col = F.col(score)
    window = Window.partitionBy(*within)
    desc_window = window.orderBy(score_col.desc())
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_scores_window = window.orderBy(score_col).rangeBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.rank().over(desc_window).cast("bigint")
    rank_cols = {
        "place": rank,
        "tied": F.count(score_col).over(desc_window) - rank,
        "entrants": F.count(score_col).over(full_window),
        "leader": F.first(score_col).over(desc_window) - score_col,
        "cushion": score_col - F.max(score_col).over(lower_scores_window),
        "next": F.lag(score_col).over(window.orderBy(score_col.desc(), *tiebreak))
        - score_col,
    }
    is_rankable = reduce(and_, (F.col(name).isNotNull() for name in (*within, score)))
    ranked = rows.withColumns(
        {name: F.when(is_rankable, expr) for name, expr in rank_cols.items()}
    )
    return ranked.withColumn("next", F.coalesce("next", F.lit(0)))


def _rank_by_score_counts(
    rows: DataFrame, score: str, tiebreak: Sequence[str], within: Sequence[str]
) -> DataFrame:
    score_col = F.col(score)
    row_key = F.struct(*tiebreak)
    desc_window = Window.partitionBy(*within).orderBy(score_col.desc())
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def rank_scores(score_counts: DataFrame) -> DataFrame:
        return score_counts.filter(score_col.isNotNull()).withColumns(
            {
                "place": F.sum("_size").over(desc_window) - F.col("_size") + 1,
                "tied": F.col("_size") - 1,
                "entrants": F.sum("_size").over(full_window),
                "leader": F.first(score_col).over(desc_window) - score_col,
                "cushion": score_col - F.lead(score_col).over(desc_window),
                "_step": F.lag(score_col).over(desc_window) - score_col,
            }
        )

    ranked = with_group_aggregates(
        rows,
        keys=[*within, score],
        aggregates=[F.count("*").alias("_size"), F.min(row_key).alias("_first")],
        spread_by=tiebreak,
        refine=rank_scores,
        how="left",
    )
    gap = F.coalesce(F.when(row_key == F.col("_first"), F.col("_step")), F.lit(0))
    return ranked.withColumn("next", gap).drop("_size", "_first", "_step")
