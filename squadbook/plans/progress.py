"""Score statistics, rank history and manager form by gameweek."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadbook.operators.joins import broadcast_if_small
from squadbook.operators.ranking import with_ranks
from squadbook.plans.picks import scores
from squadbook.scratch import materialize
from squadbook.sources.folder import Tables


def gameweek_overview(tables: Tables) -> DataFrame:
    """Compute each gameweek's mean, exact median, min and max score, winner and penalties.

    All statistics are derived from a score histogram to avoid sorting a gameweek's rows.
    """
    histogram = (
        scores(tables)
        .groupBy("gw", "score")
        .agg(
            F.count("*").alias("size"),
            F.min("ent_id").alias("first_manager"),
            F.count_if(F.col("cost") > 0).alias("penalised"),
            F.sum("cost").alias("cost"),
        )
    )
    return histogram.groupBy("gw").agg(
        F.sum("size").alias("managers"),
        (F.sum(F.col("score") * F.col("size")) / F.sum("size")).alias("mean_score"),
        F.percentile("score", 0.5, F.col("size")).alias("median_score"),
        F.min("score").alias("lowest"),
        F.max("score").alias("highest"),
        F.max_by("first_manager", "score").alias("winner"),
        F.sum("penalised").alias("penalised"),
        F.sum("cost").alias("penalty_points"),
    )


def rank_history(tables: Tables) -> DataFrame:
    """Return each manager's running total, overall rank and rank change after every gameweek."""
    return rank_by_gameweek(running_totals(tables))


def running_totals(tables: Tables) -> DataFrame:
    """Compute each manager's running ``total`` per gameweek, starting from their first score.

    Covers every gameweek that anyone played, forward-filling where the manager has no score.
    """
    weekly_scores = materialize(scores(tables).drop("cost"))
    calendar = weekly_scores.agg(F.sort_array(F.collect_set("gw"))).scalar()
    manager_window = Window.partitionBy("ent_id").orderBy("gw")
    # Forward-fill each total until the manager's next score or the end of the calendar.
    start_pos = F.array_position("calendar", F.col("gw"))
    end_pos = F.coalesce(
        F.array_position("calendar", F.col("until")), F.size("calendar") + 1
    )
    fill_gameweeks = F.slice(
        "calendar", start_pos.cast("int"), (end_pos - start_pos).cast("int")
    )
    return (
        weekly_scores.withColumn("until", F.lead("gw").over(manager_window))
        .withColumn("total", F.sum("score").over(manager_window))
        .withColumn("calendar", calendar)
        .select(F.explode(fill_gameweeks).alias("gw"), "ent_id", "total")
    )


def rank_by_gameweek(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rank running totals, partitioned by gameweek and the ``within`` columns.

    ``leader`` is the gap to first place; ``climb`` is the places gained since the prior gameweek.
    """
    manager_window = Window.partitionBy(*within, "ent_id").orderBy("gw")
    rank_change = (F.lag("place").over(manager_window) - F.col("place")).alias("climb")
    ranked = with_ranks(totals, "total", ["ent_id"], within=[*within, "gw"])
    return ranked.select(
        *within, "gw", "ent_id", "total", "place", "leader", rank_change
    )


def manager_form(tables: Tables, span: int = 4) -> DataFrame:
    """Return each manager's scores, rolling mean over ``span`` gameweeks and above-average streak.

    A gameweek without a score is excluded from the mean but resets the streak.
    """
    weekly_scores = materialize(scores(tables).drop("cost"))
    gameweek_stats = weekly_scores.groupBy("gw").agg(
        F.count("*").alias("field"), F.sum("score").alias("pool")
    )
    manager_window = Window.partitionBy("ent_id").orderBy("gw")
    # Use integer arithmetic so a score equal to the mean never counts as above it.
    is_above_mean = F.col("score") * F.col("field") > F.col("pool")
    prev_above_mean = (
        F.lag(F.when(is_above_mean, F.col("gw")))
        .over(manager_window)
        .eqNullSafe(F.col("gw") - 1)
    )
    streak = F.when(
        is_above_mean, F.col("gw") - F.max("restart").over(manager_window) + 1
    ).otherwise(0)
    return (
        weekly_scores.join(broadcast_if_small(materialize(gameweek_stats)), "gw")
        .withColumn("restart", F.when(~prev_above_mean, F.col("gw")))
        .select(
            "gw",
            "ent_id",
            "score",
            F.avg("score").over(manager_window.rangeBetween(1 - span, 0)).alias("form"),
            streak.alias("streak"),
        )
    )
