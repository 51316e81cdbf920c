"""Manager ratings adjusted for the gameweeks each manager played."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadbook.plans.picks import scores
from squadbook.scratch import materialize
from squadbook.sources.folder import Tables


def manager_ratings(
    tables: Tables, iterations: int = 10, shrinkage: int = 3
) -> DataFrame:
    """Estimate each manager's expected score in an average gameweek.

    A score is modelled as a gameweek baseline plus the manager's skill, fitted by alternating
    updates from zero skill. Skill is shrunk as if every manager had ``shrinkage`` extra gameweeks
    exactly at the baseline, so a lucky late starter does not rank first.
    """
    seasons = materialize(
        scores(tables)
        .groupBy("ent_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("gw", "score"))).alias("scores"),
            F.count("*").alias("gameweeks"),
            F.sum("score").alias("total"),
        )
        .withColumn("weight", 1 / (F.col("gameweeks") + shrinkage))
    )
    baselines = _fit_gameweek_baselines(seasons, iterations)
    baseline_by_gw = F.map_from_arrays(
        F.lit(list(baselines)).cast("array<int>"),
        F.lit(list(baselines.values())).cast("array<double>"),
    )
    baseline_total = F.aggregate(
        "scores.gw", F.lit(0.0), lambda acc, gw: acc + baseline_by_gw[gw]
    )
    skill = (F.col("total") - baseline_total) * F.col("weight")
    mean_baseline = sum(baselines.values()) / max(len(baselines), 1)
    return seasons.select(
        "ent_id", "gameweeks", (skill + mean_baseline).alias("rating")
    )


def _fit_gameweek_baselines(seasons: DataFrame, iterations: int) -> dict[int, float]:
    """Fit each gameweek's baseline in ``iterations`` steps, without rescanning the data per step.

    Skill is linear in the baselines, so the total skill of a gameweek's managers is ``level -
    overlap @ baselines``. Spark aggregates ``level`` and ``overlap`` once, leaving a few dozen
    small rows to iterate over on the driver.
    """
    scores_by_gw = seasons.select(F.inline("scores")).groupBy("gw")
    gw_stats = sorted(
        scores_by_gw.agg(
            F.count("*").alias("size"), F.avg("score").alias("mean")
        ).collect()
    )
    if not gw_stats:
        return {}
    gameweeks = [row.gw for row in gw_stats]
    # Pre-aggregate managers who played the same set of gameweeks.
    cohorts = seasons.groupBy(F.col("scores.gw").alias("played")).agg(
        F.sum("weight").alias("weight"),
        F.sum(F.col("total") * F.col("weight")).alias("level"),
    )
    overlap_exprs = [
        F.sum(F.array_contains("played", gw).cast("int") * F.col("weight"))
        for gw in gameweeks
    ]
    gw_sums = sorted(
        cohorts.withColumn("gw", F.explode("played"))
        .groupBy("gw")
        .agg(F.sum("level").alias("level"), F.array(*overlap_exprs).alias("overlap"))
        .collect()
    )
    manager_counts = np.array([row.size for row in gw_stats])
    mean_score = np.array([row.mean for row in gw_stats])
    level = np.array([row.level for row in gw_sums])
    overlap = np.array([row.overlap for row in gw_sums])
    baselines = mean_score
    for _ in range(iterations - 1):
        baselines = mean_score - (level - overlap @ baselines) / manager_counts
    return dict(zip(gameweeks, baselines.tolist(), strict=True))
