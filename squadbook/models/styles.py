"""Cluster managers by playing style."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadbook.concurrency import run_concurrently
from squadbook.functions.scoring import bench_points, gross_points, coalesce_zero
from squadbook.plans.picks import penalties
from squadbook.scratch import materialize
from squadbook.sources.folder import Tables

_STYLE_METRICS = ("gross", "bench", "player", "cost")
FEATURES = [f"{metric}_rate" for metric in _STYLE_METRICS]


def manager_habits(tables: Tables) -> DataFrame:
    """Compute gross points, bench points, distinct players and penalties per gameweek played."""
    season_totals = (
        tables["picks"]
        .repartition("ent_id")
        .groupBy("ent_id")
        .agg(
            F.size(F.collect_set("gw")).alias("gameweeks"),
            gross_points().alias("gross"),
            bench_points().alias("bench"),
            F.size(F.collect_set("el_id")).alias("player"),
        )
    )
    costs = penalties(tables).groupBy("ent_id").agg(F.sum("cost").alias("cost"))
    rates = [
        (coalesce_zero(metric) / F.col("gameweeks")).alias(f"{metric}_rate")
        for metric in _STYLE_METRICS
    ]
    return season_totals.join(costs, "ent_id", "left").select("ent_id", *rates)


def cluster_manager_styles(
    tables: Tables, styles: int = 5, starts: int = 3
) -> DataFrame:
    """Return each manager's features and ``style`` cluster, using k-means on standardised features.

    Late starters have extreme rates that can trap k-means in a poor local optimum, so the
    lowest-cost model from ``starts`` initialisations is used.
    """
    features_df = materialize(manager_habits(tables))
    if features_df.isEmpty():
        return features_df.withColumn("style", F.lit(0))
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="rates").transform(
        features_df
    )
    scaler = StandardScaler(inputCol="rates", outputCol="features", withMean=True)
    scaled_df = scaler.fit(assembled_df).transform(assembled_df)
    fit_tasks = [
        partial(
            KMeans(k=styles, seed=seed, maxIter=50, tol=0.01, solver="row").fit,
            scaled_df,
        )
        for seed in range(starts)
    ]
    best_model = min(
        run_concurrently(features_df.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(scaled_df).select(
        *features_df.columns, F.col("prediction").alias("style")
    )
