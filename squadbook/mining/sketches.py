"""Approximate season statistics computed from bounded-size sketches."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadbook.plans.picks import scores
from squadbook.scratch import materialize, scratch_scope
from squadbook.sources.folder import Tables
from squadbook.sources.store import Store

# 2^14 HyperLogLog registers: at most 16 kB per sketch and a standard error of 0.8%.
_LOG2_REGISTERS = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000

TIERS = (1, 10, 25, 50, 75, 90, 99)


@scratch_scope()
def save_owner_sketches(store: Store, gameweeks: Collection[int] | None = None) -> None:
    """Save a HyperLogLog sketch of each player's owners for ``gameweeks`` (default: all)."""
    sketch = F.hll_sketch_agg("ent_id", _LOG2_REGISTERS).alias("sketch")
    sketches = store["picks"].groupBy("gw", "el_id").agg(sketch)
    if gameweeks is None:
        store.replace("owner_sketches", materialize(sketches))
    else:
        selected_sketches = sketches.filter(F.col("gw").isin(list(gameweeks)))
        store.replace_gameweeks(
            gameweeks, owner_sketches=materialize(selected_sketches)
        )


def owners_so_far(tables: Tables) -> DataFrame:
    """Estimate each player's cumulative distinct owners by gameweek from the stored sketches."""
    cumulative_window = Window.partitionBy("el_id").orderBy("gw")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window))
    return tables["owner_sketches"].select(
        "gw", "el_id", estimate.alias("owners_so_far")
    )


def score_percentiles(tables: Tables, tiers: Sequence[int] = TIERS) -> DataFrame:
    """Compute approximate score percentiles per gameweek and for the season (null ``gw``)."""
    manager_scores = (
        scores(tables)
        .withColumn("gw", F.explode(F.array("gw", F.lit(None))))
        .groupBy("gw", "ent_id")
        .agg(F.sum("score").alias("score"))
    )
    percentiles = F.percentile_approx(
        "score", [pct / 100 for pct in tiers], _PERCENTILE_ACCURACY
    )
    return (
        manager_scores.groupBy("gw")
        .agg(F.count("*").alias("managers"), percentiles.alias("cuts"))
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(tiers)), "cuts")).alias("pct", "score"),
        )
        .select("gw", "pct", "managers", "score")
    )
