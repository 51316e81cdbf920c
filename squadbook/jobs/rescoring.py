"""Update the points assigned to picks at load time to match corrected player attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadbook.functions.scoring import gross_points, coalesce_zero
from squadbook.plans.picks import with_attributes
from squadbook.scratch import materialize
from squadbook.sources.store import Store, collect_gameweeks


def rescore_picks(store: Store) -> DataFrame:
    """Correct stale points and return the before and after totals for each affected squad.

    Only gameweeks with a stale pick are rewritten. A pick without attributes keeps its points.
    """
    picks = with_attributes(store["picks"], store, "event_points", how="left")
    affected_squads = materialize(
        picks.groupBy("gw", "ent_id")
        .agg(
            F.count_if(F.col("points") != F.col("event_points")).alias("picks_changed"),
            coalesce_zero(gross_points()).alias("gross_before"),
        )
        .filter(F.col("picks_changed") > 0)
    )
    gameweeks = collect_gameweeks(affected_squads)
    in_stale_week = F.col("gw").isin(gameweeks)
    rescored_picks = picks.withColumn("points", F.coalesce("event_points", "points"))
    # The keys are unchanged, so the overwrite needs no key validation or shuffle.
    store.overwrite("picks", rescored_picks.filter(in_stale_week))

    written_picks = store["picks"].filter(in_stale_week)
    totals_after = written_picks.groupBy("gw", "ent_id").agg(
        coalesce_zero(gross_points()).alias("gross_after")
    )
    return affected_squads.join(totals_after, ["gw", "ent_id"])
