"""Player ownership, holding period and squad value reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadbook.functions.scoring import (
    gross_points,
    is_active,
    is_benched,
    is_captain,
    multiplied_points,
    coalesce_zero,
    sum_where,
)
from squadbook.operators.joins import broadcast_if_small
from squadbook.operators.partitions import repartition_to_fit
from squadbook.operators.ranking import with_ranks
from squadbook.plans.picks import season_totals, squads, with_attributes
from squadbook.scratch import materialize
from squadbook.sources.folder import Tables


def player_ownership(tables: Tables) -> DataFrame:
    """Compute ownership, starter and captain statistics per player and gameweek.

    ``ownership`` is the share of squads containing the player. ``effective_ownership`` weights each
    pick by its multiplier, so it equals the increase in mean score per point the player scores.
    """
    shares = _owner_counts(tables).withColumns(
        {
            "ownership": F.col("owners") / F.col("field"),
            "effective_ownership": F.col("multipliers") / F.col("field"),
        }
    )
    return shares.drop("multipliers", "field")


def leaders_ownership(
    tables: Tables, gameweek: int, top_percent: int = 10
) -> DataFrame:
    """Compare each player's ownership in ``gameweek`` between the leaders and all other managers.

    Leaders are the ``top_percent`` of managers by total over the earlier gameweeks, including ties
    at the cutoff. Shares are null for a cohort with no squads.
    """
    prior_tables = {
        name: tables[name].filter(F.col("gw") < gameweek)
        for name in ("picks", "transfer_history")
    }
    ranked = with_ranks(season_totals(prior_tables), "total", ["ent_id"])
    leaders = ranked.filter(
        (F.col("place") - 1) * 100 < F.col("entrants") * top_percent
    )
    cohort_counts = [
        F.count("place").alias("leaders"),
        F.count_if(F.col("place").isNull()).alias("others"),
    ]
    current_squads = squads(tables).filter(F.col("gw") == gameweek)
    flagged_squads = materialize(
        current_squads.join(leaders.select("ent_id", "place"), "ent_id", "left")
    )
    cohort_sizes = flagged_squads.agg(F.struct(*cohort_counts)).scalar()
    return (
        flagged_squads.withColumn("el_id", F.explode("players"))
        .groupBy("el_id")
        .agg(*cohort_counts)
        .withColumn("leaders_share", F.try_divide("leaders", cohort_sizes["leaders"]))
        .withColumn("others_share", F.try_divide("others", cohort_sizes["others"]))
    )


def differential_points(tables: Tables, rare_below_percent: int = 5) -> DataFrame:
    """Compute each manager's mean active-pick ownership and points from low-ownership players."""
    ownership = _owner_counts(tables).select(
        "gw",
        "el_id",
        (F.col("owners") / F.col("field")).alias("ownership"),
        (F.col("owners") * 100 < F.col("field") * rare_below_percent).alias("rare"),
    )
    return (
        tables["picks"]
        .filter(is_active())
        .join(broadcast_if_small(materialize(ownership)), ["gw", "el_id"])
        .groupBy("ent_id")
        .agg(
            F.count("*").alias("pick_count"),
            gross_points().alias("gross"),
            F.avg("ownership").alias("mean_ownership"),
            F.count_if("rare").alias("differential_picks"),
            coalesce_zero(sum_where(F.col("rare"), multiplied_points())).alias(
                "differential_points"
            ),
        )
    )


def holding_spells(tables: Tables) -> DataFrame:
    """Return each continuous ownership spell per manager and player, with the points earned.

    A gap between two picks ends a spell only if it includes a gameweek in which the manager had a
    squad and the player had a match; otherwise the player may just be missing from the data.
    """
    match_weeks = (
        tables["player_attributes"]
        .groupBy(F.col("id").alias("el_id"))
        .agg(F.collect_set("gw").alias("match_weeks"))
    )
    manager_player_window = Window.partitionBy("ent_id", "el_id").orderBy("gw")
    has_confirmed_absence = F.exists(
        F.array_intersect("squad_weeks", "match_weeks"),
        lambda week: (week > F.col("previous")) & (week < F.col("gw")),
    )
    is_repurchase = (F.col("gw") - F.col("previous") > 1) & has_confirmed_absence
    return (
        repartition_to_fit(tables["picks"], "ent_id")
        .withColumn("previous", F.lag("gw").over(manager_player_window))
        .withColumn(
            "squad_weeks", F.collect_set("gw").over(Window.partitionBy("ent_id"))
        )
        .join(broadcast_if_small(match_weeks), "el_id", "left")
        .withColumn("bought_back", is_repurchase)
        .withColumn("spell", F.count_if("bought_back").over(manager_player_window))
        .groupBy("ent_id", "el_id", "spell")
        .agg(
            F.min("gw").alias("first_gw"),
            F.max("gw").alias("last_gw"),
            F.count("*").alias("gameweeks"),
            F.count_if(is_active()).alias("starts"),
            coalesce_zero(gross_points()).alias("points_earned"),
        )
        .drop("spell")
    )


def squad_value_history(tables: Tables) -> DataFrame:
    """Compute each squad's value, its week-over-week change and the part due to price changes."""
    manager_player_window = Window.partitionBy("ent_id", "el_id").orderBy("gw")
    manager_window = Window.partitionBy("ent_id").orderBy("gw")
    value = F.col("value")
    is_retained = F.lag("gw").over(manager_player_window) == F.col("gw") - 1
    squad_values = (
        with_attributes(repartition_to_fit(tables["picks"], "ent_id"), tables, "value")
        .withColumn(
            "price_move",
            F.when(is_retained, value - F.lag(value).over(manager_player_window)),
        )
        .groupBy("gw", "ent_id")
        .agg(
            F.sum(value).alias("value"),
            sum_where(is_benched(), value).alias("bench_value"),
            F.sum("price_move").alias("price_moves"),
        )
    )
    is_consecutive = F.lag("gw").over(manager_window) == F.col("gw") - 1
    value_exprs = {
        "value": value,
        "bench_value": coalesce_zero("bench_value"),
        "value_change": F.when(
            is_consecutive, value - F.lag(value).over(manager_window)
        ),
        "price_gain": F.when(is_consecutive, coalesce_zero("price_moves")),
    }
    decimal_columns = [
        expr.cast("decimal(18,1)").alias(name) for name, expr in value_exprs.items()
    ]
    return squad_values.select("gw", "ent_id", *decimal_columns)


def _owner_counts(tables: Tables) -> DataFrame:
    """Count picks per gameweek and player, adding the gameweek's squad count as ``field``."""
    picks = tables["picks"]
    counts = picks.groupBy("gw", "el_id").agg(
        F.count("*").alias("owners"),
        F.count_if(is_active()).alias("starters"),
        F.count_if(is_benched()).alias("benched"),
        F.count_if(is_captain()).alias("captains"),
        coalesce_zero(sum_where(is_active(), F.col("mult"))).alias("multipliers"),
    )
    return counts.join(
        picks.groupBy("gw").agg(F.count_distinct("ent_id").alias("field")), "gw"
    )
