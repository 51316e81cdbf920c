"""Predict the probability that an owned player is sold before the next gameweek."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from squadbook.functions.scoring import is_benched, is_captain, coalesce_zero
from squadbook.models.linear import to_numeric_features, fit_logistic
from squadbook.operators.joins import broadcast_if_small
from squadbook.plans.picks import penalties, with_attributes
from squadbook.plans.transfers import comparable_players
from squadbook.scratch import materialize
from squadbook.sources.folder import Tables

# Sale rates are smoothed with a prior of one sale in this many picks.
_PRIOR_PICKS = 10


def predict_player_sales(tables: Tables, last_training_gameweek: int) -> DataFrame:
    """Fit on the training picks and predict each later pick's ``probability`` of being ``sold``.

    Features are binned, so the training picks aggregate into a table of weighted rows whose size
    is independent of the number of managers. The iterative fit reads only that table.
    """
    labelled_picks = materialize(_build_labelled_picks(tables))
    features_df = with_attributes(labelled_picks, tables, "form").join(
        broadcast_if_small(materialize(_player_sale_rates(labelled_picks))),
        ["gw", "el_id"],
    )
    features = {
        "manager_habit": _floor_to_step(F.log("manager_rate"), 0.5),
        "manager_lately": _floor_to_step(F.log("recent_rate"), 0.5),
        "player_churn": _floor_to_step(F.log("player_rate"), 0.5),
        "player_form": _floor_to_step(F.asinh("form"), 0.5),
        "pays_penalties": F.col("pays_penalties"),
        "benched": is_benched(),
        "captain": is_captain(),
    }
    features_df = features_df.withColumns(to_numeric_features(features))
    is_training = F.col("gw") <= last_training_gameweek
    label = F.col("sold").cast("double").alias("label")
    bin_counts = materialize(
        features_df.filter(is_training).groupBy(*features, label).count()
    )
    model = fit_logistic(bin_counts, list(features), "label", weight="count")
    probability = model.probability().alias("probability")
    return features_df.filter(~is_training).select(
        "gw", "ent_id", "el_id", "sold", probability
    )


def _build_labelled_picks(tables: Tables) -> DataFrame:
    """Label picks with a known next-gameweek outcome and add point-in-time manager features."""
    manager_window = Window.partitionBy("ent_id").orderBy("gw")
    squads = (
        tables["picks"]
        .repartition("ent_id")
        .groupBy("ent_id", "gw")
        .agg(F.collect_list(F.struct("el_id", "mult")).alias("picks"))
        .join(penalties(tables), ["ent_id", "gw"], "left")
        .withColumn("players", F.col("picks.el_id"))
    )
    # Measure turnover by players new to the manager, so gameweeks without a match don't inflate it.
    ever_owned = F.flatten(F.collect_list("players").over(manager_window))
    new_player_count = F.col("ever_owned") - F.lag("ever_owned").over(manager_window)
    has_next_gw = F.lead("gw").over(manager_window) == F.col("gw") + 1
    eligible_players = comparable_players(tables).select(
        (F.col("gw") - 1).alias("gw"), "el_id"
    )
    return (
        squads.withColumn("ever_owned", F.size(F.array_distinct(ever_owned)))
        .withColumn("sales", new_player_count)
        .withColumn("chances", F.when(F.col("sales").isNotNull(), F.size("players")))
        .select(
            "gw",
            "ent_id",
            "picks",
            _smoothed_sale_rate(manager_window).alias("manager_rate"),
            _smoothed_sale_rate(manager_window.rangeBetween(-2, 0)).alias(
                "recent_rate"
            ),
            (F.max("cost").over(manager_window) > 0).alias("pays_penalties"),
            F.when(has_next_gw, F.lead("players").over(manager_window)).alias(
                "next_players"
            ),
        )
        .filter(F.col("next_players").isNotNull())
        .select("*", F.inline("picks"))
        .join(broadcast_if_small(eligible_players), ["gw", "el_id"], "left_semi")
        .withColumn("sold", ~F.array_contains("next_players", F.col("el_id")))
        .drop("picks", "next_players")
    )


def _player_sale_rates(labelled_picks: DataFrame) -> DataFrame:
    """Compute each player's smoothed sale rate prior to each gameweek."""
    prior_window = (
        Window.partitionBy("el_id")
        .orderBy("gw")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    gw_counts = labelled_picks.groupBy("gw", "el_id").agg(
        F.count_if("sold").alias("sales"), F.count("*").alias("chances")
    )
    return gw_counts.select(
        "gw", "el_id", _smoothed_sale_rate(prior_window).alias("player_rate")
    )


def _smoothed_sale_rate(window: WindowSpec) -> Column:
    sale_count, pick_count = (
        coalesce_zero(F.sum(name).over(window)) for name in ("sales", "chances")
    )
    return (sale_count + 1) / (pick_count + _PRIOR_PICKS)


def _floor_to_step(value: Column, step: float) -> Column:
    return F.floor(value / step) * step
