"""Active pick counts and points, aggregated by player, position, team and opponent."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadbook.functions.scoring import is_active, multiplied_points
from squadbook.operators.joins import broadcast_if_small
from squadbook.operators.ranking import top_per_group
from squadbook.plans.picks import filter_members, with_labels, with_player_details
from squadbook.scratch import materialize
from squadbook.sources.folder import Tables

DIMENSIONS = ("web_name", "element_type", "team", "against")
REPORTS = ("means", "season_counts", "gameweek_counts")


def points_means(tables: Tables, top: int = 10) -> DataFrame:
    """Return each dimension's top labels by mean points per active pick, in descending order.

    Points include multipliers, so captains and popular players carry more weight. Identical names
    are grouped under one label.
    """
    mean = (F.col("total_points") / F.col("pick_count")).alias("mean_points")
    means = _label_totals(tables["picks"], tables).select("dimension", "label", mean)
    return _top_by_measure(means, "mean_points", top)


def pick_counts(
    tables: Tables, gameweek: int | None = None, top: int = 10
) -> DataFrame:
    """Count gameweek or season active picks for the top players and positions, and all teams."""
    picks = tables["picks"]
    if gameweek is not None:
        picks = picks.filter(F.col("gw") == gameweek)
    counts = _label_totals(picks, tables).drop("total_points")
    return _top_by_measure(counts, "pick_count", _display_limit(top))


def pick_reports(
    player_info: DataFrame, tables: Tables, gameweek: int, top: int = 10
) -> DataFrame:
    """Combine the mean points, season count and gameweek count reports into one numbered list.

    All three are computed in a single pass over ``player_info``.
    """
    agg_exprs = {
        "total_points": F.sum(multiplied_points()),
        "season_counts": F.count("*"),
        "gameweek_counts": F.sum(F.when(F.col("gw") == gameweek, 1)),
    }
    grouped = player_info.filter(is_active()).groupBy(*DIMENSIONS)
    totals = _aggregate_by_label(
        grouped.agg(*(v.alias(k) for k, v in agg_exprs.items())),
        tables,
        list(agg_exprs),
    )
    measures = (
        totals.withColumn("means", F.col("total_points") / F.col("season_counts"))
        .unpivot(["dimension", "label"], list(REPORTS), "report", "measure")
        .filter(F.col("measure").isNotNull())
    )
    limit = F.when(F.col("report") == "means", top).otherwise(_display_limit(top))
    top_rows = top_per_group(
        measures, ["report", "dimension"], [F.desc("measure"), "label"], limit
    )
    # The row count is bounded by the top-N limit and team count, so an unpartitioned window is safe.
    report_window = Window.orderBy(
        _index("report", REPORTS), _index("dimension", DIMENSIONS), "place"
    )
    line_no = F.row_number().over(report_window).alias("line_no")
    columns = ["report", "dimension", "place", "label", "measure"]
    return top_rows.select(line_no, *columns).orderBy("line_no")


def points_cube(tables: Tables) -> DataFrame:
    """Build a cube of active picks, points and distinct managers over gameweek, team and position.

    Rolled-up columns are null. ``level`` is the grouping id, which distinguishes these nulls from
    an unknown team or position: it adds 4 if gameweek is rolled up, 2 for team and 1 for position.

    A cube with a distinct count would shuffle eight copies of the picks. Instead, the cube is built
    from totals per player and gameweek, and managers are counted separately by mapping each one to
    the distinct cells containing their picks.
    """
    active_picks = filter_members(tables["picks"].filter(is_active()), tables)
    weekly_totals = with_player_details(
        _count_and_sum(active_picks, "gw", "el_id"), tables
    )
    cells = materialize(
        weekly_totals.withColumn("source", F.struct("gw", "el_id"))
        .cube("gw", "team", "element_type")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("pick_count").alias("pick_count"),
            F.sum("total_points").alias("total_points"),
            F.collect_list("source").alias("sources"),
        )
        .withColumn("cell", F.monotonically_increasing_id())
    )
    cells_by_pick = (
        cells.select("cell", F.inline("sources"))
        .groupBy("gw", "el_id")
        .agg(F.collect_list("cell").alias("cells"))
    )
    manager_counts = (
        active_picks.repartition("ent_id")
        .join(broadcast_if_small(cells_by_pick), ["gw", "el_id"])
        .groupBy("ent_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("cells"))).alias("cells"))
        .select(F.explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(F.count("*").alias("managers"))
    )
    mean = (F.col("total_points") / F.col("pick_count")).alias("mean_points")
    return cells.join(manager_counts, "cell").select(
        "level",
        "gw",
        "team",
        "element_type",
        "pick_count",
        "managers",
        "total_points",
        mean,
    )


def _label_totals(picks: DataFrame, tables: Tables) -> DataFrame:
    # Labels depend only on gameweek and player, so aggregate the picks before joining them.
    weekly_totals = _count_and_sum(
        filter_members(picks.filter(is_active()), tables), "gw", "el_id"
    )
    return _aggregate_by_label(
        with_player_details(weekly_totals, tables),
        tables,
        ["pick_count", "total_points"],
    )


def _aggregate_by_label(
    totals_by_id: DataFrame, tables: Tables, measures: list[str]
) -> DataFrame:
    return (
        with_labels(totals_by_id, tables)
        .unpivot(measures, list(DIMENSIONS), "dimension", "label")
        .filter(F.col("label").isNotNull())
        .groupBy("dimension", "label")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def _count_and_sum(picks: DataFrame, *keys: str) -> DataFrame:
    return picks.groupBy(*keys).agg(
        F.count("*").alias("pick_count"),
        F.sum(multiplied_points()).alias("total_points"),
    )


def _top_by_measure(df: DataFrame, measure: str, limit: Column | int) -> DataFrame:
    top_rows = top_per_group(df, ["dimension"], [F.desc(measure), "label"], limit)
    # Only a few dozen rows remain, so sort them in a single partition to avoid a shuffle.
    sorted_rows = top_rows.coalesce(1).sortWithinPartitions(
        _index("dimension", DIMENSIONS), "place"
    )
    return sorted_rows.drop("place")


def _display_limit(top: int) -> Column:
    return F.when(F.col("dimension").isin("team", "against"), F.col("place")).otherwise(
        top
    )


def _index(column: str, values: tuple[str, ...]) -> Column:
    return F.array_position(F.lit(list(values)), F.col(column))
