"""Run one job or report against a league's store."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from squadbook import folders
from squadbook.audits import landed, stored
from squadbook.jobs import (
    dimensions,
    gameweeks,
    publishing,
    quarantine,
    rescoring,
    routine,
)
from squadbook.mining import networks, sketches, templates
from squadbook.models import forecasts, ratings, recommender, sales, styles
from squadbook.plans import (
    captains,
    fixtures,
    leagues,
    lineups,
    ownership,
    picks,
    progress,
    selections,
    standings,
    transfers,
)
from squadbook.scratch import scratch_scope
from squadbook.session import build_session
from squadbook.sources.folder import DataFolder, StreamFolder
from squadbook.sources.landing import LandingArea, SavedResponses
from squadbook.sources.schemas import SCHEMAS
from squadbook.sources.store import Store, StoreError
from squadbook.streaming import loads, monitors, scoreboard


def set_up(store: Store) -> DataFrame:
    """Create the league's missing tables and describe all nine."""
    store.create_tables()
    return stored.describe_tables(store)


def import_tables(store: Store, folder: str) -> None:
    """Copy the tables of a data folder into the store unchanged."""
    store.import_tables(DataFolder(store.spark, folder))


def show(store: Store, table: str) -> DataFrame:
    """Return the rows of a table or feed."""
    if table not in SCHEMAS:
        raise StoreError(f"there is no table {table}; choose from {', '.join(SCHEMAS)}")
    return store[table]


def gameweek_standings(store: Store, gameweek: int) -> DataFrame:
    """Return the standings for one gameweek in rank order."""
    return standings.sort_standings(standings.gameweek_standings(store, gameweek))


def season_standings(store: Store, current_gameweek: int) -> DataFrame:
    """Return the season standings in rank order, with squad values for the current gameweek."""
    return standings.sort_standings(standings.season_standings(store, current_gameweek))


JOBS = (
    set_up,
    import_tables,
    dimensions.load_managers,
    dimensions.load_teams,
    dimensions.load_positions,
    dimensions.load_players,
    dimensions.load_fixtures,
    dimensions.load_dimensions,
    gameweeks.refresh_attributes,
    gameweeks.load_picks,
    gameweeks.load_transfer_history,
    gameweeks.load_gameweeks,
    gameweeks.backfill,
    gameweeks.build_league,
    routine.run_week,
    routine.run_landed_weeks,
    quarantine.quarantine_feeds,
    rescoring.rescore_picks,
    publishing.save_standings,
    publishing.reset_standings,
    publishing.publish_gameweek_standings,
    publishing.publish_season_standings,
    publishing.publish_player_info,
    publishing.publish_pick_reports,
    publishing.export_picks,
    publishing.save_transfers,
    sketches.save_owner_sketches,
)

REPORTS = (
    show,
    picks.player_info,
    gameweek_standings,
    season_standings,
    standings.standings_by_entry,
    captains.captain_summary,
    captains.captain_regret,
    captains.chip_returns,
    selections.points_means,
    selections.pick_counts,
    selections.points_cube,
    leagues.standings_by_league,
    leagues.standings_since_joining,
    leagues.explain_leader_gap,
    leagues.league_gameweek_winners,
    leagues.league_rank_history,
    leagues.all_play_all,
    leagues.strongest_leagues,
    leagues.pick_counts_by_league,
    progress.gameweek_overview,
    progress.rank_history,
    progress.manager_form,
    ownership.player_ownership,
    ownership.leaders_ownership,
    ownership.differential_points,
    ownership.holding_spells,
    ownership.squad_value_history,
    transfers.transfer_market,
    transfers.transfer_payoff,
    transfers.dormant_managers,
    transfers.suggest_transfers,
    lineups.bench_regret,
    lineups.top_contributors,
    fixtures.points_by_difficulty,
    fixtures.fixture_outlook,
    stored.list_dimensions,
    stored.gameweek_totals,
    stored.squad_totals,
    stored.find_orphans,
    stored.irregular_squads,
    landed.find_duplicate_keys,
    landed.dropped_picks,
    landed.missing_squads,
    landed.reload_changes,
    landed.manager_renames,
    sketches.owners_so_far,
    sketches.score_percentiles,
    templates.common_squads,
    templates.player_pairs,
    templates.frequent_player_sets,
    networks.similar_managers,
    networks.league_networks,
    networks.copied_squad_rings,
    networks.transfer_pull,
    forecasts.expected_vs_actual,
    forecasts.upcoming_player_points,
    forecasts.forecast_player_points,
    forecasts.forecast_manager_points,
    sales.predict_player_sales,
    recommender.recommend_players,
    ratings.manager_ratings,
    styles.cluster_manager_styles,
)

STREAMS = (
    loads.live_picks,
    loads.new_managers,
    scoreboard.live_scores,
    scoreboard.live_ownership,
    monitors.feed_health,
    monitors.squad_corrections,
)

# These reports are bounded by their top-ten lists and the team count, so they are printed in full.
_SMALL_REPORTS = (
    selections.points_means,
    selections.pick_counts,
    publishing.publish_pick_reports,
)
_STANDINGS_PUBLISHERS = (
    publishing.publish_gameweek_standings,
    publishing.publish_season_standings,
)

_FEED_FORMATS = {
    "parquet": DataFolder,
    "json-lines": LandingArea,
    "files": SavedResponses,
}

# Parameters injected from --store and --feeds. All other parameters become CLI options.
_STORE_PARAMETERS = {"store", "tables"}
_FEED_PARAMETERS = {"landed", "streams"}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    needs_feeds = _FEED_PARAMETERS & inspect.signature(args.command).parameters.keys()
    if needs_feeds and args.feeds is None:
        parser.error("this command needs --feeds")
    if args.command in STREAMS and args.feed_format != "parquet":
        parser.error("streaming jobs read Parquet feeds only")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope():
            _run_command(spark, args)
    except (StoreError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command in REPORTS and not folders.list_directory(spark, args.location):
        raise StoreError(f"there is no store at {args.location}")
    feeds = _FEED_FORMATS[args.feed_format](spark, args.feeds) if args.feeds else None
    store = Store(spark, args.location, args.database, args.buckets, base=feeds)
    arg_values = vars(args) | {
        "store": store,
        "tables": store,
        "landed": feeds,
        "streams": StreamFolder(
            spark, args.feeds, state_partitions=args.state_partitions
        ),
    }
    parameters = inspect.signature(args.command).parameters
    result = args.command(**{name: arg_values[name] for name in parameters})
    if args.command in STREAMS:
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        df = (
            standings.sort_standings(result)
            if args.command in _STANDINGS_PUBLISHERS
            else result
        )
        df.show(args.rows or (10_000 if args.command in _SMALL_REPORTS else 20), 40)
    elif result is not None:
        print(result)


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--store", dest="location", required=True, help="folder of the store"
    )
    shared.add_argument("--feeds", help="folder of the landed feeds")
    shared.add_argument("--feed-format", choices=_FEED_FORMATS, default="parquet")
    shared.add_argument("--database", help="name of the store in the Spark catalog")
    shared.add_argument(
        "--buckets", type=int, help="number of manager buckets of the store"
    )
    shared.add_argument("--output", help="new folder to write the result to as Parquet")
    shared.add_argument(
        "--rows", type=int, help="rows to print; by default 20 of a long report"
    )
    shared.add_argument(
        "--state-partitions", type=int, help="parts of a new stream's state"
    )

    parser = argparse.ArgumentParser(prog="squadbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*JOBS, *REPORTS, *STREAMS):
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            parents=[shared],
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if parameter.name not in _STORE_PARAMETERS | _FEED_PARAMETERS:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type, _none_type = get_args(param_type)
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif param_type is datetime:
        kwargs = {"type": datetime.fromisoformat}
    elif get_origin(param_type) is not None:
        kwargs = {"type": get_args(param_type)[0], "nargs": "+"}
    else:
        kwargs = {"type": param_type}
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)
