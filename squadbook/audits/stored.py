"""Data quality checks on the stored tables."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadbook.functions.scoring import gross_points, is_captain, coalesce_zero
from squadbook.operators.keys import count_differences
from squadbook.plans.picks import penalties, union_with_penalties, with_attributes
from squadbook.sources.folder import Tables
from squadbook.sources.schemas import LEAGUE_TABLES
from squadbook.sources.store import Store

# Dimension table -> (id column, label column) shown by list_dimensions.
_DIMENSION_COLUMNS = {
    "managers": ("id", "name"),
    "teams": ("id", "name"),
    "positions": ("id", "name"),
    "players": ("id", "web_name"),
    "fixtures": ("event", "team_h"),
}

# (child table, foreign key column, child's gameweek column, parent table referenced by id)
_FOREIGN_KEYS = (
    ("picks", "ent_id", "gw", "managers"),
    ("picks", "el_id", "gw", "players"),
    ("transfer_history", "id", "gw", "managers"),
    ("player_attributes", "id", "gw", "players"),
    ("fixtures", "team_h", "event", "teams"),
    ("fixtures", "team_a", "event", "teams"),
)


def describe_tables(store: Store) -> DataFrame:
    """Return the catalog column names and row count of each league table."""
    descriptions = []
    for name in LEAGUE_TABLES:
        table = store.spark.table(store.qualified(name))
        descriptions.append(
            table.agg(
                F.lit(name).alias("table_name"),
                F.lit(",".join(sorted(table.columns))).alias("column_names"),
                F.count("*").alias("row_count"),
            )
        )
    return reduce(DataFrame.unionByName, descriptions)


def compare_tables(
    before: Tables, after: Tables, table_names: Iterable[str]
) -> DataFrame:
    """Return the before, after, added and removed row counts for each named table."""
    changes = [
        count_differences(before[name], after[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in table_names
    ]
    return reduce(DataFrame.unionByName, changes)


def gameweek_totals(tables: Tables) -> DataFrame:
    """Compute control totals per gameweek: weekly table row counts, gross points and penalties."""
    row_count = F.count("*")
    gross = gross_points().alias("gross")
    cost = F.sum("cost").alias("cost")
    attributes = (
        tables["player_attributes"].groupBy("gw").agg(row_count.alias("attribute_rows"))
    )
    picks = tables["picks"].groupBy("gw").agg(row_count.alias("pick_rows"), gross)
    costs = penalties(tables).groupBy("gw").agg(row_count.alias("cost_rows"), cost)
    totals = attributes.join(picks, "gw", "full").join(costs, "gw", "full").fillna(0)
    return totals.select(
        "gw", "attribute_rows", "pick_rows", "cost_rows", "gross", "cost"
    )


def squad_totals(tables: Tables, gameweek: int) -> DataFrame:
    """Compute a gameweek's control totals per manager: picks, gross points, value and penalty."""
    in_gameweek = F.col("gw") == gameweek
    squads = (
        with_attributes(
            tables["picks"].filter(in_gameweek), tables, "value", how="left"
        )
        .groupBy("ent_id")
        .agg(
            F.count("*").alias("pick_count"),
            gross_points().alias("gross"),
            F.sum("value").cast("double").alias("value"),
        )
    )
    totals = squads.join(
        penalties(tables).filter(in_gameweek).drop("gw"), "ent_id", "full"
    )
    return totals.withColumn("pick_count", coalesce_zero("pick_count"))


def list_dimensions(tables: Tables) -> DataFrame:
    """List the id and label of every row in the five dimension tables."""
    dimension_dfs = [
        tables[name].select(
            F.lit(name).alias("source"),
            F.col(id_col).cast("bigint").alias("id"),
            F.col(label_col).cast("string").alias("label"),
        )
        for name, (id_col, label_col) in _DIMENSION_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, dimension_dfs)


def find_orphans(tables: Tables) -> DataFrame:
    """Find foreign keys with no matching parent row, with their row count and gameweek range."""
    return reduce(
        DataFrame.unionByName, [_find_orphan_keys(tables, *fk) for fk in _FOREIGN_KEYS]
    )


def irregular_squads(tables: Tables) -> DataFrame:
    """Return one row per stored squad and ``problem`` that makes its score wrong or missing."""
    squad_stats = (
        union_with_penalties(tables["picks"], tables)
        .groupBy("gw", "ent_id")
        .agg(
            F.count("el_id").alias("picks"),
            F.count_if(F.col("mult") >= 0).alias("placed"),
            F.count_if(is_captain()).alias("captains"),
            F.count_if(F.col("el_id").isNull()).alias("records"),
            F.count("cost").alias("costs"),
        )
    )
    has_picks = F.col("picks") > 0
    checks = {
        "no_picks": ~has_picks,
        "no_cost": has_picks & (F.col("records") == 0),
        "unknown_cost": F.col("costs") < F.col("records"),
        "no_captain": has_picks & (F.col("captains") == 0),
        "several_captains": F.col("captains") > 1,
        "invalid_multiplier": F.col("placed") < F.col("picks"),
    }
    violations = F.array(
        *(F.when(condition, problem) for problem, condition in checks.items())
    )
    return squad_stats.select(
        "gw", "ent_id", F.explode(violations).alias("problem")
    ).dropna()


def _find_orphan_keys(
    tables: Tables, child: str, fk_col: str, gw_col: str, parent: str
) -> DataFrame:
    # Aggregate to one row per id before the join so that hot keys do not cause skew.
    return (
        tables[child]
        .filter(F.col(fk_col).isNotNull())
        .groupBy(F.col(fk_col).alias("missing_id"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(gw_col).alias("first_gw"),
            F.max(gw_col).alias("last_gw"),
        )
        .join(
            tables[parent].select(F.col("id").alias("missing_id")),
            "missing_id",
            "left_anti",
        )
        .select(F.lit(f"{child}.{fk_col}").alias("child"), "*")
    )
