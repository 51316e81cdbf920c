"""Schemas and keys for every feed and table, plus view definitions."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Schema:
    """A table's column types, unique key and manager id column.

    ``unit`` is the merge key, set only when merges match on a subset of the unique key.
    """

    columns: dict[str, str]
    key: tuple[str, ...] = ()
    manager_column: str | None = None
    unit: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers and ``CREATE TABLE``."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def by_gameweek(self) -> bool:
        """Whether the table is keyed, and therefore partitioned, by gameweek."""
        return "gw" in self.key

    @property
    def merge_key(self) -> tuple[str, ...]:
        return self.unit or self.key

    @property
    def partitioning(self) -> list[str]:
        return ["gw", "slot"] if self.by_gameweek else ["slot"]

    @property
    def stored(self) -> "Schema":
        """The physical schema: data columns, any merge metadata, then partition columns."""
        data_columns = {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in self.partitioning
        }
        metadata_columns = (
            {"version": "bigint", "marker": "boolean"} if self.by_gameweek else {}
        )
        return Schema(
            data_columns | metadata_columns | dict.fromkeys(self.partitioning, "int")
        )


@dataclass(frozen=True)
class View:
    """A Spark SQL query template with a ``{name}`` placeholder for each table in ``tables``."""

    tables: tuple[str, ...]
    query: str


PICKS_ARRAY_TYPE = "array<struct<element: bigint, multiplier: int>>"

_RESPONSE_COLUMNS = {"fetched_at": "timestamp", "body": "string"}
_LOOKUP_COLUMNS = {"id": "bigint", "name": "string"}
_MANAGER_COLUMNS = {"id": "bigint", "club": "string", "name": "string"}
_SQUAD_COLUMNS = {"gw": "int", "ent_id": "bigint"}
_PICK_COLUMNS = {**_SQUAD_COLUMNS, "el_id": "bigint", "mult": "int", "points": "int"}

# One row per landed response, including duplicates.
FEEDS = {
    "entry_feed": Schema({"fetch_id": "bigint", **_SQUAD_COLUMNS, **_RESPONSE_COLUMNS}),
    "league_feed": Schema(
        {"fetch_id": "bigint", "league_id": "bigint", **_RESPONSE_COLUMNS}
    ),
    "bootstrap_feed": Schema({"fetch_id": "bigint", "gw": "int", **_RESPONSE_COLUMNS}),
    "fixtures_feed": Schema({"fetch_id": "bigint", **_RESPONSE_COLUMNS}),
}

# Inputs written by upstream systems: the feeds and league memberships (one row per sign-up).
LANDING_TABLES = FEEDS | {
    "league_members": Schema(
        {"league_id": "bigint", "ent_id": "bigint", "joined_gw": "int"}
    )
}

# The nine tables that make up a league.
LEAGUE_TABLES = {
    "managers": Schema(_MANAGER_COLUMNS, key=("id",), manager_column="id"),
    "teams": Schema(_LOOKUP_COLUMNS, key=("id",)),
    "positions": Schema(_LOOKUP_COLUMNS, key=("id",)),
    "fixtures": Schema(
        {
            "event": "int",
            "team_h": "bigint",
            "team_a": "bigint",
            "team_h_difficulty": "int",
            "team_a_difficulty": "int",
        }
    ),
    "players": Schema(
        {
            "id": "bigint",
            "web_name": "string",
            "team": "bigint",
            "element_type": "bigint",
        },
        key=("id",),
    ),
    "player_attributes": Schema(
        {
            "gw": "int",
            "id": "bigint",
            "event_points": "int",
            "ict": "double",
            "form": "double",
            "value": "decimal(6,1)",
            "xpts": "double",
            "against": "bigint",
        },
        key=("gw", "id"),
    ),
    "picks": Schema(
        _PICK_COLUMNS,
        key=(*_SQUAD_COLUMNS, "el_id"),
        manager_column="ent_id",
        unit=tuple(_SQUAD_COLUMNS),
    ),
    "transfer_history": Schema(
        {"gw": "int", "id": "bigint", "cost": "int"},
        key=("gw", "id"),
        manager_column="id",
    ),
    "stat": Schema(
        {
            "name": "string",
            "club": "string",
            "gw": "int",
            "total": "bigint",
            "transfers": "bigint",
            "capt": "bigint",
            "bench": "bigint",
            "value": "double",
        },
        key=("gw", "name", "club"),
    ),
}

# League tables provided by a data folder; the saved standings are derived from these.
IMPORTED_TABLES = tuple(name for name in LEAGUE_TABLES if name != "stat")

# Tables maintained by individual batch jobs.
JOB_TABLES = {
    "quarantine": Schema(
        {"feed": "string", "fetch_id": "bigint", "reason": "string", "copies": "bigint"}
        | _RESPONSE_COLUMNS,
        key=("feed", "fetch_id"),
    ),
    "unfit_prices": Schema(
        {"gw": "int", "id": "bigint", "now_cost": "int"}, key=("gw", "id")
    ),
    "finished_gameweeks": Schema({"gameweek": "int"}, key=("gameweek",)),
    "transfers": Schema(
        {
            **_SQUAD_COLUMNS,
            "transfers_in": "string",
            "transfers_out": "string",
            "cost": "int",
        },
        key=("gw", "ent_id"),
    ),
    "owner_sketches": Schema(
        {"gw": "int", "el_id": "bigint", "sketch": "binary"}, key=("gw", "el_id")
    ),
}

# Tables maintained by streaming jobs; each has a single writer.
LIVE_TABLES = {
    "new_managers": Schema({**_MANAGER_COLUMNS, "fetch_id": "bigint"}, key=("id",)),
    "live_picks": Schema(
        {**_PICK_COLUMNS, "fetch_id": "bigint"},
        key=(*_SQUAD_COLUMNS, "el_id"),
        unit=tuple(_SQUAD_COLUMNS),
    ),
    "live_quarantine": JOB_TABLES["quarantine"],
    "live_squads": Schema(
        {**_SQUAD_COLUMNS, "picks": PICKS_ARRAY_TYPE}, key=("gw", "ent_id")
    ),
    "live_ownership": Schema(
        {"gw": "int", "el_id": "bigint", "owners": "bigint", "captains": "bigint"},
        key=("gw", "el_id"),
    ),
    "live_points": Schema(
        {"gw": "int", "id": "bigint", "event_points": "int"}, key=("gw", "id")
    ),
    "live_scores": Schema(
        {
            **_SQUAD_COLUMNS,
            "gross": "bigint",
            "bench": "bigint",
            "total": "bigint",
            "cost": "int",
            "picks": PICKS_ARRAY_TYPE,
        },
        key=("gw", "ent_id"),
    ),
    "feed_health": Schema(
        {
            "gw": "int",
            "hour_start": "timestamp",
            "requests": "bigint",
            "managers": "bigint",
            "failed": "bigint",
        },
        key=("gw", "hour_start"),
    ),
    "squad_corrections": Schema(
        {
            **_SQUAD_COLUMNS,
            "players_in": "int",
            "players_out": "int",
            "old_captain": "bigint",
            "new_captain": "bigint",
            "old_cost": "int",
            "new_cost": "int",
        },
        key=("gw", "ent_id"),
    ),
}

TABLES = LEAGUE_TABLES | JOB_TABLES | LIVE_TABLES
SCHEMAS = LANDING_TABLES | TABLES

# The views that can be published with a store.
VIEWS = {
    "player_info": View(
        ("picks", "player_attributes", "players", "managers"),
        """SELECT ent_id, pick.gw, name, club, mult, points, value, against,
                  web_name, team, element_type
           FROM {picks} pick
           JOIN {managers} manager ON manager.id = pick.ent_id
           JOIN {player_attributes} weekly ON weekly.gw = pick.gw AND weekly.id = pick.el_id
           JOIN {players} player ON player.id = pick.el_id""",
    )
}
