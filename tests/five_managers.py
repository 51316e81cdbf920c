"""Feed data for a synthetic league small enough to verify by hand.

Covers negative points, two players named Cole, a blank gameweek for two teams, a triple captain,
a tie, a manager whose picks have no fixtures, and a manager who never submitted a squad.
"""

import json

from tests.support import timestamp_at, make_league_body, make_squad_body

TEAMS = {1: "Ash", 2: "Birch", 3: "Cedar", 4: "Dale"}
POSITIONS = {1: "Keeper", 2: "Defender", 3: "Midfielder", 4: "Forward"}

# Player id -> name, team, position, then (points, price in tenths) for gameweeks 1 and 2.
PLAYERS = {
    10: ("Adams", 1, 1, (2, 45), (0, 45)),
    11: ("Brook", 2, 4, (8, 100), (4, 101)),
    12: ("Cole", 3, 3, (5, 75), (6, 76)),
    13: ("Cole", 4, 2, (-1, 50), (0, 50)),
    14: ("Łoś", 2, 3, (3, 60), (1, 60)),
}

# (gameweek, home team, away team)
MATCHES = [(1, 1, 2), (1, 3, 4), (2, 2, 3), (None, 4, 1)]

MEMBERS = [
    (1, "Reds", "Ann", "Lee"),
    (2, "Blues", "Bo", "Kay"),
    (3, "Greens", "Cy", "Orr"),
    (4, "Golds", "Di", "Poe"),
    (5, "Whites", "Ed", "Ray"),
]

SQUADS = {
    (1, 1): make_squad_body([(11, 2), (12, 1), (10, 0)]),
    (1, 2): make_squad_body([(12, 2), (13, 1), (14, 0)]),
    (1, 3): make_squad_body([(14, 2), (10, 1), (11, 1)], chip="boost"),
    (2, 1): make_squad_body([(12, 3), (14, 1), (11, 0)], cost=4, chip="triple"),
    (2, 2): make_squad_body([(11, 2), (12, 1), (13, 0)]),
    (2, 3): make_squad_body([(10, 2), (12, 1), (14, 1)]),
    (2, 4): make_squad_body([(10, 2), (13, 1)], cost=8),
}


def build_feed_rows(matches=MATCHES, members=MEMBERS) -> dict[str, list[tuple]]:
    """Build rows for the four feeds."""
    fixtures = [dict(zip(("event", "team_h", "team_a"), match)) for match in matches]
    return {
        "league_feed": [(1, 77, timestamp_at(0), make_league_body(members))],
        "fixtures_feed": [(1, timestamp_at(0), json.dumps(fixtures))],
        "bootstrap_feed": [
            (gw, gw, timestamp_at(gw), _make_snapshot_body(gw)) for gw in (1, 2)
        ],
        "entry_feed": [
            (n, *squad_key, timestamp_at(n), body)
            for n, (squad_key, body) in enumerate(SQUADS.items())
        ],
    }


def _make_snapshot_body(gameweek: int) -> str:
    fields = ("id", "web_name", "team", "element_type", "event_points", "now_cost")
    return json.dumps(
        {
            "teams": [{"id": team_id, "name": name} for team_id, name in TEAMS.items()],
            "element_types": [
                {"id": position_id, "singular_name": name}
                for position_id, name in POSITIONS.items()
            ],
            "elements": [
                dict(
                    zip(
                        fields,
                        (player_id, name, team, position, *gw_stats[gameweek - 1]),
                    )
                )
                for player_id, (name, team, position, *gw_stats) in PLAYERS.items()
            ],
        }
    )
