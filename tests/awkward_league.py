"""Random low-cardinality league data with frequent ties, duplicate names, gaps and nulls.

All names and malformed responses are synthetic test data.
"""

import json
from decimal import Decimal
from random import Random

from tests.support import timestamp_at

EDGE_CASE_STRINGS = [
    "Ann",
    "ann",
    " Ann ",
    "",
    "NULL",
    'A;"B"',
    "a\\",
    "two\nlines",
    "c\r\nd",
    "é",
    "😀",
    "ｚ",
]
INVALID_BODIES = [
    None,
    "",
    " \t\r\n",
    "<html>busy</html>",
    '{"error": 429}',
    "null",
    "7",
    '"text"',
]

MANAGER_IDS = [-3, 0, *range(1, 30), 2**40, 2**40 + 1]
PLAYER_IDS = [-(2**63), *range(2, 19), 100, 2**35]
TEAM_IDS = [1, 2, 3, 4, 5]
PLAYED_GAMEWEEKS = [1, 2, 3, 4, 6, 7, 10, 11, 12, 13, 14, 15, 16]
LANDED_GAMEWEEKS = [16, 17, 18, 19]


def generate_edge_case_league(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every feed and table."""
    rng = _RandomDataGenerator(seed)
    return {
        "managers": [
            (m, rng.text(), rng.choice(EDGE_CASE_STRINGS[:4]))
            for m in rng.most(MANAGER_IDS)
        ],
        "teams": [(team, rng.text()) for team in TEAM_IDS[:-1]],
        "positions": [(position, rng.text()) for position in (1, 2)],
        "players": [
            (p, rng.text(), rng.team(), rng.number(1, 3)) for p in rng.most(PLAYER_IDS)
        ],
        "fixtures": rng.with_copies([rng.match() for _ in range(70)]),
        "player_attributes": [
            rng.attributes(gw, player)
            for gw in range(1, 18)
            for player in rng.most(PLAYER_IDS)
        ],
        "picks": [
            pick for manager in rng.most(MANAGER_IDS) for pick in rng.season(manager)
        ],
        "transfer_history": [
            (gw, m, rng.cost())
            for m in rng.most(MANAGER_IDS)
            for gw in rng.most(PLAYED_GAMEWEEKS)
        ],
        "entry_feed": rng.feed(
            300, rng.squad_document, LANDED_GAMEWEEKS, MANAGER_IDS + [5] * 16
        ),
        "league_feed": rng.feed(60, rng.league_document, range(1, 25)),
        "bootstrap_feed": rng.feed(9, rng.game_document, LANDED_GAMEWEEKS),
        "fixtures_feed": rng.feed(4, rng.fixtures_document),
        "league_members": rng.with_copies(
            [
                (rng.randint(1, 5), rng.choice(MANAGER_IDS), rng.number(1, 18))
                for _ in range(90)
            ]
        ),
    }


class _RandomDataGenerator(Random):
    def most(self, values):
        return [value for value in values if self.random() < 0.87]

    def or_null(self, value):
        return None if self.random() < 0.12 else value

    def text(self):
        return self.or_null(self.choice(EDGE_CASE_STRINGS))

    def number(self, low, high):
        return self.or_null(self.randint(low, high))

    def team(self):
        return self.or_null(self.choice(TEAM_IDS))

    def cost(self):
        return self.or_null(self.choice([0, 0, 0, 4, 8, -4]))

    def multiplier(self):
        return self.choice([0, 0, 0, 1, 1, 1, 1, 1, 2, 3, -1, None])

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 4)
        self.shuffle(rows)
        return rows

    def match(self):
        return (
            self.number(10, 20),
            self.team(),
            self.team(),
            self.number(1, 5),
            self.number(1, 5),
        )

    def attributes(self, gw, player):
        ict, form, xpts = (self.randint(-2, 6) / 2 for _ in range(3))
        price = Decimal(self.randint(40, 44)) / 10
        return (
            gw,
            player,
            self.randint(-2, 4),
            ict,
            form,
            price,
            xpts,
            self.choice(TEAM_IDS),
        )

    def season(self, manager):
        squad_templates = [
            PLAYER_IDS[:8],
            PLAYER_IDS[5:14],
            self.sample(PLAYER_IDS, self.randint(1, 9)),
        ]
        squad = set(self.choice(squad_templates))
        transfer_probability = self.choice([0, 0.1, 0.7])
        for gw in self.most(PLAYED_GAMEWEEKS[self.choice([0, 0, 3, 11]) :]):
            if self.random() < transfer_probability:
                squad ^= set(self.sample(PLAYER_IDS, 3))
            for player in sorted(squad):
                yield gw, manager, player, self.multiplier(), self.randint(-2, 4)

    def record(self, **fields):
        """Build a JSON object with shuffled keys and randomly null or missing fields."""
        items = [
            (key, self.or_null(value))
            for key, value in fields.items()
            if self.random() < 0.95
        ]
        return dict(self.sample(items, len(items))) | {"extra": {"picks": [[1], "}]"]}}

    def records(self, max_count, make_fields):
        return [self.record(**make_fields()) for _ in range(self.randint(0, max_count))]

    def squad_document(self):
        return self.record(
            active_chip=self.choice([None, "", "boost", "Boost "]),
            entry_history=self.record(event_transfers_cost=self.cost()),
            picks=self.records(
                6,
                lambda: {
                    "element": self.choice(PLAYER_IDS),
                    "multiplier": self.multiplier(),
                },
            ),
        )

    def league_document(self):
        def make_member():
            name_fields = ("entry_name", "player_first_name", "player_last_name")
            return {"entry": self.choice(id_pool)} | {
                key: self.choice(EDGE_CASE_STRINGS[2:4]) for key in name_fields
            }

        id_pool = self.choice([MANAGER_IDS, range(25, 60), range(100, 9999)])
        return self.record(
            new_entries=self.record(results=self.records(12, make_member))
        )

    def game_document(self):
        def make_player():
            metric_values = [
                "4.5",
                2,
                -0.5,
                "",
                "n/a",
                "NaN",
                "Infinity",
                "1e2",
                "1e999",
            ]
            return {
                "id": self.choice(PLAYER_IDS),
                "web_name": self.text(),
                "team": self.team(),
                "element_type": self.randint(1, 3),
                "event_points": self.randint(-2, 9),
                "now_cost": self.randint(38, 130),
            } | {
                key: self.choice(metric_values)
                for key in ("ict_index", "form", "ep_next")
            }

        return self.record(
            teams=self.records(
                5, lambda: {"id": self.randint(1, 8), "name": self.text()}
            ),
            element_types=self.records(
                4, lambda: {"id": self.randint(1, 5), "singular_name": self.text()}
            ),
            elements=self.records(50, make_player),
        )

    def fixtures_document(self):
        fields = ("event", "team_h", "team_a", "team_h_difficulty", "team_a_difficulty")
        return self.records(90, lambda: dict(zip(fields, self.match())))

    def body(self, document):
        text = json.dumps(
            document, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        if self.random() < 0.8:
            return text
        return self.choice(
            [
                self.choice(INVALID_BODIES),
                text[: self.randrange(len(text))],
                text + " x",
            ]
        )

    def feed(self, num_fetches, make_document, *column_choices):
        return self.with_copies(
            [
                (
                    fetch_id,
                    *map(self.choice, column_choices),
                    timestamp_at(20 * self.randrange(12)),
                    self.body(make_document()),
                )
                for fetch_id in range(num_fetches)
            ]
        )
