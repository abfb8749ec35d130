"""Generate a small synthetic dataset of edge cases for the tests.

Values come from narrow ranges, so ties, reused IDs and reverted values are common. Nullable
columns often contain nulls, responses cover every failure mode, and some rows are duplicated.
"""

import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import build_arrow_table, at, body, record, response
from touchline import schemas
from touchline.feeds.payloads import (
    FIXTURE_FEED,
    HISTORY_FEED,
    PLAYER_FEED,
    TEAM_FEED,
    Feed,
)
from touchline.schemas import DECIMAL, Table

CLUBS, PLAYERS, FIXTURES = 14, 160, 260
SHORT_NAMES = ("VYR", "QEL", "VYR", "vyr", "ÅBY", "ZED", "")
SURNAMES = ("Brundavik", "D Arvoke", "Kovrenne", "Süldane", "Su\u0308ldane", "Ulmarsk ")
MALFORMED_BODIES = (
    None,
    "",
    " \n",
    "<html>",
    '{"teams": [',
    '{"detail": "busy"}',
    "7",
    "[] []",
)


class EdgeCaseLeague:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, output_dir: Path) -> None:
        rows_by_table = {
            schemas.TEAMS: self._teams(),
            schemas.FIXTURES: self._fixtures(),
            schemas.PLAYERS: self._players(),
            schemas.HISTORIES: self._histories(),
            schemas.SNAPSHOT_RESPONSES: self._responses(self._snapshot_body),
            schemas.FIXTURE_RESPONSES: self._responses(self._fixture_body),
            schemas.HISTORY_RESPONSES: self._responses(self._history_body),
            schemas.SQUAD_PICKS: self._picks(),
        }
        for table, rows in rows_by_table.items():
            self.random.shuffle(rows)
            pq.write_table(
                build_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
            )

    def _any(self, *choices):
        return self.random.choice(choices)

    def _up_to(self, max_value: int, min_value: int = 1) -> int:
        return self.random.randint(min_value, max_value)

    def _some(self, max_value: int, max_count: int) -> list[int]:
        return self.random.sample(range(1, max_value + 1), self._up_to(max_count, 0))

    def _row(self, table: Table, **overrides) -> dict:
        generators = {
            "bigint": lambda: self._up_to(CLUBS + 1),
            "int": lambda: self._up_to(4, -1),
            "string": lambda: self._any(*SHORT_NAMES, "VYR "),
            "boolean": lambda: self._any(True, False),
            DECIMAL: lambda: Decimal(self._up_to(25, -3)) / 4,
        }
        row = {
            name: generators[table.columns[name]]() for name in table.data_columns
        } | overrides
        null_columns = [
            name
            for name in row
            if name not in table.key and self.random.random() < 0.06
        ]
        return {
            **row,
            **dict.fromkeys(null_columns),
            "updated_at": at(self._any(0, 0, 0, 24, 36)),
        }

    def _teams(self) -> list[dict]:
        return [
            self._row(schemas.TEAMS, id=team_id, short_name=self._any(*SHORT_NAMES))
            for team_id in range(1, CLUBS + 1)
        ]

    def _fixtures(self) -> list[dict]:
        return [
            self._row(
                schemas.FIXTURES,
                code=code,
                id=self._any(code, code, self._up_to(8)),
                event=self._up_to(39, 22),
                h_team=self._any(1, self._up_to(CLUBS + 1), self._up_to(CLUBS)),
                h_team_diff=self._up_to(6, 0),
                a_team_diff=self._up_to(3),
            )
            for code in range(3, FIXTURES)
        ]

    def _players(self) -> list[dict]:
        return [
            self._row(
                schemas.PLAYERS,
                code=code,
                id=self._any(code, code, self._up_to(8)),
                second_name=self._any(*SURNAMES),
                team_id=self._any(1, self._up_to(3), self._up_to(CLUBS + 1)),
                element_type=self._up_to(5),
                now_cost=self._any(0, 40, 40, 50, 60, 75, 92, 100, 110, 120, 130),
                total_points=self._any(-2, 29, 30, 50, 80, 80, 120),
                transfers_in=self._any(3, 4, 1_500_000, 2**31 - 1),
                minute_play=self._any(0, 449, 450, 900, 1800),
            )
            for code in range(3, PLAYERS)
        ]

    def _histories(self) -> list[dict]:
        return [
            self._row(
                schemas.HISTORIES,
                player_code=player,
                fixture_code=fixture,
                event=self._up_to(31, 18),
                minutes_played=self._any(0, 1, 59, 60, 90, 90),
            )
            for player in range(1, PLAYERS + 3)
            for fixture in (
                range(FIXTURES) if player == 5 else self._some(FIXTURES + 3, 20)
            )
        ]

    def _picks(self) -> list[dict]:
        rows = [
            {
                "squad_id": squad_id,
                "event": 23 + week,
                "slot": slot,
                "player_code": self._any(
                    None, 5, *self._some(12, 3), *self._some(PLAYERS + 3, 20)
                ),
                "saved_at": at(hour),
            }
            for squad_id in range(60)
            for week in self._some(7, 5)
            for slot in range(self._any(0, 1, 1, 1, 12), 40 if squad_id == 7 else 17)
            for hour in self._some(9, 3) or self._some(9, 1)
        ]
        return rows + self.random.sample(rows, 200)

    def _responses(self, make_body) -> list[dict]:
        rows = []
        for pull_id in range(70):
            hour = 12 * self._up_to(7, -1)
            delay = self._any(0, 0, 1, 1.5, 50)
            for _ in range(self._any(1, 1, 2)):
                text = (
                    self._any(*MALFORMED_BODIES)
                    if self.random.random() < 0.12
                    else make_body()
                )
                envelope = {
                    "pull_id": pull_id,
                    "league_id": pull_id % 3,
                    "gameweek": self._up_to(39, 34),
                    "player_id": self._up_to(12),
                    "http_status": self._any(200, 200, 200, 503, None),
                    "landed_at": at(hour + delay),
                }
                rows.append(response(text, hour, **envelope))
        return rows + self.random.sample(rows, 15)

    def _spoiled(self, feed: Feed, records: list[dict]) -> list:
        if records and self.random.random() < 0.15:
            field = self._any(*feed.key, *feed.fields)
            bad_value = self._any(None, "1,5", "n/a", [1])
            bad_records = (
                records[0],
                3,
                record(feed, without=field),
                record(feed, **{field: bad_value}),
            )
            return [*records, self._any(*bad_records)]
        return records

    def _snapshot_body(self) -> str:
        teams = [
            record(
                TEAM_FEED,
                id=team_id,
                short_name="VYR",
                strength=self._any(1, 1, "1", 2),
            )
            for team_id in self._some(CLUBS + 2, 4)
        ]
        elements = [
            record(
                PLAYER_FEED,
                code=code,
                id=code,
                second_name="D'Arvoke",
                team=self._any(1, 1, 1, 2),
                now_cost=self._any(50, 50, "50", 51),
                total_points=40,
                transfers_out=code % 3,
                chance_of_playing_next_round=self._any(None, None, None, 75),
                news=self._any("", None, {"text": "fit"}),
            )
            for code in self._some(20, 8)
        ]
        teams = self._spoiled(TEAM_FEED, teams)
        elements = self._spoiled(PLAYER_FEED, elements)
        return json.dumps({"teams": teams, "elements": elements})

    def _fixture_body(self) -> str:
        records = [
            record(
                FIXTURE_FEED,
                code=code,
                id=code,
                event=self._any(30, 30, 31),
                team_h_score=self._any(None, 0),
            )
            for code in self._some(25, 5)
        ]
        return body(FIXTURE_FEED, self._spoiled(FIXTURE_FEED, records))

    def _history_body(self) -> str:
        player_id = self._up_to(10)
        records = [
            record(
                HISTORY_FEED,
                element=player_id,
                fixture=fixture_id,
                opponent_team=self._any(*[fixture_id] * 20, 99),
                total_points=self._any(2, 2, 3),
                ict_index=self._any("2.5", 2.5, "3.4", "-2.5"),
            )
            for fixture_id in self._some(9, 4)
        ]
        return body(HISTORY_FEED, self._spoiled(HISTORY_FEED, records))
