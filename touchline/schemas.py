"""Schema and key definitions for all tables.

An *event* is a gameweek, a *fixture* a match and an *element* a player. Players and fixtures have
an `id` that is valid for one season and a `code` that is stable across seasons.
"""

from collections.abc import Mapping
from dataclasses import dataclass

DECIMAL = "decimal(12,4)"
AUDIT_COLUMNS = {"created_at": "timestamp", "updated_at": "timestamp"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, key and an ordered mapping of column names to types."""

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)

    @property
    def data_columns(self) -> list[str]:
        return [name for name in self.columns if name not in AUDIT_COLUMNS]


TEAMS = Table(
    "teams",
    key=("id",),
    columns={
        "id": "bigint",
        "name": "string",
        "short_name": "string",
        "strength": "int",
        "strength_overall_away": "int",
        "strength_overall_home": "int",
        **AUDIT_COLUMNS,
    },
)

FIXTURES = Table(
    "fixtures",
    key=("code",),
    columns={
        "code": "bigint",
        "event": "int",
        "id": "bigint",
        "h_team": "bigint",
        "h_team_diff": "int",
        "a_team": "bigint",
        "a_team_diff": "int",
        "h_score": "int",
        "a_score": "int",
        **AUDIT_COLUMNS,
    },
)

PLAYERS = Table(
    "player_current_status",
    key=("code",),
    columns={
        "code": "bigint",
        "id": "bigint",
        "first_name": "string",
        "second_name": "string",
        "team_id": "bigint",
        "team_code": "bigint",
        "chance_of_playing_next_round": "int",
        "chance_of_playing_this_round": "int",
        "element_type": "int",
        "ep_next": DECIMAL,
        "ep_this": DECIMAL,
        "form": DECIMAL,
        "now_cost": "int",
        "point_per_game": DECIMAL,
        "total_points": "int",
        "transfers_in": "int",
        "transfers_in_event": "int",
        "transfers_out": "int",
        "transfers_out_event": "int",
        "value_form": DECIMAL,
        "value_season": DECIMAL,
        "minute_play": "int",
        "gs": "int",
        "a": "int",
        "cs": "int",
        "gc": "int",
        "og": "int",
        "ps": "int",
        "pm": "int",
        "yc": "int",
        "rc": "int",
        "s": "int",
        "bonus": "int",
        "bps": "int",
        "influence": DECIMAL,
        "creativity": DECIMAL,
        "threat": DECIMAL,
        "ict_index": DECIMAL,
        **AUDIT_COLUMNS,
    },
)

HISTORIES = Table(
    "player_histories",
    key=("player_code", "fixture_code"),
    columns={
        "player_code": "bigint",
        "fixture_code": "bigint",
        "event": "int",
        "assists": "int",
        "bonus": "int",
        "bps": "int",
        "cs": "int",
        "gc": "int",
        "gs": "int",
        "ict": "int",
        "team": "string",
        "opponent_team": "string",
        "minutes_played": "int",
        "penalties_missd": "int",
        "penalties_saved": "int",
        "saves": "int",
        "og": "int",
        "selected": "int",
        "points": "int",
        "transfers_in": "int",
        "transfers_out": "int",
        "transfers_balance": "int",
        "price": "int",
        "yellow_cards": "int",
        "red_cards": "int",
        "was_home": "boolean",
        **AUDIT_COLUMNS,
    },
)

STORED_TABLES = (TEAMS, FIXTURES, PLAYERS, HISTORIES)


def _responses(name: str, **request_key: str) -> Table:
    """Define a raw response table. A response that lands twice is an exact duplicate row."""
    return Table(
        name,
        key=("response_id",),
        columns={
            "response_id": "bigint",
            "pull_id": "bigint",
            "league_id": "bigint",
            "endpoint": "string",
            **request_key,
            "http_status": "int",
            "body": "string",
            "fetched_at": "timestamp",
            "landed_at": "timestamp",
        },
    )


SNAPSHOT_RESPONSES = _responses("snapshot_responses")
FIXTURE_RESPONSES = _responses("fixture_responses", gameweek="int")
HISTORY_RESPONSES = _responses("history_responses", player_id="bigint")
RESPONSE_TABLES = (SNAPSHOT_RESPONSES, FIXTURE_RESPONSES, HISTORY_RESPONSES)

SQUAD_PICKS = Table(
    "squad_picks",
    key=("squad_id", "event", "slot", "saved_at"),
    columns={
        "squad_id": "bigint",
        "event": "int",
        "slot": "int",
        "player_code": "bigint",
        "saved_at": "timestamp",
    },
)
