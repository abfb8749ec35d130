"""Definitions of the feed's four record arrays and their field-to-column mappings."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from touchline import schemas
from touchline.schemas import Table


@dataclass(frozen=True, eq=False)
class Feed:
    """Schema and column mapping for one record array in a response type.

    Each data column of `table` maps to the record field of the same name, unless overridden in
    `renamed`. `derived` columns have no source field and are computed from `inputs`.
    """

    name: str
    responses: Table
    table: Table
    key: tuple[str, ...]
    top_level: bool = False
    renamed: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    derived: tuple[str, ...] = ()
    inputs: Mapping[str, str] = field(default_factory=dict)

    @property
    def sources(self) -> dict[str, str]:
        """Mapping from each non-derived column to its source field."""
        mapped_cols = [
            name for name in self.table.data_columns if name not in self.derived
        ]
        return {name: self.renamed.get(name, name) for name in mapped_cols}

    @property
    def fields(self) -> dict[str, str]:
        """Mapping from each record field read during a load to its data type."""
        source_types = {
            source: self.table.columns[name] for name, source in self.sources.items()
        }
        return {**self.inputs, **source_types}

    @property
    def required(self) -> list[str]:
        return [name for name in self.fields if name not in self.optional]

    def keys_only(self) -> "Feed":
        """Return a copy of this feed with only the key fields, which is much faster to parse."""
        key_types = {name: self.fields[name] for name in self.key}
        return replace(self, derived=tuple(self.table.data_columns), inputs=key_types)


TEAM_FEED = Feed("teams", schemas.SNAPSHOT_RESPONSES, schemas.TEAMS, key=("id",))

# `renamed` maps table column names to source field names.
FIXTURE_FEED = Feed(
    "fixtures",
    schemas.FIXTURE_RESPONSES,
    schemas.FIXTURES,
    key=("code",),
    top_level=True,
    renamed={
        "h_team": "team_h",
        "h_team_diff": "team_h_difficulty",
        "a_team": "team_a",
        "a_team_diff": "team_a_difficulty",
        "h_score": "team_h_score",
        "a_score": "team_a_score",
    },
    optional=("team_h_score", "team_a_score"),
)

PLAYER_FEED = Feed(
    "elements",
    schemas.SNAPSHOT_RESPONSES,
    schemas.PLAYERS,
    key=("code",),
    renamed={
        "team_id": "team",
        "point_per_game": "points_per_game",
        "minute_play": "minutes",
        "gs": "goals_scored",
        "a": "assists",
        "cs": "clean_sheets",
        "gc": "goals_conceded",
        "og": "own_goals",
        "ps": "penalties_saved",
        "pm": "penalties_missed",
        "yc": "yellow_cards",
        "rc": "red_cards",
        "s": "saves",
    },
    optional=("chance_of_playing_next_round", "chance_of_playing_this_round"),
)

HISTORY_FEED = Feed(
    "history",
    schemas.HISTORY_RESPONSES,
    schemas.HISTORIES,
    key=("element", "fixture"),
    renamed={
        "cs": "clean_sheets",
        "gc": "goals_conceded",
        "gs": "goals_scored",
        "minutes_played": "minutes",
        "penalties_missd": "penalties_missed",
        "og": "own_goals",
        "points": "total_points",
        "price": "value",
    },
    derived=("player_code", "fixture_code", "event", "ict", "team", "opponent_team"),
    inputs={
        "element": "bigint",
        "fixture": "bigint",
        "opponent_team": "bigint",
        "ict_index": schemas.DECIMAL,
    },
)

FEEDS = (TEAM_FEED, FIXTURE_FEED, PLAYER_FEED, HISTORY_FEED)
