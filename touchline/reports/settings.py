"""Configuration for the standard reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from touchline.reports.minutes import Watchlist
from touchline.rules import MIN_SEASON_POINTS, PLANNING_WEEK, RECENT_START_WEEK

# Default clubs and players to report on.
FOLLOWED_CLUBS = ("VYR", "QEL")
WATCHLISTS = (
    Watchlist("VYR", ("Brundavik", "Oskerell", "Tälvenor", "D Arvoke", "Mirzanté"), 50),
    Watchlist("QEL", ("Kovrenne", "Ulmarsk", "Jendrovál", "Pellistrom", "Süldane"), 80),
)


@dataclass(frozen=True)
class ReportSettings:
    """Report parameters: club and player filters, start of the recent period and planning week."""

    clubs: Sequence[str] = FOLLOWED_CLUBS
    watchlists: Sequence[Watchlist] = WATCHLISTS
    since: int = RECENT_START_WEEK
    min_points: int = MIN_SEASON_POINTS
    week: int = PLANNING_WEEK
    leaders: int = 10

    @property
    def scorers(self) -> tuple[Sequence[str], int, int]:
        """Filters for the value reports: clubs, first week of the recent period and minimum points."""
        return self.clubs, self.since, self.min_points

    @classmethod
    def from_mapping(cls, config: Mapping) -> "ReportSettings":
        """Build settings from parsed JSON, where each watchlist is an object of `Watchlist` fields."""
        config = dict(config)
        if "watchlists" in config:
            config["watchlists"] = [
                Watchlist(**entry) for entry in config["watchlists"]
            ]
        return cls(**config)
