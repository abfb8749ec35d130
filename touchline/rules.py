"""Game rules and the default reference gameweeks for reports."""

GOALKEEPER = 1
DEFENDER = 2
MIDFIELDER = 3
FORWARD = 4

# Players per position: the squad quota, and the minimum and maximum in a starting lineup.
SQUAD_QUOTAS = {GOALKEEPER: 2, DEFENDER: 5, MIDFIELDER: 5, FORWARD: 3}
LINEUP_MINIMUM = {GOALKEEPER: 1, DEFENDER: 3, MIDFIELDER: 2, FORWARD: 1}
LINEUP_MAXIMUM = {GOALKEEPER: 1, DEFENDER: 5, MIDFIELDER: 5, FORWARD: 3}
SQUAD_SIZE = sum(SQUAD_QUOTAS.values())
LINEUP_SIZE = 11

# Costs are in tenths of a million.
BUDGET = 1000
MAX_PLAYERS_PER_CLUB = 3
FREE_TRANSFERS = 1
TRANSFER_PENALTY = 4
FULL_GAME_MINUTES = 60

FIRST_GAMEWEEK, LAST_GAMEWEEK = 1, 38
EASIEST, MIDDLE_DIFFICULTY, HARDEST = 1, 3, 5

# Form is measured from RECENT_START_WEEK onwards, results are available through LAST_PLAYED_WEEK,
# and PLANNING_WEEK is the first gameweek for which a squad can still be changed.
RECENT_START_WEEK = 25
LAST_PLAYED_WEEK = 29
PLANNING_WEEK = 31
PLANNING_HORIZON = 5

# Players with fewer season points are excluded from value reports.
MIN_SEASON_POINTS = 30
