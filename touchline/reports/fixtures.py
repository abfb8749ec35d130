"""Reports on upcoming fixture difficulty and scheduling by club."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    asc_nulls_last,
    col,
    collect_set,
    concat,
    count_if,
    create_map,
    explode,
    lead,
    lit,
    size,
    when,
)

from touchline.functions.display import WHITE, heat_color
from touchline.functions.nulls import all_not_null
from touchline.functions.numbers import zero_if_null, rounded_mean, rounded_ratio
from touchline.operators.ranking import first_ranks, top_n_per_group
from touchline.rules import (
    EASIEST,
    FIRST_GAMEWEEK,
    HARDEST,
    LAST_GAMEWEEK,
    MIDDLE_DIFFICULTY,
    PLANNING_WEEK,
)

HORIZONS = (3, 5)
LOOKAHEAD_COLUMNS = (
    "next_week_diff",
    "week_2_later_diff",
    "week_3_later_diff",
    "week_4_later_diff",
)

# Map each shortlist and each colour column to its source column in the outlook.
SHORTLIST_MEASURES = {
    "this_week": "difficulty",
    "next_3": "avg_diff_next_3_weeks",
    "next_5": "avg_diff_next_5_weeks",
}
COLOR_COLUMNS = {
    "difficulty_color": "difficulty",
    "next_3_color": "avg_diff_next_3_weeks",
    "next_5_color": "avg_diff_next_5_weeks",
}
SHORTLIST_OVERLAPS = {
    "all_three": ("this_week", "next_3", "next_5"),
    "next_3_and_5": ("next_3", "next_5"),
}


def explode_fixture_sides(fixtures: DataFrame) -> DataFrame:
    """Explode each fixture into a home-club row and an away-club row in a single scan."""

    def select_by_venue(home_col: str, away_col: str) -> Column:
        return when(col("is_home"), col(home_col)).otherwise(col(away_col))

    return fixtures.withColumn("is_home", explode(lit([True, False]))).select(
        "code",
        col("event").alias("week"),
        "is_home",
        select_by_venue("h_team", "a_team").alias("team"),
        select_by_venue("a_team", "h_team").alias("opponent"),
        select_by_venue("h_team_diff", "a_team_diff").alias("difficulty"),
        select_by_venue("a_team_diff", "h_team_diff").alias("opponent_difficulty"),
        select_by_venue("h_score", "a_score").alias("scored"),
        select_by_venue("a_score", "h_score").alias("conceded"),
    )


def get_distinct_difficulties(fixtures: DataFrame) -> DataFrame:
    """Return the distinct fixture difficulties per club and playing week."""
    sides = explode_fixture_sides(fixtures).where(all_not_null("team", "week"))
    return sides.select("team", "week", "difficulty").distinct()


def compute_weekly_difficulty(fixtures: DataFrame) -> DataFrame:
    """Average the distinct difficulties per club and playing week, so 2, 2, 5 gives 3.50."""
    # Only a few rows per club and week remain, so partition by team to let this aggregation
    # and the downstream window share one shuffle.
    return (
        get_distinct_difficulties(fixtures)
        .repartition("team")
        .groupBy("team", "week")
        .agg(rounded_mean("difficulty").alias("difficulty"))
    )


def compute_difficulty_lookahead(
    fixtures: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return each club's weekly difficulty, the next four values, and means over `horizons`.

    A horizon includes the current week and counts only playing weeks, skipping blank gameweeks.
    Its mean is null unless all of its weeks have a difficulty.
    """
    team_window = Window.partitionBy("team").orderBy("week")

    def compute_forward_mean(weeks: int) -> Column:
        horizon_window = team_window.rowsBetween(Window.currentRow, weeks - 1)
        is_complete = F.count("difficulty").over(horizon_window) == weeks
        return when(
            is_complete,
            rounded_ratio(F.sum("difficulty").over(horizon_window), lit(weeks)),
        )

    measures = {
        "difficulty": col("difficulty"),
        **{
            name: lead("difficulty", n).over(team_window)
            for n, name in enumerate(LOOKAHEAD_COLUMNS, 1)
        },
        **{
            f"avg_diff_next_{weeks}_weeks": compute_forward_mean(weeks)
            for weeks in horizons
        },
    }
    return compute_weekly_difficulty(fixtures).select(
        "team",
        "week",
        *[expr.cast("double").alias(name) for name, expr in measures.items()],
    )


def fixture_outlook(
    fixtures: DataFrame,
    teams: DataFrame,
    week: int = PLANNING_WEEK,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Return the difficulty in `week` and means over `horizons` for each club playing that week."""
    lookahead = compute_difficulty_lookahead(
        fixtures.where(col("event") >= week), horizons
    )
    measures = lookahead.drop("team", "week", *LOOKAHEAD_COLUMNS).columns
    return (
        lookahead.where(col("week") == week)
        .join(club_names(teams), "team")
        .select("week", "short_name", "team", *measures)
    )


def with_heat_colors(outlook: DataFrame) -> DataFrame:
    """Add a colour column for the club's cell and a heatmap colour for each of the three measures."""
    colors = {name: heat_color(col(measure)) for name, measure in COLOR_COLUMNS.items()}
    return outlook.withColumns({"club_color": lit(WHITE), **colors})


def easiest_fixtures(outlook: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` lowest-difficulty clubs per measure, with colours, breaking ties by name."""
    measures = list(SHORTLIST_MEASURES.values())
    unpivoted = outlook.select(
        "*", _unpivot_measures(dict(zip(measures, measures)), "sorted_by")
    )
    order_by = [asc_nulls_last(name) for name in ("value", "short_name", "team")]
    top_clubs = top_n_per_group(unpivoted, ["sorted_by"], order_by, count, "place")
    return with_heat_colors(
        top_clubs.select("sorted_by", "place", "team", "short_name", *measures)
    )


def select_easiest_clubs(outlook: DataFrame, count: int = 5) -> DataFrame:
    """Return a shortlist of the `count` lowest-difficulty clubs per measure, including ties."""
    unpivoted = outlook.select(
        _unpivot_measures(SHORTLIST_MEASURES, "shortlist"), "team", "short_name"
    )
    top_clubs = first_ranks(
        unpivoted.where(all_not_null("value")), ["shortlist"], "value", count, "rank"
    )
    return top_clubs.select("shortlist", "team", "short_name")


def with_overlaps(
    shortlists: DataFrame, overlaps: Mapping[str, Sequence[str]] = SHORTLIST_OVERLAPS
) -> DataFrame:
    """Add a shortlist for each `overlaps` entry: the intersection of the shortlists it names."""
    overlap_labels = [
        when(size(array_except(lit(list(required_lists)), "lists")) == 0, name)
        for name, required_lists in overlaps.items()
    ]
    all_lists = concat("lists", array_compact(array(*overlap_labels)))
    return (
        shortlists.groupBy("team", "short_name")
        .agg(collect_set("shortlist").alias("lists"))
        .select(explode(all_lists).alias("shortlist"), "team", "short_name")
    )


def build_club_shortlist(outlook: DataFrame, count: int = 5) -> DataFrame:
    """Build shortlists of the lowest-difficulty clubs per horizon, plus their intersections."""
    return with_overlaps(select_easiest_clubs(outlook, count))


def find_blank_and_double_gameweeks(
    fixtures: DataFrame,
    teams: DataFrame,
    first: int = FIRST_GAMEWEEK,
    last: int = LAST_GAMEWEEK,
) -> DataFrame:
    """Find the weeks in which a club has no match (`blank`), two (`double`) or more (`crowded`)."""
    match_counts = (
        explode_fixture_sides(fixtures.where(col("event").between(first, last)))
        .groupBy("team", "week")
        .agg(F.count("*").alias("matches"), count_if("is_home").alias("home_matches"))
    )
    club_weeks = club_names(teams).withColumn(
        "week", explode(lit(list(range(first, last + 1))))
    )
    matches = col("matches")
    kind = when(matches == 0, "blank").when(matches == 2, "double").otherwise("crowded")
    return (
        club_weeks.join(match_counts, ["team", "week"], "left")
        .withColumns({name: zero_if_null(name) for name in ("matches", "home_matches")})
        .where(matches != 1)
        .withColumn("kind", kind)
    )


def below_middle(grade: str) -> Column:
    """Return `MIDDLE_DIFFICULTY` minus the `grade` column, or null for grades outside 1 to 5."""
    return when(col(grade).between(EASIEST, HARDEST), MIDDLE_DIFFICULTY - col(grade))


def club_names(teams: DataFrame) -> DataFrame:
    """Return a lookup of club id (as `team`) to `short_name`."""
    return teams.select(col("id").alias("team"), "short_name")


def _unpivot_measures(measures: Mapping[str, str], label_col: str) -> Column:
    entries = [
        part for name, column in measures.items() for part in (lit(name), col(column))
    ]
    return explode(create_map(*entries)).alias(label_col, "value")
