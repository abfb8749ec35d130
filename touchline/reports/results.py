"""League table computed from the stored fixture scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    col,
    collect_list,
    count,
    count_if,
    desc,
    sort_array,
    struct,
    when,
)

from touchline.functions.nulls import all_not_null
from touchline.functions.numbers import zero_if_null
from touchline.operators.ranking import top_n_per_group
from touchline.reports.fixtures import club_names, explode_fixture_sides
from touchline.rules import LAST_PLAYED_WEEK

POINTS_PER_WIN = 3


def get_played_fixtures(
    fixtures: DataFrame, last_played_week: int = LAST_PLAYED_WEEK
) -> DataFrame:
    """Return fixtures with a result, filtering by gameweek as unplayed matches are stored as 0-0."""
    return fixtures.where(
        (col("event") <= last_played_week) & all_not_null("h_score", "a_score")
    )


def compute_club_results(
    fixtures: DataFrame, teams: DataFrame, last_played_week: int = LAST_PLAYED_WEEK
) -> DataFrame:
    """Compute each club's W/D/L record, goals, league points and last five results (oldest first)."""
    scored = col("scored")
    conceded = col("conceded")
    result = col("result")
    results = explode_fixture_sides(
        get_played_fixtures(fixtures, last_played_week)
    ).withColumn(
        "result",
        when(scored > conceded, "W").when(scored == conceded, "D").otherwise("L"),
    )
    won, drawn, lost = (count_if(result == outcome) for outcome in "WDL")
    aggregations = {
        "played": count("*"),
        "won": won,
        "drawn": drawn,
        "lost": lost,
        "goals_for": F.sum(scored),
        "goals_against": F.sum(conceded),
        "league_points": POINTS_PER_WIN * won + drawn,
    }
    club_totals = results.groupBy("team").agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )

    newest_first = [desc("week"), desc("code"), asc("is_home")]
    oldest_first = sort_array(collect_list(struct("age", "result")), asc=False)
    recent_form = (
        top_n_per_group(results, ["team"], newest_first, 5, "age")
        .groupBy("team")
        .agg(array_join(oldest_first["result"], "").alias("last_five"))
    )
    return (
        club_names(teams)
        .join(club_totals, "team", "left")
        .join(recent_form, "team", "left")
        .withColumns({name: zero_if_null(name) for name in aggregations})
        .fillna({"last_five": ""})
    )
