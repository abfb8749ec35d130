"""Integrity and reconciliation checks across the stored tables, which declare no foreign keys."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, inline, lit, struct

from touchline.functions.numbers import zero_if_null
from touchline.schemas import FIXTURES, HISTORIES, PLAYERS, TEAMS, Table
from touchline.sources.dataset import TableSource

# Each entry is (child table, foreign key columns, parent table, referenced column).
FOREIGN_KEYS = (
    (PLAYERS, ("team_id",), TEAMS, "id"),
    (FIXTURES, ("h_team", "a_team"), TEAMS, "id"),
    (HISTORIES, ("player_code",), PLAYERS, "code"),
    (HISTORIES, ("fixture_code",), FIXTURES, "code"),
    (HISTORIES, ("team", "opponent_team"), TEAMS, "short_name"),
)

# Maps each player season total to the history column that should sum to it.
SEASON_TOTALS = {
    "total_points": "points",
    "minute_play": "minutes_played",
    "gs": "gs",
    "a": "assists",
    "bonus": "bonus",
}


def find_foreign_key_violations(tables: TableSource) -> DataFrame:
    """Return each non-null foreign key value that has no parent row, with its row count."""

    def find_orphans(
        table: Table, fk_cols: tuple[str, ...], parent: Table, parent_col: str
    ) -> DataFrame:
        parent_keys = tables.read(parent).select(col(parent_col).alias("value"))
        return (
            tables.read(table)
            .unpivot([], list(fk_cols), "column", "value")
            .where(col("value").isNotNull())
            .groupBy("column", "value")
            .agg(count("*").alias("row_count"))
            .join(
                parent_keys if parent_col in parent.key else parent_keys.distinct(),
                "value",
                "left_anti",
            )
            .select(
                concat(lit(f"{table.name}."), "column").alias("reference"),
                col("value").cast("string").alias("missing_value"),
                "row_count",
            )
        )

    return reduce(
        DataFrame.unionByName,
        [find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS],
    )


def find_stale_history_events(histories: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Find fixtures whose current gameweek differs from the one in their history rows.

    A history row copies its gameweek at load time. After a match is rescheduled, form reports
    count it in the wrong week until those players are fetched again.
    """
    return (
        histories.groupBy("fixture_code", col("event").alias("history_event"))
        .agg(count("*").alias("history_rows"))
        .join(
            fixtures.selectExpr("code AS fixture_code", "event AS fixture_event"),
            "fixture_code",
        )
        .where(~col("history_event").eqNullSafe(col("fixture_event")))
        .select("fixture_code", "fixture_event", "history_event", "history_rows")
    )


def find_season_total_mismatches(players: DataFrame, histories: DataFrame) -> DataFrame:
    """Find season totals that are missing or differ from the sum of the player's history rows."""
    history_totals = histories.groupBy("player_code").agg(
        count("*").alias("history_rows"),
        *[
            F.sum(column).alias(f"summed_{measure}")
            for measure, column in SEASON_TOTALS.items()
        ],
    )
    snapshot_totals = players.select(col("code").alias("player_code"), *SEASON_TOTALS)
    comparisons = [
        struct(
            lit(measure).alias("measure"),
            col(measure).cast("bigint").alias("snapshot_value"),
            zero_if_null(f"summed_{measure}").alias("history_value"),
        )
        for measure in SEASON_TOTALS
    ]
    return (
        snapshot_totals.join(history_totals, "player_code", "full")
        .select("player_code", inline(array(*comparisons)), "history_rows")
        .where(~col("snapshot_value").eqNullSafe(col("history_value")))
        .select(
            "player_code",
            "measure",
            "snapshot_value",
            "history_value",
            (col("snapshot_value") - col("history_value")).alias("difference"),
            zero_if_null("history_rows").alias("history_rows"),
        )
    )
