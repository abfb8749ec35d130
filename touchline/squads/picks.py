"""Derive final and current squads from the log of saved picks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, rank

from touchline.functions.nulls import all_not_null
from touchline.rules import LINEUP_SIZE

SLOT_KEY = ("squad_id", "event", "slot")


def get_latest_picks(picks: DataFrame) -> DataFrame:
    """Return the latest saved row for each slot, including rows that clear the slot."""
    return picks.groupBy(*SLOT_KEY).agg(
        max_by("player_code", "saved_at").alias("player_code"),
        F.max("saved_at").alias("saved_at"),
    )


def get_final_picks(picks: DataFrame) -> DataFrame:
    """Return the final player in each filled slot.

    Repeated saves are deduplicated to one row per slot, so each squad has only a few rows per
    gameweek and downstream aggregations can safely collect them.
    """
    return get_latest_picks(picks).where(all_not_null("player_code")).drop("saved_at")


def is_starter() -> Column:
    """Return whether a pick's slot is in the starting eleven; all other slots are the bench."""
    return col("slot").between(1, LINEUP_SIZE)


def get_current_holdings(picks: DataFrame) -> DataFrame:
    """Return each squad's distinct players from its latest gameweek with a final pick."""
    recency = rank().over(Window.partitionBy("squad_id").orderBy(desc("event")))
    latest = (
        get_final_picks(picks).withColumn("recency", recency).where(col("recency") == 1)
    )
    return latest.select("squad_id", "player_code").distinct()
