"""Fetch documents from the feed and write the raw responses to the landing area.

Responses are written once and parsed from storage, so later Spark actions never repeat a request.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    explode,
    format_string,
    greatest,
    lit,
    percentile_approx,
    sequence,
    sha2,
    xxhash64,
)

from touchline.rules import FIRST_GAMEWEEK, LAST_GAMEWEEK
from touchline.schemas import (
    FIXTURE_RESPONSES,
    HISTORY_RESPONSES,
    SNAPSHOT_RESPONSES,
    Table,
)
from touchline.session import staging
from touchline.sources import files
from touchline.sources.dataset import Dataset
from touchline.sources.transport import Transport

# Endpoint path templates, formatted with the request key.
SNAPSHOT_ENDPOINT = "snapshot/"
FIXTURES_ENDPOINT = "fixtures?event=%d"
HISTORY_ENDPOINT = "history/%d/"

# Placeholder league id for history requests, which are keyed by player id only.
NO_LEAGUE = 0


@dataclass(frozen=True)
class Fetcher:
    """A resumable fetch run that writes its responses to `landing` under `run_id`.

    Responses are written in batches of up to roughly `requests_per_instalment`, with at least
    `least_instalments` batches if there are that many pulls. Rerunning with the same `run_id` skips
    requests that already have a stored response, so an interrupted run loses at most one batch.
    """

    transport: Transport
    landing: Dataset
    run_id: str
    requests_per_instalment: int = 100_000
    least_instalments: int = 4

    def snapshots(
        self, leagues: DataFrame, endpoint: str = SNAPSHOT_ENDPOINT
    ) -> DataFrame:
        """Fetch and land the snapshot of clubs and players for each distinct `league_id`."""
        requests = (
            leagues.select("league_id").distinct().withColumn("endpoint", lit(endpoint))
        )
        return self._land(requests, SNAPSHOT_RESPONSES, pull=col("league_id"))

    def fixtures(
        self,
        leagues: DataFrame,
        first: int = FIRST_GAMEWEEK,
        last: int = LAST_GAMEWEEK,
        endpoint: str = FIXTURES_ENDPOINT,
    ) -> DataFrame:
        """Fetch and land fixtures per distinct `league_id` and gameweek from `first` to `last`."""
        gameweek = explode(sequence(lit(first), lit(last), lit(1)))
        requests = (
            leagues.select("league_id")
            .distinct()
            .withColumn("gameweek", gameweek)
            .withColumn("endpoint", format_string(endpoint, "gameweek"))
        )
        return self._land(requests, FIXTURE_RESPONSES, pull=col("league_id"))

    def histories(
        self, players: DataFrame, endpoint: str = HISTORY_ENDPOINT
    ) -> DataFrame:
        """Fetch and land the history for each distinct non-null player `id`.

        Each player gets a separate pull. The request for a player removed from the feed fails on
        every run, which would otherwise cause the rest of their pull to be permanently rejected.
        """
        requests = (
            players.where(col("id").isNotNull())
            .select(col("id").alias("player_id"))
            .distinct()
            .withColumn("league_id", lit(NO_LEAGUE))
            .withColumn("endpoint", format_string(endpoint, "player_id"))
        )
        return self._land(requests, HISTORY_RESPONSES, pull=col("player_id"))

    def _land(self, requests: DataFrame, table: Table, pull: Column) -> DataFrame:
        spark = self.landing.spark
        folder = f"{self.landing.path(table)}/{files.validate_folder_name(self.run_id)}"
        run_key = lit(f"{table.name}/{self.run_id}")
        pending = requests.withColumns(
            {
                "pull_id": xxhash64(run_key, pull),
                "response_id": xxhash64(run_key, "league_id", "endpoint"),
            }
        )
        if files.exists(spark, folder):
            existing_responses = spark.read.schema(table.schema).parquet(folder)
            pending = pending.join(
                existing_responses, ["league_id", "endpoint"], "left_anti"
            )

        with staging(spark, "requests") as stage:
            # Sort by pull key so that each batch can skip most data outside its range.
            for batch in self._instalments(
                stage(pending.sortWithinPartitions(pull)), pull
            ):
                responses = self.transport(batch).withColumn(
                    "landed_at", greatest("fetched_at", current_timestamp())
                )
                self.landing.append(table, responses, self.run_id)
        return spark.read.schema(table.schema).parquet(folder)

    def _instalments(self, requests: DataFrame, pull: Column) -> list[DataFrame]:
        """Split requests into roughly equal batches by contiguous ranges of the pull key."""
        required_batches = math.ceil(requests.count() / self.requests_per_instalment)
        num_batches = max(required_batches, self.least_instalments, 1)
        probabilities = [i / num_batches for i in range(1, num_batches + 1)]
        quantiles = percentile_approx(
            pull, probabilities, max(10_000, 100 * num_batches)
        )
        bounds = sorted(set(requests.agg(quantiles).first()[0] or []))[:-1]
        if not bounds:
            return [requests]
        inner_ranges = [(pull > low) & (pull <= high) for low, high in pairwise(bounds)]
        ranges = [(pull <= bounds[0]) | pull.isNull(), *inner_ranges, pull > bounds[-1]]
        return [requests.where(in_range) for in_range in ranges]


def is_successful_response() -> Column:
    """Return a predicate for responses with status 200 and a non-empty body."""
    return coalesce((col("http_status") == 200) & (col("body") != ""), lit(False))


def summarise_responses(responses: DataFrame, *key_columns: str) -> DataFrame:
    """Return each response's request key, endpoint, status, body checksum and `ok` flag."""
    return responses.select(
        *key_columns,
        "endpoint",
        "http_status",
        sha2("body", 256).alias("body_sha256"),
        is_successful_response().alias("ok"),
    )
