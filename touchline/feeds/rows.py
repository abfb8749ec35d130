"""Map responses to candidate rows for the stored tables and determine which pulls to reject.

A candidate row has the table's data columns, its source `pull_id`, `response_id` and `fetched_at`,
and a `fault` that is null if the row is valid. An invalid response produces a single candidate
row with its verdict in `fault`.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    translate,
    when,
)

from touchline.feeds.lookups import lookup_misses, resolve_distinct_ids
from touchline.feeds.parsing import VALID_VERDICT, parse_responses
from touchline.feeds.payloads import PLAYER_FEED, Feed
from touchline.functions.numbers import zero_if_null, round_to_int
from touchline.operators.joins import split_by_bloom_filter
from touchline.schemas import FIXTURES, HISTORIES, PLAYERS, Table
from touchline.session import staged_records
from touchline.sources.dataset import TableSource

# The legacy loader swapped these two fields. Use this feed to keep a table consistent with rows
# written by that loader.
LEGACY_PLAYER_FEED = replace(
    PLAYER_FEED,
    renamed={
        **PLAYER_FEED.renamed,
        "transfers_in_event": "transfers_out",
        "transfers_out": "transfers_in_event",
    },
)


def build_candidate_rows(
    responses: DataFrame,
    feed: Feed,
    tables: TableSource,
    materialize: Callable[[DataFrame], DataFrame] = staged_records,
) -> DataFrame:
    """Parse `responses` into candidate rows for the feed's table.

    History ids are resolved against `tables`, after `materialize` has staged the parsed records.
    """
    is_invalid = col("verdict") != VALID_VERDICT
    records = parse_responses(responses, feed).select(
        "pull_id",
        "response_id",
        "fetched_at",
        when(is_invalid, col("verdict")).alias("fault"),
        inline(when(is_invalid, array(lit(None))).otherwise(col("records"))),
    )
    if feed.table is HISTORIES:
        lookup_errors = [
            when(unmatched_id.isNotNull(), f"unknown_{lookup}")
            for lookup, unmatched_id in lookup_misses().items()
        ]
        records = resolve_distinct_ids(
            materialize(records),
            tables.players,
            tables.fixtures,
            tables.teams,
            materialize,
        )
        records = records.withColumn("fault", coalesce("fault", *lookup_errors))

    sources = feed.sources
    columns = [
        f"`{sources.get(name, name)}` AS `{name}`" for name in feed.table.data_columns
    ]
    cleaned = records.withColumns(_cleaned_fields(feed.table))
    return cleaned.selectExpr(*columns, "pull_id", "response_id", "fetched_at", "fault")


def _cleaned_fields(table: Table) -> Mapping[str, Column]:
    if table is FIXTURES:
        return {
            score: zero_if_null(score) for score in ("team_h_score", "team_a_score")
        }
    if table is PLAYERS:
        return {
            name: translate(name, "'", " ") for name in ("first_name", "second_name")
        }
    if table is HISTORIES:
        return {
            "ict": round_to_int(col("ict_index")),
            "opponent_team": col("opponent_name"),
        }
    return {}


def rejected_pulls(candidates: DataFrame, table: Table) -> DataFrame:
    """Return the first failing response and reason for each pull with errors or duplicate keys."""
    errors = candidates.where(col("fault").isNotNull()).select(
        "pull_id", "response_id", "fault"
    )
    # Keys are unique within a valid response, and a response that landed twice is not a conflict.
    # Responses that share a key also share its prefix, which has much lower cardinality.
    valid_rows = candidates.where(col("fault").isNull())
    possible_duplicates, _ = split_by_bloom_filter(
        valid_rows,
        _find_cross_response_duplicates(valid_rows, *table.key[:-1]),
        "pull_id",
    )
    duplicates = _find_cross_response_duplicates(
        possible_duplicates, *table.key
    ).select("pull_id", "response_id", lit("repeated_key").alias("fault"))
    return (
        errors.unionByName(duplicates)
        .groupBy("pull_id")
        .agg(F.min(struct("response_id", "fault")).alias("first"))
        .select("pull_id", col("first.fault").alias("reason"), "first.response_id")
    )


def _find_cross_response_duplicates(candidates: DataFrame, *key_cols: str) -> DataFrame:
    """Find keys shared by multiple responses in a pull, with the highest `response_id` for each."""
    return (
        candidates.groupBy("pull_id", *key_cols)
        .agg(
            F.min("response_id").alias("first"),
            F.max("response_id").alias("response_id"),
        )
        .where(col("first") != col("response_id"))
    )


def accepted_versions(candidates: DataFrame, rejected: DataFrame) -> DataFrame:
    """Exclude rejected pulls and return the remaining candidates as row versions for `upsert`."""
    return candidates.join(rejected, "pull_id", "left_anti").drop("pull_id", "fault")
