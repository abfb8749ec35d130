"""Data quality checks on landed responses, to run before or alongside the loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_variant_get,
    unix_micros,
    when,
)

from touchline.feeds.lookups import lookup_misses, resolve_ids
from touchline.feeds.parsing import (
    FETCH_ORDER,
    VALID_VERDICT,
    deduplicate_responses,
    is_json,
    parse_responses,
    parse_array,
    extract_valid_records,
)
from touchline.feeds.payloads import HISTORY_FEED, PLAYER_FEED, Feed
from touchline.feeds.rows import build_candidate_rows, rejected_pulls
from touchline.functions.calendar import MICROS_PER_HOUR
from touchline.functions.numbers import map_lookup
from touchline.operators.joins import attach
from touchline.session import checkpointed
from touchline.sources.dataset import TableSource
from touchline.sources.versioned import VersionedTable

# Maps non-numeric Spark types to JSON types.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def verdicts(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the verdict and record count per distinct response. Invalid ones keep their `body`."""
    validation_results = parse_responses(responses, feed).select(
        "response_id",
        "pull_id",
        "fetched_at",
        "verdict",
        array_size("records").alias("records"),
        when(col("verdict") != VALID_VERDICT, col("body")).alias("body"),
    )
    return deduplicate_responses(validation_results).select(
        lit(feed.table.name).alias("table_name"), "*"
    )


def quarantine(validation_results: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of `verdicts` in a single pass, partitioned by status, and read it back.

    Invalid responses go to the `status=quarantined` partition with their bodies. Verdicts for
    valid responses go to `status=sound`.
    """
    status = when(col("verdict") == VALID_VERDICT, VALID_VERDICT).otherwise(
        "quarantined"
    )
    rows = validation_results.withColumn("status", status)
    verdict_table = VersionedTable(
        validation_results.sparkSession, output_dir, rows.schema.toDDL()
    )
    return verdict_table.read_versions(verdict_table.add(rows, partition_by=["status"]))


def key_violations(responses: DataFrame, feed: Feed) -> DataFrame:
    """Find null and duplicate record keys in each pull, ignoring non-key fields."""

    def format_key(record: Column) -> Column:
        parts = [
            part
            for name in feed.key
            for part in (lit(":"), record[name].cast("string"))
        ]
        return coalesce(concat(*parts[1:]), lit("null"))

    keys = parse_responses(responses, feed.keys_only()).select(
        *FETCH_ORDER, "pull_id", transform("records", format_key).alias("keys")
    )
    is_null_key = col("record_key") == "null"
    return (
        deduplicate_responses(keys)
        .select("pull_id", explode("keys").alias("record_key"))
        .groupBy("pull_id", "record_key")
        .agg(count("*").alias("records"))
        .where(is_null_key | (col("records") > 1))
        .select(
            lit(feed.table.name).alias("table_name"),
            "pull_id",
            "record_key",
            when(is_null_key, "null_key").otherwise("repeated_key").alias("violation"),
            "records",
        )
    )


def field_profile(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the record count and first and last seen times for each field and JSON type.

    Includes invalid responses and fields that no load reads, since schema drift shows up there.
    """
    record_type = "map<string,variant>"
    records = coalesce(
        parse_array(feed, record_type),
        transform(
            parse_array(feed, "variant"), lambda v: try_variant_get(v, "$", record_type)
        ),
    )
    spark_type = substring_index(schema_of_variant("value"), "<", 1)
    json_type = coalesce(map_lookup(spark_type, _JSON_TYPES), lit("number"))
    # Aggregate without deduplicating to avoid shuffling bodies. Duplicate responses are
    # identical, so dividing by the number of copies corrects the counts.
    field_counts = (
        responses.select(
            *FETCH_ORDER, explode(when(is_json(), records)).alias("record")
        )
        .select(*FETCH_ORDER, explode("record").alias("field", "value"))
        .groupBy(*FETCH_ORDER, "field", json_type.alias("json_type"))
        .count()
    )
    copy_counts = responses.groupBy(*FETCH_ORDER).agg(count("*").alias("copies"))
    return (
        attach(field_counts, copy_counts.where(col("copies") > 1), FETCH_ORDER)
        .groupBy(lit(feed.name).alias("feed"), "field", "json_type")
        .agg(
            F.expr("sum(count div coalesce(copies, 1))").alias("records"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )


def find_unresolved_history_ids(
    responses: DataFrame, players: DataFrame, fixtures: DataFrame, teams: DataFrame
) -> DataFrame:
    """Find unresolved ids in valid history responses that would make a load reject their pulls."""
    records = extract_valid_records(
        responses, HISTORY_FEED, ["element", "fixture", "opponent_team"]
    )
    missing_ids = lookup_misses()
    return (
        resolve_ids(records, players, fixtures, teams)
        .select(
            "pull_id",
            "fetched_at",
            *[expr.alias(name) for name, expr in missing_ids.items()]
        )
        .unpivot(["pull_id", "fetched_at"], list(missing_ids), "lookup", "missing_id")
        .where(col("missing_id").isNotNull())
        .groupBy("lookup", "missing_id")
        .agg(
            count("*").alias("records"),
            count_distinct("pull_id").alias("pulls"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
    )


def pull_outcomes(responses: DataFrame, feed: Feed, tables: TableSource) -> DataFrame:
    """Return each pull's league, fetch time and rejection `reason` (null if accepted)."""
    rejected = rejected_pulls(
        checkpointed(build_candidate_rows(responses, feed, tables)), feed.table
    )
    return (
        responses.groupBy("league_id", "pull_id")
        .agg(F.max("fetched_at").alias("fetched_at"))
        .join(rejected, "pull_id", "left")
        .select(lit(feed.table.name).alias("table_name"), "*")
    )


def compute_league_freshness(outcomes: DataFrame) -> DataFrame:
    """Compute the number of rejected pulls and the resulting data lag per table and league.

    A feed that keeps sending one bad record leaves a league's data stale without failing any job.
    This shows up as a growing `hours_behind`, which is null if no pull was accepted.
    """
    last_fetched_at = F.max("fetched_at")
    last_accepted_at = F.max(when(col("reason").isNull(), col("fetched_at")))
    lag_micros = unix_micros(last_fetched_at) - unix_micros(last_accepted_at)
    return outcomes.groupBy("table_name", "league_id").agg(
        count("*").alias("pulls"),
        count("reason").alias("refused"),
        last_fetched_at.alias("last_fetched_at"),
        (lag_micros / MICROS_PER_HOUR).alias("hours_behind"),
    )


def find_departed_players(snapshots: DataFrame, players: DataFrame) -> DataFrame:
    """Find stored players missing from every league's latest valid, non-empty snapshot.

    Upserts never delete these players. `id_reused` flags ids now assigned to another player.
    """
    snapshot_records = checkpointed(
        extract_valid_records(snapshots, PLAYER_FEED, ["code", "id"]).select(
            "league_id", *FETCH_ORDER, "code", "id"
        )
    )
    snapshot_key = struct(*FETCH_ORDER)
    latest_keys = snapshot_records.groupBy("league_id").agg(
        F.max(snapshot_key).alias("latest")
    )
    is_current = snapshot_key == col("latest")
    flagged = attach(snapshot_records, latest_keys, ["league_id"]).withColumn(
        "current", is_current
    )
    last_seen = flagged.groupBy("code").agg(
        F.max("fetched_at").alias("last_seen_at"), bool_or("current").alias("current")
    )
    ids_in_use = (
        flagged.where("current").select("id", lit(True).alias("in_use")).distinct()
    )
    return (
        players.join(last_seen, "code", "left")
        .where(~col("current").eqNullSafe(True))
        .transform(attach, ids_in_use, ["id"])
        .select(
            col("code").alias("player_code"),
            "second_name",
            "team_id",
            "last_seen_at",
            col("in_use").isNotNull().alias("id_reused"),
        )
    )
