"""Player recommendations for each manager, based on association rules mined from all squads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, sequence

from touchline.operators.baskets import find_frequent_pairs
from touchline.operators.joins import broadcast_if_small
from touchline.operators.ranking import top_n_per_group, with_position
from touchline.rules import LAST_PLAYED_WEEK
from touchline.session import checkpointed
from touchline.squads.picks import get_final_picks

# Pseudo-count added to the antecedent's owner count when computing confidence, to down-weight
# chance co-occurrences of rarely owned players.
PRIOR_OWNERS = 5

# Popularity score of the most owned player; much lower than any rule's confidence.
POPULARITY_SCORE = 0.001


def mine_association_rules(ownership: DataFrame, min_confidence: float) -> DataFrame:
    """Mine `player_code` -> `partner` association rules from squads, with their `confidence`.

    The threshold bounds the rule count even for the most owned player, because a player's
    confidences cannot sum to more than the squad size.
    """
    pairs = find_frequent_pairs(
        ownership, "squad_id", "player_code", min_baskets=2
    ).selectExpr(
        "stack(2, item_a, item_b, baskets_a, item_b, item_a, baskets_b)"
        " AS (player_code, partner, owners)",
        "together",
    )
    confidence = col("together") / (col("owners") + PRIOR_OWNERS)
    return pairs.where(confidence >= min_confidence).select(
        "player_code", "partner", confidence.alias("confidence")
    )


def recommend_players(
    picks: DataFrame,
    end_week: int = LAST_PLAYED_WEEK - 1,
    top_n: int = 10,
    min_confidence: float = 0.05,
) -> DataFrame:
    """Recommend `top_n` players that each squad has never owned, using picks up to `end_week`.

    A candidate's score is the summed confidence of its rules whose antecedent the squad has owned.
    Popularity breaks ties and is the fallback for squads with too few matching rules.
    """
    training_picks = get_final_picks(picks.where(col("event") <= end_week))
    ownership = checkpointed(
        training_picks.select("squad_id", "player_code").distinct()
    )
    candidates = ownership.join(
        mine_association_rules(ownership, min_confidence), "player_code"
    ).selectExpr("squad_id", "partner AS player_code", "confidence AS score")
    scores = (
        candidates.unionByName(_get_popularity_scores(ownership, top_n))
        .unionByName(ownership.withColumn("held", lit(True)), allowMissingColumns=True)
        .groupBy("squad_id", "player_code")
        .agg(F.round(F.sum("score"), 9).alias("score"), count("held").alias("held"))
        .where(col("held") == 0)
    )
    ranked = top_n_per_group(
        scores, ["squad_id"], [desc("score"), "player_code"], top_n, "place"
    )
    return ranked.select("squad_id", "place", "player_code", "score")


def _get_popularity_scores(ownership: DataFrame, top_n: int) -> DataFrame:
    """Return small fallback scores for enough popular players to give each squad `top_n` new ones."""
    required_counts = ownership.groupBy("squad_id").agg(
        (count("*") + top_n).alias("needed")
    )
    limit = required_counts.agg(F.max("needed")).first()[0] or 0
    popularity = ownership.groupBy("player_code").agg((-count("*")).alias("order"))
    ranked = with_position(popularity, ["order", "player_code"], "index").where(
        col("index") < limit
    )
    index = explode(sequence(lit(0), col("needed") - 1)).alias("index")
    return (
        required_counts.select("squad_id", index)
        .join(broadcast_if_small(ranked, limit), "index")
        .select(
            "squad_id",
            "player_code",
            (POPULARITY_SCORE / (col("index") + 1)).alias("score"),
        )
    )
