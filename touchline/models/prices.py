"""Price rise forecasts, based on a player's demand and points up to each gameweek."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, lag, signum, tanh, try_divide

from touchline.functions.nulls import all_not_null
from touchline.models.linear import LinearModel
from touchline.rules import RECENT_START_WEEK


def build_price_examples(histories: DataFrame) -> DataFrame:
    """Build demand and points features per player and gameweek, with the label `rose`.

    `rose` marks a price increase in the next gameweek and is null if either gameweek has no price.
    Demand is net transfers in per owner.
    """
    weekly = (
        histories.where(all_not_null("event"))
        .groupBy("player_code", "event")
        .agg(
            F.max("price").alias("price"),
            F.sum("points").alias("points"),
            F.max("transfers_balance").alias("balance"),
            try_divide(F.max("transfers_balance"), F.max("selected")).alias("demand"),
        )
    )
    window = Window.partitionBy("player_code").orderBy("event")
    return weekly.withColumns(
        {
            "rose": F.max("price").over(window.rangeBetween(1, 1)) > col("price"),
            "last_move": signum(
                col("price").cast("bigint") - lag("price").over(window)
            ),
            "earlier_points": lag("points").over(window),
            "earlier_demand": lag("demand").over(window),
        }
    )


def predict_price_rises(
    histories: DataFrame, model_folder: str, holdout_from: int = RECENT_START_WEEK
) -> DataFrame:
    """Return each player's probability of a price rise by the next gameweek, and the outcome."""
    # Demand is unbounded, so squash it with tanh at both a coarse and a fine scale.
    features = [
        *[
            tanh(col(name) * gain)
            for name in ("demand", "earlier_demand")
            for gain in (3, 20)
        ],
        *[tanh(col(name) / 10) for name in ("points", "earlier_points")],
        asinh("balance"),
        col("last_move"),
    ]
    model = LinearModel("binomial", col("rose"), features)
    examples = build_price_examples(histories).where(all_not_null("rose"))
    return model.hold_out(examples, model_folder, holdout_from, "probability").select(
        "player_code", "event", "rose", "probability"
    )
