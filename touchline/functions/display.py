"""Labels, number formats and cell colours for report tables."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_number,
    lit,
    when,
)

from touchline.functions.numbers import map_lookup
from touchline.rules import DEFENDER, EASIEST, FORWARD, GOALKEEPER, HARDEST, MIDFIELDER

# Display label and row colour for each position.
POSITION_LABELS = {
    GOALKEEPER: "Goal Keeper",
    DEFENDER: "Defender",
    MIDFIELDER: "Midfielder",
    FORWARD: "Forward",
}
POSITION_COLORS = {
    GOALKEEPER: "rgb(102, 204, 255)",
    DEFENDER: "rgb(204, 255, 204)",
    MIDFIELDER: "rgb(255, 255, 204)",
    FORWARD: "rgb(255, 204, 255)",
}

# Default cell colour, and the green/blue channel value at each end of the heatmap scale.
WHITE = "rgb(255, 255, 255)"
EASIEST_LEVEL, HARDEST_LEVEL = 255, 80


def position_label(element_type: Column) -> Column:
    """Return the display label for a position, or null if the position is unknown."""
    return map_lookup(element_type, POSITION_LABELS)


def position_color(element_type: Column) -> Column:
    """Return the row colour for a position, defaulting to the forward colour if unknown."""
    return coalesce(
        map_lookup(element_type, POSITION_COLORS), lit(POSITION_COLORS[FORWARD])
    )


def format_thousands(number: Column) -> Column:
    """Format an integer with thousands separators, e.g. `-2,000`."""
    return format_number(number, 0)


def interpolate(
    value: Column, source: tuple[int, int], target: tuple[int, int]
) -> Column:
    """Map the `source` range linearly onto `target`, clamped at both ends. Nulls are preserved."""
    (low, high), (start, end) = source, target
    clamped = when(value < low, low).when(value > high, high).otherwise(value)
    return (clamped - low) * lit(Decimal(end - start) / (high - low)) + start


def heat_level(difficulty: Column) -> Column:
    """Return the green/blue channel value, exact for difficulties with up to two decimal places."""
    decimal_difficulty = difficulty.cast("decimal(12,2)")
    return interpolate(
        decimal_difficulty, (EASIEST, HARDEST), (EASIEST_LEVEL, HARDEST_LEVEL)
    )


def heat_color(difficulty: Column) -> Column:
    """Return a heatmap colour from white (easiest) to red (hardest). Nulls are preserved."""
    level = call_function("format_number", heat_level(difficulty), lit("0.0###"))
    return concat(lit("rgb(255.0, "), level, lit(", "), level, lit(")"))
