"""Column expressions for gameweek labels, top-scorer and progress flags, and progress points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladderlog.functions import ColumnOrName, to_column

# Values of the `best_gw` and `progress` flags, and their display symbols in reports.
BEST = "best"
GREEN = "green"
RED = "red"
BLANK = ""
PROGRESS_SYMBOLS = {GREEN: "🟢⬆️", RED: "🔴⬇️", BLANK: "➖"}

# Progress points for a gameweek in which a team's rank improved or worsened.
GREEN_POINTS = 2
RED_POINTS = -1


def gameweek_label(number: ColumnOrName) -> Column:
    """Format a gameweek number as a label, e.g. 7 as `GW7`."""
    return F.concat(F.lit("GW"), to_column(number).cast("string"))


def gameweek_number(label: ColumnOrName) -> Column:
    """Parse the number from a label like `GW7`; null unless it is `GW` plus one to nine digits."""
    return F.regexp_extract(label, r"\AGW(\d{1,9})\z", 1).try_cast("long")


def best_flag(top_score: ColumnOrName) -> Column:
    """Return `best` where `event_total` equals the top score, including ties but never nulls."""
    return F.when(F.col("event_total") == to_column(top_score), BEST).otherwise(BLANK)


def rank_progress() -> Column:
    """Return `green` if `rank` improved on `last_rank`, `red` if it worsened, otherwise blank."""
    rank = F.col("rank")
    last_rank = F.col("last_rank")
    return F.when(rank < last_rank, GREEN).when(rank > last_rank, RED).otherwise(BLANK)


def progress_symbol(progress: ColumnOrName) -> Column:
    """Map a progress flag to its display symbol; null for unknown values."""
    symbol_map = F.create_map(
        *(F.lit(text) for pair in PROGRESS_SYMBOLS.items() for text in pair)
    )
    return F.try_element_at(symbol_map, to_column(progress))


def progress_points(green_count: ColumnOrName, red_count: ColumnOrName) -> Column:
    """Compute progress points from the counts of rank gains and drops; may be negative."""
    return GREEN_POINTS * to_column(green_count) + RED_POINTS * to_column(red_count)
