"""Column expressions for formatting and normalizing team and manager names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladderlog.functions import ColumnOrName


def player_name() -> Column:
    """Concatenate first and last name, always separated by a space, treating nulls as empty."""
    return F.concat(
        F.coalesce("player_first_name", F.lit("")),
        F.lit(" "),
        F.coalesce("player_last_name", F.lit("")),
    )


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a name; null if the result is empty."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def manager_key() -> Column:
    """Build a cross-league key for managers, who have no ID; null if either name is missing."""
    return F.concat(
        normalize_name("player_first_name"),
        F.lit(" "),
        normalize_name("player_last_name"),
    )
