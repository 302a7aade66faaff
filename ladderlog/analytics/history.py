"""Historical and point-in-time views of team names, rosters and standings."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlog.operators.calendar import Calendar
from ladderlog.operators.columns import filter_not_null
from ladderlog.operators.gameweeks import previous_gameweek_value, team_season_window
from ladderlog.operators.ordering import (
    PrecedingAggregator,
    first_per_group,
    apply_ordered_by_group,
)
from ladderlog.operators.skew import max_aggregate, lowest, salted_join, sum_aggregate
from ladderlog.operators.ties import standing_order
from ladderlog.schemas import (
    LEAGUE_KEY,
    LEAGUE_GAMEWEEK_KEY,
    TEAM_KEY,
    TEAM_GAMEWEEK_KEY,
    TEAM_POLL_KEY,
)


def team_name_history(log: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of team names. A reused name starts a new version."""

    def build_versions(df: DataFrame, with_preceding: PrecedingAggregator) -> DataFrame:
        polls = first_per_group(df, TEAM_POLL_KEY, ["entry_name"])
        latest_name = max_aggregate(F.struct("updated_at", "entry_name"))
        polls = with_preceding(polls, ["updated_at"], previous=latest_name)
        renames = polls.filter(
            ~F.col("entry_name").eqNullSafe(F.col("previous.entry_name"))
        )
        renames = with_preceding(
            renames, ["updated_at"], earlier=sum_aggregate(F.lit(1))
        )
        renames = with_preceding(
            renames, [F.desc("updated_at")], valid_to=lowest("updated_at")
        )
        return renames.select(
            *TEAM_KEY,
            (F.zeroifnull("earlier") + 1).alias("version"),
            "entry_name",
            F.col("updated_at").alias("valid_from"),
            "valid_to",
        )

    return apply_ordered_by_group(
        filter_not_null(log.select(*TEAM_POLL_KEY, "entry_name")),
        TEAM_KEY,
        build_versions,
    )


def roster_changes(table: DataFrame) -> DataFrame:
    """Return teams that joined or left a league between consecutive recorded gameweeks."""
    memberships = table.select(*TEAM_GAMEWEEK_KEY)
    league_window = Window.partitionBy(*LEAGUE_KEY).orderBy("gameweek_no")
    recorded_gameweeks = (
        memberships.select(*LEAGUE_GAMEWEEK_KEY)
        .distinct()
        .withColumn("previous", F.lag("gameweek_no").over(league_window))
        .withColumn("next", F.lead("gameweek_no").over(league_window))
    )
    current = F.col("gameweek_no")
    previous = F.col("previous")
    following = F.col("next")
    has_joined = previous.isNotNull() & ~previous.eqNullSafe(
        F.lag(current).over(team_season_window())
    )
    has_left = following.isNotNull() & ~following.eqNullSafe(
        F.lead(current).over(team_season_window())
    )

    event_schema = (
        "struct<gameweek_no bigint, previous_gameweek_no bigint, change string>"
    )
    events = F.array(
        F.when(
            has_joined, F.struct(current, previous, F.lit("joined")).cast(event_schema)
        ),
        F.when(
            has_left, F.struct(following, current, F.lit("left")).cast(event_schema)
        ),
    )
    return (
        salted_join(memberships, recorded_gameweeks, LEAGUE_GAMEWEEK_KEY)
        .withColumn("events", events)
        .select(*TEAM_KEY, F.inline("events"))
        .filter(F.isnotnull("change"))
    )


def settle_gameweeks(table: DataFrame, calendar: Calendar) -> DataFrame:
    """Derive each team's final standing per gameweek from its row in the next gameweek.

    That row's `total - event_total` and `last_rank` correct a last poll taken too early and
    backfill a gameweek that was never polled. Without such a row, the recorded values are used.
    """

    def build_standing(
        gameweek: Column, is_implied: bool, total: Column, rank_col: str
    ) -> Column:
        standing = F.struct(
            total.alias("final_total"), F.col(rank_col).alias("final_rank")
        )
        return F.struct(
            gameweek.alias("gameweek_no"),
            F.when(F.lit(not is_implied), standing).alias("recorded"),
            F.when(F.lit(is_implied), standing).alias("implied"),
        )

    current_gameweek = F.col("gameweek_no")
    opening_total = F.col("total") - F.col("event_total")
    has_previous_gameweek = F.array_contains(
        calendar.number_array(), current_gameweek - 1
    )
    can_infer_previous = (
        has_previous_gameweek & opening_total.isNotNull() & F.isnotnull("last_rank")
    )
    candidates = F.array(
        build_standing(current_gameweek, False, F.col("total"), "rank"),
        F.when(
            can_infer_previous,
            build_standing(current_gameweek - 1, True, opening_total, "last_rank"),
        ),
    )
    settled = (
        table.repartition(*TEAM_KEY)
        .select(*TEAM_KEY, F.inline(F.array_compact(candidates)))
        .groupBy(*TEAM_GAMEWEEK_KEY)
        .agg(F.max("recorded").alias("recorded"), F.max("implied").alias("implied"))
        .withColumn("final", F.coalesce("implied", "recorded"))
        .select("*", "final.*")
    )
    status = (
        F.when(F.isnull("recorded"), "recovered")
        .when(F.isnull("implied"), "provisional")
        .when(F.col("recorded") == F.col("implied"), "confirmed")
        .otherwise("corrected")
    )
    previous_total = F.when(current_gameweek == 1, 0).otherwise(
        previous_gameweek_value("final_total")
    )
    return settled.select(
        *TEAM_GAMEWEEK_KEY,
        "final_total",
        "final_rank",
        (F.col("final_total") - previous_total).alias("final_points"),
        status.alias("status"),
    )


def get_month_starts(year: int, month: int, num_months: int) -> list[datetime]:
    """Return midnight UTC on the first day of each of `num_months` consecutive months."""
    month_offsets = range(month - 1, month - 1 + num_months)
    return [
        datetime(year + offset // 12, offset % 12 + 1, 1, tzinfo=UTC)
        for offset in month_offsets
    ]


def standings_as_of(log: DataFrame, cutoffs: list[datetime]) -> DataFrame:
    """Return each team's point-in-time standing at each cutoff, ignoring rows loaded later."""
    known_at = F.greatest("updated_at", "loaded_at")
    earliest_cutoff = F.coalesce(
        *(F.when(known_at <= ts, ts) for ts in sorted(cutoffs))
    )
    polls = log.select(earliest_cutoff.alias("as_of"), *TEAM_POLL_KEY, "total", "rank")
    order = standing_order(polls)

    # Deduplicate before exploding: only a team's top-ranked row between two cutoffs can be selected.
    candidates = first_per_group(
        filter_not_null(polls, "as_of", *TEAM_KEY), ["as_of", *TEAM_KEY], order
    )
    applicable_cutoffs = F.explode(
        F.filter(F.lit(cutoffs), lambda ts: ts >= F.col("as_of"))
    )
    return first_per_group(
        candidates.withColumn("as_of", applicable_cutoffs), ["as_of", *TEAM_KEY], order
    )
