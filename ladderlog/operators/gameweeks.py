"""Build and query the gameweek table, which holds each team's latest log row per gameweek."""

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from ladderlog.functions.labels import (
    BLANK,
    best_flag,
    gameweek_label,
    gameweek_number,
    rank_progress,
)
from ladderlog.functions.times import EPOCH
from ladderlog.operators.calendar import Calendar
from ladderlog.operators.columns import filter_not_null, select_existing_columns
from ladderlog.operators.ordering import first_per_group
from ladderlog.operators.skew import (
    apply_by_group_size_clustered,
    max_aggregate,
    salted_join,
    with_group_aggregates,
)
from ladderlog.operators.snapshots import union_snapshots, with_flags
from ladderlog.operators.ties import standing_order
from ladderlog.schemas import (
    GAMEWEEK_STANDING_COLUMNS,
    LEAGUE_KEY,
    LEAGUE_GAMEWEEK_KEY,
    SNAPSHOT_KEY,
    STANDING_COLUMNS,
    TEAM_KEY,
    TEAM_GAMEWEEK_KEY,
    TEAM_POLL_KEY,
)

_LEAGUE_BUCKETS = 16_384


def assign_team_gameweeks(log: DataFrame, calendar: Calendar) -> DataFrame:
    """Filter to in-season log rows with a non-null team key and add `gameweek_no`."""
    return calendar.assign(
        filter_not_null(select_existing_columns(log, STANDING_COLUMNS), *TEAM_KEY)
    )


def deduplicate_team_gameweeks(df: DataFrame) -> DataFrame:
    """Keep the latest row per team and gameweek, regardless of input order or duplicates."""
    # Spark's sort is fastest on its first column, so put the most selective one first.
    return first_per_group(
        df, ["league_entry", *LEAGUE_GAMEWEEK_KEY], standing_order(df)
    )


def get_latest_updates(polls: DataFrame) -> DataFrame:
    """Return the latest poll time per team and gameweek. `polls` must include `gameweek_no`."""
    return polls.groupBy(*TEAM_GAMEWEEK_KEY).agg(
        F.max("updated_at").alias("updated_at")
    )


def label_latest(log: DataFrame, calendar: Calendar) -> DataFrame:
    """Add a `gameweek` label to each team's latest poll per gameweek, leaving other rows blank."""
    labels = get_latest_updates(assign_team_gameweeks(log, calendar)).select(
        *TEAM_POLL_KEY, gameweek_label("gameweek_no").alias("gameweek")
    )
    labelled = salted_join(log, labels, TEAM_POLL_KEY, "left")
    return labelled.select(
        *log.columns, F.coalesce("gameweek", F.lit(BLANK)).alias("gameweek")
    )


def build_gameweek_table(
    log: DataFrame, calendar: Calendar, *, clustered: bool = False
) -> DataFrame:
    """Build one flagged row per team and gameweek, with name columns only if `log` has them.

    `best_gw` is computed over all rows in the row's snapshot, including those superseded by a later
    poll, so a gameweek can have several best teams or none.

    With `clustered`, the result is ready to write after a single shuffle for normal-sized leagues.
    That plan scans `log` more than once; the default is cheaper when only some columns are used.
    """
    if not clustered:
        return _with_label_and_flags(
            _with_top_score(
                deduplicate_team_gameweeks(assign_team_gameweeks(log, calendar)), log
            )
        )
    polls = calendar.assign(select_existing_columns(log, STANDING_COLUMNS))
    return _with_label_and_flags(_deduplicate_with_top_score(polls, "event_total"))


def build_last_gameweek_rows(log: DataFrame, calendar: Calendar) -> DataFrame:
    """Build only each team's last row of `build_gameweek_table`, at a fraction of the cost."""
    polls = assign_team_gameweeks(log, calendar)
    latest_rows = first_per_group(
        polls, TEAM_KEY, [F.desc("gameweek_no"), *standing_order(polls)]
    )
    return _with_label_and_flags(_with_top_score(latest_rows, log))


def _with_label_and_flags(latest_rows: DataFrame) -> DataFrame:
    labelled = with_flags(latest_rows).withColumn(
        "gameweek", gameweek_label("gameweek_no")
    )
    return select_existing_columns(labelled, GAMEWEEK_STANDING_COLUMNS)


def _with_top_score(latest_rows: DataFrame, log: DataFrame) -> DataFrame:
    return with_group_aggregates(
        latest_rows, SNAPSHOT_KEY, source=log, top_score=max_aggregate("event_total")
    )


def _deduplicate_with_top_score(polls: DataFrame, score_col: str) -> DataFrame:
    """Return each team's latest row per gameweek with its `top_score`, clustered by gameweek.

    `top_score` is the snapshot's maximum `score_col` in `polls`, including rows with a null team
    key. A snapshot lies within one gameweek, so normal-sized leagues compute it in the same task.
    """

    def deduplicate_small_groups(df: DataFrame) -> DataFrame:
        top_score = F.max(score_col).over(
            Window.partitionBy(*SNAPSHOT_KEY, "gameweek_no")
        )
        return deduplicate_team_gameweeks(
            filter_not_null(df.withColumn("top_score", top_score), *TEAM_KEY)
        )

    def deduplicate_large_groups(df: DataFrame) -> DataFrame:
        latest_rows = deduplicate_team_gameweeks(filter_not_null(df, *TEAM_KEY))
        return with_group_aggregates(
            latest_rows, SNAPSHOT_KEY, source=df, top_score=max_aggregate(score_col)
        )

    group_keys = ["gameweek_no", *LEAGUE_KEY]
    return apply_by_group_size_clustered(
        polls,
        group_keys,
        small=deduplicate_small_groups,
        large=deduplicate_large_groups,
    )


def merge_gameweek_rows(
    table: DataFrame, batch: DataFrame, log: DataFrame, calendar: Calendar
) -> DataFrame:
    """Upsert a `batch` of log rows of any age and return the result, clustered by gameweek.

    A late-arriving row can change another team's `best_gw`, so `log` must contain every row of the
    batch's snapshots, including the batch itself. Any other snapshots in it must also be complete.
    """
    top_scores = calendar.assign(
        log.groupBy(*SNAPSHOT_KEY).agg(F.max("event_total").alias("logged_top"))
    )
    existing_rows = table.drop("gameweek", "progress")
    candidates = union_snapshots(
        existing_rows, assign_team_gameweeks(batch, calendar), top_scores
    )
    latest_rows = _deduplicate_with_top_score(candidates, "logged_top")
    recomputed_flag = F.when(F.col("top_score").isNotNull(), best_flag("top_score"))
    return latest_rows.withColumns(
        {
            "gameweek": gameweek_label("gameweek_no"),
            "best_gw": F.coalesce(recomputed_flag, "best_gw", F.lit(BLANK)),
            "progress": rank_progress(),
        }
    ).select(*GAMEWEEK_STANDING_COLUMNS)


def filter_scored(table: DataFrame) -> DataFrame:
    """Filter to gameweek rows with a non-null score."""
    return filter_not_null(table, "event_total")


def repartition_and_group_by_team(table: DataFrame) -> GroupedData:
    """Repartition and group by team for aggregates that buffer every value, like lists and medians.

    These do not benefit from map-side aggregation, and the calendar bounds each group's size.
    """
    return table.repartition(*TEAM_KEY).groupBy(*TEAM_KEY)


def collect_season_series(
    table: DataFrame, calendar: Calendar, **series: str
) -> DataFrame:
    """Return one row per team, with each named column collected into an array in gameweek order.

    Gameweeks in which the team has no row are null.
    """
    pivoted = repartition_and_group_by_team(table).pivot(
        "gameweek_no", calendar.numbers
    )
    wide_df = pivoted.agg(
        *(F.first(source).alias(name) for name, source in series.items())
    )
    pivot_columns = wide_df.drop(*TEAM_KEY).columns
    arrays = (
        F.array(pivot_columns[offset :: len(series)]).alias(name)
        for offset, name in enumerate(series)
    )
    return wide_df.select(*TEAM_KEY, *arrays)


def team_season_window() -> WindowSpec:
    """Return a per-team window ordered by gameweek. The calendar bounds its size at any scale."""
    return Window.partitionBy(*TEAM_KEY).orderBy("gameweek_no")


def previous_gameweek_value(column: str) -> Column:
    """Return the team's value of `column` at `gameweek_no - 1`, or null if that row is missing."""
    is_consecutive = (
        F.lag("gameweek_no").over(team_season_window()) == F.col("gameweek_no") - 1
    )
    return F.when(is_consecutive, F.lag(column).over(team_season_window()))


def with_latest_gameweek(df: DataFrame, table: DataFrame) -> DataFrame:
    """Add `latest_gameweek_no`, the maximum gameweek number in `table` for each row's league."""
    return with_group_aggregates(
        df, LEAGUE_KEY, source=table, latest_gameweek_no=max_aggregate("gameweek_no")
    )


def get_latest_gameweeks(table: DataFrame) -> DataFrame:
    """Return each league's latest gameweek, compared numerically so that GW10 sorts after GW9."""
    latest = table.groupBy(*LEAGUE_KEY).agg(F.max("gameweek_no").alias("gameweek_no"))
    return latest.withColumn("gameweek", gameweek_label("gameweek_no"))


def filter_gameweek(table: DataFrame, label: str) -> DataFrame:
    """Filter by a gameweek label such as `GW7`, reading only one partition of the stored table."""
    return table.filter(F.col("gameweek_no") == gameweek_number(F.lit(label)))


def filter_latest_gameweek(table: DataFrame) -> DataFrame:
    """Filter to each league's latest gameweek, omitting teams that have no row in it.

    A broadcast semi join against the latest gameweeks in each hash bucket of leagues drops most
    older rows before the shuffle. The bucket and gameweek counts bound the broadcast size.
    """
    bucket = F.pmod(F.xxhash64(*LEAGUE_KEY), F.lit(_LEAGUE_BUCKETS))
    latest_by_bucket = (
        get_latest_gameweeks(table)
        .select("gameweek_no", bucket.alias("_bucket"))
        .distinct()
    )
    candidates = table.withColumn("_bucket", bucket).join(
        F.broadcast(latest_by_bucket), latest_by_bucket.columns, "semi"
    )
    joined = with_latest_gameweek(candidates, table)
    return joined.filter(F.col("gameweek_no") == F.col("latest_gameweek_no")).select(
        *table.columns
    )


def get_high_water_marks(table: DataFrame) -> DataFrame:
    """Return each league's high-water `mark`: the latest `updated_at` in its gameweek rows."""
    return table.groupBy(*LEAGUE_KEY).agg(F.max("updated_at").alias("mark"))


def with_high_water_mark(df: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Add the high-water `mark` of each row's league, defaulting to the epoch."""
    joined = salted_join(df, high_water_marks, LEAGUE_KEY, "left")
    return joined.withColumn("mark", F.coalesce("mark", F.lit(EPOCH)))


def rows_after_mark(log: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Return the log rows polled strictly after their league's high-water mark."""
    return (
        with_high_water_mark(log, high_water_marks)
        .filter(F.col("updated_at") > F.col("mark"))
        .drop("mark")
    )
