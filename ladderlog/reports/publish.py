"""Format the dashboard reports for display and write them to Parquet."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.functions.labels import GREEN, PROGRESS_SYMBOLS, RED
from ladderlog.operators.columns import drop_unnamed_columns
from ladderlog.reports import dashboard
from ladderlog.schemas import LEAGUE_KEY

# Maps column names to dashboard headers. Unlisted columns keep their names.
DISPLAY_HEADERS = {
    "event_total": "GW Points",
    "last_rank": "Last GW Rank",
    "rank": "Rank",
    "rank_sort": "Rank Sort",
    "total": "Total Points",
    "entry_name": "Team",
    "player_name": "Manager",
    "updated_at": "update",
    "best_gw": "Best GW",
    "total_green": PROGRESS_SYMBOLS[GREEN],
    "total_red": PROGRESS_SYMBOLS[RED],
    "progress_points": "Progress Points",
}


def format_for_display(
    report_df: DataFrame, sort_columns: list[str], hidden_columns: list[str]
) -> DataFrame:
    """Sort by league and `sort_columns`, drop `hidden_columns` and apply the display headers."""
    display_df = (
        drop_unnamed_columns(report_df)
        .orderBy(*LEAGUE_KEY, *sort_columns)
        .drop(*hidden_columns)
    )
    return display_df.withColumnsRenamed(DISPLAY_HEADERS)


def publish_reports(
    log: DataFrame, gameweeks_df: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite one Parquet directory per report and return statistics for each written column.

    A DataFrame keeps the file list it was created with, so all reports use the same snapshot of the
    tables. `gameweeks_df` is read several times and should be the stored gameweek table.
    """
    reports = {
        "last_update": format_for_display(dashboard.last_update(log), [], []),
        "team_summary": format_for_display(
            dashboard.team_summary(gameweeks_df), ["position"], ["league_entry"]
        ),
        "latest_standings": format_for_display(
            dashboard.latest_standings(gameweeks_df), ["position"], ["gameweek"]
        ),
        "standings_history": format_for_display(
            dashboard.standings_history(gameweeks_df),
            ["display_position"],
            ["display_position"],
        ),
    }
    stats_dfs = []
    for name, report_df in reports.items():
        report_df.write.parquet(f"{output_dir}/{name}", mode="overwrite")
        stats_dfs.append(
            _list_columns(name, log.sparkSession.read.parquet(f"{output_dir}/{name}"))
        )
    return reduce(DataFrame.unionByName, stats_dfs)


def _list_columns(report_name: str, report_df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(report_name).alias("report"),
            F.lit(column_no).cast("long").alias("column_no"),
            F.lit(header).alias("header"),
            F.count("*").alias("report_rows"),
            F.count(report_df[header]).alias("filled_rows"),
        )
        for column_no, header in enumerate(report_df.columns, start=1)
    ]
    return report_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
