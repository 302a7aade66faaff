"""The season calendar, which maps timestamps to gameweeks."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlog.functions import ColumnOrName, to_column
from ladderlog.functions.times import from_micros, add_elapsed_time, to_micros, utc_day

# Up to this many deadlines, a search unrolled into nested IFs still compiles into one fast method.
_MAX_BRANCHES = 64
# Scores keep increasing for this long after a deadline, while the matches are played.
GAMEWEEK_PLAY_DURATION = timedelta(days=2)

TimeRange = tuple[datetime, datetime | None]


class CalendarError(ValueError):
    """Raised when there is no usable calendar for building a gameweek table."""


@dataclass(frozen=True)
class Calendar:
    """Deadlines keyed by gameweek number.

    A timestamp belongs to the gameweek with the latest deadline at or before it, with ties going
    to the highest number. Timestamps before the first deadline have no gameweek, and the last
    gameweek is open-ended. The calendar is small enough to inline in expressions, avoiding a join.
    """

    deadlines: dict[int, datetime]

    def __post_init__(self) -> None:
        if not self.deadlines:
            raise CalendarError("no usable calendar: there are no gameweeks")

    @classmethod
    def from_frame(cls, deadlines: DataFrame) -> Self:
        """Build a calendar from a DataFrame of `gameweek_no` and `deadline_time`."""
        pairs = deadlines.select("gameweek_no", F.unix_micros("deadline_time"))
        return cls({number: from_micros(micros) for number, micros in pairs.collect()})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the calendar to a DataFrame; the inverse of `from_frame`."""
        pairs = F.explode(self._deadline_map()).alias("gameweek_no", "deadline_time")
        return spark.range(1, numPartitions=1).select(pairs)

    @property
    def numbers(self) -> list[int]:
        return sorted(self.deadlines)

    @property
    def start(self) -> datetime:
        return min(self.deadlines.values())

    @property
    def spans(self) -> dict[int, TimeRange]:
        """The half-open time range of each non-empty gameweek, in chronological order."""
        gameweek_by_deadline = {
            self.deadlines[number]: number for number in self.numbers
        }
        starts = sorted(gameweek_by_deadline)
        return {
            gameweek_by_deadline[start]: (start, end)
            for start, end in zip(starts, [*starts[1:], None])
        }

    def changed_gameweeks(self, other: Self) -> list[int]:
        """Return the gameweeks whose time ranges differ between the two calendars."""
        spans, other_spans = self.spans, other.spans
        return sorted(
            number
            for number in spans | other_spans
            if spans.get(number) != other_spans.get(number)
        )

    def gameweek_of(self, timestamp_col: str) -> Column:
        """Return the gameweek number for a timestamp column, or null before the season starts."""
        return F.when(
            F.col(timestamp_col) >= self.start, self._gameweek_in_season(timestamp_col)
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `updated_at` is in the season and add `gameweek_no`."""
        in_season = df.filter(F.col("updated_at") >= self.start)
        return in_season.withColumn(
            "gameweek_no", self._gameweek_in_season("updated_at")
        )

    def number_array(self) -> Column:
        """Return an array literal of all gameweek numbers in ascending order."""
        numbers_sql = ", ".join(f"{number}L" for number in self.numbers)
        return F.expr(f"array({numbers_sql})")

    def index_of(self, number: ColumnOrName) -> Column:
        """Return a gameweek's 1-based index in `number_array`. Unlike numbers, indices have no gaps."""
        return F.array_position(self.number_array(), to_column(number)).cast("int")

    def deadline_of(self, number: ColumnOrName) -> Column:
        """Return a gameweek's deadline, which is its start time."""
        return self._deadline_map()[to_column(number)]

    def final_from(self, number: ColumnOrName) -> Column:
        """Return the time from which a gameweek's polled scores are final, barring corrections."""
        return add_elapsed_time(self.deadline_of(number), GAMEWEEK_PLAY_DURATION)

    def month_of(self, number: ColumnOrName) -> Column:
        """Return the first day of the UTC month containing a gameweek's deadline."""
        return F.trunc(utc_day(self.deadline_of(number)), "month")

    def _deadline_map(self) -> Column:
        pairs = (
            f"{number}L, {self._deadline_literal(number)}" for number in self.numbers
        )
        return F.expr(f"map({', '.join(pairs)})")

    def _gameweek_in_season(self, timestamp_col: str) -> Column:
        """Build a binary search over the deadlines, as a SQL string so it needs only one JVM call."""

        def build_branch_search(numbers: list[int]) -> str:
            if len(numbers) == 1:
                return f"{numbers[0]}L"
            middle = len(numbers) // 2
            is_earlier = (
                f"`{timestamp_col}` < {self._deadline_literal(numbers[middle])}"
            )
            return f"IF({is_earlier}, {build_branch_search(numbers[:middle])}, {build_branch_search(numbers[middle:])})"

        def build_array_search(numbers: list[int]) -> str:
            starts = ", ".join(map(self._deadline_literal, numbers))
            steps = ", ".join(
                str(1 << bit) for bit in reversed(range(len(numbers).bit_length()))
            )
            increment = f"IF(get(array({starts}), _place + _step) <= `{timestamp_col}`, _step, 0)"
            index = (
                f"aggregate(array({steps}), 0, (_place, _step) -> _place + {increment})"
            )
            return (
                f"get(array({', '.join(f'{number}L' for number in numbers)}), {index})"
            )

        ordered_numbers = list(self.spans)
        return F.expr(
            build_branch_search(ordered_numbers)
            if len(ordered_numbers) <= _MAX_BRANCHES
            else build_array_search(ordered_numbers)
        )

    def _deadline_literal(self, number: int) -> str:
        return f"timestamp_micros({to_micros(self.deadlines[number])})"
