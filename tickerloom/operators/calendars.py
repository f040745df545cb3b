"""The trading calendar."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import is_weekend, to_jalali
from tickerloom.functions.sql import with_columns, literal, to_aliased_columns
from tickerloom.settings import Study


def date_range_sql(start: date, end: date, date_expr: str = "date") -> str:
    """Return a SQL predicate for ``start`` to ``end`` inclusive that can be pushed down to Parquet scans."""
    return f"({date_expr} >= {literal(start)} AND {date_expr} <= {literal(end)})"


def build_calendar(holidays_df: DataFrame, study: Study) -> DataFrame:
    """Build one row per day of the study range, with its Jalali date, closure flags and, if open, its session index."""
    days = f"sequence({literal(study.start)}, {literal(study.end)})"
    holiday_set_df = holidays_df.filter(date_range_sql(study.start, study.end)).agg(
        *to_aliased_columns(holidays="collect_set(date)")
    )
    is_open = (
        f"NOT ({is_weekend('day', study.weekend)} OR array_contains(holidays, day))"
    )
    sessions_df = with_columns(
        holiday_set_df, sessions=f"filter({days}, day -> {is_open})"
    )
    return sessions_df.selectExpr("*", f"explode({days}) AS date").selectExpr(
        "date",
        f"{to_jalali('date')} AS j_date",
        f"{is_weekend('date', study.weekend)} AS is_weekend",
        "array_contains(holidays, date) AS is_holiday",
        "array_contains(sessions, date) AS is_session",
        "int(nullif(array_position(sessions, date), 0) - 1) AS session_idx",
    )


def flag_closed_days(
    df: DataFrame, holidays_df: DataFrame, weekend: Sequence[int]
) -> DataFrame:
    """Add ``is_closed`` for any ``date``, inside the study range or not; null where the date is null."""
    # At most one row per date, so the broadcast size does not depend on the number of tickers.
    holiday_dates_df = F.broadcast(holidays_df.selectExpr("date AS holiday").distinct())
    joined_df = df.join(holiday_dates_df, F.expr("date = holiday"), "left")
    return with_columns(
        joined_df, is_closed=f"{is_weekend('date', weekend)} OR holiday IS NOT NULL"
    ).drop("holiday")


@dataclass(frozen=True)
class Sessions:
    """The trading days in a date range, in ascending order.

    There are only about 250 per year regardless of the number of tickers. Query plans therefore embed them as
    constant arrays, and convert between dates and session indices with an array lookup instead of a join.
    """

    dates: tuple[date, ...]

    @staticmethod
    def of(trading_days_df: DataFrame) -> "Sessions":
        """Collect the sessions from a DataFrame with one row per ``date``."""
        return Sessions(
            tuple(sorted(day for (day,) in trading_days_df.select("date").collect()))
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per session ``date``."""
        return spark.sql(
            f"SELECT {self.date_of('number')} AS date FROM explode({self.numbers()}) AS sessions(number)"
        )

    def __len__(self) -> int:
        return len(self.dates)

    def last(self, count: int) -> "Sessions":
        """Return the last ``count`` sessions, reindexed from 0."""
        return Sessions(self.dates[-count:])

    def includes(self, date_expr: str = "date") -> str:
        """Return a SQL predicate that is true if the date is a session."""
        return f"({date_range_sql(*self._span, date_expr)} AND {self.number_of(date_expr)} IS NOT NULL)"

    def number_of(self, date_expr: str = "date") -> str:
        """Return SQL for the date's zero-based session index, or null if it is not a session."""
        start, end = self._span
        idx_by_date = {session: idx for idx, session in enumerate(self.dates)}
        idx_by_offset = [
            idx_by_date.get(start + timedelta(offset))
            for offset in range((end - start).days + 1)
        ]
        return f"get({_int_array_sql(idx_by_offset)}, datediff({date_expr}, {literal(start)}))"

    def date_of(self, session_idx: str) -> str:
        """Return SQL for the date at a session index, or null if the index is out of range."""
        start, _ = self._span
        offsets = [(session - start).days for session in self.dates]
        return (
            f"date_add({literal(start)}, get({_int_array_sql(offsets)}, {session_idx}))"
        )

    def numbers(self) -> str:
        """Return SQL for the array of all session indices."""
        return _int_array_sql(list(range(len(self))))

    @property
    def _span(self) -> tuple[date, date]:
        placeholder_date = date(1970, 1, 1)
        return (
            (self.dates[0], self.dates[-1])
            if self.dates
            else (placeholder_date, placeholder_date)
        )


def _int_array_sql(values: list[int | None]) -> str:
    # Spark folds this into one constant, without parsing and analysing each element as an expression.
    return f"from_json('{json.dumps(values, separators=(',', ':'))}', 'array<int>')"
