"""Strict date parsing and conversion between the Gregorian and Jalali (Solar Hijri) calendars.

Jalali dates are stored as strings because Spark's date type cannot represent dates such as 1402-02-31. Conversion uses
the arithmetic calendar: six months of 31 days, five of 30 and one of 29, with 8 leap days per 33-year cycle.
"""

from collections.abc import Sequence

GREGORIAN_DATE_PATTERN = r"\A(19|20)[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}\z"
JALALI_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Leap years in the 33-year cycle (their last month has 30 days), and the cycle length in days.
LEAP_YEARS = (1, 5, 9, 13, 17, 22, 26, 30)
CYCLE_DAYS = 33 * 365 + len(LEAP_YEARS)
# Days from Jalali 0001-01-01 to the Unix epoch, and total days in the six 31-day months.
DAYS_BEFORE_1970 = 492_268
LONG_MONTH_DAYS = 6 * 31


def matches_date_format(text: str) -> str:
    """Check that the entire string matches ``year-month-day`` for years 1900 to 2099, with optional zero padding."""
    return f"{text} RLIKE r'{GREGORIAN_DATE_PATTERN}'"


def parse_date(text: str) -> str:
    """Parse a Gregorian date string, returning null if it is malformed or the date does not exist."""
    return f"CASE WHEN {matches_date_format(text)} THEN try_cast({text} AS date) END"


def is_weekend(date_expr: str, weekend_days: Sequence[int]) -> str:
    """Check whether the date falls on one of ``weekend_days``, where Monday is 0."""
    return f"array_contains(cast(array({', '.join(str(int(d)) for d in weekend_days)}) AS array<int>), weekday({date_expr}))"


def to_jalali(date_expr: str) -> str:
    """Convert a date to a zero-padded Jalali ``YYYY-MM-DD`` string."""
    # In units of 1/33 day, every year is CYCLE_DAYS long, so one division gives both the year and the day of year.
    scaled_days = f"(33L * (unix_date({date_expr}) + {DAYS_BEFORE_1970}L) + 3)"
    day_of_year = f"({scaled_days} % {CYCLE_DAYS} div 33)"
    month = f"IF({day_of_year} < {LONG_MONTH_DAYS}, {day_of_year} div 31, ({day_of_year} - 6) div 30) + 1"
    day_of_month = f"IF({day_of_year} < {LONG_MONTH_DAYS}, {day_of_year} % 31, ({day_of_year} - 6) % 30) + 1"
    return f"concat({scaled_days} div {CYCLE_DAYS} + 1, '-', lpad({month}, 2, '0'), '-', lpad({day_of_month}, 2, '0'))"


def from_jalali(text: str) -> str:
    """Parse a Jalali ``year-month-day`` string, returning null if it is malformed or the date does not exist."""
    year, month, day = (
        f"try_cast(split_part({text}, '-', {position}) AS int)"
        for position in (1, 2, 3)
    )
    days_in_month = f"CASE WHEN {month} <= 6 THEN 31 WHEN {month} <= 11 OR {year} % 33 IN {LEAP_YEARS} THEN 30 ELSE 29 END"
    is_valid = f"{text} RLIKE r'{JALALI_DATE_PATTERN}' AND {month} BETWEEN 1 AND 12 AND {day} BETWEEN 1 AND {days_in_month}"
    days_before_year = f"365 * ({year} - 1) + (8 * {year} + 21) div 33"
    days_before_month = f"30 * ({month} - 1) + least({month} - 1, 6)"
    epoch_days = (
        f"{days_before_year} + {days_before_month} + {day} - 1 - {DAYS_BEFORE_1970}"
    )
    return f"CASE WHEN {is_valid} THEN date_from_unix_date(int({epoch_days})) END"
