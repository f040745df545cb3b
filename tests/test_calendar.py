from datetime import date, timedelta

import pytest

from tests.compare import column
from tickerloom import Study
from tickerloom.functions.dates import LEAP_YEARS, from_jalali, parse_date, to_jalali
from tickerloom.operators.calendars import Sessions, build_calendar


def test_sessions_exclude_weekends_and_holidays(spark):
    holidays = spark.createDataFrame(
        [(date(2022, 6, 4),), (date(2022, 6, 5),), (date(2022, 6, 5),)], "date date"
    )
    calendar = build_calendar(holidays, Study(date(2022, 6, 1), date(2022, 6, 8)))
    assert column(calendar, "session_idx") == [0, None, None, None, None, 1, 2, 3]


@pytest.mark.parametrize(
    ("weekend", "open_days"),
    [((5, 6), [1, 2, 3, 6]), ((), [1, 2, 3, 4, 5, 6]), (range(7), [])],
)
def test_weekend_is_configurable(spark, weekend, open_days):
    study = Study(date(2022, 6, 1), date(2022, 6, 6), tuple(weekend))
    calendar = build_calendar(spark.createDataFrame([], "date date"), study)
    sessions = Sessions.of(calendar.filter("is_session"))
    assert [day.day for day in sessions.dates] == open_days
    assert calendar.filter(f"NOT session_idx <=> {sessions.number_of()}").isEmpty()
    assert calendar.filter(
        f"is_session AND NOT date <=> {sessions.date_of('session_idx')}"
    ).isEmpty()


@pytest.mark.parametrize(
    "settings",
    [
        {"start": date(2024, 1, 1)},
        {"weekend": (7,)},
        {"label_method": 4},
        {"index_codes": ("CWI", "CWI")},
    ],
)
def test_invalid_study_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        Study(**settings)


def test_jalali_conversion_matches_reference_calendar_and_round_trips(spark):
    jalali_dates = [
        f"{year}-{month:02}-{day:02}"
        for year in range(1278, 1480)
        for month in range(1, 13)
        for day in range(
            1,
            1
            + (
                31
                if month <= 6
                else 30 if month <= 11 or year % 33 in LEAP_YEARS else 29
            ),
        )
    ]
    start_date = date(2023, 3, 21) - timedelta(jalali_dates.index("1402-01-01"))
    dates_df = spark.range(len(jalali_dates)).selectExpr(
        f"date_add(DATE '{start_date}', int(id)) AS date"
    )
    converted_df = dates_df.selectExpr("date", f"{to_jalali('date')} AS j_date")
    assert column(converted_df, "j_date") == jalali_dates
    assert converted_df.filter(f"NOT date <=> {from_jalali('j_date')}").isEmpty()


@pytest.mark.parametrize(
    ("parse", "expected"),
    [
        (parse_date, {"2023-3-5": date(2023, 3, 5), "2024-02-29": date(2024, 2, 29)}),
        (
            from_jalali,
            {"1402-2-31": date(2023, 5, 21), "1403-12-30": date(2025, 3, 20)},
        ),
        (
            parse_date,
            dict.fromkeys(
                [
                    "2023-02-29",
                    "2023/03/05",
                    "2023-03-05\n",
                    "2100-01-01",
                    "2023-03",
                    "",
                    None,
                ]
            ),
        ),
        (
            from_jalali,
            dict.fromkeys(
                [
                    "1402-12-30",
                    "1402-07-31",
                    "1402-0-1",
                    "1402-13-01",
                    " 1402-01-01",
                    "x",
                    None,
                ]
            ),
        ),
    ],
)
def test_parses_only_valid_dates_in_expected_format(spark, parse, expected):
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(df.selectExpr("text", parse("text")).collect()) == expected
