"""Ticker universe and trading calendar jobs."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.universes import sample_members
from tickerloom.plans.market import Market
from tickerloom.settings import Study


def read_universes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of every universe, with their positions in the file and in model arrays."""
    return Market(spark, data_dir).members.drop("members")


def sample_tickers(
    spark: SparkSession, data_dir: str, *, size: int = 10, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of each universe's members, for spot-checking predictions."""
    sampled = sample_members(Market(spark, data_dir).members, size, seed)
    return sampled.select(
        "universe_id", "draw_no", "members", "ticker", "axis_position"
    )


def trading_calendar(
    spark: SparkSession, data_dir: str, *, study: Study = Study()
) -> DataFrame:
    """Return every day in the study range, with its Jalali date, weekend and holiday flags, and session number."""
    return Market(spark, data_dir, study).calendar
