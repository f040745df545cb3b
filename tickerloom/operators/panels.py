"""Panel data: the time series of a universe's members on their common dates.

A popular ticker belongs to nearly every universe, so to avoid skew these hot keys are never joined on ticker alone.
Grouping members by universe is safe: each universe comes from a single input row, which bounds the group size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.columns import MEMBER_KEYS, TICKER_DATE_KEYS
from tickerloom.functions.sql import with_columns, to_aliased_columns
from tickerloom.operators.calendars import Sessions
from tickerloom.operators.skew import hot_key_left_join, repartition_for_parallelism
from tickerloom.operators.universes import MAX_SOUGHT_TICKERS

HOT_TICKER_MIN_LISTS = 500


def with_coverage(members: DataFrame, bars: DataFrame, flows: DataFrame) -> DataFrame:
    """Add ``has_bars`` and ``has_flows``: whether the member's ticker occurs in each of the two tables."""
    feed_tickers_df = bars.selectExpr("ticker", "true AS is_bar").unionByName(
        flows.selectExpr("ticker", "false AS is_bar")
    )
    coverage_df = feed_tickers_df.groupBy("ticker").agg(
        *to_aliased_columns(has_bars="bool_or(is_bar)", has_flows="bool_or(NOT is_bar)")
    )
    return hot_key_left_join(members, coverage_df, "ticker", "universe_id").fillna(
        False, ["has_bars", "has_flows"]
    )


def filter_balanced_members(member_coverage: DataFrame) -> DataFrame:
    """Return the members of universes in which every member has both feeds.

    After gap filling, a ticker has either every session or none, so these universes keep every date and all others
    keep none. The check therefore needs only one row per member instead of one per member and date.
    """
    flagged_df = with_columns(
        member_coverage,
        is_balanced="bool_and(has_bars AND has_flows) OVER (PARTITION BY universe_id)",
    )
    return flagged_df.filter("is_balanced").drop("is_balanced", "has_bars", "has_flows")


def describe_panels(
    universe_sizes: DataFrame, member_coverage: DataFrame, sessions: Sessions
) -> DataFrame:
    """Return each universe's panel dimensions before balancing, and the members that lack bars or flows."""
    coverage_df = member_coverage.groupBy("universe_id").agg(
        *to_aliased_columns(
            tickers="count_if(has_bars AND has_flows)",
            missing_bars="sort_array(collect_list(ticker) FILTER (WHERE NOT has_bars))",
            missing_flows="sort_array(collect_list(ticker) FILTER (WHERE NOT has_flows))",
        )
    )
    all_universes_df = universe_sizes.join(coverage_df, "universe_id", "left").fillna(
        0, ["tickers"]
    )
    return all_universes_df.selectExpr(
        "universe_id",
        "members",
        "tickers",
        f"IF(tickers > 0, {len(sessions)}L, 0L) AS dates",
        f"tickers * {len(sessions)} AS row_count",
        "coalesce(missing_bars, array()) AS missing_bars",
        "coalesce(missing_flows, array()) AS missing_flows",
        "tickers > 0 AND tickers = members AS is_balanced",
    )


def join_member_series(
    members: DataFrame, series_df: DataFrame, sessions: Sessions
) -> DataFrame:
    """Join members to a table keyed by ticker and session, adding the session number as ``day_pos``."""
    repartitioned_df = repartition_for_parallelism(
        members, *MEMBER_KEYS, growth=len(sessions)
    )
    return lookup_panel_cells(
        repartitioned_df.selectExpr("*", f"explode({sessions.numbers()}) AS day_pos"),
        series_df,
        sessions,
    )


def join_bucketed_member_series(
    members: DataFrame, series_df: DataFrame, sessions: Sessions
) -> DataFrame:
    """Join members to a table bucketed by ticker, returning the matching rows with each member's ``universe_id``.

    Members are shuffled to match the bucketing, which avoids shuffling the wide rows. Only the rows of hot tickers,
    those in the most universes, are shuffled: ``join_member_series`` distributes their copies across many tasks.
    """
    counts_df = (
        members.groupBy("ticker").count().filter(f"count >= {HOT_TICKER_MIN_LISTS}")
    )
    hot_ticker_rows = counts_df.orderBy(F.desc("count"), "ticker").take(
        MAX_SOUGHT_TICKERS
    )
    is_hot_key = F.col("ticker").isin([row.ticker for row in hot_ticker_rows])
    columns = ("universe_id", *series_df.columns)
    hot_key_df = join_member_series(
        members.filter(is_hot_key), series_df.filter(is_hot_key), sessions
    )
    bucket_joined_df = series_df.join(
        members.filter(~is_hot_key).select(*MEMBER_KEYS).hint("shuffle_hash"), "ticker"
    )
    return bucket_joined_df.select(*columns).union(hot_key_df.select(*columns))


def lookup_panel_cells(
    keys_df: DataFrame, series_df: DataFrame, sessions: Sessions
) -> DataFrame:
    """Join rows with a ``ticker`` and a ``day_pos`` to a table keyed by ticker and session."""
    # Spark estimates the size of exploded rows from their much smaller source, and would broadcast them without the hint.
    return (
        with_columns(keys_df, date=sessions.date_of("day_pos"))
        .hint("merge")
        .join(series_df, list(TICKER_DATE_KEYS))
    )


def keep_common_dates(df: DataFrame) -> DataFrame:
    """Filter the output of ``join_member_series`` to dates on which every member of the universe has a row."""
    counted_df = with_columns(
        df, present="count(*) OVER (PARTITION BY universe_id, date)"
    )
    return counted_df.filter("present = members").drop("present")
