"""Ticker lists ("universes") and their members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.sql import struct
from tickerloom.operators.bloom import bloom_semi_join
from tickerloom.operators.skew import input_bytes

MIN_FILTERED_BYTES = 32 * 2**20
MAX_SOUGHT_TICKERS = 1000

# A universe's distinct entries in file order. Only surrounding whitespace is trimmed; tickers otherwise match exactly.
_ENTRIES = r"array_distinct(array_remove(transform(split(content, ','), entry -> btrim(entry, ' \t\r\n')), ''))"


def parse_list_members(lists: DataFrame) -> DataFrame:
    """Explode ticker lists into one row per universe and member.

    ``position`` is the member's index in the file, ``axis_position`` its index in code-point order (the order of model
    arrays), and ``members`` the size of its universe. Each universe is one input row, so no shuffle is needed.
    """
    entries = lists.selectExpr("universe_id", f"{_ENTRIES} AS entries")
    with_size = entries.selectExpr("*", "bigint(size(entries)) AS members")
    sorted_entries = f"sort_array(transform(entries, (entry, place) -> {struct(ticker='entry', position='place')}))"
    exploded = with_size.selectExpr(
        "universe_id",
        "members",
        f"posexplode({sorted_entries}) AS (axis_position, member)",
    )
    return exploded.selectExpr(
        "universe_id", "member.ticker", "member.position", "axis_position", "members"
    )


def list_sizes(lists: DataFrame) -> DataFrame:
    """Count the ``members`` of every universe, including empty ones."""
    return lists.selectExpr(
        "universe_id", f"bigint(coalesce(array_size({_ENTRIES}), 0)) AS members"
    )


def listed_tickers(lists: DataFrame) -> DataFrame:
    """Return the distinct tickers across all universes."""
    return lists.selectExpr(f"explode({_ENTRIES}) AS ticker").distinct()


def filter_to_tickers(rows: DataFrame, tickers: DataFrame) -> DataFrame:
    """Filter ``rows`` to the given tickers, which must be distinct.

    The inner join is deliberate. Spark would push a semi-join below the deduplication of deliveries and shuffle the
    raw log by ticker, causing skew: all deliveries of the most frequently polled ticker would go to one task.
    """
    return rows.join(tickers, "ticker")


def prefilter_by_tickers(log: DataFrame, tickers: DataFrame) -> DataFrame:
    """Drop nearly all other tickers' deliveries with a Bloom filter, ahead of any shuffle and ``filter_to_tickers``.

    Works for any number of tickers. A small log is returned unchanged, as shuffling it is cheaper than building the
    filter.
    """
    return (
        bloom_semi_join(log, tickers, "ticker")
        if input_bytes(log) >= MIN_FILTERED_BYTES
        else log
    )


def push_down_ticker_filter(stored: DataFrame, tickers: DataFrame) -> DataFrame:
    """Prefilter like ``prefilter_by_tickers`` for an update, which usually touches a few tickers of a large table.

    Up to ``MAX_SOUGHT_TICKERS`` tickers are pushed down to the scan as an IN predicate, so Parquet's Bloom filters,
    dictionaries and page indexes can skip the rest. With no tickers, nothing is read. Larger sets fall back to the
    Bloom semi-join.
    """
    # Drop nulls: they match nothing but would disable Parquet data skipping.
    ticker_names = [
        ticker
        for (ticker,) in tickers.select("ticker").dropna().take(MAX_SOUGHT_TICKERS + 1)
    ]
    if len(ticker_names) > MAX_SOUGHT_TICKERS:
        return bloom_semi_join(stored, tickers, "ticker")
    return stored.filter(F.col("ticker").isin(ticker_names))


def sample_members(members: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` members per universe, numbered by ``draw_no``. Deterministic for a given seed."""
    if size < 1:
        raise ValueError(f"the sample size must be at least 1, got {size}")
    sort_key = f"xxhash64({int(seed)}L, universe_id, ticker)"
    ranked = members.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY universe_id ORDER BY {sort_key}, ticker) AS draw_no",
    )
    return ranked.filter(f"draw_no <= {size}")
