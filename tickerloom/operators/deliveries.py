"""Deduplicate landing logs, where a record may be redelivered or corrected many times, keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.columns import TICKER_DATE_KEYS
from tickerloom.functions.numbers import finite_or_null
from tickerloom.operators.universes import MAX_SOUGHT_TICKERS

SKEW_THRESHOLD_ROWS = 20_000


def get_latest_records(
    log_df: DataFrame, keys: Sequence[str], recency_columns: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as determined by ``recency_columns``.

    Spark plans a filter on the first row number as a window group limit before the shuffle. Each task therefore emits
    one row per key, even for a key with millions of duplicates, and only the columns used downstream are read.
    """
    order_by = ", ".join(f"{column} DESC" for column in recency_columns)
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    return (
        log_df.selectExpr("*", f"{rank} AS recency_rank")
        .filter("recency_rank = 1")
        .drop("recency_rank")
    )


def repartition_by_ticker(
    log_df: DataFrame, recency_columns: Sequence[str]
) -> DataFrame:
    """Repartition by ticker so that ``get_latest_records`` by ticker and date and all per-ticker windows share a shuffle.

    Skewed tickers would overload their tasks, so they are deduplicated first, in a shuffle by ticker and date. If more
    than ``MAX_SOUGHT_TICKERS`` are skewed, the whole log is deduplicated. Skew detection eagerly scans the log's keys.
    """
    skewed_counts_df = (
        log_df.filter("ticker IS NOT NULL")
        .groupBy("ticker")
        .count()
        .filter(f"count >= {SKEW_THRESHOLD_ROWS}")
    )
    if not (
        skewed_tickers := [
            row.ticker for row in skewed_counts_df.take(MAX_SOUGHT_TICKERS + 1)
        ]
    ):
        return log_df.repartition("ticker")
    is_skewed = (
        F.col("ticker").isin(skewed_tickers) | F.isnull("ticker")
        if len(skewed_tickers) <= MAX_SOUGHT_TICKERS
        else F.lit(True)
    )
    return (
        log_df.filter(~is_skewed)
        .union(
            get_latest_records(
                log_df.filter(is_skewed), TICKER_DATE_KEYS, recency_columns
            )
        )
        .repartition("ticker")
    )


def without_nan(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every double column, since Spark treats NaN as greater than any price."""
    return rows.selectExpr(
        *(
            f"{finite_or_null(name)} AS {name}" if dtype == "double" else name
            for name, dtype in rows.dtypes
        )
    )
