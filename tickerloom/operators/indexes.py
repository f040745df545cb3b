"""Market index bars and features, and operators that combine them with stock data.

There is at most one row per index code and day in the study range, regardless of the number of tickers, so index
features are small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.columns import INDEX_RECENCY_COLUMNS, OHLC, RATE_COLUMNS
from tickerloom.functions.dates import from_jalali, to_jalali
from tickerloom.functions.sql import with_columns, literal, to_aliased_columns
from tickerloom.functions.windows import zscore
from tickerloom.operators import labels
from tickerloom.operators.calendars import date_range_sql
from tickerloom.operators.deliveries import get_latest_records, without_nan
from tickerloom.operators.features import with_rates
from tickerloom.settings import Study

# The exchange's names for its overall, equal-weight and second-market indexes. Other indexes fall back to their code.
INDEX_NAMES = {"CWI": "شاخص کل", "EWI": "شاخص کل هم‌وزن", "MKT2I": "شاخص بازار دوم"}

BY_INDEX = ("index_code",)


def get_latest_index_bars(raw_bars: DataFrame, study: Study) -> DataFrame:
    """Return the latest bar for each index and day in the study, with a Gregorian ``date`` and the index name."""
    filtered_df = _with_dates(raw_bars, study.index_codes).filter(
        date_range_sql(study.start, study.end)
    )
    name_cases = " ".join(
        f"WHEN {literal(code)} THEN {literal(name)}"
        for code, name in INDEX_NAMES.items()
    )
    return without_nan(
        get_latest_records(filtered_df, ("index_code", "date"), INDEX_RECENCY_COLUMNS)
    ).selectExpr(
        "index_code",
        "date",
        f"{to_jalali('date')} AS j_date",
        f"CASE index_code {name_cases} ELSE index_code END AS ticker",
        *OHLC,
        "adj_close",
        "volume",
    )


def find_invalid_date_index_bars(
    raw_bars: DataFrame, index_codes: Sequence[str]
) -> DataFrame:
    """Return the given indexes' records that have a missing or invalid Jalali date, with a ``reason``."""
    rejected_df = _with_dates(raw_bars, index_codes).filter("date IS NULL").drop("date")
    return with_columns(
        rejected_df, reason="IF(j_date IS NULL, 'missing date', 'invalid Jalali date')"
    )


def _with_dates(raw_bars: DataFrame, index_codes: Sequence[str]) -> DataFrame:
    return with_columns(
        raw_bars.filter(F.col("index_code").isin(*index_codes)),
        date=from_jalali("j_date"),
    )


def derive_index_features(bars: DataFrame) -> DataFrame:
    """Compute rates against the previous close, scaled volume and two labels, then drop incomplete rows without filling."""
    rates_df = with_rates(
        with_columns(bars, volume_rate=zscore("volume", BY_INDEX)), "close", BY_INDEX
    )
    labelled_df = labels.by_moving_average(
        rates_df, "label", labels.INDEX_AVERAGE_WIDTH, BY_INDEX
    )
    labelled_df = labels.by_next_return(labelled_df, "label_next", BY_INDEX)
    features = labelled_df.select(
        "index_code",
        "date",
        "j_date",
        "volume",
        *RATE_COLUMNS,
        "volume_rate",
        "label",
        "label_next",
    )
    return features.dropna()


def join_index_features(
    stocks: DataFrame, index_features: DataFrame, index_codes: Sequence[str]
) -> DataFrame:
    """Add each index's volume, rates and label as ``<column>_<code>``. Dates missing from any index are dropped."""
    pivot_exprs = {
        f"{column}_{code.lower()}": f"max({column}) FILTER (WHERE index_code = {literal(code)})"
        for code in index_codes
        for column in ("volume", *RATE_COLUMNS, "label")
    }
    pivoted_df = (
        index_features.groupBy("date").agg(*to_aliased_columns(**pivot_exprs)).dropna()
    )
    return stocks.join(F.broadcast(pivoted_df), "date").select(
        *stocks.columns, *pivot_exprs
    )


def union_stocks_and_indexes(
    stock_features: DataFrame, index_features: DataFrame
) -> DataFrame:
    """Union stock and index series, with ``kind`` identifying the source. Stock-only columns are null for indexes."""
    common_columns = ("volume", *RATE_COLUMNS, "volume_rate", "label")
    stocks = stock_features.selectExpr(
        "'stock' AS kind",
        "ticker AS series",
        "date",
        "j_date",
        "close",
        "smooth_close",
        *common_columns,
    )
    indexes = index_features.selectExpr(
        "'index' AS kind", "index_code AS series", "date", "j_date", *common_columns
    )
    return stocks.unionByName(indexes, allowMissingColumns=True)


def compute_index_sensitivity(
    stock_features: DataFrame, index_features: DataFrame
) -> DataFrame:
    """Compute beta, correlation and label agreement for each ticker and index, excluding gap-filled sessions."""
    traded_df = stock_features.filter("NOT is_filled AND earning_rate IS NOT NULL")
    stocks = traded_df.selectExpr(
        "ticker", "date", "earning_rate AS stock_rate", "label"
    )
    indexes = index_features.selectExpr(
        "index_code", "date", "earning_rate AS index_rate", "label AS index_label"
    )
    index_has_variance = "min(index_rate) < max(index_rate)"
    stock_has_variance = "min(stock_rate) < max(stock_rate)"
    covariance = "covar_pop(stock_rate, index_rate)"
    stddev_product = "stddev_pop(stock_rate) * stddev_pop(index_rate)"
    aggregations = to_aliased_columns(
        sessions="count(*)",
        beta=f"CASE WHEN {index_has_variance} THEN try_divide({covariance}, var_pop(index_rate)) END",
        correlation=f"CASE WHEN {index_has_variance} AND {stock_has_variance} THEN try_divide({covariance}, {stddev_product}) END",
        label_agreement="count_if(label = index_label) / count(*)",
    )
    return (
        stocks.join(F.broadcast(indexes), "date")
        .groupBy("ticker", "index_code")
        .agg(*aggregations)
    )
