"""Data quality audits for ingestion coverage, invalid records and gap-filled sessions.

These read raw logs. Each first aggregates by ticker and date, which combines rows before the shuffle and reduces
skew by distributing the most frequently polled ticker across its dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.columns import BAR_RECENCY_COLUMNS, PRICE_COLUMNS, TICKER_DATE_KEYS
from tickerloom.functions.dates import to_jalali
from tickerloom.functions.numbers import finite_or_null, relative_change
from tickerloom.functions.sql import with_columns, to_aliased_columns
from tickerloom.functions.windows import lead, run_group_id
from tickerloom.operators.calendars import Sessions

# HyperLogLog sketches with 2**14 registers have a standard error of about 0.8%.
SKETCH_PRECISION = 14


def compute_daily_coverage(
    log_df: DataFrame, listed_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Count landed rows, distinct tickers, and present and missing listed tickers per calendar day."""
    ticker_days_df = log_df.groupBy(*TICKER_DATE_KEYS).agg(
        *to_aliased_columns(deliveries="count(*)")
    )
    flagged_df = ticker_days_df.join(
        with_columns(listed_df, is_listed="true"), "ticker", "left"
    )
    counts_df = flagged_df.groupBy("date").agg(
        *to_aliased_columns(
            landed_rows="sum(deliveries)",
            tickers="count(*)",
            listed_tickers="count(is_listed)",
        )
    )
    daily_df = (
        calendar_df.select("date", "is_session")
        .join(counts_df, "date", "left")
        .fillna(0)
    )
    return daily_df.withColumn(
        "missing_tickers",
        listed_df.selectExpr("count(*)").scalar() - F.col("listed_tickers"),
    )


def compute_monthly_coverage(log_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers and ticker-days per Jalali month, and over 'all' months.

    The overall estimates merge the monthly sketches, so the log is read once.
    """
    monthly_df = log_df.groupBy(
        *to_aliased_columns(j_month=f"left({to_jalali('date')}, 7)")
    ).agg(
        *to_aliased_columns(
            landed_rows="count(*)",
            tickers=f"hll_sketch_agg(xxhash64(ticker), {SKETCH_PRECISION})",
            ticker_days=f"hll_sketch_agg(xxhash64(ticker, date), {SKETCH_PRECISION})",
        )
    )
    agg_exprs = to_aliased_columns(
        landed_rows="sum(landed_rows)",
        tickers="hll_sketch_estimate(hll_union_agg(tickers))",
        ticker_days="hll_sketch_estimate(hll_union_agg(ticker_days))",
    )
    return (
        with_columns(monthly_df, j_month="explode(array(j_month, 'all'))")
        .groupBy("j_month")
        .agg(*agg_exprs)
    )


def audit_bars(
    log_df: DataFrame, listed_df: DataFrame, sessions: Sessions
) -> DataFrame:
    """Count each ticker's landed rows by outcome, and the quality check failures among its usable rows."""
    prices = [finite_or_null(price) for price in PRICE_COLUMNS]
    quality_checks = {
        "incomplete": " OR ".join(f"{value} IS NULL" for value in (*prices, "volume")),
        "nonpositive": f"least({', '.join(prices)}) <= 0",
        "inverted": f"{finite_or_null('high')} < {finite_or_null('low')}",
        "wrong_j_date": f"j_date IS DISTINCT FROM {to_jalali('date')}",
    }
    flagged_df = log_df.select(
        *TICKER_DATE_KEYS, *BAR_RECENCY_COLUMNS, *to_aliased_columns(**quality_checks)
    )
    versions_df = flagged_df.groupBy(flagged_df.columns).agg(
        *to_aliased_columns(copies="count(*)")
    )
    ticker_days_df = versions_df.groupBy(*TICKER_DATE_KEYS).agg(
        *to_aliased_columns(
            landed="sum(copies)",
            versions="count(*)",
            winner=f"max(struct({', '.join((*BAR_RECENCY_COLUMNS, *quality_checks))}))",
        )
    )
    agg_exprs = to_aliased_columns(
        landed_rows="sum(landed)",
        repeated="sum(landed - versions)",
        undated="sum(IF(date IS NULL, versions, 0))",
        off_session="sum(IF(date IS NOT NULL AND NOT is_session, versions, 0))",
        superseded="sum(IF(is_session, versions - 1, 0))",
        usable="count_if(is_session)",
        **{
            check: f"count_if(is_session AND winner.{check})"
            for check in quality_checks
        },
    )
    ticker_counts_df = (
        with_columns(ticker_days_df, is_session=sessions.includes())
        .groupBy("ticker")
        .agg(*agg_exprs)
    )
    joined_df = ticker_counts_df.join(
        with_columns(listed_df, listed="true"), "ticker", "left"
    )
    return joined_df.selectExpr(
        "ticker", "listed IS NOT NULL AS is_listed", *ticker_counts_df.columns[1:]
    )


def find_filled_runs(aligned_df: DataFrame) -> DataFrame:
    """Return each 'leading', 'trailing' or 'inner' run of gap-filled sessions, with the reopening return of inner runs."""
    with_run_ids_df = with_columns(
        aligned_df,
        bars_before=run_group_id("NOT is_filled"),
        next_date=lead("date"),
        next_open=lead("open"),
    )
    agg_exprs = to_aliased_columns(
        start_date="min(date)",
        end_date="max(date)",
        sessions="count(*)",
        kind="IF(bars_before = 0, 'leading', IF(bool_or(next_date IS NULL), 'trailing', 'inner'))",
        reopen_rate=f"CASE WHEN bars_before > 0 THEN max_by({relative_change('next_open', 'final_price')}, date) END",
    )
    return (
        with_run_ids_df.filter("is_filled")
        .groupBy("ticker", "bars_before")
        .agg(*agg_exprs)
        .drop("bars_before")
    )


def find_feed_mismatches(joined_df: DataFrame) -> DataFrame:
    """Return ticker-days where a feed is missing or the buy, sell and bar volumes differ, with the first ``issue``."""
    volumes_df = with_columns(
        joined_df,
        bar_volume="volume",
        buy_volume="individual_buy_vol + corporate_buy_vol",
        sell_volume="individual_sell_vol + corporate_sell_vol",
    )
    issue = """CASE
        WHEN flow_date IS NULL THEN 'no_flow'
        WHEN bar_date IS NULL THEN 'no_bar'
        WHEN bar_volume IS NULL OR buy_volume IS NULL OR sell_volume IS NULL THEN 'incomplete'
        WHEN buy_volume != sell_volume THEN 'unbalanced'
        WHEN buy_volume != bar_volume THEN 'volume_mismatch'
    END"""
    mismatches_df = with_columns(volumes_df, issue=issue).filter("issue IS NOT NULL")
    return mismatches_df.select(
        *TICKER_DATE_KEYS, "issue", "bar_volume", "buy_volume", "sell_volume"
    )
