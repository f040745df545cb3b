"""Investor flow jobs."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.columns import FLOW_MEASURES, TICKER_DATE_KEYS
from tickerloom.concurrency import run_concurrently
from tickerloom.functions.dates import parse_date, to_jalali
from tickerloom.functions.sql import with_columns
from tickerloom.operators.calendars import flag_closed_days
from tickerloom.operators.flows import (
    get_latest_flows,
    dated_flows,
    find_invalid_date_flows,
)
from tickerloom.operators.universes import filter_to_tickers
from tickerloom.plans.market import Market
from tickerloom.settings import Study
from tickerloom.sources.outputs import OutputFolder
from tickerloom.sources.tables import HOLIDAYS, INVESTOR_FLOWS


def ingest_flows(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each listed ticker's full flow history, deduplicated to one row per day and bucketed by ticker.

    Deliveries with an invalid date are written to ``rejected_flows`` with their raw text.
    """
    market = Market(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    raw_flows = market.read(INVESTOR_FLOWS)
    latest_flows = filter_to_tickers(
        get_latest_flows(market.mostly_listed(dated_flows(raw_flows))), market.listed
    )
    flows = latest_flows.selectExpr(
        *TICKER_DATE_KEYS, "flow_id", *FLOW_MEASURES
    ).repartition("ticker")
    stored, _ = run_concurrently(
        spark,
        lambda: output.save_series("flows", flows, market.buckets(INVESTOR_FLOWS)),
        lambda: output.save("rejected_flows", find_invalid_date_flows(raw_flows)),
    )
    return stored


def flow_features(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = Study(),
    output_dir: str | None = None
) -> DataFrame:
    """Write the flow measures as gap-filled z-scores per ticker and session. Tickers without flows are skipped."""
    market = Market(spark, data_dir, study)
    features = market.flow_features
    return OutputFolder(spark, output_dir).save_series(
        "flow_features", features, market.buckets(INVESTOR_FLOWS)
    )


def jalali_flow_dates(
    spark: SparkSession, data_dir: str, *, study: Study = Study()
) -> DataFrame:
    """Parse each flow delivery's date string into Gregorian and Jalali dates, and flag non-trading days."""
    market = Market(spark, data_dir, study)
    deliveries = (
        market.read(INVESTOR_FLOWS)
        .selectExpr("flow_id", "date AS date_text")
        .distinct()
    )
    with_dates = with_columns(
        with_columns(deliveries, date=parse_date("date_text")), j_date=to_jalali("date")
    )
    return flag_closed_days(with_dates, market.read(HOLIDAYS), study.weekend)
