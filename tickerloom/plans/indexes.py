"""Market index jobs."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.concurrency import run_concurrently
from tickerloom.operators import indexes
from tickerloom.plans.market import Market
from tickerloom.settings import Study
from tickerloom.sources.outputs import OutputFolder
from tickerloom.sources.tables import INDEX_BARS, INVESTOR_FLOWS, PRICE_BARS

_INDEX_BUCKETING = {"buckets": 8, "series": "index_code"}


def ingest_index_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = Study(),
    output_dir: str | None = None
) -> DataFrame:
    """Write the latest bars for ``study.index_codes`` in the study range, with Gregorian dates and index names.

    The output is bucketed by index. Deliveries with an invalid Jalali date are written to ``rejected_index_bars``.
    """
    market = Market(spark, data_dir, study)
    output = OutputFolder(spark, output_dir)
    rejected = indexes.find_invalid_date_index_bars(
        market.read(INDEX_BARS), study.index_codes
    )
    stored, _ = run_concurrently(
        spark,
        lambda: output.save_series(
            "index_bars",
            market.index_bars.repartition("index_code"),
            **_INDEX_BUCKETING
        ),
        lambda: output.save("rejected_index_bars", rejected),
    )
    return stored


def index_features(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = Study(),
    output_dir: str | None = None
) -> DataFrame:
    """Write each index's rates, scaled volume, moving-average label and next-return label, bucketed by index."""
    features = Market(spark, data_dir, study).index_features
    return OutputFolder(spark, output_dir).save_series(
        "index_features", features, **_INDEX_BUCKETING
    )


def merge_index_features(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = Study(),
    output_dir: str | None = None
) -> DataFrame:
    """Join every index's features to the stock history on dates common to all indexes, and write it by ticker."""
    market = Market(spark, data_dir, study)
    joined = indexes.join_index_features(
        market.history, market.index_features, study.index_codes
    )
    buckets = market.buckets(PRICE_BARS, INVESTOR_FLOWS)
    return OutputFolder(spark, output_dir).save_series(
        "history_with_indexes", joined, buckets
    )


def stack_indexes_with_stocks(
    spark: SparkSession, data_dir: str, *, study: Study = Study()
) -> DataFrame:
    """Union stock and index features, for models that treat an index as another series."""
    market = Market(spark, data_dir, study)
    return indexes.union_stocks_and_indexes(
        market.stock_features, market.index_features
    )


def index_sensitivity(
    spark: SparkSession, data_dir: str, *, study: Study = Study()
) -> DataFrame:
    """Compute the sensitivity of each stock's daily return and label to each index."""
    market = Market(spark, data_dir, study)
    return indexes.compute_index_sensitivity(
        market.labelled_bars, market.index_features
    )
