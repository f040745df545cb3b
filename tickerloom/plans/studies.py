"""End-to-end study pipelines, each running from raw tables to trades in a single call."""

from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.columns import FEATURES, MEMBER_KEYS, OHLC
from tickerloom.concurrency import run_concurrently
from tickerloom.functions.sql import to_aliased_columns
from tickerloom.models.meta import ForestSettings, split_in_half
from tickerloom.models.per_series import score_each_series
from tickerloom.models.primary import DirectionModel
from tickerloom.operators import accounts, performance
from tickerloom.operators.classification import classification_report
from tickerloom.operators.csv_feeds import CSV_FEEDS
from tickerloom.plans.market import Market
from tickerloom.plans.meta import (
    ACCOUNT,
    TRAINING_COLUMNS,
    meta_signals,
    meta_strategies,
)
from tickerloom.plans.predictions import score_primary_model
from tickerloom.settings import Study, TradingRules
from tickerloom.sources.csv_folders import read_ticker_files, write_ticker_files
from tickerloom.sources.outputs import OutputFolder

_MEMBER_DATE_KEYS = (*MEMBER_KEYS, "date")

# Maps each per-account column in the study ledger to its source column in the account ledger.
_ACCOUNT_COLUMNS = {
    "signal": "signal",
    "side": "side",
    "trade_no": "trade_no",
    "fill_shares": "traded",
    "fee": "fee",
    "net_pnl": "net_pnl",
    "shares": "shares",
    "cash": "cash",
    "equity": "equity",
}


def stored_model_study(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | DirectionModel | None = None,
    rules: TradingRules = TradingRules(),
    study: Study = Study(),
    output_dir: str | None = None,
) -> DataFrame:
    """Run a direction model, then meta-label and backtest its signals. No precomputed predictions are required.

    See ``score_primary_model`` for ``model``. Writes ``predictions.parquet``, ``primary_signal_bars``,
    ``meta_labels`` and ``stored_model_study``. The last reports, per universe and ticker, the counts of "up"
    predictions and correct predictions, and the strategy's performance against buy-and-hold.
    """
    output = OutputFolder(spark, output_dir)
    matrices = score_primary_model(
        spark, data_dir, model=model, study=study, output_dir=output.root
    )
    bars, labelled = Market(
        spark, data_dir, study, predictions=matrices
    ).save_scored_sessions(output)
    bars, labelled = run_concurrently(
        spark,
        lambda: output.save("primary_signal_bars", bars),
        lambda: output.save("meta_labels", labelled.select(*TRAINING_COLUMNS)),
    )
    prediction_counts = labelled.groupBy(*MEMBER_KEYS).agg(
        *to_aliased_columns(
            up_calls="count_if(signal = 1)",
            correct="count_if(signal = label)",
            meta_positives="sum(meta_label)",
        )
    )
    reports = performance.report(
        accounts.build_scenario_ledgers(
            bars, MEMBER_KEYS, ("strategy",), accounts.build_standard_strategies(rules)
        ),
        ACCOUNT,
    )
    signal_metrics = {
        metric: performance.strategy_value_sql("signal", metric)
        for metric in performance.REPORT_METRICS
    }
    hold_value_sql = performance.strategy_value_sql("buy_and_hold", "final_value")
    results = reports.groupBy(*MEMBER_KEYS).agg(
        *to_aliased_columns(**signal_metrics, hold_value=hold_value_sql)
    )
    return output.save(
        "stored_model_study", prediction_counts.join(results, list(MEMBER_KEYS))
    )


def model_trade_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str | None = None,
    rules: TradingRules = TradingRules(),
    forest: ForestSettings = ForestSettings(),
    study: Study = Study(),
    output_dir: str | None = None,
) -> DataFrame:
    """Return each tradable bar with the fill, P&L and equity of the primary model and meta-model accounts.

    If ``ticker`` is given, only its series are backtested, using the same pooled model. Writes all ``meta_signals``
    outputs, plus ``fills``, ``closed_trades`` and ``model_trade_ledger``.
    """
    output = OutputFolder(spark, output_dir)
    bars = meta_signals(
        spark, data_dir, forest=forest, study=study, output_dir=output.root
    )
    if ticker is not None:
        bars = bars.filter(F.col("ticker") == ticker)
    ledger = _backtest_and_save(
        bars, meta_strategies(rules, ("primary", "meta")), output
    )
    # Repartition by series once, so the per-account window and the pivot of bars and accounts share one shuffle.
    bar_columns = (*OHLC, "volume", "split")
    tradable_bars = bars.filter(accounts.IS_TRADABLE).select(
        *_MEMBER_DATE_KEYS, *bar_columns
    )
    unioned = ledger.unionByName(tradable_bars, allowMissingColumns=True).repartition(
        *MEMBER_KEYS
    )
    with_pnl = performance.with_net_pnl(unioned, ACCOUNT)
    pivoted = _pivot_accounts_by_strategy(
        with_pnl, ("primary", "meta"), _ACCOUNT_COLUMNS, bar_columns
    )
    return output.save("model_trade_ledger", pivoted)


def ticker_study(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str | None = None,
    rules: TradingRules = TradingRules(),
    forest: ForestSettings = ForestSettings(),
    study: Study = Study(),
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a meta-model per universe for one ticker, and backtest it against the primary signals and buy-and-hold.

    Defaults to the ticker with the most meta-labelled series. Only that ticker's bars and flows are read. Writes
    ``holdout_report``, ``meta_signal_bars``, ``fills``, ``closed_trades`` and ``strategy_report`` to a per-ticker
    folder under ``ticker_studies``, so results for other tickers are preserved.
    """
    market = Market(spark, data_dir, study)
    ticker = _most_labelled_ticker(market) if ticker is None else ticker
    output = OutputFolder(
        spark,
        OutputFolder(spark, output_dir).path(
            f"ticker_studies/of-{quote(ticker, safe='')}"
        ),
    )
    labelled = output.save(
        "meta_labels",
        split_in_half(market.of_tickers(ticker).meta_labelled, forest.seed),
    )
    primary = labelled.selectExpr(
        *_MEMBER_DATE_KEYS, *OHLC, "volume", "signal AS primary_signal"
    )
    scored = primary.join(
        score_each_series(labelled, forest), list(_MEMBER_DATE_KEYS)
    ).withColumnRenamed("prediction", "signal")
    bars = output.save("meta_signal_bars", scored)

    strategies = ("meta", "primary", "hold")
    holdout_report = classification_report(
        bars.filter("split = 'test'"), "meta_label", "signal", MEMBER_KEYS
    )
    ledger, _ = run_concurrently(
        spark,
        lambda: _backtest_and_save(bars, meta_strategies(rules, strategies), output),
        lambda: output.save("holdout_report", holdout_report),
    )
    output.save("strategy_report", performance.report(ledger, ACCOUNT))
    output_exprs = (
        "open",
        "close",
        "primary_signal",
        "meta_label",
        "split",
        "signal AS prediction",
        "test_accuracy",
    )
    equity_curves = _pivot_accounts_by_strategy(
        ledger, strategies, {"equity": "equity"}
    )
    return bars.selectExpr(*_MEMBER_DATE_KEYS, *output_exprs).join(
        equity_curves, list(_MEMBER_DATE_KEYS), "left"
    )


def export_study_files(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str | None = None,
    forest: ForestSettings = ForestSettings(),
    study: Study = Study(),
    output_dir: str | None = None,
) -> DataFrame:
    """Meta-label each series, fit a meta-model per series, and export the three resulting datasets as CSV.

    Files are written to ``study_files/<dataset>/universe_id=<id>/<ticker>.csv``. ``primary`` contains bars with the
    primary signal, ``training`` features with the meta-label, and ``meta`` bars with the meta-model signal.
    ``import_csv_feed`` and ``backtest_signal_files`` can read a universe's partition of either bar dataset.

    If ``ticker`` is given, only its series are fitted and exported, and other files are left unchanged. Returns the
    contents of all files, joined on universe, ticker and date.
    """
    market = Market(spark, data_dir, study)
    output = OutputFolder(spark, output_dir)
    labelled = (market if ticker is None else market.of_tickers(ticker)).meta_labelled
    bar_columns = (*_MEMBER_DATE_KEYS, *OHLC, "volume")
    headers = CSV_FEEDS["signal_bars"].headers
    projected = labelled.select(*bar_columns, "signal", *FEATURES, "meta_label")
    series = output.save("exported_series", split_in_half(projected, forest.seed))
    predictions = score_each_series(series, forest).selectExpr(
        *_MEMBER_DATE_KEYS, "prediction AS signal"
    )

    def export_dataset(name: str, df: DataFrame) -> DataFrame:
        folder = output.path(f"study_files/{name}")
        write_ticker_files(df, folder, headers, by=["universe_id"])
        return read_ticker_files(spark, folder, df.schema, headers)

    datasets = {
        "primary": series.select(*bar_columns, "signal"),
        "training": series.select(*_MEMBER_DATE_KEYS, *FEATURES, "meta_label"),
        "meta": series.select(*bar_columns).join(predictions, list(_MEMBER_DATE_KEYS)),
    }
    primary, training, meta = run_concurrently(
        spark, *(partial(export_dataset, *dataset) for dataset in datasets.items())
    )
    joined = primary.withColumnRenamed("signal", "primary_signal").join(
        training, list(_MEMBER_DATE_KEYS)
    )
    return joined.join(
        meta.selectExpr(*_MEMBER_DATE_KEYS, "signal AS meta_signal"),
        list(_MEMBER_DATE_KEYS),
    )


def _backtest_and_save(
    bars: DataFrame, strategies: Mapping[str, TradingRules], output: OutputFolder
) -> DataFrame:
    """Backtest each strategy, write ``accounts``, ``fills`` and ``closed_trades``, and return the account ledger."""
    ledger = output.save(
        "accounts",
        accounts.build_scenario_ledgers(bars, MEMBER_KEYS, ("strategy",), strategies),
    )
    run_concurrently(
        output.spark,
        lambda: output.save("fills", performance.fills(ledger, ACCOUNT)),
        lambda: output.save(
            "closed_trades",
            performance.extract_trades(ledger, ACCOUNT).filter("exit_date IS NOT NULL"),
        ),
    )
    return ledger


def _pivot_accounts_by_strategy(
    ledger: DataFrame,
    strategies: Sequence[str],
    columns: Mapping[str, str],
    shared_columns: Sequence[str] = (),
) -> DataFrame:
    """Pivot ``columns`` by strategy into one row per bar, taking ``shared_columns`` from the null-strategy row."""
    agg_exprs = {
        name: f"max({name}) FILTER (WHERE strategy IS NULL)" for name in shared_columns
    } | {
        f"{strategy}_{name}": performance.strategy_value_sql(strategy, column)
        for strategy in strategies
        for name, column in columns.items()
    }
    return ledger.groupBy(*_MEMBER_DATE_KEYS).agg(*to_aliased_columns(**agg_exprs))


def _most_labelled_ticker(market: Market) -> str:
    """Return the ticker with the most meta-labelled series, breaking ties by code-point order.

    If there are none, returns an empty string, which matches no universe member.
    """
    scored_universes = market.matrices.select("universe_id").distinct()
    series = market.covered_members.filter("has_bars AND has_flows").join(
        scored_universes, "universe_id"
    )
    counts = series.groupBy("ticker").agg(*to_aliased_columns(series="count(*)"))
    return counts.selectExpr(
        "coalesce(min_by(ticker, struct(-series, ticker)), '')"
    ).first()[0]
