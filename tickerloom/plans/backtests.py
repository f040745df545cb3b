"""Backtest a folder of per-ticker signal files, from raw CSV to each account's trades and metrics.

Each run appends one ``batch`` to the tables under ``<output_dir>/backtest``, then commits by recording the tickers and
strategies it covered in ``runs``. ``read_backtest_table`` reads each account from the latest run that covered it. A run
therefore supersedes its own accounts without rewriting the others, and an interrupted run has no visible effect.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.columns import TICKER_DATE_KEYS
from tickerloom.concurrency import run_concurrently
from tickerloom.functions.sql import with_columns, to_aliased_columns
from tickerloom.functions.windows import BY_TICKER
from tickerloom.operators import accounts, performance
from tickerloom.operators.csv_feeds import CSV_FEEDS
from tickerloom.operators.csv_lines import TICKER_OF_FILE
from tickerloom.operators.deliveries import get_latest_records
from tickerloom.plans.landed import (
    filter_accepted_lines,
    read_archived_downloads,
    save_lines,
)
from tickerloom.settings import TradingRules
from tickerloom.sources.csv_folders import lay_out_files, read_files
from tickerloom.sources.csv_splits import parse_files
from tickerloom.sources.outputs import OutputFolder, new_scratch_path

STRATEGIES = ("signal", "buy_and_hold", "barriers")

_ACCOUNT_KEYS = ("ticker", "strategy")
_LINE_KEYS = ("ticker", "source", "line_no")
_REPORT_COLUMNS = (
    "bars",
    "buys",
    "closed_trades",
    "gross_pnl",
    "net_pnl",
    *performance.REPORT_METRICS[2:],
)
_DAILY_COLUMNS = (
    "date",
    "close",
    "shares",
    "cash",
    "equity",
    "daily_return",
    "drawdown_pct",
)


def backtest_signal_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    ticker: str | None = None,
    strategy: str | None = None,
    rules: TradingRules = TradingRules(stop_pct=5, take_pct=10),
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest a folder of ``<ticker>.csv`` signal files, and report profit and risk per ticker and strategy.

    The strategies are 'signal', 'buy_and_hold' and 'barriers'. Only 'barriers' uses the stop-loss and take-profit in
    ``rules``; ``rules.close_at_end`` applies to all. Passing ``ticker`` or ``strategy`` returns the matching rows of
    the full report. If ``folder`` is omitted, the signal files in ``landed_feeds`` are extracted to a scratch folder.

    Lines are deduplicated per ticker and date, keeping the latest by landing time, then path, then line number.
    Writes ``report``, ``fills``, ``closed_trades``, ``daily_values``, ``rejected_lines`` and ``untradable_bars``, which
    ``read_backtest_table`` reads. Only earlier results for the same tickers and strategies are superseded.
    """
    if strategy not in (None, *STRATEGIES):
        raise ValueError(f"choose a strategy from {list(STRATEGIES)}, got {strategy!r}")
    all_strategies = accounts.build_standard_strategies(
        replace(rules, stop_pct=None, take_pct=None)
    ) | {"barriers": rules}
    strategies = {strategy: all_strategies[strategy]} if strategy else all_strategies
    output = _backtest_folder(spark, output_dir)
    signal_files = _read_signal_files(spark, data_dir, folder)
    if ticker is not None:
        signal_files = signal_files.filter(F.col("file_name") == f"{ticker}.csv")

    lines = save_lines(
        parse_files(signal_files, CSV_FEEDS["signal_bars"].columns, "source"),
        output.path("last_lines"),
    )
    bars = get_latest_records(
        filter_accepted_lines(lines),
        TICKER_DATE_KEYS,
        ("landed_at", "source", "line_no"),
    )
    ledger = output.save(
        "last_ledger",
        accounts.build_scenario_ledgers(bars, BY_TICKER, ("strategy",), strategies),
    )
    untradable = with_columns(
        bars.filter(f"{accounts.IS_TRADABLE} IS NOT TRUE"), reason="'unusable price'"
    )
    tables = {
        "report": performance.summarize_accounts(ledger, _ACCOUNT_KEYS).select(
            *_ACCOUNT_KEYS, *_REPORT_COLUMNS
        ),
        "fills": performance.fills(ledger, _ACCOUNT_KEYS),
        "closed_trades": performance.extract_trades(ledger, _ACCOUNT_KEYS).filter(
            "exit_date IS NOT NULL"
        ),
        "daily_values": performance.with_returns(ledger, _ACCOUNT_KEYS).select(
            *_ACCOUNT_KEYS, *_DAILY_COLUMNS
        ),
        "rejected_lines": lines.filter("outcome = 'rejected'").select(
            *_LINE_KEYS, "line", "reason"
        ),
        "untradable_bars": untradable.select(
            *_LINE_KEYS, "date", "open", "close", "signal", "reason"
        ),
    }

    covered_accounts = (
        signal_files.select(*to_aliased_columns(ticker=TICKER_OF_FILE))
        .distinct()
        .withColumn("strategy", F.explode(F.lit([*strategies])))
    )
    runs = output.table("runs", covered_accounts.schema, _ACCOUNT_KEYS)
    batch_id = runs.next_batch()
    writes = (
        partial(output.table(name, df.schema, BY_TICKER).write, batch_id, df)
        for name, df in tables.items()
    )
    report, *_ = run_concurrently(spark, *writes)
    runs.write(batch_id, covered_accounts)
    return report


def read_backtest_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read an output table of ``backtest_signal_files``, taking each account from its latest committed run."""
    output = _backtest_folder(spark, output_dir)
    df = spark.read.parquet(output.path(name))
    runs = spark.read.parquet(output.path("runs"))
    keys = [column for column in _ACCOUNT_KEYS if column in df.columns]
    return df.join(
        runs.groupBy(*keys).agg(*to_aliased_columns(batch="max(batch)")),
        [*keys, "batch"],
    ).drop("batch")


def _backtest_folder(spark: SparkSession, output_dir: str | None) -> OutputFolder:
    return OutputFolder(spark, OutputFolder(spark, output_dir).path("backtest"))


def _read_signal_files(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    """Call ``read_files`` and add a ``source`` column with each file's path, or its original path if archived."""
    if folder:
        return with_columns(read_files(spark, folder), source="path")
    archive = read_archived_downloads(spark, data_dir, "signal_bars")
    folder = new_scratch_path(spark)
    lay_out_files(with_columns(archive, file_name="path"), folder)
    extracted_files = (
        read_files(spark, folder)
        .withColumnRenamed("file_name", "source")
        .drop("landed_at")
    )
    return extracted_files.join(
        archive.selectExpr("path AS source", "file_name", "landed_at"), "source"
    )
