"""Tests that streaming results match batch results across incremental loads, crashes and restarts."""

import os
import random
from collections import Counter
from contextlib import ExitStack, contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import markets
from tests.compare import assert_same_rows, query_duckdb, column
from tests.stops import stop_while_writing
from tickerloom.settings import Study, TradingRules
from tickerloom.sources import feeds
from tickerloom.streaming import accounts as account_streams
from tickerloom.streaming import bars as bar_streams
from tickerloom.streaming import predictions as prediction_streams
from tickerloom.streaming.accounts import stream_account_state
from tickerloom.streaming.bars import (
    stream_bar_flow_join,
    stream_price_rates,
    stream_universe_coverage,
)
from tickerloom.streaming.landed import stream_landed_files
from tickerloom.streaming.predictions import stream_prediction_accuracy


@contextmanager
def work_on_tables(output: Path):
    """Yield per-table counters of the rows that micro-batches look up and write."""
    files_before = set(output.rglob("batch=*/*.parquet"))
    read_counts = Counter()
    write_counts = Counter()

    def track_reads(lookup_fn):
        def wrapper(keys_df, table, *conditions):
            matched_df = lookup_fn(keys_df, table, *conditions)
            read_counts[Path(table.path).name] += matched_df.count()
            return matched_df

        return wrapper

    with ExitStack() as patches:
        lookups = {
            account_streams: "_current_rows_of",
            bar_streams: "on_dates_of",
            prediction_streams: "on_dates_of",
        }
        for module, name in lookups.items():
            patches.enter_context(
                mock.patch.object(module, name, track_reads(getattr(module, name)))
            )
        yield read_counts, write_counts
    for file in set(output.rglob("batch=*/*.parquet")) - files_before:
        write_counts[file.parents[1].name] += pq.read_metadata(file).num_rows


@pytest.mark.parametrize(
    ("job", "logs", "tables"),
    [
        (stream_price_rates, ["price_bars"], 1),
        (stream_universe_coverage, ["price_bars"], 2),
        (stream_bar_flow_join, ["price_bars", "investor_flows"], 1),
        (stream_account_state, ["signal_bars"], 2),
        (stream_prediction_accuracy, ["predictions"], 3),
    ],
)
def test_stream_resumes_after_crash(spark, tmp_path, job, logs, tables):
    market = markets.IncrementalMarketData(
        tmp_path / "data", markets.make_dirty_tables(), logs
    )
    options = {"batches": 1, "output_dir": str(tmp_path / "output")}

    market.deliver(slice(0, None, 2))
    job(spark, market.path, **options)
    market.deliver(slice(1, None, 2))
    market.deliver(slice(0, None, 7))
    # Crash midway through the last table write, then again after all writes but before the checkpoint commit.
    for halfway in (True, False):
        with stop_while_writing(tables - 1, halfway=halfway), pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            job(spark, market.path, **options)

    assert_same_rows(
        job(spark, market.path, **options), query_duckdb(job.__name__, market.path)
    )


def test_rerun_without_new_rows_leaves_result_and_quarantine_unchanged(
    spark, odd_market, tmp_path
):
    for _ in range(2):
        joined_df = stream_bar_flow_join(spark, odd_market, output_dir=str(tmp_path))
    assert_same_rows(joined_df, query_duckdb("stream_bar_flow_join", odd_market))
    assert (
        len(
            list((tmp_path / "bar_flow_pairs" / "checkpoint" / "commits").glob("[0-9]"))
        )
        > 1
    )

    null_date_count = sum(
        bar["date"] is None for bar in markets.make_dirty_tables()["price_bars"]
    )
    invalid_dates = Counter(
        flow["date_text"]
        for flow in query_duckdb("dated_flows", odd_market).to_pylist()
        if not flow["date"]
    )
    rejected = pq.read_table(tmp_path / "bar_flow_pairs" / "rejected")
    assert Counter(rejected["date_text"].to_pylist()) == invalid_dates + Counter(
        {None: null_date_count}
    )


def test_late_bar_updates_only_its_successor_across_periods(spark, tmp_path):
    days = [date(2022, 6, 1), date(2023, 4, 1), date(2023, 12, 2), date(2022, 8, 1)]
    common = {"ticker": "A", "close": 30.0, "fetched_at": datetime(2024, 1, 1)}
    bars = [
        {"bar_id": bar_id, "date": day, "final_price": 5.0 * bar_id, **common}
        for bar_id, day in enumerate(days, 1)
    ]
    tables = {"price_bars": bars, "universes": [{"universe_id": 1, "content": "A"}]}
    market = markets.IncrementalMarketData(tmp_path / "data", tables, ["price_bars"])
    output = tmp_path / "output"

    market.deliver(slice(0, 3))
    assert column(
        stream_price_rates(spark, market.path, output_dir=str(output)), "earning_rate"
    ) == [None, 5, 2]
    market.deliver(slice(3, 4))
    with work_on_tables(output) as (_, write_counts):
        rates_df = stream_price_rates(spark, market.path, output_dir=str(output))
    assert column(rates_df, "earning_rate") == [None, 5, 0.5, 2]
    assert write_counts == {"rates": 2}
    with pytest.raises(ValueError, match="use another output_dir"):
        stream_price_rates(
            spark,
            market.path,
            study=Study(start=date(2022, 7, 1)),
            output_dir=str(output),
        )


def test_new_bars_skip_rate_lookups_and_duplicates_are_not_rewritten(spark, tmp_path):
    mondays = [
        date(2022, 6, 13) + timedelta(weeks=13 * quarter)
        for quarter in (0, 1, 2, 3, 4, 5, 1, 6)
    ]
    common = {"ticker": "A", "close": 30.0, "fetched_at": datetime(2024, 1, 1)}
    bars = [
        {"bar_id": bar_id, "date": day, "final_price": 5.0 * bar_id, **common}
        for bar_id, day in enumerate(mondays, 1)
    ]
    tables = {"price_bars": bars, "universes": [{"universe_id": 1, "content": "A"}]}
    market = markets.IncrementalMarketData(tmp_path / "data", tables, ["price_bars"])
    output = tmp_path / "output"

    market.deliver(slice(0, 6))
    stream_price_rates(spark, market.path, output_dir=str(output))
    market.deliver(slice(None))
    with work_on_tables(output) as (read_counts, write_counts):
        rates_df = stream_price_rates(spark, market.path, output_dir=str(output))
    assert_same_rows(rates_df, query_duckdb("stream_price_rates", market.path))
    # Only the corrected bar, its successor and the new bar are written.
    assert (read_counts, write_counts) == ({}, {"rates": 3})


def test_out_of_order_bars_resolve_correct_previous_date(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    study = Study(date(2023, 1, 1), date(2023, 1, 16), weekend=())
    bar_keys = [
        (str(ticker), study.start + timedelta(rng.randrange(16)))
        for ticker in range(40)
        for _ in range(ticker)
    ]
    common = {"close": 30.0, "fetched_at": datetime(2024, 1, 1)}
    bars = [
        common | {"bar_id": bar_id, "ticker": ticker, "date": day}
        for bar_id, (ticker, day) in enumerate(bar_keys)
    ]
    universes = [{"universe_id": 1, "content": ",".join(map(str, range(40)))}]
    tables = {"price_bars": rng.sample(bars, len(bars)), "universes": universes}
    market = markets.IncrementalMarketData(tmp_path, tables, ["price_bars"])
    for offset in range(4):
        market.deliver(slice(offset, None, 4))
    monkeypatch.setattr(feeds, "MAX_BATCH_BYTES", 100)
    rates_df = stream_price_rates(spark, market.path, study=study)
    assert {row[:2]: row[2:4] for row in rates_df.collect()} == {
        (ticker, day): (
            bar_id,
            max(
                (
                    other_day
                    for other_ticker, other_day in bar_keys
                    if other_ticker == ticker and other_day < day
                ),
                default=None,
            ),
        )
        for bar_id, (ticker, day) in enumerate(bar_keys)
    }


def test_unmatched_bar_is_deduplicated_in_state_store_until_flow_arrives(
    spark, tmp_path
):
    common = {"ticker": "A", "fetched_at": datetime(2024, 1, 1)}
    day = date(2023, 1, 2)
    tables = {
        "price_bars": [
            common | {"bar_id": bar_id, "date": day} for bar_id in range(5000)
        ],
        "investor_flows": [common | {"flow_id": 1}] * 5000
        + [common | {"flow_id": 2, "date": f"{day}"}],
        "universes": [{"universe_id": 1, "content": "A"}],
    }
    market = markets.IncrementalMarketData(
        tmp_path, tables, ["price_bars", "investor_flows"]
    )
    output = str(tmp_path / "output")
    market.deliver(slice(5000))
    assert stream_bar_flow_join(
        spark, market.path, batches=1, output_dir=output
    ).isEmpty()
    state_df = spark.read.format("statestore").load(
        f"{output}/bar_flow_pairs/checkpoint"
    )
    assert [tuple(row.key) for row in state_df.collect()] == [("A", day)]
    market.deliver(slice(5000, None))
    (joined_row,) = stream_bar_flow_join(
        spark, market.path, batches=1, output_dir=output
    ).collect()
    assert (joined_row.bar_id, joined_row.flow_id) == (4999, 2)


NEW_TIMESTAMPS = dict.fromkeys(
    ("fetched_at", "written_at", "produced_at"), datetime(2024, 6, 1)
)
NEW_BAR = NEW_TIMESTAMPS | {
    "bar_id": 1,
    "signal_id": 1,
    "open": 900.0,
    "close": 950.0,
    "signal": 0,
}


@pytest.mark.parametrize(
    ("job", "log", "row", "most_rows_read", "rows_written"),
    [
        (
            stream_prediction_accuracy,
            "predictions",
            NEW_TIMESTAMPS
            | {"prediction_id": 1, "universe_id": 4, "day_idx": 3, "signals": [1]},
            {"list_scores": 5},
            {"matrices": 1, "list_scores": 1, "daily_scores": 1},
        ),
        (
            stream_universe_coverage,
            "price_bars",
            NEW_BAR | {"ticker": "one day", "date": date(2023, 1, 2)},
            {"first_arrivals": 15},
            {"first_arrivals": 1, "coverage": 1},
        ),
        (
            stream_account_state,
            "signal_bars",
            NEW_BAR | {"ticker": "always", "date": date(2023, 1, 2)},
            {"accounts": 1},
            {"signal_bars": 1, "accounts": 1},
        ),
    ],
)
def test_single_new_row_avoids_full_state_read_and_rewrite(
    spark, tmp_path, job, log, row, most_rows_read, rows_written
):
    tables = markets.make_dirty_tables()
    market = markets.IncrementalMarketData(
        tmp_path / "data", tables | {log: [*tables[log], row]}, [log]
    )
    output = tmp_path / "output"
    market.deliver(slice(0, -1))
    job(spark, market.path, output_dir=str(output))
    market.deliver(slice(-1, None))
    with work_on_tables(output) as (read_counts, write_counts):
        result_df = job(spark, market.path, output_dir=str(output))
    assert_same_rows(result_df, query_duckdb(job.__name__, market.path))
    assert write_counts == rows_written
    assert read_counts and read_counts <= Counter(most_rows_read)


def test_accounts_update_incrementally_across_size_limited_batches(
    spark, tmp_path, monkeypatch
):
    bars = sorted(
        (bar for bar in markets.make_dirty_tables()["signal_bars"] if bar["date"]),
        key=lambda bar: bar["date"],
    )
    # This ticker has no rows for two batches, so its account is restored from a snapshot.
    bars.append(NEW_BAR | {"ticker": "one bar", "date": markets.DAYS[99]})
    market = markets.IncrementalMarketData(
        tmp_path / "data", {"signal_bars": bars}, ["signal_bars"]
    )
    boundaries = [
        sum(bar["date"] < day for bar in bars)
        for day in (markets.DAYS[1], markets.DAYS[20], markets.DAYS[45])
    ]
    for file_index, (start, end) in enumerate(
        zip([0, *boundaries], [*boundaries, None])
    ):
        market.deliver(slice(start, end))
        os.utime(
            Path(market.path, "signal_bars.parquet", f"{file_index}.parquet"),
            (1e9 + file_index,) * 2,
        )
    monkeypatch.setattr(feeds, "MAX_BATCH_BYTES", 100)
    monkeypatch.setattr(account_streams, "BATCHES_PER_SNAPSHOT", 2)
    with work_on_tables(tmp_path / "output") as (read_counts, _):
        accounts_df = stream_account_state(
            spark, market.path, batches=1, output_dir=str(tmp_path / "output")
        )
    assert_same_rows(accounts_df, query_duckdb("stream_account_state", market.path))
    assert read_counts["accounts"] and not read_counts["signal_bars"]
    assert len(list(tmp_path.glob("output/account_state/accounts/batch=*"))) == 4


def test_entry_price_and_reentry_block_persist_across_batches(spark, tmp_path):
    # Buy at 100, stop out at 94, and block re-entry until a 0 signal. Each ticker's batches split on a different day.
    days = list(
        zip(
            markets.DAYS,
            [100, 100, 97, 94, 94, 95, 96, 97, 98, 99],
            [1, 1, 1, 1, 1, 1, 1, 0, 1, 1],
        )
    )
    tagged_rows = [
        (i >= split_index, str(split_index), *day)
        for split_index in range(len(days))
        for i, day in enumerate(days)
    ]
    bars = [
        NEW_TIMESTAMPS
        | {
            "signal_id": signal_id,
            "ticker": ticker,
            "date": day,
            "open": price,
            "close": price,
            "signal": signal,
        }
        for signal_id, (_, ticker, day, price, signal) in enumerate(sorted(tagged_rows))
    ]
    market = markets.IncrementalMarketData(
        tmp_path / "data", {"signal_bars": bars}, ["signal_bars"]
    )
    output = tmp_path / "out"
    initial_count = sum(not is_later for is_later, *_ in tagged_rows)
    with work_on_tables(output) as (read_counts, _):
        for batch_slice in (slice(0, initial_count), slice(initial_count, None)):
            market.deliver(batch_slice)
            accounts_df = stream_account_state(
                spark,
                market.path,
                rules=TradingRules(stop_pct=5),
                output_dir=str(output),
            )
    (account,) = accounts_df.drop("ticker").distinct().collect()
    assert (accounts_df.count(), account.fills) == (len(days), 3)
    assert read_counts["accounts"] and not read_counts["signal_bars"]


def test_account_is_removed_when_its_only_bar_is_updated_with_null_close(
    spark, tmp_path
):
    (bar,) = {
        bar["ticker"]: bar
        for bar in markets.make_dirty_tables()["signal_bars"]
        if bar["ticker"] == "one bar"
    }.values()
    updated_bar = bar | {"signal_id": bar["signal_id"] + 1, "close": None}
    market = markets.IncrementalMarketData(
        tmp_path / "data", {"signal_bars": [bar, updated_bar]}, ["signal_bars"]
    )
    for batch_slice, expected_count in (
        (slice(0, 1), 1),
        (slice(1, 2), 0),
        (slice(0, 1), 0),
    ):
        market.deliver(batch_slice)
        assert (
            stream_account_state(
                spark, market.path, output_dir=str(tmp_path / "output")
            ).count()
            == expected_count
        )


def test_files_in_watched_folder_are_ingested_exactly_once(spark, tmp_path):
    folder = tmp_path / "watched"
    output = tmp_path / "output"
    folder.mkdir()

    def write_and_ingest(*file_names, file_times=None):
        for file_name in file_names:
            (folder / file_name).write_text("Date,Close\n2023-01-02,5\n2023-01-02,\n")
            os.utime(folder / file_name, file_times)
        (summary,) = stream_landed_files(
            spark, "unused", folder=str(folder), output_dir=str(output)
        ).collect()
        return summary[1:]

    assert write_and_ingest("a*.csv", "ab.csv", "notes.txt") == (4, 2, 2)
    # Simulate a crash after the rows are written but before the checkpoint commit.
    (output / "landed_files" / "checkpoint" / "commits" / "0").unlink()
    (output / "landed_files" / "checkpoint" / "commits" / ".0.crc").unlink(
        missing_ok=True
    )
    assert write_and_ingest() == (4, 2, 2)
    assert write_and_ingest("years old.csv", file_times=(1e9, 1e9)) == (6, 3, 3)
