"""Tests for stored tables: key lookups, shuffle-free joins, incremental writes and crash recovery."""

from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tests import markets
from tests.compare import assert_same_rows, query_duckdb
from tests.plans import get_physical_plan, count_scanned_rows
from tests.stops import Stopped, stop_while_writing
from tickerloom.operators import universes
from tickerloom.plans import landed, updates
from tickerloom.session import derive_session
from tickerloom.sources.bucketed import (
    BUCKET_BYTES,
    MAX_BUCKETS,
    bucket_count,
    join_bucketed,
    open_bucketed,
    save_bucketed,
)
from tickerloom.sources.outputs import OutputFolder
from tickerloom.sources.parquet import append_to_log
from tickerloom.sources.tables import PRICE_BARS

PRICES_SCHEMA = "ticker string, date date, close double"


def prices(spark, **close_by_ticker):
    rows = ", ".join(
        f"('{ticker}', DATE '{date(2023, 1, 1)}', {price}D)"
        for ticker, price in close_by_ticker.items()
    )
    return spark.sql(f"VALUES {rows} AS (ticker, date, close)")


def content(df):
    return {row.ticker: row.close for row in df.collect()}


def list_data_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def count_parquet_rows(paths) -> int:
    return sum(pq.read_metadata(path).num_rows for path in paths)


@pytest.fixture
def table(spark, tmp_path):
    prices_table = OutputFolder(spark, tmp_path).table(
        "prices", PRICES_SCHEMA, ["ticker"]
    )
    prices_table.write(0, prices(spark, **dict.fromkeys("abcdefgh", 1)))
    return prices_table


@pytest.fixture
def bars(spark, tmp_path):
    return updates.open_bar_table(OutputFolder(spark, tmp_path))


def test_ticker_filter_prunes_buckets_after_catalog_entry_is_dropped(spark, tmp_path):
    existing_tables = set(spark.sql("SHOW TABLES").collect())
    path = str(tmp_path / "it's 100% a table")
    save_bucketed(prices(spark, **dict.fromkeys("abcdefgh", 1)), path, "ticker", 4)
    (catalog_entry,) = set(spark.sql("SHOW TABLES").collect()) - existing_tables
    spark.sql(f"DROP TABLE {catalog_entry.tableName}")
    filtered_df = open_bucketed(spark, path).filter("ticker = 'c'")
    assert content(filtered_df) == {"c": 1}
    assert "SelectedBucketsCount: 1 out of 4" in get_physical_plan(
        filtered_df.groupBy("ticker").count()
    )


def test_bucketed_table_can_be_overwritten_with_different_bucket_count(spark, tmp_path):
    left_path = str(tmp_path / "left")
    right_path = str(tmp_path / "right")
    save_bucketed(
        prices(spark, a=0, b=0, c=0).withColumnRenamed("close", "open"),
        right_path,
        "ticker",
        4,
    )
    for num_buckets, closes in (
        (4, {"a": 1, "b": 2}),
        (4, {"b": 3}),
        (3, {"a": 4, "c": 5}),
    ):
        save_bucketed(prices(spark, z=9, **closes), left_path, "ticker", num_buckets)
        assert content(join_bucketed(spark, left_path, right_path)) == closes
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


def test_bucket_count_scales_with_input_size(spark):
    assert [
        bucket_count(spark, size) for size in (0, 100 * BUCKET_BYTES, 100 * 2**40)
    ] == [8, 104, MAX_BUCKETS]


def test_opening_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_bucketed(spark, str(tmp_path))


def test_ticker_filter_skips_row_groups_in_imported_log(spark, tmp_path):
    # Generate synthetic CSV downloads.
    (tmp_path / "in").mkdir()
    for number in range(0, 400, 2):
        (tmp_path / "in" / f"T{number:03}.csv").write_text(
            "Date,Close\n" + "2023-01-02,5\n" * 10
        )
    no_coalesce_spark = derive_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    log_df = landed.import_csv_feed(
        no_coalesce_spark,
        "unused",
        folder=str(tmp_path / "in"),
        output_dir=str(tmp_path),
    )
    parquet_glob = f"'{tmp_path}/price_bars.parquet/*.parquet'"
    in_range = "path_in_schema = 'ticker' AND 'T200' BETWEEN stats_min_value AND stats_max_value"
    assert (
        len(
            duckdb.sql(
                f"FROM parquet_metadata({parquet_glob}) WHERE {in_range}"
            ).fetchall()
        )
        > 4
    )
    assert (
        10 <= count_scanned_rows(log_df.filter("ticker = 'T200'")) < log_df.count() / 4
    )
    assert count_scanned_rows(log_df.filter("ticker = 'T201'")) == 0


@pytest.mark.parametrize("arrangement", ["log", "changes"])
def test_filter_pushdown_for_first_and_last_ticker_skips_most_rows(
    spark, tmp_path, arrangement
):
    df = (
        spark.range(32_000)
        .selectExpr("printf('T%04d', id % 3200) AS ticker", "id")
        .repartition(32, "ticker")
    )
    if arrangement == "log":
        append_to_log(df, str(tmp_path / "stored"), "ticker")
    else:
        OutputFolder(spark, tmp_path).table("stored", df.schema, ["ticker"]).write(
            0, df
        )
    stored_df = spark.read.parquet(str(tmp_path / "stored"))
    tickers = [
        "T0000",
        "T3199",
        "it's ${env:HOME}",
        None,
        *(f"T1000 and {number}" for number in range(12)),
    ]
    tickers_df = spark.createDataFrame(
        [(ticker,) for ticker in tickers], "ticker string"
    )

    assert_same_rows(
        universes.push_down_ticker_filter(stored_df, tickers_df),
        stored_df.filter("ticker IN ('T0000', 'T3199')"),
    )
    assert (
        count_scanned_rows(universes.push_down_ticker_filter(stored_df, tickers_df))
        < 32_000 / 4
    )
    assert (
        count_scanned_rows(
            universes.push_down_ticker_filter(stored_df, tickers_df.limit(0))
        )
        == 0
    )


def test_feature_refresh_is_correct_above_ticker_pushdown_limit(
    spark, odd_market, monkeypatch
):
    monkeypatch.setattr(universes, "MAX_SOUGHT_TICKERS", 0)
    assert_same_rows(
        updates.refresh_stock_features(spark, odd_market),
        query_duckdb("refresh_stock_features", odd_market),
    )


def test_upserting_one_ticker_writes_exactly_one_row(spark, table):
    files_before = list_data_files(table.path)
    table.write(table.next_batch(), prices(spark, c=2))
    assert content(table.current()) == dict.fromkeys("abcdefgh", 1) | {"c": 2}
    assert count_parquet_rows(files_before ^ list_data_files(table.path)) == 1
    assert count_scanned_rows(table.current("batch > 0")) == 1


def test_retried_batch_overwrites_partial_write(spark, table):
    with stop_while_writing(), pytest.raises(Stopped):
        table.write(1, prices(spark, a=2, b=2, z=2))
    assert table.has(0) and not table.has(1)
    table.write(1, prices(spark, a=3))
    assert content(table.current()) == dict.fromkeys("abcdefgh", 1) | {"a": 3}


def test_upserts_are_order_independent_and_idempotent(spark, odd_market, bars):
    log_df = PRICE_BARS.read(spark, odd_market).filter("date IS NOT NULL")
    for batch_id, month in enumerate((12, 8, 10, 8)):
        updates.upsert_bars(
            bars, batch_id, log_df.filter(f"month(fetched_at) = {month}")
        )
    expected = query_duckdb("upsert_price_bars", odd_market).drop_columns("outcome")
    assert_same_rows(
        updates.deduplicate_bars(bars.changes()).select(expected.column_names), expected
    )


def test_incremental_upsert_writes_one_row_per_affected_bar(spark, tmp_path):
    log = sorted(
        markets.make_dirty_tables()["price_bars"], key=lambda bar: bar["fetched_at"]
    )
    initial_count = sum(bar["fetched_at"].month < 12 for bar in log)
    market = markets.IncrementalMarketData(
        tmp_path / "data", {"price_bars": log}, ["price_bars"]
    )
    output = tmp_path / "output"
    market.deliver(slice(0, initial_count))
    updates.upsert_price_bars(spark, market.path, output_dir=str(output))
    files_before = list_data_files(output / "current_bars")
    market.deliver(slice(initial_count, None))
    merged_df = updates.upsert_price_bars(spark, market.path, output_dir=str(output))
    assert_same_rows(merged_df, query_duckdb("upsert_price_bars", market.path))
    affected_keys = {
        (bar["ticker"], bar["date"]) for bar in log[initial_count:] if bar["date"]
    }
    assert count_parquet_rows(
        files_before ^ list_data_files(output / "current_bars")
    ) == len(affected_keys)


def test_feature_refresh_writes_only_affected_tickers(spark, sample_market, tmp_path):
    features_df = updates.refresh_stock_features(
        spark, sample_market, output_dir=str(tmp_path)
    )
    _, refresh_partition = sorted(tmp_path.glob("maintained_features/batch=*"))
    assert_same_rows(
        spark.read.parquet(str(refresh_partition)), features_df.filter("refreshed")
    )
    assert 0 < features_df.filter("refreshed").count() < features_df.count()


@pytest.mark.parametrize(
    "job", [updates.upsert_price_bars, updates.refresh_stock_features]
)
def test_update_can_be_rerun_after_crash(spark, odd_market, tmp_path, job):
    for finished_batches in (0, 1):
        with stop_while_writing(after=finished_batches), pytest.raises(Stopped):
            job(spark, odd_market, output_dir=str(tmp_path))
    assert_same_rows(
        job(spark, odd_market, output_dir=str(tmp_path)),
        query_duckdb(job.__name__, odd_market),
    )
