"""Test the physical plan properties that the jobs rely on to scale."""

import re
from unittest import mock

import pytest
from tests.plans import get_physical_plan, get_shuffle_keys
from tickerloom.operators import bloom, skew
from tickerloom.plans import labels, lists, prices, quality, trading
from tickerloom.plans.market import Market
from tickerloom.sources.tables import PRICE_BARS


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled, to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


def test_records_are_partially_deduplicated_before_shuffle(large, sample_market):
    partial_dedup_pattern = (
        r"Exchange hashpartitioning\(ticker, date.*\n.*WindowGroupLimit.*Partial"
    )
    assert (
        len(
            re.findall(
                partial_dedup_pattern,
                get_physical_plan(Market(large, sample_market).history),
            )
        )
        == 2
    )


def test_history_shuffles_each_input_by_ticker_date_and_by_ticker(large, sample_market):
    assert get_shuffle_keys(Market(large, sample_market).history) == [
        "ticker",
        "ticker",
        "ticker, date",
        "ticker, date",
    ]


def test_smoothing_udf_receives_only_closes_and_is_pruned_when_unused(
    large, sample_market
):
    features = Market(large, sample_market).stock_features
    assert re.findall(r"ArrowEvalPython \[(.*?)\]", get_physical_plan(features)) == [
        "fourier_low_pass(days.close)"
    ]
    assert not re.search(
        "Python|InArrow", get_physical_plan(features.drop("smooth_close"))
    )
    assert "EqualTo(ticker,abc)" in get_physical_plan(features.filter("ticker = 'abc'"))


def test_barrier_sweep_adds_no_shuffles_over_single_run(large, sample_market):
    assert get_shuffle_keys(trading.barrier_sweep(large, sample_market)) == [
        "ticker",
        "ticker, date",
    ]


def test_smoothing_sweep_adds_no_shuffles_after_bar_alignment(large, sample_market):
    aligned_df = Market(large, sample_market).aligned_bars
    assert get_shuffle_keys(
        labels.label_smoothing_sweep(large, sample_market)
    ) == get_shuffle_keys(aligned_df)


def test_each_account_is_aggregated_once_without_per_step_array_extraction(
    large, sample_market
):
    plan = get_physical_plan(trading.trade_statistics(large, sample_market))
    assert plan.count("aggregate(sequence(") == 1
    assert not re.search(r"[ (]bars\.(open|close)", plan)


def test_read_universes_does_not_shuffle(large, sample_market):
    assert "Exchange" not in get_physical_plan(
        lists.read_universes(large, sample_market)
    )


def test_filters_and_projections_are_pushed_down(large, sample_market):
    plan = get_physical_plan(prices.ticker_history(large, sample_market, ticker="abc"))
    assert (
        "EqualTo(ticker,abc)" in plan and "GreaterThanOrEqual(date,2022-06-01)" in plan
    )
    pruned_schema = "struct<bar_id:bigint,ticker:string,date:date,close:double,fetched_at:timestamp_ntz>"
    assert pruned_schema in get_physical_plan(
        labels.label_distribution(large, sample_market)
    )


def test_ticker_filter_is_pushed_down_to_every_log_scan(large, sample_market):
    assert "EqualTo(ticker,abc)" in get_physical_plan(
        trading.equity_curve(large, sample_market, ticker="abc")
    )
    assert (
        get_physical_plan(
            Market(large, sample_market).of_tickers("abc").meta_labelled
        ).count("EqualTo(ticker,abc)")
        == 2
    )


def test_training_data_scans_each_log_once(large, sample_market):
    plan = get_physical_plan(Market(large, sample_market).meta_labelled)
    assert [
        plan.count(f"/{table}.parquet")
        for table in ("price_bars", "investor_flows", "predictions")
    ] == [1, 1, 1]


def test_exploded_universe_members_are_not_broadcast(spark, sample_market):
    # Spark must not estimate the members to be as small as the lists they come from.
    assert "Broadcast" not in get_physical_plan(Market(spark, sample_market).signals)


def test_repartition_uses_all_cores_and_scales_with_input_size(
    large, sample_market, monkeypatch, tmp_path
):
    def get_num_partitions() -> int:
        plan = get_physical_plan(
            skew.repartition_for_parallelism(
                PRICE_BARS.read(large, sample_market), "ticker"
            )
        )
        return int(re.search(r"hashpartitioning\(ticker, (\d+)\)", plan)[1])

    assert get_num_partitions() == large.sparkContext.defaultParallelism
    monkeypatch.setattr(
        skew,
        "INPUT_BYTES_PER_TASK",
        Market(large, sample_market).input_bytes(PRICE_BARS) // 20,
    )
    assert get_num_partitions() == 20
    exported_df = prices.export_ticker_files(
        large, sample_market, output_dir=str(tmp_path)
    )
    assert (
        len(list(tmp_path.rglob("*.csv")))
        == exported_df.select("ticker").distinct().count()
    )


@pytest.mark.parametrize(
    "job",
    [
        quality.bar_quality_audit,
        trading.universe_portfolio,
        trading.strategy_leaderboard,
    ],
)
def test_large_tables_avoid_broadcast_cross_join_single_partition_and_python_udfs(
    large, sample_market, job
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python|InArrow",
        get_physical_plan(job(large, sample_market)),
    )


def test_salted_join_replicates_lookup_rows_only_for_hot_keys(large):
    skewed_df = large.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = large.range(20_000).selectExpr("id AS key", "-id AS value")
    with mock.patch.object(skew, "_join_copies", wraps=skew._join_copies) as join_spy:
        joined_df = skew.hot_key_left_join(skewed_df, lookup_df, "key", "id")
    assert (
        set(joined_df.collect())
        == set(skewed_df.join(lookup_df, "key", "left").collect())
        and joined_df.count() == 30_000
    )
    salt_counts = (
        join_spy.call_args.args[1].selectExpr("key = 0", "size(salts)").distinct()
    )
    assert sorted(salt_counts.collect()) == [
        (False, 1),
        (True, skew.HOT_KEY_SALT_BUCKETS),
    ]


@pytest.mark.parametrize(
    ("words", "most_others"), [(bloom.BLOOM_FILTER_WORDS, 500), (1000, 600_000)]
)
def test_bloom_filter_has_no_false_negatives_at_high_cardinality(
    large, words, most_others
):
    df = large.range(1_200_000).selectExpr(
        "'T' || id AS ticker", "id % 2 = 0 AS is_listed"
    )
    filtered_df = bloom.bloom_semi_join(
        df, df.filter("is_listed").select("ticker"), "ticker", words
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(is_listed)", "count_if(NOT is_listed)"
    ).first()
    assert true_positives == 600_000 and false_positives <= most_others
