"""Test sampling and approximate aggregations against exact results."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, query_duckdb
from tickerloom.operators.profiles import compute_correlations
from tickerloom.operators.universes import parse_list_members, sample_members
from tickerloom.plans import lists, quality


@pytest.fixture(params=["sample_market", "odd_market", "empty_market"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    month_by_date = {
        day["date"]: day["j_date"][:7]
        for day in query_duckdb("open_days", data_dir).to_pylist()
    }
    bars_by_month = defaultdict(list)
    for bar in pq.read_table(
        f"{data_dir}/price_bars.parquet", columns=["ticker", "date"]
    ).to_pylist():
        for month in (
            (month_by_date[bar["date"]], "all") if bar["date"] in month_by_date else ()
        ):
            bars_by_month[month].append((bar["ticker"], bar["date"]))
    estimates = {
        month: counts
        for month, *counts in quality.approx_market_coverage(spark, data_dir).collect()
    }
    assert estimates == {
        month: [
            len(bars),
            pytest.approx(len(dict(bars)), rel=0.05),
            pytest.approx(len(set(bars)), rel=0.05),
        ]
        for month, bars in bars_by_month.items()
    }


def test_correlations_match_numpy_for_low_variance_constants_and_pairwise_nulls(spark):
    steps = np.arange(500.0)
    columns = {
        "tiny": 0.05 + 1e-9 * np.sin(steps),
        "wave": np.sin(steps) + 0.5 * np.cos(steps),
        "constant": np.full(500, 0.1),
        "early": np.where(steps < 100, steps**2, np.nan),
        "late": np.where(steps >= 99, np.cos(steps), np.nan),
        "step": np.where(steps < 100, 1e6 + 1e-2 * np.sin(steps), 0),
    }
    table = pa.table(
        {name: pa.array(values, from_pandas=True) for name, values in columns.items()}
    )
    actual = compute_correlations(
        spark.createDataFrame(table).repartition(5), list(columns)
    ).collect()
    assert len(actual) == 15
    for a, b, row_count, correlation in actual:
        x, y = (columns[name][~np.isnan(columns[a] + columns[b])] for name in (a, b))
        expected = (
            pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-7)
            if np.ptp(x) and np.ptp(y)
            else None
        )
        assert (row_count, correlation) == (len(x), expected), (a, b)


def test_correlations_include_all_feature_pairs_for_empty_input(spark, empty_market):
    assert Counter(
        pair[2:] for pair in quality.feature_correlations(spark, empty_market).collect()
    ) == {(0, None): 231}


def test_sample_has_distinct_members_and_is_reproducible(spark, data_dir):
    members = {
        tuple(m.values())
        for m in query_duckdb("read_universes", data_dir)
        .drop_columns("position")
        .to_pylist()
    }
    universe_sizes = Counter(universe_id for universe_id, _, _ in members)
    sample = lists.sample_tickers(spark, data_dir, size=3)
    draws = sample.collect()
    assert len(
        {(d.universe_id, d.ticker, d.axis_position) for d in draws} & members
    ) == len(draws)
    expected = [
        (universe_id, i + 1, size)
        for universe_id, size in universe_sizes.items()
        for i in range(min(size, 3))
    ]
    assert sorted((d.universe_id, d.draw_no, d.members) for d in draws) == sorted(
        expected
    )
    assert_same_rows(lists.sample_tickers(spark, data_dir, size=3), sample)


def test_sampling_is_uniform_despite_duplicate_members(spark):
    members = parse_list_members(
        spark.range(4000).selectExpr("id AS universe_id", "'a,a,a,a,b,c,d' AS content")
    )
    first, second = (
        {d.universe_id: d.ticker for d in sample_members(members, 1, seed).collect()}
        for seed in (1, 2)
    )
    assert Counter(first.values()) == dict.fromkeys(
        "abcd", pytest.approx(1000, abs=100)
    )
    assert first != second
