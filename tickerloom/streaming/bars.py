"""Streaming jobs for price bars and investor flows."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.columns import (
    BAR_RECENCY_COLUMNS,
    FLOW_RECENCY_COLUMNS,
    PRICE_COLUMNS,
    PRICE_COLUMN_BY_RATE,
    TICKER_DATE_KEYS,
)
from tickerloom.functions.dates import parse_date
from tickerloom.functions.numbers import relative_change
from tickerloom.functions.sql import with_columns, literal, to_aliased_columns
from tickerloom.operators.bloom import bloom_semi_join
from tickerloom.operators.deliveries import without_nan
from tickerloom.operators.panels import lookup_panel_cells
from tickerloom.operators.skew import hot_key_left_join
from tickerloom.operators.universes import filter_to_tickers
from tickerloom.settings import Study
from tickerloom.sources.feeds import DEFAULT_BATCHES
from tickerloom.sources.tables import INVESTOR_FLOWS, PRICE_BARS
from tickerloom.streaming.runs import StreamRun, on_dates_of
from tickerloom.streaming.state import (
    ranked_struct_sql,
    is_from_current_batch,
    stream_adjacent_day_updates,
    stream_top_record_updates,
)

_PAIRED_BAR_COLUMNS = ("close", "volume")
_PAIRED_FLOW_COLUMNS = (
    "individual_buy_vol",
    "individual_sell_vol",
    "individual_ownership_change",
)
_COVERAGE_SCHEMA = """universe_id bigint, date date, members bigint, arrived bigint,
    is_complete boolean, completed_at timestamp_ntz"""


def stream_price_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    study: Study = Study(),
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each listed ticker's latest bars and their rates of change from the previous bar as records arrive.

    A bar depends on its predecessor and affects its successor, regardless of the gap between them. The state store
    holds both, so a batch reads no stored rates and writes only its new bars and their successors.
    """
    run = StreamRun("price_rates", spark, data_dir, study, output_dir)
    (bar_stream,) = run.read(
        batches,
        PRICE_BARS.only(*TICKER_DATE_KEYS, *BAR_RECENCY_COLUMNS, *PRICE_COLUMNS),
    )
    listed_tickers = run.market.listed
    num_days = (study.end - study.start).days + 1
    bars = bloom_semi_join(
        without_nan(bar_stream.filter(run.market.sessions.includes())),
        listed_tickers,
        "ticker",
    )
    adjacent_bars = stream_adjacent_day_updates(
        bars,
        "ticker",
        f"datediff(date, {literal(study.start)})",
        num_days,
        BAR_RECENCY_COLUMNS,
    )
    rates = filter_to_tickers(adjacent_bars, listed_tickers).selectExpr(
        "ticker",
        "later.date",
        "later.bar_id",
        "earlier.date AS prev_date",
        "earlier.final_price AS prev_price",
        *(
            f"{relative_change(f'later.{price_column}', 'earlier.final_price')} AS {rate_column}"
            for rate_column, price_column in PRICE_COLUMN_BY_RATE.items()
        ),
    )
    rates_table = run.output.table("rates", rates.schema, TICKER_DATE_KEYS)
    run.drain(rates, rates_table)
    return rates_table.current()


def stream_bar_flow_join(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    study: Study = Study(),
    output_dir: str | None = None,
) -> DataFrame:
    """Join the latest bar and investor flows for each ticker and session as the two feeds arrive independently.

    A stream-stream join would retain and match every version of both sides. Instead, the state holds only the latest
    record of each side, even while it is unmatched, and a joined row is written whenever either side changes.
    """
    run = StreamRun("bar_flow_pairs", spark, data_dir, study, output_dir)
    bar_log = PRICE_BARS.only(
        *TICKER_DATE_KEYS, *BAR_RECENCY_COLUMNS, *_PAIRED_BAR_COLUMNS
    )
    flow_log = INVESTOR_FLOWS.only(
        *TICKER_DATE_KEYS, *FLOW_RECENCY_COLUMNS, *_PAIRED_FLOW_COLUMNS
    )
    bars, flows = map(without_nan, run.read(batches, bar_log, flow_log))
    parsed_flows = with_columns(flows, date_text="date", date=parse_date("date"))
    records = bars.unionByName(parsed_flows, allowMissingColumns=True)
    listed_tickers = run.market.listed

    ranked_structs = with_columns(
        bloom_semi_join(
            records.filter(run.market.sessions.includes()), listed_tickers, "ticker"
        ),
        bar=f"IF(bar_id IS NULL, NULL, {ranked_struct_sql(BAR_RECENCY_COLUMNS, _PAIRED_BAR_COLUMNS)})",
        flow=f"IF(flow_id IS NULL, NULL, {ranked_struct_sql(FLOW_RECENCY_COLUMNS, _PAIRED_FLOW_COLUMNS)})",
    )
    latest_records = ranked_structs.groupBy(*TICKER_DATE_KEYS).agg(
        *to_aliased_columns(bar="max(bar)", flow="max(flow)")
    )
    updated_pairs = latest_records.filter(
        f"bar IS NOT NULL AND flow IS NOT NULL AND ({is_from_current_batch('bar')} OR {is_from_current_batch('flow')})"
    )
    value_columns = [
        *(f"bar.{name}" for name in _PAIRED_BAR_COLUMNS),
        *(f"flow.{name}" for name in _PAIRED_FLOW_COLUMNS),
    ]
    pairs = filter_to_tickers(updated_pairs, listed_tickers).select(
        *TICKER_DATE_KEYS, "bar.bar_id", "flow.flow_id", *value_columns
    )
    rejected = with_columns(
        records.filter("date IS NULL"),
        reason="IF(date_text IS NULL, 'missing date', 'invalid date')",
    )

    pairs_table = run.output.table("pairs", pairs.schema, TICKER_DATE_KEYS)
    run.drain(pairs, pairs_table, rejected=rejected)
    return pairs_table.current()


def stream_universe_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    study: Study = Study(),
    output_dir: str | None = None,
) -> DataFrame:
    """Track how many members of each universe have a bar for each session, and when coverage became complete.

    Counts are recomputed from first arrivals rather than incremented, so no ticker is double-counted. A universe and
    session is recomputed only when a member has a new or earlier first arrival, not when a bar is merely corrected.
    """
    run = StreamRun("universe_coverage", spark, data_dir, study, output_dir)
    (bar_stream,) = run.read(batches, PRICE_BARS.only(*TICKER_DATE_KEYS, "fetched_at"))
    members = run.market.members
    sessions = run.market.sessions
    arrivals_table = run.output.table(
        "first_arrivals", bar_stream.schema, ("date", "ticker")
    )
    coverage_table = run.output.table(
        "coverage", _COVERAGE_SCHEMA, ("universe_id", "date")
    )

    def recompute_coverage(first_arrivals: DataFrame, batch_id: int) -> None:
        affected_cells = _find_affected_cells(
            members, with_columns(first_arrivals, day_pos=sessions.number_of())
        )
        covered_cells = lookup_panel_cells(
            affected_cells, on_dates_of(first_arrivals, arrivals_table), sessions
        )
        aggregations = to_aliased_columns(
            arrived="count(*)",
            is_complete="count(*) = members",
            completed_at="CASE WHEN count(*) = members THEN max(fetched_at) END",
        )
        coverage_table.write(
            batch_id,
            covered_cells.groupBy("universe_id", "date", "members").agg(*aggregations),
        )

    earliest_first_sql = "timestampdiff(MICROSECOND, fetched_at, TIMESTAMP_NTZ '1970-01-01') AS earliness"
    run.drain(
        stream_top_record_updates(
            bar_stream.filter(sessions.includes()),
            TICKER_DATE_KEYS,
            [earliest_first_sql],
        ),
        arrivals_table,
        recompute_coverage,
    )
    return coverage_table.current()


def _find_affected_cells(members: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return one row per member for each universe and ``day_pos`` that has at least one member in ``arrivals``."""
    days_by_ticker = arrivals.groupBy("ticker").agg(
        *to_aliased_columns(days="collect_list(day_pos)")
    )
    member_days = hot_key_left_join(members, days_by_ticker, "ticker", "universe_id")
    universe_days = member_days.selectExpr("universe_id", "explode(days) AS day_pos")
    days_by_universe = universe_days.groupBy("universe_id").agg(
        *to_aliased_columns(days="collect_set(day_pos)")
    )
    affected_members = hot_key_left_join(
        members, days_by_universe, "universe_id", "ticker"
    )
    return affected_members.selectExpr(
        "universe_id", "ticker", "members", "explode(days) AS day_pos"
    )
