"""Backtest trading signals by simulating each account's cash and shares.

An order is decided at one bar's close and filled at the next bar's open. Its size is a whole number of shares that
depends on the cash left by earlier trades, so this is the only step that window functions cannot express. It is a
fold over each account's bars with Spark's ``aggregate``, inside the JVM. The result is a ledger with one row per
bar, and every report is an ordinary query on that ledger.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tickerloom.columns import SIGNAL_RECENCY_COLUMNS, TICKER_DATE_KEYS
from tickerloom.functions.numbers import is_finite
from tickerloom.functions.sql import with_columns, literal, to_aliased_columns, struct
from tickerloom.operators.bars import find_undated_records
from tickerloom.operators.deliveries import get_latest_records
from tickerloom.settings import SALES_DUTY, TradingRules

IS_TRADABLE = (
    f"(open > 0 AND close > 0 AND {is_finite('open')} AND {is_finite('close')})"
)

# Values available at the open of bar ``i``: the previous bar's signal and close, and the fill price.
_SIGNAL = "get(signals, i - 1)"
_CLOSE = "get(bars, i - 1).close"
_PRICE = "bars[i].open"

_STATE_COLUMNS = ("shares", "cash", "entry_price", "blocked")


def get_latest_signal_bars(log_df: DataFrame) -> DataFrame:
    """Return the latest record per ticker and date. An untradable record still supersedes earlier ones."""
    return get_latest_records(
        log_df.filter("date IS NOT NULL"), TICKER_DATE_KEYS, SIGNAL_RECENCY_COLUMNS
    )


def find_untradable_signal_bars(log_df: DataFrame) -> DataFrame:
    """Return undated records and latest bars with invalid prices, each with a ``reason``."""
    is_untradable = f"{IS_TRADABLE} IS NOT TRUE"
    return find_undated_records(log_df).unionByName(
        with_columns(
            get_latest_signal_bars(log_df).filter(is_untradable),
            reason="'unusable price'",
        )
    )


def build_standard_strategies(rules: TradingRules) -> dict[str, TradingRules]:
    """Return the signal-following strategy and a buy-and-hold benchmark with otherwise identical rules."""
    return {"signal": rules, "buy_and_hold": replace(rules, signal=None)}


def ledger(
    bars_df: DataFrame,
    series_keys: Sequence[str],
    rules: TradingRules = TradingRules(),
    opening: DataFrame | None = None,
) -> DataFrame:
    """Simulate trading each series in its own account. ``bars_df`` must have one row per series and date.

    Returns one row per bar with valid prices: ``date``, ``bar_no``, ``open``, ``close`` and ``signal``; the
    ``shares``, ``cash`` and ``equity`` after any fill at its open; and that fill's ``side``, ``traded`` shares,
    ``fee``, ``trade_no`` and ``exit_reason``, all null on a bar without a fill.

    ``opening`` provides the initial state of accounts being resumed: their ``shares`` and ``cash``, the position's
    ``entry_price``, and whether re-entry is ``blocked`` after a stop-loss or take-profit exit. This state is sufficient
    if the rules satisfy ``can_resume``. With ``opening``, every output row also has ``entry_price`` and ``blocked``
    as of the end of the series.
    """
    accounts_df = _init_accounts(bars_df, series_keys, (), {(): rules})
    if opening is None:
        return _simulate_trading(accounts_df, series_keys)
    resumed_df = accounts_df.join(
        opening.select(*series_keys, *_STATE_COLUMNS), list(series_keys), "left"
    )
    accounts_df = with_columns(
        resumed_df,
        **{
            f"starting_{field}": f"coalesce({field}, starting_{field})"
            for field in _STATE_COLUMNS
        },
    )
    return _simulate_trading(
        accounts_df,
        (
            *series_keys,
            f"{_entry_price_sql('final.since')} AS entry_price",
            "final.blocked",
        ),
    )


def can_resume(rules: TradingRules) -> bool:
    """Return whether fills under these rules are independent of where the series starts and ends."""
    return rules.signal == "signal" and not rules.close_at_end


def build_scenario_ledgers(
    bars_df: DataFrame,
    series_keys: Sequence[str],
    scenario_columns: Sequence[str],
    scenarios: Mapping[object, TradingRules],
) -> DataFrame:
    """Build one ``ledger`` per scenario with a single shuffle of the bars.

    Each scenario's key, a value or a tuple of values, is returned in ``scenario_columns``.
    """
    return _simulate_trading(
        _init_accounts(bars_df, series_keys, scenario_columns, scenarios),
        (*series_keys, *scenario_columns),
    )


def _simulate_trading(
    accounts_df: DataFrame, account_exprs: Sequence[str]
) -> DataFrame:
    accounts_df = with_columns(
        accounts_df, final=_simulate_account_sql(keep_fills=True)
    )
    bars_held = "coalesce(get(final.fill_bars, k + 1), size(bars)) - i"
    state_per_bar = f"flatten(transform(final.fill_bars, (i, k) -> array_repeat({_fill_sql('final')}, {bars_held})))"
    positions_df = with_columns(accounts_df, held=state_per_bar)
    exploded_df = positions_df.selectExpr(
        *account_exprs, "posexplode(arrays_zip(bars, signals, held)) AS (bar_no, day)"
    )
    is_fill = "bar_no > 0 AND bar_no = day.held.since"
    return exploded_df.selectExpr(
        *exploded_df.columns[: len(account_exprs)],
        "day.bars.date",
        "bar_no",
        "day.bars.open",
        "day.bars.close",
        "day.signals AS signal",
        "day.held.shares",
        "day.held.cash",
        "day.held.cash + day.held.shares * day.bars.close AS equity",
        *(
            f"CASE WHEN {is_fill} THEN day.held.{field} END AS {field}"
            for field in ("side", "traded", "fee", "trade_no", "exit_reason")
        ),
    )


def find_break_even_commission(
    bars_df: DataFrame,
    series_keys: Sequence[str],
    rules: TradingRules,
    max_commission: float = 0.03,
    iterations: int = 20,
) -> DataFrame:
    """Find each series' break-even ``commission`` by bisection. Sells also incur sales duty.

    ``status`` is 'never' if the signals are unprofitable even at zero commission, 'above_range' if they are still
    profitable at ``max_commission``, and 'found' otherwise. The search runs within each account's row, in one pass.
    """

    def is_profitable_sql(commission: str) -> str:
        rates = commission, f"({commission} + {literal(SALES_DUTY)})"
        return _simulate_account_sql(
            *rates,
            result="account.cash + account.shares * element_at(bars, -1).close > starting_cash",
        )

    upper_bound = literal(float(max_commission))
    midpoint = "((span.low + span.high) / 2)"
    status = f"CASE WHEN NOT ({is_profitable_sql('0D')}) THEN 'never' WHEN {is_profitable_sql(upper_bound)} THEN 'above_range' ELSE 'found' END"
    bisect_step = f"IF({is_profitable_sql(midpoint)}, {struct(low=midpoint, high='span.high')}, {struct(low='span.low', high=midpoint)})"
    search = f"aggregate(array_repeat(0, {iterations}), {struct(low='0D', high=upper_bound)}, (span, unused) -> {bisect_step}).low"
    accounts_df = with_columns(
        _init_accounts(bars_df, series_keys, (), {(): rules}), status=status
    )
    return accounts_df.selectExpr(
        *series_keys,
        "status",
        f"CASE WHEN status = 'found' THEN {search} END AS commission",
    )


def _init_accounts(
    bars_df: DataFrame,
    series_keys: Sequence[str],
    scenario_columns: Sequence[str],
    scenarios: Mapping[object, TradingRules],
) -> DataFrame:
    """Build one row per series and scenario, with its trading parameters and arrays of daily bars and signals."""
    signal_columns = sorted({rules.signal for rules in scenarios.values()} - {None})
    bar_fields = ", ".join(("date", "open", "close", *signal_columns))
    series_df = (
        bars_df.filter(IS_TRADABLE)
        .groupBy(*series_keys)
        .agg(
            *to_aliased_columns(bars=f"sort_array(collect_list(struct({bar_fields})))")
        )
    )
    scenario_structs = []
    for key, rules in scenarios.items():
        key_values = key if isinstance(key, tuple) else (key,)
        scenario_structs.append(
            struct(
                **dict(zip(scenario_columns, map(literal, key_values), strict=True)),
                **_rules_to_sql(rules),
            )
        )
    return series_df.selectExpr(
        *series_keys, "bars", f"inline(array({', '.join(scenario_structs)}))"
    )


def _rules_to_sql(rules: TradingRules) -> dict[str, str]:
    signal = f"int(bar.{rules.signal})" if rules.signal else "IF(i = 0, 1, NULL)"
    if rules.close_at_end:
        signal = f"IF(i = size(bars) - 2, 0, {signal})"
    params = {
        "starting_cash": rules.starting_cash,
        "stake": rules.stake,
        "buy_rate": rules.buy_rate,
        "sell_rate": rules.sell_rate,
        "stop_level": rules.stop_pct and 100 - rules.stop_pct,
        "take_level": rules.take_pct and 100 + rules.take_pct,
    }
    param_exprs = {name: f"double({literal(value)})" for name, value in params.items()}
    initial_state = {
        "starting_shares": "0L",
        "starting_entry_price": "double(NULL)",
        "starting_blocked": "false",
    }
    return {
        "signals": f"transform(bars, (bar, i) -> {signal})",
        **initial_state,
        **param_exprs,
    }


def _simulate_account_sql(
    buy_rate: str = "buy_rate",
    sell_rate: str = "sell_rate",
    *,
    keep_fills: bool = False,
    result: str = "account",
) -> str:
    """Return SQL that simulates an account over all its bars.

    After a stop-loss or take-profit exit, the account is ``blocked`` until the signal is 0. With ``keep_fills``, the
    state also records the bar index, shares and cash at the start and after each fill. Spark copies the accumulator
    at every step, so this history is limited to three numeric arrays and other fill details are derived afterwards.
    """
    initial_state = {
        "since": "0",
        "shares": "starting_shares",
        "cash": "starting_cash",
        "blocked": "starting_blocked",
    }
    history_fields = (
        {"fill_bars": "since", "fill_shares": "shares", "fill_cash": "cash"}
        if keep_fills
        else {}
    )

    def state_after_fill_sql(shares: str, cash: str, blocked: str) -> str:
        state = {"since": "i", "shares": shares, "cash": cash, "blocked": blocked}
        return struct(
            **state,
            **{
                name: f"concat(account.{name}, array({state[field]}))"
                for name, field in history_fields.items()
            },
        )

    order_size = f"floor(stake * account.cash / {_CLOSE})"
    cost = f"({order_size} * {_PRICE} + {order_size} * {_PRICE} * {buy_rate})"
    proceeds = f"(account.shares * {_PRICE} - account.shares * {_PRICE} * {sell_rate})"
    unblocked_state = {
        field: f"account.{field}" for field in (*initial_state, *history_fields)
    } | {"blocked": "false"}
    step = f"""CASE
        WHEN account.shares > 0 THEN IF(
            {_exit_reason_sql("account.since")} IS NULL,
            account,
            {state_after_fill_sql("0L", f"account.cash + {proceeds}", f"{_SIGNAL} IS DISTINCT FROM 0")}
        )
        WHEN account.blocked THEN IF({_SIGNAL} = 0, {struct(**unblocked_state)}, account)
        WHEN {_SIGNAL} = 1 AND {order_size} > 0 AND {cost} <= account.cash
            THEN {state_after_fill_sql(order_size, f"account.cash - {cost}", "false")}
        ELSE account
    END"""
    initial_value = struct(
        **initial_state,
        **{
            name: f"array({initial_state[field]})"
            for name, field in history_fields.items()
        },
    )
    return f"aggregate(sequence(0, size(bars) - 1), {initial_value}, (account, i) -> {step}, account -> {result})"


def _entry_price_sql(entry_bar: str) -> str:
    """Return SQL for the entry price at ``entry_bar``. No order fills at bar 0, so it denotes a resumed position."""
    return f"IF({entry_bar} = 0, starting_entry_price, bars[{entry_bar}].open)"


def _exit_reason_sql(entry_bar: str) -> str:
    """Return SQL for why a position entered at ``entry_bar`` exits at the open of bar ``i``, or null if it is held."""
    return f"""CASE
        WHEN stop_level * {_entry_price_sql(entry_bar)} >= 100 * {_CLOSE} THEN 'stop_loss'
        WHEN take_level * {_entry_price_sql(entry_bar)} <= 100 * {_CLOSE} THEN 'take_profit'
        WHEN {_SIGNAL} = 0 THEN 'signal'
    END"""


def _fill_sql(account: str) -> str:
    """Return SQL for the account's fill ``k``, at bar ``i``. Fill 0 is the initial state; then buys and sells alternate."""
    is_buy = f"{account}.fill_shares[k] > 0"
    traded_shares = (
        f"greatest({account}.fill_shares[k], get({account}.fill_shares, k - 1))"
    )
    return struct(
        since="i",
        shares=f"{account}.fill_shares[k]",
        cash=f"{account}.fill_cash[k]",
        side=f"IF({is_buy}, 'buy', 'sell')",
        traded=traded_shares,
        fee=f"{traded_shares} * {_PRICE} * IF({is_buy}, buy_rate, sell_rate)",
        trade_no="int((k + 1 + int(starting_shares > 0)) div 2)",
        exit_reason=f"IF(k = 0 OR {is_buy}, NULL, {_exit_reason_sql(f'{account}.fill_bars[k - 1]')})",
    )
