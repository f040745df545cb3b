"""Study and trading settings, validated on construction so invalid values fail before any job starts."""

from dataclasses import dataclass
from datetime import date
from enum import IntEnum

THURSDAY, FRIDAY = 3, 4

# Exchange fees as fractions of trade value. Commission applies to all trades; duty applies only to sales.
COMMISSION = 0.00464
SALES_DUTY = 0.0008
COMMISSION_AND_DUTY = 0.00544


class LabelMethod(IntEnum):
    """Methods for labelling a trading session as "up"."""

    NEXT_RETURN = 0
    MOVING_AVERAGE = 1
    FORWARD_RETURN = 2
    FOURIER = 3


@dataclass(frozen=True)
class Study:
    """Configuration shared by all data preparation jobs.

    Attributes:
        start, end: Inclusive date range of the study.
        weekend: Days of the week on which the exchange is closed; Monday is 0.
        label_method: Method used to compute the ``label`` column, 0 to 3.
        fourier_terms: Number of Fourier terms retained in the smoothed close.
        scored_sessions: Number of most recent sessions covered by the primary model's predictions.
        index_codes: Market indexes to load.
    """

    start: date = date(2022, 6, 1)
    end: date = date(2023, 12, 15)
    weekend: tuple[int, ...] = (THURSDAY, FRIDAY)
    label_method: int = LabelMethod.MOVING_AVERAGE
    fourier_terms: int = 100
    scored_sessions: int = 65
    index_codes: tuple[str, ...] = ("CWI", "EWI", "MKT2I")

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the range is reversed: start {self.start} is later than end {self.end}"
            )
        if not set(self.weekend) <= set(range(7)):
            raise ValueError(
                f"weekend days run from 0 (Monday) to 6 (Sunday), got {self.weekend}"
            )
        if self.label_method not in list(LabelMethod):
            raise ValueError(
                f"the label method must be 0, 1, 2 or 3, got {self.label_method}"
            )
        if self.fourier_terms < 1 or self.scored_sessions < 1:
            raise ValueError("fourier_terms and scored_sessions must be at least 1")
        if not self.index_codes or len(set(self.index_codes)) < len(self.index_codes):
            raise ValueError(
                f"index codes must be given, each once, got {self.index_codes}"
            )


@dataclass(frozen=True)
class TradingRules:
    """Rules for converting signals into trades in a long-only account.

    Attributes:
        signal: Signal column (1 = long, 0 = flat), or ``None`` to buy on the first bar and hold.
        starting_cash: Initial cash balance.
        stake: Fraction of available cash allocated to each buy order.
        buy_rate, sell_rate: Fees as fractions of fill value.
        stop_pct, take_pct: Sell once a close is this many percent below or above the entry price.
        close_at_end: Sell any open position at the last bar's open.
    """

    signal: str | None = "signal"
    starting_cash: float = 10_000_000.0
    stake: float = 0.95
    buy_rate: float = COMMISSION
    sell_rate: float = COMMISSION_AND_DUTY
    stop_pct: float | None = None
    take_pct: float | None = None
    close_at_end: bool = False

    def __post_init__(self) -> None:
        if not self.starting_cash > 0:
            raise ValueError(
                f"starting cash must be positive, got {self.starting_cash}"
            )
        if not 0 < self.stake <= 1:
            raise ValueError(
                f"the stake must be above 0 and at most 1, got {self.stake}"
            )
        if not (abs(self.buy_rate) < 1 and abs(self.sell_rate) < 1):
            raise ValueError(
                f"fee rates are shares of a trade's value, got {self.buy_rate} and {self.sell_rate}"
            )
        if any(
            barrier is not None and not barrier > 0
            for barrier in (self.stop_pct, self.take_pct)
        ):
            raise ValueError(
                f"barriers must be positive percentages, got {self.stop_pct} and {self.take_pct}"
            )
