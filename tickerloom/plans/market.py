"""The derived tables of a study and the dependencies between them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.columns import (
    BAR_RECENCY_COLUMNS,
    FEATURES,
    FLOW_RECENCY_COLUMNS,
    HISTORY_COLUMNS,
    SIGNAL_BAR_COLUMNS,
    STOCK_FEATURE_COLUMNS,
    TICKER_DATE_KEYS,
)
from tickerloom.operators import (
    bars,
    features,
    flows,
    indexes,
    panels,
    predictions,
    universes,
)
from tickerloom.operators.calendars import Sessions, date_range_sql, build_calendar
from tickerloom.operators.deliveries import repartition_by_ticker
from tickerloom.operators.labels import with_meta_label
from tickerloom.settings import Study
from tickerloom.sources import files
from tickerloom.sources.bucketed import bucket_count
from tickerloom.sources.outputs import OutputFolder
from tickerloom.sources.tables import (
    HOLIDAYS,
    INDEX_BARS,
    INVESTOR_FLOWS,
    PREDICTIONS,
    PRICE_BARS,
    UNIVERSES,
    InputTable,
)

_BUCKET_PARTS = 4


class Market:
    """Lazy DataFrames for every table that a study derives from one data folder.

    Each input is read, and its schema validated, on first use. A DataFrame passed under an input's name, such as
    ``universes=my_lists``, overrides the stored table.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        study: Study = Study(),
        **inputs: DataFrame | None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.study = study
        self._inputs = {name: df for name, df in inputs.items() if df is not None}

    def read(self, table: InputTable) -> DataFrame:
        """Return a raw input table."""
        if table.name not in self._inputs:
            self._inputs[table.name] = table.read(self.spark, self.data_dir)
        return self._inputs[table.name]

    def require(self, *tables: InputTable) -> None:
        """Fail fast if an input is missing or has the wrong schema."""
        for table in tables:
            self.read(table)

    def of_tickers(self, *tickers: str) -> "Market":
        """Return a market with bars and flows filtered to ``tickers``. The filter is pushed down to both scans."""
        logs = {
            log.name: self.read(log).filter(F.col("ticker").isin(*tickers))
            for log in (PRICE_BARS, INVESTOR_FLOWS)
        }
        return Market(self.spark, self.data_dir, self.study, **(self._inputs | logs))

    def input_bytes(self, *tables: InputTable) -> int:
        """Return the on-disk size of the given inputs, used to choose output partition counts."""
        return sum(
            files.size_in_bytes(self.spark, table.path(self.data_dir))
            for table in tables
        )

    def buckets(self, *tables: InputTable) -> int:
        """Return the bucket count for a table derived from the given inputs."""
        return bucket_count(self.spark, self.input_bytes(*tables))

    # Calendar and universes

    @cached_property
    def calendar(self) -> DataFrame:
        """Every day in the study range."""
        return build_calendar(self.read(HOLIDAYS), self.study)

    @cached_property
    def sessions(self) -> Sessions:
        """The trading days in the study range."""
        return Sessions.of(self.calendar.filter("is_session"))

    @cached_property
    def scored_days(self) -> Sessions:
        """The trailing sessions covered by the primary model's predictions."""
        return self.sessions.last(self.study.scored_sessions)

    @cached_property
    def members(self) -> DataFrame:
        """The members of every universe."""
        return universes.parse_list_members(self.read(UNIVERSES))

    @cached_property
    def list_sizes(self) -> DataFrame:
        """The member count of every universe."""
        return universes.list_sizes(self.read(UNIVERSES))

    @cached_property
    def listed(self) -> DataFrame:
        """The distinct tickers across all universes."""
        return universes.listed_tickers(self.read(UNIVERSES))

    def mostly_listed(self, deliveries: DataFrame) -> DataFrame:
        """Prefilter deliveries to the listed tickers without shuffling them. Rows of other tickers may remain."""
        return universes.prefilter_by_tickers(deliveries, self.listed)

    # Prices

    @cached_property
    def session_deliveries(self) -> DataFrame:
        """All bar deliveries dated on a trading day."""
        return self.read(PRICE_BARS).filter(self.sessions.includes())

    @cached_property
    def _current_bars(self) -> DataFrame:
        return bars.current_bars(self.mostly_listed(self.session_deliveries))

    @cached_property
    def traded_bars(self) -> DataFrame:
        """The latest bar per listed ticker and session, before gap filling."""
        return universes.filter_to_tickers(self._current_bars, self.listed)

    @cached_property
    def aligned_bars(self) -> DataFrame:
        """One gap-filled bar per listed ticker and session."""
        return bars.align_bars(self.traded_bars, self.sessions)

    @cached_property
    def labelled_bars(self) -> DataFrame:
        """A cheaper version of ``stock_features`` that skips the smoothed close."""
        return features.compute_price_features(self.aligned_bars, self.study)

    @cached_property
    def stock_features(self) -> DataFrame:
        """The aligned bars with rates, scaled volume, smoothed close and label."""
        return features.with_smooth_close(self.labelled_bars, self.study).selectExpr(
            *STOCK_FEATURE_COLUMNS
        )

    # Investor flows

    @cached_property
    def flow_deliveries(self) -> DataFrame:
        """All flow deliveries dated within the study range, including non-trading days."""
        return flows.dated_flows(self.read(INVESTOR_FLOWS)).filter(
            date_range_sql(self.study.start, self.study.end)
        )

    @cached_property
    def session_flow_deliveries(self) -> DataFrame:
        """All flow deliveries dated on a trading day."""
        return flows.dated_flows(self.read(INVESTOR_FLOWS)).filter(
            self.sessions.includes()
        )

    @cached_property
    def _current_flows(self) -> DataFrame:
        return flows.get_latest_flows(self.mostly_listed(self.flow_deliveries))

    @cached_property
    def flow_features(self) -> DataFrame:
        """Scaled, gap-filled flows per listed ticker and session."""
        return flows.align_flows(
            universes.filter_to_tickers(self._current_flows, self.listed), self.sessions
        )

    # Joined prices and flows

    @cached_property
    def paired_feeds(self) -> DataFrame:
        """The listed tickers' latest bars joined with their latest flows, before gap filling."""
        return universes.filter_to_tickers(
            features.join_feeds(self._current_bars, self._current_flows), self.listed
        )

    @cached_property
    def labelled_history(self) -> DataFrame:
        """A cheaper version of ``history`` that skips the smoothed close."""
        return features.compute_paired_features(
            self.paired_feeds, self.sessions, self.study
        )

    @cached_property
    def history(self) -> DataFrame:
        """``stock_features`` and ``flow_features`` for the tickers that have both."""
        return features.with_smooth_close(self.labelled_history, self.study).selectExpr(
            *HISTORY_COLUMNS
        )

    @cached_property
    def covered_members(self) -> DataFrame:
        """The members, flagged by whether each has bars and flows on any session. Reads only key columns."""
        return panels.with_coverage(
            self.members, self.session_deliveries, self.session_flow_deliveries
        )

    def save_balanced_members(
        self, output: OutputFolder
    ) -> tuple[DataFrame, DataFrame]:
        """Save the members of balanced universes, and return them along with ``labelled_history`` for their tickers.

        The raw logs are scanned once and materialized as ``paired_feeds``. That table determines which universes are
        balanced, so window functions run only over tickers in those universes.
        """
        paired = output.save("paired_feeds", self.paired_feeds)
        session_feeds = (
            paired.filter(self.sessions.includes(date_column))
            for date_column in ("bar_date", "flow_date")
        )
        members = output.save(
            "members",
            panels.filter_balanced_members(
                panels.with_coverage(self.members, *session_feeds)
            ),
        )
        member_feeds = universes.filter_to_tickers(
            paired, members.select("ticker").distinct()
        )
        return members, features.compute_paired_features(
            member_feeds, self.sessions, self.study
        )

    # Indexes

    @cached_property
    def index_bars(self) -> DataFrame:
        """The latest version of each bar for the study's indexes."""
        return indexes.get_latest_index_bars(self.read(INDEX_BARS), self.study)

    @cached_property
    def index_features(self) -> DataFrame:
        """Rates, scaled volume and labels for the study's indexes."""
        return indexes.derive_index_features(self.index_bars)

    # Primary model predictions

    @cached_property
    def matrices(self) -> DataFrame:
        """The latest valid prediction per universe and day."""
        return predictions.get_latest_predictions(
            self.read(PREDICTIONS), self.list_sizes, self.scored_days
        )

    @cached_property
    def signals(self) -> DataFrame:
        """The predicted signals by universe, ticker and date."""
        unpivoted = predictions.unpivot(self.matrices, self.members, self.scored_days)
        return unpivoted.select("universe_id", "ticker", "date", "day_idx", "signal")

    def on_scored_days(self, series: DataFrame) -> DataFrame:
        """Filter a per-session table to the days covered by the predictions."""
        return series.filter(self.scored_days.includes())

    def with_signals(self, series: DataFrame) -> DataFrame:
        """Join each scored universe's ``signal`` (null if missing) to its members' rows on the scored days.

        The join keys are ticker and date, which avoids skew when a ticker belongs to nearly every universe.
        """
        filled_matrices = predictions.fill_missing_days(self.matrices, self.scored_days)
        member_signals = predictions.unpivot(
            filled_matrices, self.members, self.scored_days
        )
        return member_signals.join(self.on_scored_days(series), list(TICKER_DATE_KEYS))

    @cached_property
    def signal_bars(self) -> DataFrame:
        """Bars with the primary model's signals, per universe."""
        return self.with_signals(self.aligned_bars).select(*SIGNAL_BAR_COLUMNS)

    @cached_property
    def meta_labelled(self) -> DataFrame:
        """Bars, features and label with the primary model's signal and the meta-label, per universe."""
        return with_meta_label(self.with_signals(self.labelled_history))

    def save_scored_sessions(self, output: OutputFolder) -> tuple[DataFrame, DataFrame]:
        """Save ``scored_sessions`` and derive ``signal_bars`` and ``meta_labelled`` from it, aligning bars once."""
        history = features.compute_paired_features(
            self.paired_feeds, self.sessions, self.study, need_flows=False
        )
        columns = (*SIGNAL_BAR_COLUMNS, *FEATURES, "label", "has_flows")
        scored = output.save(
            "scored_sessions", self.with_signals(history).select(*columns)
        )
        return scored.select(*SIGNAL_BAR_COLUMNS), with_meta_label(
            scored.filter("has_flows").drop("has_flows")
        )


class RepartitionedMarket(Market):
    """A ``Market`` for jobs that align bars and flows separately. Counts each log so it needs one shuffle, not two."""

    def buckets(self, *tables: InputTable) -> int:
        """Use smaller buckets to avoid spills: a task that joins and writes one holds several sorts in memory."""
        return bucket_count(self.spark, _BUCKET_PARTS * self.input_bytes(*tables))

    @cached_property
    def _current_bars(self) -> DataFrame:
        return bars.current_bars(
            repartition_by_ticker(
                self.mostly_listed(self.session_deliveries), BAR_RECENCY_COLUMNS
            )
        )

    @cached_property
    def _current_flows(self) -> DataFrame:
        return flows.get_latest_flows(
            repartition_by_ticker(
                self.mostly_listed(self.flow_deliveries), FLOW_RECENCY_COLUMNS
            )
        )
