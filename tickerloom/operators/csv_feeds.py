"""CSV schemas of the exchange's feeds, and conversion of parsed lines to landing log records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickerloom.columns import (
    BAR_RECENCY_COLUMNS,
    FLOW_MEASURES,
    FLOW_RECENCY_COLUMNS,
    INDEX_RECENCY_COLUMNS,
    SIGNAL_RECENCY_COLUMNS,
)
from tickerloom.functions.csv_text import (
    parse_any_number,
    parse_decimal,
    parse_whole_number,
)
from tickerloom.functions.sql import with_columns
from tickerloom.operators.csv_lines import BAR_FILE_COLUMNS, CsvColumn

_DATE, _OPEN, _HIGH, _LOW, _CLOSE, _FINAL, _VOLUME, _NAME = BAR_FILE_COLUMNS
_OHLCV = (_OPEN, _HIGH, _LOW, _CLOSE, _VOLUME)

# Line numbers are 32-bit integers, so a file always has fewer lines than this.
IDS_PER_FILE = 2**31
_NUMBERING_TASKS = 1024


@dataclass(frozen=True)
class CsvFeed:
    """A feed's schema: its series key (taken from file names), ingestion time and record ID columns, and data columns."""

    series: str
    recency: tuple[str, str]
    columns: tuple[CsvColumn, ...]

    @property
    def headers(self) -> dict[str, str]:
        """A mapping from column name to CSV header."""
        return {column.name: column.header for column in self.columns}


CSV_FEEDS = {
    "price_bars": CsvFeed(
        "ticker",
        BAR_RECENCY_COLUMNS,
        (
            _DATE,
            CsvColumn("J-Date", "j_date"),
            *_OHLCV,
            _FINAL,
            CsvColumn("Value", "value", parse_any_number),
            CsvColumn("No", "trade_count", parse_whole_number),
            _NAME,
            CsvColumn("Market", "market"),
        ),
    ),
    "investor_flows": CsvFeed(
        "ticker",
        FLOW_RECENCY_COLUMNS,
        (
            CsvColumn("date", "date"),
            *(CsvColumn(name, name, parse_any_number) for name in FLOW_MEASURES),
        ),
    ),
    "index_bars": CsvFeed(
        "index_code",
        INDEX_RECENCY_COLUMNS,
        (
            CsvColumn("J-Date", "j_date"),
            *_OHLCV,
            CsvColumn("Adj Close", "adj_close", parse_decimal),
        ),
    ),
    "signal_bars": CsvFeed(
        "ticker",
        SIGNAL_RECENCY_COLUMNS,
        (
            _DATE,
            *_OHLCV,
            CsvColumn(
                "signal",
                "signal",
                lambda text: f"try_cast({parse_whole_number(text)} AS int)",
            ),
        ),
    ),
}


def assign_file_numbers(files_df: DataFrame, start: int) -> DataFrame:
    """Add a unique ``file_no`` of at least ``start``. Hash buckets are numbered independently, so there are gaps."""
    bucketed_df = with_columns(files_df, share=f"pmod(hash(path), {_NUMBERING_TASKS})")
    idx_in_bucket = (
        "row_number() OVER (PARTITION BY share ORDER BY path, landed_at) - 1L"
    )
    return with_columns(
        bucketed_df,
        file_no=f"{start}L + share + {_NUMBERING_TASKS} * ({idx_in_bucket})",
    ).drop("share")


def lines_to_log_records(lines_df: DataFrame, feed: CsvFeed) -> DataFrame:
    """Convert valid ``parse_lines`` rows from numbered files to the feed's landing log schema.

    Each record ID has the file number in its high bits and the line number in its low bits. IDs are therefore
    unique, and the later of two lines for the same date takes precedence during deduplication.
    """
    timestamp_column, id_column = feed.recency
    return lines_df.selectExpr(
        f"file_no * {IDS_PER_FILE} + line_no AS {id_column}",
        f"ticker AS {feed.series}",
        *(column.name for column in feed.columns),
        f"landed_at AS {timestamp_column}",
    )
