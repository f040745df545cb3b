"""Small input tables for tests. All tickers, prices and malformed files are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tickerloom.columns import FLOW_MEASURES, OHLC, PRICE_COLUMNS
from tickerloom.sources import tables

INPUT_TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.InputTable)
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}

# Two of these differ only by a homoglyph; the last two sort differently by code point and by UTF-16 code unit.
EDGE_CASE_TICKERS = (
    "کی وب",
    "كی وب",
    "ن‌م+%20",
    "a/b:c='d\"[*]\\",
    "007",
    "CWI",
    "Ａ",
    "\U0001d400",
)
DAYS = [date(2022, 5, 25) + timedelta(offset) for offset in range(575)]
INVALID_VALUES = (None, math.nan, math.inf, -math.inf, 0.0, -5.0)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the input table's schema. Missing columns are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in INPUT_TABLES[table_name].types.items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_market_data(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all input tables to a data directory. Tables that are not provided are written empty."""
    for name in INPUT_TABLES:
        write_table(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)


class IncrementalMarketData:
    """A data directory in which the given log tables start empty and are appended to in batches."""

    def __init__(
        self, folder: Path, rows_by_table: dict[str, list[dict]], log_tables: list[str]
    ):
        self.path = str(folder)
        self._rows = rows_by_table
        self._logs = log_tables
        self._instalments = count()
        for name in INPUT_TABLES.keys() - log_tables:
            write_table(folder / f"{name}.parquet", name, rows_by_table.get(name, []))

    def deliver(self, row_slice: slice) -> None:
        """Append a slice of each log table's rows to its directory as a new Parquet file."""
        batch_id = next(self._instalments)
        for name in self._logs:
            write_table(
                Path(self.path, f"{name}.parquet", f"{batch_id}.parquet"),
                name,
                self._rows[name][row_slice],
            )


def make_dirty_tables() -> dict[str, list[dict]]:
    """Generate market data with frequent examples of every data quality issue the jobs must handle."""
    rng = random.Random(7)
    universes = {
        1: ",".join(EDGE_CASE_TICKERS),
        2: " steady ,\tflat,,steady,one day\r\n,blank\n",
        3: "steady,no flows,no bars,closed days only",
        4: "steady",
        5: None,
        6: " , ,",
        7: "no bars,nowhere",
    }
    universe_sizes = {1: 8, 2: 4, 3: 4, 4: 1, 5: 0, 6: 0, 7: 2, 99: 3}
    holidays = [
        date(2022, 6, 4),
        date(2022, 6, 4),
        date(2022, 6, 9),
        date(2023, 10, 3),
        date(2021, 1, 2),
    ]
    return {
        "universes": [
            {"universe_id": universe_id, "content": content}
            for universe_id, content in universes.items()
        ],
        "holidays": [{"date": day} for day in holidays],
        "price_bars": _to_log_records(rng, _generate_bars(rng), "bar_id", "fetched_at"),
        "investor_flows": _to_log_records(
            rng, _generate_flows(rng), "flow_id", "fetched_at"
        ),
        "index_bars": _to_log_records(
            rng, _generate_index_bars(rng), "index_bar_id", "fetched_at"
        ),
        "predictions": _to_log_records(
            rng,
            _generate_predictions(rng, universe_sizes),
            "prediction_id",
            "produced_at",
        ),
        "signal_bars": _to_log_records(
            rng, _generate_signal_bars(rng), "signal_id", "written_at"
        ),
        "landed_files": [
            {
                "file_name": name,
                "content": content,
                "landed_at": datetime(2024, 1, 1 + index),
            }
            for index, (name, content) in enumerate(EDGE_CASE_FILES.items())
        ],
        "landed_feeds": _generate_signal_downloads(rng),
    }


def _to_log_records(
    rng: random.Random, rows: list[dict], id_column: str, time_column: str
) -> list[dict]:
    """Assign IDs and frequently tied timestamps in random order, then duplicate some of the records."""
    rng.shuffle(rows)
    times = [
        datetime(2023, 8, 1),
        datetime(2023, 10, 1),
        datetime(2023, 12, 15, 23),
        datetime(2023, 12, 16),
    ]
    records = [
        {
            id_column: record_id,
            time_column: rng.choice(
                times[:3] if row.get("ticker") == "steady" else times
            ),
            **row,
        }
        for record_id, row in zip(count(2**40), rows)
    ]
    records += rng.sample(records, len(records) // 20)
    rng.shuffle(records)
    return records


def _corrupt_row(rng: random.Random, row: dict, probability: float = 0.04) -> dict:
    def corrupt_value(value: object) -> object:
        return rng.choice(INVALID_VALUES) if isinstance(value, float) else None

    return {
        name: corrupt_value(value) if rng.random() < probability else value
        for name, value in row.items()
    }


def _generate_prices(
    rng: random.Random, day: date, columns: tuple[str, ...], base_price: int = 1000
) -> dict:
    trend = base_price * (1 + math.sin(day.toordinal() / 6) / 5)
    return {name: float(int(trend * rng.uniform(0.96, 1.04))) for name in columns}


def _generate_bars(rng: random.Random) -> list[dict]:
    def make_bar(day: date) -> dict:
        amounts = {
            "volume": rng.choice((10, 20, 30)),
            "value": rng.random() * 1e17,
            "trade_count": 2**53 + 1,
        }
        return {
            "date": day,
            "j_date": "1402-07-01",
            **_generate_prices(rng, day, PRICE_COLUMNS),
            **amounts,
        }

    active_tickers = (*EDGE_CASE_TICKERS, "no flows", "unlisted")
    rows = [
        {"ticker": ticker, **_corrupt_row(rng, make_bar(day))}
        for ticker in active_tickers
        for day in rng.choices(DAYS[40:], k=200)
    ]
    rows += [{"ticker": "steady", **make_bar(day)} for day in DAYS]
    rows += [
        {
            "ticker": "flat",
            "date": day,
            **dict.fromkeys(PRICE_COLUMNS, 3e7),
            "volume": 7,
        }
        for day in DAYS[::9]
    ]
    rows += [{"ticker": "blank", "date": day} for day in DAYS[::50]]
    return rows + [
        {"ticker": "one day", **make_bar(date(2023, 1, 1))},
        {"ticker": "closed days only", **make_bar(DAYS[8])},
    ]


def _generate_flows(rng: random.Random) -> list[dict]:
    def make_flow(day: date) -> dict:
        date_str = rng.choice((f"{day}", f"{day.year}-{day.month}-{day.day}"))
        return {
            "date": date_str,
            **{name: rng.choice((5.0, 15.0)) for name in FLOW_MEASURES},
        }

    active_tickers = (*EDGE_CASE_TICKERS, "steady", "no bars", "unlisted")
    rows = [
        {"ticker": ticker, **_corrupt_row(rng, make_flow(day))}
        for ticker in active_tickers
        for day in rng.choices(DAYS, k=200)
    ]
    rows += [
        {"ticker": "flat", "date": f"{day}", **dict.fromkeys(FLOW_MEASURES, 0.1)}
        for day in DAYS[::5]
    ]
    rows += [{"ticker": "blank", "date": f"{day}"} for day in DAYS[::50]]
    rows += [
        {"ticker": "one day", **make_flow(date(2023, 2, 1))},
        {"ticker": "closed days only", **make_flow(DAYS[8])},
    ]
    invalid_dates = (
        "",
        "n/a",
        "2023/03/05",
        "2023-02-30",
        "2023-03-05\n",
        " 2023-03-05",
        "2023-03-05T00",
        "۲۰۲۳-03-05",
        "2023",
    )
    boundary_dates = ("1899-12-31", "1900-1-1", "2099-12-31", "2100-01-01")
    return rows + [
        {**make_flow(DAYS[0]), "ticker": "steady", "date": date_str}
        for date_str in invalid_dates + boundary_dates
    ]


def _generate_index_bars(rng: random.Random) -> list[dict]:
    jalali_dates = [
        f"1402-{month:0{1 + month % 2}}-{day}"
        for month in range(1, 13)
        for day in range(32)
    ]
    jalali_dates += [
        "1401-12-29",
        "1401-12-30",
        "1402-13-01",
        "1402-01-05\n",
        "1402/01/05",
        "0000-01-01",
        "9999-12-29",
        "",
    ]
    return [
        {
            "index_code": code,
            **_corrupt_row(
                rng,
                {"j_date": jalali_date, "volume": rng.randrange(100), **prices},
                0.01,
            ),
        }
        for code in ("CWI", "EWI", "MKT2I", "FFI", "cwi")
        for jalali_date, day in zip(jalali_dates + rng.sample(jalali_dates, 40), DAYS)
        for prices in [_generate_prices(rng, day, (*OHLC, "adj_close"))]
    ]


def _generate_predictions(
    rng: random.Random, universe_sizes: dict[int, int]
) -> list[dict]:
    def make_signals(size: int) -> list | None:
        length = rng.choice((size,) * 8 + (size + 1, 0, None))
        return (
            None
            if length is None
            else rng.choices((1, 0, None, -1, 2), (8, 8, 1, 1, 1), k=length)
        )

    return [
        {
            "universe_id": universe_id,
            "day_idx": rng.randrange(-2, 67),
            "signals": make_signals(size),
        }
        for universe_id, size in universe_sizes.items()
        for _ in range(130)
    ]


def _generate_signal_bars(rng: random.Random) -> list[dict]:
    def make_bar(day: date, base_price: int) -> dict:
        signal = rng.choice((1, 1, 1, 1, 0, 0, -1, 2))
        return _corrupt_row(
            rng,
            {
                "date": day,
                "signal": signal,
                **_generate_prices(rng, day, ("open", "close"), base_price),
            },
        )

    base_prices = {
        **dict.fromkeys(EDGE_CASE_TICKERS, 1000),
        "penny": 3,
        "dear": 4_000_000,
        "too dear": 20_000_000,
    }
    rows = [
        {"ticker": ticker, **make_bar(day, base_prices[ticker])}
        for ticker in base_prices
        for day in rng.choices(DAYS[:70], k=70)
    ]
    constant_signals = {
        "one bar": (1, 1),
        "two bars": (2, 1),
        "never": (9, 0),
        "always": (9, 1),
        "silent": (9, None),
    }
    rows += [
        {
            "ticker": ticker,
            "date": day,
            "signal": signal,
            **_generate_prices(rng, day, ("open", "close")),
        }
        for ticker, (length, signal) in constant_signals.items()
        for day in DAYS[:length]
    ]
    return rows + [{"ticker": "unpriced", "date": DAYS[0], "signal": 1}]


def _generate_signal_downloads(rng: random.Random) -> list[dict]:
    """Generate three downloads per series, two with the same landing time, plus files that are not signal CSVs."""
    files = {
        "flows/a/007.csv": "Date,Open,Close\n2022-01-01,1,1\n",
        "signals/a/007.txt": "Date\n2022-05-30\n",
    }
    for download in "abc":
        for bar in _generate_signal_bars(rng):
            name = f"signals/{download}/{bar['ticker']}.csv"
            fields = (
                "" if value is None else str(value)
                for value in map(bar.get, ("signal", "date", "open", "close"))
            )
            files[name] = (
                files.get(name, "signal,Date,Open,Close\n") + ",".join(fields) + "\n"
            )
    files[
        "signals/b/007.csv"
    ] += "0.5,2022-05-25,9,9\n4294967297,2022-05-26,9,9\n1.0,2022-05-27,9,9\n"
    return [
        {
            "file_name": name,
            "content": content,
            "landed_at": datetime(2024, 1, 1, microsecond="/c/" not in name),
        }
        for name, content in files.items()
    ]


_HEADER = "Date,Open,High,Low,Close,Final,Volume,Name"
_VALID_ROW = "2023-01-02,1,2,1,2,2,10,x"

# Synthetic, deliberately malformed CSV content, keyed by file name.
EDGE_CASE_FILES = {
    "کی وب+%20.csv": f'\ufeff{_HEADER}\r\n{_VALID_ROW}\r\n\r\n{_VALID_ROW}\r\n{_HEADER}\r\n2023-1-3,-1.50,,"","2",2,12.00,',
    "quotes.csv": "\n".join(
        (
            '"Date","Name"',
            '2023-01-02,"a, ""b"""',
            '2023-01-03,"open',
            '2023-01-04,in"side',
            '2023-01-05,"closed"early',
            '2023-01-06, "late"',
            '2023-01-07,""""',
            "2023-01-08, kept \rwhole ",
            '2023-01-09,"' + 'long, ""name"" ' * 3000 + '"',
        )
    ),
    "numbers.csv": "Volume,Close,Date\n"
    + "".join(
        f"{text},1,2023-01-02\n"
        for text in ("12.5", "9223372036854775807", "9223372036854775808", "-3", "1e3")
    )
    + "".join(
        f"1,{text},2023-01-02\n"
        for text in ("1.", ".5", "+1", " 1", "NaN", "1e3", "۱", "0012.50")
    )
    + "1,1,2023-02-30\n1,1,\n1,1\n1,1,2023-01-02,\n \n",
    "twice.csv.csv": "\n\n,Close,Date,Close,Extra\n0,5,2023-01-02,bad,?\n",
    "no date.csv": "date,Close\n2023-01-02,5\n",
    "broken header.csv": 'Date,"Close\n2023-01-02,5\n',
    "header only.csv": _HEADER,
    "empty.csv": "",
    "blank.csv": "\ufeff\r\n\n",
    **dict.fromkeys(
        ("_a.csv", ".b.csv", ".csv", "c:d.csv", "[e]*{f}.csv", "escaped~g.csv"),
        f"{_HEADER}\n{_VALID_ROW}\n",
    ),
    **dict.fromkeys(
        ("upper.CSV", "notes.txt", "old.csv.bak", "", "..", "line.csv\n"),
        f"{_HEADER}\n{_VALID_ROW}\n",
    ),
}
