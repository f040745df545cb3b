"""Input tables and their declared schemas. Each is a file or folder at ``<data_dir>/<name>.parquet``."""

from dataclasses import dataclass, replace
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from tickerloom.columns import FLOW_MEASURES, OHLC, PRICE_COLUMNS
from tickerloom.sources import files


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


@dataclass(frozen=True)
class InputTable:
    """An input table's name, Spark SQL column types and, for a landing log, delivery timestamp column."""

    name: str
    types: dict[str, str]
    delivered_at: str | None = None

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def only(self, *columns: str) -> "InputTable":
        """Return a copy of this table definition with only the given columns."""
        return replace(self, types={column: self.types[column] for column in columns})

    def locate(self, spark: SparkSession, data_dir: str) -> str:
        """Validate that the input exists and matches the declared schema, and return its path.

        Spark reads a missing Parquet column as null, which would be indistinguishable from a market with no trades.
        """
        path = self.path(data_dir)
        files.require_exists(spark, path, f"the input table '{self.name}'")
        actual_types = _read_column_types(
            spark, path, files.get_file_version(spark, path)
        )
        mismatches = [
            f"{column} should be {dtype} but is {actual_types.get(column, 'absent')}"
            for column, dtype in self.types.items()
            if not _is_compatible_type(actual_types.get(column), dtype)
        ]
        if mismatches:
            raise SchemaError(
                f"{path} does not match the schema of '{self.name}': {'; '.join(mismatches)}"
            )
        return path

    def path(self, data_dir: str) -> str:
        """Return the input's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the input with its declared schema, resolving columns by name."""
        return spark.read.schema(self.schema).parquet(self.locate(spark, data_dir))


@lru_cache(maxsize=64)
def _read_column_types(spark: SparkSession, path: str, version: str) -> dict[str, str]:
    """Read column types from the Parquet footer. Cached per file version, because each read triggers a Spark job."""
    return dict(spark.read.parquet(path).dtypes)


def _is_compatible_type(found: str | None, declared: str) -> bool:
    widening_casts = {
        ("int", "bigint"),
        ("int", "double"),
        ("float", "double"),
        ("timestamp", "timestamp_ntz"),
    }
    return found == declared or (found, declared) in widening_casts


UNIVERSES = InputTable("universes", {"universe_id": "bigint", "content": "string"})

HOLIDAYS = InputTable("holidays", {"date": "date"})

PRICE_BARS = InputTable(
    "price_bars",
    {
        "bar_id": "bigint",
        "ticker": "string",
        "date": "date",
        "j_date": "string",
        **dict.fromkeys(PRICE_COLUMNS, "double"),
        "volume": "bigint",
        "value": "double",
        "trade_count": "bigint",
        "fetched_at": "timestamp_ntz",
    },
    delivered_at="fetched_at",
)

INVESTOR_FLOWS = InputTable(
    "investor_flows",
    {
        "flow_id": "bigint",
        "ticker": "string",
        "date": "string",
        **dict.fromkeys(FLOW_MEASURES, "double"),
        "fetched_at": "timestamp_ntz",
    },
    delivered_at="fetched_at",
)

INDEX_BARS = InputTable(
    "index_bars",
    {
        "index_bar_id": "bigint",
        "index_code": "string",
        "j_date": "string",
        **dict.fromkeys((*OHLC, "adj_close"), "double"),
        "volume": "bigint",
        "fetched_at": "timestamp_ntz",
    },
    delivered_at="fetched_at",
)

PREDICTIONS = InputTable(
    "predictions",
    {
        "prediction_id": "bigint",
        "universe_id": "bigint",
        "day_idx": "int",
        "signals": "array<int>",
        "produced_at": "timestamp_ntz",
    },
    delivered_at="produced_at",
)

SIGNAL_BARS = InputTable(
    "signal_bars",
    {
        "signal_id": "bigint",
        "ticker": "string",
        "date": "date",
        "open": "double",
        "close": "double",
        "signal": "int",
        "written_at": "timestamp_ntz",
    },
    delivered_at="written_at",
)

DIRECTION_MODEL = InputTable(
    "direction_model",
    {
        "unit_id": "bigint",
        "weights": "array<double>",
        "bias": "double",
        "output_weight": "double",
    },
)

LANDED_FILES = InputTable(
    "landed_files",
    {"file_name": "string", "content": "string", "landed_at": "timestamp_ntz"},
    delivered_at="landed_at",
)

LANDED_FEEDS = replace(LANDED_FILES, name="landed_feeds")
